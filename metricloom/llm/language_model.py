"""Train a distributed n-gram language model on a full corpus and score texts with it.

The model is not pruned, so it is about as large as the corpus and does not fit on one machine. The sorted n-grams are
range-partitioned into balanced shards, each stored as an Elias-Fano trie in the shared folder (see ``ngram_trie``). A
shard boundary may fall inside a context, which avoids skew by spreading a frequent word over many shards.

In training, each block of texts sends the counts of its distinct n-grams to their shards. In scoring, it looks up the
same n-grams and receives the quantised weights along their trie paths, then interpolates each token's probability:

    P(word | context) = share(context, word) + backoff(context) * P(word | context without its first word)

The recursion ends at the add-one unigram estimate, which treats all out-of-vocabulary words as one extra word.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from metricloom.llm.frames import checkpoint, with_shuffle_cleanup
from metricloom.llm.ngram_trie import (
    MIN_DISCOUNT,
    NO_WORD,
    Distinct,
    Quantiser,
    Trie,
    build_levels,
    count_distinct,
    estimate_discount,
)
from metricloom.llm.shards import (
    PACKET_DDL,
    ShardHandler,
    ShardFiles,
    query_shards,
    unpack_replies,
    joined,
    pack,
    pack_chunks,
    build_packets,
    unpack,
)
from metricloom.llm.vocabulary import (
    MARGIN_WORDS,
    SHARD_WORDS,
    Tokens,
    Vocabulary,
    build_vocabulary,
    lane,
    look_up_words,
)
from metricloom.operators.ordering import running_totals
from metricloom.operators.reshape import stack
from metricloom.session import resolve_output_folder, pickle_module_by_value
from metricloom.sources.folders import qualify_path
from metricloom.sources.sinks import overwrite_table
from metricloom.sources.tables import literal_table

pickle_module_by_value(__name__)

ORDER = 3
PROBABILITY_BITS = 8
SHARD_TOKENS = 1_000_000
WAVES = 2

# Every task holds all shard boundaries, so the shard count is capped. Past the cap, shards grow larger instead.
MAX_SHARDS = 2**20

_SAMPLES_PER_SHARD = 64
_SETTINGS_SCHEMA = "order int, bits int, discounts array<double>, word_shards int, words long, tokens long"
_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"

# Boundary nodes: the first and last node of each trie level in a shard, which adjacent shards may share. A level's
# first row also holds the number of its non-boundary nodes that occur exactly once and exactly twice.
_EDGES_SCHEMA = "shard int, level int, node long, gram array<long>, count long, followers long, once long, twice long"


class _Grams:
    """The n-grams starting one position before each selected token. A text's end token also starts the next text."""

    def __init__(self, tokens: Tokens, order: int, selection: slice = slice(None)):
        # Block-local ranks preserve the order of the ids and are small enough to pack into one sort key.
        ids = np.append(tokens.ids, NO_WORD)
        unique_indices, ranks = Distinct.of([ids])
        token_ranks = ranks.take(tokens.codes)
        columns = [np.roll(token_ranks, 1), token_ranks]
        end_indices = np.cumsum(tokens.lengths) - 1
        while len(columns) < order:
            columns.append(np.roll(columns[-1], -1))
            columns[-1][end_indices] = NO_WORD
        self._ids = ids[unique_indices]
        self._places = [column[selection] for column in columns]

    def ranks(self) -> np.ndarray:
        """Return each token's index into the distinct n-grams, in the order that ``dealt`` emits them."""
        return Distinct.of(self._places).rank.astype(np.intp)

    def dealt(
        self, lower_bounds: np.ndarray, *, with_counts: bool = False
    ) -> Iterator[tuple[int, bytes]]:
        """Partition the distinct n-grams by ``lower_bounds`` and yield (shard, payload) for each non-empty shard."""
        rank_columns, counts = count_distinct(self._places)
        ngrams = [self._ids.take(column) for column in rank_columns]
        offsets = _shard_bounds(ngrams, lower_bounds)
        shards = np.flatnonzero(np.diff(offsets))
        columns = [
            *_delta_encode(ngrams, offsets[shards]),
            *([counts] if with_counts else []),
        ]
        for shard in shards.tolist():
            yield shard, pack(
                values[offsets[shard] : offsets[shard + 1]] for values in columns
            )


def _shard_bounds(ngrams: Sequence[np.ndarray], lower_bounds: np.ndarray) -> np.ndarray:
    """Binary-search the sorted n-grams for each shard's start offset, and append the last shard's end offset."""
    low = np.zeros(len(lower_bounds), np.int64)
    high = np.full(len(lower_bounds), len(ngrams[0]))
    high[:1] = 0
    while (low < high).any():
        middle, is_less = (low + high) // 2, False
        for ids, bound_ids in zip(reversed(ngrams), reversed(lower_bounds.T)):
            middle_ids = ids.take(middle, mode="clip")
            is_less = (middle_ids < bound_ids) | (middle_ids == bound_ids) & is_less
        is_less &= low < high
        low = np.where(is_less, middle + 1, low)
        high = np.where(is_less, high, middle)
    return np.append(low, len(ngrams[0]))


def _delta_encode(
    ngrams: Sequence[np.ndarray], packet_starts: np.ndarray
) -> Iterator[np.ndarray]:
    """Delta-encode sorted n-grams: a word id becomes its difference from the previous row's if their prefixes match.

    Rows at ``packet_starts`` keep their absolute ids.
    """
    same_prefix = np.ones(len(ngrams[0]), bool)
    same_prefix[packet_starts] = False
    for word_ids in ngrams:
        deltas = word_ids.copy()
        deltas[1:] -= word_ids[:-1] * same_prefix[1:]
        yield deltas
        same_prefix &= deltas == 0


def _delta_decode(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    ngrams = []
    same_prefix = np.arange(len(columns[0])) > 0
    for deltas in columns:
        totals = np.cumsum(deltas, dtype=np.int64)
        ngrams.append(totals - np.maximum.accumulate((totals - deltas) * ~same_prefix))
        same_prefix &= deltas == 0
    return ngrams


def _apply_per_block(
    blocks: DataFrame,
    replies: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup each block with its reply packets and apply ``func`` to the pair."""
    num_partitions = (blocks.agg(F.max(lane())).first()[0] or 0) + 1
    inputs = (
        df.withColumn("lane", lane())
        for df in (blocks["block", "tokens", "part_of", "keys"], replies)
    )
    left, right = (
        df.repartitionById(num_partitions, "lane").groupBy("lane", "block")
        for df in inputs
    )
    return left.cogroup(right).applyInArrow(func, schema)


def _group_by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    """Group rows by ``shard``, with a few shards per partition to amortise task startup cost."""
    return df.repartitionById(num_shards // 4 + 1, "shard").groupBy("shard")


def _collect_sorted_grams(boundaries: DataFrame, order: int) -> np.ndarray:
    return np.unique(
        pc.list_flatten(boundaries.toArrow()["gram"]).to_numpy().reshape(-1, order),
        axis=0,
    )


@dataclass(frozen=True)
class LanguageModel:
    """A model stored in ``folder``, with one discount per context length and each shard's lower bound in ``firsts``."""

    folder: str
    order: int
    bits: int
    discounts: Sequence[float]
    vocabulary: Vocabulary
    firsts: np.ndarray

    @property
    def quantiser(self) -> Quantiser:
        return Quantiser(self.bits, MIN_DISCOUNT / max(self.vocabulary.n_tokens, 1))

    @property
    def levels(self) -> ShardFiles:
        return ShardFiles(f"{self.folder}/levels")

    @property
    def weights(self) -> ShardFiles:
        return ShardFiles(f"{self.folder}/weights")

    def open_shard(self, shard: int) -> ShardHandler:
        """Return a handler that maps each packet of n-grams to the quantised weights along their trie paths."""
        trie = Trie(self.levels.open(shard))
        weights = self.weights.open(shard)

        def look_up_weights(payloads: list[bytes]) -> list[bytes]:
            requests = [_delta_decode(unpack(payload)) for payload in payloads]
            ngrams = joined(requests)
            # Deduplicate and sort the n-grams of all packets so the lookup is one sequential pass over the trie.
            unique_indices, ranks = Distinct.of(ngrams)
            codes = trie.weights(
                [column.take(unique_indices) for column in ngrams],
                weights,
                self.quantiser,
            )
            return pack_chunks(
                [column.take(ranks) for column in codes],
                (len(request[0]) for request in requests),
            )

        return look_up_weights


def _sample_shard_boundaries(
    blocks: DataFrame, vocab_replies: DataFrame, order: int, shard_tokens: int
) -> DataFrame:
    """Sample every block to choose each shard's first ``gram``. The sample affects only the partitioning."""
    stride = shard_tokens // _SAMPLES_PER_SHARD + 1

    def sample_ngrams(block: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = Tokens.of(block, replies)
        starts = np.arange(0, len(tokens.codes), stride)
        ngrams = tokens.ids[
            tokens.codes.take(starts[:, None] + np.arange(order), mode="wrap")
        ]
        return pa.table(
            {
                "gram": ngrams.tolist(),
                "tokens": np.diff(starts, append=len(tokens.codes)),
            }
        )

    samples = _apply_per_block(
        blocks, vocab_replies, sample_ngrams, "gram array<long>, tokens long"
    )
    weighted = checkpoint(
        with_shuffle_cleanup(
            samples.groupBy("gram").agg(F.sum("tokens").alias("tokens"))
        )
    )
    totals = running_totals(weighted, ["gram"], ["tokens"])
    return (
        totals.groupBy(expr(f"tokens_before DIV {shard_tokens}"))
        .agg(F.min("gram").alias("gram"))
        .select("gram")
    )


def _edges(trie: Trie, ngrams: Sequence[np.ndarray]) -> Iterator[dict]:
    for level, word_ids in enumerate(ngrams):
        counts = trie.counts(level)
        followers = trie.followers(level)
        valid_rows = np.flatnonzero(word_ids != NO_WORD)
        count_of_counts = {
            "once": np.sum(counts[1:-1] == 1),
            "twice": np.sum(counts[1:-1] == 2),
        }
        for node, row in (
            {0: valid_rows[0], len(counts) - 1: valid_rows[-1]}.items()
            if len(valid_rows)
            else ()
        ):
            ngram = [column[row] for column in ngrams[: level + 1]]
            record = {
                "level": level,
                "node": node,
                "gram": ngram,
                "count": counts[node],
                "followers": followers[node],
            }
            yield record | (count_of_counts if node == 0 else {})


def _count(
    blocks: DataFrame,
    vocab_replies: DataFrame,
    level_files: ShardFiles,
    lower_bounds: np.ndarray,
) -> DataFrame:
    """Count the n-grams, write each shard's trie levels, and return the boundary nodes (see ``_EDGES_SCHEMA``)."""
    order = lower_bounds.shape[1]
    schema = to_arrow_schema(StructType.fromDDL(_EDGES_SCHEMA))

    def partition_counts(block: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = Tokens.of(block, replies)
        ngrams = _Grams(tokens, order, tokens.own)
        return build_packets(
            block["block"][0].as_py(), ngrams.dealt(lower_bounds, with_counts=True)
        )

    def build_shard(packets: pa.Table) -> pa.Table:
        unpacked = (unpack(payload.as_py()) for payload in packets["payload"])
        *ngrams, counts = joined(
            [*_delta_decode(deltas), partial_counts]
            for *deltas, partial_counts in unpacked
        )
        ngrams, counts = count_distinct(ngrams, counts)
        levels = build_levels(ngrams, counts)
        shard = packets["shard"][0].as_py()
        level_files.write(shard, levels)
        return pa.Table.from_pylist(
            [node | {"shard": shard} for node in _edges(Trie(levels), ngrams)], schema
        )

    grouped = _group_by_shard(
        _apply_per_block(blocks, vocab_replies, partition_counts, PACKET_DDL),
        len(lower_bounds),
    )
    return checkpoint(
        with_shuffle_cleanup(grouped.applyInArrow(build_shard, _EDGES_SCHEMA))
    )


def _merge_boundary_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Aggregate ``count``, ``followers``, ``once`` and ``twice`` across shards per boundary ``level`` and ``gram``."""
    sums = (F.sum(name).alias(name) for name in ("count", "followers", "once", "twice"))
    nodes = boundary_nodes.groupBy("level", "gram").agg(
        *sums, count("*").alias("parts")
    )
    # A follower that spans several shards was counted once per shard, so subtract the duplicates.
    dupes = nodes.groupBy(F.slice("gram", 1, col("level")).alias("gram")).agg(
        expr("sum(parts - 1) AS repeats")
    )
    return (
        nodes.join(dupes, "gram", "left")
        .fillna(0)
        .withColumn("followers", expr("followers - repeats"))
    )


def _compute_separators(boundary_nodes: DataFrame, order: int) -> DataFrame:
    """Return the separator key of each non-empty ``shard``, padded to a full ``gram``.

    The key is the shortest prefix of the shard's first n-gram that is in no earlier shard. It routes an unseen n-gram
    that sorts between two shards to the one with the longer matching context.
    """
    earliest = boundary_nodes.groupBy("level", "gram").agg(
        F.min(struct("shard", "node")).alias("place")
    )
    padded = F.slice(
        concat(min_by("gram", "level"), array_repeat(lit(NO_WORD).cast("long"), order)),
        1,
        order,
    )
    return (
        earliest.where("place.node = 0")
        .groupBy(col("place.shard").alias("shard"))
        .agg(padded.alias("gram"))
    )


def _lower_bounds(separators: DataFrame, order: int) -> np.ndarray:
    """Return the lower bound of each shard's key range. A shard without n-grams gets an empty range."""
    table = separators.toArrow().sort_by("shard")
    bounds = pc.list_flatten(table["gram"]).to_numpy().reshape(-1, order).copy()
    bounds[:1] = NO_WORD
    return bounds.repeat(np.diff(table["shard"].to_numpy(), prepend=-1), axis=0)


def _estimate_discounts(nodes: DataFrame, order: int) -> list[float]:
    totals = nodes.groupBy("level").agg(
        expr("sum(once + int(count = 1))"), expr("sum(twice + int(count = 2))")
    )
    counts_by_level = {level: counts for level, *counts in totals.collect()}
    return [
        estimate_discount(*counts_by_level.get(level, (0, 0)))
        for level in range(1, order)
    ]


def _write_smoothed_weights(
    model: LanguageModel, boundary_nodes: DataFrame, merged_nodes: DataFrame
) -> DataFrame:
    """Lazily write the smoothed weights of each non-empty shard, returning its id in the ``shard`` column."""

    def smooth_shard(nodes: pa.Table) -> pa.Table:
        shard = nodes["shard"][0].as_py()
        totals = {
            (row["level"], row["node"]): (row["count"], row["followers"])
            for row in nodes.to_pylist()
        }
        model.weights.write(
            shard,
            Trie(model.levels.open(shard)).smoothed(
                totals, model.discounts, model.quantiser
            ),
        )
        return nodes.select(["shard"])[:1]

    nodes_with_totals = boundary_nodes["shard", "node", "gram"].join(
        merged_nodes, "gram"
    )
    return _group_by_shard(nodes_with_totals, len(model.firsts)).applyInArrow(
        smooth_shard, "shard int"
    )


def train_language_model(
    blocks: DataFrame,
    output: str | None = None,
    *,
    order: int = ORDER,
    bits: int = PROBABILITY_BITS,
    shard_tokens: int = SHARD_TOKENS,
    shard_words: int = SHARD_WORDS,
) -> LanguageModel:
    """Train a model on all n-grams of up to ``order`` tokens in ``blocks`` (from ``build_token_blocks``).

    The model is written to ``output``, which defaults to a new folder under ``spark.checkpoint.dir`` and must be
    accessible to PyArrow on every executor. Weights are quantised to ``bits`` bits. Each shard holds the n-grams of
    about ``shard_tokens`` tokens; shard size does not affect scores. Texts are not deduplicated, and a model trained on
    an empty corpus assigns every token probability 1.
    """
    if not 2 <= order <= MARGIN_WORDS + 1 or not 2 <= bits <= 16:
        raise ValueError(
            f"The order must be from 2 to {MARGIN_WORDS + 1}, and a weight takes from 2 to 16 bits."
        )
    spark = blocks.sparkSession
    folder = qualify_path(spark, resolve_output_folder(spark, output, "language_model"))
    vocabulary = build_vocabulary(blocks, f"{folder}/vocabulary", shard_words)
    vocab_replies = look_up_words(blocks, vocabulary)
    shard_tokens = max(shard_tokens, vocabulary.n_tokens // MAX_SHARDS + 1)
    split_points = _collect_sorted_grams(
        _sample_shard_boundaries(blocks, vocab_replies, order, shard_tokens), order
    )
    boundary_nodes = _count(
        blocks, vocab_replies, ShardFiles(f"{folder}/levels"), split_points
    )
    lower_bounds = _lower_bounds(
        overwrite_table(_compute_separators(boundary_nodes, order), folder, "shards"),
        order,
    )
    merged_nodes = checkpoint(_merge_boundary_nodes(boundary_nodes))
    model = LanguageModel(
        folder,
        order,
        bits,
        _estimate_discounts(merged_nodes, order),
        vocabulary,
        lower_bounds,
    )
    _write_smoothed_weights(model, boundary_nodes, merged_nodes).count()
    settings = (
        order,
        bits,
        model.discounts,
        vocabulary.shards,
        vocabulary.size,
        vocabulary.n_tokens,
    )
    overwrite_table(
        literal_table(spark, [settings], _SETTINGS_SCHEMA), folder, "settings"
    )
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model that ``train_language_model`` wrote to ``folder``."""
    folder = qualify_path(spark, folder)
    order, bits, discounts, *sizes = spark.read.parquet(f"{folder}/settings").first()
    bounds = _lower_bounds(spark.read.parquet(f"{folder}/shards"), order)
    return LanguageModel(
        folder,
        order,
        bits,
        discounts,
        Vocabulary(ShardFiles(f"{folder}/vocabulary"), *sizes),
        bounds,
    )


def _merge_segment_scores(scores: DataFrame) -> DataFrame:
    """Sum the segment scores of texts that span several blocks. Other rows are not shuffled."""
    sums = (
        F.sum(name).alias(name) for name in StructType.fromDDL(_SCORES_SCHEMA).names
    )
    merged_scores = (
        scores.where("part_of IS NOT NULL").groupBy("part_of", "key").agg(*sums)
    )
    return stack([scores.where("part_of IS NULL"), merged_scores]).drop("part_of")


def score_texts(
    blocks: DataFrame, model: LanguageModel, *, key: str = "doc_id", waves: int = WAVES
) -> DataFrame:
    """Return one row per text in ``blocks`` (from ``build_token_blocks``) with its ``key`` and scores.

    ``score`` is the text's log10 probability under the model, and ``unigram_score`` uses only the add-one unigram
    estimates. ``n_tokens`` counts its words plus the end token, and ``n_known`` counts the in-vocabulary tokens.

    A null or empty text is scored as a single end token. Rows with null or duplicate keys are preserved, identical
    texts get identical scores, and empty input gives empty output. Long texts are never truncated; their blocks are
    scored in parallel. Blocks are processed in ``waves`` batches, each freeing its shuffle files before the next.
    """
    key_field = StructField("key", blocks.schema["keys"].dataType.elementType)
    schema = StructType(
        [key_field, blocks.schema["part_of"], *StructType.fromDDL(_SCORES_SCHEMA)]
    )

    def build_requests(block: pa.Table, replies: pa.Table) -> pa.Table:
        return build_packets(
            block["block"][0].as_py(),
            _Grams(Tokens.of(block, replies), model.order).dealt(model.firsts),
        )

    def score_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = Tokens.of(block, replies.filter(replies["about_words"]))
        unigram_probs = (tokens.counts + 1) / (
            model.vocabulary.n_tokens + model.vocabulary.size + 1
        )
        word_codes = tokens.codes.astype(np.intp)
        ranks = _Grams(tokens, model.order).ranks()
        probs = unigram_probs.take(word_codes)
        codebook = model.quantiser.codebook()
        weight_codes = unpack_replies(replies.filter(pc.invert(replies["about_words"])))
        for shift, (backoffs, shares) in enumerate(
            zip(weight_codes[::2], weight_codes[1::2])
        ):
            # Each longer context is on the trie path of the n-gram that starts one token earlier.
            probs *= codebook.take(np.roll(backoffs.take(ranks), shift))
            probs += codebook.take(np.roll(shares.take(ranks), shift))
        known = (tokens.counts > 0).take(word_codes).astype(np.int64)
        sums = map(
            tokens.sums,
            (
                np.ones_like(known),
                known,
                np.log10(unigram_probs).take(word_codes),
                np.log10(probs),
            ),
        )
        part_of = pa.repeat(block["part_of"][0], len(tokens.lengths))
        return pa.table([block["keys"][0].values, part_of, *sums], schema.names)

    def score_wave(wave_blocks: DataFrame) -> DataFrame:
        words = look_up_words(wave_blocks, model.vocabulary)
        weights = query_shards(
            _apply_per_block(wave_blocks, words, build_requests, PACKET_DDL),
            model.open_shard,
        )
        replies = words.withColumn("about_words", lit(True)).union(
            weights.withColumn("about_words", lit(False))
        )
        return checkpoint(
            with_shuffle_cleanup(
                _apply_per_block(wave_blocks, replies, score_block, schema)
            )
        )

    scores = stack(
        score_wave(blocks.where(pmod(xxhash64("block"), lit(waves)) == wave))
        for wave in range(waves)
    )
    return _merge_segment_scores(scores).withColumnRenamed("key", key)
