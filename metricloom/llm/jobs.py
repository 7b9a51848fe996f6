"""Jobs that run each corpus operator on a full table with production settings and report one row per item.

Every job takes a Spark session and ``data``, the folder containing the documents, labels, pages, embeddings and
conversations tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from metricloom.llm.conversation_repair import Repairs, repair_conversations
from metricloom.llm.digests import joined_sha256
from metricloom.llm.frames import checkpoint, read_corpus_table
from metricloom.llm.language_model import score_texts, train_language_model
from metricloom.llm.license_templates import MENTIONS, NOTICES
from metricloom.llm.licenses import scan_licenses
from metricloom.llm.main_text import extract_main_text
from metricloom.llm.mixing import Mixture, mix_decisions
from metricloom.llm.multi_index import build_multi_index
from metricloom.llm.neighbours import nearest_neighbours
from metricloom.llm.packing import pack_documents
from metricloom.llm.prefix_trie import PrefixTrie, prefix_trie
from metricloom.llm.quality_filter import judge_quality, train_ngram_model
from metricloom.llm.rule_ensemble import score_quality, train_rule_ensemble
from metricloom.llm.secret_scan import ENTROPY, SECRET_PATTERNS, scan_secrets
from metricloom.llm.simhash import near_duplicate_groups
from metricloom.llm.text_statistics import COUNTS
from metricloom.llm.toxicity import SubwordModel, score_toxicity, train_toxicity_model
from metricloom.llm.training import assign_fold
from metricloom.llm.vocabulary import build_token_blocks
from metricloom.operators.joins import broadcast_if_small

MIXTURE = Mixture(weights=(5, 2, 1), budget=1.0, max_epochs=3)
QUERY_SPACING = 100


def _read_documents(spark: SparkSession, data: str) -> DataFrame:
    return read_corpus_table(spark, data, "documents")


def _is_quality_holdout() -> Column:
    return assign_fold(3) == 1


def _is_toxicity_holdout() -> Column:
    return assign_fold(5) == 0


def _select_predictions(scored: DataFrame, score: str, is_holdout: Column) -> DataFrame:
    predicted = (col(score) >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), col(score).alias("score"), predicted
    )


def simhash_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and the minimum doc_id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 4.
    """
    groups = near_duplicate_groups(_read_documents(spark, data))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_neighbours(spark: SparkSession, data: str) -> DataFrame:
    """Find ten approximate nearest neighbours of each vector whose vec_id is divisible by 100, excluding itself."""
    vectors = read_corpus_table(spark, data, "embeddings")
    return nearest_neighbours(
        build_multi_index(vectors),
        vectors.filter(col("vec_id") % QUERY_SPACING == 0),
        k=10,
    )


def license_report(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's licence ``labels`` and highest notice score, or 0 if it has no notice.

    The base columns give counts and positions only for plain mentions of the MIT, Apache 2 and CC BY-NC licences.
    """

    def format_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    scanned = scan_licenses(_read_documents(spark, data), [*MENTIONS, *NOTICES])
    return scanned.withColumn(
        "base", F.filter("licenses", lambda notice: notice["template"] < len(MENTIONS))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("licenses.label").alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the labels of the ``held_out`` third."""
    docs = _read_documents(spark, data)
    labels = read_corpus_table(spark, data, "labels")
    model = train_rule_ensemble(docs, labels.filter(~_is_quality_holdout()))
    return _select_predictions(
        score_quality(docs, model), "quality_score", _is_quality_holdout()
    )


def quality_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rules and n-gram model."""
    docs = _read_documents(spark, data)
    model = train_ngram_model(docs, read_corpus_table(spark, data, "labels"))
    return judge_quality(docs, model).select(
        "doc_id", *COUNTS, "base_failed", "kept", "probability"
    )


def secret_report(spark: SparkSession, data: str) -> DataFrame:
    """Count each document's secrets by pattern and list them as 'kind:start:end', without exposing their values.

    ``base_sha256`` is a digest of that list, excluding spans detected only by entropy.
    """

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(_read_documents(spark, data)).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != ENTROPY)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(ENTROPY),
    )


def page_texts(spark: SparkSession, data: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    pages = extract_main_text(read_corpus_table(spark, data, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data: str) -> DataFrame:
    """Return each document chunk's position in packed 1,024-token sequences, with a checksum in place of token ids."""
    chunks = pack_documents(_read_documents(spark, data))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """Return the number of words sampled per document, cycling source weights 5, 2 and 1, for up to 3 epochs."""
    decisions = mix_decisions(_read_documents(spark, data), MIXTURE)
    return decisions.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_model(spark: SparkSession, data: str) -> SubwordModel:
    """Train a toxicity model on the corpus, holding out the labels of a fifth of the documents."""
    labels = read_corpus_table(spark, data, "labels")
    return train_toxicity_model(
        _read_documents(spark, data), labels.filter(~_is_toxicity_holdout())
    )


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's toxicity probability. ``held_out`` flags the fifth excluded from training."""
    scored = score_toxicity(_read_documents(spark, data), toxicity_model(spark, data))
    return _select_predictions(scored, "toxicity", _is_toxicity_holdout())


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: a digest of the ascending, comma-joined ids of conversations ending there."""
    node_key = ["conv_id", "depth"]
    digests = joined_sha256(
        trie.endings, node_key, col("conv_ids")[0], array_join("conv_ids", ","), ","
    )
    digest = coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(digests, node_key, "left").select(
        *trie.nodes.columns, digest
    )


def conversation_prefixes(spark: SparkSession, data: str) -> DataFrame:
    """Return each distinct conversation prefix, how many conversations share it and how much text that saves."""
    return trie_report(prefix_trie(read_corpus_table(spark, data, "conversations")))


def repair_report(repairs: Repairs) -> DataFrame:
    """Return each conversation's findings, replacing its messages with a digest of the repaired 'role:text' lines."""
    lines = transform(
        "messages", lambda message: concat_ws(":", message["role"], message["text"])
    )
    long_digests = joined_sha256(
        repairs.long_turns,
        ["conv_id"],
        col("position"),
        concat_ws(":", "role", "text"),
        "\n",
    )
    digest = coalesce("sha256", sha2(array_join(lines, "\n"), 256))
    joined = repairs.conversations.join(
        broadcast_if_small(checkpoint(long_digests)), "conv_id", "left"
    )
    return joined.withColumn("repaired_sha256", digest).drop("messages", "sha256")


def conversation_repairs(spark: SparkSession, data: str) -> DataFrame:
    """Report each conversation's faults and the minimum-cost edits that make its roles alternate."""
    return repair_report(
        repair_conversations(read_corpus_table(spark, data, "conversations"))
    )


def language_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on all but the ``held_out`` seventh.

    ``base_score`` is the same under a unigram model with add-one smoothing; ``train_tokens`` counts training tokens.
    """
    docs = _read_documents(spark, data)
    is_holdout = assign_fold(7).eqNullSafe(2)
    train_blocks = build_token_blocks(docs.filter(~is_holdout))
    holdout_blocks = build_token_blocks(docs.filter(is_holdout))
    model = train_language_model(train_blocks)
    return score_texts(train_blocks.union(holdout_blocks), model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )
