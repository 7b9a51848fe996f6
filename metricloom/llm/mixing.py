"""Mix the sources of a corpus to target weights, using only Spark built-in functions.

Each source is repeated for as many full epochs as its target allows. The remainder is filled by weighted sampling
without replacement (Efraimidis and Spirakis, 2006): documents are sorted by an exponential key divided by their
quality, and selected until their cumulative size reaches that remainder.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    nanvl,
    regexp_count,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from metricloom.llm.frames import checkpoint, text_or_empty, deterministic_uniform
from metricloom.operators.joins import join_group_summary, broadcast_if_small, skew_join

WORD = r"[^\x20\x09-\x0D]+"
MIN_QUALITY = 0.01


@dataclass(frozen=True)
class Mixture:
    """Source weights and size limits for a data mixture.

    ``weights`` maps sources (None for the null source) to weights; omitted sources get weight 0. If it is a sequence,
    the weights are assigned cyclically to the sources in code point order, nulls last. The total target size is
    ``budget`` times the corpus size. Each source is capped at ``max_epochs`` times its own size, and any excess is
    redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(values, default=-1) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mixture needs weights and a budget that are not negative, and at least one epoch."
            )


def letter_share(text: str = "text") -> Column:
    """Return a cheap quality weight: the squared fraction of letters and whitespace, or null for empty text."""
    other_char_count = regexp_count(text_or_empty(text), lit(r"[^\p{L}\s]"))
    return F.pow(1 - try_divide(other_char_count, length(text_or_empty(text))), 2)


def sampling_columns(
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    quality: Column | None = None,
    seed: int = 0,
) -> list[Column]:
    """Return the columns ``source``, ``size`` (word count) and ``draw`` (the sampling sort key within a source).

    ``quality`` defaults to ``letter_share``; values that are null, NaN or below 0.01 are treated as 0.01.
    """
    weight = nanvl(
        (letter_share(text) if quality is None else quality).cast("double"), lit(0.0)
    )
    exponential = -log(deterministic_uniform(seed, key, text))
    return [
        col(source).cast("string").alias("source"),
        regexp_count(text_or_empty(text), lit(WORD)).cast("long").alias("size"),
        (exponential / greatest(weight, lit(MIN_QUALITY))).alias("draw"),
    ]


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts the null source last."""
    return coalesce(concat(lit("0"), col("source")), lit("1"))


def _prefix_sums(
    df: DataFrame, order_by: Sequence[str], cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<col>_before``, the exclusive prefix sum within each group, without sorting a group in a single task.

    ``df`` must be checkpointed and have a ``slice`` column that is non-decreasing along ``order_by``. Only the
    per-slice totals of a group are gathered into one task.
    """
    slice_window = (
        Window.partitionBy(*by)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_window = (
        Window.partitionBy(*by, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_over(name: str, window: Window) -> Column:
        return coalesce(F.sum(name).over(window), lit(0))

    totals = df.groupBy(*by, "slice").agg(*(F.sum(name).alias(name) for name in cols))
    offsets = totals.select(
        *by,
        "slice",
        *(sum_over(name, slice_window).alias(f"{name}_before") for name in cols),
    )
    sums = {
        f"{name}_before": col(f"{name}_before") + sum_over(name, row_window)
        for name in cols
    }
    return df.join(offsets, [*by, "slice"]).withColumns(sums).drop("slice")


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        table = map_from_arrays(
            lit([*named]).cast("array<string>"),
            lit([*named.values()]).cast("array<double>"),
        )
        value = when(col("source").isNull(), weights.get(None)).otherwise(
            try_element_at(table, col("source"))
        )
        return sources.withColumn("weight", coalesce(value, lit(0.0)))
    ranked = _prefix_sums(
        _range_partition(sources.withColumn("sources", lit(1)), ["pool"]),
        ["pool"],
        ["sources"],
    )
    weight_index = (col("sources_before") % len(weights)).cast("int")
    return ranked.select(
        *sources.columns, get(lit([*map(float, weights)]), weight_index).alias("weight")
    )


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each source's ``target`` by water-filling, equivalent to iteratively redistributing the excess over the caps.

    Sources saturate in order of cap-to-weight ratio. Assuming the first k are saturated gives the others a target per
    unit weight that is a lower bound for every k and exact for the correct k, so the maximum is the true level.
    """
    cap = when(col("weight") > 0, col("source_size") * mixture.max_epochs).otherwise(0)
    order = ["full_at", "pool"]
    capped = _range_partition(
        sources.withColumns({"cap": cap, "full_at": try_divide(cap, col("weight"))}),
        order,
    )
    totals = capped.agg(
        (F.sum("source_size") * mixture.budget).alias("budget"),
        F.sum("weight").alias("weights"),
    )
    rest = join_group_summary(
        _prefix_sums(capped.filter("weight > 0"), order, ["cap", "weight"]), totals
    ).selectExpr(
        "budget - cap_before AS open_budget", "weights - weight_before AS open_weight"
    )
    level = rest.agg(
        F.max(struct(try_divide("open_budget", "open_weight"), *rest.columns)).alias(
            "level"
        )
    )
    allocation = col("level.open_budget") * col("weight") / col("level.open_weight")
    target = least(col("cap").cast("double"), allocation)
    return join_group_summary(capped, level).select(
        *sources.columns, target.alias("target")
    )


def plan_mix(sampling_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Build a checkpointed sampling plan, one row per source, from a checkpointed DataFrame of ``sampling_columns``.

    Each row has the source's ``documents``, ``source_size``, ``weight`` and ``target``. The whole source is repeated
    ``epochs`` times, and documents with a draw up to ``last_draw`` get one extra copy. The document that crosses the
    target is included if more than half of it fits, so a source misses its target by at most half a document.
    """
    docs = sampling_df.withColumn("pool", _source_key())
    sizes = docs.groupBy("pool", "source").agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = _with_targets(_with_weights(checkpoint(sizes), mixture.weights), mixture)
    sources = checkpoint(targets.withColumn("epochs", epochs))
    remainders = sources.selectExpr(
        "pool", "documents", "target - epochs * source_size AS remainder"
    )
    # The density of log(draw) is at most 1/e for any quality distribution, so a slice of this width holds fewer
    # documents than the square root of its source's document count.
    slice_id = floor(log(greatest("draw", lit(1e-300))) * sqrt("documents")).alias(
        "slice"
    )
    candidates = checkpoint(
        skew_join(docs, broadcast_if_small(remainders), "pool")
        .filter("remainder > 0")
        .groupBy("pool", "remainder", slice_id, "draw")
        .agg(F.sum("size").alias("size"))
    )
    sampled = _prefix_sums(candidates, ["draw"], ["size"], ["pool"]).filter(
        "size_before + size / 2 < remainder"
    )
    return checkpoint(
        sources.join(
            sampled.groupBy("pool").agg(F.max("draw").alias("last_draw")),
            "pool",
            "left",
        )
    )


def _with_copies(sampling_df: DataFrame, plan: DataFrame) -> DataFrame:
    plan_lookup = broadcast_if_small(
        plan.select("pool", "source_size", "target", "epochs", "last_draw")
    )
    extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    joined = skew_join(
        sampling_df.withColumn("pool", _source_key()), plan_lookup, "pool"
    )
    return joined.withColumn("copies", (col("epochs") + extra_copy).cast("int"))


def mix_decisions(
    docs: DataFrame,
    mixture: Mixture,
    sampling_cols: Sequence[Column] | None = None,
    *,
    key: str = "doc_id",
) -> DataFrame:
    """Return each row's sampling decision: ``key``, source, size, source_size, target, copies and taken (in words).

    ``sampling_cols`` defaults to ``sampling_columns(key=key)``. Null text has size 0, the null source is treated as a
    regular source, and sources with no words are not sampled. Rows with the same key and text share a draw, so they
    are sampled together as one document. Other columns are ignored, empty input gives an empty result, and the output
    is deterministic. Text is never truncated, so a very large document can make its source miss the target.
    """
    sampling_df = checkpoint(
        docs.select(col(key).alias("id"), *(sampling_cols or sampling_columns(key=key)))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    decisions = _with_copies(sampling_df, plan_mix(sampling_df, mixture))
    return decisions.select(
        col("id").alias(key),
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_words,
    )


def mix_documents(
    docs: DataFrame, mixture: Mixture, sampling_cols: Sequence[Column] | None = None
) -> DataFrame:
    """Return the mixed corpus: each row of ``docs``, with all columns, repeated as ``mix_decisions`` specifies.

    The text is scanned twice. It is not shuffled as long as the per-source table is small enough to broadcast.
    """
    sampling_cols = sampling_cols or sampling_columns()
    plan = plan_mix(checkpoint(docs.select(*sampling_cols)), mixture)
    decisions = _with_copies(
        docs.select(struct("*").alias("row"), *sampling_cols), plan
    )
    return decisions.select("row", explode(array_repeat(lit(True), "copies"))).select(
        "row.*"
    )
