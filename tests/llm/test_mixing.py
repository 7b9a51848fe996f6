"""Test source mixing against a reference that iteratively redistributes the budget and sorts each source."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from metricloom.llm import jobs
from metricloom.llm.frames import read_corpus_table
from metricloom.llm.mixing import (
    Mixture,
    mix_decisions,
    mix_documents,
    sampling_columns,
)
from tests.llm import corpus
from tests.support import get_query_plan


def reference_mix_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sources)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sources if name not in capped
        )
        targets = {name: capped.get(name, scale * weights[name]) for name in sources}
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in sources
                if targets[name] > 3 * sizes[name]
            }
        ):
            return targets
        capped |= newly_capped


def test_job_samples_full_epochs_then_lowest_random_draws(spark, sample_data):
    mix_df = jobs.source_mix(spark, sample_data)
    rows_by_id = {row.doc_id: row for row in mix_df.collect()}
    assert not re.search("Python|Arrow|Pandas", get_query_plan(mix_df))
    docs_df = read_corpus_table(spark, sample_data, "documents")
    docs_by_source = defaultdict(list)
    for row in docs_df.select("doc_id", "text", *sampling_columns()).collect():
        docs_by_source[row.source].append(
            (row.draw, row.doc_id, len(corpus.WORD_PATTERN.findall(row.text)))
        )
    sizes = {
        source: sum(size for _, _, size in docs)
        for source, docs in docs_by_source.items()
    }
    for source, target in reference_mix_targets(sizes).items():
        epochs, remainder = divmod(target, sizes[source])
        for _, doc_id, size in sorted(docs_by_source[source]):
            sampled_size = size * (epochs + (size / 2 < remainder))
            assert rows_by_id.pop(doc_id)[1:5] == (
                size,
                sizes[source],
                pytest.approx(target),
                sampled_size,
            )
            remainder -= size
    assert not rows_by_id


def test_caps_small_sources_at_three_epochs_and_applies_decisions_to_edge_case_rows(
    spark,
):
    sources = ["", "B", "Z", "é", "\uffff", "😀", "silent"]
    rows = [
        (100 + i, corpus.generate_prose(i, 40 * (i % 7) ** 2 % 1_440), sources[i % 7])
        for i in range(70)
    ]
    rows += corpus.make_edge_case_documents()
    df = corpus.add_conflicting_columns(
        corpus.documents(spark, rows), "size", "row", "draw", "pool", "copies"
    )
    decisions = mix_decisions(df, jobs.MIXTURE).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(corpus.WORD_PATTERN.findall(text or ""))
    for row in decisions:
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_mix_targets(sizes)
    assert len(decisions) == len(rows) and max(row.copies for row in decisions) == 3
    assert {row.source: row.target for row in decisions} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )

    mixed_df = mix_documents(df.repartition(5), jobs.MIXTURE)
    assert mixed_df.columns == df.columns
    expected = Counter(
        (row.doc_id, row.source) for row in decisions for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in mixed_df.collect()) == expected


def test_sampling_respects_source_weights_and_prefers_high_quality_documents(spark):
    df = corpus.documents(
        spark, [(i, "one two", ["web", None, "spam"][i % 3]) for i in range(6_000)]
    )
    sampling_cols = sampling_columns(
        quality=when(col("doc_id") % 2 == 0, 4).otherwise(1)
    )
    sampled = (
        mix_decisions(df, Mixture({"web": 2, None: 1}, budget=0.05), sampling_cols)
        .where("copies > 0")
        .collect()
    )
    assert Counter(row.source for row in sampled) == {"web": 200, None: 100}
    assert sum(row.doc_id % 2 == 0 for row in sampled) / 300 == pytest.approx(
        0.79, abs=0.07
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_documents(corpus.documents(spark, []), jobs.MIXTURE).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        Mixture({"web": -1})
