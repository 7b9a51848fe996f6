"""Tests for the quality and toxicity classifiers: held-out accuracy, exact counts and edge cases."""

import random
import re
import string
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from metricloom.llm import jobs, ngrams
from metricloom.llm.frames import read_corpus_table
from metricloom.llm.ngrams import NgramBag, Words
from metricloom.llm.quality_filter import (
    NgramModel,
    fit_ngram_model,
    judge_quality,
    platt_scaling,
    train_ngram_model,
)
from metricloom.llm.rule_ensemble import (
    fit_rules,
    lasso_logistic,
    score_quality,
    train_rule_ensemble,
)
from metricloom.llm.text_statistics import text_statistics
from metricloom.llm.toxicity import (
    SubwordModel,
    drop_toxic,
    fit_subword_model,
    score_toxicity,
    train_toxicity_model,
)
from metricloom.llm.training import (
    Examples,
    collect_examples,
    sample_labelled_docs,
    sigmoid,
)
from metricloom.sources.tables import literal_table
from tests.llm import corpus
from tests.support import get_query_plan

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
CLASSIFIERS = {
    "quality_score": (train_rule_ensemble, score_quality),
    "probability": (train_ngram_model, judge_quality),
    "toxicity": (train_toxicity_model, score_toxicity),
}


def reference_counts(text):
    words = corpus.WORD_PATTERN.findall(text or "")
    lines = [
        line for line in (text or "").split("\n") if corpus.WORD_PATTERN.search(line)
    ]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_statistics(text: str) -> list[float]:
    words = corpus.WORD_PATTERN.findall(text)
    num_lines = text.count("\n") + 1
    num_words, num_chars, num_symbols, num_duplicate_lines, num_repeated_words = (
        reference_counts(text)
    )
    num_short_words = sum(len(word) <= 3 for word in words)
    num_adjacent_repeats = sum(a == b for a, b in zip(words, words[1:]))
    per_word = [
        count / max(num_words, 1)
        for count in (
            num_chars,
            num_short_words,
            num_adjacent_repeats,
            num_repeated_words,
        )
    ]
    char_class_counts = [
        num_symbols,
        *(
            len(re.findall(pattern, text))
            for pattern in ("[A-Z]", "[0-9]", "[.,;:]", "[!?]")
        ),
    ]
    per_character = [count / max(num_chars, 1) for count in char_class_counts]
    return [
        num_words,
        per_word[0],
        num_words / num_lines,
        *per_word[1:],
        num_duplicate_lines / num_lines,
        *per_character,
    ]


def reference_ngram_buckets(words: list[str], sizes, word_pairs: bool) -> list[int]:
    """Return the hash bucket of each n-gram in ``words``, hashing one n-gram at a time."""
    multiplier_1 = 0x9E3779B97F4A7C15
    multiplier_2 = 0xBF58476D1CE4E5B9

    def mix_hash(value: int) -> int:
        value = value * multiplier_1 % 2**64
        return (value ^ value >> 32) * multiplier_2 % 2**64

    encoded_words = [
        [ord(character) + 1 for character in f"<{word}>"] for word in words
    ]
    hashes = [
        sum(mix_hash(code | position << 32) for position, code in enumerate(word))
        for word in encoded_words
    ]
    hashes += [mix_hash(a) + b for a, b in zip(hashes, hashes[1:]) if word_pairs]
    char_ngrams = (
        word[i : i + size]
        for word in encoded_words
        for size in sizes
        for i in range(len(word) - size + 1)
    )
    hashes += [
        sum(
            code * multiplier_1**position
            for position, code in enumerate(reversed(ngram))
        )
        for ngram in char_ngrams
    ]
    return [mix_hash(value) >> 46 for value in hashes]


def compute_recall_per_class(predictions: dict, folder: str, label: str) -> list[float]:
    """Return the recall for class 0 and class 1."""
    true_labels = {
        row["doc_id"]: row[label] for row in corpus.read_parquet_rows(folder, "labels")
    }
    pairs = [
        (true_labels[doc_id], predictions[doc_id])
        for doc_id in true_labels.keys() & predictions.keys()
    ]
    return [
        np.mean(
            [
                predicted == actual
                for actual, predicted in pairs
                if actual == target_class
            ]
        )
        for target_class in (0, 1)
    ]


@pytest.mark.parametrize(
    "job, label, folds, fold, least_rates",
    [
        (jobs.quality_scores, "quality", 3, 1, (0.8, 0.98)),
        (jobs.toxicity_scores, "toxic", 5, 0, (0.98, 0.85)),
    ],
)
def test_predicts_held_out_labels(
    spark, large_data, job, label, folds, fold, least_rates
):
    scores = job(spark, large_data)
    rows = scores.collect()
    assert len(rows) == 10_000 and "Exchange" not in get_query_plan(scores)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    recalls = compute_recall_per_class(
        {row.doc_id: row.predicted for row in rows if row.held_out}, large_data, label
    )
    assert recalls[0] >= least_rates[0] and recalls[1] >= least_rates[1]


@pytest.mark.parametrize(
    "job, folds, fold", [(jobs.quality_scores, 3, 1), (jobs.toxicity_scores, 5, 0)]
)
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, tiny_data, tmp_path, job, folds, fold
):
    labels_by_id = {
        row["doc_id"]: row for row in corpus.read_parquet_rows(tiny_data, "labels")
    }
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
        for doc_id in labels_by_id
    }
    labels = [
        (doc_id, row["quality"] ^ held_out[doc_id], row["toxic"] ^ held_out[doc_id])
        for doc_id, row in labels_by_id.items()
    ]
    docs = [
        (row["doc_id"], row["text"])
        for row in reversed(corpus.read_parquet_rows(tiny_data, "documents"))
    ]
    corpus.write_table(
        tmp_path, "labels", labels, doc_id="int64", quality="int32", toxic="int32"
    )
    corpus.write_table(tmp_path, "documents", docs, doc_id="int64", text="string")
    assert sorted(job(spark, str(tmp_path)).collect()) == sorted(
        job(spark, tiny_data).collect()
    )


def test_ngram_model_is_accurate_and_calibrated_on_unseen_documents(spark, large_data):
    docs, labels = (
        read_corpus_table(spark, large_data, name) for name in ("documents", "labels")
    )
    model = train_ngram_model(docs, labels.filter("doc_id % 2 = 0"))
    rows = (
        judge_quality(docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model)
        .filter("NOT base_failed")
        .collect()
    )
    negative_recall, positive_recall = compute_recall_per_class(
        {row.doc_id: row.kept for row in rows}, large_data, "quality"
    )
    assert negative_recall >= 0.8 and positive_recall >= 0.99
    assert np.mean([row.probability for row in rows]) == pytest.approx(
        np.mean([row.quality for row in rows]), abs=0.03
    )


def test_quality_counts_match_reference(spark, tiny_data, tmp_path):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words[:13] * 2 + unique_words[20:46],
        unique_words[:13] * 2 + unique_words[20:45],
    ]
    texts = [
        doc["text"]
        for doc in sorted(
            corpus.read_parquet_rows(tiny_data, "documents"),
            key=lambda doc: doc["doc_id"],
        )
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "a b",
        "c a b",
        "c",
        "a a a a",
        "a b c a b c d a b",
    ]
    corpus.write_table(
        tmp_path, "documents", list(enumerate(texts)), doc_id="int64", text="string"
    )
    labels = [
        (row["doc_id"], row["quality"])
        for row in corpus.read_parquet_rows(tiny_data, "labels")
    ]
    corpus.write_table(tmp_path, "labels", labels, doc_id="int64", quality="int32")
    rows = jobs.quality_verdicts(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row[1:6] == reference_counts(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.probability >= 0.5)


def test_ngram_bag_counts_ngrams_and_spread_is_transpose_of_means():
    bag = NgramBag(
        Words.of(pa.array(["añb c", "", "c c c"])), (3, 4), 10, word_pairs=True
    )
    assert bag.sizes.tolist() == [(1 + 3 + 2) + (1 + 1) + 1, 1, 3 * (1 + 1) + 2]
    per_bucket = np.random.default_rng(0).normal(size=2**10)
    per_text = np.array([1.0, 2.0, -3.0])
    assert bag.means(per_bucket) @ per_text == pytest.approx(
        per_bucket @ bag.spread(per_text)
    )


def test_text_statistics_match_reference(spark, tiny_data):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(doc["text"] for doc in corpus.read_parquet_rows(tiny_data, "documents")),
    ]
    for text, actual in (
        corpus.documents(spark, texts).select("text", text_statistics()).collect()
    ):
        assert list(actual) == pytest.approx(reference_statistics(text or ""))


@pytest.mark.parametrize("characters_at_once", [1, 7, 2**20])
def test_ngram_scores_match_reference_for_any_chunk_size(
    monkeypatch, characters_at_once
):
    monkeypatch.setattr(ngrams, "CHARACTERS_AT_ONCE", characters_at_once)
    rng = np.random.default_rng(0)
    texts = [
        "One, TWO three!",
        "naïve 😀 -- x",
        "long" * 40,
        corpus.generate_prose(0, 30),
    ]
    quality_model = NgramModel(rng.normal(0, 9, 2**18), 0.2, 0.7, -0.1)
    toxicity_model = SubwordModel(
        rng.normal(0, 9, (2**18, 4)), rng.normal(size=(4, 2)), rng.normal(size=2)
    )
    scores = quality_model.probabilities(
        Words.of(pa.array(texts))
    ), toxicity_model.probabilities(pa.array(texts))
    for words, quality_score, toxicity_score in zip(
        map(corpus.WORD_PATTERN.findall, texts), *scores
    ):
        margin = (
            quality_model.weights[
                reference_ngram_buckets(words, (2, 3, 4), True)
            ].mean()
            + 0.2
        )
        assert quality_score == pytest.approx(1 / (1 + np.exp(0.1 - 0.7 * margin)))
        normalized_words = [word.strip(string.punctuation).lower() for word in words]
        mean_vector = toxicity_model.embeddings[
            reference_ngram_buckets(normalized_words, (3, 4, 5, 6), False)
        ].mean(axis=0)
        exp_logits = np.exp(mean_vector @ toxicity_model.output + toxicity_model.bias)
        assert toxicity_score == pytest.approx(exp_logits[1] / exp_logits.sum())


def test_memory_is_bounded_for_very_long_word():
    words = Words.of(pa.array([np.random.default_rng(0).bytes(10_000_000).hex()]))
    tracemalloc.start()
    mean = NgramBag(words, (3, 4, 5, 6), 18).means(np.ones(2**18))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert mean == pytest.approx([1]) and peak_bytes < 200e6


@pytest.mark.parametrize("bad_examples", [3, 14, 15])
def test_ngram_model_is_calibrated_on_small_training_set(bad_examples):
    labels = (np.arange(40) >= bad_examples).astype(float)
    texts = [
        corpus.generate_prose(i, 30) if label else corpus.generate_prose(i, 30).upper()
        for i, label in enumerate(labels)
    ]
    model = fit_ngram_model(Examples(pa.array(texts), labels))
    probabilities = model.probabilities(
        Words.of(
            pa.array(
                [corpus.generate_prose(99, 30).upper(), corpus.generate_prose(99, 30)]
            )
        )
    )
    assert probabilities == pytest.approx(
        [1 / (bad_examples + 2), 1 - 1 / (42 - bad_examples)], abs=0.1
    )
    assert 0.01 < probabilities[0] and model.scale != 1


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 20_000)
    labels = rng.random(20_000) < sigmoid(0.3 * margins - 1)
    assert platt_scaling(margins, labels) == pytest.approx((0.3, -1), abs=0.05)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design_matrix = rng.random((2_000, 12)) < 0.4
    labels = (
        rng.random(2_000)
        < sigmoid(3.0 * design_matrix[:, 0] - 2.0 * design_matrix[:, 1])
    ).astype(float)
    intercept, weights = lasso_logistic(design_matrix, labels, 0.02)
    gradient = (
        (sigmoid(design_matrix @ weights + intercept) - labels) @ design_matrix / 2_000
    )
    assert (
        np.flatnonzero(weights).tolist() == [0, 1]
        and np.abs(gradient[2:]).max() <= 0.02
    )
    assert gradient[:2] == pytest.approx([-0.02, 0.02], abs=1e-4)


def test_rule_ensemble_is_sparse_and_ranks_true_conjunction_first(spark):
    rng = np.random.default_rng(0)
    statistics = {name: rng.random(2_000) for name in "abcd"}
    model = fit_rules(
        statistics,
        ((statistics["a"] > 0.6) & (statistics["b"] <= 0.5)).astype(float),
        penalty=0.01,
    )
    assert len(model.weights) <= 8 and {"a", "b"} <= set(
        str(model).splitlines()[1].split()
    )
    points = spark.sql(
        "SELECT struct(*) AS point FROM VALUES (.8, .2, .5, .5), (.8, .7, .5, .5) AS points(a, b, c, d)"
    )
    assert [
        round(row[0])
        for row in points.select(model.probability(points["point"])).collect()
    ] == [1, 0]


def test_subword_model_generalizes_to_misspelled_insults():
    # The insults are made up for the test.
    rng = random.Random(0)
    labels = np.arange(300) % 5 == 0
    insults = [
        " ".join(rng.choices(["grumblewort", "snarfpudding"], k=2 * label))
        for label in labels
    ]
    texts = [
        f"{corpus.generate_prose(i, 60)} {insult}" for i, insult in enumerate(insults)
    ]
    model = fit_subword_model(Examples(pa.array(texts), labels.astype(float)))
    unseen_texts = [
        f"{corpus.generate_prose(999, 40)} {suffix}"
        for suffix in ("GRUMBLEW0RT!! snarfpuddding", "grumbleworts", "")
    ]
    assert (model.probabilities(pa.array(unseen_texts)) >= 0.5).tolist() == [
        True,
        True,
        False,
    ]
    assert model.embeddings.any()


def test_training_sample_respects_limits_and_excludes_invalid_labels(spark):
    docs = corpus.documents(
        spark, [*(f"text {i:03}" for i in range(100)), "x" * 999, (7, "text 007", "a")]
    )
    label_rows = [
        *((i, i % 2, 0) for i in range(5, 101)),
        (0, None, 0),
        (1, 7, 0),
        (5, 0, 0),
        (None, 1, 0),
        (500, 1, 0),
    ]
    labels = literal_table(spark, label_rows, LABEL_SCHEMA)
    all_examples = collect_examples(
        sample_labelled_docs(docs, labels, "quality", 500), 500, 900
    )
    actual = sorted(zip(all_examples.texts.to_pylist(), all_examples.labels))
    assert actual == [(f"text {i:03}", i % 2) for i in range(6, 100)]
    assert (
        len(
            collect_examples(
                sample_labelled_docs(docs, labels, "quality", 20), 20, 9_000
            ).labels
        )
        == 20
    )


@pytest.mark.parametrize("score", CLASSIFIERS)
@pytest.mark.parametrize(
    "marks",
    [[], [(3, 1, 1), (4, None, None)], [(i, i % 2, i % 2) for i in (0, 1, 3, 4, 50)]],
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, score, marks):
    (train, predict), rows = CLASSIFIERS[score], corpus.make_edge_case_documents()
    docs = corpus.add_conflicting_columns(
        corpus.documents(spark, rows), score, "id", "label", "draw", "toxic"
    )
    model = train(docs, literal_table(spark, marks, LABEL_SCHEMA))
    scored_rows = predict(docs, model).collect()
    assert Counter(row[:3] for row in scored_rows) == Counter(rows)
    assert all(0 <= row[score] <= 1 and row.label == "extra" for row in scored_rows)
    assert len({(row.text or "", row[score]) for row in scored_rows}) == len(
        {text or "" for _, text, _ in rows}
    )


@pytest.mark.parametrize("score", CLASSIFIERS)
def test_empty_input_returns_no_rows(spark, score):
    (train, predict), docs = CLASSIFIERS[score], corpus.documents(spark, [])
    assert (
        predict(
            docs, train(docs, literal_table(spark, [(1, 1, 1)], LABEL_SCHEMA))
        ).collect()
        == []
    )


def test_drop_toxic_keeps_all_rows_without_training_examples(spark):
    model = fit_subword_model(Examples(pa.array([], pa.string()), np.zeros(0)))
    assert drop_toxic(corpus.documents(spark, ["some text", None]), model).count() == 2
