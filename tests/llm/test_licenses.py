"""Test license scanning against a naive phrase search and hand-written notices."""

import re

import pytest

from metricloom.llm import jobs
from metricloom.llm.license_templates import Template
from metricloom.llm.licenses import scan_licenses
from tests.llm import corpus

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
GPL = "under the terms of the GNU General Public License as published by the Free Software Foundation, either version"
LABELLED_TEXTS = {
    "Released UNDER\nthe (MIT)_license; cc by nc, CC-BY-NC and Apache License, Version 2.0": "apache-2,cc-by-nc,mit",
    "cc cc by nc by nc": "cc-by-nc",
    "mit license": "",
    "under the mit licenses, thunder the mit license, apache license version 20, cc by\u00a0nc, cc by ncé": "",
    "This work is licensed under the GNU General Public License, version 3. All rights reserved.": (
        "all-rights-reserved,gpl-3"
    ),
    f"{GPL} 2 of the License": "gpl-2",
    f"{GPL.replace('as published by', 'as first made and published by')} 3 of that License": "gpl-3",
    f"{GPL} four of the License": "",
    "GNU General Public License cats dogs owls hens bees ants eels rats version 3": "",
}


def reference_license_report(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.fixture(scope="module")
def report(spark, sample_data, tmp_path_factory):
    texts = [
        *LABELLED_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
        *(doc["text"] for doc in corpus.read_parquet_rows(sample_data, "documents")),
    ]
    input_dir = tmp_path_factory.mktemp("licensed")
    corpus.write_table(
        input_dir, "documents", list(enumerate(texts)), doc_id="int64", text="string"
    )
    rows = jobs.license_report(spark, str(input_dir)).collect()
    assert len(rows) == len(texts)
    return {texts[row.doc_id]: row for row in rows}


def test_exact_matches_agree_with_naive_phrase_search(report):
    for text, row in report.items():
        assert row[1:6] == reference_license_report(text)
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.7 <= row.score <= 1 if row.labels else row.score == 0


@pytest.mark.parametrize("text", LABELLED_TEXTS)
def test_notice_must_match_key_phrases_and_most_template_words(report, text):
    assert report[text].labels == LABELLED_TEXTS[text]


def test_custom_template_with_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *corpus.make_edge_case_documents(),
        (99, "Note: for internal company use only.", None),
    ]
    df = corpus.add_conflicting_columns(
        corpus.documents(spark, rows), "licenses", "n_words", "word"
    )
    results = scan_licenses(
        df, [Template("private", "for {internal} {use only}")]
    ).collect()
    assert len(results) == len(rows) and all(row.word == "extra" for row in results)
    assert [(row.doc_id, *row.licenses[0]) for row in results if row.licenses] == [
        (99, 0, "private", 2, 5, 1.0)
    ]


def test_handles_empty_input_and_rejects_template_without_key_phrases(spark):
    assert scan_licenses(corpus.documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            corpus.documents(spark, []), [Template("loose", "no braces here")]
        )
