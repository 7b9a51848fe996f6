"""Test how each corpus pipeline stage transforms the output of the previous stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.test_mixing import reference_mix_targets
from tests.llm.test_simhash import find_close_pairs, reference_fingerprint
from tests.support import assert_same_rows


def run_stages(spark, input_dir, output_dir) -> dict[str, list[dict]]:
    pieces_df = corpus_pipeline.run(spark, str(input_dir), str(output_dir))
    outputs = {
        name: pq.read_table(output_dir / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES
    }
    assert pieces_df.count() == len(outputs["packing"])
    return {"documents": corpus.read_parquet_rows(input_dir, "documents"), **outputs}


@pytest.fixture(scope="module")
def stages(spark, sample_data, tmp_path_factory):
    return run_stages(spark, sample_data, tmp_path_factory.mktemp("stages"))


def test_all_stages_except_packing_preserve_document_columns(stages):
    assert (
        len({tuple(rows[0]) for name, rows in stages.items() if name != "packing"}) == 1
    )


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(stages, sample_data):
    retained_ids = {doc["doc_id"] for doc in stages["toxicity"]}
    outcomes = Counter(
        (row["toxic"], row["doc_id"] in retained_ids)
        for row in corpus.read_parquet_rows(sample_data, "labels")
    )
    assert (
        outcomes[1, False] >= 5 * outcomes[1, True]
        and outcomes[0, True] >= 50 * outcomes[0, False]
    )


def test_near_dedup_keeps_first_document_per_cluster(stages):
    ids = [doc["doc_id"] for doc in stages["toxicity"]]
    pairs = find_close_pairs(
        [reference_fingerprint(doc["text"]) for doc in stages["toxicity"]], 4
    )
    canonical_ids = set(
        corpus.reference_connected_components(
            ids, [(ids[a], ids[b]) for a, b in pairs]
        ).values()
    )
    assert (
        sorted(doc["doc_id"] for doc in stages["simhash_near_dedup"])
        == sorted(canonical_ids)
        != sorted(ids)
    )


def test_mixing_approximates_targets_and_packing_keeps_upsampled_copies(stages):
    sizes, sampled_sizes = Counter(), Counter()
    for totals, name in ((sizes, "secret_scan"), (sampled_sizes, "source_mixing")):
        for doc in stages[name]:
            totals[doc["source"]] += len(corpus.WORD_PATTERN.findall(doc["text"]))
    for source, target in reference_mix_targets(sizes).items():
        doc_sizes = (
            len(corpus.WORD_PATTERN.findall(doc["text"]))
            for doc in stages["secret_scan"]
            if doc["source"] == source
        )
        assert abs(sampled_sizes[source] - target) <= max(doc_sizes) / 2
    first_pieces = [piece for piece in stages["packing"] if piece["start"] == 0]
    assert sorted(piece["doc_id"] for piece in first_pieces) == sorted(
        doc["doc_id"] for doc in stages["source_mixing"]
    )
    assert sum(piece["length"] for piece in stages["packing"]) == sum(
        piece["doc_tokens"] for piece in first_pieces
    )


def test_each_document_copy_has_unique_number_and_contiguous_pieces(stages):
    copy_counts = Counter(doc["doc_id"] for doc in stages["source_mixing"])
    packed_lengths = Counter()
    for piece in sorted(stages["packing"], key=lambda piece: piece["start"]):
        assert piece["start"] == packed_lengths[piece["doc_id"], piece["copy"]]
        packed_lengths[piece["doc_id"], piece["copy"]] += piece["length"]
    assert set(packed_lengths) == {
        (doc_id, i + 1) for doc_id, count in copy_counts.items() for i in range(count)
    }


def test_resumes_after_failure_and_reruns_when_input_changes(
    spark, tmp_path, monkeypatch
):
    def instrument_stage(name: str, stage):
        def run(*args):
            stage_calls.append(name)
            return stage(*args).filter(
                "raise_error('stopped') IS NULL" if len(stage_calls) == 4 else "true"
            )

        return name, run

    stage_calls = []
    names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    # This also runs the edge-case rows through a trained model. The toxic word is made up for the test.
    rows = [
        (100 + i, corpus.generate_prose(i, 30) + " snarfpudding" * 3 * (i % 2), "a")
        for i in range(20)
    ]
    corpus.write_table(
        tmp_path,
        "labels",
        [(doc_id, doc_id % 2) for doc_id, _, _ in rows],
        doc_id="int64",
        toxic="int32",
    )
    schema = {"doc_id": "int64", "text": "string", "source": "string"}
    corpus.write_table(
        tmp_path, "documents", rows + corpus.make_edge_case_documents(), **schema
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    resumed = run_stages(spark, tmp_path, tmp_path / "stages")
    assert stage_calls == names[:4] + names[3:] and not any(
        "snarf" in (doc["text"] or "") for doc in resumed["toxicity"]
    )
    corpus.write_table(
        tmp_path, "documents", rows + corpus.make_edge_case_documents(), **schema
    )
    assert_same_rows(
        run_stages(spark, tmp_path, tmp_path / "stages")["packing"], resumed["packing"]
    )
    assert stage_calls[6:] == names


@pytest.mark.parametrize(
    "rows, distinct",
    [(corpus.make_edge_case_documents(), 13), ([], 0)],
    ids=["odd", "empty"],
)
def test_handles_edge_case_and_empty_corpora(spark, tmp_path, rows, distinct):
    schema = {
        "doc_id": "int64",
        "text": "string",
        "source": "string",
        "n_chars": "int64",
        "row": "int32",
        "id": "int32",
    }
    corpus.write_table(tmp_path, "documents", rows, **schema)
    corpus.write_table(tmp_path, "labels", [], doc_id="int64", toxic="int32")
    outputs = run_stages(spark, tmp_path, tmp_path / "stages")
    assert (
        len(outputs["toxicity"]) == len(rows)
        and len(outputs["secret_scan"]) == distinct
    )
    assert all(list(doc) == list(schema) for doc in outputs["source_mixing"])
    assert sum(piece["start"] == 0 for piece in outputs["packing"]) == len(
        outputs["source_mixing"]
    )
