"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from metricloom.llm import jobs
from metricloom.llm.anchors import CoveringCode, hamming_links
from metricloom.llm.components import connected_components
from metricloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from metricloom.sources.tables import literal_table
from tests.llm import corpus


def reference_fingerprint(text):
    words = corpus.WORD_PATTERN.findall(corpus.ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    ).tolist()


def flip_random_bits(rng, value, num_bits, positions=range(63)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))


@pytest.mark.parametrize("width", [4, 7, 12, 16, 21, 22])
def test_every_word_has_an_anchor_within_one_bit(width):
    assert all(
        flips[0].bit_count() <= 1 for flips in CoveringCode(width).flips_to_anchors(2)
    )


@pytest.mark.parametrize(
    "distance, tile_rows", [(4, 10**6), (4, 400), (0, 10**6), (2, 10**6), (7, 10**6)]
)
def test_hamming_links_produce_same_components_as_brute_force(
    spark, distance, tile_rows
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(150)]
    sparse = [
        flip_random_bits(rng, centre, rng.randint(1, distance + 2))
        for centre in centres
        for _ in range(4)
    ]
    dense = [
        flip_random_bits(rng, centres[0], rng.randint(1, 5), range(0, 63, 3))
        for _ in range(700)
    ]
    same_anchor = [rng.getrandbits(42) << 21 for _ in range(600)]
    neighbours = [
        flip_random_bits(
            rng, flip_random_bits(rng, value, 2, range(21, 42)), 2, range(42, 63)
        )
        for value in same_anchor[:200]
    ]
    fingerprints = sorted(
        {
            *centres,
            *sparse,
            *dense,
            *same_anchor,
            *neighbours,
            0,
            -1,
            -(2**63),
            2**63 - 1,
        }
    )
    fingerprints_df = literal_table(spark, zip(fingerprints), "fingerprint long")
    edges = [
        tuple(edge)
        for edge in hamming_links(fingerprints_df, distance, tile_rows).collect()
    ]
    expected = [
        (fingerprints[a], fingerprints[b])
        for a, b in find_close_pairs(fingerprints, distance)
    ]
    assert corpus.reference_connected_components(
        fingerprints, edges
    ) == corpus.reference_connected_components(fingerprints, expected)


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 901),
        (901, 900),
    ]
    components_df = connected_components(
        literal_table(spark, edges, "left long, right long"), links_per_task=100
    )
    assert dict(components_df.collect()) == corpus.reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_job_matches_brute_force_on_sample_corpus(spark, sample_data):
    docs = corpus.read_parquet_rows(sample_data, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    component_ids = corpus.reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in find_close_pairs(fingerprints, 4)]
    )
    actual = (
        jobs.simhash_groups(spark, sample_data)
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    )
    assert len(set(component_ids.values())) < len(set(fingerprints))


def test_edge_case_fingerprints_match_reference_and_blank_texts_form_one_group(spark):
    rows = corpus.make_edge_case_documents()
    actual = near_duplicate_groups(
        corpus.add_conflicting_columns(corpus.documents(spark, rows), "id", "leads")
    ).collect()
    expected = Counter(
        (doc_id, reference_fingerprint(text)) for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row.fingerprint % 2**64) for row in actual) == expected
    assert {row.doc_id for row in actual if row.component_id == 0} == {0, 1, 2, None}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = corpus.generate_prose(7, 3_000)
    rows = [
        *corpus.make_edge_case_documents(),
        (61, long_text + " more", "a"),
        (60, long_text, "b"),
        (62, long_text, None),
    ]
    docs_df = corpus.add_conflicting_columns(
        corpus.documents(spark, rows), "id", "row", "fingerprint", "_right_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, *range(3, 11), 50, 51, 51, None, 60]
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(corpus.documents(spark, [])).collect() == []
