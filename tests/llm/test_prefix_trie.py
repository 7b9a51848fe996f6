"""Test the conversation prefix trie against a reference dictionary of all prefixes. All turns are synthetic."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from metricloom.llm.conversations import ChatColumns
from metricloom.llm.jobs import conversation_prefixes, trie_report
from metricloom.llm.prefix_trie import prefix_trie
from metricloom.llm.sparse_table import SparseTable
from tests.llm.chats import (
    EDGE_CASE_TURNS,
    group_by_conversation,
    reference_trie_report,
    generate_turns,
    make_turns_df,
)
from tests.llm.corpus import read_parquet_rows, add_conflicting_columns
from tests.support import assert_figures, assert_same_rows, collect_by_key, only


@given(st.lists(st.integers(0, 4), min_size=1, max_size=40), st.integers(0, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values))
    indices = np.arange(len(values))
    first, last = np.triu_indices(len(values))
    assert table.minimum(first, last).tolist() == [
        min(values[a : b + 1]) for a, b in zip(first, last)
    ]
    for start, left, right in zip(
        indices,
        table.reach_left(indices, threshold),
        table.reach_right(indices, threshold),
    ):
        assert left == min(
            a
            for a in range(start + 1)
            if min(values[a + 1 : start + 1], default=9) >= threshold
        )
        assert right == max(
            b
            for b in indices[start:]
            if min(values[start + 1 : b + 1], default=9) >= threshold
        )


def test_trie_matches_worked_example(spark):
    conversations = {
        1: ["Hi", "Hello", "Bye"],
        2: ["Hi", "Hello"],
        3: ["Hi", "Hey"],
        4: ["Yo"],
    }
    rows = [
        (key, turn, "user", text)
        for key, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = prefix_trie(make_turns_df(spark, rows))
    nodes = collect_by_key(trie.nodes, "conv_id", "depth")
    assert set(nodes) == {(1, 0), (1, 1), (1, 2), (1, 3), (3, 2), (4, 1)}
    assert_figures(
        nodes[1, 0],
        parent_conv_id=None,
        n_convs=4,
        n_children=2,
        n_leaves=3,
        saved_tokens=2 * 2 + 5,
    )
    assert_figures(
        nodes[1, 2],
        parent_conv_id=1,
        n_convs=2,
        n_children=1,
        n_leaves=1,
        saved_tokens=5,
    )
    assert_figures(
        nodes[3, 2],
        parent_conv_id=1,
        n_convs=1,
        n_children=0,
        n_leaves=1,
        saved_tokens=0,
    )
    endings = {
        node: row["conv_ids"]
        for node, row in collect_by_key(trie.endings, "conv_id", "depth").items()
    }
    assert endings == {(1, 3): [1], (1, 2): [2], (3, 2): [3], (4, 1): [4]}


@pytest.mark.parametrize(
    ("block_turns", "segment_turns"), [(1, 100), (23, 2), (10**6, 1)]
)
def test_trie_matches_reference_for_any_block_and_segment_size(
    spark, spread_out, block_turns, segment_turns
):
    rows = generate_turns(block_turns, 200, 5, ["", "é?", "Yes."])
    conv_ids = [-1, -2, 5_000]
    empty_convs_df = spark.createDataFrame(zip(conv_ids), ["conv_id"])
    trie = prefix_trie(
        make_turns_df(spark, rows),
        empty_convs_df,
        block_turns=block_turns,
        segment_turns=segment_turns,
    )
    assert_same_rows(
        trie_report(trie), reference_trie_report(group_by_conversation(rows, conv_ids))
    )


def test_duplicates_and_long_conversation_are_split_across_blocks(spark):
    duplicates = [
        (key, turn, "user", "Again.")
        for key in range(10_000, 13_000)
        for turn in range(2)
    ]
    rows = (
        duplicates
        + generate_turns(0, 300, 4, ["Again.", "No."])
        + [(-1, turn, "user", "Again.") for turn in range(900)]
    )
    trie = prefix_trie(make_turns_df(spark, rows), block_turns=300, segment_turns=64)
    assert trie.endings.agg(F.max(size("conv_ids"))).first()[0] <= 100
    assert_same_rows(
        trie_report(trie), reference_trie_report(group_by_conversation(rows))
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    turns_df = add_conflicting_columns(
        make_turns_df(spark, EDGE_CASE_TURNS), "id", "path", "depth", "block", "n"
    )
    assert_same_rows(
        trie_report(prefix_trie(turns_df)),
        reference_trie_report(group_by_conversation(EDGE_CASE_TURNS)),
    )


def test_tied_turns_sort_deterministically_with_custom_column_names(spark):
    rows = [
        (1, 0, "user", "A."),
        (1, 0, "user", "B."),
        (2, 0, "user", "B."),
        (2, 0, "user", "A."),
    ]
    names = ("chat", "step", "speaker", "words")
    nodes_df = prefix_trie(
        make_turns_df(spark, rows).toDF(*names), columns=ChatColumns(*names)
    ).nodes
    assert {
        depth: row["n_convs"]
        for depth, row in collect_by_key(nodes_df, "depth").items()
    } == {0: 2, 1: 2, 2: 2}


def test_handles_empty_input(spark):
    empty_df = make_turns_df(spark, [])
    assert trie_report(prefix_trie(empty_df)).isEmpty()
    root = only(prefix_trie(empty_df, spark.range(3, 6).toDF("conv_id")).nodes)
    assert_figures(
        root, conv_id=3, depth=0, n_convs=3, n_children=0, n_leaves=1, saved_tokens=0
    )


def test_job_matches_reference_on_sample_conversations(spark, sample_data):
    rows = [
        tuple(row.values()) for row in read_parquet_rows(sample_data, "conversations")
    ]
    assert_same_rows(
        conversation_prefixes(spark, sample_data),
        reference_trie_report(group_by_conversation(rows)),
    )
