"""Test conversation repair against an exhaustive search of edit sequences. All turns and faults are synthetic."""

import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricloom.llm.conversation_repair import repair_conversations
from metricloom.llm.edit_search import (
    FAULTS,
    NO_FAULT,
    Costs,
    find_min_cost_edits,
    apply_edits,
)
from metricloom.llm.jobs import conversation_repairs, repair_report
from tests.llm.chats import (
    EDGE_CASE_TURNS,
    group_by_conversation,
    find_min_cost_repair,
    reference_repair_report,
    generate_turns,
    make_turns_df,
)
from tests.llm.corpus import read_parquet_rows, add_conflicting_columns
from tests.support import assert_figures, assert_same_rows, only, get_query_plan

TURN_STRATEGY = st.tuples(
    st.sampled_from("suuaa?"), st.sampled_from([None, None, None, *FAULTS])
)
COSTS_STRATEGY = st.one_of(
    st.just(Costs()),
    st.builds(Costs, *(st.integers(min_cost, 6) for min_cost in (0, 0, 1, 0))),
)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(TURN_STRATEGY, max_size=40),
    COSTS_STRATEGY,
    st.sampled_from([1, 3, 16, 100]),
)
def test_search_finds_lexicographically_smallest_min_cost_audit(
    turns, costs, chunk_size
):
    initials = "".join(turn[0] for turn in turns)
    faults = "".join(FAULTS.get(turn[1], NO_FAULT) for turn in turns)
    cost, audit, messages = find_min_cost_repair(
        [(role, "", fault) for role, fault in turns], **vars(costs)
    )
    assert find_min_cost_edits(initials, faults, costs, chunk_size) == (audit, cost)
    assert [
        new_role or initials[index] for index, new_role in apply_edits(audit, initials)
    ] == [message[0][0] for message in messages]


def test_search_time_is_linear_in_turn_count():
    rng = random.Random(0)
    initials = "".join(rng.choices("sua", k=20_000))
    faults = "".join(rng.choices("----bdt", k=20_000))
    start_time = time.process_time()
    audit, _ = find_min_cost_edits(initials, faults)
    assert time.process_time() - start_time < 20
    assert re.fullmatch(
        "s?(ua)+",
        "".join(
            new_role or initials[index]
            for index, new_role in apply_edits(audit, initials)
        ),
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError):
        Costs(insert=0)


def test_repairs_conversation_with_multiple_faults(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 2, "user", "Why?"),
        (1, 4, "user", "Because it"),
        (1, 5, "assistant", " "),
        (1, 6, "user", "Thanks!"),
    ]
    row = only(repair_conversations(make_turns_df(spark, rows)).conversations)
    assert_figures(
        row,
        gaps=1,
        blank=1,
        duplicate=1,
        truncated=1,
        illegal=2,
        cost=15,
        audit="KKDDDR",
    )
    expected = [("system", "Be brief."), ("user", "Why?"), ("assistant", "Thanks!")]
    assert [
        (message["role"], message["text"]) for message in row["messages"]
    ] == expected


@pytest.mark.parametrize("turns_per_row", [4, 10_000])
def test_random_conversations_match_reference_for_any_turns_per_row(
    spark, spread_out, turns_per_row
):
    texts = [
        "",
        " \n",
        "cut of",
        *(f"Line {number}{'.!?'[number % 3]}" for number in range(30)),
    ]
    long_conversation = [
        (-1, turn, *row[2:]) for turn, row in enumerate(generate_turns(2, 20, 9, texts))
    ]
    rows = (
        generate_turns(1, 300, 9, texts)
        + long_conversation
        + [(-2, *row[1:]) for row in EDGE_CASE_TURNS]
    )
    repaired = repair_conversations(
        make_turns_df(spark, rows), turns_per_row=turns_per_row
    )
    assert_same_rows(
        repair_report(repaired), reference_repair_report(group_by_conversation(rows))
    )


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    rows = [*EDGE_CASE_TURNS, (8, 1, "user", "Tied."), (8, 1, "assistant", "Tied.")]
    known_conv_ids = [1, 99]
    turns = add_conflicting_columns(
        make_turns_df(spark, rows), "id", "copy", "turns", "cost", "repair"
    )
    repaired = repair_conversations(
        turns, spark.createDataFrame(zip(known_conv_ids), ["conv_id"])
    )
    assert_same_rows(
        repair_report(repaired),
        reference_repair_report(group_by_conversation(rows, known_conv_ids)),
    )


def test_empty_input_returns_empty_tables(spark):
    assert all(df.isEmpty() for df in repair_conversations(make_turns_df(spark, [])))


def test_repairs_sample_conversations_with_one_shuffle(spark, sample_data):
    rows = [
        tuple(row.values()) for row in read_parquet_rows(sample_data, "conversations")
    ]
    report = conversation_repairs(spark, sample_data)
    assert len(re.findall(r"\) Exchange", get_query_plan(report))) == 1
    assert_same_rows(report, reference_repair_report(group_by_conversation(rows)))
