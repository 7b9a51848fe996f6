"""Detect faults in chat transcripts and repair each into alternating user and assistant turns at minimum cost."""

from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    get,
    isnotnull,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    right,
    row_number,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    try_subtract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from metricloom.llm.conversations import ChatColumns
from metricloom.llm.edit_search import (
    FAULTS,
    NO_FAULT,
    Costs,
    find_min_cost_edits,
    apply_edits,
)
from metricloom.llm.frames import checkpoint
from metricloom.operators.joins import broadcast_if_small
from metricloom.operators.ordering import running_totals
from metricloom.session import pickle_module_by_value
from metricloom.sources.tables import literal_table

pickle_module_by_value(__name__)

ROLES = {"s": "system", "u": "user", "a": "assistant"}
SENTENCE_ENDS = (".", "!", "?")
TURNS_PER_ROW = 10_000

_TURN_ORDER = ("turn", "role", "text", "copy")
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_INVALID_ROLE_TRANSITION = "(?!su|ua|au).(?=.)"


class Repairs(NamedTuple):
    """Repair results. ``conversations`` has one row per conversation, with null messages if it is too long for a row.

    Those messages are stored in ``long_turns`` instead, one per row, with the key, ``position``, role and text.
    """

    conversations: DataFrame
    long_turns: DataFrame


def _fault_code() -> Column:
    """Return the code of a turn's first fault. ``copy`` is the row number per conversation, role and text."""
    last_character = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    return (
        when(last_character == "", FAULTS["blank"])
        .when(col("copy") > 1, FAULTS["duplicate"])
        .when(~last_character.isin(*SENTENCE_ENDS), FAULTS["truncated"])
        .otherwise(NO_FAULT)
    )


def _turn_code_columns() -> dict[str, Column]:
    initial = left("role", lit(1))
    return {
        "initials": when(initial.isin(*ROLES), initial).otherwise("?"),
        "faults": _fault_code(),
    }


def _count_gaps(min_turn: Column, max_turn: Column, n_distinct: Column) -> Column:
    return (
        when(n_distinct > 0, try_subtract(max_turn, min_turn) - (n_distinct - 1))
        .otherwise(0)
        .alias("gaps")
    )


def _diagnose_conversations(turns: DataFrame) -> DataFrame:
    """Return one row per conversation: sorted ``turns``, plus ``initials`` and ``faults`` with one letter per turn."""
    occurrence = row_number().over(
        Window.partitionBy("id", "role", "text").orderBy("turn")
    )
    turn = when(isnotnull("role"), struct(*_TURN_ORDER, *_turn_code_columns()))
    # Repartition by conversation so the window and the aggregation share one shuffle.
    coded_turns = (
        turns.repartition("id")
        .withColumn("copy", occurrence)
        .withColumns(_turn_code_columns())
    )
    turn_numbers = array_distinct(array_compact("turns.turn"))
    return (
        coded_turns.groupBy("id")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            "*",
            _count_gaps(
                array_min(turn_numbers), array_max(turn_numbers), size(turn_numbers)
            ),
        )
        .withColumns(
            {name: array_join(f"turns.{name}", "") for name in _turn_code_columns()}
        )
    )


def _with_turn_positions(df: DataFrame) -> DataFrame:
    """Add each turn's codes and position (``place``), using sorts that distribute a conversation across tasks."""
    turns = df.where("role IS NOT NULL").withColumns(
        {"n": lit(1), "tie_break": monotonically_increasing_id()}
    )
    occurrences = running_totals(
        turns, ["turn", "tie_break"], ["n"], ["id", "role", "text"]
    )
    numbered = occurrences.selectExpr(
        "id", "turn", "role", "text", "n_before + 1 AS copy", "n"
    )
    indexed_turns = running_totals(
        numbered, _TURN_ORDER, ["n"], ["id"]
    ).withColumnRenamed("n_before", "place")
    return checkpoint(indexed_turns.withColumns(_turn_code_columns()))


def _diagnose_from_codes(indexed_turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Like ``_diagnose_conversations``, but omit ``turns`` and aggregate only two codes per turn, in chunks."""
    sorted_codes = sort_array(collect_list(struct("place", *_turn_code_columns())))
    aggs = F.min("place").alias("place"), *(
        array_join(sorted_codes[name], "").alias(name) for name in _turn_code_columns()
    )
    chunks = indexed_turns.groupBy("id", expr(f"place DIV {turns_per_row}")).agg(*aggs)
    gaps = indexed_turns.groupBy("id").agg(
        _count_gaps(F.min("turn"), F.max("turn"), count_distinct("turn"))
    )
    return chunks.groupBy("id").agg(*aggs).join(gaps, "id")


def _plan_repair(costs: Costs) -> Column:
    """Compute the ``audit``, its ``cost`` and the ``layout`` of the repaired turns. Only codes are sent to the UDF."""
    return_type = DataType.fromDDL(
        "audit string, cost long, layout array<struct<source: int, role: string>>"
    )
    arrow_type = to_arrow_type(return_type)

    def plan_conversation(initials: str, faults: str) -> tuple:
        edits, cost = find_min_cost_edits(initials, faults, costs)
        layout = [
            (source, ROLES.get(initial))
            for source, initial in apply_edits(edits, initials)
        ]
        return edits, cost, layout

    def plan_batch(initials: pa.Array, faults: pa.Array) -> pa.Array:
        return pa.array(
            map(cache(plan_conversation), initials.to_pylist(), faults.to_pylist()),
            arrow_type,
        )

    return arrow_udf(plan_batch, return_type)("initials", "faults")


def _build_message(new_role: Column, source: Column) -> Column:
    role = coalesce(new_role, source["role"])
    text = coalesce(source["text"], lit(""))
    return struct(role.alias("role"), text.alias("text"))


def _select_findings(plans: DataFrame, key: str, messages: Column) -> DataFrame:
    return plans.select(
        col("id").alias(key),
        "gaps",
        *(
            regexp_count("faults", lit(code)).cast("long").alias(name)
            for name, code in FAULTS.items()
        ),
        regexp_count("initials", lit(_INVALID_ROLE_TRANSITION))
        .cast("long")
        .alias("illegal"),
        "repair.cost",
        "repair.audit",
        messages.alias("messages"),
    )


def _repair_long_conversations(
    df: DataFrame, key: str, costs: Costs, turns_per_row: int
) -> Repairs:
    indexed_turns = _with_turn_positions(df)
    plans = checkpoint(
        _diagnose_from_codes(indexed_turns, turns_per_row).withColumn(
            "repair", _plan_repair(costs)
        )
    )
    layout = plans.select("id", posexplode("repair.layout").alias("position", "edit"))
    # Inserted turns have a null source. Distinct negative join keys also match nothing, and avoid a hot key.
    joined = layout.selectExpr("*", "coalesce(edit.source, ~position) AS place").join(
        indexed_turns, ["id", "place"], "left"
    )
    turns = joined.withColumn(
        "message", _build_message(col("edit.role"), struct("role", "text"))
    )
    return Repairs(
        _select_findings(plans, key, lit(None)),
        turns.select(col("id").alias(key), "position", "message.*"),
    )


def repair_conversations(
    turns: DataFrame,
    conversation_keys: DataFrame | None = None,
    *,
    columns: ChatColumns = ChatColumns(),
    costs: Costs = Costs(),
    turns_per_row: int = TURNS_PER_ROW,
) -> Repairs:
    """Return one row per conversation with its key, fault counts and repaired ``messages`` (role and text).

    Only a turn's first fault is counted: ``blank`` (whitespace only), ``duplicate`` (same role and text as an earlier
    turn) or ``truncated`` (no terminal punctuation). ``gaps`` counts missing turn numbers, and ``illegal`` counts role
    transitions other than system-user, user-assistant and assistant-user. Roles are identified by their first letter.
    ``audit`` is the edit sequence with minimum ``cost``: D (delete, always applied to blank and duplicate turns),
    I (insert an empty turn), K (keep) and R (reassign the role).

    Turns are ordered by number, nulls first, then by role and text; a repeated row is a duplicate. A null role or text
    is treated as empty, turns with a null key are dropped, and other columns are ignored. A key in
    ``conversation_keys`` with no turns gets zero counts and no messages, and empty input gives an empty result. Text
    is never truncated. For conversations with more than ``turns_per_row`` turns, the text is never collected into one
    row; the search receives only two letters per turn.
    """
    normalized = columns.read(turns, conversation_keys)
    long_ids = checkpoint(
        normalized.groupBy("id")
        .agg(count("role").alias("n"))
        .where(col("n") > turns_per_row)
        .select("id")
    )
    messages = transform(
        "repair.layout",
        lambda edit: _build_message(edit["role"], get("turns", edit["source"])),
    )

    def repair_short(df: DataFrame) -> DataFrame:
        return _select_findings(
            _diagnose_conversations(df).withColumn("repair", _plan_repair(costs)),
            columns.key,
            messages,
        )

    if long_ids.isEmpty():
        empty_turns = literal_table(
            turns.sparkSession, [], "id long, position int, role string, text string"
        )
        return Repairs(
            repair_short(normalized), empty_turns.withColumnRenamed("id", columns.key)
        )
    long_ids = broadcast_if_small(long_ids)
    long_repairs = _repair_long_conversations(
        normalized.join(long_ids, "id", "left_semi"), columns.key, costs, turns_per_row
    )
    return Repairs(
        repair_short(normalized.join(long_ids, "id", "left_anti")).union(
            long_repairs.conversations
        ),
        long_repairs.long_turns,
    )
