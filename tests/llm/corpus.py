"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from metricloom.sources.tables import literal_table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = "ba be bi bo ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro sa se si so ü é".split()
_STOP_WORDS = "the of and a to in is that".split()


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate random sentences from synthetic words and stop words."""
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else synthetic_word
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0])
    return "".join(parts).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO three",
    "ÉCOLE école İstanbul ſ K 😀 naïve\u00a0space \u2003wide 中文 text",
    "a\x00b \x1c\x85 c\r\nd\n\n\ne  f   ",
    "same line\nsame line\n\n \n \nsame line\nsame line ",
    "ha " * 300,
    "x" * 20_000,
    generate_prose(-1, 70_000),
]


def make_edge_case_documents() -> list[tuple]:
    """Return ``DOCUMENT_SCHEMA`` rows with edge-case texts, nulls in each column, and a duplicate row and key."""
    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (50, generate_prose(50), "a"),
        (50, generate_prose(50), "a"),
        (51, generate_prose(51), "b"),
        (51, generate_prose(52), "b"),
    ]
    return [*rows, (None, generate_prose(53), "a"), (None, None, None)]


def documents(spark, rows):
    """Create a ``DOCUMENT_SCHEMA`` DataFrame with three partitions. Text-only rows use their index as ``doc_id``."""
    full_rows = [
        row if isinstance(row, tuple) else (doc_id, row, "a")
        for doc_id, row in enumerate(rows)
    ]
    return literal_table(spark, full_rows, DOCUMENT_SCHEMA).repartition(3)


def add_conflicting_columns(df, *names):
    """Add string columns with the given names, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )


def read_parquet_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_table(folder, name: str, rows: list[tuple], **column_types) -> None:
    records = [dict(zip(column_types, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(column_types)),
        f"{folder}/{name}.parquet",
    )


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
