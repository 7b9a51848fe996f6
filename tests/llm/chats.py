"""Test conversations and naive reference implementations of the conversation operators. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

from metricloom.sources.tables import literal_table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

EDGE_CASE_TURNS = [
    (1, None, "user", "Where to?"),
    (1, 0, None, "Nobody said this."),
    (1, 1, "assistant", None),
    (2, 5, "user", "Twice."),
    (2, 5, "user", "Twice."),
    (3, 0, "user", "naïve 😀 中文?\t\r\n\x0b\x0c "),
    (3, 9, "assistant", "x" * 300_000 + "."),
    (4, None, None, None),
    (5, -3, "tool", " "),
    (5, 2, "System", "a\x00b!"),
    (-6, 0, "us", "er."),
    (7, 0, "u", "ser."),
    (None, 0, "user", "Of no conversation."),
]


def make_turns_df(spark, rows):
    return literal_table(spark, rows, TURN_SCHEMA).repartition(3)


def generate_turns(
    seed: int, num_conversations: int, max_turns: int, texts
) -> list[tuple]:
    """Generate turns for random conversations whose roles mostly alternate."""
    rng, rows = random.Random(seed), []
    for conv_id in rng.sample(range(10 * num_conversations), num_conversations):
        for turn in range(rng.randint(1, max_turns)):
            expected_role = ("user", "assistant")[turn % 2]
            role = rng.choices(
                [expected_role, "user", "assistant", "system"], [12, 1, 1, 1]
            )[0]
            rows.append((conv_id, turn, role, rng.choice(texts)))
    return rows


def group_by_conversation(rows, known_conv_ids=()) -> dict[int, list[tuple]]:
    """Map each conversation ID to its sorted (turn, role, text) tuples."""
    conversations = {conv_id: [] for conv_id in known_conv_ids}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
        for key, turns in conversations.items()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_trie_report(conversations: dict[int, list[tuple]]) -> list[dict]:
    """Build the expected trie report by mapping each prefix to the conversations that share it."""
    conv_ids_by_prefix = defaultdict(list)
    children_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turn[1:] for turn in turns[:depth])].append(
                conv_id
            )
    rows = []
    for prefix in sorted(conv_ids_by_prefix, key=len, reverse=True):
        conv_ids, children = conv_ids_by_prefix[prefix], children_by_prefix[prefix]
        saved_tokens = (len(conv_ids) - 1) * len(prefix[-1][1] if prefix else "")
        row = {
            "conv_id": conv_ids[0],
            "depth": len(prefix),
            "parent_conv_id": conv_ids_by_prefix[prefix[:-1]][0] if prefix else None,
            "n_convs": len(conv_ids),
            "n_children": len(children),
            "n_leaves": sum(child["n_leaves"] for child in children) or 1,
            "saved_tokens": saved_tokens
            + sum(child["saved_tokens"] for child in children),
            "ends_sha256": sha256(
                ",".join(
                    str(x) for x in conv_ids if len(conversations[x]) == len(prefix)
                )
            ),
        }
        rows.append(row)
        children_by_prefix[prefix[:-1]].append(row)
    return rows


def find_min_cost_repair(
    turns: list[tuple], rerole=3, delete=4, insert=3, truncated=3
) -> tuple[int, str, tuple]:
    """Return (cost, audit, messages) for the cheapest repair of (role, text, fault) turns, by uniform-cost search."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, index, initials, messages = heapq.heappop(heap)
        if (index, initials[-1:]) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((index, initials[-1:]))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, messages
        edits = [(insert, "I", 0, (role, "")) for role in ("user", "assistant")]
        if index < len(turns):
            role, text, fault = turns[index]
            heapq.heappush(
                heap, (cost + delete, audit + "D", index + 1, initials, messages)
            )
            if fault not in ("blank", "duplicate"):
                penalty = truncated * (fault == "truncated")
                edits.append((penalty, "K", 1, (role, text)))
                edits += [
                    (rerole + penalty, "R", 1, (new_role, text))
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, step, message in edits:
            next_initials = initials + (message[0] or "?")[0]
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    index + step,
                    next_initials,
                    (*messages, message),
                ),
            )


def reference_repair_report(conversations: dict[int, list[tuple]]) -> list[dict]:
    """Build the expected report of each conversation's faults and repair."""
    rows = []
    for conv_id, turns in conversations.items():
        original_messages, faults = [turn[1:] for turn in turns], []
        for index, (role, text) in enumerate(original_messages):
            stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
            checks = {
                "blank": not stripped,
                "duplicate": (role, text) in original_messages[:index],
                "truncated": stripped[-1:] not in ".!?",
            }
            faults.append(
                next((name for name, has_fault in checks.items() if has_fault), None)
            )
        turn_numbers = {turn[0] for turn in turns} - {None}
        cost, audit, messages = find_min_cost_repair(
            [(*turn, fault) for turn, fault in zip(original_messages, faults)]
        )
        rows.append(
            {
                "conv_id": conv_id,
                "gaps": (
                    max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                    if turn_numbers
                    else 0
                ),
                **{
                    name: faults.count(name)
                    for name in ("blank", "duplicate", "truncated")
                },
                "illegal": sum(
                    a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                    for a, b in pairwise(original_messages)
                ),
                "cost": cost,
                "audit": audit,
                "repaired_sha256": sha256(
                    "\n".join(f"{role}:{text}" for role, text in messages)
                ),
            }
        )
    return rows
