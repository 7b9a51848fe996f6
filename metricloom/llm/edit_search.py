"""Find the minimum-cost edits that make a conversation's roles alternate, using iterative-deepening A* (Korf, 1985).

A conversation is encoded as two letters per turn: its role initial and its fault code. It is well formed if the role
initials match ``(s?(ua)+)?``. A search state is the number of turns processed and the last role initial in the output.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

NO_FAULT = "-"
FAULTS = {"blank": "b", "duplicate": "d", "truncated": "t"}
SEGMENT_TURNS = 16

_MUST_DELETE_FAULTS = (FAULTS["blank"], FAULTS["duplicate"])

# Insertions needed to complete a conversation, keyed by the last role initial in the output.
_CLOSING_EDITS = {"": "", "s": "II", "u": "I", "a": ""}

_State = tuple[int, str]


@dataclass(frozen=True)
class Costs:
    """Cost of each edit. Keeping a turn is free; ``truncated`` is the penalty for not deleting a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something."
            )


class _EditPath(NamedTuple):
    """A segment's edit codes, the resulting ``last`` role initial, and the cost to the end of the conversation."""

    edits: str
    last: str
    cost: int


def _next_expected_role(last_role: str) -> str:
    return "a" if last_role == "u" else "u"


class _SegmentSearch:
    """IDA* search over one segment of turns. ``exit_costs`` maps each final role initial to the remaining cost.

    ``_needs`` is the transposition table. It is initialized with the lower bound implied by the faults alone. When the
    search from a state fails, its entry is raised to the minimum budget that could still succeed.
    """

    def __init__(
        self, initials: str, faults: str, exit_costs: Mapping[str, int], costs: Costs
    ):
        self._initials = initials
        self._faults = faults
        self._costs = costs
        min_costs = dict.fromkeys(_MUST_DELETE_FAULTS, costs.delete) | {
            FAULTS["truncated"]: min(costs.truncated, costs.delete)
        }
        lower_bounds = accumulate(
            (min_costs.get(fault, 0) for fault in reversed(faults)),
            initial=min(exit_costs.values()),
        )
        self._needs = {
            (pos, role): bound
            for pos, bound in enumerate(reversed(list(lower_bounds)))
            for role in exit_costs
        }
        self._needs |= {(len(faults), role): cost for role, cost in exit_costs.items()}

    def _moves(self, pos: int, last_role: str) -> Iterator[tuple[str, int, _State]]:
        """Yield each valid edit with its cost and next state, in ASCII order."""
        initial = self._initials[pos]
        fault = self._faults[pos]
        expected_role = _next_expected_role(last_role)
        yield "D", self._costs.delete, (pos + 1, last_role)
        yield "I", self._costs.insert, (pos, expected_role)
        if fault not in _MUST_DELETE_FAULTS:
            penalty = self._costs.truncated if fault == FAULTS["truncated"] else 0
            if initial == expected_role or (initial, last_role) == ("s", ""):
                yield "K", penalty, (pos + 1, initial)
            if initial != expected_role:
                yield "R", self._costs.rerole + penalty, (pos + 1, expected_role)

    def _descend(self, state: _State, budget: int) -> tuple[str, str] | None:
        """Return the edits and last role initial of the first solution within the budget, or None."""
        if self._needs[state] > budget:
            return None
        if state[0] == len(self._faults):
            return "", state[1]
        next_bound = math.inf
        for edit, cost, next_state in self._moves(*state):
            if solution := self._descend(next_state, budget - cost):
                return edit + solution[0], solution[1]
            next_bound = min(next_bound, cost + self._needs[next_state])
        self._needs[state] = next_bound
        return None

    def route(self, last_role: str) -> _EditPath:
        """Increase the bound until a path is found. That path has minimum cost, with ties broken by ASCII order."""
        while True:
            bound = self._needs[0, last_role]
            if solution := self._descend((0, last_role), bound):
                return _EditPath(*solution, bound)


def find_min_cost_edits(
    initials: str,
    faults: str,
    costs: Costs = Costs(),
    segment_size: int = SEGMENT_TURNS,
) -> tuple[str, int]:
    """Return the minimum-cost edit sequence (Delete, Insert, Keep, Rerole) and its cost, breaking ties by ASCII order.

    A single search would need one deepening iteration per fault. The conversation is therefore searched backwards,
    ``segment_size`` turns at a time, so each search has the exact cost of the remaining turns. The result does not
    depend on the segment size, and the running time is linear in the number of turns.
    """
    exit_costs = {
        role: len(edits) * costs.insert for role, edits in _CLOSING_EDITS.items()
    }
    segment_paths = []
    for start in reversed(range(0, len(faults), segment_size)):
        search = _SegmentSearch(
            initials[start : start + segment_size],
            faults[start : start + segment_size],
            exit_costs,
            costs,
        )
        segment_paths.append(
            {role: search.route(role) for role in (_CLOSING_EDITS if start else [""])}
        )
        exit_costs = {role: path.cost for role, path in segment_paths[-1].items()}
    edits, last_role = [], ""
    for paths in reversed(segment_paths):
        edits.append(paths[last_role].edits)
        last_role = paths[last_role].last
    return "".join(edits) + _CLOSING_EDITS[last_role], exit_costs[""]


def apply_edits(edits: str, initials: str) -> Iterator[tuple[int | None, str | None]]:
    """Yield each output turn's source index (None if inserted) and new role initial (None if unchanged)."""
    pos, last_role = 0, ""
    for edit in edits:
        if edit != "D":
            last_role = initials[pos] if edit == "K" else _next_expected_role(last_role)
            yield None if edit == "I" else pos, None if edit == "K" else last_role
        pos += edit != "I"
