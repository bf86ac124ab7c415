"""The conversation grammar, and minimum-cost edits to satisfy it, computed on an automaton of shared suffixes.

A *signature* has one symbol per row: the initial of its role (``s``, ``u``, ``a``, or ``o`` for any other), uppercase
if the row is truncated, or `FORCED_DELETE` if it must be deleted. The edits depend only on the signature. Signatures
with a common suffix are merged from the end into a directed acyclic word graph, whose nodes are their distinct
suffixes. Each node holds an `EditPlan` for every grammar state, derived from the plans of its successor node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from os.path import commonprefix
from typing import NamedTuple

FORCED_DELETE = "x"
DELETE, INSERT, KEEP, REROLE = "DIKR"

# States and transitions of the grammar (s?(ua)+)?
START, PRIMED, ASKED, ANSWERED = STATES = range(4)
_TRANSITIONS = {
    (START, "s"): PRIMED,
    (START, "u"): ASKED,
    (PRIMED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
_ACCEPTING_STATES = (START, ANSWERED)
# The role assigned to an inserted or relabeled row in each state.
_EXPECTED_ROLES = ("user", "user", "assistant", "user")
# Goal state for a segment that ends a conversation. Other segments target the state in which the next one starts.
END_STATE = len(STATES)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and an insert must cost something"
            )


class EditPlan(NamedTuple):
    """The remaining cost and the edit script, one letter per edit. Plans sort by cost, then by script in ASCII order."""

    cost: float
    audit: str

    def after(self, edit: str, cost: int) -> EditPlan:
        """Return this plan with ``edit`` prepended and its cost added."""
        return EditPlan(self.cost + cost, edit + self.audit)


class SuffixAutomaton:
    """Computes edit plans for *words*, each a goal state digit followed by a reversed signature.

    When words arrive in sorted order, all words that share a node are adjacent. Each node is therefore computed
    once, even though only the nodes of the previous word are cached.
    """

    def __init__(self, costs: EditCosts) -> None:
        self.n_nodes = 0
        self._costs, self._word = costs, ""
        self._path: list[list[EditPlan]] = []

    def plans(self, word: str) -> list[EditPlan]:
        """Return the best plan from each state. The cost is infinite if the goal is unreachable from that state."""
        del self._path[len(commonprefix([self._word, word])) :]
        for symbol in word[len(self._path) :]:
            self._path.append(
                self._node(symbol, self._path[-1])
                if self._path
                else self._sink(int(symbol))
            )
            self.n_nodes += 1
        self._word = word
        return self._path[-1]

    def _sink(self, goal_state: int) -> list[EditPlan]:
        final_states = _ACCEPTING_STATES if goal_state == END_STATE else (goal_state,)
        plans = [
            EditPlan(0 if state in final_states else math.inf, "") for state in STATES
        ]
        return self._with_inserts(plans) if goal_state == END_STATE else plans

    def _node(self, symbol: str, next_plans: list[EditPlan]) -> list[EditPlan]:
        plans = [plan.after(DELETE, self._costs.delete) for plan in next_plans]
        if symbol != FORCED_DELETE:
            penalty = self._costs.truncated * symbol.isupper()
            for state in STATES:
                candidates = [
                    plans[state],
                    next_plans[_advance_with_expected_role(state)].after(
                        REROLE, self._costs.rerole + penalty
                    ),
                ]
                if (state, symbol.lower()) in _TRANSITIONS:
                    candidates.append(
                        next_plans[_TRANSITIONS[state, symbol.lower()]].after(
                            KEEP, penalty
                        )
                    )
                plans[state] = min(candidates)
        return self._with_inserts(plans)

    def _with_inserts(self, plans: list[EditPlan]) -> list[EditPlan]:
        """Improve the plans with up to two consecutive inserts. A third would reach the same state as the first."""
        for _ in range(2):
            plans = [
                min(
                    plans[state],
                    plans[_advance_with_expected_role(state)].after(
                        INSERT, self._costs.insert
                    ),
                )
                for state in STATES
            ]
        return plans


def replay_edits(
    state: int, signature: str, edit_script: str
) -> Iterator[tuple[str, int, str | None]]:
    """For each output row, yield its edit, the index of the nearest input row, and its new role or None."""
    row_idx = 0
    for edit in edit_script:
        if edit == KEEP:
            yield edit, row_idx, None
            state = _TRANSITIONS[state, signature[row_idx].lower()]
        elif edit != DELETE:
            yield edit, min(row_idx, len(signature) - 1), _EXPECTED_ROLES[state]
            state = _advance_with_expected_role(state)
        row_idx += edit != INSERT


def _advance_with_expected_role(state: int) -> int:
    return _TRANSITIONS[state, _EXPECTED_ROLES[state][0]]
