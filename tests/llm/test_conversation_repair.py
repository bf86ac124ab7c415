"""Tests for conversation repair. All chat turns are synthetic, and many are deliberately malformed."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest

from tests.helpers import LONG_MAX, LONG_MIN, assert_rows_equal, largest_task_share
from tests.llm.corpora import make_corpus, make_random_text
from wedgework.llm.conversation_repair import (
    repair_conversations,
    compute_transcript_digests,
)
from wedgework.llm.repair_automaton import END_STATE, START, EditCosts, SuffixAutomaton

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
GRAMMAR = re.compile("(s?(ua)+)?")
GRAMMAR_SO_FAR = re.compile("s?(ua)*u?")


def find_min_cost_edits(rows, defects, costs):
    """Search edit scripts by increasing cost, breaking ties lexicographically, until the roles match the grammar."""
    queue, visited = [(0, "", "", 0, ())], set()
    while True:
        cost, edit_script, role_codes, position, result = heapq.heappop(queue)
        if (
            not GRAMMAR_SO_FAR.fullmatch(role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:]))
        if position == len(rows) and GRAMMAR.fullmatch(role_codes):
            return cost, edit_script, list(result)
        edits = [
            (costs.insert, ("I", None, role, "")) for role in ("user", "assistant")
        ]
        if position < len(rows):
            heapq.heappush(
                queue,
                (
                    cost + costs.delete,
                    f"{edit_script}D",
                    role_codes,
                    position + 1,
                    result,
                ),
            )
            (turn, old_role, text), penalty = rows[position], costs.truncated * (
                defects[position] == "truncated"
            )
            if defects[position] not in ("blank", "duplicate"):
                edits += [
                    (costs.rerole + penalty, ("R", turn, role, text))
                    for role in ("user", "assistant")
                ]
                edits += [(penalty, ("K", turn, old_role, text))]
        for edit_cost, row in edits:
            next_state = (
                edit_script + row[0],
                role_codes + (row[2][:1] or "?"),
                position + (row[0] != "I"),
                (*result, row),
            )
            heapq.heappush(queue, (cost + edit_cost, *next_state))


def brute_force_repairs(input_rows, costs=EditCosts()):
    """Map each conversation id to its expected report and repaired ``edit, turn, role, text`` rows."""
    conversations, repairs = defaultdict(list), {}
    for conv_id, turn, role, text in input_rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        defects, seen = [], set()
        for _, role, text in rows:
            non_space = re.findall(r"[^\x20\x09-\x0D]", text)
            flags = {
                "blank": not non_space,
                "duplicate": (role, text) in seen,
                "truncated": non_space and non_space[-1] not in ".!?",
            }
            defects.append(next(filter(flags.get, flags), None))
            seen.add((role, text))
        turns = {row[0] for row in rows} - {None}
        n_gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        n_illegal_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        )
        cost, edit_script, result = find_min_cost_edits(rows, defects, costs)
        defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
        repairs[conv_id] = (
            n_gaps if n_gaps <= LONG_MAX else None,
            *defect_counts,
            n_illegal_transitions,
            cost,
            edit_script,
        ), result
    return repairs


def assert_matches_brute_force(spark, rows, costs=EditCosts(), **options):
    repair = repair_conversations(
        make_corpus(spark, rows, TURNS_SCHEMA), costs, **options
    )
    expected = brute_force_repairs(rows, costs)
    assert_rows_equal(
        repair.report, [(conv_id, *report) for conv_id, (report, _) in expected.items()]
    )
    actual = defaultdict(list)
    for conv_id, _, *row in sorted(
        repair.turns.collect(), key=lambda row: row.position
    ):
        actual[conv_id].append(tuple(row))
    assert actual == {
        conv_id: turns for conv_id, (_, turns) in expected.items() if turns
    }
    return repair, actual


def make_random_turns(seed, conv_id, n_rows, n_turns):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", None]
    texts = [
        f"Line {rng.randrange(3 * n_rows)}{rng.choice(['.', '.', '? ', '!', ''])}"
        for _ in range(n_rows)
    ]
    return [
        (
            conv_id,
            rng.choice([None, *range(n_turns)]),
            rng.choice(roles),
            rng.choice([*[text] * 12, None, " \t"]),
        )
        for text in texts
    ]


def test_applies_keep_delete_and_rerole_edits(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi."),
        (1, 1, "user", "Hi."),
        (1, 2, "user", "Hello!"),
    ]
    rows += [(1, 3, "assistant", " "), (1, 6, "user", "And the")]
    repair, actual = assert_matches_brute_force(spark, rows)
    assert_rows_equal(repair.report, [(1, 2, 1, 1, 1, 2, 15, "KKDRDD")])
    assert actual[1] == [
        ("K", 0, "system", "Be brief."),
        ("K", 1, "user", "Hi."),
        ("R", 2, "assistant", "Hello!"),
    ]


def test_edge_cases_produce_expected_repairs_and_digests(spark):
    long_text = make_random_text("long", 40_000)
    rows = [
        (None, None, None, None),
        (None, 0, "user", "No id?"),
        (1, None, "assistant", "No turn."),
    ]
    rows += [
        (2, 0, "user", " "),
        (2, 1, "assistant", "Ends. "),
        (2, 2, "user", "😀 漢字!\x0b\r\n"),
    ]
    rows += [
        (3, 0, "user", f"{long_text} a."),
        (3, 1, "user", f"{long_text} b."),
        (3, 2, "user", f"{long_text} a."),
    ]
    rows += [(4, LONG_MIN, "user", "First."), (4, LONG_MAX, "", "Last.")]
    rows += [(5, 0, "system", "Alone."), (6, 0, "user", "")]
    repair, actual = assert_matches_brute_force(spark, rows)
    transcripts = {
        conv_id: "\n".join(f"{role}:{text}" for *_, role, text in turns)
        for conv_id, turns in actual.items()
    }
    assert_rows_equal(
        compute_transcript_digests(repair.turns),
        [(i, sha256(text.encode()).hexdigest()) for i, text in transcripts.items()],
    )


@pytest.mark.parametrize(
    ("segment_rows", "costs"),
    [(1024, EditCosts()), (1, EditCosts()), (5, EditCosts(2, 2, 1, 0))],
)
def test_random_conversations_match_brute_force_for_any_segment_size(
    spark, segment_rows, costs
):
    rows = [
        row
        for conv_id in range(300)
        for row in make_random_turns(conv_id, conv_id, 1 + conv_id % 14, 12)
    ]
    assert_matches_brute_force(spark, rows, costs, segment_rows=segment_rows)


def test_hot_conversation_without_turn_numbers_does_not_skew_partitions(
    spark, no_broadcast, no_coalescing
):
    rows = (
        make_random_turns(0, 0, 900, 0)
        + [(0, None, "user", "Again.")] * 600
        + make_random_turns(1, 1, 9, 5)
    )
    repair, _ = assert_matches_brute_force(spark, rows, segment_rows=32)
    assert largest_task_share(repair.turns) < 1 / 4


def test_automaton_has_one_node_per_suffix_and_finds_minimal_edit_script():
    signatures = [
        "".join(symbols)
        for length in range(1, 4)
        for symbols in product("suaoUAx", repeat=length)
    ]
    automaton = SuffixAutomaton(EditCosts())
    for signature in sorted(signatures, key=lambda signature: signature[::-1]):
        paths, inserts = [(0, "", "")], [
            (0, "", ""),
            (3, "I", "u"),
            (3, "I", "a"),
            (6, "II", "ua"),
            (6, "II", "au"),
        ]
        for symbol in signature:
            penalty = 3 * symbol.isupper()
            keep_or_rerole = [
                (penalty, "K", symbol.lower()),
                (3 + penalty, "R", "u"),
                (3 + penalty, "R", "a"),
            ]
            for edits in (inserts, [(4, "D", ""), *keep_or_rerole * (symbol != "x")]):
                paths = [
                    tuple(a + b for a, b in zip(path, edit))
                    for path in paths
                    for edit in edits
                ]
                paths = [path for path in paths if GRAMMAR_SO_FAR.fullmatch(path[2])]
        paths = [
            tuple(a + b for a, b in zip(path, edit))
            for path in paths
            for edit in inserts
        ]
        best = min(path[:2] for path in paths if GRAMMAR.fullmatch(path[2]))
        assert automaton.plans(f"{END_STATE}{signature[::-1]}")[START] == best
    assert automaton.n_nodes == 1 + len(signatures)


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(make_corpus(spark, [], TURNS_SCHEMA))
    assert (
        repair.report.collect()
        == compute_transcript_digests(repair.turns).collect()
        == []
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="insert"):
        EditCosts(insert=0)
