"""Repair conversations so that they consist of an optional system turn followed by user/assistant pairs.

Each row is labeled with the first fault that applies: *blank* if its text is only ASCII whitespace, *duplicate* if an
earlier row in the conversation has the same role and text, and *truncated* if its text does not end in ``.``, ``!``
or ``?``. Blank and duplicate rows are always deleted. Other rows are kept, deleted or assigned a new role, and empty
turns are inserted, so as to minimize the total edit cost of the conversation.

Edits are planned without the texts. Conversations are split into *segments* of bounded length, and most fit in one.
The distinct segment signatures are sorted by suffix and range-partitioned, so each task traverses one range of their
shared automaton (see `repair_automaton`) and adjacent tasks only repeat the path at their boundary. Every non-final
segment is solved for each possible exit state, and the minimum-cost combination is then selected per conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.columns import integer_divide
from wedgework.llm.batches import apply_arrow_udf, map_partitions
from wedgework.llm.corpus import CONTENT_KEY, content_key, to_utf8_bytes
from wedgework.llm.ordering import text_sort_key, with_ordered_ids
from wedgework.llm.repair_automaton import (
    FORCED_DELETE,
    END_STATE,
    INSERT,
    START,
    STATES,
    EditCosts,
    SuffixAutomaton,
    replay_edits,
)
from wedgework.operators.joins import lookup_join
from wedgework.storage.scratch import SizedFrame, ScratchTable, materialize

_SEGMENT_ROWS = 1024
# Maximum growth factor of a segment's row count: at most two inserts before each row and two at the end.
_MAX_GROWTH = 5
_WHITE_SPACE = " \t\n\v\f\r"
_FAULT_TYPES = ("blank", "duplicate", "truncated")
_PLAN_KEY = ["segment", "state", "goal"]


@dataclass(frozen=True)
class RepairResult:
    """The repaired ``turns`` and a ``report`` with one row per conversation.

    ``turns`` has ``conv_id, position, edit, turn, role, text``. ``position`` increases within a conversation but is
    not consecutive. ``turn`` is the original turn number, or null for an inserted row.

    ``report`` has ``conv_id``; ``gaps``, the count of missing turn numbers between the first and last turn; the counts
    of ``blank``, ``duplicate`` and ``truncated`` rows; the count of ``illegal`` role transitions; the repair ``cost``;
    and ``audit``, the edit script with one letter per edit: Keep, Rerole, Delete or Insert.
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = _SEGMENT_ROWS
) -> RepairResult:
    """Repair conversations given as ``conv_id, turn, role, text`` rows. Other columns are ignored.

    Rows are ordered by ``turn`` (nulls first), then by role and `text_sort_key`. Roles are identified by their first
    letter. Null roles and texts are treated as empty, a null ``conv_id`` is a regular key, and repeated rows count as
    duplicates. Full texts are compared using 128-bit hashes. Cost ties are broken by the smallest ``audit`` in ASCII
    order. ``gaps`` ignores null turns and is null if it overflows 64 bits. Empty input produces empty results.
    """
    if segment_rows < 1:
        raise ValueError("segment_rows must be positive")
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    messages = turns.select("conv_id", "turn", role, text)
    messages = messages.select("*", *content_key(F.struct("conv_id", "role", "text")))

    indexed_rows = _index_messages(messages)
    segments = _build_segments(indexed_rows, segment_rows)
    plans = materialize(_with_optimal_plans(segments, costs))
    segments.release()
    return RepairResult(
        _apply_plans(plans.frame, indexed_rows.frame, messages),
        _build_report(plans.frame),
    )


def compute_transcript_digests(repaired: DataFrame) -> DataFrame:
    """Return ``conv_id, sha256`` for each conversation in `RepairResult.turns`.

    The digest covers the ``role:text`` lines joined by newlines. SHA-256 cannot be parallelized, so each conversation
    is streamed through a single task without being held in memory.
    """
    lines = repaired.select(
        "conv_id",
        "position",
        to_utf8_bytes(F.concat_ws(":", "role", "text")).alias("line"),
    )
    sorted_lines = (
        lines.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .drop("position")
    )
    return map_partitions(
        sorted_lines,
        _hash_transcripts,
        f"{repaired.select('conv_id').schema.toDDL()}, sha256 string",
    )


def _index_messages(messages: DataFrame) -> ScratchTable:
    initial = F.substring("role", 1, 1)
    last_char = F.substring(F.rtrim("text", F.lit(_WHITE_SPACE)), -1, 1)
    annotated = messages.withColumns(
        {
            "initial": F.when(initial.isin(*"sua"), initial).otherwise("o"),
            "fault": F.when(last_char == "", "blank").when(
                ~last_char.isin(*".!?"), "truncated"
            ),
            "text": text_sort_key("text"),
        }
    )
    return with_ordered_ids(
        annotated, ["conv_id", "turn", "role", "text"], drop=["role", "text"]
    )


def _build_segments(indexed_rows: SizedFrame, segment_rows: int) -> ScratchTable:
    """Return one row per segment, keyed by its first ``place``, with its ``signature`` and partial report metrics."""
    first_occurrences = indexed_rows.frame.groupBy(*CONTENT_KEY).agg(
        F.min("place").alias("first_place"), F.count("*").alias("n")
    )
    joined = lookup_join(
        indexed_rows,
        materialize(first_occurrences.where("n > 1").drop("n")),
        CONTENT_KEY,
        "left",
    )
    fault = F.col("fault")
    is_duplicate = F.col("place") > F.col("first_place")
    labeled = joined.withColumn(
        "fault",
        F.when(is_duplicate & ~fault.eqNullSafe("blank"), "duplicate").otherwise(fault),
    )
    symbol = (
        F.when(fault.isNull(), F.col("initial"))
        .when(fault == "truncated", F.upper("initial"))
        .otherwise(FORCED_DELETE)
    )
    segments = labeled.groupBy(
        "conv_id", integer_divide(F.col("place"), segment_rows).alias("block")
    ).agg(
        F.min("place").alias("segment"),
        _concat_ordered("place", symbol).alias("signature"),
        _concat_ordered("place", F.col("initial")).alias("initials"),
        *(F.count_if(fault == name).alias(name) for name in _FAULT_TYPES),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        F.size(F.collect_set("turn")).alias("n_turns"),
    )

    conv_window = Window.partitionBy("conv_id").orderBy("segment")
    initials = F.concat(
        F.substring(F.lag("initials", default="").over(conv_window), -1, 1), "initials"
    )
    continues_prev_turn = F.coalesce(
        F.lag("last_turn").over(conv_window) == F.col("first_turn"), F.lit(False)
    )
    boundary_cols = {
        "opens": F.lag("segment").over(conv_window).isNull(),
        "closes": F.lead("segment").over(conv_window).isNull(),
        "illegal": F.length(initials)
        - 1
        - F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)")),
        "n_turns": F.col("n_turns") - continues_prev_turn.cast("int"),
    }
    return materialize(segments.withColumns(boundary_cols).drop("block", "initials"))


def _with_optimal_plans(segments: SizedFrame, costs: EditCosts) -> DataFrame:
    """Add each segment's entry ``state``, ``cost`` and ``audit`` under the minimum-cost repair."""
    goal_states = F.when(F.col("closes"), F.lit([END_STATE])).otherwise(
        F.lit(list(STATES))
    )
    word = F.concat(F.col("goal").cast("string"), F.reverse("signature"))
    subproblems = segments.frame.withColumn("goal", F.explode(goal_states)).withColumn(
        "word", word
    )

    words = (
        subproblems.select("word")
        .distinct()
        .repartitionByRange("word")
        .sortWithinPartitions("word")
    )
    schema = "word string, plans array<struct<state: int, cost: bigint, audit: string>>"
    solutions = materialize(
        map_partitions(words, partial(_solve_segments, costs), schema)
    )

    def get_candidate_plans(condition: Column) -> DataFrame:
        joined = lookup_join(
            segments.derive(subproblems.where(condition), len(STATES) * segments.rows),
            solutions,
            ["word"],
        )
        exploded = joined.select(*segments.frame.columns, "goal", F.inline("plans"))
        return exploded.where(~F.col("opens") | (F.col("state") == START))

    # A segment's audits are prefix-free, so ranking them per segment also orders the conversation's full audits.
    is_single_segment = F.col("opens") & F.col("closes")
    rank = F.rank().over(Window.partitionBy("segment").orderBy("audit"))
    options = materialize(
        get_candidate_plans(~is_single_segment).withColumn("rank", rank)
    ).frame
    conversations = options.select("conv_id", *_PLAN_KEY, "cost", "rank").groupBy(
        "conv_id"
    )
    best_plan_keys = conversations.applyInArrow(
        _find_min_cost_path, "segment bigint, state int, goal int"
    )
    return get_candidate_plans(is_single_segment).unionByName(
        options.join(best_plan_keys, _PLAN_KEY).drop("rank")
    )


def _solve_segments(
    costs: EditCosts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automaton = SuffixAutomaton(costs)
    plan_type = pa.struct(
        {"state": pa.int32(), "cost": pa.int64(), "audit": pa.string()}
    )
    for batch in batches:
        nodes = map(automaton.plans, batch["word"].to_pylist())
        feasible_plans = [
            [(state, *plan) for state, plan in enumerate(node) if plan.cost < math.inf]
            for node in nodes
        ]
        yield batch.append_column(
            "plans", pa.array(feasible_plans, pa.list_(plan_type))
        )


def _find_min_cost_path(options: pa.Table) -> pa.Table:
    """Select one option per segment at minimum total cost. Each entry state must equal the previous segment's goal."""
    options = options.sort_by([("segment", "descending")])
    rows = zip(
        *(options[name].to_numpy() for name in (*_PLAN_KEY, "cost", "rank")),
        range(len(options)),
    )
    best_by_suffix = [{END_STATE: (0,)}]
    for _, segment_options in groupby(rows, itemgetter(0)):
        next_segment_best, best = best_by_suffix[-1], {}
        for _, state, goal, cost, rank, row_index in segment_options:
            option = cost + next_segment_best[goal][0], rank, goal, row_index
            best[state] = min(option, best.get(state, option))
        best_by_suffix.append(best)

    state, path = START, []
    for best in reversed(best_by_suffix[1:]):
        *_, state, row_index = best[state]
        path.append(row_index)
    return options.select(_PLAN_KEY).take(path)


def _build_report(plans: DataFrame) -> DataFrame:
    turn_span = F.max("last_turn").cast("decimal(20, 0)") - F.min("first_turn") + 1
    return plans.groupBy("conv_id").agg(
        F.coalesce(turn_span - F.sum("n_turns"), F.lit(0))
        .try_cast("long")
        .alias("gaps"),
        *(F.sum(name).alias(name) for name in (*_FAULT_TYPES, "illegal", "cost")),
        _concat_ordered("segment", F.col("audit")).alias("audit"),
    )


def _apply_plans(
    plans: DataFrame, indexed_rows: DataFrame, messages: DataFrame
) -> DataFrame:
    """Apply the edit plans. This is the only shuffle of the texts, and duplicates are pruned before it."""
    steps = apply_arrow_udf(
        _expand_edit_steps,
        "array<struct<edit: string, row: int, role: string>>",
        "state",
        "signature",
        "audit",
    )
    edits = plans.select(
        "conv_id", "segment", F.posexplode(steps).alias("number", "step")
    ).select(
        "conv_id",
        (F.col("segment") * _MAX_GROWTH + F.col("number")).alias("position"),
        (F.col("segment") + F.col("step.row")).alias("place"),
        "step",
    )
    row_number = F.row_number().over(Window.partitionBy(*CONTENT_KEY).orderBy("role"))
    distinct_texts = messages.select(
        *CONTENT_KEY, "role", "text", row_number.alias("repeat")
    ).where("repeat = 1")
    is_original = F.col("step.edit") != INSERT
    return (
        edits.join(indexed_rows.select("place", "turn", *CONTENT_KEY), "place")
        .join(distinct_texts, CONTENT_KEY)
        .select(
            "conv_id",
            "position",
            "step.edit",
            F.when(is_original, F.col("turn")).alias("turn"),
            F.coalesce("step.role", "role").alias("role"),
            F.when(is_original, F.col("text")).otherwise("").alias("text"),
        )
    )


def _expand_edit_steps(*columns: pa.Array) -> pa.Array:
    steps = [
        list(replay_edits(*plan))
        for plan in zip(*(column.to_pylist() for column in columns))
    ]
    return pa.array(
        steps,
        pa.list_(
            pa.struct({"edit": pa.string(), "row": pa.int32(), "role": pa.string()})
        ),
    )


def _hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation incrementally, carrying state across batches because a conversation may span several."""
    current_conv_id, hasher = None, None
    for batch in batches:
        conv_ids, digests = [], []
        for conv_id, line in zip(
            batch["conv_id"].to_pylist(), batch["line"].to_pylist()
        ):
            if hasher and conv_id == current_conv_id:
                hasher.update(b"\n" + line)
                continue
            if hasher:
                conv_ids.append(current_conv_id)
                digests.append(hasher.hexdigest())
            current_conv_id = conv_id
            hasher = hashlib.sha256(line)
        schema = pa.schema([batch.field("conv_id"), ("sha256", pa.string())])
        yield pa.record_batch([conv_ids, digests], schema)
    if hasher:
        yield pa.record_batch([[current_conv_id], [hasher.hexdigest()]], schema)


def _concat_ordered(order_col: str, value: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, value.alias("piece"))))[
            "piece"
        ],
        "",
    )
