"""Chat logs as training text: events are folded into messages, and messages are rendered by a template.

An event log has the columns of `EVENT_SCHEMA`. ``turn`` is a message's place in its conversation, ``message_id``
tells messages of one turn apart, and ``seq`` orders the events of a message. By its ``kind`` an event

- starts the message again with its text: ``message``, ``edit`` or ``regenerate``;
- adds its text to the end: ``delta``;
- or withdraws the message until it is started again: ``delete``.

Everything is a built-in expression. A conversation is rendered in *parts* of a bounded number of messages and bytes.
Most have one part, and their events are shuffled once. A longer one is folded message by message and cut by the
running total of its sizes, so it is shared among tasks whatever its turn numbers are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.columns import integer_divide
from wedgework.llm.ordering import text_sort_key, with_prefix_sums
from wedgework.operators.joins import lookup_join
from wedgework.storage.scratch import SizedFrame, materialize

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
TURNS_PER_PART = 256
PART_BYTES = 4 << 20

_START_EVENT_KINDS = ("message", "edit", "regenerate")
_DELTA, _DELETE = "delta", "delete"
_PART_KEY = ["conv_id", "part"]
_MESSAGE_KEY = ["conv_id", "turn", "message_id"]
_MIN_SEQ = -(2**63)
# What an event takes besides its role and its text.
_EVENT_BYTES = 64
# The history of a message with more events than this is thinned out before it is shuffled.
_LONG_HISTORY_THRESHOLD = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``role_open``, the role, ``role_close``, the text and ``turn_close``.

    The three markers, without their white space, and the ``reserved`` strings are control strings. Inside a role
    or a text, each gets a backslash after its first character and backslashes are doubled, so no content can pass
    for a marker. The loss mask covers the texts of the ``trained_roles``.
    """

    role_open: str = "<|"
    role_close: str = "|>\n"
    turn_close: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in self.control_strings:
            overlaps_itself = any(
                control.endswith(control[:length]) for length in range(1, len(control))
            )
            if len(control) < 2 or "\\" in control or overlaps_itself:
                raise ValueError(
                    f"{control!r} is too short, holds a backslash or ends as it begins"
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The strings that never stand in escaped content."""
        return (
            self.role_open.strip(),
            self.role_close.strip(),
            self.turn_close.strip(),
            *self.reserved,
        )

    def escape(self, content: Column | str) -> Column:
        """Break up the control strings in a role or a text."""
        alternatives = "|".join(map(re.escape, ["\\", *self.control_strings]))
        return F.regexp_replace(content, f"(?s)(?={alternatives}).", r"$0\\")

    def unescape(self, content: Column | str) -> Column:
        """Undo `escape`."""
        return F.regexp_replace(content, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """The ``role, text`` of each turn of a formatted text."""

        def message(turn: Column) -> Column:
            halves = F.split(
                F.substr(turn, F.lit(len(self.role_open) + 1)),
                re.escape(self.role_close),
                2,
            )
            return F.struct(
                self.unescape(halves[0]).alias("role"),
                self.unescape(halves[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_close)), ""), message
        )

    def trained_text(self, formatted: Column | str, loss_spans: Column | str) -> Column:
        """All text under the loss mask, unescaped, with nothing between the spans."""
        pieces = F.transform(
            loss_spans,
            lambda span: F.substring(formatted, span.start + 1, span.stop - span.start),
        )
        return self.unescape(F.array_join(pieces, ""))


def turns_to_events(turns: DataFrame) -> DataFrame:
    """The log of a table of finished turns ``conv_id, turn, role, text``: every row is a message of its own.

    The message ids differ from run to run, but they neither place nor order anything.
    """
    message_id = F.monotonically_increasing_id().alias("message_id")
    return turns.select("conv_id", "turn", message_id, "role", "text").withColumns(
        {"seq": F.lit(0).cast("long"), "kind": F.lit("message")}
    )


def compact_events(events: DataFrame) -> DataFrame:
    """The final messages of a log: ``conv_id, turn, role, text``. Other columns are ignored.

    An event that is delivered twice counts once, and one of a null or unknown kind not at all. Events with a null
    ``seq`` come first; at equal ``seq`` deltas come last and the rest is ordered by kind and text. Null texts are
    empty. The role is the last that an event names, or empty. Null is an id like any other.

    Only the events of a message's last version meet in one task, however long its history is.
    """
    return _compact_by_message(_filter_known_events(events))


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``conv_id, part, n_turns, formatted, loss_spans, is_whole`` from a log, which is read as in `fold_events`.

    A conversation is its parts in order. A part has up to ``turns_per_part`` messages, which but for the last hold
    less than ``part_bytes``. If it ``is_whole``, there is no other. ``loss_spans`` are the code points
    ``start <= i < stop`` of ``formatted`` to train on, a span per trained turn. Null turns come last, and messages
    of one turn are in the order of role and `text_order`. A conversation without messages has no row.
    """
    if not 0 < turns_per_part <= part_bytes:
        raise ValueError("turns_per_part must be from 1 to part_bytes")
    known = _filter_known_events(events).withColumn("key", F.xxhash64("conv_id"))
    sizes = known.groupBy("key").agg(
        F.count_distinct(F.struct(*_MESSAGE_KEY)).alias("n_messages"),
        F.sum(_message_size_bytes("event.role", "event.text") + _EVENT_BYTES).alias(
            "n_bytes"
        ),
    )
    is_long = (F.col("n_messages") > turns_per_part) | (F.col("n_bytes") > part_bytes)
    long = materialize(sizes.where(is_long).select("key"))

    def as_wholes(short: DataFrame) -> DataFrame:
        messages = _apply_events(short.repartition("conv_id")).withColumn(
            "part", F.lit(0).cast("long")
        )
        return _render_parts(messages, template).withColumn("is_whole", F.lit(True))

    if not long.rows:
        return as_wholes(known)
    rows = SizedFrame(known, known.count())
    least = part_bytes // turns_per_part
    messages = materialize(
        _compact_by_message(lookup_join(rows, long, ["key"], "left_semi"))
    ).frame
    weight = F.greatest(_message_size_bytes("role", "text"), F.lit(least))
    placed = with_prefix_sums(
        messages, _message_sort_keys(), ["conv_id"], before=weight
    )
    parts = _render_parts(
        placed.withColumn(
            "part", integer_divide(F.col("before"), least * turns_per_part)
        ),
        template,
    )
    return as_wholes(lookup_join(rows, long, ["key"], "left_anti")).unionByName(
        parts.withColumn("is_whole", F.lit(False))
    )


def concat_parts(parts: DataFrame) -> DataFrame:
    """A row per conversation from ``conv_id, part, is_whole``: strings are joined in order, and numbers added up.

    Only parts that are not whole are shuffled. A joined string has to fit in a task, so join no more than is needed.
    """
    kinds = dict(parts.drop(*_PART_KEY, "is_whole").dtypes)
    combined = (
        _concat_ordered("part", name) if kind == "string" else F.sum(name).alias(name)
        for name, kind in kinds.items()
    )
    rejoined = parts.where("NOT is_whole").groupBy("conv_id").agg(*combined)
    return parts.where("is_whole").select("conv_id", *kinds).unionByName(rejoined)


def _filter_known_events(events: DataFrame) -> DataFrame:
    is_delta = F.col("kind") == _DELTA
    event = F.struct(
        "seq",
        is_delta.alias("is_delta"),
        "kind",
        F.coalesce("text", F.lit("")).alias("text"),
        "role",
    )
    return events.where(
        F.col("kind").isin(*_START_EVENT_KINDS, _DELTA, _DELETE)
    ).select(*_MESSAGE_KEY, event.alias("event"))


def _compact_by_message(known: DataFrame) -> DataFrame:
    """The events are stored first, because they are dealt out by message ids that may differ from run to run."""
    stored = materialize(
        known.select(F.struct(*_MESSAGE_KEY).alias("message"), "event")
    )
    seq = F.coalesce("event.seq", F.lit(_MIN_SEQ))
    histories = stored.frame.groupBy("message").agg(
        F.count("*").alias("n_events"),
        F.max(F.when(~F.col("event.is_delta"), seq)).alias("last_start"),
        F.max(F.when(F.col("event.role").isNotNull(), seq)).alias("last_role"),
    )
    long = materialize(histories.where(F.col("n_events") > _LONG_HISTORY_THRESHOLD))
    matters = (
        F.isnull("last_start")
        | (seq >= F.col("last_start"))
        | (seq == F.col("last_role"))
    )
    return _apply_events(
        lookup_join(stored, long, ["message"], "left")
        .where(matters)
        .select("message.*", "event")
    )


def _apply_events(known: DataFrame) -> DataFrame:
    """An event that is no delta overrides all before it. The sort that tells which those are can spill."""
    newer = (
        Window.partitionBy(*_MESSAGE_KEY)
        .orderBy(F.desc("event"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = known.withColumn(
        "stands", F.count_if(~F.col("event.is_delta")).over(newer) == 0
    )
    messages = marked.groupBy(*_MESSAGE_KEY).agg(
        F.sort_array(F.collect_set(F.when(F.col("stands"), F.col("event")))).alias(
            "current"
        ),
        F.max(F.when(F.col("event.role").isNotNull(), F.col("event"))).alias(
            "last_with_role"
        ),
    )
    return messages.where(F.col("current")[0].kind != _DELETE).select(
        "conv_id",
        "turn",
        F.coalesce("last_with_role.role", F.lit("")).alias("role"),
        F.array_join("current.text", "").alias("text"),
    )


def _render_parts(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    head = F.concat(
        F.lit(template.role_open), template.escape("role"), F.lit(template.role_close)
    )
    turns = messages.withColumns({"head": head, "body": template.escape("text")})
    turns = turns.withColumn(
        "formatted", F.concat("head", "body", F.lit(template.turn_close))
    )

    in_part = Window.partitionBy(*_PART_KEY).orderBy(*_message_sort_keys())
    end = F.sum(F.length("formatted")).over(
        in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = turns.withColumn("stop", (end - len(template.turn_close)).cast("int"))
    span = F.struct((F.col("stop") - F.length("body")).alias("start"), "stop")
    return placed.groupBy(*_PART_KEY).agg(
        F.count("*").alias("n_turns"),
        _concat_ordered("stop", "formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*template.trained_roles), span))
        ).alias("loss_spans"),
    )


def _message_sort_keys() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.col("role"), text_sort_key("text")]


def _message_size_bytes(role: str, text: str) -> Column:
    return F.coalesce(F.octet_length(role), F.lit(0)).cast("long") + F.octet_length(
        text
    )


def _concat_ordered(position: str, name: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(position, name)))[name], ""
    ).alias(name)
