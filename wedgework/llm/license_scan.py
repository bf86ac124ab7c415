"""License detection using templates with optional sections and named placeholders.

Each template is compiled to a word-level automaton. A word is a run of digits, ASCII letters and non-ASCII
characters, with A-Z lowercased, so line breaks, comment markers and punctuation do not affect matching. A match
requires every mandatory word to appear exactly, in sequence. As a prefilter, an automaton runs only on texts that
contain all of its mandatory words, so most texts incur only the cost of tokenization.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import with_pushdown_barrier
from wedgework.llm.batches import apply_arrow_udf
from wedgework.llm.corpus import to_utf8_bytes
from wedgework.llm.license_templates import TEMPLATES, LicenseTemplate

_MARKUP_REGEX = re.compile(r"(\[)|(\])|\{(\w+):(\d+)-(\d+)\}|([^\[\]{}]+)|(.)")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

_MATCH_TYPE = "struct<label: string, confidence: double, start: bigint, stop: bigint, fields: map<string, string>>"

# The (placeholder name, word) pairs captured so far.
_Captures = tuple[tuple[str, bytes], ...]


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan each row's full ``text`` and return ``doc_id, n_words, matches, labels, score``. No shuffle is needed.

    Each match holds the template's ``label`` and ``confidence``, the word range ``start <= i < stop`` and the ``fields``
    captured by placeholders. ``labels`` lists the sorted distinct labels, and ``score`` is the highest confidence, or 0
    if nothing matches. Null text is treated as empty. Duplicate rows are each scanned, and other columns are ignored.
    Empty input returns no rows.
    """
    scan_batch = partial(
        _scan,
        [
            (*template[:2], TemplateAutomaton.compile(template.markup))
            for template in templates
        ],
    )
    scan = apply_arrow_udf(
        scan_batch,
        f"struct<n_words: bigint, matches: array<{_MATCH_TYPE}>>",
        to_utf8_bytes("text"),
    )
    return docs.select("doc_id", with_pushdown_barrier(scan=scan)).select(
        "doc_id",
        "scan.*",
        F.sort_array(F.array_distinct("scan.matches.label")).alias("labels"),
        F.coalesce(F.array_max("scan.matches.confidence"), F.lit(0.0)).alias("score"),
    )


def words_of(text: bytes) -> list[bytes]:
    """Tokenize UTF-8 text into normalized words."""
    return text.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class TemplateAutomaton:
    """An NFA in which state i consumes ``steps[i]``: a literal word (bytes), or any word for a placeholder name (str).

    ``onward[i]`` is the epsilon closure of state i, which allows optional steps to be skipped. The last state is accepting.
    """

    steps: tuple[bytes | str, ...]
    onward: tuple[tuple[int, ...], ...]
    mandatory: frozenset[bytes]

    @classmethod
    def compile(cls, markup: str) -> TemplateAutomaton:
        """Compile template markup, which must contain a mandatory word and must not start with a placeholder."""
        steps: list[bytes | str] = []
        epsilon_edges: list[tuple[int, int]] = []
        bracket_stack: list[int] = []
        for (
            open_bracket,
            close_bracket,
            name,
            min_words,
            max_words,
            literal,
            invalid_char,
        ) in _MARKUP_REGEX.findall(markup):
            if (
                invalid_char
                or (close_bracket and not bracket_stack)
                or (name and int(min_words) > int(max_words))
            ):
                raise ValueError(f"malformed template: {markup}")
            if open_bracket:
                bracket_stack.append(len(steps))
            elif close_bracket:
                epsilon_edges.append((bracket_stack.pop(), len(steps)))
            elif name:
                epsilon_edges += [
                    (len(steps) + n, len(steps) + int(max_words))
                    for n in range(int(min_words), int(max_words))
                ]
                steps += [name] * int(max_words)
            else:
                steps += words_of(literal.encode())

        closures = [{state} for state in range(len(steps) + 1)]
        for state, target in sorted(epsilon_edges, reverse=True):
            closures[state] |= closures[target]
        optional_states = {state for edge in epsilon_edges for state in range(*edge)}
        mandatory = {
            step
            for state, step in enumerate(steps)
            if isinstance(step, bytes) and state not in optional_states
        }
        if (
            bracket_stack
            or not mandatory
            or any(isinstance(steps[state], str) for state in closures[0])
        ):
            raise ValueError(
                f"a template must close its regions, have a mandatory word and begin with words: {markup}"
            )
        return cls(
            tuple(steps),
            tuple(tuple(sorted(states)) for states in closures),
            frozenset(mandatory),
        )

    def find(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, dict[str, str]]]:
        """Yield ``start, stop, fields`` for the longest match at each position, keeping only the first match per ``stop``."""
        start_words = {self.steps[state] for state in self.onward[0]}
        seen_stops = set()
        for start in [
            position for position, word in enumerate(words) if word in start_words
        ]:
            stop, captures = self._longest(words, start)
            if stop > start and stop not in seen_stops:
                seen_stops.add(stop)
                fields = {
                    name: b" ".join(
                        word for placeholder, word in captures if placeholder == name
                    )
                    for name, _ in captures
                }
                yield start, stop, {
                    name: text.decode(errors="replace") for name, text in fields.items()
                }

    def _longest(self, words: Sequence[bytes], start: int) -> tuple[int, _Captures]:
        active_states: dict[int, _Captures] = dict.fromkeys(self.onward[0], ())
        longest_match, position = (start, ()), start
        while active_states and position < len(words):
            word, next_states = words[position], {}
            for state, captures in active_states.items():
                step = self.steps[state]
                if isinstance(step, str) or step == word:
                    for target in self.onward[state + 1]:
                        next_states.setdefault(
                            target,
                            (
                                (*captures, (step, word))
                                if isinstance(step, str)
                                else captures
                            ),
                        )
            active_states = next_states
            position = position + 1
            if len(self.steps) in active_states:
                longest_match = position, active_states.pop(len(self.steps))
        return longest_match


def _scan(
    automata: Sequence[tuple[str, float, TemplateAutomaton]], texts: pa.Array
) -> pa.Array:
    vocabulary = frozenset().union(*(automaton.mandatory for *_, automaton in automata))
    results = []
    for words in map(words_of, texts.to_pylist()):
        present_words = vocabulary.intersection(words)
        matches = [
            (label, confidence, *match)
            for label, confidence, automaton in automata
            if automaton.mandatory <= present_words
            for match in automaton.find(words)
        ]
        results.append((len(words), matches))
    span_fields = {
        "start": pa.int64(),
        "stop": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
    }
    match_type = pa.struct(
        {"label": pa.string(), "confidence": pa.float64(), **span_fields}
    )
    return pa.array(
        results, pa.struct({"n_words": pa.int64(), "matches": pa.list_(match_type)})
    )
