"""Strict parsing of text fields, and hashing of vertex names to ids."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?"

# U+0000 to U+0020: the control characters and the space.
_NAME_PADDING = "".join(map(chr, range(0x21)))


def split_leading_fields(line: Column, count: int, sep: str = ",") -> list[Column]:
    """Return the first ``count`` fields of a line, with null for missing fields. Quotes have no special meaning."""
    prefixes = [
        F.substring_index(line, sep, n_fields) for n_fields in range(1, count + 1)
    ]
    remaining_fields = (
        F.when(prev != line, F.substring_index(curr, sep, -1))
        for prev, curr in pairwise(prefixes)
    )
    return [prefixes[0], *remaining_fields]


def parse_long(field: Column, padding: str = " ") -> Column:
    """Parse optionally signed ASCII digits as a long. Return null for other input or on 64-bit overflow."""
    return F.when(_matches_pattern(field, _INTEGER, padding), field.try_cast("long"))


def parse_finite_double(field: Column, padding: str = " ") -> Column:
    """Parse a decimal number with an optional exponent. Return null for other input, including ``NaN`` and overflow."""
    value = field.try_cast("double")
    return F.when(
        _matches_pattern(field, _DECIMAL, padding) & (F.abs(value) < float("inf")),
        value,
    )


def trim_name(name: Column) -> Column:
    """Strip leading and trailing spaces and control characters from a vertex name."""
    return F.btrim(name, F.lit(_NAME_PADDING))


def name_id(name: Column) -> Column:
    """Hash a name to an id: the first 8 bytes of the trimmed name's MD5 digest, as a little-endian signed long."""
    hex_prefix = F.substring(F.md5(trim_name(name)), 1, 16)
    big_endian = F.regexp_replace(hex_prefix, "(..)" * 8, "$8$7$6$5$4$3$2$1")
    return F.conv(big_endian, 16, -10).cast("long")


def _matches_pattern(field: Column, pattern: str, padding: str) -> Column:
    return field.rlike(rf"\A[{padding}]*+{pattern}[{padding}]*+\z")
