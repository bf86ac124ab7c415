"""Small general-purpose column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the DataFrame's column names in order, omitting those in ``excluded``."""
    return [name for name in df.columns if name not in excluded]


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def ordered_pair(
    first: Column | str, second: Column | str, names: tuple[str, str] = ("src", "dst")
) -> list[Column]:
    """Return two values in ascending order. If one is null, both columns contain the non-null value."""
    return [
        F.least(first, second).alias(names[0]),
        F.greatest(first, second).alias(names[1]),
    ]


def explode_rows(*rows: dict[str, Column | str]) -> Column:
    """Return a generator expression that expands each input row into ``rows``, which must share column names."""
    structs = [
        F.struct(*(_to_column(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Project expensive expressions so that downstream filters reuse their values.

    Catalyst inlines a projected expression into every filter that it pushes below the projection. It does
    not push down filters on a generator's output, so a single-row generator evaluates each expression once.
    """
    return explode_rows(columns)


def value_or_raise(
    value: Column, condition: Column, error_message: Column | str
) -> Column:
    """Return ``value``, failing the job with ``error_message`` on any row where ``condition`` is false."""
    return F.when(~condition, F.raise_error(error_message)).otherwise(value)


def without_codegen(array: Column | str) -> Column:
    """Return the array unchanged, but disable codegen for an ``explode`` over it so that rows are streamed.

    Whole-stage codegen buffers all output of one input row in memory, across every downstream explode in
    the stage. Wrapping the array in a higher-order function excludes this explode from codegen.
    """
    return F.transform(array, lambda element: element)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
