"""Deterministic random values derived from a seed and a row's keys.

Unlike ``rand()``, they do not depend on partitioning or row order, so results are reproducible across
task retries after executor loss and across cluster sizes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def random_bits(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return 64 random bits. Draws that differ in seed, purpose or any key are independent."""
    return F.xxhash64(F.xxhash64(F.lit(f"{purpose}:{seed}")), *keys)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a double drawn uniformly from [0, 1)."""
    bits = F.shiftrightunsigned(random_bits(seed, purpose, *keys), 64 - _MANTISSA_BITS)
    return bits * 2.0**-_MANTISSA_BITS


def random_integer(
    upper_bound: Column | int, seed: int, purpose: str, *keys: Column | str
) -> Column:
    """Return a long drawn uniformly from [0, ``upper_bound``)."""
    return F.pmod(random_bits(seed, purpose, *keys), F.lit(upper_bound))


def stochastic_round(
    value: Column, seed: int, purpose: str, *keys: Column | str
) -> Column:
    """Randomly round ``value`` up or down to an integer so that the expected result equals ``value``."""
    floored = F.floor(value)
    return floored + (uniform(seed, purpose, *keys) < value - floored).cast("long")
