"""Column expressions for wedge counts, degree bins, clustering coefficients and their error bound."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probability that the true coefficient falls outside its reported confidence interval.
DEFAULT_DELTA = 0.01


@dataclass(frozen=True)
class Binning:
    """Binning scheme for vertex degrees.

    Each degree below ``tau`` has its own bin. From ``tau`` upward, bin widths grow by a factor of e,
    and ``omega`` sets the width of the first. A graph therefore has fewer than ``tau + 50`` bins.
    """

    tau: int = 1000
    omega: float = 2.0

    def __post_init__(self) -> None:
        if self.tau < 1 or self.omega <= 1:
            raise ValueError(f"tau must be at least 1 and omega above 1, got {self}")

    def bin_of(self, degree: Column) -> Column:
        """Return the bin index for ``degree``."""
        scaled_excess = (degree - self.tau) * (self.omega - 1) / math.log(self.omega)
        return F.when(degree < self.tau, degree).otherwise(
            self.tau + F.floor(F.ln(1 + scaled_excess))
        )


DEFAULT_BINNING = Binning()


def pair_count(n: Column) -> Column:
    """Return ``n`` choose 2, e.g. the number of wedges centered on a vertex of degree ``n``.

    The even factor is halved before multiplying, so the result is exact whenever it fits in 64 bits.
    """
    n = n.cast("long")
    return F.shiftright(n, 1) * (n - 1).bitwiseOR(1)


def local_clustering_coefficient(triangles: Column, degree: Column) -> Column:
    """Return the fraction of a vertex's wedges that are closed, or null if its degree is below 2."""
    return F.try_divide(triangles, pair_count(degree))


def transitivity(triangles: Column, wedges: Column) -> Column:
    """Return the fraction of a graph's wedges that are closed (three per triangle), or null if it has no wedges."""
    return F.try_divide(3 * triangles, wedges)


def hoeffding_error(n_samples: Column, delta: float = DEFAULT_DELTA) -> Column:
    """Return the Hoeffding error bound for a proportion estimated from ``n_samples``, at confidence ``1 - delta``."""
    if not 0 < delta < 1:
        raise ValueError(f"delta must lie between 0 and 1, got {delta}")
    return F.sqrt(F.try_divide(F.lit(math.log(2 / delta)), 2 * n_samples))
