"""Scale factor and rounding of the sampled triangle estimate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDINGS = ("result", "factor")


def as_column(value) -> Column:
    """A column name, a Column or a literal value as a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def scale_factor(total_edges, capacity) -> Column:
    """xi = max(1, t/M * (t-1)/(M-1) * (t-2)/(M-2)), multiplied in doubles in this order.

    It is the inverse of the probability that all three edges of a triangle
    are in a uniform sample of M out of t edges.
    """
    t = as_column(total_edges).cast("double")
    m = as_column(capacity).cast("double")
    return F.greatest(F.lit(1.0), (t / m) * ((t - 1.0) / (m - 1.0)) * ((t - 2.0) / (m - 2.0)))


def round_half_up(x: Column) -> Column:
    """Round a non-negative double half up to a BIGINT."""
    return F.round(x, 0).cast("bigint")


def scaled_estimate(xi: Column, triangles: Column, rounding="result") -> Column:
    """``round(xi * tau)`` for rounding 'result', ``round(xi) * tau`` for 'factor'.

    ``rounding`` is a literal or a column holding 'result' or 'factor'.
    """
    by_result = round_half_up(xi * triangles.cast("double"))
    by_factor = round_half_up(xi) * triangles.cast("bigint")
    if isinstance(rounding, str):
        if rounding not in ROUNDINGS:
            raise ValueError(f"rounding must be one of {ROUNDINGS}, got {rounding!r}")
        return by_result if rounding == "result" else by_factor
    return F.when(rounding == "factor", by_factor).otherwise(by_result)
