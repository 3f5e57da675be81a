"""Seeded, partition-independent hashes used for sampling.

A priority is the first 15 hex digits of the MD5 of the text
``seed:part1:part2...`` read as an unsigned 60-bit integer. The value only
depends on the seed and the row's own fields, so a sample drawn with it does
not depend on partitioning, batching or arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_SPACE = 1 << HASH_BITS


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _digits(seed, *parts) -> Column:
    text = F.concat_ws(":", *[_as_col(p).cast("string") for p in (seed, *parts)])
    return F.substring(F.md5(text), 1, HASH_BITS // 4)


def priority_hash(seed, *parts) -> Column:
    """Priority in ``[0, 2**60)`` of the text ``seed:part1:part2...``."""
    return F.conv(_digits(seed, *parts), 16, 10).cast("bigint")


def guard_digits(guard: Column) -> Column:
    """``guard``, a number up to 2**60, as text for :func:`priority_below`."""
    digits = F.lpad(F.lower(F.hex(guard)), HASH_BITS // 4, "0")
    return F.when(guard >= HASH_SPACE, F.lit("g")).otherwise(digits)  # "g" comes after all hex digits


def priority_below(digits: Column, seed, *parts) -> Column:
    """Whether the priority of ``seed:part1:part2...`` is below a guard, given its :func:`guard_digits`.

    Hex digits sort as their numbers do. Converting them takes longer than the
    hash itself, which tells where most rows fail the guard.
    """
    return _digits(seed, *parts) < digits


def unit_hash(seed, *parts) -> Column:
    """The priority scaled into ``[0, 1)`` as a double."""
    return priority_hash(seed, *parts).cast("double") / F.lit(float(HASH_SPACE))
