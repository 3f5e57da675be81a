"""Sampler settings, one row per run to compare: validation and resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigon.operators.sampling import MIN_CAPACITY

POLICIES = ("priority", "bernoulli")
ROUNDINGS = ("result", "factor")


def _policy() -> Column:
    return F.lower(F.trim(F.col("policy")))


def _rounding() -> Column:
    return F.coalesce(F.lower(F.trim(F.col("rounding"))), F.lit("result"))


def setting_reason() -> Column:
    return (
        F.when(F.col("capacity") < MIN_CAPACITY, F.lit("bad_capacity"))
        .when(F.col("policy").isNull() | ~_policy().isin(*POLICIES), F.lit("bad_policy"))
        .when(F.col("rounding").isNotNull() & ~F.lower(F.trim(F.col("rounding"))).isin(*ROUNDINGS),
              F.lit("bad_rounding"))
    )


def invalid_settings(settings: DataFrame) -> DataFrame:
    return settings.select("setting_id", setting_reason().alias("reason")).where(F.col("reason").isNotNull())


def resolved_settings(settings: DataFrame, policy: str = "priority") -> DataFrame:
    """Usable settings of one policy with the rounding resolved ('result' when null)."""
    return settings.where(setting_reason().isNull() & (_policy() == policy)).select(
        "setting_id", "capacity", "seed", _rounding().alias("rounding")
    )
