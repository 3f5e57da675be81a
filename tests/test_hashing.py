from pyspark.sql import functions as F

from trigon.functions.hashing import HASH_SPACE, guard_digits, priority_below, priority_hash


def test_priorities_compare_alike_as_digits_and_as_numbers(spark):
    """Guards from 0 to the whole space, and the priorities themselves, where below turns to not below."""
    rows = spark.range(200).withColumn("h", priority_hash(42, "evict", F.col("id")))
    guards = F.array(*[F.lit(g).cast("bigint") for g in (0, 1, HASH_SPACE // 16, HASH_SPACE // 2, HASH_SPACE - 1, HASH_SPACE)], F.col("h"), F.col("h") + 1)
    rows = rows.select("id", "h", F.explode(guards).alias("guard"))
    found = rows.select((F.col("h") < F.col("guard")).alias("number"), priority_below(guard_digits(F.col("guard")), "42:evict", F.col("id")).alias("digits")).collect()
    assert {r.number for r in found} == {True, False}
    assert all(r.number == r.digits for r in found)
