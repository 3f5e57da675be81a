import hashlib

import pytest
from pyspark.sql import functions as F

from tests.brute import triangles
from trigon.operators.bernoulli import admit_edges, bernoulli_history


def priority(*parts):
    return int(hashlib.md5(":".join(map(str, parts)).encode()).hexdigest()[:15], 16)


@pytest.mark.parametrize("capacity, phases", [
    (100, ["fill"] * 4),
    (25, ["fill", "fill", "top_up", "replace"]),
    (20, ["fill", "fill", "replace", "replace"]),
    (3, ["top_up", "replace", "replace", "replace"]),
])
def test_phases_keep_the_sample_at_its_size(spark, capacity, phases):
    edges = spark.range(40).select(
        F.col("id").alias("src"), (F.col("id") * 3 + 1).alias("dst"), F.floor(F.col("id") / 10).cast("bigint").alias("batch_id")
    )
    run = bernoulli_history(edges, capacity, 42)
    report = run.report.orderBy("batch_id").collect()
    assert [r.phase for r in report] == phases
    assert [r.sample_edges for r in report] == [min(10 * (i + 1), capacity) for i in range(4)]
    sample = {(r.src, r.dst) for r in run.sample.collect()}
    assert len(sample) == min(40, capacity) == run.sample.count()
    assert sample <= {(r.src, r.dst) for r in edges.collect()}
    admitted = {(r.batch_id, r.src, r.dst) for r in run.admitted.collect()}
    assert admitted == {(r.batch_id, r.src, r.dst) for r in admit_edges(edges, capacity, 42).collect()} or capacity == 3
    counts = [{r.batch_id: r["count"] for r in t.groupBy("batch_id").count().collect()} for t in (run.admitted, run.evicted)]
    assert counts[0] == counts[1]


def test_a_history_is_that_of_its_batches_in_turn(spark):
    capacity = 60
    made = {}
    for i in range(900):  # few vertices, so that there are triangles
        a, b = i * 7 % 31, i * i % 37
        if a != b:
            made.setdefault((min(a, b), max(a, b)), i // 40)
    edges = spark.createDataFrame([(*e, b) for e, b in made.items()], "src bigint, dst bigint, batch_id bigint")
    run = bernoulli_history(edges, capacity, 42)
    evicted, admitted = (sorted(map(tuple, t.select("batch_id", "src", "dst").collect())) for t in (run.evicted, run.admitted))
    reports = {r.batch_id: r for r in run.report.collect()}
    held, seen, expected_out, expected_in = set(), 0, [], []
    for batch in sorted(set(made.values())):
        new = sorted(e for e, b in made.items() if b == batch)
        seen += len(new)
        if len(held) < capacity:
            held |= set(new[: capacity - len(held)])
        else:
            taken = [e for e in new if priority(42, "admit", *e) / 2**60 < capacity / seen]
            out = sorted(held, key=lambda e: (priority(42, "evict", batch, *e), e))[: len(taken)]
            held = held - set(out) | set(taken)
            expected_in += [(batch, *e) for e in taken]
            expected_out += [(batch, *e) for e in out]
        assert (reports[batch].total_edges, reports[batch].sample_triangles) == (seen, len(triangles(held)))
    assert len(expected_out) > 30
    assert (admitted, evicted) == (sorted(expected_in), sorted(expected_out))
    assert {(r.src, r.dst) for r in run.sample.collect()} == held


def jobs_of(spark, name, work):
    spark.sparkContext.setJobGroup(name, name)
    work()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


@pytest.mark.parametrize("part", ["sample", "report", "evicted"])
def test_more_batches_do_not_make_more_jobs(spark, part):
    def run(batches):
        id_ = F.col("id")
        edges = spark.range(600).select(id_.alias("src"), (id_ * 3 + 1).alias("dst"), F.floor(id_ * batches / 600).cast("bigint").alias("batch_id"))
        return lambda: getattr(bernoulli_history(edges, 200, 42), part).count()

    assert jobs_of(spark, f"{part}, many", run(60)) < 2 * jobs_of(spark, f"{part}, few", run(6))
