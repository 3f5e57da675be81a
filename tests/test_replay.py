"""An edge list that is played back as a stream, also with a stop and a repeated batch."""

import os
import random
from collections import Counter

import pytest

from tests.brute import priority, simple, triangles
from trigon.streaming import replay as R

CAPACITY = 60


def made_lines(n):
    """Lines of few vertices, so that many repeat; some are no edges."""
    rnd = random.Random(9)
    odd = ["# note", "", "7", "3\t3", " 4  5 x", "+1 2", "1.0 2"]
    return [rnd.choice(odd) if rnd.random() < 0.1 else f"{rnd.randrange(12)} {rnd.randrange(12)}" for _ in range(n)]


def expected_reports(batches):
    odd = {"3\t3": (3, 3), " 4  5 x": (4, 5), "+1 2": (1, 2)}
    rows, found = [], []
    for batch, lines in enumerate(batches):
        valid = [odd.get(x) or tuple(map(int, x.split())) for x in lines if x in odd or x.replace(" ", "").isdigit() and " " in x]
        rows += valid
        if valid:
            held = sorted(rows, key=lambda r: (priority(42, *r), r))[:CAPACITY]
            t, m, tau = len(rows), CAPACITY, len(triangles(simple(held)))
            xi = max(1.0, t / m * ((t - 1) / (m - 1)) * ((t - 2) / (m - 2)))
            found.append((batch, len(valid), t, min(t, m), tau, pytest.approx(xi), int(xi + 0.5) * tau))
    return found


def test_replay_cuts_and_streams_an_edge_list(spark, tmp_path):
    lines = made_lines(170)
    table = spark.createDataFrame([(f"f{i // 35}", i % 35, x) for i, x in enumerate(lines)], "file_name string, line_no bigint, value string")
    found = R.replay_edge_list(table.repartition(3), str(tmp_path), CAPACITY, batch_lines=40)
    batches = [lines[i : i + 40] for i in range(0, len(lines), 40)]
    assert sorted(map(tuple, found.collect())) == expected_reports(batches)


def test_files_that_come_together_are_reported_one_by_one(spark, tmp_path):
    lines = made_lines(330)
    table = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no bigint, value string")
    found = R.replay_edge_list(table, str(tmp_path), CAPACITY, batch_lines=20, files_per_trigger=7)
    assert sorted(map(tuple, found.collect())) == expected_reports([lines[i : i + 20] for i in range(0, len(lines), 20)])
    commits = [name for name in os.listdir(tmp_path / "state" / "checkpoint" / "commits") if name.isdigit()]
    assert len(commits) == 3


def test_a_row_sample_counts_repeats(spark):
    rows = [(1, 2)] * 30 + [(2, 1)] * 30 + [(5, 5)] * 30
    start = spark.createDataFrame([], R.ROW_SAMPLE)
    held = R.row_sample_step(start, spark.createDataFrame(rows, "src bigint, dst bigint"), 90, CAPACITY)
    expected = Counter(sorted(rows, key=lambda r: (priority(42, *r), r))[:CAPACITY])
    assert {(r.src, r.dst): r.n for r in held.collect()} == expected
