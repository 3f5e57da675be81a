"""Each job against its DuckDB statement on the small and the odd data sets."""

import os

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from trigon.plans import changes, events, lines, sweeps, windows
from trigon.plans.oracles import oracle_queries

MODULES = [events, lines, changes, windows, sweeps]
NAMES = sorted(oracle_queries())


def job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_oracle(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    cols, expected = duckdb_rows(data_dir, oracle_queries()[name])
    df = job(name)(spark, data_dir)
    assert_same_rows(df.columns, df.collect(), cols, expected, name)
