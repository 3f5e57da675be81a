import random

import pytest

from tests.brute import simple, triangles
from trigon.operators.windows import sliding_batch_windows


@pytest.mark.parametrize("size, slide", [(4, 1), (5, 2), (2, 3)])
def test_sliding_windows_equal_counting_each(spark, size, slide):
    rnd = random.Random(size)
    rows = [(rnd.choice([0, 1, 2, 3, 6, 7, 15]), rnd.randrange(9), rnd.randrange(9)) for _ in range(140)] + [(30, None, 1)]
    starts = {s for s in range(-10, 40) if s % slide == 0 and any(s <= b < s + size for b, _, _ in rows)}
    expected = []
    for start in starts:
        edges = simple((a, c) for b, a, c in rows if start <= b < start + size)
        expected.append((start, start + size - 1, len(edges), len(triangles(edges))))
    found = sliding_batch_windows(spark.createDataFrame(rows, "batch_id bigint, src bigint, dst bigint"), size, slide)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
