import random

from tests.brute import clique, triangles
from trigon.operators import truss as rounds
from trigon.operators.truss import truss_numbers


def peeled(edges):
    """Truss numbers by taking away, for each k, edges in too few triangles until none is left."""
    left, truss, k = set(edges), {}, 2
    while left:
        while True:
            support = {e: 0 for e in left}
            for a, b, c in triangles(left):
                for e in ((a, b), (a, c), (b, c)):
                    support[e] += 1
            weak = {e for e, n in support.items() if n < k - 1}
            if not weak:
                break
            truss |= {e: k for e in weak}
            left -= weak
        k += 1
    return truss


def found(spark, edges):
    rows = truss_numbers(spark.createDataFrame(sorted(edges), "src bigint, dst bigint")).collect()
    assert len(rows) == len(edges)
    return {(r.src, r.dst): r.truss for r in rows}


def test_truss_equals_peeling(spark):
    rnd = random.Random(2)
    hub = {(0, i) for i in range(1, 40)}
    for n, m in ((40, 220), (25, 200)):
        edges = hub | {tuple(sorted(rnd.sample(range(n), 2))) for _ in range(m)}
        assert found(spark, edges) == peeled(edges)


def test_truss_of_cliques_and_lone_edges(spark):
    edges = {*clique(7), (100, 101), (101, 102), (6, 200), (7, 200)}
    truss = found(spark, edges)
    assert {truss[e] for e in clique(7)} == {7}
    assert truss[100, 101] == truss[101, 102] == 2 and truss[6, 200] == truss[7, 200] == 3
    assert found(spark, set()) == {}


def test_only_edges_near_a_fallen_bound_are_looked_at_again(spark, monkeypatch):
    at = [(x, y) for x in range(6) for y in range(6)]
    steps = [(x, y, x + i, y + j) for x, y in at for i, j in ((0, 1), (1, 0), (1, 1)) if max(x + i, y + j) < 6]
    net = {(100 + 10 * a + b, 100 + 10 * c + d) for a, b, c, d in steps}  # its bounds fall from the rim inwards
    looked_at, fallen = [], rounds._fallen
    monkeypatch.setattr(rounds, "_fallen", lambda edges, n, bounds: looked_at.append(n) or fallen(edges, n, bounds))
    monkeypatch.setattr(rounds, "FEW", 50)  # large and small rounds
    edges = {*clique(8), *net}
    assert found(spark, edges) == peeled(edges)
    assert looked_at[0] > 168 and len(looked_at) > 2 and max(looked_at[1:]) < 168  # the clique has 168
