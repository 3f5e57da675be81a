import random

from tests.brute import clique
from trigon.operators.communities import communities


def by_search(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, {a}).add(b)
        near.setdefault(b, {b}).add(a)
    strong = {v: {u for u in own if u != v and 4 * len(own & near[u]) ** 2 >= len(own) * len(near[u])} for v, own in near.items()}
    cores = {v for v, own in strong.items() if len(own) >= 2}
    community = {}
    for start in cores:
        found, ahead = {start}, [start]
        while ahead:
            for u in strong[ahead.pop()] - found:
                found.add(u)
                if u in cores:
                    ahead.append(u)
        community |= {v: min(found) for v in found}
    roles = {}
    for v, own in near.items():
        reached = {community[u] for u in own if u in community}
        role = "core" if v in cores else "member" if v in community else "bridge" if len(reached) > 1 else "outlier"
        roles[v] = (community.get(v), role)
    return roles


def test_communities_equal_a_search(spark):
    rnd = random.Random(1)
    seen = set()
    groups = [(a + 10 * g, b + 10 * g) for g in range(6) for a, b in clique(8) if rnd.random() < 0.7]
    loose = [tuple(sorted(rnd.sample(range(1, 90), 2))) for _ in range(45)]
    stars = [(200, 201), (200, 202), (300, 301), (0, 400), (400, 401), (400, 402)]
    for edges in (set(groups + loose + stars), {(v, 100) for v in range(1, 30)} | set(groups), set()):
        rows = communities(spark.createDataFrame(sorted(edges), "src bigint, dst bigint")).collect()
        found = {r.vertex: (r.community, r.role) for r in rows}
        assert found == by_search(edges) and len(rows) == len(found)
        seen |= {r.role for r in rows}
    assert seen == {"core", "member", "bridge", "outlier"}
