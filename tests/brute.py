"""Plain-Python brute-force computations for small graphs."""

from __future__ import annotations

import hashlib
from itertools import combinations


def simple(rows):
    return {(min(a, b), max(a, b)) for a, b in rows if a is not None and b is not None and a != b}


def triangles(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    out = set()
    for a, b in edges:
        for c in adj[a] & adj[b]:
            out.add(tuple(sorted((a, b, c))))
    return out


def local_counts(edges, vertices):
    counts = {v: 0 for v in vertices}
    for t in triangles(edges):
        for v in t:
            counts[v] = counts.get(v, 0) + 1
    return counts


def priority(seed, a, b):
    return int(hashlib.md5(f"{seed}:{a}:{b}".encode()).hexdigest()[:15], 16)


def sample(edges, m, seed):
    return set(sorted(edges, key=lambda e: (priority(seed, *e), e))[:m])


def clique(n):
    return list(combinations(range(1, n + 1), 2))
