"""Connected components against union-find, over made-up edges."""

from __future__ import annotations

import random

import pytest

from tessera.llm.shared import components


@pytest.mark.parametrize("nodes, number, chain", [(300, 200, 100), (60, 200, 0), (2, 0, 0)])
def test_components_equal_union_find(spark, nodes, number, chain):
    r = random.Random(nodes)
    edges = [(r.randrange(-nodes, nodes), r.randrange(-nodes, nodes)) for _ in range(number)]
    edges += [(i, i + 1) for i in range(1000, 1000 + chain)] + edges[:5]
    above: dict[int, int] = {}

    def find(x: int) -> int:
        above.setdefault(x, x)
        while above[x] != x:
            x = above[x]
        return x

    for a, b in edges:
        if a != b:
            x, y = find(a), find(b)
            above[max(x, y)] = min(x, y)
    found = [tuple(row) for row in components(spark.createDataFrame(edges, "a long, b long")).collect()]
    assert len(found) == len(set(found))
    assert dict(found) == {x: find(x) for x in list(above)}
