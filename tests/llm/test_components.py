"""Connected components against a union-find on random graphs."""

from __future__ import annotations

import random

from tripmart.llm.components import smallest_reachable


def test_components_equal_union_find(spark):
    r = random.Random(4)
    path = [(i, i + 1) for i in range(300, 340)]
    links = [(r.randrange(200), r.randrange(200)) for _ in range(150)] + path + [(500, 500), (7, 600), (600, 8)]
    root = {x: x for link in links for x in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    found = smallest_reachable(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {x: find(x) for x in root}
