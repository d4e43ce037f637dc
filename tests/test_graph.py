from __future__ import annotations

import random

from cartpath.operators import graph


def _components(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def _run(spark, links):
    rows = graph.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(1000, 1000 + i) for i in range(200)] + links[:20] + [(7, 7), (None, 4), (5, None)]
    assert _run(spark, links) == _components(links)


def test_no_links_give_no_components(spark):
    assert _run(spark, []) == {}


def test_chain_numbered_from_both_ends_needs_few_rounds(spark, monkeypatch):
    n = 2000
    order = [i // 2 if i % 2 == 0 else n - 1 - i // 2 for i in range(n)]
    order = order[::2] + order[1::2]
    stored = []
    save = graph.save_at
    monkeypatch.setattr(graph, "save_at", lambda df, path: stored.append(path) or save(df, path))
    assert set(_run(spark, list(zip(order, order[1:], strict=False))).values()) == {0}
    assert len(stored) <= 16


def test_smallest_neighbours_are_joined_without_a_broadcast(spark):
    plan = graph._with_smallest(spark.range(9).selectExpr("id AS u", "id + 1 AS v"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
