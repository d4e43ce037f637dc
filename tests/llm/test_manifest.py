"""The Merkle manifest against one built row by row in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cartpath.llm import manifest

COLUMNS = ["id", "part", "body"]


def _hash(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _leaf(row):
    return _hash(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def _check(spark, rows, height=10):
    docs = spark.createDataFrame(rows, "id long, part string, body string").withColumn("key", F.lit(1)).withColumn("digest", F.lit("x"))
    found = manifest.prove(docs, COLUMNS, "part", "id", height=height).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    first = lambda row: (row[0] is not None, row[0] or 0, _leaf(row))
    subroots = {g: _root([_leaf(row) for row in sorted(groups[g], key=first)]) for g in order}
    root = _root([subroots[g] for g in order])
    assert sorted((r.id is not None, r.id or 0, r.leaf, r.subroot) for r in found) == sorted(
        (row[0] is not None, row[0] or 0, _leaf(row), subroots[row[1]]) for row in rows
    )
    assert {r.root for r in found} == {r.folded_root for r in found} == {root}
    assert all(manifest.fold(r.leaf, r.proof) == root for r in found)
    return found


@pytest.mark.parametrize("height", [1, 3, 10])
def test_roots_and_proofs_equal_a_plain_tree(spark, height):
    rows = [(i * 7 % 41, "big", f"text {i}") for i in range(41)] + [(i, None, None) for i in range(5)] + [(3, "one", "é" * 9)]
    rows += [(None, "odd", ""), (None, "odd", "x"), (8, "odd", "same"), (8, "odd", "same"), (8, "odd", "other"), (1 << 60 | 1, "é", "long " * 50_000)]
    _check(spark, rows, height)


def test_one_row_is_its_own_root(spark):
    [row] = _check(spark, [(5, None, "alone")])
    assert row.leaf == row.subroot == row.root and row.proof == ""


def test_no_rows_give_none(spark):
    docs = spark.createDataFrame([], "id long, part string, body string")
    assert manifest.prove(docs, COLUMNS, "part", "id").count() == 0


def test_changed_rows_lead_to_another_root(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], f"text {i}") for i in range(20)], "id long, part string, body string")
    body = F.when(F.col("id") == 6, "changed").otherwise(F.col("body"))
    found = manifest.prove(docs, COLUMNS, "part", "id", manifest.leaf([F.col("id"), F.col("part"), body])).collect()
    assert [r.id for r in found if r.folded_root != r.root] == [6]
