from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from cartpath.llm import simhash


def _print(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, most):
    ids = list(prints)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if root[j] < root[i] and (prints[i] ^ prints[j]).bit_count() <= most:
                    root[i], changed = root[j], True
    return root


def test_groups_match_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 5)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Été", "ẞ", "a.b"]
    base = [[rng.choice(words) for _ in range(rng.choice([1, 3, 4, 60, 300]))] for _ in range(40)]
    texts = [" ".join(w) for w in base]
    for w in base[:12] * 4:
        edited = list(w)
        edited[rng.randrange(len(w))] = "changed"
        texts.append("\t".join(edited).upper())
    texts += [None, "", " \n", texts[0], texts[0], "x" * 200_000]
    rows = [(i * 3, t, "extra") for i, t in enumerate(texts)]
    got = {
        r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"])
        for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, cell string")).collect()
    }
    prints = {i: _print(t) for i, t, _ in rows}
    assert {i: p for i, (p, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == _groups(prints, 4)
    assert len({c for _, c in got.values()}) < len(rows)


def test_cells_are_neither_broadcast_nor_made_by_few_tasks(spark, tmp_path):
    prints = spark.range(2000).selectExpr("id AS doc_id", "xxhash64(id) AS fingerprint")
    prints.coalesce(1).write.parquet(str(tmp_path / "prints"))
    plan = simhash._links(spark.read.parquet(str(tmp_path / "prints")), 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert "REPARTITION_BY_NUM" in plan


def test_cells_are_made_and_shuffled_once(spark, tmp_path):
    prints = spark.range(2000).selectExpr("id AS doc_id", "xxhash64(id div 2) ^ (id % 2) AS fingerprint")
    prints.write.parquet(str(tmp_path / "prints"))
    links = simhash._links(spark.read.parquet(str(tmp_path / "prints")), 4)
    assert {frozenset(x) for x in links.collect()} >= {frozenset((i, i + 1)) for i in range(0, 2000, 2)}
    ran = links._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert ran.count("Generate explode(array(xxhash64") == 1


def test_fingerprints_are_shuffled_by_place_and_not_by_cell(spark):
    choices = simhash._choices(8)
    assert sorted(c for found in choices.values() for c in found) == list(combinations(range(8), 4))
    assert all(set(part) < set(c) for part, found in choices.items() for c in found) and len(choices) <= 24
    # Made-up fingerprints, among them 0 and one with all bits set.
    prints = spark.createDataFrame([(i, x) for i, x in enumerate([0, -1, 5, 1 << 62, -(1 << 63)])], "doc_id long, fingerprint long")
    cells = simhash._cells(prints, 4, 3)
    assert {r["count"] for r in cells.distinct().groupBy("fingerprint").count().collect()} == {70} and cells.count() == 5 * 70
    plan = simhash._links(prints, 4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(place") == 1 and "hashpartitioning(cell" not in plan


def test_spanning_links_connect_what_all_pairs_connect():
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    prints = [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(80)]
    links = simhash.spanning_links(np.array(prints, np.uint64), 4)
    assert len(links) < len(prints)
    root = {i: i for i in range(len(prints))}
    for _ in prints:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert root == _groups(dict(enumerate(prints)), 4)


def test_repeated_ids_missing_ids_and_no_rows(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (None, "p q r s t u")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
