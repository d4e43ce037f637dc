from __future__ import annotations

import bisect
import random

from pyspark.sql import functions as F

from cartpath.llm import syncmers


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(6)
    rows = []
    for i in range(60):
        words = [str(rng.randrange(10**6)) for _ in range(rng.choice([400, 3000]))]
        kept = rng.choice([0.0, 0.5, 0.8, 1.0])
        cut = int(len(words) * kept)
        rows.append((kept, " ".join(words), " \n".join(words[:cut] + [f"new{i}x{j}" for j in range(len(words) - cut)])))
    rows += [(1.0, None, ""), (1.0, "", " \t"), (0.0, "", "a"), (1.0, "one", "one"), (1.0, "a b " * 100_000, "a b " * 100_000)]
    docs = spark.createDataFrame(rows, "kept double, a string, b string")
    prints = docs.select("kept", syncmers.bounded_fingerprint(F.col("a")).alias("a"), syncmers.bounded_fingerprint(F.col("b")).alias("b"))
    for r in prints.select("kept", "a", "b", syncmers.likeness(F.col("a"), F.col("b")).alias("near")).collect():
        assert len(r["a"]) <= syncmers.SIZE and list(r["a"]) == sorted(set(r["a"]))
        assert abs(r["near"] - r["kept"] / (2 - r["kept"])) < 0.25
        assert r["near"] == 1 or r["kept"] < 1


def test_anchors_depend_on_their_own_words_alone(spark):
    words = [f"w{i}" for i in range(60)]
    row = spark.createDataFrame([(" ".join(words), " ".join(["x", "y", *words, "z"]))], "a string, b string")
    a, b = row.select(syncmers.bounded_fingerprint(F.col("a"), size=999), syncmers.bounded_fingerprint(F.col("b"), size=999)).first()
    inner = set(a) & set(b)
    assert len(inner) >= len(a) - 2 * (syncmers.WORDS - 1) and len(inner) > 10


def test_a_short_passage_in_long_texts_is_seen(spark):
    rng = random.Random(8)

    def words(n):
        return [str(rng.randrange(10**9)) for _ in range(n)]

    rows = []
    for _ in range(30):
        passage = words(60)
        rows.append((" ".join(words(900) + passage + words(1040)), " ".join(words(300) + passage + words(1640))))
    found = spark.createDataFrame(rows, "a string, b string").select(syncmers.common_anchors(syncmers.anchors(F.col("a")), syncmers.anchors(F.col("b"))))
    assert min(n for (n,) in found.collect()) >= 10


def test_only_anchors_in_the_same_order_count(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(60):
        parts = [[f"w{rng.randrange(40)}" for _ in range(rng.randrange(1, 12))] for _ in range(12)]
        moved = rng.sample(parts, rng.randrange(13)) + parts[: rng.randrange(6)]
        rows.append((" ".join(sum(parts, [])), " ".join(sum(moved, []))))
    rows += [("a b " * 50_000, "a b " * 50_000), ("a b c", None), (None, "")]
    docs = spark.createDataFrame(rows, "a string, b string").select(syncmers.anchors(F.col("a")).alias("a"), syncmers.anchors(F.col("b")).alias("b"))
    for a, b, n, share in docs.select("a", "b", syncmers.common_anchors(F.col("a"), F.col("b")), syncmers.shared_part(F.col("a"), F.col("b"))).collect():
        places, best = {}, []
        for i, x in enumerate(b):
            places.setdefault(x["hash"], []).append(i)
        for at in [places[x["hash"]].pop(0) for x in a if places.get(x["hash"])]:
            k = bisect.bisect_left(best, at)
            best[k : k + 1] = [at]
        assert n == len(best)
        assert share == (n / (len(a) + len(b) - n) if a or b else 1)
        assert [x["word"] for x in a] == sorted({x["word"] for x in a})


def test_anchors_are_the_runs_with_their_smallest_hash_at_an_edge(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(30)}" for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    rows = spark.createDataFrame([(x,) for x in texts], "text string")
    hashes = F.transform(F.split("text", " "), lambda w: F.xxhash64(w))
    anchors = syncmers.anchors(F.col("text"))
    for hashed, found, print_ in rows.select(hashes, anchors, syncmers.fingerprint(anchors)).collect():
        padded = [syncmers.EDGE] * (syncmers.WORDS - 1) + hashed + [syncmers.EDGE] * (syncmers.WORDS - 1)
        runs = {i - syncmers.WORDS + 1: padded[i : i + syncmers.WORDS] for i in range(len(padded) - syncmers.WORDS + 1)}
        assert [x["word"] for x in found] == [i for i, run in runs.items() if min(run) in (run[0], run[-1])]
        assert print_ == "".join(f"{x['hash']:08x}" for x in found)
