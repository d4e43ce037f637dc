from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cartpath.llm import line_dedup


def _edited(rng, line, n):
    for _ in range(n):
        at = rng.randrange(len(line))
        line = rng.choice([line[:at] + line[at + 1 :], line[:at] + "é" + line[at:], line[:at] + "x" + line[at + 1 :]])
    return line


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_distance_matches_the_built_in(spark, edits):
    rng = random.Random(edits)
    rows = []
    for _ in range(1500):
        a = "".join(rng.choice("abé") for _ in range(rng.randrange(8, 40)))
        rows.append((a, _edited(rng, a, rng.randrange(6))))
    found = spark.createDataFrame(rows, "a string, b string").select(
        (F.levenshtein("a", "b") <= edits).alias("wanted"), line_dedup.within_edits(F.col("a"), F.col("b"), edits).alias("got"), "a", "b"
    )
    assert found.where("wanted != got or got is null").collect() == []
    assert found.where("wanted").count() > 300


def test_similar_lines_match_comparing_every_pair(spark):
    rng = random.Random(4)
    lines = ["".join(rng.choice("abcd ") for _ in range(rng.randrange(20, 45))) for _ in range(120)]
    lines += ["p" * 9 + x for x in lines[:10]] + ["eeee" * 4 + x for x in lines[:10]]  # letters that stand there very often
    lines += [_edited(rng, x, rng.randrange(1, 5)) for x in lines]
    docs = spark.createDataFrame([(i, "\n".join(lines[i::40]), "x") for i in range(40)], "doc_id long, text string, line string")
    texts = spark.createDataFrame([(x,) for x in set(lines)], "x string").where("length(x) >= 20").withColumn("a", F.xxhash64("x"))
    every = texts.join(texts.select(F.col("x").alias("y"), F.col("a").alias("b")), F.levenshtein("x", "y") <= 2).where("a < b")
    assert {tuple(r) for r in line_dedup.similar_lines(docs).collect()} == {(r["a"], r["b"]) for r in every.collect()}


def test_variants_of_one_line_make_few_pairs(spark, monkeypatch):
    rng, line = random.Random(5), "several words that all of these made-up lines have in common, one after another"
    at = [rng.randrange(len(line)) for _ in range(300)]
    variants = {line[:i] + "".join(rng.choice("abcdefghiklmnoprstuw") for _ in range(6)) + line[i:] for i in at}
    compared = []
    monkeypatch.setattr(line_dedup, "save_at", lambda df, path, save=line_dedup.save_at: compared.append(save(df, path)) or compared[-1])
    docs = spark.createDataFrame([(i, x) for i, x in enumerate([*variants, line, line + "s"])], "doc_id long, text string")
    assert line_dedup.similar_lines(docs).count() >= 1
    assert compared[0].count() < 0.1 * len(variants) ** 2 / 2


def test_repeats_keep_the_first(spark):
    long = "a line that is long enough to compare"
    rows = [(2, f"{long}!\nshort\n\n{long}"), (1, f"short\n{long}\nshorT"), (3, None), (4, ""), (5, "x" * 100_000)]
    got = {r["doc_id"]: (r["n_lines"], r["repeats"]) for r in line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (3, []), 2: (3, [0, 1, 3]), 3: (0, []), 4: (0, []), 5: (1, [])}
