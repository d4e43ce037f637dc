from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cartpath.llm import toxicity

# Made-up words stand in for abuse: two whole words in one language, one stem with many endings in the other.
ABUSE = {"xx": lambda rng: rng.choice(["grolk", "Zumpf!"]), "yy": lambda rng: "brakk" + rng.choice("abcdefgh") + rng.choice("klmnop")}


def _rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(["xx", "yy"])
        words = [lang + str(int(rng.paretovariate(0.7)) % 5000) for _ in range(rng.randrange(20, 120))]
        toxic = int(rng.random() < 0.25)
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = ABUSE[lang](rng)
        rows.append((i, " ".join(words), lang, toxic))
    return rows


@pytest.fixture(scope="module")
def trained(spark):
    rows = spark.createDataFrame(_rows(1500, 4), "doc_id long, text string, lang string, toxic int").cache()
    model = toxicity.train(rows.drop("toxic"), rows.select("doc_id", "toxic"), F.col("doc_id") % 5 != 0)
    return rows, model


def test_held_out_accuracy(trained):
    rows, model = trained
    held = toxicity.score(rows.where("doc_id % 5 = 0"), model).join(rows, "doc_id").collect()
    assert len(held) == 300
    assert sum(r["predicted"] == r["toxic"] for r in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in held)


def test_scores_depend_on_the_text_alone(spark, trained):
    _, model = trained
    text = "xx1 grolk xx2 zumpf xx3"
    odd = [(1, text, "xx"), (2, text, None), (2, text, "yy"), (3, None, "xx"), (4, "", "yy"), (5, "?!\n", None), (6, "xx1 " * 300_000, "xx")]
    got = toxicity.score(spark.createDataFrame(odd, "doc_id long, text string, score string"), model).collect()
    assert len(got) == len(odd)
    assert len({r["score"] for r in got if r["doc_id"] in (1, 2)}) == 1
    assert len({r["score"] for r in got if r["doc_id"] in (3, 4, 5)}) == 1
    assert {r["predicted"] for r in got if r["doc_id"] > 2} == {0}


def test_one_class_or_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b", "en", 0), (2, None, None, 1), (3, "c", "en", None)], "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(rows.drop("toxic"), rows.select("doc_id", "toxic"), F.lit(True))
    assert model is None
    assert {r["score"] for r in toxicity.score(rows, model).collect()} == {0.0}
    assert toxicity.score(rows.limit(0), model).count() == 0
