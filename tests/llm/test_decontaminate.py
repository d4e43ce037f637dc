from __future__ import annotations

import random

import numpy as np

from cartpath.llm import decontaminate


def test_common_subsequence_matches_the_table():
    rng = random.Random(2)
    for _ in range(60):
        a = [rng.randrange(6) for _ in range(rng.randrange(1, 80))]
        b = [rng.randrange(6) for _ in range(rng.randrange(0, 90))]
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontaminate.common_subsequence(np.array(a), np.array(b, int)) == table[-1][-1]


def test_exact_and_reworded_passages_are_found_and_others_are_not(spark):
    rng = random.Random(9)

    ranks = range(20_000)
    frequency = [1 / (r + 2.7) for r in ranks]  # as words are distributed in natural text

    def words(n):
        return [f"w{r}" for r in rng.choices(ranks, frequency, k=n)]

    items = [words(rng.randrange(14, 60)) for _ in range(30)] + [words(150)]
    docs, leaks = [], set()
    for i in range(400):
        text = words(rng.choice([5, 80, 600]))
        if i % 10 == 0:
            k = rng.randrange(len(items))
            passage = list(items[k])
            if i % 20 == 0:  # reworded here and there, but for the end
                for at in rng.sample(range(len(passage) - 8), len(passage) // 8):
                    passage[at] = "other"
            place = rng.randrange(len(text))
            text[place:place] = passage
            leaks.add((i, k))
        docs.append((i, " ".join(text).upper().replace(" ", ",\n", 3), "x"))
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, " ".join(words(100_000)), "x"), (0, docs[0][1], "x")]
    benchmark = [(k, " ".join(x), 1) for k, x in enumerate(items)] + [(98, None, 1), (99, "", 1)]
    got = decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
        spark.createDataFrame(benchmark, "item_id long, text string, doc_id int"),
        decontaminate.LeakParams(block_items=16),
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == leaks
    assert len(got) == len(leaks)


def test_short_passages_in_many_documents_are_found(spark):
    rng = random.Random(5)
    ranks = range(20_000)
    frequency = [1 / (r + 2.7) for r in ranks]
    items = [[f"w{r}" for r in rng.choices(ranks, frequency, k=n)] for n in (15, 18, 22, 30)]
    docs, leaks = [], set()
    for i in range(900):
        text = [f"w{r}" for r in rng.choices(ranks, frequency, k=rng.choice([80, 300]))]
        if i % 3 == 0:
            k = i // 3 % len(items)
            place = rng.randrange(len(text))
            text[place:place] = items[k]
            leaks.add((i, k))
        docs.append((i, " ".join(text)))
    got = decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string"),
    )
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == leaks


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert decontaminate.find_leaks(none, items).count() == 0
    assert decontaminate.find_leaks(none.union(spark.createDataFrame([(1, "a b")], none.schema)), items.limit(0)).count() == 0
