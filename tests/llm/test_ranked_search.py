"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import pytest

from cartpath.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain_search(docs, queries, most):
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found = []
    for query, text in queries:
        scores = []
        for doc, count in counts:
            length, score = 75 + 25 * count.total() * n_docs // max(n_terms, 1), 0
            for term in _terms(text):
                if n := count[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for _, c in counts) + 1)))
                    score += weight * (10**9 * n // (1000 * n + 12 * length))
            scores += [(-score, doc is not None, doc or 0)] * (score > 0)
        found += [(query, rank, doc if named else None, -score) for rank, (score, named, doc) in enumerate(sorted(scores)[:most], 1)]
    return found


def _search(spark, docs, queries, most):
    docs = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int").repartition(5)
    queries = spark.createDataFrame([(*row, "x") for row in queries], "item_id string, text string, rank string")
    return sorted(map(tuple, ranked_search.search(docs, queries, most=most).collect()))


@pytest.mark.parametrize("terms_a_pass", [500_000, 60])
def test_best_documents_equal_a_plain_search(spark, monkeypatch, terms_a_pass):
    monkeypatch.setattr(ranked_search, "MOST_TERMS", terms_a_pass)
    deal = random.Random(3)
    words = ["the", "The", "of", "ÉTÉ", "été", "a1", "x_y", "日本", "ﬁn", *(f"w{i}" for i in range(60))]
    text = lambda n: deal.choice([" ", ", ", "\x1c"]).join(deal.choices(words, range(len(words), 0, -1), k=n))
    docs = [(i * 37 % 301, text(deal.randint(1, 60))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, " .,;"), (None, "w3 w4 the"), (None, "w3 w4 the"), (5, docs[0][1]), (5, docs[0][1]), (903, "w7 " * 100_000)]
    shared = text(12)
    queries = [(f"q{i}", f"{shared} {text(6)}" if i % 2 else text(9)) for i in range(12)] + [("none", None), ("no terms", "!?"), ("rare", "unheard of"), ("long", text(300))]
    assert _search(spark, docs, queries, 7) == sorted(_plain_search(docs, queries, 7))


def test_empty_tables(spark):
    assert _search(spark, [], [("q", "word")], 3) == []
    assert _search(spark, [(1, "word")], [], 3) == []


def test_shared_sums_add_up_to_each_query():
    deal = random.Random(4)
    queries = [Counter(deal.choices(range(30), k=deal.randint(0, 90))) for _ in range(40)]
    sums = ranked_search.share_sums(queries)
    nodes = [Counter([term]) for term in sums.terms]
    for a, b in sums.pairs:
        nodes.append(nodes[a] + nodes[b])
    assert [sum((nodes[i] for i in query), Counter()) for query in sums.queries] == queries
    assert len(sums.pairs) + sum(map(len, sums.queries)) < 0.6 * sum(q.total() for q in queries)
