from __future__ import annotations

import random

import pytest

from cartpath.llm import mixing

DOMAINS = {"aa": 0.5, "bb": 0.3, "cc": 0.2}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(8), []
    for i in range(900):
        domain = rng.choices(list(DOMAINS), [8, 1, 1])[0]
        words = [rng.choice([domain, "common"]) + str(rng.randrange(40)) for _ in range(rng.randrange(5, 200))]
        rows.append((i, " ".join(words), domain, 1.5))
    rows += [(1000, None, None, None), (1001, "", "aa", None), (1002, "aa1 " * 100_000, "aa", None), (5, "bb1 bb2", "bb", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, domain string, rate double").cache()


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_expected_tokens_reach_the_targets(docs, least):
    params = mixing.MixParams(least_rate=least)
    model = mixing.learn_domains(docs, docs.select("doc_id", "domain").where("doc_id < 500"), list(DOMAINS), params)
    mixer = mixing.fit_rates(docs, model, DOMAINS, params)
    rows = mixing.document_rates(docs, mixer).collect()
    assert len(rows) == docs.count()
    totals = [sum(r["rate"] * r["n_tokens"] * r["posteriors"][k] for r in rows) for k in range(3)]
    assert [t / sum(totals) for t in totals] == pytest.approx(list(DOMAINS.values()), abs=0.02)
    assert all(r["rate"] >= least and abs(r["copies"] - r["rate"]) < 1 for r in rows)
    truth = {r["doc_id"]: r["domain"] for r in docs.where("rate is not null").collect()}
    hits = [list(DOMAINS)[max(range(3), key=r["posteriors"].__getitem__)] == truth[r["doc_id"]] for r in rows if truth.get(r["doc_id"]) and r["n_tokens"] > 4]
    assert sum(hits) > 0.97 * len(hits)

    out = mixing.mixed(docs, mixer)
    assert out.schema == docs.schema
    assert out.count() == sum(r["copies"] for r in rows)


def test_no_rows(docs):
    none = docs.limit(0)
    model = mixing.learn_domains(none, none.select("doc_id", "domain"), list(DOMAINS), mixing.MixParams())
    assert mixing.document_rates(none, mixing.fit_rates(none, model, DOMAINS)).count() == 0
