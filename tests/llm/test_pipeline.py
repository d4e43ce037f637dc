from __future__ import annotations

import os

import corpus_pipeline
from cartpath.sources.tables import table_path


def test_stages_keep_the_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(table_path(folder, "documents"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns
        after = kept.count()
        assert after > before if name == "language mix" else 0.6 * before < after < before, name
        docs, before = kept, after
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == before


def test_rows_without_an_id_and_repeated_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    passage = spark.read.parquet(table_path(folder, "benchmark")).where("length(text) > 100").first()["text"]
    first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(80)) for name in "abcd")
    rows = [(None, first), (None, second), (None, third), (7, third), (3, third), (3, third), (9, fourth), (9, fourth), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    clean = [(None, first), (None, second), (3, third), (9, fourth)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*clean, (None, passage)], key=str)
    assert sorted(map(tuple, corpus_pipeline.drop_benchmark_leaks(spark, kept, folder).collect()), key=str) == sorted(clean, key=str)


def test_near_duplicates_are_joined_without_a_broadcast(spark):
    docs = spark.createDataFrame([(i, f"text number {i // 2}") for i in range(20)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.count() == 10
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
