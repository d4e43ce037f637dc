"""From raw documents to token files for training a language model.

Each stage takes what the one before kept. Run all of them with ``run(spark, data_dir)``,
where ``data_dir`` holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.llm import decontaminate, mixing, queries, simhash, toxicity
from cartpath.sources.tables import run_folder, save_at, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return toxicity.without_toxic(docs, toxicity.train(docs, labels, F.lit(True)))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` stored with a key ``__row`` of their own, as ids can be missing or repeat."""
    return save_at(docs.withColumn("__row", F.monotonically_increasing_id()), f"{run_folder(spark, 'corpus_rows')}/rows")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest id, or without an id if none has any."""
    rows = _numbered(spark, docs)
    groups = simhash.near_duplicates(rows, id_col="__row", words=4, most_bits=4).select(F.col("doc_id").alias("__row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")).alias("first")
    # Both tables have rows for most documents, too many to be broadcast through the driver.
    kept = groups.join(rows.select("__row", "doc_id").hint("merge"), "__row").groupBy("component_id").agg(first).select("first.__row")
    return rows.join(kept.hint("merge"), "__row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    rows = _numbered(spark, docs)
    texts = rows.select(F.col("__row").alias("doc_id"), "text")
    leaks = decontaminate.find_leaks(texts, spark.read.parquet(table_path(data_dir, "benchmark"))).select(F.col("doc_id").alias("__row"))
    return rows.join(leaks, "__row", "left_anti").select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until the languages have their shares of the tokens."""
    return mixing.mixed(docs, queries.language_mixer(spark, docs, data_dir))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and return each document's place in them."""
    return queries.token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("language mix", mix_languages),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored and read again by the next."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = save_at(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
