"""Each operator applied to its whole table; every function takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.llm import bpe, decontaminate, line_dedup, mixing, ranked_search, secrets, simhash, suffix_tree, token_files, toxicity
from cartpath.sources.tables import table_path

#: Wanted shares of the tokens by language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.17, "es": 0.13}

END_ID = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), words=4, most_bits=4)


def _fold(parts: int) -> Column:
    """A document's fold from 0 to ``parts`` - 1, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels"), _fold(5) != 0)
    return toxicity.score(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, word for word or reworded."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def language_mixer(spark: SparkSession, docs: DataFrame, data_dir: str) -> mixing.Mixer:
    """Rates that bring ``docs`` to ``LANGUAGE_WEIGHTS``; the labelled documents show what each language looks like."""
    known = _table(spark, data_dir, "documents").select("doc_id", "text", F.col("lang").alias("domain"))
    labelled = _table(spark, data_dir, "labels").select("doc_id").join(known.select("doc_id", "domain"), "doc_id")
    model = mixing.learn_domains(known, labelled, list(LANGUAGE_WEIGHTS), mixing.MixParams())
    return mixing.fit_rates(docs, model, LANGUAGE_WEIGHTS)


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document should appear for the languages to reach their shares of the tokens."""
    docs = _table(spark, data_dir, "documents")
    return mixing.document_rates(docs, language_mixer(spark, docs, data_dir))


def token_digests(docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` with the tokenizer in ``TOKENIZER_DIR``, read the files back and sum them up."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = token_files.read_token_files(token_files.write_token_files(docs, path, END_ID))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from the written files."""
    return token_digests(_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document. A document counts as a repository and its source as the owner."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"), F.col("doc_id"), F.col("source"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", test)).cast("long")

    def of_kind(kind: str) -> Callable[[Column], Column]:
        return lambda s: s["kind"] == kind

    return found.select(
        "doc_id",
        *[count(of_kind(kind)).alias(f"n_{kind}") for kind in secrets.PATTERNS],
        F.sha2(places(F.filter("spans", lambda s: s["kind"].isin(*secrets.PATTERNS))), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
        count(lambda s: s["example"]).alias("n_examples"),
        count(lambda s: s["owners"] == 1).alias("n_of_one_owner"),
    )


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus, exactly or with up to two edits."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a suffix tree; a seventh of the ids is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    tree, words = suffix_tree.train(docs.where(~held_out))
    return suffix_tree.score(docs, tree, words).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's byte-level token ids, and checksum of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = _table(spark, data_dir, "documents").select("doc_id", bpe.encode("text", path).alias("ids"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", path), 256).alias("decoded_sha256"),
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
