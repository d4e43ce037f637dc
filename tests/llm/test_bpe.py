"""Encoding and decoding with byte-level tokenizers."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartpath.llm import bpe, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _merged(word, merges):
    """Apply each merge to the whole word in turn, from left to right."""
    parts = [bytes([b]) for b in word]
    for left, right in merges:
        i = 0
        while i < len(parts) - 1:
            if (parts[i], parts[i + 1]) == (left, right):
                parts[i : i + 2] = [left + right]
            i += 1
    return parts


def test_automaton_gives_what_the_merges_leave():
    deal = random.Random(5)
    for _ in range(40):
        texts, merges = [b"a", b"b", b"c"], []
        while len(merges) < 25:
            pair = deal.choice(texts), deal.choice(texts)
            # As when merges are learned: only from tokens that the merges before leave side by side.
            if b"".join(pair) not in texts and _merged(b"".join(pair), merges) == list(pair):
                merges.append(pair)
                texts.append(b"".join(pair))
        ids = {text: i for i, text in enumerate(texts)}
        automaton = bpe.Automaton(ids, merges)
        for _ in range(100):
            word = bytes(deal.choices(b"abc", k=deal.randint(0, 14)))
            assert [texts[i] for i in automaton.encode(word)] == _merged(word, merges), (merges, word)


def test_ids_and_texts_agree_with_the_tokenizer(spark):
    deal, known = random.Random(6), Tokenizer.from_file(PATH)
    parts = ["the", "in", "a", "e", "t", " ", "  ", "\n", "\t", "é", "Ã", "!", "--", "12", "'s", "ñ", "日本", "😀", "<|endoftext|>", "<|", "\x00", "\x85", " "]
    texts = [None, "", " ", *("".join(deal.choices(parts, k=deal.randint(1, 40))) for _ in range(500)), "ab" * 5000, "the end. " * 20000]
    rows = spark.createDataFrame([(i, x, "x") for i, x in enumerate(texts)], "doc_id long, text string, ids string")
    found = rows.select("doc_id", bpe.encode("text", PATH).alias("found")).withColumn("text", bpe.decode("found", PATH))
    for row in found.collect():
        text = texts[row.doc_id] or ""
        want = known.encode(text, add_special_tokens=False).ids
        assert row.found == want
        assert row.text == text == known.decode(want, skip_special_tokens=False)


def test_decoding_ids_that_stand_for_no_text(spark):
    rows = spark.createDataFrame([(0, [999999, 64, None, -1]), (1, None), (2, []), (3, [160])], "doc_id int, ids array<int>")
    assert [x.text for x in rows.select(bpe.decode("ids", PATH).alias("text")).collect()] == ["a", "", "", "�"]


def test_every_document_is_encoded_once(spark, tmp_path):
    texts = [(3, "one two"), (3, "one two"), (None, None)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").withColumn("n_tokens", F.lit(0))
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.encoded_documents(spark, str(tmp_path)).collect()
    assert sorted((x.doc_id or 0, x.n_tokens) for x in found) == [(0, 0), (3, 2), (3, 2)]
    rows.limit(0).write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
    assert queries.encoded_documents(spark, str(tmp_path)).count() == 0
