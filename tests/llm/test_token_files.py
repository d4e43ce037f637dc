from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from cartpath.llm import token_files
from cartpath.llm.files import create, open_file

WORDS = "The quick brown Fox's 12 déjà-vu naïve space <|endoftext|>x ΑΣ 東京 é \x1c ok"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizer_on_whole_texts(spark, path):
    from tokenizers import Tokenizer

    texts = [WORDS, None, "", " \n\t", WORDS * 3, "a  b\r\nc\x0bd\x0ce ", "long " * 200_000, WORDS]
    rows = [(i * 7 % 50, t, "x") for i, t in enumerate(texts)] + [(7, "again", "x"), (None, "no id", "x")]
    files = token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, path string"), path, 1)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    whole, start = Tokenizer.from_file(path), 0
    assert [r["doc_id"] for r in got][1:] == sorted(i for i, *_ in rows if i is not None) and got[0]["doc_id"] is None
    wanted = sorted((i is not None, i or 0, [*whole.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in rows)
    assert wanted == sorted((r["doc_id"] is not None, r["doc_id"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in got)
    for r in got:
        assert (r["start"], r["n_tokens"]) == (start, len(r["ids"]) // 4)
        start += r["n_tokens"]


def test_only_repeated_words_are_kept_between_texts(path, monkeypatch):
    monkeypatch.setattr(token_files, "MOST_WORDS", 5)
    encoder = token_files.WordTokenizer(path)
    for i in range(20):
        text = f"once{i} often often again{i} again{i} Often"  # made up for the test
        ids, ends = encoder.encode(pa.array([text, None, text[::-1]]), 1)
        whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in (text, "", text[::-1])]
        assert ids.tolist() == [x for t in whole for x in [*t, 1]]
        assert ends.tolist() == np.cumsum([len(t) + 1 for t in whole]).tolist()
        kept = encoder.words.to_pylist()
        assert len(kept) <= 5 and not any(w.startswith("once") for w in kept)


def test_no_rows(spark, path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read_token_files(token_files.write_token_files(none, path, 1)).count() == 0


def test_frames_are_read_alone_and_checked(tmp_path):
    data = [b"one" * 100, b"", os.urandom(5000)]
    path, file = create(str(tmp_path), ".zst")
    with file:
        token_files.write_frames(file, data)
    raw = open(path, "rb").read()
    assert zstandard.ZstdDecompressor().stream_reader(raw, read_across_frames=True).read() == b"".join(data)
    frames = token_files.Frames(open_file(path))
    assert [frames[i] for i in (2, 0, 1)] == [data[2], data[0], data[1]]
    spoilt = bytearray(raw)
    spoilt[int(frames.starts[2]) + 2000] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        _ = token_files.Frames(pa.PythonFile(__import__("io").BytesIO(bytes(spoilt)), "r"))[2]
    assert zlib.crc32(frames[0]) == zlib.crc32(data[0])
