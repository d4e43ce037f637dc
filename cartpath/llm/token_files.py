"""Token ids in Zstandard files that can be read document by document.

Each document is a frame of its own. The last frame lists the documents' ids,
and a seek table with every frame's sizes and checksum ends the file, in the
layout of the Zstandard seekable format. Any Zstandard tool can unpack such a
file; a reader that wants one document unpacks one frame.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpath.llm.batches import pieces
from cartpath.llm.files import create, open_file
from cartpath.sources.tables import run_folder, save_at

SKIPPABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
MISSING_ID = -(1 << 63)
PIECE_BYTES = 2 << 20
MOST_WORDS = 300_000


class WordTokenizer:
    """Token ids of texts from the ids of their words, each distinct word of a piece encoded once.

    Right for tokenizers that drop white space and never look across it. Words that a piece
    repeats are kept for the next texts, up to ``MOST_WORDS``. Most different words of a corpus occur
    once or twice in it, so memory doesn't grow with the texts seen.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._clear()

    def _clear(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int32)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in order, and how many each has."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int32)]
        for first in range(0, len(words), 2_000):
            found = self.tokenizer.encode_batch_fast(words.slice(first, 2_000).to_pylist(), add_special_tokens=False)
            found = [x.ids for x in found]
            sizes.append(np.fromiter(map(len, found), np.int32, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), np.concatenate(sizes)

    def _keep(self, words: pa.Array, ids: np.ndarray, sizes: np.ndarray, repeated: np.ndarray) -> None:
        if len(self.words) + np.count_nonzero(repeated) > MOST_WORDS:
            self._clear()
        room = repeated & (np.cumsum(repeated) <= MOST_WORDS)
        self.words = pa.concat_arrays([self.words, words.filter(pa.array(room))])
        self.ids = np.concatenate([self.ids, ids[np.repeat(room, sizes)]])
        self.sizes = np.concatenate([self.sizes, sizes[room]])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, ``end_id`` after each text, and where each text ends."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = lists.flatten().dictionary_encode()
        indices = coded.indices.to_numpy()
        place = pc.fill_null(pc.index_in(coded.dictionary, value_set=self.words), -1).to_numpy().copy()
        missing = place < 0
        new = coded.dictionary.filter(pa.array(missing))
        new_ids, new_sizes = self._encode_words(new)
        place[missing] = len(self.words) + np.arange(len(new))
        ids, sizes = np.concatenate([self.ids, new_ids]), np.concatenate([self.sizes, new_sizes])
        self._keep(new, new_ids, new_sizes, np.bincount(indices, minlength=len(missing))[missing] > 1)

        word = place[indices]
        begin, size = (np.cumsum(sizes, dtype=np.int64) - sizes)[word], sizes[word]
        done = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        text_ends = done[np.cumsum(pc.list_value_length(lists).to_numpy())]
        ids = ids[np.repeat(begin - done[:-1], size) + np.arange(done[-1])]
        return np.insert(ids, text_ends, end_id), text_ends + np.arange(1, len(texts) + 1)


@cache
def tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker, which serves many tasks."""
    return WordTokenizer(path)


def write_frames(file: pa.NativeFile, frames: Iterable[bytes]) -> None:
    """Independent frames, then the seek table: both sizes and a checksum for each."""
    pack, table = zstandard.ZstdCompressor(level=1), []
    for data in frames:
        packed = pack.compress(data)
        file.write(packed)
        table.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
    body = b"".join(table) + struct.pack("<IBI", len(table), CHECKSUMS, SEEKABLE)
    file.write(struct.pack("<II", SKIPPABLE, len(body)) + body)


class Frames:
    """Random access to the frames of a file; each is checked as it is read."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        count, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError("not a Zstandard file with a seek table and checksums")
        table = np.frombuffer(file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.packed, self.sizes, self.sums = table.T
        self.starts = np.cumsum(self.packed) - self.packed
        self.unpack = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, i: int) -> bytes:
        data = self.unpack.decompress(self.file.read_at(int(self.packed[i]), int(self.starts[i])))
        if len(data) != self.sizes[i] or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.sums[i]:
            raise ValueError(f"frame {i} is damaged")
        return data


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Write the texts' token ids, in ascending order of doc_id, and return the list of files.

    The list has ``path``, ``n_docs``, ``n_tokens``, ``first_id`` and
    ``start``, the ids in all files before. It is stored, and names only files
    of attempts that succeeded. NULL and empty texts consist of the end id. Rows that
    repeat an id are documents of their own; those without an id come first.
    """
    spark = docs.sparkSession
    work = run_folder(spark, "token_files")
    folder = folder or f"{work}/files"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, own, total = tokenizer(tokenizer_path), [], 0
        width = np.dtype("<u2" if max(end_id, encoder.tokenizer.get_vocab_size()) < 1 << 16 else "<u4")

        def frames(rows: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
            nonlocal total
            for piece in rows:
                ids, ends = encoder.encode(piece.column("text"), end_id)
                data, start = memoryview(ids.astype(width).tobytes()), 0
                for end in (ends * width.itemsize).tolist():
                    yield bytes(data[start:end])
                    start = end
                own.extend(piece.column("doc_id").to_pylist())
                total += len(ids)
            yield struct.pack("<q", width.itemsize) + np.array(own, "<i8").tobytes()

        rows = pieces(batches, "text", PIECE_BYTES)
        first = next(rows, None)
        if first is None:
            return
        path, file = create(folder, ".zst")
        with file:
            write_frames(file, frames(x for part in ([first], rows) for x in part))
        names = ["path", "n_docs", "n_tokens", "first_id"]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (path, len(own), total, own[0])], names)

    rows = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID)).alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    files = save_at(rows.mapInArrow(run, "path string, n_docs long, n_tokens long, first_id long"), f"{work}/list")
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in ``files``; ids as little-endian 32-bit numbers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((r["path"], r["start"]) for b in batches for r in b.to_pylist()):
            with open_file(path) as file:
                frames = Frames(file)
                last = frames[len(frames) - 1]
                width, docs = struct.unpack("<q", last[:8])[0], np.frombuffer(last, "<i8", offset=8).tolist()
                rows, size = [], 0
                for i, doc in enumerate(docs):
                    ids = np.frombuffer(frames[i], f"<u{width}").astype("<u4")
                    rows.append((None if doc == MISSING_ID else doc, start, len(ids), ids.tobytes()))
                    start, size = start + len(ids), size + ids.nbytes
                    if size > PIECE_BYTES or i == len(docs) - 1:
                        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
                        rows, size = [], 0

    # A file is a task's work to read, however few bytes its row in the list has.
    spread = files.select("path", "start").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
