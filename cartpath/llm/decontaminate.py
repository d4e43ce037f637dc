"""Find benchmark passages in documents, also where they were reworded.

Documents are read as overlapping windows of words, weighted by TF-IDF over
all documents. Copies of benchmark passages don't count towards the document frequencies: a
passage that many documents hold would otherwise make its own words look common, and the words
around it would hide it. A window whose weight lies mostly on words that no benchmark
item has can't reach the wanted cosine with any item; the others are stored.
A randomised singular value decomposition of the stored windows and the items
gives a latent space in which windows and items are compared. Each close pair is then checked on the words themselves: the longest common subsequence
must cover most of the item, or half of it where the answer, the item's last words,
stands there word for word.

The benchmark is worked through in blocks of bounded size, each against all
documents; only a block's own words and vectors are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.llm.batches import PUNCTUATION, Words, hash_words, pieces
from cartpath.sources.tables import run_folder, save_at


@dataclass(frozen=True)
class LeakParams:
    window: int = 32
    step: int = 16
    rank: int = 256
    oversample: int = 8
    block_items: int = 256
    counted_items: int = 4096  # share one pass for the document frequencies
    copied_run: int = 4  # words in a row that show a copy of a passage
    weight_rows: int = 1 << 17
    cosine: float = 0.5
    lcs: float = 0.8
    lcs_with_answer: float = 0.5
    answer_words: int = 8


@dataclass
class _Items:
    """A block of benchmark passages. Words are positions in ``terms``, the block's distinct words."""

    ids: list[int]
    words: list[np.ndarray]
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each word among ``terms``, or -1."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1).astype(np.int32)


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words, by its first word."""
    runs = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for i in range(length):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(runs)]
    return runs


class _Copies:
    """Tells where texts copy one of the passages, also with some words changed."""

    def __init__(self, passages: list[np.ndarray], params: LeakParams) -> None:
        self.length, self.reach = params.copied_run, params.step
        self.runs = np.unique(np.concatenate([np.zeros(0, np.uint64), *(_runs(x, self.length) for x in passages)]))
        self.likely = np.zeros(1 << 20, bool)  # by the first bits of a run, as most runs are in no passage
        self.likely[self.runs >> np.uint64(44)] = True

    def near(self, words: Words) -> np.ndarray:
        """Whether each word stands in a run that a passage has, or within reach of one in the same text."""
        runs, size = _runs(words.hashes, self.length), len(words.hashes)
        at = np.flatnonzero(self.likely[runs >> np.uint64(44)])
        at = at[np.isin(runs[at], self.runs) & (words.rows[at] == words.rows[at + self.length - 1])]
        ends = np.cumsum(words.counts)
        low = np.maximum(at - self.reach, (ends - words.counts)[words.rows[at]])
        high = np.minimum(at + self.length + self.reach, ends[words.rows[at]])
        return np.cumsum(np.bincount(low, minlength=size + 1) - np.bincount(high, minlength=size + 1))[:size] > 0


def word_weights(docs: DataFrame, passages: list[np.ndarray], params: LeakParams) -> np.ndarray:
    """Squared inverse document frequency of each hash bucket, counted over every document.

    Words of ``passages`` count where they stand apart from copies of these, and once for all copies.
    Squaring leaves common words so little weight that few windows of other text stay close to an item.
    """
    size = params.weight_rows
    known = np.zeros(size, bool)
    for x in passages:
        known[(x & np.uint64(size - 1)).astype(np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast((_Copies(passages, params), known))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies, known = shared.value
        found, texts = np.zeros(size, np.int64), 0
        for piece in pieces(batches, "text"):
            words = hash_words(piece.column("text"), PUNCTUATION)
            buckets = (words.hashes & np.uint64(size - 1)).astype(np.int64)
            counted = ~(copies.near(words) & known[buckets])
            own = np.sort((words.rows * size + buckets)[counted])
            own = own[np.flatnonzero(np.diff(own, prepend=-1))]
            found += np.bincount(own % size, minlength=size)
            texts += piece.num_rows
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, size)), pa.array(np.append(found[at], texts))], ["bucket", "n"]
        )

    counts = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(size + 1)
    n[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    n[:size] += known
    return np.log((n[size] + 1) / (n[:size] + 0.5)).clip(0.1).astype(np.float32) ** 2


def _weigh(weights: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return weights[(hashes & np.uint64(len(weights) - 1)).astype(np.int64)]


def _passages(benchmark: DataFrame, params: LeakParams) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Ids and words of some items at a time; long items are cut into passages of two windows."""
    total = -(-benchmark.count() // params.counted_items)
    for number in range(total):
        own = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(total)) == number).select("item_id", "text").toArrow()
        ids, words = [], []
        for piece in pieces(own.to_batches(), "text"):
            found = hash_words(piece.column("text"), PUNCTUATION)
            ends = np.cumsum(found.counts)
            for item, a, b in zip(piece.column("item_id").to_pylist(), ends - found.counts, ends, strict=True):
                parts = np.array_split(found.hashes[a:b], max(1, -(-(b - a) // (2 * params.window))))
                ids += [item for x in parts if len(x)]
                words += [x for x in parts if len(x)]
        if ids:
            yield ids, words


def _block(ids: list[int], words: list[np.ndarray], weights: np.ndarray) -> _Items:
    terms = np.unique(np.concatenate(words))
    own_weights = _weigh(weights, terms)
    places = [np.searchsorted(terms, x) for x in words]
    vectors = np.stack([np.bincount(x, minlength=len(terms)) * own_weights for x in places]).astype(np.float32)
    return _Items(ids, places, terms, own_weights, vectors)


def _windows(docs: DataFrame, items: _Items, weights: np.ndarray, params: LeakParams) -> DataFrame:
    """Windows that can reach the cosine with some item, with the words around them as positions in its terms."""
    shortest = min(len(x) for x in items.words)
    margin = max(len(x) for x in items.words)
    share = params.cosine**2 * min(1, shortest / params.window)
    shared = docs.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        for piece in pieces(batches, "text"):
            words = hash_words(piece.column("text"), PUNCTUATION)
            squares = _weigh(weights, words.hashes).astype(np.float64) ** 2
            places = items.places(words.hashes)
            total = np.concatenate([[0], np.cumsum(squares)])
            matched = np.concatenate([[0], np.cumsum(squares * (places >= 0))])
            ends = np.cumsum(words.counts)
            begins = ends - words.counts
            each = np.where(words.counts > 0, np.maximum(1, -(-(words.counts - params.window) // params.step) + 1), 0)
            row = np.repeat(np.arange(piece.num_rows), each)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
            start = begins[row] + nth * params.step
            stop = np.minimum(start + params.window, ends[row])
            close = matched[stop] - matched[start] >= share * (total[stop] - total[start])
            row, start, stop = row[close], start[close], stop[close]
            low, high = np.maximum(start - margin, begins[row]), np.minimum(stop + margin, ends[row])
            around = [places[a:b] for a, b in zip(low, high, strict=True)]
            lengths = np.concatenate([[0], np.cumsum(high - low)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate([np.zeros(0, np.int32), *around])))
            columns = [piece.column("doc_id").take(pa.array(row)), *(pa.array(x) for x in (low - begins[row], start - low, stop - low, np.sqrt(total[stop] - total[start]))), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first_word", "start", "stop", "norm", "words"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, first_word long, start long, stop long, norm double, words array<int>"
    )


def _window_terms(batch: pa.RecordBatch, items: _Items, most: int = 1024) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Windows some at a time: their known words, the words' weights over the window's norm, and where each window begins."""
    lists = batch.column("words")
    flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    begin, size = ends[:-1] + batch.column("start").to_numpy(), batch.column("stop").to_numpy() - batch.column("start").to_numpy()
    norms = batch.column("norm").to_numpy()
    for first in range(0, batch.num_rows, most):
        part = slice(first, min(first + most, batch.num_rows))
        own = np.repeat(np.arange(part.start, part.stop), size[part])
        at = np.arange(len(own)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        places = flat[begin[own] + at]
        own, places = own[places >= 0], places[places >= 0]
        weights = (items.weights[places] / norms[own]).astype(np.float32)
        yield part, places, weights, np.searchsorted(own, np.arange(part.start, part.stop))


def latent_space(windows: DataFrame, items: _Items, params: LeakParams) -> np.ndarray:
    """Right singular vectors (terms x rank) of windows and items together, by one randomised pass.

    With A the stacked rows and R a random matrix, each task adds up its part
    of R'A'A. That small sum gives both an orthonormal basis for the range of A R
    and A in that basis, so no row leaves its task. Items weigh as much as all
    windows together, as it is items that the space has to tell apart.
    """
    width = min(params.rank + params.oversample, len(items.terms))
    shared = windows.sparkSession.sparkContext.broadcast(items)

    def mixer(n: int) -> np.ndarray:
        return np.random.default_rng(7).normal(size=(n, width)).astype(np.float32)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        random = mixer(len(items.terms))
        total, n = np.zeros((len(items.terms), width)), 0
        for batch in batches:
            for part, places, weights, begins in _window_terms(batch, items):
                mixed = np.add.reduceat(random[places] * weights[:, None], begins, axis=0)
                order = np.argsort(places, kind="stable")
                rows = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(places))))[order]
                firsts = np.flatnonzero(np.diff(places[order], prepend=-1))
                total[places[order][firsts]] += np.add.reduceat(mixed[rows] * weights[order][:, None], firsts, axis=0)
                n += part.stop - part.start
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.T.tobytes()])], ["n", "part"])

    def add(a: tuple[int, bytes], b: tuple[int, bytes]) -> tuple[int, bytes]:
        return a[0] + b[0], (np.frombuffer(a[1]) + np.frombuffer(b[1])).tobytes()

    parts = windows.mapInArrow(run, "n long, part binary").rdd.map(lambda r: (r["n"], bytes(r["part"])))
    own = items.vectors / np.linalg.norm(items.vectors, axis=1, keepdims=True)
    random = mixer(len(items.terms))
    n, found = parts.treeReduce(add) if parts.getNumPartitions() else (0, b"")
    scale = max(1.0, n / len(own))
    total = scale * (own @ random).T @ own + (np.frombuffer(found).reshape(width, -1) if found else 0)
    values, vectors = np.linalg.eigh(total @ random)
    kept = values > 1e-6 * values.max()
    inside = (vectors[:, kept] / np.sqrt(values[kept])).T @ total
    return np.linalg.svd(inside, full_matrices=False)[2][: params.rank].T.astype(np.float32)


def common_subsequence(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, all of ``item`` advancing at once as the bits of one number."""
    masks: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        masks[w] = masks.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    open_ = full
    for w in words.tolist():
        hit = open_ & masks.get(w, 0)
        open_ = (open_ + hit | open_ - hit) & full
    return len(item) - open_.bit_count()


def common_share(item: np.ndarray, words: np.ndarray) -> float:
    """Most of ``item`` that any stretch of ``words`` a quarter longer than it has in order."""
    span = len(item) + len(item) // 4
    starts = range(0, max(1, len(words) - span + 1 + len(item) // 8), max(1, len(item) // 8))
    return max(common_subsequence(item, words[a : a + span]) for a in starts) / len(item)


def _contains(words: np.ndarray, run: np.ndarray) -> bool:
    if len(run) > len(words):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(words, len(run)) == run).all(axis=1).any())


def _matches(windows: DataFrame, items: _Items, space: np.ndarray, params: LeakParams) -> DataFrame:
    shared = windows.sparkSession.sparkContext.broadcast((items, space))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, space = shared.value
        latent = items.vectors @ space
        norms = np.linalg.norm(items.vectors, axis=1)
        # An exact copy has cosine 1 however much of the item the space keeps and however short the item is.
        kept = np.maximum((latent**2).sum(axis=1) / norms**2, 0.1)
        size = np.sqrt(np.minimum(1, [len(x) / params.window for x in items.words]))
        target = latent / (norms * kept * size)[:, None]
        present = np.zeros(len(items.terms) + 1, bool)  # the last place is for words that no item has
        for batch in batches:
            lists, out = batch.column("words"), []
            flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            docs, firsts = batch.column("doc_id").to_pylist(), batch.column("first_word").to_pylist()
            for part, places, weights, begins in _window_terms(batch, items):
                cosines = np.add.reduceat(space[places] * weights[:, None], begins, axis=0) @ target.T
                for i, k in zip(*np.nonzero(cosines >= params.cosine), strict=True):
                    at, item = part.start + i, items.words[k]
                    words = flat[ends[at] : ends[at + 1]]
                    # No order has more of the item than stands there at all.
                    present[words] = True
                    there = present[item]
                    present[words] = False
                    possible = there.mean() >= params.lcs_with_answer and there[-params.answer_words :].all()
                    if not possible and there.mean() < params.lcs:
                        continue
                    share = common_share(item, words)
                    answer = _contains(words, item[-params.answer_words :])
                    if share >= params.lcs or answer and share >= params.lcs_with_answer:
                        out.append((docs[at], items.ids[k], min(1.0, float(cosines[i, k])), share, answer, firsts[at]))
            columns = list(zip(*out, strict=True)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_(), pa.int64()]
            names = ["doc_id", "item_id", "cosine", "common_share", "has_answer", "first_word"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return windows.mapInArrow(
        run, "doc_id long, item_id long, cosine double, common_share double, has_answer boolean, first_word long"
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, params: LeakParams = LeakParams()) -> DataFrame:
    """Benchmark items found in documents: one row per doc_id and item_id.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text; other
    columns are ignored. ``common_share`` is the part of the item that the
    document has in order, ``has_answer`` whether the item's last words stand
    there unchanged, ``first_word`` where in the document to look. Letters A-Z match in either case, white space and
    punctuation don't count. NULL and empty texts, on either side, match
    nothing. Rows that repeat an id are read as further text of it.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    folder = run_folder(spark, "leaks")
    found = []
    for ids, words in _passages(benchmark, params):
        weights = word_weights(docs, words, params)
        for first in range(0, len(ids), params.block_items):
            block = slice(first, first + params.block_items)
            items = _block(ids[block], words[block], weights)
            windows = save_at(_windows(docs, items, weights, params), f"{folder}/windows-{len(found)}")
            space = latent_space(windows, items, params)
            found.append(_matches(windows, items, space, params))
    if not found:
        found = [spark.createDataFrame([], "doc_id long, item_id long, cosine double, common_share double, has_answer boolean, first_word long")]
    best = F.max(F.struct("common_share", "cosine", "has_answer", "first_word")).alias("best")
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
