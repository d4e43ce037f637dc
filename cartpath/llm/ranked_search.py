"""Ranked search of all documents for many queries at once.

Queries that share terms also share work. Sets of terms that several queries
hold become nodes of their own in a graph of sums, from single terms up to
whole queries, so a document's part for such a set is added up once and every
query that holds the set builds on it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpath.llm.batches import pieces
from cartpath.sources.tables import run_folder, save_at

#: Terms of queries that are answered in one pass over the documents.
MOST_TERMS = 500_000
#: Queries, and terms of each, among which shared sets are looked for together. They bound the time for it, not what is found.
SHARED_QUERIES, SHARED_TERMS = 512, 64
PIECE_BYTES, MOST_SUMS = 2 << 20, 8 << 20

_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Terms of all texts in order, as bytes, and how many each text has.

    A term is a run of ASCII letters, digits and other than ASCII characters, with A-Z in lower case. NULL has none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    if not size:
        return pa.array([], pa.large_binary()), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first : first + size]
    inside, edge = _TERM[data], np.zeros(size + 1, bool)
    edge[offsets - first] = True
    starts = inside & edge[:-1]
    starts[1:] |= inside[1:] & ~inside[:-1]
    kept = np.cumsum(inside)  # how many of the bytes so far belong to terms
    begins = np.flatnonzero(starts)
    places = np.append(kept[begins] - 1, kept[-1])
    terms = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(places), pa.py_buffer(_LOWER[data[inside]])])
    return terms, np.diff(np.searchsorted(begins, offsets - first))


class Sums(NamedTuple):
    """A graph of sums: ``terms[i]`` is the term of node i, each of ``pairs`` a further node, and ``queries`` the nodes to add up for each."""

    terms: list[int]
    pairs: list[tuple[int, int]]
    queries: list[list[int]]


def share_sums(queries: list[Counter[int]]) -> Sums:
    """Replace terms that two or more queries have in common by nodes, the most common pairs first, until no pair is.

    The second occurrence of a term in a query is a node beside the first.
    """
    known: dict[tuple[int, int], int] = {}
    held = [[known.setdefault((t, i), len(known)) for t, n in sorted(q.items()) for i in range(n)] for q in queries]
    often = Counter(node for nodes in held for node in nodes)
    pairs: list[tuple[int, int]] = []
    found: list[list[int]] = []
    for first in range(0, len(held), SHARED_QUERIES):
        parts: list[tuple[int, set[int]]] = []
        for i, nodes in enumerate(held[first : first + SHARED_QUERIES]):
            nodes.sort(key=lambda node: (-often[node], node))
            parts += [(i, set(nodes[j : j + SHARED_TERMS])) for j in range(0, len(nodes), SHARED_TERMS)]
        _share([nodes for _, nodes in parts], len(known), pairs)
        group: list[list[int]] = [[] for _ in held[first : first + SHARED_QUERIES]]
        for i, nodes in parts:
            group[i] += sorted(nodes)
        found += group
    return Sums([t for t, _ in known], pairs, found)


def _share(sets: list[set[int]], first: int, pairs: list[tuple[int, int]]) -> None:
    """Put nodes for common pairs into ``sets`` and append the pairs to ``pairs``; their numbers start at ``first``."""
    where = defaultdict(set)
    for i, nodes in enumerate(sets):
        for node in nodes:
            where[node].add(i)
    while True:
        counts, before = Counter(pair for nodes in sets for pair in combinations(sorted(nodes), 2)), len(pairs)
        for _, (a, b) in sorted((-n, pair) for pair, n in counts.items() if n > 1):
            both = where[a] & where[b]
            if len(both) > 1:
                node = first + len(pairs)
                pairs.append((a, b))
                where[a], where[b], where[node] = where[a] - both, where[b] - both, both
                for i in both:
                    sets[i] -= {a, b}
                    sets[i].add(node)
        if len(pairs) == before:
            return


def _query_blocks(queries: DataFrame, id_col: str) -> Iterator[tuple[list, pa.Array, list[Counter[int]]]]:
    """Ids of some queries at a time, their different terms, and how often each query has each of these by number."""
    ids, texts, size = [], [], 0
    for row in queries.select(id_col, "text").toLocalIterator():
        terms, _ = split_terms(pa.array([row[1]], pa.string()))
        if ids and size + len(terms) > MOST_TERMS:
            yield _block(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(terms)
        size += len(terms)
    if ids:
        yield _block(ids, texts)


def _block(ids: list, texts: list[pa.Array]) -> tuple[list, pa.Array, list[Counter[int]]]:
    terms = pc.unique(pa.concat_arrays(texts))
    return ids, terms, [Counter(pc.index_in(text, value_set=terms).to_pylist()) for text in texts]


def _postings(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """For each document how many terms it has, and which of ``terms`` how often."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            words, sizes = split_terms(piece.column("text"))
            found = pc.fill_null(pc.index_in(words, value_set=terms), -1).to_numpy().astype(np.int64)
            keys = (np.repeat(np.arange(len(sizes)), sizes) * len(terms) + found)[found >= 0]
            keys, counts = np.unique(keys, return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(sizes) + 1) * len(terms)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (keys % max(len(terms), 1), counts)]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(sizes), *lists], ["doc_id", "size", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, size long, terms array<int>, counts array<int>")


def _best(found: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` first columns of each query in ``found``, whose rows are query, negative score, whether an id is there, and id."""
    found = found[:, np.lexsort(found[::-1])]
    starts = np.flatnonzero(np.diff(found[0], prepend=-1))
    place = np.arange(found.shape[1]) - np.repeat(starts, np.diff(np.append(starts, found.shape[1])))
    return found[:, place < most]


def _scores(postings: DataFrame, sums: Sums, weights: np.ndarray, n_docs: int, n_terms: int, most: int) -> DataFrame:
    """Each task's ``most`` best documents for every query, by the query's number."""
    nodes = len(sums.terms) + len(sums.pairs)
    copies = defaultdict(list)
    for node, term in enumerate(sums.terms):
        copies[term].append(node)
    first = np.array([copies[t][0] for t in range(len(weights))], np.int64)
    again = [(node, same[0]) for same in copies.values() for node in same[1:]]

    def score(terms: pa.ListArray, counts: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
        """Scores by query and document."""
        doc = np.repeat(np.arange(len(sizes)), pc.list_value_length(terms).to_numpy())
        term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        length = 75 + 25 * sizes * n_docs // n_terms
        parts = np.zeros((nodes, len(sizes)), np.int64)
        parts[first[term], doc] = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[doc]))
        for node, same in again:
            parts[node] = parts[same]
        for node, (a, b) in enumerate(sums.pairs, len(sums.terms)):
            np.add(parts[a], parts[b], out=parts[node])
        return np.stack([parts[query].sum(axis=0) for query in sums.queries])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = np.zeros((4, 0), np.int64), np.ones(len(sums.queries), np.int64)
        step = max(1, MOST_SUMS // nodes)
        for piece in (batch.slice(i, step) for batch in batches for i in range(0, batch.num_rows, step)):
            scores = score(piece.column("terms"), piece.column("counts"), piece.column("size").to_numpy())
            query, doc = np.nonzero(scores >= least[:, None])
            ids = piece.column("doc_id")
            named, ids = ids.is_valid().to_numpy(zero_copy_only=False), pc.fill_null(ids, 0).to_numpy()
            best = _best(np.concatenate([best, np.stack([query, -scores[query, doc], named[doc], ids[doc]])], axis=1), most)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == most)
            least[full] = -best[1, np.searchsorted(best[0], full, side="right") - 1]
        ids = pa.array(best[3], pa.int64(), mask=best[2] == 0)
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), ids, pa.array(-best[1])], ["query", "doc_id", "score"])

    return postings.mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, id_col: str = "item_id", most: int = 20) -> DataFrame:
    """The ``most`` best documents for the ``text`` of each query: its id, ``rank`` from 1, ``doc_id`` and ``score``.

    A term counts the more, the fewer documents have it, and the oftener it stands in a
    document for the document's length; a term that a query repeats counts each time. Equal scores go by ascending doc_id,
    missing ones first. Documents without a term of the query are left out, and so are queries
    without terms. Rows that repeat an id are documents, or queries, of their own.
    """
    spark, found = docs.sparkSession, []
    for ids, terms, counts in _query_blocks(queries, id_col):
        if not len(terms):
            continue
        folder = run_folder(spark, "ranked_search")
        postings = save_at(_postings(docs, terms), f"{folder}/postings")
        n_docs, n_terms = postings.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
        if not n_terms:
            break
        weights = np.zeros(len(terms), np.int64)
        for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():  # a row for each query term
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        scores = _scores(postings, share_sums(counts), weights, n_docs, n_terms, most)
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, {id_col} {queries.schema[id_col].dataType.simpleString()}")
        found.append(_ranked(scores, most).join(names, "query").select(id_col, "rank", "doc_id", "score"))
    if not found:
        return queries.select(id_col, F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return found[0] if len(found) == 1 else _union(found)


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *others = tables
    for other in others:
        first = first.unionByName(other)
    return first


def _ranked(scores: DataFrame, most: int) -> DataFrame:
    """The best of all tasks, first within groups of tasks, as their number grows with the documents."""
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    groups = Window.partitionBy("query", "tasks").orderBy(*order)
    scores = scores.withColumn("tasks", F.spark_partition_id() % 256).withColumn("rank", F.row_number().over(groups)).where(F.col("rank") <= most)
    return scores.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= most)
