"""Near-duplicate documents by SimHash.

A document's fingerprint has bit i set when more than half of its shingles'
64-bit hashes have it set, so documents that share most shingles differ in
few bits. Fingerprints within a given number of bits are linked.

To find the links, the 64 bits are read as 32 segments of two, and each
fingerprint becomes the vector of its segments' bit counts. The Manhattan
distance of two such vectors is never more than the number of differing
bits. With at most d differences spread over d + 4 groups of segments, four groups
at least have equal counts; those four name a cell of a grid, and only
fingerprints that share a cell are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.llm.batches import pieces, text_bytes
from cartpath.operators.graph import connected_components
from cartpath.sources.tables import run_folder, save_at

SEED = 42
EQUAL_GROUPS = 4
#: A cell with more fingerprints is compared block by block, each pair of blocks by a task of its own.
BLOCK_ROWS = 1000

_LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of one text over runs of ``words`` lower-cased words; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate((len(t) + 1 for t in tokens), initial=0))
    first = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(ends, ends[first:], strict=False)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint as a signed 64-bit number. NULL text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = np.array([fingerprint(x, words) for x in text_bytes(piece.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _counts(x: np.ndarray) -> np.ndarray:
    """Bit count of each two-bit segment in unary (00, 01, 11): differing bits are then the Manhattan distance."""
    low = np.uint64(_LOW_BITS)
    half = x >> np.uint64(1)
    return ((x | half) & low) | ((x & half & low) << np.uint64(1))


def _counts_column(x: Column) -> Column:
    low, half = F.lit(_LOW_BITS), F.shiftrightunsigned(x, 1)
    return x.bitwiseOR(half).bitwiseAND(low).bitwiseOR(F.shiftleft(x.bitwiseAND(half).bitwiseAND(low), 1))


def _choices(groups: int) -> dict[tuple[int, ...], list[tuple[int, ...]]]:
    """All choices of ``EQUAL_GROUPS`` groups, each under one of few smaller choices that it contains."""
    left, found = set(combinations(range(groups), EQUAL_GROUPS)), {}
    while left:
        part = max(combinations(range(groups), EQUAL_GROUPS - 1), key=lambda part: sum(set(part) <= set(c) for c in left))
        found[part] = sorted(c for c in left if set(part) <= set(c))
        left -= set(found[part])
    return found


def _cells(prints: DataFrame, most: int, tasks: int) -> DataFrame:
    """``(fingerprint, place, cell)``: a grid cell for each choice of groups that may have equal counts.

    Cells that have all but one group in common are in the same place. Fingerprints are sent to their places, which
    are far fewer than their cells, and the cells are made there.
    """
    groups = most + EQUAL_GROUPS

    def mask(chosen: Iterable[int]) -> int:
        bits = sum(3 << 2 * s for s in range(32) if s % groups in chosen)
        return bits - (1 << 64) if bits >> 63 else bits

    def by_part(masks: Iterable[int]) -> Column:
        return F.get(F.array(*[F.lit(m).cast("long") for m in masks]), F.col("part"))

    choices, counts = _choices(groups), _counts_column(F.col("fingerprint"))
    sent = prints.select("fingerprint", F.explode(F.array(*map(F.lit, range(len(choices))))).alias("part"))
    place = F.xxhash64("part", counts.bitwiseAND(by_part(map(mask, choices))))
    sent = sent.withColumn("place", place).repartition(tasks, "place")
    # Where a place has fewer cells than others, empty masks fill the list up.
    longest = max(map(len, choices.values()))
    masks = [by_part(mask(c[k]) if k < len(c) else 0 for c in choices.values()) for k in range(longest)]
    cells = F.array(*[F.xxhash64(m, counts.bitwiseAND(m)) for m in masks])
    empty = F.xxhash64(F.lit(0).cast("long"), F.lit(0).cast("long"))
    return sent.select("fingerprint", "place", F.explode(cells).alias("cell")).where(F.col("cell") != empty)


def spanning_links(prints: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Positions of links that join what links of ``most`` bits join, without listing every pair."""
    counts, links, left = _counts(prints), [], np.arange(len(prints))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(counts[left] ^ counts[at]) <= most
            near[near] = np.bitwise_count(prints[left[near]] ^ prints[at]) <= most
            found = left[near].tolist()
            links += [(at, i) for i in found]
            queue += found
            left = left[~near]
    return links


def _links(prints: DataFrame, most: int) -> DataFrame:
    """Links ``(a, b)`` between documents that stand for distinct fingerprints, enough to connect every group."""
    # A few megabytes of fingerprints have many times as much in cells, so they are dealt out to more tasks than their size asks for.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = _cells(prints.repartition(tasks, "doc_id"), most, 2 * tasks)
    # A window instead of counts joined back: each cell has a row for every choice of groups, too many to shuffle.
    shared = cells.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("place", "cell"))).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    groups = (
        shared.withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("place", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .distinct()
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            found = lists.flatten().to_numpy()
            ends = np.cumsum([0, *lists.value_lengths().to_pylist()]).tolist()
            links = []
            for a, b in zip(ends, ends[1:], strict=False):
                links += [(found[a + i], found[a + j]) for i, j in spanning_links(found[a:b].view(np.uint64), most)]
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["left", "right"])

    links = groups.mapInArrow(run, "left long, right long").distinct()
    for end, name in (("left", "a"), ("right", "b")):
        links = links.join(prints.select(F.col("fingerprint").alias(end), F.col("doc_id").alias(name)).hint("merge"), end)
    return links.select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, most_bits: int = 4
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Words are what white space separates, A-Z in lower case; a text of fewer
    than ``words`` words is one shingle, one without words has fingerprint 0.
    ``component_id`` is the smallest id that a chain of links of at most
    ``most_bits`` differing bits reaches. Rows with equal texts share a
    fingerprint and so a component; rows that repeat an id stay. Rows
    without an id get no say in naming components: their component is
    another row's id, or NULL if no linked row has one.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    prints = save_at(fingerprints(docs, id_col, text_col, words), f"{folder}/fingerprints")
    distinct = save_at(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{folder}/distinct")
    # A node needs an id even where no row of its fingerprint has one.
    named = distinct.where("first_id is not null").select(F.col("first_id").alias("doc_id"), "fingerprint")
    links = save_at(_links(named, most_bits), f"{folder}/links")
    groups = connected_components(links, "a", "b")
    # These tables grow with the documents, and several would be broadcast through the driver at once without the hints.
    components = distinct.join(groups.hint("merge"), F.col("first_id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "first_id").alias("component_id")
    )
    components = save_at(components, f"{folder}/components")
    return prints.join(components.hint("merge"), F.col("fingerprint") == F.col("print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
