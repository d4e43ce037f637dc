"""A Merkle manifest of a table: one digest for all rows, and for each row a proof that it belongs.

Rows are the leaves. Those of one group, in order, are hashed in pairs level by
level until one digest is left, and the groups' digests likewise. Levels are
taken many at a time: a block of ``2**BLOCK_LEVELS`` neighbours is one task's
work, on the way up to its own top and, once the blocks above are known, on the
way down to each row's proof.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.sources.tables import run_folder, save_at

BLOCK_LEVELS = 10

NODE = "key string, place long, total long, digest string"
INNER = "key string, place long, item string, digest string, proof string, subroot string, root string"


def leaf(columns: Sequence[Column]) -> Column:
    """Digest of a row's values: each is its length in bytes and its text, and a bare ``-`` if it is NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(digests: list[str], height: int) -> list[list[str]]:
    """The nodes of a tree from its leaves up to ``height``; two neighbours make a node, and so does a last one alone."""
    found = [digests]
    for _ in range(height):
        below = found[-1]
        found.append([_digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return found


def fold(digest: str, proof: str) -> str:
    """The root that ``digest`` and its proof lead to.

    A proof has a step for each level: ``<`` or ``>`` with the digest of the left or right neighbour, ``-`` if there is none.
    """
    at = 0
    while at < len(proof):
        side, other = proof[at], proof[at + 1 : at + 65]
        if side == "-":
            digest, at = _digest(digest), at + 1
        else:
            digest, at = _digest(other + digest if side == "<" else digest + other), at + 65
    return digest


def _tree(block: pd.DataFrame, height: int) -> tuple[pd.DataFrame, list[list[str]]]:
    """A block's nodes in order and the levels above them, up to its own top or, if it is the whole group, to the group's."""
    block = block.sort_values("place")
    return block, levels(block["digest"].tolist(), min(int(block["total"].iloc[0] - 1).bit_length(), height))


def _top(block: pd.DataFrame, height: int) -> pd.DataFrame:
    """The node above a block, with its place among its group's and their number."""
    block, tree = _tree(block, height)
    first = block.iloc[0]
    total = (int(first["total"]) - 1 >> height) + 1
    return pd.DataFrame({"key": [first["key"]], "place": [int(first["place"]) >> height], "total": [total], "digest": tree[-1]})


def _proofs(block: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    """The block's nodes with their steps to the root: those within the block, then those of ``outer``, the node above it."""
    block, tree = _tree(block, height)
    above = outer.iloc[0]
    proofs = [above["proof"]]
    for below in reversed(tree[:-1]):
        steps = ["<" + below[i - 1] if i % 2 else ">" + below[i + 1] if i + 1 < len(below) else "-" for i in range(len(below))]
        proofs = [step + proofs[i // 2] for i, step in enumerate(steps)]
    return block.assign(proof=proofs, subroot=above["subroot"], root=above["root"])


def _inner(block: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    return _proofs(block, outer, height)[["key", "place", "item", "digest", "proof", "subroot", "root"]]


def _leaves(block: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    found = _proofs(block, outer, height)
    found["folded_root"] = list(map(fold, found["claim"], found["proof"]))
    return found[["item", "digest", "subroot", "root", "proof", "folded_root"]]


def _numbered(nodes: DataFrame, folder: str) -> DataFrame:
    """``nodes`` with their place among their key's, by ``item`` and digest, and the number of these.

    A key's nodes lie in many sorted ranges, stored so that a second reading finds the same;
    what is joined back has a row for each key in a range.
    """
    order, parts = ["key", "item", "digest"], int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = nodes.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    stored = save_at(ranges.withColumn("row", F.monotonically_increasing_id()), folder).withColumn("part", F.shiftright("row", 33))
    slices = stored.groupBy("key", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    key = Window.partitionBy("key")
    before = F.coalesce(F.sum("n").over(key.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = slices.select("key", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(key).alias("total"))
    return stored.join(slices, ["key", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _block(height: int) -> list[Column]:
    return [F.col("key"), F.shiftright("place", height).alias("place")]


def _up(nodes: DataFrame, folder: str, height: int) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, again and again until each key has one."""
    tables = [nodes]
    while (tables[-1].agg(F.max("total")).first()[0] or 1) > 1:
        tops = tables[-1].select("key", "place", "total", "digest").groupBy(*_block(height)).applyInPandas(lambda block: _top(block, height), NODE)
        tables.append(save_at(tops, f"{folder}/{len(tables)}").withColumn("item", F.lit("")))
    return tables


def _down(tables: list[DataFrame], outer: DataFrame, height: int) -> DataFrame:
    """Proofs of the nodes in ``tables``, from the last table to the first."""
    for nodes in reversed(tables):
        blocks = nodes.groupBy(*_block(height)).cogroup(outer.groupBy("key", "place"))
        outer = blocks.applyInPandas(lambda block, above: _inner(block, above, height), INNER)
    return outer


def prove(docs: DataFrame, columns: Sequence[str], group: str, order: str, claim: Column | None = None, height: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and check each row's ``claim`` against it.

    Leaves are made of ``columns``. A group's rows ascend by ``order`` and groups by name,
    NULL first in both; rows that agree in ``order`` ascend by digest. ``claim`` is the digest of the row as
    someone else has it, by default its own. Returns for each row ``order``, ``leaf``,
    ``subroot`` (its group's digest), ``root``, ``proof`` (see ``fold``) and ``folded_root``,
    which equals the root if the claim is right. No rows give none.
    A task takes blocks of ``2**height`` nodes.
    """
    folder, kind = run_folder(docs.sparkSession, "manifest"), docs.schema[order].dataType
    own = leaf([F.col(c) for c in columns])
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # in this order NULL is first
    digests = docs.select(F.col(order).alias("item"), name.alias("key"), own.alias("digest"), (own if claim is None else claim).alias("claim"))
    leaves = _numbered(save_at(digests, f"{folder}/digests"), f"{folder}/leaves").withColumn("item", F.col("item").cast("string"))
    tables = _up(leaves, f"{folder}/tops", height)
    groups = _numbered(tables[-1].select(F.lit("").alias("key"), F.col("key").alias("item"), "digest"), f"{folder}/groups")
    group_tables = _up(groups, f"{folder}/group_tops", height)
    top = group_tables[-1].select(F.col("key").alias("key"), F.col("place").alias("place"), "digest")  # not the columns it is matched with
    root = top.select("key", "place", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    found = _down(group_tables, root, height)
    outer = found.select(F.col("item").alias("key"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    outer = _down(tables[1:], save_at(outer, f"{folder}/subroots"), height).select("key", "place", "proof", "subroot", "root")
    blocks = leaves.groupBy(*_block(height)).cogroup(outer.groupBy("key", "place"))
    text = ("item", "digest", "subroot", "root", "proof", "folded_root")
    found = blocks.applyInPandas(lambda block, above: _leaves(block, above, height), ", ".join(f"{c} string" for c in text))
    return found.select(F.col("item").cast(kind).alias(order), F.col("digest").alias("leaf"), *text[2:])
