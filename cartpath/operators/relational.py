"""Relational building blocks whose semantics need more than one Spark call.

* ``not_in``: SQL ``NOT IN (subquery)`` with its NULL rules, planned as an
  ordinary anti join (shuffled or broadcast as adaptive execution decides)
  instead of Spark's null-aware anti join, which always broadcasts the
  subquery side whatever its size.
* ``dense_rank_within`` and ``number_rows``: per-group ranks whose windows
  never hold a whole group, so one hot group (a crawler visitor, a huge
  order) never lands whole in a single task's window buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpath.sources.tables import run_folder, save_at


def not_in(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str | None = None,
    null_aware: bool = True,
) -> DataFrame:
    """Rows of ``left`` whose ``left_col`` is NOT IN ``right.right_col``.

    SQL semantics when ``null_aware``: a NULL in the right column empties the
    result; a NULL left key is dropped unless the right side is empty.
    ``null_aware=False`` gives plain NOT EXISTS (left_anti) semantics.

    What SQL needs to know about the right side (empty, holds a NULL, or
    neither) is one scalar subquery evaluated once; the membership test is a
    regular anti join.
    """
    right_col = right_col or left_col
    keys = right.select(F.col(right_col).alias("__key"))
    cond = F.col(left_col) == F.col("__key")
    # Distinct keys: partial aggregation reduces the (often much larger)
    # right side to one row per key and task before it is shuffled or broadcast.
    members = keys.where(F.col("__key").isNotNull()).distinct()
    kept = left.join(members, cond, "left_anti")
    if not null_aware:
        return kept
    # 0: right side empty (keep everything); 1: no NULL key (keep non-NULL
    # left keys); 2: a NULL key (keep nothing).
    state = keys.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit(0))
        .when(F.count_if(F.col("__key").isNull()) == 0, F.lit(1))
        .otherwise(F.lit(2))
    ).scalar()
    return kept.where(
        (state == F.lit(0)) | ((state == F.lit(1)) & F.col(left_col).isNotNull())
    )


def join_back(df: DataFrame, lookup: DataFrame, cols: Sequence[str], extra: str) -> DataFrame:
    """``df`` with column ``extra`` of ``lookup`` matched null-safely on ``cols``.

    ``lookup`` holds one row per key, so rows are never multiplied.
    """
    left, right = df.alias("__row"), lookup.alias("__key")
    cond = None
    for c in cols:
        term = F.col(f"__row.{c}").eqNullSafe(F.col(f"__key.{c}"))
        cond = term if cond is None else cond & term
    return left.join(right, cond, "inner").select(
        *[F.col(f"__row.{c}").alias(c) for c in df.columns], F.col(f"__key.{extra}").alias(extra)
    )


def dense_rank_within(
    df: DataFrame,
    group_col: str,
    order_col: str,
    name: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Adds the dense rank of ``order_col`` within ``group_col`` (NULLs last).

    Ranks are computed on the distinct (group, value) pairs, which a group
    has at most as many of as it has distinct values (days, for a date), and
    joined back null-safely. Equal values share a rank; ranks have no gaps.
    """
    order = F.col(order_col).desc_nulls_last() if descending else F.col(order_col).asc_nulls_last()
    ranks = (
        df.select(group_col, order_col)
        .distinct()
        .withColumn(name, F.dense_rank().over(Window.partitionBy(group_col).orderBy(order)))
    )
    return join_back(df, ranks, [group_col, order_col], name)


def number_rows(
    df: DataFrame,
    group_col: str,
    bucket_col: str,
    tiebreak_col: str,
    name: str = "row_number",
) -> DataFrame:
    """Numbers rows 1..n within ``group_col`` by (``bucket_col``, ``tiebreak_col``).

    Same result as ``row_number() over (partition by group order by bucket,
    tiebreak)`` when rows equal in all three columns are interchangeable
    (exact copies). No task ever holds a whole group: rows are range
    partitioned on (group, bucket, tiebreak), so a visitor holding a third of
    all sessions, even on one day, spans many partitions; rows are numbered
    within their (partition, group, bucket) slice, and each slice is offset
    by the row count of the group's earlier slices, taken from a summary with
    one row per slice. The numbered slices are stored once (in a run folder
    under the checkpoint folder) before the summary is taken, because a range
    partitioning computed twice may draw different bounds and so different
    slices.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_last() for c in (group_col, bucket_col, tiebreak_col)]
    ranged = df.repartitionByRange(parts, *order).withColumn("__part", F.spark_partition_id())
    within = Window.partitionBy("__part", group_col, bucket_col).orderBy(
        F.col(tiebreak_col).asc_nulls_last()
    )
    numbered = save_at(
        ranged.withColumn("__local", F.row_number().over(within)), run_folder(spark, "row_numbers")
    )
    slices = numbered.groupBy(group_col, bucket_col, "__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group_col).orderBy(
        F.col(bucket_col).asc_nulls_last(), F.col("__part")
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        group_col,
        bucket_col,
        "__part",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    joined = join_back(numbered, offsets, [group_col, bucket_col, "__part"], "__offset")
    return joined.withColumn(name, (F.col("__offset") + F.col("__local")).cast("int")).drop(
        "__part", "__local", "__offset"
    )
