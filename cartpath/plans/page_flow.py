"""Which kind of page follows which within a web session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpath.sources.tables import materialize


def page_flow(page_views: DataFrame) -> DataFrame:
    """Views by kind of page and kind of the session's next page, or by ``is_exit`` where the session ends.

    Views of a session follow each other by time, then by ``page_behavior``, NULL last. Copies of a row count once.
    ``share`` is the part of the page's views. Rows are dealt in sorted ranges, so a session of very many
    views lies in several tasks: followers are found within each range, and where a session goes on in another,
    from the first and last view of each. Views without a session count as one session's, which ``sessions`` leaves out.
    """
    parts = int(page_views.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = page_views.repartitionByRange(parts, "session_id", "ts", F.col("page_behavior").asc_nulls_last()).distinct()
    place = F.struct("ts", F.col("page_behavior").isNull().alias("unknown"), F.col("page_behavior").alias("page"))
    rows = materialize(ranges.select("session_id", place.alias("view"), F.spark_partition_id().alias("part")), "page_views_in_order")

    following = F.lead("view").over(Window.partitionBy("part", "session_id").orderBy("view"))
    within = rows.withColumn("next", following).where(F.col("next").isNotNull())
    slices = rows.groupBy("session_id", "part").agg(F.max("view").alias("view"), F.min("view").alias("first"))
    across = slices.withColumn("next", F.lead("first").over(Window.partitionBy("session_id").orderBy("part")))
    steps = within.select("session_id", "view", "next").unionByName(across.select("session_id", "view", "next"))

    keys = ["page", "next_page", "is_exit"]
    steps = steps.select("session_id", F.col("view.page").alias("page"), F.col("next.page").alias("next_page"), F.col("next").isNull().alias("is_exit"))
    by_session = steps.groupBy("session_id", *keys).agg(F.count(F.lit(1)).alias("views"))
    counts = by_session.groupBy(*keys).agg(F.sum("views").alias("views"), F.count("session_id").alias("sessions"))
    return counts.withColumn("share", F.col("views") / F.sum("views").over(Window.partitionBy("page")))  # a row for each kind of next page


PAGE_FLOW_SQL = """
WITH steps AS (
  SELECT session_id, page_behavior AS page, LEAD(page_behavior) OVER w AS next_page,
         ROW_NUMBER() OVER w = COUNT(*) OVER (PARTITION BY session_id) AS is_exit
  FROM (SELECT DISTINCT * FROM web_page_views)
  WINDOW w AS (PARTITION BY session_id ORDER BY ts, page_behavior NULLS LAST)
)
SELECT page, next_page, is_exit, COUNT(*) AS views, COUNT(DISTINCT session_id) AS sessions,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY page) AS share
FROM steps GROUP BY 1, 2, 3
"""
