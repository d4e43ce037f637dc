"""Products that are viewed in the same sessions, for "also viewed" recommendations.

Pairs are counted without a task that meets a whole session. Every product
leaves its longest session out of the search for pairs: two products with two
sessions in common still meet in the shorter of these. What was left out is
looked up afterwards for the pairs found. So a crawler's session, the longest of
nearly all its products, brings hardly any pairs, and other long sessions are
cut into blocks that are paired one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpath.operators.relational import join_back
from cartpath.sources.tables import materialize

#: Products of a session that one task pairs with as many others.
BLOCK_PRODUCTS = 256


def similar_products(views: DataFrame, most: int = 10, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """For each product the ``most`` others that share the largest part of its sessions.

    ``views`` has ``session_id`` and ``product_id``; rows without either and repeats do not count. ``similarity`` is the
    sessions with both products over those with at least one, from two shared sessions on; equal ones go by smaller id.
    """
    seen = views.select("session_id", "product_id").where(F.col("session_id").isNotNull() & F.col("product_id").isNotNull()).distinct()
    sizes = seen.groupBy("session_id").agg(F.count(F.lit(1)).alias("size"))
    seen = join_back(seen, sizes, ["session_id"], "size").select("session_id", "product_id", F.struct("size", "session_id").alias("session"))
    seen = materialize(seen, "product_sessions")
    products = materialize(
        seen.groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"), F.max("session").alias("longest")), "products"
    )
    found = _pairs(join_back(seen, products, ["product_id"], "longest").where(F.col("session") != F.col("longest")), block)
    for side in "ab":
        of_side = products.select(F.col("product_id").alias(side), F.struct("sessions", "longest", "product_id").alias(f"of_{side}"))
        found = join_back(found, of_side, [side], f"of_{side}")
    # Of the two sessions left out only the shorter can hold both products.
    shorter = F.when(F.col("of_a.longest") < F.col("of_b.longest"), F.struct("of_a.longest.session_id", F.col("b").alias("product_id")))
    found = found.withColumn("left_out", shorter.otherwise(F.struct("of_b.longest.session_id", F.col("a").alias("product_id"))))
    held = seen.select(F.struct("session_id", "product_id").alias("left_out"), F.lit(1).alias("held"))
    found = found.join(held, "left_out", "left").withColumn("shared_sessions", F.col("shared") + F.coalesce("held", F.lit(0)))
    either = F.col("of_a.sessions") + F.col("of_b.sessions") - F.col("shared_sessions")
    found = found.where(F.col("shared_sessions") > 1).withColumn("similarity", F.col("shared_sessions") / either)
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other")), F.struct(F.col("b").alias("product_id"), F.col("a").alias("other"))))
    found = found.select(both.alias("pair"), "shared_sessions", "similarity").select(
        "pair.product_id", F.col("pair.other").alias("similar_product_id"), "shared_sessions", "similarity"
    )
    best = Window.partitionBy("product_id").orderBy(F.col("similarity").desc(), "similar_product_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return found.select("product_id", "similar_product_id", "rank", "shared_sessions", "similarity")


def _pairs(rows: DataFrame, block: int) -> DataFrame:
    """How many sessions of ``rows`` hold both ``a`` and ``b``, for ``a`` < ``b``.

    A session's products are dealt to blocks. Each product goes to every pair of blocks that has its own, so a task joins two blocks only.
    """
    blocks = F.ceil(F.col("session.size") / block).cast("int")
    rows = rows.select("session_id", "product_id", blocks.alias("blocks")).withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = rows.select("session_id", "product_id", "own", every.alias("other"))
    left = dealt.select("session_id", F.col("own").alias("i"), F.col("other").alias("j"), F.col("product_id").alias("a"))
    right = dealt.select("session_id", F.col("other").alias("i"), F.col("own").alias("j"), F.col("product_id").alias("b"))
    met = left.join(right, ["session_id", "i", "j"]).where(F.col("a") < F.col("b"))
    return met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


SIMILAR_PRODUCTS_SQL = """
WITH views AS (
  SELECT DISTINCT session_id, product_id FROM (
    SELECT session_id, COALESCE(page_id, TRY_CAST(NULLIF(regexp_extract(url, '.*pv~([0-9]+)', 1, 's'), '') AS BIGINT)) AS product_id
    FROM web_page_views WHERE page_behavior IN ('VIEW_PRODUCT', 'pvp') AND dt >= '2021-03-01'
    UNION ALL
    SELECT session_id, CAST(object_id AS BIGINT) FROM app_events
    WHERE event_type = 'View' AND entity_type = 'Product' AND (context <> 'Back' OR context IS NULL) AND dt >= '2021-03-01'
  ) WHERE session_id IS NOT NULL AND product_id IS NOT NULL
), totals AS (SELECT product_id, COUNT(*) AS n FROM views GROUP BY 1),
pairs AS (
  SELECT a.product_id, b.product_id AS similar_product_id, COUNT(*) AS shared_sessions
  FROM views a JOIN views b ON a.session_id = b.session_id AND a.product_id <> b.product_id
  GROUP BY 1, 2 HAVING COUNT(*) > 1
), scored AS (
  SELECT p.*, p.shared_sessions / (a.n + b.n - p.shared_sessions) AS similarity
  FROM pairs p JOIN totals a ON a.product_id = p.product_id JOIN totals b ON b.product_id = p.similar_product_id
)
SELECT product_id, similar_product_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_product_id) AS INTEGER) AS rank,
       shared_sessions, similarity
FROM scored QUALIFY rank <= 10
"""
