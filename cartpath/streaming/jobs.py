"""Streaming jobs: ingest of landing logs and running daily counts.

Each job reads a log folder as a file stream, processes what has landed
(``availableNow``), and can be restarted at any point: the checkpoint records
which files were processed and every per-batch merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartpath.config import PurchaseParams
from cartpath.functions.columns import funnel_flags
from cartpath.plans import views as V
from cartpath.sources.schemas import SCHEMAS
from cartpath.sources.tables import read_table
from cartpath.streaming.common import (
    BATCH,
    append_new_rows,
    batch_days,
    read_batches,
    read_stream,
    run_available,
    stream_state,
    write_batch,
)

DEFAULT = PurchaseParams()


def _schema(**types: str) -> T.StructType:
    schema = T.StructType()
    for name, kind in types.items():
        schema.add(name, kind)
    return schema


def stream_ingest(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Continuously ingest raw log ``name``: distinct rows, partitioned by landing day.

    Repeats are removed within each batch and against what earlier batches
    stored, so copies arriving in different batches are kept once; no
    lateness limit applies, late rows are stored under the day they landed.
    """
    target, checkpoint = stream_state(spark, f"ingest_{name}", data_dir)
    stream = read_stream(spark, data_dir, name, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(batch, target, batch_id)

    run_available(stream.writeStream.foreachBatch(merge), checkpoint)
    return read_batches(spark, target, SCHEMAS[name]).select(*SCHEMAS[name].fieldNames())


def stream_page_view_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming page view ingest; final rows equal the batch ingest."""
    return stream_ingest(spark, data_dir, "web_page_views")


def stream_app_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming app event ingest; final rows equal the batch ingest."""
    return stream_ingest(spark, data_dir, "app_events")


SESSION_FLAG_TOTALS = (
    ("has_marketplace", "marketplace_sessions"),
    ("has_view", "view_sessions"),
    ("has_cart_add", "cart_add_sessions"),
    ("has_checkout", "checkout_sessions"),
)


SESSION_COUNTS = ("sessions", *[out for _, out in SESSION_FLAG_TOTALS])
#: What a batch is the first to tell about a session: 1 if it is new, and 1 for each flag that it did not have before.
SESSION_NEWS = _schema(dt="string", session_id="string", **dict.fromkeys(SESSION_COUNTS, "integer"))
SESSION_TOTALS = _schema(dt="string", **dict.fromkeys(SESSION_COUNTS, "long"))


def merge_session_funnel_batch(batch: DataFrame, batch_id: int, news_path: str, totals_path: str) -> None:
    """Fold one batch of web sessions into the daily session funnel.

    Sessions are compared with what earlier batches told of them, and what is new is added to the day's counts.
    """
    days = batch_days(batch)
    if not days:
        return
    flags = funnel_flags()
    told = batch.where(F.col("session_id").isNotNull()).groupBy("dt", "session_id").agg(
        F.lit(1).alias("sessions"), *[F.max(flags[flag]).alias(out) for flag, out in SESSION_FLAG_TOTALS]
    )
    spark = batch.sparkSession
    known = read_batches(spark, news_path, SESSION_NEWS).where(F.col("dt").isin(days) & (F.col(BATCH) < batch_id))
    known = known.groupBy("dt", "session_id").agg(F.struct(*[F.max(c).alias(c) for c in SESSION_COUNTS]).alias("known"))
    news = [(F.col(c) > F.coalesce(F.col(f"known.{c}"), F.lit(0))).cast("int").alias(c) for c in SESSION_COUNTS]
    news = told.join(known, ["dt", "session_id"], "left").select("dt", "session_id", *news)
    write_batch(news.where(F.greatest(*SESSION_COUNTS) > 0), news_path, batch_id, "dt")
    written = read_batches(spark, news_path, SESSION_NEWS).where(F.col("dt").isin(days) & (F.col(BATCH) == batch_id))
    write_batch(written.groupBy("dt").agg(*[F.sum(c).alias(c) for c in SESSION_COUNTS]), totals_path, batch_id)


def stream_daily_session_funnel(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running daily session funnel over streaming web sessions."""
    base, checkpoint = stream_state(spark, "daily_session_funnel", data_dir)
    news_path, totals_path = f"{base}/news", f"{base}/totals"
    stream = read_stream(spark, data_dir, "web_sessions", max_files_per_trigger)
    run_available(
        stream.writeStream.foreachBatch(lambda b, i: merge_session_funnel_batch(b, i, news_path, totals_path)), checkpoint
    )
    return read_batches(spark, totals_path, SESSION_TOTALS).groupBy("dt").agg(*[F.sum(c).alias(c) for c in SESSION_COUNTS])


#: A product's views in a session by batch; ``sessions`` is 1 in the first batch that has the session, and 0 for views without one.
VIEW_NEWS = _schema(dt="string", source="string", product_id="long", session_id="string", views="long", sessions="integer")
VIEW_TOTALS = _schema(dt="string", source="string", product_id="long", views="long", sessions="long")


def merge_product_view_batch(batch: DataFrame, batch_id: int, news_path: str, totals_path: str) -> None:
    """Fold one batch of product views into the daily product view counts.

    Views add up; a session counts with the first batch that has it.
    """
    days = batch_days(batch)
    if not days:
        return
    keys, spark = ["dt", "source", "product_id", "session_id"], batch.sparkSession
    known = read_batches(spark, news_path, VIEW_NEWS).where(F.col("dt").isin(days) & (F.col(BATCH) < batch_id) & (F.col("sessions") == 1))
    views = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("views")).join(known.select(*keys, F.lit(1).alias("known")), keys, "left")
    first = (F.col("known").isNull() & F.col("session_id").isNotNull()).cast("int")
    write_batch(views.select(*keys, "views", first.alias("sessions")), news_path, batch_id, "dt")
    written = read_batches(spark, news_path, VIEW_NEWS).where(F.col("dt").isin(days) & (F.col(BATCH) == batch_id))
    totals = written.groupBy("dt", "source", "product_id").agg(F.sum("views").alias("views"), F.sum("sessions").alias("sessions"))
    write_batch(totals, totals_path, batch_id)


def stream_daily_product_views(
    spark: SparkSession,
    data_dir: str,
    p: PurchaseParams = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily product view counts maintained while web and app logs stream in."""
    base, checkpoint = stream_state(spark, "daily_product_views", data_dir)
    news_path, totals_path = f"{base}/news", f"{base}/totals"
    web = V.web_product_views(read_stream(spark, data_dir, "web_page_views", max_files_per_trigger), p)
    app = V.app_product_views(read_stream(spark, data_dir, "app_events", max_files_per_trigger), p)
    views = (
        web.select(*V.VIEW_COLUMNS)
        .unionByName(app.select(*V.VIEW_COLUMNS))
        .where(F.col("product_id").isNotNull())
    )
    run_available(
        views.writeStream.foreachBatch(lambda b, i: merge_product_view_batch(b, i, news_path, totals_path)), checkpoint
    )
    totals = read_batches(spark, totals_path, VIEW_TOTALS)
    return totals.groupBy("dt", "source", "product_id").agg(F.sum("views").alias("views"), F.sum("sessions").alias("sessions"))


def stream_order_session_app_views(
    spark: SparkSession,
    data_dir: str,
    p: PurchaseParams = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming app product views linked to the orders whose sessions they belong to.

    A stream-static inner join against the order-session links; the file
    sink's commit log makes every batch's output appear exactly once.
    """
    target, checkpoint = stream_state(spark, "order_session_app_views", data_dir)
    app = V.app_product_views(read_stream(spark, data_dir, "app_events", max_files_per_trigger), p)
    links = read_table(spark, data_dir, "order_sessions").select("order_id", "session_id")
    linked = app.join(links, "session_id").select("order_id", "session_id", "product_id", "dt")
    run_available(linked.writeStream.format("parquet").option("path", target), checkpoint)
    return spark.read.schema(linked.schema).parquet(target)


# DuckDB statements of the final results once every landed file is processed.
STREAM_PAGE_VIEW_INGEST_SQL = "SELECT DISTINCT * FROM web_page_views"
STREAM_APP_EVENT_INGEST_SQL = "SELECT DISTINCT * FROM app_events"
STREAM_DAILY_SESSION_FUNNEL_SQL = """
WITH flagged AS (
  SELECT dt, session_id,
    CASE WHEN CAST(browse_products AS BIGINT) + view_product + search_products + save_product
              + cart_add + cart_remove + view_cart + checkout_launch + checkout_order_review
              + checkout_shipping + checkout_billing_and_payment + checkout_order_confirmation >= 1
         THEN 1 ELSE 0 END AS has_marketplace,
    CASE WHEN view_product > 0 THEN 1 ELSE 0 END AS has_view,
    CASE WHEN cart_add > 0 THEN 1 ELSE 0 END AS has_cart_add,
    CASE WHEN checkout_order_confirmation > 0 THEN 1 ELSE 0 END AS has_checkout
  FROM web_sessions
)
SELECT dt, COUNT(DISTINCT session_id) AS sessions,
       COUNT(DISTINCT CASE WHEN has_marketplace = 1 THEN session_id END) AS marketplace_sessions,
       COUNT(DISTINCT CASE WHEN has_view = 1 THEN session_id END) AS view_sessions,
       COUNT(DISTINCT CASE WHEN has_cart_add = 1 THEN session_id END) AS cart_add_sessions,
       COUNT(DISTINCT CASE WHEN has_checkout = 1 THEN session_id END) AS checkout_sessions
FROM flagged GROUP BY 1
"""
