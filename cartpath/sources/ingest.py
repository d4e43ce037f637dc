"""Typed ingest of the raw journey logs into stored tables.

Each ingest reads a raw table with its declared schema after checking the
files' own footers against it (a drifted file fails the job), removes exact
repeated rows (all columns equal, NULLs equal), and stores the result. Values
are never trimmed, recased, retyped or filled.

Day-partitioned logs are written partitioned by their landing day; a run that
loads some days replaces exactly those day partitions, also where a day has no
rows any more, so reloading a day never touches the others, and late rows stay
under the day they landed. Before the write, rows are rebalanced by the
partition column so each day is written by a few tasks (adaptive execution
splits a heavy day), rather than every task writing a small file per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.sources.schemas import PARTITION_COLUMNS, SCHEMAS
from cartpath.sources.tables import check_schema, read_table, save_days, save_table, table_path


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; partial aggregation drops repeats map-side."""
    return df.distinct()


def ingest_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    days: Sequence[str] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load raw table ``name``, drop exact repeats and store it as ``target``.

    ``days`` limits a day-partitioned table to those partition values and
    replaces only their partitions; without it the whole table is rewritten.
    Returns the stored rows in declared column order.
    """
    declared = SCHEMAS[name]
    check_schema(spark, table_path(data_dir, name), declared)
    rows = read_table(spark, data_dir, name)
    part = PARTITION_COLUMNS[name]
    if days is not None:
        if part is None:
            raise ValueError(f"{name} is not partitioned by day")
        rows = rows.where(F.col(part).isin(list(days)))
    clean = dedupe_rows(rows)
    if part is not None:
        clean = clean.hint("rebalance", part)
    target = target or name
    if days is None:
        stored = save_table(clean, target, data_dir, part)
    else:
        stored = save_days(clean, target, data_dir, part, days)
    return stored.select(*declared.fieldNames())


# DuckDB statements of what each ingest stores: the distinct input rows.
INGEST_WEB_SESSIONS_SQL = "SELECT DISTINCT * FROM web_sessions"
INGEST_WEB_PAGE_VIEWS_SQL = "SELECT DISTINCT * FROM web_page_views"
INGEST_APP_EVENTS_SQL = "SELECT DISTINCT * FROM app_events"
INGEST_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM order_items"
INGEST_ORDER_SESSIONS_SQL = "SELECT DISTINCT * FROM order_sessions"
INGEST_LISTINGS_SQL = "SELECT DISTINCT * FROM listings"
INGEST_GIFT_CARD_ORDERS_SQL = "SELECT DISTINCT * FROM gift_card_orders"
