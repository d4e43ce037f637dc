"""Visitor-level views of the web session log.

Every aggregate here is keyed by visitor or session and combines map-side;
the one ordered numbering (``visitor_session_numbers``) uses the
range-partitioned slices of ``cartpath.operators.relational.number_rows`` so
a crawler-like visitor is numbered by many tasks. Identity stitching finds
the connected components of visitors that share accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.config import ReportParams
from cartpath.functions.columns import signed_in
from cartpath.operators.graph import connected_components
from cartpath.operators.relational import join_back, number_rows
from cartpath.sources.tables import materialize


def visitor_first_seen(sessions: DataFrame) -> DataFrame:
    """First and last active day and distinct sessions per visitor."""
    return sessions.groupBy("visitor_id").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count_distinct("session_id").alias("sessions"),
    )


def visitor_session_numbers(sessions: DataFrame) -> DataFrame:
    """Each distinct session numbered within its visitor by (dt, session_id)."""
    distinct = sessions.select("session_id", "visitor_id", "dt").distinct()
    return number_rows(distinct, "visitor_id", "dt", "session_id", "session_number")


def visitor_signed_in_counts(sessions: DataFrame) -> DataFrame:
    """Sessions, signed-in sessions and accounts per visitor."""
    return sessions.groupBy("visitor_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(signed_in(), F.col("session_id"))).alias("signed_in_sessions"),
        F.count_distinct("user_id").alias("accounts"),
    )


def session_duplicate_report(sessions: DataFrame) -> DataFrame:
    """Session ids stored more than once, with copy and variant counts.

    Exact copies are first collapsed by grouping on every column (NULLs
    equal), then counted per session id: two aggregations, no join.
    """
    per_row = sessions.groupBy(*sessions.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_session = per_row.groupBy("session_id").agg(
        F.sum("__copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("variants"),
    )
    return per_session.where(F.col("copies") >= 2)


def session_order_counts(order_sessions: DataFrame) -> DataFrame:
    """Orders linked to each session: rows with an order id, and distinct order ids."""
    return order_sessions.groupBy("session_id").agg(
        F.count("order_id").alias("orders"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )


def approx_daily_visitors(sessions: DataFrame, log_registers: int = ReportParams.approx_log_registers) -> DataFrame:
    """Estimated distinct visitors per day, in one pass.

    Each task keeps one HyperLogLog sketch of bounded size per day and sketches
    merge in the shuffle, so the cost does not grow with a day's visitors. The
    sketch holds small sets exactly and large ones within about 1%.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", log_registers))
    return sessions.groupBy("dt").agg(F.coalesce(sketch, F.lit(0)).cast("double").alias("visitors_estimate"))


def identity_links(sessions: DataFrame) -> DataFrame:
    """Distinct (visitor, account) edges from sessions carrying both ids."""
    return (
        sessions.where(F.col("visitor_id").isNotNull() & F.col("user_id").isNotNull())
        .select("visitor_id", "user_id")
        .distinct()
    )


def visitor_identity_groups(sessions: DataFrame) -> DataFrame:
    """Connected groups of visitors and accounts; each visitor gets its group's
    smallest visitor id, and the group's visitor and account counts.

    Every account links its visitors to the smallest of them, so an account
    with n visitors gives n links and not n * n. A visitor whose accounts have
    no other visitor is a group of its own.
    """
    edges = materialize(identity_links(sessions), "identity_edges")
    first = edges.groupBy("user_id").agg(F.min("visitor_id").alias("first_visitor"))
    groups = connected_components(
        join_back(edges, first, ["user_id"], "first_visitor"), "visitor_id", "first_visitor"
    ).select(F.col("node").alias("visitor_id"), "component")
    members = edges.join(groups, "visitor_id", "left").select(
        "visitor_id", "user_id", F.coalesce("component", "visitor_id").alias("group_id")
    )
    visitors = members.select("group_id", "visitor_id").distinct()
    sizes = visitors.groupBy("group_id").agg(F.count(F.lit(1)).alias("visitors"))
    accounts = members.select("group_id", "user_id").distinct().groupBy("group_id").agg(F.count(F.lit(1)).alias("users"))
    return visitors.join(sizes, "group_id").join(accounts, "group_id").select(
        "visitor_id", "group_id", "visitors", "users"
    )


VISITOR_FIRST_SEEN_SQL = """
SELECT visitor_id, MIN(dt) AS first_dt, MAX(dt) AS last_dt, COUNT(DISTINCT session_id) AS sessions
FROM web_sessions GROUP BY 1
"""

VISITOR_SESSION_NUMBERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM web_sessions)
SELECT session_id, visitor_id, dt,
       CAST(ROW_NUMBER() OVER (PARTITION BY visitor_id ORDER BY dt NULLS LAST, session_id) AS INTEGER)
         AS session_number
FROM d
"""

VISITOR_SIGNED_IN_COUNTS_SQL = """
SELECT visitor_id, COUNT(DISTINCT session_id) AS sessions,
       COUNT(DISTINCT CASE WHEN signin_status IS NOT NULL AND signin_status <> 'SIGNED_OUT'
                           THEN session_id END) AS signed_in_sessions,
       COUNT(DISTINCT user_id) AS accounts
FROM web_sessions GROUP BY 1
"""

SESSION_DUPLICATE_REPORT_SQL = """
WITH v AS (SELECT session_id, COUNT(*) AS n FROM web_sessions GROUP BY ALL),
d AS (SELECT session_id, COUNT(*) AS variants FROM (SELECT DISTINCT * FROM web_sessions) GROUP BY 1)
SELECT v.session_id, v.n AS copies, d.variants
FROM v JOIN d ON v.session_id IS NOT DISTINCT FROM d.session_id WHERE v.n >= 2
"""

SESSION_ORDER_COUNTS_SQL = """
SELECT session_id, COUNT(order_id) AS orders, COUNT(DISTINCT order_id) AS distinct_orders
FROM order_sessions GROUP BY 1
"""

VISITOR_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT visitor_id, user_id FROM web_sessions
  WHERE visitor_id IS NOT NULL AND user_id IS NOT NULL
), reach(visitor_id, other) AS (
  SELECT visitor_id, visitor_id FROM edges
  UNION
  SELECT r.visitor_id, e2.visitor_id
  FROM reach r JOIN edges e1 ON e1.visitor_id = r.other JOIN edges e2 ON e2.user_id = e1.user_id
), groups AS (
  SELECT visitor_id, MIN(other) AS group_id FROM reach GROUP BY 1
), sizes AS (
  SELECT g.group_id, COUNT(DISTINCT g.visitor_id) AS visitors, COUNT(DISTINCT e.user_id) AS users
  FROM groups g JOIN edges e ON e.visitor_id = g.visitor_id GROUP BY 1
)
SELECT g.visitor_id, g.group_id, s.visitors, s.users FROM groups g JOIN sizes s USING (group_id)
"""
