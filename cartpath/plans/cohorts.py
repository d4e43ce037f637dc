"""New-visitor cohorts and the session dashboard table.

The cohort: visitors active in the cohort window and absent from the
lookback year. Their sessions are followed through the observation window;
visitors with one session are *one-time*, the rest *repeat* visitors, whose
sessions count only within ``horizon_days`` of their first cohort session.

Plan shape. Per-visitor facts (session counts, first day, signed-in count,
first touch) are grouped aggregates joined back to the session rows, not
windows over a visitor's whole history: aggregates combine map-side, so a
visitor holding a large share of all sessions is reduced before the shuffle
and only ever meets a one-row-per-visitor table in a join, which Spark can
split where one visitor has most rows. The only per-row numbering, ``session_rank``,
runs over range-partitioned slices of a visitor's rows (see
``cartpath.operators.relational.number_rows``).
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.config import CohortParams
from cartpath.functions.columns import channel, funnel_flags, platform, repeat_bucket, signed_in
from cartpath.operators.relational import join_back, not_in, number_rows
from cartpath.sources.tables import as_date, materialize, scan_date_range

DEFAULT = CohortParams()

SESSION_FACT_COLUMNS = (
    "session_id",
    "visitor_id",
    "dt",
    "visitor_type",
    "first_platform",
    "first_channel",
    "first_medium",
    "repeat_times",
    "session_count",
    "has_marketplace",
    "has_view",
    "has_cart_add",
    "has_checkout",
    "signin_status",
    "device_cat",
    "medium",
    "session_channel",
    "landing_page_class",
    "session_rank",
)


def active_visitors(sessions: DataFrame, p: CohortParams = DEFAULT) -> DataFrame:
    """Distinct (user_id, visitor_id) pairs seen in the cohort window."""
    return (
        scan_date_range(sessions, p.cohort_start, p.cohort_end)
        .select("user_id", "visitor_id")
        .distinct()
    )


def lookback_visitors(sessions: DataFrame, p: CohortParams = DEFAULT) -> DataFrame:
    """visitor_id of every session in the lookback year (repeats kept)."""
    return scan_date_range(sessions, p.lookback_start, p.lookback_end).select("visitor_id")


def new_visitors(sessions: DataFrame, p: CohortParams = DEFAULT) -> DataFrame:
    """Active pairs whose visitor is NOT IN the lookback visitors (SQL NULL rules)."""
    return not_in(
        active_visitors(sessions, p),
        lookback_visitors(sessions, p),
        "visitor_id",
        null_aware=p.null_aware,
    )


def cohort_sessions(
    sessions: DataFrame, new: DataFrame, p: CohortParams = DEFAULT
) -> DataFrame:
    """Sessions of new visitors within the observation window, repeats kept.

    A semi join, so a visitor listed under several accounts still yields each
    of its sessions once.
    """
    window_rows = scan_date_range(sessions, p.cohort_start, p.observe_end)
    return window_rows.join(
        new.select("visitor_id"), "visitor_id", "left_semi"
    ).select(*sessions.columns)


def with_horizon(cohort: DataFrame, p: CohortParams = DEFAULT) -> DataFrame:
    """Cohort rows with ``observed_count`` (cohort rows of the visitor) and ``first_dt``."""
    stats = F.struct(F.count(F.lit(1)).alias("observed_count"), F.min(as_date("dt")).alias("first_dt"))
    found = join_back(cohort, cohort.groupBy("visitor_id").agg(stats.alias("stats")), ["visitor_id"], "stats")
    return found.select(*cohort.columns, "stats.observed_count", "stats.first_dt")


def _within_horizon(p: CohortParams):
    return as_date("dt") <= F.date_add(F.col("first_dt"), p.horizon_days)


def one_time_sessions(cohort: DataFrame, p: CohortParams = DEFAULT) -> DataFrame:
    """Cohort rows of visitors with exactly one cohort row."""
    return with_horizon(cohort, p).where(F.col("observed_count") == 1).select(*cohort.columns)


def repeat_sessions(cohort: DataFrame, p: CohortParams = DEFAULT) -> DataFrame:
    """Rows of repeat visitors dated no later than ``first_dt + horizon_days``."""
    return (
        with_horizon(cohort, p)
        .where((F.col("observed_count") > 1) & _within_horizon(p))
        .select(*cohort.columns, "first_dt")
    )


def kept_sessions(cohort: DataFrame, p: CohortParams = DEFAULT) -> DataFrame:
    """One-time rows plus repeat rows within the horizon.

    A one-time visitor's only row is its own first day, so one horizon test
    serves both kinds of visitor.
    """
    return with_horizon(cohort, p).where(_within_horizon(p))


def profile_columns(p: CohortParams = DEFAULT) -> list[Column]:
    """Visitor-level columns from a visitor's counts of sessions and its ``first`` one."""
    needed = F.when(
        F.col("observed_count") == 1, F.lit(p.min_signed_in_one_time)
    ).otherwise(F.lit(p.min_signed_in_repeat))
    return [
        F.when(F.col("signed_in_count") >= needed, F.lit("Signed-in User"))
        .otherwise(F.lit("Visitor"))
        .alias("visitor_type"),
        F.col("first.platform").alias("first_platform"),
        F.col("first.medium").alias("first_medium"),
        F.col("first.channel").alias("first_channel"),
        F.col("session_count").cast("bigint").alias("session_count"),
        repeat_bucket("session_count").alias("repeat_times"),
        F.col("observed_count"),
    ]


def visitor_profiles(kept: DataFrame, p: CohortParams = DEFAULT) -> DataFrame:
    """Visitor-level columns from the kept rows, one row per visitor.

    First session: earliest day, ties by smaller session_id; its platform,
    medium and channel are taken as they are, NULLs included. A visitor is a
    signed-in user with enough signed-in kept rows: one for a one-time
    visitor, ``min_signed_in_repeat`` otherwise.
    """
    first = F.min(
        F.struct(
            as_date("dt").alias("d"),
            F.col("session_id").alias("sid"),
            platform().alias("platform"),
            F.col("medium").alias("medium"),
            channel().alias("channel"),
        )
    )
    agg = kept.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum(F.when(signed_in(), 1).otherwise(0)).alias("signed_in_count"),
        F.max("observed_count").alias("observed_count"),
        first.alias("first"),
    )
    return agg.select("visitor_id", *profile_columns(p))


def visitor_type_labels(cohort: DataFrame, p: CohortParams = DEFAULT) -> DataFrame:
    """One row per cohort visitor: 'Signed-in User' or 'Visitor'."""
    return visitor_profiles(kept_sessions(cohort, p), p).select("visitor_id", "visitor_type")


def visitor_first_touch(cohort: DataFrame, p: CohortParams = DEFAULT) -> DataFrame:
    """First-touch platform, medium and channel, kept-session count and repeat bucket."""
    return visitor_profiles(kept_sessions(cohort, p), p).select(
        "visitor_id",
        "first_platform",
        "first_medium",
        "first_channel",
        "session_count",
        "repeat_times",
    )


def session_columns() -> list[Column]:
    """Columns of the dashboard table that a session has by itself, whatever else its visitor did."""
    return [
        *[F.col(c) for c in ("session_id", "visitor_id", "dt", "signin_status", "device_cat", "medium", "landing_page_class")],
        channel().alias("session_channel"),
        *[c.alias(n) for n, c in funnel_flags().items()],
    ]


def enriched_sessions(cohort: DataFrame, p: CohortParams = DEFAULT, ranked: bool = False) -> DataFrame:
    """Kept rows with visitor profile, funnel flags, session channel and, if ``ranked``, session rank.

    Carries ``observed_count`` so the one-time and repeat funnels can split it.
    """
    kept = kept_sessions(cohort, p)
    narrow = kept.select(*session_columns())
    profiles = visitor_profiles(kept, p)
    columns = [c for c in profiles.columns if c != "visitor_id"]
    profiles = profiles.select("visitor_id", F.struct(*columns).alias("profile"))
    if ranked:
        narrow = number_rows(narrow, "visitor_id", "dt", "session_id", "session_rank")
    return join_back(narrow, profiles, ["visitor_id"], "profile").select(*narrow.columns, *[f"profile.{c}" for c in columns])


def session_facts(cohort: DataFrame, p: CohortParams = DEFAULT) -> DataFrame:
    """The 19-column dashboard table: one row per kept cohort session."""
    return enriched_sessions(cohort, p, ranked=True).select(*SESSION_FACT_COLUMNS)


def active_days(sessions: DataFrame) -> DataFrame:
    """``(visitor_id, day)``: the days on which each visitor was seen, those of one visitor in one partition.

    Days are gathered by visitor alone, so that a window over a visitor's days needs no further shuffle.
    """
    return sessions.groupBy("visitor_id").agg(F.collect_set(as_date("dt")).alias("days")).select("visitor_id", F.explode("days").alias("day"))


def rolling_session_facts(sessions: DataFrame, last_day: _dt.date, p: CohortParams = DEFAULT) -> DataFrame:
    """The dashboard table of every cohort that is observed to its end by ``last_day``, marked with ``cohort_start``.

    Cohort windows follow one another without gaps, and all other dates of ``p`` move along. Each visitor's
    active days are looked at once for all cohorts: a visitor is new in a window if the active day before the first one in it
    lies before the lookback. So the log isn't read again for each cohort. Sessions without a visitor are left out.
    """
    if p.lookback_end != p.cohort_start - _dt.timedelta(days=1):
        raise ValueError("the lookback must end the day before the cohort window")
    window, lookback, observed = ((end - start).days for start, end in (
        (p.cohort_start, p.cohort_end + _dt.timedelta(days=1)), (p.lookback_start, p.cohort_start), (p.cohort_start, p.observe_end)
    ))
    last_start = p.cohort_start + _dt.timedelta(days=(last_day - p.observe_end).days // window * window)
    sessions = scan_date_range(sessions, p.lookback_start, last_start + _dt.timedelta(days=observed)).where(F.col("visitor_id").isNotNull())

    days = active_days(sessions).withColumn("before", F.lag("day").over(Window.partitionBy("visitor_id").orderBy("day")))
    number = F.floor(F.datediff("day", F.lit(p.cohort_start)) / window).cast("int")
    days = days.withColumn("cohort_start", F.date_add(F.lit(p.cohort_start), number * window))
    unseen = F.col("before").isNull() | (F.col("before") < F.date_sub("cohort_start", lookback))
    new = days.where(F.col("cohort_start").between(F.lit(p.cohort_start), F.lit(last_start)) & unseen)
    new = materialize(new.select(F.col("visitor_id").alias("new_visitor"), "cohort_start"), "new_visitors_by_cohort")

    day = as_date("dt")
    found = sessions.join(new, (F.col("visitor_id") == F.col("new_visitor")) & day.between(F.col("cohort_start"), F.date_add("cohort_start", observed)))
    # A visitor who is new again after a lookback without a visit counts as another one there.
    found = found.withColumn("visitor_id", F.struct("cohort_start", "visitor_id")).select(*sessions.columns)
    facts = session_facts(materialize(found, "sessions_by_cohort"), p)
    return facts.select("visitor_id.cohort_start", *[F.col("visitor_id.visitor_id" if c == "visitor_id" else c).alias(c) for c in facts.columns])


# DuckDB statements over the raw tables (registered under their own names)
# stating what the jobs above return; the test suite compares against them.

COHORT_CTE = """
WITH lookback AS (
  SELECT visitor_id FROM web_sessions
  WHERE CAST(dt AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
), active AS (
  SELECT DISTINCT user_id, visitor_id FROM web_sessions
  WHERE CAST(dt AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-01-14'
), new_visitors AS (
  SELECT * FROM active WHERE visitor_id NOT IN (SELECT visitor_id FROM lookback)
), cohort AS (
  SELECT * FROM web_sessions
  WHERE visitor_id IN (SELECT visitor_id FROM new_visitors)
    AND CAST(dt AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-03-01'
), counted AS (
  SELECT *, COUNT(*) OVER (PARTITION BY visitor_id) AS observed_count,
         MIN(CAST(dt AS DATE)) OVER (PARTITION BY visitor_id) AS first_dt
  FROM cohort
), kept AS (
  SELECT * FROM counted WHERE CAST(dt AS DATE) <= first_dt + INTERVAL 30 DAY
), flagged AS (
  SELECT *,
    CASE WHEN device_cat = 'Personal computer' THEN 'dWeb' ELSE 'mWeb' END AS platform,
    CASE WHEN medium = 'SEARCH' AND landing_page_class IN
              ('BROWSE_PRODUCTS', 'VIEW_PRODUCT', 'VIEW_CART', 'pvp', 'CHECKOUT_ACTION')
         THEN 'SEO - MP' WHEN medium = 'SEARCH' THEN 'SEO - Other' ELSE medium END AS channel,
    CASE WHEN signin_status IS NOT NULL AND signin_status <> 'SIGNED_OUT' THEN 1 ELSE 0 END AS is_signed_in,
    CASE WHEN CAST(browse_products AS BIGINT) + view_product + search_products + save_product
              + cart_add + cart_remove + view_cart + checkout_launch + checkout_order_review
              + checkout_shipping + checkout_billing_and_payment + checkout_order_confirmation >= 1
         THEN 1 ELSE 0 END AS has_marketplace,
    CASE WHEN view_product > 0 THEN 1 ELSE 0 END AS has_view,
    CASE WHEN cart_add > 0 THEN 1 ELSE 0 END AS has_cart_add,
    CASE WHEN checkout_order_confirmation > 0 THEN 1 ELSE 0 END AS has_checkout
  FROM kept
), ranked AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY visitor_id ORDER BY dt, session_id) AS session_rank,
    COUNT(*) OVER (PARTITION BY visitor_id) AS session_count,
    SUM(is_signed_in) OVER (PARTITION BY visitor_id) AS signed_in_count
  FROM flagged
), facts_full AS (
  SELECT r.*,
    f.platform AS first_platform, f.medium AS first_medium, f.channel AS first_channel,
    CASE WHEN r.session_count = 2 THEN '1' WHEN r.session_count = 3 THEN '2'
         WHEN r.session_count > 3 THEN '3+' ELSE 'No repeat' END AS repeat_times,
    CASE WHEN r.signed_in_count >= CASE WHEN r.observed_count = 1 THEN 1 ELSE 2 END
         THEN 'Signed-in User' ELSE 'Visitor' END AS visitor_type
  FROM ranked r JOIN ranked f ON r.visitor_id = f.visitor_id AND f.session_rank = 1
), session_facts AS (
  SELECT session_id, visitor_id, dt, visitor_type, first_platform, first_channel, first_medium,
         repeat_times, CAST(session_count AS BIGINT) AS session_count,
         has_marketplace, has_view, has_cart_add, has_checkout, signin_status, device_cat,
         medium, channel AS session_channel, landing_page_class,
         CAST(session_rank AS INTEGER) AS session_rank
  FROM facts_full
)
"""

RAW_COLUMNS = (
    "session_id, visitor_id, user_id, dt, device_cat, signin_status, medium, landing_page_class, "
    "browse_products, view_product, search_products, save_product, cart_add, cart_remove, "
    "view_cart, checkout_launch, checkout_order_review, checkout_shipping, "
    "checkout_billing_and_payment, checkout_order_confirmation, cart_update"
)

ACTIVE_VISITORS_SQL = COHORT_CTE + "SELECT user_id, visitor_id FROM active"
NEW_VISITORS_SQL = COHORT_CTE + "SELECT user_id, visitor_id FROM new_visitors"
COHORT_SESSIONS_SQL = COHORT_CTE + f"SELECT {RAW_COLUMNS} FROM cohort"
ONE_TIME_SESSIONS_SQL = COHORT_CTE + f"SELECT {RAW_COLUMNS} FROM counted WHERE observed_count = 1"
REPEAT_SESSIONS_SQL = (
    COHORT_CTE + f"SELECT {RAW_COLUMNS}, first_dt FROM kept WHERE observed_count > 1"
)
VISITOR_TYPE_LABELS_SQL = (
    COHORT_CTE + "SELECT DISTINCT visitor_id, visitor_type FROM facts_full"
)
VISITOR_FIRST_TOUCH_SQL = (
    COHORT_CTE
    + "SELECT DISTINCT visitor_id, first_platform, first_medium, first_channel, "
    "CAST(session_count AS BIGINT) AS session_count, repeat_times FROM facts_full"
)
SESSION_FACTS_SQL = COHORT_CTE + "SELECT * FROM session_facts"


def _moved(statement: str, days: int) -> str:
    """``statement`` with all its dates ``days`` later."""
    return re.sub(r"DATE '([0-9-]+)'", lambda m: f"DATE '{_dt.date.fromisoformat(m[1]) + _dt.timedelta(days=days)}'", statement)


NEW_VISITOR_COHORT_TREND_SQL = " UNION ALL ".join(
    "SELECT * FROM ("
    + _moved(
        COHORT_CTE
        + """
SELECT DATE '2021-01-01' AS cohort_start, first_channel, COUNT(DISTINCT visitor_id) AS visitors,
       COUNT(DISTINCT CASE WHEN repeat_times <> 'No repeat' THEN visitor_id END) AS repeat_visitors,
       COUNT(DISTINCT CASE WHEN has_marketplace = 1 THEN visitor_id END) AS marketplace_visitors,
       COUNT(DISTINCT CASE WHEN has_view = 1 THEN visitor_id END) AS view_visitors,
       COUNT(DISTINCT CASE WHEN has_cart_add = 1 THEN visitor_id END) AS cart_add_visitors,
       COUNT(DISTINCT CASE WHEN has_checkout = 1 THEN visitor_id END) AS checkout_visitors,
       COUNT(DISTINCT CASE WHEN has_checkout = 1 THEN visitor_id END) / COUNT(DISTINCT visitor_id) AS checkout_rate
FROM session_facts WHERE DATE '2021-03-01' <= (SELECT MAX(CAST(dt AS DATE)) FROM web_sessions) GROUP BY 2
""",
        14 * k,
    )
    + ")"
    for k in range(6)
)
