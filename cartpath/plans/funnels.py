"""Shopping-funnel reports: cohort funnels, visitor funnels, daily funnels.

Counting distinct sessions (or visitors) that reach a step is done in two
aggregation levels: first per (segment, session) taking the max of each flag,
then per segment. That is exact, combines map-side at both levels, and avoids
the row expansion Spark uses for several ``count(distinct ...)`` in one
aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.config import CHECKOUT_STEPS, CohortParams, ReportParams
from cartpath.functions.columns import channel, funnel_flags, platform, positive_flag, signed_in
from cartpath.operators.relational import join_back
from cartpath.plans import cohorts
from cartpath.sources.tables import as_date, scan_date_range

FLAG_TOTALS = (
    ("has_marketplace", "marketplace_sessions"),
    ("has_view", "view_sessions"),
    ("has_cart_add", "cart_add_sessions"),
    ("has_checkout", "checkout_sessions"),
)


def _sorted(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def _flag_sums() -> list[Column]:
    return [F.sum(f).cast("bigint").alias(out) for f, out in FLAG_TOTALS]


def one_time_funnel(enriched: DataFrame) -> DataFrame:
    """Sessions and flag sums of one-time visitors by visitor type, platform, medium."""
    rows = enriched.where(F.col("observed_count") == 1).select(
        F.when(signed_in(), F.lit("Signed-in User")).otherwise(F.lit("Visitor")).alias("visitor_type"),
        platform().alias("platform"),
        "medium",
        "session_id",
        *[f for f, _ in FLAG_TOTALS],
    )
    keys = ["visitor_type", "platform", "medium"]
    out = rows.groupBy(*keys).agg(
        F.count_distinct("session_id").alias("sessions"), *_flag_sums()
    )
    return _sorted(out, keys)


def repeat_funnel(enriched: DataFrame) -> DataFrame:
    """Visitors, sessions and flag sums of repeat visitors by profile segment."""
    keys = ["visitor_type", "first_platform", "first_medium", "repeat_times"]
    rows = enriched.where(F.col("observed_count") > 1)
    # Per (segment, visitor): distinct sessions and flag sums, then per segment.
    per_visitor = rows.groupBy(*keys, "visitor_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        *[F.sum(f).alias(f) for f, _ in FLAG_TOTALS],
    )
    out = per_visitor.groupBy(*keys).agg(
        F.count("visitor_id").alias("visitors"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        *[F.sum(f).cast("bigint").alias(o) for f, o in FLAG_TOTALS],
    )
    return _sorted(out, keys)


def session_totals(facts: DataFrame) -> DataFrame:
    """One reconciliation row over the dashboard table."""
    return facts.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("visitor_id").alias("visitors"),
        *_flag_sums(),
    )


VISITOR_KEYS = ["visitor_type", "first_platform", "first_channel", "first_medium", "repeat_times"]
VISITOR_STEPS = (
    ("has_marketplace", "marketplace_visitors"),
    ("has_view", "view_visitors"),
    ("has_cart_add", "cart_add_visitors"),
    ("has_checkout", "checkout_visitors"),
)


def visitor_funnel(facts: DataFrame) -> DataFrame:
    """Visitors reaching each funnel step, by visitor profile segment."""
    per_visitor = facts.groupBy(*VISITOR_KEYS, "visitor_id").agg(
        F.max(F.col("session_id").isNotNull().cast("int")).alias("has_session"),
        *[F.max(f).alias(f) for f, _ in VISITOR_STEPS],
    )
    return per_visitor.groupBy(*VISITOR_KEYS).agg(
        F.count(F.when(F.col("has_session") == 1, F.col("visitor_id"))).alias("visitors"),
        *[F.count(F.when(F.col(f) == 1, F.col("visitor_id"))).alias(o) for f, o in VISITOR_STEPS],
    )


def visitor_conversion_rates(funnel: DataFrame) -> DataFrame:
    """Each step's visitors over the segment's visitors (NULL for an empty segment)."""
    v = F.col("visitors")
    rates = [
        F.when(v > 0, F.col(o) / v).cast("double").alias(o.replace("_visitors", "_rate"))
        for _, o in VISITOR_STEPS
    ]
    return funnel.select(*VISITOR_KEYS, "visitors", *rates)


def cohort_conversion_curve(facts: DataFrame, days: int = 30) -> DataFrame:
    """Share of new visitors who have checked out by each day since their first session, by first-touch channel.

    One row for each channel and each day up to ``days``, also where nothing changes. Visitors are
    counted by the day of their first checkout; only these counts are added up in order.
    """
    checkout = F.min(F.when(F.col("has_checkout") == 1, as_date("dt")))
    visitors = facts.groupBy("visitor_id", "first_channel").agg(F.datediff(checkout, F.min(as_date("dt"))).alias("day"))
    counts = visitors.groupBy("first_channel", "day").agg(F.count(F.lit(1)).alias("visitors"))
    by_day = F.map_from_entries(F.collect_list(F.when(F.col("day").isNotNull(), F.struct("day", "visitors"))))  # as many as there are days
    channels = counts.groupBy("first_channel").agg(F.sum("visitors").alias("visitors"), by_day.alias("by_day"))
    rows = channels.select("first_channel", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day"), "visitors", F.col("by_day")[F.col("day")].alias("n"))
    so_far = Window.partitionBy("first_channel").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("checkout_visitors", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
    return rows.select("first_channel", "day", "visitors", "checkout_visitors", (F.col("checkout_visitors") / F.col("visitors")).alias("checkout_rate"))


def session_facts_by_landing_page(facts: DataFrame) -> DataFrame:
    """Funnel of the dashboard table by the landing page class of each visitor's first session.

    NULL is a page class of its own, and all sessions of a visitor count under the first one's.
    """
    first = F.max(F.when(F.col("session_rank") == 1, F.struct("landing_page_class")))
    steps = {"has_marketplace": "marketplace", "has_view": "view", "has_cart_add": "cart_add", "has_checkout": "checkout"}
    visitors = facts.groupBy("visitor_id").agg(
        first.alias("first"), F.count_distinct("session_id").alias("sessions"), *[F.max(flag).alias(flag) for flag in steps]
    )
    out = visitors.groupBy(F.col("first.landing_page_class").alias("first_landing_page")).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum("sessions").alias("sessions"),
        *[F.count_if(F.col(flag) == 1).alias(f"{step}_visitors") for flag, step in steps.items()],
    )
    return out.withColumn("checkout_rate", F.col("checkout_visitors") / F.col("visitors"))


def new_visitor_cohort_trend(facts: DataFrame) -> DataFrame:
    """How many visitors of each cohort reach each funnel step, by first-touch channel, on rows marked with ``cohort_start``."""
    keys = ["cohort_start", "first_channel"]
    visitors = facts.groupBy(*keys, "visitor_id").agg(
        F.max((F.col("repeat_times") != "No repeat").cast("int")).alias("repeats"), *[F.max(flag).alias(flag) for flag, _ in VISITOR_STEPS]
    )
    steps = [F.count_if(F.col(flag) == 1).alias(out) for flag, out in (("repeats", "repeat_visitors"), *VISITOR_STEPS)]
    out = visitors.groupBy(*keys).agg(F.count(F.lit(1)).alias("visitors"), *steps)
    return out.withColumn("checkout_rate", F.col("checkout_visitors") / F.col("visitors"))


def visitor_drilldown(
    facts: DataFrame, visitor_ids: list[str] | None = None, size: int = ReportParams.drilldown_size
) -> DataFrame:
    """All dashboard rows of chosen visitors, by visitor then session rank.

    Without ``visitor_ids`` the ``size`` visitors with most kept sessions are
    shown (ties by smaller id): a top-k whose result has at most ``size`` rows.
    """
    if visitor_ids is not None:
        chosen = facts.where(F.col("visitor_id").isin(list(visitor_ids)))
    else:
        top = (
            facts.select("visitor_id", "session_count")
            .distinct()
            .orderBy(F.col("session_count").desc(), F.col("visitor_id").asc())
            .limit(size)
            .select("visitor_id")
        )
        chosen = facts.join(F.broadcast(top), "visitor_id", "left_semi")
    return chosen.select(*cohorts.SESSION_FACT_COLUMNS).orderBy(
        F.col("visitor_id").asc_nulls_last(), F.col("session_rank").asc_nulls_last()
    )


def repeat_bucket_distribution(facts: DataFrame) -> DataFrame:
    """Cohort visitors and sessions per (visitor type, repeat bucket)."""
    return facts.groupBy("visitor_type", "repeat_times").agg(
        F.count_distinct("visitor_id").alias("visitors"),
        F.count_distinct("session_id").alias("sessions"),
    )


def visitor_channel_switches(facts: DataFrame) -> DataFrame:
    """Later sessions of cohort visitors by first-touch channel and session channel.

    Every dashboard row after a visitor's first (``session_rank > 1``) is
    compared with the visitor's first-touch channel; ``switched`` is true when
    the two differ (NULL channels compare as values). Counts are later
    sessions and distinct visitors per (first channel, session channel), so
    the share of return visits arriving through another channel can be read
    per acquisition channel.
    """
    later = facts.where(F.col("session_rank") > 1)
    return later.groupBy("first_channel", "session_channel").agg(
        (~F.col("first_channel").eqNullSafe(F.col("session_channel"))).alias("switched"),
        F.count(F.lit(1)).alias("later_sessions"),
        F.count_distinct("visitor_id").alias("visitors"),
    )


def _distinct_sessions_with(
    rows: DataFrame, keys: list[str], flags: dict[str, Column], total: str = "sessions"
) -> DataFrame:
    """Per segment: distinct sessions, and distinct sessions with each flag set."""
    per_session = rows.groupBy(*keys, "session_id").agg(
        *[F.max(c).alias(n) for n, c in flags.items()]
    )
    return per_session.groupBy(*keys).agg(
        F.count("session_id").alias(total),
        *[F.count(F.when(F.col(n) == 1, F.col("session_id"))).alias(n) for n in flags],
    )


def daily_channel_funnel(sessions: DataFrame) -> DataFrame:
    """Daily funnel of all web sessions by platform and channel."""
    flags = funnel_flags()
    rows = sessions.select(
        "dt",
        platform().alias("platform"),
        channel().alias("channel"),
        "session_id",
        *[c.alias(n) for n, c in flags.items()],
    )
    out = _distinct_sessions_with(
        rows, ["dt", "platform", "channel"], {n: F.col(n) for n in flags}
    )
    return out.select(
        "dt", "platform", "channel", "sessions", *[F.col(f).alias(o) for f, o in FLAG_TOTALS]
    )


def checkout_step_dropoff(sessions: DataFrame) -> DataFrame:
    """Distinct sessions reaching each checkout step, by platform."""
    rows = sessions.select(
        platform().alias("platform"),
        "session_id",
        *[positive_flag(c).alias(out) for c, out in CHECKOUT_STEPS],
    )
    out = _distinct_sessions_with(
        rows, ["platform"], {out: F.col(out) for _, out in CHECKOUT_STEPS}, total="__sessions"
    )
    return out.select("platform", *[out for _, out in CHECKOUT_STEPS])


def cohort_weekly_retention(
    sessions: DataFrame,
    p: CohortParams = cohorts.DEFAULT,
    week_base: _dt.date | None = None,
) -> DataFrame:
    """Distinct active cohort visitors per (first week, weeks since first session)."""
    base = F.lit(week_base or p.cohort_start)
    new = cohorts.new_visitors(sessions, p)
    rows = cohorts.cohort_sessions(sessions, new, p).select("visitor_id", as_date("dt").alias("d"))
    first = rows.groupBy("visitor_id").agg(F.min("d").alias("first_dt"))
    weekly = (
        join_back(rows, first, ["visitor_id"], "first_dt")
        .where(F.col("d") >= F.col("first_dt"))
        .select(
            "visitor_id",
            F.date_add(
                base, (F.floor(F.datediff(F.col("first_dt"), base) / 7) * 7).cast("int")
            ).alias("first_week_start"),
            F.floor(F.datediff(F.col("d"), F.col("first_dt")) / 7).cast("int").alias("week"),
        )
    )
    return (
        weekly.distinct()
        .groupBy("first_week_start", "week")
        .agg(F.count("visitor_id").alias("visitors"))
    )


def sessions_in_date_range(
    sessions: DataFrame,
    start: _dt.date = cohorts.DEFAULT.cohort_start,
    end: _dt.date = cohorts.DEFAULT.cohort_end,
) -> DataFrame:
    """Every session whose day lies in ``[start, end]``, columns unchanged."""
    return scan_date_range(sessions, start, end)


def session_funnel_flags(sessions: DataFrame) -> DataFrame:
    """Each web session with its four funnel flags."""
    return sessions.select(
        "session_id", "visitor_id", "dt", *[c.alias(n) for n, c in funnel_flags().items()]
    )


def session_platform_channel(sessions: DataFrame) -> DataFrame:
    """Each web session with its platform and acquisition channel."""
    return sessions.select(
        "session_id", "visitor_id", "dt", platform().alias("platform"), channel().alias("channel")
    )



ONE_TIME_FUNNEL_SQL = cohorts.COHORT_CTE + """
SELECT CASE WHEN is_signed_in = 1 THEN 'Signed-in User' ELSE 'Visitor' END AS visitor_type,
       platform, medium,
       COUNT(DISTINCT session_id) AS sessions,
       CAST(SUM(has_marketplace) AS BIGINT) AS marketplace_sessions,
       CAST(SUM(has_view) AS BIGINT) AS view_sessions,
       CAST(SUM(has_cart_add) AS BIGINT) AS cart_add_sessions,
       CAST(SUM(has_checkout) AS BIGINT) AS checkout_sessions
FROM flagged WHERE observed_count = 1
GROUP BY 1, 2, 3 ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
"""

REPEAT_FUNNEL_SQL = cohorts.COHORT_CTE + """
SELECT visitor_type, first_platform, first_medium, repeat_times,
       COUNT(DISTINCT visitor_id) AS visitors,
       COUNT(DISTINCT session_id) AS sessions,
       CAST(SUM(has_marketplace) AS BIGINT) AS marketplace_sessions,
       CAST(SUM(has_view) AS BIGINT) AS view_sessions,
       CAST(SUM(has_cart_add) AS BIGINT) AS cart_add_sessions,
       CAST(SUM(has_checkout) AS BIGINT) AS checkout_sessions
FROM facts_full WHERE observed_count > 1
GROUP BY 1, 2, 3, 4 ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST
"""

SESSION_TOTALS_SQL = cohorts.COHORT_CTE + """
SELECT COUNT(*) AS rows, COUNT(DISTINCT session_id) AS sessions,
       COUNT(DISTINCT visitor_id) AS visitors,
       CAST(SUM(has_marketplace) AS BIGINT) AS marketplace_sessions,
       CAST(SUM(has_view) AS BIGINT) AS view_sessions,
       CAST(SUM(has_cart_add) AS BIGINT) AS cart_add_sessions,
       CAST(SUM(has_checkout) AS BIGINT) AS checkout_sessions
FROM session_facts
"""

_VISITOR_FUNNEL_BODY = """
, per_visitor AS (
  SELECT visitor_type, first_platform, first_channel, first_medium, repeat_times, visitor_id,
         MAX(CASE WHEN session_id IS NOT NULL THEN 1 ELSE 0 END) AS has_session,
         MAX(has_marketplace) AS m, MAX(has_view) AS v, MAX(has_cart_add) AS c, MAX(has_checkout) AS k
  FROM session_facts GROUP BY ALL
), visitor_funnel AS (
  SELECT visitor_type, first_platform, first_channel, first_medium, repeat_times,
         CAST(SUM(has_session) AS BIGINT) AS visitors,
         CAST(SUM(m) AS BIGINT) AS marketplace_visitors,
         CAST(SUM(v) AS BIGINT) AS view_visitors,
         CAST(SUM(c) AS BIGINT) AS cart_add_visitors,
         CAST(SUM(k) AS BIGINT) AS checkout_visitors
  FROM per_visitor GROUP BY 1, 2, 3, 4, 5
)
"""

VISITOR_FUNNEL_SQL = cohorts.COHORT_CTE + _VISITOR_FUNNEL_BODY + "SELECT * FROM visitor_funnel"

VISITOR_CONVERSION_RATES_SQL = cohorts.COHORT_CTE + _VISITOR_FUNNEL_BODY + """
SELECT visitor_type, first_platform, first_channel, first_medium, repeat_times, visitors,
       CASE WHEN visitors > 0 THEN marketplace_visitors / visitors END AS marketplace_rate,
       CASE WHEN visitors > 0 THEN view_visitors / visitors END AS view_rate,
       CASE WHEN visitors > 0 THEN cart_add_visitors / visitors END AS cart_add_rate,
       CASE WHEN visitors > 0 THEN checkout_visitors / visitors END AS checkout_rate
FROM visitor_funnel
"""

VISITOR_DRILLDOWN_SQL = cohorts.COHORT_CTE + """
, top AS (
  SELECT DISTINCT visitor_id, session_count FROM session_facts
  ORDER BY session_count DESC, visitor_id ASC LIMIT 12
)
SELECT f.* FROM session_facts f WHERE f.visitor_id IN (SELECT visitor_id FROM top)
ORDER BY f.visitor_id, f.session_rank
"""

REPEAT_BUCKET_DISTRIBUTION_SQL = cohorts.COHORT_CTE + """
SELECT visitor_type, repeat_times, COUNT(DISTINCT visitor_id) AS visitors,
       COUNT(DISTINCT session_id) AS sessions
FROM session_facts GROUP BY 1, 2
"""

VISITOR_CHANNEL_SWITCHES_SQL = cohorts.COHORT_CTE + """
SELECT first_channel, session_channel, first_channel IS DISTINCT FROM session_channel AS switched,
       COUNT(*) AS later_sessions, COUNT(DISTINCT visitor_id) AS visitors
FROM session_facts WHERE session_rank > 1 GROUP BY 1, 2
"""

SESSION_FLAGS_CTE = """
WITH flagged AS (
  SELECT *,
    CASE WHEN device_cat = 'Personal computer' THEN 'dWeb' ELSE 'mWeb' END AS platform,
    CASE WHEN medium = 'SEARCH' AND landing_page_class IN
              ('BROWSE_PRODUCTS', 'VIEW_PRODUCT', 'VIEW_CART', 'pvp', 'CHECKOUT_ACTION')
         THEN 'SEO - MP' WHEN medium = 'SEARCH' THEN 'SEO - Other' ELSE medium END AS channel,
    CASE WHEN CAST(browse_products AS BIGINT) + view_product + search_products + save_product
              + cart_add + cart_remove + view_cart + checkout_launch + checkout_order_review
              + checkout_shipping + checkout_billing_and_payment + checkout_order_confirmation >= 1
         THEN 1 ELSE 0 END AS has_marketplace,
    CASE WHEN view_product > 0 THEN 1 ELSE 0 END AS has_view,
    CASE WHEN cart_add > 0 THEN 1 ELSE 0 END AS has_cart_add,
    CASE WHEN checkout_order_confirmation > 0 THEN 1 ELSE 0 END AS has_checkout
  FROM web_sessions
)
"""

SESSION_FUNNEL_FLAGS_SQL = SESSION_FLAGS_CTE + """
SELECT session_id, visitor_id, dt, has_marketplace, has_view, has_cart_add, has_checkout FROM flagged
"""

SESSION_PLATFORM_CHANNEL_SQL = SESSION_FLAGS_CTE + """
SELECT session_id, visitor_id, dt, platform, channel FROM flagged
"""

DAILY_CHANNEL_FUNNEL_SQL = SESSION_FLAGS_CTE + """
SELECT dt, platform, channel, COUNT(DISTINCT session_id) AS sessions,
       COUNT(DISTINCT CASE WHEN has_marketplace = 1 THEN session_id END) AS marketplace_sessions,
       COUNT(DISTINCT CASE WHEN has_view = 1 THEN session_id END) AS view_sessions,
       COUNT(DISTINCT CASE WHEN has_cart_add = 1 THEN session_id END) AS cart_add_sessions,
       COUNT(DISTINCT CASE WHEN has_checkout = 1 THEN session_id END) AS checkout_sessions
FROM flagged GROUP BY 1, 2, 3
"""

CHECKOUT_STEP_DROPOFF_SQL = SESSION_FLAGS_CTE + """
SELECT platform,
  COUNT(DISTINCT CASE WHEN cart_add > 0 THEN session_id END) AS cart_sessions,
  COUNT(DISTINCT CASE WHEN checkout_launch > 0 THEN session_id END) AS launch_sessions,
  COUNT(DISTINCT CASE WHEN checkout_order_review > 0 THEN session_id END) AS review_sessions,
  COUNT(DISTINCT CASE WHEN checkout_shipping > 0 THEN session_id END) AS shipping_sessions,
  COUNT(DISTINCT CASE WHEN checkout_billing_and_payment > 0 THEN session_id END) AS payment_sessions,
  COUNT(DISTINCT CASE WHEN checkout_order_confirmation > 0 THEN session_id END) AS confirmed_sessions
FROM flagged GROUP BY 1
"""

COHORT_WEEKLY_RETENTION_SQL = cohorts.COHORT_CTE + """
, firsts AS (
  SELECT visitor_id, MIN(CAST(dt AS DATE)) AS first_dt FROM cohort GROUP BY 1
)
SELECT CAST(DATE '2021-01-01' + CAST(FLOOR((f.first_dt - DATE '2021-01-01') / 7) * 7 AS INTEGER)
            AS DATE) AS first_week_start,
       CAST(FLOOR((CAST(c.dt AS DATE) - f.first_dt) / 7) AS INTEGER) AS week,
       COUNT(DISTINCT c.visitor_id) AS visitors
FROM cohort c JOIN firsts f ON c.visitor_id = f.visitor_id
GROUP BY 1, 2
"""

SESSIONS_IN_DATE_RANGE_SQL = """
SELECT * FROM web_sessions
WHERE CAST(dt AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-01-14'
"""

COHORT_CONVERSION_CURVE_SQL = cohorts.COHORT_CTE + """
, visitors AS (
  SELECT visitor_id, first_channel, MIN(CASE WHEN has_checkout = 1 THEN CAST(dt AS DATE) END) - MIN(CAST(dt AS DATE)) AS day
  FROM session_facts GROUP BY 1, 2
)
SELECT first_channel, CAST(d.range AS INTEGER) AS day, COUNT(*) AS visitors,
       COUNT(CASE WHEN v.day <= d.range THEN 1 END) AS checkout_visitors,
       COUNT(CASE WHEN v.day <= d.range THEN 1 END) / COUNT(*) AS checkout_rate
FROM visitors v CROSS JOIN range(31) d GROUP BY 1, 2
"""

SESSION_FACTS_BY_LANDING_PAGE_SQL = cohorts.COHORT_CTE + """
SELECT f.landing_page_class AS first_landing_page, COUNT(DISTINCT s.visitor_id) AS visitors, COUNT(DISTINCT s.session_id) AS sessions,
       COUNT(DISTINCT CASE WHEN s.has_marketplace = 1 THEN s.visitor_id END) AS marketplace_visitors,
       COUNT(DISTINCT CASE WHEN s.has_view = 1 THEN s.visitor_id END) AS view_visitors,
       COUNT(DISTINCT CASE WHEN s.has_cart_add = 1 THEN s.visitor_id END) AS cart_add_visitors,
       COUNT(DISTINCT CASE WHEN s.has_checkout = 1 THEN s.visitor_id END) AS checkout_visitors,
       COUNT(DISTINCT CASE WHEN s.has_checkout = 1 THEN s.visitor_id END) / COUNT(DISTINCT s.visitor_id) AS checkout_rate
FROM session_facts s JOIN session_facts f ON f.visitor_id = s.visitor_id AND f.session_rank = 1
GROUP BY 1
"""
