"""Which channels lead to checkouts and bring buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.functions.columns import channel, platform
from cartpath.sources.tables import as_date, materialize


def _block(day: Column, days: int) -> Column:
    return F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / (days + 1))


def channel_attribution(sessions: DataFrame, days: int = 30) -> DataFrame:
    """Checkouts by channel, credited to the first, to the last and in equal shares to all touches.

    Touches of a checkout are the visitor's sessions up to it, from ``days`` days before. Days before the
    checkout's own are met as counts by channel, so a visitor with very many sessions brings few rows to
    each checkout; visitor and stretch of days are the key, so no task gets all of a visitor. Only on the checkout's own day are single sessions
    compared. Copies of a session count once; sessions without a visitor are left out.
    """
    touches = sessions.where(F.col("visitor_id").isNotNull()).select(
        "visitor_id", as_date("dt").alias("day"), "session_id", channel().alias("channel"), (F.col("checkout_order_confirmation") > 0).alias("checkout")
    )
    touches = materialize(touches.distinct(), "touches")
    checkouts = touches.where("checkout").select("visitor_id", F.col("day").alias("on"), F.col("session_id").alias("order_session"), F.col("channel").alias("last"))
    counted = F.count(F.lit(1)).alias("n"), F.min("session_id").alias("session_id")

    stretch = F.explode(F.sequence(_block(F.date_sub("on", days), days), _block(F.col("on"), days)))
    by_day = touches.groupBy("visitor_id", "day", "channel").agg(*counted).withColumn("stretch", _block(F.col("day"), days))
    before = checkouts.withColumn("stretch", stretch).join(by_day, ["visitor_id", "stretch"])
    before = before.where((F.col("day") < F.col("on")) & (F.col("day") >= F.date_sub("on", days)))
    same_day = touches.select("visitor_id", F.col("day").alias("on"), "session_id", "channel")
    same_day = checkouts.join(same_day, ["visitor_id", "on"]).where(F.col("session_id") <= F.col("order_session"))
    same_day = same_day.groupBy("visitor_id", "on", "order_session", "channel").agg(*counted).withColumn("day", F.col("on"))

    columns = ["visitor_id", "order_session", "channel", "n", F.struct("day", "session_id").alias("start")]
    found = before.select(*columns).unionByName(same_day.select(*columns))
    found = found.groupBy("visitor_id", "order_session", "channel").agg(F.sum("n").alias("n"), F.min("start").alias("start"))
    one = Window.partitionBy("visitor_id", "order_session")  # a row for each channel
    found = found.withColumn("share", F.col("n") / F.sum("n").over(one)).withColumn("first", F.col("start") == F.min("start").over(one))
    credit = found.groupBy("channel").agg(F.count_if("first").alias("first"), F.lit(0).cast("long").alias("last"), F.sum("share").alias("share"))
    last = checkouts.groupBy(F.col("last").alias("channel")).agg(F.lit(0).cast("long").alias("first"), F.count(F.lit(1)).alias("last"), F.lit(0.0).alias("share"))
    return credit.unionByName(last).groupBy("channel").agg(
        F.sum("first").alias("first_touch_checkouts"), F.sum("last").alias("last_touch_checkouts"), F.sum("share").alias("shared_checkouts")
    )


def buyer_acquisition_channels(eligible: DataFrame, listings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders, buyers and items by the platform and channel that first brought the buyer, and by top-level category.

    A buyer's first session is the earliest on any browser that the account was ever seen on, signed in or not.
    It is found from each browser's first session, so no account gathers all its sessions. Buyers without one up to the order have NULLs.
    """
    lines = eligible.distinct()
    buyers = lines.select("user_id").distinct()
    browsers = sessions.select("user_id", "visitor_id").distinct().join(buyers, "user_id", "left_semi")
    start = F.min(F.struct(as_date("dt").alias("day"), "session_id", platform().alias("platform"), channel().alias("channel"))).alias("start")
    known = sessions.join(browsers.select("visitor_id").distinct(), "visitor_id", "left_semi")
    starts = browsers.join(known.groupBy("visitor_id").agg(start), "visitor_id").groupBy("user_id").agg(F.min("start").alias("start"))
    tops = listings.select(F.col("listing_id").alias("item_id"), F.col("l1_category_name").alias("bought_l1"))
    lines = lines.join(starts, "user_id", "left").join(tops, "item_id", "left")
    in_time = F.when(F.col("start.day") <= as_date("order_date"), F.col("start"))
    return (
        lines.withColumn("start", in_time)
        .groupBy(F.col("start.platform").alias("first_platform"), F.col("start.channel").alias("first_channel"), "bought_l1")
        .agg(F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("buyers"), F.count_distinct("order_item_id").alias("items"))
    )


_CHANNELS = """
WITH sessions AS (
  SELECT DISTINCT visitor_id, user_id, session_id, CAST(dt AS DATE) AS day, checkout_order_confirmation > 0 AS checkout,
    CASE WHEN device_cat = 'Personal computer' THEN 'dWeb' ELSE 'mWeb' END AS platform,
    CASE WHEN medium = 'SEARCH' AND landing_page_class IN
              ('BROWSE_PRODUCTS', 'VIEW_PRODUCT', 'VIEW_CART', 'pvp', 'CHECKOUT_ACTION')
         THEN 'SEO - MP' WHEN medium = 'SEARCH' THEN 'SEO - Other' ELSE medium END AS channel
  FROM web_sessions
)
"""

CHANNEL_ATTRIBUTION_SQL = _CHANNELS + """
, touches AS (
  SELECT c.session_id AS checkout, c.channel AS own, t.channel,
    COUNT(*) OVER (PARTITION BY c.session_id) AS n,
    ROW_NUMBER() OVER (PARTITION BY c.session_id ORDER BY t.day, t.session_id) AS place,
    t.session_id = c.session_id AS last
  FROM sessions c JOIN sessions t ON t.visitor_id = c.visitor_id AND t.day >= c.day - INTERVAL 30 DAY
    AND (t.day < c.day OR (t.day = c.day AND t.session_id <= c.session_id))
  WHERE c.checkout
)
SELECT channel, COUNT(CASE WHEN place = 1 THEN 1 END) AS first_touch_checkouts,
       COUNT(CASE WHEN last THEN 1 END) AS last_touch_checkouts, SUM(1.0::DOUBLE / n) AS shared_checkouts
FROM touches GROUP BY 1
"""

BUYER_ACQUISITION_CHANNELS_SQL = _CHANNELS + """
, eligible AS (
  SELECT DISTINCT * FROM order_items
  WHERE status IN (0, 1, 2, 3, 4, 5, 20, 99) AND is_replacement_order = 0
    AND checkout_rank = 1 AND order_date >= '2021-04-01'
    AND order_id NOT IN (SELECT order_id FROM gift_card_orders)
), account_sessions AS (
  SELECT a.user_id, s.* EXCLUDE (user_id)
  FROM (SELECT DISTINCT user_id, visitor_id FROM sessions WHERE user_id IS NOT NULL) a JOIN sessions s USING (visitor_id)
), firsts AS (
  SELECT * FROM account_sessions QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY day, session_id) = 1
)
SELECT f.platform AS first_platform, f.channel AS first_channel, l.l1_category_name AS bought_l1,
       COUNT(DISTINCT e.order_id) AS orders, COUNT(DISTINCT e.user_id) AS buyers, COUNT(DISTINCT e.order_item_id) AS items
FROM eligible e LEFT JOIN firsts f ON f.user_id = e.user_id AND f.day <= CAST(e.order_date AS DATE)
LEFT JOIN listings l ON l.listing_id = e.item_id
GROUP BY 1, 2, 3
"""
