"""Bought-versus-viewed pairs: each eligible purchased line with each product
viewed in the sessions that led to its order, both sides described from the
listing catalog.

Plan shape:

* eligible order lines are a filter plus a NULL-aware NOT IN against gift
  card orders (``cartpath.operators.relational.not_in``);
* the order-session links are semi-joined to the eligible order ids before
  they meet the view logs, so only first-checkout orders' sessions are
  shuffled against the (large) page-view log;
* for the deduplicated table every input is projected to the columns that
  reach the output and deduplicated *before* the joins multiply rows; the
  final ``distinct`` is kept, since different inputs can still produce equal
  rows. ``bought_viewed`` (the bag) keeps every repeat;
* the catalog joins are left to adaptive execution: the listing table is
  broadcast when its runtime size is under the broadcast threshold and
  shuffled (with skew splitting for hot products) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.config import PurchaseParams
from cartpath.operators.relational import not_in
from cartpath.plans import views as V

DEFAULT = PurchaseParams()

ITEM_COLUMNS = ("order_id", "order_date", "user_id", "order_item_id", "item_id", "product_id", "sku_name")
LISTING_ATTRS = (
    ("title", "title"),
    ("category_name", "category"),
    ("l1_category_name", "l1"),
    ("l2_category_name", "l2"),
    ("l3_category_name", "l3"),
    ("l4_category_name", "l4"),
)
PAIR_COLUMNS = (
    *ITEM_COLUMNS,
    *[f"bought_{a}" for _, a in LISTING_ATTRS],
    "session_order_id",
    "session_id",
    "session_dt",
    "device_cat",
    "session_type",
    "viewed_product_id",
    "visitor_id",
    "view_source",
    "view_dt",
    *[f"viewed_{a}" for _, a in LISTING_ATTRS],
)


def valid_order_items(items: DataFrame, gift_cards: DataFrame, p: PurchaseParams = DEFAULT) -> DataFrame:
    """Non-replacement lines of valid orders, excluding gift card orders (SQL NOT IN, compared as text)."""
    cond = F.col("status").isin(*p.valid_statuses) & (F.col("is_replacement_order") == 0)
    return not_in(items.where(cond), gift_cards, "order_id").select(*items.columns)


def eligible_order_items(
    items: DataFrame, gift_cards: DataFrame, p: PurchaseParams = DEFAULT
) -> DataFrame:
    """Valid lines of first checkouts from ``orders_from`` on."""
    cond = (F.col("checkout_rank") == 1) & (F.col("order_date") >= F.lit(p.orders_from))
    if p.orders_to is not None:
        cond = cond & (F.col("order_date") <= F.lit(p.orders_to))
    return valid_order_items(items.where(cond), gift_cards, p)


def _listing_side(listings: DataFrame, key: str, prefix: str, dedupe: bool) -> DataFrame:
    side = listings.select(
        F.col(key).alias(f"__{prefix}_key"),
        *[F.col(src).alias(f"{prefix}_{dst}") for src, dst in LISTING_ATTRS],
    )
    return side.distinct() if dedupe else side


def session_views_of(
    eligible: DataFrame,
    order_sessions: DataFrame,
    page_views: DataFrame,
    app_events: DataFrame,
    p: PurchaseParams = DEFAULT,
    dedupe: bool = False,
) -> DataFrame:
    """Order-session views restricted to the orders of ``eligible``."""
    orders = eligible.select(F.col("order_id").cast("bigint").alias("order_id")).distinct()
    links = V.valid_order_sessions(order_sessions, p).join(orders, "order_id", "left_semi")
    links = links.select("order_id", "session_id", "session_dt", "device_cat", "session_type")
    web = V.web_product_views(page_views, p).select(*V.VIEW_COLUMNS)
    app = V.app_product_views(app_events, p).select(*V.VIEW_COLUMNS)
    if dedupe:
        # The logs are dealt by session once: to keep the orders' sessions, to drop repeats, and for the join that follows.
        links = links.distinct()
        sessions = links.select("session_id").distinct()
        web, app = (x.join(sessions, "session_id", "left_semi").distinct() for x in (web, app))
    return V.attach_views(links, web, app, p.merge, repeats=not dedupe)


def bought_viewed(
    items: DataFrame,
    gift_cards: DataFrame,
    order_sessions: DataFrame,
    page_views: DataFrame,
    app_events: DataFrame,
    listings: DataFrame,
    p: PurchaseParams = DEFAULT,
    dedupe: bool = False,
) -> DataFrame:
    """The 28-column pair table; ``dedupe=True`` gives its distinct rows."""
    eligible = eligible_order_items(items, gift_cards, p)
    bought = eligible.select(*ITEM_COLUMNS)
    if dedupe:
        bought = bought.distinct()
    bought = bought.join(
        _listing_side(listings, "listing_id", "bought", dedupe),
        F.col("item_id") == F.col("__bought_key"),
        "left",
    )
    sv = session_views_of(eligible, order_sessions, page_views, app_events, p, dedupe)
    sv = sv.where(F.col("viewed_product_id").isNotNull()).withColumnRenamed(
        "order_id", "session_order_id"
    )
    pairs = bought.join(sv, F.col("order_id").cast("bigint") == F.col("session_order_id"), "inner")
    pairs = pairs.join(
        _listing_side(listings, "product_id", "viewed", dedupe),
        F.col("viewed_product_id") == F.col("__viewed_key"),
        "left",
    )
    out = pairs.select(*PAIR_COLUMNS)
    return out.distinct() if dedupe else out


def distinct_row_count(bag: DataFrame) -> DataFrame:
    """Rows of the pair table before and after deduplication, in one pass."""
    per_row = bag.groupBy(*bag.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return per_row.agg(
        F.sum("__copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "distinct_rows")


def unlisted_bought_items(eligible: DataFrame, listings: DataFrame) -> DataFrame:
    """Eligible lines whose bought listing is missing from the catalog."""
    ids = listings.select(F.col("listing_id").alias("__listing"))
    return eligible.join(ids, F.col("item_id") == F.col("__listing"), "left_anti")


def orders_without_views(
    eligible: DataFrame,
    order_sessions: DataFrame,
    page_views: DataFrame,
    app_events: DataFrame,
    p: PurchaseParams = DEFAULT,
) -> DataFrame:
    """Eligible orders with no product view in any linked session."""
    per_order = eligible.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
    viewed = (
        session_views_of(eligible, order_sessions, page_views, app_events, p, dedupe=True)
        .where(F.col("viewed_product_id").isNotNull())
        .select(F.col("order_id").alias("__viewed_order"))
        .distinct()
    )
    missing = per_order.join(
        viewed, F.col("order_id").cast("bigint") == F.col("__viewed_order"), "left_anti"
    )
    linked = (
        V.valid_order_sessions(order_sessions, p)
        .groupBy(F.col("order_id").alias("__linked_order"))
        .agg(F.count_distinct("session_id").alias("linked_sessions"))
    )
    out = missing.join(
        linked, F.col("order_id").cast("bigint") == F.col("__linked_order"), "left"
    )
    return out.select(
        "order_id",
        F.col("items").cast("bigint").alias("items"),
        F.coalesce("linked_sessions", F.lit(0)).cast("bigint").alias("linked_sessions"),
    )


def product_view_to_purchase(
    page_views: DataFrame, app_events: DataFrame, eligible: DataFrame, p: PurchaseParams = DEFAULT
) -> DataFrame:
    """Per product: distinct sessions viewing it and distinct eligible orders buying it.

    Both sides are reduced to distinct (product, kind, key) triples and then
    counted per product, one shuffle each and no outer join.
    """
    seen = V.product_views(page_views, app_events, p).select(
        "product_id", F.lit(0).alias("kind"), F.col("session_id").alias("key")
    )
    bought = eligible.where(F.col("product_id").isNotNull()).select(
        "product_id", F.lit(1).alias("kind"), F.col("order_id").alias("key")
    )
    triples = seen.unionByName(bought).distinct()
    return triples.groupBy("product_id").agg(
        F.count(F.when((F.col("kind") == 0) & F.col("key").isNotNull(), True)).alias("view_sessions"),
        F.count(F.when((F.col("kind") == 1) & F.col("key").isNotNull(), True)).alias("orders"),
    )


ELIGIBLE_CTE = """
, eligible AS (
  SELECT * FROM order_items
  WHERE status IN (0, 1, 2, 3, 4, 5, 20, 99) AND is_replacement_order = 0
    AND checkout_rank = 1 AND order_date >= '2021-04-01'
    AND order_id NOT IN (SELECT order_id FROM gift_card_orders)
)
"""


ELIGIBLE_ORDER_ITEMS_SQL = "WITH _none AS (SELECT 1)" + ELIGIBLE_CTE + "SELECT * FROM eligible"
UNLISTED_BOUGHT_ITEMS_SQL = "WITH _none AS (SELECT 1)" + ELIGIBLE_CTE + """
SELECT * FROM eligible e
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.listing_id = e.item_id)
"""
