"""Declared schemas of the raw journey tables.

Jobs read with these schemas instead of inferring them, so a file whose
columns drift is caught (see ``cartpath.sources.tables.check_schema``) rather
than silently coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

from cartpath.config import MARKETPLACE_COUNTERS

# Event times are wall-clock timestamps without a time zone, as the logs store them.
S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WEB_SESSIONS = _struct(
    ("session_id", S),
    ("visitor_id", S),
    ("user_id", L),
    ("dt", S),
    ("device_cat", S),
    ("signin_status", S),
    ("medium", S),
    ("landing_page_class", S),
    *[(c, I) for c in MARKETPLACE_COUNTERS],
    ("cart_update", I),
)

WEB_PAGE_VIEWS = _struct(
    ("session_id", S),
    ("visitor_id", S),
    ("page_behavior", S),
    ("page_id", L),
    ("url", S),
    ("dt", S),
    ("ts", TS),
)

APP_EVENTS = _struct(
    ("session_id", S),
    ("device_id", S),
    ("event_type", S),
    ("entity_type", S),
    ("object_id", S),
    ("context", S),
    ("dt", S),
    ("ts", TS),
)

ORDER_ITEMS = _struct(
    ("order_id", S),
    ("order_date", S),
    ("user_id", L),
    ("order_item_id", L),
    ("item_id", L),
    ("product_id", L),
    ("sku_name", S),
    ("status", I),
    ("is_replacement_order", I),
    ("checkout_rank", I),
)

ORDER_SESSIONS = _struct(
    ("order_id", L),
    ("order_date", S),
    ("status", I),
    ("session_id", S),
    ("session_dt", S),
    ("device_cat", S),
    ("session_type", S),
)

LISTINGS = _struct(
    ("listing_id", L),
    ("product_id", L),
    ("title", S),
    ("category_name", S),
    ("l1_category_name", S),
    ("l2_category_name", S),
    ("l3_category_name", S),
    ("l4_category_name", S),
)

GIFT_CARD_ORDERS = _struct(("order_id", S), ("purchased_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "web_sessions": WEB_SESSIONS,
    "web_page_views": WEB_PAGE_VIEWS,
    "app_events": APP_EVENTS,
    "order_items": ORDER_ITEMS,
    "order_sessions": ORDER_SESSIONS,
    "listings": LISTINGS,
    "gift_card_orders": GIFT_CARD_ORDERS,
}

# Columns the ingest jobs partition the stored tables by (None: unpartitioned).
PARTITION_COLUMNS: dict[str, str | None] = {
    "web_sessions": "dt",
    "web_page_views": "dt",
    "app_events": "dt",
    "order_items": "order_date",
    "order_sessions": None,
    "listings": None,
    "gift_card_orders": None,
}
