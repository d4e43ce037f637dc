"""Analysis parameters: windows, status codes and thresholds.

Every date, list and threshold the jobs use lives here so a team can rerun an
analysis over another period without touching the plans.
"""

from __future__ import annotations

import datetime as _dt
import math
from dataclasses import dataclass, field


def _d(text: str) -> _dt.date:
    return _dt.date.fromisoformat(text)


@dataclass(frozen=True)
class CohortParams:
    """Windows of the new-visitor cohort study.

    A visitor is *new* when seen in ``cohort_start..cohort_end`` and not seen in
    ``lookback_start..lookback_end``. Their sessions are followed until
    ``observe_end``; repeat visitors are kept ``horizon_days`` after their first
    cohort session.
    """

    cohort_start: _dt.date = _d("2021-01-01")
    cohort_end: _dt.date = _d("2021-01-14")
    lookback_start: _dt.date = _d("2020-01-01")
    lookback_end: _dt.date = _d("2020-12-31")
    observe_end: _dt.date = _d("2021-03-01")
    horizon_days: int = 30
    # Signed-in sessions a repeat visitor needs to be labelled a signed-in user.
    min_signed_in_repeat: int = 2
    # ... and a one-time visitor.
    min_signed_in_one_time: int = 1
    # Null-aware NOT IN for the lookback exclusion (SQL semantics).
    null_aware: bool = True


@dataclass(frozen=True)
class PurchaseParams:
    """Filters of the bought-versus-viewed study."""

    orders_from: str = "2021-04-01"
    views_from: str = "2021-03-01"
    # Order statuses that count as a valid order.
    valid_statuses: tuple[int, ...] = (0, 1, 2, 3, 4, 5, 20, 99)
    # How web and app views of one session are combined: "web_first" joins
    # them (m web x n app rows, web values first); "union" gives one row per view.
    merge: str = "web_first"
    # Optional inclusive upper bounds, not applied by default.
    orders_to: str | None = None
    views_to: str | None = None


# The twelve session counters whose sum marks a marketplace session
# (cart_update is deliberately not among them).
MARKETPLACE_COUNTERS: tuple[str, ...] = (
    "browse_products",
    "view_product",
    "search_products",
    "save_product",
    "cart_add",
    "cart_remove",
    "view_cart",
    "checkout_launch",
    "checkout_order_review",
    "checkout_shipping",
    "checkout_billing_and_payment",
    "checkout_order_confirmation",
)

# Landing page classes that make a search visit a marketplace search visit.
MARKETPLACE_LANDING_PAGES: tuple[str, ...] = (
    "BROWSE_PRODUCTS",
    "VIEW_PRODUCT",
    "VIEW_CART",
    "pvp",
    "CHECKOUT_ACTION",
)

# Web page behaviours that are product page views.
PRODUCT_PAGE_BEHAVIORS: tuple[str, ...] = ("VIEW_PRODUCT", "pvp")

# Checkout counters in funnel order, with the report column each feeds.
CHECKOUT_STEPS: tuple[tuple[str, str], ...] = (
    ("cart_add", "cart_sessions"),
    ("checkout_launch", "launch_sessions"),
    ("checkout_order_review", "review_sessions"),
    ("checkout_shipping", "shipping_sessions"),
    ("checkout_billing_and_payment", "payment_sessions"),
    ("checkout_order_confirmation", "confirmed_sessions"),
)


@dataclass(frozen=True)
class ReportParams:
    """Thresholds of the pair reports."""

    category_min_orders: int = 3
    product_min_orders: int = 1
    previous_category_min_orders: int = 3
    previous_product_min_orders: int = 2
    previous_rank: int = 2
    together_min_orders: int = 3
    drilldown_size: int = 12
    heavy_viewer_min_share: float = 0.05
    top_products_per_day: int = 10
    approx_log_registers: int = 14
    quantile_accuracy: int = 10000
    cohort_weeks_base: _dt.date = field(default_factory=lambda: _d("2021-01-01"))


def cluster_settings(
    input_bytes: int, target_partition_bytes: int = 256 << 20, shuffled_share: float = 0.1
) -> dict[str, str]:
    """Session settings for running the jobs over ``input_bytes`` of raw logs.

    Jobs filter rows, drop columns and add up before they shuffle, so their largest
    shuffle carries about ``shuffled_share`` of the input. The initial partition count
    is sized so each partition holds about ``target_partition_bytes`` of that; adaptive execution then coalesces
    small partitions, splits skewed ones (a crawler visitor, a hot product) in
    sort-merge joins, and broadcasts a join side only when its measured
    runtime size is under the threshold.
    """
    partitions = max(200, math.ceil(input_bytes * shuffled_share / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.session.timeZone": "UTC",
    }
