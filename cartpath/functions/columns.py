"""Column expressions shared by the jobs.

All are built from Spark's own functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartpath.config import MARKETPLACE_COUNTERS, MARKETPLACE_LANDING_PAGES

# The last "pv~" followed by digits in a URL carries a product id; the greedy
# prefix makes the capture the last such marker.
PRODUCT_MARKER_PATTERN = r"(?s).*pv~([0-9]+)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def platform(device_cat: str | Column = "device_cat") -> Column:
    """'dWeb' for exactly 'Personal computer', else 'mWeb' (NULL included)."""
    return F.when(_c(device_cat) == F.lit("Personal computer"), F.lit("dWeb")).otherwise(
        F.lit("mWeb")
    )


def channel(
    medium: str | Column = "medium", landing_page_class: str | Column = "landing_page_class"
) -> Column:
    """Acquisition channel: search traffic split by landing page, else the medium.

    Medium exactly 'SEARCH' landing on a marketplace page gives 'SEO - MP',
    any other 'SEARCH' (NULL landing included) 'SEO - Other'; everything else
    is the medium unchanged, NULL staying NULL.
    """
    m = _c(medium)
    is_search = m == F.lit("SEARCH")
    on_marketplace = _c(landing_page_class).isin(*MARKETPLACE_LANDING_PAGES)
    return (
        F.when(is_search & on_marketplace, F.lit("SEO - MP"))
        .when(is_search, F.lit("SEO - Other"))
        .otherwise(m)
    )


def signed_in(signin_status: str | Column = "signin_status") -> Column:
    """True when the status is known and differs from 'SIGNED_OUT'."""
    s = _c(signin_status)
    return s.isNotNull() & (s != F.lit("SIGNED_OUT"))


def flag(cond: Column) -> Column:
    """0/1 integer of a predicate; NULL counts as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def marketplace_flag(counters: Iterable[str] = MARKETPLACE_COUNTERS) -> Column:
    """1 when the counters add up to at least 1; one NULL counter makes it 0."""
    total = None
    for c in counters:
        term = F.col(c).cast("bigint")
        total = term if total is None else total + term
    return flag(total >= F.lit(1))


def positive_flag(col: str | Column) -> Column:
    return flag(_c(col) > F.lit(0))


def funnel_flags() -> dict[str, Column]:
    """The four session funnel flags."""
    return {
        "has_marketplace": marketplace_flag(),
        "has_view": positive_flag("view_product"),
        "has_cart_add": positive_flag("cart_add"),
        "has_checkout": positive_flag("checkout_order_confirmation"),
    }


def repeat_bucket(session_count: str | Column) -> Column:
    """Repeat bucket of a visitor's in-horizon session count."""
    n = _c(session_count)
    return (
        F.when(n == 2, F.lit("1"))
        .when(n == 3, F.lit("2"))
        .when(n > 3, F.lit("3+"))
        .otherwise(F.lit("No repeat"))
    )


def url_product_id(url: str | Column = "url") -> Column:
    """Product id from the last 'pv~<digits>' marker of a URL, NULL if none.

    The digits are cast strictly, so an id beyond bigint fails the job.
    """
    digits = F.regexp_extract(_c(url), PRODUCT_MARKER_PATTERN, 1)
    return F.nullif(digits, F.lit("")).cast("bigint")


def concat_key(a: str | Column, b: str | Column) -> Column:
    """Two ids as text joined without a separator; NULL if either is NULL."""
    return F.concat(_c(a).cast("string"), _c(b).cast("string"))


def integer_divide(a: str | Column, b: str | Column) -> Column:
    """Truncating integer division; dividing by zero is an error."""
    return F.call_function("div", _c(a), _c(b))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, both read as dates (may be negative)."""
    return F.datediff(_c(end).cast("date"), _c(start).cast("date"))
