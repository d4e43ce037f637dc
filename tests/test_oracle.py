"""Each job against an independently written DuckDB statement of its result."""

from __future__ import annotations

import pytest

from cartpath import jobs
from cartpath.plans import  page_flow, visitors
from cartpath.sources import ingest
from tests.compare import assert_same


@pytest.mark.parametrize(
    "table", ["order_sessions", "listings", "gift_card_orders", "order_items", "app_events"]
)
def test_ingest_keeps_distinct_rows(spark, odd, table):
    sql = getattr(ingest, f"INGEST_{table.upper()}_SQL")
    first = assert_same(getattr(jobs, f"ingest_{table}")(spark, odd), sql, odd)
    again = assert_same(getattr(jobs, f"ingest_{table}")(spark, odd), sql, odd)
    assert first == again
