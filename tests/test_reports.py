"""Reports on a small made-up pair table, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartpath import jobs
from cartpath.plans import purchases
from cartpath.plans.purchases import PAIR_COLUMNS
from cartpath.sources.schemas import ORDER_ITEMS, ORDER_SESSIONS, WEB_PAGE_VIEWS
from tests.test_semantics import _pair_inputs

#: order, day, account, (item, product) bought, and (session, day, type, device, source, product, top category, day of the view) seen.
ORDERS = [
    ("1", "2021-04-10", 7, [(501, 50), (502, 51)], [
        ("s1", "2021-04-10", "ORDER", "Tablet", "web", 50, "Home", "2021-04-10"),
        ("s2", "2021-04-03", "PRIOR", "iOS app", "app", 60, "Garden", "2021-04-03"),
        ("s2", "2021-04-03", "PRIOR", "iOS app", "app", 50, "Home", "2021-04-03"),
        ("s3", "2021-04-01", "PRIOR", "Tablet", "web", 61, None, "2021-04-01"),
    ]),
    ("2", "2021-04-12", 7, [(501, 50)], [
        ("t1", "2021-04-12", "ORDER", "Tablet", "web", 60, "Garden", "2021-04-12"),
        ("t0", "2021-04-11", "PRIOR", "Tablet", "web", 60, "Garden", "2021-04-13"),
    ]),
    ("3", "2021-04-15", 8, [(501, 50)], [
        ("u1", "2021-04-15", "ORDER", "Tablet", "web", 60, "Garden", "2021-04-15"),
        ("u0", "2021-04-14", "PRIOR", "Tablet", "web", 60, "Garden", "2021-04-14"),
    ]),
]


@pytest.fixture(scope="module")
def pairs(spark):
    rows = []
    for order, day, user, items, seen in ORDERS:
        for item, product in items:
            for session, session_dt, kind, device, source, viewed, top, view_dt in seen:
                row = dict(order_id=order, order_date=day, user_id=user, order_item_id=int(order) * 1000 + item, item_id=item, product_id=product,
                           bought_l1="Home", session_order_id=int(order), session_id=session, session_dt=session_dt, device_cat=device,
                           session_type=kind, viewed_product_id=viewed, visitor_id="v", view_source=source, view_dt=view_dt, viewed_l1=top)
                rows.append(tuple(row.get(c) for c in PAIR_COLUMNS))
    numbers = {"user_id", "order_item_id", "item_id", "product_id", "session_order_id", "viewed_product_id"}
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c in numbers else 'string'}" for c in PAIR_COLUMNS)).cache()


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_orders_without_views(spark):
    items, gifts, links, web, app, _ = _pair_inputs(spark)
    items = items.union(spark.createDataFrame(
        [("20", "2021-04-10", 1, 2001, 501, 50, "a", 1, 0, 1), ("20", "2021-04-10", 1, 2002, 502, 51, "b", 1, 0, 1), ("21", "2021-04-11", 1, 2101, 501, 50, "a", 1, 0, 1)],
        ORDER_ITEMS,
    ))
    links = links.union(spark.createDataFrame(
        [(20, "2021-04-10", 1, s, "2021-04-09", "Tablet", "PRIOR") for s in ("sC", "sC", "sD")], ORDER_SESSIONS
    ))
    # A product page without any id is no view of a product.
    web = web.union(spark.createDataFrame([("sC", "v", "VIEW_PRODUCT", None, "/home", "2021-04-09", dt.datetime(2021, 4, 9))], WEB_PAGE_VIEWS))
    found = purchases.orders_without_views(purchases.eligible_order_items(items, gifts), links, web, app)
    assert rows(found) == [("20", 2, 2), ("21", 1, 0)]


def test_views_and_orders_by_product(spark):
    items, gifts, _, web, app, _ = _pair_inputs(spark)
    eligible = purchases.eligible_order_items(items, gifts)
    assert rows(purchases.product_view_to_purchase(web, app, eligible)) == [(50, 1, 1), (51, 1, 1), (60, 1, 0)]


def test_streamed_app_views_equal_the_batch_join(spark, sf001):
    from cartpath.streaming.jobs import stream_order_session_app_views

    links = spark.read.parquet(f"{sf001}/order_sessions.parquet").select("order_id", "session_id")
    wanted = jobs.app_product_views(spark, sf001).join(links, "session_id").select("order_id", "session_id", "product_id", "dt")
    found = stream_order_session_app_views(spark, sf001)
    assert found.exceptAll(wanted).isEmpty() and found.count() == wanted.count() > 0


# What visitors do next -----------------------------------------------------------------


def test_changes_between_two_builds(spark, sf001):
    from cartpath.operators.changes import changed_rows
    from cartpath.sources.tables import StoredTable

    before = spark.createDataFrame([(1, "a", None, 1), (2, "b", 5, 2), (3, None, 5, 3), (3, None, 5, 4)], "id int, x string, y int, place int")
    after = spark.createDataFrame([(2, None, 6, 9), (3, None, 5, 8), (4, "d", 1, 1)], "id int, x string, y int, place int")
    assert rows(changed_rows(before, after, "id", ignore=["place"])) == [(1, "removed", None), (2, "changed", ["x", "y"]), (4, "added", None)]

    found = jobs.session_facts_changes(spark, sf001)
    kinds = {r["change"]: set(r["names"] or []) for r in found.groupBy("change").agg(F.array_distinct(F.flatten(F.collect_list("changed_columns"))).alias("names")).collect()}
    assert set(kinds) == {"added", "changed"} and kinds["changed"] <= {"visitor_type", "repeat_times", "session_count"}
    table = StoredTable(spark, "session_facts", sf001)
    later, earlier = table.read(), table.old_versions()
    sizes = {path: spark.read.parquet(path).count() for path in earlier}
    assert later.count() > min(sizes.values()) > 0
    removed = min(sizes, key=sizes.get)
    table.remove_version(removed)
    assert table.old_versions() == [path for path in earlier if path != removed] and table.read().count() == later.count()
    with pytest.raises(ValueError):
        table.remove_version(table.current())


def test_intent_scores_tell_bought_products_apart(spark, sf001):
    from cartpath.plans import intent

    found = jobs.purchase_intent_scores(spark, sf001).cache()
    assert found.select("order_id", "viewed_product_id").distinct().count() == found.count() >= 500
    assert found.groupBy("order_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    mean, score, low, high = found.agg(F.avg("bought"), F.avg("score"), F.min("score"), F.max("score")).first()
    error = found.agg(F.avg((F.col("score") - F.col("bought")) ** 2)).first()[0]
    assert 0 <= low <= high <= 1 and abs(score - mean) < 0.05 and error < 0.8 * mean * (1 - mean)

    model = intent.load_model(spark, sf001)
    views = spark.createDataFrame([(1, "2021-04-10", "a", "2021-04-09", 5)] * 4 + [(1, "2021-04-10", "a", "2021-04-09", 6)],
                                  "order_id long, order_date string, session_id string, session_dt string, viewed_product_id long")
    scores = {r["viewed_product_id"]: r["score"] for r in intent.scored(model, intent.viewed_products(views)).collect()}
    assert scores[5] > 0.5 > scores[6]


def test_intent_scores_without_other_orders(spark):
    from cartpath.plans import intent

    columns = "order_id long, order_date string, session_id string, session_dt string, viewed_product_id long"
    items = spark.createDataFrame([("1", 5)], "order_id string, product_id long")
    for views, wanted in (([], []), ([(1, "2021-04-10", "a", "2021-04-09", 5)], [(1, 5, 1, None)])):
        products = intent.with_bought(intent.viewed_products(spark.createDataFrame(views, columns)), items)
        assert rows(intent.purchase_intent_scores(products).drop("fold")) == wanted


def test_large_session_is_followed_across_ranges(spark):
    from cartpath.plans.page_flow import page_flow

    start = dt.datetime(2021, 4, 1)
    views = [("s", "v", "AB"[i % 2], None, None, "2021-04-01", start + dt.timedelta(seconds=i)) for i in range(3000)]
    views += views[:10] + [("t", "v", None, None, None, "2021-04-01", start), ("t", "v", "A", None, None, "2021-04-01", start)]
    found = rows(page_flow(spark.createDataFrame(views, WEB_PAGE_VIEWS)).drop("share"))
    assert found == sorted([("A", "B", False, 1500, 1), ("B", "A", False, 1499, 1), ("B", None, True, 1, 1), ("A", None, False, 1, 1), (None, None, True, 1, 1)], key=str)
