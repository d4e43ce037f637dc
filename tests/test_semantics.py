"""Hand-built cases for the rules the jobs must follow, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartpath.config import MARKETPLACE_COUNTERS, PurchaseParams
from cartpath.functions import columns as C
from cartpath.operators.relational import dense_rank_within, not_in, number_rows
from cartpath.plans import cohorts, funnels, purchases
from cartpath.sources.schemas import (
    APP_EVENTS,
    GIFT_CARD_ORDERS,
    LISTINGS,
    ORDER_ITEMS,
    ORDER_SESSIONS,
    WEB_PAGE_VIEWS,
    WEB_SESSIONS,
)


def sessions_df(spark, rows):
    """Sessions from dicts; unspecified counters are 0, attributes as given."""
    base = {c: 0 for c in MARKETPLACE_COUNTERS}
    base.update(
        cart_update=0,
        user_id=None,
        device_cat="Personal computer",
        signin_status="SIGNED_OUT",
        medium="DIRECT",
        landing_page_class="HOME",
    )
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame(
        [tuple(r[f] for f in WEB_SESSIONS.fieldNames()) for r in full], WEB_SESSIONS
    )


def keys(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


# Day ranges --------------------------------------------------------------------


def test_date_range_scan_matches_plain_date_test(spark):
    import datetime as dt

    from cartpath.sources.tables import scan_date_range

    # Every text below reads as a valid date; the padded, signed and short
    # spellings must still be matched by their date, not their text.
    texts = [
        "2021-01-01", "2021-01-14", "2021-01-15", "2020-12-31", "2021-1-5",
        " 2021-01-05", "2021-01-05 ", "02021-01-05", "+2021-01-05", "2021",
        "2021-01", "2021-01-05T10:00:00", "1999-01-05", "2022-01-05", "12021-01-05",
    ]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "dt string")
    start, end = dt.date(2021, 1, 1), dt.date(2021, 1, 14)
    want = df.where(F.col("dt").cast("date").between(F.lit(start), F.lit(end)))
    assert keys(scan_date_range(df, start, end), "dt") == keys(want, "dt")
    assert keys(scan_date_range(df, start), "dt") == keys(
        df.where(F.col("dt").cast("date") >= F.lit(start)), "dt"
    )


# NOT IN ------------------------------------------------------------------------


def test_not_in_follows_sql_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")

    def right(vals):
        return spark.createDataFrame([(v,) for v in vals], "k int")

    assert keys(not_in(left, right([1]), "k"), "k") == [(2,)]
    assert keys(not_in(left, right([1, None]), "k"), "k") == []
    assert keys(not_in(left, right([]), "k"), "k") == sorted([(1,), (2,), (None,)], key=str)
    assert keys(not_in(left, right([1]), "k", null_aware=False), "k") == sorted(
        [(2,), (None,)], key=str
    )


def test_not_in_plan_has_no_null_aware_broadcast(spark):
    left = spark.createDataFrame([(1,), (2,)], "k int")
    right = spark.createDataFrame([(1,)], "k int")
    plan = not_in(left, right, "k")._jdf.queryExecution().executedPlan().toString()
    assert "isNullAwareAntiJoin=true" not in plan
    assert "CartesianProduct" not in plan


# Column rules --------------------------------------------------------------------


def test_platform_channel_and_flags(spark):
    rows = [
        # device, medium, landing, view_product, cart_remove
        ("Personal computer", "SEARCH", "pvp", 1, 0),
        ("personal computer ", "SEARCH", None, 0, 0),
        (None, None, "HOME", 1, None),
        ("Tablet", "search", "VIEW_PRODUCT", 0, 0),
        ("Smartphone", "EMAIL", "VIEW_CART", 0, 0),
    ]
    df = spark.createDataFrame(rows, "device_cat string, medium string, landing_page_class string, view_product int, cart_remove int")
    for c in MARKETPLACE_COUNTERS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(0))
    out = df.select(
        C.platform().alias("p"), C.channel().alias("c"), C.marketplace_flag().alias("m"),
        C.positive_flag("view_product").alias("v"),
    ).collect()
    assert [(r.p, r.c, r.m, r.v) for r in out] == [
        ("dWeb", "SEO - MP", 1, 1),
        ("mWeb", "SEO - Other", 0, 0),
        ("mWeb", None, 0, 1),  # one NULL counter makes the marketplace flag 0
        ("mWeb", "search", 0, 0),
        ("mWeb", "EMAIL", 0, 0),
    ]


def test_url_product_id_takes_last_marker(spark):
    df = spark.createDataFrame([("/pv~12",), ("/pv~1/pv~22/pv~x",), ("/home",), (None,)], "url string")
    assert [r[0] for r in df.select(C.url_product_id()).collect()] == [12, 22, None, None]


def test_url_product_id_beyond_bigint_fails(spark):
    df = spark.createDataFrame([("/p/x-pv~99999999999999999999",)], "url string")
    with pytest.raises(Exception):
        df.select(C.url_product_id()).collect()


def test_concat_key_collides_and_skips_nulls(spark):
    df = spark.createDataFrame([("1", 23), ("12", 3), ("4", None)], "order_id string, item_id long")
    assert df.select(F.count_distinct(C.concat_key("order_id", "item_id"))).first()[0] == 1


def test_integer_divide_truncates_and_fails_on_zero(spark):
    df = spark.createDataFrame([(7, 2)], "a long, b long")
    assert df.select(C.integer_divide("a", "b")).first()[0] == 3
    with pytest.raises(Exception):
        spark.createDataFrame([(7, 0)], "a long, b long").select(C.integer_divide("a", "b")).collect()


def test_repeat_bucket(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (9,)], "n int")
    assert [r[0] for r in df.select(C.repeat_bucket("n")).collect()] == ["No repeat", "1", "2", "3+", "3+"]


# Cohort rules ----------------------------------------------------------------------


def _facts(spark, rows):
    s = sessions_df(spark, rows)
    cohort = cohorts.cohort_sessions(s, cohorts.new_visitors(s))
    return cohorts.session_facts(cohort)


def test_new_visitor_under_two_accounts_counted_once(spark):
    rows = [
        dict(session_id="a0", visitor_id="v", dt="2019-12-31"),
        dict(session_id="a1", visitor_id="v", dt="2021-01-02", user_id=1, signin_status="SIGNED_IN"),
        dict(session_id="a2", visitor_id="v", dt="2021-01-03", user_id=2, signin_status="SIGNED_IN"),
        dict(session_id="b0", visitor_id="w", dt="2020-06-01"),
        dict(session_id="b1", visitor_id="w", dt="2021-01-02"),
    ]
    s = sessions_df(spark, rows)
    new = cohorts.new_visitors(s)
    assert keys(new, "user_id", "visitor_id") == [(1, "v"), (2, "v")]
    assert keys(cohorts.cohort_sessions(s, new), "session_id") == [("a1",), ("a2",)]


def test_day_31_return_stays_repeat_but_no_repeat_bucket(spark):
    rows = [
        dict(session_id="s1", visitor_id="v", dt="2021-01-01", signin_status="SIGNED_IN"),
        dict(session_id="s2", visitor_id="v", dt="2021-02-01", signin_status="SIGNED_IN"),
    ]
    f = _facts(spark, rows).collect()
    assert len(f) == 1
    assert (f[0].repeat_times, f[0].visitor_type, f[0].session_count) == ("No repeat", "Visitor", 1)


def test_day_30_return_is_kept(spark):
    rows = [
        dict(session_id="s1", visitor_id="v", dt="2021-01-01"),
        dict(session_id="s2", visitor_id="v", dt="2021-01-31"),
    ]
    f = _facts(spark, rows).collect()
    assert {r.repeat_times for r in f} == {"1"} and len(f) == 2


@pytest.mark.parametrize(
    "statuses,expected",
    [
        (["SIGNED_IN"], "Signed-in User"),
        (["SIGNED_IN", "SIGNED_OUT"], "Visitor"),
        (["SIGNED_IN", "GUEST"], "Signed-in User"),
        ([None, None], "Visitor"),
    ],
)
def test_visitor_type_threshold(spark, statuses, expected):
    rows = [
        dict(session_id=f"s{i}", visitor_id="v", dt=f"2021-01-0{i + 1}", signin_status=st)
        for i, st in enumerate(statuses)
    ]
    assert {r.visitor_type for r in _facts(spark, rows).collect()} == {expected}


def test_first_touch_same_day_tie_by_session_id(spark):
    rows = [
        dict(session_id="s1", visitor_id="v", dt="2021-01-05", device_cat="Smartphone", medium=None),
        dict(session_id="s2", visitor_id="v", dt="2021-01-05", device_cat="Personal computer", medium="SEARCH"),
    ]
    f = _facts(spark, rows).orderBy("session_rank").collect()
    assert [(r.session_id, r.session_rank) for r in f] == [("s1", 1), ("s2", 2)]
    assert {(r.first_platform, r.first_medium, r.first_channel) for r in f} == {("mWeb", None, None)}


def test_stored_twice_single_session_is_repeat(spark):
    row = dict(session_id="s1", visitor_id="v", dt="2021-01-05", view_product=1)
    s = sessions_df(spark, [row, row])
    cohort = cohorts.cohort_sessions(s, cohorts.new_visitors(s))
    assert cohorts.one_time_sessions(cohort).count() == 0
    assert cohorts.repeat_sessions(cohort).count() == 2
    totals = funnels.session_totals(cohorts.session_facts(cohort)).first()
    assert (totals.rows, totals.sessions, totals.view_sessions) == (2, 1, 2)


def test_funnels_reconcile_with_totals(spark, sf001):
    from cartpath import jobs

    totals = jobs.session_totals(spark, sf001).first()
    one = jobs.one_time_funnel(spark, sf001).agg(F.sum("sessions"), F.sum("view_sessions")).first()
    rep = jobs.repeat_funnel(spark, sf001).agg(F.sum("sessions"), F.sum("view_sessions")).first()
    dupes = jobs.session_duplicate_report(spark, sf001)
    if dupes.count() == 0:
        assert totals.sessions == one[0] + rep[0]
    assert totals.view_sessions == one[1] + rep[1]


def test_first_touch_constant_within_visitor(spark, sf001):
    from cartpath import jobs

    facts = jobs.session_facts(spark, sf001)
    per = facts.groupBy("visitor_id").agg(
        *[F.count_distinct(F.coalesce(F.col(c).cast("string"), F.lit("<null>"))).alias(c)
          for c in ["first_platform", "first_channel", "first_medium", "visitor_type", "session_count"]]
    )
    assert per.where(" or ".join(f"{c} > 1" for c in per.columns[1:])).count() == 0


def test_join_of_a_dominant_visitor_is_split(spark):
    rows = spark.range(60_000).select(
        F.concat(F.lit("s"), "id").alias("session_id"),
        F.when(F.col("id") % 2 == 0, "crawler").otherwise(F.concat(F.lit("v"), F.col("id") % 5000)).alias("visitor_id"),
        F.lit("2021-01-05").alias("dt"),
    )
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        found = cohorts.with_horizon(rows.repartition(8))
        assert {r["observed_count"] for r in found.collect() if r["visitor_id"] == "crawler"} == {30_000}
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# Ranking operators against brute-force windows -------------------------------------


def test_number_rows_equals_row_number(spark):
    rows = [("v1", f"2021-01-0{d}", f"s{d}{i}") for d in range(1, 6) for i in range(d)]
    rows += [("v2", "2021-01-01", "a"), ("v2", "2021-01-01", "a"), ("v3", None, "z"), ("v3", "2021-01-02", "y")]
    # A hot group: thousands of rows on one day, more than one range partition holds.
    rows += [("hot", "2021-01-01", f"t{i:05d}") for i in range(3000)]
    rows += [("hot", "2021-01-02", f"t{i:05d}") for i in range(500)]
    rows += [(None, "2021-01-01", "n1"), (None, "2021-01-01", "n2"), ("v4", "2021-01-01", None), ("v4", "2021-01-01", "b")]
    df = spark.createDataFrame(rows, "g string, b string, t string")
    got = number_rows(df, "g", "b", "t", "n")
    w = Window.partitionBy("g").orderBy(F.col("b").asc_nulls_last(), F.col("t").asc_nulls_last())
    want = df.withColumn("n", F.row_number().over(w).cast("int"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_dense_rank_within_equals_window(spark):
    rows = [("o1", "2021-04-09"), ("o1", "2021-04-09"), ("o1", "2021-04-07"), ("o1", "2021-04-02"),
            ("o2", None), ("o2", "2021-04-01"), (None, "2021-04-03"), (None, "2021-04-05")]
    df = spark.createDataFrame(rows, "o string, d string")
    got = dense_rank_within(df, "o", "d", "r")
    w = Window.partitionBy("o").orderBy(F.col("d").desc_nulls_last())
    want = df.withColumn("r", F.dense_rank().over(w))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    o1 = sorted(r.r for r in got.where("o = 'o1'").collect())
    assert o1 == [1, 1, 2, 3]


# Bought-versus-viewed rules -----------------------------------------------------------


def _pv(spark, rows):
    return spark.createDataFrame(rows, WEB_PAGE_VIEWS)


def _app(spark, rows):
    return spark.createDataFrame(rows, APP_EVENTS)


def _pair_inputs(spark):
    import datetime as dt

    ts = dt.datetime(2021, 4, 3, 9, 0)
    items = spark.createDataFrame(
        [
            ("10", "2021-04-10", 7, 1001, 501, 50, "sku-a", 1, 0, 1),
            ("10", "2021-04-10", 7, 1002, 502, 51, "sku-b", 1, 0, 1),
            ("11", "2021-04-10", 8, 1101, 503, 52, "sku-c", 6, 0, 1),  # cancelled
            ("12", "2021-04-10", 9, 1201, 504, 53, "sku-d", 1, 1, 1),  # replacement
            ("13", "2021-04-10", 9, 1301, 505, 54, "sku-e", 1, 0, 2),  # second checkout
            ("14", "2021-03-31", 9, 1401, 506, 55, "sku-f", 1, 0, 1),  # too early
            ("15", "2021-04-10", 9, 1501, 507, 56, "sku-g", 1, 0, 1),  # gift card order
        ],
        ORDER_ITEMS,
    )
    gifts = spark.createDataFrame([("15", ts)], GIFT_CARD_ORDERS)
    links = spark.createDataFrame(
        [(10, "2021-04-10", 1, "sA", "2021-04-03", "Tablet", "PRIOR"),
         (10, "2021-04-10", 1, "sB", "2021-04-10", "Tablet", "ORDER")],
        ORDER_SESSIONS,
    )
    web = _pv(spark, [
        ("sA", "v", "VIEW_PRODUCT", 50, None, "2021-04-03", ts),
        ("sA", "v", "VIEW_PRODUCT", 50, None, "2021-04-03", ts),
        ("sB", "v", "VIEW_PRODUCT", 51, None, "2021-04-10", ts),
        ("sA", "v", "VIEW_PRODUCT", 60, None, "2021-04-03", ts),
    ])
    app = _app(spark, [])
    listings = spark.createDataFrame(
        [(501, 50, "A", "cat", "Home", "l2", None, None),
         (502, 51, "B", "cat", "Home", "l2", None, None),
         (601, 60, "C1", "cat", "Garden", "l2", None, None),
         (602, 60, "C2", "cat", "Garden", "l2", None, None)],
        LISTINGS,
    )
    return items, gifts, links, web, app, listings


def test_eligibility_filters(spark):
    items, gifts, *_ = _pair_inputs(spark)
    assert keys(purchases.eligible_order_items(items, gifts), "order_id") == [("10",), ("10",)]


def test_pairs_multiply_by_listing_and_dedupe(spark):
    inputs = _pair_inputs(spark)
    bag = purchases.bought_viewed(*inputs)
    pairs = purchases.bought_viewed(*inputs, dedupe=True)
    # 2 items x (50 twice + 51 + 60 under two listings) = 2 x 5 rows; distinct removes the copy.
    assert bag.count() == 10
    assert pairs.count() == 8
    assert sorted(pairs.collect()) == sorted(bag.distinct().collect())
    counts = purchases.distinct_row_count(bag).first()
    assert (counts.rows, counts.distinct_rows) == (10, 8)


def test_orders_from_parameter(spark):
    items, gifts, *_ = _pair_inputs(spark)
    early = purchases.eligible_order_items(items, gifts, PurchaseParams(orders_from="2021-03-01"))
    assert ("14",) in keys(early, "order_id")


# Identity groups -------------------------------------------------------------


def test_identity_groups_match_union_find_on_long_chains(spark):
    from cartpath.plans import visitors

    # Made-up sign-ins: a 150-visitor chain (each account shared by two
    # neighbouring visitors, ids numbered against the chain's order), a star,
    # singletons and rows missing one of the ids.
    rows = []
    n = 150
    for i in range(n):
        v = f"v{(i * 37) % n:04d}"
        rows.append((v, 1000 + i))
        if i + 1 < n:
            rows.append((f"v{((i + 1) * 37) % n:04d}", 1000 + i))
    rows += [(f"s{i}", 5000) for i in range(5)] + [("solo", 6000), ("solo", 6000)]
    rows += [("nouser", None), (None, 7000)]
    sessions = sessions_df(
        spark,
        [{"session_id": f"x{k}", "visitor_id": v, "user_id": u, "dt": "2021-01-01"}
         for k, (v, u) in enumerate(rows)],
    )

    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    edges = {(v, u) for v, u in rows if v is not None and u is not None}
    for v, u in edges:
        a, b = find(("v", v)), find(("u", u))
        if a != b:
            parent[a] = b
    members: dict = {}
    for v, u in edges:
        members.setdefault(find(("v", v)), (set(), set()))
        members[find(("v", v))][0].add(v)
        members[find(("v", v))][1].add(u)
    want = sorted(
        (v, min(vs), len(vs), len(us)) for vs, us in members.values() for v in vs
    )
    got = visitors.visitor_identity_groups(sessions)
    assert keys(got, "visitor_id", "group_id", "visitors", "users") == sorted(want, key=str)


def test_cluster_settings_scale_shuffle_partitions_with_input():
    from cartpath.config import cluster_settings

    small = cluster_settings(1 << 30)
    large = cluster_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20) // 10
    every = cluster_settings(100 << 40, shuffled_share=1)
    assert int(every["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_daily_visitor_estimate_is_close_at_every_size(spark):
    from cartpath.plans import visitors

    sizes = {"2021-01-01": 1, "2021-01-02": 10, "2021-01-03": 5_000, "2021-01-04": 120_000}
    days = [spark.range(n).selectExpr(f"'{day}' as dt", "cast(id as string) as visitor_id") for day, n in sizes.items()]
    rows = days[0].union(days[1]).union(days[1]).union(days[2]).union(days[3])
    rows = rows.union(spark.createDataFrame([("2021-01-05", None)], "dt string, visitor_id string"))
    got = {r["dt"]: r["visitors_estimate"] for r in visitors.approx_daily_visitors(rows).collect()}
    assert got.pop("2021-01-05") == 0
    assert all(abs(got[day] - n) <= 0.03 * n for day, n in sizes.items())


def test_active_days_are_shuffled_once(spark):
    seen = [("a", "2021-01-01"), ("a", "2021-01-01"), ("a", "2021-01-03"), ("b", "2021-01-02"), (None, "2021-01-02"), ("c", None)]
    days = cohorts.active_days(sessions_df(spark, [dict(session_id=str(i), visitor_id=v, dt=d) for i, (v, d) in enumerate(seen)]))
    assert sorted((r.visitor_id or "", str(r.day)) for r in days.collect()) == [("", "2021-01-02"), ("a", "2021-01-01"), ("a", "2021-01-03"), ("b", "2021-01-02")]
    before = days.withColumn("before", F.lag("day").over(Window.partitionBy("visitor_id").orderBy("day")))
    assert before._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
