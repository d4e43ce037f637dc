"""Ingest, streaming and incremental jobs: restarts, replays and drift."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from cartpath.config import CohortParams
from cartpath.plans import cohorts, incremental, visitors
from cartpath.sources.ingest import ingest_table
from cartpath.sources.tables import read_table
from cartpath.streaming import jobs as S
from cartpath.streaming.common import append_new_rows
from tests.test_semantics import sessions_df


def _landing(spark, src_dir: str, name: str, parts: int) -> tuple[str, list]:
    """A landing folder holding ``name`` split into ``parts`` files (written later)."""
    root = tempfile.mkdtemp(prefix="landing-")
    rows = read_table(spark, src_dir, name).withColumn("__part", F.abs(F.hash("session_id")) % parts)
    return root, [rows.where(F.col("__part") == i).drop("__part") for i in range(parts)]


def _land(root: str, name: str, part, i: int) -> None:
    part.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "incoming", str(i)))
    src = os.path.join(root, "incoming", str(i))
    dst = os.path.join(root, f"{name}.parquet")
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            shutil.copyfile(os.path.join(src, f), os.path.join(dst, f"part-{i}-{f}"))


def test_stream_ingest_restart_keeps_each_row_once(spark, odd):
    root, parts = _landing(spark, odd, "web_page_views", 3)
    _land(root, "web_page_views", parts[0], 0)
    first = S.stream_ingest(spark, root, "web_page_views").count()
    # Stop, land the rest plus a copy of the first file, restart.
    _land(root, "web_page_views", parts[1], 1)
    _land(root, "web_page_views", parts[2], 2)
    _land(root, "web_page_views", parts[0], 3)
    out = S.stream_ingest(spark, root, "web_page_views", max_files_per_trigger=1)
    expected = read_table(spark, odd, "web_page_views").distinct()
    assert first <= out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_replayed_batch_appends_nothing(spark, odd):
    target = os.path.join(tempfile.mkdtemp(prefix="replay-"), "t")
    batch = read_table(spark, odd, "app_events").limit(500)
    for batch_id in (0, 0, 1):  # written, replayed, and landed once more in another batch
        append_new_rows(batch, target, batch_id)
        assert spark.read.schema(batch.schema).parquet(target).count() == batch.distinct().count()


def test_daily_funnel_counts_each_session_once_over_batches(spark, tmp_path):
    news, totals = str(tmp_path / "news"), str(tmp_path / "totals")
    batches = [
        [dict(session_id="a", visitor_id="v", dt="2021-01-01"), dict(session_id="b", visitor_id="v", dt="2021-01-01", view_product=1)],
        [dict(session_id="a", visitor_id="v", dt="2021-01-01", cart_add=2), dict(session_id="b", visitor_id="v", dt="2021-01-01", view_product=1)],
        [dict(session_id="c", visitor_id="v", dt="2021-01-02", checkout_order_confirmation=1)],
    ]
    for batch_id in (0, 1, 1, 2, 2):  # batches 1 and 2 are replayed
        S.merge_session_funnel_batch(sessions_df(spark, batches[batch_id]), batch_id, news, totals)
    got = S.read_batches(spark, totals, S.SESSION_TOTALS).groupBy("dt").agg(*[F.sum(c) for c in S.SESSION_COUNTS])
    assert sorted(map(tuple, got.collect())) == [("2021-01-01", 2, 2, 1, 1, 0), ("2021-01-02", 1, 1, 0, 0, 1)]


def test_product_views_count_each_session_once_over_batches(spark, tmp_path):
    news, totals = str(tmp_path / "news"), str(tmp_path / "totals")
    columns = "dt string, source string, product_id long, session_id string"
    batches = [[("2021-04-01", "web", 5, "a"), ("2021-04-01", "web", 5, "a"), ("2021-04-01", "web", 5, None)], [("2021-04-01", "web", 5, "a"), ("2021-04-01", "web", 5, "b")]]
    for batch_id in (0, 1, 1):
        S.merge_product_view_batch(spark.createDataFrame(batches[batch_id], columns), batch_id, news, totals)
    assert [tuple(r) for r in S.read_batches(spark, totals, S.VIEW_TOTALS).groupBy("dt").agg(F.sum("views"), F.sum("sessions")).collect()] == [("2021-04-01", 5, 2)]


def test_streams_of_empty_tables(spark, odd):
    root = tempfile.mkdtemp(prefix="landing-")
    for name in ("web_sessions", "web_page_views", "app_events", "order_sessions"):
        _land(root, name, read_table(spark, odd, name).limit(0), 0)
    for job in (S.stream_daily_session_funnel, S.stream_daily_product_views, S.stream_page_view_ingest, S.stream_app_event_ingest, S.stream_order_session_app_views):
        assert job(spark, root).isEmpty()


def test_ingest_fails_on_drifted_schema(spark):
    root = tempfile.mkdtemp(prefix="drift-")
    spark.createDataFrame([("x", 1)], "order_id string, purchased_at int").write.parquet(
        os.path.join(root, "gift_card_orders.parquet")
    )
    with pytest.raises(ValueError, match="schema mismatch"):
        ingest_table(spark, root, "gift_card_orders")


def test_ingest_day_reload_replaces_only_that_day(spark, odd):
    name = "web_page_views"
    target = f"reload_test_{os.getpid()}"
    full = ingest_table(spark, odd, name, target=target)
    before = full.groupBy("dt").count().collect()
    day = sorted(r.dt for r in before)[len(before) // 2]
    again = ingest_table(spark, odd, name, days=[day], target=target)
    assert sorted(again.groupBy("dt").count().collect()) == sorted(before)


# Incremental dashboard table ------------------------------------------------------

SHORT = CohortParams(
    cohort_start=dt.date(2021, 1, 1),
    cohort_end=dt.date(2021, 1, 2),
    lookback_start=dt.date(2020, 12, 30),
    lookback_end=dt.date(2020, 12, 31),
    observe_end=dt.date(2021, 1, 6),
    horizon_days=3,
)


def _journeys(spark):
    rows = [
        dict(session_id="l1", visitor_id="old", dt="2020-12-30"),
        dict(session_id="o1", visitor_id="old", dt="2021-01-01"),
        dict(session_id="a1", visitor_id="a", dt="2021-01-01", signin_status="SIGNED_IN", view_product=1),
        dict(session_id="a2", visitor_id="a", dt="2021-01-03", signin_status="SIGNED_IN", cart_add=1),
        dict(session_id="a3", visitor_id="a", dt="2021-01-05"),
        dict(session_id="b1", visitor_id="b", dt="2021-01-02", medium="SEARCH", landing_page_class="pvp"),
        dict(session_id="b1", visitor_id="b", dt="2021-01-02", medium="SEARCH", landing_page_class="pvp"),
        dict(session_id="c1", visitor_id="c", dt="2021-01-02", device_cat="Tablet"),
        dict(session_id="c2", visitor_id="c", dt="2021-01-06"),
        dict(session_id="d1", visitor_id="d", dt="2021-01-04"),
        dict(session_id="x1", visitor_id="a", dt="2021-01-09"),
    ]
    return sessions_df(spark, rows)


def test_incremental_equals_full_rebuild_across_restart(spark):
    s = _journeys(spark)
    full = cohorts.session_facts(cohorts.cohort_sessions(s, cohorts.new_visitors(s, SHORT), SHORT), SHORT)
    source = f"journeys-{os.getpid()}-restart"
    partial = incremental.session_facts_incremental(spark, s.where("dt <= '2021-01-03'"), source, SHORT)
    assert partial.count() > 0
    final = incremental.session_facts_incremental(spark, s, source, SHORT)
    assert final.exceptAll(full).count() == 0 and full.exceptAll(final).count() == 0
    rerun = incremental.session_facts_incremental(spark, s, source, SHORT)
    assert rerun.exceptAll(full).count() == 0 and full.exceptAll(rerun).count() == 0


def test_incremental_day_processed_twice(spark):
    s = _journeys(spark)
    state = incremental.FactsState(spark, f"journeys-{os.getpid()}-twice")
    lookback = s.where("dt between '2020-12-30' and '2020-12-31'").select("visitor_id").distinct()
    for day in ["2021-01-01", "2021-01-02", "2021-01-02", "2021-01-03", "2021-01-04", "2021-01-05", "2021-01-05", "2021-01-06"]:
        incremental.merge_day(state, s, day, SHORT, lookback)
    full = cohorts.session_facts(cohorts.cohort_sessions(s, cohorts.new_visitors(s, SHORT), SHORT), SHORT)
    got = state.current_facts(cohorts.session_facts(s.limit(0), SHORT))
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_incremental_stores_each_session_once(spark):
    s, source = _journeys(spark), f"journeys-{os.getpid()}-once"
    table = incremental.session_facts_incremental(spark, s, source, SHORT)
    stored = spark.read.parquet(incremental.FactsState(spark, source).facts)
    assert stored.count() == table.count() > stored.select("visitor_id").distinct().count()


def test_incremental_reads_the_log_once_for_all_days(spark):
    s = _journeys(spark).unionByName(sessions_df(spark, [dict(session_id=f"n{i}", visitor_id=None, dt=f"2021-01-0{i}") for i in (1, 5)]))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    table = incremental.session_facts_incremental(spark, s.mapInArrow(counted, s.schema), f"journeys-{os.getpid()}-read", SHORT)
    # The list of days, the lookback, the cohort's first days and its sessions: four scans, though six days arrive.
    assert read.value <= 4 * s.count()
    full = cohorts.session_facts(cohorts.cohort_sessions(s, cohorts.new_visitors(s, SHORT), SHORT), SHORT)
    assert table.exceptAll(full).count() == 0 and full.exceptAll(table).count() == 0


# Approximate jobs ---------------------------------------------------------------------


def test_approx_daily_visitors_error_bound(spark, sf001):
    s = read_table(spark, sf001, "web_sessions")
    exact = s.groupBy("dt").agg(F.count_distinct("visitor_id").alias("n"))
    est = visitors.approx_daily_visitors(s)
    joined = exact.join(est, "dt").collect()
    assert len(joined) == exact.count()
    for r in joined:
        if r.n <= 10:
            assert r.visitors_estimate == r.n
        assert abs(r.visitors_estimate - r.n) <= 0.05 * r.n


def test_identity_groups_are_consistent(spark, odd):
    groups = visitors.visitor_identity_groups(read_table(spark, odd, "web_sessions"))
    per = groups.groupBy("group_id").agg(
        F.count_distinct("visitors").alias("a"), F.count_distinct("users").alias("b"),
        F.count(F.lit(1)).alias("members"), F.max("visitors").alias("visitors"),
        F.min("visitor_id").alias("smallest"),
    )
    assert per.where("a > 1 or b > 1 or members != visitors or smallest != group_id").count() == 0


