"""Stored tables: versions for each input, day reloads, and the check of every file's columns."""

from __future__ import annotations

import datetime as dt

import pytest

from cartpath.sources.ingest import ingest_table
from cartpath.sources.schemas import APP_EVENTS, GIFT_CARD_ORDERS, LISTINGS
from cartpath.sources.tables import StoredTable, materialize, read_stored, remove_work_tables, save_table


def _listings(spark, folder, titles):
    rows = [(i, i, title, "c", None, "l2", None, None) for i, title in enumerate(titles)]
    spark.createDataFrame(rows, LISTINGS).write.mode("overwrite").parquet(f"{folder}/listings.parquet")
    return str(folder)


def _titles(df):
    return sorted(r.title for r in df.select("title").collect())


def test_results_of_two_inputs_and_of_earlier_runs_stay(spark, tmp_path):
    one, two = _listings(spark, tmp_path / "one", "ab"), _listings(spark, tmp_path / "two", "xyz")
    first = ingest_table(spark, one, "listings")
    second = ingest_table(spark, two, "listings")
    _listings(spark, tmp_path / "one", "c")
    third = ingest_table(spark, one, "listings")
    assert (_titles(first), _titles(second), _titles(third)) == (["a", "b"], ["x", "y", "z"], ["c"])
    assert _titles(read_stored(spark, "listings", one)) == ["c"]
    assert _titles(read_stored(spark, "listings", two)) == ["x", "y", "z"]


def test_old_versions_can_be_removed(spark, tmp_path):
    source = str(tmp_path)
    for title in "abc":
        save_table(spark.createDataFrame([(title,)], "title string"), "titles", source)
    table = StoredTable(spark, "titles", source)
    assert len(table.old_versions()) == 2
    other = table.folder + "/made-by-another-process"
    spark.createDataFrame([("d",)], "title string").write.parquet(other)
    assert table.remove_old_versions() == [other]
    assert _titles(read_stored(spark, "titles", source)) == ["c"]


def test_a_table_that_was_never_made(spark, tmp_path):
    with pytest.raises(LookupError):
        read_stored(spark, "titles", str(tmp_path))


@pytest.mark.parametrize("drifted", ["order_id string", "order_id string, purchased_at string", "order_id string, purchased_at timestamp_ntz, more int"])
def test_one_drifted_file_among_many_fails_the_job(spark, tmp_path, drifted):
    path = str(tmp_path / "gift_card_orders.parquet")
    rows = [(str(i), dt.datetime(2021, 1, 1)) for i in range(20)]
    spark.createDataFrame(rows, GIFT_CARD_ORDERS).repartition(10).write.parquet(path)
    assert ingest_table(spark, str(tmp_path), "gift_card_orders").count() == 20
    spark.createDataFrame([], drifted).write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="schema mismatch"):
        ingest_table(spark, str(tmp_path), "gift_card_orders")


def test_reload_of_a_day_that_is_now_empty(spark, tmp_path):
    def events(days):
        rows = [{"session_id": f"{d}-{i}", "event_type": "View", "dt": d, "ts": dt.datetime(2021, 1, 1)} for d, n in days.items() for i in range(n)]
        rows = [tuple(r.get(c) for c in APP_EVENTS.fieldNames()) for r in rows]
        spark.createDataFrame(rows, APP_EVENTS).write.mode("overwrite").parquet(str(tmp_path / "app_events.parquet"))

    def days(df):
        return {r.dt: r["count"] for r in df.groupBy("dt").count().collect()}

    events({"2021-01-01": 2, "2021-01-02": 3, "2021-01-03": 4})
    ingest_table(spark, str(tmp_path), "app_events")
    events({"2021-01-01": 9, "2021-01-03": 1})
    found = ingest_table(spark, str(tmp_path), "app_events", days=["2021-01-02", "2021-01-03"])
    assert days(found) == days(read_stored(spark, "app_events", str(tmp_path))) == {"2021-01-01": 2, "2021-01-03": 1}


def test_work_tables_can_be_removed(spark, tmp_path):
    source, rows = str(tmp_path), spark.createDataFrame([("a",)], "title string")
    work, kept = materialize(rows, "titles"), save_table(rows, "titles", source)
    assert _titles(work) == ["a"] and remove_work_tables(spark) >= 1
    with pytest.raises(Exception):
        spark.read.parquet(*work.inputFiles()).count()
    assert _titles(kept) == ["a"] and remove_work_tables(spark) == 0
