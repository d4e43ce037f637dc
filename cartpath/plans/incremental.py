"""Incremental maintenance of the session dashboard table, one arriving day at a time.

Days of web sessions arrive in order. The log is read once for all days that
have arrived since the last run, and the sessions of the cohort's visitors are set
aside by day: inside the cohort window those of visitors absent from the lookback
year, after it those of all who have joined. For a day inside the observation
window the job then

1. looks up what earlier days stored about the day's visitors;
2. merges the day's sessions into what is stored about these visitors (counts,
   first session, type) and stores the result, partition = day;
3. stores the day's dashboard rows with their final rank, partition = day;
4. records the day as done.

A session's own columns and its rank never change, as later days only add later
sessions. The table is read as all stored sessions, each with its visitor's latest
partition. A day therefore writes each of its sessions once and one row for each
visitor it touched, however long their history.

Every step overwrites what it wrote for that day, so processing a day twice,
or stopping and restarting between days, ends in the same table; after the
last day it equals the full rebuild of ``cohorts.session_facts``. Days outside
the observation window need no merge and are only recorded.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartpath.config import CohortParams
from cartpath.functions.columns import channel, platform, signed_in
from cartpath.operators.relational import join_back, not_in, number_rows
from cartpath.plans import cohorts
from cartpath.sources.tables import as_date, remove_run_folder, run_folder, save_at, scan_date_range, source_key, stored_path
from cartpath.streaming.common import path_exists


def day_date(text: str) -> _dt.date:
    """A ``yyyy-MM-dd`` day string of the log as a date."""
    return _dt.date.fromisoformat(text)


PROGRESS_SCHEMA = T.StructType(
    [T.StructField("day", T.StringType()), T.StructField("facts_version", T.StringType())]
)

#: What is stored about a visitor after a day; ``earlier_count`` are the kept sessions before it.
VISITOR_SCHEMA = (
    "visitor_id string, first_dt date, earlier_count bigint, signed_in_count bigint, visitor_type string, first_platform string, "
    "first_medium string, first_channel string, session_count bigint, repeat_times string, observed_count bigint, day string"
)
_VISITOR_LEVEL = ("visitor_type", "first_platform", "first_medium", "first_channel", "session_count", "repeat_times")


class FactsState:
    """Stored state of one incremental dashboard table."""

    def __init__(self, spark: SparkSession, source: str, name: str = "session_facts_incremental"):
        key = source_key(source)
        self.spark = spark
        self.base = stored_path(spark, f"{name}/{key}/by_day")
        self.visitors = f"{self.base}/visitors"
        self.progress = f"{self.base}/progress"
        self.facts = f"{self.base}/facts"

    def facts_path(self, day: str) -> str:
        return f"{self.facts}/day={day}"

    def visitors_path(self, day: str) -> str:
        return f"{self.visitors}/day={day}"

    def visitor_days(self) -> DataFrame:
        """What each day stored about its visitors; no rows before the first."""
        if not path_exists(self.spark, self.visitors):
            return self.spark.createDataFrame([], VISITOR_SCHEMA)
        return self.spark.read.schema(VISITOR_SCHEMA).parquet(self.visitors)

    def current_facts(self, empty: DataFrame) -> DataFrame:
        """All stored sessions, each with its visitor's columns after the latest day that has the visitor.

        ``empty`` is an empty table with the dashboard columns.
        """
        if not path_exists(self.spark, self.facts):
            return empty
        schema = T.StructType([f for f in empty.schema.fields if f.name not in _VISITOR_LEVEL])
        rows = self.spark.read.schema(schema).parquet(self.facts).select(*schema.fieldNames())
        found = join_back(rows, _latest(self.visitor_days(), _VISITOR_LEVEL), ["visitor_id"], "latest")
        return found.select(*rows.columns, "latest.*").select(*cohorts.SESSION_FACT_COLUMNS)

    def last_done(self) -> tuple[str | None, str | None]:
        """(last completed day, facts version path) or (None, None)."""
        if not path_exists(self.spark, self.progress):
            return None, None
        done = self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress)
        last = done.orderBy(as_date("day").desc()).limit(1).collect()
        return (last[0]["day"], last[0]["facts_version"]) if last else (None, None)

    def record(self, day: str, facts_version: str | None) -> None:
        self.spark.createDataFrame([(day, facts_version)], PROGRESS_SCHEMA).write.mode(
            "append"
        ).parquet(self.progress)


def _latest(visitor_days: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(visitor_id, latest)``: the given columns of each visitor's latest day."""
    return visitor_days.groupBy("visitor_id").agg(F.max_by(F.struct(*columns), as_date("day")).alias("latest"))


def _empty_facts(spark: SparkSession, sessions: DataFrame, p: CohortParams) -> DataFrame:
    return cohorts.session_facts(sessions.limit(0), p)


def _store_days(state: FactsState, sessions: DataFrame, days: Sequence[str], p: CohortParams, lookback: DataFrame, folder: str) -> T.StructType:
    """Store the cohort's sessions of ``days`` in a folder for each day and return their columns, so that no day reads all ``sessions`` again.

    Inside the cohort window these are the sessions of visitors absent from ``lookback``, after it those of all who have joined.
    """
    joining = F.col("dt").isin([day for day in days if p.cohort_start <= day_date(day) <= p.cohort_end])
    new = not_in(sessions.where(joining).select("visitor_id").distinct(), lookback, "visitor_id", null_aware=p.null_aware)
    members = new.select(F.col("visitor_id").alias("member"), F.lit(True).alias("new")).unionByName(
        state.visitor_days().select(F.col("visitor_id").alias("member"), F.lit(False).alias("new")).distinct()
    )
    rows = sessions.where(F.col("dt").isin(list(days))).select(*cohorts.session_columns())
    rows = rows.join(members, (F.col("visitor_id") == F.col("member")) & (F.col("new") | ~joining), "left_semi")
    rows.hint("rebalance", "dt").write.partitionBy("dt").parquet(folder)
    return rows.schema


def _stored_day(spark: SparkSession, folder: str, day: str, schema: T.StructType) -> DataFrame:
    """The sessions of one day from ``_store_days``. Only its own folder is opened, so that Spark knows how small a day is."""
    path = f"{folder}/dt={day}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(path).select(*schema.fieldNames())


def merge_day(
    state: FactsState,
    sessions: DataFrame,
    day: str,
    p: CohortParams,
    lookback: DataFrame,
) -> None:
    """Fold arriving day ``day`` into the table.

    ``lookback`` holds the distinct visitor ids of the lookback year.
    """
    folder = run_folder(state.spark, "arriving_day")
    schema = _store_days(state, sessions, [day], p, lookback, f"{folder}/sessions")
    _merge_stored(state, _stored_day(state.spark, f"{folder}/sessions", day, schema), day, p)
    remove_run_folder(state.spark, folder)


def _merge_stored(state: FactsState, todays: DataFrame, day: str, p: CohortParams) -> None:
    """Fold the cohort's sessions of ``day`` into the table."""
    joining = p.cohort_start <= day_date(day) <= p.cohort_end
    if not joining and not path_exists(state.spark, state.visitors):
        return
    date = F.lit(day).cast("date")
    earlier = state.visitor_days().where(as_date("day") < date).join(todays.select("visitor_id").distinct(), "visitor_id")
    visitors = save_at(_merged(todays, _latest(earlier, earlier.columns), date, p), state.visitors_path(day))
    numbered = number_rows(todays, "visitor_id", "dt", "session_id", "number")
    before = visitors.select("visitor_id", F.struct("first_dt", "earlier_count").alias("before"))
    kept = join_back(numbered, before, ["visitor_id"], "before").where(date <= F.date_add("before.first_dt", p.horizon_days))
    rank = (F.col("before.earlier_count") + F.col("number")).cast("int").alias("session_rank")
    kept.select(*todays.columns, rank).write.mode("overwrite").parquet(state.facts_path(day))


def _merged(todays: DataFrame, known: DataFrame, date: Column, p: CohortParams) -> DataFrame:
    """What is known about the visitors of ``todays`` sessions after that day. Sessions beyond the horizon only count as observed."""
    first = F.min(F.struct("session_id", platform().alias("platform"), F.col("medium").alias("medium"), channel().alias("channel")))
    new = todays.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(signed_in()).alias("n_signed_in"), first.alias("new_first")
    )
    first_dt = F.coalesce("latest.first_dt", date)
    kept = F.when(date <= F.date_add(first_dt, p.horizon_days), 1).otherwise(0)
    none = F.lit(0).cast("bigint")
    counted = new.join(known, "visitor_id", "left").select(
        "visitor_id",
        first_dt.alias("first_dt"),
        F.coalesce("latest.session_count", none).alias("earlier_count"),
        (F.coalesce("latest.session_count", none) + F.col("n") * kept).alias("session_count"),
        (F.coalesce("latest.signed_in_count", none) + F.col("n_signed_in") * kept).alias("signed_in_count"),
        (F.coalesce("latest.observed_count", none) + F.col("n")).alias("observed_count"),
        F.struct(
            *[
                F.when(F.col("latest").isNotNull(), F.col(f"latest.first_{c}")).otherwise(F.col(f"new_first.{c}")).alias(c)
                for c in ("platform", "medium", "channel")
            ]
        ).alias("first"),
    )
    return counted.select("visitor_id", "first_dt", "earlier_count", "signed_in_count", *cohorts.profile_columns(p))


def session_facts_incremental(
    spark: SparkSession, sessions: DataFrame, source: str, p: CohortParams = cohorts.DEFAULT
) -> DataFrame:
    """Process every arrived day not yet done, in day order, and return the table.

    ``source`` names the input (its location) and keys the stored state.
    """
    state = FactsState(spark, source)
    last_day, _ = state.last_done()
    days = [
        r["dt"]
        for r in sessions.select("dt").distinct().orderBy(as_date("dt")).collect()
        if r["dt"] is not None
    ]
    pending = [
        day for day in days if last_day is None or day_date(day) > day_date(last_day)
    ]
    window = [day for day in pending if p.cohort_start <= day_date(day) <= p.observe_end]
    if window:
        folder = run_folder(spark, "arriving_days")
        # The lookback year closes before the cohort window opens, so its visitor set is final by now.
        lookback = save_at(scan_date_range(sessions, p.lookback_start, p.lookback_end).select("visitor_id").distinct(), f"{folder}/lookback")
        schema = _store_days(state, sessions, window, p, lookback, f"{folder}/sessions")
        for day in window:
            _merge_stored(state, _stored_day(spark, f"{folder}/sessions", day, schema), day, p)
            state.record(day, state.facts)
        remove_run_folder(spark, folder)
    if pending and pending[-1] not in window:
        state.record(pending[-1], state.facts)
    return state.current_facts(_empty_facts(spark, sessions, p))


# After every day is processed the table equals the full rebuild.
SESSION_FACTS_INCREMENTAL_SQL = cohorts.SESSION_FACTS_SQL
