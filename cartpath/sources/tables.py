"""Reading raw tables and storing results.

Raw tables live as ``<data_dir>/<name>.parquet`` (a file or a directory of
part files, possibly partitioned). Stored results go under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), which every executor can
reach, so a stored table also cuts the lineage of the plan that produced it.

A stored table has its own folder for each input it was made from. Every run
writes a new version there, and a small file, ``current``, names the one to
read. Results of earlier runs, or of other inputs, keep the files they read.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartpath.sources.schemas import SCHEMAS

STORE_SUBDIR = "cartpath"

#: Folders that this process made and may delete.
_made_here: set[str] = set()


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Whole raw table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _footer_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns of each file in ``path`` as text, or the path itself where only Spark can open the file."""
    for batch in batches:
        found = []
        for path in batch.column("path").to_pylist():
            try:
                system, place = fs.FileSystem.from_uri(path)
            except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
                found.append(path)
                continue
            with system.open_input_file(place) as file:
                found.append(str(sorted((c.name, str(c.type)) for c in pq.read_schema(file))))
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(found, pa.string())], ["path", "columns"])


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail when any file at ``path`` does not carry exactly the declared columns.

    Only the files' footers are read, by many tasks at once; one file of each
    layout found is then compared with the declared columns. Column order and
    nullability are ignored; names and types must match, so a drifting file
    stops the job instead of being cast or filled with NULLs. Columns that the
    folder names hold (``dt=2021-01-01``) count for each file.
    """
    files = spark.read.parquet(path).inputFiles()
    tasks = min(len(files), int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = spark.createDataFrame([(f,) for f in files], "path string").repartition(max(tasks, 1))
    layouts = rows.mapInArrow(_footer_columns, "path string, columns string").groupBy("columns").agg(F.min("path").alias("path"))
    for row in layouts.toLocalIterator():
        folders = row["path"].rpartition(os.path.basename(path.rstrip("/")))[2].split("/")[:-1]
        named = {f.partition("=")[0] for f in folders if "=" in f}
        want = sorted(x for x in _shape(declared) if x[0] not in named)
        have = sorted(_shape(spark.read.parquet(row["path"]).schema))
        if want != have:
            missing = sorted(set(want) - set(have))
            extra = sorted(set(have) - set(want))
            raise ValueError(
                f"schema mismatch at {row['path']}: missing or retyped {missing}, unexpected {extra}"
            )


def store_root(spark: SparkSession) -> str:
    """Shared folder for stored tables: the session's checkpoint directory.

    The configured ``spark.checkpoint.dir`` is preferred over the per-application
    folder Spark derives from it, so stored tables and job state outlive a
    restart of the application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def stored_path(spark: SparkSession, name: str) -> str:
    return f"{store_root(spark)}/{STORE_SUBDIR}/{name}"


def source_key(source: str) -> str:
    """A short name for an input location, for the folder of what was made from it."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]


def _file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Hadoop's file system and path object for ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


class StoredTable:
    """Versions of table ``name`` made from ``source``."""

    def __init__(self, spark: SparkSession, name: str, source: str):
        self.spark, self.folder = spark, stored_path(spark, f"tables/{name}/{source_key(source)}")

    def _pointer(self) -> dict[str, Any]:
        """What ``current`` says: the version's name and columns, or nothing before the first."""
        system, pointer = _file_system(self.spark, f"{self.folder}/current")
        return json.loads(self.spark.read.text(pointer.toString()).first()[0]) if system.exists(pointer) else {}

    def current(self) -> str | None:
        """Folder of the current version, or None before the first."""
        found = self._pointer()
        return f"{self.folder}/{found['version']}" if found else None

    def read(self) -> DataFrame:
        """Rows of the current version."""
        found = self._pointer()
        if not found:
            raise LookupError(f"nothing stored in {self.folder}")
        return read_version(self.spark, f"{self.folder}/{found['version']}", T.StructType.fromJson(found["schema"]))

    def new_version(self) -> str:
        """A folder for the next version. Nobody reads it before ``publish``."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        _made_here.add(path)
        return path

    def publish(self, version: str, schema: T.StructType) -> None:
        """Make ``version`` current, in one step for those who read meanwhile."""
        jvm = self.spark.sparkContext._jvm
        system, draft = _file_system(self.spark, f"{version}.current")
        out = system.create(draft, True)
        out.write(json.dumps({"version": os.path.basename(version), "schema": schema.jsonValue()}).encode())
        out.close()
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(system.getUri(), system.getConf())
        files.rename(files.makeQualified(draft), files.makeQualified(jvm.org.apache.hadoop.fs.Path(f"{self.folder}/current")), options)

    def old_versions(self) -> list[str]:
        """Folders of all versions but the current one, also of runs that failed."""
        system, folder = _file_system(self.spark, self.folder)
        current = self.current()
        names = [s.getPath().getName() for s in system.listStatus(folder) if s.isDirectory()] if system.exists(folder) else []
        return sorted(f"{self.folder}/{n}" for n in names if f"{self.folder}/{n}" != current)

    def remove_version(self, path: str) -> None:
        """Delete one old version that this process wrote, once no result reads it; the others stay."""
        if path not in _made_here.intersection(self.old_versions()):
            raise ValueError(f"not an old version made here: {path}")
        system, place = _file_system(self.spark, path)
        system.delete(place, True)
        _made_here.discard(path)

    def remove_old_versions(self) -> list[str]:
        """Delete the old versions that this process wrote, once no result reads them, and return those left by others."""
        for path in _made_here.intersection(self.old_versions()):
            self.remove_version(path)
        return self.old_versions()


def save_table(df: DataFrame, name: str, source: str, partition_by: str | None = None) -> DataFrame:
    """Store ``df``, made from ``source``, as a new version of table ``name`` and return the stored rows."""
    table = StoredTable(df.sparkSession, name, source)
    version = table.new_version()
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(version)
    table.publish(version, df.schema)
    return read_version(df.sparkSession, version, df.schema)


def save_days(df: DataFrame, name: str, source: str, partition_by: str, days: Sequence[str]) -> DataFrame:
    """Replace ``days`` of table ``name`` by the rows of ``df``, also where it has none, and leave the other days alone.

    The current version is changed in place, as copying all other days would cost more than the reload.
    """
    spark, table = df.sparkSession, StoredTable(df.sparkSession, name, source)
    version = table.current()
    if version is None:
        return save_table(df, name, source, partition_by)
    seen = Observation()
    counted = df.observe(seen, *[F.count_if(F.col(partition_by) == day).alias(day) for day in days])
    counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(version)
    for day in (day for day, n in seen.get.items() if not n):
        spark.createDataFrame([], df.drop(partition_by).schema).write.mode("overwrite").parquet(f"{version}/{partition_by}={day}")
    return read_version(spark, version, df.schema)


def read_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_stored(spark: SparkSession, name: str, source: str) -> DataFrame:
    """The current version of table ``name`` made from ``source``."""
    return StoredTable(spark, name, source).read()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Store an intermediate result once, in a folder of its own, and read it back.

    A plan that uses the same expensive subplan several times (a self join,
    a join back of its own aggregates) then scans the stored rows instead of
    recomputing the subplan for every use, and its lineage is cut. Each call
    gets a new folder, so jobs running at the same time never share one.
    """
    return save_at(df, run_folder(df.sparkSession, name))


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder, unique to this call, for the work tables of one run of ``name``."""
    path = stored_path(spark, f"work/{name}/{uuid.uuid4().hex}")
    _made_here.add(path)
    return path


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder made by ``run_folder`` in this process, or a folder in it, once it is no longer read."""
    if path not in _made_here and os.path.dirname(path) not in _made_here:
        raise ValueError(f"not a run folder: {path}")
    system, place = _file_system(spark, path)
    system.delete(place, True)


def remove_work_tables(spark: SparkSession) -> int:
    """Delete the work tables of all runs in this process, once their results have been consumed, and return how many.

    Stored tables stay, and so does what other processes made.
    """
    work = stored_path(spark, "work/")
    folders = [path for path in _made_here if path.startswith(work)]
    for path in folders:
        remove_run_folder(spark, path)
        _made_here.discard(path)
    return len(folders)


def save_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored rows.

    Unlike ``DataFrame.checkpoint`` the stored rows carry their real size, so
    an iterative job's size estimates never compound from round to round.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def as_date(col: str | Column) -> Column:
    """A ``yyyy-MM-dd`` string column read as a date (invalid text is an error)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date")


def _text_day_superset(c: Column, start: _dt.date, end: _dt.date) -> Column | None:
    """A string predicate true for every text whose date lies in ``[start, end]``.

    A text parsed as a date in a year ``y`` between 1000 and 9999 either starts
    with the digits of ``y`` (so it sorts in ``[str(start.year), str(end.year + 1))``)
    or starts below ``'1'`` (leading whitespace, a sign or zero-padded year
    digits). The predicate is a plain comparison on the raw column, so Parquet
    row-group statistics can skip data far outside the range; the exact date
    test still runs on what is read. ``None`` when no such bound exists.
    """
    if start.year < 1000 or end.year >= 9999:
        return None
    lo, hi = str(start.year), str(end.year + 1)
    return ((c >= F.lit(lo)) & (c < F.lit(hi))) | (c < F.lit("1"))


def scan_date_range(
    df: DataFrame, start: _dt.date, end: _dt.date | None = None, col: str = "dt"
) -> DataFrame:
    """Rows whose day column, read as a date, lies in ``[start, end]``.

    ``end=None`` leaves the range open. On a table partitioned by ``col`` the
    predicate prunes partitions; on a string day column of a file table a
    closed range also adds a year-bounded text comparison that the Parquet
    reader can push down. NULL days never qualify.
    """
    d = as_date(col)
    cond = d >= F.lit(start)
    if end is not None:
        cond = cond & (d <= F.lit(end))
        if isinstance(df.schema[col].dataType, T.StringType):
            coarse = _text_day_superset(F.col(col), start, end)
            if coarse is not None:
                cond = coarse & cond
    return df.where(cond)
