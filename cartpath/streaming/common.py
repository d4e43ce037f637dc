"""Shared pieces of the streaming jobs: sources, state locations, idempotent merges.

Stream state lives in stored, day-partitioned tables rather than in the
streaming state store: removing repeats across batches or counting distinct
sessions per day would otherwise keep every key ever seen in executor state.
Each micro-batch reads the keys of the days it carries and writes what is new
to folders of its own, so a batch replayed after a failure (Spark re-runs the last
uncommitted batch on restart) leaves the tables as one run would. Counts are kept as what
each batch added, and added up when they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from cartpath.sources.schemas import SCHEMAS
from cartpath.sources.tables import source_key, stored_path, table_path

BATCH = "batch_id"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw table ``name`` as a file stream with its declared schema.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as one file is picked out of ``data_dir`` by name.
    """
    reader: DataStreamReader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_state(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(output table path, checkpoint path) of ``job`` reading ``source``.

    Keyed by the source location so two sources never share progress.
    """
    key = source_key(source)
    base = stored_path(spark, f"streams/{job}/{key}")
    return f"{base}/table", f"{base}/checkpoint"


def batch_days(batch: DataFrame, col: str = "dt") -> list:
    """Distinct day values of one micro-batch (bounded by the calendar)."""
    return [r[0] for r in batch.select(col).distinct().collect()]


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What the batches so far have written at ``path``, with their ``batch_id``; no rows before the first."""
    schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def write_batch(rows: DataFrame, path: str, batch_id: int, *parts: str) -> None:
    """Write one batch's rows to folders of its own, which a replay of the batch writes anew."""
    rows = rows.withColumn(BATCH, F.lit(batch_id).cast("long")).hint("rebalance", *parts)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts, BATCH).parquet(path)


def row_key(columns: list[str]) -> Column:
    """SHA-256 of a row's values: each is its length and text, or ``-`` if it is NULL."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def append_new_rows(batch: DataFrame, target: str, batch_id: int, part: str = "dt") -> None:
    """Add the batch's distinct rows that earlier batches have not brought yet.

    Rows are told apart by a digest of all their columns, which is stored beside them. Of the stored rows
    only these digests are read, and only for the days of the batch.
    """
    days = batch_days(batch, part)
    if not days:
        return
    rows = batch.distinct().withColumn("row_key", row_key(batch.columns))
    stored = read_batches(batch.sparkSession, target, rows.schema)
    stored = stored.where(F.col(part).isin(days) & (F.col(BATCH) < batch_id))
    write_batch(rows.join(stored.select("row_key"), "row_key", "left_anti"), target, batch_id, part)


def replace_days(df: DataFrame, target: str, part: str = "dt") -> None:
    """Overwrite exactly the day partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part)
        .parquet(target)
    )


def run_available(query_builder, checkpoint: str) -> None:
    """Run a streaming write over everything available now, then stop."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
