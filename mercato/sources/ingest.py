"""Loading landing files into the event table, with a quarantine for bad lines.

``<root>/events/landed_date=<d>/``      clean decoded events, one row per good line
``<root>/quarantine/landed_date=<d>/``  corrupt lines: raw text plus whatever fields decoded
``<root>/loaded/name_bucket=<b>/``      one row per loaded file: file_name, modified_at
``<root>/loads/``                       one row per finished load: load_id

Event tables are partitioned by the UTC day a file landed.  A load skips the files
whose names are already recorded in ``loaded``, whenever they landed, so loading the same
file again adds no rows.  Names are recorded in buckets by their hash, and the check
reads only the buckets that the new names fall into.  The decoded lines are persisted for the writes
so the bodies are parsed once (the bodies themselves are not cached).

Every row carries the id of its load, and that id is recorded last.  Readers
take recorded loads only, so a load that fails part-way has no effect and is
simply done again.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import utc_date
from mercato.schema import EVENT_COLUMNS
from mercato.sources.json_events import decode_event_lines

NAME_BUCKETS = 64
LOADED_COLUMNS = ("file_name", "line_no", "modified_at", *EVENT_COLUMNS)


def _recorded(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """The rows that finished loads wrote."""
    return rows.join(spark.read.schema("load_id string").parquet(f"{root}/loads"), "load_id", "left_semi")


def _without_loaded(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """The files (with ``name_bucket``) whose names no finished load has recorded."""
    buckets = ",".join(str(r.name_bucket) for r in files.select("name_bucket").distinct().collect())
    try:
        names = spark.read.parquet(f"{root}/loaded/name_bucket={{{buckets}}}")
        return files.join(_recorded(spark, root, names).select("file_name").distinct(), "file_name", "left_anti")
    except AnalysisException:
        return files


def load_event_files(files: DataFrame, root: str) -> None:
    """Decode ``(file_name, modified_at, body)`` rows and append them to the tables."""
    spark = files.sparkSession
    load_id = uuid.uuid4().hex
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(NAME_BUCKETS)).cast("int")
    files = files.withColumn("landed_date", utc_date("modified_at")).withColumn("name_bucket", bucket)
    files = _without_loaded(spark, root, files)
    decoded = decode_event_lines(files, keep=("modified_at", "landed_date")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        clean = decoded.where(F.col("corrupt_record").isNull()).select(*LOADED_COLUMNS, "landed_date", F.lit(load_id).alias("load_id"))
        clean.write.mode("append").partitionBy("landed_date").parquet(f"{root}/events")
        bad = decoded.where(F.col("corrupt_record").isNotNull()).select(
            *LOADED_COLUMNS, F.col("corrupt_record").alias("raw_line"), "landed_date", F.lit(load_id).alias("load_id")
        )
        bad.write.mode("append").partitionBy("landed_date").parquet(f"{root}/quarantine")
        names = files.select("file_name", "modified_at", "name_bucket", F.lit(load_id).alias("load_id"))
        names.hint("rebalance", "name_bucket").write.mode("append").partitionBy("name_bucket").parquet(f"{root}/loaded")
        spark.createDataFrame([(load_id,)], "load_id string").coalesce(1).write.mode("append").parquet(f"{root}/loads")
    finally:
        decoded.unpersist()


def loaded_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded line, clean or quarantined, with an ``is_corrupt`` flag."""

    def read(name: str) -> DataFrame | None:
        try:
            return _recorded(spark, root, spark.read.parquet(f"{root}/{name}")).select(*LOADED_COLUMNS)
        except AnalysisException:
            return None

    clean, bad = read("events"), read("quarantine")
    parts = [df.withColumn("is_corrupt", F.lit(flag)) for df, flag in ((clean, False), (bad, True)) if df is not None]
    if not parts:
        schema = decode_event_lines(
            spark.createDataFrame([], "file_name string, modified_at timestamp, body string"), keep=("modified_at",)
        ).select(*LOADED_COLUMNS).schema
        return spark.createDataFrame([], schema).withColumn("is_corrupt", F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
