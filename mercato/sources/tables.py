"""Readers for the stored tables, always with their declared schema."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from mercato.schema import TABLE_SCHEMAS

# Bounds of one micro-batch over a stored table.
FILES_PER_TRIGGER = 64
ROWS_PER_BATCH = 200_000_000


def table_path(base_dir: str, name: str) -> str:
    """Location of a stored table: ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference).

    Columns the schema does not list are never read, so the scan is pruned
    to the declared fields before any projection.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded events, one row per event read from a landing file."""
    return read_table(spark, base_dir, "interactions")


def event_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw landing files: file name, landing time and body text."""
    return read_table(spark, base_dir, "event_files")


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is a folder of part files rather than one file."""
    listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    return not (len(listed) == 1 and listed[0].path.rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1]))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Read a stored table as a stream source, with its declared schema.

    A table stored as a folder of part files is watched as that folder; a
    table stored as a single file is watched through its parent folder with a
    filter on the file name.  Files added later are read once.  Rows come in any
    order; see ``streams_in_arrival_order`` for queries that need one.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def streams_in_arrival_order(
    spark: SparkSession,
    base_dir: str,
    name: str,
    arrival: str,
    root: str,
    columns: tuple[str, ...] = (),
    rows_per_batch: int = ROWS_PER_BATCH,
    files_per_batch: int = FILES_PER_TRIGGER,
) -> Iterator[DataFrame]:
    """A stored table as a sequence of bounded stream sources, in order of arrival.

    A file source takes files by modification time, which says nothing about the
    rows of a stored table.  So the columns needed are first written under ``root``, sorted
    by arrival time into numbered files, and each source reads the next few.  Run a
    query on one source after the other with the same checkpoint; each is one
    micro-batch.  A table of at most ``rows_per_batch`` rows is one source as it is.  The
    sorted copy is kept, so a stopped run goes on with the same files.
    """
    table = read_table(spark, base_dir, name)
    rows = table.count()
    if rows <= rows_per_batch:
        yield stream_table(spark, base_dir, name, max_files_per_trigger=1 << 30)
        return
    wanted = table.select(*columns) if columns else table
    folder = f"{root}/sorted_by_arrival"
    if not _written(spark, folder):
        files = -(-rows * files_per_batch // rows_per_batch)
        wanted.repartitionByRange(files, arrival).write.mode("append").parquet(folder)
        spark.range(1).coalesce(1).write.mode("append").parquet(f"{folder}_done")
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path").collect()
    names = sorted(r.path.rsplit("/", 1)[-1] for r in listed)
    for first in range(0, len(names), files_per_batch):
        some = ",".join(names[first : first + files_per_batch])
        yield spark.readStream.schema(wanted.schema).option("pathGlobFilter", f"{{{some}}}").parquet(folder)


def _written(spark: SparkSession, folder: str) -> bool:
    """Whether the sorted copy was finished."""
    try:
        return not spark.read.schema("id long").parquet(f"{folder}_done").isEmpty()
    except AnalysisException:
        return False
