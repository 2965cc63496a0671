"""The marketplace streaming application: graph query and window query together.

A first query parses the landing files, each once, and appends the events to a table with
Spark's file sink, which shows a micro-batch as a whole or not at all.  The graph query
and the window query follow that table, each with its own checkpoint and progress.  ``run``
runs them for ever with 10-second triggers, or drains the input and stops
(``bounded=True``), or stops after ``timeout_s``; when one query fails the others are
stopped too.  Restarting with the same folders resumes all of them from their checkpoints.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mercato.operators import snapshots
from mercato.operators.elements import with_snapshot_counts
from mercato.schema import INTERACTIONS_SCHEMA, TRIGGER_INTERVAL
from mercato.session import use_rocksdb_state
from mercato.sources.deltas import GraphDeltaStore
from mercato.sources.json_events import decode_event_lines, stream_landing_files
from mercato.sources.slot_counts import SlotCountStore
from mercato.streaming.graph_stream import start_graph_query
from mercato.streaming.late_stream import start_late_events_query
from mercato.streaming.runner import await_all, trigger_options
from mercato.streaming.window_stream import start_window_query

# Decoded events: where and when their file landed, then the eight event fields.
EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        *INTERACTIONS_SCHEMA.fields[2:],
    ]
)
# Landing files per micro-batch when the caller names no limit.
MAX_FILES_PER_TRIGGER = 10_000


@dataclass(frozen=True)
class AppFolders:
    """Where the application keeps its outputs and checkpoints."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def events_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/events"

    @property
    def graph_store(self) -> str:
        return f"{self.root}/graph"

    @property
    def graph_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/graph"

    @property
    def window_store(self) -> str:
        return f"{self.root}/windows"

    @property
    def window_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/windows"

    @property
    def late_store(self) -> str:
        return f"{self.root}/late"

    @property
    def late_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/late"


def decoded_events(files: DataFrame) -> DataFrame:
    """Landing files ``(file_name, modified_at, body)`` -> decoded event rows."""
    return decode_event_lines(files, keep=("modified_at",))


def start_decoding(
    source: DataFrame, folders: AppFolders, bounded: bool = False, interval: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start the query that parses landing files into the application's event table."""
    return (
        decoded_events(source)
        .select(*EVENTS_SCHEMA.fieldNames())
        .writeStream.format("parquet")
        .option("path", folders.events)
        .option("checkpointLocation", folders.events_checkpoint)
        .trigger(**trigger_options(bounded, interval))
        .start()
    )


def follow_events(spark: SparkSession, folders: AppFolders, decoding: StreamingQuery) -> DataFrame:
    """The event table as a stream, once the decoding query has begun it.

    Every trigger takes all events decoded since the last one, so that they come in
    landing order, as the window query needs.
    """
    while True:
        try:
            return spark.readStream.schema(EVENTS_SCHEMA).parquet(folders.events)
        except AnalysisException:
            if not decoding.isActive:
                raise
            time.sleep(0.2)


def start(
    events: DataFrame,
    folders: AppFolders,
    bounded: bool = False,
    interval: str = TRIGGER_INTERVAL,
    late_events: bool = False,
) -> list[StreamingQuery]:
    """Start the graph query and the window query on a stream of decoded events.

    With ``late_events``, one more query writes the events the window query's
    watermark drops to a side table (``streaming/late_stream.py``).
    """
    queries = [
        start_graph_query(events, folders.graph_store, folders.graph_checkpoint, bounded, interval),
        start_window_query(events, folders.window_store, folders.window_checkpoint, bounded, interval),
    ]
    if late_events:
        queries.append(
            start_late_events_query(events, folders.late_store, folders.late_checkpoint, bounded, interval)
        )
    return queries


def run_on(
    source: DataFrame,
    folders: AppFolders,
    bounded: bool = False,
    timeout_s: float | None = None,
    interval: str = TRIGGER_INTERVAL,
    late_events: bool = False,
) -> None:
    """Run the application on a stream of landing files (``file_name, modified_at, body``).

    A bounded run first parses what there is and then drains it into both queries.
    """
    spark = source.sparkSession
    use_rocksdb_state(spark)
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    decoding = start_decoding(source, folders, bounded, interval)
    if bounded:
        await_all([decoding], timeout_s)
    queries = [] if bounded else [decoding]
    try:
        queries += start(follow_events(spark, folders, decoding), folders, bounded, interval, late_events)
    except BaseException:
        for query in queries:
            query.stop()
        raise
    await_all(queries, None if deadline is None else max(0.0, deadline - time.monotonic()))


def run(
    spark: SparkSession,
    landing_folder: str,
    folders: AppFolders,
    bounded: bool = False,
    timeout_s: float | None = None,
    interval: str = TRIGGER_INTERVAL,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    late_events: bool = False,
) -> None:
    """Run the application over a landing folder until drained, stopped or failed.

    At most ``max_files_per_trigger`` landing files are parsed at once, so a
    backlog (after downtime, or a first run over history) is parsed in
    bounded batches instead of one batch holding everything.
    """
    source = stream_landing_files(spark, landing_folder, max_files_per_trigger)
    run_on(source, folders, bounded, timeout_s, interval, late_events)


def summary(spark: SparkSession, folders: AppFolders) -> DataFrame:
    """Final state: graph sizes, number of window documents and events counted."""
    store = GraphDeltaStore(spark, folders.graph_store)
    rows = snapshots.committed_deltas(store.deltas(), store.commits())
    graph = rows.select(*snapshots.ELEMENT_KEY).distinct().agg(
        F.count_if(F.col("kind") == "vertex").cast("long").alias("vertex_count"),
        F.count_if(F.col("kind") == "edge").cast("long").alias("edge_count"),
    )
    docs = SlotCountStore(spark, folders.window_store).documents()
    window_count = docs.agg(F.count(F.lit(1)).cast("long")).scalar()
    counted = docs.agg(F.coalesce(F.sum("total_actions"), F.lit(0)).cast("long")).scalar()
    return graph.select(
        "vertex_count",
        "edge_count",
        window_count.alias("window_count"),
        counted.alias("counted_events"),
    )


def graph_elements(spark: SparkSession, folders: AppFolders) -> DataFrame:
    """The stored graph of all committed batches as display rows with both counts.

    Can be read while the application runs; a batch shows whole or not at all.
    """
    store = GraphDeltaStore(spark, folders.graph_store)
    return with_snapshot_counts(snapshots.snapshot_elements(store.deltas(), store.commits()))


def compact_graph(spark: SparkSession, folders: AppFolders) -> int | None:
    """Fold the graph's committed per-batch deltas into one compacted table.

    Safe while the graph query runs: later batches go to the next generation,
    and readers take the compacted table plus the batches committed after it.
    Returns the last batch covered, or None when nothing is committed yet.
    """
    return GraphDeltaStore(spark, folders.graph_store).compact()


def compact_windows(spark: SparkSession, folders: AppFolders) -> int | None:
    """Fold the window change log and documents into a new base (see ``SlotCountStore``)."""
    return SlotCountStore(spark, folders.window_store).compact()
