"""A live side table of the events the window query's watermark drops.

The window query leaves late events out.  This companion query applies the same rule
(``mercato.operators.watermark``) to the same events, in landing order, and appends the
late ones to a side table.  How the events are split into batches changes no row.

A batch that fails part-way is tried again and then writes its rows a second time.  Each
attempt is therefore marked only once it is complete, and ``late_events`` reads one
marked attempt per batch, since repeated events are no mistake and cannot be told apart.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.functions import time_slot
from mercato.operators.watermark import tag_late
from mercato.schema import SLOT_SECONDS, TRIGGER_INTERVAL, WATERMARK_SECONDS, WINDOW_DURATION
from mercato.sources.slot_counts import SlotCountStore
from mercato.streaming.runner import trigger_options

LATE_SCHEMA = (
    "source_file string, arrived_at timestamp, ts timestamp, action_type string, slot long, "
    "window_start timestamp, watermark timestamp"
)


def start_late_events_query(
    events: DataFrame,
    root: str,
    checkpoint: str,
    bounded: bool = False,
    interval: str = TRIGGER_INTERVAL,
    arrival: str = "modified_at",
    file_col: str = "file_name",
    slot_seconds: int = SLOT_SECONDS,
    delay_seconds: int = WATERMARK_SECONDS,
    duration: str = WINDOW_DURATION,
) -> StreamingQuery:
    """Start the late-events query over decoded landing-file events.

    ``events`` needs the file column, the arrival column, ``ts`` and
    ``action_type``.  Read what it wrote with ``late_events``.
    """
    spark = events.sparkSession
    store = SlotCountStore(spark, f"{root}/slots")

    def publish(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("ts").isNotNull()).withColumn("slot", time_slot(arrival, slot_seconds))
        timed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store.record_slots(timed.groupBy("slot").agg(F.max("ts").alias("slot_max")))
            late = tag_late(timed, store.cutoffs(delay_seconds), "ts", duration).where("dropped")
            attempt = uuid.uuid4().hex
            late.select(
                F.lit(attempt).alias("attempt"), F.col(file_col).alias("source_file"), F.col(arrival).alias("arrived_at"),
                "ts", "action_type", "slot", F.col("window.start").alias("window_start"), "watermark",
            ).write.mode("append").parquet(f"{root}/late")
            mark = spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
            mark.coalesce(1).write.mode("append").parquet(f"{root}/attempts")
        finally:
            timed.unpersist()

    return (
        events.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(bounded, interval))
        .start()
    )


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """All late events written under ``root``, each as often as it came in."""
    try:
        rows = spark.read.schema(f"attempt string, {LATE_SCHEMA}").parquet(f"{root}/late")
        marks = spark.read.schema("batch_id long, attempt string").parquet(f"{root}/attempts")
    except AnalysisException:
        return spark.createDataFrame([], LATE_SCHEMA)
    whole = marks.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return rows.join(whole, "attempt", "left_semi").drop("attempt")
