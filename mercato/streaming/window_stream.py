"""Window counts kept by a stream and published as documents, late events excluded.

Structured Streaming moves its own watermark once per micro-batch, so the number of
files in a batch would decide which events are late.  Here an event's arrival slot
decides (``mercato.operators.watermark``).  Events are therefore counted per arrival slot,
window and action, in Spark's state store, under a watermark on the arrival time
that evicts slots nothing can land in any more.

Each micro-batch publishes the counts it changed.  Which of them are late follows
from the largest event times of earlier slots, which are published too; the document of
a window is then made of its counts in all slots (``mercato.sources.slot_counts``).  Files
have to come in landing order; how they are split into batches changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.functions import time_slot
from mercato.operators.watermark import tag_late
from mercato.schema import SLOT_SECONDS, TRIGGER_INTERVAL, WATERMARK_SECONDS, WINDOW_DURATION
from mercato.sources.slot_counts import ARRIVAL_SLACK, SlotCountStore
from mercato.streaming.runner import trigger_options


def counts_per_slot(
    events: DataFrame, arrival: str, slot_seconds: int = SLOT_SECONDS, duration: str = WINDOW_DURATION
) -> DataFrame:
    """Streaming, update mode: ``slot, ts, action_type, count`` per arrival slot, window and action.

    ``ts`` is the latest event time among the counted events; it lies in their window.
    """
    timed = events.where(F.col("ts").isNotNull()).select("ts", "action_type", F.col(arrival).alias("arrival"))
    placed = timed.withWatermark("arrival", ARRIVAL_SLACK).withColumn("window", F.window("ts", duration))
    counts = placed.groupBy(F.window("arrival", f"{slot_seconds} seconds").alias("landed"), "window", "action_type").agg(
        F.max("ts").alias("ts"), F.count(F.lit(1)).alias("count")
    )
    return counts.select(time_slot("landed.start", slot_seconds).alias("slot"), "ts", "action_type", "count")


def start_window_query(
    events: DataFrame,
    store_root: str,
    checkpoint: str,
    bounded: bool = False,
    interval: str = TRIGGER_INTERVAL,
    arrival: str = "modified_at",
    slot_seconds: int = SLOT_SECONDS,
    delay_seconds: int = WATERMARK_SECONDS,
    duration: str = WINDOW_DURATION,
    name: str | None = None,
) -> StreamingQuery:
    """Start the window query; its counts and documents go to a ``SlotCountStore``.

    ``events`` needs ``ts``, ``action_type`` and the arrival column.  Events
    without a time are not counted.
    """
    store = SlotCountStore(events.sparkSession, store_root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = batch.persist(StorageLevel.MEMORY_AND_DISK)
        kept = None
        try:
            if counts.isEmpty():
                return
            store.record_slots(counts.groupBy("slot").agg(F.max("ts").alias("slot_max")))
            judged = tag_late(counts, store.cutoffs(delay_seconds), "ts", duration)
            kept = judged.where(~F.col("dropped")).select("slot", "window", "action_type", "count")
            store.publish(kept.persist(StorageLevel.MEMORY_AND_DISK))
        finally:
            counts.unpersist()
            if kept is not None:
                kept.unpersist()

    writer = (
        counts_per_slot(events, arrival, slot_seconds, duration)
        .writeStream.foreachBatch(publish)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(bounded, interval))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()
