"""What the window stream publishes: counts per arrival slot, and documents made of them.

Besides the documents of ``WindowMetricsStore`` this store keeps

    counts/gen=<g>/window_date=<d>/   kept events per arrival slot, window and action
    slots/gen=<g>/window_date=<d>/    largest event time of every arrival slot

A slot that goes on in the next micro-batch is written again with its new count, and a
replayed batch writes the same rows again; readers take the largest count per slot,
window and action.  Running counts are sums over slots, so rows of a slot that come
late still count.

``compact`` keeps one row per window and action for all slots older than
``OPEN_SLOTS``, and single rows for the newer ones, which the stream may still write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import utc_date
from mercato.functions.columns import slot_start
from mercato.operators.watermark import cutoffs_of_maxima
from mercato.schema import SLOT_SECONDS, WATERMARK_SECONDS
from mercato.sources.window_store import COMPACTIONS_SCHEMA, WindowMetricsStore

# How far behind the newest arrival events may land and still be counted.  The slots
# the stream may write to are those of this hour; a few more are left open.
ARRIVAL_SLACK = "1 hour"
OPEN_SLOTS = 400

WINDOW_TYPE = T.StructType([T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())])
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.LongType()),
        T.StructField("window", WINDOW_TYPE),
        T.StructField("action_type", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("window_date", T.DateType()),
    ]
)
SLOTS_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.LongType()),
        T.StructField("slot_max", T.TimestampType()),
        T.StructField("window_date", T.DateType()),
    ]
)


class SlotCountStore(WindowMetricsStore):
    """Window documents with the slot counts behind them, under one root folder."""

    # -- arrival slots -----------------------------------------------------
    def record_slots(self, maxima: DataFrame) -> None:
        """Append the largest event time of arrival slots (``slot, slot_max``)."""
        day = utc_date(slot_start("slot", SLOT_SECONDS)).alias("window_date")
        self._append(maxima.select(F.col("slot").cast("long"), "slot_max", day), "slots")

    def cutoffs(self, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
        """``(slot, watermark)``: up to when windows are closed for events of each slot."""
        maxima = self._sources("slots", SLOTS_SCHEMA).groupBy("slot").agg(F.max("slot_max").alias("slot_max"))
        return cutoffs_of_maxima(maxima, "slot", delay_seconds)

    # -- counts ------------------------------------------------------------
    def publish(self, counts: DataFrame) -> None:
        """Append counts (``slot, window, action_type, count``) and the documents they change."""
        dated = counts.select(
            F.col("slot").cast("long"), "window", "action_type", F.col("count").cast("long"),
            utc_date("window.start").alias("window_date"),
        )
        self._append(dated, "counts")
        self.refresh_documents(counts)

    def slot_counts(self, days: list | None = None) -> DataFrame:
        """``slot, window, action_type, count``, one row each; slots folded by a compaction are one."""
        rows = self._sources("counts", COUNTS_SCHEMA, days)
        folded = self._folded_to()
        if folded is not None:
            # rows of slots that the base holds as one sum may be listed again
            rows = rows.where(F.col("slot") >= folded)
        return rows.groupBy("slot", "window", "action_type").agg(F.max("count").alias("count"))

    def _folded_to(self) -> int | None:
        upto = self._state()[1]
        return None if upto is None else upto - OPEN_SLOTS

    def changelog(self) -> DataFrame:
        """Running counts ``batch_id, window, action_type, count``, the batch id being the arrival slot."""
        so_far = Window.partitionBy("window", "action_type").orderBy("slot")
        running = F.sum("count").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return self.slot_counts().select(F.col("slot").alias("batch_id"), "window", "action_type", running.alias("count"))

    def refresh_documents(self, windows: DataFrame) -> None:
        """Append the present documents of the given windows, reading only their days."""
        touched = windows.select("window").distinct()
        days = sorted(r.day for r in touched.select(utc_date("window.start").alias("day")).distinct().collect())
        if not days:
            return
        rows = self.slot_counts(days).join(touched, "window", "left_semi")
        totals = rows.groupBy("window", "action_type").agg(
            F.max("slot").alias("batch_id"), F.sum("count").alias("count")
        )
        self.write_documents(totals)

    # -- maintenance -------------------------------------------------------
    def compact(self) -> int | None:
        """Fold counts, slots and documents into a new base (see ``WindowMetricsStore.compact``)."""
        slots = self._sources("slots", SLOTS_SCHEMA)
        upto = slots.agg(F.max("slot")).first()[0]
        if upto is None:
            return None
        gen, done = self._state()
        if done is not None and done >= upto:
            return done
        base = f"{self.root}/base/upto={int(upto)}"
        fold = F.greatest("slot", F.lit(upto - OPEN_SLOTS).cast("long")).alias("slot")

        counts = self.slot_counts().where(F.col("slot") <= upto)
        counts = counts.groupBy(fold, "window", "action_type").agg(F.sum("count").alias("count"))
        days = {"counts": utc_date("window.start"), "slots": utc_date(slot_start("slot", SLOT_SECONDS))}
        tables = {
            "counts": counts,
            "slots": slots.groupBy(fold).agg(F.max("slot_max").alias("slot_max")),
            "documents": self.documents().where(F.col("last_batch_id") <= upto),
        }
        for kind, table in tables.items():
            dated = table.withColumn("window_date", days.get(kind, F.to_date("window_start")))
            dated.write.mode("append").partitionBy("window_date").parquet(f"{base}/{kind}")
        now = dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame([(int(upto), gen + 1, now)], COMPACTIONS_SCHEMA).write.mode("append").parquet(
            f"{self.root}/compactions"
        )
        return int(upto)
