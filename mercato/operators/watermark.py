"""Replay of the window stream's watermark over stored events.

The live window query runs a micro-batch every trigger interval.  Micro-batch
``k`` holds the events that arrived in slot ``k = floor(arrival epoch seconds /
interval)``.  Its late-event cutoff is ``M - delay`` where ``M`` is the largest
event time seen in slots ``<= k - 2`` (Structured Streaming advances the
watermark at the end of a batch and applies it one batch later; idle slots
still run no-data batches).  An event is dropped when its window ends at or
before the cutoff.

These operators compute exactly which events the stream drops, and the change
log it emits, from stored events in one batch job: a per-slot maximum, a
running maximum over slots, and an equi-join of events to their slot's
cutoff.  The slot table has one row per arrival slot, so its size is bounded
by the time span covered (8,640 rows a day at 10 seconds) and not by the
number of events; its running maximum is computed per day of slots in
parallel (``mercato.operators.running``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import time_slot
from mercato.operators.running import max_at_least_before
from mercato.schema import SLOT_SECONDS, WATERMARK_SECONDS, WINDOW_DURATION
from mercato.session import materialize, work_dir


def slot_event_time_max(events: DataFrame, slot_col: str = "slot", ts: str = "ts") -> DataFrame:
    """``(slot, seen_max)``: the largest event time in slots ``<= slot - 2``.

    One row per slot holding an event with a time; ``seen_max`` is null while
    no such event exists.  This is the watermark before the delay is taken off.
    """
    per_slot = (
        events.where(F.col(ts).isNotNull())
        .groupBy(slot_col)
        .agg(F.max(ts).alias("slot_max"))
    )
    # Written once: the running maximum reads it several times, and Spark then
    # sees how small it is when it joins the events.
    per_slot = materialize(per_slot, f"{work_dir(events.sparkSession, 'watermark')}/slots")
    seen = max_at_least_before(per_slot, slot_col, "slot_max", gap=2)
    return seen.select(slot_col, F.col("slot_max_before").alias("seen_max"))


def slot_cutoffs(
    events: DataFrame,
    slot_col: str = "slot",
    ts: str = "ts",
    delay_seconds: int = WATERMARK_SECONDS,
) -> DataFrame:
    """``(slot, watermark)`` for every slot holding an event with a time.

    ``watermark`` is null while no event time exists in slots ``<= slot - 2``.
    """
    return _less_delay(slot_event_time_max(events, slot_col, ts), slot_col, delay_seconds)


def cutoffs_of_maxima(maxima: DataFrame, slot_col: str = "slot", delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """The same from a small table with one row per slot and its largest event time, ``slot_max``."""
    seen = max_at_least_before(maxima, slot_col, "slot_max", gap=2)
    return _less_delay(seen.withColumnRenamed("slot_max_before", "seen_max"), slot_col, delay_seconds)


def _less_delay(seen: DataFrame, slot_col: str, delay_seconds: int) -> DataFrame:
    cutoff = F.col("seen_max") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return seen.select(slot_col, cutoff.alias("watermark"))


def delay_sweep(
    events: DataFrame,
    delays_seconds: tuple[int, ...],
    arrival: str = "arrived_at",
    ts: str = "ts",
    slot_seconds: int = SLOT_SECONDS,
    duration: str = WINDOW_DURATION,
) -> DataFrame:
    """Events each candidate watermark delay would drop, in one pass.

    An event is dropped under delay ``d`` when its window ends at or before
    ``seen_max - d``, that is when its margin ``seen_max - window end`` is at
    least ``d``; the margin does not depend on ``d``, so every delay is one
    conditional count of the same aggregation.  Returns ``(delay_seconds,
    events, dropped, dropped_share)``.
    """
    timed = events.where(F.col(ts).isNotNull()).withColumn("slot", time_slot(arrival, slot_seconds))
    seen = slot_event_time_max(timed, "slot", ts)
    margin = F.unix_micros("seen_max") - F.unix_micros(F.window(ts, duration).end)
    margins = timed.join(seen, "slot").select(margin.alias("margin"))
    counts = margins.agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("margin") >= d * 1_000_000).alias(f"d{d}") for d in delays_seconds],
    )
    rows = F.array(
        *[F.struct(F.lit(d).cast("int").alias("delay_seconds"), F.col(f"d{d}").alias("dropped")) for d in delays_seconds]
    )
    out = counts.select("events", F.inline(rows))
    return out.select(
        "delay_seconds",
        F.col("events").cast("long").alias("events"),
        F.col("dropped").cast("long").alias("dropped"),
        F.when(F.col("events") > 0, F.col("dropped") / F.col("events")).alias("dropped_share"),
    )


def tag_late(timed: DataFrame, cutoffs: DataFrame, ts: str = "ts", duration: str = WINDOW_DURATION) -> DataFrame:
    """Join events (with ``slot``) to their slot's cutoff and flag the dropped ones."""
    tagged = timed.join(cutoffs, "slot", "inner").withColumn("window", F.window(ts, duration))
    dropped = F.coalesce(F.col("window.end") <= F.col("watermark"), F.lit(False))
    return tagged.withColumn("dropped", dropped)


def classify_late(
    events: DataFrame,
    arrival: str = "arrived_at",
    ts: str = "ts",
    slot_seconds: int = SLOT_SECONDS,
    duration: str = WINDOW_DURATION,
    delay_seconds: int = WATERMARK_SECONDS,
) -> DataFrame:
    """Events with a time, tagged with their slot, window and lateness.

    Adds ``slot``, ``window`` (struct), ``watermark`` (the cutoff applied to
    the row's batch, null if none yet) and ``dropped`` to every event whose
    time is non-null.
    """
    timed = events.where(F.col(ts).isNotNull()).withColumn(
        "slot", time_slot(arrival, slot_seconds)
    )
    return tag_late(timed, slot_cutoffs(timed, "slot", ts, delay_seconds), ts, duration)


def stream_change_log(classified: DataFrame, action: str = "action_type") -> DataFrame:
    """The update-mode change log of the window counts.

    One row per slot and (window, action) that received a kept event in that
    slot, with the running count of kept events of that window and action in
    slots up to it.  The running sum is partitioned by (window, action), each
    holding only the few slots in which that window received events.
    """
    per_slot = (
        classified.where(~F.col("dropped"))
        .groupBy("slot", "window", F.col(action).alias("action_type"))
        .agg(F.count(F.lit(1)).alias("added"))
    )
    running = Window.partitionBy("window", "action_type").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_slot.select(
        "slot",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "action_type",
        F.sum("added").over(running).cast("long").alias("count"),
    )


def losses_to_future_events(
    events: DataFrame,
    arrival: str = "modified_at",
    slot_seconds: int = SLOT_SECONDS,
    duration: str = WINDOW_DURATION,
    delay_seconds: int = WATERMARK_SECONDS,
) -> DataFrame:
    """Events dated after their own arrival, with the number of events the stream drops because of each.

    ``events`` has ``file_name, line_no, ts`` and the arrival time.  An event is lost if it is
    dropped, but would be kept had no such event moved the watermark.  It counts for the first
    event to arrive with the time that the watermark stood at (of one arrival, the first
    file and line).  ``(file_name, line_no, <arrival>, ts, lost_events)``.
    """
    folder = work_dir(events.sparkSession, "future_events")
    timed = events.where(F.col("ts").isNotNull() & F.col(arrival).isNotNull())
    timed = materialize(timed.select("file_name", "line_no", arrival, "ts", time_slot(arrival, slot_seconds).alias("slot")), f"{folder}/timed")
    dated_ahead = F.col("ts") > F.col(arrival)
    maxima = timed.groupBy("slot").agg(F.max("ts").alias("any"), F.max(F.when(~dated_ahead, F.col("ts"))).alias("honest"))
    maxima = materialize(maxima, f"{folder}/slots")
    seen = max_at_least_before(maxima.select("slot", "any"), "slot", "any", gap=2).join(
        max_at_least_before(maxima.select("slot", "honest"), "slot", "honest", gap=2), "slot"
    ).select("slot", "any_before", "honest_before")

    delay = F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    end = F.col("window.end")
    kept_otherwise = F.coalesce(end > F.col("honest_before") - delay, F.lit(True))
    placed = timed.select("slot", F.window("ts", duration).alias("window")).join(seen, "slot")
    losses = placed.where((end <= F.col("any_before") - delay) & kept_otherwise).groupBy(F.col("any_before").alias("ts")).agg(
        F.count(F.lit(1)).alias("lost_events")
    )
    # The first event with that time arrived in a slot the watermark covers, since some event with it did.
    first = F.min(F.struct(arrival, "file_name", "line_no")).alias("first")
    causes = timed.where(dated_ahead).join(losses, "ts").groupBy("ts", "lost_events").agg(first)
    return causes.select("first.file_name", "first.line_no", f"first.{arrival}", "ts", "lost_events")
