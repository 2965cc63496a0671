"""Event-time window metrics.

Windows are tumbling, epoch-aligned and half-open: ``[start, start + d)``.
Counts are kept per (window, action); a window's document folds its counts
into an action -> count map (keys in code-point order, a null action under
``"null"``) with the total, and serialises it as compact JSON whose non-ASCII
text is left unescaped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import action_key, sorted_count_map, utc_text, window_key
from mercato.schema import WINDOW_DURATION


def window_action_counts(
    events: DataFrame, duration: str = WINDOW_DURATION, ts: str = "ts", action: str = "action_type"
) -> DataFrame:
    """Rows per (window, action) -> ``(window_start, window_end, action_type, count)``.

    Rows with a null event time are ignored; a null action is its own group.
    """
    grouped = (
        events.where(F.col(ts).isNotNull())
        .groupBy(F.window(ts, duration).alias("window"), F.col(action).alias("action_type"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "action_type",
        "count",
    )


def window_totals(events: DataFrame, duration: str = WINDOW_DURATION, ts: str = "ts") -> DataFrame:
    """Rows per window, whatever the action -> ``(window_start, window_end, total_actions)``."""
    grouped = (
        events.where(F.col(ts).isNotNull())
        .groupBy(F.window(ts, duration).alias("window"))
        .agg(F.count(F.lit(1)).alias("total_actions"))
    )
    return grouped.select(
        utc_text("window.start").alias("window_start"),
        utc_text("window.end").alias("window_end"),
        "total_actions",
    )


def keyed_window_counts(
    events: DataFrame, duration: str = WINDOW_DURATION, ts: str = "ts", action: str = "action_type"
) -> DataFrame:
    """Counts per (window, document key of the action).

    The key of a null action is ``"null"``, so this is the grouping a document
    needs.  Returns ``(window_start, window_end, key, count)`` as timestamps.
    """
    grouped = (
        events.where(F.col(ts).isNotNull())
        .groupBy(F.window(ts, duration).alias("window"), action_key(action).alias("key"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "key",
        "count",
    )


def fold_documents(keyed_counts: DataFrame) -> DataFrame:
    """``(window_start, window_end, key, count)`` -> one row per window.

    ``keyed_counts`` holds one row per (window, key).  Returns
    ``window_start, window_end`` as UTC text, ``actions`` as a map in key
    order and ``total_actions``; a window's rows are as many as its distinct
    actions, so collecting them per window stays small.
    """
    docs = keyed_counts.groupBy("window_start", "window_end").agg(
        sorted_count_map("key", "count").alias("actions"),
        F.sum("count").cast("long").alias("total_actions"),
    )
    return docs.select(
        utc_text("window_start").alias("window_start"),
        utc_text("window_end").alias("window_end"),
        "actions",
        "total_actions",
    )


def window_action_map(events: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Per window: ``(window_start, window_end, actions MAP<STRING,BIGINT>)``."""
    return fold_documents(keyed_window_counts(events, duration)).select(
        "window_start", "window_end", "actions"
    )


def documents_as_text(docs: DataFrame) -> DataFrame:
    """Turn the ``actions`` map of folded documents into compact JSON text."""
    return docs.select(
        "window_start", "window_end", F.to_json("actions").alias("actions"), "total_actions"
    )


def window_metrics(events: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Backfill window documents over stored events, late ones included.

    ``(window_start, window_end, actions JSON, total_actions)``, ordered by
    start then end.
    """
    docs = documents_as_text(fold_documents(keyed_window_counts(events, duration)))
    return docs.orderBy("window_start", "window_end")


def document_json(docs: DataFrame) -> F.Column:
    """The whole document as compact JSON, fields in their fixed order."""
    return F.to_json(F.struct("window_start", "window_end", "actions", "total_actions"))


def window_documents(events: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """``(window_start, document)`` ordered by window start, then end."""
    docs = fold_documents(keyed_window_counts(events, duration))
    return docs.orderBy("window_start", "window_end").select(
        "window_start", document_json(docs).alias("document")
    )


def window_document_names(events: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Deterministic key and file name of each window's document."""
    bounds = (
        events.where(F.col("ts").isNotNull())
        .select(F.window("ts", duration).alias("window"))
        .distinct()
        .select(
            utc_text("window.start").alias("window_start"),
            utc_text("window.end").alias("window_end"),
        )
    )
    key = window_key("window_start", "window_end")
    return bounds.select(
        "window_start",
        "window_end",
        key.alias("window_key"),
        F.concat(key, F.lit(".json")).alias("file_name"),
    )


# ---------------------------------------------------------------------------
# Change logs of running counts
# ---------------------------------------------------------------------------


def current_window_counts(updates: DataFrame) -> DataFrame:
    """Reduce a change log of running counts to the current count per key.

    ``updates`` has ``batch_id, window{start,end}, action_type, count``.  The
    current row of a (window, action) is the one of its largest batch id, and
    the larger count if that batch wrote two (a replayed batch writes the same
    rows again, so repeats change nothing).  A null action is its own group.
    """
    latest = updates.groupBy(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "action_type",
    ).agg(F.max(F.struct("batch_id", "count")).alias("latest"))
    return latest.select(
        "window_start",
        "window_end",
        "action_type",
        F.col("latest.batch_id").alias("batch_id"),
        F.col("latest.count").alias("count"),
    )


def fold_change_log(updates: DataFrame) -> DataFrame:
    """One complete document per window from a change log of running counts.

    Returns ``window_key, window_start, window_end, actions (JSON),
    total_actions, last_batch_id``; ready to upsert by ``window_key``.
    """
    current = current_window_counts(updates)
    keyed = current.select(
        "window_start", "window_end", action_key("action_type").alias("key"), "count", "batch_id"
    )
    per_key = keyed.groupBy("window_start", "window_end", "key").agg(
        F.sum("count").cast("long").alias("count"), F.max("batch_id").alias("batch_id")
    )
    docs = per_key.groupBy("window_start", "window_end").agg(
        sorted_count_map("key", "count").alias("actions"),
        F.sum("count").cast("long").alias("total_actions"),
        F.max("batch_id").alias("last_batch_id"),
    )
    start, end = utc_text("window_start"), utc_text("window_end")
    return docs.select(
        window_key(start, end).alias("window_key"),
        start.alias("window_start"),
        end.alias("window_end"),
        F.to_json("actions").alias("actions"),
        "total_actions",
        "last_batch_id",
    )
