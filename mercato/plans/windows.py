"""Batch jobs over stored events and change logs that produce window metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import windows
from mercato.session import work_dir
from mercato.sources.tables import interactions, read_table
from mercato.sources.window_store import WindowMetricsStore


def window_action_counts(
    spark: SparkSession, tables_dir: str, duration: str = "10 seconds"
) -> DataFrame:
    """Events per tumbling event-time window and action."""
    return windows.window_action_counts(interactions(spark, tables_dir), duration)


def window_action_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 10-second window's action -> count map."""
    return windows.window_action_map(interactions(spark, tables_dir))


def window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per 10-second window, whatever their action."""
    return windows.window_totals(interactions(spark, tables_dir))


def window_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 10-second window as one compact JSON document, in window order."""
    return windows.window_documents(interactions(spark, tables_dir))


def window_document_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic document key and file name per 10-second window."""
    return windows.window_document_names(interactions(spark, tables_dir))


def window_metrics_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of 10-second window documents, every event counted."""
    return windows.window_metrics(interactions(spark, tables_dir), "10 seconds")


def hourly_window_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of one-hour window documents over the whole history."""
    return windows.window_metrics(interactions(spark, tables_dir), "1 hour")


def window_updates_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current count of each window and action from the change log."""
    return windows.current_window_counts(read_table(spark, tables_dir, "window_updates"))


def window_documents_from_change_log(
    spark: SparkSession, tables_dir: str, store_root: str | None = None
) -> DataFrame:
    """Upsert the change log into a window metrics store and read the documents.

    The store (under ``store_root``, a new folder under the checkpoint folder
    by default) keeps the change rows by batch and one complete document per
    window; replaying the same change rows leaves the documents unchanged.
    """
    store = WindowMetricsStore(spark, store_root or work_dir(spark, "window_metrics_sink"))
    store.upsert(read_table(spark, tables_dir, "window_updates"))
    return store.documents()
