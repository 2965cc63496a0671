"""Jobs over raw landing files: decoding, loading, quality and JSON output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mercato.operators.quality import dirty_event_report as defect_report
from mercato.schema import EVENT_COLUMNS
from mercato.session import materialize, work_dir
from mercato.sources import ingest
from mercato.sources.erasure import erase_users
from mercato.sources.json_events import decode_event_lines, read_landing_files
from mercato.sources.json_sink import write_json_events
from mercato.sources.tables import event_files, interactions, table_path


def json_decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank landing-file line decoded, corrupt ones flagged with their text."""
    return decode_event_lines(event_files(spark, tables_dir))


def event_file_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the landing files into the event table and the quarantine.

    Writes under ``root`` (a new folder under the checkpoint folder by
    default) and returns every loaded line read back, with ``is_corrupt``.
    """
    root = root or work_dir(spark, "event_file_ingest")
    ingest.load_event_files(event_files(spark, tables_dir), root)
    return ingest.loaded_lines(spark, root)


def dirty_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and files per kind of defect in the landing files."""
    files = event_files(spark, tables_dir)
    return defect_report(files, decode_event_lines(files))


def json_event_sink(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the stored events as JSON landing files and read them back.

    The files go to ``folder`` (a new folder under the checkpoint folder by
    default); the result is the written files decoded again, one row per
    event, columns ``ts, user_id, ..., price``.
    """
    folder = folder or work_dir(spark, "json_event_sink")
    write_json_events(interactions(spark, tables_dir), folder)
    decoded = decode_event_lines(read_landing_files(spark, folder, by_line=True))
    return decoded.select(*EVENT_COLUMNS)


def user_erasure(
    spark: SparkSession, tables_dir: str, user_ids: Sequence[str] = ("usr_999",), root: str | None = None
) -> DataFrame:
    """Erase users from the landing files and store what remains.

    The remaining files are written as the table ``event_files`` under ``root`` (a new folder
    under the checkpoint folder by default), which every job and stream over landing files can
    read in place of the old one.
    """
    root = root or work_dir(spark, "user_erasure")
    return materialize(erase_users(event_files(spark, tables_dir), user_ids), table_path(root, "event_files"))
