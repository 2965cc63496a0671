"""Results do not depend on the session time zone; file names on the URI form."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.functions import utc_text
from mercato.plans import graph as graph_jobs
from mercato.plans import windows as window_jobs
from mercato.sources.json_events import relative_file_name
from tests.helpers import normalised


@pytest.mark.parametrize("job", [window_jobs.window_metrics_batch, window_jobs.window_document_names,
                                 graph_jobs.daily_graph_degrees, graph_jobs.new_vertices_per_day],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_the_session_zone(spark, small_dir, job):
    utc = job(spark, small_dir).collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = job(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert normalised(utc) == normalised(tokyo)


@pytest.mark.parametrize(
    "root, path",
    [
        ("/landing", "file:/landing/feed-00/event_1.json"),
        ("file:///landing/", "file:/landing/feed-00/event_1.json"),
        ("hdfs://nn:8020/landing", "hdfs://nn:8020/landing/feed-00/event_1.json"),
        ("s3a://bucket/landing", "s3a://bucket/landing/feed-00/event_1.json"),
    ],
)
def test_file_names_are_relative_to_the_watched_folder(spark, root, path):
    df = spark.createDataFrame([(path,)], "p string")
    assert df.select(relative_file_name(F.col("p"), root)).first()[0] == "feed-00/event_1.json"


def test_window_keys_on_the_days_clocks_change(spark):
    times = [f"{day}T{hour:02d}:30:00" for day in ("2026-03-29", "2026-10-25") for hour in range(4)]
    instants = spark.createDataFrame([(t + "Z",) for t in times], "t string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        found = [r[0] for r in instants.select(utc_text(F.col("t").cast("timestamp"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == times
