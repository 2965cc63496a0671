"""Window action maps and loaded landing lines against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from mercato.operators.windows import window_metrics
from mercato.plans import ingest as ingest_jobs
from mercato.plans import windows as window_jobs
from mercato.sources.tables import interactions
from tests.helpers import normalised


def _bounds(ts: dt.datetime, seconds: int) -> tuple[str, str]:
    epoch = dt.datetime(1970, 1, 1)
    start = epoch + dt.timedelta(seconds=(int((ts - epoch).total_seconds()) // seconds) * seconds)
    end = start + dt.timedelta(seconds=seconds)
    return start.strftime("%Y-%m-%dT%H:%M:%S"), end.strftime("%Y-%m-%dT%H:%M:%S")


def test_window_action_map_matches_plain_python(spark, medium_dir):
    rows = interactions(spark, medium_dir).select("ts", "action_type").collect()
    expected = defaultdict(Counter)
    for r in rows:
        if r.ts is not None:
            expected[_bounds(r.ts, 10)]["null" if r.action_type is None else r.action_type] += 1
    got = window_jobs.window_action_map(spark, medium_dir).collect()
    assert {(r.window_start, r.window_end): dict(r.actions) for r in got} == {k: dict(v) for k, v in expected.items()}
    from pyspark.sql import functions as F

    texts = window_jobs.window_action_map(spark, medium_dir).select(F.to_json("actions").alias("t")).collect()
    assert all(list(json.loads(r.t)) == sorted(json.loads(r.t)) for r in texts)


times = st.datetimes(min_value=dt.datetime(2026, 3, 2), max_value=dt.datetime(2026, 3, 3))
# made-up actions for the test, including odd spellings and non-ASCII text
actions = st.sampled_from(["AIME", "VOUT", "ACHAT", "Achat", " VOUT", "Véhicule", None])


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.tuples(st.one_of(st.none(), times), actions), max_size=30))
def test_document_total_is_the_sum_of_its_map(spark, rows):
    df = spark.createDataFrame(rows, "ts timestamp, action_type string")
    for doc in window_metrics(df, "1 minute").collect():
        counts = json.loads(doc.actions)
        assert sum(counts.values()) == doc.total_actions
        assert list(counts) == sorted(counts)
    timed = [r for r in rows if r[0] is not None]
    assert sum(d.total_actions for d in window_metrics(df, "1 minute").collect()) == len(timed)


def test_loaded_lines_are_the_decoded_lines(spark, medium_dir, scratch):
    got = ingest_jobs.event_file_ingest(spark, medium_dir, root=scratch).drop("modified_at").collect()
    decoded = ingest_jobs.json_decode_events(spark, medium_dir).collect()
    expected = [(*r[:-1], r.corrupt_record is not None) for r in decoded]
    assert normalised(got) == normalised(expected)
