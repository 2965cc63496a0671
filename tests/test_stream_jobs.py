"""Stream jobs over the stored tables against batch computations and plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from mercato.plans import ingest as ingest_jobs
from mercato.schema import EVENT_COLUMNS
from mercato.session import use_rocksdb_state
from mercato.sources.ingest import load_event_files, loaded_lines
from mercato.sources.json_events import decode_event_lines, read_landing_files
from mercato.sources.json_sink import write_json_events
from mercato.sources.tables import interactions
from tests.helpers import normalised
from tests.test_decoding import _files, python_decode


def test_stream_state_is_written_without_counting_its_rows(spark):
    session = spark.newSession()
    use_rocksdb_state(session)
    assert session.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"


def test_json_sink_round_trip(spark, medium_dir, scratch):
    got = ingest_jobs.json_event_sink(spark, medium_dir, folder=os.path.join(scratch, "landing")).collect()
    expected = interactions(spark, medium_dir).select(*EVENT_COLUMNS).collect()
    assert normalised(got) == normalised(expected)
    # files hold JSON text with non-ASCII characters as written, not escaped
    names = [n for n in os.listdir(os.path.join(scratch, "landing")) if n.endswith(".json")]
    with open(os.path.join(scratch, "landing", names[0]), encoding="utf-8") as f:
        head = f.read(20000)
    assert "\\u00" not in head


def test_json_files_reach_the_chosen_size(spark, medium_dir, scratch):
    events = interactions(spark, medium_dir)
    write_json_events(events, scratch, file_bytes=1 << 20)
    sizes = [os.path.getsize(os.path.join(scratch, n)) for n in os.listdir(scratch) if n.endswith(".json")]
    assert len(sizes) > 3 and all(0.8 < size / (1 << 20) < 1.25 for size in sizes)
    lines = decode_event_lines(read_landing_files(spark, scratch, by_line=True)).select(*EVENT_COLUMNS)
    whole = decode_event_lines(read_landing_files(spark, scratch)).select(*EVENT_COLUMNS)
    assert normalised(lines.collect()) == normalised(whole.collect())


def test_a_file_that_lands_again_on_another_day_is_not_loaded_twice(spark, scratch):
    for day in ("2026-03-02", "2026-03-03"):
        files = spark.sql(f"select 'a.json' file_name, timestamp '{day} 00:00:00' modified_at, '{{}}' body")
        load_event_files(files, scratch)
    assert loaded_lines(spark, scratch).count() == 1


def test_ingest_is_idempotent_and_quarantines(spark, medium_dir, scratch):
    first = ingest_jobs.event_file_ingest(spark, medium_dir, root=scratch).count()
    again = ingest_jobs.event_file_ingest(spark, medium_dir, root=scratch)
    assert again.count() == first
    bad = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert bad.where("raw_line IS NULL").count() == 0
    assert bad.count() == again.where("is_corrupt").count() > 0


def _python_window_stream(folder):
    """The window stream's final documents by the watermark rule, in plain Python."""
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder, "event_files.parquet"))
    landed = dict(zip(table.column("file_name").to_pylist(), table.column("modified_at").to_pylist()))
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    events = []
    for name, body in _files(folder):
        slot = int((landed[name] - epoch).total_seconds() // 10)
        for r in python_decode(name, body):
            if r[2] is not None:
                events.append((slot, r[2], r[8]))
    slot_max = {}
    for slot, ts, _ in events:
        slot_max[slot] = max(slot_max.get(slot, ts), ts)
    ordered = sorted(slot_max)
    counts = Counter()
    for slot, ts, action in events:
        seen = [slot_max[s] for s in ordered if s <= slot - 2]
        start = dt.datetime.fromtimestamp((int((ts - dt.datetime(1970, 1, 1)).total_seconds()) // 10) * 10, dt.timezone.utc).replace(tzinfo=None)
        if seen and start + dt.timedelta(seconds=10) <= max(seen) - dt.timedelta(seconds=30):
            continue
        counts[(start, "null" if action is None else action)] += 1
    return counts
