"""Streaming queries against the golden stream, restarts and the replay jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mercato.operators import watermark
from mercato.operators.graph import graph_edges, interaction_graph, vertex_degrees
from mercato.sources.json_events import decode_event_lines, read_landing_files, stream_landing_files
from mercato.streaming import app
from mercato.streaming.late_stream import late_events
from tests.landing import GOLDEN, land_golden

FINAL_DEGREES = {
    "prod_2001": 6, "prod_2002": 4, "prod_2003": 2,
    "usr_1001": 3, "usr_1002": 2, "usr_1003": 2, "usr_1004": 1,
    "sel_101": 2, "sel_102": 1, "sel_103": 1,
}


def _events(spark, folder, max_files=1):
    return decode_event_lines(stream_landing_files(spark, folder, max_files_per_trigger=max_files), keep=("modified_at",))


def test_replay_matches_the_stream(spark, scratch):
    """Files landing in consecutive 10-second slots: the replay gives the stream's change log."""
    landing = os.path.join(scratch, "landing")
    land_golden(landing)
    decoded = decode_event_lines(read_landing_files(spark, landing), keep=("modified_at",))
    classified = watermark.classify_late(decoded, arrival="modified_at")
    log = watermark.stream_change_log(classified)
    first_slot = log.agg(F.min("slot")).first()[0]
    got = sorted(
        (r.slot - first_slot, r.window_start.strftime("%H:%M:%S"), r.action_type, r["count"])
        for r in log.collect()
    )
    assert got == [
        (0, "15:00:00", "ACHAT", 1), (0, "15:00:00", "AIME", 2), (0, "15:00:10", "VOUT", 1),
        (1, "15:00:00", "AIME", 3), (1, "15:01:00", "ACHAT", 1),
        (2, "15:01:00", "AIME", 1),
        (3, "15:00:30", "VOUT", 1),
    ]
    dropped = classified.where("dropped").collect()
    assert [(r.user_id, r.ts.strftime("%H:%M:%S")) for r in dropped] == [("usr_1004", "15:00:02")]


def test_app_runs_both_queries_and_resumes(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = app.AppFolders(os.path.join(scratch, "app"))
    land_golden(landing, (0, 1))
    app.run(spark, landing, folders, bounded=True, timeout_s=300, max_files_per_trigger=1, late_events=True)
    land_golden(landing, (2, 3))
    app.run(spark, landing, folders, bounded=True, timeout_s=300, max_files_per_trigger=1, late_events=True)
    late = late_events(spark, folders.late_store).collect()
    assert [r.ts.strftime("%H:%M:%S") for r in late] == ["15:00:02"]
    row = app.summary(spark, folders).first()
    # the late 15:00:02 event counts in the graph but not in the windows
    assert (row.vertex_count, row.edge_count) == (10, 12)
    assert (row.window_count, row.counted_events) == (4, 8)
    assert len(GOLDEN) == 9
    assert app.compact_graph(spark, folders) is not None
    assert app.compact_windows(spark, folders) is not None
    assert app.summary(spark, folders).first() == row


def test_missing_landing_folder_fails_clearly(spark, scratch):
    with pytest.raises(FileNotFoundError):
        stream_landing_files(spark, os.path.join(scratch, "no-such-folder"))


# Watermark boundaries, made up for the test: one file per batch; the 30-second
# cutoff lags one batch.
BOUNDARY = [
    (0, "15:01:00", "usr_1", True),
    (1, "15:01:05", "usr_2", True),
    (2, "15:00:29", "usr_3", False),  # its window [15:00:20, 15:00:30) ends at the cutoff
    (2, "15:00:30", "usr_4", True),
    (3, "15:00:31", "usr_5", True),   # older than the cutoff 15:00:35, but its window ends after it
]


def _land_boundary(folder):
    import json

    from tests.landing import BASE_MTIME, golden_event, land

    for b in range(4):
        lines = [
            json.dumps(golden_event(t, u, "prod_1", "sel_1", "AIME")) for bb, t, u, _ in BOUNDARY if bb == b
        ]
        land(folder, f"feed-00/b{b}.json", "\n".join(lines), BASE_MTIME + 10 * b)


def test_watermark_boundaries_replay(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land_boundary(landing)
    decoded = decode_event_lines(read_landing_files(spark, landing), keep=("modified_at",))
    rows = watermark.classify_late(decoded, arrival="modified_at").collect()
    assert {r.user_id: not r.dropped for r in rows} == {u: kept for _, _, u, kept in BOUNDARY}
