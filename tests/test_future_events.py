"""Losses to events dated ahead, against a plain replay of the watermark."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from mercato.operators.watermark import losses_to_future_events

EPOCH = dt.datetime(1970, 1, 1)
DELAY = dt.timedelta(seconds=30)


def slot(t: dt.datetime) -> int:
    return (t - EPOCH) // dt.timedelta(seconds=10)


def expected_losses(rows) -> dict[tuple, int]:
    rows = sorted((r for r in rows if r.ts), key=lambda r: (r.modified_at, r.file_name, r.line_no))
    out, read, top, honest = Counter(), 0, None, None
    for r in rows:
        while slot(rows[read].modified_at) <= slot(r.modified_at) - 2:
            e = rows[read]
            top = e if top is None or e.ts > top.ts else top
            if e.ts <= e.modified_at:
                honest = max(honest or e.ts, e.ts)
            read += 1
        end = EPOCH + dt.timedelta(seconds=10) * (slot(r.ts) + 1)
        if top and end <= top.ts - DELAY and not (honest and end <= honest - DELAY):
            out[top.file_name, top.line_no, top.modified_at, top.ts] += 1
    return out


def test_losses_before_any_honest_event_and_with_ties(spark):
    start = dt.datetime(2026, 3, 2, 10)
    after = [start + dt.timedelta(seconds=s) for s in (0, 5, 25, 26, 40, 3600)]
    rows = [
        ("b", 2, after[0], after[5]), ("b", 1, after[0], after[5]), ("a", 1, after[1], after[5]),  # one time, dated an hour ahead
        ("c", 1, after[2], after[2]), ("c", 1, after[2], after[2]), ("d", 1, after[3], None), ("e", 1, after[4], after[4]),
    ]
    events = spark.createDataFrame(rows, "file_name string, line_no int, modified_at timestamp, ts timestamp")
    assert [tuple(r) for r in losses_to_future_events(events).collect()] == [("b", 1, after[0], after[5], 3)]
    assert losses_to_future_events(events.where("false")).count() == 0
