"""Price drops, coordinated accounts and erased users against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from itertools import combinations

import pytest
from mercato.operators.price_drops import price_drop_alerts
from mercato.plans import ingest
from mercato.sources.erasure import erase_users
from mercato.sources.json_events import decode_event_lines
from mercato.sources.tables import event_files, interactions, stream_table

EVENT = "ts timestamp, user_id string, product_id string, seller_id string, action_type string, price double"


@pytest.fixture(scope="module")
def events(spark, small_dir):
    return interactions(spark, small_dir)


def expected_drops(rows) -> set[tuple]:
    rows = [r for r in rows if r.ts and r.user_id is not None and r.product_id is not None]
    offers, wishes, bought = defaultdict(list), {}, defaultdict(list)
    for r in rows:
        pair = r.user_id, r.product_id
        if r.action_type == "ACHAT":
            bought[pair].append(r.ts)
        if r.price is None or math.isnan(r.price):
            continue
        offers[r.product_id].append((r.ts, r.price, r.seller_id is None, r.seller_id or ""))
        if r.action_type in ("AIME", "VOUT"):
            old = wishes.get(pair)
            if old is None or (r.ts, -r.price) > (old[0], -old[1]):
                wishes[pair] = r.ts, r.price
    out = set()
    for (user, product), (at, price) in wishes.items():
        drop = min((o for o in offers[product] if o[0] > at and o[1] < price), default=None)
        if drop and not any(at <= t <= drop[0] for t in bought[user, product]):
            out.add((user, product, at, price, drop[0], drop[1], None if drop[2] else drop[3]))
    return out


def test_price_drops(events):
    expected = expected_drops(events.collect())
    found = [tuple(r) for r in price_drop_alerts(events.union(events)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_price_drops_at_equal_times_and_later_hours(spark):
    start = dt.datetime(2026, 3, 2, 10, 59, 59)
    rows = [
        (start, "u", "p", "s", "AIME", 9.0), (start, "u", "p", "s", "VOUT", 8.0), (start, "v", "p", "s", "ACHAT", 1.0),
        (start + dt.timedelta(hours=30), "v", "p", "t", None, 7.0), (start + dt.timedelta(hours=30), "v", "p", "a", None, 7.0),
        (start + dt.timedelta(hours=1), "v", "p", None, None, math.nan), (start + dt.timedelta(hours=2), "v", "p", None, "AIME", 8.0),
        (start + dt.timedelta(hours=3), "v", "p", None, "ACHAT", None), (None, "u", "p", "s", "AIME", 3.0),
    ]
    found = price_drop_alerts(spark.createDataFrame(rows, EVENT)).collect()
    assert [tuple(r) for r in found] == [("u", "p", start, 8.0, start + dt.timedelta(hours=30), 7.0, "a")]
    assert price_drop_alerts(spark.createDataFrame([], EVENT)).count() == 0


def expected_pairs(rows, gap: dt.timedelta, least: int) -> set[tuple]:
    rows = {(r.user_id, r.product_id, r.action_type, r.ts) for r in rows if r.ts and None not in (r.user_id, r.product_id, r.action_type)}
    products, acts, met = defaultdict(set), defaultdict(list), defaultdict(list)
    for user, product, action, ts in rows:
        products[user].add(product)
        acts[product, action].append((user, ts))
    for (product, _), some in acts.items():
        for (a, s), (b, t) in combinations(sorted(some), 2):
            if a != b and abs(s - t) <= gap:
                met[a, b].append((product, s, t))
    return {
        (a, b, n, len(products[a]), len(products[b]), min(min(m[1:]) for m in some), max(max(m[1:]) for m in some))
        for (a, b), some in met.items() if (n := len({m[0] for m in some})) >= least
    }


def own_ids(line: str) -> list[str] | None:
    """The top-level user ids of a line that is one JSON object."""
    try:
        pairs = json.loads(line, object_pairs_hook=lambda p: ("object", p))
    except ValueError:
        return None
    return [v for k, v in pairs[1] if k == "user_id"] if isinstance(pairs, tuple) else None


def expected_body(body: str, user: str) -> tuple[str, int]:
    lines = re.findall(r"[^\n]*\n|[^\n]+$", body)
    ids = [own_ids(x.lstrip("\ufeff")) for x in lines]
    loose = [i is None and bool(x.strip("\ufeff \t\r\n")) for i, x in zip(ids, lines, strict=True)]
    tainted = any(a and re.search(rf"(?i)(?<!\w){user}(?!\w)", x) for a, x in zip(loose, lines, strict=True))
    gone = [
        (a and tainted) or any(isinstance(u, str) and u.strip().lower() == user for u in i or ())
        for i, a in zip(ids, loose, strict=True)
    ]
    return "".join(x for x, g in zip(lines, gone, strict=True) if not g), sum(gone)


def test_erased_users(spark, small_dir, scratch):
    files = event_files(spark, small_dir).collect()
    found = {r.file_name: r for r in ingest.user_erasure(spark, small_dir, root=scratch).collect()}
    assert {k: (r.body, r.erased_lines) for k, r in found.items()} == {f.file_name: expected_body(f.body, "usr_999") for f in files}
    assert all(found[f.file_name].modified_at == f.modified_at for f in files) and sum(r.erased_lines for r in found.values())
    again = event_files(spark, scratch)
    assert erase_users(again, ["usr_999"]).where("erased_lines > 0").count() == 0
    assert decode_event_lines(again).where("lower(trim(user_id)) = 'usr_999'").count() == 0
    assert stream_table(spark, scratch, "event_files").isStreaming


def test_erasure_of_odd_lines(spark):
    # Bodies made up for this test.
    mine, other = '{"user_id": " USR_9 "}', '{"user_id": "usr_99", "note": "usr_9"}'
    bodies = {
        f"\ufeff{mine}\r\n\r\n{other}": (f"\r\n{other}", 1),
        '{"user_id": "usr_9", "user_id": "x"}\n' + other: (other, 1),
        f'{{\n"user_id": "Usr_9"\n}}\n{other}\n \n': (f"{other}\n \n", 3),
        f'{other}\n{{"user_id": "usr_99"': (f'{other}\n{{"user_id": "usr_99"', 0),
        f"{other} {mine}\n": ("", 1),
        '{"a": {"user_id": "usr_9"}}\n[1]\n5\nnull\n{}': ('{"a": {"user_id": "usr_9"}}\n[1]\n5\nnull\n{}', 0),
        mine: ("", 1), "": ("", 0), None: (None, 0),
    }
    files = spark.createDataFrame([(str(i), None, b) for i, b in enumerate(bodies)], "file_name string, modified_at timestamp, body string")
    found = {r.file_name: (r.body, r.erased_lines) for r in erase_users(files, ["usr_9"]).collect()}
    assert found == {str(i): want for i, want in enumerate(bodies.values())}
