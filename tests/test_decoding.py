"""The Spark decoder against an independent line-by-line decoder in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from mercato.operators.quality import dirty_event_report
from mercato.plans import ingest as ingest_jobs
from mercato.schema import EVENT_COLUMNS, KNOWN_ACTIONS
from mercato.sources.json_events import decode_event_lines
from tests.helpers import normalised

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")
BLANK = re.compile(r"^[ \t\n\x0b\f\r]*$")
TEXT_FIELDS = ("user_id", "user_city", "product_id", "product_cat", "seller_id", "action_type")


def _no_constants(name):
    raise ValueError(name)


def _parse_ts(text: str):
    if not ISO.match(text):
        return None
    head, frac, tail = re.match(r"^(.{19})(\.\d+)?(.*)$", text).groups()
    frac = (frac or ".0")[1:7].ljust(6, "0")
    tail = "+00:00" if tail == "Z" else tail
    try:
        value = dt.datetime.fromisoformat(f"{head}.{frac}{tail}")
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def python_decode(file_name: str, body: str) -> list[tuple]:
    """Decode one body by the documented rules, without Spark."""
    if body.startswith("\ufeff"):
        body = body[1:]
    out = []
    for no, line in enumerate(re.split(r"\r?\n", body), start=1):
        if BLANK.match(line):
            continue
        try:
            rec = json.loads(line, parse_constant=_no_constants)
        except ValueError:
            rec = None
        if not isinstance(rec, dict):
            out.append((file_name, no, None, None, None, None, None, None, None, None, line))
            continue
        corrupt = False
        ts = rec.get("timestamp")
        if ts is not None:
            parsed = _parse_ts(ts) if isinstance(ts, str) else None
            corrupt |= parsed is None
            ts = parsed
        values = []
        for name in TEXT_FIELDS:
            v = rec.get(name)
            if v is not None and not isinstance(v, str):
                corrupt, v = True, None
            values.append(v)
        price = rec.get("price")
        if price is not None:
            if isinstance(price, bool) or not isinstance(price, (int, float)):
                corrupt, price = True, None
            else:
                price = float(price)
        out.append((file_name, no, ts, *values, price, line if corrupt else None))
    return out


def _files(folder):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder, "event_files.parquet"))
    return list(zip(table.column("file_name").to_pylist(), table.column("body").to_pylist()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoder_matches_plain_python(spark, folder):
    expected = [r for name, body in _files(folder) for r in python_decode(name, body)]
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = ingest_jobs.json_decode_events(spark, tables_dir).collect()
    assert normalised(got) == normalised(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dirty_report_matches_plain_python(spark, folder):
    files = _files(folder)
    records = [r for name, body in files for r in python_decode(name, body)]
    checks = {
        "corrupt": lambda r: r[10] is not None,
        "no_timestamp": lambda r: r[2] is None,
        "no_user": lambda r: r[3] is None,
        "no_product": lambda r: r[5] is None,
        "no_seller": lambda r: r[7] is None,
        "no_action": lambda r: r[8] is None,
        "other_action": lambda r: r[8] is not None and r[8] not in KNOWN_ACTIONS,
    }
    expected = {
        k: (sum(map(f, records)), len({r[0] for r in records if f(r)})) for k, f in checks.items()
    }
    with_records = {r[0] for r in records}
    expected["empty_file"] = (0, sum(1 for name, _ in files if name not in with_records))
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r.problem: (r.records, r.files) for r in ingest_jobs.dirty_event_report(spark, tables_dir).collect()}
    assert got == expected


# Made-up landing-file bodies for the test, each exercising one defect.
ODD_BODIES = [
    ("a.json", '{"timestamp": "2026-06-17T15:00:01Z", "user_id": "u1", "price": 12}'),
    ("b.json", '{"timestamp": "2026-06-17T15:0'),
    ("c.json", '{"timestamp": "2026-06-17T15:00:01Z", "user_id": "u3", "price": "abc"}'),
    ("d.json", '{"timestamp": "hier 10h", "user_id": "u4", "action_type": null}'),
    ("e.json", '{"timestamp": "2026-06-17T17:00:01.250+02:00", "action_type": "PARTAGE", "extra": {"x": 1}}'),
    ("f.json", ""),
    ("g.json", '\ufeff{"user_id": "u7"}\n\n  \n{"user_id": "u\\u00e9"}\r\n'),
    ("h.json", '{\n  "user_id": "u8"\n}'),
    ("i.json", '{"user_id": 5, "price": "NaN"}'),
    ("j.json", '{"user_city": "a \\"user_id\\": 5", "seller_id": true, "product_id": ["p"]}'),
]


def test_decoder_edge_cases(spark):
    files = spark.createDataFrame(ODD_BODIES, "file_name string, body string")
    got = {(r.file_name, r.line_no): r for r in decode_event_lines(files).collect()}
    assert got[("a.json", 1)].price == 12.0 and got[("a.json", 1)].corrupt_record is None
    assert got[("b.json", 1)].corrupt_record is not None and got[("b.json", 1)].ts is None
    c = got[("c.json", 1)]
    assert c.price is None and c.user_id == "u3" and c.corrupt_record is not None
    d = got[("d.json", 1)]
    assert d.ts is None and d.user_id == "u4" and d.action_type is None and d.corrupt_record is not None
    e = got[("e.json", 1)]
    assert e.ts == dt.datetime(2026, 6, 17, 15, 0, 1, 250000) and e.action_type == "PARTAGE"
    assert e.corrupt_record is None
    assert not [k for k in got if k[0] == "f.json"]
    assert got[("g.json", 1)].user_id == "u7" and got[("g.json", 4)].user_id == "ué"
    assert sorted(k[1] for k in got if k[0] == "g.json") == [1, 4]
    assert all(got[("h.json", n)].corrupt_record is not None for n in (1, 2, 3))
    i = got[("i.json", 1)]
    assert i.price is None and i.user_id is None and i.corrupt_record is not None
    expected = [r for name, body in ODD_BODIES for r in python_decode(name, body)]
    assert normalised(got.values()) == normalised(expected)


def test_dirty_report_counts_every_kind(spark):
    files = spark.createDataFrame(ODD_BODIES, "file_name string, body string")
    report = {r.problem: (r.records, r.files) for r in dirty_event_report(files, decode_event_lines(files)).collect()}
    assert report["empty_file"] == (0, 1)
    assert report["other_action"] == (1, 1)
    assert set(report) == {
        "corrupt", "no_timestamp", "no_user", "no_product", "no_seller", "no_action", "other_action", "empty_file"
    }


@pytest.mark.parametrize(
    "line",
    ['{"user_id": "u1"} garbage', '{"user_id": "u1"}{"user_id": "u2"}', '{"user_id": "u1"}, {"user_id": "u2"}',
     "{'user_id': 'u1'}", '{"user_id": "u1", "price": NaN}', '["u1"]', '"u1"', "null", '{"user_id": "u1"', "{}], [{}"],
)
def test_a_line_that_is_not_one_object_is_corrupt_with_no_field(spark, line):
    """The lines are corrupted on purpose."""
    row = decode_event_lines(spark.createDataFrame([("f", line)], "file_name string, body string")).first()
    assert row.corrupt_record == line
    assert all(row[c] is None for c in EVENT_COLUMNS)


def test_nested_keys_are_not_fields(spark):
    line = '{"extra": {"user_id": 5, "price": "x"}, "user_id": "u1", "price": 2, "timestamp": "2026-03-02T00:00:00Z"}'
    row = decode_event_lines(spark.createDataFrame([("f", line)], "file_name string, body string")).first()
    assert (row.user_id, row.price, row.corrupt_record) == ("u1", 2.0, None)


def test_a_line_is_parsed_once(spark, capsys):
    decode_event_lines(spark.createDataFrame([("f", "{}")], "file_name string, body string")).explain()
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1
