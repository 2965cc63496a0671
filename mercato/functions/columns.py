"""Column expressions used across jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.schema import NODE_BASE_SIZE, NODE_SIZE_STEP

ISO_MICROS_OFFSET = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Text of an ISO-8601 date-time with an optional fraction and an offset.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

# JSON options: keep null fields so that a null action is written as null.
JSON_WITH_NULLS = {"ignoreNullFields": "false"}


def col_of(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def utc_text(ts: Column | str) -> Column:
    """An instant as UTC text such as ``2026-03-29T02:30:00``.

    Built from the instant's own number, since formatting goes through the
    session zone, whose clock skips or repeats an hour twice a year.
    """
    second = F.pmod(floor_div(F.unix_micros(col_of(ts)), 1_000_000), F.lit(86_400))
    parts = [floor_div(second, 3600), F.pmod(floor_div(second, 60), F.lit(60)), F.pmod(second, F.lit(60))]
    clock = F.concat_ws(":", *(F.lpad(p.cast("string"), 2, "0") for p in parts))
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), clock)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(floor_div(micros, 86_400_000_000).cast("int"))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division for BIGINT columns (negative values too)."""
    d = F.lit(divisor)
    return ((value - F.pmod(value, d)) / d).cast("long")


def time_slot(ts: Column | str, seconds: int) -> Column:
    """Index of the ``seconds``-long epoch-aligned slot holding ``ts``."""
    return floor_div(F.unix_micros(col_of(ts)), seconds * 1_000_000)


def slot_start(slot: Column | str, seconds: int) -> Column:
    """Start time of a ``seconds``-long epoch-aligned slot."""
    return F.timestamp_micros(col_of(slot) * F.lit(seconds * 1_000_000))


def window_key(start_text: Column | str, end_text: Column | str) -> Column:
    """Deterministic document key ``window_<start>__<end>`` with ':' as '-'."""
    return F.concat(
        F.lit("window_"),
        F.translate(col_of(start_text), ":", "-"),
        F.lit("__"),
        F.translate(col_of(end_text), ":", "-"),
    )


def node_caption(label: Column | str, degree: Column | str) -> Column:
    """Display caption such as ``usr_1001 (Deg: 3)``."""
    return F.concat(
        col_of(label), F.lit(" (Deg: "), col_of(degree).cast("string"), F.lit(")")
    )


def node_size(degree: Column | str) -> Column:
    """Display node size: grows linearly with the degree, uncapped."""
    return (F.lit(NODE_BASE_SIZE) + F.lit(NODE_SIZE_STEP) * col_of(degree)).cast("long")


def action_key(action: Column | str) -> Column:
    """Key of an action in a JSON document: a null action is written as "null"."""
    return F.coalesce(col_of(action), F.lit("null"))


def sorted_count_map(key: Column | str, count: Column | str) -> Column:
    """Aggregate (key, count) rows into a map whose keys are in code-point order.

    Used inside ``groupBy(...).agg``; the number of entries is the number of
    distinct actions in the group, which is small.
    """
    entries = F.array_sort(F.collect_list(F.struct(col_of(key).alias("k"), col_of(count).alias("v"))))
    return F.map_from_entries(entries)
