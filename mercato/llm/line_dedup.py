"""Lines that repeat across documents, found in one sorted stream.

Every line becomes a small row: a 128-bit hash of its key, its document and
its position.  The rows are range-partitioned by hash and document, and sorted
by position as well, so a task reads each line's occurrences in order and
needs to remember only the current one.  A line that fills a third of the
corpus simply spans several ranges: tasks report the lines at the two ends of
their range, and those few reports are added up.

The result is not text but one compressed bitmap per document that loses
lines; ``drop_lines`` applies it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrow import slices
from mercato.session import materialize, work_dir

LINES = "high long, low long, doc_id long, text_hash long, position int"
# Kinds of rows that tasks report: a line to drop, a line at an end of the
# range that is dropped if its total suffices, its first occurrence in the
# range, and the count of documents of such a line.
DROP, OPEN, LEAD, COUNT = 0, 1, 2, 3
FOUND = f"kind int, part int, n_docs long, {LINES}"


def line_rows(min_chars: int):
    """A function that turns texts into one row per line of ``min_chars`` or more characters."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_intdigest
        for batch in slices(batches):
            keys, counts, places = [], [], []
            for text in batch.column("text").to_pylist():
                before = len(keys)
                # On bytes, lower() and strip() know exactly A-Z and ASCII white space.
                for i, line in enumerate((text or b"").lower().split(b"\n")):
                    key = line.strip()
                    if len(key) >= min_chars and (min_chars < 2 or len(key.decode()) >= min_chars):
                        keys.append(digest(key).to_bytes(16, "little"))
                        places.append(i)
                counts.append(len(keys) - before)
            both = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            owner = pa.array(np.repeat(np.arange(batch.num_rows), counts))
            yield pa.record_batch(
                [
                    pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy()), batch.column("doc_id").take(owner),
                    batch.column("text_hash").take(owner), pa.array(places, pa.int32()),
                ],
                ["high", "low", "doc_id", "text_hash", "position"],
            )

    return rows


def repeated_lines(min_docs: int, keep_first: bool):
    """A function that streams sorted line rows and reports those to drop."""
    names = [c.strip().split()[0] for c in FOUND.split(",")]
    kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.int64()] * 4, pa.int32()]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        line = doc = None
        docs, edge = 0, True  # documents of the current line; it is the first of the range
        held: list[tuple] = []  # its rows, until it is known to repeat
        out: list[tuple] = []

        def finish(edge: bool) -> None:
            """Report what another range may have to complete."""
            if edge and line is not None:
                out.extend((OPEN, part, 0, *row) for row in held)
                out.append((COUNT, part, docs, *line, None, None, None))
            held.clear()

        def emit() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True))
            out.clear()
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[:2] != line:
                    finish(edge)
                    edge = line is None
                    line, doc, docs = row[:2], None, 0
                    lead = keep_first
                else:
                    lead = False
                if row[2:4] != doc:
                    doc = row[2:4]
                    docs += 1
                if lead:
                    if edge:
                        out.append((LEAD, part, 0, *row))
                else:
                    held.append(row)
                if docs >= min_docs:
                    out.extend((DROP, part, 0, *x) for x in held)
                    held.clear()
            if out:
                yield emit()
        finish(True)
        if out:
            yield emit()

    return scan


def _bitmap(positions: list[int]) -> bytes:
    bits = np.ones(8 * (max(positions) // 8 + 1), np.uint8)
    bits[positions] = 0
    return zlib.compress(np.packbits(bits).tobytes())


def _bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = pa.array([_bitmap(p) for p in batch.column("positions").to_pylist()], pa.binary())
        yield pa.record_batch([batch.column("doc_id"), batch.column("text_hash"), maps], ["doc_id", "text_hash", "keep"])


def keep_bitmaps(docs: DataFrame, min_docs: int, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Which lines each document keeps: ``doc_id, text_hash, keep``.

    A line's key is the line without ASCII white space at its ends and with
    A-Z lower-cased.  Keys of at least ``min_chars`` characters found in at
    least ``min_docs`` documents lose all their lines, or all but the first by
    document and position with ``keep_first``.

    ``docs`` has ``doc_id`` (integer, nulls allowed) and ``text`` (null: one
    empty line); other columns are ignored.  A document is a pair of id and
    text, so a repeated row counts once.  Documents that keep every line have
    no row.  ``keep`` is a compressed bitmap with the first line in the highest
    bit; lines past its end are kept.
    """
    root = work_dir(docs.sparkSession, "line_dedup")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))
    lines = materialize(texts.mapInArrow(line_rows(min_chars), LINES), f"{root}/lines")
    document = ["high", "low", "doc_id", "text_hash"]
    ordered = lines.repartitionByRange(*document).sortWithinPartitions(*document, "position")
    found = materialize(ordered.mapInArrow(repeated_lines(min_docs, keep_first), FOUND), f"{root}/found")
    totals = (
        found.where(F.col("kind") == COUNT).groupBy("high", "low")
        .agg(F.sum("n_docs").alias("total"), F.min("part").alias("first_part"))
        .where(F.col("total") >= min_docs)
    )
    ends = found.where(F.col("kind").isin(OPEN, LEAD)).join(totals, ["high", "low"])
    drops = found.where(F.col("kind") == DROP).select("doc_id", "text_hash", "position").unionByName(
        ends.where((F.col("kind") == OPEN) | (F.col("part") > F.col("first_part"))).select("doc_id", "text_hash", "position")
    )
    positions = drops.groupBy("doc_id", "text_hash").agg(F.collect_set("position").alias("positions"))
    return positions.mapInArrow(_bitmaps, "doc_id long, text_hash long, keep binary")


def _kept_lines(text: pa.Array, keep: pa.Array) -> pa.Array:
    out, sizes, dropped = [], [], []
    for whole, packed in zip(text.to_pylist(), keep.to_pylist(), strict=True):
        if packed is None:
            out.append(whole)
            sizes.append((whole or "").count("\n") + 1)
            dropped.append(0)
            continue
        lines = whole.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[: len(lines)]
        gone = set(np.flatnonzero(bits == 0).tolist())
        out.append("\n".join([line for i, line in enumerate(lines) if i not in gone]))
        sizes.append(len(lines))
        dropped.append(len(gone))
    return pa.StructArray.from_arrays(
        [pa.array(out, pa.string()), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"]
    )


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``kept``: its text without dropped lines, ``n_lines`` and ``n_dropped``.

    ``row`` holds all columns of ``docs``, whatever their names.  A null text
    stays null and counts as one line.
    """
    rows = docs.select(F.struct("*").alias("row"))
    kept_lines = F.arrow_udf(_kept_lines, "struct<text string, n_lines long, n_dropped long>")
    same = F.col("row.doc_id").cast("long").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return rows.join(bitmaps, same, "left").select("row", kept_lines("row.text", "keep").alias("kept"))
