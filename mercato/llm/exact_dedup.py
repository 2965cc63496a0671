"""Exact duplicates by Grace hashing on complete content.

1. Each input partition folds its own copies: one record per distinct content
   with the ids of the rows that hold it.  A content that fills a third of the
   corpus then travels once per partition, not once per row.
2. Records are dealt by a hash of their content.  Each task fills a hash table
   that compares complete contents; what does not fit is partitioned to spill
   files by further bits of the hash, and each file is treated the same way
   until its contents fit.
3. The outcome returns to the rows through the records' own keys, of which no
   one covers more than one input partition.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrow import slices
from mercato.session import materialize, work_dir

WHITE_SPACE = b" \t\n\x0b\x0c\r"
FOLDED_BYTES = 32 << 20
TABLE_BYTES = 64 << 20
FAN_OUT_BITS = 4
RECORDS = "record long, hash long, content binary, size long, best_chars long, best_id long, best_at int, doc_ids array<long>"
OUTCOME = "record long, keep_id long, keep_record long, group_size long, content_sha256 string"


def _rank(chars: int, doc_id: int | None) -> tuple[int, bool, int]:
    """Order of copies: most characters first, then the smallest id, rows without an id last."""
    return -chars, doc_id is None, doc_id or 0


def fold_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One record per distinct content of a partition, or of each ``FOLDED_BYTES`` of contents and ids."""
    record = TaskContext.get().partitionId() << 36
    table: dict[bytes, list] = {}  # content: best rank, its place in the ids, ids
    held = 0

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal record, held
        items = list(table.items())
        table.clear()
        held = 0
        for i in range(0, len(items), 1000):
            part = items[i : i + 1000]
            hashes = np.array([xxhash.xxh64_intdigest(c) for c, _ in part], np.uint64).astype(np.int64)
            yield pa.record_batch(
                [
                    pa.array(range(record, record + len(part)), pa.int64()), pa.array(hashes),
                    pa.array([c for c, _ in part], pa.binary()), pa.array([len(x[2]) for _, x in part], pa.int64()),
                    pa.array([-x[0][0] for _, x in part], pa.int64()),
                    pa.array([x[2][x[1]] for _, x in part], pa.int64()), pa.array([x[1] for _, x in part], pa.int32()),
                    pa.array([x[2] for _, x in part], pa.list_(pa.int64())),
                ],
                ["record", "hash", "content", "size", "best_chars", "best_id", "best_at", "doc_ids"],
            )
            record += len(part)

    for batch in slices(batches):
        rows = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "chars")), strict=True)
        for doc_id, text, chars in rows:
            content = (text or b"").translate(None, WHITE_SPACE)
            rank, found = _rank(chars, doc_id), table.get(content)
            if found is None:
                table[content] = [rank, 0, [doc_id]]
                held += len(content) + 200
            else:
                if rank < found[0]:
                    found[:2] = rank, len(found[2])
                found[2].append(doc_id)
                held += 40
        if held > FOLDED_BYTES:
            yield from flush()
    yield from flush()


class Spill:
    """Record batches set aside in one unnamed file per bucket; the files vanish when closed."""

    def __init__(self, schema: pa.Schema):
        self._files = [tempfile.TemporaryFile() for _ in range(1 << FAN_OUT_BITS)]
        self._writers = [pa.ipc.new_stream(f, schema) for f in self._files]

    def add(self, batch: pa.RecordBatch, shift: int) -> None:
        buckets = (batch.column("hash").to_numpy().view(np.uint64) >> np.uint64(shift)) & np.uint64((1 << FAN_OUT_BITS) - 1)
        for b in np.unique(buckets):
            self._writers[b].write_batch(batch.take(pa.array(np.flatnonzero(buckets == b))))

    def buckets(self) -> Iterator[Iterator[pa.RecordBatch]]:
        for file, writer in zip(self._files, self._writers, strict=True):
            writer.close()
            file.seek(0)
            with file:
                yield iter(pa.ipc.open_stream(file))


def group_contents(
    batches: Iterable[pa.RecordBatch], table_bytes: int = TABLE_BYTES, shift: int = 0
) -> Iterator[pa.RecordBatch]:
    """Bring records of equal content together, at most ``table_bytes`` of content at a time."""
    table: dict[bytes, int] = {}  # open addressing; equal hashes are told apart by the whole content
    groups: list[list] = []  # best rank, id and record of it, rows
    records: list[np.ndarray] = []
    slots: list[np.ndarray] = []
    spill, held = None, 0
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("record", "content", "size", "best_chars", "best_id")), strict=True)
        own = np.full(batch.num_rows, -1, np.int64)
        for i, (record, content, size, chars, doc_id) in enumerate(rows):
            slot = table.get(content)
            if slot is None:
                if held > table_bytes:
                    continue
                slot = table[content] = len(groups)
                groups.append([_rank(chars, doc_id) + (record,), doc_id, record, 0])
                held += len(content) + 200
            group = groups[slot]
            if (rank := _rank(chars, doc_id) + (record,)) < group[0]:
                group[:3] = rank, doc_id, record
            group[3] += size
            own[i] = slot
        taken = own >= 0
        records.append(batch.column("record").to_numpy()[taken])
        slots.append(own[taken])
        if not taken.all():
            spill = spill or Spill(batch.schema)
            spill.add(batch.filter(pa.array(~taken)), shift)
    if groups:
        digests = pa.array([hashlib.sha256(c).hexdigest() for c in table])
        table.clear()
        keep, winner, size = (pa.array([g[k] for g in groups], pa.int64()) for k in (1, 2, 3))
        for own, at in zip(records, slots, strict=True):
            at = pa.array(at)
            yield pa.record_batch(
                [pa.array(own), pc.take(keep, at), pc.take(winner, at), pc.take(size, at), pc.take(digests, at)],
                ["record", "keep_id", "keep_record", "group_size", "content_sha256"],
            )
    if spill:
        for bucket in spill.buckets():
            yield from group_contents(bucket, table_bytes, (shift + FAN_OUT_BITS) % 64)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row: which row of equal content stays.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Contents are equal when the texts are identical without ASCII white space;
    a null text counts as empty.  Of equal rows the one with the most
    characters stays, then the smallest ``doc_id`` (rows without an id come
    last); exactly one row stays even when a row is repeated with its id.  No
    rows give no rows.

    Gives ``doc_id, keep_id, group_size, kept, content_sha256``.
    """
    root = work_dir(docs.sparkSession, "exact_duplicates")
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"),
    )
    records = materialize(rows.mapInArrow(fold_copies, RECORDS), f"{root}/records")
    dealt = records.select("record", "hash", "content", "size", "best_chars", "best_id").repartition("hash")
    outcome = dealt.mapInArrow(group_contents, OUTCOME)
    members = records.select("record", "best_at", "doc_ids").join(outcome, "record")
    each = members.select("*", F.posexplode("doc_ids").alias("at", "doc_id"))
    return each.select(
        "doc_id", "keep_id", "group_size",
        ((F.col("record") == F.col("keep_record")) & (F.col("at") == F.col("best_at"))).alias("kept"),
        "content_sha256",
    )
