"""Passages that occur more than once, byte by byte, across all documents.

Every string of ``LENGTH`` bytes that also starts elsewhere is removed with
all bytes it covers.  Sorting every suffix of a corpus would move hundreds of
times its size, so suffixes are sorted only where they can matter:

1. Each string of ``LENGTH`` bytes has an anchor: of the 64-byte grams in it,
   the one with the smallest hash.  Equal strings have equal anchors at the
   same place, and about one position in seventy is an anchor.
2. Anchors whose gram occurs once cannot belong to a repeated string and go.
3. The suffixes at the remaining anchors are sorted in each task, and go as
   front-coded runs to the task that owns their gram.  There a loser tree
   merges the runs without comparing known prefixes again; the prefixes that
   neighbours share delimit the suffixes that may hold equal strings.
4. Within these, the strings around an anchor are compared in one piece; where
   pieces differ, the range of strings is halved and compared again.

Where a text repeats itself with a short period, as in a row of dashes, nearly every
byte would be an anchor.  All strings in such a stretch occur again one period on, so the
stretch is removed without looking further, and only the anchors of its first period stay
to be compared with other texts.

A gram found very often gets narrower ranges from the start, so that the many
different surroundings of one common passage go to different tasks.  Copies
inside a task are settled there, and one of them stands for all.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.suffix_runs import encode_run, merge_runs
from mercato.session import materialize, work_dir

LENGTH = 200
GRAM = 64
REACH = LENGTH - GRAM  # most bytes between a string's start and its anchor
CHUNK = 1 << 20  # bytes of text hashed at once
CROWD = 1000  # anchors of one gram from which ranges are narrow
NARROW = 8
RUN_BYTES = 32 << 20
OWNER = "<qq?iHH"
Span = tuple[int | None, int, int, int]  # document id, text hash, first and last string start


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every 64-byte gram, by joining the hashes of its halves."""
    out = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    width, factor = 1, 0xC2B2AE3D27D4EB4F
    while width < GRAM:
        out = out[:-width] * np.uint64(factor) + out[width:]
        out ^= out >> np.uint64(31)
        width, factor = width * 2, (factor * 0x165667B19E3779F9 + 2) % 2**64 | 1
    return out


def periodic_stretches(piece: np.ndarray, grams: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Stretches that repeat with one period, from anchors of equal grams at equal distances.

    Gives the period and the first and last start of a string that lies in the stretch.
    """
    steps = np.where(grams[1:] == grams[:-1], np.diff(places), 0)
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(steps)) + 1, [len(steps)]])
    periods = steps[bounds[:-1]] if len(steps) else steps
    long_enough = (periods > 0) & (np.diff(bounds) * periods + GRAM >= LENGTH + periods) if len(steps) else periods > 0
    for k in np.flatnonzero(long_enough):
        period, begin, end = int(periods[k]), int(places[bounds[k]]), int(places[bounds[k + 1]]) + GRAM
        if (piece[begin : end - period] == piece[begin + period : end]).all():
            yield period, begin, end - LENGTH


def anchors(text: bytes) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[int, int]]]:
    """The anchors of a text: hash of the gram, its place, first and last start of its strings.

    Also gives the first and last starts of strings that are known to repeat within the text.
    """
    parts, known = [], []
    for begin in range(0, max(len(text) - LENGTH + 1, 0), CHUNK):
        piece = np.frombuffer(text, np.uint8, min(CHUNK + LENGTH - 1, len(text) - begin), begin)
        hashes = _gram_hashes(piece)
        # The place fills the low bits, so of equal hashes the first wins.
        order = (hashes & ~np.uint64((1 << 21) - 1)) | np.arange(len(hashes), dtype=np.uint64)
        width = REACH + 1
        padded = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(order)] = order
        blocks = padded.reshape(-1, width)
        left = np.minimum.accumulate(blocks, 1).ravel()
        right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        n = len(order) - REACH
        least = np.minimum(right[:n], left[REACH : REACH + n])
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        places = (least[starts] & np.uint64((1 << 21) - 1)).astype(np.int64)
        ends = np.append(starts[1:], n) - 1
        needed = np.ones(len(places), bool)
        for period, first, last in periodic_stretches(piece, hashes[places], places):
            known.append((first + begin, last + begin))
            needed &= (starts < first + period) | (ends > last)
        found = (hashes[places].view(np.int64), places + begin, starts + begin, ends + begin)
        parts.append(tuple(x[needed] for x in found))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 4, known


def _anchor_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per anchor; ``at`` holds its place and the distances to the first and last start.

    Strings known to repeat give rows without a gram, ``at`` holding their first and last start.
    """
    names = ["gram", "doc", "at"]
    for batch in batches:
        grams, docs, places = [], [], []
        size = 0

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(np.concatenate(x)) for x in (grams, docs, places)], names)

        for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist(), strict=True):
            (gram, place, first, last), known = anchors(text or b"")
            if known:
                spans = pa.array([a << 32 | b for a, b in known], pa.int64())
                yield pa.record_batch([pa.nulls(len(known), pa.int64()), pa.array([doc] * len(known), pa.int64()), spans], names)
            if len(gram):
                grams.append(gram)
                docs.append(np.full(len(gram), doc))
                places.append(place << 16 | (place - first) << 8 | (place - last))
                size += len(gram)
            if size > 200_000:
                yield rows()
                grams, docs, places, size = [], [], [], 0
        if size:
            yield rows()


class Piece:
    """Strings of a text around an anchor: those that start ``near`` to ``far`` bytes before it."""

    __slots__ = ("text", "anchor", "near", "far", "owner", "sure")

    def __init__(self, text: bytes, anchor: int, near: int, far: int, owner: tuple[int | None, int, int] | None):
        self.text, self.anchor, self.near, self.far, self.owner = text, anchor, near, far, owner
        self.sure = owner is None  # stands for copies that are settled

    def cut(self, near: int, far: int) -> bytes:
        """All bytes of the strings that start ``near`` to ``far`` bytes before the anchor."""
        return self.text[self.anchor - far : self.anchor - near + LENGTH]

    def span(self, near: int, far: int) -> Span:
        doc_id, text_hash, place = self.owner
        return doc_id, text_hash, place - far, place - near


def repeated_strings(pieces: list[Piece], near: int, far: int) -> Iterator[Span]:
    """Spans of string starts that repeat among pieces of one gram.

    The bytes that all strings of the range share must agree; then pieces that
    cover the range are compared whole, and if any differ the range is halved.
    """
    cores = defaultdict(list)
    for p in pieces:
        if p.near <= far and p.far >= near:
            cores[p.text[p.anchor - near : p.anchor - far + LENGTH]].append(p)
    for members in cores.values():
        if len(members) < 2:
            continue
        whole, rest = defaultdict(list), []
        for p in members:
            if p.near <= near and p.far >= far:
                whole[p.cut(near, far)].append(p)
            else:
                rest.append(p)
        for same in whole.values():
            if len(same) > 1:
                yield from (p.span(near, far) for p in same if not p.sure)
                stand_in = Piece(same[0].text, same[0].anchor, near, far, None)
                rest.append(stand_in)
            else:
                rest.append(same[0])
        if len(rest) > 1 and far > near:
            middle = (near + far) // 2
            yield from repeated_strings(rest, near, middle)
            yield from repeated_strings(rest, middle + 1, far)


def _ranges(near: int, far: int, crowded: bool) -> Iterator[tuple[int, int]]:
    """The fixed ranges of starts that an anchor's strings fall in."""
    if not crowded:
        yield 0, REACH
        return
    for low in range(near // NARROW * NARROW, far + 1, NARROW):
        yield low, min(low + NARROW - 1, REACH)


def _suffix_runs(tasks: int):
    """A function that turns texts with their anchors into front-coded sorted runs, one per receiving task."""
    names = ["task", "run", "doc_id", "text_hash", "first", "last"]
    kinds = [pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[tuple[int, int, bytes, int, int, int], list] = {}
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal held
            runs, spans = defaultdict(list), []
            for (low, high, text, anchor, near, far), owners in table.items():
                key = text[anchor - low :]
                single = len(owners) == 1
                doc_id, text_hash, place = owners[0]
                if not single:
                    spans += [(hash((d, h)) % tasks, None, d, h, at - far, at - near) for d, h, at in owners]
                # The range comes first, so strings of different ranges never meet.
                core = text[anchor - low : anchor - high + LENGTH]
                owner = struct.pack(OWNER, doc_id or 0, text_hash, doc_id is None, place if single else -1, near, far)
                runs[xxhash.xxh64_intdigest(core, low) % tasks].append(
                    (bytes([low, high]) + key, owner + text[: anchor - low])
                )
            table.clear()
            held = 0
            for i in range(0, len(spans), 10_000):
                yield batch_of(spans[i : i + 10_000])
            for task, entries in runs.items():
                entries.sort()
                yield batch_of([(task, encode_run(entries), None, None, None, None)])

        def batch_of(part: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*part, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for doc_id, text_hash, text, at in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_hash", "text", "anchors")), strict=True):
                for x in at:
                    place, far, near = x["at"] >> 16, x["at"] >> 8 & 255, x["at"] & 255
                    for low, high in _ranges(near, far, x["crowded"]):
                        a, b = max(near, low), min(far, high)
                        begin = place - b
                        # Bytes that all strings of the range share may start before the piece's own.
                        key = (low, high, text[begin : place - a + LENGTH], b, a, b)
                        if (owners := table.get(key)) is None:
                            table[key] = [(doc_id, text_hash, place)]
                            held += 500
                        else:
                            owners.append((doc_id, text_hash, place))
                if held > RUN_BYTES:
                    yield from flush()
        yield from flush()

    return rows


def _merge_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of a task and report the spans of repeated strings; settled spans pass through."""
    names = ["doc_id", "text_hash", "first", "last"]
    runs: list[bytes] = []

    def batch_of(spans: list[Span]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*spans, strict=True), kinds, strict=True)], names)

    for batch in batches:
        settled = batch.filter(batch.column("run").is_null())
        if settled.num_rows:
            yield settled.select(names)
        runs += batch.column("run").drop_null().to_pylist()

    pieces: list[Piece] = []
    spans: list[Span] = []
    low = high = 0
    for shared, key, payload in merge_runs(runs):
        if not pieces or shared < 2 + LENGTH - (high - low):
            if len(pieces) > 1:
                spans += repeated_strings(pieces, low, high)
            pieces = []
            low, high = key[0], key[1]
        doc_id, text_hash, no_id, place, near, far = struct.unpack_from(OWNER, payload)
        left = payload[struct.calcsize(OWNER) :]
        owner = None if place < 0 else (None if no_id else doc_id, text_hash, place)
        pieces.append(Piece(left + key[2:], len(left) + low, near, far, owner))
        if len(spans) > 10_000:
            yield batch_of(spans)
            spans = []
    if len(pieces) > 1:
        spans += repeated_strings(pieces, low, high)
    if spans:
        yield batch_of(spans)


def _cut_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed, runs = [], [], []
    for whole, found in zip(text.to_pylist(), spans.to_pylist(), strict=True):
        whole = whole or b""
        parts, end, gone, count = [], 0, 0, 0
        for s in sorted(found or (), key=lambda s: s["first"]):
            first, last = s["first"], s["last"] + LENGTH
            if first > end or not count:
                parts.append(whole[end:first])
                count += 1
                gone += last - first
                end = last
            elif last > end:
                gone += last - end
                end = last
        parts.append(whole[end:])
        kept.append(b"".join(parts))
        removed.append(gone)
        runs.append(count)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["bytes", "n_removed", "n_spans"]
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts elsewhere.

    ``docs`` has ``doc_id`` (integer, nulls allowed) and ``text``; other
    columns are ignored.  Texts are taken as UTF-8 bytes; strings do not cross
    documents, may overlap, and are judged on the input.  Null texts and texts
    under 200 bytes lose nothing.  A repeated row is a copy like any other, so
    both lose what they share.

    Gives ``doc_id, n_bytes`` and ``kept``: the remaining ``bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs).
    """
    spark = docs.sparkSession
    root = work_dir(spark, "substring_dedup")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    rows = rows.withColumn("doc", F.xxhash64("doc_id", F.xxhash64("text")))

    found = materialize(rows.select("doc", "text").mapInArrow(_anchor_rows, "gram long, doc long, at long"), f"{root}/anchors")
    grams = found.where("gram is not null").groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    grams = materialize(grams.select("gram", (F.col("n") > CROWD).alias("crowded")), f"{root}/grams")
    per_doc = found.join(grams, "gram").groupBy("doc").agg(F.collect_set(F.struct("at", "crowded")).alias("anchors"))
    per_doc = materialize(per_doc, f"{root}/repeated")

    # Both joins below read the same exchange of the texts.
    texts = rows.repartition("doc")
    runs = texts.join(per_doc, "doc").select("doc_id", F.xxhash64("text").alias("text_hash"), "text", "anchors").mapInArrow(
        _suffix_runs(tasks), "task int, run binary, doc_id long, text_hash long, first int, last int"
    )
    spans = runs.repartitionById(tasks, F.col("task")).mapInArrow(_merge_suffixes, "doc_id long, text_hash long, first int, last int")
    known = found.where("gram is null").select(
        "doc", F.shiftright("at", 32).cast("int").alias("first"), F.col("at").bitwiseAND((1 << 32) - 1).cast("int").alias("last")
    )
    spans = spans.select(F.xxhash64("doc_id", "text_hash").alias("doc"), "first", "last").unionByName(known)
    cuts = spans.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    cut = F.arrow_udf(_cut_spans, "struct<bytes binary, n_removed long, n_spans long>")
    return texts.join(cuts, "doc", "left").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), cut("text", "spans").alias("kept")
    )
