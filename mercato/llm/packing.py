"""Sum-of-squares packing of documents into training windows.

Documents are encoded and placed one after another, as they come.  Full
windows are cut off long documents; what remains goes into the partially
filled window whose choice makes the sum of squared counts of windows at each
fill level smallest (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing").  An array holds how many windows stand at each level.  The method
keeps all levels in stock, so later documents find a window they fill exactly.

Windows still open when a partition ends, or when ``MOST_OPEN`` are open, are
closed by moving cut pieces of the emptiest into the gaps of the fullest; the
one left over is cut at powers of two, lengths that need no padding.  Every
partition packs its own documents, so nothing is shuffled and memory is
bounded by the open windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrow import slices
from mercato.llm.tokens import text_encoder, with_end_id

MOST_OPEN = 2048
PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
# A piece: document id, ids before it in the document, its ids, ids of the document.
Piece = tuple[int | None, int, np.ndarray, int]


class LevelPacker:
    """Places pieces into windows of ``size`` ids; gives windows as lists of pieces."""

    def __init__(self, size: int, most_open: int = MOST_OPEN):
        self.size, self.most_open = size, most_open
        self.levels = np.zeros(size + 1, dtype=np.int64)  # windows open at each fill level
        self._open: list[list[list[Piece]]] = [[] for _ in range(size + 1)]
        self._count = 0

    def best_level(self, length: int) -> int:
        """The fill level to add ``length`` ids to; 0 opens a new window.

        Taking a window from level ``h`` to ``h + length`` changes the sum of
        squares by ``2 * (levels[h + length] - levels[h]) + 2``; full windows
        and unopened ones are not counted.  Ties go to the fullest window.
        """
        after = self.levels[length:] * 2 + 1
        after[-1] = 0
        before = 1 - self.levels[: len(after)] * 2
        change = np.where(self.levels[: len(after)] > 0, after + before, np.iinfo(np.int64).max)
        change[0] = after[0]
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place one document; gives the windows that this fills."""
        total, full = len(ids), len(ids) // self.size * self.size
        for start in range(0, full, self.size):
            yield [(doc_id, start, ids[start : start + self.size], total)]
        rest = ids[full:]
        if not len(rest):
            return
        level = self.best_level(len(rest))
        if level:
            window = self._open[level].pop()
            self.levels[level] -= 1
            self._count -= 1
        else:
            window = []
        window.append((doc_id, full, rest.copy(), total))
        level += len(rest)
        if level == self.size:
            yield window
            return
        self._open[level].append(window)
        self.levels[level] += 1
        self._count += 1
        if self._count > self.most_open:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Fill and give all open windows."""
        windows = [(level, w) for level in range(self.size, 0, -1) for w in self._open[level]]
        self.levels[:] = 0
        self._open = [[] for _ in range(self.size + 1)]
        self._count = 0
        first, last = 0, len(windows) - 1
        spare: list[Piece] = []
        while first <= last:
            level, window = windows[first]
            first += 1
            while level < self.size:
                if not spare:
                    if first > last:
                        break
                    spare = windows[last][1]
                    last -= 1
                doc_id, start, ids, total = spare.pop()
                taken = ids[: self.size - level]
                window.append((doc_id, start, taken, total))
                level += len(taken)
                if len(taken) < len(ids):
                    spare.append((doc_id, start + len(taken), ids[len(taken) :], total))
            if level == self.size:
                yield window
            else:
                spare = window
        left = sum(len(p[2]) for p in spare)
        while left:  # at most a window's worth: cut it at powers of two
            room = min(self.size, 1 << left.bit_length() - 1)
            left -= room
            window = []
            while room:
                doc_id, start, ids, total = spare.pop()
                window.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    spare.append((doc_id, start + room, ids[room:], total))
                room -= len(window[-1][2])
            yield window


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Pack the ids of every document into sequences of at most ``size`` ids.

    ``docs`` has ``doc_id`` (integer, nulls allowed) and ``text``; other
    columns are ignored.  ``end_id`` is appended to each document, so an empty
    or null text gives one id.  Repeated rows are packed each on their own; no
    rows give no pieces.

    Gives one row per piece: ``doc_id``, ``start`` (the document's ids before
    the piece), ``length``, ``doc_tokens`` (ids of the document),
    ``sequence_id``, ``offset`` (place in the sequence) and ``ids``
    (little-endian unsigned 32-bit integers).
    """
    names = [c.strip().split()[0] for c in PIECES.split(",")]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = text_encoder(tokenizer), LevelPacker(size)
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []

        def emit() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            rows.clear()
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        def place(windows: Iterable[list[Piece]]) -> None:
            nonlocal sequence
            for window in windows:
                offset = 0
                for doc_id, start, ids, total in window:
                    rows.append((doc_id, start, len(ids), total, sequence, offset, ids.tobytes()))
                    offset += len(ids)
                sequence += 1

        for batch in slices(batches):
            ids, offsets = with_end_id(*encoder.encode(batch.column("text")), end_id)
            bounds = offsets.tolist()
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                place(packer.add(doc_id, ids[bounds[i] : bounds[i + 1]]))
            if rows:
                yield emit()
        place(packer.close())
        if rows:
            yield emit()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
