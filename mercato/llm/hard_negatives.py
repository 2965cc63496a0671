"""Hard negatives of labelled vectors by exact integer products of tiles.

For an anchor, positives are its closest rows of the same label.  A hard negative of
an anchor and positive is a row of another label that is close to the anchor, yet not
as close as the positive: its score lies in a window below the positive's.

Scores are inner products of integer vectors and exact.  Anchors and candidates are cut
into bounded blocks, and every pair of blocks is one task's work.  It multiplies tile by
tile with Strassen's method on int64 matrices, padded with zeros, and keeps the few best
rows per anchor, or per anchor and window, in heaps.  Heaps of different blocks merge by
taking the best of all.  The windows follow from the positives, so there are two passes.

Rows take part if id, label and vector are present and every component is a finite
number.  Shorter vectors count as padded with zeros.  Rows that share an id count once
(the smallest label, then vector).  Higher scores come first, of equal scores the
smaller id.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import materialize, work_dir

ANCHOR_ROWS = 2048
CANDIDATE_ROWS = 8192
TILE_ROWS = 2048
LEAF = 32
EXACT_IN_FLOAT = 2**53
NONE = np.iinfo(np.int64).min

POSITIVE_SCHEMA = "anchor_id long, positive_id long, positive_score long"
NEGATIVE_SCHEMA = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class ScoreWindow:
    """Negative scores allowed beside a positive's, in hundredths of it, both ends included."""

    low: int = 50
    high: int = 95


def labelled_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """The rows that can take part, one per id: ``id, label, vector``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = table.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    row = F.min(F.struct(F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector")))
    return whole.groupBy(F.col(vec_id).cast("long").alias("id")).agg(row.alias("row")).select("id", "row.*")


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of two small integer matrices, by floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < EXACT_IN_FLOAT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Exact product of two int64 matrices by seven half-size products per level."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        return _product(a, b)
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    out = np.empty((a.shape[0], b.shape[1]), dtype=np.int64)
    out[:i, :l] = p1 + p4 - p5 + p7
    out[:i, l:] = p3 + p5
    out[i:, :l] = p2 + p4
    out[i:, l:] = p1 - p2 + p3 + p6
    return out[:m, :n]


class Heaps:
    """The ``k`` best candidates of every row: highest score first, then smallest id.

    Tiles must come in ascending order of ids.
    """

    def __init__(self, rows: int, k: int):
        self.scores = np.full((rows, k), NONE)
        self.ids = np.zeros((rows, k), dtype=np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a tile of scores, ``NONE`` where a candidate does not count; the tile is used up."""
        rows = np.arange(len(scores))
        while len(rows):
            best = scores[rows].argmax(axis=1)
            score = scores[rows, best]
            better = score > self.scores[rows, -1]
            rows, best, score = rows[better], best[better], score[better]
            # equal scores already held have smaller ids and stay in front
            place = (self.scores[rows] >= score[:, None]).sum(axis=1)
            for held, new in ((self.scores, score), (self.ids, ids[best])):
                old = held[rows]
                moved = np.concatenate([old[:, :1], old[:, :-1]], axis=1)
                columns = np.arange(old.shape[1])
                held[rows] = np.where(columns < place[:, None], old, np.where(columns == place[:, None], new[:, None], moved))
            scores[rows, best] = NONE


def integer_vectors(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors as int64 rows, each component ``floor(scale * x)``, padded with zeros."""
    column = vectors.combine_chunks()
    offsets = column.offsets.to_numpy()
    flat = np.floor(column.values.to_numpy(zero_copy_only=False) * float(scale)).astype(np.int64)
    lengths = np.diff(offsets)
    out = np.zeros((len(lengths), max(1, int(lengths.max(initial=0)))), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat[offsets[0] : offsets[-1]]
    return out


def _tiles(anchors: pa.Table, candidates: pa.Table, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``scores, ids, labels`` of all anchors against slices of the candidates, in order of ids."""
    left = integer_vectors(anchors.column("vector"), scale)
    candidates = candidates.sort_by("id")
    for first in range(0, len(candidates), TILE_ROWS):
        part = candidates.slice(first, TILE_ROWS)
        right = integer_vectors(part.column("vector"), scale)
        width = max(left.shape[1], right.shape[1])
        a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (left, right))
        yield strassen(a, b.T), part.column("id").to_numpy(), part.column("label").to_numpy()


def _positives(k: int, scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best_of_block(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
        heaps = Heaps(len(ids), k)
        if len(ids):
            for scores, others, other_labels in _tiles(anchors, candidates, scale):
                scores[(labels[:, None] != other_labels) | (ids[:, None] == others)] = NONE
                heaps.offer(scores, others)
        row, place = np.nonzero(heaps.scores != NONE)
        return pa.table(
            {"anchor_id": ids[row], "positive_id": heaps.ids[row, place], "positive_score": heaps.scores[row, place]}
        )

    return best_of_block


def _negatives(k: int, scale: int, window: ScoreWindow) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best_of_block(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
        column = anchors.column("positives").combine_chunks()
        counts = np.diff(column.offsets.to_numpy())
        pairs = column.flatten()
        owner = np.repeat(np.arange(len(ids)), counts)
        positive, score = pairs.field("positive_id").to_numpy(), pairs.field("positive_score").to_numpy()
        low, high = -(-score * window.low // 100), score * window.high // 100
        heaps = Heaps(len(owner), k)
        if len(owner):
            for scores, others, other_labels in _tiles(anchors, candidates, scale):
                scores[labels[:, None] == other_labels] = NONE
                for nth in range(counts.max()):
                    # the nth positive of every anchor that has so many
                    pair = np.flatnonzero(np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner] == nth)
                    mine = scores[owner[pair]]
                    mine[(mine < low[pair, None]) | (mine > high[pair, None])] = NONE
                    part = Heaps(0, k)
                    part.scores, part.ids = heaps.scores[pair], heaps.ids[pair]
                    part.offer(mine, others)
                    heaps.scores[pair], heaps.ids[pair] = part.scores, part.ids
        row, place = np.nonzero(heaps.scores != NONE)
        return pa.table(
            {
                "anchor_id": ids[owner[row]], "positive_id": positive[row], "negative_id": heaps.ids[row, place],
                "positive_score": score[row], "negative_score": heaps.scores[row, place],
            }
        )

    return best_of_block


def _first(rows: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """Merge heaps: the ``k`` best rows per key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: ScoreWindow = ScoreWindow(),
    scale: int = 256,
) -> DataFrame:
    """The hardest negatives of every anchor and positive within the score window.

    ``vectors`` has ``id, label, vector`` (see ``labelled_vectors``); ``is_anchor`` is a
    condition on them.  Components become ``floor(scale * x)``.  Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.
    """
    folder = work_dir(vectors.sparkSession, "hard_negatives")
    rows = materialize(vectors, f"{folder}/vectors")
    anchors = rows.where(is_anchor)
    anchor_blocks = anchors.count() // ANCHOR_ROWS + 1
    candidate_blocks = rows.count() // CANDIDATE_ROWS + 1

    def meet(left: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Every block of anchors with every block of candidates."""
        def every(n: int) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

        def share(n: int) -> Column:
            return F.pmod(F.xxhash64("id"), F.lit(n).cast("long"))

        a = left.withColumn("block", share(anchor_blocks)).withColumn("part", every(candidate_blocks))
        c = rows.withColumn("part", share(candidate_blocks)).withColumn("block", every(anchor_blocks))
        tasks = anchor_blocks * candidate_blocks  # by number of products, as their input is small
        a, c = (side.repartition(tasks, "block", "part").groupBy("block", "part") for side in (a, c))
        return a.cogroup(c).applyInArrow(function, schema)

    near = _first(
        meet(anchors, _positives(positives, scale), POSITIVE_SCHEMA), ["anchor_id"], "positive_score", "positive_id", positives
    )
    kept = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    paired = materialize(anchors.join(kept, "id"), f"{folder}/anchors")
    found = meet(paired, _negatives(negatives, scale, window), NEGATIVE_SCHEMA)
    ranked = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
