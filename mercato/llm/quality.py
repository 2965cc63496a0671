"""A quality classifier: random Fourier features, ridge regression, isotonic calibration.

A document becomes a few statistics of its characters, words and lines.
Random Fourier features (Rahimi and Recht) turn them into cosines whose inner
products approximate a Gaussian kernel.  Ridge regression on those needs only
sums over documents, so each partition adds up its part of the normal
equations and the driver solves one small system.  The sums are kept per fold:
leaving one out gives honest scores for isotonic calibration at no extra pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrow import slices
from mercato.llm.labels import SAMPLE_ROWS, batch_words, labelled_sample
from mercato.session import materialize, work_dir

COSINES = 192
FOLDS = 4
SEED = 20
WIDTH = 4.0  # of the kernel, in standard deviations
RIDGE = 1.0
MARKS = b"!#$%&*+/<=>@[]^_`{|}~\\"


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; an empty or null one has zeros only."""
    words = batch_words(texts)
    n = len(words.offsets) - 1
    counts = np.diff(words.offsets)
    owner = np.repeat(np.arange(n), counts)
    per_word = np.maximum(counts, 1)
    lengths = np.array([len(w) for w in words.distinct] or [0], np.float64)[words.codes]
    capitals = np.array([w.isupper() and len(w) > 1 for w in words.distinct] or [0], np.float64)[words.codes]
    same = np.zeros(len(owner))
    same[1:] = (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])
    pairs, repeats = np.unique(owner * (len(words.distinct) + 1) + words.codes, return_counts=True)
    pair_owner = pairs // (len(words.distinct) + 1)
    most = np.zeros(n)
    np.maximum.at(most, pair_owner, repeats)
    mean = np.bincount(owner, lengths, n) / per_word
    spread = np.sqrt(np.maximum(np.bincount(owner, lengths**2, n) / per_word - mean**2, 0))

    shares = np.zeros((n, 6))
    for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        if not text:
            continue
        letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
        lines = text.split(b"\n")
        shares[i] = (
            letters[list(MARKS)].sum(), letters[ord("0") : ord("9") + 1].sum(), letters[ord("A") : ord("Z") + 1].sum(),
            letters[128:].sum(), letters[[ord("."), ord(",")]].sum(), 1 - len(set(lines)) / len(lines),
        )
    return np.column_stack([
        np.log1p(counts), mean, spread, np.bincount(owner, capitals, n) / per_word, np.bincount(owner, same, n) / per_word,
        np.bincount(pair_owner, minlength=n) / per_word, most / per_word, np.sqrt(shares),
    ])


class Model(NamedTuple):
    """Centre and scale of the statistics, ridge weights, and the calibration's steps."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    inputs: np.ndarray
    chances: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality for rows of statistics."""
        return np.interp(cosines(rows, self.centre, self.scale) @ self.weights, self.inputs, self.chances)


def cosines(rows: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised rows, and a constant."""
    draw = np.random.default_rng(SEED)
    directions = draw.normal(size=(rows.shape[1], COSINES)) / WIDTH
    shifts = draw.uniform(0, 2 * np.pi, COSINES)
    standard = np.clip((rows - centre) / scale, -8, 8)
    return np.column_stack([np.sqrt(2 / COSINES) * np.cos(standard @ directions + shifts), np.ones(len(rows))])


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing fit of ``y`` to ``x`` (pool adjacent violators), as points to interpolate.

    Each block is shrunk towards the mean by one row, so no chance is 0 or 1;
    a block stands at the mean of its inputs.
    """
    order = np.argsort(x, kind="stable")
    base = float(y.mean())
    blocks: list[list[float]] = []  # sum of y, rows, sum of x
    for i in order:
        blocks.append([float(y[i]), 1, float(x[i])])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    at = np.array([b[2] / b[1] for b in blocks])
    chances = np.array([(b[0] + base) / (b[1] + 1) for b in blocks])
    return at, np.maximum.accumulate(chances)


def _normal_sums(centre: np.ndarray, scale: np.ndarray):
    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, COSINES + 1, COSINES + 2))
        for batch in batches:
            rows = cosines(np.array(batch.column("values").to_pylist()), centre, scale)
            both = np.column_stack([rows, batch.column("label").to_numpy()])
            folds = batch.column("fold").to_numpy() % FOLDS
            for k in range(FOLDS):
                total[k] += rows[folds == k].T @ both[folds == k]
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["sums"])

    return sums


def _solve(sums: np.ndarray) -> np.ndarray:
    pull = RIDGE * np.eye(COSINES + 1)
    pull[-1, -1] = 1e-6
    return np.linalg.solve(sums[:, :-1] + pull, sums[:, -1])


def fit(docs: DataFrame, labels: DataFrame, usable: Column, most: int = SAMPLE_ROWS) -> Model:
    """Learn from at most ``most`` labelled documents (column ``quality``, 1 or 0).

    Without any label every text scores one half.
    """
    root = work_dir(docs.sparkSession, "quality")
    sample = labelled_sample(docs, labels, "quality", usable, most)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = pa.array(statistics(batch.column("text")).tolist(), pa.list_(pa.float64()))
            yield pa.record_batch([values, batch.column("label"), batch.column("fold")], ["values", "label", "fold"])

    rows = materialize(sample.mapInArrow(measure, "values array<double>, label int, fold long"), f"{root}/sample").coalesce(4)
    spread = rows.select(F.posexplode("values").alias("at", "x")).groupBy("at").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("dev")).orderBy("at").collect()
    centre = np.array([r["mean"] for r in spread])
    scale = np.array([max(r["dev"], 1e-3) for r in spread])
    width = statistics(pa.array([""])).shape[1]
    if not spread:
        return Model(np.zeros(width), np.ones(width), np.zeros(COSINES + 1), np.zeros(1), np.full(1, 0.5))
    parts = [np.frombuffer(r.sums).reshape(FOLDS, COSINES + 1, COSINES + 2) for r in rows.mapInArrow(_normal_sums(centre, scale), "sums binary").collect()]
    sums = np.sum(parts, axis=0)
    weights = _solve(sums.sum(0))
    others = np.stack([_solve(sums.sum(0) - sums[k]) for k in range(FOLDS)])

    def held_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = others[batch.column("fold").to_numpy() % FOLDS]
            x = (cosines(np.array(batch.column("values").to_pylist()), centre, scale) * own).sum(1)
            yield pa.record_batch([pa.array(x), batch.column("label")], ["x", "label"])

    scored = rows.mapInArrow(held_out, "x double, label int").collect()  # bounded by the sample
    points = isotonic(np.array([r.x for r in scored]), np.array([float(r.label) for r in scored]))
    return Model(centre, scale, weights, *points)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Every row of ``docs`` as ``row`` (all its columns, whatever their names) with its ``quality`` from 0 to 1.

    An empty or null text is scored like any other, by its zero statistics.
    """

    def scores(text: pa.Array) -> pa.Array:
        parts = [model.score(statistics(b.column("text"))) for b in slices([pa.record_batch([text], ["text"])])]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.select(F.struct("*").alias("row")).select("row", F.arrow_udf(scores, "double")("row.text").alias("quality"))
