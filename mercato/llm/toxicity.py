"""Toxic passages by maximum-scoring segments over token log-odds.

Fitting counts, in labelled documents, how often each unit (a word, or the
start of one) stands in toxic and in other documents.  Its score is the log-odds ratio
under an informative Dirichlet prior (Monroe et al., "Fightin' Words"), which
draws rare units to zero; only units that stand out are kept, each with its
ratio less one standard error.  A word repeated within one document tells less
than the same count spread over many, and the error is wider for it.

Scoring walks over a text once.  Units add their scores, any other word takes
a little away, and the algorithm of Ruzzo and Tompa finds every segment whose
sum cannot be raised by lengthening or cutting it.  How high a segment must
score depends on the text's length: by extreme-value theory the best segment
of ``m`` harmless words passes ``s`` with probability
``1 - exp(-m * k * exp(-decay * s))`` (Karlin and Altschul).  Segments beyond
that are added up, and a logistic curve turns the sum into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrow import slices
from mercato.llm.labels import SAMPLE_ROWS, batch_words, labelled_sample
from mercato.session import materialize, work_dir

STARTS = (6, 5, 4)  # letters of a word's start that make a unit
PRIOR_WORDS = 200.0  # weight of the prior, in words
LEAST_PRIOR = 0.5  # of any one unit, in words
LEAST_Z = 2.5  # standard deviations by which a kept unit stands out
LEAST_SCORE = 1.5  # of a kept unit: its log-odds ratio less one standard error
LEAST_DOCS = 3
MOST_UNITS = 50_000
STEP = -0.05  # what a word that is no unit adds
LETTERS = re.compile(r"[^\W\d_]+")
COUNTS = ("clean", "toxic", "clean_squares", "toxic_squares", "docs")


class Segment(NamedTuple):
    """Words ``first`` to ``last`` (inclusive) of a text and the sum of their scores."""

    first: int
    last: int
    score: float


def units(word: str) -> list[str]:
    """A word's units, the most specific first: the word itself (marked by ``$``), then its starts."""
    return [f"{word}$", *(word[:n] for n in STARTS if len(word) > n)]


def best_segments(places: list[int], scores: list[float], step: float = STEP) -> list[Segment]:
    """All maximal-scoring segments of a text in linear time (Ruzzo and Tompa).

    ``places`` are the words that have a positive ``scores``; every other word
    counts ``step``.
    """
    # First, last, sum before, sum with, and the nearest entry below that starts from a lower sum.
    stack: list[tuple[int, int, float, float, int]] = []
    total, previous = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        total += step * (place - previous - 1)
        first, left, total, previous = place, total, total + score, place
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= left:
                k = stack[k][4]
            if k < 0 or stack[k][3] >= total:
                break
            first, left = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((first, place, left, total, k))
    return [Segment(a, b, high - low) for a, b, low, high, _ in stack]


def _unit_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words per unit, every occurrence, by label, added up over documents; ``""`` counts all words.

    The squares of each document's counts are added up too: they are the
    variance of the sums when a word comes in bursts.
    """
    counts: tuple[Counter, ...] = tuple(Counter() for _ in COUNTS)
    for batch in slices(batches):
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            words = Counter(LETTERS.findall(text.lower()))
            found = Counter({"": words.total()})
            for word, times in words.items():
                for unit in units(word):
                    found[unit] += times
            counts[label == 1].update(found)
            counts[2 + (label == 1)].update({u: n * n for u, n in found.items()})
            if label == 1:
                counts[4].update(found.keys())
    every = [u for u in counts[0].keys() | counts[1].keys()]
    for i in range(0, len(every), 10_000):
        part = every[i : i + 10_000]
        columns = [pa.array(part), *(pa.array([c[u] for u in part], pa.int64()) for c in counts)]
        yield pa.record_batch(columns, ["unit", *COUNTS])


class Model(NamedTuple):
    """Unit scores, the extreme-value law of harmless text, and the final curve."""

    scores: dict[str, float]
    decay: float
    rate: float
    slope: float
    middle: float

    def word_score(self, word: str) -> float:
        """The highest score of the letter runs in ``word``; the most specific unit counts."""
        best = 0.0
        for letters in LETTERS.findall(word.lower()):
            best = max(best, next((self.scores[u] for u in units(letters) if u in self.scores), 0.0))
        return best

    def excess(self, segment: Segment, words: int) -> float:
        """By how much a segment passes what harmless text of that length reaches."""
        return self.decay * segment.score - math.log1p(self.rate * words)

    def score(self, segments: list[Segment], words: int) -> float:
        """The probability that a text with these segments is toxic."""
        evidence = sum(max(0.0, self.excess(s, words)) for s in segments)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * (evidence - self.middle)))))


def scan_texts(texts: pa.Array, model: Model) -> Iterator[tuple[list[Segment], int]]:
    """The segments and the number of words of every text."""
    words = batch_words(texts)
    scores = np.array([model.word_score(w) for w in words.distinct] or [0.0])
    hits = np.flatnonzero(scores[words.codes] > 0) if len(words.codes) else np.zeros(0, np.int64)
    cuts = np.searchsorted(hits, words.offsets)
    for i, (a, b) in enumerate(zip(words.offsets, words.offsets[1:], strict=False)):
        own = hits[cuts[i] : cuts[i + 1]]
        yield best_segments((own - a).tolist(), scores[words.codes[own]].tolist()), int(b - a)


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve, by Newton's method with a weak pull to 1 and 1."""
    x = np.stack([np.minimum(evidence, 20.0), np.ones(len(evidence))], 1)
    w, pull = np.array([1.0, -1.0]), np.array([1.0, -1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - toxic) + 0.5 * (w - pull)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2), gradient)
        w = w - step / max(1.0, np.abs(step).max())  # short steps, as classes may be separable
        if np.abs(step).max() < 1e-6:
            break
    slope = max(w[0], 0.05)
    return slope, -w[1] / slope


def fit(docs: DataFrame, labels: DataFrame, usable: Column, most: int = SAMPLE_ROWS) -> Model:
    """Learn from at most ``most`` labelled documents (column ``toxic``, 1 or 0).

    Without a toxic example nothing stands out, and every text scores alike.
    """
    root = work_dir(docs.sparkSession, "toxicity")
    sample = materialize(labelled_sample(docs, labels, "toxic", usable, most), f"{root}/sample")
    counts = sample.mapInArrow(_unit_counts, ", ".join(["unit string", *(f"{c} long" for c in COUNTS)]))
    counts = materialize(counts.groupBy("unit").agg(*(F.sum(c).alias(c) for c in COUNTS)), f"{root}/counts")
    totals = counts.where("unit = ''").first()
    n0, n1 = (totals.clean, totals.toxic) if totals else (0, 0)
    if not n0 or not n1:
        return Model({}, 1.0, 0.0, 1.0, 1.0)

    prior = (F.col("clean") + F.col("toxic")) * (PRIOR_WORDS / (n0 + n1)) + LEAST_PRIOR
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(a / (n1 + PRIOR_WORDS - a)) - F.log(b / (n0 + PRIOR_WORDS - b))
    spread = (F.col("toxic_squares") + prior) / (a * a) + (F.col("clean_squares") + prior) / (b * b)
    judged = counts.where((F.col("unit") != "") & (F.col("docs") >= LEAST_DOCS)).select(
        "unit", "clean", odds.alias("odds"), F.sqrt(spread).alias("error")
    ).withColumns({"z": F.col("odds") / F.col("error"), "score": F.col("odds") - F.col("error")})
    kept = judged.where((F.col("z") >= LEAST_Z) & (F.col("score") >= LEAST_SCORE)).orderBy(F.desc("z"), "unit").limit(MOST_UNITS).collect()
    scores = {r.unit: r.score for r in kept}

    # The decay solves sum(chance * exp(decay * score)) = 1 over harmless words.
    chances = np.array([(r.clean + 0.01) / n0 for r in kept])
    values = np.array([r.score for r in kept])
    low, high = 0.0, 3.0
    for _ in range(60):
        middle = (low + high) / 2
        total = (chances * np.exp(middle * values)).sum() + max(0.0, 1 - chances.sum()) * math.exp(middle * STEP)
        low, high = (middle, high) if total < 1 else (low, middle)
    model = Model(scores, max(low, 0.1), float(chances.sum()), 1.0, 1.0)

    def evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [sum(max(0.0, model.excess(s, n)) for s in segments) for segments, n in scan_texts(batch.column("text"), model)]
            yield pa.record_batch([pa.array(found, pa.float64()), batch.column("label")], ["evidence", "label"])

    rows = sample.mapInArrow(evidence, "evidence double, label int").collect()  # bounded by the sample
    slope, middle = _fit_curve(np.array([r.evidence for r in rows]), np.array([float(r.label == 1) for r in rows]))
    return model._replace(slope=slope, middle=middle)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``toxicity``: ``score`` and ``passages``.

    ``row`` holds all columns of ``docs``, whatever their names.  ``score`` is
    the probability that the text is toxic; ``passages`` lists the significant
    segments as first word, last word and excess over harmless text.  A null
    or empty text has no passage and the lowest score.
    """

    def scores(text: pa.Array) -> pa.Array:
        out = []
        for batch in slices([pa.record_batch([text], ["text"])]):
            for segments, n in scan_texts(batch.column("text"), model):
                passages = [{"first": s.first, "last": s.last, "excess": e} for s in segments if (e := model.excess(s, n)) > 0]
                out.append({"score": model.score(segments, n), "passages": passages})
        passage = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("excess", pa.float64())])
        return pa.array(out, pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))]))

    kind = "struct<score double, passages array<struct<first long, last long, excess double>>>"
    return docs.select(F.struct("*").alias("row")).select("row", F.arrow_udf(scores, kind)("row.text").alias("toxicity"))
