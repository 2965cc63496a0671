"""Source mixing, spelling variants and hard negatives against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import hard_negatives, mixing, spelling


def shares(sizes: list[int], weights: tuple[int, ...], total: float, most: float) -> list[float]:
    """Deal ``total`` by weight again and again, until no source is above its limit."""
    full: set[int] = set()
    while True:
        rest = total - sum(most * sizes[i] for i in full)
        weight = sum(weights[i % len(weights)] for i in range(len(sizes)) if i not in full)
        out = [most * s if i in full else rest * weights[i % len(weights)] / weight for i, s in enumerate(sizes)]
        above = {i for i, s in enumerate(sizes) if i not in full and out[i] > most * s}
        if not above:
            return out
        full |= above


@pytest.mark.parametrize("share", [0.4, 1.5, 2.0, 3.0])
def test_mix_meets_its_targets(spark, share):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "b", "é", "Z", None]), rng.choice([0, 1, 7, 7, 7, 90, None])) for i in range(900)]
    rows += [(900, "only nothing", 0), (None, "b", 5), rows[0], rows[0], (901, "", 40)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, size long, row string, copies int")
    found = mixing.copies_in_mix(docs, (5, 2, 1), share, 2.0).collect()
    assert sorted(map(str, (tuple(r.row) for r in found))) == sorted(str((*r, "x", 1)) for r in rows)

    sizes: Counter = Counter()
    for _, source, size in rows:
        sizes[source] += size or 0
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    total = min(share, 2.0) * sum(sizes.values())
    wanted = dict(zip(order, shares([sizes[s] for s in order], (5, 2, 1), total, 2.0)))
    taken: Counter = Counter()
    for r in found:
        assert r.source_size == sizes[r.row.source] and r.target == pytest.approx(wanted[r.row.source])
        assert 0 <= r.copies <= 2 and r.size == (r.row.size or 0)
        taken[r.row.source] += r.copies * r.size
    assert all(abs(taken[s] - wanted[s]) <= 91 for s in order)
    again = mixing.copies_in_mix(docs.repartition(5), (5, 2, 1), share, 2.0).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_mix_repeats_rows_and_takes_empty_tables(spark, docs, no_docs):
    sized = docs.withColumn("size", mixing.word_count("text")).withColumn("source", F.lit("s"))
    assert mixing.mix(sized, (1,), share=2.0).count() == 2 * docs.count()
    assert mixing.mix(sized, (1,), share=2.0).columns == sized.columns
    assert mixing.mix(no_docs.withColumn("size", F.lit(1)).withColumn("source", F.lit("s")), (1,)).count() == 0


def test_word_count(spark):
    texts = {None: 0, "": 0, " \t\n": 0, "a": 1, " a\x0bb\xa0c d  e": 3}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mixing.word_count("text").alias("n"))
    assert {r.text: r.n for r in rows.collect()} == texts


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_by_hand(texts: list[str | None], min_length: int, min_count: int, times: float) -> dict:
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    known = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in known if one_edit_apart(w, v)] for w in known}
    best = {w: min(vs, key=lambda v: (-known[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if known[v] >= times * known[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), known[w], len(near[w]), known.get(form.get(w))) for w in known}


def found_variants(docs, *options) -> dict:
    rows = spelling.spelling_variants(spelling.word_runs(docs), *options).collect()
    out = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("classes", [3, 5])
def test_spelling_variants_of_random_words(spark, monkeypatch, classes):
    monkeypatch.setattr(spelling, "CLASSES", classes)
    rng = random.Random(classes)
    words = ["".join(rng.choice("abyéÀÿ×z") for _ in range(rng.choice([2, 3, 4, 5, 6]))) for _ in range(700)]
    # invented words: capitals, a chain of ever more frequent forms, and very long runs
    words += ["Éclair"] * 9 + ["ÉCLAIRS"] * 4 + ["écLAIR"] * 2 + ["chaine"] * 2 + ["chained"] * 4 + ["chainer"] * 8 + ["chaiter"] * 16
    words += ["a" * 70_000] * 2 + ["a" * 70_001] * 5 + ["ab" * 3000] * 2 + ["ab" * 2999 + "cb"]
    rng.shuffle(words)
    texts = [" ,"[i % 2].join(words[i::40]) for i in range(40)] + [None, "", "12 ŝ 34", "don't"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    for options in ((2, 1, 2.0), (3, 2, 1.2)):
        assert found_variants(docs, *options) == variants_by_hand(texts, *options)
    assert found_variants(docs.where("false")) == {}
    with pytest.raises(ValueError):
        spelling.spelling_variants(spelling.word_runs(docs), times=1)


def test_spelling_variants_of_odd_texts(docs, rows):
    assert found_variants(docs, 2, 1, 2.0) == variants_by_hand([t for _, t in rows], 2, 1, 2.0)


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 3, 7), (70, 65, 33), (129, 40, 64)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(1)
    m, k, n = shape
    for most in (200, 2**28):
        a, b = rng.integers(-most, most, (m, k)), rng.integers(-most, most, (k, n))
        assert (hard_negatives.strassen(a, b, leaf=4) == a @ b).all()


def negatives_by_hand(rows: list, positives: int, negatives: int) -> list[tuple]:
    whole = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            whole[i] = min(whole.get(i, (label, vector)), (label, vector))
    ints = {i: [int(np.floor(256 * x)) for x in v] for i, (_, v) in whole.items()}
    out = []
    for a in (i for i in whole if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(ints[a], ints[i])) for i in whole}
        order = sorted(whole, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and whole[i][0] == whole[a][0]][:positives]:
            allowed = [i for i in order if whole[i][0] != whole[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, k, i, score[p], score[i]) for k, i in enumerate(allowed[:negatives], 1)]
    return sorted(out)


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    rng = random.Random(8)
    vectors = [[rng.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(6)] for _ in range(400)]
    rows = [(i, v, rng.choice([0, 0, 0, 1, 2])) for i, v in enumerate(vectors)]
    # rows that take no part, repeated ids, short and equal vectors
    rows += [(None, vectors[0], 1), (500, None, 1), (510, vectors[1], None), (520, [None, 1.0], 1), (530, [float("nan")], 0)]
    rows += [(540, [float("inf")], 0), (10, vectors[3], 2), rows[20], (-10, vectors[5][:3], 0), (550, [], 1), (560, vectors[20], 9)]
    rows += [(600 + i, vectors[7], 0) for i in range(60)]
    schema = "vec_id long, embedding array<float>, label int, id int, vector string"
    exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], l) for i, v, l in rows]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], schema)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 64)
    known = hard_negatives.labelled_vectors(table)
    found = hard_negatives.hard_negatives(known, F.col("id") % 10 == 0, positives=4, negatives=3)
    assert sorted(tuple(r) for r in found.collect()) == negatives_by_hand(exact, 4, 3)
    assert hard_negatives.hard_negatives(known.where("false"), F.col("id") % 10 == 0).count() == 0
