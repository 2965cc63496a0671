"""URL filter, benchmark leaks, toxicity, quality, and the pipeline's stages."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mercato.llm import jobs, quality, template_leaks, toxicity, url_filter
from tests.llm.conftest import invented_text


def test_url_rules_and_terms(spark):
    cases = {
        "https://a.EXAMPLE.org/es/4?x#y": ("a.example.org", "/es/4", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/casino": ("x.com", "/de/casino", "com/de/", "block"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://casino-win.net/1": ("casino-win.net", "/1", None, "block"),
        "http://free-bets.net/1": ("free-bets.net", "/1", None, "block"),
        "http://free.net/free": ("free.net", "/free", None, "allow"),
        "http://sussex.net/adults#porn": ("sussex.net", "/adults", None, "allow"),
        "http://x.net/search?q=porn#a": ("x.net", "/search", None, "block"),
        "http://freeporn.net/": ("freeporn.net", "/", None, "block"),
        "http://winfree2.net/": ("winfree2.net", "/", None, "allow"),
        "no scheme/porn": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, host string")
    found = url_filter.judge_urls(pages, jobs.URL_RULES).collect()
    assert {r.row.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases
    assert url_filter.judge_urls(pages.where("false"), jobs.URL_RULES).count() == 0


def test_terms_fill_whole_names(spark):
    strict, soft = ("ab", "b"), ("a", "aba", "cc")
    terms = [(t.upper(), True) for t in strict] + [(t, None) for t in soft] + [("b", False), (None, True), (" ", True)]
    assert url_filter.vocabulary(spark.createDataFrame(terms, "term string, strict boolean")) == (strict, soft)

    def splits(name: str) -> list[list[str]]:
        """All ways to write a name as a row of terms."""
        return [[t, *rest] for t in strict + soft if name.startswith(t) for rest in splits(name[len(t) :])] if name else [[]]

    rng = random.Random(4)
    automaton = url_filter._automaton(strict, soft)
    for _ in range(3000):
        text = "".join(rng.choices("abc1-./", [6, 6, 4, 1, 1, 1, 1], k=rng.randrange(14)))
        expected = {t for name in re.split(r"[-./]", text) for row in splits(name) for t in row}
        assert url_filter.term_hits(text, automaton) == (expected & set(strict), expected & set(soft)), text


# An invented question.
QUESTION = (
    "At noon Maria bought 12 apples at the market and gave 5 of them to her brother Tom. After that Maria paid "
    "3 dollars for a bag, and on the way home Tom ate 2 apples. How many apples does Maria have now?"
)


def test_benchmark_items_are_found_with_other_values(spark):
    changed = QUESTION.replace("Maria", "Olga").replace("Tom", "Ivan").replace("12", "30")
    mixed = changed.replace("that Olga", "that Petra").replace("does Olga", "does Rosa")
    docs = {1: f"Some words first. {QUESTION} And after.", 2: changed, 3: mixed, 4: QUESTION[:90], 5: None, 6: "", 7: QUESTION.upper()}
    table = spark.createDataFrame([(i, t, 1.0) for i, t in docs.items()], "doc_id long, text string, share double")
    items = spark.createDataFrame([(9, QUESTION), (9, QUESTION), (8, None), (7, "too short")], "item_id long, text string")
    found = template_leaks.benchmark_leaks(table, items).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(1, 9, False), (2, 9, True), (7, 9, False)}
    assert template_leaks.benchmark_leaks(table, items.where("false")).count() == 0
    assert template_leaks.benchmark_leaks(table.where("false"), items).count() == 0


def test_benchmark_items_whose_sentences_begin_with_names(spark):
    # Invented questions; in the second, names stand at sentence starts only.
    questions = {
        1: "Maria bought 12 apples at the market. Maria gave 5 apples to Tom. How many apples does Maria have?",
        2: "Maria bought 12 apples. Maria gave 5 away. Maria ate 2 more. How many apples are left in the end?",
    }
    changed = [(i, q.replace("Maria", "Olga").replace("12", "30")) for i, q in questions.items()]
    mixed = [(i + 10, q.replace("Maria", "Olga", 1).replace("Maria", "Rosa", 1)) for i, q in questions.items()]
    docs = spark.createDataFrame(changed + mixed, "doc_id long, text string")
    items = spark.createDataFrame(list(questions.items()), "item_id long, text string")
    found = template_leaks.benchmark_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(1, 1, True), (2, 2, True)}


def test_benchmark_items_are_found_after_a_text_of_the_same_template():
    changed = QUESTION.replace("Maria", "Olga").replace("Tom", "Ivan").replace("12", "30")
    mixed = changed.replace("that Olga", "that Petra").replace("does Olga", "does Rosa")
    items = template_leaks.Items([(9, QUESTION)])
    words = len(QUESTION.split())
    for between in ("", " Some other words. " * 40):
        start = words + len(between.split())
        for text, first in ((f"{mixed} {between} {changed}", start), (f"{changed} {between} {mixed}", 0), (f"{mixed} {between} {mixed}", None)):
            ((template, values),) = template_leaks.templates(pa.array([text]))
            found = [(hit[0], hit[2], hit[3]) for hit in items.search(template, values)]
            assert found == ([] if first is None else [(9, first, first + words - 1)])


def test_short_items_and_scripts_without_spaces(spark):
    # Invented items; 5 and 6 hold no letter or digit.
    items = {
        1: "Capital of France? Paris", 2: "Deep Thought", 3: "小明有12个苹果,吃了5个,还剩几个?", 4: "Mitochondria", 5: "?!", 6: "",
        7: "ประเทศไทยมีกี่จังหวัด",
    }
    docs = {
        1: "He asked: capital of France? PARIS, she said.", 2: "Capital of Spain? Paris", 3: "a deep thought", 4: "thought deep",
        5: "题目:小红有30个苹果,吃了8个,还剩几个?答案是22。", 6: "小明今天没有吃苹果,他去了学校。", 7: "Mitochondria and more", 8: "mitochondria.",
        9: "?! ...", 10: None, 11: "คำถาม ประเทศไทยมีกี่จังหวัด ครับ", 12: "of France? Paris",
    }
    found = template_leaks.benchmark_leaks(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 2), (5, 3), (8, 4), (11, 7)}
    assert {(r.first_word, r.last_word) for r in found if r.doc_id == 1} == {(2, 5)}


def test_benchmark_items_like_brute_force():
    """Plain words without names or numbers: every stretch of every text is tried."""
    rng = random.Random(5)
    size, share = template_leaks.WINDOW, template_leaks.LEAST_SHARE
    for _ in range(60):
        items = [[rng.choice("abcdefghij") for _ in range(rng.randrange(2, 16))] for _ in range(12)]
        texts = []
        for _ in range(25):
            words = [rng.choice("abcdefghij") for _ in range(rng.randrange(30))]
            planted = [w if rng.random() > 0.06 else "x" for w in rng.choice(items)]
            at = rng.randrange(len(words) + 1)
            texts.append(words[:at] + planted + words[at:])
        expected = set()
        for t, text in enumerate(texts):
            for i, item in enumerate(items):
                n = min(size, len(item))
                parts = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)}
                own = [tuple(text[k : k + n]) for k in range(len(text) - n + 1)]
                reach = len(item) * 5 // 4 + size + 1 if n == size else 1
                if any(len(parts & set(own[k : k + reach])) >= share * len(parts) for k in range(len(own))):
                    expected.add((t, i))
        block = template_leaks.Items([(i, " ".join(item)) for i, item in enumerate(items)])
        found = enumerate(template_leaks.templates(pa.array([" ".join(t) for t in texts])))
        assert {(t, hit[0]) for t, (template, values) in found for hit in block.search(template, values)} == expected


def test_segments_have_the_largest_sums():
    rng = random.Random(8)
    for _ in range(300):
        scores = [rng.choice([-1.0, -1.0, -1.0, 1.5, 2.5]) for _ in range(rng.randrange(1, 25))]
        places = [i for i, s in enumerate(scores) if s > 0]
        found = toxicity.best_segments(places, [scores[i] for i in places], -1.0)
        sums = [sum(scores[a : b + 1]) for a in range(len(scores)) for b in range(a, len(scores))]
        assert max((s.score for s in found), default=0.0) == pytest.approx(max(0.0, *sums))
        assert all(s.score == pytest.approx(sum(scores[s.first : s.last + 1])) for s in found)
        assert all(a.last < b.first for a, b in zip(found, found[1:], strict=False))


def test_passages_of_words_that_stood_earlier_are_found():
    # An invented text: two insults far apart, and a passage that repeats them.
    calm = "calm " * 400
    text = f"blockhead {calm} numskull {calm} blockhead numskull blockhead numskull {calm}"
    model = toxicity.Model({"blockhead$": 3.0, "numskull$": 3.0}, 1.0, 0.01, 1.0, 3.0)
    ((segments, words),) = toxicity.scan_texts(pa.array([text]), model)
    found = [(s.first, s.last) for s in segments if model.excess(s, words) > 3]
    assert found == [(802, 805)]
    assert model.score(segments, words) > 0.9


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented documents: toxic ones hold an insult, poor ones repeat a word in capitals."""
    rng = random.Random(6)
    rows = []
    for i in range(400):
        text, toxic, good = invented_text(rng, rng.randrange(30, 80)), i % 4 == 0, i % 3 > 0
        if toxic:
            text = f"{text} blockhead {invented_text(rng, 5)} Numskull! {text[::-1]}"
        rows.append((i, text if good else (text.upper() + " BUY!! " * 40), int(toxic), int(good)))
    rows += [(900, None, 1, 1), (901, "", 0, None), (902, "x", None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_learned_scores_hold_on_unseen_documents(labelled):
    labels = labelled.select("doc_id", "toxic", "quality")
    docs = labelled.select("doc_id", "text", F.lit(1).alias("toxicity"))
    seen = F.col("doc_id") % 2 == 0
    truth = {r.doc_id: r for r in labels.collect()}
    toxic = toxicity.score_texts(docs, toxicity.fit(docs, labels, seen)).collect()
    good = quality.score_texts(docs, quality.fit(docs, labels, seen)).collect()
    assert len(toxic) == len(good) == len(truth)
    for rows, score, label in ((toxic, lambda r: r.toxicity.score, "toxic"), (good, lambda r: r.quality, "quality")):
        assert all(0 <= score(r) <= 1 for r in rows)
        unseen = [r for r in rows if r.row.doc_id % 2 and r.row.doc_id < 900]
        right = sum((score(r) >= 0.5) == truth[r.row.doc_id][label] for r in unseen)
        assert right >= 0.95 * len(unseen)


def test_fitting_without_labels(labelled):
    none = labelled.select("doc_id", "toxic", "quality").where("false")
    docs = labelled.select("doc_id", "text")
    assert len({r.toxicity.score for r in toxicity.score_texts(docs, toxicity.fit(docs, none, F.lit(True))).collect()}) == 1
    assert {r.quality for r in quality.score_texts(docs, quality.fit(docs, none, F.lit(True))).collect()} == {0.5}


def test_isotonic_fit_never_falls():
    draw = np.random.default_rng(0)
    x = draw.normal(size=500)
    at, chances = quality.isotonic(x, (draw.normal(size=500) < x).astype(float))
    assert (np.diff(at) > 0).all() and (np.diff(chances) >= 0).all() and 0 < chances[0] < 0.2 and 0.8 < chances[-1] < 1


def test_pipeline_stages_keep_the_columns(spark, docs, small_dir):
    stage = docs
    for _, function in corpus_pipeline.STAGES[:-1]:
        stage = function(spark, stage, small_dir)
        assert stage.columns == docs.columns
    assert 0 < stage.count() < docs.count()
    assert os.path.isdir(small_dir) and corpus_pipeline.run(spark, small_dir).count() > 0


def test_pipeline_stages_tell_rows_apart_without_ids(spark, small_dir):
    item = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).where("text is not null").orderBy("item_id").first().text
    rng = random.Random(9)
    one, two, three = (invented_text(rng, 60) for _ in range(3))
    rows = [(None, one), (None, one), (4, one), (4, two), (4, three), (4, three), (None, item), (4, item), (None, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "row", 1) for i, t in rows], "doc_id long, text string, row string, key int")
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, small_dir)
    assert single.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in single.collect()) == sorted([(4, one), (4, two), (4, three), (4, item), (8, "")])
    clean = corpus_pipeline.drop_benchmark_documents(spark, docs, small_dir).collect()
    assert sorted(map(str, clean)) == sorted(map(str, docs.where(F.coalesce("text", F.lit("")) != item).collect()))


def test_pipeline_stages_take_an_empty_table(spark, docs, small_dir):
    for _, function in corpus_pipeline.STAGES:
        assert function(spark, docs.where("false"), small_dir).count() == 0
