"""Exact and near duplicates, repeated lines and passages, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
import pyarrow as pa
import xxhash

from mercato.llm import exact_dedup, line_dedup, simhash, substring_dedup
from mercato.llm.suffix_runs import encode_run, merge_runs
from tests.llm.conftest import WHITE_SPACE

LOWER = {i: i + 32 for i in range(65, 91)}


def test_exact_duplicates(docs, rows, no_docs):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i or 0, i))
    expected = Counter()
    for content, members in groups.items():
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected.update((m[3], min(members)[3], len(members), digest) for m in members)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.content_sha256) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_the_ids_of_one_text_are_split_over_records(monkeypatch):
    monkeypatch.setattr(exact_dedup, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    monkeypatch.setattr(exact_dedup, "FOLDED_BYTES", 100_000)
    batches = [
        pa.record_batch([pa.array(range(k, k + 1000)), pa.nulls(1000, pa.binary()), pa.array([0] * 1000)], ["doc_id", "text", "chars"])
        for k in range(0, 20_000, 1000)
    ]
    sizes = pa.Table.from_batches(list(exact_dedup.fold_copies(iter(batches)))).column("size").to_pylist()
    assert sum(sizes) == 20_000 and max(sizes) <= 4000


def test_contents_that_do_not_fit_are_partitioned():
    contents = [str(k % 700).encode() * 9 for k in range(2000)]
    batch = pa.record_batch(
        [pa.array(range(2000)), pa.array([xxhash.xxh64_intdigest(c) >> 1 for c in contents]), pa.array(contents, pa.binary()), *[pa.array([1] * 2000)] * 2, pa.array(range(2000))],
        ["record", "hash", "content", "size", "best_chars", "best_id"],
    )
    out = pa.Table.from_batches(list(exact_dedup.group_contents(iter([batch]), table_bytes=5000))).to_pylist()
    assert len(out) == 2000
    assert all(r["keep_id"] == r["record"] % 700 and r["group_size"] == len(range(r["keep_id"], 2000, 700)) for r in out)


def kept_lines(rows, min_docs: int) -> Counter:
    def key(line: str) -> str:
        return line.strip(WHITE_SPACE).translate(LOWER)

    found = Counter(k for text in {(i, t or "") for i, t in rows} for k in {key(x) for x in text[1].split("\n")})
    out = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or found[key(x)] < min_docs]
        out[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return out


def test_repeated_lines(docs, rows, no_docs):
    for min_docs in (2, 10):
        cleaned = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs, min_docs)).collect()
        found = Counter((r.row.doc_id, r.kept.text or "", r.kept.n_lines, r.kept.n_dropped) for r in cleaned)
        assert found == kept_lines(rows, min_docs)
    assert set(cleaned[0].row.asDict()) == set(docs.columns)
    assert line_dedup.drop_lines(no_docs, line_dedup.keep_bitmaps(no_docs, 2)).count() == 0


def test_first_occurrence_of_a_line_can_stay(spark):
    docs = spark.createDataFrame([(i, f"common\nown {i}\ncommon") for i in range(60)], "doc_id long, text string")
    cleaned = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs, 2, keep_first=True))
    texts = {r.row.doc_id: r.kept.text for r in cleaned.collect()}
    assert texts == {0: "common\nown 0"} | {i: f"own {i}" for i in range(1, 60)}


def simple_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, rows, no_docs):
    prints = [simple_fingerprint(t or "") for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                old = group[a]
                group = [group[b] if g == old else g for g in group]
    first = {g: min((i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, f"{p:016x}", first[g]) for (i, _), p, g in zip(rows, prints, group, strict=True))
    for crowd in (simhash.CROWD, 1):
        assert Counter(tuple(r) for r in simhash.near_duplicates(docs, 3, 2, crowd).collect()) == expected
    assert simhash.near_duplicates(no_docs, 3, 2).count() == 0


def test_parts_cover_every_pair_within_the_distance():
    rng = random.Random(2)
    for n in (10, 10**6, 10**10):
        ones = np.array([rng.randrange(n // 3, n) for _ in range(64)], float)
        parts = simhash.plan_parts(ones, np.outer(ones, ones) / n, n, 2)
        for _ in range(300):
            flipped = {rng.randrange(64) for _ in range(2)}
            assert any(len(flipped & set(p.bits)) <= p.allowed for p in parts)


def simple_repeats(rows) -> Counter:
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[k : k + 200] for t in texts for k in range(len(t) - 199))
    out = Counter()
    for (i, _), text in zip(rows, texts, strict=True):
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        out[i, len(text), bytes(c for c, g in zip(text, gone, strict=True) if not g), sum(gone), len(re.findall(b"\1+", bytes(gone)))] += 1
    return out


# Texts made up for the test: stretches that repeat with a short period, alone, within and across texts.
PERIODIC = [
    "-" * 5000, "x" + "-" * 230 + "y", "-" * 200, "-" * 199, "-" * 201, "ab" * 700 + "c", "b" + "ab" * 110, "é" * 400,
    "start " + "0, " * 90 + "0," + "1, " * 80 + " end", "0, " * 67, "1, " * 68, "z" * 250 + "-" * 250 + "z" * 250,
    "".join(map(chr, range(33, 120))) * 5, "".join(map(chr, range(33, 120))) * 3, "=" * 263, "=" * 264 + "~" * 136,
]


def test_repeated_passages(spark, docs, rows, no_docs, monkeypatch):
    more = [(100_000 + i, t) for i, t in enumerate(PERIODIC)]
    expected = simple_repeats([*rows, *more])
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    for crowd in (substring_dedup.CROWD, 1):
        monkeypatch.setattr(substring_dedup, "CROWD", crowd)
        found = substring_dedup.remove_repeats(table).collect()
        assert Counter((r.doc_id, r.n_bytes, bytes(r.kept.bytes), r.kept.n_removed, r.kept.n_spans) for r in found) == expected
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_each_periodic_text_alone(spark):
    for i, text in enumerate(PERIODIC):
        found = substring_dedup.remove_repeats(spark.createDataFrame([(i, text)], "doc_id long, text string")).first()
        assert Counter([(i, found.n_bytes, bytes(found.kept.bytes), found.kept.n_removed, found.kept.n_spans)]) == simple_repeats([(i, text)])


@pytest.mark.parametrize("pattern", [b"a", b"ab", b"0, ", b"-" * 63 + b"+"])
def test_long_repetitive_texts_have_few_anchors(pattern):
    (grams, *_), known = substring_dedup.anchors(pattern * (8_000_000 // len(pattern)))
    assert len(grams) < 3000
    assert sum(last - first for first, last in known) > 7_990_000


def test_merging_runs_sorts_and_knows_common_prefixes():
    rng = random.Random(4)
    runs = [sorted((bytes(rng.choices(b"ab", k=rng.randrange(9))), b"%d" % r) for _ in range(rng.randrange(40))) for r in range(5)]
    merged = list(merge_runs([encode_run(r) for r in runs]))
    assert [m[1] for m in merged] == sorted(k for r in runs for k, _ in r)
    assert Counter(m[1:] for m in merged) == Counter(e for r in runs for e in r)
    for (_, a, _), (shared, b, _) in zip(merged, merged[1:], strict=False):
        assert a[:shared] == b[:shared] and (a[shared : shared + 1] != b[shared : shared + 1] or len(a) == len(b) == shared)
    assert list(merge_runs([])) == []
