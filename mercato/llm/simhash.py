"""Near-duplicates by SimHash, with a generalised pigeonhole search.

A text's fingerprint has 64 bits, each the majority vote of its word shingles'
hashes.  Two texts are near-duplicates when few bits differ.

The search splits the 64 bits into parts, and allows each part its own number
of differing bits.  With ``m`` parts and allowances that add up to
``distance - m + 1``, any two fingerprints within ``distance`` agree in some
part within its allowance (Qin et al., "GPH: Similarity Search in Hamming
Space").  Bits that go together are put into one part, and a dynamic programme
allots the allowances by the number of candidates each is expected to give.
Every fingerprint is then filed under its parts, also under the variants that
an allowance admits, and those that meet are compared in full.

Only distinct fingerprints take part, so copies cost nothing.  Where very many
meet in one place they are not compared in pairs: two fingerprints are within
two bits exactly if one bit flipped in each, or in neither, can make them
equal, so each is filed under its 65 such neighbours, and those that share one
are linked.  That way is exact too, and splits any crowd.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrow import slices
from mercato.operators.components import connected_components
from mercato.session import materialize, work_dir

BITS = 64
SEED = 42
CROWD = 512  # fingerprints in one place that are still compared in pairs
FILING_COST = 100  # of filing a fingerprint once, against comparing a pair
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text: XXH64 of every shingle of lower-cased words, bit by bit majority.

    A text of fewer words is one shingle; one without words gives 0.
    """
    words = text.lower().split()  # on bytes: A-Z, ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), SHINGLES_AT_ONCE):
        part = zip(starts[i:], ends[i : i + SHINGLES_AT_ONCE], strict=False)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in part], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << int(b) for b in np.flatnonzero(votes * 2 > len(ends)))


class Part(NamedTuple):
    """Bits of a fingerprint that are matched together, with at most ``allowed`` differing."""

    bits: tuple[int, ...]
    allowed: int


def group_bits(ones: np.ndarray, together: np.ndarray, n: int, parts: int) -> list[tuple[int, ...]]:
    """Split the bits into parts of equal size, each holding bits that go together.

    ``ones`` counts the set bits and ``together`` the pairs of set bits among
    ``n`` fingerprints.  Each part starts with the bit most tied to the others
    and takes, one by one, the free bit most tied to those it holds.
    """
    share = ones / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tie = np.abs((together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(tie, 0)
    free, out = set(range(BITS)), []
    for k in range(parts, 0, -1):
        rest = sorted(free)
        own = [max(rest, key=lambda b: tie[b, rest].sum())]
        free.remove(own[0])
        while len(own) < round(len(rest) / k):
            own.append(max(sorted(free), key=lambda b: tie[b, own].sum()))
            free.remove(own[-1])
        out.append(tuple(sorted(own)))
    return out


def variants(width: int, allowed: int) -> list[int]:
    """Masks that flip up to ``allowed`` of ``width`` bits."""
    return [sum(1 << b for b in c) for k in range(allowed + 1) for c in itertools.combinations(range(width), k)]


def allot(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """The cheapest allowance per part with the given sum; -1 leaves a part out.

    Dynamic programme over parts and the sum so far.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for so_far, (price, chosen) in best.items():
            for allowed, extra in cost.items():
                if so_far + allowed not in step or price + extra < step[so_far + allowed][0]:
                    step[so_far + allowed] = (price + extra, [*chosen, allowed])
        best = step
    return best[total]


def plan_parts(ones: np.ndarray, together: np.ndarray, n: int, distance: int) -> list[Part]:
    """Parts and allowances expected to cost least for ``n`` fingerprints.

    A part's cost is what it files (one row per variant and fingerprint) and
    the pairs expected to meet there, from each bit's chance to differ.
    """
    share = ones / max(n, 1)
    differ = np.clip(2 * share * (1 - share), 0.02, 0.5)
    options = []
    for count in range(1, distance + 3):
        groups = group_bits(ones, together, n, count)
        costs = []
        for group in groups:
            chance = np.zeros(distance + 1)  # of 0, 1, ... differing bits in this part
            chance[0] = 1
            for b in group:
                chance[1:] = chance[1:] * (1 - differ[b]) + chance[:-1] * differ[b]
                chance[0] *= 1 - differ[b]
            costs.append({-1: 0.0} | {
                e: FILING_COST * n * len(variants(len(group), e)) + float(n) * n / 2 * chance[: e + 1].sum()
                for e in range(distance + 1)
            })
        price, allowed = allot(costs, distance - count + 1)
        options.append((price, [Part(g, a) for g, a in zip(groups, allowed, strict=True) if a >= 0]))
    return min(options, key=lambda x: x[0])[1]


def _fingerprints(shingle_words: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [fingerprint(t or b"", shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.array(prints, np.uint64).astype(np.int64))], ["doc_id", "print"])

    return rows


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The fingerprint of every row: ``doc_id, print`` (as a signed 64-bit integer)."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(_fingerprints(shingle_words), "doc_id long, print long")


def _bit_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of fingerprints, set bits and pairs of set bits of a partition, one row per bit."""
    n, together = 0, np.zeros((BITS, BITS))
    for batch in batches:
        prints = batch.column("print").to_numpy()
        bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        n += len(bits)
        together += bits.T @ bits
    yield pa.record_batch(
        [pa.array(np.full(BITS * BITS, n, np.int64)), pa.array(np.arange(BITS * BITS)), pa.array(together.ravel().astype(np.int64))], ["n", "cell", "both"]
    )


def _compact(value: np.ndarray, bits: tuple[int, ...]) -> np.ndarray:
    """The chosen bits of each value, moved together."""
    out = np.zeros(len(value), np.uint64)
    for i, b in enumerate(bits):
        out |= ((value >> np.uint64(b)) & np.uint64(1)) << np.uint64(i)
    return out


def _file_under(parts: list[Part]):
    """A function that files fingerprints under the variants of their parts."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("print").to_numpy()
            for k, (bits, allowed) in enumerate(parts):
                own = _compact(prints.view(np.uint64), bits)
                for mask in variants(len(bits), allowed):
                    place = (own ^ np.uint64(mask)).astype(np.int64)
                    yield pa.record_batch(
                        [pa.array(np.full(len(own), k, np.int32)), pa.array(place), pa.array(prints)], ["part", "place", "print"]
                    )

    return rows


def _links(distance: int):
    """A function that compares the fingerprints of each place; rows come sorted by place."""

    def compare(prints: list[int]) -> list[tuple[int, int]]:
        values = np.array(prints, np.int64)
        found, group = [], np.arange(len(values))
        for i in range(len(values) - 1):
            near = np.bitwise_count((values[i + 1 :] ^ values[i]).view(np.uint64)) <= distance
            for j in np.flatnonzero(near) + i + 1:
                if group[i] != group[j]:  # one link between groups holds them together
                    group[group == group[j]] = group[i]
                    found.append((prints[i], prints[j]))
        return found

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, []
        for batch in batches:
            out = []
            for *at, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != place:
                    out += compare(held)
                    place, held = at, []
                held.append(value)
            if out:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["a", "b"])
        if out := compare(held):
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["a", "b"])

    return rows


def near_links(prints: DataFrame, distance: int, root: str, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``distance`` bits, directly or in steps.

    ``prints`` holds distinct values in ``print``.  Crowded places take their
    own way only for a distance of 2; for others they are compared in pairs.
    """
    sums = prints.mapInArrow(_bit_sums, "n long, cell long, both long")
    cells = {r.cell: r for r in sums.groupBy("cell").agg(F.sum("n").alias("n"), F.sum("both").alias("both")).collect()}
    together = np.array([cells[i].both if cells else 0 for i in range(BITS * BITS)], np.float64).reshape(BITS, BITS)
    parts = plan_parts(np.diag(together), together, cells[0].n if cells else 0, distance)

    key = ["part", "place"]
    filed = prints.mapInArrow(_file_under(parts), "part int, place long, print long")
    counts = materialize(filed.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), f"{root}/places")
    met = materialize(filed.join(counts, key), f"{root}/met")
    few = (F.col("n") <= crowd) | F.lit(distance != 2)
    pairs = met.where(few).select(*key, "print").repartition(*key).sortWithinPartitions(*key)
    links = pairs.mapInArrow(_links(distance), "a long, b long")

    flips = [0, *(1 << b for b in range(BITS - 1)), -(1 << BITS - 1)]
    near = met.where(~few).select("print").distinct().select(
        "print", F.explode(F.array(*[F.col("print").bitwiseXOR(F.lit(f).cast("long")) for f in flips])).alias("near")
    )
    shared = near.groupBy("near").agg(F.min("print").alias("a"), F.collect_list("print").alias("all"))
    return links.unionByName(shared.select("a", F.explode("all").alias("b")).where("a != b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int, distance: int, crowd: int = CROWD) -> DataFrame:
    """The group of near-duplicates of every document: ``doc_id, fingerprint, component_id``.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links,
    the document's own included.  Null and empty texts, and those of white
    space, have the fingerprint zero and are linked like any other.  Every row
    gets its own row, repeated ones too; an id that is null is never a
    ``component_id`` unless the whole group has none.
    """
    root = work_dir(docs.sparkSession, "simhash")
    rows = materialize(fingerprints(docs, shingle_words), f"{root}/rows")
    distinct = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), f"{root}/distinct")
    links = materialize(near_links(distinct.select("print"), distance, root, crowd), f"{root}/links")
    if not links.isEmpty():
        ends = links.select(F.explode(F.array("a", "b")).alias("id"))
        groups = connected_components(ends, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        members = distinct.join(groups.select(F.col("id").alias("print"), "component"), "print", "left")
        members = materialize(members.withColumn("component", F.coalesce("component", "print")), f"{root}/members")
        firsts = members.groupBy("component").agg(F.min("first_id").alias("first_id"))
        distinct = materialize(members.select("print", "component").join(firsts, "component").select("print", "first_id"), f"{root}/groups")
    return rows.join(distinct, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("first_id").alias("component_id")
    )
