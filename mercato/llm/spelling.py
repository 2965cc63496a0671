"""Grouping spelling variants of words by blocked Gram matrices.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  A word's form is its most frequent near word, if that one is clearly
more frequent; following forms leads to the root that a group of variants shares.

Near words are found by their letter counts.  One edit changes at most two counts
by one, so the squared distance of the count vectors is at most two, and lengths
differ by at most one.  Letters are dealt into a few classes, and words of equal
length and equal number of letters per class make a block; a near word then lies in
the same block or in one of a few neighbouring blocks.  Each task takes a block and
its neighbours, computes all inner products of their count vectors tile by tile (a
Gram matrix), keeps the pairs within distance two, and checks those letter by
letter.  Words are distinct, so frequent words make no block larger.

Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF.  Null and
empty texts have none.  Of forms equally frequent the first by code point is taken.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import materialize, work_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CLASSES = 5
ACCENTED = 0xC0
COLUMNS = 26 + 64  # a-z and U+00C0 to U+00FF
TILE = 1024, 4096
PAIR_BYTES = 16 << 20
WORDS_PER_TASK = 10_000

MEMBER, SAME_LENGTH, LONGER = 0, 1, 2
NEAR_SCHEMA = "word string, near string, near_n long"


def word_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every word of every text in lower case (A-Z only): ``doc_id, word``."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """Distinct words of enough letters that occur often enough, with their count ``n``."""
    long_enough = words.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _class_sizes(word: Column) -> list[Column]:
    """Number of letters per class; letters are dealt to the classes in turn."""
    letters = LOWER + "".join(map(chr, range(ACCENTED, ACCENTED + 64)))
    return [F.length(word) - F.length(F.translate(word, letters[c::CLASSES], "")) for c in range(CLASSES)]


def blocks(words: DataFrame) -> DataFrame:
    """Every word in its own block and as a guest in the neighbouring ones.

    A block is the array of its class sizes.  Of two neighbours of equal length,
    only words of the one that moved a letter to an earlier class visit the other, so that
    pairs are met once.  Words visit the blocks that are one letter shorter.
    """
    own = [F.col("sizes")[c] for c in range(CLASSES)]

    def shifted(change: dict[int, int]) -> Column:
        return F.array(*[own[c] + change.get(c, 0) for c in range(CLASSES)])

    places = [(MEMBER, F.col("sizes"))]
    places += [(SAME_LENGTH, shifted({a: -1, b: 1})) for a, b in combinations(range(CLASSES), 2)]
    places += [(LONGER, shifted({c: -1})) for c in range(CLASSES)]
    structs = [F.struct(F.lit(role).alias("role"), block.alias("block")) for role, block in places]
    sized = words.select("word", "n", F.array(*_class_sizes(F.col("word"))).alias("sizes"))
    placed = sized.select("word", "n", F.inline(F.array(*structs)))
    return placed.where(~F.exists("block", lambda size: size < 0))


def _letters(words: pa.Array) -> np.ndarray:
    """Letters of words of equal length as numbers below ``COLUMNS``, one row a word.

    In UTF-8, a-z take one byte, and U+00C0 to U+00FF the byte C3 and one that counts up from 80.
    """
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    data = data[data != 0xC3]
    return np.where(data < 0x80, data - ord("a"), data - 0x80 + 26).astype(np.int16).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Letter counts, one row a word; exact in the chosen float type."""
    cells = letters + np.arange(0, len(letters) * COLUMNS, COLUMNS)[:, None]
    counts = np.bincount(cells.ravel(), minlength=len(letters) * COLUMNS).reshape(-1, COLUMNS)
    return counts.astype(np.float32 if letters.shape[1] < 2048 else np.float64)


def close_pairs(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of count vectors at a squared distance of at most two.

    The distance is ``|x|^2 + |y|^2 - 2xy``; the norms ride along as two more columns, so
    that each product of two tiles says at once how far within the limit its pairs are.
    """
    def with_norms(x: np.ndarray, first: bool) -> np.ndarray:
        half = (x * x).sum(axis=1, keepdims=True) / 2
        one = np.ones_like(half)
        return np.hstack([x, *((one, 1 - half) if first else (-half, one))])

    x, y = with_norms(left, True), with_norms(right, False)
    for i in range(0, len(x), TILE[0]):
        for j in range(0, len(y), TILE[1]):
            a, b = np.nonzero(x[i : i + TILE[0]] @ y[j : j + TILE[1]].T >= 0)
            if len(a):
                yield a + i, b + j


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one replaced or inserted letter."""
    width = short.shape[1]
    if width == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    head = np.cumprod(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= width


def _near_in_block(table: pa.Table) -> pa.Table:
    """All near pairs between a block's members and between them and its guests, both ways round."""
    role = table.column("role").to_numpy()
    rows = [np.flatnonzero(role == r) for r in (MEMBER, SAME_LENGTH, LONGER)]
    if not len(rows[MEMBER]):
        return table.slice(0, 0).select(["word", "word", "n"]).rename_columns(["word", "near", "near_n"])
    words, n = table.column("word").combine_chunks(), table.column("n").to_numpy()
    letters = [_letters(words.take(pa.array(r))) if len(r) else None for r in rows]
    members = letter_counts(letters[MEMBER])
    step = max(1, PAIR_BYTES // (8 * letters[MEMBER].shape[1]))
    found = [np.empty((2, 0), np.int64)]
    for r, theirs in enumerate(letters):
        if theirs is None:
            continue
        for a, b in close_pairs(members, members if r == MEMBER else letter_counts(theirs)):
            if r == MEMBER:
                once = a < b
                a, b = a[once], b[once]
            for i in range(0, len(a), step):
                x, y = a[i : i + step], b[i : i + step]
                near = one_edit(letters[MEMBER][x], theirs[y])
                found.append(np.stack([rows[MEMBER][x[near]], rows[r][y[near]]]))
    a, b = np.concatenate(found, axis=1)
    one, other = np.concatenate([a, b]), np.concatenate([b, a])
    return pa.table({"word": words.take(pa.array(one)), "near": words.take(pa.array(other)), "near_n": n[other]})


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words, both ways round: ``word, near, near_n``.

    The number of tasks follows the number of words, since the blocks are small but
    need much computing.
    """
    tasks = words.count() // WORDS_PER_TASK + 1
    return blocks(words).repartition(tasks, "block").groupBy("block").applyInArrow(_near_in_block, NEAR_SCHEMA)


def roots(forms: DataFrame) -> DataFrame:
    """The last word that following ``form`` from ``word`` leads to: ``word, root``.

    Each round lets every word jump to where its present goal leads, which doubles
    the steps taken.  Forms are ever more frequent, so the chains are short.
    """
    folder = work_dir(forms.sparkSession, "spelling")
    step = materialize(forms.select("word", F.col("form").alias("root")), f"{folder}/roots=0")
    for i in range(1, 64):
        onward = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = step.join(onward, "root", "left")
        moved = materialize(
            joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            f"{folder}/roots={i}",
        )
        step = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return step


def spelling_variants(
    words: DataFrame, min_length: int = 5, min_count: int = 3, times: float = 2.0
) -> DataFrame:
    """Lead every word of the vocabulary back to the word it is a variant of.

    ``words`` has one row per occurrence (see ``word_runs``).  A word's form is its most
    frequent near word, if that one occurs at least ``times`` as often.  Returns
    ``word, form, root, n, n_near, form_n``; without a form, ``form`` and ``form_n`` are
    null and ``root`` is the word itself.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants: times must exceed 1")
    folder = work_dir(words.sparkSession, "spelling")
    known = materialize(vocabulary(words, min_length, min_count), f"{folder}/vocabulary")
    best = near_words(known).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    clear = -F.col("best.less") >= F.col("n") * F.lit(float(times))
    formed = materialize(
        known.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(clear, F.col("best.near")).alias("form"), F.when(clear, -F.col("best.less")).alias("form_n"),
        ),
        f"{folder}/forms",
    )
    ends = roots(formed.where("form is not null"))
    return formed.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
