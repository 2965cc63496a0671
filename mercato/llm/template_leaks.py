"""Benchmark items in documents, found even when their values were changed.

A text becomes a template: numbers, units and names turn into typed
placeholders, other words are lower-cased and lose their punctuation.  Windows
of five template words are joined by hash.  A document holds an item when, in
one stretch of it, at least four fifths of the item's windows occur.  The
values in the placeholders must then fit: whatever stands for one value of the
item must stand for it everywhere, so a question with new numbers is caught
and an unrelated text of the same shape is not.  An item too short for a window
is one whole, and counts only with the very same values.  Each character of a
script without spaces is a word.

The items are taken in blocks of bounded size, each joined to all documents in
one pass over their text, so neither side is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrow import slices
from mercato.llm.labels import batch_words

WINDOW = 5
LEAST_SHARE = 0.8
BLOCK_WORDS = 2_000_000  # template words of the items joined in one pass
NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds "
    "ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years dollar dollars cent cents euro euros percent degree degrees kmh mph watt watts volt volts".split()
)
NUMERAL = re.compile(r"[+-]?\d[\d.,:/]*").fullmatch
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
# Characters of scripts that set no space between words, with their marks (RE2 syntax).
SPACELESS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*)"
SENTENCE_END = re.compile(r"[.!?:]['\")\]]*$").search


class Word(NamedTuple):
    """A word as it stands in a template: its form at a sentence start or in one, and its value."""

    first: str
    inner: str
    value: str


def template_word(raw: str) -> Word:
    """The template form of a word between white space; empty when it has no letter or digit."""
    core = EDGES.sub("", raw)
    value = core.lower()
    if not core:
        return Word("", "", "")
    if NUMERAL(core):
        return Word(NUMBER, NUMBER, value)
    if value in UNITS:
        return Word(UNIT, UNIT, value)
    # A capital inside a sentence marks a name; text in capitals has none.
    name = core[0].isupper() and core[1:].islower()
    return Word(value, NAME if name else value, value)


class Template(NamedTuple):
    """A text's template words as hashes, in each form that differs, and the words' places in the text.

    The forms are the plain one, one with names replaced inside sentences, and
    one with names replaced everywhere.  The last takes any capitalised word at
    a sentence start for a name, as nothing there tells them apart.
    """

    forms: list[np.ndarray]
    at: np.ndarray
    exact: np.ndarray  # hashes of the words' values, nothing replaced


def _hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word) | 1


SLOTS = {_hash(kind): kind for kind in (NUMBER, UNIT, NAME)}


def window_hashes(words: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """One hash per window of ``size`` words."""
    out = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        part = words[k : k + len(out)]
        out = (out ^ (part + np.uint64(k))) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def templates(texts: pa.Array) -> Iterator[tuple[Template, list[str]]]:
    """The template of every text, with the batch's distinct values by word code."""
    words = batch_words(pc.replace_substring_regex(texts, SPACELESS, r" \1 "))
    forms = [template_word(w) for w in words.distinct]
    plain = np.array([_hash(f.first) if f.first else 0 for f in forms] or [0], np.uint64)
    inner = np.array([_hash(f.inner) if f.inner else 0 for f in forms] or [0], np.uint64)
    exact = np.array([_hash(f.value) for f in forms] or [0], np.uint64)
    ends = np.array([SENTENCE_END(w) is not None for w in words.distinct] or [False])
    values = [f.value for f in forms]
    for a, b in zip(words.offsets, words.offsets[1:], strict=False):
        codes = words.codes[a:b]
        starts = np.concatenate([[True], ends[codes[:-1]]]) if len(codes) else np.zeros(0, bool)
        named = np.where(starts, plain[codes], inner[codes])
        real = plain[codes] != 0
        forms: list[np.ndarray] = []
        for form in (plain[codes][real], named[real], inner[codes][real]):
            if not any((form == other).all() for other in forms):
                forms.append(form)
        yield Template(forms, codes[real], exact[codes[real]]), values


class Item(NamedTuple):
    """A benchmark item: its id, its template's words and their values, and its distinct windows."""

    item_id: int | None
    words: np.ndarray
    values: list[str]
    windows: int


class Items:
    """A block of items, with their windows by hash."""

    def __init__(self, rows: list[tuple[int | None, str | None]]):
        self.items: list[Item] = []
        self.short: dict[int, dict[int, set[int | None]]] = defaultdict(lambda: defaultdict(set))  # by length and hash
        hashes, owners, places = [], [], []
        for (item_id, text) in rows:
            ((template, values),) = templates(pa.array([text], pa.string()))
            if 0 < len(template.at) < WINDOW:
                self.short[len(template.at)][int(window_hashes(template.exact, len(template.at))[0])].add(item_id)
            for words in template.forms:
                own = window_hashes(words)
                if not len(own):
                    continue
                hashes.append(own)
                owners.append(np.full(len(own), len(self.items)))
                places.append(np.arange(len(own)))
                self.items.append(Item(item_id, words, [values[c] for c in template.at], len(np.unique(own))))
        joined = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.owners = np.concatenate(owners)[order] if hashes else order
        self.places = np.concatenate(places)[order] if hashes else order
        self.seen = np.zeros(1 << 20, bool)  # most windows of a text end here
        self.seen[(self.hashes & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def search(self, template: Template, values: list[str]) -> Iterator[tuple[int | None, float, int, int, bool]]:
        """Items in a text: id, share of windows, first and last word, and whether values were changed."""
        best = self._short_items(template.exact)
        for words in template.forms:
            own = window_hashes(words)
            near = np.flatnonzero(self.seen[(own & np.uint64((1 << 20) - 1)).astype(np.int64)])
            low = np.searchsorted(self.hashes, own[near], "left")
            high = np.searchsorted(self.hashes, own[near], "right")
            hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
            for place, a, b in zip(near.tolist(), low.tolist(), high.tolist(), strict=True):
                for k in range(a, b):
                    hits[int(self.owners[k])].append((place, int(self.places[k])))
            for owner, pairs in hits.items():
                item = self.items[owner]
                if len(pairs) < LEAST_SHARE * item.windows:
                    continue
                found = self._stretch(item, words, pairs, template, values)
                if found and (item.item_id not in best or found > best[item.item_id]):
                    best[item.item_id] = found
        for item_id, found in best.items():
            yield item_id, *found

    def _short_items(self, exact: np.ndarray) -> dict[int | None, tuple[float, int, int, bool]]:
        """Where each item of fewer words than a window first stands; one of a single word must be the whole text."""
        found = {}
        for size, known in self.short.items():
            if size == 1 and len(exact) > 1:
                continue
            own = window_hashes(exact, size)
            places = np.flatnonzero(np.isin(own, np.fromiter(known, np.uint64, len(known))))
            for code, first in zip(*np.unique(own[places], return_index=True), strict=True):
                at = int(places[first])
                found |= {item_id: (1.0, at, at + size - 1, False) for item_id in known[int(code)]}
        return found

    def _stretch(
        self, item: Item, words: np.ndarray, pairs: list[tuple[int, int]], template: Template, values: list[str]
    ) -> tuple[float, int, int, bool] | None:
        """The best stretch of the text, of the item's length and a fourth more, with enough windows and fitting values."""
        reach = len(item.words) * 5 // 4 + WINDOW
        inside: Counter[int] = Counter()
        left, keys = 0, []
        hashes: dict[bytes, int] = {}
        spans = []
        for right, (place, at) in enumerate(pairs):
            keys.append(hashes.setdefault(item.words[at : at + WINDOW].tobytes(), len(hashes)))
            inside[keys[right]] += 1
            while pairs[left][0] + reach < place:
                inside[keys[left]] -= 1
                if not inside[keys[left]]:
                    del inside[keys[left]]
                left += 1
            # A copy of the item may end where the next window does not go on in step.
            after = pairs[right + 1] if right + 1 < len(pairs) else None
            ends = after is None or (after[0] != place and after[0] - after[1] != place - at)
            if ends and len(inside) >= LEAST_SHARE * item.windows:
                spans.append((-len(inside), left, right + 1))
        for count, first, last in sorted(spans):
            if found := self._fit(item, pairs[first:last], template, values):
                return -count / item.windows, *found
        return None

    def _fit(self, item: Item, pairs: list[tuple[int, int]], template: Template, values: list[str]) -> tuple[int, int, bool] | None:
        """First and last word of a stretch and whether its values were changed, if every value stands for one value."""
        # Where windows of two copies meet in a stretch, those in step with the most others count.
        steps = Counter(place - at for place, at in pairs)
        places: dict[int, int] = {}
        stands: dict[tuple[str, str], dict[int, str]] = defaultdict(dict)
        for place, at in sorted(pairs, key=lambda pair: steps[pair[0] - pair[1]]):
            places[at] = place
            for k in range(at, at + WINDOW):
                if (kind := SLOTS.get(int(item.words[k]))) is not None:
                    stands[kind, item.values[k]][k] = values[template.at[place + k - at]]
        repeated = [Counter(x.values()) for x in stands.values() if len(x) > 1]
        if sum(max(c.values()) for c in repeated) < LEAST_SHARE * sum(c.total() for c in repeated):
            return None
        changed = any(set(x.values()) != {value} for (_, value), x in stands.items())
        return min(places.values()), max(places.values()) + WINDOW - 1, changed


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str | None]]]:
    """The items in blocks of at most ``BLOCK_WORDS`` words, or one item."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("text").isNotNull()).distinct().toLocalIterator()
    block, words = [], 0
    for row in rows:
        size = row.text.count(" ") + 1
        if block and words + size > BLOCK_WORDS:
            yield block
            block, words = [], 0
        block.append((row.item_id, row.text))
        words += size
    yield block


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that a document holds.

    ``docs`` has ``doc_id`` (integer) and ``text``, ``benchmark`` has
    ``item_id`` (integer) and ``text``; other columns are ignored.  Gives
    ``doc_id, item_id, share`` (of the item's windows), ``first_word`` and
    ``last_word`` (counted among words with a letter or digit) and ``changed``
    (the placeholders hold other values).  Items of two to four words are found
    only as they are, those of one word only as a whole document.  Null texts,
    and texts without a letter or digit, match nothing.  Repeated documents
    each get their rows.
    """
    names = ["doc_id", "item_id", "share", "first_word", "last_word", "changed"]
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.bool_()]

    def search_for(rows: list[tuple[int | None, str | None]]):
        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(rows)
            for batch in slices(batches):
                found = [
                    (doc_id, *hit)
                    for doc_id, (template, values) in zip(batch.column("doc_id").to_pylist(), templates(batch.column("text")), strict=True)
                    for hit in items.search(template, values)
                ]
                if found:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

        return search

    schema = "doc_id long, item_id long, share double, first_word long, last_word long, changed boolean"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    parts = [texts.mapInArrow(search_for(block), schema) for block in _blocks(benchmark)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
