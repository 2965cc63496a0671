"""Token ids of whole texts with a public tokenizer file, a batch at a time.

The word tokenizer this package uses drops white space and never lets a token
cross it, so the ids of a text are the ids of its words in order.  A corpus
repeats its words, so each distinct word of a batch is encoded once and its
ids are gathered for every occurrence.  ``TextEncoder.encode`` gives exactly
the ids that encoding each whole text gives.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mercato.llm.arrow import ragged_take

# Words that the tokenizer's normaliser leaves as they are and that make one
# unit of its merge model: lower-case letters of Latin-1.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+").fullmatch
CACHED_WORDS = 400_000


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte value."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Encodes columns of texts; holds a bounded cache of word ids."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _plain_ids(self, word: str) -> bytes:
        unit = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
        return array("I", [t.id for t in self._model.tokenize(unit)]).tobytes()

    def _word_ids(self, word: str) -> bytes:
        found = self._known.get(word)
        if found is None:
            stem = word.rstrip(".,")
            if PLAIN_WORD(lower := stem.lower()):
                found = self._known.get(lower) or self._plain_ids(lower)
                if len(stem) < len(word):
                    self._known[lower] = found
                    end = word[len(stem):]
                    marks = self._known.get(end)
                    if marks is None:
                        marks = self._known[end] = self._ids(end)
                    found += marks
            else:
                found = self._ids(word)
            self._known[word] = found
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, concatenated, and the offsets of each text's ids.

        A null text counts as empty.
        """
        texts = pc.fill_null(texts, "")
        special = pc.match_substring(texts, "<|")
        if pc.any(special).as_py():  # names of special tokens are found before anything else
            each = [np.frombuffer(self._ids(t), np.uint32) for t in texts.to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in each], dtype=np.int64)])
            return np.concatenate(each), offsets
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = words.flatten().dictionary_encode()
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        ids = [self._word_ids(w) for w in coded.dictionary.to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)])
        rows = coded.indices.to_numpy(zero_copy_only=False)
        flat = ragged_take(np.frombuffer(b"".join(ids), np.uint32), bounds, rows)
        counts = np.concatenate([[0], np.cumsum((bounds[1:] - bounds[:-1])[rows], dtype=np.int64)])
        ends = words.offsets.to_numpy() - words.offsets[0].as_py()
        return flat, counts[ends]


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept for later tasks of the same worker."""
    return TextEncoder(path)


def with_end_id(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text's ids."""
    return np.insert(ids, offsets[1:], np.uint32(end_id)), offsets + np.arange(len(offsets))
