"""Token files and packing against encoding each whole text."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mercato.llm import elias_fano
from mercato.llm.packing import LevelPacker, pack_documents
from mercato.llm.token_files import TokenFile, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoded(rows) -> list[tuple[int | None, bytes]]:
    tokenizer = Tokenizer.from_file(PATH)
    return [(i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t in rows]


def test_token_files_hold_every_text(spark, docs, encoded, scratch):
    write_token_files(docs, f"{scratch}/tokens", PATH, end_id=2, ids_per_file=5000)
    found = [tuple(r) for r in read_token_files(spark, f"{scratch}/tokens").collect()]
    assert Counter((i, bytes(ids)) for i, _, _, ids in found) == Counter(encoded)
    found.sort(key=lambda r: r[1])
    assert [r[0] for r in found] == sorted((r[0] for r in found), key=lambda i: (i is not None, i or 0))
    end = 0
    for _, start, n, ids in found:
        assert start == end and len(ids) == 4 * n
        end += n
    data = [bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch}/tokens").collect()]
    assert len(data) > 1
    file = TokenFile(data[0])
    assert all((file.document(i) == file.ids[a:b]).all() for i, (a, b) in enumerate(zip(file.offsets(), file.offsets()[1:], strict=False)))


def test_no_documents(spark, no_docs, scratch):
    write_token_files(no_docs, f"{scratch}/none", PATH, end_id=2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    assert pack_documents(no_docs, PATH, end_id=1).count() == 0


def test_elias_fano_round_trip():
    rng = random.Random(1)
    for n, top in ((0, 1), (1, 0), (5, 0), (700, 90), (3000, 2**45), (300, 2**63)):
        values = sorted(rng.randrange(top + 1) for _ in range(n))
        coded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
        assert coded.values().tolist() == values
        assert [coded.select(i) for i in range(n)] == values


def test_packing_keeps_every_id_once_and_pads_nothing(docs, encoded):
    pieces = pack_documents(docs, PATH, end_id=2, size=256).collect()
    sequences, by_doc = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        by_doc[p.doc_id].append((p.start, p.length, bytes(p.ids)))
        assert len(p.ids) == 4 * p.length
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    once = Counter(i for i, _ in encoded)
    for i, ids in encoded:
        if once[i] == 1:
            assert b"".join(x[2] for x in sorted(by_doc[i])) == ids
    assert sum(p.length for p in pieces) * 4 == sum(len(ids) for _, ids in encoded)


def test_packer_takes_the_level_with_the_smallest_sum_of_squares():
    rng = random.Random(5)
    packer = LevelPacker(64, most_open=50)
    for i in range(3000):
        length = rng.randrange(1, 64)
        levels = packer.levels.copy()

        def squares(level: int) -> int:
            after = levels.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 64
            return int((after[1:64] ** 2).sum())

        allowed = [0, *(h for h in range(1, 65 - length) if levels[h])]
        assert squares(packer.best_level(length)) == min(map(squares, allowed))
        for window in packer.add(i, np.zeros(length, np.uint32)):
            assert sum(len(p[2]) for p in window).bit_count() == 1
