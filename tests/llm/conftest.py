"""Small documents that hold the awkward cases every corpus operator must handle."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

WHITE_SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, row string, kept string, hash int, part int"


def invented_text(rng: random.Random, words: int) -> str:
    """Made-up words for tests."""
    return " ".join(rng.choice("abcdefgh") + rng.choice(["an", "or", "él", "ish"]) + str(rng.randrange(40)) for _ in range(words))


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Invented texts: copies, near copies, shared lines and passages, nulls, repeated rows, a very long text."""
    rng = random.Random(3)
    shared = invented_text(rng, 60)
    texts = [invented_text(rng, rng.randrange(1, 90)) for _ in range(40)]
    texts += texts[:5] + [t.upper() for t in texts[:3]] + [t.replace(" ", "  ") + "\n" for t in texts[3:9]]
    texts += [f"{texts[i]}\n{shared}\n{texts[i + 1]}" for i in range(10, 24)]
    texts += [None, None, "", " \t\n", "\n\n", "one", "Two words", "<|endoftext|> isn't, that's.,; ½ ÉCOLE ﬁn", "a\r\nb\r\n"]
    texts += ["again and " * 9000, invented_text(rng, 20_000)]
    rows: list[tuple[int | None, str | None]] = list(enumerate(texts, 5))
    return [*rows, (-7, "a negative id"), (None, "no id"), (None, texts[0]), rows[2], rows[2]]


@pytest.fixture(scope="session")
def rows() -> list[tuple[int | None, str | None]]:
    return odd_rows()


@pytest.fixture(scope="session")
def docs(spark: SparkSession, rows) -> DataFrame:
    """The rows with extra columns whose names an operator may use itself."""
    return spark.createDataFrame([(i, t, "x", None, 1, 2) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs) -> DataFrame:
    return docs.where("false")
