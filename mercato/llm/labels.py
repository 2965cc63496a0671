"""Labelled documents for fitting, and the words of a batch of texts as codes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int = SAMPLE_ROWS) -> DataFrame:
    """Texts with their label for fitting: ``text, label, fold``, at most ``most`` rows.

    ``usable`` says which rows of ``labels`` may be learned from.  The sample
    takes rows in the order of a hash of their id, so it is spread evenly and
    is the same on every run.  Of equal texts one is taken; null labels and
    null texts are left out.  ``most`` also bounds what is broadcast: an id and
    a label a row.  ``fold`` is a hash of the text for cross-fitting.
    """
    known = labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    chosen = known.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(most)
    texts = docs.where(F.col("text").isNotNull()).select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id")
    return texts.withColumn("fold", F.xxhash64("text")).dropDuplicates(["fold"]).select("text", "label", "fold")


class Words(NamedTuple):
    """Words of a batch of texts: the distinct ones, one code per word, and where each text's words end."""

    distinct: list[str]
    codes: np.ndarray
    offsets: np.ndarray


def batch_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space; a null text has no words."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    offsets = (split.offsets.to_numpy() - split.offsets[0].as_py()).astype(np.int64)
    return Words(coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False), offsets)
