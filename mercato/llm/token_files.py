"""Binary token files: one id array per file with Elias-Fano document bounds.

A file holds the ids of consecutive documents, back to back, in two bytes each
where the vocabulary allows it, else in four.  Where each document ends, and
which document it is, are two Elias-Fano sequences (a few bits a document)
whose select structure finds a document without a table of 64-bit offsets.

Layout: ``MTOK``, then big-endian shard, sequence number in the shard, number
of documents, of documents without an id, and of token ids, bytes per id; then
the smallest document id, both sequences, and the ids (little-endian).  A new
line ends the file.  Ordering files by (shard, sequence number) gives the
documents in ascending order of their ids.

The files are written and read by Spark's own writers and readers, so they may
lie in any store that Spark reaches, and a task that is repeated after a lost
executor leaves no partial or doubled file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm import elias_fano
from mercato.llm.arrow import binary_array, slices
from mercato.llm.tokens import text_encoder, with_end_id

HEAD = struct.Struct(">4sIIQQQB")
MAGIC = b"MTOK"
FIRST_ID = struct.Struct("<q")
IDS_PER_FILE = 8 << 20
DOCUMENTS = "shard long, part long, doc_id long, first long, n_tokens long, ids binary"


def pack_file(shard: int, part: int, doc_ids: np.ndarray, n_null: int, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """One token file: ``doc_ids`` are ascending, after ``n_null`` documents without an id."""
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    first = int(doc_ids[0]) if len(doc_ids) else 0
    gaps = doc_ids.astype(np.uint64) - np.uint64(first % 2**64)
    return b"".join((
        HEAD.pack(MAGIC, shard, part, len(ends), n_null, len(ids), width),
        FIRST_ID.pack(first),
        elias_fano.encode(gaps),
        elias_fano.encode(ends),
        ids.astype(f"<u{width}").tobytes(),
    ))


class TokenFile:
    """Random access to the documents of one token file."""

    def __init__(self, data: bytes | memoryview):
        magic, self.shard, self.part, self.n_docs, self.n_null, self.n_tokens, width = HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        (self._first,) = FIRST_ID.unpack_from(data, HEAD.size)
        self._gaps = elias_fano.EliasFano(data, HEAD.size + FIRST_ID.size)
        self._ends = elias_fano.EliasFano(data, self._gaps.end)
        self.ids = np.frombuffer(data, f"<u{width}", self.n_tokens, self._ends.end)

    def document(self, i: int) -> np.ndarray:
        """The ids of the ``i``-th document of the file."""
        return self.ids[self._ends.select(i - 1) if i else 0 : self._ends.select(i)]

    def doc_ids(self) -> list[int | None]:
        known = (self._gaps.values() + np.uint64(self._first % 2**64)).astype(np.int64)
        return [None] * self.n_null + known.tolist()

    def offsets(self) -> np.ndarray:
        return np.concatenate([[0], self._ends.values().astype(np.int64)])


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, ids_per_file: int = IDS_PER_FILE
) -> None:
    """Encode every document and write token files to the new folder ``path``.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    ``end_id`` is appended to each document.  A null text counts as empty.
    Documents without an id come first; repeated ids stay side by side.  No
    rows give no documents.  A file ends with the document that takes it to
    ``ids_per_file`` ids.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, part, held, size = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            keys = pa.concat_arrays([x[0] for x in held])
            lengths = np.concatenate([np.diff(x[1]) for x in held])
            known = keys.drop_null().to_numpy(zero_copy_only=False)
            data = pack_file(shard, part, known, keys.null_count, np.cumsum(lengths), np.concatenate([x[2] for x in held]))
            return pa.record_batch([pa.array([data], pa.binary())], ["value"])

        encoder = text_encoder(tokenizer)
        for batch in slices(batches, most=min(8 << 20, 2 * ids_per_file)):
            ids, offsets = with_end_id(*encoder.encode(batch.column("text")), end_id)
            held.append((batch.column("doc_id"), offsets, ids))
            size += len(ids)
            if size >= ids_per_file:
                yield block()
                part, held, size = part + 1, [], 0
        if held:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def _number(first: int, size: int):
    return F.conv(F.hex(F.substring("content", first, size)), 16, 10).cast("long")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per token file: shard, part, documents, ids, and ``start``: the ids of all files before it.

    The file headers are read with built-in functions.  The running sum takes
    one row per file, so its single task stays small at any corpus size.
    """
    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 1)
    heads = files.select(
        _number(5, 4).alias("shard"), _number(9, 4).alias("part"),
        _number(13, 8).alias("n_docs"), _number(29, 8).alias("n_tokens"),
    )
    before = Window.orderBy("shard", "part").rowsBetween(Window.unboundedPreceding, -1)
    return heads.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers.
    """

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                file = TokenFile(data.as_buffer())
                offsets, doc_ids = file.offsets(), file.doc_ids()
                for i in range(0, file.n_docs, 1000):
                    cut = offsets[i : i + 1001]
                    n = len(cut) - 1
                    yield pa.record_batch(
                        [
                            pa.array([file.shard] * n, pa.int64()), pa.array([file.part] * n, pa.int64()),
                            pa.array(doc_ids[i : i + n], pa.int64()), pa.array(cut[:-1]), pa.array(np.diff(cut)),
                            binary_array(file.ids[cut[0] : cut[-1]].astype("<u4"), cut - cut[0]),
                        ],
                        ["shard", "part", "doc_id", "first", "n_tokens", "ids"],
                    )

    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 1).select("content")
    index = token_file_index(spark, path).select("shard", "part", "start")
    return files.mapInArrow(parse, DOCUMENTS).join(index, ["shard", "part"]).select(
        "doc_id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids"
    )
