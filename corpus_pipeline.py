"""Prepare a corpus for training: clean it, thin it out, and pack it.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns packed training sequences.  Stages are
written as Parquet in the session's checkpoint folder, so a lost executor
repeats at most one of them.

Rows are told apart by their place in the stored table, so null and repeated
ids do no harm.  Null and empty texts pass the filters; of all that are empty
the near-duplicate stage keeps one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import jobs, line_dedup, packing, simhash, template_leaks, toxicity
from mercato.session import materialize, work_dir
from mercato.sources.tables import table_path


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not surely toxic; the labels in ``sf_dir`` teach what is."""
    scored = toxicity.score_texts(docs, jobs.toxicity_model(spark, sf_dir))
    return scored.where(F.col("toxicity.score") < jobs.SURE).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that stand in ten or more of them."""
    cleaned = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs, jobs.LINE_MIN_DOCS))
    new = {"text": F.col("kept.text"), "n_chars": F.length("kept.text").cast("long")}
    return cleaned.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every row as ``row``, with a ``key`` of its own: a hash of its file and its place there."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:  # not a stored table yet
        docs = materialize(docs, work_dir(spark, "stage_input"))
    return docs.select(F.struct("*").alias("row"), F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("key"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, null last."""
    rows = _keyed(spark, docs)
    groups = simhash.near_duplicates(
        rows.select(F.col("key").alias("doc_id"), "row.text"), jobs.SHINGLE_WORDS, jobs.MOST_BITS_APART
    ).select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", F.xxhash64("row.text"), "key")
    ranks = rows.select("key", order.alias("rank"))
    kept = groups.join(ranks, "key").groupBy("component_id").agg(F.min("rank").alias("first")).select("first.key")
    return rows.join(kept, "key", "left_semi").select("row.*")


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark in ``sf_dir``."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    rows = _keyed(spark, docs)
    leaks = template_leaks.benchmark_leaks(rows.select(F.col("key").alias("doc_id"), "row.text"), benchmark)
    return rows.join(leaks.select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, packed into training sequences of at most 2048 ids."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), jobs.PACKED_END_ID)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; gives the packed pieces."""
    root = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{root}/stage={i}")
    return docs
