"""The operators applied to the stored tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import exact_dedup, line_dedup, mixing, packing, quality, simhash, substring_dedup, template_leaks, token_files, toxicity, url_filter
from mercato.session import work_dir
from mercato.sources.tables import table_path

FILE_END_ID = 2
PACKED_END_ID = 1
LINE_MIN_DOCS = 10
SHINGLE_WORDS = 3
MOST_BITS_APART = 2
SURE = 0.7  # score from which a label counts as predicted
SOURCE_WEIGHTS = (5, 2, 1)  # by turns
MIX_SHARE, MOST_COPIES = 1.5, 2.0
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _remainder(doc_id: str, parts: int) -> Column:
    """A document's share when its id is dealt into ``parts`` by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def tokenizer_file() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents_as_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary token files and read back where each lies.

    ``ids_crc32`` is a checksum of the document's ids as they stand in the files.
    """
    path = work_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file(), FILE_END_ID)
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 ids."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file(), PACKED_END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repeated_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop every line that stands in ten or more documents; gives what each document keeps."""
    docs = _table(spark, tables_dir, "documents")
    cleaned = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs, LINE_MIN_DOCS))
    return cleaned.select(
        "row.doc_id", "kept.n_lines", "kept.n_dropped",
        F.sha2(F.coalesce("kept.text", F.lit("")), 256).alias("kept_sha256"),
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = url_filter.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")


def exact_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document of the same content stays."""
    found = exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("content_sha256", "text_sha256")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MOST_BITS_APART)


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Model:
    """Learn toxicity from two thirds of the labelled documents; the last third is held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return toxicity.fit(docs, labels, _remainder("doc_id", 3) != 1)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, with its toxic passages."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_texts(docs, toxicity_model(spark, tables_dir))
    return scored.select(
        "row.doc_id", (_remainder("row.doc_id", 3) == 1).alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= SURE).cast("int").alias("predicted"), "toxicity.passages",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = quality.fit(docs, labels, _remainder("doc_id", 4) != 2)
    return quality.score_texts(docs.select("doc_id", "text"), model).select(
        "row.doc_id", (_remainder("row.doc_id", 4) == 2).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= SURE).cast("int").alias("predicted"),
    )


def benchmark_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, as it is or with other values."""
    return template_leaks.benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 200 bytes or more that occurs elsewhere; gives what each document keeps."""
    cleaned = substring_dedup.remove_repeats(_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.bytes", 256).alias("kept_sha256")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of half as much again as all documents takes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.copies_in_mix(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
