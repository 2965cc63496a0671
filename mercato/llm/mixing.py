"""Mixing sources to target weights by systematic sampling.

Every source gets a share of the mix by its weight.  No source gives more than
``most_copies`` times its size; what it cannot give goes to the others, again by
weight.  A document is then expected ``target / source size`` times in the mix.
These expectations are summed up along each source's documents, one random offset
is added, and a document is taken once for every whole number its stretch of the
sum crosses.  As documents are walked through by size, a source's total misses its
target by at most about the size of its largest document.

The running number of a document within its source comes from counts per source,
size and hash bucket of the id plus a ranking inside the bucket, so that a source
or size that holds most documents is still ranked by many tasks.  The same rows
and seed give the same mix.

Null sources form a source of their own.  Null or negative sizes count as 0.
Repeated rows are separate documents; of equal ids and sizes it is open which row
is taken more often.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256
OFFSET_STEPS = 1 << 20


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: float
) -> DataFrame:
    """Add ``target`` to a table with one row per source (``none, source, source_size``).

    Sources take the weights in turn, by code point, null last.  With a common
    level ``x``, a source gets ``least(x * weight, most_copies * source_size)``; a
    source is at its limit if the sum of all such amounts, at the level where it
    reaches the limit, is still within the mix.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy("none", "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most_copies)
    mix = F.sum("source_size").over(everything) * float(min(share, most_copies))
    rows = sizes.select("*", weight.alias("weight"), limit.alias("limit"), mix.alias("mix"))

    by_level = everything.orderBy(F.col("limit") / F.col("weight"), "none", "source")
    up_to = by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beyond = F.sum("weight").over(everything) - F.sum("weight").over(up_to)
    filled = F.sum("limit").over(up_to) + F.col("limit") / F.col("weight") * beyond
    rows = rows.withColumn("full", filled <= F.col("mix"))
    left = F.col("mix") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", left * F.col("weight") / open_weight))
    return rows.select("none", "source", "source_size", target.alias("target"))


def copies_in_mix(
    docs: DataFrame,
    weights: tuple[float, ...],
    share: float = 1.0,
    most_copies: float = 2.0,
    seed: int = 42,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """Say for every document how often the mix takes it.

    The mix holds ``share`` times the size of all documents.  Returns ``row`` (the
    document's columns), ``size``, ``source_size``, ``target`` (both of its source)
    and ``copies``.  Repeat rows by ``copies`` to get the mix itself, see ``mix``.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(doc_id).alias("id"),
        F.col(source).isNull().alias("none"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0)).alias("size"),
        F.pmod(F.xxhash64(doc_id), F.lit(BUCKETS)).alias("bucket"),
    )
    groups = rows.groupBy("none", "source", "size", "bucket").agg(F.count(F.lit(1)).alias("members"))
    sources = groups.groupBy("none", "source").agg(F.sum(F.col("size") * F.col("members")).alias("source_size"))
    targets = source_targets(sources, weights, share, most_copies)

    def members_before(keys: list[str], order: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("members").over(earlier), F.lit(0))

    # A source has one row per distinct size here, and a size at most one per bucket.
    per_size = groups.groupBy("none", "source", "size").agg(F.sum("members").alias("members"))
    smaller = per_size.select("none", "source", "size", members_before(["none", "source"], "size").alias("smaller"))
    starts = groups.withColumn("start", members_before(["none", "source", "size"], "bucket")).drop("members")
    placed = starts.join(smaller.join(targets, ["none", "source"]), ["none", "source", "size"])
    ranked = rows.join(placed, ["none", "source", "size", "bucket"])
    inside = Window.partitionBy("none", "source", "size", "bucket").orderBy("id")
    place = F.col("smaller") + F.col("start") + F.row_number().over(inside)

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "none", "source"), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    crossed = F.floor(F.col("place") * F.col("expected") + F.col("offset")) - F.floor(
        (F.col("place") - 1) * F.col("expected") + F.col("offset")
    )
    return ranked.select("row", "size", "source_size", "target", place.alias("place"), expected.alias("expected"), offset.alias("offset")).select(
        "row", "size", "source_size", "target",
        F.least(crossed, F.ceil(F.lit(float(most_copies)))).cast("long").alias("copies"),
    )


def mix(docs: DataFrame, weights: tuple[float, ...], **options) -> DataFrame:
    """The mix itself: every document's columns as often as it is taken."""
    taken = copies_in_mix(docs, weights, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
