"""A published graph: versions of one element table, cut into buckets by hash.

Layout under the store's root::

    <folder>/bucket=<b>/   vertex and edge elements whose hash falls into the bucket
    versions/              one row per published version: version, published_at and,
                           for every bucket, the folder that holds it

An element always falls into the same bucket, so an update is merged bucket by
bucket: only buckets that get a new element are written again, and the next version takes
the others from where they are.  Readers take the newest logged version, so an update
shows in a single step and one that fails leaves the previous version current.
Nothing is deleted; old versions stay readable for audits.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.graph import element_edges, element_vertices
from mercato.schema import ELEMENT_COLUMNS
from mercato.session import materialize

ELEMENTS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ELEMENT_COLUMNS])
STORED_SCHEMA = T.StructType([*ELEMENTS_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])
VERSIONS_SCHEMA = "version long, folders array<string>, published_at timestamp"
BUCKETS = 64


class GraphStore:
    """Versioned vertices and edges under one root folder (see the module notes)."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        """``buckets`` counts for the first version; later ones keep its number."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _versions(self) -> DataFrame:
        try:
            return self.spark.read.schema(VERSIONS_SCHEMA).parquet(f"{self.root}/versions")
        except AnalysisException:
            return self.spark.createDataFrame([], VERSIONS_SCHEMA)

    def _current(self):
        return self._versions().orderBy(F.col("version").desc()).first()

    def current_version(self) -> int | None:
        """Number of the newest published version, or None before the first."""
        row = self._current()
        return None if row is None else row.version

    # -- writing -----------------------------------------------------------
    def _bucketed(self, elements: DataFrame, buckets: int) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*ELEMENT_COLUMNS), F.lit(buckets)).cast("int")
        return elements.select(*ELEMENT_COLUMNS, bucket.alias("bucket"))

    def _write(self, rows: DataFrame, version: int, folders: list[str | None], buckets: list[int]) -> int:
        """Write the given buckets to a new folder and log the version that has them."""
        folder = f"v{version}-{uuid.uuid4().hex}"
        rows.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.root}/{folder}")
        for b in buckets:
            folders[b] = folder
        now = dt.datetime.now(dt.timezone.utc)
        row = self.spark.createDataFrame([(version, folders, now)], VERSIONS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return version

    def publish(self, elements: DataFrame) -> int:
        """Write a distinct element table as the next version, in place of the present one."""
        last = self._current()
        buckets = self.buckets if last is None else len(last.folders)
        version = 1 if last is None else last.version + 1
        return self._write(self._bucketed(elements, buckets), version, [None] * buckets, list(range(buckets)))

    def merge(self, elements: DataFrame) -> int:
        """Add distinct elements to the current version; returns the version that has them all.

        Elements already there change nothing; if all are, no version is written.  Joins
        read the stored graph in place unless the update itself is large.
        """
        last = self._current()
        if last is None:
            return self.publish(elements)
        work = f"{self.root}/updates/{uuid.uuid4().hex}"
        update = materialize(self._bucketed(elements, len(last.folders)), f"{work}/all")
        reached = [r.bucket for r in update.select("bucket").distinct().collect()]
        known = self._same(self._stored(last.folders, reached), update, "left_semi")
        fresh = materialize(self._same(update, known, "left_anti"), f"{work}/new")
        touched = [r.bucket for r in fresh.select("bucket").distinct().collect()]
        if not touched:
            return last.version
        rows = self._stored(last.folders, touched).unionByName(fresh)
        return self._write(rows, last.version + 1, list(last.folders), touched)

    @staticmethod
    def _same(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Rows of ``left`` with, or without, an equal row in ``right``; nulls are values."""
        l, r = left.alias("l"), right.alias("r")
        equal = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in (*ELEMENT_COLUMNS, "bucket")]
        return l.join(r, reduce(and_, equal), how)

    # -- reading -----------------------------------------------------------
    def _stored(self, folders: list[str | None], buckets: list[int]) -> DataFrame:
        """Elements of some buckets, with their bucket; one scan per folder that holds any."""
        held: dict[str, list[str]] = {}
        for b in buckets:
            if folders[b] is not None:
                held.setdefault(folders[b], []).append(str(b))
        out = self.spark.createDataFrame([], STORED_SCHEMA)
        for folder, some in held.items():
            base = f"{self.root}/{folder}"
            reader = self.spark.read.schema(STORED_SCHEMA).option("basePath", base)
            try:
                out = out.unionByName(reader.parquet(f"{base}/bucket={{{','.join(some)}}}"))
            except AnalysisException:  # all of these buckets are empty
                continue
        return out

    def elements(self) -> DataFrame:
        """The current version as one element table."""
        row = self._current()
        if row is None:
            return self.spark.createDataFrame([], ELEMENTS_SCHEMA)
        return self._stored(row.folders, list(range(len(row.folders)))).select(*ELEMENT_COLUMNS)

    def vertices(self) -> DataFrame:
        """Vertices of the current version."""
        return element_vertices(self.elements())

    def edges(self) -> DataFrame:
        """Edges of the current version."""
        return element_edges(self.elements())
