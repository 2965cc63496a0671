"""Window metrics sink: a change log of running counts and one document per window.

Layout under the store's root::

    changelog/gen=<g>/window_date=<d>/          running counts each batch changed, with batch_id
    documents/gen=<g>/window_date=<d>/          complete documents of the windows each batch touched
    base/upto=<b>/changelog/window_date=<d>/    current count of every (window, action) at batch b
    base/upto=<b>/documents/window_date=<d>/    current document of every window at batch b
    compactions/                                one row per compaction: upto, gen, compacted_at

A batch's change rows are appended first; then the complete document of
every window the batch touched is rebuilt from the change log and appended.
Readers take, per window key, the document with the largest
``last_batch_id``, so appending is an upsert by window key and the windows a
batch did not touch keep their documents.  A replayed batch appends the same
rows again, which changes nothing: the current count of a (window, action)
is the one of its largest batch id.  The rebuild lists and reads only the
touched days' folders, a volume bounded by the number of windows in a day
rather than by the number of events.  Nothing is deleted.  Any write error
propagates, so a streaming batch fails and is retried from its checkpoint
instead of being lost.

``compact`` folds everything written so far into a base (current counts and
current documents) and moves writers to the next generation; readers take
the newest base plus the last two generations, so what a reader lists stays
bounded however long the stream runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import utc_date
from mercato.operators.windows import current_window_counts, fold_change_log
from mercato.schema import WINDOW_UPDATES_SCHEMA

CHANGELOG_SCHEMA = T.StructType(
    list(WINDOW_UPDATES_SCHEMA.fields) + [T.StructField("window_date", T.DateType())]
)
DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("window_key", T.StringType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("actions", T.StringType()),
        T.StructField("total_actions", T.LongType()),
        T.StructField("last_batch_id", T.LongType()),
        T.StructField("window_date", T.DateType()),
    ]
)
DOCUMENT_COLUMNS = (
    "window_key",
    "window_start",
    "window_end",
    "actions",
    "total_actions",
    "last_batch_id",
)
COMPACTIONS_SCHEMA = "upto long, gen long, compacted_at timestamp"


class WindowMetricsStore:
    """Change log and window documents under one root folder (see the module notes)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- layout ------------------------------------------------------------
    def _state(self) -> tuple[int, int | None]:
        """(generation writers use, batch id covered by the newest base or None)."""
        try:
            marks = self.spark.read.schema(COMPACTIONS_SCHEMA).parquet(f"{self.root}/compactions")
        except AnalysisException:
            return 0, None
        last = marks.orderBy(F.col("upto").desc(), F.col("gen").desc()).first()
        return (0, None) if last is None else (int(last.gen), int(last.upto))

    def _read(self, path: str, schema: T.StructType, base: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).option("basePath", base).parquet(path)
        except AnalysisException:
            return None

    def _sources(self, kind: str, schema: T.StructType, days: list | None = None) -> DataFrame:
        """Rows of ``kind`` from the newest base and the last two generations.

        With ``days``, only those days' folders are listed and read.  Rows of
        an older generation already folded into the base may be read again;
        both readers take the newest row per key, so repeats change nothing.
        """
        gen, upto = self._state()
        roots = [f"{self.root}/{kind}/gen={g}" for g in (gen - 1, gen) if g >= 0]
        if upto is not None:
            roots.insert(0, f"{self.root}/base/upto={upto}/{kind}")
        out = self.spark.createDataFrame([], schema)
        for root in roots:
            # one pattern for all days, since days without a folder are no error in it
            path = root if days is None else f"{root}/window_date={{{','.join(d.isoformat() for d in days)}}}"
            frame = self._read(path, schema, root)
            if frame is not None:
                out = out.unionByName(frame.select(*schema.fieldNames()))
        return out

    # -- writing -----------------------------------------------------------
    def _append(self, rows: DataFrame, kind: str) -> None:
        """Append rows by day to the current generation.

        Readers list the last two generations, so rows are written again if
        compactions finished meanwhile; repeats change nothing.  The rebalance
        keeps a day's rows together but splits a large day over tasks.
        """
        dealt = rows.hint("rebalance", "window_date")
        gen = None
        while gen != (current := self._state()[0]):
            gen = current
            dealt.write.mode("append").partitionBy("window_date").parquet(f"{self.root}/{kind}/gen={gen}")

    def write_changes(self, changes: DataFrame) -> None:
        """Append change rows ``batch_id, window, action_type, count``."""
        dated = changes.select(
            F.col("batch_id").cast("long"),
            "window",
            "action_type",
            F.col("count").cast("long"),
            utc_date("window.start").alias("window_date"),
        )
        self._append(dated, "changelog")

    def refresh_documents(self, windows: DataFrame) -> None:
        """Rebuild and append the documents of the given windows (a ``window`` column).

        The days touched are a handful of dates (a batch's events span a few
        days at most), read on the driver to list only those days' folders.
        """
        touched = windows.select("window", utc_date("window.start").alias("window_date")).distinct()
        days = sorted(r.window_date for r in touched.select("window_date").distinct().collect())
        if not days:
            return
        log = self._sources("changelog", CHANGELOG_SCHEMA, days).join(
            touched, ["window_date", "window"], "left_semi"
        )
        self.write_documents(log.drop("window_date"))

    def write_documents(self, counts: DataFrame) -> None:
        """Append the documents of windows whose counts are all in ``counts`` (rows of a change log)."""
        docs = fold_change_log(counts).withColumn("window_date", F.to_date("window_start"))
        self._append(docs, "documents")

    def upsert(self, changes: DataFrame) -> None:
        """Record change rows and refresh the documents of the windows they touch."""
        self.write_changes(changes)
        self.refresh_documents(changes)

    # -- reading -----------------------------------------------------------
    def changelog(self) -> DataFrame:
        """Change rows: the base's current counts and every later change."""
        return self._sources("changelog", CHANGELOG_SCHEMA)

    def documents(self) -> DataFrame:
        """Every window's current document: its newest by ``last_batch_id``."""
        docs = self._sources("documents", DOCUMENTS_SCHEMA)
        latest = docs.groupBy("window_key").agg(
            F.max(
                F.struct("last_batch_id", "total_actions", "window_start", "window_end", "actions")
            ).alias("d")
        )
        return latest.select(
            "window_key", "d.window_start", "d.window_end", "d.actions", "d.total_actions", "d.last_batch_id"
        )

    # -- maintenance -------------------------------------------------------
    def compact(self) -> int | None:
        """Fold the change log and documents into a new base.

        Writes the base, then the marker that moves writers to the next
        generation; until the marker exists readers keep using the previous
        state, so a failure part-way loses nothing.  Returns the batch id the
        base covers, or None when the store is empty.
        """
        log = self.changelog()
        upto = log.agg(F.max("batch_id")).first()[0]
        if upto is None:
            return None
        gen, done = self._state()
        if done is not None and done >= upto:
            return done
        base = f"{self.root}/base/upto={int(upto)}"
        current = current_window_counts(log.where(F.col("batch_id") <= upto)).select(
            "batch_id",
            F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("window"),
            "action_type",
            "count",
            utc_date("window_start").alias("window_date"),
        )
        current.write.mode("append").partitionBy("window_date").parquet(f"{base}/changelog")
        docs = self.documents().where(F.col("last_batch_id") <= upto)
        docs.withColumn("window_date", F.to_date("window_start")).write.mode("append").partitionBy(
            "window_date"
        ).parquet(f"{base}/documents")
        now = dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame([(int(upto), gen + 1, now)], COMPACTIONS_SCHEMA).write.mode(
            "append"
        ).parquet(f"{self.root}/compactions")
        return int(upto)
