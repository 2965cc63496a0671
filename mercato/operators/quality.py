"""Quality of incoming landing files: defects per kind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.schema import KNOWN_ACTIONS

EMPTY_FILE = "empty_file"


def record_problems() -> list[tuple[str, F.Column]]:
    """Defect kinds of decoded records with their tests, in report order."""
    return [
        ("corrupt", F.col("corrupt_record").isNotNull()),
        ("no_timestamp", F.col("ts").isNull()),
        ("no_user", F.col("user_id").isNull()),
        ("no_product", F.col("product_id").isNull()),
        ("no_seller", F.col("seller_id").isNull()),
        ("no_action", F.col("action_type").isNull()),
        ("other_action", F.col("action_type").isNotNull() & ~F.col("action_type").isin(*KNOWN_ACTIONS)),
    ]


def dirty_event_report(files: DataFrame, decoded: DataFrame) -> DataFrame:
    """Records and files per defect kind: ``(problem, records, files)``.

    ``decoded`` are the decoded records of ``files``.  Every record is turned
    into the list of its defects and exploded, then counted per (problem,
    file) and per problem: two small aggregations with map-side combining, so
    a file or a defect holding most records is pre-aggregated in every task.
    ``empty_file`` counts bodies without any record.  Every kind gets a row,
    with zeros when it does not occur.
    """
    problems = record_problems()
    names = F.array(*[F.when(pred, F.lit(name)) for name, pred in problems])
    flagged = decoded.select("file_name", F.explode(F.array_compact(names)).alias("problem"))
    per_file = flagged.groupBy("problem", "file_name").agg(F.count(F.lit(1)).alias("records"))
    found = per_file.groupBy("problem").agg(
        F.sum("records").cast("long").alias("records"), F.count(F.lit(1)).cast("long").alias("files")
    )
    text = F.regexp_replace(F.col("body"), "^\\x{FEFF}", "")
    empty = files.where(~text.rlike("\\S")).agg(
        F.lit(EMPTY_FILE).alias("problem"),
        F.lit(0).cast("long").alias("records"),
        F.count(F.lit(1)).cast("long").alias("files"),
    )
    kinds = decoded.sparkSession.createDataFrame(
        [(name, i) for i, (name, _) in enumerate(problems)], "problem string, ord int"
    )
    report = kinds.join(found, "problem", "left").select(
        "problem",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
    )
    return report.unionByName(empty)
