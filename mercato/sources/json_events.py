"""JSON landing files: decoding, batch and streaming reads.

A landing file holds JSON objects, one per line.  Decoding rules:

* a leading byte-order mark is dropped; the body is split at line breaks;
  empty or white-space-only lines are skipped but still numbered;
* fields are matched by exact name with the declared event schema; other
  fields are ignored; a missing field or JSON null gives null;
* ``timestamp`` must be ISO-8601 date-time text with an optional fraction and
  an offset (``Z`` or ``+hh:mm``/``-hh:mm``); ``price`` a JSON number; the other
  fields are kept exactly as written;
* a line that is not one JSON object is corrupt with every field null; a
  wrongly typed field or an unparseable timestamp is null and marks the line
  corrupt while the other fields keep their values.

A line is parsed once, in an array, as a ``VARIANT``: it must be exactly one
object, and each field's own type says whether it fits.  An object
that names a key twice is not accepted.  All of it is built-in functions, so it
runs in the JVM on every executor.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import ISO_DATETIME_PATTERN
from mercato.schema import EVENT_COLUMNS

TEXT_FIELDS = EVENT_COLUMNS[1:-1]
NUMBER_TYPES = r"^(BIGINT|DECIMAL|DOUBLE|FLOAT)"
BLANKS = " \t\n\x0b\f\r"


def body_lines(files: DataFrame, body: str = "body") -> DataFrame:
    """Split each body into numbered lines, dropping blank ones.

    Adds ``line_no`` (1-based, blank lines counted) and ``line``; the body
    column itself is dropped.  A body with no line gives no row.
    """
    text = F.when(F.col(body).startswith("\ufeff"), F.substring(body, 2, 1 << 30)).otherwise(F.col(body))
    exploded = files.select(
        *[c for c in files.columns if c != body],
        F.posexplode(F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")).alias("pos", "line"),
    )
    return (
        exploded.where(F.ltrim("line", F.lit(BLANKS)) != "")
        .withColumn("line_no", (F.col("pos") + 1).cast("int"))
        .drop("pos")
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode the column ``line``: adds the eight event fields and ``corrupt_record``.

    ``ts`` is the event time; ``corrupt_record`` is null for a good record, else the
    raw line.  Each step is a projection of its own, as Spark evaluates an expression
    again in every branch that uses it: in one projection it would parse a line
    once per field and more.
    """
    # The parser stops at the end of the first array, so the line's own hash
    # follows it there: it is found only if the line is one value and no more.
    end = F.xxhash64("line")
    parsed = lines.withColumn(
        "_parsed", F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit(","), end.cast("string"), F.lit("]")))
    )
    whole = F.try_variant_get("_parsed", "$[1]", "long") == end
    fields = ("timestamp", *TEXT_FIELDS, "price")
    record = F.try_variant_get("_parsed", "$[0]", f"struct<{','.join(f'{name}:variant' for name in fields)}>")
    records = parsed.select(*lines.columns, F.when(whole, record).alias("_record"))
    kinds = records.withColumns(
        {f"_{name}_type": F.coalesce(F.schema_of_variant(F.col("_record")[name]), F.lit("VOID")) for name in fields}
    )

    def typed(name: str, type_: str) -> Column:
        """A field's value if its type fits."""
        kind = F.col(f"_{name}_type")
        fits = kind.rlike(NUMBER_TYPES) if name == "price" else kind == "STRING"
        return F.when(fits, F.try_variant_get(F.col("_record")[name], "$", type_))

    values = kinds.withColumns({f"_{name}": typed(name, "double" if name == "price" else "string") for name in fields})
    time = F.when(F.col("_timestamp").rlike(ISO_DATETIME_PATTERN), F.col("_timestamp").try_cast("timestamp"))
    price = F.when(F.abs("_price") < float("inf"), F.col("_price"))
    decoded = values.select(
        *lines.columns, "_record", *[f"_{name}_type" for name in fields],
        time.alias("ts"), *[F.col(f"_{name}").alias(name) for name in TEXT_FIELDS], price.alias("price"),
    )
    faults = [(F.col(f"_{name}_type") != "VOID") & F.col(column).isNull() for name, column in zip(fields, EVENT_COLUMNS, strict=True)]
    corrupt = F.when(reduce(or_, faults, F.col("_record").isNull()), F.col("line"))
    return decoded.select(*lines.columns, *EVENT_COLUMNS, corrupt.alias("corrupt_record"))


def decode_event_lines(files: DataFrame, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode landing-file bodies: one row per non-blank line.

    ``files`` needs ``file_name`` and the body column.  Returns ``file_name,
    line_no, <keep...>, ts, user_id, user_city, product_id, product_cat,
    seller_id, action_type, price, corrupt_record``.
    """
    lines = body_lines(files.select("file_name", *keep, body), body)
    return decode_lines(lines).select("file_name", "line_no", *keep, *EVENT_COLUMNS, "corrupt_record")


# ---------------------------------------------------------------------------
# Landing folders
# ---------------------------------------------------------------------------


def _path_only(path: str) -> str:
    """A folder's path without a URI scheme or authority, without a trailing '/'."""
    p = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "", path)
    p = re.sub(r"^file:", "", p)
    return p.rstrip("/")


def relative_file_name(file_path: Column, root: str) -> Column:
    """Name of a landed file relative to the watched folder."""
    bare = F.regexp_replace(file_path, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "")
    bare = F.regexp_replace(bare, r"^file:", "")
    prefix = _path_only(root) + "/"
    return F.when(bare.startswith(prefix), F.substring(bare, len(prefix) + 1, 1 << 30)).otherwise(bare)


def _landing_rows(reader, root: str, by_line: bool) -> DataFrame:
    text = (
        reader.format("text")
        .option("wholetext", str(not by_line).lower())
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .option("encoding", "UTF-8")
    )
    return text.load(root).select(
        relative_file_name(F.col("_metadata.file_path"), root).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.when(F.contains("value", F.lit("\r")), F.regexp_replace("value", "\r$", "")).otherwise(F.col("value")).alias("body"),
    )


def read_landing_files(spark: SparkSession, root: str, by_line: bool = False) -> DataFrame:
    """Batch read of a landing folder: ``(file_name, modified_at, body)``.

    A row holds a whole file, or one line of it with ``by_line``: then files of any
    size can be read, and a large one by several tasks, but lines have no numbers.
    """
    return _landing_rows(spark.read, root, by_line)


def stream_landing_files(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Watch a landing folder; each new ``*.json`` file is read once, line by line.

    Files are taken oldest first by modification time; the query's
    checkpoint records which files were read, so a restart reads none twice.
    Raises ``FileNotFoundError`` when the folder does not exist.
    """
    _require_folder(spark, root)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _landing_rows(reader, root, by_line=True)


def _require_folder(spark: SparkSession, root: str) -> None:
    try:
        spark.read.format("binaryFile").option("pathGlobFilter", "_no_such_file_").load(root)
    except Exception as err:  # AnalysisException: PATH_NOT_FOUND
        raise FileNotFoundError(f"landing folder does not exist: {root}") from err
