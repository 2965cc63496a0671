"""Writing events as JSON landing files.

Each event becomes one JSON object per line with the fields ``timestamp,
user_id, user_city, product_id, product_cat, seller_id, action_type, price``;
text is UTF-8 with non-ASCII characters unescaped, the timestamp is ISO-8601
with microseconds and an offset, and null fields are omitted.  Spark's writer
stages files under a hidden folder and moves each finished file into place,
so a source watching the folder only ever sees whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import ISO_MICROS_OFFSET
from mercato.schema import EVENT_FIELDS

FILE_BYTES = 128 << 20


def write_json_events(events: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Append events (with ``ts`` as the event time) to a landing folder.

    The number of files follows from the length of all lines, so that files come out at
    about ``file_bytes`` each, or smaller if there is less to write.
    """
    out = events.select(F.col("ts").alias("timestamp"), *[F.col(c) for c in EVENT_FIELDS[1:]])
    line = F.to_json(F.struct(*out.columns), {"timestampFormat": ISO_MICROS_OFFSET})
    size = out.agg(F.sum(F.octet_length(line) + 1)).first()[0] or 0
    (
        out.repartition(max(1, round(size / file_bytes)))
        .write.mode("append")
        .option("timestampFormat", ISO_MICROS_OFFSET)
        .option("encoding", "UTF-8")
        .option("compression", "none")
        .json(folder)
    )
