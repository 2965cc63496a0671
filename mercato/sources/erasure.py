"""Erasing users from landing files, so that nothing rebuilt from them holds these users.

Every line that is one JSON object is judged by its own ``user_id``.  What else a body
holds, such as a cut-off line or one object spread over several lines, cannot be tied to a user
line by line; it goes as a whole if it names an erased user anywhere.  Kept lines stay
as they are, character for character, with their line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r\u00a0"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _named_users(line: Column) -> Column:
    """Every top-level ``user_id`` of a line that is one JSON object; null for other lines.

    The parser stops at the end of the first value, so a second object follows in
    the same array: both are found only if the line is one value and no more.  A
    key that is named twice counts twice.
    """
    end = F.xxhash64(line).cast("string")
    both = F.concat(F.lit("["), line, F.lit(',{"end":"'), end, F.lit('"}]'))
    parsed = F.from_json(both, "array<map<string,string>>", STRICT_JSON)
    whole = (F.size(parsed) == 2) & F.exists(F.map_entries(F.get(parsed, F.lit(1))), lambda e: (e.key == "end") & (e.value == end))
    ids = F.filter(F.map_entries(F.get(parsed, F.lit(0))), lambda e: e.key == "user_id")
    return F.when(whole, F.transform(ids, lambda e: F.lower(F.btrim(e.value, F.lit(BLANKS)))))


def erase_users(files: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """Every file without the lines of ``user_ids``: ``(file_name, modified_at, body, erased_lines)``.

    Ids are compared without regard to case or white space around them.  Files that
    lose all lines stay with an empty body; a null body stays null.  Erasing the
    same users again erases nothing.
    """
    listed = F.array(*[F.lit(u.strip(BLANKS).lower()) for u in user_ids]).cast("array<string>")
    word = r"[\p{L}\p{N}_]"
    named = "|".join(re.escape(u.strip(BLANKS)) for u in user_ids)
    mentions = rf"(?iu)(?<!{word})(?:{named})(?!{word})"

    def judge(line: Column) -> Column:
        text = F.regexp_replace(line, "^\\x{FEFF}|\r?\n$", "")
        users = _named_users(text)
        return F.struct(
            line.alias("line"), F.coalesce(F.arrays_overlap(users, listed), F.lit(False)).alias("own"),
            (users.isNull() & ~text.rlike(r"^\s*$")).alias("loose"),
        )

    lines = files.select("file_name", "modified_at", "body", F.transform(F.split("body", "(?<=\n)"), judge).alias("lines"))
    tainted = F.exists("lines", lambda x: x.loose & x.line.rlike(mentions))
    judged = lines.withColumn("tainted", tainted)
    kept = judged.withColumn("kept", F.filter("lines", lambda x: ~(x.own | (x.loose & F.col("tainted")))))
    return kept.select(
        "file_name", "modified_at", F.array_join(F.transform("kept", lambda x: x.line), "").alias("body"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("long").alias("erased_lines"),
    )
