"""Typed records from JSON documents held one per line (or one per string value).

A line that is not one complete JSON object is rejected with reason ``malformed`` and
goes to the quarantine.  Members are looked up by name in any order; a member counts
only when its JSON type matches (a quoted number or a fraction is not an integer), and
otherwise reads as null.  Extra members are ignored, and the last of a repeated member counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.functions.json_members import int_value, json_member, json_object, repeating_object, string_value
from keyledger.sources.text_records import observed

# Member kinds: JSON string, JSON integer within 32 bits, JSON integer within 64 bits.
KINDS = ("string", "int32", "int64")


def parse_json_lines(lines: DataFrame, members: dict[str, str], column: str = "line") -> DataFrame:
    """Columns ``line``, one per member (by kind) and ``reason`` (null when the line is an object)."""
    docs = lines.select(F.col(column).alias("line"), json_object(column).alias("_doc"))
    doc, repeating = F.col("_doc"), F.col("_repeating")
    docs = docs.withColumn("_repeating", F.when(doc.isNull(), repeating_object("line", list(members))))
    typed = []
    for name, kind in members.items():
        value = F.when(doc.isNotNull(), json_member(doc, name)).otherwise(repeating.getField(name))
        if kind == "string":
            typed.append(string_value(value).alias(name))
        elif kind in ("int32", "int64"):
            typed.append(int_value(value, bits=int(kind[3:])).alias(name))
        else:
            raise ValueError(f"unknown member kind {kind!r}; expected one of {KINDS}")
    reason = F.when(doc.isNull() & repeating.isNull(), F.lit("malformed"))
    return observed(docs.select("line", *typed, reason.alias("reason")), "json_lines")


def read_json_files(spark, path: str, members: dict[str, str]) -> DataFrame:
    """JSON-lines files at ``path`` parsed with the same typing and quarantine rules."""
    from keyledger.sources.tables import read_text_lines

    return parse_json_lines(read_text_lines(spark, path), members)


def infer_members(lines: DataFrame, column: str = "line") -> dict[str, str]:
    """Member names and kinds of the JSON objects in ``column``, for ``parse_json_lines``.

    The documents' variant schemas are merged by one aggregate (each task merges its
    own documents first), so only the merged schema string reaches the driver.  A
    member whose values are all JSON integers is ``int64``; a member that is a JSON
    string in every document is ``string``; other members (numbers with fractions,
    arrays, objects, mixed types) are left out.
    """
    doc = json_object(column)
    merged = lines.select(F.schema_of_variant_agg(doc).alias("s")).first()
    text = (merged.s if merged else None) or ""
    if not text.startswith("OBJECT<"):
        return {}
    members: dict[str, str] = {}
    depth, start, body = 0, 0, text[len("OBJECT<"):-1]
    fields = []
    for i, ch in enumerate(body):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            fields.append(body[start:i])
            start = i + 1
    fields.append(body[start:])
    for field in fields:
        name, _, kind = field.strip().partition(": ")
        name = name.strip("`")
        if kind == "BIGINT":
            members[name] = "int64"
        elif kind == "STRING":
            members[name] = "string"
    return members
