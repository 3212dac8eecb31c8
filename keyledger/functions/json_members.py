"""Typed members of JSON documents held as strings.

A document is parsed once into a variant value.  A member counts only when its JSON
type is the wanted one: a quoted number is not an integer and a fraction is not an
integer, so such members read as null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT32_MIN = -(2**31)
_INT32_MAX = 2**31 - 1


def json_object(line: Column | str) -> Column:
    """The document as a variant when it is one complete JSON object, else null.

    A valid JSON text is an object exactly when its first non-blank character is '{',
    which is cheaper to test than the parsed value's schema.  The parser stops after the
    first value, so text behind it goes unnoticed; the document therefore has to parse both
    as the only element of a list and as a member's value, which no such line does.
    """
    text = F.col(line) if isinstance(line, str) else line
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}")))
    return F.when(text.rlike(r"^[ \t\r\n]*\{") & held.isNotNull(), F.variant_get(listed, "$[0]", "variant"))


def repeating_object(line: Column | str, names: list[str]) -> Column:
    """Members ``names``, as variants, of one complete JSON object, else null.

    Unlike ``json_object`` this takes objects that hold a member twice, which variants cannot;
    the last one counts.  It costs more, so it is meant for the lines the other turns down.
    """
    text = F.col(line) if isinstance(line, str) else line
    strict = {"columnNameOfCorruptRecord": "bad", "allowSingleQuotes": "false"}
    held = F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), "d string, bad string", strict)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    members = T.StructType([T.StructField(name, T.VariantType()) for name in names])
    return F.when(text.rlike(r"^[ \t\r\n]*\{") & alone & held["bad"].isNull(), F.from_json(text, members))


def json_member(doc: Column, name: str) -> Column:
    """Member ``name`` as a variant; null when it is missing."""
    return F.variant_get(doc, f"$['{name}']", "variant")


def string_value(value: Column) -> Column:
    """A variant that holds a JSON string (escapes decoded), else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def int_value(value: Column, bits: int = 64) -> Column:
    """A variant that holds a JSON integer within ``bits`` (32 or 64), else null."""
    as_long = F.when(F.schema_of_variant(value) == "BIGINT", F.variant_get(value, "$", "bigint"))
    if bits == 64:
        return as_long
    if bits != 32:
        raise ValueError("bits must be 32 or 64")
    return F.when(as_long.between(_INT32_MIN, _INT32_MAX), as_long.cast("int"))


def json_string_member(doc: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON string (escapes decoded), else null."""
    return string_value(json_member(doc, name))


def json_int_member(doc: Column, name: str, bits: int = 64) -> Column:
    """Member ``name`` when it is a JSON integer within ``bits`` (32 or 64), else null."""
    return int_value(json_member(doc, name), bits)
