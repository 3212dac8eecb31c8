"""Column expressions shared by the jobs; all run inside the JVM."""

from keyledger.functions.text import (
    delimited_int,
    format_pair,
    parse_int32,
    split_fields,
    top_n_desc,
)
from keyledger.functions.json_members import json_int_member, json_object, json_string_member

__all__ = [
    "delimited_int",
    "format_pair",
    "json_int_member",
    "json_object",
    "json_string_member",
    "parse_int32",
    "split_fields",
    "top_n_desc",
]
