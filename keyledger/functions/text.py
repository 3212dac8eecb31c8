"""Splitting lines into fields and reading numbers from text, as column expressions.

The jobs read raw text lines whose fields are separated by one literal character.  Two
families of rules apply:

* ``split_fields`` follows the JVM's ``String.split``: trailing empty fields are
  dropped, leading and inner empty fields are kept, an empty line yields one empty
  field and a line made only of separators yields no field at all.
* ``parse_int32`` reads an optionally signed run of decimal digits that fits in 32
  bits, and ``delimited_int`` reads the integer part of a decimal number, as a
  delimited warehouse table does.  Anything else becomes null; nothing raises, so a
  bad line can be quarantined instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits over the whole value.  \z anchors at the very
# end, so a value ending in a line break does not match.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# A decimal number with an optional fraction, such as 95, -3.9, 95. or .5
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_REGEX_META = ".$|()[]{}^?*+\\"


def literal_regex(sep: str) -> str:
    """A Java regular expression that matches ``sep`` literally.

    A single character is written as itself, or escaped with one backslash when it is a
    regex metacharacter: both forms take the JVM's split fast path, which does not
    compile a pattern for every line.
    """
    if len(sep) == 1:
        return "\\" + sep if sep in _REGEX_META else sep
    if "\\E" not in sep:
        return "\\Q" + sep + "\\E"
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in sep)


def split_fields(line: Column | str, sep: str) -> Column:
    """Split ``line`` on the literal ``sep`` and drop trailing empty fields."""
    line = _col(line)
    pattern = literal_regex(sep)
    if len(sep) == 1:
        trimmed = F.rtrim(line, F.lit(sep))
    else:
        trimmed = F.regexp_replace(line, f"(?:{pattern})+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pattern, -1))
    )


def parse_int32(field: Column | str, trim: bool = True) -> Column:
    """The 32-bit integer written in ``field``, or null.

    With ``trim`` the surrounding spaces are removed first (spaces only, not tabs).
    Leading zeros are allowed; values outside the 32-bit range give null.
    """
    text = F.trim(_col(field)) if trim else _col(field)
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("int"))


def delimited_int(field: Column | str, null_marker: str = "\\N") -> Column:
    """The integer part of a decimal number, as delimited warehouse tables read it.

    '95.5' gives 95 and '-3.9' gives -3; the null marker, an empty or missing field,
    surrounding spaces, exponents and other text give null, as does a value beyond 32
    bits.
    """
    text = _col(field)
    integer_part = F.regexp_extract(text, r"^([+-]?[0-9]*)", 1)
    as_int = (
        F.when(integer_part.rlike(r"[0-9]"), integer_part)
        .otherwise(F.lit("0"))
        .try_cast("int")
    )
    return F.when((text != null_marker) & text.rlike(_DECIMAL), as_int)


def format_pair(key: Column | str, sep: str, value: Column | str) -> Column:
    """Render key, separator and value as one line, e.g. ``word==3``."""
    return F.concat(_col(key).cast("string"), F.lit(sep), _col(value).cast("string"))


def top_n_desc(values: Column | str, n: int) -> Column:
    """The ``n`` largest elements of an array, largest first."""
    return F.slice(F.sort_array(_col(values), asc=False), 1, n)
