"""Text helpers that stay inside Spark's expression engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string pattern of an optionally signed decimal integer.
_INT_PATTERN = r"^[+-]?[0-9]+\z"


def trim_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def parse_int32(c: Column) -> Column:
    """Read text as a signed 32-bit decimal integer after trimming white space.

    Leading zeros are allowed ('0123' is 123).  Anything else -- empty text,
    letters, fractions, values outside the 32-bit range -- gives null, never
    an error, whatever the ANSI setting.
    """
    t = trim_whitespace(c)
    return F.when(t.rlike(_INT_PATTERN), t.try_cast("int"))


def utf8_text(binary: Column) -> Column:
    """Decode UTF-8 bytes to text, replacing each invalid sequence by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


# Split a CSV line at commas that lie outside double quotes.
CSV_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def csv_fields(line: Column) -> Column:
    """The raw fields of one CSV line, quotes still in place.  A blank line is one field."""
    return F.split(line, CSV_FIELD_SPLIT, -1)


def csv_unquote(field: Column) -> Column:
    """Strip surrounding double quotes, undouble inner quotes; an empty field is null."""
    quoted = field.rlike(r'^".*"\z')
    inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"\z', 1), '""', '"')
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))
