"""CSV line tokenising as JVM-side expressions.

Export files are read as one text line per row, so splitting a line into
fields, unquoting and null-token handling are column expressions over arrays.
They run inside whole-stage code generation; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskspark.functions.columns import as_column

# Missing-value tokens of the exports; a whole field equal to one of these
# (exact case) is null, as is an empty field.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NULL", "None", "nan", "NaN")

# One field per match, after the comma that precedes it (the line gets a leading
# comma, so no match is ever empty): a closed double-quoted field (quotes doubled
# inside), a quoted field left open to the end of the line, or unquoted text.
# Possessive repeats never backtrack, so a field's length doesn't use up the stack.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|"(?:[^"]++|"")*+\z|[^,]*+)'

INTEGER_PATTERN = r"^[+-]?\d+\z"
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def strip_carriage_return(line) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(as_column(line), r"\r\z", "")


def split_fields(line) -> Column:
    """Raw fields of a CSV line, quotes still on (array<string>).

    A line without a double quote splits at every comma (trailing empty fields
    kept), which gives the same fields as the quote-aware pattern at a fraction
    of its cost; only lines holding a quote go through the pattern.
    """
    c = as_column(line)
    quoted = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD_PATTERN), 1)
    return F.when(F.instr(c, '"') > 0, quoted).otherwise(F.split(c, ",", -1))


def unquote(field) -> Column:
    """Remove enclosing double quotes and undouble inner quotes.

    A field opened by a quote and never closed (a line cut short) keeps the
    rest of the line.
    """
    f = as_column(field)
    rest = F.substring(f, F.lit(2), F.length(f))
    inner = F.when(rest.endswith('"'), F.substring(rest, F.lit(1), F.length(rest) - 1)).otherwise(rest)
    return F.when(f.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def null_if_missing(field, tokens=MISSING_TOKENS) -> Column:
    """Null for fields that are one of the missing-value tokens."""
    f = as_column(field)
    return F.when(~f.isin(*tokens), f)


def parse_fields(line) -> Column:
    """Fields of a line: split, unquoted, with missing tokens as null."""
    return F.transform(split_fields(line), lambda x: null_if_missing(unquote(x)))


def to_integer(text) -> Column:
    """bigint from integer text; null when the text is null or not an integer."""
    t = as_column(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def to_number(text) -> Column:
    """double from decimal text; null when the text is null or not a number."""
    t = as_column(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))

