"""Typed rows from raw CSV export files held as text lines.

Each export file is a set of ``(file_name, line_no, line)`` rows whose first
line is a header. Files differ in column order and in which columns they carry,
so every data line is bound to the columns of its own file's header by name.

The header table has one row per file; it is joined to the data lines with a
broadcast only after its size is checked. Tokenising, unquoting, missing-token
handling and number checks are all built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.csv_text import (
    MISSING_TOKENS,
    null_if_missing,
    split_fields,
    strip_carriage_return,
    to_integer,
    to_number,
    unquote,
)
from riskspark.operators.joins import join_checked
from riskspark.schema import INTEGER_COLUMNS, NUMBER_COLUMNS, TRANSACTION_COLUMNS

# Columns a scan returns: every transaction column plus the optional
# subscription column some exports add, in this order.
SCAN_TEXT_COLUMNS = [
    "TransactionId",
    "BatchId",
    "AccountId",
    "SubscriptionId",
    "CustomerId",
    "CurrencyCode",
    "CountryCode",
    "ProviderId",
    "ProductId",
    "ProductCategory",
    "ChannelId",
    "Amount",
    "Value",
    "TransactionStartTime",
    "PricingStrategy",
    "FraudResult",
]


_BOUND_COLUMNS = list(dict.fromkeys([*SCAN_TEXT_COLUMNS, *TRANSACTION_COLUMNS]))


def _index_name(column: str) -> str:
    return f"_i_{column}"


def _header_table(lines: DataFrame) -> DataFrame:
    """One row per file: its field count and the 1-based position of every known column."""
    header = F.coalesce(
        F.transform(split_fields(strip_carriage_return("line")), unquote), F.array().cast("array<string>")
    )
    return (
        lines.where(F.col("line_no") == 1)
        .select("file_name", header.alias("_header"))
        .select(
            "file_name",
            F.size("_header").alias("_n_header"),
            *[F.array_position("_header", F.lit(c)).cast("int").alias(_index_name(c)) for c in _BOUND_COLUMNS],
        )
    )


def tokenized_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their raw fields and their file's column positions.

    Output: ``file_name, line_no, line`` (carriage return dropped), ``_fields``
    (raw fields, quotes still on), ``_n_fields``, ``_n_header`` and one
    ``_i_<column>`` position per known column (0 when the file lacks it).
    Empty lines are skipped. The header table is one row per file, so it is
    broadcast once its size is checked.
    """
    text = strip_carriage_return("line")
    data = (
        lines.where(F.col("line_no") > 1)
        .select("file_name", "line_no", text.alias("line"))
        .where(F.col("line") != "")
        # Non-null by construction: a nullable field count would let the
        # optimizer infer a null check on it and run the tokeniser twice.
        .withColumn("_fields", F.coalesce(split_fields("line"), F.array().cast("array<string>")))
        .withColumn("_n_fields", F.size("_fields"))
    )
    return join_checked(data, _header_table(lines), "file_name", "inner", row_bytes=256)


def _raw_name(column: str) -> str:
    return f"_raw_{column}"


def bound_lines(lines: DataFrame, missing_tokens=MISSING_TOKENS) -> DataFrame:
    """Data lines with every known column bound by its file's header, as text.

    Columns: ``file_name, line_no, line, _n_fields, _n_header`` and one text
    column per known column: unquoted, missing tokens as null, null when the
    file lacks the column or the line is too short. Each step is its own
    projection over plain columns, so the generated code stays small.
    """
    tok = tokenized_lines(lines)
    keep = ["file_name", "line_no", "line", "_n_fields", "_n_header"]
    raw = tok.select(
        *keep,
        *[
            F.when(F.col(_index_name(c)) > 0, F.try_element_at(F.col("_fields"), F.col(_index_name(c)))).alias(
                _raw_name(c)
            )
            for c in _BOUND_COLUMNS
        ],
    )
    unquoted = raw.select(*keep, *[unquote(F.col(_raw_name(c))).alias(_raw_name(c)) for c in _BOUND_COLUMNS])
    return unquoted.select(*keep, *[null_if_missing(F.col(_raw_name(c)), missing_tokens).alias(c) for c in _BOUND_COLUMNS])


def scan_csv_lines(lines: DataFrame, missing_tokens=MISSING_TOKENS) -> DataFrame:
    """Read export lines into typed rows, binding columns by header name.

    A line with fewer fields than its header gets nulls for the rest; one with
    more is left out. Integer and decimal columns that hold no number become
    null. ``TransactionStartTime`` stays text.
    """
    bound = bound_lines(lines, missing_tokens).where(F.col("_n_fields") <= F.col("_n_header"))
    cols = []
    for name in SCAN_TEXT_COLUMNS:
        c = F.col(name)
        if name in INTEGER_COLUMNS:
            c = to_integer(c)
        elif name in NUMBER_COLUMNS:
            c = to_number(c)
        cols.append(c.alias(name))
    return bound.select(F.col("file_name"), F.col("line_no").cast("long"), *cols)


def validate_csv_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its bound text and the list of reasons it is invalid.

    A line is valid when it has exactly its header's field count and its
    integer and decimal columns parse where present. Output: ``file_name,
    line_no, line``, the transaction columns as text and ``reasons``
    (empty for valid lines).
    """
    bound = bound_lines(lines)
    checks = [F.when(F.col("_n_fields") != F.col("_n_header"), F.lit("field_count"))]
    for name in INTEGER_COLUMNS:
        c = F.col(name)
        checks.append(F.when(c.isNotNull() & to_integer(c).isNull(), F.lit(f"bad_integer:{name}")))
    for name in NUMBER_COLUMNS:
        c = F.col(name)
        checks.append(F.when(c.isNotNull() & to_number(c).isNull(), F.lit(f"bad_number:{name}")))
    return bound.select(
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        "line",
        *TRANSACTION_COLUMNS,
        F.array_compact(F.array(*checks)).alias("reasons"),
    )


def typed_transactions(validated: DataFrame) -> DataFrame:
    """Valid lines of :func:`validate_csv_lines` cast to the transaction types."""
    cols = []
    for name in TRANSACTION_COLUMNS:
        c = F.col(name)
        if name in INTEGER_COLUMNS:
            c = to_integer(c)
        elif name in NUMBER_COLUMNS:
            c = to_number(c)
        cols.append(c.alias(name))
    return validated.where(F.size("reasons") == 0).select("file_name", "line_no", *cols)
