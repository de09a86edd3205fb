"""Column expressions: time parsing, numeric cleaning and CSV tokenising."""

from riskspark.functions.columns import (
    as_column,
    clean_amount,
    code_label,
    safe_ratio,
    signed_log1p,
    zscore,
)
from riskspark.functions.csv_text import MISSING_TOKENS, parse_fields, to_integer, to_number
from riskspark.functions.time import (
    ISO_DATETIME_PATTERN,
    is_iso_datetime,
    parse_instant,
    parse_wallclock,
    wallclock_epoch_micros,
    wallclock_literal,
    whole_days_between,
)

__all__ = [
    "ISO_DATETIME_PATTERN",
    "MISSING_TOKENS",
    "as_column",
    "clean_amount",
    "code_label",
    "is_iso_datetime",
    "parse_fields",
    "parse_instant",
    "parse_wallclock",
    "safe_ratio",
    "signed_log1p",
    "to_integer",
    "to_number",
    "wallclock_epoch_micros",
    "wallclock_literal",
    "whole_days_between",
    "zscore",
]
