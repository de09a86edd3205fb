"""Small numeric and null-handling column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def clean_amount(c) -> Column:
    """A double with NaN turned into null, so that it is skipped like a missing value."""
    col = as_column(c).cast("double")
    return F.nanvl(col, F.lit(None).cast("double"))


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    d = as_column(denominator)
    return F.when(d != 0, as_column(numerator).cast("double") / d.cast("double"))


def signed_log1p(c) -> Column:
    """sign(x) * ln(1 + |x|): log scale that keeps 0 at 0 and refunds negative."""
    x = as_column(c)
    return F.signum(x) * F.log1p(F.abs(x))


def zscore(c, mean, std) -> Column:
    """(x - mean) / std, or 0 when std is 0 (a constant feature); null stays null."""
    x = as_column(c)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        F.lit(std) == 0, F.lit(0.0)
    ).otherwise((x - F.lit(mean)) / F.lit(std))


def code_label(c) -> Column:
    """Decimal text of an integer code; null stays null (never 'nan' or 'None')."""
    return as_column(c).cast("long").cast("string")
