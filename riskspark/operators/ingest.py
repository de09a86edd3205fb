"""Loading and row-level shaping of raw transactions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.columns import code_label
from riskspark.functions.time import parse_instant, parse_wallclock
from riskspark.operators.positions import with_sorted_position
from riskspark.schema import START_TIME, TRANSACTION_ID, VALUE


def drop_columns(df: DataFrame, columns: Iterable[str], strict: bool = True) -> DataFrame:
    """Drop columns; with ``strict`` a missing column is an error, as in a schema check."""
    columns = list(columns)
    if strict:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"cannot drop missing columns {missing}; present: {df.columns}")
    return df.drop(*columns)


def load_transactions(raw: DataFrame) -> DataFrame:
    """Parse start times as zone-less wall clock and drop the redundant ``Value``.

    Every row is kept, repeats included; other columns are unchanged. Fails if
    ``Value`` is absent, since its absence means the input is not an export.
    """
    df = drop_columns(raw, [VALUE], strict=True)
    return df.withColumn(START_TIME, parse_wallclock(START_TIME))


def with_time_features(loaded: DataFrame, time_col: str = START_TIME) -> DataFrame:
    """Add hour, day of month, month and year of the wall-clock start time."""
    t = F.col(time_col)
    return loaded.withColumns(
        {
            "TransactionHour": F.hour(t).cast("int"),
            "TransactionDay": F.dayofmonth(t).cast("int"),
            "TransactionMonth": F.month(t).cast("int"),
            "TransactionYear": F.year(t).cast("int"),
        }
    )


def transaction_time_features(raw: DataFrame) -> DataFrame:
    loaded = raw.select(TRANSACTION_ID, "CustomerId", parse_wallclock(START_TIME).alias(START_TIME))
    return with_time_features(loaded)


def categorical_code_labels(raw: DataFrame, columns=("CountryCode", "PricingStrategy")) -> DataFrame:
    """Integer codes as categorical text labels (``255`` -> ``'255'``, null stays null)."""
    return raw.select(TRANSACTION_ID, *[code_label(c).alias(c) for c in columns])


def parse_start_instants_strict(raw: DataFrame) -> DataFrame:
    """Parse start times as instants, failing the job on any malformed value.

    Text without a zone means UTC. One aggregate over all rows checks them first
    and raises an error that names a malformed value, so the job fails whatever
    the caller goes on to read of the result.
    """
    text = F.col(START_TIME)
    instant = parse_instant(text)
    checked = F.when(
        text.isNotNull() & instant.isNull(),
        F.raise_error(F.concat(F.lit("malformed TransactionStartTime: '"), text, F.lit("'"))),
    ).otherwise(instant)
    raw.agg(F.max(checked)).collect()
    return raw.select(TRANSACTION_ID, instant.cast("timestamp").alias("start_instant"))


def transaction_head(raw: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows in a stated order: id, then start-time text, then amount."""
    return raw.orderBy(
        F.col(TRANSACTION_ID).asc_nulls_last(),
        F.col(START_TIME).asc_nulls_last(),
        F.col("Amount").asc_nulls_last(),
    ).limit(n)


def transactions_newest_first(raw: DataFrame) -> DataFrame:
    """All rows newest first (null times last, then id), numbered 1..n.

    The sort is a range-partitioned global sort; positions come from per
    partition counts, so no single task sees all rows.
    """
    rows = raw.select(
        TRANSACTION_ID, "CustomerId", parse_wallclock(START_TIME).alias("start_time"), "Amount"
    )
    ordered = rows.orderBy(
        F.col("start_time").desc_nulls_last(),
        F.col(TRANSACTION_ID).asc_nulls_last(),
        # Reruns give rows that tie on time and id the same positions.
        F.col("CustomerId").asc_nulls_last(),
        F.col("Amount").asc_nulls_last(),
    )
    return with_sorted_position(ordered, "position").select(
        "position", TRANSACTION_ID, "CustomerId", "start_time", "Amount"
    )
