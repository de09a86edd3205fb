"""Exploratory profile of the raw transactions as distributed aggregates.

Charts of the exploratory analysis are produced as the tables behind them:
histogram bins, density curve points, box-plot statistics and frequency
tables. Only summary numbers (min, max, quantiles, fences: a handful of
values) come back to the driver, where they become literals in the next pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions.columns import clean_amount, safe_ratio, signed_log1p, zscore
from riskspark.functions.time import parse_wallclock
from riskspark.operators.positions import with_sorted_position
from riskspark.operators.quantiles import exact_quantiles
from riskspark.schema import CUSTOMER_ID, FRAUD, PROFILED_CATEGORIES, START_TIME, TRANSACTION_ID

QUARTILES = (0.25, 0.5, 0.75)


def _values(df: DataFrame, column: str) -> DataFrame:
    """Non-null, non-NaN values of a column as doubles, in column ``v``."""
    return df.select(clean_amount(column).alias("v")).where(F.col("v").isNotNull())


# --- shape and audit ----------------------------------------------------------------


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (every row, repeats included) and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column, in stored order: position, name, type, present and missing counts.

    One aggregate counts every column at once; NaN counts as missing in
    floating-point columns, empty text counts as present.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType))
        aggs.append(F.count(c).alias(f"_c{i}"))
    counts = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").alias("non_null_count"),
            (F.col("_rows") - F.col(f"_c{i}")).alias("null_count"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


# --- numeric summaries ----------------------------------------------------------------


def describe_values(df: DataFrame, column: str) -> dict:
    """count, mean, sample std (null below 2), min, exact quartiles, max of a column."""
    vals = _values(df, column)
    row = vals.agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    ).collect()[0]
    qs, _ = exact_quantiles(vals, "v", QUARTILES)
    n = int(row["count"])
    return {
        "count": n,
        "mean": row["mean"],
        "std": row["std"] if n >= 2 else None,
        "min": row["min"],
        "q25": qs[0],
        "q50": qs[1],
        "q75": qs[2],
        "max": row["max"],
    }


_DESCRIBE_SCHEMA = (
    "count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double"
)


def describe(df: DataFrame, column: str) -> DataFrame:
    """One-row summary of a numeric column (NaN and null left out)."""
    d = describe_values(df, column)
    return df.sparkSession.createDataFrame([d], _DESCRIBE_SCHEMA)


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """One summary row per numeric column, each over its non-null values."""
    rows = []
    for c in columns:
        d = describe_values(df, c)
        rows.append({"feature": c, **{k: (float(v) if v is not None and k != "count" else v) for k, v in d.items()}})
    return df.sparkSession.createDataFrame(rows, "feature string, " + _DESCRIBE_SCHEMA)


def skewness(df: DataFrame, column: str) -> DataFrame:
    """Population skewness m3 / m2^1.5 and its sample-adjusted form."""
    v = clean_amount(column)
    stats = df.agg(
        F.count(v).alias("n"),
        F.var_pop(v).alias("m2"),
        F.skewness(v).alias("g1"),
    )
    n = F.col("n").cast("double")
    pop = F.when((F.col("n") > 0) & (F.col("m2") > 0), F.col("g1"))
    sample = F.when(F.col("n") >= 3, pop * F.sqrt(n * (n - 1)) / (n - 2))
    return stats.select(
        F.col("n").cast("long").alias("n"),
        pop.alias("skewness_population"),
        sample.alias("skewness_sample"),
    )


def approx_quartiles(df: DataFrame, column: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (Greenwald-Khanna sketch), rank error about n / accuracy."""
    v = clean_amount(column)
    q = F.percentile_approx(v, list(QUARTILES), accuracy)
    return df.agg(F.count(v).alias("count"), q.alias("_q")).select(
        "count",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )


# --- histogram and density ---------------------------------------------------------------


def _range(vals: DataFrame):
    row = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n"),
                   F.stddev_samp("v").alias("s")).collect()[0]
    return row["lo"], row["hi"], int(row["n"]), row["s"]


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max, empty bins kept.

    The maximum falls in the last bin; a constant column is widened by 0.5 on
    each side. No rows when there are no values.
    """
    spark = df.sparkSession
    vals = _values(df, column)
    lo, hi, n, _ = _range(vals)
    schema = "bin int, lower double, upper double, count bigint"
    if n == 0:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        edges.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        )
        .orderBy("bin")
    )


# Kernel contributions beyond this many bandwidths underflow to zero in double precision.
_KERNEL_REACH = 39.0


def _density_from_counts(
    weighted: DataFrame, lo: float, hi: float, n: int, h: float, points: int, hist_bins: int
) -> DataFrame:
    """Gaussian KDE on a grid from (value ``v``, weight ``c``) rows.

    Each value only feeds the grid points within reach of its kernel: an
    exploded index range, then a partial aggregate per grid point.
    """
    spark = weighted.sparkSession
    step = (hi - lo) / (points - 1)
    first = F.greatest(F.ceil((F.col("v") - F.lit(_KERNEL_REACH * h) - F.lit(lo)) / F.lit(step)), F.lit(0))
    last = F.least(F.floor((F.col("v") + F.lit(_KERNEL_REACH * h) - F.lit(lo)) / F.lit(step)), F.lit(points - 1))
    spread = weighted.select(
        "v", "c", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point")
    )
    x = F.lit(lo) + F.col("point") * F.lit(step)
    kernel = F.exp(-F.pow((x - F.col("v")) / F.lit(h), 2) / 2) / F.lit(math.sqrt(2 * math.pi))
    sums = spread.groupBy("point").agg(F.sum(F.col("c") * kernel).alias("_k"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    density = F.coalesce(F.col("_k"), F.lit(0.0)) / F.lit(n * h)
    x_out = F.when(F.col("point") == points - 1, F.lit(hi)).otherwise(F.lit(lo) + F.col("point") * F.lit(step))
    return (
        grid.join(F.broadcast(sums), "point", "left")
        .select(
            "point",
            x_out.alias("x"),
            density.alias("density"),
            (density * F.lit(n * (hi - lo) / hist_bins)).alias("scaled_count"),
        )
        .orderBy("point")
    )


_DENSITY_SCHEMA = "point int, x double, density double, scaled_count double"


def kde_curve(df: DataFrame, column: str, points: int = 200, hist_bins: int = 50) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth s * n^(-1/5) on ``points`` grid points.

    Exact up to the kernel's reach cut-off (below 1e-21 of a kernel's peak).
    No rows for fewer than two values or zero deviation.
    """
    vals = _values(df, column)
    lo, hi, n, s = _range(vals)
    if n < 2 or not s:
        return df.sparkSession.createDataFrame([], _DENSITY_SCHEMA)
    h = s * n ** (-0.2)
    weighted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    return _density_from_counts(weighted, lo, hi, n, h, points, hist_bins)


def kde_curve_prebinned(
    df: DataFrame, column: str, points: int = 200, hist_bins: int = 50, bins_per_bandwidth: int = 100
) -> DataFrame:
    """The same density from values pre-binned to a fraction of the bandwidth.

    Values are rounded to bins ``h / bins_per_bandwidth`` wide before the
    kernel pass, so the kernel work is bounded by the range in bandwidths and
    not by the number of distinct values; each value moves by at most half a
    bin, which keeps the curve within a fraction of a percent of the exact one.
    """
    vals = _values(df, column)
    lo, hi, n, s = _range(vals)
    if n < 2 or not s:
        return df.sparkSession.createDataFrame([], _DENSITY_SCHEMA)
    h = s * n ** (-0.2)
    width = h / bins_per_bandwidth
    centre = F.lit(lo) + (F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 0.5) * F.lit(width)
    weighted = vals.groupBy(centre.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    return _density_from_counts(weighted, lo, hi, n, h, points, hist_bins)


# --- box plot -------------------------------------------------------------------------------


def box_fences(df: DataFrame, column: str) -> dict | None:
    """Quartiles, IQR and 1.5 IQR fences, or None when there are no values."""
    qs, n = exact_quantiles(_values(df, column), "v", QUARTILES)
    if n == 0:
        return None
    q1, med, q3 = qs
    iqr = q3 - q1
    return {
        "q1": q1,
        "median": med,
        "q3": q3,
        "iqr": iqr,
        "lower_fence": q1 - 1.5 * iqr,
        "upper_fence": q3 + 1.5 * iqr,
    }


_BOX_SCHEMA = (
    "q1 double, median double, q3 double, iqr double, lower_fence double, upper_fence double, "
    "lower_whisker double, upper_whisker double, outlier_count bigint"
)


def box_stats(df: DataFrame, column: str) -> DataFrame:
    """Box-plot statistics in one row: quartiles, fences, whiskers and the outlier count.

    Without values all statistics are null and there are no outliers.
    """
    spark = df.sparkSession
    f = box_fences(df, column)
    if f is None:
        return spark.createDataFrame([{"outlier_count": 0}], _BOX_SCHEMA)
    v = F.col("v")
    lf, uf = F.lit(f["lower_fence"]), F.lit(f["upper_fence"])
    row = _values(df, column).agg(
        F.min(F.when(v >= lf, v)).alias("lw"),
        F.max(F.when(v <= uf, v)).alias("uw"),
        F.count(F.when((v < lf) | (v > uf), F.lit(1))).alias("out"),
    ).collect()[0]
    return spark.createDataFrame(
        [
            {
                **f,
                "lower_whisker": min(row["lw"], f["q1"]),
                "upper_whisker": max(row["uw"], f["q3"]),
                "outlier_count": int(row["out"]),
            }
        ],
        _BOX_SCHEMA,
    )


def box_outliers(df: DataFrame, column: str = "Amount") -> DataFrame:
    """Rows whose value lies strictly beyond the box-plot fences, with the side."""
    f = box_fences(df, column)
    v = clean_amount(column)
    if f is None:
        side = F.lit(None).cast("string")
    else:
        side = F.when(v < F.lit(f["lower_fence"]), F.lit("low")).when(v > F.lit(f["upper_fence"]), F.lit("high"))
    return df.select(TRANSACTION_ID, CUSTOMER_ID, F.col(column).alias(column), side.alias("side")).where(
        F.col("side").isNotNull()
    )


# --- frequency tables ----------------------------------------------------------------------------


def _feature_counts(df: DataFrame, features: list[str]) -> DataFrame:
    long = df.select(*[F.col(c).cast("string").alias(c) for c in features]).unpivot(
        [], features, "feature", "value"
    )
    return long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("count")
    )


def top_values(df: DataFrame, features: list[str] = PROFILED_CATEGORIES, n: int = 10) -> DataFrame:
    """The ``n`` most frequent values per feature, ties to the lower value; rank 1..n.

    Per feature, one count over that column alone (the columnar scan reads just
    it, and the count is pre-aggregated before its shuffle), then a
    sort-with-limit, which Spark runs as a distributed top-k: every partition
    keeps its own ``n`` best before they are merged, so no task holds all
    distinct values of a feature. Only the at most ``n`` rows per feature are
    ranked.
    """
    order = [F.col("count").desc(), F.col("value").asc()]
    top = None
    for f in features:
        value = F.col(f).cast("string")
        part = (
            df.where(value.isNotNull())
            .groupBy(value.alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(*order)
            .limit(n)
            .select(F.lit(f).alias("feature"), "value", "count")
        )
        top = part if top is None else top.unionByName(part)
    w = Window.partitionBy("feature").orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("feature", "value", "count", "rank")


def value_shares_by_feature(df: DataFrame, features: list[str] = PROFILED_CATEGORIES) -> DataFrame:
    """Full frequency table with each value's share of the feature's non-null rows."""
    totals_row = df.agg(*[F.count(c).alias(c) for c in features]).collect()[0]
    total = F.create_map(*[x for c in features for x in (F.lit(c), F.lit(int(totals_row[c])))])
    counts = _feature_counts(df, features)
    return counts.select(
        "feature", "value", "count", (F.col("count") / F.element_at(total, F.col("feature"))).alias("share")
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value, positioned by count descending then value ascending."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    ordered = counts.orderBy(F.col("count").desc(), F.col(column).asc())
    return with_sorted_position(ordered, "position").select(column, "count", "position")


def value_shares(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Rows and share per non-null value.

    The total of non-null rows is one global count brought back as a literal,
    so the shares need no single-task window whatever the number of values.
    """
    present = df.where(F.col(column).isNotNull())
    total = present.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    counts = present.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counts.select(column, count_name, (F.col(count_name) / F.lit(float(total))).alias("share"))


# --- rates and time series ------------------------------------------------------------------------


def fraud_rate_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: transactions with a fraud outcome, frauds and their rate."""
    fraud = F.col(FRAUD)
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return (
        df.where(cond & fraud.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count(F.when(fraud == 1, F.lit(1))).alias("frauds"),
        )
        .withColumn("fraud_rate", safe_ratio("frauds", "transactions"))
    )


def provider_channel_rates(df: DataFrame) -> DataFrame:
    fraud = F.col(FRAUD)
    amount = clean_amount("Amount")
    return (
        df.where(F.col("ProviderId").isNotNull() & F.col("ChannelId").isNotNull())
        .groupBy("ProviderId", "ChannelId")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count(fraud).alias("labelled"),
            F.count(F.when(fraud == 1, F.lit(1))).alias("frauds"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"),
        )
        .select(
            "ProviderId",
            "ChannelId",
            "transactions",
            "labelled",
            "frauds",
            safe_ratio("frauds", "labelled").alias("fraud_rate"),
            "total_amount",
        )
    )


def hourly_activity(raw: DataFrame) -> DataFrame:
    """Transactions, amounts and frauds per wall-clock hour of the start time."""
    t = parse_wallclock(START_TIME)
    amount = clean_amount("Amount")
    return (
        raw.select(F.hour(t).cast("int").alias("TransactionHour"), amount.alias("a"), FRAUD)
        .where(F.col("TransactionHour").isNotNull())
        .groupBy("TransactionHour")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum("a"), F.lit(0.0)).alias("total_amount"),
            F.coalesce(F.sum(F.abs("a")), F.lit(0.0)).alias("monetary"),
            F.count(F.when(F.col(FRAUD) == 1, F.lit(1))).alias("frauds"),
        )
    )


def daily_totals(raw: DataFrame) -> DataFrame:
    """Per calendar date of the start time: transactions, debit and credit totals, customers."""
    t = parse_wallclock(START_TIME)
    a = clean_amount("Amount")
    return (
        raw.select(F.to_date(t).alias("day"), a.alias("a"), CUSTOMER_ID)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum(F.when(F.col("a") > 0, F.col("a"))), F.lit(0.0)).alias("debit_total"),
            F.coalesce(F.sum(F.when(F.col("a") < 0, -F.col("a"))), F.lit(0.0)).alias("credit_total"),
            F.count_distinct(CUSTOMER_ID).alias("customers"),
        )
    )


# --- checks on the raw columns ---------------------------------------------------------------------


def value_amount_check(df: DataFrame) -> DataFrame:
    """How often Value differs from |Amount| (NaN as missing)."""
    a = clean_amount("Amount")
    v = clean_amount("Value")
    both = a.isNotNull() & v.isNotNull()
    return df.agg(
        F.count(F.when(both, F.lit(1))).alias("checked_rows"),
        F.count(F.when(both & (v != F.abs(a)), F.lit(1))).alias("mismatched_rows"),
        F.count(F.when(a.isNotNull() & v.isNull(), F.lit(1))).alias("value_missing_rows"),
    ).withColumn("mismatch_share", safe_ratio("mismatched_rows", "checked_rows"))


def signed_log_amounts(df: DataFrame) -> DataFrame:
    """sign(Amount) * ln(1 + |Amount|) per row, and its population z-score."""
    a = clean_amount("Amount")
    logged = df.select(TRANSACTION_ID, "Amount", signed_log1p(a).alias("log_amount"))
    row = logged.agg(F.avg("log_amount").alias("m"), F.stddev_pop("log_amount").alias("s")).collect()[0]
    mean = row["m"] if row["m"] is not None else 0.0
    std = row["s"] if row["s"] is not None else 0.0
    return logged.withColumn("z_log_amount", zscore("log_amount", mean, std))


def duplicate_transaction_ids(df: DataFrame, columns: list[str]) -> DataFrame:
    """Ids held by two or more rows; distinct rows compare all columns (null = null, NaN = NaN).

    Three grouping levels, each pre-aggregated before its shuffle: exact
    copies collapse map-side into (id, row) counts, those roll up per (id,
    customer), and then per id. A hot id or a large group of copies never
    lands whole in one task, and no set of values is collected.
    """
    others = [c for c in columns if c not in (TRANSACTION_ID, CUSTOMER_ID)]
    per_row = (
        df.where(F.col(TRANSACTION_ID).isNotNull())
        .groupBy(TRANSACTION_ID, CUSTOMER_ID, *others)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_customer = per_row.groupBy(TRANSACTION_ID, CUSTOMER_ID).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return (
        per_customer.groupBy(TRANSACTION_ID)
        .agg(
            F.sum("_rows").alias("rows"),
            F.sum("_distinct").alias("distinct_rows"),
            F.count(CUSTOMER_ID).alias("customers"),
        )
        .where(F.col("rows") >= 2)
        .select(
            TRANSACTION_ID,
            F.col("rows").cast("long").alias("rows"),
            F.col("distinct_rows").cast("long").alias("distinct_rows"),
            (F.col("distinct_rows") == 1).alias("exact_repeat"),
            "customers",
        )
    )
