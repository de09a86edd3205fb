"""Supervised bins of numeric features, along which the risk only rises or only falls."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators.evaluation import counts_below

BIN_SCHEMA = "feature string, bin int, lower double, upper double, customers long, high_risk long, woe double, iv double"


def _first_bins(values: DataFrame, least: float) -> dict[str, list[list]]:
    """Per feature its bins ``[lower, upper, ones, rows]`` of at least ``least`` rows, equal values together.

    Each round closes the next bin of every feature, so there are at most as many
    rounds as bins, and only the bins' ends leave the executors.
    """
    upto = values.withColumns({"ones_upto": F.col("ones_below") + F.col("ones"), "rows_upto": F.col("ones_below") + F.col("zeros_below") + F.col("ones") + F.col("zeros")})
    bins: dict[str, list[list]] = {r["feature"]: [] for r in upto.select("feature").distinct().collect()}
    done = {feature: (0, 0) for feature in bins}
    while done:
        start = F.create_map(*[F.lit(x) for feature, (_, rows) in done.items() for x in (feature, rows)])[F.col("feature")]
        end = F.struct("score", "ones_upto", "rows_upto")
        left = upto.where(F.col("feature").isin(list(done)) & (F.col("rows_upto") > start))
        found = left.groupBy("feature").agg(
            F.min("score").alias("lower"), F.min(F.when(F.col("rows_upto") - start >= least, end)).alias("closed"), F.max(end).alias("rest")
        )
        ends = {r["feature"]: r for r in found.collect()}
        for feature, (ones, rows) in list(done.items()):
            row = ends.get(feature)
            if row is None:
                del done[feature]
                continue
            end = row["closed"] or row["rest"]
            new = [row["lower"], end["score"], end["ones_upto"] - ones, end["rows_upto"] - rows]
            if row["closed"] is None and bins[feature]:
                _, upper, more_ones, more_rows = new
                last = bins[feature][-1]
                last[1:] = [upper, last[2] + more_ones, last[3] + more_rows]
            else:
                bins[feature].append(new)
            done[feature] = (end["ones_upto"], end["rows_upto"])
    return bins


def monotone(bins: list[list], rising: bool) -> list[list]:
    """Neighbouring bins merged until the share of ones rises (or falls) at every step."""
    kept: list[list] = []
    for lower, upper, ones, rows in bins:
        kept.append([lower, upper, ones, rows])
        while len(kept) > 1:
            (_, _, a, n), (_, end, b, m) = kept[-2:]
            if (a * m < b * n) if rising else (a * m > b * n):
                break
            kept[-2:] = [[kept[-2][0], end, a + b, n + m]]
    return kept


def _evidence(bins: list[list], ones: int, rows: int) -> tuple[list[float], float]:
    """Weight of Evidence of each bin, and their Information Value, with half a customer added to each count."""
    shares = [((b[2] + 0.5) / ones, (b[3] - b[2] + 0.5) / (rows - ones)) for b in bins]
    weights = [math.log(e / g) for e, g in shares]
    return weights, sum((e - g) * w for (e, g), w in zip(shares, weights))


def numeric_bins(customers: DataFrame, features: list[str], label: str = "is_high_risk", bins: int = 20) -> DataFrame:
    """Monotone bins of each feature with Weight of Evidence and Information Value.

    A first pass gives bins of at least one ``bins``-th of all labelled customers;
    neighbours that break the order are then merged, in the direction with the
    greater Information Value. Bin 0 holds a feature's missing values (null or
    NaN), if it has any. Customers without a label are left out; both labels must occur.
    """
    known = customers.where(F.col(label).isNotNull())
    total = known.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(label) == 1, 1)).alias("ones")).first()
    if not 0 < total["ones"] < total["rows"]:
        raise ValueError("binning needs customers with and without high risk")
    columns = {f: F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")) for f in features}
    long = known.select(F.col(label).alias("label"), *[c.alias(f) for f, c in columns.items()]).unpivot("label", features, "feature", "value")
    missing = long.where("value is null").groupBy("feature").agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("label") == 1, 1)).alias("ones"))
    empty = {r["feature"]: [None, None, r["ones"], r["rows"]] for r in missing.collect()}
    found = _first_bins(counts_below(long.where("value is not null"), "feature", "label", "value"), total["rows"] / bins)
    rows = []
    for feature in features:
        start = [empty[feature]] if feature in empty else []
        options = [start + monotone(found.get(feature, []), rising) for rising in (True, False)]
        best = max(options, key=lambda option: _evidence(option, total["ones"], total["rows"])[1])
        weights, value = _evidence(best, total["ones"], total["rows"])
        rows += [
            (feature, i + (not start), b[0], b[1], b[3], b[2], woe, value) for i, (b, woe) in enumerate(zip(best, weights))
        ]
    return customers.sparkSession.createDataFrame(rows, BIN_SCHEMA)
