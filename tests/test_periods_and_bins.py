"""Quantiles of periods, survival curves and supervised bins against plain versions."""

import datetime as dt
import random

import pytest

from riskspark.operators.binning import monotone, numeric_bins
from riskspark.operators.ingest import load_transactions
from riskspark.operators.periods import daily_summaries, quantiles_of_periods
from riskspark.operators.survival import survival_curve
from tests.helpers import transactions


@pytest.fixture(scope="module")
def amounts():
    rng = random.Random(12)
    sizes = {0: 1, 1: 3000, 2: 7, 5: 900, 8: 2, 9: 1500, 40: 60}
    rows = [(day, rng.choice([round(rng.gauss(0, 50), 1), 5.0, None, float("nan")])) for day, n in sizes.items() for _ in range(n)]
    return rows + [(3, None)]


def loaded(spark, amounts):
    start = dt.datetime(2024, 9, 1, 23, 59, 59)
    return load_transactions(
        transactions(
            spark,
            [{"TransactionId": "T", "Amount": a, "TransactionStartTime": (start + dt.timedelta(days=d)).isoformat() + "Z"} for d, a in amounts],
        )
    )


def test_quantiles_lie_within_a_hundredth_of_their_rank(spark, amounts):
    # The last third of the rows comes later, and adds to days that have a summary already.
    summaries = [daily_summaries(loaded(spark, part)) for part in (amounts[::3] + amounts[1::3], amounts[2::3])]
    got = quantiles_of_periods(summaries[0].unionByName(summaries[1])).collect()
    assert len(got) == 3 * len({d for d, _ in amounts})
    for r in got:
        last = (r.day - dt.date(2024, 9, 1)).days
        values = [a for d, a in amounts if last - r.window_days < d <= last and a is not None and a == a]
        n = len(values)
        assert r["count"] == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert (q is None) if not n else q in values
            assert not n or sum(v < q for v in values) <= (p + 0.01) * n and sum(v <= q for v in values) >= (p - 0.01) * n


def test_new_days_leave_earlier_ones_alone(spark, amounts):
    before = daily_summaries(loaded(spark, [x for x in amounts if x[0] < 9])).checkpoint()
    after = before.unionByName(daily_summaries(loaded(spark, [x for x in amounts if x[0] >= 9])))
    old = sorted(quantiles_of_periods(before).collect(), key=str)
    assert old == sorted(quantiles_of_periods(after).where("day < '2024-09-10'").collect(), key=str)


def test_survival_equals_a_table_worked_by_hand(spark):
    # Days from the first to the last transaction, and whether that lies 30 days or more before the snapshot.
    spans = [(0, True), (0, False), (3, True), (3, True), (3, False), (8, False), (10, True)]
    rows = []
    for i, (days, lapsed) in enumerate(spans):
        last = dt.datetime(2024, 12, 2 if lapsed else 3)
        for t in (last - dt.timedelta(days=days), last):
            rows.append({"CustomerId": f"C{i}", "ChannelId": "web", "TransactionStartTime": t.isoformat() + "Z"})
    rows += [{"CustomerId": "C9", "ChannelId": c, "TransactionStartTime": "2024-12-01T00:00:00Z"} for c in ("z", None, "app")]
    rows += [{"CustomerId": "C8", "TransactionStartTime": None}, {"CustomerId": None, "TransactionStartTime": "2024-12-01T00:00:00Z"}]
    got = survival_curve(load_transactions(transactions(spark, rows)), "2025-01-01").orderBy("ChannelId", "day").collect()
    web = [(0, 7, 1, 1, 6 / 7), (3, 5, 2, 1, 6 / 7 * 3 / 5), (8, 2, 0, 1, 6 / 7 * 3 / 5), (10, 1, 1, 0, 0.0)]
    assert [tuple(r)[:-1] for r in got] == [("app", 0, 1, 1, 0)] + [("web", *x[:-1]) for x in web]
    assert [r.survival for r in got] == pytest.approx([0.0] + [x[-1] for x in web])


def closed_bins(pairs, least):
    """Bins of at least ``least`` rows by walking the sorted values once."""
    bins, new = [], []
    for value in sorted({v for v, _ in pairs}):
        new += [(v, y) for v, y in pairs if v == value]
        if len(new) >= least:
            bins.append(new)
            new = []
    if new:
        bins[-1:] = [bins[-1] + new] if bins else [new]
    return [[min(b)[0], max(b)[0], sum(y for _, y in b), len(b)] for b in bins]


def test_bins_hold_their_least_size_and_are_monotone(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(600):
        x = rng.choice([rng.random(), 0.5, 2.0])
        rows.append((int(rng.random() < 0.2 + 0.3 * x), x, rng.choice([None, float("nan"), -x]), 1.0))
    table = spark.createDataFrame(rows + [(None, 9.0, 9.0, 9.0)], "is_high_risk int, up double, down double, same double").repartition(5)
    got = numeric_bins(table, ["up", "down", "same"]).collect()
    for column, feature in enumerate(["up", "down", "same"], 1):
        found = [r for r in got if r.feature == feature]
        assert (sum(r.customers for r in found), sum(r.high_risk for r in found)) == (600, sum(r[0] for r in rows))
        assert len({r.iv for r in found}) == 1 and (found[0].bin == 0) == (feature == "down")
        start = closed_bins([(r[column], r[0]) for r in rows if r[column] is not None and r[column] == r[column]], 30)
        bins = [[r.lower, r.upper, r.high_risk, r.customers] for r in found if r.bin]
        assert bins == monotone(start, feature != "down")
        shares = [r.high_risk / r.customers for r in found if r.bin]
        assert shares == sorted(set(shares), reverse=feature == "down") and all(b[3] >= 30 for b in bins)
    with pytest.raises(ValueError, match="with and without"):
        numeric_bins(table.where("is_high_risk = 1"), ["up"])
