"""Streaming jobs: arrival in several files, restarts, and equality with the batch jobs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from riskspark.operators.ingest import load_transactions
from riskspark.plans import incremental
from riskspark.sources.tables import read_transactions
from riskspark.streaming import inactivity
from tests.compare import compare
from tests.helpers import transactions

SNAPSHOT = "2025-01-01 00:00:00"


@pytest.fixture(scope="module")
def staged(spark, sf0001):
    """The table split by batch into two sets of files: an early wave and a late wave."""
    raw = read_transactions(spark, sf0001)
    batches = sorted(r["BatchId"] for r in raw.select("BatchId").distinct().collect())
    cut = batches[len(batches) // 2]
    landing = tempfile.mkdtemp(prefix="landing-")
    # The late wave holds the older batches, so rows arrive out of time order.
    raw.where(F.col("BatchId") >= cut).repartition(3).write.parquet(f"{landing}/wave1")
    raw.where(F.col("BatchId") < cut).repartition(2).write.parquet(f"{landing}/wave2")
    return raw, landing


def test_incremental_aggregates_restart(spark, sf0001):
    raw = read_transactions(spark, sf0001)
    root = tempfile.mkdtemp(prefix="incremental-")
    batches = sorted(r["BatchId"] for r in raw.select("BatchId").distinct().collect())
    cut = batches[len(batches) // 3]
    v1 = incremental.apply_batches(raw.where(F.col("BatchId") < cut), root)
    v2 = incremental.apply_batches(raw, root)
    v3 = incremental.apply_batches(raw, root)
    assert v1 < v2 == v3
    got = incremental.current_aggregates(spark, root, v3)
    once = incremental.customer_table(incremental.batch_statistics(raw))
    assert compare(got.toPandas(), once.toPandas(), rel=1e-9, abs_=1e-6) is None


def test_alerts_are_raised_once_and_withdrawn_by_late_rows(spark):
    """Batches out of time order; one is run again, as after a failure."""
    root = tempfile.mkdtemp(prefix="watch-")
    watch = inactivity.InactivityWatch(root)

    def batch(*rows):
        return transactions(spark, [{"CustomerId": c, "TransactionStartTime": f"2024-{day}T00:00:00Z"} for c, day in rows])

    def log(epoch):
        rows = inactivity.alert_log(spark, root).where(F.col("epoch") == epoch).collect()
        return sorted((r.CustomerId, f"{r.last_time:%m-%d}", r.change) for r in rows)

    watch(batch(("a", "07-01"), ("b", "07-01"), ("b", "07-20")), 0)
    assert log(0) == []
    moved_on = batch((None, "08-01"), ("c", "07-31"))  # the clock also runs on rows without a customer
    for _ in range(2):
        watch(moved_on, 1)
        assert log(1) == [("a", "07-01", "raised")]
    watch(batch(("a", "07-31"), ("b", "09-30")), 2)  # exactly 30 days after the first, and a return
    assert log(2) == [("a", "07-01", "withdrawn"), ("a", "07-31", "raised"), ("b", "07-20", "raised"), ("c", "07-31", "raised")]
    watch(batch((None, "06-01")), 3)
    assert log(3) == []
    found = {(r.CustomerId, f"{r.last_time:%m-%d}", r.returned_at and f"{r.returned_at:%m-%d}") for r in inactivity.current_lapses(spark, root).collect()}
    assert found == {("a", "07-31", None), ("b", "07-20", "09-30"), ("c", "07-31", None)}
