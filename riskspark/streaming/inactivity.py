"""Alerts for customers who have stopped transacting, kept right while rows arrive in any order.

A customer's state is the list of stretches in which no two neighbouring
transactions lie further apart than the time allowed. That is a handful of times
however many rows there are, and it can take in a late row at any point: the row
lengthens a stretch, joins two, or opens one of its own. Every stretch but a
running one ends in a lapse.

Each micro-batch writes the customers it changed, the latest time seen, and a log
of the alerts that came up or were disproved. A batch that is run again after a
failure starts from the same earlier state and replaces its own output, so no
alert is reported twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.functions.time import parse_wallclock, wallclock_literal
from riskspark.schema import CUSTOMER_ID, START_TIME
from riskspark.session import checkpoint_dir
from riskspark.streaming.sinks import EpochSink, run_until_caught_up

_STATE = f"{CUSTOMER_ID} string, stretches array<struct<start: timestamp_ntz, end: timestamp_ntz>>"

#: Micro-batches after which the changed customers are merged into one table.
COMPACT_EVERY = 8


def _days(days: int) -> Column:
    return F.expr(f"interval {int(days)} days")


def _merged(stretches: DataFrame, lapse_days: int) -> DataFrame:
    """``start`` and ``end`` per customer, with stretches that are close enough made one."""
    order = Window.partitionBy(CUSTOMER_ID).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = stretches.withColumn("apart", F.coalesce(F.col("start") > reached + _days(lapse_days), F.lit(True)).cast("int"))
    return (
        apart.withColumn("nth", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(CUSTOMER_ID, "nth").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("nth")
    )


def _arrived(timed: DataFrame, lapse_days: int) -> DataFrame:
    """Stretches of the rows of one batch. Rows of a day come first as one, so no task holds all of a customer's."""
    days = timed.where(F.col(CUSTOMER_ID).isNotNull()).groupBy(CUSTOMER_ID, F.to_date("time")).agg(F.min("time").alias("start"), F.max("time").alias("end"))
    return _merged(days.select(CUSTOMER_ID, "start", "end"), lapse_days)


def _listed(state: DataFrame) -> DataFrame:
    return state.select(CUSTOMER_ID, F.inline("stretches"))


def lapses(state: DataFrame, clock, lapse_days: int) -> DataFrame:
    """The lapses that have come about by ``clock``, the latest time of any row."""
    numbered = state.select(CUSTOMER_ID, "stretches", F.posexplode("stretches").alias("nth", "stretch"))
    return numbered.select(
        CUSTOMER_ID,
        F.col("stretch.end").alias("last_time"),
        (F.col("stretch.end") + _days(lapse_days)).alias("alert_time"),
        F.get("stretches", F.col("nth") + 1)["start"].alias("returned_at"),
    ).where(F.col("alert_time") <= (wallclock_literal(clock) if clock is not None else F.lit(None)))


class InactivityWatch:
    """``foreachBatch`` target that keeps stretches, clock and alert log under ``root``."""

    def __init__(self, root: str, lapse_days: int = 30):
        if lapse_days < 1:
            raise ValueError("a lapse takes at least one day")
        self.lapse_days = lapse_days
        self.customers, self.clock, self.log = (EpochSink(f"{root}/{part}") for part in ("customers", "clock", "log"))

    def state(self, spark: SparkSession, before: int | None = None) -> tuple[DataFrame, object]:
        """All customers' stretches and the clock, as they were before a micro-batch."""
        customers, clock = self.customers.current(spark, [CUSTOMER_ID], before), self.clock.read(spark)
        if customers is None or clock is None:
            return spark.createDataFrame([], _STATE), None
        seen = clock if before is None else clock.where(F.col("epoch") < before)
        return customers, seen.agg(F.max("latest")).first()[0]

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_dir(spark)
        timed = batch.select(CUSTOMER_ID, parse_wallclock(START_TIME).alias("time")).where("time is not null")
        old, old_clock = self.state(spark, epoch_id)
        arrived = _arrived(timed, self.lapse_days).checkpoint()
        known = _listed(old.join(arrived.select(CUSTOMER_ID).distinct(), CUSTOMER_ID, "left_semi"))
        changed = _merged(known.unionByName(arrived), self.lapse_days).groupBy(CUSTOMER_ID).agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("stretches")
        )
        self.customers(changed, epoch_id)
        self.clock(timed.agg(F.max("time").alias("latest")), epoch_id)

        new, clock = self.state(spark, epoch_id + 1)
        before, after = lapses(old, old_clock, self.lapse_days), lapses(new, clock, self.lapse_days)
        key = [CUSTOMER_ID, "last_time"]
        raised = after.join(before, key, "left_anti").withColumn("change", F.lit("raised"))
        withdrawn = before.join(after, key, "left_anti").withColumn("change", F.lit("withdrawn"))
        self.log(raised.unionByName(withdrawn).drop("returned_at"), epoch_id)


def inactivity_stream(stream: DataFrame, root: str, lapse_days: int = 30) -> None:
    """Take in what has arrived and report who has stopped transacting."""
    watch = InactivityWatch(root, lapse_days)
    run_until_caught_up(stream.writeStream.foreachBatch(watch), f"{root}/_checkpoint")
    watch.customers.compact(stream.sparkSession, [CUSTOMER_ID], min_new_epochs=COMPACT_EVERY)


def current_lapses(spark: SparkSession, root: str, lapse_days: int = 30) -> DataFrame:
    """Every lapse that holds by now, with the customer's next transaction if there was one."""
    return lapses(*InactivityWatch(root, lapse_days).state(spark), lapse_days)


def alert_log(spark: SparkSession, root: str) -> DataFrame:
    """Alerts in the order they were ``raised`` or, after a late row, ``withdrawn`` (``epoch`` numbers the batches)."""
    return InactivityWatch(root).log.read(spark)
