"""Start-time parsing: wall clock kept, zones ignored, anything non-ISO null; strict mode fails."""

import datetime as dt
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskspark.functions.time import parse_instant, parse_wallclock
from riskspark.operators.ingest import parse_start_instants_strict
from tests.helpers import transactions

CASES = [
    ("2018-11-15T23:30:00+03:00", dt.datetime(2018, 11, 15, 23, 30)),
    ("2024-07-01T05:37:49Z", dt.datetime(2024, 7, 1, 5, 37, 49)),
    ("2024-07-01 05:37:49", dt.datetime(2024, 7, 1, 5, 37, 49)),
    ("2024-10-21T09:55:55.898460Z", dt.datetime(2024, 10, 21, 9, 55, 55, 898460)),
    ("2024-10-05T21:22:41-05:00", dt.datetime(2024, 10, 5, 21, 22, 41)),
    ("2018-02-30T00:00:00Z", None),
    ("2024-13-01T10:00:00Z", None),
    ("0000-00-00 00:00:00", None),
    ("08/26/2024 21:16", None),
    (" 2024-07-01T05:37:49Z", None),
    ("2024-07-01", None),
    ("", None),
    ("   ", None),
    ("junk", None),
    (None, None),
]


def test_parse_wallclock(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "s string")
    got = [r["t"] for r in df.select(parse_wallclock("s").alias("t")).collect()]
    assert got == [e for _, e in CASES]


def test_parse_instant_applies_offsets(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([("2018-11-15T23:30:00+03:00",), ("2018-11-15T20:30:00",), ("2018-11-15T15:00:00-05:30",)], "s string")
    got = [r["t"] for r in df.select(parse_instant("s").alias("t")).collect()]
    assert got[0] == got[1] == dt.datetime(2018, 11, 15, 20, 30)
    assert got[2] == dt.datetime(2018, 11, 15, 20, 30)


def test_strict_parse_fails_naming_the_value(spark):
    rows = [
        {"TransactionId": "T1", "TransactionStartTime": "2018-11-15T23:30:00+03:00"},
        {"TransactionId": "T2", "TransactionStartTime": "2018-02-30T00:00:00Z"},
    ]
    with pytest.raises(PySparkException, match="2018-02-30"):
        parse_start_instants_strict(transactions(spark, rows)).collect()


def test_strict_parse_accepts_clean_text(spark):
    rows = [
        {"TransactionId": "T1", "TransactionStartTime": "2018-11-15T23:30:00+03:00"},
        {"TransactionId": "T2", "TransactionStartTime": None},
    ]
    got = parse_start_instants_strict(transactions(spark, rows)).orderBy("TransactionId").collect()
    assert got[1]["start_instant"] is None
    assert got[0]["start_instant"] is not None


def test_time_features_ignore_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10T02:30:00",)], "s string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(F.hour(parse_wallclock("s")).alias("h")).collect()[0]
        assert row["h"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_time_is_matched_against_one_pattern(spark):
    """Readers of transactions parse the time of every row, often more than once."""
    times = spark.range(1).select(parse_wallclock(F.col("id").cast("string")).alias("t"))
    plan = times._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("rlike|regexp_", plan.lower())) == 1
