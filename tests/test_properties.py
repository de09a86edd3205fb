"""Property tests: generated inputs, each batch checked in one Spark job."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskspark.functions.csv_text import split_fields, unquote
from riskspark.functions.time import wallclock_literal, whole_days_between
from riskspark.operators.quantiles import exact_quantiles

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

field_text = st.text(alphabet=st.sampled_from(list('ab ,"x1-;')), max_size=8)


@SETTINGS
@given(rows=st.lists(st.lists(field_text, min_size=1, max_size=6), min_size=1, max_size=40),
       quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_csv_fields_round_trip(spark, rows, quoting):
    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, quoting=quoting, lineterminator="").writerow(fields)
        lines.append((buf.getvalue(),))
    df = spark.createDataFrame(lines, "line string")
    got = df.select(F.transform(split_fields("line"), unquote).alias("f")).collect()
    for fields, row in zip(rows, got):
        assert row["f"] == fields


@SETTINGS
@given(values=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=300),
       parts=st.integers(min_value=1, max_value=6))
def test_exact_quantiles_match_numpy(spark, values, parts):
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(parts)
    probs = (0.0, 0.25, 0.5, 0.75, 1.0)
    got, n = exact_quantiles(df, "v", probs)
    assert n == len(values)
    for p, q in zip(probs, got):
        assert math.isclose(q, float(np.quantile(values, p)), rel_tol=0, abs_tol=1e-9)


instants = st.datetimes(min_value=dt.datetime(2018, 1, 1), max_value=dt.datetime(2026, 1, 1))


@SETTINGS
@given(times=st.lists(instants, min_size=1, max_size=50), snapshot=instants)
def test_whole_days_rounds_down(spark, times, snapshot):
    df = spark.createDataFrame([(t.isoformat(sep=" "),) for t in times], "t string")
    got = df.select(
        whole_days_between(F.col("t").cast("timestamp_ntz"), wallclock_literal(snapshot.isoformat(sep=" "))).alias("d")
    ).collect()
    for t, row in zip(times, got):
        assert row["d"] == math.floor((snapshot - t) / dt.timedelta(days=1))


@SETTINGS
@given(lines=st.lists(st.text(alphabet=st.sampled_from(list("ab ,x1-;\t")), max_size=20), min_size=1, max_size=40))
def test_quote_free_lines_split_at_every_comma(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = df.select(split_fields("line").alias("f")).collect()
    for line, row in zip(lines, got):
        assert row["f"] == line.split(",")
