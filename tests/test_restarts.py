"""Jobs that run again: late batches, half-written entries, and results that callers still hold."""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskspark.functions.csv_text import parse_fields, strip_carriage_return, to_integer
from riskspark.functions.time import parse_wallclock
from riskspark.operators.ingest import parse_start_instants_strict
from riskspark.plans import csv_ingest, incremental, jobs
from riskspark.session import table_path
from riskspark.sources.csv_files import load_transaction_files
from tests.compare import compare
from tests.helpers import transactions


def test_a_late_batch_with_a_lower_id_is_applied(spark):
    root = tempfile.mkdtemp(prefix="incremental-")
    rows = transactions(spark, [{"TransactionId": f"T{i}", "CustomerId": "C", "Amount": float(i), "BatchId": b} for i, b in enumerate(["B5", "B3", "B5"], 1)])
    incremental.apply_batches(rows.where("BatchId = 'B5'"), root)
    os.remove(f"{root}/ledger/version=1/_SUCCESS")  # as if the run had died while writing its entry
    assert incremental.apply_batches(rows.where("BatchId = 'B5'"), root) == 1
    version = incremental.apply_batches(rows, root)
    assert incremental.current_aggregates(spark, root, version).first()["total_amount"] == 6.0


def test_half_written_ledger_entries_add_no_row_twice(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    lines = [(f, n, t) for f in ("a", "b") for n, t in ((1, "TransactionId,Amount"), (2, f"T{f},1"))]
    lines = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    run = csv_ingest.ingest_lines(lines, root)
    os.remove(f"{root}/files/run_id={run}/_SUCCESS")
    csv_ingest.ingest_lines(lines, root)
    assert csv_ingest.ingested_transactions(spark, root).count() == 2


@pytest.mark.parametrize("job", [jobs.customer_risk_table_job, jobs.csv_customer_risk_table_job, jobs.transaction_quarantine_job])
def test_the_first_result_outlives_a_rerun(spark, sf0001, job):
    first, second = job(spark, sf0001), job(spark, sf0001)
    assert first.count() == second.count() > 0


def test_quarantine_and_passed_rows_are_the_input(spark, sf0001):
    bad = jobs.transaction_quarantine_job(spark, sf0001)
    from riskspark.session import source_key

    path = table_path(spark, "transaction_quarantine", source_key(sf0001))
    passed = spark.read.parquet(f"{path}/passed")
    assert spark.read.parquet(f"{path}/quarantined").count() == bad.count()
    raw = jobs.read_transactions(spark, sf0001)
    assert passed.count() + bad.count() == raw.count() and passed.exceptAll(raw).isEmpty()


def test_long_and_unusual_fields_keep_their_text(spark):
    odd = ["x" * 300_000 + '""y', "a b", "in\rside", "a,b"]
    line = ",".join(f'"{x}"' for x in odd)
    row = spark.createDataFrame([(line,)], "line string").select(parse_fields("line")).first()[0]
    assert row == [x.replace('""', '"') for x in odd]
    ends = spark.createDataFrame([("a\r\r", "99999999999999999999")], "line string, n string")
    assert tuple(ends.select(strip_carriage_return("line"), to_integer("n")).first()) == ("a\r", None)


def test_an_integer_too_large_is_invalid(spark):
    lines = [("f", 1, "TransactionId,CountryCode"), ("f", 2, "T1,99999999999999999999"), ("f", 3, "T2,7")]
    root = tempfile.mkdtemp(prefix="ingest-")
    csv_ingest.ingest_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"), root)
    assert [r["reason"] for r in csv_ingest.quarantined_lines(spark, root).collect()] == ["bad_integer:CountryCode"]


def test_times_end_where_the_text_ends(spark):
    texts = ["2024-07-01T05:37:49Z\n", "2024-03-10T02:30:00Z", "03/10/2024 02:30", "13/40/2024 02:30"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:30 doesn't exist there that day
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_wallclock("t", "MM/dd/yyyy HH:mm").cast("string"))
        assert [r[0] for r in rows.collect()] == [None, "2024-03-10 02:30:00", "2024-03-10 02:30:00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_strict_parse_fails_whatever_is_read(spark):
    rows = transactions(spark, [{"TransactionId": "T1", "TransactionStartTime": t} for t in ("2024-07-01T05:37:49Z", "07/01/2024 05:37")])
    with pytest.raises(PySparkException, match="malformed TransactionStartTime"):
        parse_start_instants_strict(rows).count()
    assert parse_start_instants_strict(rows.limit(1)).count() == 1


def test_csv_files_give_back_the_table(spark, sf0001):
    raw = jobs.read_transactions(spark, sf0001)
    path = tempfile.mkdtemp(prefix="csv-")
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    raw.repartition(2).write.mode("overwrite").options(**options).csv(f"{path}/a")
    raw.select(*reversed(raw.columns)).limit(5).write.options(**options).csv(f"{path}/b")
    got = load_transaction_files(spark, f"{path}/a", time_format="MM/dd/yyyy HH:mm")
    expected = raw.drop("Value").withColumn("TransactionStartTime", parse_wallclock("TransactionStartTime", "MM/dd/yyyy HH:mm"))
    expected = expected.withColumn("Amount", F.when(~F.isnan("Amount"), F.col("Amount")))
    assert compare(got.select(*expected.columns).toPandas(), expected.toPandas()) is None
    assert load_transaction_files(spark, f"{path}/*").count() == raw.count() + 5
    raw.drop("Value").write.options(**options).csv(f"{path}/c")
    with pytest.raises(ValueError, match="no Value column"):
        load_transaction_files(spark, f"{path}/c")
