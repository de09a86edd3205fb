"""CSV export lines: Spark parsing against a brute-force reader built on Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re
import tempfile

import duckdb
import pytest

from riskspark.operators.arrival import late_rows
from riskspark.functions.time import parse_wallclock
from riskspark.plans import csv_ingest
from riskspark.sources.csv_exports import SCAN_TEXT_COLUMNS, scan_csv_lines, typed_transactions, validate_csv_lines
from riskspark.schema import TRANSACTION_COLUMNS

MISSING = {"", "NA", "N/A", "null", "NULL", "None", "nan", "NaN"}
INTEGERS = {"CountryCode", "PricingStrategy", "FraudResult"}
NUMBERS = {"Amount", "Value"}
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def _int(t):
    return int(t) if t is not None and re.fullmatch(r"[+-]?\d+", t) else None


def _num(t):
    return float(t) if t is not None and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t) else None


def _time(t):
    if t is None or not ISO.match(t):
        return None
    wall = re.sub(r"(Z|[+-]\d{2}:\d{2})$", "", t).replace("T", " ")
    try:
        return dt.datetime.fromisoformat(wall)
    except ValueError:
        return None


def brute_force(lines):
    """(scan rows, valid rows) from (file_name, line_no, line) tuples."""
    files = {}
    for f, n, line in lines:
        files.setdefault(f, []).append((n, line))
    scan, valid = [], []
    for f, rows in files.items():
        rows.sort()
        header = None
        for n, line in rows:
            line = line[:-1] if line.endswith("\r") else line
            if n == 1:
                header = next(csv.reader([line]))
                continue
            if line == "":
                continue
            fields = [None if x in MISSING else x for x in next(csv.reader([line]))]
            rec = {h: (fields[i] if i < len(fields) else None) for i, h in enumerate(header) if h not in ()}
            if len(fields) <= len(header):
                row = {"file_name": f, "line_no": n}
                for c in SCAN_TEXT_COLUMNS:
                    v = rec.get(c)
                    row[c] = _int(v) if c in INTEGERS else _num(v) if c in NUMBERS else v
                scan.append(row)
            ok = len(fields) == len(header)
            ok = ok and all(rec.get(c) is None or _int(rec.get(c)) is not None for c in INTEGERS)
            ok = ok and all(rec.get(c) is None or _num(rec.get(c)) is not None for c in NUMBERS)
            if ok:
                row = {"file_name": f, "line_no": n}
                for c in TRANSACTION_COLUMNS:
                    v = rec.get(c)
                    row[c] = _int(v) if c in INTEGERS else _num(v) if c in NUMBERS else v
                row["T"] = _time(row["TransactionStartTime"])
                valid.append(row)
    return scan, valid


def _key(r):
    return (r["file_name"], r["line_no"])


def _lines(path):
    return duckdb.sql(f"SELECT file_name, line_no, line FROM '{path}/payment_tx_csv.parquet'").fetchall()


def _assert_rows(got_rows, expected_rows, columns):
    got = sorted((tuple(r[c] for c in columns) for r in got_rows), key=lambda t: (t[0], t[1]))
    exp = sorted((tuple(r[c] for c in columns) for r in expected_rows), key=lambda t: (t[0], t[1]))
    assert len(got) == len(exp)
    assert got == exp


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lines_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_scan_matches_brute_force(spark, lines_dir):
    from riskspark.sources.tables import read_csv_lines

    scan, _ = brute_force(_lines(lines_dir))
    got = [r.asDict() for r in scan_csv_lines(read_csv_lines(spark, lines_dir)).collect()]
    _assert_rows(got, scan, ["file_name", "line_no", *SCAN_TEXT_COLUMNS])


def test_valid_lines_match_brute_force(spark, lines_dir):
    from riskspark.sources.tables import read_csv_lines

    _, valid = brute_force(_lines(lines_dir))
    rows = typed_transactions(validate_csv_lines(read_csv_lines(spark, lines_dir)))
    got = [r.asDict() for r in rows.withColumn("T", parse_wallclock("TransactionStartTime")).collect()]
    _assert_rows(got, valid, ["file_name", "line_no", *TRANSACTION_COLUMNS, "T"])


def test_late_rows_match_brute_force(spark, lines_dir):
    from riskspark.sources.tables import read_csv_lines

    _, valid = brute_force(_lines(lines_dir))
    expected = []
    by_file = {}
    for r in sorted(valid, key=_key):
        by_file.setdefault(r["file_name"], []).append(r)
    for f, rows in by_file.items():
        wm = None
        for r in rows:
            t = r["T"]
            if t is not None and wm is not None and t < wm - dt.timedelta(hours=24):
                expected.append({"file_name": f, "line_no": r["line_no"], "TransactionId": r["TransactionId"],
                                 "start_time": t, "watermark_time": wm,
                                 "delay_seconds": int((wm - t).total_seconds() // 1)})
            if t is not None:
                wm = t if wm is None else max(wm, t)
    rows = typed_transactions(validate_csv_lines(read_csv_lines(spark, lines_dir))).select(
        "file_name", "line_no", "TransactionId", parse_wallclock("TransactionStartTime").alias("T")
    )
    # Small chunks so that the prefix scan crosses chunk borders many times.
    from riskspark.operators import arrival

    with_wm = arrival.running_max_before(rows.where("T is not null"), "file_name", "line_no", "T", chunk_lines=97)
    got_small = with_wm.where("watermark_time is not null and T < watermark_time - interval 24 hours").count()
    got = [r.asDict() for r in late_rows(rows, "file_name", "line_no", "T", "TransactionId").collect()]
    cols = ["file_name", "line_no", "TransactionId", "start_time", "watermark_time", "delay_seconds"]
    _assert_rows(got, expected, cols)
    assert got_small == len(expected)


def test_dirty_lines(spark):
    # Made-up export lines for the test: quotes, tokens, a carriage return, short and long lines.
    header = "TransactionId,CustomerId,Amount,Value,CountryCode,TransactionStartTime"
    lines = [
        ("f.csv", 1, header + "\r"),
        ("f.csv", 2, 'T1,"C,1",10,10,256,2024-07-01T00:00:00Z\r'),
        ("f.csv", 3, 'T2,"say ""hi""",NA,,N/A,junk'),
        ("f.csv", 4, "T3,C3,1O0,100,256,2024-07-01T00:00:00Z"),
        ("f.csv", 5, ""),
        ("f.csv", 6, "T4,C4"),
        ("f.csv", 7, "T5,C5,1,1,256,2024-07-01T00:00:00Z,extra"),
        ("g.csv", 1, "CustomerId,TransactionId"),
        ("g.csv", 2, "C9,T9"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    scan, valid = brute_force(lines)
    got = [r.asDict() for r in scan_csv_lines(df).collect()]
    _assert_rows(got, scan, ["file_name", "line_no", *SCAN_TEXT_COLUMNS])
    by = {(r["file_name"], r["line_no"]): r for r in got}
    assert by[("f.csv", 2)]["CustomerId"] == "C,1"
    assert by[("f.csv", 3)]["CustomerId"] == 'say "hi"' and by[("f.csv", 3)]["Amount"] is None
    assert by[("f.csv", 4)]["Amount"] is None
    assert by[("g.csv", 2)]["TransactionId"] == "T9" and by[("g.csv", 2)]["Amount"] is None
    assert ("f.csv", 7) not in by and ("f.csv", 5) not in by
    reasons = {(r["file_name"], r["line_no"]): r["reasons"] for r in validate_csv_lines(df).collect()}
    assert reasons[("f.csv", 4)] == ["bad_number:Amount"]
    assert reasons[("f.csv", 6)] == ["field_count"]
    assert reasons[("f.csv", 2)] == [] and reasons[("g.csv", 2)] == []
    assert len(valid) == 3


def test_ingest_restart_adds_nothing_twice(spark, data_root):
    from riskspark.sources.tables import read_csv_lines

    lines = read_csv_lines(spark, f"{data_root}/sf0.001")
    root = tempfile.mkdtemp(prefix="ingest-test-")
    first = csv_ingest.ingest_lines(lines, root)
    count = csv_ingest.ingested_transactions(spark, root).count()
    assert first is not None
    assert csv_ingest.ingest_lines(lines, root) is None
    assert csv_ingest.ingested_transactions(spark, root).count() == count
    _, valid = brute_force(_lines(f"{data_root}/sf0.001"))
    assert count == len(valid)


def test_ingest_writes_one_file_per_day_from_many_tasks(spark, data_root):
    import os

    from riskspark.sources.tables import read_csv_lines

    lines = read_csv_lines(spark, f"{data_root}/sf0.01").repartition(6)
    root = tempfile.mkdtemp(prefix="ingest-test-")
    run = csv_ingest.ingest_lines(lines, root)
    per_day = {}
    for folder, _, files in os.walk(f"{root}/transactions/run_id={run}"):
        parts = [f for f in files if f.endswith(".parquet")]
        if parts:
            per_day[os.path.basename(folder)] = len(parts)
    # Small days are packed, not split: one file each, however many tasks read the lines.
    assert len(per_day) > 100 and set(per_day.values()) == {1}
