"""Restartable ingest of CSV export files into a typed transaction table.

Layout under the table root::

    transactions/run_id=<run>/start_date=<day>/part-*.parquet   valid rows
    quarantine/run_id=<run>/part-*.parquet                      invalid lines with reasons
    files/run_id=<run>/part-*.parquet                           ledger: files a run finished

A run ingests every file not yet in the ledger and appends the ledger entry
for its files only after its rows are written. Readers see only runs that
appear in the ledger, so a run that died half-way leaves nothing visible, and
its files are taken up again by the next run: a restart neither skips a file
nor adds a row twice. The pending-file list stays distributed (an anti join).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.time import parse_wallclock
from riskspark.operators.joins import join_checked
from riskspark.session import finished_folders
from riskspark.sources.csv_exports import typed_transactions, validate_csv_lines
from riskspark.schema import TRANSACTION_COLUMNS

INGESTED_COLUMNS = ["file_name", "line_no", *TRANSACTION_COLUMNS]


def _committed_runs(spark: SparkSession, root: str) -> list[str]:
    return [path.rpartition("run_id=")[2] for path in finished_folders(spark, f"{root}/files")]


def finished_files(spark: SparkSession, root: str) -> DataFrame | None:
    """Files of all runs whose ledger entry is complete; a half-written entry counts for nothing."""
    entries = finished_folders(spark, f"{root}/files")
    return spark.read.parquet(*entries).select("file_name") if entries else None


def ingest_lines(lines: DataFrame, root: str) -> str | None:
    """Ingest the export files of ``lines`` that the ledger does not list yet.

    Returns the run id, or None when nothing was pending.
    """
    spark = lines.sparkSession
    done = finished_files(spark, root)
    pending = lines if done is None else join_checked(lines, done, "file_name", "left_anti")
    if pending.select("file_name").limit(1).count() == 0:
        return None
    run_id = uuid.uuid4().hex[:16]
    # Parsed once, written three times: valid rows, quarantined lines, ledger.
    validated = validate_csv_lines(pending).persist()
    try:
        rows = typed_transactions(validated).withColumn(
            "TransactionStartTime", parse_wallclock("TransactionStartTime")
        )
        # Rebalanced by day before the partitioned write: without it every task
        # writes a file for each day it meets (late rows reach back weeks), so
        # files grow as tasks x days. AQE splits a day too large for one task
        # and packs small days together.
        (
            rows.withColumn("start_date", F.to_date("TransactionStartTime"))
            .hint("rebalance", F.col("start_date"))
            .write.mode("overwrite")
            .partitionBy("start_date")
            .parquet(f"{root}/transactions/run_id={run_id}")
        )
        (
            validated.where(F.size("reasons") > 0)
            .select("file_name", "line_no", F.col("line").alias("text"), F.array_join("reasons", ";").alias("reason"))
            # A few bad lines per task: packed into files of a useful size.
            .hint("rebalance")
            .write.mode("overwrite")
            .parquet(f"{root}/quarantine/run_id={run_id}")
        )
        files = pending.select("file_name").distinct()
        files.write.mode("overwrite").parquet(f"{root}/files/run_id={run_id}")
    finally:
        validated.unpersist()
    return run_id


def ingested_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows of every committed run."""
    runs = _committed_runs(spark, root)
    if not runs:
        raise ValueError(f"nothing ingested under {root}")
    df = spark.read.option("basePath", f"{root}/transactions").parquet(f"{root}/transactions")
    return df.where(F.col("run_id").isin(runs)).select(*INGESTED_COLUMNS)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    runs = _committed_runs(spark, root)
    df = spark.read.parquet(f"{root}/quarantine")
    return df.where(F.col("run_id").isin(runs)).select("file_name", "line_no", "text", "reason")
