"""Readers for the stored tables.

Each reader is a plain ``spark.read.parquet``: Catalyst prunes columns and
pushes filters into the scan for whatever the caller selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions (``payment_tx``): one row per exported transaction."""
    return read_table(spark, data_dir, "payment_tx")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV export files as ``(file_name, line_no, line)`` text lines."""
    return read_table(spark, data_dir, "payment_tx_csv")


def read_risk_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured scoring runs: snapshot, rule, cluster count and seed per run."""
    return read_table(spark, data_dir, "risk_runs")
