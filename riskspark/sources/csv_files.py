"""Raw transactions straight from a folder of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.csv_text import MISSING_TOKENS, split_fields, strip_carriage_return, unquote
from riskspark.functions.time import parse_wallclock
from riskspark.schema import START_TIME, TRANSACTION_COLUMNS, VALUE
from riskspark.sources.csv_exports import scan_csv_lines


def csv_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` of every line; ``line_no`` is 1 for a header and 2 for all others.

    Files are read as splittable text. A file's header is its first line: the
    earliest row of its first split. A later line equal to it isn't data either.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    first = lines.where(F.col("_start") == 0).groupBy("file_name").agg(F.min_by("line", "_row").alias("_first"))
    header = F.col("line") == F.col("_first")
    data = lines.join(first, "file_name").where(~header).select("file_name", F.lit(2).cast("long").alias("line_no"), "line")
    return data.unionByName(first.select("file_name", F.lit(1).cast("long").alias("line_no"), F.col("_first").alias("line")))


def load_transaction_files(
    spark: SparkSession, path: str, missing_tokens=MISSING_TOKENS, time_format: str | None = None
) -> DataFrame:
    """Load the transactions of all CSV files under ``path``.

    Columns bind by each file's header, in any order. Fields equal to one of
    ``missing_tokens`` are null. Start times are ISO 8601 text or, if given, follow
    ``time_format`` (a Spark datetime pattern). Fails if a file has no ``Value``
    column, since it is no export then.
    """
    lines = csv_file_lines(spark, path)
    names = F.transform(split_fields(strip_carriage_return("line")), unquote)
    strange = lines.where((F.col("line_no") == 1) & ~F.array_contains(names, VALUE)).select("file_name").limit(1).collect()
    if strange:
        raise ValueError(f"{strange[0][0]} has no {VALUE} column")
    rows = scan_csv_lines(lines, missing_tokens).select(*(c for c in TRANSACTION_COLUMNS if c != VALUE))
    return rows.withColumn(START_TIME, parse_wallclock(START_TIME, time_format))
