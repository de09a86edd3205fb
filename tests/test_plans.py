"""Physical plans: no Python in the hot path, one shuffle for the customer features, pruned scans."""

from riskspark.operators import customers as cust
from riskspark.operators.ingest import load_transactions
from riskspark.sources.tables import read_transactions


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_features_one_exchange_no_python(spark, sf001):
    df = cust.customer_features(load_transactions(read_transactions(spark, sf001)), "2025-01-01 00:00:00")
    text = plan(df)
    assert text.count("Exchange hashpartitioning") == 1
    assert "Python" not in text and "BatchEval" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    df = cust.customer_rfm(load_transactions(read_transactions(spark, sf001)), "2025-01-01 00:00:00")
    text = plan(df)
    schema_line = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "ProductId" not in schema_line and "Value" not in schema_line
    assert "CustomerId" in schema_line and "PushedFilters: [IsNotNull(CustomerId)]" in text


def test_csv_lines_are_tokenised_once(spark, sf001):
    from riskspark.sources.csv_exports import scan_csv_lines
    from riskspark.sources.tables import read_csv_lines

    text = plan(scan_csv_lines(read_csv_lines(spark, sf001)))
    # One tokeniser over the data lines and one over the header lines; no
    # inferred filter evaluates it a second time.
    assert text.count("regexp_extract_all(") == 2
    assert "isnotnull(size(" not in text


def test_top_values_is_a_distributed_top_k_per_feature(spark, sf001):
    from riskspark.operators.profile import top_values

    df = top_values(read_transactions(spark, sf001), ["ProductCategory", "ChannelId", "ProviderId"], 10)
    text = plan(df)
    assert text.count("TakeOrderedAndProject(limit=10") == 3
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert all(line.split("FileScan parquet [")[1].split("]")[0].count(",") == 0 for line in scans)


def test_customer_tenure_pre_aggregates_days_and_prunes_the_scan(spark, sf001):
    df = cust.customer_tenure(load_transactions(read_transactions(spark, sf001)))
    text = plan(df)
    # Rows collapse to (customer, day) before the first shuffle and to customers before the second.
    assert text.count("Exchange hashpartitioning") == 2
    assert "SortAggregate" not in text and "Python" not in text
    schema_line = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "Amount" not in schema_line and "ProductId" not in schema_line
