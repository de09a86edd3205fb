"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the stored tables it needs (``payment_tx``, ``payment_tx_csv``,
``risk_runs`` as ``<data_dir>/<name>.parquet``), composes the operators and
returns a DataFrame. Jobs whose results are kept write them under the output
root (see :mod:`riskspark.session`) and return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import customers as cust
from riskspark.operators import fraud
from riskspark.operators import ingest
from riskspark.operators import models
from riskspark.operators import profile as prof
from riskspark.operators import quality
from riskspark.operators.backtest import histories_at, outcome_shares
from riskspark.operators.binning import numeric_bins
from riskspark.operators.evaluation import binary_metrics
from riskspark.operators.history import transaction_history
from riskspark.operators.periods import daily_summaries, quantiles_of_periods
from riskspark.operators.risk import cluster_profile, label_shares, score_clusters
from riskspark.operators.segment import Z_FEATURES, compare_segment_counts, rfm_standardized
from riskspark.operators.survival import survival_curve
from riskspark.plans.output import snapshot_key, write_partition
from riskspark.plans.risk_table import (
    DEFAULT_SNAPSHOT,
    customer_feature_table,
    customer_risk_labelling,
    label_customers,
    materialise,
)
from riskspark.schema import CUSTOMER_NUMERIC_FEATURES, CUSTOMER_TABLE_COLUMNS, PROFILED_CATEGORIES, TRANSACTION_COLUMNS
from riskspark.functions.time import parse_wallclock
from riskspark.operators.arrival import late_rows
from riskspark.plans import csv_ingest, incremental, model_scores
from riskspark.plans.saved_model import fit_risk_model, load_risk_model, save_risk_model
from riskspark.session import source_key, table_path
from riskspark.sources.csv_exports import scan_csv_lines, typed_transactions, validate_csv_lines
from riskspark.sources.tables import read_csv_lines, read_risk_runs, read_transactions, table_location
from riskspark.streaming import jobs as stream_jobs
from riskspark.streaming.inactivity import current_lapses, inactivity_stream
from riskspark.streaming.sinks import read_transaction_stream


def _loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.load_transactions(read_transactions(spark, data_dir))


# --- loading and row-level views -------------------------------------------------


def load_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded(spark, data_dir)


def transaction_time_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.transaction_time_features(read_transactions(spark, data_dir))


def categorical_code_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.categorical_code_labels(read_transactions(spark, data_dir))


def timestamp_strict_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_start_instants_strict(read_transactions(spark, data_dir))


def transaction_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.transaction_head(read_transactions(spark, data_dir))


def transactions_newest_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.transactions_newest_first(read_transactions(spark, data_dir))


# --- customer features -------------------------------------------------------------


def customer_aggregates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_aggregates(_loaded(spark, data_dir))


def customer_rfm_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return cust.customer_rfm(_loaded(spark, data_dir), snapshot)


def customer_features_unlabelled_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return cust.customer_features(_loaded(spark, data_dir), snapshot)


def latest_customer_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.latest_customer_attributes(_loaded(spark, data_dir))


def credit_debit_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.credit_debit_totals(_loaded(spark, data_dir))


def customer_monthly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_monthly_activity(_loaded(spark, data_dir))


def customer_currency_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_currency_totals(_loaded(spark, data_dir))


def customer_tenure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_tenure(_loaded(spark, data_dir))


def transaction_history_features_job(spark: SparkSession, data_dir: str, window_days: int = 30) -> DataFrame:
    """What was known of the customer at every transaction: the inputs of a decision at checkout."""
    return transaction_history(_loaded(spark, data_dir), window_days)


def customer_survival_curve_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT, lapse_days: int = 30) -> DataFrame:
    """Share of customers still active after so many days, by the channel they came through."""
    return survival_curve(_loaded(spark, data_dir), snapshot, lapse_days)


# --- segmentation and the risk label ---------------------------------------------


def _rfm_table(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    loaded = _loaded(spark, data_dir)
    return materialise(cust.customer_rfm(loaded, snapshot))


def rfm_standardized_features_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    z, _ = rfm_standardized(_rfm_table(spark, data_dir, snapshot))
    return z.select("CustomerId", "Recency", "LogFrequency", "LogMonetary", *Z_FEATURES)


def rfm_kmeans_segments_job(
    spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT, k: int = 3, seed: int = 42, engine: str = "lloyd"
) -> DataFrame:
    """Cluster of every customer with a Recency; ``engine="mllib"`` for large k (see ``segment_rfm``)."""
    lab = label_customers(_rfm_table(spark, data_dir, snapshot), k=k, seed=seed, engine=engine)
    return lab.customers.where(F.col("Cluster").isNotNull()).select("CustomerId", "Cluster")


def rfm_risk_label_job(
    spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT, k: int = 3, seed: int = 42, rule="as_written"
) -> DataFrame:
    lab = label_customers(_rfm_table(spark, data_dir, snapshot), k=k, seed=seed, rule=rule)
    return lab.customers.select("CustomerId", "Recency", "Frequency", "Monetary", "is_high_risk")


def segment_count_choice_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    """Segmentations into 2 to 10 clusters side by side, to justify the number that the risk label rests on."""
    return compare_segment_counts(_rfm_table(spark, data_dir, snapshot))


def cluster_profile_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT, k: int = 3) -> DataFrame:
    lab = label_customers(_rfm_table(spark, data_dir, snapshot), k=k)
    return cluster_profile(lab.customers)


def cluster_risk_score_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT, k: int = 3) -> DataFrame:
    lab = label_customers(_rfm_table(spark, data_dir, snapshot), k=k)
    return score_clusters(cluster_profile(lab.customers))


def segment_sizes_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT, k: int = 3) -> DataFrame:
    lab = label_customers(_rfm_table(spark, data_dir, snapshot), k=k)
    profile = cluster_profile(lab.customers)
    total = profile.agg(F.sum("customers")).collect()[0][0]
    return profile.select(
        "Cluster",
        "customers",
        (F.col("customers") / F.lit(float(total))).alias("share"),
        (F.col("Cluster") == F.lit(lab.high_risk_cluster)).cast("int").alias("is_high_risk"),
    )


def customer_risk_table_job(
    spark: SparkSession,
    data_dir: str,
    snapshot=DEFAULT_SNAPSHOT,
    k: int = 3,
    seed: int = 42,
    rule: str = "as_written",
) -> DataFrame:
    """The flagship: the labelled customer table, written as the snapshot's partition."""
    table = _labelled_table(spark, data_dir, snapshot, k, seed, rule)
    root = table_path(spark, "customer_risk_table", source_key(data_dir))
    return write_partition(table, root, "snapshot", snapshot_key(snapshot))


def _labelled_table(
    spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT, k: int = 3, seed: int = 42, rule: str = "as_written"
) -> DataFrame:
    """The labelled customer table for jobs that build on it; only the flagship writes it."""
    lab = customer_risk_labelling(read_transactions(spark, data_dir), snapshot, k, seed, rule)
    return lab.customers.select(*CUSTOMER_TABLE_COLUMNS)


def target_distribution_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    table = _labelled_table(spark, data_dir, snapshot)
    return label_shares(table)


def customer_feature_describe_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    features = customer_feature_table(_loaded(spark, data_dir), snapshot)
    return prof.describe_columns(features, CUSTOMER_NUMERIC_FEATURES)


# --- exploratory profile of the raw table --------------------------------------------


def table_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.table_shape(read_transactions(spark, data_dir))


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.column_profile(read_transactions(spark, data_dir))


def amount_describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.describe(read_transactions(spark, data_dir), "Amount")


def amount_histogram_job(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return prof.histogram(read_transactions(spark, data_dir), "Amount", bins)


def amount_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.kde_curve(read_transactions(spark, data_dir), "Amount")


def prebinned_amount_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.kde_curve_prebinned(read_transactions(spark, data_dir), "Amount")


def amount_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.box_stats(read_transactions(spark, data_dir), "Amount")


def amount_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.box_outliers(read_transactions(spark, data_dir), "Amount")


def amount_skewness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.skewness(read_transactions(spark, data_dir), "Amount")


def approx_amount_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_quartiles(read_transactions(spark, data_dir), "Amount")


def signed_log_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.signed_log_amounts(read_transactions(spark, data_dir))


def top_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_values(read_transactions(spark, data_dir), PROFILED_CATEGORIES, 10)


def category_value_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.value_shares_by_feature(read_transactions(spark, data_dir), PROFILED_CATEGORIES)


def value_counts_job(spark: SparkSession, data_dir: str, column: str = "ProductId") -> DataFrame:
    return prof.value_counts(read_transactions(spark, data_dir), column)


def fraud_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.value_shares(read_transactions(spark, data_dir), "FraudResult", "rows")


def fraud_rate_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.fraud_rate_by(read_transactions(spark, data_dir), ["ProductCategory"])


def fraud_rate_by_provider_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.provider_channel_rates(read_transactions(spark, data_dir))


def hourly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.hourly_activity(read_transactions(spark, data_dir))


def daily_amount_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.daily_totals(read_transactions(spark, data_dir))


def value_amount_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.value_amount_check(read_transactions(spark, data_dir))


def duplicate_transaction_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_transactions(spark, data_dir)
    return prof.duplicate_transaction_ids(raw, TRANSACTION_COLUMNS)


def transaction_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows unfit for customer features; they and the other rows are written to tables of their own."""
    good, bad = quality.split_valid(read_transactions(spark, data_dir))
    path = table_path(spark, "transaction_quarantine", source_key(data_dir))
    good.write.mode("overwrite").parquet(f"{path}/passed")
    # Failing rows are a sliver of each scan task: packed into files of a useful size.
    bad.hint("rebalance").write.mode("overwrite").parquet(f"{path}/quarantined")
    return bad


# --- CSV export files ------------------------------------------------------------------


def csv_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_csv_lines(read_csv_lines(spark, data_dir))


def csv_transaction_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export files not ingested yet, then return every ingested row."""
    root = table_path(spark, "csv_ingest", source_key(data_dir))
    csv_ingest.ingest_lines(read_csv_lines(spark, data_dir), root)
    return csv_ingest.ingested_transactions(spark, root)


def late_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = typed_transactions(validate_csv_lines(read_csv_lines(spark, data_dir)))
    # The parsed lines feed both levels of the running maximum: parse them once.
    rows = materialise(
        valid.select("file_name", "line_no", "TransactionId", parse_wallclock("TransactionStartTime").alias("T"))
    )
    return late_rows(rows, "file_name", "line_no", "T", "TransactionId")


def csv_customer_risk_table_job(
    spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT, k: int = 3, seed: int = 42
) -> DataFrame:
    """The labelled customer table computed from the raw CSV export files."""
    raw = scan_csv_lines(read_csv_lines(spark, data_dir)).select(*TRANSACTION_COLUMNS)
    lab = customer_risk_labelling(raw, snapshot, k, seed, "as_written")
    table = lab.customers.select(*CUSTOMER_TABLE_COLUMNS)
    root = table_path(spark, "csv_customer_risk_table", source_key(data_dir))
    return write_partition(table, root, "snapshot", snapshot_key(snapshot))


# --- scoring runs ------------------------------------------------------------------------


def _runs(spark: SparkSession, data_dir: str) -> list:
    return read_risk_runs(spark, data_dir).orderBy("run_id").collect()


def rfm_by_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = materialise(cust.customer_activity(_loaded(spark, data_dir), with_latest=False))
    return cust.rfm_for_snapshots(activity, [(r["run_id"], r["snapshot_at"]) for r in _runs(spark, data_dir)])


def risk_table_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers once per scoring run; each run's output replaces its earlier one."""
    activity = materialise(cust.customer_activity(_loaded(spark, data_dir), with_latest=False))
    root = table_path(spark, "risk_table_backfill", source_key(data_dir))
    cols = ["run_id", "CustomerId", "Recency", "Frequency", "Monetary", "is_high_risk"]
    tables = []
    for run in _runs(spark, data_dir):
        rfm = materialise(
            cust.rfm_for_snapshots(activity, [(run["run_id"], run["snapshot_at"])])
        )
        lab = label_customers(rfm, k=int(run["clusters"]), seed=int(run["seed"]), rule=run["rule"])
        table = write_partition(lab.customers.select(*cols[1:]), root, "run_id", int(run["run_id"]))
        tables.append(table.select(F.lit(int(run["run_id"])).cast("long").alias("run_id"), *cols[1:]))
    return reduce(DataFrame.unionByName, tables)


# --- models on the labelled customer table -------------------------------------------------


def _labelled_split(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    table = _labelled_table(spark, data_dir, snapshot)
    return models.train_test_split(table.where(F.col("is_high_risk").isNotNull()))


def _model_path(spark: SparkSession, data_dir: str, name: str, snapshot) -> str:
    return table_path(spark, "risk_models", source_key(data_dir), f"snapshot={snapshot_key(snapshot)}", name)


def customer_train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = _loaded(spark, data_dir).where(F.col("CustomerId").isNotNull()).select("CustomerId").distinct()
    return models.train_test_split(customers).select("CustomerId", "split")


def _logistic_scores(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    labelled = materialise(_labelled_split(spark, data_dir, snapshot))
    return model_scores.logistic_scores(labelled, _model_path(spark, data_dir, "logistic", snapshot))


def risk_logistic_regression_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    """Logistic risk probability per labelled customer; the fitted pipeline is saved with the snapshot."""
    return _logistic_scores(spark, data_dir, snapshot)


def risk_score_stability_job(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """PSI of the logistic risk probability at each scoring run against the earliest run.

    The model is fitted once, on the training customers of the earliest run
    (by snapshot, then run id) labelled with that run's rule, k and seed. Every
    run's customers are then scored with their features as of the run's
    snapshot, and each run's score distribution is compared with the earliest
    run's in ``bins`` equal-size bins: the drift check a scorecard gets in
    production before its scores are trusted at a new date.
    """
    from riskspark.operators.stability import stability_index, stability_status

    runs = read_risk_runs(spark, data_dir).orderBy("snapshot_at", "run_id").collect()
    if not runs:
        raise ValueError("no scoring runs given")
    base = runs[0]
    activity = materialise(cust.customer_activity(_loaded(spark, data_dir), with_latest=False))
    base_rfm = materialise(cust.with_recency(activity, base["snapshot_at"]))
    lab = label_customers(base_rfm, k=int(base["clusters"]), seed=int(base["seed"]), rule=base["rule"])
    labelled = models.train_test_split(lab.customers.where(F.col("is_high_risk").isNotNull()))
    train, features = models.model_features(labelled.where(F.col("split") == "train"))
    # L-BFGS scans the training rows once per iteration.
    model = models.fit_logistic(materialise(train), features)
    per_run = None
    for run in runs:
        part = cust.with_recency(activity, run["snapshot_at"]).withColumn(
            "run_id", F.lit(int(run["run_id"])).cast("long")
        )
        per_run = part if per_run is None else per_run.unionByName(part)
    inputs, _ = models.model_features(per_run.where(F.col("Recency").isNotNull()))
    # Scanned twice: for the baseline's quantile edges and for the bin counts.
    scored = materialise(models.predict_probability(model, inputs).select("run_id", "risk_probability"))
    psi = stability_index(scored, "run_id", int(base["run_id"]), "risk_probability", bins=bins)
    config = spark.createDataFrame(
        [(int(r["run_id"]), r["snapshot_at"]) for r in runs], "run_id long, snapshot_at timestamp_ntz"
    )
    return config.join(psi, "run_id", "left").select(
        "run_id",
        "snapshot_at",
        F.lit(int(base["run_id"])).cast("long").alias("base_run_id"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("customers"),
        "psi",
        stability_status("psi").alias("stability"),
    )


def risk_gradient_boosting_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    labelled = materialise(_labelled_split(spark, data_dir, snapshot))
    return model_scores.boosted_scores(labelled, _model_path(spark, data_dir, "gradient_boosting", snapshot))


def risk_model_comparison_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    """The interpretable risk models and the boosted one, measured on the same held-out customers."""
    labelled = materialise(_labelled_split(spark, data_dir, snapshot))
    fits = {
        "logistic_regression": (model_scores.logistic_scores, "logistic"),
        "gradient_boosting": (model_scores.boosted_scores, "gradient_boosting"),
        "woe_scorecard": (model_scores.scorecard_scores, "woe_scorecard"),
    }
    scored = [
        fit(labelled, _model_path(spark, data_dir, folder, snapshot))
        .where(F.col("split") == "test")
        .select(F.lit(name).alias("model"), "is_high_risk", "risk_probability")
        for name, (fit, folder) in fits.items()
    ]
    metrics = binary_metrics(materialise(reduce(DataFrame.unionByName, scored)), "model", "is_high_risk", "risk_probability")
    return metrics.withColumnsRenamed({"rows": "customers", "ones": "high_risk"})


def risk_model_explanations_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    """Which customer features drive each risk model, model by model.

    Both models are fitted on the same training customers as their scoring
    jobs: the logistic model's standardised coefficients and the boosted
    trees' feature importances, ranked by size. A model-level explanation
    computed by Spark's own fitters, in place of per-row explainers.
    """
    labelled = materialise(_labelled_split(spark, data_dir, snapshot))
    train = labelled.where(F.col("split") == "train")
    lr_data, lr_features = models.model_features(train)
    logistic = models.fit_logistic(lr_data, lr_features)
    gbt_data, gbt_features = models.model_features(train, log_rfm=False)
    trees = models.fit_gbt(gbt_data, gbt_features)
    rows = models.model_explanation(logistic, lr_features, "logistic_regression") + models.model_explanation(
        trees, gbt_features, "gradient_boosting"
    )
    return spark.createDataFrame(rows, models.EXPLANATION_SCHEMA)


def risk_confusion_matrix_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    return models.confusion_matrix(_logistic_scores(spark, data_dir, snapshot))


def woe_iv_risk_label_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    table = _labelled_table(spark, data_dir, snapshot)
    return models.woe_table(table)


def woe_logistic_scorecard_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    """Scorecard points per labelled customer from logistic regression on WoE-encoded attributes."""
    labelled = materialise(_labelled_split(spark, data_dir, snapshot))
    return model_scores.scorecard_scores(labelled, _model_path(spark, data_dir, "woe_scorecard", snapshot))


def rescore_with_new_exports_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    """Risk label and probability of every customer over old and newly exported rows, by the saved model.

    The model is fitted on the transaction table the first time; from then on the
    saved one is loaded, and nothing is fitted.
    """
    transactions = read_transactions(spark, data_dir)
    root = table_path(spark, "saved_risk_model", source_key(data_dir), f"snapshot={snapshot_key(snapshot)}")
    if load_risk_model(spark, root) is None:
        save_risk_model(spark, fit_risk_model(customer_risk_labelling(transactions, snapshot)), root)
    model = load_risk_model(spark, root)
    exported = scan_csv_lines(read_csv_lines(spark, data_dir)).select(*TRANSACTION_COLUMNS)
    history = ingest.load_transactions(transactions.select(*TRANSACTION_COLUMNS).unionByName(exported))
    features = cust.with_recency(cust.customer_activity(history, with_latest=False), snapshot)
    return model.score(features).select("CustomerId", "Recency", "Frequency", "Monetary", "is_high_risk", "risk_probability")


def proxy_label_backtest_job(spark: SparkSession, data_dir: str, outcome_days: int = 30) -> DataFrame:
    """Every scoring run's risk labels from what was known then, beside what customers did next.

    The labels and a summary, the share of customers that stopped per run and
    label, are written under the output root.
    """
    runs = _runs(spark, data_dir)
    snapshots = {int(r["run_id"]): r["snapshot_at"] for r in runs}
    histories = materialise(histories_at(_loaded(spark, data_dir), snapshots, outcome_days))
    root = table_path(spark, "proxy_label_backtest", source_key(data_dir))
    tables = []
    for run in runs:
        known = materialise(histories.where(F.col("run_id") == int(run["run_id"])))
        customers, clusters = known.count(), int(run["clusters"])
        if customers < clusters:
            raise ValueError(f"run {run['run_id']} has {customers} customers before {run['snapshot_at']}, fewer than its {clusters} clusters")
        labelled = label_customers(known, k=clusters, seed=int(run["seed"]), rule=run["rule"]).customers
        stopped = F.when(F.col("later_transactions").isNotNull(), (F.col("later_transactions") == 0).cast("int"))
        columns = ["run_id", "CustomerId", "Recency", "Frequency", "Monetary", "is_high_risk", "later_transactions"]
        tables.append(labelled.select(*columns, stopped.alias("disengaged")))
    backtest = materialise(reduce(DataFrame.unionByName, tables))
    backtest.write.mode("overwrite").partitionBy("run_id").parquet(f"{root}/labels")
    outcome_shares(backtest).coalesce(1).write.mode("overwrite").parquet(f"{root}/outcome_shares")
    return backtest


def transaction_fraud_scores_job(spark: SparkSession, data_dir: str, cutoff="2024-12-01 00:00:00") -> DataFrame:
    """A fraud probability for every transaction, by a model of the transactions before ``cutoff``; it is saved."""
    features = materialise(fraud.fraud_features(_loaded(spark, data_dir)).withColumn("split", fraud.time_split(cutoff)))
    model = fraud.fit_fraud_model(features.where((F.col("split") == "train") & F.col("FraudResult").isNotNull()))
    model.write().overwrite().save(table_path(spark, "fraud_model", source_key(data_dir), f"before={snapshot_key(cutoff)}"))
    return fraud.fraud_probability(model, features).select(
        "TransactionId", "CustomerId", "FraudResult", "split", "fraud_probability"
    )


def woe_numeric_bins_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    """Numeric customer features cut into bins along which risk only rises or only falls."""
    features = [f for f in CUSTOMER_NUMERIC_FEATURES if f != "transaction_count"]  # Frequency holds the same numbers
    return numeric_bins(materialise(_labelled_table(spark, data_dir, snapshot)), features)


def risk_share_by_country_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    table = _labelled_table(spark, data_dir, snapshot)
    return (
        table.where(F.col("is_high_risk").isNotNull())
        .groupBy("CountryCode")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("is_high_risk").cast("long").alias("high_risk"),
        )
        .withColumn("high_risk_share", F.col("high_risk") / F.col("customers"))
    )


def fraud_rate_by_risk_label_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    """Confirmed fraud of high-risk versus other customers.

    Transactions are reduced to one row per customer before meeting the labels,
    so the join is between two customer-level tables.
    """
    table = _labelled_table(spark, data_dir, snapshot)
    fraud = F.col("FraudResult")
    per_customer = (
        read_transactions(spark, data_dir)
        .where(F.col("CustomerId").isNotNull())
        .groupBy("CustomerId")
        .agg(
            F.count(fraud).alias("transactions"),
            F.count(F.when(fraud == 1, F.lit(1))).alias("frauds"),
        )
    )
    labelled = table.where(F.col("is_high_risk").isNotNull()).select("CustomerId", "is_high_risk")
    joined = labelled.join(per_customer, "CustomerId", "left")
    return (
        joined.groupBy("is_high_risk")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("transactions"), F.lit(0)).cast("long").alias("transactions"),
            F.coalesce(F.sum("frauds"), F.lit(0)).cast("long").alias("frauds"),
        )
        .withColumn("fraud_rate", F.when(F.col("transactions") > 0, F.col("frauds") / F.col("transactions")))
    )


def transaction_profile_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploratory profile as one long table.

    Columns: section, item, metric, value (double) and text. Sections: shape,
    columns (missing-data audit), amount (summary statistics), histogram,
    density, box, top_categories and fraud_share. The report is written under
    the output root and read back.
    """
    raw = read_transactions(spark, data_dir)

    def long(df: DataFrame, section: str, item, metrics: list[str], text=None) -> DataFrame:
        """One row per metric; ``item`` is a Column naming what the row describes."""
        return df.select(
            F.lit(section).alias("section"),
            item.cast("string").alias("item"),
            F.explode(
                F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
            ).alias("_m"),
            (F.col(text).cast("string") if text else F.lit(None).cast("string")).alias("text"),
        ).select("section", "item", "_m.metric", "_m.value", "text")

    parts = [
        long(prof.table_shape(raw), "shape", F.lit("payment_tx"), ["row_count", "column_count"]),
        long(
            prof.column_profile(raw),
            "columns",
            F.col("column_name"),
            ["position", "non_null_count", "null_count"],
            "data_type",
        ),
        long(
            prof.describe(raw, "Amount"),
            "amount",
            F.lit("Amount"),
            ["count", "mean", "std", "min", "q25", "q50", "q75", "max"],
        ),
        long(prof.histogram(raw, "Amount"), "histogram", F.col("bin"), ["lower", "upper", "count"]),
        long(prof.kde_curve(raw, "Amount"), "density", F.col("point"), ["x", "density", "scaled_count"]),
        long(
            prof.box_stats(raw, "Amount"),
            "box",
            F.lit("Amount"),
            ["q1", "median", "q3", "iqr", "lower_fence", "upper_fence", "lower_whisker", "upper_whisker", "outlier_count"],
        ),
        long(
            prof.top_values(raw, PROFILED_CATEGORIES, 10),
            "top_categories",
            F.concat_ws("=", "feature", "value"),
            ["count", "rank"],
        ),
        long(prof.value_shares(raw, "FraudResult", "rows"), "fraud_share", F.col("FraudResult"), ["rows", "share"]),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    path = table_path(spark, "transaction_profile_report", source_key(data_dir))
    report = materialise(report.coalesce(1))
    report.write.mode("overwrite").parquet(path)
    return report


# --- streaming ------------------------------------------------------------------------------


def _stream_root(spark: SparkSession, name: str, data_dir: str) -> str:
    return table_path(spark, "streaming", name, source_key(data_dir))


def _tx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transaction_stream(spark, table_location(data_dir, "payment_tx"))


def streaming_customer_rfm_job(spark: SparkSession, data_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    root = _stream_root(spark, "customer_rfm", data_dir)
    stream_jobs.customer_rfm_stream(_tx_stream(spark, data_dir), root)
    return stream_jobs.current_customer_rfm(spark, root, snapshot)


def streaming_latest_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "latest_attributes", data_dir)
    stream_jobs.latest_attributes_stream(_tx_stream(spark, data_dir), root)
    return stream_jobs.current_latest_attributes(spark, root)


def streaming_transaction_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "quarantine", data_dir)
    stream_jobs.quarantine_stream(_tx_stream(spark, data_dir), root)
    return stream_jobs.current_quarantine(spark, root)


def streaming_inactivity_alerts_job(spark: SparkSession, data_dir: str, lapse_days: int = 30) -> DataFrame:
    """Customers who stopped transacting for ``lapse_days``, watched on the transaction stream."""
    root = _stream_root(spark, f"inactivity_{lapse_days}d", data_dir)
    inactivity_stream(_tx_stream(spark, data_dir), root, lapse_days)
    return current_lapses(spark, root, lapse_days)


def streaming_daily_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, "daily_totals", data_dir)
    stream_jobs.daily_totals_stream(_tx_stream(spark, data_dir), root)
    return stream_jobs.current_daily_totals(spark, root)


def incremental_customer_aggregates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the export batches not applied yet to the persisted customer table, then return it."""
    root = table_path(spark, "incremental_customer_aggregates", source_key(data_dir))
    version = incremental.apply_batches(read_transactions(spark, data_dir), root)
    return incremental.current_aggregates(spark, root, version)


def amount_quantiles_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the amounts of the last day, week and month, from stored daily summaries.

    Only batches that no earlier run has summarised are read.
    """
    root = table_path(spark, "daily_amount_summaries", source_key(data_dir))
    raw = read_transactions(spark, data_dir)
    pending, version = incremental.pending_batches(raw, root), max(incremental.applied_versions(spark, root), default=0) + 1
    if version == 1 or not pending.isEmpty():
        daily_summaries(ingest.load_transactions(pending)).write.mode("overwrite").parquet(f"{root}/summaries/version={version}")
        incremental.record_batches(pending, root, version)
    stored = [f"{root}/summaries/version={v}" for v in incremental.applied_versions(spark, root)]
    return quantiles_of_periods(spark.read.parquet(*stored))


def segment_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers' labels move from one scoring run to the next.

    Runs are ordered by snapshot, then run id. For each consecutive pair, one
    row per (label before, label after) with the number of customers; a null
    label (no Recency) is its own state. Both sides are customer-level tables
    of the backfill, joined on the customer per pair.
    """
    labels = materialise(risk_table_backfill_job(spark, data_dir).select("run_id", "CustomerId", "is_high_risk"))
    runs = [int(r["run_id"]) for r in read_risk_runs(spark, data_dir).orderBy("snapshot_at", "run_id").collect()]
    parts = []
    for before, after in zip(runs, runs[1:]):
        a = labels.where(F.col("run_id") == before).select("CustomerId", F.col("is_high_risk").alias("from_label"))
        b = labels.where(F.col("run_id") == after).select("CustomerId", F.col("is_high_risk").alias("to_label"))
        parts.append(
            a.join(b, "CustomerId", "full_outer")
            .groupBy("from_label", "to_label")
            .agg(F.count(F.lit(1)).alias("customers"))
            .select(
                F.lit(before).cast("long").alias("from_run_id"),
                F.lit(after).cast("long").alias("to_run_id"),
                "from_label",
                "to_label",
                "customers",
            )
        )
    if not parts:
        return spark.createDataFrame(
            [], "from_run_id bigint, to_run_id bigint, from_label int, to_label int, customers bigint"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
