"""The customer risk job: raw transactions in, one labelled row per customer out.

Plan, end to end:

1. one aggregate over the transactions gives every customer feature (one
   shuffle, map-side partial aggregation);
2. the customer table is checkpointed to the shared checkpoint folder, since
   scaling, seeding, every clustering round and the final output scan it;
3. the scaler and k-means fit exchange only a few numbers per round with the
   driver; centres come back into the plan as literals;
4. the k cluster means are scored and the winning cluster id becomes a literal
   in the label expression, so labelling is a projection with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators.customers import customer_activity, with_recency
from riskspark.operators.ingest import load_transactions
from riskspark.operators.risk import cluster_profile, pick_high_risk_cluster, risk_label
from riskspark.operators.segment import Segmentation, segment_rfm
from riskspark.schema import CUSTOMER_TABLE_COLUMNS
from riskspark.session import checkpoint_dir

DEFAULT_SNAPSHOT = "2025-01-01 00:00:00"


@dataclass(frozen=True)
class RiskLabelling:
    """A fitted labelling: customers with Cluster and is_high_risk, and how it was chosen."""

    customers: DataFrame
    segmentation: Segmentation
    high_risk_cluster: int
    rule: str

    def profile(self) -> DataFrame:
        return cluster_profile(self.customers)


def materialise(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's checkpoint folder (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def label_customers(
    rfm: DataFrame, k: int = 3, seed: int = 42, rule: str = "as_written", engine: str = "lloyd"
) -> RiskLabelling:
    """Cluster customers with a Recency and flag the riskiest cluster.

    ``rfm`` needs CustomerId, Recency, Frequency and Monetary and should be
    materialised. Customers without Recency get a null Cluster and label.
    ``engine`` picks the k-means fit (see :func:`segment_rfm`).
    """
    seg = segment_rfm(rfm, k=k, seed=seed, engine=engine)
    clustered = seg.assign(rfm)
    profile = cluster_profile(clustered)
    high = pick_high_risk_cluster(profile, rule)
    labelled = clustered.withColumn("is_high_risk", risk_label(F.col("Cluster"), high))
    return RiskLabelling(labelled, seg, high, rule)


def customer_feature_table(loaded: DataFrame, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    """Materialised customer features (aggregates, RFM, latest attributes) at a snapshot."""
    return materialise(with_recency(customer_activity(loaded), snapshot))


def customer_risk_labelling(
    raw: DataFrame, snapshot=DEFAULT_SNAPSHOT, k: int = 3, seed: int = 42, rule: str = "as_written"
) -> RiskLabelling:
    """Load raw transactions, build the customer features and label them."""
    features = customer_feature_table(load_transactions(raw), snapshot)
    return label_customers(features, k=k, seed=seed, rule=rule)


def customer_risk_table(
    raw: DataFrame, snapshot=DEFAULT_SNAPSHOT, k: int = 3, seed: int = 42, rule: str = "as_written"
) -> DataFrame:
    """The 16-column labelled customer table (not yet written)."""
    return customer_risk_labelling(raw, snapshot, k, seed, rule).customers.select(*CUSTOMER_TABLE_COLUMNS)
