"""riskspark: customer risk features and profiling of payment transactions on Spark.

Raw transactions go in; out come per-customer spending statistics, recency,
frequency and monetary value, a reproducible k-means segmentation, a proxy
high-risk label, and an exploratory profile of the raw table. Every operator is
a function from DataFrame to DataFrame built on the DataFrame API.
"""

__version__ = "0.1.0"
