"""bramble: PySpark batch and streaming jobs for link ranking, least-squares fits,
incident hotspot clustering and incident category prediction.

Every job is a DataFrame-in, DataFrame-out function that keeps the data on the
cluster; only model-sized results (k centres, (p+1)^2 sums, per-class counts)
ever reach the Spark driver.
"""

__version__ = "0.1.0"
