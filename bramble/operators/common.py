"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


class ModelTooLarge(RuntimeError):
    """A result that must stay model-sized (centres, coefficients, class lists) is not."""


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list[Row]:
    """Collect a small, model-sized result to the Spark driver, with a proven size bound.

    Only ``max_rows + 1`` rows are ever fetched; more than ``max_rows`` raises instead
    of silently pulling data-sized results through the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ModelTooLarge(f"{what}: more than {max_rows} rows; this must stay model-sized")
    return rows


#: Session setting: the number of partitions that inputs get before CPU-heavy row work.
SPREAD_CONF = "spark.bramble.spreadPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Spread an input over as many partitions as the session's ``SPREAD_CONF`` names.

    A table stored as one Parquet row group scans as a single partition, which leaves
    parsing on one core. Set the number for such tables; without it the scan's own
    partitions are kept and nothing is shuffled.
    """
    partitions = df.sparkSession.conf.get(SPREAD_CONF, None)
    return df.repartition(int(partitions)) if partitions else df
