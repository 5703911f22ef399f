"""Summaries of a loaded traffic table: size, time span and label mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ingest_summary(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Row count, first and last time, and the table's column count, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(time_col).alias("first_timestamp"),
        F.max(time_col).alias("last_timestamp"),
    ).withColumn("column_count", F.lit(len(df.columns)).cast("int"))


def label_distribution(df: DataFrame, label_col: str = "IsAnomaly") -> DataFrame:
    """Rows per label value (null is its own value) and each value's share of all rows.

    The grouped result has one row per label value, so the share is taken over that
    small table.
    """
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("pct", F.try_divide(F.col("row_count") * 100.0, total.cast("double")))


# Reference SQL (DuckDB dialect) over the loaded table `traffic_log`.
INGEST_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS row_count, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       13::INTEGER AS column_count
FROM traffic_log
"""

LABEL_DISTRIBUTION_SQL = """
SELECT IsAnomaly, count(*)::BIGINT AS row_count, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM traffic_log GROUP BY IsAnomaly
"""
