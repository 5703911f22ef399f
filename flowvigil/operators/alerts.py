"""Alerts: the flows a detector flagged, ranked and sampled for review.

The alert table keeps each flagged flow's context (time, endpoints, size,
duration, protocol, label, heavy-hitter flag) next to its score.  It is filtered
on the prediction, not on the sign of the score, so a run that used another cut
is reported as it decided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowvigil.functions.columns import buckets_since, packet_size, source_bin, time_bucket
from flowvigil.operators.ordering import positions, seeded_sample
from flowvigil.operators.verdicts import top_alerts_per_run
from flowvigil.schema import ALERT_COLUMNS, PLOT_SAMPLE_SIZE, SEED, TOP_ALERTS, WINDOW_MINUTES

# Flow columns an alert carries from the processed traffic.
ALERT_CONTEXT = [
    "timestamp",
    "SourceIP",
    "DestinationIP",
    "Duration",
    "BytesSent",
    "BytesReceived",
    "Protocol",
    "IsAnomaly",
    "is_heavy_hitter",
]


def alerts(scored: DataFrame, with_run: bool = True) -> DataFrame:
    """Flagged flows (prediction -1) with context columns and score.

    ``scored`` carries the verdict columns and the flow context of ``ALERT_CONTEXT``.
    """
    cols = (["run_id"] if with_run else []) + ALERT_COLUMNS
    return (
        scored.filter(F.col("prediction") == -1)
        .withColumn("PacketSize", packet_size())
        .select(*cols)
    )


def sort_alerts(alert_rows: DataFrame) -> DataFrame:
    """Most anomalous first within each run: score ascending, ties by smaller row_id."""
    keys = (["run_id"] if "run_id" in alert_rows.columns else []) + ["anomaly_score", "row_id"]
    return alert_rows.orderBy(*keys)


def alerts_sorted(alert_rows: DataFrame) -> DataFrame:
    """Each alert's 1-based position within its run, most anomalous first."""
    ranked = positions(
        alert_rows.select("run_id", "row_id", "anomaly_score"),
        order_cols=["anomaly_score", "row_id"],
        out_col="alert_position",
        group_cols=["run_id"],
    )
    return ranked.select("run_id", "row_id", "anomaly_score", "alert_position")


def top_alerts(alert_rows: DataFrame, k: int = TOP_ALERTS) -> DataFrame:
    """Each run's k most anomalous alerts with the fields an analyst reads first."""
    top = top_alerts_per_run(alert_rows, k)
    return top.select(
        "run_id",
        "rank",
        "row_id",
        "timestamp",
        "SourceIP",
        "PacketSize",
        "Duration",
        "anomaly_score",
        F.coalesce(F.col("IsAnomaly") == 1, F.lit(False)).alias("is_true_anomaly"),
    )


def plot_sample(scored: DataFrame, k: int = PLOT_SAMPLE_SIZE, seed: int = SEED, n: int | None = None) -> DataFrame:
    """The repeatable sample behind the size-versus-duration scatter of one run.

    ``n``, the number of scored rows, saves a count when the caller knows it.
    """
    pts = scored.select(
        "row_id",
        packet_size().alias("PacketSize"),
        "Duration",
        "prediction",
        "anomaly_score",
    )
    return seeded_sample(pts, k, seed, n=n)


def alert_episodes(scored: DataFrame) -> DataFrame:
    """Runs of consecutive five-minute windows in which a source bin raised alerts.

    ``scored`` holds distinct verdicts with the flow's ``SourceIP`` and ``timestamp``.
    Windows are first aggregated per (run, bin, window); windows with at least one
    alert that follow each other without a gap form one episode (gaps and islands:
    window index minus its rank is constant along an episode).  The window over a
    (run, bin) pair sees one row per alerting window, not one per flow.
    """
    per_window = (
        scored.withColumn("source_ip_bin", source_bin("SourceIP"))
        .withColumn("window_start", time_bucket("timestamp"))
        .groupBy("run_id", "source_ip_bin", "window_start")
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.count_if(F.col("prediction") == -1).alias("alerts"),
            F.min(F.when(F.col("prediction") == -1, F.col("anomaly_score"))).alias("min_score"),
        )
        .filter(F.col("alerts") > 0)
    )
    order = Window.partitionBy("run_id", "source_ip_bin").orderBy("window_start")
    islands = per_window.withColumn(
        "_island", buckets_since("window_start") - F.row_number().over(order)
    )
    return (
        islands.groupBy("run_id", "source_ip_bin", "_island")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_start").alias("_last"),
            F.count(F.lit(1)).alias("windows"),
            F.sum("flows").alias("flows"),
            F.sum("alerts").alias("alerts"),
            F.min("min_score").alias("min_score"),
        )
        .select(
            "run_id",
            "source_ip_bin",
            "episode_start",
            (F.col("_last") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(WINDOW_MINUTES))).alias("episode_end"),
            "windows",
            F.col("flows").cast("long").alias("flows"),
            F.col("alerts").cast("long").alias("alerts"),
            "min_score",
        )
    )


def sample_class_counts(sample: DataFrame) -> DataFrame:
    """Sampled points per prediction class (the scatter's legend counts)."""
    return sample.groupBy("prediction").agg(F.count(F.lit(1)).alias("points"))


def _alerts_sql() -> str:
    from flowvigil.operators.features import PROCESSED_FLOWS_SQL

    return f"""
SELECT v.run_id, p.row_id, p."timestamp", p.SourceIP, p.DestinationIP, p.PacketSize, p.Duration,
       p.BytesSent, p.BytesReceived, p.Protocol, p.IsAnomaly, p.is_heavy_hitter,
       v.anomaly_score, v.prediction
FROM (SELECT DISTINCT run_id, row_id, anomaly_score, prediction FROM detector_verdicts) v
JOIN ({PROCESSED_FLOWS_SQL}) p USING (row_id)
"""


# Reference SQL (DuckDB dialect) over `traffic_log` and `detector_verdicts`.
SCORED_PROCESSED_SQL = _alerts_sql()

ALERTS_SQL = f"SELECT * FROM ({SCORED_PROCESSED_SQL}) s WHERE prediction = -1"

ALERTS_SORTED_SQL = f"""
SELECT run_id, row_id, anomaly_score,
       row_number() OVER (PARTITION BY run_id ORDER BY anomaly_score, row_id) AS alert_position
FROM ({ALERTS_SQL}) a
"""

TOP_ALERTS_SQL = f"""
SELECT run_id, rank, row_id, "timestamp", SourceIP, PacketSize, Duration, anomaly_score,
       coalesce(IsAnomaly = 1, false) AS is_true_anomaly
FROM (SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY anomaly_score, row_id))::INTEGER AS rank
      FROM ({ALERTS_SQL}) a) t
WHERE rank <= 20
"""

PRECISION_AT_K_SQL = f"""
SELECT run_id, count(*)::BIGINT AS considered, count_if(IsAnomaly = 1)::BIGINT AS hits,
       count_if(IsAnomaly = 1) / count(*)::DOUBLE AS precision_at_k
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY anomaly_score, row_id) AS rk
      FROM ({ALERTS_SQL}) a) t
WHERE rk <= 20 GROUP BY run_id
"""

HEAVY_ALERT_OVERLAP_SQL = f"""
SELECT run_id,
       count_if(is_heavy_hitter = 1 AND prediction = -1)::BIGINT AS heavy_flagged,
       count_if(is_heavy_hitter = 1 AND prediction <> -1)::BIGINT AS heavy_normal,
       count_if(is_heavy_hitter <> 1 AND prediction = -1)::BIGINT AS light_flagged,
       count_if(is_heavy_hitter <> 1 AND prediction <> -1)::BIGINT AS light_normal
FROM ({SCORED_PROCESSED_SQL}) s GROUP BY run_id
"""

ALERT_EPISODES_SQL = """
WITH s AS (
  SELECT v.run_id, v.anomaly_score, v.prediction,
         (round(CAST(CAST(c.SourceIP AS VARCHAR) AS DECIMAL(38,18)), 1)::DOUBLE + 0.0::DOUBLE) AS source_ip_bin,
         time_bucket(INTERVAL 5 MINUTE, c."timestamp") AS window_start
  FROM (SELECT DISTINCT run_id, row_id, anomaly_score, prediction FROM detector_verdicts) v
  JOIN (SELECT * FROM traffic_log
        WHERE SourceIP IS NOT NULL AND DestinationIP IS NOT NULL AND BytesSent IS NOT NULL
          AND BytesReceived IS NOT NULL AND PacketsSent IS NOT NULL AND PacketsReceived IS NOT NULL
          AND Duration IS NOT NULL AND Protocol IS NOT NULL AND abs(Protocol) <= 3.0) c USING (row_id)),
w AS (SELECT run_id, source_ip_bin, window_start, count(*) AS flows, count_if(prediction = -1) AS alerts,
             min(CASE WHEN prediction = -1 THEN anomaly_score END) AS min_score
      FROM s GROUP BY ALL HAVING count_if(prediction = -1) > 0),
i AS (SELECT *, (epoch(window_start) / 300)::BIGINT
                - row_number() OVER (PARTITION BY run_id, source_ip_bin ORDER BY window_start) AS island
      FROM w)
SELECT run_id, source_ip_bin, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 5 MINUTE AS episode_end, count(*)::BIGINT AS windows,
       sum(flows)::BIGINT AS flows, sum(alerts)::BIGINT AS alerts, min(min_score) AS min_score
FROM i GROUP BY run_id, source_ip_bin, island
"""
