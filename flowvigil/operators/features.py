"""Per-source, five-minute window features and heavy-hitter flags.

The entity is the standardised source code rounded to one decimal; the window is
a tumbling five-minute bucket of the flow's time.  Aggregation runs as partial
(map-side) plus final hash aggregation, so a hot source is combined on each
partition before the shuffle.  The heavy-hitter threshold is one global value
(mean plus k population standard deviations of the window byte totals); it is
computed by a one-row aggregate and applied as a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowvigil.functions.columns import buckets_since, packet_size, pct, source_bin, time_bucket
from flowvigil.schema import (
    HEAVY_HITTER_COLUMNS,
    HEAVY_SIGMA,
    PROCESSED_COLUMNS,
    TOP_WINDOWS,
    WINDOW_AGGREGATE_COLUMNS,
)

KEYS = ["source_ip_bin", "window_start"]


def with_window_keys(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add the grouping entity and its window once, so joins reuse the projected keys."""
    return df.withColumn("source_ip_bin", source_bin("SourceIP")).withColumn(
        "window_start", time_bucket(time_col)
    )


def window_aggregates(clean: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """One row per (source_ip_bin, window_start) over clean flows."""
    return (
        with_window_keys(clean, time_col)
        .groupBy(*KEYS)
        .agg(
            F.sum("BytesSent").alias("total_bytes_sent"),
            F.sum("BytesReceived").alias("total_bytes_received"),
            F.count(F.lit(1)).alias("connection_count"),
            F.avg("Duration").alias("avg_duration"),
            F.avg("PacketsSent").alias("avg_packets_sent"),
            F.max("BytesSent").alias("max_bytes_sent"),
            F.sum(F.col("IsAnomaly").cast("long")).alias("anomaly_count_in_window"),
        )
        .select(*WINDOW_AGGREGATE_COLUMNS)
    )


def window_cardinality(aggs: DataFrame) -> DataFrame:
    """Exact number of groups, distinct bins and distinct windows."""
    return aggs.agg(
        F.count(F.lit(1)).alias("group_count"),
        F.count_distinct("source_ip_bin").alias("distinct_bins"),
        F.count_distinct("window_start").alias("distinct_windows"),
    )


def approx_window_cardinality(clean: DataFrame, rsd: float = 0.015, time_col: str = "timestamp") -> DataFrame:
    """HyperLogLog++ estimates of the three cardinalities in one pass, with no shuffle of rows.

    The group key is hashed into one value so a single sketch counts the pairs.  The
    default relative standard deviation of 1.5% puts a 5% error at about 3.5 standard
    errors while keeping each sketch at 8,192 registers.
    """
    keyed = with_window_keys(clean, time_col)
    pair = F.xxhash64("source_ip_bin", "window_start")
    return keyed.agg(
        F.approx_count_distinct(pair, rsd).cast("long").alias("group_count"),
        F.approx_count_distinct("source_ip_bin", rsd).cast("long").alias("distinct_bins"),
        F.approx_count_distinct("window_start", rsd).cast("long").alias("distinct_windows"),
    )


def sigma_threshold(aggs: DataFrame, sigma: float = HEAVY_SIGMA) -> DataFrame:
    """One row: group count, mean and population deviation of window totals, threshold.

    ``spread`` tells whether the totals differ at all; with equal totals nothing is heavy,
    even when rounding makes the mean fall just below them.
    """
    return aggs.agg(
        F.count(F.lit(1)).alias("group_count"),
        F.avg("total_bytes_sent").alias("mean_total"),
        F.stddev_pop("total_bytes_sent").alias("stddev_total"),
        (F.max("total_bytes_sent") > F.min("total_bytes_sent")).alias("spread"),
    ).withColumn("threshold", F.col("mean_total") + F.lit(sigma) * F.col("stddev_total"))


def threshold_value(stats: DataFrame) -> float | None:
    """The threshold as a number, or None when nothing can be heavy (no groups or no spread)."""
    row = stats.select("threshold", "spread").first()
    if row is None or row["threshold"] is None or not row["spread"]:
        return None
    return float(row["threshold"])


def heavy_flag(total_col: str, threshold: float | None):
    """1 when the total is strictly above the threshold, else 0."""
    if threshold is None:
        return F.lit(0)
    return F.when(F.col(total_col) > F.lit(threshold), 1).otherwise(0)


def flag_groups(aggs: DataFrame, threshold: float | None) -> DataFrame:
    """Window aggregates with ``is_heavy_hitter`` attached, so later stages need one join."""
    return aggs.withColumn("is_heavy_hitter", heavy_flag("total_bytes_sent", threshold))


def heavy_hitters(aggs: DataFrame, threshold: float | None) -> DataFrame:
    """Groups whose bytes sent are strictly above the global threshold."""
    if threshold is None:
        return aggs.limit(0).withColumn("is_heavy_hitter", F.lit(1)).select(*HEAVY_HITTER_COLUMNS)
    return (
        aggs.filter(F.col("total_bytes_sent") > F.lit(threshold))
        .withColumn("is_heavy_hitter", F.lit(1))
        .select(*HEAVY_HITTER_COLUMNS)
    )


def heavy_hitter_rate(flagged: DataFrame) -> DataFrame:
    """Heavy groups as a count and a percentage of all groups."""
    return flagged.agg(
        F.coalesce(F.sum("is_heavy_hitter"), F.lit(0)).cast("long").alias("heavy_count"),
        F.count(F.lit(1)).alias("group_count"),
    ).withColumn("heavy_pct", pct(F.col("heavy_count"), F.col("group_count")))


def top_windows(groups: DataFrame, k: int = TOP_WINDOWS) -> DataFrame:
    """The k groups that sent the most bytes; ties by smaller bin, then earlier window."""
    order = [F.col("total_bytes_sent").desc(), F.col("source_ip_bin").asc(), F.col("window_start").asc()]
    top = groups.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "source_ip_bin",
        "window_start",
        "total_bytes_sent",
        "connection_count",
    )


def join_window_features(keyed: DataFrame, flagged: DataFrame) -> DataFrame:
    """Left-join each keyed flow to its own group's totals; missing features become 0.

    ``keyed`` must carry ``source_ip_bin`` and ``window_start``.  Spark sizes the
    aggregate side at run time (adaptive execution) and broadcasts it only when it is
    small; otherwise both sides shuffle on the group key and skewed keys are split.
    """
    feats = flagged.select(
        *KEYS,
        F.col("total_bytes_sent").alias("window_total_bytes"),
        F.col("connection_count").alias("window_conn_count"),
        F.col("avg_duration").alias("window_avg_duration"),
        F.col("anomaly_count_in_window").alias("window_anomaly_count"),
        "is_heavy_hitter",
    )
    joined = keyed.join(feats, KEYS, "left")
    return (
        joined.withColumn("window_total_bytes", F.coalesce("window_total_bytes", F.lit(0.0)))
        .withColumn("window_conn_count", F.coalesce("window_conn_count", F.lit(0).cast("long")))
        .withColumn("window_avg_duration", F.coalesce("window_avg_duration", F.lit(0.0)))
        .withColumn("window_anomaly_count", F.coalesce("window_anomaly_count", F.lit(0).cast("long")))
        .withColumn("is_heavy_hitter", F.coalesce("is_heavy_hitter", F.lit(0)).cast("int"))
    )


def processed_flows(clean: DataFrame, flagged: DataFrame) -> DataFrame:
    """Every clean flow with its size, bin, window features and heavy-hitter flag (20 columns)."""
    keyed = with_window_keys(clean).withColumn("PacketSize", packet_size())
    return join_window_features(keyed, flagged).select(*PROCESSED_COLUMNS)


def feature_tables(clean: DataFrame, sigma: float = HEAVY_SIGMA):
    """Build window aggregates, the threshold and the flagged groups from clean flows.

    Returns ``(aggs, stats, threshold, flagged)``.  The threshold is read with one
    small action; callers that reuse ``aggs`` several times should store or persist it.
    """
    aggs = window_aggregates(clean)
    stats = sigma_threshold(aggs, sigma)
    thr = threshold_value(stats)
    return aggs, stats, thr, flag_groups(aggs, thr)


def window_bytes_zscore(aggs: DataFrame) -> DataFrame:
    """Each window's bytes sent against its own source bin's history.

    Per source bin: number of windows, mean and population deviation of the
    windows' bytes sent; per window: the z-score, null when the bin's windows do
    not vary.  Unlike the global heavy-hitter threshold, this finds windows that
    are unusual for their source even when the source is small overall.
    """
    stats = aggs.groupBy("source_ip_bin").agg(
        F.count(F.lit(1)).alias("bin_windows"),
        F.avg("total_bytes_sent").alias("bin_mean"),
        F.stddev_pop("total_bytes_sent").alias("bin_stddev"),
        (F.max("total_bytes_sent") > F.min("total_bytes_sent")).alias("_varies"),
    )
    z = F.when(F.col("_varies"), (F.col("total_bytes_sent") - F.col("bin_mean")) / F.col("bin_stddev"))
    return aggs.join(stats, "source_ip_bin").select(
        "source_ip_bin", "window_start", "total_bytes_sent", "bin_windows", "bin_mean", "bin_stddev",
        z.alias("z_score"),
    )


def heavy_hitter_persistence(heavy: DataFrame) -> DataFrame:
    """Per source bin: heavy windows, their first and last start, and the longest unbroken run.

    Consecutive heavy windows of a bin form a run (window index minus rank is
    constant along it).  The window function sees one row per heavy window.
    """
    order = Window.partitionBy("source_ip_bin").orderBy("window_start")
    runs = (
        heavy.select("source_ip_bin", "window_start")
        .withColumn("_island", buckets_since("window_start") - F.row_number().over(order))
        .groupBy("source_ip_bin", "_island")
        .agg(F.count(F.lit(1)).alias("_length"), F.min("window_start").alias("_start"),
             F.max("window_start").alias("_end"))
    )
    return runs.groupBy("source_ip_bin").agg(
        F.sum("_length").cast("long").alias("heavy_windows"),
        F.min("_start").alias("first_window"),
        F.max("_end").alias("last_window"),
        F.max("_length").cast("long").alias("longest_run"),
        F.count(F.lit(1)).cast("long").alias("runs"),
    )


def label_rate_by_bin(clean: DataFrame) -> DataFrame:
    """Per source bin: flows, labelled flows, labelled anomalies and their share."""
    return (
        clean.withColumn("source_ip_bin", source_bin("SourceIP"))
        .groupBy("source_ip_bin")
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.count("IsAnomaly").alias("labelled"),
            F.count_if(F.col("IsAnomaly") == 1).alias("anomalies"),
        )
        .withColumn("anomaly_pct", pct(F.col("anomalies"), F.col("labelled")))
    )


# Reference SQL (DuckDB dialect) over the loaded table `traffic_log`.
# The bin is rounded from the shortest decimal text of the double, half away from zero.
SOURCE_BIN_SQL_EXPR = (
    "(round(CAST(CAST(SourceIP AS VARCHAR) AS DECIMAL(38,18)), 1)::DOUBLE + 0.0::DOUBLE)"
)
WINDOW_START_SQL_EXPR = "time_bucket(INTERVAL 5 MINUTE, \"timestamp\")"

CLEAN_KEYED_SQL = f"""
SELECT *, {SOURCE_BIN_SQL_EXPR} AS source_ip_bin, {WINDOW_START_SQL_EXPR} AS window_start,
       BytesSent + BytesReceived AS PacketSize
FROM traffic_log
WHERE SourceIP IS NOT NULL AND DestinationIP IS NOT NULL AND BytesSent IS NOT NULL
  AND BytesReceived IS NOT NULL AND PacketsSent IS NOT NULL AND PacketsReceived IS NOT NULL
  AND Duration IS NOT NULL AND Protocol IS NOT NULL AND abs(Protocol) <= 3.0
"""

WINDOW_AGGREGATES_SQL = f"""
SELECT source_ip_bin, window_start,
       sum(BytesSent) AS total_bytes_sent, sum(BytesReceived) AS total_bytes_received,
       count(*)::BIGINT AS connection_count, avg(Duration) AS avg_duration,
       avg(PacketsSent) AS avg_packets_sent, max(BytesSent) AS max_bytes_sent,
       sum(IsAnomaly)::BIGINT AS anomaly_count_in_window
FROM ({CLEAN_KEYED_SQL}) c
GROUP BY source_ip_bin, window_start
"""

WINDOW_CARDINALITY_SQL = f"""
SELECT count(*)::BIGINT AS group_count, count(DISTINCT source_ip_bin)::BIGINT AS distinct_bins,
       count(DISTINCT window_start)::BIGINT AS distinct_windows
FROM ({WINDOW_AGGREGATES_SQL}) a
"""

SIGMA_THRESHOLD_SQL = f"""
SELECT count(*)::BIGINT AS group_count, avg(total_bytes_sent) AS mean_total,
       stddev_pop(total_bytes_sent) AS stddev_total,
       avg(total_bytes_sent) + 2 * stddev_pop(total_bytes_sent) AS threshold
FROM ({WINDOW_AGGREGATES_SQL}) a
"""

FLAGGED_GROUPS_SQL = f"""
SELECT a.*, CASE WHEN s.spread AND a.total_bytes_sent > s.threshold THEN 1 ELSE 0 END
       AS is_heavy_hitter
FROM ({WINDOW_AGGREGATES_SQL}) a,
     (SELECT avg(total_bytes_sent) + 2 * stddev_pop(total_bytes_sent) AS threshold,
             max(total_bytes_sent) > min(total_bytes_sent) AS spread
      FROM ({WINDOW_AGGREGATES_SQL}) x) s
"""

HEAVY_HITTERS_SQL = f"""
SELECT source_ip_bin, window_start, total_bytes_sent, total_bytes_received, connection_count,
       avg_duration, anomaly_count_in_window, is_heavy_hitter
FROM ({FLAGGED_GROUPS_SQL}) f WHERE is_heavy_hitter = 1
"""

HEAVY_HITTER_RATE_SQL = f"""
SELECT coalesce(sum(is_heavy_hitter), 0)::BIGINT AS heavy_count, count(*)::BIGINT AS group_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * sum(is_heavy_hitter) / count(*) END AS heavy_pct
FROM ({FLAGGED_GROUPS_SQL}) f
"""

TOP_WINDOWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_bytes_sent DESC, source_ip_bin, window_start))::INTEGER AS rank,
       source_ip_bin, window_start, total_bytes_sent, connection_count
FROM ({WINDOW_AGGREGATES_SQL}) a
ORDER BY total_bytes_sent DESC, source_ip_bin, window_start LIMIT 5
"""

TOP_HEAVY_HITTERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_bytes_sent DESC, source_ip_bin, window_start))::INTEGER AS rank,
       source_ip_bin, window_start, total_bytes_sent, connection_count
FROM ({HEAVY_HITTERS_SQL}) h
ORDER BY total_bytes_sent DESC, source_ip_bin, window_start LIMIT 5
"""

PROCESSED_FLOWS_SQL = f"""
SELECT c.row_id, c."timestamp", c.SourceIP, c.DestinationIP, c.SourcePort, c.DestinationPort,
       c.Protocol, c.BytesSent, c.BytesReceived, c.PacketsSent, c.PacketsReceived, c.Duration,
       c.IsAnomaly, c.PacketSize, c.source_ip_bin,
       coalesce(f.total_bytes_sent, 0.0) AS window_total_bytes,
       coalesce(f.connection_count, 0)::BIGINT AS window_conn_count,
       coalesce(f.avg_duration, 0.0) AS window_avg_duration,
       coalesce(f.anomaly_count_in_window, 0)::BIGINT AS window_anomaly_count,
       coalesce(f.is_heavy_hitter, 0)::INTEGER AS is_heavy_hitter
FROM ({CLEAN_KEYED_SQL}) c
LEFT JOIN ({FLAGGED_GROUPS_SQL}) f
  ON c.source_ip_bin = f.source_ip_bin AND c.window_start = f.window_start
"""

JOIN_WINDOW_FEATURES_SQL = f"""
SELECT row_id, window_total_bytes, window_conn_count, window_avg_duration, window_anomaly_count
FROM ({PROCESSED_FLOWS_SQL}) p
"""

JOIN_HEAVY_FLAG_SQL = f"SELECT row_id, is_heavy_hitter FROM ({PROCESSED_FLOWS_SQL}) p"

SOURCE_BINS_SQL = f"SELECT row_id, {SOURCE_BIN_SQL_EXPR} AS source_ip_bin FROM traffic_log"

TIME_BUCKETS_SQL = f"SELECT row_id, {WINDOW_START_SQL_EXPR} AS window_start FROM traffic_log"

PACKET_SIZE_SQL = "SELECT row_id, BytesSent + BytesReceived AS PacketSize FROM traffic_log"

FEATURE_MATRIX_SQL = f"""
SELECT row_id, coalesce(PacketSize, 0.0) AS PacketSize, coalesce(Duration, 0.0) AS Duration
FROM ({CLEAN_KEYED_SQL}) c
"""

LABEL_RATE_BY_BIN_SQL = f"""
SELECT source_ip_bin, count(*)::BIGINT AS flows, count(IsAnomaly)::BIGINT AS labelled,
       count_if(IsAnomaly = 1)::BIGINT AS anomalies,
       CASE WHEN count(IsAnomaly) = 0 THEN NULL
            ELSE 100.0 * count_if(IsAnomaly = 1) / count(IsAnomaly) END AS anomaly_pct
FROM ({CLEAN_KEYED_SQL}) c
GROUP BY source_ip_bin
"""

WINDOW_BYTES_ZSCORE_SQL = f"""
WITH a AS ({WINDOW_AGGREGATES_SQL}),
s AS (SELECT source_ip_bin, count(*)::BIGINT AS bin_windows, avg(total_bytes_sent) AS bin_mean,
             stddev_pop(total_bytes_sent) AS bin_stddev,
             max(total_bytes_sent) > min(total_bytes_sent) AS varies
      FROM a GROUP BY source_ip_bin)
SELECT a.source_ip_bin, a.window_start, a.total_bytes_sent, s.bin_windows, s.bin_mean, s.bin_stddev,
       CASE WHEN s.varies THEN (a.total_bytes_sent - s.bin_mean) / s.bin_stddev END AS z_score
FROM a JOIN s USING (source_ip_bin)
"""

HEAVY_HITTER_PERSISTENCE_SQL = f"""
WITH h AS ({HEAVY_HITTERS_SQL}),
i AS (SELECT source_ip_bin, window_start,
             (epoch(window_start) / 300)::BIGINT
             - row_number() OVER (PARTITION BY source_ip_bin ORDER BY window_start) AS island
      FROM h),
r AS (SELECT source_ip_bin, island, count(*) AS len, min(window_start) AS s, max(window_start) AS e
      FROM i GROUP BY source_ip_bin, island)
SELECT source_ip_bin, sum(len)::BIGINT AS heavy_windows, min(s) AS first_window, max(e) AS last_window,
       max(len)::BIGINT AS longest_run, count(*)::BIGINT AS runs
FROM r GROUP BY source_ip_bin
"""
