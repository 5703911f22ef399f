"""Exported flow records: the sensor files every stage starts from.

Each export row names its file and its 1-based line.  A redelivered line is an
exact copy of one already seen, so ``(file_name, line_no)`` identifies a flow.
Loading numbers the distinct lines 1..n in (file name, line) order, file names
compared by code point, and stamps them with the synthetic clock.  NaN in a
measure means missing and becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowvigil.functions.columns import measures_nan_to_null, synthetic_timestamp
from flowvigil.operators.ordering import sequence_numbers
from flowvigil.schema import FLOW_COLUMNS, RAW_TRAFFIC_COLUMNS
from flowvigil.session import keep

LINE_KEYS = ["file_name", "line_no"]


def distinct_lines(records: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); redelivered copies are dropped."""
    return records.dropDuplicates(LINE_KEYS)


def redelivery_audit(records: DataFrame) -> DataFrame:
    """Lines that arrived more than once, with the number of copies."""
    return (
        records.groupBy(*LINE_KEYS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def row_ids(lines: DataFrame) -> DataFrame:
    """Gapless 1-based ``row_id`` in (file_name, line_no) order over distinct lines.

    Numbering never sends all rows to one task, so a file holding a large share
    of the lines is still split across many tasks.
    """
    return sequence_numbers(lines, "file_name", "line_no", "row_id")


def number_and_stamp(records: DataFrame) -> DataFrame:
    """Distinct lines with ``row_id`` and the synthetic ``timestamp``; NaN becomes null."""
    lines = keep(measures_nan_to_null(distinct_lines(records)), "distinct-lines")
    numbered = row_ids(lines)
    return numbered.withColumn("timestamp", synthetic_timestamp("row_id"))


def to_raw_traffic(records: DataFrame) -> DataFrame:
    """The loaded raw traffic table: 13 columns, ids in file order, nothing dropped."""
    stamped = number_and_stamp(records.select(*LINE_KEYS, *FLOW_COLUMNS))
    return stamped.select(*RAW_TRAFFIC_COLUMNS)


def late_flows(records: DataFrame, tolerance_minutes: int = 10, chunk_lines: int = 100_000) -> DataFrame:
    """Lines stamped more than ``tolerance_minutes`` before the latest earlier line of their file.

    For each distinct line with a capture time, ``max_seen_ts`` is the largest capture
    time among earlier lines of the same file.  The running maximum is computed over
    bounded slices: lines are cut into chunks of ``chunk_lines`` by line number, each
    chunk's maximum is carried into later chunks from a small per-chunk table, and the
    running maximum inside a chunk is a window over at most ``chunk_lines`` rows.  A
    file holding most of the lines is thus spread over many tasks.
    """
    lines = keep(distinct_lines(records.select(*LINE_KEYS, "capture_ts")), "distinct-lines").withColumn(
        "_chunk", F.floor(F.col("line_no") / F.lit(chunk_lines))
    )
    chunk_max = lines.groupBy("file_name", "_chunk").agg(F.max("capture_ts").alias("_cmax"))
    earlier_chunks = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select("file_name", "_chunk", F.max("_cmax").over(earlier_chunks).alias("_carry"))
    within = Window.partitionBy("file_name", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    seen = lines.withColumn("_run", F.max("capture_ts").over(within)).join(carry, ["file_name", "_chunk"])
    max_seen = F.greatest(F.col("_run"), F.col("_carry"))
    gap = F.col("max_seen_ts") - F.col("capture_ts")
    # Interval parts are zone-free, unlike a round trip through zoned timestamps.
    seconds = (
        F.extract(F.lit("DAY"), gap).cast("double") * 86400.0
        + F.extract(F.lit("HOUR"), gap).cast("double") * 3600.0
        + F.extract(F.lit("MINUTE"), gap).cast("double") * 60.0
        + F.extract(F.lit("SECOND"), gap).cast("double")
    )
    tolerance = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(tolerance_minutes))
    return (
        seen.select(*LINE_KEYS, "capture_ts", max_seen.alias("max_seen_ts"))
        .filter(F.col("capture_ts").isNotNull() & F.col("max_seen_ts").isNotNull())
        .filter(F.col("capture_ts") < F.col("max_seen_ts") - tolerance)
        .withColumn("lateness_seconds", seconds)
    )


# Reference SQL (DuckDB dialect) over the export table `flow_records`.
_DISTINCT_LINES_SQL = "SELECT DISTINCT ON (file_name, line_no) * FROM flow_records"

ROW_IDS_SQL = f"""
SELECT file_name, line_no, (row_number() OVER (ORDER BY file_name, line_no))::BIGINT AS row_id
FROM ({_DISTINCT_LINES_SQL}) d
"""

SYNTHETIC_TIMESTAMPS_SQL = f"""
SELECT file_name, line_no, TIMESTAMP '2024-01-01 00:00:00' + to_seconds(row_id - 1) AS "timestamp"
FROM ({ROW_IDS_SQL}) r
"""

REDELIVERY_AUDIT_SQL = """
SELECT file_name, line_no, count(*)::BIGINT AS copies FROM flow_records
GROUP BY file_name, line_no HAVING count(*) > 1
"""

RAW_TRAFFIC_FROM_FLOWS_SQL = f"""
SELECT r.row_id, TIMESTAMP '2024-01-01 00:00:00' + to_seconds(r.row_id - 1) AS "timestamp",
       CASE WHEN isnan(d.SourceIP) THEN NULL ELSE d.SourceIP END AS SourceIP,
       CASE WHEN isnan(d.DestinationIP) THEN NULL ELSE d.DestinationIP END AS DestinationIP,
       CASE WHEN isnan(d.SourcePort) THEN NULL ELSE d.SourcePort END AS SourcePort,
       CASE WHEN isnan(d.DestinationPort) THEN NULL ELSE d.DestinationPort END AS DestinationPort,
       CASE WHEN isnan(d.Protocol) THEN NULL ELSE d.Protocol END AS Protocol,
       CASE WHEN isnan(d.BytesSent) THEN NULL ELSE d.BytesSent END AS BytesSent,
       CASE WHEN isnan(d.BytesReceived) THEN NULL ELSE d.BytesReceived END AS BytesReceived,
       CASE WHEN isnan(d.PacketsSent) THEN NULL ELSE d.PacketsSent END AS PacketsSent,
       CASE WHEN isnan(d.PacketsReceived) THEN NULL ELSE d.PacketsReceived END AS PacketsReceived,
       CASE WHEN isnan(d.Duration) THEN NULL ELSE d.Duration END AS Duration,
       d.IsAnomaly
FROM ({_DISTINCT_LINES_SQL}) d JOIN ({ROW_IDS_SQL}) r USING (file_name, line_no)
"""

LATE_FLOWS_SQL = f"""
WITH l AS (SELECT file_name, line_no, capture_ts FROM ({_DISTINCT_LINES_SQL}) d),
m AS (SELECT *, max(capture_ts) OVER (PARTITION BY file_name ORDER BY line_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ts
      FROM l)
SELECT file_name, line_no, capture_ts, max_seen_ts,
       (epoch_us(max_seen_ts) - epoch_us(capture_ts)) / 1000000.0 AS lateness_seconds
FROM m WHERE capture_ts < max_seen_ts - INTERVAL 10 MINUTE
"""
