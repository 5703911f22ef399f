"""What happened before a flow: sums over the time before it, and the latest earlier event.

Both work on time slots, so a source that sends most of the flows is spread over
as many tasks as it has slots, and both only ever add or compare values in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowvigil.functions.columns import source_bin, time_bucket
from flowvigil.operators.cleaning import CLEAN_FLOWS_SQL
from flowvigil.operators.features import HEAVY_HITTERS_SQL, SOURCE_BIN_SQL_EXPR
from flowvigil.schema import WINDOW_MINUTES


def hour_before(points: DataFrame, events: DataFrame, group: str, value: str) -> DataFrame:
    """For each distinct ``(group, at)`` of ``points``: how many events lie in the hour before ``at``, and their sum.

    The events count from one hour before ``at``, inclusive, to ``at``, exclusive.
    That hour is the end of one clock hour and the beginning of the next, so it is
    the sum of a running total from the end of the first and one from the start of
    the second; nothing is subtracted, and extreme values leave no rounding errors.
    """
    totals = events.groupBy(group, "at").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    points = points.select(group, "at").distinct()
    none = [F.lit(None).cast("long").alias("n"), F.lit(None).cast("double").alias("total")]
    rows = (
        totals.select(group, "at", "n", "total", F.lit(1).alias("kind"), F.col("at").alias("point"))
        .unionByName(points.select(group, "at", *none, F.lit(0).alias("kind"), F.col("at").alias("point")))
        .unionByName(points.select(group, (F.expr("at - INTERVAL 1 HOUR")).alias("at"), *none, F.lit(-1).alias("kind"), F.col("at").alias("point")))
        .withColumn("slot", time_bucket("at", 60))
    )
    slot = Window.partitionBy(group, "slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # a point comes before the events of its own time going forward, and after them going back
    forward, back = slot.orderBy("at", "kind"), slot.orderBy(F.desc("at"), F.desc("kind"))
    part = lambda c: F.when(F.col("kind") == 0, F.sum(c).over(forward)).otherwise(F.sum(c).over(back))
    return (
        rows.withColumns({"part_n": part("n"), "part_total": part("total")})
        .where("kind < 1")
        .groupBy(group, F.col("point").alias("at"))
        .agg(
            F.coalesce(F.sum("part_n"), F.lit(0)).alias("n"),
            F.coalesce(F.sum("part_total"), F.lit(0.0)).alias("total"),
        )
    )


def latest_before(points: DataFrame, events: DataFrame, groups: list[str], inclusive: bool) -> DataFrame:
    """For each distinct ``(groups, at)`` of ``points``: the ``value`` of the latest event before it, or null.

    ``events`` have ``groups``, ``at`` and ``value``, and later events have larger
    values.  With ``inclusive``, an event at the same time counts too.  Each day is
    searched on its own; what earlier days leave is one row a day.
    """
    points = points.select(*groups, "at").distinct()
    kind = F.lit(0 if inclusive else 2)
    rows = (
        events.select(*groups, "at", "value", kind.alias("kind"))
        .unionByName(points.withColumn("kind", F.lit(1)), allowMissingColumns=True)
        .withColumn("day", F.to_date("at"))
    )
    days = Window.partitionBy(*groups).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*groups, "day").agg(F.max("value").alias("last")).withColumn("carried", F.max("last").over(days))
    within = Window.partitionBy(*groups, "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("latest", F.max("value").over(within))
        .where("kind = 1")
        .join(carried.drop("last"), [*groups, "day"])
        .select(*groups, "at", F.coalesce("latest", "carried").alias("value"))
    )


def alert_context(alerts: DataFrame, clean: DataFrame, heavy: DataFrame) -> DataFrame:
    """The history behind each alert, from its source bin's own traffic.

    ``alerts`` has ``run_id``, ``row_id``, ``timestamp`` and ``SourceIP`` of the flagged
    flows, ``clean`` all clean flows and ``heavy`` the heavy-hitter windows.  Added are
    the flows and bytes sent in the hour before, the latest heavy-hitter window that
    had ended, and the time of the run's previous alert for this source bin.  What
    happens at the very time of the alert doesn't count as before it.
    """
    bin_and_time = [source_bin("SourceIP").alias("source_ip_bin"), F.col("timestamp").alias("at")]
    alerts = alerts.select("run_id", "row_id", *bin_and_time)
    sent = hour_before(alerts, clean.select(*bin_and_time, "BytesSent"), "source_ip_bin", "BytesSent")
    ended = F.col("window_start") + F.expr(f"INTERVAL {WINDOW_MINUTES} MINUTES")
    windows = heavy.select("source_ip_bin", ended.alias("at"), F.col("window_start").alias("value"))
    last_heavy = latest_before(alerts, windows, ["source_ip_bin"], inclusive=True)
    times = alerts.select("run_id", "source_ip_bin", "at", F.col("at").alias("value")).distinct()
    previous = latest_before(alerts, times, ["run_id", "source_ip_bin"], inclusive=False)
    return (
        alerts.join(sent, ["source_ip_bin", "at"])
        .join(last_heavy.withColumnRenamed("value", "last_heavy_window"), ["source_ip_bin", "at"])
        .join(previous.withColumnRenamed("value", "previous_alert"), ["run_id", "source_ip_bin", "at"])
        .select(
            "run_id",
            "row_id",
            F.col("at").alias("timestamp"),
            "source_ip_bin",
            F.col("n").alias("flows_before"),
            F.col("total").alias("bytes_before"),
            "last_heavy_window",
            "previous_alert",
        )
    )


# Reference SQL (DuckDB dialect).
ALERT_CONTEXT_SQL = f"""
WITH flows AS (SELECT row_id, timestamp AS t, BytesSent, {SOURCE_BIN_SQL_EXPR} AS b FROM ({CLEAN_FLOWS_SQL}) c),
heavy AS ({HEAVY_HITTERS_SQL}),
alerts AS (
  SELECT DISTINCT v.run_id, v.row_id, f.t, f.b
  FROM detector_verdicts v JOIN flows f USING (row_id) WHERE v.prediction = -1)
SELECT a.run_id, a.row_id, a.t AS timestamp, a.b AS source_ip_bin,
       (SELECT count(*) FROM flows f WHERE f.b = a.b AND f.t >= a.t - INTERVAL 1 HOUR AND f.t < a.t) AS flows_before,
       (SELECT coalesce(sum(f.BytesSent), 0) FROM flows f
        WHERE f.b = a.b AND f.t >= a.t - INTERVAL 1 HOUR AND f.t < a.t) AS bytes_before,
       (SELECT max(h.window_start) FROM heavy h
        WHERE h.source_ip_bin = a.b AND h.window_start + INTERVAL 5 MINUTE <= a.t) AS last_heavy_window,
       (SELECT max(p.t) FROM alerts p WHERE p.run_id = a.run_id AND p.b = a.b AND p.t < a.t) AS previous_alert
FROM alerts a
"""
