"""Reports that help to run a detector: the best cutoff, why flows were flagged, and drift.

All three compare distributions.  Rows are counted per distinct value first, and
running sums over those values are spread over many tasks, so neither ties nor
one large run or feature burden a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowvigil.functions.columns import packet_size
from flowvigil.operators.ordering import running_sums
from flowvigil.operators.verdicts import distinct_verdicts
from flowvigil.schema import FLOW_COLUMNS


def cutoff_tuning(scored: DataFrame) -> DataFrame:
    """How well each run's scores rank labelled anomalies, and the cutoff with the best F1.

    ``scored`` holds distinct verdicts with ``IsAnomaly``; rows without a label are
    left out.  A cutoff flags all rows with a score at or below it.  Equal scores
    count one half in the ROC AUC; among equal F1 values the lowest cutoff wins.
    """
    values = (
        scored.filter(F.col("IsAnomaly").isNotNull())
        .groupBy("run_id", "anomaly_score")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("IsAnomaly") == 1).alias("hits"))
    )
    cuts = running_sums(values, ["rows", "hits"], "anomaly_score", ["run_id"])
    totals = cuts.groupBy("run_id").agg(F.sum("rows").alias("n"), F.sum("hits").alias("anomalies"))
    normal_above = (F.col("n") - F.col("anomalies")) - (F.col("upto_rows") - F.col("upto_hits"))
    pairs = F.col("hits") * (normal_above + (F.col("rows") - F.col("hits")) / 2)
    precision, f1 = F.col("upto_hits") / F.col("upto_rows"), 2 * F.col("upto_hits") / (F.col("upto_rows") + F.col("anomalies"))
    best = F.max(F.struct(f1.alias("f1"), (-F.col("anomaly_score")).alias("order"), "anomaly_score", "upto_rows", "upto_hits"))
    some = lambda c: F.when(F.col("anomalies") > 0, c)
    return (
        cuts.join(totals, "run_id")
        .groupBy("run_id", "n", "anomalies")
        .agg(F.sum(pairs).alias("pairs"), F.sum(precision * F.col("hits")).alias("gain"), best.alias("best"))
        .select(
            "run_id",
            F.col("n").alias("labelled_rows"),
            "anomalies",
            F.when(
                (F.col("anomalies") > 0) & (F.col("n") > F.col("anomalies")),
                F.try_divide(F.col("pairs"), F.col("anomalies") * (F.col("n") - F.col("anomalies"))),
            ).alias("roc_auc"),
            F.try_divide(F.col("gain"), F.col("anomalies")).alias("average_precision"),
            some(F.col("best.anomaly_score")).alias("best_cutoff"),
            some(F.col("best.upto_rows")).alias("flagged"),
            some(F.col("best.upto_hits") / F.col("best.upto_rows")).alias("precision"),
            F.try_divide(F.col("best.upto_hits"), F.col("anomalies")).alias("recall"),
            some(F.col("best.f1")).alias("f1"),
        )
    )


def _long(df: DataFrame, columns: list[str], keep: list[str] | tuple = ()) -> DataFrame:
    """One row per row and column: ``feature, value``, values as doubles."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]
    return df.select(*keep, F.inline(F.array(*pairs)))


def alert_reasons(verdicts: DataFrame, runs: DataFrame, processed: DataFrame) -> DataFrame:
    """Each alert's rarest feature among those its run used, and how rare its value is.

    A value's tail share is the smaller share of all processed rows at or below it
    and at or above it.  Null features count as 0.  Names that are no numeric
    column of ``processed`` are ignored; without any left the reason is null.
    """
    numeric = {c for c, t in processed.dtypes if t in ("double", "float", "bigint", "int", "smallint", "tinyint")}
    features = runs.select("run_id", F.posexplode("features").alias("place", "feature"))
    used = sorted(numeric & {r[0] for r in features.select("feature").distinct().collect()})
    alerts = distinct_verdicts(verdicts.select("run_id", "row_id", "prediction")).filter(F.col("prediction") == -1)
    alerts = alerts.join(runs.select("run_id"), "run_id").join(processed.select("row_id"), "row_id")
    alerts = alerts.select("run_id", "row_id")
    if not used:
        empty = {"top_feature": F.lit(None).cast("string"), "feature_value": F.lit(None).cast("double")}
        return alerts.withColumns(empty | {"tail_share": F.lit(None).cast("double")})
    filled = processed.select("row_id", *[(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) + 0.0).alias(c) for c in used])
    counts = _long(filled, used).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    tails = running_sums(counts, ["rows"], "value", ["feature"])
    n = filled.count()
    share = F.least(F.col("upto_rows"), F.lit(n) - F.col("upto_rows") + F.col("rows")) / F.lit(n)
    tails = tails.select("feature", "value", share.alias("tail_share"))
    rarest = (
        _long(alerts.join(filled, "row_id"), used, ["run_id", "row_id"])
        .join(features, ["run_id", "feature"])
        .join(tails, ["feature", "value"])
        .groupBy("run_id", "row_id")
        .agg(F.min(F.struct("tail_share", "place", "feature", "value")).alias("top"))
    )
    return alerts.join(rarest, ["run_id", "row_id"], "left").select(
        "run_id",
        "row_id",
        F.col("top.feature").alias("top_feature"),
        F.col("top.value").alias("feature_value"),
        F.col("top.tail_share").alias("tail_share"),
    )


def feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """How far the distribution of each measure has moved from ``baseline`` to ``current``.

    ``distance`` is the largest gap between the two cumulative distributions
    (Kolmogorov-Smirnov) over non-null values.  NaN counts as null.
    """
    columns = [*FLOW_COLUMNS, "PacketSize"]

    def side(df: DataFrame, is_current: int) -> DataFrame:
        rows = _long(df.withColumn("PacketSize", packet_size()), columns)
        value = F.when(~F.isnan("value"), F.col("value") + 0.0)
        return rows.select("feature", value.alias("value"), F.lit(is_current).alias("c"))

    values = (
        side(baseline, 0)
        .unionByName(side(current, 1))
        .groupBy("feature", "value")
        .agg(F.count_if(F.col("c") == 0).alias("b"), F.count_if(F.col("c") == 1).alias("c"))
    )
    sums = running_sums(values, ["b", "c"], "value", ["feature"])  # nulls come first
    missing = F.col("value").isNull()
    totals = sums.groupBy("feature").agg(
        *[F.sum(x).alias(f"all_{x}") for x in "bc"],
        *[F.coalesce(F.sum(F.when(missing, F.col(x))), F.lit(0)).alias(f"null_{x}") for x in "bc"],
    )
    share = lambda x: F.try_divide(F.col(f"upto_{x}") - F.col(f"null_{x}"), F.col(f"all_{x}") - F.col(f"null_{x}"))
    gaps = (
        sums.join(totals, "feature")
        .groupBy("feature", *[f"{k}_{x}" for k in ("all", "null") for x in "bc"])
        .agg(F.max(F.when(~missing, F.abs(share("b") - share("c")))).alias("distance"))
    )
    names = baseline.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("feature"))
    count = lambda x: F.coalesce(F.col(f"all_{x}") - F.col(f"null_{x}"), F.lit(0))
    null_pct = lambda x: F.try_divide(100.0 * F.col(f"null_{x}"), F.col(f"all_{x}"))
    return names.join(gaps, "feature", "left").select(
        "feature",
        count("b").alias("baseline_values"),
        count("c").alias("current_values"),
        null_pct("b").alias("baseline_null_pct"),
        null_pct("c").alias("current_null_pct"),
        "distance",
    )


# Reference SQL (DuckDB dialect) over the input tables.
_CLEAN = """SELECT * FROM traffic_log WHERE SourceIP IS NOT NULL AND DestinationIP IS NOT NULL AND BytesSent IS NOT NULL
  AND BytesReceived IS NOT NULL AND PacketsSent IS NOT NULL AND PacketsReceived IS NOT NULL
  AND Duration IS NOT NULL AND Protocol IS NOT NULL AND abs(Protocol) <= 3.0"""

CUTOFF_TUNING_SQL = f"""
WITH s AS (SELECT DISTINCT v.run_id, v.row_id, v.anomaly_score AS x, (c.IsAnomaly = 1)::INT AS y
           FROM detector_verdicts v JOIN ({_CLEAN}) c USING (row_id) WHERE c.IsAnomaly IS NOT NULL),
t AS (SELECT run_id, count(*) AS n, sum(y) AS p FROM s GROUP BY run_id),
d AS (SELECT run_id, x, count(*) AS k, sum(y) AS h FROM s GROUP BY run_id, x),
c AS (SELECT *, sum(k) OVER w AS ck, sum(h) OVER w AS ch FROM d JOIN t USING (run_id)
      WINDOW w AS (PARTITION BY run_id ORDER BY x)),
b AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY 2 * ch / (ck + p) DESC, x) AS r FROM c),
a AS (SELECT run_id, sum(h * ((n - p) - (ck - ch) + (k - h) / 2)) AS pairs, sum(ch / ck * h) AS gain FROM c GROUP BY run_id)
SELECT run_id, n::BIGINT AS labelled_rows, p::BIGINT AS anomalies,
       CASE WHEN p > 0 AND p < n THEN pairs / (p * (n - p)) END AS roc_auc,
       CASE WHEN p > 0 THEN gain / p END AS average_precision, CASE WHEN p > 0 THEN x END AS best_cutoff,
       CASE WHEN p > 0 THEN ck::BIGINT END AS flagged, CASE WHEN p > 0 THEN ch / ck END AS precision,
       CASE WHEN p > 0 THEN ch / p END AS recall, CASE WHEN p > 0 THEN 2 * ch / (ck + p) END AS f1
FROM b JOIN a USING (run_id) WHERE r = 1
"""


def _drift_sql(column: str) -> str:
    return f"""
SELECT '{column}' AS feature, b_n AS baseline_values, c_n AS current_values,
       100.0 * (b_all - b_n) / nullif(b_all, 0) AS baseline_null_pct,
       100.0 * (c_all - c_n) / nullif(c_all, 0) AS current_null_pct, distance
FROM (SELECT max(abs(cb / b_n - cc / c_n)) AS distance, any_value(b_n) AS b_n, any_value(c_n) AS c_n
      FROM (SELECT sum(b) OVER (ORDER BY x) AS cb, sum(c) OVER (ORDER BY x) AS cc, sum(b) OVER () AS b_n, sum(c) OVER () AS c_n
            FROM (SELECT x, count(*) FILTER (s = 0) AS b, count(*) FILTER (s = 1) AS c FROM v_{column} WHERE x IS NOT NULL GROUP BY x))),
     (SELECT count(*) FILTER (s = 0) AS b_all, count(*) FILTER (s = 1) AS c_all FROM v_{column})"""


def _drift_view(column: str) -> str:
    x = "BytesSent + BytesReceived" if column == "PacketSize" else column
    value = f"CASE WHEN isnan(({x})::DOUBLE) THEN NULL ELSE ({x})::DOUBLE + 0.0 END AS x"
    return (
        f"v_{column} AS (SELECT 0 AS s, {value} FROM traffic_log UNION ALL "
        f"SELECT 1, {value} FROM (SELECT DISTINCT ON (file_name, line_no) * FROM flow_records))"
    )


FEATURE_DRIFT_SQL = (
    "WITH " + ", ".join(map(_drift_view, [*FLOW_COLUMNS, "PacketSize"]))
    + " UNION ALL ".join(map(_drift_sql, [*FLOW_COLUMNS, "PacketSize"]))
)
