"""Evaluation of detector runs: predictions, cutoffs, confusion counts and reports.

A detector run leaves one verdict per scored flow: ``anomaly_score`` (lower is
more anomalous) and ``prediction`` (-1 anomaly, 1 normal).  Retried writes may
repeat a verdict; repeats are exact copies and count once.  Only verdicts on
clean flows are evaluated.  Every report is a grouped aggregate per run, so
nothing per-row leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowvigil.functions.columns import pct, ratio_or_zero, time_bucket
from flowvigil.functions.local import local_table
from flowvigil.operators.quantiles import MAX_BROADCAST_GROUPS, approx_quantile, exact_quantile

VERDICT_KEYS = ["run_id", "row_id"]


def distinct_verdicts(verdicts: DataFrame) -> DataFrame:
    """One verdict per (run_id, row_id)."""
    return verdicts.dropDuplicates(VERDICT_KEYS)


def scored_rows(verdicts: DataFrame, clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct verdicts on clean flows, with the flow columns asked for.

    Copies are removed before the join: the de-duplication aggregates map-side, so
    even a verdict repeated millions of times collapses before any shuffle and
    never lands in one join partition.
    """
    cols = ["row_id"] + [c for c in (columns or []) if c != "row_id"]
    v = distinct_verdicts(verdicts.select("run_id", "row_id", "anomaly_score", "prediction"))
    return v.join(clean.select(*cols), "row_id")


def binary_labels(verdicts: DataFrame) -> DataFrame:
    """1 where the detector predicted an anomaly (-1), else 0."""
    return distinct_verdicts(verdicts).select(
        "run_id", "row_id", (F.col("prediction") == -1).cast("int").alias("predicted_label")
    )


def prediction_summary(scored: DataFrame) -> DataFrame:
    return (
        scored.groupBy("run_id")
        .agg(
            F.count_if(F.col("prediction") == 1).alias("normal_count"),
            F.count_if(F.col("prediction") == -1).alias("anomaly_count"),
        )
        .withColumn(
            "anomaly_pct", pct(F.col("anomaly_count"), F.col("normal_count") + F.col("anomaly_count"))
        )
    )


RUN_COUNTS_SCHEMA = (
    "run_id bigint, scored bigint, normal_count bigint, anomaly_count bigint, tn bigint, fp bigint, "
    "fn bigint, tp bigint"
)


def run_counts(scored: DataFrame) -> DataFrame:
    """Per run: scored rows, predictions per class and the four confusion counts, in one pass."""
    label, pred = F.col("IsAnomaly"), F.col("prediction")
    return scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(pred == 1).alias("normal_count"),
        F.count_if(pred == -1).alias("anomaly_count"),
        F.count_if((label == 0) & (pred == 1)).alias("tn"),
        F.count_if((label == 0) & (pred == -1)).alias("fp"),
        F.count_if((label == 1) & (pred == 1)).alias("fn"),
        F.count_if((label == 1) & (pred == -1)).alias("tp"),
    )


def prediction_summary_from_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "run_id",
        "normal_count",
        "anomaly_count",
        pct(F.col("anomaly_count"), F.col("normal_count") + F.col("anomaly_count")).alias("anomaly_pct"),
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """tn, fp, fn, tp per run over labelled scored flows; always four counts.

    ``scored`` needs ``IsAnomaly``.  Flows with a null label count in no cell.
    """
    label, pred = F.col("IsAnomaly"), F.col("prediction")
    return scored.groupBy("run_id").agg(
        F.count_if((label == 0) & (pred == 1)).alias("tn"),
        F.count_if((label == 0) & (pred == -1)).alias("fp"),
        F.count_if((label == 1) & (pred == 1)).alias("fn"),
        F.count_if((label == 1) & (pred == -1)).alias("tp"),
    )


def _f1(p: F.Column, r: F.Column) -> F.Column:
    return ratio_or_zero(F.lit(2.0) * p * r, p + r)


def binary_metrics(confusion: DataFrame) -> DataFrame:
    """Precision, recall and F1 of the anomaly class; 0.0 on a zero denominator."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    return confusion.select(
        "run_id",
        precision.alias("precision"),
        recall.alias("recall"),
        _f1(precision, recall).alias("f1"),
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Five rows per run: Normal, Anomaly, accuracy, macro avg and weighted avg."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p_norm, r_norm = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    p_anom, r_anom = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    f_norm, f_anom = _f1(p_norm, r_norm), _f1(p_anom, r_anom)
    s_norm, s_anom = tn + fp, tp + fn

    def weighted(a, b):
        return ratio_or_zero(a * s_norm + b * s_anom, total)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("class_name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1_score"),
            s.cast("long").alias("support"),
        )

    null = F.lit(None).cast("double")
    rows = F.array(
        row("Normal", p_norm, r_norm, f_norm, s_norm),
        row("Anomaly", p_anom, r_anom, f_anom, s_anom),
        row("accuracy", null, null, ratio_or_zero(tp + tn, total), total),
        row("macro avg", (p_norm + p_anom) / 2, (r_norm + r_anom) / 2, (f_norm + f_anom) / 2, total),
        row("weighted avg", weighted(p_norm, p_anom), weighted(r_norm, r_anom), weighted(f_norm, f_anom), total),
    )
    return confusion.select("run_id", F.inline(rows))


def contamination_cutoff(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's exact interpolated contamination quantile and the rows strictly below it."""
    spark = scored.sparkSession
    probs = runs.select("run_id", F.col("contamination").alias("prob"))
    q = exact_quantile(scored, "anomaly_score", group_cols=["run_id"], probs=probs)
    schema = "run_id bigint, contamination double, scored_rows bigint, cutoff double"
    if q.empty:
        return local_table(spark, [], schema + ", rows_below bigint")
    cut = local_table(
        spark, [(int(r.run_id), float(r.prob), int(r.n), float(r.cutoff)) for r in q.itertuples()], schema
    )
    # One row per run: broadcast while that table is small, so the rows never shuffle here.
    cuts = cut.select("run_id", "cutoff")
    if len(q) <= MAX_BROADCAST_GROUPS:
        cuts = F.broadcast(cuts)
    below = (
        scored.join(cuts, "run_id")
        .groupBy("run_id")
        .agg(F.count_if(F.col("anomaly_score") < F.col("cutoff")).alias("rows_below"))
    )
    return cut.join(below, "run_id", "left").select(
        "run_id", "contamination", "scored_rows", "cutoff", F.coalesce("rows_below", F.lit(0)).alias("rows_below")
    )


def approx_contamination_cutoff(scored: DataFrame, runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """A sketch-based cutoff per run in one pass; rank error at most scored_rows / accuracy."""
    probs = runs.select("run_id", F.col("contamination").alias("prob"))
    approx = approx_quantile(scored, "anomaly_score", ["run_id"], probs, accuracy)
    return approx.select("run_id", F.col("n").alias("scored_rows"), F.col("approx").alias("approx_cutoff"))


def alert_rate_by_window(scored: DataFrame) -> DataFrame:
    """Flows and alerts per run and five-minute window of the flow's time."""
    return (
        scored.withColumn("window_start", time_bucket("timestamp"))
        .groupBy("run_id", "window_start")
        .agg(F.count(F.lit(1)).alias("flows"), F.count_if(F.col("prediction") == -1).alias("alerts"))
        .withColumn("alert_pct", pct(F.col("alerts"), F.col("flows")))
    )


def heavy_alert_overlap(scored: DataFrame) -> DataFrame:
    """Predictions crossed with the heavy-hitter flag; ``scored`` needs ``is_heavy_hitter``."""
    heavy, flagged = F.col("is_heavy_hitter") == 1, F.col("prediction") == -1
    return scored.groupBy("run_id").agg(
        F.count_if(heavy & flagged).alias("heavy_flagged"),
        F.count_if(heavy & ~flagged).alias("heavy_normal"),
        F.count_if(~heavy & flagged).alias("light_flagged"),
        F.count_if(~heavy & ~flagged).alias("light_normal"),
    )


def run_agreement(scored: DataFrame) -> DataFrame:
    """Agreement between every two runs over the flows both scored.

    Each flow's verdicts are pivoted into one row (one column per run), then all
    pair counts come from a single aggregate, so no per-flow pairs are produced.
    """
    spark = scored.sparkSession
    run_ids = sorted(int(r[0]) for r in scored.select("run_id").distinct().collect())
    schema = (
        "run_a bigint, run_b bigint, common bigint, both_flagged bigint, only_a bigint, "
        "only_b bigint, neither bigint, agreement double"
    )
    if len(run_ids) < 2:
        return local_table(spark, [], schema)
    wide = (
        scored.select("row_id", "run_id", (F.col("prediction") == -1).alias("flag"))
        .groupBy("row_id")
        .pivot("run_id", run_ids)
        .agg(F.first("flag"))
    )
    aggs, pairs = [], []
    for i, a in enumerate(run_ids):
        for b in run_ids[i + 1 :]:
            fa, fb = F.col(f"`{a}`"), F.col(f"`{b}`")
            both = fa.isNotNull() & fb.isNotNull()
            tag = f"{a}_{b}"
            aggs += [
                F.count_if(both).alias(f"c_{tag}"),
                F.count_if(both & fa & fb).alias(f"bf_{tag}"),
                F.count_if(both & fa & ~fb).alias(f"oa_{tag}"),
                F.count_if(both & ~fa & fb).alias(f"ob_{tag}"),
                F.count_if(both & ~fa & ~fb).alias(f"ne_{tag}"),
            ]
            pairs.append((a, b, tag))
    totals = wide.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).cast("long").alias("run_a"),
                F.lit(b).cast("long").alias("run_b"),
                F.col(f"c_{t}").alias("common"),
                F.col(f"bf_{t}").alias("both_flagged"),
                F.col(f"oa_{t}").alias("only_a"),
                F.col(f"ob_{t}").alias("only_b"),
                F.col(f"ne_{t}").alias("neither"),
            )
            for a, b, t in pairs
        ]
    )
    return (
        totals.select(F.inline(rows))
        .filter(F.col("common") > 0)
        .withColumn("agreement", ratio_or_zero(F.col("both_flagged") + F.col("neither"), F.col("common")))
    )


def top_alerts_per_run(alerts: DataFrame, k: int) -> DataFrame:
    """The first k alerts of each run by score ascending, ties by smaller row_id, with rank.

    Spark turns the rank filter into a per-partition top-k before the shuffle, so
    each run sends at most k rows per partition across the network.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("run_id").orderBy(F.col("anomaly_score").asc(), F.col("row_id").asc())
    return alerts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def precision_at_k(alerts: DataFrame, k: int) -> DataFrame:
    top = top_alerts_per_run(alerts, k)
    return (
        top.groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("considered"), F.count_if(F.col("IsAnomaly") == 1).alias("hits"))
        .withColumn("precision_at_k", ratio_or_zero(F.col("hits"), F.col("considered")))
    )


def run_report(runs: DataFrame, scored: DataFrame) -> DataFrame:
    """Each run's settings next to its scored count, flagged share, precision and recall."""
    label, pred = F.col("IsAnomaly"), F.col("prediction")
    stats = scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count_if(pred == -1).alias("flagged"),
        F.count_if((label == 1) & (pred == -1)).alias("tp"),
        F.count_if((label == 0) & (pred == -1)).alias("fp"),
        F.count_if((label == 1) & (pred == 1)).alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    joined = runs.select("run_id", "contamination", "n_trees", "max_samples", "seed").join(stats, "run_id", "left")
    scored_rows = F.coalesce(F.col("scored_rows"), F.lit(0)).cast("long")
    return joined.select(
        "run_id",
        "contamination",
        "n_trees",
        "max_samples",
        "seed",
        scored_rows.alias("scored_rows"),
        pct(F.coalesce(F.col("flagged"), F.lit(0)), scored_rows).alias("flagged_pct"),
        ratio_or_zero(F.coalesce(tp, F.lit(0)), F.coalesce(tp + fp, F.lit(0))).alias("precision"),
        ratio_or_zero(F.coalesce(tp, F.lit(0)), F.coalesce(tp + fn, F.lit(0))).alias("recall"),
    )


# Reference SQL (DuckDB dialect) over `traffic_log`, `detector_verdicts` and `detector_runs`.
_CLEAN_SQL = """
SELECT * FROM traffic_log
WHERE SourceIP IS NOT NULL AND DestinationIP IS NOT NULL AND BytesSent IS NOT NULL
  AND BytesReceived IS NOT NULL AND PacketsSent IS NOT NULL AND PacketsReceived IS NOT NULL
  AND Duration IS NOT NULL AND Protocol IS NOT NULL AND abs(Protocol) <= 3.0
"""

SCORED_ROWS_SQL = f"""
SELECT v.run_id, v.row_id, v.anomaly_score, v.prediction, c.* EXCLUDE (row_id)
FROM (SELECT DISTINCT run_id, row_id, anomaly_score, prediction FROM detector_verdicts) v
JOIN ({_CLEAN_SQL}) c USING (row_id)
"""

BINARY_LABELS_SQL = """
SELECT DISTINCT run_id, row_id, CASE WHEN prediction = -1 THEN 1 ELSE 0 END::INTEGER AS predicted_label
FROM detector_verdicts
"""

PREDICTION_SUMMARY_SQL = f"""
SELECT run_id, count_if(prediction = 1)::BIGINT AS normal_count,
       count_if(prediction = -1)::BIGINT AS anomaly_count,
       100.0 * count_if(prediction = -1) / nullif(count_if(prediction = 1) + count_if(prediction = -1), 0)
         AS anomaly_pct
FROM ({SCORED_ROWS_SQL}) s GROUP BY run_id
"""

CONFUSION_MATRIX_SQL = f"""
SELECT run_id,
       count_if(IsAnomaly = 0 AND prediction = 1)::BIGINT AS tn,
       count_if(IsAnomaly = 0 AND prediction = -1)::BIGINT AS fp,
       count_if(IsAnomaly = 1 AND prediction = 1)::BIGINT AS fn,
       count_if(IsAnomaly = 1 AND prediction = -1)::BIGINT AS tp
FROM ({SCORED_ROWS_SQL}) s GROUP BY run_id
"""

BINARY_METRICS_SQL = f"""
SELECT run_id, p AS precision, r AS recall, coalesce(2 * p * r / nullif(p + r, 0), 0.0) AS f1
FROM (SELECT run_id, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r
      FROM (SELECT run_id, tp::DOUBLE AS tp, fp::DOUBLE AS fp, fn::DOUBLE AS fn
            FROM ({CONFUSION_MATRIX_SQL}) c) c) m
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT run_id, tn::DOUBLE tn, fp::DOUBLE fp, fn::DOUBLE fn, tp::DOUBLE tp,
                  (tn + fp + fn + tp)::DOUBLE AS total FROM ({CONFUSION_MATRIX_SQL}) x),
m AS (SELECT *, coalesce(tn / nullif(tn + fn, 0), 0.0) AS pn, coalesce(tn / nullif(tn + fp, 0), 0.0) AS rn,
             coalesce(tp / nullif(tp + fp, 0), 0.0) AS pa, coalesce(tp / nullif(tp + fn, 0), 0.0) AS ra
      FROM c),
f AS (SELECT *, coalesce(2 * pn * rn / nullif(pn + rn, 0), 0.0) AS fnorm,
             coalesce(2 * pa * ra / nullif(pa + ra, 0), 0.0) AS fanom FROM m)
SELECT run_id, 'Normal' AS class_name, pn AS precision, rn AS recall, fnorm AS f1_score,
       (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT run_id, 'Anomaly', pa, ra, fanom, (tp + fn)::BIGINT FROM f
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(total, 0), 0.0), total::BIGINT FROM f
UNION ALL SELECT run_id, 'macro avg', (pn + pa) / 2, (rn + ra) / 2, (fnorm + fanom) / 2, total::BIGINT FROM f
UNION ALL SELECT run_id, 'weighted avg',
       coalesce((pn * (tn + fp) + pa * (tp + fn)) / nullif(total, 0), 0.0),
       coalesce((rn * (tn + fp) + ra * (tp + fn)) / nullif(total, 0), 0.0),
       coalesce((fnorm * (tn + fp) + fanom * (tp + fn)) / nullif(total, 0), 0.0), total::BIGINT FROM f
"""

CONTAMINATION_CUTOFF_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}),
ranked AS (SELECT run_id, anomaly_score,
                  row_number() OVER (PARTITION BY run_id ORDER BY anomaly_score) - 1 AS rk FROM s),
pos AS (SELECT run_id, n, contamination, contamination * (n - 1) AS q,
               floor(contamination * (n - 1))::BIGINT AS k
        FROM (SELECT run_id, count(*) AS n FROM s GROUP BY run_id) JOIN detector_runs USING (run_id)),
vals AS (SELECT p.run_id, p.contamination, p.n, p.q, p.k,
                max(CASE WHEN r.rk = p.k THEN r.anomaly_score END) AS a,
                max(CASE WHEN r.rk = least(p.k + 1, p.n - 1) THEN r.anomaly_score END) AS b
         FROM ranked r JOIN pos p USING (run_id) GROUP BY ALL),
cut AS (SELECT run_id, contamination, n::BIGINT AS scored_rows, a + (q - k) * (b - a) AS cutoff FROM vals)
SELECT cut.*, (SELECT count(*) FROM s WHERE s.run_id = cut.run_id AND s.anomaly_score < cut.cutoff)::BIGINT
       AS rows_below
FROM cut
"""

ALERT_RATE_BY_WINDOW_SQL = f"""
SELECT run_id, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start, count(*)::BIGINT AS flows,
       count_if(prediction = -1)::BIGINT AS alerts, 100.0 * count_if(prediction = -1) / count(*) AS alert_pct
FROM ({SCORED_ROWS_SQL}) s GROUP BY ALL
"""

RUN_AGREEMENT_SQL = f"""
WITH s AS (SELECT run_id, row_id, prediction = -1 AS flag FROM ({SCORED_ROWS_SQL}) x)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*)::BIGINT AS common,
       count_if(a.flag AND b.flag)::BIGINT AS both_flagged, count_if(a.flag AND NOT b.flag)::BIGINT AS only_a,
       count_if(NOT a.flag AND b.flag)::BIGINT AS only_b, count_if(NOT a.flag AND NOT b.flag)::BIGINT AS neither,
       (count_if(a.flag AND b.flag) + count_if(NOT a.flag AND NOT b.flag)) / count(*)::DOUBLE AS agreement
FROM s a JOIN s b ON a.row_id = b.row_id AND a.run_id < b.run_id
GROUP BY a.run_id, b.run_id
"""

RUN_REPORT_SQL = f"""
WITH st AS (SELECT run_id, count(*) AS scored_rows, count_if(prediction = -1) AS flagged,
                   count_if(IsAnomaly = 1 AND prediction = -1)::DOUBLE AS tp,
                   count_if(IsAnomaly = 0 AND prediction = -1)::DOUBLE AS fp,
                   count_if(IsAnomaly = 1 AND prediction = 1)::DOUBLE AS fn
            FROM ({SCORED_ROWS_SQL}) s GROUP BY run_id)
SELECT r.run_id, r.contamination, r.n_trees, r.max_samples, r.seed,
       coalesce(st.scored_rows, 0)::BIGINT AS scored_rows,
       100.0 * st.flagged / nullif(st.scored_rows, 0) AS flagged_pct,
       coalesce(st.tp / nullif(st.tp + st.fp, 0), 0.0) AS precision,
       coalesce(st.tp / nullif(st.tp + st.fn, 0), 0.0) AS recall
FROM detector_runs r LEFT JOIN st USING (run_id)
"""
