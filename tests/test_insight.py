"""Cutoff tuning, alert reasons, drift and the supervised detector."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from flowvigil.operators import insight, ordering, supervised
from flowvigil.plans import jobs


def test_running_sums_over_a_dominant_group(spark):
    rows = [("a" if i % 10 else "b", i, i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, x long, n long").repartition(6)
    got = {(r.g, r.x): r.upto_n for r in ordering.running_sums(df, ["n"], "x", ["g"]).collect()}
    sums: dict = {}
    for g, x, n in rows:
        sums[g] = sums.get(g, 0) + n
        assert got[g, x] == sums[g]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_match_reference_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(jobs.cutoff_tuning(spark, path), duck(path).sql(insight.CUTOFF_TUNING_SQL).df())
    assert_same(jobs.feature_drift(spark, path), duck(path).sql(insight.FEATURE_DRIFT_SQL).df())


def test_alert_reasons_by_hand(spark):
    processed = spark.createDataFrame([(i, float(i), 1.0 if i < 9 else None) for i in range(1, 11)], "row_id long, a double, b double")
    verdicts = spark.createDataFrame([(1, 1, -1), (1, 1, -1), (1, 5, -1), (1, 9, 1), (2, 9, -1), (3, 9, -1)], "run_id long, row_id long, prediction int")
    runs = spark.createDataFrame([(1, ["a", "none"]), (2, ["b", "a"]), (3, ["none"])], "run_id long, features array<string>")
    got = {(r.run_id, r.row_id): tuple(r)[2:] for r in insight.alert_reasons(verdicts, runs, processed).collect()}
    assert got == {(1, 1): ("a", 1.0, 0.1), (1, 5): ("a", 5.0, 0.5), (2, 9): ("b", 0.0, 0.2), (3, 9): (None, None, None)}


def test_supervised_detector_keeps_the_share_of_anomalies_in_large_tables(spark):
    flows = spark.range(250_000).select(
        F.col("id").alias("row_id"),
        *[F.sin(F.col("id") * (k + 2)).alias(c) for k, c in enumerate(supervised.MEASURE_COLUMNS)],
        (F.xxhash64("id") % 100 == 0).cast("int").alias("IsAnomaly"),
    )
    share, probability = (
        supervised.score_supervised(supervised.fit_supervised(flows), flows).agg(F.avg("IsAnomaly"), F.avg("anomaly_probability")).first()
    )
    assert probability == pytest.approx(share, rel=1e-3)


def test_supervised_detector_learns_and_ignores_later_labels(spark, tmp_path):
    flows = spark.range(1000).select(
        F.col("id").alias("row_id"),
        F.expr("CAST(timestamp_seconds(id) AS timestamp_ntz)").alias("timestamp"),
        *[F.sin(F.col("id") * (k + 2)).alias(c) for k, c in enumerate(supervised.MEASURE_COLUMNS) if c != "BytesSent"],
        F.when(F.col("id") % 10 == 0, 50.0).otherwise(F.cos("id")).alias("BytesSent"),
        (F.col("id") % 10 == 0).cast("int").alias("IsAnomaly"),
    )
    split = supervised.split_time(flows)
    early = flows.filter(F.col("timestamp") <= F.lit(split))
    assert early.count() == 800
    later = flows.filter(F.col("timestamp") > F.lit(split))
    scores = []
    for parts in (1, 5):
        model = supervised.fit_supervised(early.repartition(parts))
        scores.append(supervised.score_supervised(model, later.repartition(parts)).orderBy("row_id").collect())
    assert scores[0] == scores[1]
    assert all((r.anomaly_probability > 0.5) == (r.row_id % 10 == 0) for r in scores[0])
    with pytest.raises(supervised.TrainingError):
        supervised.fit_supervised(early.filter("IsAnomaly = 0"))
