"""Detector-run evaluation, alerts and samples."""

from __future__ import annotations

import math

import numpy as np
import pytest
from scipy_free_binomial import binomial_two_sided_p

from conftest import assert_same, duck
from flowvigil.operators import alerts as alert_ops
from flowvigil.operators import ordering, summaries, verdicts
from flowvigil.plans import jobs

SQL = {
    "binary_labels": verdicts.BINARY_LABELS_SQL,
    "prediction_summary": verdicts.PREDICTION_SUMMARY_SQL,
    "confusion_matrix": verdicts.CONFUSION_MATRIX_SQL,
    "binary_metrics": verdicts.BINARY_METRICS_SQL,
    "classification_report": verdicts.CLASSIFICATION_REPORT_SQL,
    "contamination_cutoff": verdicts.CONTAMINATION_CUTOFF_SQL,
    "alert_rate_by_window": verdicts.ALERT_RATE_BY_WINDOW_SQL,
    "heavy_alert_overlap": alert_ops.HEAVY_ALERT_OVERLAP_SQL,
    "run_agreement": verdicts.RUN_AGREEMENT_SQL,
    "run_report": verdicts.RUN_REPORT_SQL,
    "alerts": alert_ops.ALERTS_SQL,
    "alerts_sorted": alert_ops.ALERTS_SORTED_SQL,
    "top_alerts": alert_ops.TOP_ALERTS_SQL,
    "precision_at_k": alert_ops.PRECISION_AT_K_SQL,
    "ingest_summary": summaries.INGEST_SUMMARY_SQL,
    "label_distribution": summaries.LABEL_DISTRIBUTION_SQL,
    "alert_episodes": alert_ops.ALERT_EPISODES_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data), duck(data).sql(SQL[name]).df())


def _scored(spark, rows):
    return spark.createDataFrame(rows, "run_id long, row_id long, anomaly_score double, prediction int, IsAnomaly int")


def test_confusion_and_metrics_zero_denominators(spark):
    # Run 1 flags nothing; run 2 sees one class only; run 3 has only unlabelled rows.
    rows = [(1, i, 0.1, 1, i % 2) for i in range(6)]
    rows += [(2, i, -0.1, -1, 0) for i in range(3)]
    rows += [(3, 1, 0.2, 1, None)]
    scored = _scored(spark, rows)
    conf = {r.run_id: r.asDict() for r in verdicts.confusion_matrix(scored).collect()}
    assert conf[1] == {"run_id": 1, "tn": 3, "fp": 0, "fn": 3, "tp": 0}
    assert conf[2] == {"run_id": 2, "tn": 0, "fp": 3, "fn": 0, "tp": 0}
    assert conf[3] == {"run_id": 3, "tn": 0, "fp": 0, "fn": 0, "tp": 0}
    metrics = {r.run_id: r for r in verdicts.binary_metrics(verdicts.confusion_matrix(scored)).collect()}
    assert all(m.precision == 0.0 and m.recall == 0.0 and m.f1 == 0.0 for m in metrics.values())
    report = verdicts.classification_report(verdicts.confusion_matrix(scored)).toPandas()
    assert len(report) == 15
    acc = report[(report.run_id == 1) & (report.class_name == "accuracy")].iloc[0]
    assert acc.f1_score == pytest.approx(0.5)
    assert acc.support == 6
    assert acc.precision is None or np.isnan(acc.precision)


def test_alerts_filter_on_prediction_not_score(spark):
    rows = [(1, i, 0.5 * i / 20, 1, 0) for i in range(1, 20)] + [(1, 20, 0.5, -1, 1)]
    scored = _scored(spark, rows)
    ranked = verdicts.top_alerts_per_run(scored.filter("prediction = -1"), 20).collect()
    assert [r.row_id for r in ranked] == [20]


def test_positions_split_a_hot_group(spark):
    rows = [(1 if i % 3 else 2, i, float(i % 17), ) for i in range(3000)]
    df = spark.createDataFrame(rows, "run_id long, row_id long, anomaly_score double")
    got = ordering.positions(df, ["anomaly_score", "row_id"], "pos", ["run_id"], num_partitions=7).toPandas()
    for run, g in got.groupby("run_id"):
        g = g.sort_values(["anomaly_score", "row_id"])
        assert list(g.pos) == list(range(1, len(g) + 1))


def test_seeded_sample_is_exact_uniform_and_repeatable(spark, sf001):
    clean = jobs._clean_traffic(spark, sf001)
    n = clean.count()
    k = n // 3
    a = ordering.seeded_sample(clean, k, 42).toPandas()
    b = ordering.seeded_sample(clean.repartition(5), k, 42).toPandas()
    assert len(a) == k and a.row_id.is_unique
    assert set(a.row_id) == set(b.row_id)
    full = clean.select("row_id", "IsAnomaly", "SourceIP").toPandas()
    full["hour_slice"] = full.row_id // 600
    picked = full.row_id.isin(a.row_id)
    for col in ("IsAnomaly", "hour_slice"):
        for value, g in full.groupby(col):
            p = binomial_two_sided_p(int(picked[g.index].sum()), len(g), k / n)
            assert p > 0.001


def test_plot_sample_and_counts(spark, sf001):
    sample = jobs.plot_sample(spark, sf001).toPandas()
    assert list(sample.columns) == ["row_id", "PacketSize", "Duration", "prediction", "anomaly_score"]
    scored = jobs._scored(spark, sf001).filter("run_id = 1").count()
    assert len(sample) == min(20_000, scored)


def test_contamination_cutoff_bounds(spark, sf001):
    cut = jobs.contamination_cutoff(spark, sf001).toPandas()
    for r in cut.itertuples():
        assert r.rows_below <= math.ceil(r.contamination * (r.scored_rows - 1)) + 1


def test_approx_cutoff_rank_error(spark, sf001):
    approx = jobs.approx_contamination_cutoff(spark, sf001).toPandas().set_index("run_id")
    scored = jobs._scored(spark, sf001).toPandas()
    runs = jobs._runs(spark, sf001).toPandas().set_index("run_id")
    for run, g in scored.groupby("run_id"):
        a = approx.loc[run, "approx_cutoff"]
        n = len(g)
        assert approx.loc[run, "scored_rows"] == n and a in set(g.anomaly_score)
        target, slack = runs.loc[run, "contamination"] * n, 0.001 * n + 1
        assert (g.anomaly_score < a).sum() - slack <= target <= (g.anomaly_score <= a).sum() + slack


def test_alert_episodes_join_consecutive_windows(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1, 23, 50)
    rows = [  # windows 23:50, 23:55, 00:00 (next day) form one episode; 00:15 starts another
        (1, 1, -0.2, -1, 0.11, t), (1, 2, 0.1, 1, 0.12, t + dt.timedelta(minutes=5)),
        (1, 3, -0.3, -1, 0.13, t + dt.timedelta(minutes=6)), (1, 4, -0.1, -1, 0.1, t + dt.timedelta(minutes=10)),
        (1, 5, -0.5, -1, 0.1, t + dt.timedelta(minutes=25)), (1, 6, -0.5, -1, 0.7, t),
    ]
    scored = spark.createDataFrame(
        rows, "run_id long, row_id long, anomaly_score double, prediction int, SourceIP double, timestamp timestamp_ntz"
    )
    got = alert_ops.alert_episodes(scored).orderBy("source_ip_bin", "episode_start").collect()
    assert [(r.source_ip_bin, r.windows, r.flows, r.alerts) for r in got] == [
        (0.1, 3, 4, 3), (0.1, 1, 1, 1), (0.7, 1, 1, 1)
    ]
    assert got[0].episode_end == dt.datetime(2024, 1, 2, 0, 5) and got[0].min_score == -0.3
