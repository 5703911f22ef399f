"""Isolation forest and the exact quantile used for its cutoff."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flowvigil.operators import iforest
from flowvigil.operators.quantiles import approx_quantile, exact_quantile
from flowvigil.plans import jobs


def test_average_path_length():
    got = iforest.average_path_length([1, 2, 3, 256, 50_000])
    assert got[0] == 0.0 and got[1] == 1.0
    assert got[2:] == pytest.approx([1.207392, 10.244771, 20.793988], abs=1e-6)


def test_hand_built_tree_path_lengths():
    # Root splits feature 0 at 0.5: left is a leaf of 1 row, right a leaf of 3 rows.
    forest = {
        "feature": np.array([0, -1, -1], dtype=np.int32),
        "threshold": np.array([0.5, 0.0, 0.0]),
        "left": np.array([1, -1, -1]),
        "right": np.array([2, -1, -1]),
        "value": np.array([0.0, 1.0, 1.0 + iforest.average_path_length([3])[0]]),
        "roots": np.array([0]),
        "max_depth": 1,
    }
    h = iforest.path_lengths(np.array([[0.1, 9.0], [0.5, 0.0], [0.7, 0.0]]), forest)
    assert h == pytest.approx([1.0, 1.0, 1.0 + 1.207392], abs=1e-6)


STRAYS = {17: (900.0, 700.0), 60: (800.0, -700.0), 101: (-650.0, 820.0)}


def _grid(spark, strays=STRAYS):
    """An even grid of 12 by 12 points, some of which are moved far away."""
    rows = [(i, *strays.get(i, (float(i // 12), float(i % 12)))) for i in range(144)]
    return spark.createDataFrame(rows, "row_id long, PacketSize double, Duration double")


def test_exactly_the_strays_are_flagged(spark):
    df = _grid(spark)
    model = iforest.IsolationForest(["PacketSize", "Duration"], n_trees=40, max_samples=48, seed=11).fit(df)
    # the cutoff lies at rank 0.02 * 143 = 2.86, between the third and the fourth lowest score
    out = iforest.predict(model.score(df), 0.02).toPandas()
    assert set(out.row_id[out.prediction == -1]) == set(STRAYS)
    assert out.raw_score.between(-1, 0, inclusive="left").all()


def test_identical_rows_and_single_row_flag_nothing(spark):
    same = spark.createDataFrame([(i, 1.0, 2.0) for i in range(1, 11)], "row_id long, PacketSize double, Duration double")
    one = same.limit(1)
    for df in (same, one):  # nothing stands out
        model = iforest.IsolationForest(["PacketSize", "Duration"], n_trees=10, max_samples=64).fit(df)
        out = iforest.predict(model.score(df), 0.05).toPandas()
        assert (out.prediction == -1).sum() == 0
        assert out.raw_score.nunique() == 1


def test_same_model_whatever_the_partitioning(spark):
    rs = np.random.RandomState(3)
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(rs.normal(size=(3000, 2)))]
    df = spark.createDataFrame(rows, "row_id long, PacketSize double, Duration double")
    for max_samples in (256, 2000, 5000):
        est = iforest.IsolationForest(["PacketSize", "Duration"], n_trees=16, max_samples=max_samples, seed=7)
        m1, m2 = est.fit(df.repartition(1)), est.fit(df.repartition(7))
        assert (m1.trees["sample_rows"] == min(max_samples, 3000)).all()
        s1 = m1.score(df).select("row_id", "raw_score").toPandas().sort_values("row_id")
        s2 = m2.score(df.repartition(5)).select("row_id", "raw_score").toPandas().sort_values("row_id")
        np.testing.assert_array_equal(s1.raw_score.values, s2.raw_score.values)


@pytest.mark.parametrize("n", [40, 64, 100, 4000])
def test_every_tree_draws_psi_rows_at_any_size(spark, n):
    df = spark.range(n).selectExpr("id AS row_id", "sin(id) AS PacketSize", "cos(id) AS Duration")
    model = iforest.IsolationForest(["PacketSize", "Duration"], n_trees=10, max_samples=64, seed=3).fit(df)
    assert model.trees["sample_rows"].tolist() == [min(64, n)] * 10


def test_all_rows_enter_the_draws_alike(spark):
    x = spark.range(2000).withColumnRenamed("id", "row_id")
    draws = iforest.IsolationForest([], n_trees=400, seed=1).draws(x, 0.05).select("tree_id", "row_id").toPandas()
    assert not draws.duplicated().any()
    per_row = draws.groupby("row_id").size().reindex(range(2000), fill_value=0)
    per_tree = draws.groupby("tree_id").size().reindex(range(400), fill_value=0)
    # binomial with 400 or 2,000 trials: about six standard deviations either way
    assert per_row.min() > 0 and per_row.max() < 50
    assert abs(per_tree - 100).max() < 60
    assert abs(per_row.mean() - 20) < 0.5
    assert abs(per_tree[:200].mean() - per_tree[200:].mean()) < 5


def test_sampling_is_exact_and_repeatable(spark):
    rs = np.random.RandomState(5)
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(rs.normal(size=(3000, 2)))]
    df = spark.createDataFrame(rows, "row_id long, PacketSize double, Duration double")
    est = iforest.IsolationForest(["PacketSize", "Duration"], n_trees=4, max_samples=64, seed=11)
    m1, m2 = est.fit(df.repartition(2)), est.fit(df.repartition(9))
    assert (m1.trees["sample_rows"] == 64).all() and len(m1.trees) == 4
    for a, b in zip(m1.trees.sort_values("tree_id").threshold, m2.trees.sort_values("tree_id").threshold):
        assert a == b


def test_save_and_load_round_trip(spark, tmp_path):
    df = _grid(spark)
    model = iforest.IsolationForest(["PacketSize", "Duration"], n_trees=8, max_samples=16).fit(df)
    model.save(spark, str(tmp_path / "model"))
    loaded = iforest.IsolationForestModel.load(spark, str(tmp_path / "model"))
    a = model.score(df).select("row_id", "raw_score").toPandas().sort_values("row_id")
    b = loaded.score(df).select("row_id", "raw_score").toPandas().sort_values("row_id")
    np.testing.assert_array_equal(a.raw_score.values, b.raw_score.values)


def test_a_model_with_missing_trees_does_not_load(spark, tmp_path):
    model = iforest.IsolationForest(["PacketSize", "Duration"], n_trees=3, max_samples=16).fit(_grid(spark))
    model.save(spark, str(tmp_path / "whole"))
    model.trees = model.trees.head(2)
    model.save(spark, str(tmp_path / "part"))
    with pytest.raises(ValueError, match="2 trees"):
        iforest.IsolationForestModel.load(spark, str(tmp_path / "part"))
    (tmp_path / "whole" / "trees").rename(tmp_path / "elsewhere")
    with pytest.raises(AnalysisException):
        iforest.IsolationForestModel.load(spark, str(tmp_path / "whole"))


def test_chunked_scoring_matches_single_broadcast(spark):
    df = _grid(spark)
    model = iforest.IsolationForest(["PacketSize", "Duration"], n_trees=12, max_samples=64).fit(df)
    a = model.score(df).select("row_id", "raw_score").toPandas().sort_values("row_id")
    b = model.score(df, max_broadcast_bytes=1).select("row_id", "raw_score").toPandas().sort_values("row_id")
    np.testing.assert_allclose(a.raw_score.values, b.raw_score.values, rtol=1e-12)


def test_default_detector_laws_on_traffic(spark, sf001):
    pred = jobs.iforest_predict(spark, sf001).toPandas()
    feats = jobs.feature_matrix(spark, sf001).toPandas()
    n = len(feats)
    assert len(pred) == n
    flagged = (pred.prediction == -1).sum()
    assert flagged <= math.ceil(0.05 * (n - 1))
    merged = pred.merge(feats, on="row_id")
    extreme = merged[(merged.PacketSize.abs() >= 500) | (merged.Duration.abs() >= 500)]
    assert (extreme.prediction == -1).all()


def test_wide_features_ignore_labels(spark, sf0001, tmp_path):
    traffic = spark.read.parquet(f"{sf0001}/traffic_log.parquet")
    turned = traffic.withColumn("IsAnomaly", 1 - F.coalesce("IsAnomaly", F.lit(0)))
    turned.write.parquet(str(tmp_path / "traffic_log.parquet"))
    a, b = (jobs.iforest_wide_features(spark, d).toPandas().sort_values("row_id") for d in (sf0001, str(tmp_path)))
    assert (a.prediction == -1).sum() <= math.ceil(0.05 * (len(a) - 1))
    np.testing.assert_array_equal(a.anomaly_score.values, b.anomaly_score.values)


@pytest.mark.parametrize("n, prob", [(1, 0.05), (2, 0.5), (10, 0.05), (1000, 0.05), (1001, 0.02), (5000, 0.999)])
def test_exact_quantile_matches_numpy(spark, n, prob):
    rs = np.random.RandomState(n)
    values = np.round(rs.normal(size=n), 3)  # rounded so that ties occur
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = exact_quantile(df, "v", prob=prob)
    assert got["cutoff"].iloc[0] == pytest.approx(np.quantile(values, prob), abs=1e-12)
    assert int(got["n"].iloc[0]) == n


def test_grouped_quantile_with_own_probabilities(spark):
    rs = np.random.RandomState(1)
    rows = [(g, float(v)) for g in (1, 2, 3) for v in rs.normal(size=400 * g)]
    df = spark.createDataFrame(rows, "run_id long, v double")
    probs = spark.createDataFrame([(1, 0.05), (2, 0.02), (3, 0.5)], "run_id long, prob double")
    got = exact_quantile(df, "v", group_cols=["run_id"], probs=probs).set_index("run_id")
    pdf = pd.DataFrame(rows, columns=["run_id", "v"])
    for g, p in ((1, 0.05), (2, 0.02), (3, 0.5)):
        assert got.loc[g, "cutoff"] == pytest.approx(np.quantile(pdf[pdf.run_id == g].v, p), abs=1e-12)
    approx = approx_quantile(df, "v", ["run_id"], probs, 10_000).toPandas().set_index("run_id")
    for g, p in ((1, 0.05), (2, 0.02), (3, 0.5)):
        vals = pdf[pdf.run_id == g].v
        a = approx.loc[g, "approx"]
        assert a in set(vals)
        le, lt = (vals <= a).sum(), (vals < a).sum()
        target, slack = p * len(vals), 0.001 * len(vals) + 1
        assert lt - slack <= target <= le + slack


def test_ml_estimator_flags_the_strays(spark):
    from pyspark.ml import Pipeline

    from flowvigil.operators.iforest_ml import IsolationForestDetector

    df = _grid(spark)
    detector = IsolationForestDetector(numTrees=40, maxSamples=48, contamination=0.02)
    model = Pipeline(stages=[detector]).fit(df)
    out = model.transform(df).toPandas()
    assert set(out.row_id[out.prediction == -1]) == set(STRAYS)
    assert {"raw_score", "anomaly_score", "prediction"} <= set(out.columns)
    assert model.stages[0].getOrDefault("numTrees") == 40


def test_quantile_of_mostly_tied_values(spark, monkeypatch):
    import flowvigil.operators.quantiles as quantiles

    monkeypatch.setattr(quantiles, "MAX_BRACKET_ROWS", 100)
    values = [0.5] * 40_000 + [i / 1000 for i in range(1000)] + [0.25] * 9_000
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    for prob in (0.05, 0.2, 0.5, 0.99999):
        got = quantiles.exact_quantile(df, "v", prob=prob)
        assert got["cutoff"].iloc[0] == pytest.approx(np.quantile(values, prob), abs=1e-12)


def test_exact_quantile_narrows_large_brackets(spark, monkeypatch):
    import flowvigil.operators.quantiles as quantiles

    monkeypatch.setattr(quantiles, "MAX_BRACKET_ROWS", 40)
    rs = np.random.RandomState(9)
    rows = [(g, float(v)) for g in (1, 2) for v in np.round(rs.normal(size=20_000), 4)]
    df = spark.createDataFrame(rows, "run_id long, v double")
    probs = spark.createDataFrame([(1, 0.05), (2, 0.3)], "run_id long, prob double")
    got = quantiles.exact_quantile(df, "v", group_cols=["run_id"], probs=probs, accuracy=1000, delta=0.01)
    pdf = pd.DataFrame(rows, columns=["run_id", "v"])
    for g, p in ((1, 0.05), (2, 0.3)):
        want = np.quantile(pdf[pdf.run_id == g].v, p)
        assert got.set_index("run_id").loc[g, "cutoff"] == pytest.approx(want, abs=1e-12)
