"""History behind alerts, source fan-out, robust covariance, back-tests and refreshed features."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from conftest import assert_same, duck
from pyspark.sql import functions as F

from flowvigil.operators import backtest, fanout, history, quantiles, robust
from flowvigil.plans import jobs, refresh, stages
from flowvigil.schema import FLOW_COLUMNS, PROCESSED_COLUMNS
from flowvigil.sources.tables import TableStore

T0 = dt.datetime(2024, 3, 4, 10, 0, 0)


def _at(**later):
    return T0 + dt.timedelta(**later)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_alert_context_equals_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(jobs.alert_context(spark, folder), duck(folder).sql(history.ALERT_CONTEXT_SQL).df())


def test_the_hour_before_includes_its_start_only(spark):
    flows = [(0.1, _at(), 1.0), (0.1, _at(minutes=59), 1e17), (0.1, _at(minutes=60), 3.0), (0.1, _at(minutes=60), 4.0), (0.2, _at(), 9.0)]
    events = spark.createDataFrame(flows, "b double, at timestamp_ntz, sent double")
    points = spark.createDataFrame([(0.1, _at(hours=1)), (0.1, _at(hours=2)), (0.1, _at(hours=9)), (0.2, _at())], "b double, at timestamp_ntz")
    got = {(r.b, r["at"]): (r.n, r.total) for r in history.hour_before(points, events, "b", "sent").collect()}
    assert got == {
        (0.1, _at(hours=1)): (2, 1e17 + 1.0),
        (0.1, _at(hours=2)): (2, 7.0),  # not disturbed by the large value that has just left
        (0.1, _at(hours=9)): (0, 0.0),
        (0.2, _at()): (0, 0.0),
    }


def test_latest_event_is_carried_over_days(spark):
    events = [("a", _at(), _at()), ("a", _at(days=1), _at(days=1)), ("b", _at(days=5), _at(days=5))]
    events = spark.createDataFrame(events, "g string, at timestamp_ntz, value timestamp_ntz")
    points = [("a", _at(days=1)), ("a", _at(days=9)), ("a", _at(seconds=-1)), ("b", _at())]
    points = spark.createDataFrame(points, "g string, at timestamp_ntz")
    found = lambda inclusive: {(r.g, r["at"]): r.value for r in history.latest_before(points, events, ["g"], inclusive).collect()}
    want = {("a", _at(days=1)): _at(), ("a", _at(days=9)): _at(days=1), ("a", _at(seconds=-1)): None, ("b", _at()): None}
    assert found(False) == want
    assert found(True) == want | {("a", _at(days=1)): _at(days=1)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fanout_is_close_to_exact_counts(spark, folder, request):
    folder = request.getfixturevalue(folder)
    clean = jobs._clean_exports(spark, folder).select("SourceIP", "DestinationIP", "capture_ts").toPandas()
    clean["day"] = clean.capture_ts.dt.floor("D")
    clean["bin"] = [float(np.floor(abs(x) * 10 + 0.5 + 1e-9) / 10 * np.sign(x)) + 0.0 for x in clean.SourceIP]
    got = jobs.source_fanout(spark, folder).toPandas()
    groups = {b: g for b, g in clean.groupby("bin")}
    assert len(got) == len(clean[["bin", "day"]].drop_duplicates())
    for r in got.itertuples():
        own, day = groups[round(r.source_ip_bin, 1)], pd.Timestamp(r.day)
        for count, days in ((r.destinations_day, 1), (r.destinations_week, 7)):
            exact = own[(own.day <= day) & (own.day > day - pd.Timedelta(days=days))].DestinationIP.nunique()
            assert abs(count - exact) <= max(1, 0.05 * exact)


def test_fanout_of_many_destinations_and_merged_deliveries(spark):
    flows = spark.range(60_000).select(
        F.lit(0.5).alias("SourceIP"), (F.col("id") % 40_000).cast("double").alias("DestinationIP"),
        F.timestamp_add("DAY", F.floor(F.col("id") / 20_000).cast("int"), F.lit(T0).cast("timestamp_ntz")).alias("capture_ts"),
    )
    parts = [fanout.daily_destinations(flows.where(F.col("id") % 2 == k)) for k in (0, 1, 1)]
    merged = fanout.merge_days(parts[0].union(parts[1]).union(parts[2]))
    got = [tuple(r) for r in fanout.source_fanout(merged).orderBy("day").select("destinations_day", "destinations_week").collect()]
    for have, want in zip(got, [(20_000, 20_000), (20_000, 40_000), (20_000, 40_000)], strict=True):
        assert have == pytest.approx(want, rel=0.05)


def _robust(x: np.ndarray, steps: list | None = None) -> np.ndarray:
    half = -(-len(x) // 2)
    z = (x - np.median(x, 0)) / np.median(np.abs(x - np.median(x, 0)), 0)
    d, core = (z**2).sum(1), None
    while True:
        new = np.sort(np.lexsort((np.arange(len(x)), d))[:half])
        if core is not None and (new == core).all():
            return d
        core = new
        if steps is not None:
            steps.append(core)
        apart = x - x[core].mean(0)
        d = np.einsum("ij,jk,ik->i", apart, np.linalg.inv(np.cov(x[core].T, bias=True)), apart)


@pytest.mark.parametrize("ranked", [100_000, 50])
def test_robust_distances(spark, monkeypatch, ranked):
    monkeypatch.setattr(quantiles, "RANKED_ROWS", ranked)
    rng = np.random.default_rng(9)
    x = rng.standard_normal((700, 5)) @ rng.standard_normal((5, 5)) * [1, 50, 1e-3, 1, 7]
    x[:20] += 1e6
    x[100:140] = x[100]
    table = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "row_id long, " + ", ".join(f"{m} double" for m in robust.MEASURES))
    got = robust.robust_outliers(table.repartition(3)).orderBy("row_id").toPandas()
    want = _robust(x)
    assert np.allclose(got.distance, want, rtol=1e-6)
    assert ((got.prediction == -1) == (want > np.quantile(want, 0.95) * (1 + 1e-9))).all()
    assert robust.robust_outliers(table.limit(0)).count() == 0
    with pytest.raises(robust.CovarianceError, match="Duration"):
        robust.robust_outliers(table.withColumn("Duration", F.lit(1.0)))
    with pytest.raises(robust.CovarianceError, match="singular"):
        robust.robust_outliers(table.withColumn("Duration", F.col("BytesSent") * 2))


@pytest.mark.parametrize("edge", [100_000, 200, 3])
def test_robust_steps_on_the_edge_of_the_core(spark, monkeypatch, edge):
    """Most steps need no pass over all flows, and the result is that of plain steps."""
    monkeypatch.setattr(robust, "EDGE", edge)
    passes = []
    sums = robust._sums
    monkeypatch.setattr(robust, "_sums", lambda *args: passes.append(1) or sums(*args))
    x = np.random.default_rng(3).standard_normal((300 if edge == 3 else 3000, 5))
    x[: len(x) // 10] += 3
    steps = []
    want = _robust(x, steps)
    table = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "row_id long, " + ", ".join(f"{m} double" for m in robust.MEASURES))
    got = robust.robust_outliers(table).orderBy("row_id").toPandas()
    assert np.allclose(got.distance, want, rtol=1e-6)
    assert edge < 100_000 or len(passes) <= len(steps) / 2


def test_weekly_refits_see_only_the_past(spark):
    flows = spark.range(4000).select(
        F.col("id").alias("row_id"),
        F.timestamp_add("HOUR", F.floor(F.col("id") / 8).cast("int"), F.lit(T0).cast("timestamp_ntz")).alias("capture_ts"),
        F.when(F.col("id") % 500 == 499, 900.0).otherwise(F.sin("id")).alias("BytesSent"),
        F.lit(0.0).alias("BytesReceived"),
        F.cos(F.col("id") * 3).alias("Duration"),
        F.when(F.col("id") % 7 > 0, (F.col("id") % 500 == 499).cast("int")).alias("IsAnomaly"),
    )
    got = backtest.walk_forward(flows).orderBy("week_start").toPandas()
    monday = T0.replace(hour=0)
    first = int((monday + dt.timedelta(days=7) - T0).total_seconds() // 3600) * 8
    assert list(got.week_start) == [monday + dt.timedelta(days=7 * k) for k in (1, 2, 3)]
    assert list(got.training_rows) == [first + k * 7 * 24 * 8 for k in range(3)]
    assert (got.training_rows + got.scored_rows).iloc[-1] == 4000
    assert (got.true_positives == got.anomalies).all() and (got.recall == 1.0).all() and (got.anomalies > 0).all()
    early = backtest.walk_forward(flows.where(F.col("row_id") < first + 7 * 24 * 8).withColumn("IsAnomaly", F.lit(None).cast("int")).repartition(5))
    row = early.orderBy("week_start").first()
    assert (row.flagged, row.labelled_rows, row.precision, row.recall) == (got.flagged[0], 0, 0.0, 0.0)
    assert backtest.walk_forward(flows.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_refreshed_features_equal_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    got = jobs.refresh_features(spark, folder)
    assert got.columns == PROCESSED_COLUMNS
    assert_same(got, duck(folder).sql(refresh.REFRESH_FEATURES_SQL).df())


def test_several_deliveries_and_repeated_files(spark, sf0001, tmp_path):
    records = spark.read.parquet(f"{sf0001}/flow_records.parquet")
    middle = records.select("file_name").distinct().orderBy("file_name").collect()
    middle = middle[len(middle) // 2].file_name
    whole = jobs.refresh_features(spark, sf0001).toPandas()
    store = TableStore(spark, str(tmp_path / "store"), sources={"raw_traffic": f"{sf0001}/traffic_log.parquet"})
    stages.feature_stage(store)
    refresh.refresh_features(records.where(F.col("file_name") < middle), store)
    refresh.refresh_features(records.where(F.col("file_name") < middle), store)  # again: changes nothing
    stages.feature_stage(store)  # the refreshed rows are cleaned again, which keeps all of them
    assert_same(refresh.refresh_features(records, store), whole)


def test_refresh_of_an_empty_table_starts_the_clock(spark, tmp_path, sf0001):
    folder = str(tmp_path / "none.parquet")
    spark.read.parquet(f"{sf0001}/traffic_log.parquet").limit(0).write.parquet(folder)
    store = TableStore(spark, str(tmp_path / "store"), sources={"raw_traffic": folder})
    stages.feature_stage(store)
    row = ("f", 1, T0, *[0.5] * 10, 1)
    records = spark.createDataFrame([row, row, ("f", 2, None, *[0.5] * 10, None)], "file_name string, line_no long, capture_ts timestamp_ntz, " + ", ".join(f"{c} {'int' if c == 'IsAnomaly' else 'double'}" for c in FLOW_COLUMNS))
    got = refresh.refresh_features(records, store).orderBy("row_id").collect()
    assert [(r.row_id, r.timestamp, r.window_conn_count) for r in got] == [(1, dt.datetime(2024, 1, 1), 2), (2, dt.datetime(2024, 1, 1, 0, 0, 1), 2)]
