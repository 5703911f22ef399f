"""Cleaning, binning, bucketing, window aggregates and heavy hitters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from flowvigil.functions.columns import source_bin, time_bucket
from flowvigil.operators import cleaning, features
from flowvigil.plans import jobs
from flowvigil.schema import MEASURE_COLUMNS, RAW_TRAFFIC_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def flow(row_id, ts, **changes):
    """A clean flow whose measures are all one half, but for the given changes."""
    values = dict.fromkeys(MEASURE_COLUMNS, 0.5) | {"row_id": row_id, "timestamp": ts, "IsAnomaly": 0} | changes
    return tuple(values[c] for c in RAW_TRAFFIC_SCHEMA.fieldNames())


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_TRAFFIC_SCHEMA)


def test_cleaning_rules_and_audit(spark):
    kept = [flow(1, T0), flow(2, T0, Protocol=3.0), flow(3, T0, Protocol=-3.0), flow(4, T0, SourcePort=None, IsAnomaly=None)]
    incomplete = [flow(5, T0, BytesSent=None), flow(6, T0, Duration=None), flow(7, T0, Protocol=None)]
    out_of_range = [flow(8, T0, Protocol=-3.5), flow(9, T0, Protocol=3.0000001)]
    both = [flow(10, T0, SourceIP=None, Protocol=17.0)]  # in both audits, removed once
    df = frame(spark, kept + incomplete + out_of_range + both)
    assert {r.row_id for r in cleaning.clean_flows(df).collect()} == {1, 2, 3, 4}
    assert {r.row_id for r in cleaning.drop_out_of_range(df).collect()} >= {1, 5, 7}
    audit = cleaning.cleaning_audit(df).first().asDict()
    assert audit == {"rows_before": 10, "rows_with_nulls": 4, "rows_out_of_range": 3,
                     "rows_removed": 6, "rows_remaining": 4}


def test_source_bins_round_half_away_from_zero(spark):
    values = [0.25, -0.25, 0.15, -0.04, 0.04, 0.4217, None, 0.44999999999999996]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(source_bin("x")).collect()]
    assert got[:6] == [0.3, -0.3, 0.2, 0.0, 0.0, 0.4]
    assert got[6] is None and got[7] == 0.4
    assert str(got[3]) == "0.0"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_buckets_are_half_open_and_zone_free(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = [dt.datetime(2024, 1, 1, 0, 4, 59), dt.datetime(2024, 1, 1, 0, 5, 0),
                 dt.datetime(2024, 3, 10, 2, 6, 59, 999999), None]
        df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
        got = [r[0] for r in df.select(time_bucket("t")).collect()]
        assert got == [dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 5),
                       dt.datetime(2024, 3, 10, 2, 5), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _groups(spark, totals):
    rows = [(float(i), T0, float(t), 0.0, 1, 1.0, 1.0, float(t), 0) for i, t in enumerate(totals)]
    return spark.createDataFrame(
        rows,
        "source_ip_bin double, window_start timestamp_ntz, total_bytes_sent double, "
        "total_bytes_received double, connection_count bigint, avg_duration double, "
        "avg_packets_sent double, max_bytes_sent double, anomaly_count_in_window bigint",
    )


@pytest.mark.parametrize(
    "totals, flagged",
    [
        # mean 10, deviation 20: the threshold is 50
        ([0, 0, 0, 0, 10, 0, 0, 0, 20, 70], [70.0]),
        # the mean of equal values comes out just below them
        ([0.7] * 3, []),
        # mean 1, deviation 2: 5 does not exceed a threshold of 5
        ([0, 5, 0, 0, 0], []),
        ([], []),
    ],
)
def test_heavy_hitter_threshold_is_population_and_strict(spark, totals, flagged):
    aggs = _groups(spark, totals)
    thr = features.threshold_value(features.sigma_threshold(aggs))
    got = sorted(r.total_bytes_sent for r in features.heavy_hitters(aggs, thr).collect())
    assert got == flagged


def test_threshold_values(spark):
    # deviations from the mean of 6: -4, -2, 0, 0, 6; their squares sum to 56
    stats = features.sigma_threshold(_groups(spark, [2, 4, 6, 6, 12])).first()
    assert stats.mean_total == pytest.approx(6)
    assert stats.stddev_total == pytest.approx((56 / 5) ** 0.5)
    assert stats.threshold == pytest.approx(6 + 2 * (56 / 5) ** 0.5)


def test_window_aggregates_and_processed_rows(spark):
    noon = dt.datetime(2024, 5, 17, 12, 0)
    at = lambda minute, second=0: noon + dt.timedelta(minutes=minute, seconds=second)
    rows = [
        flow(1, at(0), SourceIP=1.04, BytesSent=4.0, Duration=3.0),
        flow(2, at(4, 59), SourceIP=0.96, BytesSent=6.0, Duration=0.0, IsAnomaly=1),
        flow(3, at(2), SourceIP=1.0, BytesSent=2.0, Duration=0.0, IsAnomaly=None),
        flow(4, at(5), SourceIP=1.0, BytesSent=8.0),
        flow(5, at(1), SourceIP=-2.26, BytesSent=-1.5),
        flow(6, at(3), SourceIP=-2.34, BytesSent=2.5),
    ]
    aggs = features.window_aggregates(frame(spark, rows))
    columns = ["source_ip_bin", "window_start", "total_bytes_sent", "connection_count", "avg_duration", "max_bytes_sent", "anomaly_count_in_window"]
    assert {tuple(r) for r in aggs.select(columns).collect()} == {
        (1.0, at(0), 12.0, 3, 1.0, 6.0, 1),
        (1.0, at(5), 8.0, 1, 0.5, 8.0, 0),
        (-2.3, at(0), 1.0, 2, 0.5, 2.5, 0),
    }
    # totals of 12, 8 and 1: mean 7, deviation 4.55, so that one deviation above the mean is 11.55
    threshold = features.threshold_value(features.sigma_threshold(aggs, sigma=1))
    processed = features.processed_flows(frame(spark, rows), features.flag_groups(aggs, threshold))
    got = {r.row_id: (r.window_total_bytes, r.window_conn_count, r.is_heavy_hitter) for r in processed.collect()}
    assert got == {1: (12, 3, 1), 2: (12, 3, 1), 3: (12, 3, 1), 4: (8, 1, 0), 5: (1, 2, 0), 6: (1, 2, 0)}


def test_label_sum_is_null_when_all_labels_null(spark):
    df = frame(spark, [flow(1, T0, IsAnomaly=None), flow(2, T0, IsAnomaly=None)])
    assert features.window_aggregates(df).first().anomaly_count_in_window is None
    processed = features.processed_flows(df, features.flag_groups(features.window_aggregates(df), None))
    assert {r.window_anomaly_count for r in processed.collect()} == {0}


@pytest.mark.parametrize("name", [
    "drop_incomplete", "drop_out_of_range", "clean_flows", "cleaning_audit", "source_bins",
    "time_buckets", "feature_matrix", "window_aggregates", "window_cardinality", "sigma_threshold",
    "heavy_hitters", "heavy_hitter_rate", "top_windows", "top_heavy_hitters", "join_window_features",
    "join_heavy_flag", "processed_flows", "label_rate_by_bin", "window_bytes_zscore", "heavy_hitter_persistence",
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    sql = {
        "drop_incomplete": cleaning.DROP_INCOMPLETE_SQL,
        "drop_out_of_range": cleaning.DROP_OUT_OF_RANGE_SQL,
        "clean_flows": cleaning.CLEAN_FLOWS_SQL,
        "cleaning_audit": cleaning.CLEANING_AUDIT_SQL,
        "source_bins": features.SOURCE_BINS_SQL,
        "time_buckets": features.TIME_BUCKETS_SQL,
        "feature_matrix": features.FEATURE_MATRIX_SQL,
        "window_aggregates": features.WINDOW_AGGREGATES_SQL,
        "window_cardinality": features.WINDOW_CARDINALITY_SQL,
        "sigma_threshold": features.SIGMA_THRESHOLD_SQL,
        "heavy_hitters": features.HEAVY_HITTERS_SQL,
        "heavy_hitter_rate": features.HEAVY_HITTER_RATE_SQL,
        "top_windows": features.TOP_WINDOWS_SQL,
        "top_heavy_hitters": features.TOP_HEAVY_HITTERS_SQL,
        "join_window_features": features.JOIN_WINDOW_FEATURES_SQL,
        "join_heavy_flag": features.JOIN_HEAVY_FLAG_SQL,
        "processed_flows": features.PROCESSED_FLOWS_SQL,
        "label_rate_by_bin": features.LABEL_RATE_BY_BIN_SQL,
        "window_bytes_zscore": features.WINDOW_BYTES_ZSCORE_SQL,
        "heavy_hitter_persistence": features.HEAVY_HITTER_PERSISTENCE_SQL,
    }[name]
    assert_same(getattr(jobs, name)(spark, data), duck(data).sql(sql).df())


def test_approx_cardinality_is_close(spark, sf001):
    exact = jobs.window_cardinality(spark, sf001).first()
    approx = jobs.approx_window_cardinality(spark, sf001).first()
    for c in ("group_count", "distinct_bins", "distinct_windows"):
        tol = max(1.0, 0.05 * exact[c]) if exact[c] >= 20 else 1.0
        assert abs(approx[c] - exact[c]) <= tol


def test_heavy_hitter_persistence_counts_runs(spark):
    starts = [dt.datetime(2024, 1, 1, 0, m) for m in (0, 5, 10, 20, 25)] + [dt.datetime(2024, 1, 1, 1, 0)]
    rows = [(0.4 if i < 5 else -0.2, t) for i, t in enumerate(starts)]
    heavy = spark.createDataFrame(rows, "source_ip_bin double, window_start timestamp_ntz")
    got = {r.source_ip_bin: r for r in features.heavy_hitter_persistence(heavy).collect()}
    assert (got[0.4].heavy_windows, got[0.4].longest_run, got[0.4].runs) == (5, 3, 2)
    assert got[-0.2].longest_run == 1 and got[0.4].last_window == dt.datetime(2024, 1, 1, 0, 25)
