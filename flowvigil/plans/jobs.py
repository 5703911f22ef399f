"""Runnable jobs: each takes a Spark session and a folder of input tables.

A job reads the input tables it needs from ``data_dir`` (one Parquet file or
folder per table, named ``<table>.parquet``), runs the operators of this package
and returns the result as a DataFrame.  Jobs that store tables write them into a
fresh folder of the table store (see :mod:`flowvigil.session`) and return the
stored table read back, so the result is what the next stage would read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowvigil.functions.columns import is_clean, measures_nan_to_null, packet_size, source_bin, synthetic_timestamp, time_bucket
from flowvigil.operators import alerts as alert_ops
from flowvigil.operators import (
    backtest,
    cleaning,
    fanout,
    features,
    history,
    iforest,
    insight,
    ordering,
    robust,
    summaries,
    supervised,
    verdicts,
)
from flowvigil.schema import (
    CONTAMINATION,
    MAX_SAMPLES,
    MODEL_FEATURES,
    N_TREES,
    PLOT_SAMPLE_SIZE,
    RAW_TRAFFIC_COLUMNS,
    SEED,
    TOP_ALERTS,
    WIDE_FEATURES,
)
from flowvigil.plans import refresh, stages
from flowvigil.session import keep, new_run_dir
from flowvigil.sources import flows, jdbc, tables, uploads
from flowvigil.sources.tables import TableStore, read_input


def _traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "traffic_log").select(*RAW_TRAFFIC_COLUMNS)


def _clean_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_flows(_traffic(spark, data_dir))


def _store(spark: SparkSession, data_dir: str, name: str) -> TableStore:
    return TableStore(
        spark,
        new_run_dir(spark, name),
        sources={
            "loaded_traffic": f"{data_dir.rstrip('/')}/traffic_log.parquet",
            "raw_traffic": f"{data_dir.rstrip('/')}/traffic_log.parquet",
        },
    )


# -- cleaning -----------------------------------------------------------------------
def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded flows with all eight required measures present."""
    return cleaning.drop_incomplete(_traffic(spark, data_dir))


def drop_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded flows whose protocol code is within plus or minus 3.0 (or unknown)."""
    return cleaning.drop_out_of_range(_traffic(spark, data_dir))


def clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the loaded traffic and store it as ``raw_traffic``; the loaded table is untouched."""
    store = _store(spark, data_dir, "clean")
    cleaned = cleaning.clean_flows(store.scan("loaded_traffic").select(*RAW_TRAFFIC_COLUMNS))
    return store.replace(cleaned, "raw_traffic")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of incomplete, out-of-range, removed and remaining flows in one pass."""
    return cleaning.cleaning_audit(_traffic(spark, data_dir))


# -- row-level features ---------------------------------------------------------------
def packet_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes sent plus bytes received for every loaded flow."""
    return _traffic(spark, data_dir).select("row_id", packet_size().alias("PacketSize"))


def source_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flow's source code rounded to one decimal."""
    return _traffic(spark, data_dir).select("row_id", source_bin("SourceIP").alias("source_ip_bin"))


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flow's five-minute window start."""
    return _traffic(spark, data_dir).select("row_id", time_bucket("timestamp").alias("window_start"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's two features for every clean flow, missing values as zero."""
    clean = _clean_traffic(spark, data_dir)
    return clean.select(
        "row_id",
        F.coalesce(packet_size(), F.lit(0.0)).alias("PacketSize"),
        F.coalesce(F.col("Duration"), F.lit(0.0)).alias("Duration"),
    )


# -- window features ---------------------------------------------------------------------
def window_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source bin and five-minute window totals, stored as ``ip_window_aggregates``."""
    store = _store(spark, data_dir, "aggregates")
    aggs = features.window_aggregates(_clean_traffic(spark, data_dir))
    return store.replace(aggs, "ip_window_aggregates")


def window_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact group, bin and window counts."""
    return features.window_cardinality(features.window_aggregates(_clean_traffic(spark, data_dir)))


def approx_window_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based group, bin and window counts in one pass over the rows."""
    return features.approx_window_cardinality(_clean_traffic(spark, data_dir))


def sigma_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean plus two population deviations of window byte totals."""
    stats = features.sigma_threshold(features.window_aggregates(_clean_traffic(spark, data_dir)))
    return stats.select("group_count", "mean_total", "stddev_total", "threshold")


def _groups(spark: SparkSession, data_dir: str, name: str):
    """Window aggregates stored once, so the threshold and the flags read the same rows."""
    store = _store(spark, data_dir, name)
    aggs = store.replace(features.window_aggregates(_clean_traffic(spark, data_dir)), "ip_window_aggregates")
    thr = features.threshold_value(features.sigma_threshold(aggs))
    return store, aggs, thr


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows strictly above the global threshold, stored as ``heavy_hitters``."""
    store, aggs, thr = _groups(spark, data_dir, "heavy")
    return store.replace(features.heavy_hitters(aggs, thr), "heavy_hitters")


def heavy_hitter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy windows as a count and a share of all windows."""
    _, aggs, thr = _groups(spark, data_dir, "heavy-rate")
    return features.heavy_hitter_rate(features.flag_groups(aggs, thr))


def top_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five windows that sent the most bytes."""
    return features.top_windows(features.window_aggregates(_clean_traffic(spark, data_dir)))


def top_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five heavy-hitter windows that sent the most bytes."""
    _, aggs, thr = _groups(spark, data_dir, "top-heavy")
    return features.top_windows(features.heavy_hitters(aggs, thr))


def _processed(spark: SparkSession, data_dir: str, name: str) -> tuple[TableStore, DataFrame]:
    store, aggs, thr = _groups(spark, data_dir, name)
    processed = features.processed_flows(_clean_traffic(spark, data_dir), features.flag_groups(aggs, thr))
    return store, processed


def join_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean flow's own window totals as four features."""
    _, processed = _processed(spark, data_dir, "window-features")
    return processed.select(
        "row_id", "window_total_bytes", "window_conn_count", "window_avg_duration", "window_anomaly_count"
    )


def join_heavy_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for clean flows in a heavy-hitter window, else 0."""
    _, processed = _processed(spark, data_dir, "heavy-flag")
    return processed.select("row_id", "is_heavy_hitter")


def processed_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed traffic table, stored as ``processed_traffic``."""
    store, processed = _processed(spark, data_dir, "processed")
    return store.replace(processed, "processed_traffic")


def heavy_hitter_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and for how long each source bin is a heavy hitter."""
    _, aggs, thr = _groups(spark, data_dir, "persistence")
    return features.heavy_hitter_persistence(features.heavy_hitters(aggs, thr))


def window_bytes_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's bytes sent as a z-score within its own source bin."""
    return features.window_bytes_zscore(features.window_aggregates(_clean_traffic(spark, data_dir)))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive alerting five-minute windows per run and source bin."""
    return alert_ops.alert_episodes(_scored(spark, data_dir, ["SourceIP", "timestamp"]))


def label_rate_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source bin, how many clean flows carry an anomaly label."""
    return features.label_rate_by_bin(_clean_traffic(spark, data_dir))


# -- isolation forest ------------------------------------------------------------------
def _model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_traffic(spark, data_dir).withColumn("PacketSize", packet_size())


def _fit_default(df: DataFrame) -> iforest.IsolationForestModel:
    return iforest.IsolationForest(MODEL_FEATURES, N_TREES, MAX_SAMPLES, SEED).fit(df)


def iforest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default forest on clean flows; one row per tree describing its shape."""
    model = _fit_default(_model_input(spark, data_dir))
    return model.summary(spark)


def iforest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw isolation score of every clean flow (lower is more anomalous)."""
    data = _model_input(spark, data_dir)
    return _fit_default(data).score(data).select("row_id", "raw_score")


def iforest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score minus the exact 5% cutoff and the -1/1 prediction for every clean flow."""
    data = _model_input(spark, data_dir)
    scored = _fit_default(data).score(data.select("row_id", *MODEL_FEATURES))
    return iforest.predict(scored, CONTAMINATION).select("row_id", "anomaly_score", "prediction")


def iforest_wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest over every numeric processed feature except the labels."""
    store, processed = _processed(spark, data_dir, "wide")
    data = store.replace(processed.select("row_id", *WIDE_FEATURES), "wide_features")
    model = iforest.IsolationForest(WIDE_FEATURES, N_TREES, MAX_SAMPLES, SEED).fit(data)
    return iforest.predict(model.score(data), CONTAMINATION).select("row_id", "anomaly_score", "prediction")


# -- detector runs ---------------------------------------------------------------------
def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "detector_verdicts")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "detector_runs")


def _scored(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return verdicts.scored_rows(_verdicts(spark, data_dir), _clean_traffic(spark, data_dir), columns)


def binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 predicted labels of every distinct verdict."""
    return verdicts.binary_labels(_verdicts(spark, data_dir))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal and anomalous predictions per run on clean flows."""
    return verdicts.prediction_summary(_scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp per run against ground-truth labels."""
    return verdicts.confusion_matrix(_scored(spark, data_dir, ["IsAnomaly"]))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the anomaly class per run."""
    return verdicts.binary_metrics(verdicts.confusion_matrix(_scored(spark, data_dir, ["IsAnomaly"])))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per run."""
    return verdicts.classification_report(verdicts.confusion_matrix(_scored(spark, data_dir, ["IsAnomaly"])))


def contamination_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's exact contamination quantile of scores and the rows below it."""
    scored = keep(_scored(spark, data_dir), "scores")
    return verdicts.contamination_cutoff(scored, _runs(spark, data_dir))


def approx_contamination_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's sketch-based contamination cutoff, for inputs too large for exact ranks."""
    return verdicts.approx_contamination_cutoff(_scored(spark, data_dir), _runs(spark, data_dir))


def alert_rate_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged share per run and five-minute window."""
    return verdicts.alert_rate_by_window(_scored(spark, data_dir, ["timestamp"]))


def _scored_processed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Distinct verdicts joined to the processed flows (context plus heavy-hitter flag)."""
    _, processed = _processed(spark, data_dir, name)
    v = verdicts.distinct_verdicts(_verdicts(spark, data_dir).select("run_id", "row_id", "anomaly_score", "prediction"))
    return v.join(processed, "row_id")


def heavy_alert_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, predictions crossed with the heavy-hitter flag."""
    return verdicts.heavy_alert_overlap(_scored_processed(spark, data_dir, "overlap"))


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two runs agree on the flows both scored."""
    return verdicts.run_agreement(_scored(spark, data_dir))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's settings with its scored count, flagged share, precision and recall."""
    return verdicts.run_report(_runs(spark, data_dir), _scored(spark, data_dir, ["IsAnomaly"]))


def cutoff_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each run ranks true anomalies, and its cutoff with the best F1."""
    return insight.cutoff_tuning(_scored(spark, data_dir, ["IsAnomaly"]))


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rarest of the run's own features for every alert."""
    store, processed = _processed(spark, data_dir, "alert-reasons")
    processed = store.replace(processed, "processed_traffic")
    return insight.alert_reasons(_verdicts(spark, data_dir), _runs(spark, data_dir), processed)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far newly exported flows have moved from the loaded traffic, per measure."""
    return insight.feature_drift(_traffic(spark, data_dir), flows.distinct_lines(_records(spark, data_dir)))


def supervised_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly probabilities of the latest flows, learned from the labelled flows before them.

    The model is stored as ``supervised_model`` and its report as ``supervised_report``.
    """
    store = _store(spark, data_dir, "supervised")
    clean = _clean_traffic(spark, data_dir)
    split = supervised.split_time(clean)
    if split is None:
        raise supervised.TrainingError("there are no clean flows to learn from")
    model = supervised.fit_supervised(clean.filter(F.col("timestamp") <= F.lit(split)))
    model.write().save(f"{store.root}/supervised_model")
    later = clean.filter(F.col("timestamp") > F.lit(split))
    scored = store.replace(supervised.score_supervised(model, later), "supervised_scores")
    store.replace(supervised.supervised_report(scored), "supervised_report")
    return scored


# -- alerts ------------------------------------------------------------------------------
def _flagged(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Flagged flows of every run with the flow columns asked for."""
    return _scored(spark, data_dir, columns).filter(F.col("prediction") == -1)


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged flows of every run, stored as ``alerts`` most anomalous first."""
    store = _store(spark, data_dir, "alerts")
    rows = alert_ops.alerts(_scored_processed(spark, data_dir, "alerts"))
    return store.replace(alert_ops.sort_alerts(rows), "alerts")


def alerts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert's position within its run, most anomalous first."""
    return alert_ops.alerts_sorted(_flagged(spark, data_dir, []))


def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's twenty most anomalous alerts."""
    context = ["timestamp", "SourceIP", "BytesSent", "BytesReceived", "Duration", "IsAnomaly"]
    rows = _flagged(spark, data_dir, context).withColumn("PacketSize", packet_size())
    return alert_ops.top_alerts(rows, TOP_ALERTS)


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of true anomalies among each run's twenty most anomalous alerts."""
    return verdicts.precision_at_k(_flagged(spark, data_dir, ["IsAnomaly"]), TOP_ALERTS)


def plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20,000-point scatter sample of run 1; its per-class counts are stored beside it."""
    store = _store(spark, data_dir, "plot-sample")
    scored = _scored(spark, data_dir, ["BytesSent", "BytesReceived", "Duration"]).filter(F.col("run_id") == 1)
    scored = store.replace(scored, "scored_flows")
    sample = store.replace(alert_ops.plot_sample(scored, PLOT_SAMPLE_SIZE, SEED), "plot_sample")
    store.replace(alert_ops.sample_class_counts(sample), "plot_sample_counts")
    return sample


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """An exact-size, repeatable uniform sample of 20,000 clean flows."""
    return ordering.seeded_sample(_clean_traffic(spark, data_dir), PLOT_SAMPLE_SIZE, SEED)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded flows per label value with each value's share."""
    return summaries.label_distribution(_traffic(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, time span and column count of the loaded traffic."""
    return summaries.ingest_summary(_traffic(spark, data_dir))


# -- flow exports ---------------------------------------------------------------------
def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "flow_records")


def row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless 1-based ids of distinct export lines in file order."""
    lines = flows.distinct_lines(_records(spark, data_dir).select("file_name", "line_no"))
    return flows.row_ids(lines).select("file_name", "line_no", "row_id")


def synthetic_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The synthetic clock of every distinct export line: one second per line in file order."""
    return row_ids(spark, data_dir).select(
        "file_name", "line_no", synthetic_timestamp("row_id").alias("timestamp")
    )


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that arrived more than once, with their number of copies."""
    return flows.redelivery_audit(_records(spark, data_dir))


def late_flow_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines stamped over ten minutes before earlier lines of their file, stored as ``late_flows``."""
    store = _store(spark, data_dir, "late")
    return store.replace(flows.late_flows(_records(spark, data_dir)), "late_flows")


def ingest_flow_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files into ``raw_traffic``; the load report is stored beside it."""
    store = _store(spark, data_dir, "ingest")
    report = stages.ingest_stage(_records(spark, data_dir), store)
    store.replace(report, "ingest_summary")
    return store.scan("raw_traffic")


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean rows as ``raw_traffic`` twice over a table of other rows and columns."""
    store = _store(spark, data_dir, "replace")
    store.replace(spark.range(3).withColumnRenamed("id", "old_column"), "raw_traffic")
    for _ in range(2):
        cleaned = cleaning.clean_flows(store.scan("loaded_traffic").select(*RAW_TRAFFIC_COLUMNS))
        store.replace(cleaned, "raw_traffic")
    return store.scan("raw_traffic")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored table ``traffic_log`` by name, failing clearly when it is missing."""
    store = TableStore(spark, new_run_dir(spark, "scan"),
                       sources={"traffic_log": f"{data_dir.rstrip('/')}/traffic_log.parquet"})
    return store.scan("traffic_log")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and sizes of the stored traffic table."""
    return tables.table_profile(_traffic(spark, data_dir))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the traffic table to a CSV folder and report the rows written."""
    out = f"{new_run_dir(spark, 'export')}/traffic_log_csv"
    return tables.csv_export(_traffic(spark, data_dir), out, "traffic_log")


def db_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target database column types for the tables to publish."""
    named = {name: read_input(spark, data_dir, name) for name in ("traffic_log", "detector_verdicts", "detector_runs")}
    return jdbc.type_mapping(spark, named)


# -- CSV uploads -------------------------------------------------------------------------
def _upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "flow_csv_lines")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every flow field of every uploaded line, bound by header name."""
    return uploads.csv_scan(_upload_lines(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded lines in the typed flow schema; unreadable values are null."""
    return uploads.conform_schema(uploads.csv_scan(_upload_lines(spark, data_dir)))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload's header: missing, unknown and reordered columns, and acceptance."""
    return uploads.header_check(_upload_lines(spark, data_dir))


def csv_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: data, blank and short lines and unreadable fields."""
    return uploads.line_audit(_upload_lines(spark, data_dir))


def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted uploads as ``raw_traffic``; rejected files are stored with the reason."""
    store = _store(spark, data_dir, "uploads")
    store.replace(stages.upload_stage(_upload_lines(spark, data_dir), store), "ingest_summary")
    return store.scan("raw_traffic")


# -- stages --------------------------------------------------------------------------------
def feature_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature stage alone over the loaded traffic; returns the processed traffic."""
    store = _store(spark, data_dir, "feature-stage")
    stages.feature_stage(store)
    return store.scan("processed_traffic")


def detection_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detection stage alone over processed traffic built from the loaded traffic."""
    store, processed = _processed(spark, data_dir, "detection-stage")
    store.replace(processed, "processed_traffic")
    return stages.detection_stage(store)


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, feature and detection stages from the export files; one row of counts."""
    store = _store(spark, data_dir, "full-run")
    return stages.full_run(_records(spark, data_dir), store)


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported flows taken into the stored feature tables of the loaded traffic."""
    store = _store(spark, data_dir, "refresh")
    stages.feature_stage(store)
    return refresh.refresh_features(_records(spark, data_dir), store)


# -- investigation -------------------------------------------------------------------------
def _clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean export lines with a capture time."""
    lines = measures_nan_to_null(flows.distinct_lines(_records(spark, data_dir)))
    return lines.where(is_clean() & F.col("capture_ts").isNotNull())


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each alert's source did in the hour before, its last heavy window and its last alert."""
    _, aggs, thr = _groups(spark, data_dir, "alert-context")
    flagged = _flagged(spark, data_dir, ["timestamp", "SourceIP"])
    return history.alert_context(flagged, _clean_traffic(spark, data_dir), features.heavy_hitters(aggs, thr))


def source_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct destinations of each source by day and week, from stored daily summaries."""
    store = _store(spark, data_dir, "fanout")
    daily = fanout.daily_destinations(_clean_exports(spark, data_dir))
    return fanout.source_fanout(store.replace(daily, "daily_destinations"))


def robust_covariance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows whose measures don't fit together, by their distance from an ordinary core."""
    return robust.robust_outliers(_clean_traffic(spark, data_dir))


def walk_forward_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector refitted each week on all earlier flows and held against the week's labels."""
    return backtest.walk_forward(keep(flows.row_ids(_clean_exports(spark, data_dir)), "numbered-exports"))
