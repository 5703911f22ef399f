"""The three stages of the detection pipeline and the full run.

Stages meet only through named tables in a :class:`TableStore`:

* ingest:    exported flow records  -> ``raw_traffic`` (numbered, stamped, nothing dropped)
* feature:   ``raw_traffic``         -> cleaned ``raw_traffic``, ``ip_window_aggregates``,
                                        ``heavy_hitters``, ``processed_traffic``
* detection: ``processed_traffic``   -> ``alerts`` plus evaluation reports and the plot sample

Every stage returns a small report DataFrame and stores its tables by replacing
earlier versions; the store keeps replaced versions, so the loaded traffic is
never destroyed when the feature stage stores the cleaned rows under the same name.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flowvigil.functions.local import local_pandas, local_table
from flowvigil.operators import alerts as alert_ops
from flowvigil.operators import cleaning, features, iforest, summaries, verdicts
from flowvigil.schema import (
    ALERT_COLUMNS,
    CONTAMINATION,
    HEAVY_SIGMA,
    MAX_SAMPLES,
    MODEL_FEATURES,
    N_TREES,
    PLOT_SAMPLE_SIZE,
    RAW_TRAFFIC_COLUMNS,
    SEED,
)
from flowvigil.sources import flows, uploads
from flowvigil.sources.tables import TableStore


class StageError(RuntimeError):
    """A pipeline stage failed; the message names the stage."""


@dataclass
class DetectorSettings:
    features: tuple[str, ...] = tuple(MODEL_FEATURES)
    n_trees: int = N_TREES
    max_samples: int = MAX_SAMPLES
    seed: int = SEED
    contamination: float = CONTAMINATION
    plot_sample_size: int = PLOT_SAMPLE_SIZE


def ingest_stage(records: DataFrame, store: TableStore) -> DataFrame:
    """Load exported flows into ``raw_traffic``; returns the load summary (one row).

    The summary is gathered while the table is written; the label mix is stored
    beside it as ``label_distribution``.
    """
    return _store_raw(flows.to_raw_traffic(records), store)


def _store_raw(raw: DataFrame, store: TableStore) -> DataFrame:
    stored, m = store.replace_observed(
        raw,
        "raw_traffic",
        row_count=F.count(F.lit(1)),
        first_timestamp=F.min("timestamp"),
        last_timestamp=F.max("timestamp"),
    )
    store.replace(summaries.label_distribution(stored), "label_distribution")
    return local_table(
        store.spark,
        [(int(m["row_count"]), m["first_timestamp"], m["last_timestamp"], len(stored.columns))],
        "row_count bigint, first_timestamp timestamp_ntz, last_timestamp timestamp_ntz, column_count int",
    )


def upload_stage(lines: DataFrame, store: TableStore) -> DataFrame:
    """Load the lines of CSV files into ``raw_traffic``; returns the load summary (one row).

    Files with unknown columns are left out and stored with the reason as
    ``rejected_uploads``.
    """
    store.replace(uploads.rejected_files(lines), "rejected_uploads")
    return _store_raw(uploads.ingest_uploads(lines), store)


def csv_folder_stage(folder: str, store: TableStore) -> DataFrame:
    """Load all CSV files of a folder into ``raw_traffic``."""
    return upload_stage(uploads.read_csv_folder(store.spark, folder), store)


def loaded_traffic(store: TableStore) -> str:
    """Where the loaded rows are: ``raw_traffic``, or what it was cleaned from."""
    path = store.current_path("raw_traffic")
    if store.exists("cleaning_source"):
        last = store.scan("cleaning_source").first()
        if last["cleaned_path"] == path:
            return last["loaded_path"]
    return path


def feature_stage(store: TableStore, sigma: float = HEAVY_SIGMA) -> DataFrame:
    """Clean, aggregate, flag and enrich the loaded traffic; returns the stored report row.

    Reads ``raw_traffic`` (failing clearly if the ingest stage has not run) and
    writes the cleaned rows back as a new version of ``raw_traffic``.  Run again, it
    cleans the same loaded rows and gives the same tables and report.  The cleaning
    audit, the group statistics behind the heavy-hitter threshold and all counts are
    observed during the writes, so the stage makes one pass per stored table.
    """
    store.scan("raw_traffic")  # fails with the name of the missing stage
    source = loaded_traffic(store)
    loaded = store.spark.read.parquet(source).select(*RAW_TRAFFIC_COLUMNS)
    audit_obs = Observation(f"audit_{uuid.uuid4().hex[:8]}")
    audited = loaded.observe(audit_obs, *cleaning.audit_columns())
    cleaned = store.replace(cleaning.clean_flows(audited), "raw_traffic")
    audit = audit_obs.get
    paths = [(source, store.current_path("raw_traffic"))]
    store.replace(local_table(store.spark, paths, "loaded_path string, cleaned_path string"), "cleaning_source")
    aggs, stats = store.replace_observed(
        features.window_aggregates(cleaned),
        "ip_window_aggregates",
        groups=F.count(F.lit(1)),
        mean_total=F.avg("total_bytes_sent"),
        stddev_total=F.stddev_pop("total_bytes_sent"),
        max_total=F.max("total_bytes_sent"),
        min_total=F.min("total_bytes_sent"),
    )
    thr = None
    if stats["groups"] and stats["max_total"] > stats["min_total"]:
        thr = float(stats["mean_total"] + sigma * stats["stddev_total"])
    _, heavy = store.replace_observed(features.heavy_hitters(aggs, thr), "heavy_hitters")
    _, processed = store.replace_observed(
        features.processed_flows(cleaned, features.flag_groups(aggs, thr)), "processed_traffic"
    )
    report = local_table(
        store.spark,
        [(int(audit["rows_removed"]), int(stats["groups"]), int(heavy["rows"]), int(processed["rows"]), thr)],
        "rows_removed bigint, groups bigint, heavy_hitters bigint, processed_rows bigint, threshold double",
    )
    return store.replace(report, "feature_report")


def detection_stage(store: TableStore, settings: DetectorSettings | None = None) -> DataFrame:
    """Fit, score, evaluate and publish alerts from ``processed_traffic``; returns the alerts.

    Every processed row is scored exactly once; the scored rows are stored and all
    reports (prediction counts, confusion matrix, metrics, classification report,
    plot sample with class counts) are derived from them.
    """
    s = settings or DetectorSettings()
    spark = store.spark
    processed = store.scan("processed_traffic")
    model = iforest.IsolationForest(list(s.features), s.n_trees, s.max_samples, s.seed).fit(
        processed.select("row_id", *s.features)
    )
    # Score the processed rows themselves: the UDF receives only the features and the
    # other columns stay in place, so no join back to the processed table is needed.
    scored = iforest.predict(model.score(processed), s.contamination).withColumn(
        "run_id", F.lit(1).cast("long")
    )
    # All four reports come from one small per-run aggregate, computed once.
    counts_pdf = verdicts.run_counts(scored).toPandas()
    counts = local_pandas(spark, counts_pdf, list(counts_pdf.columns), verdicts.RUN_COUNTS_SCHEMA)
    store.replace(verdicts.prediction_summary_from_counts(counts), "prediction_summary")
    confusion = counts.select("run_id", "tn", "fp", "fn", "tp")
    store.replace(confusion, "confusion_matrix")
    store.replace(verdicts.binary_metrics(confusion), "binary_metrics")
    store.replace(verdicts.classification_report(confusion), "classification_report")
    n_scored = int(counts_pdf["scored"].sum())
    sample = store.replace(alert_ops.plot_sample(scored, s.plot_sample_size, s.seed, n=n_scored), "plot_sample")
    store.replace(alert_ops.sample_class_counts(sample), "plot_sample_counts")
    alert_rows = alert_ops.alerts(scored, with_run=False)
    return store.replace(alert_ops.sort_alerts(alert_rows), "alerts").select(*ALERT_COLUMNS)


def _run_stage(name: str, fn, *args):
    try:
        return fn(*args)
    except Exception as exc:
        raise StageError(f"{name} stage failed: {exc}") from exc


def full_run(source, store: TableStore, settings: DetectorSettings | None = None, ingest=ingest_stage) -> DataFrame:
    """Ingest, feature and detection stages in order, stopping at the first failure.

    ``source`` is what the ``ingest`` stage takes: exported flow records by default,
    the path of a folder of CSV files for ``csv_folder_stage``.
    Returns one row: rows ingested, rows processed and alerts written.
    """
    spark = store.spark
    loaded = _run_stage("ingest", ingest, source, store).first()
    feature = _run_stage("feature", feature_stage, store).first()
    _run_stage("detection", detection_stage, store, settings)
    written = store.scan("alerts").count()
    return local_table(
        spark,
        [(int(loaded["row_count"]), int(feature["processed_rows"]), int(written))],
        "rows_ingested bigint, rows_processed bigint, alerts_written bigint",
    )
