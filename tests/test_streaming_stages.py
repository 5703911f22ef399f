"""Streaming ingestion across restarts, and the pipeline stages end to end."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from flowvigil.operators import features, iforest
from flowvigil.plans import jobs, stages
from flowvigil.schema import FLOW_RECORD_SCHEMA
from flowvigil.sources import flows, jdbc
from flowvigil.sources.tables import MissingTableError, TableStore
from flowvigil.streaming import flows as stream


def _export(spark, folder, records):
    records.repartition("file_name").write.mode("append").partitionBy("file_name").parquet(folder)


def test_stream_resumes_without_loss_or_duplicates(spark, sf001, tmp_path):
    records = spark.read.parquet(f"{sf001}/flow_records.parquet")
    names = sorted(r[0] for r in records.select("file_name").distinct().collect())
    exports, root, ck = str(tmp_path / "exports"), str(tmp_path / "store"), str(tmp_path / "ck")
    _export(spark, exports, records.filter(F.col("file_name").isin(names[:10])))
    stream.run_flow_stream(spark, exports, root, ck, outputs=("raw", "windows"), max_files_per_trigger=4)
    first = stream.stored_lines(spark, root).count()
    # Second arrival: the rest, plus files already read arriving again.
    _export(spark, exports, records.filter(F.col("file_name").isin(names[10:] + names[:3])))
    stream.run_flow_stream(spark, exports, root, ck, outputs=("raw", "windows"))
    stored = stream.stored_lines(spark, root)
    distinct = flows.distinct_lines(records)
    assert 0 < first < stored.count() == distinct.count()
    assert stored.select("file_name", "line_no").distinct().count() == stored.count()
    # Window aggregates equal a batch aggregation of the same lines by capture time.
    clean = flows.distinct_lines(records)
    clean = clean.select(*[F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c) if t == "double" else F.col(c)
                           for c, t in clean.dtypes])
    from flowvigil.functions.columns import is_clean

    batch = features.window_aggregates(clean.filter(is_clean() & F.col("capture_ts").isNotNull()), "capture_ts")
    streamed = stream.window_aggregates(spark, root)
    key = ["source_ip_bin", "window_start"]
    joined = batch.alias("b").join(streamed.alias("s"), key, "full")
    assert joined.filter(F.col("b.connection_count").isNull() | F.col("s.connection_count").isNull()).count() == 0
    assert joined.filter(F.col("b.connection_count") != F.col("s.connection_count")).count() == 0
    assert joined.filter(F.abs(F.col("b.total_bytes_sent") - F.col("s.total_bytes_sent")) > 1e-9).count() == 0


def test_replayed_batch_rewrites_the_same_output(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    rows = [("a.csv", i, t, 0.1, 0.2, 1.0, 1.0, 0.5, 1.0, 1.0, 1.0, 1.0, 1.0, 0) for i in range(1, 6)]
    batch = spark.createDataFrame(rows + rows[:2], FLOW_RECORD_SCHEMA)
    writer = stream.FlowBatchWriter(str(tmp_path / "store"), outputs=("raw", "windows"), buckets=4)
    writer(batch, 0)
    writer(batch, 0)
    writer(batch, 1)
    assert stream.stored_lines(spark, str(tmp_path / "store")).count() == 5
    assert stream.window_aggregates(spark, str(tmp_path / "store")).first().connection_count == 5


def _lines(spark, name, count):
    """Lines of one export file, made up for the test."""
    measures = [F.lit(0.5).alias(f.name) for f in FLOW_RECORD_SCHEMA.fields[3:-1]]
    stamp = F.lit("2024-03-01 10:00:00").cast("timestamp_ntz")
    return spark.range(1, count + 1).select(
        F.lit(name).alias("file_name"), F.col("id").alias("line_no"), stamp.alias("capture_ts"), *measures,
        F.lit(0).alias("IsAnomaly"),
    )


def test_a_dominant_file_is_written_by_several_tasks(spark, tmp_path):
    root = str(tmp_path / "store")
    writer = stream.FlowBatchWriter(root, outputs=("raw",), buckets=1, chunk_lines=50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        writer(_lines(spark, "big.csv", 1000).union(_lines(spark, "small.csv", 5)), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    per_file = spark.read.parquet(f"{root}/raw").groupBy(F.input_file_name()).count().toPandas()["count"]
    assert per_file.sum() == 1005
    assert len(per_file) > 3 and per_file.max() < 500


def test_a_late_batch_reads_only_keys_of_its_own_files(spark, tmp_path):
    root = str(tmp_path / "store")
    writer = stream.FlowBatchWriter(root, outputs=("raw",), buckets=1)
    for batch_id, name in enumerate(("a.csv", "b.csv", "c.csv")):
        writer(_lines(spark, name, 20), batch_id)
    late = _lines(spark, "b.csv", 25)
    keys = stream.earlier_keys(late.withColumn("bucket", F.lit(0)), writer.path("raw"), 3)
    assert {r.file_name for r in keys.collect()} == {"b.csv"}
    pushed = keys._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(file_name,b.csv)" in pushed and "LessThanOrEqual(file_name,b.csv)" in pushed
    writer(late, 3)
    assert stream.stored_lines(spark, root).count() == 65


def test_streaming_scoring_scores_each_line_once(spark, sf0001, tmp_path):
    train = jobs._model_input(spark, sf0001).select("row_id", "PacketSize", "Duration")
    model, cutoff = iforest.fit_with_cutoff(train, ["PacketSize", "Duration"], n_trees=10, max_samples=64)
    records = spark.read.parquet(f"{sf0001}/flow_records.parquet")
    exports, root, ck = str(tmp_path / "exports"), str(tmp_path / "store"), str(tmp_path / "ck")
    _export(spark, exports, records)
    stream.run_flow_stream(spark, exports, root, ck, outputs=("scores",), model=model, cutoff=cutoff)
    _export(spark, exports, records.limit(50))
    stream.run_flow_stream(spark, exports, root, ck, outputs=("scores",), model=model, cutoff=cutoff)
    scored = stream.scored_lines(spark, root)
    assert scored.count() == scored.select("file_name", "line_no").distinct().count() > 0


def test_full_run_and_stage_errors(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(MissingTableError, match="raw_traffic"):
        stages.feature_stage(store)
    with pytest.raises(stages.StageError, match="ingest stage"):
        stages.full_run(spark.createDataFrame([], FLOW_RECORD_SCHEMA).select("file_name"), store)
    records = spark.read.parquet(f"{sf0001}/flow_records.parquet")
    settings = stages.DetectorSettings(n_trees=20, max_samples=256)
    counts = stages.full_run(records, TableStore(spark, str(tmp_path / "run")), settings).first()
    assert counts.rows_ingested == flows.distinct_lines(records).count()
    assert 0 < counts.alerts_written <= math.ceil(0.05 * (counts.rows_processed - 1))
    done = TableStore(spark, str(tmp_path / "run"))
    for name in ("raw_traffic", "ip_window_aggregates", "heavy_hitters", "processed_traffic", "alerts", "feature_report",
                 "confusion_matrix", "classification_report", "plot_sample", "plot_sample_counts"):
        assert done.exists(name)
    alerts = done.scan("alerts").toPandas()
    assert (alerts.anomaly_score < 0).all() and (alerts.prediction == -1).all()
    # The loaded rows are kept as an older version of raw_traffic.
    assert len(done.versions("raw_traffic")) == 2


def test_publish_rejects_unknown_and_skips_empty(spark):
    empty = spark.createDataFrame([], "a long")
    with pytest.raises(jdbc.PublishError, match="nope"):
        jdbc.publish_tables({"alerts": empty}, "jdbc:none", names=["nope"])
    report = jdbc.publish_tables({"alerts": empty}, "jdbc:none", names=["alerts"]).collect()
    assert report[0].mode == "skipped (empty)" and report[-1].table_name == "total"


def test_append_log_keeps_copies_and_nan_and_is_idempotent(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    row = ("a.csv", 1, t, float("nan"), 0.2, 1.0, 1.0, 0.5, 1.0, 1.0, 1.0, 1.0, 1.0, 0)
    first = spark.createDataFrame([row, row], FLOW_RECORD_SCHEMA)
    second = spark.createDataFrame([("b.csv",) + row[1:]], FLOW_RECORD_SCHEMA)
    writer = stream.FlowBatchWriter(str(tmp_path / "log"), outputs=("appended",))
    writer(first, 0)
    writer(first, 0)  # a replayed batch rewrites its own folder
    writer(second, 1)
    rows = stream.appended_rows(spark, str(tmp_path / "log")).collect()
    assert sorted(r.file_name for r in rows) == ["a.csv", "a.csv", "b.csv"]
    assert all(math.isnan(r.SourceIP) for r in rows)


def test_each_export_file_of_a_batch_is_appended_by_itself(spark, tmp_path):
    row = (1, dt.datetime(2024, 1, 1), *[0.5] * 10, 0)
    names = ["1", "02", "", "a/b.csv", "a/b.csv"]
    batch = spark.createDataFrame([(name, *row) for name in names], FLOW_RECORD_SCHEMA).coalesce(1)
    stream.FlowBatchWriter(str(tmp_path / "log"), outputs=("appended",))(batch, 0)
    assert len(list((tmp_path / "log/appended/batch_id=0").glob("export=*/*.parquet"))) == 4
    assert sorted(r.file_name for r in stream.appended_rows(spark, str(tmp_path / "log")).collect()) == sorted(names)


def test_database_rows_widen_integers_and_serialise_arrays(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/detector_runs.parquet")
    out = jdbc.for_database(runs)
    types = dict(out.dtypes)
    assert types["n_trees"] == "bigint" and types["seed"] == "bigint" and types["features"] == "string"
    first = out.orderBy("run_id").first()
    assert first.features == '["PacketSize","Duration"]'
    # what Spark's own dialect will create, without a connection
    jvm = spark.sparkContext._jvm
    dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get("jdbc:postgresql://nowhere/x")
    same = {"FLOAT8": "DOUBLE PRECISION"}
    for i, field in enumerate(out.schema.fields):
        found = dialect.getJDBCType(out._jdf.schema().apply(i).dataType())
        if found.isDefined():
            created = found.get().databaseTypeDefinition()
            assert same.get(created, created).split(" WITH")[0] == jdbc.db_type(field.dataType)


def test_reconciliation_reports_a_mismatch(spark):
    good = jdbc.reconcile_report(spark, "alerts", "append", 5, 10, 15).first()
    bad = jdbc.reconcile_report(spark, "alerts", "append", 5, 10, 14).first()
    assert good.status == "ok" and bad.status == "mismatch: wrote 5, target gained 4"


def test_feature_stage_twice_gives_the_same_report(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path), sources={"raw_traffic": f"{sf0001}/traffic_log.parquet"})
    first = stages.feature_stage(store).collect()
    assert first[0].rows_removed > 0
    assert stages.feature_stage(store).collect() == first
    store.replace(store.scan("raw_traffic").limit(40), "raw_traffic")  # a new load is cleaned in its turn
    assert stages.feature_stage(store).first().processed_rows == 40


def test_csv_folder_to_alerts_does_not_depend_on_splits(spark, tmp_path):
    names = ["SourceIP", "DestinationIP", "SourcePort", "DestinationPort", "Protocol", "BytesSent", "BytesReceived",
             "PacketsSent", "PacketsReceived", "Duration", "IsAnomaly"]
    folder = tmp_path / "csv"
    folder.mkdir()
    for k in range(3):
        order = names[k:] + names[:k]
        rows = [",".join(str((7 * i + len(n) * k) % 11 / 5 - 1) if n != "IsAnomaly" else "0" for n in order) for i in range(200)]
        (folder / f"{k}.csv").write_text("\n".join([",".join(order), *rows, "   ", ""]))
    (folder / "3.csv").write_text("Nonsense\n1\n")
    settings = stages.DetectorSettings(n_trees=8, max_samples=64)
    results = []
    for k, size in enumerate(("128m", "2000")):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        try:
            store = TableStore(spark, str(tmp_path / f"store{k}"))
            counts = stages.full_run(str(folder), store, settings, ingest=stages.csv_folder_stage).first()
            assert counts.rows_ingested == 600
            assert store.scan("rejected_uploads").count() == 1
            results.append((store.scan("raw_traffic").orderBy("row_id").collect(), store.scan("alerts").orderBy("row_id").collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
    assert results[0] == results[1]
    with pytest.raises(stages.StageError, match="no-such-folder"):
        stages.full_run(str(tmp_path / "no-such-folder"), store, ingest=stages.csv_folder_stage)
