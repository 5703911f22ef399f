"""Continuous ingestion of exported flow files with Structured Streaming.

A file-source stream reads export files as they land in a folder.  Each
micro-batch is handled by ``foreachBatch`` and written into its own
``batch_id=N`` folder of each output, overwriting that folder if the batch is
replayed after a failure.  Together with the stream checkpoint this makes every
output exactly-once: a batch is either fully visible or rewritten identically.

Outputs (any subset):

``raw``
    Distinct export lines, NaN read as null, stored as ``bucket=B/batch_id=N``
    with B a hash of the file name.  A line already stored by an earlier batch
    is not stored again: the batch's keys are anti-joined with the keys of
    earlier batches, listed and read only from the buckets of the batch's file
    names.  Stored lines are sorted by file name, so of these buckets Parquet
    reads only the parts that hold names in the batch's range.
``windows``
    Per-batch partial aggregates of the new clean lines by source bin and
    five-minute capture-time window.  The current aggregates are the merge of
    all partials, so a late line simply adds to its (old) window: no watermark
    drops it and no state store grows with the number of windows.
``activity``
    When each source bin was active and what it sent, for each batch and five-minute
    window.  Flows of one window are never more than five minutes apart, so
    unbroken spells of activity follow from these sums alone, and a late line can
    still extend a spell or join two.
``scores``
    New clean lines scored with an isolation forest fitted in batch beforehand.
``appended``
    Every row as received (copies and NaN kept), for a plain append log.  Each
    export file is appended by itself, into its own folder of the batch, so a batch
    may hold many files.

The stream itself keeps no state, so stopping and restarting it (with the same
checkpoint) resumes exactly after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowvigil.functions.columns import is_clean, measures_nan_to_null, source_bin, time_bucket
from flowvigil.functions.local import local_table
from flowvigil.schema import FLOW_RECORD_SCHEMA, WINDOW_AGGREGATE_COLUMNS, WINDOW_MINUTES
from flowvigil.sources.tables import path_exists

LINE_KEYS = ["file_name", "line_no"]
RECORD_COLUMNS = FLOW_RECORD_SCHEMA.fieldNames()
OUTPUTS = ("raw", "windows", "activity", "scores", "appended")
# those that count each line once, for which earlier lines must be known
COUNTED_ONCE = {"windows", "activity", "scores"}
CHUNK_LINES = 100_000


def export_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Exported flow files under ``folder`` as a stream, in the export record schema."""
    reader = spark.readStream.schema(FLOW_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*RECORD_COLUMNS)


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(buckets)).cast("int")


def earlier_keys(lines: DataFrame, path: str, batch_id: int) -> DataFrame | None:
    """Keys stored under ``path`` by earlier batches that ``lines`` may repeat.

    Only the buckets of the lines are listed, and only file names between the
    first and the last name in ``lines`` are read.
    """
    spark = lines.sparkSession
    span = lines.agg(
        F.collect_set("bucket").alias("buckets"), F.min("file_name").alias("first"), F.max("file_name").alias("last")
    ).first()
    dirs = [d for b in sorted(span["buckets"]) if path_exists(spark, d := f"{path}/bucket={b}")]
    if not dirs:
        return None
    stored = spark.read.option("basePath", path).parquet(*dirs)
    return (
        stored.filter(F.col("batch_id") < F.lit(batch_id))
        .filter(F.col("file_name").between(F.lit(span["first"]), F.lit(span["last"])))
        .select("bucket", *LINE_KEYS)
    )


def partial_window_aggregates(clean_lines: DataFrame) -> DataFrame:
    """Mergeable per-window sums of clean lines, keyed by capture-time window."""
    keyed = clean_lines.withColumn("source_ip_bin", source_bin("SourceIP")).withColumn(
        "window_start", time_bucket("capture_ts")
    )
    return keyed.groupBy("source_ip_bin", "window_start").agg(
        F.sum("BytesSent").alias("sum_bytes_sent"),
        F.sum("BytesReceived").alias("sum_bytes_received"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("Duration").alias("sum_duration"),
        F.sum("PacketsSent").alias("sum_packets_sent"),
        F.max("BytesSent").alias("max_bytes_sent"),
        F.sum(F.col("IsAnomaly").cast("long")).alias("label_sum"),
        F.count("IsAnomaly").alias("labelled"),
    )


def merge_window_partials(partials: DataFrame) -> DataFrame:
    """Current window aggregates from all partials (same columns as the batch aggregates)."""
    merged = partials.groupBy("source_ip_bin", "window_start").agg(
        F.sum("sum_bytes_sent").alias("total_bytes_sent"),
        F.sum("sum_bytes_received").alias("total_bytes_received"),
        F.sum("rows").alias("connection_count"),
        F.sum("sum_duration").alias("_dur"),
        F.sum("sum_packets_sent").alias("_pkts"),
        F.max("max_bytes_sent").alias("max_bytes_sent"),
        F.sum("label_sum").alias("_labels"),
        F.sum("labelled").alias("_labelled"),
    )
    return merged.select(
        "source_ip_bin",
        "window_start",
        "total_bytes_sent",
        "total_bytes_received",
        F.col("connection_count").cast("long").alias("connection_count"),
        (F.col("_dur") / F.col("connection_count")).alias("avg_duration"),
        (F.col("_pkts") / F.col("connection_count")).alias("avg_packets_sent"),
        "max_bytes_sent",
        F.when(F.col("_labelled") > 0, F.col("_labels")).cast("long").alias("anomaly_count_in_window"),
    ).select(*WINDOW_AGGREGATE_COLUMNS)


def window_activity(clean_lines: DataFrame) -> DataFrame:
    """When each source bin's lines of a window came first and last, and their sums."""
    return clean_lines.groupBy(
        source_bin("SourceIP").alias("source_ip_bin"), time_bucket("capture_ts").alias("window_start")
    ).agg(
        F.min("capture_ts").alias("first_ts"),
        F.max("capture_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("BytesSent").alias("sum_bytes_sent"),
        F.sum("BytesReceived").alias("sum_bytes_received"),
    )


def merge_sessions(activity: DataFrame) -> DataFrame:
    """Each source bin's unbroken spells: flows that follow each other within five minutes."""
    windows = activity.groupBy("source_ip_bin", "window_start").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *[F.sum(c).alias(c) for c in ("rows", "sum_bytes_sent", "sum_bytes_received")],
    )
    in_order = Window.partitionBy("source_ip_bin").orderBy("window_start")
    reach = F.lag("last_ts").over(in_order) + F.expr(f"INTERVAL {WINDOW_MINUTES} MINUTES")
    starts = F.when(reach >= F.col("first_ts"), 0).otherwise(1)
    numbered = windows.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
    return (
        numbered.groupBy("source_ip_bin", "session")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum("rows").alias("connection_count"),
            F.sum("sum_bytes_sent").alias("total_bytes_sent"),
            F.sum("sum_bytes_received").alias("total_bytes_received"),
        )
        .drop("session")
    )


class FlowBatchWriter:
    """The ``foreachBatch`` function that writes each micro-batch's outputs idempotently.

    ``buckets`` sets how finely the raw store is split by file name.  A batch reads
    the earlier keys of the buckets it touches, so more buckets mean less to read
    per batch when batches carry few files; raise it for long-running streams.
    ``chunk_lines`` is how many lines of one file a task writes together, so that a
    file with most of the lines is written by many tasks.
    """

    def __init__(self, root: str, outputs=("raw", "windows"), model=None, cutoff: float | None = None,
                 buckets: int = 64, chunk_lines: int = CHUNK_LINES):
        unknown = set(outputs) - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs: {sorted(unknown)}")
        if "scores" in outputs and (model is None or cutoff is None):
            raise ValueError("scoring needs a fitted model and its cutoff")
        self.root = root.rstrip("/")
        # Stored raw lines are what later batches are checked against, so any
        # de-duplicated output also keeps them.
        if COUNTED_ONCE & set(outputs) and "raw" not in outputs:
            outputs = ("raw", *outputs)
        self.outputs = tuple(outputs)
        self.model = model
        self.cutoff = cutoff
        self.buckets = buckets
        self.chunk_lines = chunk_lines

    def path(self, output: str) -> str:
        return f"{self.root}/{output}"

    def _write(self, df: DataFrame, output: str, batch_id: int, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(output)}/batch_id={batch_id}")

    def new_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Distinct lines of the batch not stored by an earlier batch, NaN as null."""
        spark = batch.sparkSession
        lines = measures_nan_to_null(batch.select(*RECORD_COLUMNS).dropDuplicates(LINE_KEYS))
        lines = lines.withColumn("bucket", _bucket(self.buckets))
        if not path_exists(spark, self.path("raw")):
            return lines
        seen = earlier_keys(lines, self.path("raw"), batch_id)
        if seen is None:
            return lines
        return lines.join(seen, ["bucket", *LINE_KEYS], "left_anti")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch_id = int(batch_id)
        if "appended" in self.outputs:
            # named by hash: folder names would lose empty names and change the type of numeric ones
            by_file = batch.select(*RECORD_COLUMNS, F.xxhash64("file_name").alias("export"))
            self._write(by_file, "appended", batch_id, ["export"])
        if not {"raw", *COUNTED_ONCE} & set(self.outputs):
            return
        fresh = self.new_lines(batch, batch_id).persist()
        try:
            clean = fresh.filter(is_clean())
            timed = clean.filter(F.col("capture_ts").isNotNull())
            if "windows" in self.outputs:
                self._write(partial_window_aggregates(timed), "windows", batch_id)
            if "activity" in self.outputs:
                self._write(window_activity(timed), "activity", batch_id)
            if "scores" in self.outputs:
                scored = self.model.score(
                    clean.withColumn("PacketSize", F.col("BytesSent") + F.col("BytesReceived"))
                )
                anomaly = F.col("raw_score") - F.lit(self.cutoff)
                self._write(
                    scored.select(
                        *LINE_KEYS,
                        anomaly.alias("anomaly_score"),
                        F.when(anomaly < 0, F.lit(-1)).otherwise(F.lit(1)).cast("int").alias("prediction"),
                    ),
                    "scores",
                    batch_id,
                )
            # Later batches are checked against the raw lines, so they are written last,
            # replacing only this batch's folders on a replay.
            (
                fresh.withColumn("batch_id", F.lit(batch_id))
                .repartition("bucket", F.floor(F.col("line_no") / F.lit(self.chunk_lines)))
                .sortWithinPartitions("bucket", "batch_id", *LINE_KEYS)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("bucket", "batch_id")
                .parquet(self.path("raw"))
            )
        finally:
            fresh.unpersist()


def run_flow_stream(
    spark: SparkSession,
    source_folder: str,
    root: str,
    checkpoint: str,
    outputs=("raw", "windows"),
    model=None,
    cutoff: float | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the export stream; with ``available_now`` it processes what is there and stops.

    Returns the streaming query (already finished when ``available_now`` is set).
    """
    writer = FlowBatchWriter(root, outputs, model, cutoff)
    stream = export_stream(spark, source_folder, max_files_per_trigger)
    q = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    query = q.start()
    if available_now:
        query.awaitTermination()
    return query


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return local_table(spark, [], schema)
    return spark.read.parquet(path)


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct line stored so far, in the export record schema."""
    df = _read_batches(spark, f"{root.rstrip('/')}/raw", FLOW_RECORD_SCHEMA.simpleString())
    return df.select(*RECORD_COLUMNS)


def appended_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row appended so far, copies included."""
    df = _read_batches(spark, f"{root.rstrip('/')}/appended", FLOW_RECORD_SCHEMA.simpleString())
    return df.select(*RECORD_COLUMNS)


def window_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Current per-window aggregates of all clean lines seen so far."""
    schema = (
        "source_ip_bin double, window_start timestamp_ntz, sum_bytes_sent double, "
        "sum_bytes_received double, rows bigint, sum_duration double, sum_packets_sent double, "
        "max_bytes_sent double, label_sum bigint, labelled bigint"
    )
    return merge_window_partials(_read_batches(spark, f"{root.rstrip('/')}/windows", schema))


def source_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The spells of activity of every source bin, from all clean lines seen so far."""
    schema = (
        "source_ip_bin double, window_start timestamp_ntz, first_ts timestamp_ntz, last_ts timestamp_ntz, "
        "rows bigint, sum_bytes_sent double, sum_bytes_received double"
    )
    return merge_sessions(_read_batches(spark, f"{root.rstrip('/')}/activity", schema))


def heavy_windows(aggs: DataFrame, threshold: float | None) -> DataFrame:
    """Streamed windows above a heavy-hitter threshold fitted in batch."""
    cols = ["source_ip_bin", "window_start", "total_bytes_sent", "connection_count"]
    if threshold is None:
        return aggs.limit(0).select(*cols, F.lit(None).cast("double").alias("threshold"))
    return aggs.filter(F.col("total_bytes_sent") > F.lit(threshold)).select(
        *cols, F.lit(threshold).alias("threshold")
    )


def scored_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every clean line scored so far."""
    schema = "file_name string, line_no bigint, anomaly_score double, prediction int"
    df = _read_batches(spark, f"{root.rstrip('/')}/scores", schema)
    return df.select("file_name", "line_no", "anomaly_score", "prediction")

