"""Taking new exports into the stored feature tables without starting over.

The feature stage has stored the cleaned traffic, its window aggregates, the
heavy-hitter windows and the processed traffic.  A refresh numbers the new lines
after the stored ones, aggregates only these, and merges the result into the
stored aggregates.  Then the heavy-hitter threshold, which covers all windows, and
what follows from it are renewed.

Lines taken in before are remembered by file and line number, so a file may be
delivered again.  What a refresh started from is recorded last: one that failed
on the way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowvigil.functions.columns import measures_nan_to_null
from flowvigil.functions.local import local_table
from flowvigil.operators import cleaning, features
from flowvigil.plans.stages import loaded_traffic
from flowvigil.schema import CLOCK_ORIGIN, FLOW_COLUMNS, HEAVY_SIGMA, RAW_TRAFFIC_COLUMNS, WINDOW_AGGREGATE_COLUMNS
from flowvigil.session import keep
from flowvigil.sources import flows
from flowvigil.sources.tables import TableStore

STATE = "refresh_state"
_STATE_SCHEMA = (
    "cleaned_path string, raw_path string, aggregates_path string, lines_path string, "
    "last_row_id bigint, last_timestamp timestamp_ntz"
)


def merge_aggregates(aggregates: DataFrame) -> DataFrame:
    """Window aggregates of all flows from those of separate parts of them."""
    count = F.sum("connection_count")
    mean = lambda c: (F.sum(F.col(c) * F.col("connection_count")) / count).alias(c)
    return (
        aggregates.groupBy(*features.KEYS)
        .agg(
            F.sum("total_bytes_sent").alias("total_bytes_sent"),
            F.sum("total_bytes_received").alias("total_bytes_received"),
            count.alias("connection_count"),
            mean("avg_duration"),
            mean("avg_packets_sent"),
            F.max("max_bytes_sent").alias("max_bytes_sent"),
            F.sum("anomaly_count_in_window").alias("anomaly_count_in_window"),
        )
        .select(*WINDOW_AGGREGATE_COLUMNS)
    )


def _state(store: TableStore) -> dict:
    """What the next refresh starts from."""
    cleaned = store.scan("cleaning_source").first()
    now = {
        "cleaned_path": cleaned["cleaned_path"],
        "raw_path": store.current_path("raw_traffic"),
        "aggregates_path": store.current_path("ip_window_aggregates"),
    }
    if store.exists(STATE):
        last = store.scan(STATE).first().asDict()
        if last["cleaned_path"] == cleaned["cleaned_path"]:
            return last
        if last["raw_path"] == cleaned["loaded_path"]:  # the feature stage has since cleaned the refreshed rows
            return last | now
    end = store.spark.read.parquet(loaded_traffic(store)).agg(F.max("row_id").alias("id"), F.max("timestamp").alias("time")).first()
    return now | {"lines_path": None, "last_row_id": end["id"] or 0, "last_timestamp": end["time"]}


def refresh_features(records: DataFrame, store: TableStore, sigma: float = HEAVY_SIGMA) -> DataFrame:
    """Take exported flows into the feature tables of ``store``; returns the processed traffic.

    New lines get the next row ids in the order of their files and lines, and a
    second of the clock each.  Lines taken in before are skipped.  The result is
    that of the feature stage over old and new flows together.
    """
    spark = store.spark
    store.scan("processed_traffic")  # fails with the name of the missing stage
    state = _state(store)
    lines = measures_nan_to_null(flows.distinct_lines(records.select(*flows.LINE_KEYS, *FLOW_COLUMNS)))
    taken = spark.read.parquet(state["lines_path"]) if state["lines_path"] else None
    if taken is not None:
        lines = lines.join(taken, flows.LINE_KEYS, "left_anti")
    lines = keep(lines, "new-lines")

    last_id, last_time = int(state["last_row_id"]), state["last_timestamp"]
    first_time = F.lit(last_time or CLOCK_ORIGIN).cast("timestamp_ntz")
    seconds = F.col("row_id") - F.lit(last_id if last_time else 1)
    new = (
        flows.row_ids(lines)
        .withColumn("row_id", F.col("row_id") + F.lit(last_id))
        .withColumn("timestamp", F.timestamp_add("SECOND", seconds, first_time))
        .select(*RAW_TRAFFIC_COLUMNS)
    )
    new = keep(new, "new-flows")
    end = new.agg(F.max("row_id").alias("id"), F.max("timestamp").alias("time")).first()
    clean = cleaning.clean_flows(new)

    raw = store.replace(spark.read.parquet(state["raw_path"]).select(*RAW_TRAFFIC_COLUMNS).union(clean), "raw_traffic")
    old = spark.read.parquet(state["aggregates_path"])
    aggregates, _ = store.replace_observed(
        merge_aggregates(old.unionByName(features.window_aggregates(clean))), "ip_window_aggregates"
    )
    threshold = features.threshold_value(features.sigma_threshold(aggregates, sigma))
    store.replace(features.heavy_hitters(aggregates, threshold), "heavy_hitters")
    processed = store.replace(features.processed_flows(raw, features.flag_groups(aggregates, threshold)), "processed_traffic")

    keys = lines.select(*flows.LINE_KEYS)
    store.replace(keys if taken is None else taken.union(keys), "taken_lines")
    state |= {
        "raw_path": store.current_path("raw_traffic"),
        "aggregates_path": store.current_path("ip_window_aggregates"),
        "lines_path": store.current_path("taken_lines"),
        "last_row_id": end["id"] or last_id,
        "last_timestamp": end["time"] or last_time,
    }
    names = [part.split()[0] for part in _STATE_SCHEMA.split(", ")]
    store.replace(local_table(spark, [tuple(state[name] for name in names)], _STATE_SCHEMA), STATE)
    return processed


# Reference SQL (DuckDB dialect): the feature stage over old and new flows together.
REFRESH_FEATURES_SQL = f"""
WITH traffic_log AS (
  SELECT {", ".join(RAW_TRAFFIC_COLUMNS)} FROM traffic_log
  UNION ALL
  SELECT last_id + n, last_time + to_seconds(n), {", ".join(FLOW_COLUMNS)}
  FROM (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS n,
           {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in FLOW_COLUMNS[:-1])}, IsAnomaly
    FROM (SELECT DISTINCT ON (file_name, line_no) * FROM flow_records) d),
    (SELECT coalesce(max(row_id), 0) AS last_id,
            coalesce(max(timestamp), TIMESTAMP '2023-12-31 23:59:59') AS last_time FROM traffic_log) e)
SELECT * FROM ({features.PROCESSED_FLOWS_SQL}) p
"""
