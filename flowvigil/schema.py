"""Column names, table schemas and default parameters shared by all stages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The eleven flow columns of an exported or uploaded record, in canonical order.
FLOW_COLUMNS = [
    "SourceIP",
    "DestinationIP",
    "SourcePort",
    "DestinationPort",
    "Protocol",
    "BytesSent",
    "BytesReceived",
    "PacketsSent",
    "PacketsReceived",
    "Duration",
    "IsAnomaly",
]
MEASURE_COLUMNS = FLOW_COLUMNS[:-1]
LABEL_COLUMN = "IsAnomaly"

# Measures that must be present for a flow to count as clean.
REQUIRED_COLUMNS = [
    "SourceIP",
    "DestinationIP",
    "BytesSent",
    "BytesReceived",
    "PacketsSent",
    "PacketsReceived",
    "Duration",
    "Protocol",
]

PROTOCOL_BOUND = 3.0
BIN_DECIMALS = 1
WINDOW_MINUTES = 5
HEAVY_SIGMA = 2.0
CLOCK_ORIGIN = _dt.datetime(2024, 1, 1, 0, 0, 0)

# Detector defaults.
CONTAMINATION = 0.05
N_TREES = 100
MAX_SAMPLES = 50_000
SEED = 42
MODEL_FEATURES = ["PacketSize", "Duration"]
TOP_WINDOWS = 5
TOP_ALERTS = 20
PLOT_SAMPLE_SIZE = 20_000

FLOW_FIELDS = [T.StructField(c, T.DoubleType(), True) for c in MEASURE_COLUMNS] + [
    T.StructField(LABEL_COLUMN, T.IntegerType(), True)
]

RAW_TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("timestamp", T.TimestampNTZType(), False),
        *FLOW_FIELDS,
    ]
)
RAW_TRAFFIC_COLUMNS = RAW_TRAFFIC_SCHEMA.fieldNames()

FLOW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("capture_ts", T.TimestampNTZType(), True),
        *FLOW_FIELDS,
    ]
)

WINDOW_AGGREGATE_COLUMNS = [
    "source_ip_bin",
    "window_start",
    "total_bytes_sent",
    "total_bytes_received",
    "connection_count",
    "avg_duration",
    "avg_packets_sent",
    "max_bytes_sent",
    "anomaly_count_in_window",
]

HEAVY_HITTER_COLUMNS = [
    "source_ip_bin",
    "window_start",
    "total_bytes_sent",
    "total_bytes_received",
    "connection_count",
    "avg_duration",
    "anomaly_count_in_window",
    "is_heavy_hitter",
]

PROCESSED_COLUMNS = RAW_TRAFFIC_COLUMNS + [
    "PacketSize",
    "source_ip_bin",
    "window_total_bytes",
    "window_conn_count",
    "window_avg_duration",
    "window_anomaly_count",
    "is_heavy_hitter",
]

ALERT_COLUMNS = [
    "row_id",
    "timestamp",
    "SourceIP",
    "DestinationIP",
    "PacketSize",
    "Duration",
    "BytesSent",
    "BytesReceived",
    "Protocol",
    "IsAnomaly",
    "is_heavy_hitter",
    "anomaly_score",
    "prediction",
]

# Every numeric processed feature except the labels (IsAnomaly, window_anomaly_count).
WIDE_FEATURES = [
    "SourceIP",
    "DestinationIP",
    "SourcePort",
    "DestinationPort",
    "Protocol",
    "BytesSent",
    "BytesReceived",
    "PacketsSent",
    "PacketsReceived",
    "Duration",
    "PacketSize",
    "window_total_bytes",
    "window_conn_count",
    "window_avg_duration",
    "is_heavy_hitter",
]
