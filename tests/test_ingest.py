"""Loading flow exports and CSV uploads, and the table store."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from flowvigil.schema import FLOW_COLUMNS, FLOW_RECORD_SCHEMA
from flowvigil.sources import flows, tables, uploads
from flowvigil.sources.tables import MissingInputError, MissingTableError, TableStore
from flowvigil.plans import jobs

SQL = {
    "row_ids": flows.ROW_IDS_SQL,
    "synthetic_timestamps": flows.SYNTHETIC_TIMESTAMPS_SQL,
    "redelivery_audit": flows.REDELIVERY_AUDIT_SQL,
    "late_flow_quarantine": flows.LATE_FLOWS_SQL,
    "ingest_flow_files": flows.RAW_TRAFFIC_FROM_FLOWS_SQL,
    "table_scan": tables.TABLE_SCAN_SQL,
    "table_profile": tables.TABLE_PROFILE_SQL,
    "csv_export": tables.CSV_EXPORT_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data), duck(data).sql(SQL[name]).df())


def _record(file_name, line_no, ts=None, src=0.1):
    vals = dict(file_name=file_name, line_no=line_no, capture_ts=ts, SourceIP=src)
    return tuple(vals.get(c, 1.0 if c != "IsAnomaly" else 0) for c in FLOW_RECORD_SCHEMA.fieldNames())


def test_row_ids_follow_file_order_for_any_split(spark):
    # Names chosen so that byte order differs from a naive numeric order; one file is hot.
    rows = [_record("b.csv", i) for i in range(1, 400)] + [_record("a.csv", i) for i in range(1, 4)]
    rows += [_record("B.csv", 1), _record("é.csv", 1), _record("b.csv", 5)]
    df = spark.createDataFrame(rows, FLOW_RECORD_SCHEMA)
    expected = sorted({(r[0], r[1]) for r in rows}, key=lambda t: (t[0].encode(), t[1]))
    for parts in (1, 3, 11):
        got = flows.row_ids(flows.distinct_lines(df.repartition(parts))).toPandas().sort_values("row_id")
        assert list(zip(got.file_name, got.line_no)) == expected
        assert list(got.row_id) == list(range(1, len(expected) + 1))


@pytest.mark.parametrize("chunk", [1, 7, 1000])
def test_sequence_numbers_split_a_hot_file_into_chunks(spark, chunk):
    from flowvigil.operators.ordering import sequence_numbers

    # One file holds most lines, with gaps in its line numbers.
    rows = [("hot.csv", n) for n in range(1, 3000, 3)] + [("a.csv", 5), ("z.csv", 1), ("z.csv", 2)]
    df = spark.createDataFrame(rows, "file_name string, line_no long")
    got = sequence_numbers(df, "file_name", "line_no", "row_id", chunk=chunk).toPandas().sort_values("row_id")
    expected = sorted(rows)
    assert list(zip(got.file_name, got.line_no)) == expected
    assert list(got.row_id) == list(range(1, len(rows) + 1))


def test_raw_traffic_turns_nan_into_null(spark):
    rows = [_record("a.csv", 1, src=float("nan")), _record("a.csv", 2)]
    raw = flows.to_raw_traffic(spark.createDataFrame(rows, FLOW_RECORD_SCHEMA)).orderBy("row_id").collect()
    assert raw[0].SourceIP is None and raw[1].SourceIP == 0.1
    assert raw[1].timestamp - raw[0].timestamp == dt.timedelta(seconds=1)


def test_late_flows_ignore_other_files_and_null_times(spark):
    t = dt.datetime(2024, 1, 1, 12)
    rows = [
        _record("a.csv", 1, t), _record("a.csv", 2, None), _record("a.csv", 3, t - dt.timedelta(minutes=10)),
        _record("a.csv", 4, t - dt.timedelta(minutes=10, microseconds=1)), _record("a.csv", 4, t - dt.timedelta(minutes=10, microseconds=1)),
        _record("b.csv", 1, t - dt.timedelta(hours=3)),
    ]
    late = flows.late_flows(spark.createDataFrame(rows, FLOW_RECORD_SCHEMA), chunk_lines=2).collect()
    assert [(r.file_name, r.line_no) for r in late] == [("a.csv", 4)]
    assert late[0].lateness_seconds == pytest.approx(600.000001)


NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _brute_parse(lines: pd.DataFrame):
    """Straightforward Python reading of the uploads, to check the Spark reader."""
    rows, audit = [], {}
    for fn, g in lines.groupby("file_name"):
        g = g.sort_values("line_no")
        names = next(csv.reader([g[g.line_no == 0].line.iloc[0].removesuffix("\r")]))
        a = dict(data_lines=0, blank_lines=0, short_lines=0, null_fields=0)
        for _, r in g[g.line_no > 0].iterrows():
            a["data_lines"] += 1
            text = r.line.removesuffix("\r")
            if text.strip() == "":
                a["blank_lines"] += 1
                continue
            fields = re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', text)
            a["short_lines"] += len(fields) < len(names)
            row = {"file_name": fn, "line_no": r.line_no}
            for c in FLOW_COLUMNS:
                v = None
                if c in names and names.index(c) < len(fields):
                    f = fields[names.index(c)].strip()
                    if len(f) >= 2 and f[0] == f[-1] == '"':
                        f = f[1:-1].strip()
                    if NUM.match(f) and math.isfinite(float(f)):
                        v = float(f)
                if c == "IsAnomaly" and v is not None:
                    v = int(v) if v == math.floor(v) else None
                a["null_fields"] += c in names and v is None
                row[c] = v
            rows.append(row)
        audit[fn] = a
    return pd.DataFrame(rows), audit


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_upload_reader_matches_plain_python(spark, request, folder):
    data = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{data}/flow_csv_lines.parquet")
    expected, audit = _brute_parse(lines.toPandas())
    got = uploads.conform_schema(uploads.csv_scan(lines)).toPandas()
    key = ["file_name", "line_no"]
    got, expected = got.sort_values(key).reset_index(drop=True), expected.sort_values(key).reset_index(drop=True)
    assert len(got) == len(expected)
    for c in FLOW_COLUMNS:
        pd.testing.assert_series_equal(got[c].astype("float64"), expected[c].astype("float64"), check_names=False)
    got_audit = uploads.line_audit(lines).toPandas().set_index("file_name")
    for fn, a in audit.items():
        assert got_audit.loc[fn].to_dict() == a


def test_header_check_and_rejection(spark):
    # Made-up uploads: one reordered, one missing a column, one with an unknown quoted column.
    canonical = ",".join(FLOW_COLUMNS)
    rows = [
        ("ok.csv", 0, canonical), ("ok.csv", 1, ",".join(["1"] * 10 + ["1.0"])),
        ("swap.csv", 0, ",".join([FLOW_COLUMNS[1], FLOW_COLUMNS[0]] + FLOW_COLUMNS[2:]) + "\r"),
        ("swap.csv", 1, ' 2 ,"3",NA,NaN,null,N/A,--,?,#REF!,1e3,0\r'),
        ("swap.csv", 2, ""), ("swap.csv", 3, "1,2"),
        ("miss.csv", 0, ",".join(c for c in FLOW_COLUMNS if c != "Duration")),
        ("extra.csv", 0, canonical + ",Comment"), ("extra.csv", 1, ",".join(["1"] * 11) + ',"a, b"'),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    check = {r.file_name: r for r in uploads.header_check(lines).collect()}
    assert check["swap.csv"].reordered and check["swap.csv"].accepted
    assert check["miss.csv"].missing_columns == ["Duration"] and not check["miss.csv"].reordered
    assert check["extra.csv"].unknown_columns == ["Comment"] and not check["extra.csv"].accepted
    assert check["ok.csv"].missing_columns == [] and check["ok.csv"].column_count == 11
    typed = {(r.file_name, r.line_no): r for r in uploads.conform_schema(uploads.csv_scan(lines)).collect()}
    r = typed[("swap.csv", 1)]
    assert (r.DestinationIP, r.SourceIP, r.SourcePort, r.Duration, r.IsAnomaly) == (2.0, 3.0, None, 1000.0, 0)
    assert typed[("ok.csv", 1)].IsAnomaly == 1
    assert typed[("swap.csv", 3)].Protocol is None
    raw = uploads.ingest_uploads(lines).orderBy("row_id").collect()
    assert [r.row_id for r in raw] == [1, 2, 3]
    assert {r.file_name for r in uploads.rejected_files(lines).collect()} == {"extra.csv"}


def test_table_store_replace_append_and_scan(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(MissingTableError, match="processed_traffic.*feature stage"):
        store.scan("processed_traffic")
    store.replace(spark.range(3).withColumnRenamed("id", "old"), "t")
    first = store.scan("t")
    store.replace(first.select((F.col("old") * 10).alias("new")), "t")
    assert store.scan("t").columns == ["new"]
    assert sorted(r.new for r in store.scan("t").collect()) == [0, 10, 20]
    store.append(spark.range(2).select(F.col("id").alias("new")), "t")
    assert store.scan("t").count() == 5
    store.append(spark.range(2), "fresh")
    assert store.scan("fresh").count() == 2
    with pytest.raises(MissingInputError, match="detector_runs"):
        tables.read_input(spark, str(tmp_path), "detector_runs")


def test_csv_export_round_trip(spark, sf0001, tmp_path):
    src = spark.read.parquet(f"{sf0001}/traffic_log.parquet")
    report = tables.csv_export(src, str(tmp_path / "out"), "traffic_log").first()
    assert report.rows_written == src.count()
    back = spark.read.option("header", True).schema(src.schema).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(str(tmp_path / "out"))
    assert back.columns == src.columns
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_db_type_mapping(spark, sf001):
    got = {(r.table_name, r.column_name): r.db_type for r in jobs.db_type_mapping(spark, sf001).collect()}
    assert got[("traffic_log", "row_id")] == "BIGINT"
    assert got[("traffic_log", "timestamp")] == "TIMESTAMP"
    assert got[("traffic_log", "IsAnomaly")] == "BIGINT"
    assert got[("traffic_log", "Duration")] == "DOUBLE PRECISION"
    assert got[("detector_runs", "features")] == "TEXT"
    assert got[("detector_runs", "model")] == "TEXT"
