"""Publishing result tables to a relational database over JDBC.

Spark writes each partition over its own connection and commits it separately,
so a load is parallel but not atomic: a failed or retried task can leave a
partial or doubled load.  Every publish therefore ends with a reconciliation
that compares the rows written (counted while writing) with the rows the target
gained (counted in the database), and reports a mismatch.

Spark's dialect for the database chooses the column types: integers become BIGINT,
doubles DOUBLE PRECISION, timestamps TIMESTAMP, binary BYTEA and everything else
TEXT (arrays are written as JSON text).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowvigil.functions.local import local_table

# Tables the pipeline produces and may publish, in pipeline order.
PUBLISHABLE = ["raw_traffic", "ip_window_aggregates", "heavy_hitters", "processed_traffic", "alerts"]


# Most database connections that one load opens at a time.
MAX_CONNECTIONS = 8


class PublishError(RuntimeError):
    """Publishing failed: unknown table name, missing append target, or a database error."""


def db_type(dtype: T.DataType) -> str:
    """Target column type for a Spark type."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "BIGINT"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "DOUBLE PRECISION"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(dtype, T.BinaryType):
        return "BYTEA"
    return "TEXT"


def type_mapping(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: position, Spark type and target database type."""
    rows = [
        (name, f.name, i + 1, f.dataType.simpleString(), db_type(f.dataType))
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return local_table(
        spark, rows, "table_name string, column_name string, position int, source_type string, db_type string"
    )


def for_database(df: DataFrame) -> DataFrame:
    """Widen integers, and turn arrays, maps and structs into JSON text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType)):
            c = c.cast("long")
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _options(url: str, table: str, properties: dict[str, str] | None) -> dict[str, str]:
    opts = {"url": url, "dbtable": table}
    opts.update(properties or {})
    return opts


def count_rows(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    """Row count of a database table, computed by the database."""
    opts = _options(url, f"(SELECT COUNT(*) AS n FROM {table}) counted", properties)
    return int(spark.read.format("jdbc").options(**opts).load().first()[0])


def table_exists(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> bool:
    """Whether the database lists ``table``, given as ``name`` or ``schema.name``.

    The catalogue is asked, so a failed connection is an error and not a missing table.
    """
    schema, _, name = table.rpartition(".")
    where = f"table_name = '{_literal(name)}'" + (f" AND table_schema = '{_literal(schema)}'" if schema else "")
    opts = _options(url, f"(SELECT COUNT(*) AS n FROM information_schema.tables WHERE {where}) probe", properties)
    return int(spark.read.format("jdbc").options(**opts).load().first()[0]) > 0


def _literal(name: str) -> str:
    return name.strip('"').replace("'", "''")


def _write(df: DataFrame, url: str, table: str, mode: str, properties, batchsize: int,
           num_partitions: int) -> int:
    obs = Observation(f"publish_{uuid.uuid4().hex[:8]}")
    out = for_database(df).observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = (
        out.write.format("jdbc")
        .options(**_options(url, table, properties))
        .option("batchsize", str(batchsize))
        .option("numPartitions", str(num_partitions))
        .mode(mode)
    )
    writer.save()
    return int(obs.get.get("rows", 0))


def reconcile_report(spark: SparkSession, table: str, mode: str, written: int, before: int, after: int) -> DataFrame:
    """One report row; ``status`` is 'ok' when the target gained exactly the rows written."""
    added = after - before
    status = "ok" if added == written else f"mismatch: wrote {written}, target gained {added}"
    return local_table(
        spark,
        [(table, mode, written, before, after, status)],
        "table_name string, mode string, rows_written bigint, rows_before bigint, rows_after bigint, status string",
    )


def publish_replace(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                    batchsize: int = 10_000, num_partitions: int = MAX_CONNECTIONS) -> DataFrame:
    """Drop, recreate and bulk-load ``table``; returns the reconciliation row."""
    spark = df.sparkSession
    written = _write(df, url, table, "overwrite", properties, batchsize, num_partitions)
    after = count_rows(spark, url, table, properties)
    return reconcile_report(spark, table, "replace", written, 0, after)


def publish_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                   batchsize: int = 10_000, num_partitions: int = MAX_CONNECTIONS) -> DataFrame:
    """Append to an existing ``table``; fails when it does not exist."""
    spark = df.sparkSession
    if not table_exists(spark, url, table, properties):
        raise PublishError(f"append target {table!r} does not exist; publish it with replace first")
    before = count_rows(spark, url, table, properties)
    written = _write(df, url, table, "append", properties, batchsize, num_partitions)
    after = count_rows(spark, url, table, properties)
    return reconcile_report(spark, table, "append", written, before, after)


def publish_tables(tables: dict[str, DataFrame], url: str, names: list[str] | None = None,
                   mode: str = "replace", properties: dict[str, str] | None = None,
                   replace_empty: bool = False) -> DataFrame:
    """Publish all pipeline tables or the named subset; one report row per table plus a total.

    Unknown names are rejected before anything is written.  Empty tables are
    skipped (and reported) unless ``replace_empty`` is set.
    """
    wanted = list(names) if names else [n for n in PUBLISHABLE if n in tables]
    unknown = [n for n in wanted if n not in PUBLISHABLE or n not in tables]
    if unknown:
        raise PublishError(f"unknown tables: {', '.join(unknown)}; known: {', '.join(PUBLISHABLE)}")
    spark = next(iter(tables.values())).sparkSession
    reports = []
    for name in wanted:
        df = tables[name]
        if df.isEmpty() and not replace_empty:
            reports.append(reconcile_report(spark, name, "skipped (empty)", 0, 0, 0))
            continue
        fn = publish_replace if mode == "replace" else publish_append
        reports.append(fn(df, url, name, properties))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    total = out.agg(F.sum("rows_written").alias("rows_written")).select(
        F.lit("total").alias("table_name"), F.lit(mode).alias("mode"), "rows_written",
        F.lit(None).cast("long").alias("rows_before"), F.lit(None).cast("long").alias("rows_after"),
        F.lit("").alias("status"),
    )
    return out.unionByName(total)


def _type_mapping_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name, (row_number() OVER ())::INTEGER AS position,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'VARCHAR' THEN 'string'
            WHEN 'VARCHAR[]' THEN 'array<string>' ELSE lower(column_type) END AS source_type,
       CASE WHEN column_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT') THEN 'BIGINT'
            WHEN column_type IN ('DOUBLE', 'FLOAT') THEN 'DOUBLE PRECISION'
            WHEN column_type LIKE 'TIMESTAMP%' THEN 'TIMESTAMP'
            WHEN column_type = 'BLOB' THEN 'BYTEA' ELSE 'TEXT' END AS db_type
FROM (DESCRIBE {table})"""


# Reference SQL (DuckDB dialect) over the three tables the mapping describes.
DB_TYPE_MAPPING_SQL = " UNION ALL ".join(
    _type_mapping_sql(t) for t in ("traffic_log", "detector_verdicts", "detector_runs")
)
