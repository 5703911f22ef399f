"""A small table store on Parquet folders, plus input tables and CSV export.

Each stored table is a folder of immutable versions.  Replacing a table writes a
new version next to the old one and readers always take the newest complete
version, so a job may overwrite the very table it reads without destroying it,
and a failed write leaves the previous contents in place.  Appending adds files
to the newest version.  Paths go through Hadoop's FileSystem API, so the store
works on any file system Spark can write to.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowvigil.functions.local import local_table

# Which stage writes which stored table, for error messages.
PRODUCERS = {
    "traffic_log": "ingest",
    "raw_traffic": "ingest",
    "loaded_traffic": "ingest",
    "ip_window_aggregates": "feature",
    "heavy_hitters": "feature",
    "processed_traffic": "feature",
    "alerts": "detection",
}


class MissingTableError(RuntimeError):
    """A stage asked for a table whose producing stage has not run."""


class MissingInputError(FileNotFoundError):
    """An input path does not exist."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from a folder of Parquet tables, failing clearly if absent."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if not path_exists(spark, path):
        raise MissingInputError(f"input table {name!r} not found at {path}")
    return spark.read.parquet(path)


class TableStore:
    """Named, versioned Parquet tables under one root folder.

    ``sources`` maps names to existing Parquet paths that serve as a table's
    first version (for example the loaded traffic handed in by an upstream
    system).  Replacing such a table stores a new version in the store; the
    source path itself is never written.
    """

    def __init__(self, spark: SparkSession, root: str, sources: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sources = dict(sources or {})

    # -- locations -----------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        base = self.table_dir(name)
        done = []
        for v in list_dirs(self.spark, base):
            if v.startswith("v") and path_exists(self.spark, f"{base}/{v}/_SUCCESS"):
                done.append(v)
        return done

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        if versions:
            return f"{self.table_dir(name)}/{versions[-1]}"
        if name in self.sources and path_exists(self.spark, self.sources[name]):
            return self.sources[name]
        return None

    def versions(self, name: str) -> list[str]:
        """Paths of every readable version of ``name``, oldest first."""
        stored = [f"{self.table_dir(name)}/{v}" for v in self._versions(name)]
        src = [self.sources[name]] if name in self.sources and path_exists(self.spark, self.sources[name]) else []
        return src + stored

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def _new_version_path(self, name: str) -> str:
        return f"{self.table_dir(name)}/v{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"

    # -- reads ---------------------------------------------------------------------
    def scan(self, name: str) -> DataFrame:
        """Load a stored table; fail naming the table and its producing stage when absent."""
        path = self.current_path(name)
        if path is None:
            producer = PRODUCERS.get(name)
            hint = f"; run the {producer} stage first" if producer else ""
            raise MissingTableError(f"table {name!r} does not exist in {self.root}{hint}")
        return self.spark.read.parquet(path)

    # -- writes --------------------------------------------------------------------
    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as the new contents and schema of ``name``; returns the stored table.

        The new version becomes visible only once its write has committed.
        """
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._new_version_path(name))
        return self.scan(name)

    def replace_observed(self, df: DataFrame, name: str, **metrics) -> tuple[DataFrame, dict]:
        """Like :meth:`replace`, also computing aggregate ``metrics`` over the rows written.

        The metrics are gathered by the write job itself (``DataFrame.observe``), so
        they cost no extra pass over the data.
        """
        obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
        exprs = [e.alias(k) for k, e in metrics.items()] or [F.count(F.lit(1)).alias("rows")]
        stored = self.replace(df.observe(obs, *exprs), name)
        return stored, dict(obs.get)

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows to ``name``, creating the table on first append.

        Appends must keep the table's schema.
        """
        path = self.current_path(name)
        if path is not None and name in self.sources and path == self.sources[name]:
            raise ValueError(f"{name!r} is an input table; replace it before appending")
        if path is None:
            df.write.mode("errorifexists").parquet(self._new_version_path(name))
        else:
            df.write.mode("append").parquet(path)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type, column count and row count."""
    spark = df.sparkSession
    fields = df.schema.fields
    cols = local_table(
        spark,
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string",
    )
    n = df.agg(F.count(F.lit(1)).alias("row_count")).first()["row_count"]
    return cols.select(
        "position",
        "column_name",
        "data_type",
        F.lit(len(fields)).cast("int").alias("column_count"),
        F.lit(n).cast("long").alias("row_count"),
    )


def csv_export(df: DataFrame, path: str, table_name: str) -> DataFrame:
    """Write ``df`` as a CSV folder and report the rows written, counted during the write.

    Header line, schema column order, nulls as empty fields, quotes only where needed
    (RFC 4180 doubling), times as ``yyyy-MM-dd HH:mm:ss``.
    """
    obs = Observation(f"csv_export_{uuid.uuid4().hex[:8]}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        counted.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    rows = int(obs.get.get("rows", 0))
    return local_table(df.sparkSession, [(table_name, rows)], "table_name string, rows_written bigint")


# Reference SQL (DuckDB dialect) over the loaded table `traffic_log`.
TABLE_SCAN_SQL = "SELECT * FROM traffic_log"

CSV_EXPORT_SQL = "SELECT 'traffic_log' AS table_name, count(*)::BIGINT AS rows_written FROM traffic_log"

# DuckDB type names and the Spark SQL names they correspond to.
_SPARK_TYPE_SQL = (
    "CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>' "
    "ELSE lower(column_type) END"
)

TABLE_PROFILE_SQL = f"""
WITH d AS (SELECT (row_number() OVER ())::INTEGER AS position, column_name, {_SPARK_TYPE_SQL} AS data_type
           FROM (DESCRIBE traffic_log))
SELECT position, column_name, data_type, (SELECT count(*) FROM d)::INTEGER AS column_count,
       (SELECT count(*) FROM traffic_log)::BIGINT AS row_count
FROM d
"""
