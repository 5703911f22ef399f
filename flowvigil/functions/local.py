"""Small tables built from literals inside the JVM.

``SparkSession.createDataFrame`` on a Python list scans a Python RDD, which needs
Python workers for every action on it.  Reports, per-run cutoffs and bracket
bounds are a handful of rows, so they are built here as literal structs instead:
the plan is a one-row range exploded by ``inline`` and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Above this many rows a table is built the ordinary way.
MAX_LITERAL_ROWS = 2_000


def _plain(value):
    return value.item() if hasattr(value, "item") else value


def _schema(spark: SparkSession, schema: str | T.StructType) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def local_table(spark: SparkSession, rows, schema: str | T.StructType) -> DataFrame:
    """A DataFrame holding ``rows`` (tuples in schema order) under ``schema``."""
    struct = _schema(spark, schema)
    rows = [tuple(_plain(v) for v in row) for row in rows]
    if len(rows) > MAX_LITERAL_ROWS:
        return spark.createDataFrame(rows, struct)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, struct.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def local_pandas(spark: SparkSession, pdf, columns: list[str], schema: str | T.StructType) -> DataFrame:
    """``local_table`` for the given columns of a small pandas frame."""
    return local_table(spark, list(pdf[columns].itertuples(index=False, name=None)), schema)
