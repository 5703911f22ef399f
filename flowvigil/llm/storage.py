"""Moving rows: intermediate tables in the shared folder, and batches through Python."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from flowvigil.functions.shipping import ship_package
from flowvigil.session import shared_dir

BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000}


def stored(df: DataFrame, name: str, shuffled_much: bool = False) -> DataFrame:
    """Write ``df`` as Parquet into a folder of its own and read it back.

    This cuts the lineage: an executor lost later costs no earlier work.  Spark
    deletes shuffle files once the driver's garbage collector has found them
    unused, which a large heap puts off for long.  With ``shuffled_much`` it is asked
    to run at once, so that later steps don't need disk on top of these files.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    if shuffled_much:
        # Spark's listeners hold on to the query that ended last: let a tiny one follow and wait for them
        spark.range(1).count()
        time.sleep(1)
        spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` for rows with large texts.

    This package's code is sent to the executors first.  Batches are limited to a
    few megabytes, in this session from here on, and each task gives its memory back.
    """
    spark = df.sparkSession
    ship_package(spark)
    for name, most in BATCH_LIMITS.items():
        if not 0 < int(spark.conf.get(name)) <= most:
            spark.conf.set(name, str(most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
