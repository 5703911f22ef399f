"""Shared storage locations taken from the Spark session.

Stored tables and lineage cuts live under the shared folder the cluster names
in ``spark.checkpoint.dir``.  On a local master with no such setting a fresh
folder under the system temporary directory is used instead; on a cluster the
setting is required, because a machine-local folder is not visible to every
executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "flowvigil.store.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables."""
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if conf:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="flowvigil-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable target."""
    shared_dir(spark)


def store_root(spark: SparkSession) -> str:
    """Root folder of the table store: ``flowvigil.store.dir`` or a folder in the shared dir."""
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return f"{shared_dir(spark)}/flowvigil-store"


def new_run_dir(spark: SparkSession, name: str = "run") -> str:
    """A fresh folder name for one job run, so concurrent runs never share files.

    Spark creates the folder with the first table written into it.
    """
    return f"{store_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back.

    Later steps read only the columns they need, and a lost executor costs no
    earlier work.
    """
    path = f"{shared_dir(df.sparkSession)}/kept/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
