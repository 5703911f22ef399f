"""Gapless positions and exact-size samples without funnelling rows through one task.

``positions`` numbers rows 1, 2, 3, ... within each group in a given order.  A
window ``row_number()`` would send each group to a single task, and a group may
hold a large share of all rows.  Instead the rows are range-partitioned on
(group, order) keys, so a hot group spreads over many partitions, numbered
locally inside each partition, and shifted by the sizes of the same group in
earlier partitions.  That offset table has at most one row per (partition, group)
pair.  The ranged rows are checkpointed first, so the counting pass and the
numbering pass see identical partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowvigil.session import ensure_checkpoint_dir, keep

_LOCAL_BITS = 33


def positions(
    df: DataFrame,
    order_cols: list[str],
    out_col: str,
    group_cols: list[str] | tuple = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row within its group, by ``order_cols`` ascending.

    The (group, order) keys must be unique, which makes the numbering deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    group_cols = list(group_cols)
    keys = group_cols + list(order_cols)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS).alias("_pid")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    tagged = ranged.select("*", pid, local.alias("_local"))
    counts = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    return (
        tagged.join(offsets.select("_pid", *group_cols, "_offset", "_first"), ["_pid", *group_cols])
        .withColumn(out_col, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("long"))
        .drop("_mid", "_pid", "_local", "_offset", "_first")
    )


def sequence_numbers(
    df: DataFrame,
    name_col: str,
    seq_col: str,
    out_col: str,
    chunk: int = 100_000,
) -> DataFrame:
    """Gapless 1-based numbers in (name, seq) order, for rows unique on (name, integer seq).

    Rows are cut into chunks of ``chunk`` consecutive sequence values per name.  A
    small table of chunk sizes (one row per non-empty chunk) gives each chunk its
    offset; inside a chunk, rows are numbered by a window over at most ``chunk``
    rows.  Every step is deterministic, so nothing has to be materialised, and a
    name holding most of the rows is still spread over many tasks.
    """
    keyed = df.withColumn("_chunk", F.floor(F.col(seq_col) / F.lit(chunk)))
    sizes = keyed.groupBy(name_col, "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(name_col, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    inside = Window.partitionBy(name_col, "_chunk").orderBy(seq_col)
    return (
        keyed.withColumn("_local", F.row_number().over(inside))
        .join(offsets, [name_col, "_chunk"])
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_chunk", "_local", "_offset")
    )


def running_sums(df: DataFrame, columns: list[str], order_col: str, group_cols: list[str] | tuple = ()) -> DataFrame:
    """Add ``upto_<column>``: each column's sum over the group's rows up to and including the row.

    Rows are ordered by ``order_col``, which must be unique within a group.  They are
    range-partitioned and stored, summed within each partition and shifted by the
    sums of earlier partitions, so a group may hold any share of the rows.
    """
    group_cols = list(group_cols)
    keys = [*group_cols, order_col]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keep(df.repartitionByRange(parts, *keys).withColumn("_part", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        ranged.groupBy("_part", *group_cols)
        .agg(*[F.sum(c).alias(f"_sum_{c}") for c in columns])
        .select("_part", *group_cols, *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in columns])
    )
    within = Window.partitionBy("_part", *group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({f"upto_{c}": F.sum(c).over(within) for c in columns})
    return (
        local.join(shifts, ["_part", *group_cols])
        .withColumns({f"upto_{c}": F.col(f"upto_{c}") + F.col(f"_before_{c}") for c in columns})
        .drop("_part", *[f"_before_{c}" for c in columns])
    )


def uniform_hash(seed: int, id_col: str) -> F.Column:
    """A repeatable uniform number in [0, 1) from (seed, id)."""
    h = F.xxhash64(F.lit(int(seed)), F.col(id_col))
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def seeded_sample(df: DataFrame, k: int, seed: int, id_col: str = "row_id", n: int | None = None) -> DataFrame:
    """Exactly min(k, n) rows, uniform without replacement, the same for any partitioning.

    Each row gets u = hash(seed, id); the sample is the k rows with the smallest u
    (ties by id).  Rows are first filtered to u below a bound sized for slightly more
    than k survivors, so only about k rows reach the final ordering; if fewer than
    k survive, the bound is raised.  ``id_col`` must be unique.
    """
    n = df.count() if n is None else n
    if n <= k:
        return df
    keyed = df.withColumn("_u", uniform_hash(seed, id_col))
    p = min(1.0, (k + 6.0 * math.sqrt(k) + 32.0) / n)
    while True:
        cand = keyed.filter(F.col("_u") < F.lit(p)) if p < 1.0 else keyed
        if p >= 1.0 or cand.count() >= k:
            break
        p = min(1.0, 2.0 * p)
    return cand.orderBy("_u", id_col).limit(k).drop("_u")
