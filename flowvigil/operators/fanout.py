"""How many destinations each source reaches, from small daily summaries.

A source bin's destinations of one day are kept as a sketch of at most some ten
kilobytes.  Sketches of several days merge into one that counts a destination
seen on many days once, so any span of days is answered without the flows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowvigil.functions.columns import source_bin

# 2^14 registers: a standard error of 0.8 %
SKETCH_BITS = 14


def daily_destinations(flows: DataFrame, time_col: str = "capture_ts") -> DataFrame:
    """One summary for each source bin and day: ``source_ip_bin, day, destinations``.

    Destinations are compared exactly; 0.0 and -0.0 are one.  Repeated flows change
    nothing.
    """
    destination = F.xxhash64(F.when(F.col("DestinationIP") == 0.0, F.lit(0.0)).otherwise(F.col("DestinationIP")))
    return flows.groupBy(source_bin("SourceIP").alias("source_ip_bin"), F.to_date(time_col).alias("day")).agg(
        F.hll_sketch_agg(destination, SKETCH_BITS).alias("destinations")
    )


def merge_days(summaries: DataFrame) -> DataFrame:
    """One summary for each source bin and day from several, such as those of later deliveries."""
    return summaries.groupBy("source_ip_bin", "day").agg(F.hll_union_agg("destinations").alias("destinations"))


def destinations_over(summaries: DataFrame, days: int) -> DataFrame:
    """Distinct destinations of each source bin over the ``days`` days that end with each of its days."""
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spans = summaries.select("source_ip_bin", "day", "destinations", later.alias("later")).select(
        "source_ip_bin", F.date_add("day", F.col("later")).alias("day"), "destinations", (F.col("later") == 0).alias("own")
    )
    return (
        spans.groupBy("source_ip_bin", "day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("destinations")).alias("destinations"), F.max("own").alias("own"))
        .where("own")
        .drop("own")
    )


def source_fanout(summaries: DataFrame) -> DataFrame:
    """Distinct destinations of each source bin on each of its days, and in the week up to it."""
    day = summaries.select("source_ip_bin", "day", F.hll_sketch_estimate("destinations").alias("destinations_day"))
    week = destinations_over(summaries, 7).withColumnRenamed("destinations", "destinations_week")
    return day.join(week, ["source_ip_bin", "day"])
