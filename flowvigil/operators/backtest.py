"""How the detector would have done live: refitted each week on everything before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowvigil.functions.columns import packet_size, ratio_or_zero
from flowvigil.functions.local import local_table
from flowvigil.operators import iforest
from flowvigil.schema import CONTAMINATION, MAX_SAMPLES, MODEL_FEATURES, N_TREES, SEED
from flowvigil.session import keep

COUNTS = ["scored_rows", "labelled_rows", "anomalies", "flagged", "true_positives", "false_positives"]
SCHEMA = "week_start timestamp_ntz, training_rows bigint, " + ", ".join(f"{c} bigint" for c in COUNTS)


def _week(column: str) -> F.Column:
    """Monday 00:00 of a time's week."""
    day = F.to_date(column)
    return F.date_sub(day, F.weekday(day)).cast("timestamp_ntz")


def walk_forward(flows: DataFrame, time_col: str = "capture_ts") -> DataFrame:
    """One row for each week with earlier flows: how the forest fitted on those judged the week.

    ``flows`` are clean, with a unique ``row_id``.  The forest and its cutoff learn
    from all flows before the week and never from labels, so neither later weeks nor
    labels change what is flagged.  Labels only tell which flags were right.  The
    number of fits is the number of weeks.
    """
    spark = flows.sparkSession
    rows = keep(
        flows.where(F.col(time_col).isNotNull()).select(
            "row_id", packet_size().alias("PacketSize"), "Duration", "IsAnomaly", _week(time_col).alias("week_start")
        ),
        "weekly-flows",
    )
    weeks = rows.groupBy("week_start").count().orderBy("week_start").collect()
    report, earlier = [], 0
    flag, label = F.col("raw_score") < F.col("cutoff"), F.col("IsAnomaly")
    for week in weeks:
        if earlier:
            before = rows.where(F.col("week_start") < F.lit(week.week_start))
            model, cutoff = iforest.fit_with_cutoff(before, MODEL_FEATURES, N_TREES, MAX_SAMPLES, SEED, CONTAMINATION)
            own = rows.where(F.col("week_start") == F.lit(week.week_start))
            counts = model.score(own).withColumn("cutoff", F.lit(cutoff)).agg(
                F.count(F.lit(1)),
                F.count(label),
                F.count_if(label == 1),
                F.count_if(flag),
                F.count_if(flag & (label == 1)),
                F.count_if(flag & (label != 1)),
            )
            report.append((week.week_start, earlier, *counts.first()))
        earlier += week["count"]
    flagged = F.col("true_positives") + F.col("false_positives")
    return local_table(spark, report, SCHEMA).select(
        "*",
        ratio_or_zero(F.col("true_positives"), flagged).alias("precision"),
        ratio_or_zero(F.col("true_positives"), F.col("anomalies")).alias("recall"),
    )
