"""Cleaning of loaded traffic: drop incomplete flows and invalid protocol codes.

Cleaning never renumbers: ids and synthetic times were assigned at load time,
so the gaps it leaves are part of the data.  Each function returns a new
DataFrame; the loaded table is never modified in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowvigil.functions.columns import (
    complete,
    has_null,
    is_clean,
    protocol_in_range,
    protocol_out_of_range,
)
from flowvigil.schema import PROTOCOL_BOUND, REQUIRED_COLUMNS


def drop_incomplete(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows whose required measures are all present; ports and labels may be null."""
    return df.filter(complete(required))


def drop_out_of_range(df: DataFrame, bound: float = PROTOCOL_BOUND) -> DataFrame:
    """Remove rows with abs(Protocol) strictly above the bound; null Protocol stays."""
    return df.filter(F.col("Protocol").isNull() | protocol_in_range(bound=bound))


def clean_flows(
    df: DataFrame, required: list[str] = REQUIRED_COLUMNS, bound: float = PROTOCOL_BOUND
) -> DataFrame:
    """Both cleaning rules in one filter, pushed down to the scan as range predicates."""
    return df.filter(is_clean(required, bound))


def audit_columns(required: list[str] = REQUIRED_COLUMNS, bound: float = PROTOCOL_BOUND) -> list:
    """The audit's aggregate expressions, usable in ``agg`` or ``observe``."""
    clean = is_clean(required, bound)
    return [
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(has_null(required)).alias("rows_with_nulls"),
        F.count_if(protocol_out_of_range(bound=bound)).alias("rows_out_of_range"),
        F.count_if(~clean).alias("rows_removed"),
        F.count_if(clean).alias("rows_remaining"),
    ]


def cleaning_audit(
    df: DataFrame, required: list[str] = REQUIRED_COLUMNS, bound: float = PROTOCOL_BOUND
) -> DataFrame:
    """One row of counts taken on the loaded rows in a single pass.

    Rows with a null and rows out of range may overlap; a row in both is removed once.
    """
    return df.agg(*audit_columns(required, bound))


# Reference SQL over the loaded table `traffic_log`, used to check the operators.
CLEAN_PREDICATE_SQL = (
    "SourceIP IS NOT NULL AND DestinationIP IS NOT NULL AND BytesSent IS NOT NULL "
    "AND BytesReceived IS NOT NULL AND PacketsSent IS NOT NULL AND PacketsReceived IS NOT NULL "
    "AND Duration IS NOT NULL AND Protocol IS NOT NULL AND abs(Protocol) <= 3.0"
)

DROP_INCOMPLETE_SQL = """
SELECT * FROM traffic_log
WHERE SourceIP IS NOT NULL AND DestinationIP IS NOT NULL AND BytesSent IS NOT NULL
  AND BytesReceived IS NOT NULL AND PacketsSent IS NOT NULL AND PacketsReceived IS NOT NULL
  AND Duration IS NOT NULL AND Protocol IS NOT NULL
"""

DROP_OUT_OF_RANGE_SQL = """
SELECT * FROM traffic_log WHERE Protocol IS NULL OR abs(Protocol) <= 3.0
"""

CLEAN_FLOWS_SQL = f"SELECT * FROM traffic_log WHERE {CLEAN_PREDICATE_SQL}"

CLEANING_AUDIT_SQL = f"""
SELECT count(*)::BIGINT AS rows_before,
       count_if(SourceIP IS NULL OR DestinationIP IS NULL OR BytesSent IS NULL
                OR BytesReceived IS NULL OR PacketsSent IS NULL OR PacketsReceived IS NULL
                OR Duration IS NULL OR Protocol IS NULL)::BIGINT AS rows_with_nulls,
       count_if(abs(Protocol) > 3.0)::BIGINT AS rows_out_of_range,
       count_if(NOT coalesce({CLEAN_PREDICATE_SQL}, false))::BIGINT AS rows_removed,
       count_if(coalesce({CLEAN_PREDICATE_SQL}, false))::BIGINT AS rows_remaining
FROM traffic_log
"""
