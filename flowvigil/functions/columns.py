"""Column expressions used across stages.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowvigil.schema import (
    BIN_DECIMALS,
    CLOCK_ORIGIN,
    MEASURE_COLUMNS,
    PROTOCOL_BOUND,
    REQUIRED_COLUMNS,
    WINDOW_MINUTES,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means a missing measure; fold it to null so null checks see it."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def complete(required: list[str] = REQUIRED_COLUMNS) -> Column:
    """True when every required measure is present."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def has_null(required: list[str] = REQUIRED_COLUMNS) -> Column:
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return cond


def protocol_in_range(column: str = "Protocol", bound: float = PROTOCOL_BOUND) -> Column:
    """abs(Protocol) <= bound, written as a range so the Parquet scan can use it."""
    return F.col(column).between(-bound, bound)


def protocol_out_of_range(column: str = "Protocol", bound: float = PROTOCOL_BOUND) -> Column:
    """abs(Protocol) > bound; null Protocol is not out of range."""
    c = F.col(column)
    return (c < -bound) | (c > bound)


def is_clean(required: list[str] = REQUIRED_COLUMNS, bound: float = PROTOCOL_BOUND) -> Column:
    """The cleaning rule: all required measures present and the protocol code in range."""
    return complete(required) & protocol_in_range(bound=bound)


def packet_size(sent: str = "BytesSent", received: str = "BytesReceived") -> Column:
    """Total size of a flow; null when either side is null."""
    return F.col(sent) + F.col(received)


def source_bin(column: str | Column = "SourceIP", decimals: int = BIN_DECIMALS) -> Column:
    """Round the standardised source code half away from zero; zero is always +0.0.

    Spark rounds a double through its shortest decimal form, so 0.15 gives 0.2.
    """
    r = F.round(_col(column), decimals)
    return F.when(r == 0.0, F.lit(0.0)).otherwise(r)


def time_bucket(column: str | Column = "timestamp", minutes: int = WINDOW_MINUTES) -> Column:
    """Floor a TIMESTAMP_NTZ to the last `minutes` boundary of its hour.

    Built from the calendar fields, so it never passes through a session time zone
    and keeps rows with a null time (the bucket is then null).
    """
    ts = _col(column)
    if 60 % minutes != 0:
        raise ValueError("window width must divide an hour")
    return F.make_timestamp_ntz(
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts),
        F.minute(ts) - F.minute(ts) % minutes,
        F.lit(0),
    )


def synthetic_timestamp(row_id: str | Column = "row_id", origin=CLOCK_ORIGIN) -> Column:
    """The synthetic clock: origin plus (row_id - 1) seconds, no time zone."""
    start = F.lit(origin.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _col(row_id) - 1, start)


def measures_nan_to_null(df, columns: list[str] = MEASURE_COLUMNS):
    """Replace NaN by null in every measure column, keeping column order."""
    return df.select(*[nan_to_null(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, null when whole is zero."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, 0.0 on a zero denominator."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def buckets_since(column: str | Column, origin=CLOCK_ORIGIN, minutes: int = WINDOW_MINUTES) -> Column:
    """Whole ``minutes``-wide steps from ``origin`` to a TIMESTAMP_NTZ, computed without time zones."""
    start = F.lit(origin.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    gap = _col(column) - start
    total_minutes = (
        F.extract(F.lit("DAY"), gap).cast("long") * 1440
        + F.extract(F.lit("HOUR"), gap).cast("long") * 60
        + F.extract(F.lit("MINUTE"), gap).cast("long")
    )
    return F.floor(total_minutes / F.lit(minutes)).cast("long")
