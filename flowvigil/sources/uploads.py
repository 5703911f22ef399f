"""Uploaded CSV files, stored one text line per row, read by header name.

Uploads come from many tools: headers list the flow columns in any order, some
lack a column or add an unknown one, numbers come padded, quoted or in exponent
form, and missing values are spelled in many ways.  Each file's header (line 0)
is split once and joined to that file's lines, so every field binds by name.
Parsing uses only built-in string functions, so it runs inside generated code.

A file is accepted when every header name is a known flow column; a file with an
unknown column is rejected whole and reported with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowvigil.functions.columns import synthetic_timestamp
from flowvigil.operators.ordering import sequence_numbers
from flowvigil.schema import FLOW_COLUMNS, LABEL_COLUMN, MEASURE_COLUMNS, RAW_TRAFFIC_COLUMNS
from flowvigil.session import keep
from flowvigil.sources.tables import MissingInputError, path_exists

# A comma separates fields only when an even number of double quotes follows it.
FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# A finite decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files in a folder: ``file_name, line_no, line``, headers as line 0.

    Large files are read in splits by many tasks.  Lines are numbered from the
    place of their split in the file and their order within it, so the numbers do
    not depend on how files are split.  ``file_name`` is the file's path.
    """
    if not path_exists(spark, folder):
        raise MissingInputError(f"folder of CSV files not found: {folder}")
    split = ["file_name", "_block"]
    rows = keep(
        spark.read.option("recursiveFileLookup", "true")
        .text(folder, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_order"),
            F.col("value").alias("line"),
        ),
        "csv-lines",
    )
    sizes = rows.groupBy(*split).agg(F.count(F.lit(1)).alias("_size"), F.min("_order").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*split, "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return rows.join(offsets, split).select(
        "file_name", (F.col("_offset") + F.col("_order") - F.col("_first")).alias("line_no"), "line"
    )


def _expected() -> F.Column:
    return F.array(*[F.lit(c) for c in FLOW_COLUMNS])


def _text(line: F.Column) -> F.Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def _split(text: F.Column) -> F.Column:
    return F.split(text, FIELD_SPLIT, -1)


def _unquote(field: F.Column) -> F.Column:
    return F.regexp_replace(field, '^"(.*)"$', "$1")


def headers(lines: DataFrame) -> DataFrame:
    """Each file's header names, in header order."""
    return lines.filter(F.col("line_no") == 0).select(
        "file_name", F.transform(_split(_text(F.col("line"))), _unquote).alias("names")
    )


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: column count, missing and unknown names, order, and whether it is accepted."""
    names = F.col("names")
    expected = _expected()
    present_in_header_order = F.filter(names, lambda x: F.array_contains(expected, x))
    present_in_canonical_order = F.filter(expected, lambda x: F.array_contains(names, x))
    unknown = F.filter(names, lambda x: ~F.array_contains(expected, x))
    return headers(lines).select(
        "file_name",
        F.size(names).cast("int").alias("column_count"),
        F.filter(expected, lambda x: ~F.array_contains(names, x)).alias("missing_columns"),
        unknown.alias("unknown_columns"),
        (present_in_header_order != present_in_canonical_order).alias("reordered"),
        (F.size(unknown) == 0).alias("accepted"),
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header, with their text and a blank flag."""
    return (
        lines.filter(F.col("line_no") > 0)
        .withColumn("_text", _text(F.col("line")))
        .withColumn("_blank", F.trim(F.col("_text")) == "")
    )


def _bound_fields(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Non-blank data lines joined to the header ``names`` of their file, fields split.

    The header table has one row per file; Spark broadcasts it when it is small
    and otherwise shuffles both sides on the file name, splitting skewed files.
    """
    data = _data_lines(lines).filter(~F.col("_blank"))
    return data.join(names, "file_name").withColumn("_fields", _split(F.col("_text")))


def _bind(df: DataFrame, names: list[str], prefix: str = "") -> DataFrame:
    """Add the text of the field under each header name; null if absent, missing or empty.

    Done in two projections so each field is extracted once.
    """
    raw = {}
    for c in names:
        idx = F.array_position(F.col("names"), c)
        raw[f"_raw_{c}"] = _unquote(F.when(idx > 0, F.try_element_at(F.col("_fields"), idx.cast("int"))))
    df = df.withColumns(raw)
    return df.withColumns(
        {f"{prefix}{c}": F.when(F.col(f"_raw_{c}") != "", F.col(f"_raw_{c}")) for c in names}
    ).drop(*raw.keys())


def csv_scan(lines: DataFrame) -> DataFrame:
    """One text column per flow name for every non-blank data line of every file."""
    return _scan(lines, headers(lines))


def _scan(lines: DataFrame, names: DataFrame) -> DataFrame:
    return _bind(_bound_fields(lines, names), FLOW_COLUMNS).select("file_name", "line_no", *FLOW_COLUMNS)


def parse_numbers(df: DataFrame, columns: list[str], label: str | None = None) -> DataFrame:
    """Replace text columns by finite decimal numbers, or null when unreadable.

    A field is trimmed of spaces and enclosing quotes; what is left must be an
    optional sign, digits with an optional point, and an optional exponent.  The
    ``label`` column becomes INT when its number is whole (1.0 gives 1), else null.
    Each step is its own projection, so no sub-expression is evaluated twice.
    """
    df = df.withColumns({f"_t_{c}": F.trim(_unquote(F.trim(F.col(c)))) for c in columns})
    df = df.withColumns(
        {f"_v_{c}": F.when(F.col(f"_t_{c}").rlike(DECIMAL_NUMBER), F.col(f"_t_{c}").try_cast("double"))
         for c in columns}
    )
    df = df.withColumns(
        {c: F.when(F.abs(F.col(f"_v_{c}")) < F.lit(float("inf")), F.col(f"_v_{c}")) for c in columns}
    ).drop(*[f"_t_{c}" for c in columns], *[f"_v_{c}" for c in columns])
    if label is not None and label in columns:
        v = F.col(label)
        whole = (v == F.floor(v)) & (F.abs(v) <= F.lit(2147483647.0))
        df = df.withColumn(label, F.when(whole, v.cast("int")))
    return df


def conform_schema(scanned: DataFrame) -> DataFrame:
    """Typed flow columns from scanned text: doubles and an integer label."""
    typed = parse_numbers(scanned, FLOW_COLUMNS, label=LABEL_COLUMN)
    return typed.select(
        "file_name",
        "line_no",
        *[F.col(c).cast("double") for c in MEASURE_COLUMNS],
        F.col(LABEL_COLUMN).cast("int"),
    )


def line_audit(lines: DataFrame) -> DataFrame:
    """Per file: data lines, blank lines, short lines and unreadable expected fields."""
    # A line of spaces is not blank here: it is reported as a short line.
    data = (
        _data_lines(lines)
        .withColumn("_blank", F.col("_text") == "")
        .join(headers(lines), "file_name", "left")
        .withColumn("_fields", _split(F.col("_text")))
    )
    typed = parse_numbers(_bind(data, FLOW_COLUMNS, prefix="_f_"), [f"_f_{c}" for c in FLOW_COLUMNS],
                          label=f"_f_{LABEL_COLUMN}")
    flags = [
        F.when(~F.col("_blank") & F.array_contains(F.col("names"), c) & F.col(f"_f_{c}").isNull(), 1)
        .otherwise(0)
        .alias(f"_n{i}")
        for i, c in enumerate(FLOW_COLUMNS)
    ]
    short = (~F.col("_blank") & (F.size("_fields") < F.size("names"))).alias("_short")
    flagged = typed.select("file_name", "_blank", short, *flags)
    nulls = sum((F.col(f"_n{i}") for i in range(len(FLOW_COLUMNS))), F.lit(0))
    per_file = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("_blank")).alias("blank_lines"),
        F.count_if(F.col("_short")).alias("short_lines"),
        F.sum(nulls).cast("long").alias("null_fields"),
    )
    files = lines.select("file_name").distinct()
    return files.join(per_file, "file_name", "left").select(
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("data_lines", "blank_lines", "short_lines", "null_fields")],
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files refused at upload, with the reason."""
    return header_check(lines).filter(~F.col("accepted")).select(
        "file_name",
        F.concat(F.lit("unknown columns: "), F.array_join("unknown_columns", ", ")).alias("reason"),
    )


def ingest_uploads(lines: DataFrame) -> DataFrame:
    """Rows of accepted files as the numbered, time-stamped raw traffic table."""
    unknown = F.filter("names", lambda x: ~F.array_contains(_expected(), x))
    accepted = headers(lines).filter(F.size(unknown) == 0)
    # Stored once parsed, so that numbering does not parse the lines again.
    typed = keep(conform_schema(_scan(lines, accepted)), "parsed-uploads")
    numbered = sequence_numbers(typed, "file_name", "line_no", "row_id")
    return numbered.withColumn("timestamp", synthetic_timestamp("row_id")).select(*RAW_TRAFFIC_COLUMNS)
