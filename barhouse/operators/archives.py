"""Parse, validate and clean raw CSV archive lines into bars.

Each series has one archive, given as rows of (series, line_no, line); its first line is its
header. Headers differ between files, so fields are mapped by name for each file. The steps are:

    read_headers -> parse_lines -> get_valid_rows -> clean_rows
                                -> get_invalid_lines
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.prices import percent
from barhouse.functions.times import epoch_to_ts
from barhouse.operators.frames import with_column_no_pushdown
from barhouse.operators.lookup import Lookup
from barhouse.operators.ordering import Ordering, order_by_line
from barhouse.schemas import ARCHIVE_ROW, BAR_FIELDS, MEASURES

# Mapping from archive header names to bar columns, and the legacy name of the volume column.
HEADER_NAMES = {
    "Timestamp": "ts",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
    "Weighted_Price": "weighted_price",
}
OLD_VOLUME_NAME = "Volume_(BTC)"

MISSING_MARKERS = ["", "NaN", "nan", "NA", "N/A", "NULL", "null", "None"]
NUMBER = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]{1,2})?+"
# Larger values are assumed to be epoch milliseconds and rejected as out of range.
LATEST_EPOCH_SECOND = 9_000_000_000

# Number of latest rows to take from each archive in a regular load.
BATCH_ROWS = 100_000

_FIELD = f"(?>(?:{NUMBER}|{'|'.join(MISSING_MARKERS)})(?![^,]))"
_WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# Spark's cast treats 0e99 as an overflow, so strip the exponent from zeros first.
_ZERO_WITH_EXPONENT = r"(?<![^,])-?0++(?:\.0++)?[eE][-+]?[0-9]{1,2}(?![^,])"


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return each archive's ``header``, its ``header_line_no`` and the number of ``data_lines`` after it."""
    return lines.groupBy("series").agg(
        F.min("line_no").alias("header_line_no"),
        F.min_by("line", "line_no").alias("header"),
        (F.count("*") - 1).alias("data_lines"),
    )


def normalize_header_names(header_col: str) -> Column:
    """Split a header line into column names, replacing the legacy volume name."""
    return F.transform(
        F.split(header_col, ","),
        lambda name: F.when(name == OLD_VOLUME_NAME, "Volume").otherwise(name),
    )


def is_header(line_col: str) -> Column:
    """Check whether a line is a header: it has no numeric fields and is not made up entirely of null markers."""
    return ~F.col(line_col).rlike(f"(?<![^,]){NUMBER}(?![^,])") & ~F.col(
        line_col
    ).rlike(_WELL_FORMED)


def validate_headers(headers: DataFrame) -> DataFrame:
    """Validate each header against the bar schema. Only files whose ``verdict`` is 'sound' are loaded.

    A valid header has a timestamp column and no unknown or duplicate column names.
    """
    raw_names = F.split("header", ",")
    names = F.col("names")
    unknown_names = F.filter(names, lambda name: ~name.isin(*HEADER_NAMES))
    status = (
        F.when(F.size(unknown_names) > 0, "unknown_column")
        .when(F.size(F.array_distinct(names)) < F.size(names), "repeated_column")
        .when(~F.array_contains(names, "Timestamp"), "no_timestamp")
        .otherwise("sound")
    )
    return headers.withColumn("names", normalize_header_names("header")).withColumns(
        {
            "verdict": status,
            "uses_old_name": F.array_contains(raw_names, OLD_VOLUME_NAME),
            "unknown_columns": F.array_join(unknown_names, ","),
            "absent_columns": F.array_join(
                F.array_except(F.lit(list(HEADER_NAMES)), names), ","
            ),
        }
    )


def read_headers(lines: DataFrame) -> Lookup:
    """Build a lookup of validated headers with their ``width`` and each bar column's index (-1 if missing).

    The lookup also records the total number of ``lines`` and the line count of the ``longest`` archive.
    """
    index_exprs = (
        f"int(array_position(names, '{name}')) - 1 AS {column}_index"
        for name, column in HEADER_NAMES.items()
    )
    headers = validate_headers(get_first_lines(lines)).selectExpr(
        "* EXCEPT (names)", "size(names) AS width", *index_exprs
    )
    return Lookup(
        headers,
        lines=F.expr("sum(data_lines + 1)"),
        longest=F.expr("max(data_lines + 1)"),
    )


def parse_lines(lines: DataFrame, headers: Lookup | None = None) -> DataFrame:
    """Parse non-empty data lines from files with valid headers. Invalid lines keep their ``line`` and ``header`` text.

    Pass ``headers`` to reuse a result from ``read_headers``. A single regex validates the whole
    line; only the few invalid lines are later checked field by field to find the reason.
    """
    headers = headers or read_headers(lines)
    fields = F.when(F.col("line").rlike(_WELL_FORMED), _fields())
    text_cols = {column: f"{column}_text" for column in BAR_FIELDS}
    typed_df = (
        headers.join(lines.filter("line != ''"))
        .filter("verdict = 'sound' AND line_no > header_line_no")
        .withColumn("fields", fields)
        .selectExpr(
            "*",
            *(
                f"get(fields, {column}_index) AS {text_col}"
                for column, text_col in text_cols.items()
            ),
        )
        .selectExpr(
            "*",
            *(
                f"if({_is_number(text_col)}, {_decimal_cast_sql(text_col, c)}, NULL) AS {c}"
                for c, text_col in text_cols.items()
            ),
        )
    )
    out_of_range_sql = " OR ".join(
        f"({column} IS NULL AND {_is_number(text_col)})"
        for column, text_col in text_cols.items()
    )
    flagged_df = with_column_no_pushdown(
        typed_df,
        "bad",
        F.expr(f"fields IS NULL OR size(fields) > width OR {out_of_range_sql}"),
    )
    return flagged_df.withColumn("ts", epoch_to_ts(F.col("ts"))).selectExpr(
        *ARCHIVE_ROW,
        "width",
        "if(bad, line, NULL) AS line",
        "if(bad, header, NULL) AS header",
    )


def _fields() -> Column:
    has_exponent = F.expr("contains(line, 'e') OR contains(line, 'E')")
    normalized_line = F.regexp_replace("line", _ZERO_WITH_EXPONENT, "0")
    return F.split(F.when(has_exponent, normalized_line).otherwise(F.col("line")), ",")


def _is_number(text_col: str) -> str:
    """Return SQL that checks whether a well-formed field is a number (leading minus or digit) rather than a null marker."""
    return f"{text_col} > '-' AND {text_col} < ':'"


def _decimal_cast_sql(text_col: str, column: str) -> str:
    """Return SQL that casts to the column's scale, rounding half away from zero. Out-of-range values become null."""
    if column in MEASURES:
        return f"try_cast({text_col} AS {MEASURES[column]})"
    seconds = f"try_cast({text_col} AS decimal(16,6))"
    return f"if({seconds} BETWEEN 0 AND {LATEST_EPOCH_SECOND}, {seconds}, NULL)"


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return valid lines as bars, which may contain nulls. ``width`` is the source file's column count."""
    return parsed_df.filter("line IS NULL").select(*ARCHIVE_ROW, "width")


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines with a reason. They are quarantined so forward fill cannot turn them into plausible bars.

    The reason comes from the leftmost invalid field, unless the line has too many fields.
    """
    columns = {**HEADER_NAMES, OLD_VOLUME_NAME: "volume"}
    range_checks = " ".join(
        f"WHEN '{name}' THEN {_decimal_cast_sql('text', column)} IS NULL"
        for name, column in columns.items()
    )
    reason_sql = rf"""CASE WHEN NOT text RLIKE r'\A{_FIELD}\z' THEN 'not_a_number'
                            WHEN {_is_number("text")} AND CASE name {range_checks} END THEN 'out_of_range' END"""
    field_results = F.expr(
        f"zip_with(fields, names, (text, name) -> struct({reason_sql} AS reason, name))"
    )
    first_error = F.get(
        F.filter(field_results, lambda result: result["reason"].isNotNull()), 0
    )
    return (
        parsed_df.filter("line IS NOT NULL")
        .withColumns({"fields": _fields(), "names": F.split("header", ",")})
        .withColumn("fault", F.when(F.size("fields") <= F.size("names"), first_error))
        .selectExpr(
            "series",
            "line_no",
            "coalesce(fault.reason, 'too_many_fields') AS reason",
            "fault.name AS column_name",
            "line",
        )
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column present in their source file."""
    return df.filter(
        " + ".join(f"int({column} IS NOT NULL)" for column in BAR_FIELDS) + " = width"
    )


def clean_rows(
    df: DataFrame, tail_rows: int | None = None, ordering: Ordering | None = None
) -> DataFrame:
    """Forward-fill all bar fields, including timestamp and volume, in file order, then drop incomplete rows.

    With ``tail_rows``, keep only that many rows from the end of each archive. After the fill, incomplete rows
    can only occur at the start of a file, so the result is the same whether they are dropped before or after.

    Unless ``df`` is materialized, pass the ``ordering`` of its raw lines, which is computed without parsing.
    """
    ordering = ordering or order_by_line(df)
    if tail_rows is None:
        return drop_incomplete(ordering.forward_fill(df, BAR_FIELDS))
    return drop_incomplete(ordering.tail(df, tail_rows, fill=BAR_FIELDS))


def row_counts(df: DataFrame) -> DataFrame:
    """Count each archive's rows before and after cleaning, without running the forward fill.

    Cleaning keeps all rows from the first line by which every column has had a non-null value.
    """
    first_non_null_lines = F.array_compact(
        F.array(*(F.expr(f"min(if({c} IS NULL, NULL, line_no))") for c in BAR_FIELDS))
    )
    complete_from = F.when(
        F.size(first_non_null_lines) == F.max("width"),
        F.array_max(first_non_null_lines),
    )
    start_lines = Lookup(df.groupBy("series").agg(complete_from.alias("complete_from")))
    return (
        start_lines.join(df.select("series", "line_no"))
        .groupBy("series")
        .agg(
            F.count("*").alias("archive_rows"),
            F.expr("count_if(line_no >= complete_from) AS cleaned_rows"),
        )
    )


def build_load_manifest(
    headers: DataFrame, counts: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Join each archive's line count with its ``row_counts`` and the ``time_bounds`` of its batch."""
    count_cols = ["data_lines", "archive_rows", "cleaned_rows", "batch_rows"]
    return (
        headers.join(counts, "series", "left")
        .join(ranges, "series", "left")
        .select("series", *count_cols, "range_start", "range_end")
        .fillna(0, count_cols)
    )


def volume_inflation(df: DataFrame, ordering: Ordering | None = None) -> DataFrame:
    """Compare each day's reported volume with the volume added by forward fill."""
    cleaned_df = clean_rows(
        df.withColumn("reported", F.isnotnull("volume")), ordering=ordering
    )
    reported_volume = F.expr("if(reported, volume, NULL)")
    filled_volume = F.expr("if(reported, NULL, volume)")
    daily_df = cleaned_df.groupBy("series", F.to_date("ts").alias("trade_date")).agg(
        F.count("*").alias("bars"),
        F.count(filled_volume).alias("filled_bars"),
        F.coalesce(F.sum(reported_volume), F.lit(0)).alias("reported_volume"),
        F.coalesce(F.sum(filled_volume), F.lit(0)).alias("copied_volume"),
    )
    return daily_df.withColumn(
        "inflation_pct",
        percent(F.col("copied_volume").cast("double"), F.col("reported_volume")),
    )
