"""Read and write CSV archives as (series, line_no, line) rows for ``operators.archives``.

Two formats are supported. *Plain* archives are ordinary CSV files, one per series. *Bundles* are
CSV files in which each record holds a line with its series and line number. A bundle can mix any
number of archives in any order, which suits streaming and avoids the small files problem.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barhouse.operators.archives import is_header, normalize_header_names
from barhouse.operators.frames import SchemaError
from barhouse.operators.lookup import Lookup
from barhouse.operators.ordering import cumulative_window
from barhouse.schemas import ARCHIVE_LINE, to_ddl
from barhouse.scratch import spill
from barhouse.sources.folders import FileInfo, Folder

SKIPPED_FILE_COLUMNS = ["series", "verdict", "header", "file"]

_CSV_SUFFIX_PATTERN = r"\.csv(\.gz|\.bz2)?$"
# Exported series names are hex-encoded and split into nested folders short enough for any file system.
_DIGITS_PER_FOLDER = 200
# Exported files are assembled from parts that each span this many line numbers.
_LINE_NUMBERS_PER_PART = 4096
# Estimated cost of opening a file, as the equivalent number of bytes read.
_OPEN_COST_BYTES = 64 * 1024
_LISTING_TASKS_PER_CORE = 4
# Identify a line's input split by task and hash, because the file path is longer than most lines.
_SPLIT_KEY = ["task", "split_hash"]
_BUNDLE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


class Archives(NamedTuple):
    """Archive ``lines``, plus one row with ``SKIPPED_FILE_COLUMNS`` per skipped file."""

    lines: DataFrame
    skipped: DataFrame | None = None


def series_of(file: FileInfo) -> str:
    """Derive the series name from the file name, e.g. 'coin' for ``coin.csv``."""
    return re.sub(_CSV_SUFFIX_PATTERN, "", file.name.rpartition("/")[2])


def scan_archives(
    folder: Folder, files: Sequence[FileInfo], series_expr: Column | None = None
) -> Archives:
    """Read the given plain archives and number their lines from 1 in file order.

    Series are named as in ``series_of``. To override this, pass a literal or an expression on ``_metadata``
    as ``series_expr``. Files of the same series are concatenated in path order. If a later file has its own
    header, its fields are reordered to match the first file. Files with mismatched columns are skipped, as
    are empty files and hidden archives, which Spark's readers ignore.

    Large files are read in parallel splits. A line's number is its position within its split plus the
    line counts of the preceding splits. Spark may split the files differently on a second read, so
    the input is read only once.
    """
    if series_expr is None:
        file_name = F.url_decode(
            F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        )
        series_expr = F.regexp_replace(file_name, _CSV_SUFFIX_PATTERN, "")
    split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    paths = folder.patterns(file for file in files if not file.hidden)
    with _tune_for_small_files(folder.spark):
        lines = spill(
            folder.spark.read.text(paths, recursiveFileLookup=True).select(
                series_expr.alias("series"),
                split.alias("split"),
                F.spark_partition_id().alias("task"),
                F.xxhash64(split).alias("split_hash"),
                F.monotonically_increasing_id().alias("place"),
                F.col("value").alias("line"),
            )
        )
    split_lookup = Lookup(
        _describe_splits(lines), _SPLIT_KEY, refused=F.count_if("refused")
    )
    fields = F.split("line", ",")
    reordered = F.transform(
        "sources", lambda index: F.coalesce(F.get(fields, index), F.lit(""))
    )
    line = (
        F.when(F.expr("sources IS NULL OR line = ''"), F.col("line"))
        .when(F.expr("place = header_place"), "")
        .otherwise(
            F.array_join(
                F.concat(
                    reordered, F.slice(fields, F.size("sources") + 1, F.size(fields))
                ),
                ",",
            )
        )
    )
    numbered_df = split_lookup.join(lines.drop("series", "split")).filter("NOT refused")
    numbered_df = numbered_df.select(
        "series", F.expr("place + shift AS line_no"), line.alias("line")
    )
    return Archives(numbered_df, _skipped_files(files, split_lookup))


def read_archives(
    spark: SparkSession, path: str, series_expr: Column | None = None
) -> DataFrame:
    """Read all archives in a folder with ``scan_archives``. Raise ``SchemaError`` if any file is skipped."""
    folder = Folder(spark, path)
    lines, skipped_df = scan_archives(folder, folder.files(), series_expr)
    if skipped_df is not None:
        raise SchemaError(
            f"Some archives cannot be read, such as {skipped_df.first().asDict()}"
        )
    return lines


def write_archives(lines: DataFrame, path: str) -> None:
    """Append one plain archive per series to a folder. ``exported_series`` recovers the series from the path.

    Line ranges are sorted and joined in parallel, so the task that writes a file only concatenates its parts.
    """
    hex_name = F.hex(F.col("series").cast("binary"))
    max_name_length = lines.agg(F.zeroifnull(F.max(F.length(hex_name)))).first()[0]
    path_cols = {
        f"name{start // _DIGITS_PER_FOLDER}": F.concat(
            F.lit("x"), F.substring(hex_name, start + 1, _DIGITS_PER_FOLDER)
        )
        for start in range(0, max(max_name_length, 1), _DIGITS_PER_FOLDER)
    }
    parts_df = lines.groupBy(
        "series", F.expr(f"line_no DIV {_LINE_NUMBERS_PER_PART} AS part")
    ).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n", ""
        ).alias("line")
    )
    # Readers strip a leading byte order mark (BOM), so write it twice if it is part of the header.
    is_first_part = (
        F.row_number().over(Window.partitionBy(*path_cols).orderBy("part")) == 1
    )
    line = F.concat(
        F.when(is_first_part & F.col("line").startswith("\ufeff"), "\ufeff").otherwise(
            ""
        ),
        "line",
    )
    sorted_df = (
        parts_df.withColumns(path_cols)
        .withColumn("line", line)
        .sortWithinPartitions(*path_cols, "part")
    )
    writer = (
        sorted_df.select(*path_cols, "line")
        .write.mode("append")
        .partitionBy(*path_cols)
    )
    writer.option("maxRecordsPerFile", 0).text(path)


def exported_series() -> Column:
    """Return an expression that decodes the series name from the path of a file written by ``write_archives``."""
    hex_chunks = F.regexp_extract_all(
        "_metadata.file_path", F.lit(r"/name\d+=x([0-9A-F]*)")
    )
    return F.unhex(F.array_join(hex_chunks, "")).cast("string")


def read_bundles(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read archive lines from a folder of bundles."""
    return _decode_bundle_records(
        spark.read.schema(to_ddl(ARCHIVE_LINE)).options(**_BUNDLE_OPTIONS).csv(path)
    )


def stream_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Stream archive lines from a folder of bundles."""
    return _decode_bundle_records(
        spark.readStream.schema(to_ddl(ARCHIVE_LINE))
        .options(**_BUNDLE_OPTIONS)
        .csv(path)
    )


def write_bundles(lines: DataFrame, path: str) -> None:
    """Append archive lines to a bundle folder. Series names are URL-encoded, as they may contain any character."""
    records_df = lines.select(F.url_encode("series").alias("series"), "line_no", "line")
    records_df.write.mode("append").options(**_BUNDLE_OPTIONS).csv(path)


@contextmanager
def _tune_for_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune file listing and input partitioning for many small files.

    By default, Spark starts a listing task per file and assumes a 4 MB open cost when packing files into tasks.
    """
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's line number offset (``shift``) and check its file header against the series header.

    For a later file with its own header, ``sources`` holds the field index for each of the series' columns.
    ``header`` and ``file`` are null unless the file is rejected for mismatched columns (``refused``).
    """
    by_series = Window.partitionBy("series").orderBy("split")
    by_file = Window.partitionBy("series", "split.file_path").orderBy("split")
    split_stats_df = lines.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("lines"), F.min("place").alias("place")
    )
    splits_df = Lookup(split_stats_df.drop(*_SPLIT_KEY), ["place"], unique=True).join(
        lines
    )
    splits_df = splits_df.withColumnsRenamed(
        {"place": "first_place", "line": "first_line"}
    ).select(
        *_SPLIT_KEY,
        "series",
        F.col("split.file_path").alias("file"),
        F.expr("if(split.file_block_start = 0, first_place, NULL) AS header_place"),
        (
            F.sum("lines").over(cumulative_window(by_series))
            - F.col("lines")
            + 1
            - F.col("first_place")
        ).alias("shift"),
        F.first("first_line").over(by_file).alias("header"),
        F.first("first_line").over(by_series).alias("series_header"),
        (F.first("split.file_path").over(by_series) != F.col("split.file_path")).alias(
            "is_later"
        ),
    )
    actual = normalize_header_names("header")
    expected = normalize_header_names("series_header")
    has_header = F.col("is_later") & is_header("header")
    indices = F.when(
        has_header,
        F.transform(
            expected, lambda name: F.array_position(actual, name).cast("int") - 1
        ),
    )
    is_rejected = has_header & (F.array_sort(actual) != F.array_sort(expected))
    splits_df = splits_df.withColumns(
        {"sources": indices, "refused": is_rejected}
    ).drop("series_header", "is_later")
    return splits_df.withColumns(
        {name: F.when(F.col("refused"), F.col(name)) for name in ("header", "file")}
    )


def _skipped_files(files: Sequence[FileInfo], split_lookup: Lookup) -> DataFrame | None:
    unread_files = [
        {
            "series": series_of(file),
            "verdict": "hidden_file" if file.hidden else "empty_file",
            "file": file.name,
        }
        for file in files
        if (
            re.search(_CSV_SUFFIX_PATTERN, file.name) if file.hidden else file.size == 0
        )
    ]
    if not unread_files and not split_lookup.figures["refused"]:
        return None
    mismatched_df = split_lookup.facts.filter("refused").selectExpr(
        "series", "'other_columns'", "header", "file"
    )
    unread_files = pa.Table.from_pylist(
        unread_files, pa.schema(dict.fromkeys(SKIPPED_FILE_COLUMNS, pa.string()))
    )
    return mismatched_df.sparkSession.createDataFrame(unread_files).union(mismatched_df)


def _decode_bundle_records(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "url_decode(coalesce(series, '')) AS series",
        "line_no",
        "coalesce(line, '') AS line",
    )
