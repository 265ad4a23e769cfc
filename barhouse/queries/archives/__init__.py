"""Queries that read, validate, clean and load the CSV archives."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.concurrency import run_concurrently
from barhouse.operators import archives
from barhouse.operators.ordering import Ordering
from barhouse.operators.reloads import time_bounds
from barhouse.plans import loading
from barhouse.queries.snapshot import RUN_TIME, Snapshot
from barhouse.schemas import ARCHIVE_ROW, BAR, BAR_FIELDS
from barhouse.scratch import materialize, create_scratch_folder
from barhouse.sources.archives import (
    exported_series,
    read_bundles,
    scan_archives,
    write_archives,
)
from barhouse.sources.folders import Folder
from barhouse.sources.warehouse import BRONZE, Warehouse


def archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each archive's latest cleaned rows, overwriting the time range they cover, and return bronze."""
    warehouse, landing_path = Snapshot(spark, folder).prepare([BRONZE], "archive_lines")
    loading.load_archives(warehouse, read_bundles(spark, landing_path), RUN_TIME)
    return warehouse.read(BRONZE).select(*BAR)


def archive_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the archive load from one plain CSV file per series, deriving row order from position in the file."""
    snapshot = Snapshot(spark, folder)
    archive_folder = Folder(spark, create_scratch_folder(spark, "archives"))
    warehouse, _ = run_concurrently(
        spark,
        lambda: snapshot.restore(BRONZE),
        lambda: write_archives(snapshot["archive_lines"], archive_folder.path),
    )
    lines, skipped = scan_archives(
        archive_folder, archive_folder.files(), exported_series()
    )
    loading.load_archives(warehouse, lines, RUN_TIME, skipped=skipped)
    return warehouse.read(BRONZE).select(*BAR)


def archive_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid CSV lines into typed bars without filling nulls, and quarantine the rest."""
    lines = read_bundles(spark, Snapshot(spark, folder).land("archive_lines"))
    headers = archives.read_headers(lines)
    parsed = materialize(archives.parse_lines(lines, headers))
    loading.quarantine_archives(Warehouse.scratch(spark), headers.facts, parsed)
    return archives.get_valid_rows(parsed).select(*ARCHIVE_ROW)


def archive_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's header validation result, including unknown and missing columns."""
    headers = archives.validate_headers(
        archives.get_first_lines(Snapshot(spark, folder)["archive_lines"])
    )
    return headers.select(
        "series",
        "verdict",
        "uses_old_name",
        "unknown_columns",
        "absent_columns",
        "data_lines",
    )


def archive_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid lines and return them with the rejection reason and offending column."""
    quarantine = Warehouse.scratch(spark).open(loading.BAD_LINES)
    quarantine.replace(
        archives.get_invalid_lines(
            archives.parse_lines(Snapshot(spark, folder)["archive_lines"])
        )
    )
    return quarantine.read()


def archive_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill the full archives and count the filled fields in each row."""
    rows, ordering = _read_ordered_rows(spark, folder)
    return archives.clean_rows(rows, ordering=ordering).select(
        *ARCHIVE_ROW, "filled_fields"
    )


def archive_load_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's line counts and the time range that loading it would overwrite."""
    lines = Snapshot(spark, folder)["archive_lines"]
    headers, ordering = loading.inspect_archives(lines)
    valid_rows = materialize(
        archives.get_valid_rows(archives.parse_lines(lines, headers))
    )
    batch = archives.clean_rows(valid_rows, archives.BATCH_ROWS, ordering)
    return archives.build_load_manifest(
        headers.facts, archives.row_counts(valid_rows), time_bounds(batch)
    )


def archive_tail_preview(
    spark: SparkSession, folder: str, count: int = 100
) -> DataFrame:
    """Return the last ``count`` rows of each archive as they would be loaded."""
    rows, ordering = _read_ordered_rows(spark, folder)
    return archives.clean_rows(rows, count, ordering).select(
        "series", "line_no", "from_end", *BAR_FIELDS
    )


def fill_volume_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each day's volume was introduced by forward-filling."""
    return archives.volume_inflation(*_read_ordered_rows(spark, folder))


def _read_ordered_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, Ordering]:
    lines = Snapshot(spark, folder)["archive_lines"]
    headers, ordering = loading.inspect_archives(lines)
    return (
        archives.get_valid_rows(archives.parse_lines(ordering.gather(lines), headers)),
        ordering,
    )
