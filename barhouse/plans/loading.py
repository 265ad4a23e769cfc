"""Jobs that ingest bars into bronze. Invalid input is written to quarantine tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from barhouse.concurrency import run_concurrently
from barhouse.functions.times import timestamp_literal
from barhouse.operators import archives, quotes, reloads
from barhouse.operators.frames import union_all
from barhouse.operators.lookup import Lookup
from barhouse.operators.ordering import Ordering, order_by_line
from barhouse.schemas import BAR, PAYLOAD, RELOAD_BAR, TIME
from barhouse.scratch import materialize, spilled
from barhouse.sources.layout import Layout, Partitioning
from barhouse.sources.tables import Partitions, Table
from barhouse.sources.warehouse import BRONZE, BY_DAY, Warehouse

# Archives are read in full on every load, so these three tables describe the latest load of each series.
REJECTED_ARCHIVES = Layout(
    "refused_archives",
    {
        **dict.fromkeys(["series", "verdict", "header", "unknown_columns"], "string"),
        "data_lines": "bigint",
        "file": "string",
    },
)
BAD_LINES = Layout(
    "bad_lines",
    {
        "series": "string",
        "line_no": "bigint",
        "reason": "string",
        "column_name": "string",
        "line": "string",
    },
)
LOAD_MANIFEST = Layout(
    "load_manifest",
    {
        "series": "string",
        **dict.fromkeys(
            ["data_lines", "archive_rows", "cleaned_rows", "batch_rows"], "bigint"
        ),
        "range_start": TIME,
        "range_end": TIME,
    },
)
REJECTED_PAYLOADS = Layout(
    "rejected_payloads",
    {**PAYLOAD, "rejects": "array<struct<series:string,reason:string>>"},
    Partitioning("received_at", "day"),
)
MALFORMED_LINES = Layout("broken_lines", {"broken_line": "string"})
# Every quote a nightly run has submitted to bronze, kept for replay when an archive overwrites its time range.
RECEIVED_QUOTES = Layout("offered_quotes", {"payload_id": "bigint", **BAR}, BY_DAY)
UNDATED_RELOADS = Layout("undated_reloads", RELOAD_BAR)


def inspect_archives(lines: DataFrame) -> tuple[Lookup, Ordering]:
    """Return the metadata needed before parsing: each archive's header and the split points for large archives."""
    headers = archives.read_headers(lines)
    return headers, order_by_line(
        lines, sizes=(headers.figures["lines"], headers.figures["longest"])
    )


def quarantine_archives(
    warehouse: Warehouse,
    headers: DataFrame,
    parsed_lines: DataFrame,
    skipped: DataFrame | None = None,
) -> None:
    """Record archives with invalid headers, ``skipped`` files, and invalid lines from the remaining archives."""
    rejected = headers.filter("verdict != 'sound'").select(
        "series", "verdict", "header", "unknown_columns", "data_lines"
    )
    rejected = rejected if skipped is None else union_all([rejected, skipped])
    checked_series = headers.select("series").union(rejected.select("series"))
    run_concurrently(
        warehouse.spark,
        partial(
            _overwrite_series,
            warehouse.open(REJECTED_ARCHIVES),
            rejected,
            checked_series,
        ),
        partial(
            _overwrite_series,
            warehouse.open(BAD_LINES),
            archives.get_invalid_lines(parsed_lines),
            headers,
        ),
    )


def _overwrite_series(table: Table, rows: DataFrame, series: DataFrame) -> None:
    """Replace all existing rows for the given series with ``rows``."""
    unchanged_dfs = (
        [table.read().join(series, "series", "left_anti")] if table.partitions() else []
    )
    table.replace(union_all([rows, *unchanged_dfs]))


def load_archives(
    warehouse: Warehouse,
    lines: DataFrame,
    run_time: datetime,
    tail_rows: int | None = archives.BATCH_ROWS,
    skipped: DataFrame | None = None,
) -> DataFrame:
    """Clean each archive and load its last ``tail_rows`` rows (all if None), overwriting their time range in bronze.

    Returns the overwritten ranges, which are also recorded in ``load_manifest`` with each archive's row counts.
    """
    headers, ordering = inspect_archives(lines)
    with spilled(archives.parse_lines(lines, headers)) as parsed_lines:
        valid_rows = archives.get_valid_rows(parsed_lines)
        ranges, counts, _ = run_concurrently(
            warehouse.spark,
            lambda: replace_range(
                warehouse,
                archives.clean_rows(valid_rows, tail_rows, ordering).select(*BAR),
                run_time,
            ),
            lambda: materialize(archives.row_counts(valid_rows)),
            lambda: quarantine_archives(
                warehouse, headers.facts, parsed_lines, skipped
            ),
        )
    _overwrite_series(
        warehouse.open(LOAD_MANIFEST),
        archives.build_load_manifest(headers.facts, counts, ranges),
        headers.facts,
    )
    return ranges


def replace_range(
    warehouse: Warehouse, batch: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the time range that the batch covers for each series in bronze, and return those ranges."""
    bronze = warehouse.open(BRONZE)
    with bronze.change() as change:
        new_bars = change.add_and_read(
            batch.filter("ts IS NOT NULL").withColumn(
                "loaded_at", timestamp_literal(run_time)
            )
        )
        ranges = Lookup(reloads.time_bounds(new_bars))
        change.delete(
            get_affected_partitions(bronze, ranges.facts), ranges, reloads.in_range()
        )
    return ranges.facts


def apply_reloads(
    warehouse: Warehouse, batches: DataFrame, run_time: datetime
) -> DataFrame:
    """Apply a backlog of batches as if in ascending ``batch_id`` order, and return the overwritten ranges.

    Only files containing replaced bars are rewritten, and only once regardless of the number of batches.
    """
    bronze = warehouse.open(BRONZE)
    reload_ranges = validate_reloads(warehouse, batches)
    overwrite_reload_ranges(
        bronze,
        reload_ranges,
        get_affected_partitions(bronze, reload_ranges.ranges),
        run_time,
    )
    return reload_ranges.ranges


def validate_reloads(warehouse: Warehouse, batches: DataFrame) -> reloads.ReloadRanges:
    """Return the time ranges that the batches overwrite, and quarantine rows with a null timestamp."""
    reload_ranges, _ = run_concurrently(
        warehouse.spark,
        lambda: reloads.ReloadRanges(batches),
        lambda: warehouse.open(UNDATED_RELOADS).set_aside(batches.filter("ts IS NULL")),
    )
    return reload_ranges


def overwrite_reload_ranges(
    bronze: Table,
    reload_ranges: reloads.ReloadRanges,
    partitions: Partitions,
    run_time: datetime,
) -> None:
    """Replace existing bars in the reload ranges with the rows from the batches."""
    with bronze.change() as change:
        run_concurrently(
            bronze.spark,
            lambda: change.add(
                reload_ranges.surviving_rows().withColumn(
                    "loaded_at", timestamp_literal(run_time)
                )
            ),
            lambda: change.rewrite(
                bronze.files_holding(partitions, reload_ranges.claimed),
                reload_ranges.unclaimed,
                regroup=not reload_ranges.fits_in_memory,
            ),
        )


def get_affected_partitions(table: Table, ranges: DataFrame) -> Partitions:
    return table.partitions_of(reloads.get_covered_days(ranges), "trade_date")


def quarantine_malformed_lines(
    warehouse: Warehouse, raw_payloads: DataFrame
) -> DataFrame:
    """Quarantine malformed lines from a landing folder in ``broken_lines`` and return the remaining payloads."""
    if "broken_line" not in raw_payloads.columns:
        return raw_payloads
    warehouse.open(MALFORMED_LINES).set_aside(
        raw_payloads.select("broken_line").dropna()
    )
    return raw_payloads.filter("broken_line IS NULL").drop("broken_line")


def validate_payloads(warehouse: Warehouse, raw_payloads: DataFrame) -> DataFrame:
    """Return valid quotes as bars, and append rejected payloads to ``rejected_payloads`` without duplicates."""
    payloads = quarantine_malformed_lines(warehouse, raw_payloads)
    parsed_quotes = materialize(quotes.parse_payloads(payloads.distinct()))
    warehouse.open(REJECTED_PAYLOADS).append_missing(
        quotes.get_rejected_payloads(parsed_quotes, payloads), ["payload_id"]
    )
    return quotes.quotes_to_bars(quotes.get_valid_quotes(parsed_quotes))


def get_overwritten_quotes(warehouse: Warehouse, ranges: DataFrame) -> DataFrame:
    """Return previously received quotes that fall within the ranges just overwritten by archives."""
    quotes_table = warehouse.open(RECEIVED_QUOTES)
    if not quotes_table.partitions():
        return quotes_table.read()
    return Lookup(ranges).join(
        quotes_table.read(get_affected_partitions(quotes_table, ranges)),
        "left_semi",
        reloads.in_range(),
    )


def append_quotes(warehouse: Warehouse, bars: DataFrame, run_time: datetime) -> None:
    """Append quotes whose ``(series, ts)`` key is not yet in bronze. No-op if there are none."""
    warehouse.open(BRONZE).append_missing(
        bars.withColumn("loaded_at", timestamp_literal(run_time)), ["series", "ts"]
    )


def load_quotes(warehouse: Warehouse, payloads: DataFrame, run_time: datetime) -> None:
    """Validate raw payloads and append their new quotes to bronze."""
    append_quotes(warehouse, validate_payloads(warehouse, payloads), run_time)
