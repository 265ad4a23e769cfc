"""The nightly pipeline from raw files to gold, and the initial backfill of an empty warehouse."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.concurrency import run_concurrently
from barhouse.functions.times import timestamp_literal, utc_now
from barhouse.operators.archives import BATCH_ROWS
from barhouse.operators.frames import one_row, union_all
from barhouse.operators.upkeep import RETENTION_DAYS
from barhouse.plans import bronze, gold, loading, silver
from barhouse.schemas import TIME
from barhouse.sources.archives import Archives, read_bundles, scan_archives, series_of
from barhouse.sources.folders import FileInfo, Folder
from barhouse.sources.inbox import LandingFolder
from barhouse.sources.landing import read_payloads
from barhouse.sources.layout import Layout
from barhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FAILURES = Layout(
    "failures",
    {
        "failed_at": TIME,
        "run_time": TIME,
        "job": "string",
        "task": "string",
        "error": "string",
    },
)


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a pipeline run.

    bundles: whether the archives are bundles of numbered lines instead of plain CSV files.
    batch_rows: number of most recent rows a nightly run loads from each archive; None loads all rows.
    strict_gate: whether a null close fails the whole run, instead of blocking only its series.
    before_task: hook called with each task's name as it starts. It can abort the run by raising.
    """

    bundles: bool = False
    batch_rows: int | None = BATCH_ROWS
    retention_days: int = RETENTION_DAYS
    strict_gate: bool = False
    before_task: Callable[[str], None] | None = None


def run_nightly(
    spark: SparkSession,
    archives: str,
    payloads: str,
    root: str,
    run_time: datetime,
    options: RunOptions | None = None,
) -> Warehouse:
    """Load archives and quotes, run the quality gate, summarise new days, rebuild gold, audit and purge.

    Blocked series are excluded from the silver update and the purge, so no data is lost before they
    are repaired. The purge runs last for the same reason. Ingestion is incremental, picking up files
    that are new or modified since an earlier run. All state is stored in the warehouse, so a failed
    run can be retried with the same arguments.
    """
    options = options or RunOptions()
    warehouse = Warehouse(spark, root)
    task = _TaskRunner("nightly", warehouse, run_time, options).task

    @task("archives")
    def load_archives() -> tuple[LandingFolder, list[DataFrame]]:
        landing = LandingFolder(
            warehouse, archives, f"archives-{options.batch_rows or 'whole'}"
        )
        if not landing.new:
            return landing, []
        lines, skipped = _read_archives(
            landing.folder, landing.files, landing.new, options
        )
        ranges = loading.load_archives(
            warehouse, lines, run_time, options.batch_rows, skipped
        )
        return landing, [loading.get_overwritten_quotes(warehouse, ranges)]

    @task("payloads")
    def validate_payloads() -> tuple[LandingFolder, list[DataFrame]]:
        landing = LandingFolder(warehouse, payloads, "payloads")
        if not (
            paths := landing.folder.patterns(
                file for file in landing.new if not file.hidden
            )
        ):
            return landing, []
        valid_quotes = loading.validate_payloads(warehouse, read_payloads(spark, paths))
        return landing, [quotes_table.missing(valid_quotes, ["payload_id", "series"])]

    @task("bookkeeping")
    def save_ingestion_state() -> None:
        for df in new_quotes:
            quotes_table.append(df)
        archive_landing.mark_absorbed()
        payload_landing.mark_absorbed()
        bronze.record_expiring_minutes(warehouse, run_time, options.retention_days)

    @task("audit")
    def audit() -> None:
        gold.write_audit(warehouse)

    @task("purge")
    def purge() -> None:
        bronze.purge(warehouse, run_time, options.retention_days, spare=blocked_series)

    with task("init"):
        warehouse.init_layers()
        quotes_table = warehouse.open(loading.RECEIVED_QUOTES)
    (archive_landing, overwritten_quotes), (payload_landing, new_quotes) = (
        run_concurrently(spark, load_archives, validate_payloads)
    )
    # Append quotes after the archives, whose range overwrites would otherwise delete them. Only overwritten quotes
    # are replayed: after a purge, bronze no longer has the bars needed to deduplicate the others.
    with task("quotes"):
        if quotes := overwritten_quotes + new_quotes:
            loading.append_quotes(warehouse, union_all(quotes), run_time)
    blocked_series, _ = run_concurrently(
        spark,
        partial(_build_silver_and_gold, warehouse, task, options),
        save_ingestion_state,
    )
    run_concurrently(spark, audit, purge)
    return warehouse


def run_backfill(
    spark: SparkSession,
    archives: str,
    root: str,
    run_time: datetime,
    options: RunOptions | None = None,
) -> Warehouse:
    """Backfill all three layers from the full archive history, with no row limit or retention purge."""
    options = options or RunOptions()
    warehouse = Warehouse(spark, root)
    task = _TaskRunner("backfill", warehouse, run_time, options).task
    with task("init"):
        warehouse.init_layers()
    with task("archives"):
        folder = Folder(spark, archives)
        lines, skipped = _read_archives(folder, files := folder.files(), files, options)
        loading.load_archives(warehouse, lines, run_time, None, skipped)
    _build_silver_and_gold(warehouse, task, options)
    return warehouse


def _read_archives(
    folder: Folder,
    files: Sequence[FileInfo],
    new_files: Sequence[FileInfo],
    options: RunOptions,
) -> Archives:
    """Read the full archive of each series with new files. A bundle can contain any series, so all bundles are read."""
    if options.bundles:
        return Archives(
            read_bundles(
                folder.spark, folder.patterns(file for file in files if not file.hidden)
            )
        )
    changed_series = set(map(series_of, new_files))
    return scan_archives(
        folder, [file for file in files if series_of(file) in changed_series]
    )


def _build_silver_and_gold(
    warehouse: Warehouse,
    task: Callable[[str], AbstractContextManager],
    options: RunOptions,
) -> DataFrame:
    """Run the quality gate on bronze, add new days to silver and rebuild gold. Returns the blocked series."""
    with task("gate"):
        day_index = bronze.day_index(warehouse)
        blocked_series = bronze.run_gate(warehouse, options.strict_gate, day_index)
    with task("silver"):
        silver.summarise_new_days(warehouse, blocked_series, day_index)
    with task("gold"):
        gold.refresh(warehouse)
    return blocked_series


@dataclass(frozen=True)
class _TaskRunner:
    job: str
    warehouse: Warehouse
    run_time: datetime
    options: RunOptions

    @contextmanager
    def task(self, name: str) -> Iterator[None]:
        """Run a named task. On failure, record the error in the ``failures`` table and re-raise it."""
        logger.info("%s: starting %s", self.job, name)
        try:
            if self.options.before_task:
                self.options.before_task(name)
            yield
        except Exception as error:
            self._record_failure(name, error)
            raise

    def _record_failure(self, task: str, error: Exception) -> None:
        try:
            record = one_row(
                self.warehouse.spark,
                failed_at=timestamp_literal(utc_now()),
                run_time=timestamp_literal(self.run_time),
                job=F.lit(self.job),
                task=F.lit(task),
                error=F.lit(f"{type(error).__name__}: {error}"),
            )
            self.warehouse.open(FAILURES).append(record)
        except Exception:
            # This write may fail for the same reason as the task, and must not mask the original exception.
            logger.exception("%s: could not record the failure of %s", self.job, task)
