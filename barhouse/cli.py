"""Command-line interface: ``python -m barhouse <command>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barhouse.functions.times import utc_now
from barhouse.operators.archives import BATCH_ROWS
from barhouse.operators.frames import conform_to_schema
from barhouse.operators.upkeep import RETENTION_DAYS, retention_cutoff
from barhouse.plans import (
    bronze,
    corrections,
    gold,
    importing,
    models,
    nightly,
    reports,
    rosters,
    silver,
)
from barhouse.queries.catalog import QUERIES
from barhouse.queries.snapshot import RUN_TIME
from barhouse.schemas import RELOAD_BAR, RESTATEMENT
from barhouse.session import build_session
from barhouse.sources import archives, landing
from barhouse.sources.database import Database, publish_table, read_table
from barhouse.sources.layout import GRAINS
from barhouse.sources.tables import TARGET_FILE_BYTES
from barhouse.sources.warehouse import (
    DEFAULT_GRAIN,
    GOLD,
    GRAIN_SETTING,
    LAYERS,
    Warehouse,
)
from barhouse.streaming import archives as archive_streams
from barhouse.streaming import bars as bar_streams
from barhouse.streaming import quotes as quote_streams
from barhouse.streaming.arrivals import Progress

LAYER_BY_NAME = {layout.name: layout for layout in LAYERS}
REPORTS = {
    **reports.REPORTS,
    "board": lambda warehouse, _: quote_streams.get_latest_prices(warehouse),
}

# Maps each streaming job to its landing directory reader and its start function.
STREAMS = {
    "ingest": (landing.stream_payloads, quote_streams.start_ingest),
    "board": (landing.stream_payloads, quote_streams.start_board),
    "windows": (landing.stream_payloads, quote_streams.start_sliding_windows),
    "silences": (landing.stream_payloads, quote_streams.start_silence_watch),
    "alerts": (landing.stream_payloads, quote_streams.start_trend_alerts),
    "days": (landing.stream_bars, bar_streams.start_daily_summary),
    "layers": (landing.stream_bars, bar_streams.start_layers),
    "reloads": (landing.stream_reloads, bar_streams.start_reloads),
    "fill": (archives.stream_bundles, archive_streams.start_fill),
}

# These streams accept out-of-order input, so a backlog can be split at any point.
ORDER_INDEPENDENT_STREAMS = ("ingest", "board", "windows", "alerts")

# Option definitions for all commands. Each command accepts the options named in its function signature.
OPTIONS = {
    "root": {"required": True, "help": "the folder of the warehouse"},
    "grain": {
        "choices": GRAINS,
        "help": f"the shortest period that gets a partition (default: {DEFAULT_GRAIN})",
    },
    "archives_dir": {
        "required": True,
        "help": "the folder of CSV archives, one <series>.csv each",
    },
    "bundles": {
        "action": "store_true",
        "help": "the archives are bundles of numbered lines",
    },
    "payloads_dir": {"required": True, "help": "the folder of landed price replies"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "the UTC time of the run (default: now)",
    },
    "snapshot_time": {
        "type": datetime.fromisoformat,
        "default": RUN_TIME,
        "help": "in UTC (default: %(default)s)",
    },
    "since": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "bars loaded from this UTC time on are new",
    },
    "batch_rows": {
        "type": int,
        "default": BATCH_ROWS,
        "help": "how many of each archive's newest rows to load",
    },
    "retention_days": {
        "type": int,
        "default": RETENTION_DAYS,
        "help": "how long bars are kept",
    },
    "strict_gate": {"action": "store_true", "help": "stop the run on any null close"},
    "source": {"required": True, "help": "the folder to read"},
    "out": {
        "help": "write the result to this new Parquet folder instead of printing its first rows"
    },
    "target": {"required": True, "help": "a new folder"},
    "url": {"required": True, "help": "the JDBC URL of the database"},
    "properties": {
        "type": Path,
        "help": "a JSON file of connection properties, such as user and password",
    },
    "table": {"required": True, "help": "the name of the table in the database"},
    "layer": {
        "choices": LAYER_BY_NAME,
        "default": GOLD.name,
        "help": "the layer to publish (default: gold)",
    },
    "series": {"help": "the instrument of a table that has no series column"},
    "model": {"required": True, "choices": models.MODELS},
    "report": {
        "required": True,
        "choices": REPORTS,
        "metavar": "REPORT",
        "help": ", ".join(REPORTS),
    },
    "job": {"required": True, "choices": STREAMS},
    "checkpoint": {"required": True, "help": "where the stream records its progress"},
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "arrival_bytes": {
        "type": int,
        "help": f"cut a backlog into arrivals of this size ({', '.join(ORDER_INDEPENDENT_STREAMS)} only)",
    },
    "restatements": {
        "help": "a Parquet folder of restated days to merge after the reload"
    },
    "file_bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size that files should have",
    },
    "name": {
        "required": True,
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "see the 'queries' command",
    },
}


def init(spark: SparkSession, root: str, grain: str | None) -> None:
    """Create the bronze, silver and gold tables if they do not exist."""
    for layer, created in Warehouse(spark, root, grain).init_layers().items():
        print(f"{layer}: {'created' if created else 'exists'}")


def run(
    spark: SparkSession,
    root: str,
    archives_dir: str,
    payloads_dir: str,
    bundles: bool,
    run_time: datetime | None,
    batch_rows: int,
    retention_days: int,
    strict_gate: bool,
) -> None:
    """Run the nightly pipeline: load, validate, aggregate, rebuild gold, audit and purge."""
    options = nightly.RunOptions(bundles, batch_rows, retention_days, strict_gate)
    warehouse = nightly.run_nightly(
        spark, archives_dir, payloads_dir, root, run_time or utc_now(), options
    )
    _print_blocked_series(warehouse)


def backfill(
    spark: SparkSession, root: str, archives_dir: str, bundles: bool, strict_gate: bool
) -> None:
    """Backfill all layers from the full archive history."""
    options = nightly.RunOptions(bundles, strict_gate=strict_gate)
    _print_blocked_series(
        nightly.run_backfill(spark, archives_dir, root, utc_now(), options)
    )


def reload(
    spark: SparkSession, root: str, source: str, restatements: str | None
) -> None:
    """Apply reload batches from a Parquet directory to bronze, silver and gold."""
    batches_df = conform_to_schema(spark.read.parquet(source), RELOAD_BAR)
    restatements_df = (
        conform_to_schema(spark.read.parquet(restatements), RESTATEMENT)
        if restatements
        else None
    )
    corrections.apply_corrections(
        Warehouse(spark, root), batches_df, utc_now(), restatements_df
    )


def restate(spark: SparkSession, root: str, source: str) -> None:
    """Merge daily restatements from a Parquet directory into silver and update gold."""
    warehouse = Warehouse(spark, root)
    gold.update(
        warehouse,
        silver.restate_days(
            warehouse, conform_to_schema(spark.read.parquet(source), RESTATEMENT)
        ),
    )


def catch_up(
    spark: SparkSession,
    root: str,
    since: datetime,
    run_time: datetime | None,
    retention_days: int,
) -> None:
    """Recompute daily summaries affected by late-arriving bars and update gold."""
    warehouse = Warehouse(spark, root)
    purged_through = retention_cutoff(run_time or utc_now(), retention_days).date()
    gold.update(
        warehouse, silver.summarise_updated_days(warehouse, since, purged_through)
    )


def fill_skipped(spark: SparkSession, root: str) -> None:
    """Backfill days missing from silver that precede its latest summaries and update gold."""
    warehouse = Warehouse(spark, root)
    gold.update(warehouse, silver.summarise_skipped_days(warehouse))


def repair(spark: SparkSession, root: str) -> None:
    """Forward-fill null prices in bronze."""
    bronze.repair_prices(Warehouse(spark, root))


def deduplicate(spark: SparkSession, root: str) -> None:
    """Deduplicate bronze by series and timestamp, keeping the most recently ingested record."""
    bronze.deduplicate(Warehouse(spark, root))


def compact(spark: SparkSession, root: str, file_bytes: int) -> None:
    """Compact the small files written by streaming jobs in each layer."""
    warehouse = Warehouse(spark, root)
    for layout in LAYERS:
        print(
            f"{layout.name}: {len(warehouse.open(layout).compact(file_bytes))} partitions rewritten"
        )


def storage(spark: SparkSession, root: str) -> None:
    """Show the size of each table's live and retired files."""
    for table, (live_bytes, retired_bytes) in Warehouse(spark, root).storage().items():
        print(f"{table:20} {live_bytes:>18,} bytes live {retired_bytes:>18,} retired")


def import_days(
    spark: SparkSession,
    root: str,
    url: str,
    properties: Path | None,
    table: str,
    series: str | None,
) -> None:
    """Merge daily summaries from a database table into silver and rebuild gold."""
    importing.import_days(
        Warehouse(spark, root),
        read_table(spark, _load_database_config(url, properties), table),
        series,
    )


def import_bars(
    spark: SparkSession,
    root: str,
    url: str,
    properties: Path | None,
    table: str,
    series: str | None,
) -> None:
    """Load bars from a database table into bronze."""
    bars_df = read_table(spark, _load_database_config(url, properties), table)
    importing.import_bars(Warehouse(spark, root), bars_df, utc_now(), series)


def publish(
    spark: SparkSession,
    root: str,
    url: str,
    properties: Path | None,
    table: str,
    layer: str,
) -> None:
    """Overwrite a database table with a warehouse layer (gold by default)."""
    publish_table(
        Warehouse(spark, root).read(LAYER_BY_NAME[layer]),
        _load_database_config(url, properties),
        table,
    )


def export(spark: SparkSession, root: str, target: str) -> None:
    """Export the gold history as CSV, sorted by series and then by descending date."""
    gold.export_history(Warehouse(spark, root).read(GOLD), target, "csv")


def show(
    spark: SparkSession,
    root: str,
    report: str,
    run_time: datetime | None,
    retention_days: int,
    out: str | None,
) -> None:
    """Show a report on the warehouse."""
    _write_or_show(
        REPORTS[report](
            Warehouse(spark, root),
            retention_cutoff(run_time or utc_now(), retention_days),
        ),
        out,
    )


def train(spark: SparkSession, root: str, model: str) -> None:
    """Train a model on warehouse data and save its parameters to the warehouse."""
    models.MODELS[model].train(Warehouse(spark, root))


def predict(spark: SparkSession, root: str, model: str, out: str | None) -> None:
    """Apply a saved model to the current warehouse data."""
    _write_or_show(models.MODELS[model].predict(Warehouse(spark, root)), out)


def roster(spark: SparkSession, root: str, source: str) -> None:
    """Read roster payloads from a landing directory and write one message per person."""
    rosters.publish_messages(
        Warehouse(spark, root), landing.read_payloads(spark, source)
    )


def stream(
    spark: SparkSession,
    root: str,
    job: str,
    source: str,
    checkpoint: str,
    interval: str | None,
    arrival_bytes: int | None,
) -> None:
    """Run a streaming job over a landing directory."""
    if arrival_bytes and job not in ORDER_INDEPENDENT_STREAMS:
        raise SystemExit(
            f"The {job} job needs its input in order, so its backlog cannot be cut by size"
        )
    read_stream, start_query = STREAMS[job]
    stream_df = (
        read_stream(spark, source, arrival_bytes)
        if arrival_bytes
        else read_stream(spark, source)
    )
    start_query(
        stream_df, Warehouse(spark, root), Progress(checkpoint, interval)
    ).awaitTermination()


def query(
    spark: SparkSession,
    name: str,
    source: str,
    snapshot_time: datetime,
    grain: str | None,
    out: str | None,
) -> None:
    """Run a query over a snapshot directory."""
    if grain:
        spark.conf.set(GRAIN_SETTING, grain)
    accepts_run_time = "run_time" in inspect.signature(QUERIES[name]).parameters
    _write_or_show(
        QUERIES[name](
            spark, source, **({"run_time": snapshot_time} if accepts_run_time else {})
        ),
        out,
    )


def queries() -> None:
    """List the available queries."""
    for name, function in QUERIES.items():
        print(f"{name:27} {_get_doc_summary(function)}")


COMMANDS = (
    init,
    run,
    backfill,
    reload,
    restate,
    catch_up,
    fill_skipped,
    repair,
    deduplicate,
    compact,
    storage,
    import_days,
    import_bars,
    publish,
    export,
    show,
    train,
    predict,
    roster,
    stream,
    query,
    queries,
)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barhouse").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = SparkSession.getActiveSession() or build_session()
    command(**arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barhouse", description="A Spark warehouse for market price bars."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = _get_doc_summary(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in inspect.signature(command).parameters:
            if name != "spark":
                subparser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])
    return parser


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _load_database_config(url: str, properties: Path | None) -> Database:
    return Database(url, json.loads(properties.read_text()) if properties else {})


def _print_blocked_series(warehouse: Warehouse) -> None:
    blocked_df = warehouse.read(bronze.GATE_REPORT).filter("NOT passed")
    if count := blocked_df.count():
        print(f"Blocked series: {count}")
        blocked_df.select("series", "message").show(truncate=False)


def _write_or_show(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.parquet(out)
    else:
        df.show(truncate=False)
