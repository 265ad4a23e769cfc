"""Utilities for reading a snapshot of exported tables and running jobs on it in a scratch warehouse."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barhouse import schemas
from barhouse.concurrency import run_concurrently
from barhouse.operators.lookup import Lookup
from barhouse.scratch import create_scratch_folder
from barhouse.sources import archives, landing
from barhouse.sources.folders import Folder
from barhouse.sources.layout import Layout
from barhouse.sources.warehouse import BRONZE, Warehouse
from barhouse.streaming.arrivals import Progress

# Default run timestamp for jobs executed against a snapshot.
RUN_TIME = datetime(2024, 3, 31, 12)
NUM_MICRO_BATCHES = 3
ROWS_PER_DELIVERED_FILE = 2_000_000
STREAM_PARTITION_BYTES = 32 * 1024**2

TABLES = {
    "archive_lines": schemas.ARCHIVE_LINE,
    "quote_payloads": schemas.PAYLOAD,
    "roster_payloads": schemas.PAYLOAD,
    "bronze_bars": schemas.DELIVERED_BAR,
    "reload_bars": schemas.RELOAD_BAR,
    "silver_days": schemas.DAY_SUMMARY,
    "day_restatements": schemas.RESTATEMENT,
}
_SNAPSHOT_TABLE_BY_LAYER = {"bronze": "bronze_bars", "silver": "silver_days"}
# (file writer, stream reader) for each input table.
_FILE_HANDLERS = {
    "archive_lines": (archives.write_bundles, archives.stream_bundles),
    "quote_payloads": (landing.write_payloads, landing.stream_payloads),
    "roster_payloads": (landing.write_payloads, landing.stream_payloads),
    "bronze_bars": (landing.write_bars, landing.stream_bars),
    "reload_bars": (landing.write_bars, landing.stream_reloads),
}

StartStream = Callable[[DataFrame, Warehouse, Progress], StreamingQuery]


@dataclass(frozen=True)
class Snapshot:
    """A read-only folder containing ``<name>.parquet`` for each table in ``TABLES``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(TABLES[table])).parquet(
            self._path(table)
        )

    def restore(self, *layers: Layout) -> Warehouse:
        """Create a scratch warehouse with only the given layers loaded from the snapshot."""
        warehouse = Warehouse.scratch(self.spark)
        df_by_table = {
            warehouse.open(layout): self[_SNAPSHOT_TABLE_BY_LAYER[layout.name]]
            for layout in layers
        }
        run_concurrently(
            self.spark,
            *(partial(table.append, df) for table, df in df_by_table.items()),
        )
        return warehouse

    def restore_as_delivered(self) -> Warehouse:
        """Create a scratch warehouse with separate bronze files per trade date and load date, simulating daily appends.

        Uses a single write: each trade date's load batches go to different tasks, and large batches span several.
        """
        date_cols = {"_day": F.to_date("ts"), "_arrival": F.to_date("loaded_at")}
        bars = self["bronze_bars"].withColumns(
            {name: F.xxhash64(date_col) for name, date_col in date_cols.items()}
        )
        batches = bars.groupBy(*date_cols).agg(
            F.ceil(F.count("*") / ROWS_PER_DELIVERED_FILE).alias("_files")
        )
        cumulative_files = F.sum("_files").over(
            Window.partitionBy("_day").orderBy("_arrival")
        )
        batches = Lookup(
            batches.withColumn("_last_file", cumulative_files),
            list(date_cols),
            most=F.max("_last_file"),
        )
        num_partitions = max(
            batches.figures["most"] or 0, self.spark.sparkContext.defaultParallelism
        )
        partition_id = F.expr(
            f"int(pmod(_day % {num_partitions} + _last_file - pmod(hash(series, ts), _files), {num_partitions}))"
        )
        warehouse = Warehouse.scratch(self.spark, "day")
        repartitioned_bars = batches.join(bars).repartitionById(
            num_partitions, partition_id
        )
        warehouse.open(BRONZE).append(
            repartitioned_bars.select(*TABLES["bronze_bars"]), regroup=False
        )
        return warehouse

    def land(self, table: str) -> str:
        """Write an input table to a scratch landing folder in the format that jobs read, and return the path."""
        write_files, _ = _FILE_HANDLERS[table]
        path = create_scratch_folder(self.spark, "landing")
        write_files(self[table], path)
        return path

    def prepare(self, layers: Sequence[Layout], *inputs: str) -> list:
        """Concurrently ``restore`` the layers and ``land`` the inputs. Return the warehouse, then each landing path."""
        return run_concurrently(
            self.spark,
            partial(self.restore, *layers),
            *(partial(self.land, name) for name in inputs),
        )

    def replay(
        self,
        table: str,
        order_col: Column,
        start_stream: StartStream,
        warehouse: Warehouse | None = None,
    ) -> Warehouse:
        """Replay an input table through a streaming job in micro-batches and return the target warehouse.

        Rows are batched by ascending numeric ``order_col``, with ties in the same batch. The stream stops
        after each batch and resumes from its checkpoint for the next.
        """
        write_files, read_stream = _FILE_HANDLERS[table]
        warehouse = warehouse or self.restore()
        replay_folder = Folder(self.spark, create_scratch_folder(self.spark, "replay"))
        landing_folder = replay_folder.child("landed")
        stream_options = Progress(replay_folder.child("progress").path)
        df = self[table].withColumn("_order", order_col.cast("double"))
        boundaries = df.approxQuantile(
            "_order", [n / NUM_MICRO_BATCHES for n in range(1, NUM_MICRO_BATCHES)], 0.01
        )
        batches = {
            replay_folder.child(f"arrival-{batch_index}"): df.filter(
                (F.col("_order") > lower) & (F.col("_order") <= upper)
            )
            for batch_index, (lower, upper) in enumerate(
                pairwise([-math.inf, *sorted(set(boundaries)), math.inf])
            )
        }
        run_concurrently(
            self.spark,
            *(
                partial(write_files, batch.drop("_order"), batch_folder.path)
                for batch_folder, batch in batches.items()
            ),
        )
        landing_folder.create()
        session = self._stream_session(replay_folder.size())
        for batch_folder in batches:
            batch_folder.move_data_to(landing_folder)
            start_stream(
                read_stream(session, landing_folder.path), warehouse, stream_options
            ).awaitTermination()
        return warehouse

    def _stream_session(self, input_bytes: int) -> SparkSession:
        """Clone the session, capping shuffle partitions based on input size and default parallelism.

        Spark does not coalesce shuffle partitions in stateful streams, and each writes a state file per micro-batch.
        """
        session = self.spark.newSession()
        conf_key = "spark.sql.shuffle.partitions"
        for name, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(name):
                session.conf.set(name, value)
        max_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            input_bytes // STREAM_PARTITION_BYTES,
        )
        session.conf.set(conf_key, min(max_partitions, int(session.conf.get(conf_key))))
        return session

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
