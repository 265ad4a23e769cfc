"""Parquet warehouse: a root directory with one table per subdirectory."""

import threading
from dataclasses import replace
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators.frames import SchemaError
from barhouse.schemas import BAR, DAY_KEY, DAY_METRICS, DAY_TOTALS, TIME, to_ddl
from barhouse.scratch import create_scratch_folder
from barhouse.sources.folders import Folder
from barhouse.sources.layout import GRAINS, Layout, Partitioning
from barhouse.sources.tables import Table

BY_DAY = Partitioning("ts", "day")
BY_QUARTER = Partitioning("trade_date", "quarter")

# Lineage columns recording a bar's source and processing. Each is null where it does not apply.
PROVENANCE = {
    "loaded_at": TIME,
    "payload_id": "bigint",
    "arrival_id": "bigint",
    "repaired": "boolean",
}

BRONZE = Layout("bronze", {**BAR, **PROVENANCE}, BY_DAY)
# Imported and restated days have null counts. ``arrival_id`` identifies the last micro-batch merged into the day.
SILVER = Layout(
    "silver", {**DAY_TOTALS, "arrival_id": "bigint"}, BY_QUARTER, key=DAY_KEY
)
GOLD = Layout("gold", DAY_METRICS, BY_QUARTER, key=DAY_KEY)
LAYERS = (BRONZE, SILVER, GOLD)

DEFAULT_GRAIN = "month"
# Spark config key that overrides the default for warehouses created without an explicit grain.
GRAIN_SETTING = "spark.barhouse.grain"

_GRAIN_FILE = "grain.txt"


class Warehouse:
    """A collection of tables under one root directory. All state is stored in files, so no metastore is needed.

    ``grain`` is the finest partition granularity. It is fixed when the first table is created.
    Rows within a partition are clustered into files by date, and updates replace individual files, so a coarse grain
    does not increase rewrite size. A fine grain avoids reading other dates' Parquet footers but needs more directories.
    """

    def __init__(self, spark: SparkSession, root: str, grain: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        self._tables: dict[str, Table] = {}
        self._opening = threading.Lock()
        stored_grain = (
            self.root.read_note(_GRAIN_FILE) if self.root.names(_GRAIN_FILE) else None
        )
        allowed_grains = [stored_grain] if stored_grain else list(GRAINS)
        self.grain = (
            grain or stored_grain or spark.conf.get(GRAIN_SETTING, DEFAULT_GRAIN)
        )
        if self.grain not in allowed_grains:
            raise ValueError(
                f"The grain of {self.root.path} must be one of {allowed_grains}, not {grain!r}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, grain: str | None = None) -> "Warehouse":
        """Create an empty temporary warehouse for trying out jobs. It lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse"), grain)

    def has(self, layout: Layout) -> bool:
        return self.root.child(layout.name).exists()

    def read(self, layout: Layout) -> DataFrame:
        """Read a table directly from its files. This has no side effects, so any reader may call it."""
        return Table(layout.at_grain(self.grain), self.root).read()

    def create_views(self) -> None:
        """Register the current contents of the layers as the temp views ``bronze``, ``silver`` and ``gold``."""
        for layout in LAYERS:
            self.read(layout).createOrReplaceTempView(layout.name)

    def open(self, layout: Layout) -> Table:
        """Open a table for its single writer, creating it if missing and recovering any interrupted write."""
        with self._opening:
            if layout.name not in self._tables:
                self._tables[layout.name] = self._declare(layout.at_grain(self.grain))
        table = self._tables[layout.name]
        table.recover()
        return table

    def init_layers(self) -> dict[str, bool]:
        """Create bronze, silver and gold if missing, and return whether each was newly created."""
        created = {layout.name: not self.has(layout) for layout in LAYERS}
        for layout in LAYERS:
            self.open(layout)
        return created

    def purged_through(self) -> date | None:
        """Return the latest date whose bars may have been purged, or None if no purge has run."""
        return max(
            map(date.fromisoformat, self.root.child("purges").names("[0-9]*")),
            default=None,
        )

    def record_purge(self, through: date) -> None:
        self.root.child("purges").write_note(through.isoformat(), "")

    def storage(self) -> dict[str, tuple[int, int]]:
        """Return the sizes in bytes of each table's active and retired files."""
        names = (
            ddl_file.removesuffix(".sql")
            for ddl_file in self.root.child("catalog").names("*.sql")
        )
        folders = {
            name: (self.root.child(name), self.root.child(f"retired/{name}"))
            for name in names
        }
        return {
            name: tuple(folder.size() if folder.exists() else 0 for folder in pair)
            for name, pair in folders.items()
        }

    def inventory(self) -> DataFrame:
        """Return row counts and summary statistics per series across the three layers."""
        bronze = self.read(BRONZE).groupBy("series")
        silver = self.read(SILVER).groupBy("series")
        gold = self.read(GOLD).groupBy("series")
        bronze_stats = bronze.agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(F.isnull("close")).alias("null_closes"),
            F.min("ts").alias("oldest_ts"),
            F.max("ts").alias("newest_ts"),
            F.sum("volume").alias("bronze_volume"),
        )
        silver_stats = silver.agg(
            F.count("*").alias("silver_rows"), F.max("trade_date").alias("newest_day")
        )
        return (
            bronze_stats.join(silver_stats, "series", "full")
            .join(gold.agg(F.count("*").alias("gold_rows")), "series", "full")
            .select(*bronze_stats.columns, "silver_rows", "gold_rows", "newest_day")
            .fillna(0, ["bronze_rows", "null_closes", "silver_rows", "gold_rows"])
        )

    def _declare(self, layout: Layout) -> Table:
        """Create the table or validate its stored DDL against ``layout``. Reject non-empty unregistered directories."""
        folder = self.root.child(layout.name)
        catalog = self.root.child("catalog")
        ddl_file = f"{layout.name}.sql"
        expected_ddl = _table_ddl(layout)
        if not catalog.names(ddl_file):
            if folder.names():
                raise SchemaError(
                    f"{folder.path} holds files, but was not created as a table of this warehouse"
                )
            if not self.root.names(_GRAIN_FILE):
                self.root.write_note(_GRAIN_FILE, self.grain)
            catalog.write_note(ddl_file, expected_ddl)
        elif (stored_ddl := catalog.read_note(ddl_file)) != expected_ddl:
            # Allow schema evolution by appending columns. They read as null in older files.
            if stored_ddl not in (
                _table_ddl(layout, count) for count in range(1, len(layout.columns))
            ):
                raise SchemaError(
                    f"{folder.path} was created as {stored_ddl}, not as {expected_ddl}"
                )
        folder.create()
        return Table(layout, self.root)


def _table_ddl(layout: Layout, max_columns: int | None = None) -> str:
    layout = replace(layout, columns=dict(islice(layout.columns.items(), max_columns)))
    partitioned_by = (
        f" PARTITIONED BY ({layout.partitioning.name})" if layout.partitioning else ""
    )
    return f"({to_ddl(layout.stored_columns)}) USING parquet{partitioned_by}"
