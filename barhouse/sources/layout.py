"""Table layout definitions: schema, partitioning and primary key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.frames import conform_to_schema, lane
from barhouse.schemas import Columns

GRAINS = ("day", "week", "month", "quarter", "year")

# Spark splits a skewed date by compressed size, which underestimates heavily duplicated data.
# Salting splits those dates too.
_NUM_WRITE_BUCKETS = 4


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by calendar period of a time column or, if no grain is set, by value of a bigint column."""

    source: str
    grain: str | None = None

    @property
    def name(self) -> str:
        return self.grain or self.source

    @property
    def kind(self) -> str:
        return "date" if self.grain else "bigint"

    def value_of(self, column: str | None = None) -> str:
        """Return SQL for the partition value of ``column``, which defaults to ``source``.

        If a grain is set, the value is the start date of the period.
        """
        column = column or self.source
        if self.grain is None:
            return column
        return (
            f"date({column})"
            if self.grain == "day"
            else f"trunc(date({column}), '{self.grain}')"
        )


@dataclass(frozen=True)
class Layout:
    """A table's name, schema and partitioning. The optional primary ``key`` is unique and non-null."""

    name: str
    columns: Columns
    partitioning: Partitioning | None = None
    key: Sequence[str] = ()

    @property
    def stored_columns(self) -> Columns:
        return (
            {**self.columns, self.partitioning.name: self.partitioning.kind}
            if self.partitioning
            else self.columns
        )

    def at_grain(self, grain: str) -> "Layout":
        """Return the layout for a warehouse grain. Each level above 'day' makes the partitioning one level coarser."""
        if self.partitioning is None or self.partitioning.grain is None:
            return self
        table_grain = GRAINS[
            min(
                GRAINS.index(self.partitioning.grain) + GRAINS.index(grain),
                len(GRAINS) - 1,
            )
        ]
        return replace(self, partitioning=replace(self.partitioning, grain=table_grain))

    def arrange(self, df: DataFrame, regroup: bool = True) -> DataFrame:
        """Conform ``df`` to the table's schema and partitioning before a write.

        ``regroup`` repartitions by date, producing few files per date while splitting large dates across
        tasks. It also sorts each file by date so that readers can use its statistics for data skipping.
        Rows read from the table's own files without a shuffle do not need this.
        """
        df = conform_to_schema(df, self.columns)
        partitioning = self.partitioning
        if partitioning is None or partitioning.grain is None:
            return df
        df = df.withColumn(partitioning.name, F.expr(partitioning.value_of()))
        if not regroup:
            return df
        df = df.withColumns(
            {
                "_date": F.to_date(partitioning.source),
                "_lane": lane() % _NUM_WRITE_BUCKETS,
            }
        )
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            df = df.hint("rebalance", "_date", "_lane")
        else:
            df = df.repartitionByRange("_date", F.xxhash64(*self.columns), "_lane")
        return df.sortWithinPartitions(partitioning.name, "_date").drop(
            "_date", "_lane"
        )
