"""Parquet tables with file-level copy-on-write updates.

Plain Parquet has no DELETE or MERGE, and overwriting a partition in place would lose data if the
job failed midway. New rows are therefore staged outside the table and swapped in for the old files
only once they are fully written. An interrupted commit is completed the next time the table is
opened.

Data files are never deleted. Replaced files are moved out of the table to its *retired* folder,
so an accidental reload or purge can be rolled back.

A table supports only one writer at a time, and readers may see a partially applied commit.
"""

import json
import math
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.times import epoch_micros, utc_now, in_time_range
from barhouse.operators.frames import SchemaError, any_null, conform_to_schema, lane
from barhouse.operators.lookup import Lookup
from barhouse.schemas import to_ddl
from barhouse.scratch import spilled
from barhouse.sources.folders import Folder, TempFolder
from barhouse.sources.layout import Layout

# Partition values as strings, such as '2024-03-01'. None is the null partition.
Partitions = Collection[str | None]

# File paths relative to the table root, such as 'day=2024-03-01/part-0.parquet'.
Files = Collection[str]

TARGET_FILE_BYTES = 128 * 1024**2

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each staging folder has one manifest listing what it replaces. The manifest's name records the commit state.
_DRAFT = "draft.json"
_STAGED = "1-staged.json"
_RETIRED = "2-retired.json"
_DONE = "3-done.json"
# The manifest makes Spark's _SUCCESS marker unnecessary.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class Transaction:
    """A set of inserts and deletes that are committed to a table together. Create one with ``Table.change``.

    Its methods are thread-safe.
    """

    def __init__(self, table: "Table", staging_folder: Folder):
        self._table = table
        self._folder = staging_folder
        self.filled: set[str | None] = set()
        self.cleared: set[str | None] = set()
        self.dropped: set[str] = set()

    def add(self, df: DataFrame, regroup: bool = True) -> Folder:
        """Stage rows, matching columns by name, and return the output folder."""
        layout = self._table.layout
        target = self._folder.child(f"rows-{uuid.uuid4().hex}")
        partition_column = layout.partitioning.name if layout.partitioning else None
        layout.arrange(df, regroup).write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
            target.path, partitionBy=partition_column
        )
        self.filled.update(_parse_partition_values(target.names("*=*")))
        return target

    def add_and_read(self, df: DataFrame) -> DataFrame:
        """Stage rows and read them back so that they can be inspected without recomputation."""
        reader = self._table.spark.read.schema(
            to_ddl(self._table.layout.stored_columns)
        )
        return reader.parquet(self.add(df).path)

    def clear(self, partitions: Partitions) -> None:
        """Mark the existing data in these partitions for removal."""
        self.cleared.update(partitions)

    def rewrite(
        self,
        files: Files,
        filter_fn: Callable[[DataFrame], DataFrame],
        regroup: bool = False,
    ) -> None:
        """Rewrite the given files, keeping only the rows returned by ``filter_fn``."""
        if files:
            self.add(filter_fn(self._table.read_files(files).drop("_file")), regroup)
            self.dropped.update(files)

    def delete(
        self, partitions: Partitions, lookup: Lookup, condition: Column | None = None
    ) -> None:
        """Delete the rows in ``partitions`` that match ``lookup``. Only files with a match are rewritten."""
        files = self._table.files_holding(
            partitions, lambda df: lookup.join(df, "left_semi", condition)
        )
        self.rewrite(
            files,
            lambda df: lookup.join(df, "left_anti", condition),
            not lookup.fits_in_memory,
        )


class Table:
    """A writable table. Open one with ``Warehouse.open``."""

    def __init__(self, layout: Layout, root: Folder):
        self.spark = root.spark
        self.layout = layout
        self._folder = root.child(layout.name)
        self._staging = root.child(f"staging/{layout.name}")
        self._retired = root.child(f"retired/{layout.name}")

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current rows of the given partitions (default: all). Files in other partitions are not listed."""
        return self._scan(self._paths(partitions)).drop("_file")

    def read_files(self, files: Files | None = None) -> DataFrame:
        """Read the given files (default: all), adding each row's source file as ``_file``."""
        root = self._folder.path
        return self._scan(
            [root] if files is None else [f"{root}/{name}" for name in sorted(files)]
        )

    def files(self) -> set[str]:
        """List the relative paths of all data files without opening them."""
        paths = (
            self.spark.read.schema(to_ddl(self.layout.stored_columns))
            .parquet(self._folder.path)
            .inputFiles()
        )
        return {
            "/".join(path.split("/")[-2 if self.layout.partitioning else -1 :])
            for path in paths
        }

    def files_holding(
        self, partitions: Partitions | None, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> set[str]:
        """Find the files in ``partitions`` (all if None) that contain a row selected by ``filter_fn``.

        Only the data needed by the filter is read.
        """
        paths = self._paths(partitions)
        return (
            set(filter_fn(self._scan(paths)).agg(F.collect_set("_file")).first()[0])
            if paths
            else set()
        )

    def partitions(self) -> set[str | None]:
        """List the existing partitions. An unpartitioned table with files counts as the null partition."""
        if self.layout.partitioning:
            return _parse_partition_values(self._folder.names("*=*"))
        return {None} if self._folder.names("*.parquet") else set()

    def partitions_of(
        self, df: DataFrame, time_col: str | None = None
    ) -> set[str | None]:
        """Collect the distinct partition values of ``df``, derived from ``time_col`` if given.

        The result size is bounded by the number of calendar periods.
        """
        partitions_df = df.selectExpr(
            f"string({self.layout.partitioning.value_of(time_col)})"
        ).distinct()
        return {row[0] for row in partitions_df.collect()}

    def locate(
        self,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str | None = None,
        unique: bool = False,
        **metrics: Column,
    ) -> tuple[Lookup, Partitions]:
        """Build a lookup from ``df``, collecting its partitions and date range (for ``span``) in a single pass."""
        epoch_day = F.unix_date(F.to_date(time_col or self.layout.partitioning.source))
        metrics |= {"first_day": F.min(epoch_day), "last_day": F.max(epoch_day)}
        partitions = F.collect_set(F.expr(self._partition_name(time_col)))
        lookup = Lookup(df, keys, unique=unique, partitions=partitions, **metrics)
        return lookup, _parse_partition_values(lookup.figures["partitions"])

    def span(self, lookup: Lookup) -> Column:
        """Return a filter on the date range of a lookup from ``locate``. It supports predicate pushdown."""
        bounds = (
            F.date_from_unix_date(F.lit(lookup.figures[name]).cast("int"))
            for name in ("first_day", "last_day")
        )
        return F.to_date(self.layout.partitioning.source).between(*bounds)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Start a transaction and commit it on exit. If the block raises, the table is left unchanged."""
        staging_folder = TempFolder(self._staging, "change")
        transaction = Transaction(self, staging_folder)
        try:
            yield transaction
        except Exception:
            staging_folder.discard()
            raise
        staging_folder.write_note(
            _DRAFT, json.dumps([*transaction.cleared, *transaction.dropped])
        )
        staging_folder.rename_note(_DRAFT, _STAGED)
        self._swap(staging_folder)
        staging_folder.discard()

    def recover(self) -> None:
        """Complete any fully staged transaction whose commit was interrupted."""
        for name in self._staging.names():
            self._swap(self._staging.child(name))

    def append(self, df: DataFrame, regroup: bool = True) -> None:
        """Append rows, matching columns by name. Duplicates are kept."""
        self.replace(df, (), regroup)

    def replace(
        self, df: DataFrame, partitions: Partitions | None = None, regroup: bool = True
    ) -> None:
        """Overwrite the given partitions (default: all) with ``df``, which may be derived from this table."""
        with self.change() as transaction:
            transaction.add(df, regroup)
            transaction.clear(self.partitions() if partitions is None else partitions)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose keys are not in the table (see ``missing``). If there are none, no file is added."""
        self.append(self.missing(df, keys))

    def synchronise(self, df: DataFrame) -> None:
        """Make the table match ``df`` exactly, overwriting only the partitions whose checksums differ."""
        if not self.partitions():
            self.append(df)
            return
        with spilled(conform_to_schema(df, self.layout.columns)) as source_df:
            name = F.expr(f"string({self.layout.partitioning.value_of()})")
            digest = F.xxhash64(F.to_json(F.struct(*self.layout.columns))).cast(
                "decimal(38,0)"
            )
            digests_df = (
                source_df.select(name, digest)
                .union(self.read().select(name, -digest))
                .toDF("name", "digest")
            )
            diff_df = (
                digests_df.groupBy("name")
                .agg(F.sum("digest").alias("balance"))
                .filter("balance != 0")
            )
            if changed := [row.name for row in diff_df.collect()]:
                self.replace(
                    source_df.filter(
                        name.isin(changed) | (name.isNull() & F.lit(None in changed))
                    ),
                    changed,
                )

    def set_aside(self, df: DataFrame) -> None:
        """Append only the rows with no exact duplicate in the table, so that reruns are idempotent."""
        df = conform_to_schema(df, self.layout.columns)
        if self.partitions():
            row_struct = F.struct(*self.layout.columns)
            existing_lookup = Lookup(
                self.read().select(row_struct.alias("_row")).distinct(), ["_row"]
            )
            df = existing_lookup.join(
                df.withColumn("_row", row_struct), "left_anti"
            ).drop("_row")
        if not df.isEmpty():
            self.append(df)

    def upsert(
        self, updates_df: DataFrame, also_delete: DataFrame | None = None
    ) -> None:
        """Insert or fully replace rows by primary key. Raise ``SchemaError`` on null or duplicate keys.

        Existing rows with a key in ``also_delete`` are deleted in the same transaction, even if nothing replaces them.
        """
        key_cols = self.layout.key
        with self.change() as transaction:
            keys_df = transaction.add_and_read(updates_df).selectExpr(
                *key_cols, "1 AS count"
            )
            if also_delete is not None:
                keys_df = keys_df.union(also_delete.selectExpr(*key_cols, "0"))
            elif not transaction.filled:
                return
            violation = F.when(
                any_null(key_cols) | (F.col("count") > 1),
                F.to_json(F.struct(*key_cols, "count")),
            )
            key_counts_df = keys_df.groupBy(*key_cols).agg(
                F.sum("count").alias("count")
            )
            lookup, partitions = self.locate(
                key_counts_df, key_cols, unique=True, violation=F.max(violation)
            )
            if lookup.figures["violation"]:
                raise SchemaError(
                    f"The updates to {self.layout.name} break its key: {lookup.figures['violation']}"
                )
            transaction.delete(partitions, lookup, self.span(lookup))

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> Partitions:
        """Compact the partitions whose files are far from the target size, and return those partitions.

        A partition within the target size becomes one file. A larger one is split evenly into as many as needed.
        """
        file_counts = {}
        for name in self._folder.names("*=*"):
            sizes = [
                file.size
                for file in self._folder.child(name).files()
                if not file.hidden
            ]
            target_count = math.ceil(sum(sizes) / target_bytes)
            if sizes and (
                len(sizes) >= 2 * target_count or max(sizes) > 2 * target_bytes
            ):
                file_counts[name.partition("=")[2]] = target_count
        if partitions := _parse_partition_values(file_counts):
            ranges = dict(
                zip(
                    file_counts,
                    zip(
                        accumulate(file_counts.values(), initial=0),
                        file_counts.values(),
                    ),
                )
            )
            task_range = F.from_json(
                F.lit(json.dumps(ranges)), "map<string,array<int>>"
            )[F.expr(self._partition_name())]
            df = self.read(partitions).withColumn("_lane", lane())
            task_id = task_range[0] + F.pmod(F.hash(*df.columns), task_range[1])
            self.replace(
                df.repartitionById(sum(file_counts.values()), task_id).drop("_lane"),
                partitions,
                regroup=False,
            )
        return partitions

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose non-null ``keys`` are not yet in the table.

        Rows with the same key must have the same timestamp, because only the time range of ``df`` is scanned.
        """
        if not self.partitions():
            return df
        keys = list(keys)
        time_col = self.layout.partitioning.source
        lookup, partitions = self.locate(
            df,
            keys,
            first=F.min(epoch_micros(time_col)),
            last=F.max(epoch_micros(time_col)),
        )
        time_filter = in_time_range(
            time_col, lookup.figures["first"], lookup.figures["last"]
        )
        existing_df = self.read(partitions).filter(time_filter).select(*keys)
        if lookup.fits_in_memory:
            # The matched keys are a subset of the incoming keys, so they are also small enough to broadcast.
            return lookup.facts.join(
                F.broadcast(lookup.join(existing_df, "left_semi").distinct()),
                keys,
                "left_anti",
            )
        matched_keys_df = existing_df.distinct().join(
            lookup.facts.select(*keys).distinct(), keys
        )
        return Lookup(matched_keys_df, keys).join(lookup.facts, "left_anti")

    def _swap(self, staging_folder: Folder) -> None:
        """Run a transaction's remaining commit steps. Transactions that were never fully staged are ignored."""
        manifest_name = max(staging_folder.names("[0-9]-*.json"), default=_DONE)
        if manifest_name == _DONE:
            return
        if manifest_name == _STAGED:
            if replaced := json.loads(staging_folder.read_note(manifest_name)):
                self._retire(replaced)
            staging_folder.rename_note(_STAGED, _RETIRED)
        for name in staging_folder.names("rows-*"):
            staging_folder.child(name).move_data_to(self._folder)
        staging_folder.rename_note(_RETIRED, _DONE)

    def _retire(self, replaced: Collection[str | None]) -> None:
        """Move replaced partitions and files to the retired folder, skipping any that were already moved."""
        backup = self._retired.child(f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}")
        if self.layout.partitioning:
            names = self._folder_names(replaced)
        else:
            names = self._folder.names("*.parquet") if None in replaced else []
        if names:
            backup.create()
            self._folder.move_data_to(backup, names)
        files = sorted(
            name.rpartition("/")
            for name in replaced
            if name and name.endswith(".parquet")
        )
        for partition, partition_files in groupby(files, key=itemgetter(0)):
            self._retire_files(
                partition, {name for _, _, name in partition_files}, backup
            )

    def _retire_files(self, partition: str, names: set[str], backup: Folder) -> None:
        """Move files to ``backup``. If none would remain, move the whole partition to avoid an empty folder."""
        source, target = (
            folder.child(partition) if partition else folder
            for folder in (self._folder, backup)
        )
        existing_names = set(source.names("*.parquet"))
        if partition and existing_names and existing_names <= names:
            backup.create()
            self._folder.move_data_to(backup, [partition])
        elif existing_names & names:
            target.create()
            source.move_data_to(target, existing_names & names)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.layout.stored_columns)).option(
            "basePath", self._folder.path
        )
        file_expr = f"substring_index(_metadata.file_path, '/', {-2 if self.layout.partitioning else -1}) AS _file"
        return reader.parquet(*paths).selectExpr(*self.layout.columns, file_expr)

    def _paths(self, partitions: Partitions | None) -> list[str]:
        if partitions is None:
            return [self._folder.path]
        return [
            f"{self._folder.path}/{name}" for name in self._folder_names(partitions)
        ]

    def _partition_name(self, time_col: str | None = None) -> str:
        return f"coalesce(string({self.layout.partitioning.value_of(time_col)}), '{_NULL_PARTITION}')"

    def _folder_names(self, partitions: Partitions) -> list[str]:
        """Return the folder names of the given partitions, omitting any that do not exist."""
        values = (
            _NULL_PARTITION if value is None else value
            for value in self.partitions().intersection(partitions)
        )
        return sorted(f"{self.layout.partitioning.name}={value}" for value in values)


def _parse_partition_values(names: Iterable[str]) -> set[str | None]:
    """Parse partition values from names like 'day=2024-03-01' or '2024-03-01'."""
    values = (name.rpartition("=")[2] for name in names)
    return {None if value == _NULL_PARTITION else value for value in values}
