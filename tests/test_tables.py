from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from barhouse import scratch
from barhouse.operators.frames import SchemaError, conform_to_schema
from barhouse.sources.folders import Folder
from barhouse.sources.layout import Layout
from barhouse.sources.warehouse import BRONZE, GOLD, LAYERS, SILVER, Warehouse
from tests.building import bar, make_bars, make_day_summary, days, make_date, values
from tests.comparing import list_data_files, get_query_plan


def test_init_layers_creates_only_missing_tables(warehouse):
    warehouse.open(SILVER).append(days(make_day_summary("coin", "01-01", 1)))
    assert warehouse.init_layers() == {"bronze": True, "silver": False, "gold": True}
    assert not any(warehouse.init_layers().values())
    assert [warehouse.read(layout).count() for layout in LAYERS] == [0, 1, 0]
    assert dict(warehouse.read(GOLD).dtypes) == GOLD.columns


def test_append_resolves_columns_by_name_and_rejects_unknown_columns(warehouse):
    bronze = warehouse.open(BRONZE)
    input_df = make_bars(
        bar("coin", "01-01", 5, volume=2), bar("coin", None, 6)
    ).select("volume", "close", "ts", "series")
    bronze.append(input_df)
    drifted_df = input_df.withColumnRenamed("volume", "Volume_(BTC)")
    with pytest.raises(SchemaError, match="Volume_"):
        bronze.append(drifted_df)
    bronze.append(conform_to_schema(drifted_df, aliases={"Volume_(BTC)": "volume"}))
    assert (
        values(bronze.read(), "open", "close", "volume")
        == [(None, 5, 2)] * 2 + [(None, 6, 1)] * 2
    )


def test_upsert_replaces_whole_rows_without_rewriting_other_partitions(warehouse):
    silver = warehouse.open(SILVER)
    silver.append(
        days(
            make_day_summary("a", "01-01", 1),
            make_day_summary("a", "07-01", 2),
            make_day_summary("b", "07-01", 3),
        )
    )
    files_before = list_data_files(warehouse, SILVER)
    silver.upsert(
        days(make_day_summary("a", "07-01", None), make_day_summary("c", "12-31", 4))
    )
    assert values(silver.read(), "series", "avg_price") == [
        ("a", None),
        ("a", 1),
        ("b", 3),
        ("c", 4),
    ]
    assert (
        list_data_files(warehouse, SILVER)["quarter=2024-01-01"]
        == files_before["quarter=2024-01-01"]
    )


@pytest.mark.parametrize("dates", [["01-01", "01-01"], [None]])
def test_upsert_with_duplicate_or_null_key_leaves_table_unchanged(warehouse, dates):
    silver = warehouse.open(SILVER)
    with pytest.raises(SchemaError, match="break its key"):
        silver.upsert(days(*(make_day_summary("coin", date, 1) for date in dates)))
    assert list_data_files(warehouse, SILVER) == {}


def test_compaction_rewrites_only_partitions_with_many_small_files(warehouse):
    bronze = warehouse.open(BRONZE)
    input_df = make_bars(
        *(bar("coin", "01-01", close) for close in range(40)), bar("coin", "01-02", 40)
    )
    bronze.append(input_df.repartition(20, "close"), regroup=False)
    files_before = list_data_files(warehouse, BRONZE)
    assert bronze.compact() == {"2024-01-01"}
    files_after = list_data_files(warehouse, BRONZE)
    assert (
        len(files_after["day=2024-01-01"]) == 1
        and files_after["day=2024-01-02"] == files_before["day=2024-01-02"]
    )
    assert values(bronze.read(), "close") == list(range(41))


def test_compaction_splits_large_partition_evenly_and_is_idempotent(spark, warehouse):
    bronze = warehouse.open(BRONZE)
    columns = (
        "'coin' AS series",
        "timestamp_ntz '2024-01-01' AS ts",
        "hash(id) AS close",
    )
    bronze.append(spark.range(40_000, numPartitions=1).selectExpr(*columns))
    target_bytes = warehouse.root.child("bronze").size() // 4 + 1
    assert bronze.compact(target_bytes) == {"2024-01-01"} and not bronze.compact(
        target_bytes
    )
    file_sizes = [file.size for file in warehouse.root.child("bronze").files()]
    assert (
        len(file_sizes) == 4
        and max(file_sizes) < 2 * target_bytes
        and bronze.read().count() == 40_000
    )


def test_upsert_rewrites_only_files_with_matching_keys(spark, warehouse):
    silver = warehouse.open(SILVER)
    silver.append(days(make_day_summary("a", "01-01", 1)))
    unaffected_files = silver.files()
    silver.append(days(make_day_summary("a", "01-02", 2)))
    silver.upsert(days(make_day_summary("a", "01-02", 20)))
    assert unaffected_files < silver.files() and values(silver.read(), "avg_price") == [
        1,
        20,
    ]
    assert values(
        spark.read.parquet(f"{warehouse.root.path}/retired/silver/*"), "avg_price"
    ) == [2]
    assert all(warehouse.storage()["silver"])


@pytest.mark.parametrize("moves_done", [1, 2, 3])
def test_next_writer_completes_interrupted_file_swap(
    warehouse, monkeypatch, moves_done
):
    silver = warehouse.open(SILVER)
    silver.append(days(make_day_summary("a", "01-01", 1)))
    silver.append(
        days(make_day_summary("a", "01-02", 2), make_day_summary("a", "07-01", 3))
    )
    original_move, moves = Folder._move, []

    def failing_move(folder, name, *args):
        original_move(folder, name, *args)
        moves.append(name)
        if len(moves) == moves_done:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "_move", failing_move)
        silver.upsert(
            days(make_day_summary("a", "01-02", 20), make_day_summary("a", "07-01", 30))
        )
    assert values(warehouse.open(SILVER).read(), "avg_price") == [1, 20, 30]


def test_single_date_partition_is_written_by_multiple_tasks_without_aqe(
    spark, warehouse, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    input_df = spark.range(999).selectExpr(
        "string(id) AS series", "timestamp_ntz '2024-01-01' AS ts"
    )
    warehouse.open(BRONZE).append(input_df)
    assert len(list_data_files(warehouse, BRONZE)["day=2024-01-01"]) == 8


def test_column_added_to_schema_is_null_in_existing_rows(spark, warehouse):
    warehouse.open(Layout("notes", {"id": "bigint"})).append(spark.range(1))
    evolved_table = Warehouse(spark, warehouse.root.path).open(
        Layout("notes", {"id": "bigint", "text": "string"})
    )
    assert values(evolved_table.read(), "id", "text") == [(0, None)]


def test_key_date_range_is_pushed_down_to_date_sorted_files(warehouse, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    silver = warehouse.open(SILVER)
    silver.append(
        days(*(make_day_summary("a", f"01-{n:02}", n) for n in range(20, 0, -1)))
    )
    assert [row.avg_price for row in silver.read().collect()] == list(range(1, 21))
    keys, partitions = silver.locate(
        days(make_day_summary("a", "01-05", 1)).select(SILVER.key), SILVER.key
    )
    matched_df = keys.join(silver.read(partitions), "left_semi", silver.span(keys))
    assert "GreaterThanOrEqual(trade_date,2024-01-05)" in get_query_plan(
        matched_df
    ) and values(matched_df, "avg_price") == [5]


def test_read_prunes_unselected_partitions(warehouse):
    bronze = warehouse.open(BRONZE)
    bronze.append(
        make_bars(
            bar("coin", "01-01", 1), bar("coin", "01-02", 2), bar("coin", None, 3)
        )
    )
    selected_df = bronze.read(["2024-01-02", None])
    assert values(selected_df, "close") == [2, 3]
    assert "InMemoryFileIndex(2 paths)" in get_query_plan(selected_df)


@pytest.mark.parametrize(
    "layout", [BRONZE, Layout("flat", BRONZE.columns)], ids=["partitioned", "flat"]
)
@pytest.mark.parametrize("moves_done", [0, 1, 2, 3])
def test_next_writer_completes_interrupted_swap(
    warehouse, monkeypatch, layout, moves_done
):
    table = warehouse.open(layout)
    table.append(
        make_bars(bar("a", "01-01", 1), bar("b", "01-01", 2), bar("a", "01-02", 3))
    )
    original_move, moves = Folder.move_data_to, []

    def failing_move(folder, *args):
        if len(moves) < moves_done:
            original_move(folder, *args)
            moves.append(folder)
        if len(moves) == moves_done:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped"
    ), table.change() as transaction:
        patch.setattr(Folder, "move_data_to", failing_move)
        transaction.add(table.read().filter("series = 'b'"))
        transaction.add(make_bars(bar("a", "01-01", 10)))
        transaction.clear(table.partitions())

    assert values(warehouse.open(layout).read(), "close") == [2, 10]
    warehouse.open(layout).append(make_bars(bar("a", "01-02", 4)))
    assert values(warehouse.open(layout).read(), "close") == [2, 4, 10]


@pytest.mark.parametrize("renames_done", [0, 1, 2])
def test_commit_is_atomic_when_interrupted_between_steps(
    spark, warehouse, monkeypatch, renames_done
):
    bronze = warehouse.open(BRONZE)
    bronze.append(make_bars(bar("a", "01-01", 1), bar("a", "01-02", 2)))
    original_rename, renames = Folder.rename_note, []

    def failing_rename(folder, name, new_name):
        if len(renames) == renames_done:
            raise OSError("stopped")
        original_rename(folder, name, new_name)
        renames.append(name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "rename_note", failing_rename)
        bronze.replace(make_bars(bar("a", "01-01", 10)))

    for _ in range(2):
        reopened_table = Warehouse(spark, warehouse.root.path).open(BRONZE)
        assert values(reopened_table.read(), "close") == (
            [10] if renames_done else [1, 2]
        )


def test_replace_removes_old_rows_but_retains_their_files(spark, warehouse):
    warehouse.init_layers()
    warehouse.open(BRONZE).append(make_bars(bar("a", "01-01", 1), bar("a", "01-02", 2)))
    warehouse.open(BRONZE).replace(make_bars(bar("a", "01-02", 20)))
    warehouse.create_views()
    assert values(spark.table("bronze"), "close") == [20]
    assert values(
        spark.read.parquet(f"{warehouse.root.path}/retired/bronze/*"), "close"
    ) == [1, 2]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    input_df = spark.range(30_000, numPartitions=2).selectExpr(
        "string(id) AS series", "date '2024-01-01' AS trade_date"
    )
    flaky_df = input_df.mapInArrow(fail_first_attempt, input_df.schema)
    materialized_df, metrics = scratch.materialize_with_metrics(
        flaky_df, count=F.count("*")
    )
    warehouse.open(SILVER).append(flaky_df, regroup=False)
    assert (
        metrics["count"]
        == materialized_df.count()
        == warehouse.read(SILVER).count()
        == 30_000
    )


def test_failed_computation_leaves_table_unchanged(warehouse):
    silver = warehouse.open(SILVER)
    silver.append(days(make_day_summary("coin", "01-01", 1)))
    with pytest.raises(Exception, match="broken"):
        silver.replace(silver.read().withColumn("avg_price", F.raise_error("broken")))
    assert values(warehouse.read(SILVER), "avg_price") == [1]
    assert warehouse.root.child("staging/silver").names() == []


def test_moved_warehouse_reopens_from_files_alone(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "old"), "month").open(BRONZE).append(
        make_bars(bar("a", "01-09", 1), bar("a", None, 2))
    )
    moved_warehouse = Warehouse(
        spark, str(Path(tmp_path / "old").rename(tmp_path / "new"))
    )
    with pytest.raises(SchemaError, match="was created as"):
        moved_warehouse.open(Layout("bronze", SILVER.columns))
    moved_warehouse.open(BRONZE).replace(
        make_bars(bar("a", "02-02", 3)), ["2024-01-01"]
    )
    assert (
        values(moved_warehouse.open(BRONZE).read(), "close")
        == values(moved_warehouse.read(BRONZE), "close")
        == [2, 3]
    )
    assert values(
        spark.read.parquet(moved_warehouse.root.child("bronze").path), "month"
    ) == [None, make_date("02-01")]
    with pytest.raises(ValueError, match="grain"):
        Warehouse(spark, moved_warehouse.root.path, "day")


def test_open_rejects_folder_with_unmanaged_files(warehouse):
    days(make_day_summary("coin", "01-01", 1)).write.parquet(
        warehouse.root.child("silver").path
    )
    with pytest.raises(SchemaError, match="not created as a table"):
        warehouse.open(SILVER)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(cluster_session)
