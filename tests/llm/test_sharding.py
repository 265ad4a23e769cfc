from collections import Counter

import pytest
from pyspark.sql import functions as F

from barhouse.llm.sharding import (
    ShardTable,
    assign_shards,
    numbered_shards,
    write_shards,
)
from tests.llm.corpus import create_dataframe, get_executed_plan, with_clashing_columns

SHARD_TABLE = ShardTable(numbered_shards(5), 503)


def test_slots_are_assigned_round_robin_in_preference_order(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        ShardTable, "_preferences", lambda _, shard: iter(preferences[shard])
    )
    assert ShardTable(["c", "a", "b"], 7).owners() == list("babacca")


def test_slots_are_balanced_and_few_are_reassigned_on_shard_removal():
    shards = numbered_shards(64)
    before = ShardTable(shards).owners()
    after = ShardTable(shards[1:]).owners()
    assert set(Counter(before).values()) == {1024, 1025}
    assert sum(
        old != new and old != shards[0] for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), (["a", "a"], 7), (["a"], 9), (["a"], 1), (list("abc"), 2)],
)
def test_rejects_invalid_shard_tables(shards, slots):
    with pytest.raises(ValueError):
        ShardTable(shards, slots)


def test_assigns_rows_to_slot_owner_without_udf_or_shuffle(spark):
    rows = [
        *((n, "a copy") for n in range(3000)),
        (-1, None),
        (-2, ""),
        (-3, "long " * 50_000),
        (7, "x"),
        (None, "x"),
    ]
    docs = with_clashing_columns(create_dataframe(spark, rows)).withColumns(
        {"shard": F.lit(1), "slot": F.lit("old")}
    )
    sharded_df = assign_shards(docs, SHARD_TABLE)
    owners = SHARD_TABLE.owners()
    assignments = sharded_df.select("doc_id", "slot", "shard").collect()
    assert sorted(sharded_df.columns) == sorted(docs.columns) and len(
        assignments
    ) == len(rows)
    assert (
        all(shard == owners[slot] for _, slot, shard in assignments)
        and len(set(assignments)) == len(rows) - 1
    )
    assert min(Counter(row.shard for row in assignments).values()) > 500
    assert not any(
        keyword in get_executed_plan(sharded_df)
        for keyword in ("hashpartitioning", "Python", "Arrow", "RDD")
    )
    assert assign_shards(create_dataframe(spark, []), SHARD_TABLE).count() == 0


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    write_shards(
        create_dataframe(spark, [(n, "text") for n in range(200)]),
        SHARD_TABLE,
        str(tmp_path / "shards"),
    )
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        f"shard={name}" for name in SHARD_TABLE.shards
    ]
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 200
