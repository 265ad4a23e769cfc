from itertools import accumulate

from pyspark.sql import functions as F

from barhouse.llm import frames
from tests.llm.corpus import create_dataframe, get_executed_plan, with_clashing_columns


def test_running_total_accumulates_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    totals_df = frames.running_total(
        spark.range(500), [F.desc("id")], F.col("id") % 7, "total"
    )
    assert dict(totals_df.collect()) == dict(
        zip(range(499, -1, -1), accumulate(n % 7 for n in range(499, -1, -1)))
    )


def test_broadcast_join_is_used_only_within_size_threshold(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = with_clashing_columns(
        create_dataframe(spark, [(1, "a"), (2, "b"), (None, "c")])
    )
    broadcast_join_df = frames.exclude_by_id(
        docs, create_dataframe(spark, [(1,), (None,)])
    )
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 16)
    shuffle_join_df = frames.exclude_by_id(
        docs, create_dataframe(spark, [(1,), (None,)])
    )
    assert "Broadcast" in get_executed_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_executed_plan(shuffle_join_df)
    assert (
        broadcast_join_df.collect()
        == shuffle_join_df.collect()
        == docs.filter("doc_id = 2").collect()
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        frames.bounded_sample(
            spark.range(0, 5000, 1, num_partitions), "id", 40
        ).collect()
        for num_partitions in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 40


def test_materialize_leaves_session_config_unchanged(spark):
    frames.materialize(spark.range(1))
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
