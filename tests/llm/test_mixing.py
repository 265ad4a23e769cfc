import random
from collections import Counter
from itertools import accumulate

import pytest

from barhouse.llm import frames
from barhouse.llm.mixing import mix_sources, named_weights, round_robin_weights
from tests.llm.corpus import (
    SOURCED_DOCUMENT_SCHEMA,
    create_dataframe,
    get_executed_plan,
    with_clashing_columns,
)


def test_stream_is_fair_at_every_prefix_and_stops_at_budget(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    sources = rng.choices(["B", "a", "hot", "é", None], [1, 5, 12, 5, 5], k=900)
    rows = [
        (n, "word " * rng.randint(1, 20), source) for n, source in enumerate(sources)
    ]
    mix = mix_sources(
        create_dataframe(spark, rows, SOURCED_DOCUMENT_SCHEMA),
        round_robin_weights([3, 1, 2]),
        1.5,
        2,
    )
    documents = mix.documents.collect()
    stream = mix.stream.orderBy("served").collect()
    targets, sizes = (
        {row.source: row[name] for row in documents}
        for name in ("target", "source_size")
    )
    budget = 1.5 * sum(sizes.values())
    per_weight = (budget - 2 * sizes["B"] - 2 * sizes["é"]) / 4
    expected = {
        "B": 2 * sizes["B"],
        "a": per_weight,
        "hot": 2 * per_weight,
        "é": 2 * sizes["é"],
        None: per_weight,
    }
    assert targets == pytest.approx(expected)

    assert [entry.served for entry in stream] == list(
        accumulate(entry.size for entry in stream)
    )
    assert budget - 20 < stream[-1].served <= budget
    served_by_source = Counter()
    for entry in stream:
        served_by_source[entry.source] += entry.size
        assert entry.finish == served_by_source[entry.source] / targets[entry.source]
        assert all(
            -1e-6 < entry.finish * target - served_by_source[source] <= 20.001
            for source, target in targets.items()
        )
    copy_counts = Counter(entry.doc_id for entry in stream)
    assert all(
        row.taken == copy_counts[row.doc_id] * row.size <= 2 * row.size
        for row in documents
    )
    assert [entry.doc_id for entry in stream[:20]] != sorted(
        entry.doc_id for entry in stream[:20]
    )
    assert not any(
        keyword in get_executed_plan(mix.documents)
        for keyword in ("Python", "Arrow", "RDD")
    )

    reordered_mix = mix_sources(
        create_dataframe(spark, rows[::-1], SOURCED_DOCUMENT_SCHEMA).coalesce(3),
        round_robin_weights([3, 1, 2]),
        1.5,
        2,
    )
    assert sorted(reordered_mix.documents.collect()) == sorted(documents)


def test_apply_avoids_shuffle_when_ids_exceed_broadcast_threshold(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 2_000)
    rng = random.Random(2)
    sources = rng.choices(["a", "hot", "unwanted", None], [2, 6, 1, 2], k=601)
    rows = [
        (n, "word " * rng.randint(0, 9), source)
        for n, source in zip([None, *range(600)], sources)
    ]
    docs = create_dataframe(spark, rows, SOURCED_DOCUMENT_SCHEMA)
    mix = mix_sources(
        docs, named_weights({"a": 5, "hot": 3, None: 3}), share=1, max_epochs=3, seed=7
    )
    copy_counts = Counter(entry.doc_id for entry in mix.stream.collect())
    assert {
        copy_counts[n] for n, text, source in rows if text and source != "unwanted"
    } == {0, 1, 2, 3}

    mixed_df = mix.apply(docs)
    assert Counter(row.doc_id for row in mixed_df.collect()) == copy_counts
    assert "hashpartitioning" not in get_executed_plan(mixed_df)


def test_handles_edge_case_rows(spark):
    selected_rows = [
        (3, "long " * 50_000, "a"),
        (4, "one word\ttwo", None),
        (5, "x", "a"),
        (5, "x", "a"),
        (None, "x", "a"),
    ]
    rows = [
        (1, None, "a"),
        (2, " \n", "blank"),
        (6, "not wanted", "other"),
        *selected_rows,
    ]
    docs = with_clashing_columns(create_dataframe(spark, rows, SOURCED_DOCUMENT_SCHEMA))
    mix = mix_sources(
        docs, named_weights({"a": 1, "blank": 5, None: 1}), share=9, max_epochs=2
    )
    assert sorted(
        map(tuple, mix.documents.select("doc_id", "size", "target", "taken").collect()),
        key=str,
    ) == [
        (1, 0, 100_006, 0),
        (2, 0, 0, 0),
        (3, 50_000, 100_006, 100_000),
        (4, 2, 4, 4),
        (5, 1, 100_006, 2),
        (5, 1, 100_006, 2),
        (6, 2, 0, 0),
        (None, 1, 100_006, 2),
    ]
    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns and {
        row.copies for row in mixed_df.collect()
    } == {"the caller's"}
    assert Counter(
        map(tuple, mixed_df.select(SOURCED_DOCUMENT_SCHEMA.names).collect())
    ) == Counter(selected_rows * 2)


def test_finish_time_ties_are_broken_by_source(spark):
    docs = create_dataframe(
        spark, [(1, "x y", "b"), (2, "x y", "a")], SOURCED_DOCUMENT_SCHEMA
    )
    mix = mix_sources(docs, named_weights({}, 1), 0.5)
    assert dict(mix.documents.select("doc_id", "taken").collect()) == {1: 0, 2: 2}


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            create_dataframe(spark, [], SOURCED_DOCUMENT_SCHEMA),
            round_robin_weights([1]),
        ).documents.count()
        == 0
    )
