"""Check that the skew-handling operators match their brute-force reference implementations."""

import itertools
import math
import random
import threading
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from barhouse import scratch
from barhouse.operators import chunks, intraday, quality
from barhouse.operators.components import connected_components
from barhouse.operators.lookup import Lookup
from barhouse.operators.ordering import Ordering, order_by_line
from barhouse.operators.quantiles import with_group_quantiles
from barhouse.operators.reloads import ReloadRanges
from barhouse.schemas import RELOAD_BAR
from tests.building import make_timestamp, bar, make_bars, make_df, values
from tests.comparing import assert_same_rows, get_query_plan

NUMBERED_ROWS_SCHEMA = {"series": "string", "line_no": "bigint", "value": "bigint"}


@pytest.fixture(scope="module")
def sequences() -> dict[str, list[tuple]]:
    """Return ordered (line_no, value) pairs per series, with runs of nulls and repeats longer than a chunk."""
    rng = random.Random(1)
    runs = [[rng.choice([None, 1, 2])] * rng.choice([1, 1, 2, 15]) for _ in range(80)]
    hot_values = [None] * 12 + list(itertools.chain(*runs))
    return {
        "hot": list(
            zip(
                sorted(rng.sample(range(-200, 600), len(hot_values))),
                hot_values,
                strict=True,
            )
        ),
        "blank": [(1, None), (50, None)],
        "single": [(2**62, 5)],
    }


@pytest.fixture(scope="module")
def numbered(spark, sequences):
    return make_df(
        NUMBERED_ROWS_SCHEMA,
        [
            {"series": s, "line_no": n, "value": v}
            for s, rows in sequences.items()
            for n, v in rows
        ],
    )


@pytest.fixture(
    scope="module", params=[8, 16, None], ids=["chunks of 8", "chunks of 16", "uncut"]
)
def ordering(request, numbered) -> Ordering:
    ordering = order_by_line(numbered, request.param)
    assert ordering.chunks.needed == (request.param is not None)
    return ordering


def filled(rows: list[tuple]) -> list[tuple]:
    filled_values = itertools.accumulate(
        (value for _, value in rows),
        lambda last, value: last if value is None else value,
    )
    return [
        (line_no, value, int(value != original))
        for (line_no, original), value in zip(rows, filled_values, strict=True)
    ]


def test_forward_fill(ordering, numbered, sequences):
    expected = [
        (series, *row) for series, rows in sequences.items() for row in filled(rows)
    ]
    assert_same_rows(ordering.forward_fill(numbered, ["value"]).collect(), expected)


@pytest.mark.parametrize("count", [1, 37, 10_000])
def test_tail(ordering, numbered, sequences, count):
    expected = [
        (series, *row, from_end)
        for series, rows in sequences.items()
        for from_end, row in enumerate(filled(rows)[::-1][:count], start=1)
    ]
    assert_same_rows(ordering.tail(numbered, count, fill=["value"]).collect(), expected)


def test_running_totals(ordering, numbered, sequences):
    totals_df = ordering.running_totals(
        numbered, {"total": F.expr("coalesce(value, 0)")}
    )
    expected = [
        (series, *row, total)
        for series, rows in sequences.items()
        for row, total in zip(
            rows, itertools.accumulate(value or 0 for _, value in rows), strict=True
        )
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_running_computes_forward_and_backward_aggregates(
    ordering, numbered, sequences
):
    actual_df = ordering.running(
        numbered.withColumn("later", F.col("value")), {"value": F.max}, {"later": F.sum}
    )
    expected = []
    for series, rows in sequences.items():
        for line_no, _ in rows:
            preceding = [
                value
                for number, value in rows
                if number <= line_no and value is not None
            ]
            following = [
                value
                for number, value in rows
                if number >= line_no and value is not None
            ]
            expected.append(
                (
                    series,
                    line_no,
                    max(preceding, default=None),
                    sum(following) if following else None,
                )
            )
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("min_length", [1, 3])
def test_runs(ordering, numbered, sequences, min_length):
    runs = [
        (s, list(run))
        for s, rows in sequences.items()
        for _, run in itertools.groupby(rows, lambda row: row[1])
    ]
    expected = [
        (series, run[0][1], run[0][0], run[-1][0], len(run))
        for series, run in runs
        if len(run) >= min_length
    ]
    assert_same_rows(ordering.runs(numbered, "value", min_length).collect(), expected)


@pytest.fixture(scope="module")
def burst(spark):
    """Return skewed data: a third of the rows share one series and second, and half of those share a timestamp."""
    return spark.range(120_000).selectExpr(
        "if(id < 50000, 'hot', string(id % 500)) AS series",
        "timestampadd(MICROSECOND, CASE WHEN id < 20000 THEN 0 WHEN id < 40000 THEN id ELSE id * 30000000 END,"
        " timestamp_ntz '2024-03-01') AS ts",
        "id",
    )


def chunk_sizes(df, chunk_rows: int) -> list[int]:
    chunk_id = chunks.Chunks(df, ["series"], ["ts", "id"], chunk_rows).number
    return values(
        df.filter("series = 'hot'").groupBy(chunk_id.alias("chunk")).count(), "count"
    )


def test_chunk_size_is_bounded_under_timestamp_skew(burst):
    assert max(chunk_sizes(burst, chunk_rows=1_000)) < 2_000


def test_chunk_size_grows_to_limit_boundary_count(burst, monkeypatch):
    monkeypatch.setattr(chunks, "MOST_CUTS", 20)
    assert 1 < len(chunk_sizes(burst, chunk_rows=10)) <= 20


def test_metrics_are_recomputed_on_observation_timeout(numbered, monkeypatch):
    test_finished = threading.Event()
    monkeypatch.setattr(Observation, "get", property(lambda _: test_finished.wait()))
    monkeypatch.setattr(scratch, "OBSERVATION_SECONDS", 0.01)
    assert scratch.materialize_with_metrics(numbered, greatest=F.max("value"))[1] == {
        "greatest": 5
    }
    test_finished.set()


def test_reload_backlog_matches_applying_batches_sequentially(spark):
    rng = random.Random(6)

    def random_timestamp(offset_micros: int, span_micros: int):
        return make_timestamp("01-01") + timedelta(
            microseconds=offset_micros + rng.randrange(span_micros)
        )

    existing_rows = [
        bar(series, random_timestamp(0, 3000), n)
        for n in range(300)
        for series in ("short", "mixed", "untouched")
    ]
    batches = [
        [
            bar("mixed", make_timestamp("01-01").replace(year=1960), -1),
            bar("mixed", random_timestamp(0, 100), -1),
        ]
    ]
    for batch_index in range(120):
        series, start = rng.choice(["short", "mixed", "new"]), rng.randrange(3000)
        batches.append(
            [
                bar(
                    series,
                    random_timestamp(start, rng.choice([1, 20, 300])),
                    -batch_index,
                )
                for _ in range(3)
            ]
        )
    batches += rng.sample(batches, 20)

    expected = existing_rows
    for batch in batches:
        min_ts, *_, max_ts = sorted(row["ts"] for row in batch)
        retained_rows = [
            row
            for row in expected
            if row["series"] != batch[0]["series"] or not min_ts <= row["ts"] <= max_ts
        ]
        expected = retained_rows + batch

    reload_ranges = ReloadRanges(
        make_df(
            RELOAD_BAR,
            [
                {**row, "batch_id": n}
                for n, batch in enumerate(batches)
                for row in batch
            ],
        )
    )
    actual_df = reload_ranges.unclaimed(
        make_bars(*existing_rows).drop("loaded_at")
    ).unionByName(reload_ranges.surviving_rows())
    columns = ["series", "ts", "close"]
    assert values(actual_df, *columns) == sorted(
        tuple(row[name] for name in columns) for row in expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_is_salted_and_matches_broadcast_join(
    spark, settings, numbered, how
):
    lookup_df = spark.createDataFrame(
        [("hot", 0), ("hot", 300), ("single", 0), ("absent", 0)],
        "series string, start int",
    )
    condition = F.expr("line_no >= start")
    expected_df = Lookup(lookup_df).join(numbered, how, condition)
    assert "BroadcastHashJoin" in get_query_plan(expected_df)

    settings({"spark.sql.autoBroadcastJoinThreshold": "10b"})
    salted_df = Lookup(lookup_df, rows_per_salt=20).join(numbered, how, condition)
    assert "_salt" in get_query_plan(salted_df)
    assert salted_df.columns == expected_df.columns
    assert_same_rows(salted_df.collect(), expected_df.collect())


def test_salting_matches_join_keys_of_different_types(spark, settings, numbered):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup = Lookup(
        spark.range(6).selectExpr("struct(int(id) AS value) AS key"),
        ["key"],
        rows_per_salt=10,
    )
    assert (
        lookup.join(numbered.selectExpr("struct(value) AS key", "line_no")).count()
        == numbered.dropna().count()
    )


def test_salting_distributes_hot_key_across_partitions(spark, settings, numbered):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    joined_df = Lookup(numbered.select("series").distinct(), rows_per_salt=10).join(
        numbered
    )
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_quantiles_of_large_groups_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "crowded": [rng.randrange(1000) for _ in range(500)] + [-(2**61), 2**61],
        "copies": [7] * 300 + [1, 9],
        "constant": [4] * 50,
        "small": [3, 1, 2, 10],
    }
    quantiles = {
        "median": Fraction(1, 2),
        "p99": Fraction(99, 100),
        "least": Fraction(1, 10**6),
    }
    input_df = make_df(
        NUMBERED_ROWS_SCHEMA,
        [
            {"series": series, "value": value}
            for series, group in groups.items()
            for value in group
        ],
    )
    actual_df = with_group_quantiles(
        input_df,
        ["series"],
        lambda df, add_quantiles: add_quantiles(df, "value", quantiles),
        largest_sorted=10,
    )
    expected = [
        (
            series,
            *(sorted(group)[math.ceil(q * len(group)) - 1] for q in quantiles.values()),
        )
        for series, group in groups.items()
        for _ in group
    ]
    assert_same_rows(actual_df.select("series", *quantiles).collect(), expected)


@pytest.mark.parametrize("report", [quality.spikes, quality.delivery_delays])
def test_reports_are_independent_of_large_group_threshold(spark, report):
    rng = random.Random(3)
    closes = [
        Decimal(rng.randrange(10**10, 10**10 + 999)).scaleb(-8) for _ in range(200)
    ] + [0, 5000, -9999999999]
    rows = [
        bar(
            "hot",
            make_timestamp("01-01") + timedelta(seconds=n * 1.5),
            close,
            loaded_at=make_timestamp("01-01 00:02"),
        )
        for n, close in enumerate(closes)
    ]
    bars_df = make_bars(
        *rows, bar("cold", "01-01", 1), bar("cold", "01-01", 1), bar("cold", "01-01", 9)
    )
    assert_same_rows(
        report(bars_df, largest_sorted=10).collect(), report(bars_df).collect()
    )


def test_exponential_averages_propagate_across_blocks(spark):
    rng = random.Random(4)
    closes = [rng.choice([-5, 0, 1, 9_999_999_999]) for _ in range(3000)] + [0] * 3000
    timestamps = [
        make_timestamp("01-01") + timedelta(minutes=n) for n in range(len(closes))
    ]
    spans = {"shortest": 2, "fast": 12, "slow": 26, "longest": 500}
    actual_df = intraday.exponential_averages(
        make_bars(*(bar("coin", *row) for row in zip(timestamps, closes, strict=True))),
        spans,
    )
    rows = actual_df.orderBy("ts").collect()
    for name, span in spans.items():
        expected = list(
            itertools.accumulate(
                closes,
                lambda ema, close, span=span: ema + 2 / (span + 1) * (close - ema),
            )
        )
        assert [row[name] for row in rows] == pytest.approx(
            expected, rel=1e-9, abs=1e-150
        )


def test_connected_components_of_path_star_and_shuffled_path_graphs(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(2000, 2060), 60)
    edges = [
        *itertools.pairwise(range(130)),
        *((1099, n) for n in range(1000, 1099)),
        *itertools.pairwise(shuffled_nodes),
        (7, 7),
    ]
    expected = [
        (node, root)
        for root, size in [(0, 130), (1000, 100), (2000, 60)]
        for node in range(root + 1, root + size)
    ]
    assert (
        values(
            connected_components(spark.createDataFrame(edges, "a int, b int")),
            "node",
            "root",
        )
        == expected
    )
