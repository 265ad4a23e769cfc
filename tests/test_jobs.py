from datetime import date

import pytest

from barhouse.operators.metrics import gold_metrics
from barhouse.operators.sketches import active_minutes
from barhouse.plans import gold, loading, silver
from barhouse.schemas import RELOAD_BAR, RESTATEMENT
from barhouse.sources.warehouse import BRONZE, GOLD, SILVER
from tests.building import (
    make_timestamp,
    bar,
    make_bars,
    make_day_summary,
    days,
    make_df,
    make_history,
    make_date,
    payload,
    make_payloads,
    quote_body,
    values,
)
from tests.comparing import assert_same_rows, list_data_files


def test_reload_replaces_entire_range_and_is_idempotent(warehouse):
    existing_rows = [bar("a", f"01-0{n} 12:00", n) for n in range(1, 6)]
    warehouse.open(BRONZE).append(make_bars(*existing_rows, bar("b", "01-02 12:00", 9)))
    files_before = list_data_files(warehouse, BRONZE)
    batch_df = make_df(
        RELOAD_BAR,
        [
            bar("a", ts, close, batch_id=1)
            for ts, close in [("01-02 12:00", 20), ("01-04 12:00", 40), (None, 7)]
        ],
    )
    for _ in range(2):
        loading.apply_reloads(warehouse, batch_df, make_timestamp("02-01"))
        assert values(warehouse.read(BRONZE), "close") == [1, 5, 9, 20, 40]
        assert values(warehouse.read(loading.UNDATED_RELOADS), "close") == [7]
    files_after = list_data_files(warehouse, BRONZE)
    assert "day=2024-01-03" not in files_after
    assert files_after["day=2024-01-05"] == files_before["day=2024-01-05"]


def test_loading_the_same_quotes_again_writes_nothing(warehouse):
    payloads_df = make_payloads(
        payload(1, "01-01", quote_body(a=1)),
        payload(2, "01-01", quote_body(a=2)),
        payload(3, "01-01", "oops"),
    )
    loading.load_quotes(warehouse, payloads_df, make_timestamp("01-02"))
    files_before = list_data_files(warehouse, BRONZE)
    loading.load_quotes(warehouse, payloads_df, make_timestamp("01-03"))
    assert list_data_files(warehouse, BRONZE) == files_before
    assert values(warehouse.read(BRONZE), "close") == [1, 2]
    assert values(warehouse.read(loading.REJECTED_PAYLOADS), "body") == ["oops"]


@pytest.fixture
def late_bars(warehouse):
    """Return a warehouse with one 01-02 bar aggregated into silver and late-arriving bars for 01-01 to 01-03."""
    late_rows = [
        bar("coin", ts, close, loaded_at=make_timestamp("01-04"))
        for ts, close in [("01-01", 5), ("01-02", 30), ("01-03", 40)]
    ]
    warehouse.open(BRONZE).append(make_bars(bar("coin", "01-02", 10), *late_rows))
    warehouse.open(SILVER).append(days(make_day_summary("coin", "01-02", 10)))
    return warehouse


def test_high_water_mark_skips_late_bars(late_bars):
    silver.summarise_new_days(late_bars)
    assert values(late_bars.read(SILVER), "avg_price") == [10, 40]
    files_before = list_data_files(late_bars, SILVER)
    silver.summarise_new_days(late_bars)
    assert list_data_files(late_bars, SILVER) == files_before


@pytest.mark.parametrize(
    ("purged_through", "means"), [("01-01", [5, 20, 40]), ("01-02", [5, 10, 40])]
)
def test_updated_days_include_late_bars_unless_purged(late_bars, purged_through, means):
    silver.summarise_updated_days(
        late_bars, make_timestamp("01-04"), make_date(purged_through)
    )
    assert values(late_bars.read(SILVER), "avg_price") == means


def test_incremental_gold_update_matches_full_rebuild(spark, warehouse):
    warehouse.open(SILVER).append(
        days(
            *make_history("a", range(1, 21), make_date("03-22")),
            *make_history("b", [1, 2], make_date("03-31")),
        )
    )
    gold.refresh(warehouse)
    restatements_df = make_df(
        RESTATEMENT,
        [
            make_day_summary("a", "03-29", None, revision_id=2),
            make_day_summary("a", None, 5, revision_id=3),
        ],
    )
    assert (
        gold.update(warehouse, silver.restate_days(warehouse, restatements_df)).count()
        == 7
    )
    gold.create_view(warehouse, "rebuilt")
    assert_same_rows(warehouse.read(GOLD).collect(), spark.table("rebuilt").collect())
    assert values(warehouse.read(silver.UNDATED_RESTATEMENTS), "revision_id") == [3]


def test_gold_update_extends_lookback_for_sparse_series_and_propagates_deletes(
    spark, warehouse
):
    existing_rows = [
        make_day_summary("sparse", date(2000 + n, 1, 1), n) for n in range(20)
    ] + make_history("dense", range(20), date(2010, 1, 1))
    table = warehouse.open(SILVER)
    table.append(days(*existing_rows))
    gold.refresh(warehouse)
    restated_df = days(make_day_summary("sparse", date(2010, 1, 1), 99))
    deleted_df = days(existing_rows[9], existing_rows[25])
    table.upsert(restated_df, also_delete=deleted_df)
    assert gold.update(warehouse, restated_df.union(deleted_df)).count() == 7 + 6
    assert_same_rows(
        warehouse.read(GOLD).collect(), gold_metrics(table.read()).collect()
    )


def test_refresh_overwrites_only_changed_partitions(warehouse):
    warehouse.open(SILVER).append(
        days(make_day_summary("a", "01-01", 1), make_day_summary("b", "07-01", 2))
    )
    gold.refresh(warehouse)
    files_before = list_data_files(warehouse, GOLD)
    warehouse.open(SILVER).upsert(days(make_day_summary("b", "07-01", None)))
    gold.refresh(warehouse)
    assert values(warehouse.read(GOLD), "avg_price") == [None, 1]
    assert (
        list_data_files(warehouse, GOLD)["quarter=2024-01-01"]
        == files_before["quarter=2024-01-01"]
    )


def test_refresh_removes_stale_gold_rows(warehouse):
    warehouse.open(GOLD).append(
        gold_metrics(
            days(
                make_day_summary("gone", "01-01", 1),
                make_day_summary("gone", "07-01", 1),
            )
        )
    )
    warehouse.open(SILVER).append(days(make_day_summary("coin", "07-01", 1)))
    gold.refresh(warehouse)
    assert values(warehouse.read(GOLD), "series") == ["coin"]


def test_export_is_sorted_across_files(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    gold.export_history(
        gold_metrics(
            days(*make_history("b", range(30)), *make_history("a", range(30)))
        ),
        str(tmp_path / "out"),
        "csv",
    )
    files = sorted((tmp_path / "out").glob("*.csv"))
    rows = [
        line.split(",") for file in files for line in file.read_text().splitlines()[1:]
    ]
    assert len(files) > 1
    assert [(row[0], int(row[2])) for row in rows] == [
        (series, n) for series in "ab" for n in range(1, 31)
    ]
