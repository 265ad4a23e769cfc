import gzip
from decimal import Decimal

import pytest
from py4j.protocol import CALL_COMMAND_NAME
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from barhouse.operators import archives
from barhouse.operators.frames import SchemaError
from barhouse.operators.metrics import with_metrics
from barhouse.operators.summaries import daily_summary
from barhouse.plans import loading
from barhouse.schemas import ARCHIVE_LINE
from barhouse.sources.archives import (
    exported_series,
    read_archives,
    read_bundles,
    scan_archives,
    write_archives,
    write_bundles,
)
from barhouse.sources.folders import Folder
from barhouse.sources.warehouse import BRONZE
from tests.awkward import SERIES_NAMES
from tests.building import make_archive, make_timestamp, make_df, make_date, values
from tests.comparing import assert_same_rows

# Missing values span midnight; the first row is 01-01 23:57.
LINES_WITH_GAPS = [
    "Timestamp,Open,High,Low,Close,Volume,Weighted_Price",
    "1704153420,,,,,,",
    "1704153480,100,104,98,102,2,101",
    "1704153540,NaN,NaN,NaN,NaN,NaN,NaN",
    "1704153600.0,,,,,,",
    "1704153660,103,110,101,108,3,106",
    "1704153720,108,112,,111,1,110",
]


def parse_archive_lines(lines):
    return archives.parse_lines(make_df(ARCHIVE_LINE, make_archive("coin", lines)))


def clean_archive_lines(lines, tail=None):
    return archives.clean_rows(
        archives.get_valid_rows(parse_archive_lines(lines)), tail
    )


@pytest.mark.parametrize("volume_name", ["Volume", "Volume_(BTC)"])
def test_forward_fills_all_columns_and_drops_leading_nulls(spark, volume_name):
    daily_df = with_metrics(
        daily_summary(
            clean_archive_lines(
                [
                    LINES_WITH_GAPS[0].replace("Volume", volume_name),
                    *LINES_WITH_GAPS[1:],
                ]
            )
        )
    )
    assert_same_rows(
        daily_df.collect(),
        [
            ("coin", make_date("01-01"), 104, 98, 102.0, 4, 2, 102.0, 600 / 102),
            ("coin", make_date("01-02"), 112, 98, 107.0, 6, 3, 104.5, 1400 / 107),
        ],
    )


def test_tail_limit_applies_after_forward_fill(spark):
    assert values(
        clean_archive_lines(LINES_WITH_GAPS, tail=3), "from_end", "ts", "low"
    ) == [
        (1, make_timestamp("01-02 00:02"), 101),
        (2, make_timestamp("01-02 00:01"), 101),
        (3, make_timestamp("01-02 00:00"), 98),
    ]


def test_all_null_column_drops_all_rows_but_missing_column_drops_none(spark):
    assert (
        clean_archive_lines(["Timestamp,Close,Volume", "1,2,", "2,3,NaN"]).count() == 0
    )
    assert values(
        clean_archive_lines(["Timestamp,Close", "1,2", "2,3"]), "close", "volume"
    ) == [(2, None), (3, None)]


def test_numbers_are_rounded_half_away_from_zero(spark):
    expected = {
        "0.000000005": "0.00000001",
        "-0.000000005": "-0.00000001",
        "0.1234567849999999999999999999999999999999999999": "0.12345678",
        "9999999999.999999994": "9999999999.99999999",
        "0007": "7",
        "1.5E+3": "1500",
        "1e-99": "0",
        "0e99": "0",
        "-0.00E+50": "0",
        "10e1": "100",
    }
    valid_df = archives.get_valid_rows(
        parse_archive_lines(["Timestamp,Close", *(f"9e9,{text}" for text in expected)])
    )
    assert [close for _, close in values(valid_df, "line_no", "close")] == list(
        map(Decimal, expected.values())
    )


def test_invalid_line_reports_leftmost_error(spark):
    # Synthetic lines, deliberately malformed for this test.
    expected_errors = {
        "1,1,1,": ("too_many_fields", None),
        "x,x,x,x": ("too_many_fields", None),
        "1e18,x,1": ("out_of_range", "Volume_(BTC)"),
        "0e99,x,1e10": ("not_a_number", "Timestamp"),
        ",1704153420000": ("out_of_range", "Timestamp"),
        ",-1": ("out_of_range", "Timestamp"),
        "NaN,1,9999999999.999999995": ("out_of_range", "Close"),
        "1,1,1e-999999999": ("not_a_number", "Close"),
        "1,1,1 ": ("not_a_number", "Close"),
        "NAN": ("not_a_number", "Volume_(BTC)"),
        "١": ("not_a_number", "Volume_(BTC)"),
        "Volume_(BTC),Timestamp,Close": ("not_a_number", "Volume_(BTC)"),
    }
    invalid_df = archives.get_invalid_lines(
        parse_archive_lines(
            ["Volume_(BTC),Timestamp,Close", "", "1", ",,", *expected_errors]
        )
    )
    assert {
        row.line: (row.reason, row.column_name) for row in invalid_df.collect()
    } == expected_errors


def test_uncompressed_files_preserve_line_order_across_splits(
    spark, settings, tmp_path
):
    lines = [
        "Timestamp,Close",
        *("" if n % 50 == 0 else f"{n},{n}" for n in range(2000)),
    ]
    (tmp_path / "big coin+50%.csv").write_text("\r\n".join(lines))
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(LINES_WITH_GAPS).encode())
    )
    settings({"spark.sql.files.maxPartitionBytes": "1500"})
    assert_same_rows(
        read_archives(spark, str(tmp_path)).collect(),
        [
            tuple(row.values())
            for row in make_archive("big coin+50%", lines)
            + make_archive("packed", LINES_WITH_GAPS)
        ],
    )


def test_series_files_are_concatenated_in_path_order(spark, tmp_path):
    (tmp_path / "2023.csv").write_text("\n".join(LINES_WITH_GAPS[:3]))
    (tmp_path / "2024.csv").write_text("\n".join(LINES_WITH_GAPS[3:]))
    assert values(
        read_archives(spark, str(tmp_path), F.lit("coin")), "line_no", "line"
    ) == list(enumerate(LINES_WITH_GAPS, start=1))


def test_each_file_is_parsed_with_its_own_header_or_recorded_as_rejected(
    spark, warehouse, tmp_path
):
    contents = {
        "2023/coin.csv": "Timestamp,Close,Volume\n1,100,7",
        "2024/coin.csv": "Volume_(BTC),Timestamp,Close\n8,2,200\n\n9,3\n1,4,1,1",
        "2025/coin.csv": "time,Close,Open\n5,1,1",
        "_hid.csv": "Timestamp,Close\n1,1",
        "void.csv": "",
        "_SUCCESS": "",
    }
    for name, text in contents.items():
        (path := tmp_path / "archives" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    folder = Folder(spark, str(tmp_path / "archives"))
    lines, skipped = scan_archives(folder, folder.files())
    loading.load_archives(warehouse, lines, make_timestamp("01-01"), skipped=skipped)
    assert values(warehouse.read(BRONZE), "close", "volume") == [
        (100, 7),
        (200, 8),
        (200, 9),
    ]
    assert values(warehouse.read(loading.BAD_LINES), "reason") == ["too_many_fields"]
    rejected = values(
        warehouse.read(loading.REJECTED_ARCHIVES), "series", "verdict", "file"
    )
    assert [row[:2] for row in rejected] == [
        ("_hid", "hidden_file"),
        ("coin", "other_columns"),
        ("void", "empty_file"),
    ]
    assert rejected[1][2].endswith("2025/coin.csv")
    with pytest.raises(SchemaError, match="cannot be read"):
        read_archives(spark, folder.path)


def test_small_files_are_batched_into_few_listing_and_read_tasks(
    spark, settings, tmp_path
):
    sc = spark.sparkContext
    names = [f"coin{n}" for n in range(60 * sc.defaultParallelism)]
    for name in names:
        (tmp_path / f"{name}.csv").write_text(f"Timestamp\n{name}")
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "8m",
            "spark.sql.files.openCostInBytes": "4m",
        }
    )
    sc.addJobTag("small files")
    try:
        rows = read_archives(spark, str(tmp_path)).collect()
    finally:
        sc.removeJobTag("small files")
    assert sorted(rows) == sorted(
        row for name in names for row in [(name, 1, "Timestamp"), (name, 2, name)]
    )
    tracker = sc.statusTracker()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag("small files")
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < len(names) / 5
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "4m"


def test_folder_listing_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    names = ["_top", "a/b/ c\n,币%20.csv", *(f"coin{n}/part.csv" for n in range(400))]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name, "utf-8")
    (tmp_path / "bare" / "empty").mkdir(parents=True)
    folder = Folder(spark, str(tmp_path))
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    assert folder.child("bare").files() == folder.child("bare/empty").files() == []
    original_send_command = client.send_command

    def spy_send_command(command, *args, **kwargs):
        calls.append(command.startswith(CALL_COMMAND_NAME))
        return original_send_command(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", spy_send_command)
    stats = {name: (tmp_path / name).stat() for name in sorted(names)}
    assert folder.files() == [
        (name, stat.st_size, stat.st_mtime_ns // 10**6) for name, stat in stats.items()
    ]
    assert 0 < sum(calls) < 100


def test_large_file_loads_only_last_rows_by_line_number(
    spark, warehouse, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "300000"})
    (tmp_path / "archives").mkdir()
    lines = [
        "Timestamp,Close",
        *(f"{-n % 80_000},{'' if n == 50 else n}" for n in range(100_050)),
    ]
    (tmp_path / "archives" / "coin.csv").write_text("\n".join(lines))
    loading.load_archives(
        warehouse,
        read_archives(spark, str(tmp_path / "archives")),
        make_timestamp("01-01"),
    )
    bronze_stats = (
        warehouse.read(BRONZE)
        .selectExpr("count(*)", "min(close)", "max(close)")
        .first()
    )
    assert tuple(bronze_stats) == (100_000, 49, 100_049)
    assert values(
        warehouse.read(loading.LOAD_MANIFEST), "cleaned_rows", "batch_rows"
    ) == [(100_050, 100_000)]


def test_loading_small_files_scans_lines_twice(spark, warehouse):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    lines = make_df(ARCHIVE_LINE, make_archive("coin", LINES_WITH_GAPS)).coalesce(1)
    loading.load_archives(
        warehouse,
        lines.mapInArrow(count_scanned_rows, lines.schema),
        make_timestamp("01-01"),
    )
    assert rows_scanned.value == 2 * len(LINES_WITH_GAPS)


def test_export_preserves_series_names_and_line_order(spark, tmp_path):
    lines = ["\ufeffTimestamp", "", '"2",\\', " 1", ""]
    rows = [
        row
        for name in [*SERIES_NAMES, "_hid", "..", "币" * 200]
        for row in make_archive(name, lines)
    ]
    write_archives(make_df(ARCHIVE_LINE, rows[::-1]), str(tmp_path))
    actual_df = read_archives(spark, str(tmp_path), exported_series())
    assert_same_rows(actual_df.collect(), [tuple(row.values()) for row in rows])
    assert len(list(tmp_path.rglob("part-*"))) == len(SERIES_NAMES) + 3


def test_long_series_is_written_to_one_file_in_few_ordered_chunks(
    spark, tmp_path, monkeypatch
):
    original_write_text = DataFrameWriter.text
    row_counts = []

    def spy_write_text(writer, path):
        row_counts.append(writer._df.count())
        original_write_text(writer, path)

    monkeypatch.setattr(DataFrameWriter, "text", spy_write_text)
    lines = spark.range(-9000, 21_000, 3).selectExpr(
        "'coin' AS series", "id AS line_no", "'\ufeff' || id AS line"
    )
    write_archives(lines.repartition(5), str(tmp_path))
    (file,) = tmp_path.rglob("part-*")
    assert file.read_text("utf-8") == "\ufeff" + "".join(
        f"\ufeff{n}\n" for n in range(-9000, 21_000, 3)
    )
    assert 1 < sum(row_counts) < 10


def test_bundle_round_trip_preserves_series_names_and_lines(spark, tmp_path):
    lines = [
        "",
        " ",
        '"',
        '""',
        '"a",\\"',
        "\\",
        "#1",
        " 1, 2 ",
        "\t",
        "null",
        "﻿Timestamp",
        "a\0b",
    ]
    rows = [
        row
        for name in [*SERIES_NAMES, "two\nlines"]
        for row in make_archive(name, lines)
    ]
    write_bundles(make_df(ARCHIVE_LINE, rows), str(tmp_path))
    assert_same_rows(
        read_bundles(spark, str(tmp_path)).collect(),
        [tuple(row.values()) for row in rows],
    )
