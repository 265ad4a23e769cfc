"""End-to-end tests of the nightly pipeline on CSV and JSON input files."""

import json
import re
from pathlib import Path

import pytest

from barhouse.cli import main
from barhouse.operators.quality import QualityError
from barhouse.operators.sketches import active_minutes
from barhouse.plans import loading, nightly
from barhouse.queries.catalog import QUERIES
from barhouse.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse
from tests.building import make_timestamp, bar, make_date, quote_body, values
from tests.test_archives import LINES_WITH_GAPS

# Thirty days after 01-02 00:01, so only the archive's last two rows fall within the retention period.
RUN_TIME = make_timestamp("02-01 00:01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse with the default partition granularity that a pipeline run would use."""
    return Warehouse(spark, str(tmp_path / "the team's warehouse"))


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str]:
    """Write sample archives and API payloads: 'coin' is valid, 'shut' has no closes and 'drifted' has a bad header."""
    archives_dir = tmp_path / "archives"
    payloads_dir = tmp_path / "replies"
    archives_dir.mkdir()
    payloads_dir.mkdir()
    (archives_dir / "coin.csv").write_text("\n".join([*LINES_WITH_GAPS, "garbage"]))
    (archives_dir / "shut.csv").write_text("Timestamp,Open\n1704067200,5\n")
    (archives_dir / "drifted.csv").write_text("Timestamp,Turnover\n1704067200,5\n")
    payloads = [
        {
            "payload_id": payload_id,
            "received_at": "2024-02-01T00:00:30.123456",
            "status": status,
            "body": quote_body(coin=100),
        }
        for payload_id, status in enumerate([200, 429])
    ]
    (payloads_dir / "replies.json").write_text("\n".join(map(json.dumps, payloads)))
    return str(archives_dir), str(payloads_dir)


def land(
    landing_dir: str, filename: str, payload_id: int, received_at: str, **prices
) -> None:
    payload = {
        "payload_id": payload_id,
        "received_at": make_timestamp(received_at).isoformat(),
        "status": 200,
    }
    Path(landing_dir, filename).write_text(
        json.dumps({**payload, "body": quote_body(**prices)})
    )


def test_strict_quality_gate_failure_leaves_silver_and_gold_unchanged(
    spark, warehouse, inputs
):
    with pytest.raises(QualityError) as exc_info:
        nightly.run_nightly(
            spark,
            *inputs,
            warehouse.root.path,
            RUN_TIME,
            nightly.RunOptions(strict_gate=True)
        )
    assert exc_info.value.null_closes == 1
    assert warehouse.read(SILVER).isEmpty() and warehouse.read(GOLD).isEmpty()


def test_cli_backfills_streams_and_reports(spark, inputs, tmp_path, capsys):
    root_args = ["--root", str(tmp_path / "warehouse")]
    main(["init", *root_args, "--grain", "month"])
    main(["backfill", *root_args, "--archives-dir", inputs[0]])
    main(
        [
            "stream",
            *root_args,
            "--job",
            "ingest",
            "--source",
            inputs[1],
            "--checkpoint",
            str(tmp_path / "progress"),
        ]
    )
    main(["show", *root_args, "--report", "kpis"])
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in [
            "bronze: created",
            "Blocked series: 1",
            "$107.00",
            "7.20%",
            "2 Days",
        ]
    )
    assert Warehouse(spark, root_args[1]).read(BRONZE).count() == 7


def test_cli_lists_all_queries(capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
