"""Test that every report and model runs against a warehouse populated by the pipeline jobs."""

import pytest

from barhouse.operators.frames import conform_to_schema
from barhouse.operators.quality import QualityError
from barhouse.plans import nightly
from barhouse.plans.corrections import apply_corrections
from barhouse.plans.models import MODELS
from barhouse.plans.reports import REPORTS
from barhouse.queries.snapshot import RUN_TIME, Snapshot
from barhouse.schemas import RELOAD_BAR
from barhouse.sources.folders import Folder
from barhouse.sources.warehouse import BRONZE, SILVER, Warehouse


@pytest.fixture(scope="module")
def live(spark, snapshots) -> Warehouse:
    """Return a sample warehouse after a run that failed a strict quality gate, a successful run, and a reload."""
    snapshot = Snapshot(spark, str(snapshots / "sf0.01"))
    warehouse, *input_paths = snapshot.prepare(
        [BRONZE, SILVER], "archive_lines", "quote_payloads"
    )
    # Add a deliberately truncated payload.
    Folder(spark, input_paths[1]).write_note("cut.json", '{"payload_id": 1, "rec')
    run_args = spark, *input_paths, warehouse.root.path, RUN_TIME
    with pytest.raises(QualityError):
        nightly.run_nightly(
            *run_args, nightly.RunOptions(bundles=True, strict_gate=True)
        )
    nightly.run_nightly(*run_args, nightly.RunOptions(bundles=True))
    purged_day_df = (
        snapshot["silver_days"]
        .filter("trade_date = '2024-02-01'")
        .orderBy("series")
        .limit(1)
    )
    batch_df = purged_day_df.selectExpr(
        "1 AS batch_id", "series", "trade_date AS ts", "1 AS close"
    )
    apply_corrections(warehouse, conform_to_schema(batch_df, RELOAD_BAR), RUN_TIME)
    return warehouse


@pytest.mark.parametrize("name", MODELS)
def test_model_predicts_from_stored_parameters(live, name):
    MODELS[name].train(live)
    assert not MODELS[name].predict(live).dropna().isEmpty()
