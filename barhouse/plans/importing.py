"""Jobs that import tables from an existing price database, which may hold only a single instrument."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.operators.archives import OLD_VOLUME_NAME
from barhouse.operators.frames import SchemaError, conform_to_schema
from barhouse.plans import gold
from barhouse.plans.loading import apply_reloads
from barhouse.schemas import BAR, DAY_SUMMARY, Columns
from barhouse.scratch import spilled
from barhouse.sources.warehouse import SILVER, Warehouse

# Aliases for bar columns. Databases case-fold identifiers, so these are matched in lower case.
_COLUMN_ALIASES = {"timestamp": "ts", OLD_VOLUME_NAME.lower(): "volume"}


def import_days(
    warehouse: Warehouse, summaries: DataFrame, series: str | None = None
) -> None:
    """Upsert daily summaries into silver and rebuild gold. Their bars are already purged, so they cannot be recomputed.

    ``series`` identifies the instrument when the source table has no series column.
    """
    warehouse.open(SILVER).upsert(_normalise_schema(summaries, DAY_SUMMARY, series))
    gold.refresh(warehouse)


def import_bars(
    warehouse: Warehouse, bars: DataFrame, run_time: datetime, series: str | None = None
) -> None:
    """Import bars idempotently by overwriting the time range they cover in bronze.

    The source database is read only once. Bars with a null timestamp are quarantined, as in any reload.
    """
    with spilled(
        _normalise_schema(bars, BAR, series).withColumn("batch_id", F.lit(0))
    ) as batch:
        apply_reloads(warehouse, batch, run_time)


def _normalise_schema(df: DataFrame, columns: Columns, series: str | None) -> DataFrame:
    aliases = {
        name: _COLUMN_ALIASES.get(name.lower(), name.lower()) for name in df.columns
    }
    if ("series" in aliases.values()) == (series is not None):
        raise SchemaError("Name a series exactly if the table has no series column")
    conformed = conform_to_schema(df, columns, aliases)
    return (
        conformed if series is None else conformed.withColumn("series", F.lit(series))
    )
