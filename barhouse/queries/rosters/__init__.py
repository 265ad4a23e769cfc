"""Reports on payloads from the crew roster service."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.operators import rosters
from barhouse.plans.rosters import ROSTER_MESSAGES, publish_messages
from barhouse.queries.snapshot import Snapshot
from barhouse.sources.landing import read_payloads
from barhouse.sources.warehouse import Warehouse


def roster_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return one message per person in each landed payload, using the fallback roster for invalid payloads."""
    warehouse = Warehouse.scratch(spark)
    publish_messages(
        warehouse, read_payloads(spark, Snapshot(spark, folder).land("roster_payloads"))
    )
    return warehouse.read(ROSTER_MESSAGES).drop("stated_number")


def roster_headcounts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each payload's reported headcount against the number of people it lists."""
    return rosters.check_headcounts(
        rosters.parse_rosters(Snapshot(spark, folder)["roster_payloads"])
    )
