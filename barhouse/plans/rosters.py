"""Job that builds messages from crew roster payloads."""

from pyspark.sql import DataFrame

from barhouse.operators import rosters
from barhouse.plans.loading import quarantine_malformed_lines
from barhouse.sources.layout import Layout
from barhouse.sources.warehouse import Warehouse

ROSTER_MESSAGES = Layout(
    "roster_messages",
    {
        "payload_id": "bigint",
        "position": "int",
        "name": "string",
        "craft": "string",
        "message": "string",
        "used_fallback": "boolean",
        "stated_number": "int",
    },
)


def publish_messages(
    warehouse: Warehouse,
    payloads: DataFrame,
    fallback: rosters.Roster = rosters.FALLBACK_ROSTER,
    greeting: str = rosters.DEFAULT_GREETING,
) -> None:
    """Overwrite ``roster_messages`` with one message per listed person, plus the payload's reported headcount."""
    parsed = rosters.parse_rosters(
        quarantine_malformed_lines(warehouse, payloads), fallback
    )
    warehouse.open(ROSTER_MESSAGES).replace(rosters.build_messages(parsed, greeting))
