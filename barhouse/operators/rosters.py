"""Parse crew roster API responses: ``{"number": 1, "people": [{"craft": ..., "name": ...}]}``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions import strict_json
from barhouse.operators.frames import with_column_no_pushdown
from barhouse.operators.quotes import is_successful_response

Roster = Sequence[tuple[str, str]]

# Default (name, craft) pairs used when a response is invalid.
FALLBACK_ROSTER: Roster = tuple(
    (f"Crew {n}", "Station A" if n <= 9 else "Station B") for n in range(1, 13)
)

# Per-person message, formatted with name, craft and greeting.
MESSAGE_TEMPLATE = "%s is currently in space flying on the %s! %s"
DEFAULT_GREETING = "Hello! :)"

_REPLY_KEYS = ("number", "people")
_PERSON_KEYS = ("name", "craft")


def parse_rosters(payloads: DataFrame, fallback: Roster = FALLBACK_ROSTER) -> DataFrame:
    """Parse each payload into one row with its ``stated_number`` and ``people`` array.

    The number is read from the response, not derived from the array. If a response lacks an integer
    number or an array of people, both come from ``fallback`` and ``used_fallback`` is set.
    """
    response = F.col("reply")
    body = F.when(is_successful_response(), F.col("body"))
    raw_people = strict_json.array_elements(strict_json.get_field(response, "people"))
    parsed = (
        payloads.distinct()
        .withColumn(
            "parsed", strict_json.parse_body(body, strict_json.record_type(_REPLY_KEYS))
        )
        .withColumn("reply", strict_json.get_root_object(F.col("parsed")))
        .withColumns(
            {
                "number": strict_json.number_text(
                    strict_json.get_field(response, "number")
                ).try_cast("int"),
                "records": F.transform(
                    raw_people,
                    lambda element: strict_json.parse_fields(element, _PERSON_KEYS),
                ),
            }
        )
    )
    use_fallback = F.col("used_fallback")
    fallback_people = F.array(
        *(
            F.struct(F.lit(name).alias("name"), F.lit(craft).alias("craft"))
            for name, craft in fallback
        )
    )
    return with_column_no_pushdown(
        parsed, "used_fallback", F.isnull("number") | F.isnull("records")
    ).select(
        "payload_id",
        "received_at",
        F.when(use_fallback, len(fallback))
        .otherwise(F.col("number"))
        .alias("stated_number"),
        F.when(use_fallback, fallback_people)
        .otherwise(F.transform("records", _parse_person))
        .alias("people"),
        "used_fallback",
    )


def _parse_person(record: Column) -> Column:
    return F.struct(
        *(
            strict_json.string_value(strict_json.get_field(record, key)).alias(key)
            for key in _PERSON_KEYS
        )
    )


def build_messages(
    rosters: DataFrame,
    greeting: str = DEFAULT_GREETING,
    template: str = MESSAGE_TEMPLATE,
) -> DataFrame:
    """Build one message row per listed person. The message is null if the name or craft is missing."""
    people = rosters.select(
        "*", F.posexplode("people").alias("index", "person")
    ).selectExpr(
        "payload_id",
        "index + 1 AS position",
        "person.*",
        "used_fallback",
        "stated_number",
    )
    message = F.when(
        F.isnotnull("name") & F.isnotnull("craft"),
        F.format_string(template, "name", "craft", F.lit(greeting)),
    )
    return people.select(
        "payload_id",
        "position",
        "name",
        "craft",
        message.alias("message"),
        "used_fallback",
        "stated_number",
    )


def check_headcounts(rosters: DataFrame) -> DataFrame:
    """Compare each response's stated headcount with the number of people it lists."""
    return rosters.selectExpr(
        "payload_id",
        "received_at",
        "stated_number",
        "size(people) AS listed_people",
        "size(array_compact(array_distinct(people.craft))) AS crafts",
        "used_fallback",
        "stated_number = size(people) AS agrees",
    )
