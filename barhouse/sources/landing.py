"""Landing folder readers and writers: API responses as JSON Lines, and typed bars as Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators.frames import with_column_no_pushdown
from barhouse.schemas import DELIVERED_BAR, PAYLOAD, RELOAD_BAR, to_ddl

# Spark's default format would truncate timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_payloads(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Replies landed as ``{"payload_id": 1, "received_at": "...", "status": 200, "body": "..."}``.

    A body may hold anything. A line that is no such envelope, as when the poller died while writing it,
    gives a row that has only its text, in ``broken_line``.
    """
    return _parse_envelopes(spark.read.text(path))


def stream_payloads(
    spark: SparkSession, path: str, arrival_bytes: int | None = None
) -> DataFrame:
    """Stream responses from a landing folder, parsed as in ``read_payloads``.

    ``arrival_bytes`` splits a backlog into micro-batches of about that size, oldest files first. Use it only
    for jobs that tolerate out-of-order responses.
    """
    options = {"maxBytesPerTrigger": arrival_bytes} if arrival_bytes else {}
    return _parse_envelopes(spark.readStream.options(**options).text(path))


def write_payloads(payloads: DataFrame, path: str) -> None:
    payloads.write.mode("append").option("timestampNTZFormat", _TIME_FORMAT).json(path)


def stream_bars(spark: SparkSession, path: str) -> DataFrame:
    """Stream bars with their ``loaded_at`` from a landing folder."""
    return spark.readStream.schema(to_ddl(DELIVERED_BAR)).parquet(path)


def stream_reloads(spark: SparkSession, path: str) -> DataFrame:
    """Stream reloaded bars with their ``batch_id`` from a landing folder."""
    return spark.readStream.schema(to_ddl(RELOAD_BAR)).parquet(path)


def write_bars(bars: DataFrame, path: str) -> None:
    bars.write.mode("append").parquet(path)


def _parse_envelopes(lines: DataFrame) -> DataFrame:
    envelope = F.from_json(
        "value",
        f"{to_ddl(PAYLOAD)}, fault string",
        {"columnNameOfCorruptRecord": "fault"},
    )
    is_valid = "envelope.fault IS NULL AND envelope.payload_id IS NOT NULL AND envelope.received_at IS NOT NULL"
    return with_column_no_pushdown(
        lines.filter("trim(value) != ''"), "envelope", envelope
    ).selectExpr(
        *(f"if({is_valid}, envelope.{name}, NULL) AS {name}" for name in PAYLOAD),
        f"if({is_valid}, NULL, value) AS broken_line",
    )
