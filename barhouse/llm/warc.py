"""Write and read web pages as dictionary-compressed WARC archives.

Each record is a separate Zstandard frame, which allows random access. Small frames compress poorly, so a
dictionary is trained on the records and stored in a skippable frame at the start of each file.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barhouse.llm import warc_format
from barhouse.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    materialize,
    sanitize_text,
)
from barhouse.llm.words import block_ranges
from barhouse.sources.folders import Folder

SUFFIX = ".warc.zst"
_PAGE_ID_FIELD = "Barhouse-Page-ID"
_RECORDS_PER_BATCH = 256
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    # Smaller payloads are always stored in full, as a revisit record would save nothing.
    least_revisit_bytes: int = 100
    dictionary_bytes: int = 110 * 1024
    # Dictionary training limits: maximum number of records, and maximum characters per page.
    training_records: int = 2_000
    training_characters: int = 16 * 1024
    level: int = 6
    # Roll over to a new file at this size. Writers and readers hold one file in memory.
    file_bytes: int = 32 * 1024**2


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    settings: ArchiveSettings = ArchiveSettings(),
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to ``.warc.zst`` files in a new folder.

    Payloads are deduplicated: the page with the smallest id becomes the response and the rest become revisit
    records. Files go through Spark's commit protocol, so failed or retried tasks leave no extra records. A naive
    ``captured_at`` is treated as UTC.

    Null html becomes an empty payload, and long html is not truncated. A null or empty URL becomes ``about:blank``,
    and unsafe characters are percent-encoded. Pages with an id take precedence over duplicates with a null id.
    Duplicate rows produce duplicate records of the same type. Extra columns are ignored, and empty input produces
    no archive.
    """
    captured_at = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    render = partial(_render_record, date=captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"))
    pages = pages.select("page_id", "url", sanitize_text("html").alias("html"))
    dictionary = _train_dictionary(pages, render, settings)

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for block in block_ranges(batch["html"])
            for row in batch[block].to_pylist()
        )
        for content in _files(map(render, rows), dictionary, settings):
            yield pa.record_batch({"content": pa.array([content], pa.binary())})

    files = _with_originals(pages, settings.least_revisit_bytes).mapInArrow(
        build_archives, "content binary"
    )
    files.select(F.col("content").cast("string")).write.options(
        maxRecordsPerFile=1, compression="none"
    ).text(path)
    folder = Folder(pages.sparkSession, path)
    for name in folder.names("part-*.txt"):
        if folder.child(name).size():
            folder.rename_note(name, name.removesuffix(".txt") + SUFFIX)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the ``.warc.zst`` files in a folder into one row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``record_id``,
    ``refers_to_record``, ``url``, ``date`` and, if ``payloads`` is true, the ``payload`` of a response. Size and
    digest describe the full payload. A response that does not match its digest fails the read.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = (
            memoryview(content.as_buffer())
            for batch in batches
            for content in batch["content"]
        )
        records = (
            record
            for content in contents
            for record in warc_format.read_records(content)
        )
        captures = (
            record
            for record in records
            if record[0]["warc-type"] in ("response", "revisit")
        )
        for rows in batched(
            (_parse_record(*capture, payloads) for capture in captures),
            _RECORDS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
        .select("content")
    )
    records = files.mapInArrow(parse_archives, from_arrow_schema(_RECORD_SCHEMA))
    return records if payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to add that page id as ``refers_to``, and the payload if it was read."""
    records = materialize(records)
    revisits = records.where("record_type = 'revisit'")
    responses = records.where("record_type = 'response'")
    payload_columns = [name for name in records.columns if name == "payload"]
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_columns
    )
    referenced = originals.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    originals = broadcast_if_small(
        materialize(referenced.dropDuplicates(["refers_to_record"]))
    )
    resolved = revisits.drop(*payload_columns).join(
        originals, "refers_to_record", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _train_dictionary(pages: DataFrame, render, settings: ArchiveSettings) -> bytes:
    truncated = pages.withColumn(
        "html", F.substring("html", 1, settings.training_characters)
    )
    records = [
        render(row.asDict())
        for row in bounded_sample(
            truncated, "page_id", settings.training_records
        ).collect()
    ]
    return (
        warc_format.train_dictionary(records, settings.dictionary_bytes)
        if records
        else b""
    )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original_id`` and ``original_url`` to pages with a duplicate payload."""
    hashed = pages.withColumn("digest", F.unhex(F.sha2("html", 256)))
    first = F.min(F.when(F.isnotnull("page_id"), F.struct("page_id", "url"))).alias(
        "first"
    )
    groups = (
        hashed.where(F.octet_length("html") >= min_bytes)
        .groupBy("digest")
        .agg(first, F.count("*").alias("n"))
    )
    originals = groups.where("n > 1").selectExpr(
        "digest", "first.page_id AS original_id", "first.url AS original_url"
    )
    return hashed.join(
        broadcast_if_small(materialize(originals)), "digest", "left"
    ).drop("digest")


def _render_record(page: dict, date: str) -> bytes:
    payload = page["html"].encode()
    digest = warc_format.payload_digest(payload)

    def make_record_id(page_id: int | None, url: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {date} {digest}').urn}>"

    fields = {
        "WARC-Record-ID": make_record_id(page["page_id"], page["url"]),
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        _PAGE_ID_FIELD: page["page_id"],
    }
    if is_revisit := page.get("original_id") not in (None, page["page_id"]):
        fields["WARC-Refers-To"] = make_record_id(
            page["original_id"], page["original_url"]
        )
        fields["WARC-Refers-To-Target-URI"] = warc_format.target_uri(
            page["original_url"]
        )
        fields["WARC-Refers-To-Date"] = date
    return warc_format.build_http_record(fields, payload, is_revisit)


def _files(
    records: Iterator[bytes], dictionary: bytes, settings: ArchiveSettings
) -> Iterator[bytes]:
    """Yield the contents of size-bounded archive files, each without its final byte.

    Spark's text writer appends a line feed to each file, which becomes the body of the trailing skippable frame.
    """
    compressor = warc_format.record_compressor(dictionary, settings.level)
    header = warc_format.dictionary_frame(dictionary)
    trailer = warc_format.skippable_frame(warc_format.EXTENSION_FRAME, b"\n")[:-1]
    frames = bytearray()
    for record in records:
        frames += compressor.compress(record)
        if len(frames) >= settings.file_bytes:
            yield b"".join([header, frames, trailer])
            frames.clear()
    if frames:
        yield b"".join([header, frames, trailer])


def _parse_record(fields: dict[str, str], block: bytes, include_payload: bool) -> dict:
    http_fields, payload = warc_format.split_http(block)
    is_response = fields["warc-type"] == "response"
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = expected_digest if algorithm == "sha256" else None
    if is_response:
        expected_digest = digest
        digest = warc_format.payload_digest(payload)
        if expected_digest not in (None, digest):
            raise ValueError(
                f"The payload of {fields['warc-record-id']} does not match its digest"
            )
    page_id = fields.get(_PAGE_ID_FIELD.lower())
    size = http_fields.get("content-length")
    return {
        "page_id": int(page_id) if page_id else None,
        "payload_bytes": len(payload) if is_response else size and int(size),
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "url": fields["warc-target-uri"],
        "date": fields["warc-date"],
        "payload": payload if is_response and include_payload else None,
    }
