import hashlib
import random
import struct
from datetime import datetime

import pytest
import zstandard

from barhouse.llm import warc, warc_format
from tests.llm.corpus import (
    PAGE_SCHEMA,
    collect_by_id,
    create_dataframe,
    generate_text,
    with_clashing_columns,
)

CAPTURED_AT = datetime(2024, 3, 31, 12)
rng = random.Random(1)
TEMPLATE = f"<html><nav>{generate_text(rng, 150)}</nav><main>%s</main><footer>{generate_text(rng, 60)}</footer></html>"
DUPLICATE_PAGE = TEMPLATE % "copied"
PAGES = [
    *(
        (n, f"https://example.org/{n}", TEMPLATE % generate_text(rng, 30))
        for n in range(100, 200)
    ),
    *((n, f"https://example.org/copy/{n}", DUPLICATE_PAGE) for n in range(60, 10, -1)),
    (1, None, None),
    (2, "", ""),
    (3, "https://example.org/a b\r\nWARC-Type: é", "é" * 50),
    (4, "https://example.org/4", "é" * 50),
    (5, "https://example.org/5", "x" * 99),
    (6, "https://example.org/6", "x" * 99),
    (7, "https://example.org/7", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"),
    (8, "https://example.org/8", generate_text(rng, 60_000)),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "pages"
    pages = with_clashing_columns(create_dataframe(spark, PAGES, PAGE_SCHEMA)).coalesce(
        2
    )
    warc.write_archives(
        pages,
        str(path),
        CAPTURED_AT,
        warc.ArchiveSettings(dictionary_bytes=4096, file_bytes=5_000),
    )
    return path


def decompress_records(content: bytes) -> tuple[list[bytes], list[bytes]]:
    """Return a file's zstd frames and their records, decompressing each frame independently."""
    magic, size = struct.unpack("<II", content[:8])
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    frames = []
    records = []
    remaining = content[8 + size :]
    while remaining.startswith(zstandard.FRAME_HEADER):
        header = zstandard.get_frame_parameters(remaining)
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        frames.append(remaining[: len(remaining) - len(decompressor.unused_data)])
        assert header.has_checksum and header.dict_id == dictionary.dict_id() != 0
        assert header.content_size == len(records[-1])
        remaining = decompressor.unused_data
    assert remaining == struct.pack("<II", 0x184D2A50, 1) + b"\n"
    return frames, records


def test_round_trip_preserves_payloads(spark, archives):
    records = collect_by_id(
        warc.resolve_revisits(warc.read_archives(spark, str(archives)))
    )
    assert len(records) == len(PAGES)
    for page_id, _, html in PAGES:
        record, payload = records[page_id], (html or "").encode()
        assert (record.payload, record.payload_bytes) == (payload, len(payload))
        assert record.payload_digest == hashlib.sha256(payload).hexdigest()
    revisits = {
        page_id: record.refers_to
        for page_id, record in records.items()
        if record.record_type == "revisit"
    }
    assert revisits == {4: 3, **dict.fromkeys(range(12, 61), 11)}
    assert records[1].url == records[2].url == "about:blank"
    assert records[3].url == "https://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9"
    assert records[3].date == "2024-03-31T12:00:00Z"


def test_files_start_with_dictionary_that_improves_per_frame_compression(archives):
    files = [
        decompress_records(path.read_bytes()) for path in archives.glob("*.warc.zst")
    ]
    frames, records = (sum(parts, []) for parts in zip(*files))
    assert len(files) > 2 and len(records) == len(PAGES)
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    templated = [
        (frame, record) for frame, record in zip(frames, records) if b"<nav>" in record
    ]
    assert 2 * sum(len(frame) for frame, _ in templated) < sum(
        len(zstandard.compress(r)) for _, r in templated
    )


def test_truncated_or_corrupt_archive_raises(archives):
    # The file is corrupted on purpose for the test.
    content = next(archives.glob("*.warc.zst")).read_bytes()
    with pytest.raises(ValueError, match="ends within a frame"):
        list(warc_format.read_records(memoryview(content[:-20])))
    with pytest.raises(zstandard.ZstdError):
        list(
            warc_format.read_records(
                memoryview(content[:-11] + bytes([content[-11] ^ 1]) + content[-10:])
            )
        )


def test_handles_null_ids_and_duplicate_rows(spark, tmp_path):
    rows = [
        (None, None, DUPLICATE_PAGE),
        (1, "a", DUPLICATE_PAGE),
        (1, "a", DUPLICATE_PAGE),
        (2, "b", DUPLICATE_PAGE),
        (2, "b", DUPLICATE_PAGE),
        (None,),
    ]
    warc.write_archives(
        create_dataframe(spark, rows, PAGE_SCHEMA).coalesce(1),
        str(tmp_path / "odd"),
        CAPTURED_AT,
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "odd"), payloads=False)
    )
    assert sorted(
        map(tuple, records.select("page_id", "record_type", "refers_to").collect()),
        key=str,
    ) == [
        *[(1, "response", None)] * 2,
        *[(2, "revisit", 1)] * 2,
        (None, "response", None),
        (None, "revisit", 1),
    ]


def test_empty_input_writes_no_records_and_existing_path_raises(spark, tmp_path):
    warc.write_archives(
        create_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path / "none"), CAPTURED_AT
    )
    assert (
        warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "none"))).count()
        == 0
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        warc.write_archives(
            create_dataframe(spark, [], PAGE_SCHEMA),
            str(tmp_path / "none"),
            CAPTURED_AT,
        )


def test_trains_dictionary_on_single_empty_page():
    assert warc_format.train_dictionary(
        [warc_format.build_http_record({}, b"", revisit=False)], 110 * 1024
    )
