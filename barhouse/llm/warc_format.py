"""Serialize and parse WARC 1.1 records and files, per the IIPC's "Zstandard Compression for WARC Files 1.0"."""

import hashlib
import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import quote

import zstandard

# Magic numbers of skippable frames: the dictionary frame, and an extension frame that readers ignore.
DICTIONARY_FRAME = 0x184D2A5D
EXTENSION_FRAME = 0x184D2A50
_FRAME_HEADER = "<II"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
# RFC 3986 punctuation that is exempt from percent-encoding.
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_MIN_TRAINING_RECORDS = 64


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, or return ``about:blank`` if it is null or empty."""
    return quote(url, _URI_PUNCTUATION) if url else "about:blank"


def payload_digest(payload: bytes) -> str:
    return hashlib.sha256(payload).hexdigest()


def build_http_record(
    fields: Mapping[str, object], payload: bytes, revisit: bool
) -> bytes:
    """Build a response record, or a revisit record with HTTP headers but no payload. Null fields are omitted."""
    block = _HTTP_HEAD % len(payload) + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        **fields,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def split_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into its header fields and body."""
    message = io.BytesIO(block)
    message.readline()
    return _read_fields(message), message.read()


def train_dictionary(records: Sequence[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary of at most ``size`` bytes on one or more records."""
    # Repeat records because the trainer rejects too few samples. Fixing k and d avoids a slow parameter search.
    samples = list(records) * -(-_MIN_TRAINING_RECORDS // len(records))
    return zstandard.train_dictionary(size, samples, k=512, d=8).as_bytes()


def skippable_frame(magic: int, body: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER, magic, len(body)) + body


def dictionary_frame(dictionary: bytes) -> bytes:
    """Build a file's leading skippable frame, which contains the compressed dictionary."""
    return skippable_frame(
        DICTIONARY_FRAME,
        zstandard.ZstdCompressor(write_checksum=True).compress(dictionary),
    )


def record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor for per-record frames with the required content size, checksum and dictionary id."""
    return zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )


def read_records(content: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and content block. Raise on corrupt input."""
    magic, size = struct.unpack_from(_FRAME_HEADER, content)
    dictionary = None
    if magic == DICTIONARY_FRAME:
        body = content[struct.calcsize(_FRAME_HEADER) :]
        dict_data = bytes(body[:size])
        content = body[size:]
        is_compressed = dict_data.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(dict_data) if is_compressed else dict_data
        )
    for record in _decompress_frames(content, zstandard.ZstdDecompressor(dictionary)):
        stream = io.BytesIO(record)
        version = stream.readline()
        fields = _read_fields(stream)
        block = stream.read(int(fields.get("content-length", 0)))
        if not version.startswith(b"WARC/") or stream.read() != _BLANK_LINE:
            raise ValueError("A frame does not hold exactly one WARC record")
        yield fields, block


def _decompress_frames(
    content: memoryview, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    """Yield the decompressed content of each frame, ignoring skippable frames."""
    offset = 0
    while offset < len(content):
        decoder, parts = decompressor.decompressobj(), []
        while not decoder.eof:
            chunk = content[offset : offset + io.DEFAULT_BUFFER_SIZE]
            if not chunk:
                raise ValueError("The file ends within a frame")
            parts.append(decoder.decompress(chunk))
            offset += len(chunk) - len(decoder.unused_data)
        if record := b"".join(parts):
            yield record


def _read_fields(stream: io.BytesIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields
