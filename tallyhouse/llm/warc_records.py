"""Serialize and parse individual WARC records as specified in ISO 28500 (WARC 1.0 and 1.1)."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_RECORD_TERMINATOR = b"\r\n\r\n"
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_MAX_LINE_BYTES = 1 << 24


def format_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member, so that a reader can start at any record."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}".encode()
        + _RECORD_TERMINATOR
        + block
        + _RECORD_TERMINATOR
    )
    return zlib.compress(record, level, wbits=31)


def parse_records(stream: BinaryIO) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Yield each record's fields and block, holding one record in memory. Raise ``ValueError`` on invalid framing."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("Something other than a record follows a record.")
        header_lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)).strip(b"\r\n"):
            header_lines.append(line)
        fields = parse_fields(b"".join(header_lines))
        content_length = dict(fields).get("content-length", "")
        block = stream.read(int(content_length)) if content_length.isdecimal() else None
        if block is None or len(block) < int(content_length):
            raise ValueError("A record is cut short or does not state its length.")
        yield fields, block


def parse_fields(header: bytes) -> list[tuple[str, str]]:
    """Parse ``Name: value`` lines in order, lowercasing names and unfolding continuation lines."""
    lines = (
        line.partition(":")
        for line in _LINE_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split(
            "\n"
        )
    )
    return [(name.lower(), value.strip()) for name, colon, value in lines if colon]
