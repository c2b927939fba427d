"""Words of UTF-8 texts, a bounded part of the text at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

PART_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of a string column in UTF-8; NULL counts as empty."""
    return (value.as_py() or b"" for value in column.cast(pa.binary()))


def parts(text: bytes) -> Iterator[tuple[int, bytes]]:
    """The text in parts of about ``PART_BYTES`` bytes with their places; no word is cut."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + PART_BYTES)
        end = space.start() if space else len(text)
        yield start, text[start:end]
        start = end


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words between ASCII white space, part by part."""
    return filter(None, (part.split() for _, part in parts(text)))
