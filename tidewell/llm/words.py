"""Words of Arrow text columns as arrays: where they lie and a 64-bit hash of each."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidewell.llm.ragged import STEP_CHARS, hash_runs, offsets_of, steps

#: Bytes that part words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = bytes([32, *range(9, 14)])
#: The same and all other ASCII signs but letters and digits.
SIGNS = bytes(b for b in range(128) if not chr(b).isalnum())


def byte_table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass
class Words:
    """Words of consecutive texts: bytes, place and hash of each, and the number per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its n + 1 offsets; a null is an empty text."""
    column = column.fill_null("")
    wide = column.type == pa.large_string()
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, separators: bytes = BLANKS, lower: bool = False) -> Words:
    """All words of a string column; texts part words as separators do."""
    data, offsets = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(column), np.int64))
    inside = ~byte_table(separators)[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    first = inside & opens[:-1]
    first[1:] |= inside[1:] & ~inside[:-1]
    last = inside & opens[1:]
    last[:-1] |= inside[:-1] & ~inside[1:]
    last[-1] = inside[-1]
    starts = np.flatnonzero(first)
    lengths = np.flatnonzero(last) + 1 - starts
    letters = data[inside]
    hashes = hash_runs(_LOWER[letters] if lower else letters, offsets_of(lengths)[:-1], lengths)
    return Words(data, starts, lengths, hashes, np.diff(np.searchsorted(starts, offsets)))


def column_steps(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold a bounded number of bytes (one text at least)."""
    import pyarrow.compute as pc

    return steps(pc.fill_null(pc.binary_length(column), 0).to_pylist(), STEP_CHARS)
