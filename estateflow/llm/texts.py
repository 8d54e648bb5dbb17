"""Whole texts as flat byte arrays, so that tasks handle words with numpy instead of Python loops.

An Arrow string column already is one byte buffer with offsets. These helpers cut that
buffer into words without copying text into Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text handled at once by one task, in bytes. A longer text is handled alone.
SLICE_BYTES = 4 << 20

WHITE_SPACE = b"\t\n\x0b\x0c\r "


def byte_table(chars: bytes) -> np.ndarray:
    """A lookup table over the 256 byte values that is true for ``chars``."""
    table = np.zeros(256, bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(batches, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes in each, one row at least."""
    for batch in batches:
        size = text_buffer(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(size, size[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each text starts and ends.

    Null texts count as empty.
    """
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, at, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(at, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary array over ``data`` that shares its memory."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def words(texts: pa.Array, in_word: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts in order, with A-Z in lower case, and where each text's words start.

    A word is a longest run of bytes for which the table ``in_word`` is true; tables that
    are true for all bytes over 127 keep characters whole.
    """
    data, at = text_buffer(texts)
    data = LOWER[data]
    inside = in_word[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[at] = True  # a word never runs on into the next text
    first = inside & edges[:-1]
    first[1:] |= inside[1:] & ~inside[:-1]
    last = inside & edges[1:]
    last[:-1] |= inside[:-1] & ~inside[1:]
    starts = np.flatnonzero(first)
    lengths = np.flatnonzero(last) - starts + 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return binary_array(data[inside], offsets), np.searchsorted(starts, at)


def segments(texts: pa.Array, joined: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All bytes of the texts cut into segments, and where each text's segments start.

    ``joined`` is a table over two neighbouring bytes, indexed by ``256 * left + right``; a
    cut is made where it is false.
    """
    data, at = text_buffer(texts)
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        cut[1:-1] = ~joined[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    cut[at] = True
    starts = np.flatnonzero(cut)
    if not len(data):
        return binary_array(data, np.zeros(1, np.int64)), np.zeros(len(at), np.int64)
    return binary_array(data, starts), np.searchsorted(starts, at)


def gather(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[offsets[r]:offsets[r + 1]]`` for each r of ``rows``.

    Returns the values and where each run starts in them, with the end as last element.
    """
    length = (offsets[1:] - offsets[:-1])[rows]
    at = np.concatenate([[0], np.cumsum(length)])
    index = np.arange(at[-1]) + np.repeat(offsets[rows] - at[:-1], length)
    return values[index], at


def list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """An Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def with_columns(batch: pa.RecordBatch, added: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with more columns behind its own."""
    return pa.RecordBatch.from_arrays([*batch.columns, *added.values()], names=[*batch.schema.names, *added])
