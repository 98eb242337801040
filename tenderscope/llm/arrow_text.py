"""Texts of an Arrow column as one array of UTF-8 bytes, without a Python object per text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a text column with each text's start and end; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets[:-1], offsets[1:]


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Offset and length of parts of a text column that hold at most this many bytes each, or one text."""
    sizes = np.cumsum(np.append(0, pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)))
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + max_bytes, "right")) - 1)
        yield start, end - start
        start = end
