"""Arrow batch and buffer utilities for vectorized text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 21


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about 2 MiB of ``column`` data each. Larger rows are kept whole."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        slice_ids = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into a zero-copy binary array. ``offsets`` are measured in elements, not bytes."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )
