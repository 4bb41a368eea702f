"""Resize Arrow batches within a task so that memory use is independent of row sizes and session settings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def iter_batch_ranges(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Group segments into consecutive ranges of at most `target_size` elements, excluding each range's last segment."""
    batch_ids = offsets[:-1] // target_size
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    return pairwise([*starts.tolist(), len(batch_ids)])


def sliced(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `max_bytes` in `column`, which must have no nulls."""
    for batch in batches:
        for start, stop in iter_batch_ranges(
            lengths_to_offsets(pc.binary_length(batch[column]).to_numpy()), max_bytes
        ):
            yield batch.slice(start, stop - start)


def gathered(batches: Iterable[pa.RecordBatch], min_bytes: int) -> Iterator[pa.Table]:
    """Combine batches into tables, flushing once the buffer reaches `min_bytes`. The last table may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
