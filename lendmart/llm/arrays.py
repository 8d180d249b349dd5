"""Offset and index helpers for task-local NumPy and Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_GATHER_BATCH_SIZE = 1 << 18


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def batch_slices(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose lengths sum to at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def gather_and_concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> Iterator[pa.ListArray]:
    """Gather ``lists`` at ``indices`` and concatenate them into one list per segment defined by ``offsets``.

    Results are yielded in consecutive batches, so a task can emit one batch before building the next.
    """
    for batch_slice in batch_slices(np.diff(offsets), _GATHER_BATCH_SIZE):
        batch_offsets = offsets[batch_slice.start : batch_slice.stop + 1]
        gathered = lists.take(indices[batch_offsets[0] : batch_offsets[-1]])
        yield pa.ListArray.from_arrays(
            gathered.offsets.take(batch_offsets - batch_offsets[0]), gathered.values
        )
