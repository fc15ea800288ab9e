"""Vectorised steps on the Arrow batches inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 4096


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs begins when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of several runs laid end to end, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Runs laid end to end, as an Arrow column of lists."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Let every bit of 64-bit values affect all others. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of a string or binary column laid end to end, and their offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def text_slices(texts: pa.Array) -> list[slice]:
    """Cut a column between rows into pieces that bound a task's working memory. A long text stays whole."""
    sizes = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES // CHUNK_ROWS
    )
    firsts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*firsts.tolist(), len(texts)])]


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the :func:`text_slices` of their column ``text``."""
    return (batch[piece] for batch in batches for piece in text_slices(batch["text"]))
