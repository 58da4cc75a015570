"""Helpers for processing Arrow string columns as flat NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19


class Words(NamedTuple):
    """Flattened words of a batch of texts, in order. The words of text ``i`` are ``values[first[i]:first[i + 1]]``."""

    values: pa.Array
    first: np.ndarray


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the bytes in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Slice a column into chunks sized for the CPU cache, without splitting individual texts."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    chunk_starts = np.flatnonzero(
        run_starts(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)
    )
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(texts)]))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, with the total size as the last element."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the list sizes of a ragged array, return each element's parent list index and position in that list."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def count_between(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` between each pair of consecutive ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def split_words(texts: pa.Array, separator_mask: np.ndarray) -> Words:
    """Split ``texts`` into words on the bytes flagged in ``separator_mask``."""
    data, offsets = flatten_texts(texts)
    is_word_byte = np.frombuffer(
        data.tobytes().translate((~separator_mask).tobytes()), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(inclusive_ends + 1 - starts)),
        pa.py_buffer(data[is_word_byte]),
    ]
    return Words(
        pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
        np.searchsorted(starts, offsets),
    )
