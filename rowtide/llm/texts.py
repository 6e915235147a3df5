"""Vectorized helpers for processing batches of texts as flat arrays of bytes or words."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are a few dozen times larger than the input text, so task memory scales
# with the chunk size or the longest text, whichever is larger.
CHUNK_BYTES = 1 << 21
CHUNK_ROWS = 1 << 13

# 64-bit golden ratio constant: an odd multiplier that distributes hashes evenly.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Split rows into slices of about ``CHUNK_BYTES`` and at most ``CHUNK_ROWS`` whole texts."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), CHUNK_BYTES // CHUNK_ROWS)
    chunk_ids = lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES
    chunk_starts = np.flatnonzero(run_start_mask(chunk_ids)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets delimiting each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of ``texts_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into non-empty words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and join each text's words with single spaces."""
    words = split_words(pc.ascii_lower(texts))
    return pc.binary_join(words, pa.scalar(" ", words.type.value_type))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
