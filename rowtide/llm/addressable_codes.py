"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Each value is split into chunks, least significant bits first. Level 1 stores the first chunk of
every value, level 2 the second chunk of the values that need one, and so on. A continuation bitmap
per level marks the values that have more chunks, and the rank of a value's bit is its index in the
next level (Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes",
2013).

The encoded layout is a sequence of little-endian 64-bit words:

    number of levels
    chunk width and chunk count, for each level
    for each level: packed chunks, 64 // width per word, least significant first
                    except on the last level: the continuation bitmap, then a rank index
                    holding the number of set bits before every eighth bitmap word
"""

from dataclasses import dataclass
from functools import cache
from typing import Protocol

import numpy as np

WORD_DTYPE = np.dtype("<u8")

_WORDS_PER_RANK = 8
_ONE = np.uint64(1)


class WordSource(Protocol):
    """An array, memory map or file that supports reading words by an array of indices."""

    def __getitem__(self, indices: np.ndarray) -> np.ndarray: ...


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned 32-bit ``values`` using the chunk widths that minimize the encoded size."""
    widths = _find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections.append(_pack(values & np.uint32(2**width - 1), width))
        if level < len(widths):
            values = values >> np.uint32(width)
            has_more = values != 0
            bitmap = np.packbits(
                _pad_to_multiple(has_more, 64 * _WORDS_PER_RANK), bitorder="little"
            )
            popcounts = (
                np.bitwise_count(bitmap.view(WORD_DTYPE))
                .reshape(-1, _WORDS_PER_RANK)
                .sum(axis=1)
            )
            sections += [bitmap.view(WORD_DTYPE), popcounts.cumsum() - popcounts]
            values = values[has_more]
    return np.concatenate([np.array(header, WORD_DTYPE), *sections], dtype=WORD_DTYPE)


@dataclass(frozen=True)
class _Level:
    """A level's chunk width, chunk count and the word offsets of its sections."""

    width: int
    count: int
    chunks: int
    bitmap: int
    ranks: int


class DacReader:
    """Reader for the DAC-encoded sequence at word offset ``start`` in ``words``."""

    def __init__(self, words: WordSource, start: int = 0):
        self._words = words
        num_levels = int(self._read(start, 1)[0])
        self._levels = []
        offset = start + 1 + 2 * num_levels
        for width, count in (
            self._read(start + 1, 2 * num_levels).reshape(-1, 2).tolist()
        ):
            bitmap_offset = offset + -(-count // (64 // width))
            rank_entries = -(-count // (64 * _WORDS_PER_RANK))
            ranks_offset = bitmap_offset + rank_entries * _WORDS_PER_RANK
            self._levels.append(
                _Level(width, count, offset, bitmap_offset, ranks_offset)
            )
            offset = ranks_offset + rank_entries

    def __len__(self) -> int:
        return self._levels[0].count

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at ``positions``, reading at most ten words per value and level."""
        positions = np.asarray(positions, np.int64)
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError(f"positions must lie between 0 and {len(self) - 1}")
        values = np.zeros(len(positions), WORD_DTYPE)
        pending = np.arange(len(positions))
        shift = 0
        for level in self._levels:
            word_idx, slot = np.divmod(positions, 64 // level.width)
            chunks = self._words[level.chunks + word_idx] >> (
                slot * level.width
            ).astype(WORD_DTYPE)
            values[pending] |= (chunks & np.uint64(2**level.width - 1)) << np.uint64(
                shift
            )
            if level is not self._levels[-1]:
                has_more, ranks = self._bits_and_ranks(level, positions)
                pending = pending[has_more]
                positions = ranks[has_more]
                shift = shift + level.width
        return values.astype(np.uint32)

    def all(self) -> np.ndarray:
        """Decode all values in order, without using the rank index."""
        high_bits = None
        for level in reversed(self._levels):
            packed = self._read(level.chunks, level.bitmap - level.chunks)
            values = _unpack(packed, level.width)[: level.count]
            if high_bits is not None:
                bitmap = self._read(level.bitmap, level.ranks - level.bitmap).view(
                    np.uint8
                )
                continued_idx = np.flatnonzero(
                    np.unpackbits(bitmap, bitorder="little").view(bool)
                )
                values[continued_idx] |= high_bits << np.uint32(level.width)
            high_bits = values
        return high_bits

    def _read(self, start: int, count: int) -> np.ndarray:
        return self._words[np.arange(start, start + count)]

    def _bits_and_ranks(
        self, level: _Level, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        block_idx, bit_in_block = np.divmod(positions, 64 * _WORDS_PER_RANK)
        word_idx, bit_idx = np.divmod(bit_in_block, 64)
        offsets = np.arange(_WORDS_PER_RANK)
        bitmap = self._words[
            level.bitmap + block_idx[:, None] * _WORDS_PER_RANK + offsets
        ]
        word = bitmap[np.arange(len(positions)), word_idx]
        mask = _ONE << bit_idx.astype(WORD_DTYPE)
        ranks = self._words[level.ranks + block_idx].astype(np.int64)
        ranks += (np.bitwise_count(bitmap) * (offsets < word_idx[:, None])).sum(
            axis=1, dtype=np.int64
        )
        return word & mask != 0, ranks + np.bitwise_count(word & (mask - _ONE))


def _find_optimal_widths(values: np.ndarray) -> tuple[int, ...]:
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    chunk_counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << low_bit) for low_bit in range(1, max_bits)),
    ]

    @cache
    def find_best_split(low_bit: int) -> tuple[float, tuple[int, ...]]:
        """Return the minimum size in bits and its level widths for the bits from ``low_bit`` up."""
        candidates = [
            (
                chunk_counts[low_bit] * 64 / (64 // (max_bits - low_bit)),
                (max_bits - low_bit,),
            )
        ]
        for width in range(1, max_bits - low_bit):
            size, widths = find_best_split(low_bit + width)
            bits_per_value = 64 / (64 // width) + 1 + 1 / _WORDS_PER_RANK
            candidates.append(
                (size + chunk_counts[low_bit] * bits_per_value, (width, *widths))
            )
        return min(candidates)

    return find_best_split(0)[1]


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    slots = _pad_to_multiple(chunks, 64 // width).reshape(-1, 64 // width)
    words = np.zeros(len(slots), WORD_DTYPE)
    for slot, column in enumerate(slots.T):
        words |= column.astype(WORD_DTYPE) << np.uint64(slot * width)
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    slots = np.empty((len(words), 64 // width), np.uint32)
    for slot, column in enumerate(slots.T):
        column[:] = (words >> np.uint64(slot * width)) & np.uint64(2**width - 1)
    return slots.ravel()
