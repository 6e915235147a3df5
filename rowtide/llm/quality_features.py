"""Language-agnostic text features: character composition, word statistics and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm.texts import (
    CHUNK_ROWS,
    HASH_MULTIPLIER,
    offsets_to_parent_indices,
    split_words,
    texts_to_bytes,
)

# ASCII character classes. Each one's fraction of a text's bytes is a feature.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "brackets_and_quotes": "()[]\"'-",
    "symbols": "#$%&*+/<=>@\\^_`{|}~",
}
_NON_ASCII = len(_BYTE_CLASSES)
_CONTROL = len(_BYTE_CLASSES) + 1
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20
_ROW_INDEX_SHIFT = np.uint64(64 - CHUNK_ROWS.bit_length())

FEATURES = (
    "bytes",
    *_BYTE_CLASSES,
    "non_ascii",
    "control",
    "words",
    "mean_word_bytes",
    "short_words",
    "long_words",
    "repeated_words",
    "top_word",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_phrases",
    "mean_line_bytes",
    "repeated_lines",
    "finished_lines",
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text in a chunk. Empty texts get all zeros."""
    features = (
        _extract_byte_features(texts)
        | _extract_word_features(texts)
        | _extract_line_features(texts)
    )
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float64)


def _extract_byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.where(np.arange(256) < 128, _CONTROL, _NON_ASCII).astype(
        np.uint8
    )
    for class_id, chars in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(chars.encode())] = class_id
    names = [*_BYTE_CLASSES, "non_ascii", "control"]
    data, offsets = texts_to_bytes(texts)
    bin_indices = offsets_to_parent_indices(offsets) * len(names) + byte_to_class[data]
    counts = np.bincount(bin_indices, minlength=len(texts) * len(names)).reshape(
        len(texts), -1
    )
    sizes = np.diff(offsets)
    return {"bytes": sizes, **dict(zip(names, counts.T / np.maximum(sizes, 1)))}


def _extract_word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = _EncodedUnits(split_words(pc.ascii_lower(texts)))
    duplicate_ratio, top_word_ratio = words.repetition(1)
    matches_previous = np.zeros(len(words.codes), bool)
    matches_previous[1:] = (words.codes[1:] == words.codes[:-1]) & (
        words.owner[1:] == words.owner[:-1]
    )
    return {
        "words": words.count,
        "mean_word_bytes": words.mean(words.sizes),
        "short_words": words.mean(words.sizes <= _SHORT_WORD_BYTES),
        "long_words": words.mean(words.sizes >= _LONG_WORD_BYTES),
        "repeated_words": duplicate_ratio,
        "top_word": top_word_ratio,
        "doubled_words": words.mean(matches_previous),
        "repeated_word_pairs": words.repetition(2)[0],
        "repeated_phrases": words.repetition(5)[0],
    }


def _extract_line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = _EncodedUnits(line_lists)
    trimmed = pc.ascii_rtrim_whitespace(line_lists.values)
    has_end_punctuation = pc.not_equal(trimmed, pc.ascii_rtrim(trimmed, '.?"'))
    return {
        "mean_line_bytes": lines.mean(lines.sizes),
        "repeated_lines": lines.repetition(1)[0],
        "finished_lines": lines.mean(
            has_end_punctuation.to_numpy(zero_copy_only=False)
        ),
    }


class _EncodedUnits:
    """Dictionary-encoded words or lines from a chunk of texts."""

    def __init__(self, units: pa.ListArray):
        offsets = units.offsets.to_numpy()
        self.count = np.diff(offsets)
        self.owner = offsets_to_parent_indices(offsets)
        self.sizes = pc.binary_length(units.values).to_numpy()
        self.codes = (
            pc.dictionary_encode(units.values).indices.to_numpy().astype(np.uint64)
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, values, len(self.count)) / np.maximum(
            self.count, 1
        )

    def repetition(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's duplicate n-gram ratio and the share of its most frequent n-gram."""
        num_ngrams = max(len(self.codes) - n + 1, 0)
        hashes = np.zeros(num_ngrams, np.uint64)
        for step in range(n):
            hashes = (hashes + self.codes[step : step + num_ngrams]) * HASH_MULTIPLIER
        parent_idx = self.owner[:num_ngrams]
        keys = parent_idx.astype(np.uint64) << _ROW_INDEX_SHIFT | hashes >> (
            64 - _ROW_INDEX_SHIFT
        )
        keys, counts = np.unique(
            keys[parent_idx == self.owner[n - 1 :]], return_counts=True
        )
        text_idx = (keys >> _ROW_INDEX_SHIFT).astype(np.int64)
        max_counts = np.zeros(len(self.count), np.int64)
        np.maximum.at(max_counts, text_idx, counts)
        total = np.maximum(self.count - n + 1, 1)
        return (
            np.bincount(text_idx, counts - 1, len(self.count)) / total,
            max_counts / total,
        )
