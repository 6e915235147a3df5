"""Text encoding from a ``tokenizers`` file, with a per-worker cache of encoded words.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across those
boundaries. Splitting a text where the regex always splits therefore preserves the token ids, and
the pieces repeat so often that few need encoding. Other tokenizers receive unsplit texts.
"""

import codecs
import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rowtide.llm.texts import (
    to_list_array,
    bytes_to_texts,
    lengths_to_offsets,
    ranges,
    texts_to_bytes,
)

# The concatenated token ids of a chunk and the offsets delimiting each text's ids.
EncodedTexts = tuple[np.ndarray, np.ndarray]

_MAX_CACHE_BYTES = 12 * 2**20
# Bytes that may start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Bytes that always terminate a run of letters.
_WORD_TERMINATORS = b"\n!\"#$%&'()*+,-./:;=?"
# Latin, Greek and Cyrillic fall below this code point. Their letter classification is stable
# across recent Unicode versions.
_END_OF_ALPHABETS = chr(0x530)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_text_encoder(
    spark: SparkSession, path: str
) -> Callable[[pa.Array], EncodedTexts]:
    """Return an executor-side function that encodes full texts without adding special tokens.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy.
    """
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda texts: _get_encoder(definition.value).encode(texts)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> "PieceEncoder":
    # Disable tokenizer parallelism by default, since Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(definition)


class PieceEncoder:
    """Produces the same ids as the tokenizer, caching about ``_MAX_CACHE_BYTES`` of pieces."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_at_word_boundaries(json.loads(definition))
        # Whitespace before an added token is split like trailing whitespace, not a word prefix.
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._no_word_leads = _WHITESPACE_LEAD_BYTES + bytes(
            token.content.encode()[0] for token in added
        )
        self._model = self._tokenizer.model
        self._alphabet = _byte_alphabet()
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> EncodedTexts:
        data, text_offsets = texts_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary = _find_word_boundaries(data, text_offsets, self._no_word_leads)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = pc.dictionary_encode(bytes_to_texts(data, piece_offsets))
        id_lists, list_indices = self._encode_distinct(pieces.dictionary)
        id_offsets = id_lists.offsets.to_numpy()
        indices = list_indices[pieces.indices.to_numpy()]
        lengths = np.diff(id_offsets)[indices]
        token_ids = id_lists.values.to_numpy()[ranges(id_offsets[indices], lengths)]
        return (
            token_ids,
            lengths_to_offsets(lengths)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _encode_distinct(self, pieces: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Encode pieces through the cache. Return token id lists and each piece's list index."""
        piece_indices = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(piece_indices >= 0)
        list_indices = np.full(len(pieces), -1)
        list_indices[piece_indices[cache_hits]] = np.arange(len(cache_hits))
        cache_misses = np.flatnonzero(list_indices < 0)
        list_indices[cache_misses] = len(cache_hits) + np.arange(len(cache_misses))
        new_pieces = pieces.take(cache_misses)
        new_ids = self._encode_each(new_pieces)
        # Frequent pieces tend to appear early, so the cache needs no eviction.
        if self._known.nbytes + new_pieces.nbytes <= _MAX_CACHE_BYTES:
            self._known = pa.concat_arrays([self._known, new_pieces])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return (
            pa.concat_arrays([self._known_ids.take(cache_hits), new_ids]),
            list_indices,
        )

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        token_ids, offsets = array("I"), [0]
        for piece in pieces.to_numpy(zero_copy_only=False):
            token_ids.extend(self._encode_piece(piece))
            offsets.append(len(token_ids))
        return to_list_array(np.frombuffer(token_ids, np.uint32), np.array(offsets))

    def _encode_piece(self, piece: str) -> list[int]:
        if (
            self._may_cut
            and piece.removeprefix(" ").isalpha()
            and max(piece) < _END_OF_ALPHABETS
        ):
            # Skip the regex: it never splits a plain word and costs more than the BPE merges.
            word, _ = codecs.charmap_decode(piece.encode(), "strict", self._alphabet)
            return [token.id for token in self._model.tokenize(word)]
        return self._tokenizer.encode(piece, add_special_tokens=False).ids


def _byte_alphabet() -> str:
    """Return the BPE byte-to-character table: Latin-1 if visible, else code points from 256 up."""
    substitutes = map(chr, count(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    )


def _splits_at_word_boundaries(definition: dict) -> bool:
    """Check that a tokenizer is plain byte-level BPE with no added token within or across words."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not model.get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].isalpha()
            or set(token["content"].encode()) & set(b" " + _WORD_TERMINATORS)
            for token in definition.get("added_tokens", ())
        )
    )


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, non_word_leads: bytes
) -> np.ndarray:
    """Mark splits before a word's leading space, around its leading newline, and after the word."""

    def byte_mask(byte_values: bytes) -> np.ndarray:
        lookup_table = bytes(value in byte_values for value in range(256))
        return np.frombuffer(data.tobytes().translate(lookup_table), bool)

    can_start_word = np.append(~byte_mask(non_word_leads), False)
    can_start_word[offsets] = False
    precedes_word = can_start_word[1:-1]
    is_leading_newline = (data[:-1] == ord("\n")) & precedes_word
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & precedes_word | is_leading_newline
    is_boundary[1:-1] |= (
        is_letter[:-1] & byte_mask(_WORD_TERMINATORS)[1:] | is_leading_newline
    )
    return is_boundary
