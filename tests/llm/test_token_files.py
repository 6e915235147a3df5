import struct
import zlib
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm import addressable_codes
from rowtide.llm.__main__ import main
from rowtide.llm.addressable_codes import WORD_DTYPE, DacReader
from rowtide.llm.token_files import (
    read_token_files,
    open_segment_reader,
    lookup_tokens,
    write_token_files,
)
from rowtide.llm.tokenizing import PieceEncoder, get_tokenizer_path
from tests.helpers import make_df, read_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u3000.,:;!?\"')(-aZ7é日\U0001f600",
    *["  ", "'s", "'ll", "word", "<|endoftext|>", "\r\n", "\n\n", "ßж", "\xad", "$"],
]


@cache
def encoders(name: str) -> tuple[PieceEncoder, Tokenizer]:
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return PieceEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1)
)
def test_piece_encoder_matches_reference_tokenizer(name, texts):
    piece_encoder, tokenizer = encoders(name)
    ids, offsets = piece_encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_piece_encoder_splits_edge_case_combinations_correctly():
    piece_encoder, tokenizer = encoders("byte_bpe_50k.json")
    fragments = [" ", "\n", "\xa0", "a", "é", "'", "s", ".", "7", "<|endoftext|>"]
    texts = ["".join(combination) for combination in product(fragments, repeat=4)]
    ids, offsets = piece_encoder.encode(pa.array(texts))
    for text, actual in zip(texts, np.split(ids, offsets[1:-1])):
        assert (
            actual.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text)


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 20_000])
@pytest.mark.parametrize("highest", [0, 50_256, 2**32 - 1])
def test_dac_encoding_round_trips(count, highest):
    rng = np.random.default_rng(count)
    values = (highest ** rng.random(count)).astype(np.uint32)
    values[:1] = highest
    reader = DacReader(addressable_codes.encode(values))
    positions = rng.permutation(count)
    assert np.array_equal(reader.all(), values)
    assert np.array_equal(reader.at(positions), values[positions])
    with pytest.raises(IndexError):
        reader.at([count])


def test_dac_compresses_skewed_values_and_reads_few_words_per_lookup():
    values = (50_000 ** np.random.default_rng(0).random(100_000)).astype(np.uint32)
    words = addressable_codes.encode(values)
    read_sizes = []

    class ReadCountingArray:
        def __getitem__(self, indices):
            read_sizes.append(indices.size)
            return words[indices]

    assert words[0] > 1 and words.nbytes < 0.8 * 2 * len(values)
    assert DacReader(ReadCountingArray()).at([values.argmax()]) == values.max()
    assert sum(read_sizes) <= 12 * words[0]


def test_cli_writes_token_ids_for_entire_corpus(spark, sample_dir, encode, tmp_path):
    main(["stored_token_ids", "--data", sample_dir, "--out", str(tmp_path)])
    expected, start = [], 0
    for doc in sorted(
        read_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = [*encode(doc["text"]), 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc["doc_id"], start, len(ids), checksum))
        start += len(ids)
    assert (
        sorted(map(tuple, spark.read.parquet(f"{tmp_path}/result").collect()))
        == expected
    )
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.glob("store/*.dac"))
        < 2 * start
    )


def test_multi_file_store_supports_edge_case_rows_and_random_access(
    spark, tmp_path, tokenizer_path, encode, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    texts = [generate_text(1, 250_000), *EDGE_CASE_TEXTS, "again", "again", "no id"]
    doc_ids = [-(2**63), *range(9), 2**62, 2**62, None]
    store_dir = str(tmp_path / "a store")
    manifest = write_token_files(
        make_documents_df(spark, texts, doc_ids), store_dir, tokenizer_path, 2
    ).collect()
    assert len(manifest) > len({segment.file for segment in manifest}) > 1
    # Simulate a partial file left by a failed task attempt.
    Path(store_dir, "part-000000-failed.dac").write_bytes(b"RTDAC001")

    rows = read_token_files(spark, store_dir).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in rows] == [
        (doc_id, [*encode(text), 2]) for doc_id, text in zip(doc_ids, texts)
    ]
    token_stream = [token for row in rows for token in row.ids]
    assert all(token_stream[row.start :][: row.n_tokens] == row.ids for row in rows)

    positions = [
        0,
        0,
        *range(7, len(token_stream), 9973),
        *range(len(token_stream) - 90, len(token_stream)),
    ]
    positions_df = make_df(spark, position=[*positions, -1, len(token_stream), None])
    assert dict(lookup_tokens(positions_df, store_dir).collect()) == {
        pos: token_stream[pos] for pos in positions
    }
    last_segment = max(manifest, key=lambda segment: segment.start)
    mapped_words = np.memmap(Path(store_dir, last_segment.file), WORD_DTYPE, "r")
    assert (
        open_segment_reader(mapped_words, last_segment.offset).at([0])
        == token_stream[last_segment.start]
    )


def test_empty_store_round_trips_and_rejects_overwrite(spark, tmp_path, tokenizer_path):
    store_dir = str(tmp_path / "store")
    write_token_files(make_documents_df(spark, []), store_dir, tokenizer_path, 2)
    assert read_token_files(spark, store_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, ["text"]), store_dir, tokenizer_path, 2
        )
