import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rowtide.llm import queries
from rowtide.llm.simhash import (
    _build_grid_masks,
    drop_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
    find_near_duplicate_groups,
    segment_popcounts,
)
from tests.helpers import make_df, read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    split_words,
)


def fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    component_ids = {}
    for root in sorted(fingerprints):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            for candidate in fingerprints.keys() - component_ids.keys():
                if (
                    fingerprints[node] ^ fingerprints[candidate]
                ).bit_count() <= max_distance:
                    component_ids[candidate] = root
                    queue.append(candidate)
    return component_ids


def to_signed_int64(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


@pytest.mark.parametrize("length", [1, 4])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark, length):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "a b c d e", generate_text(1, 300_000)]
    actual = collect_by_id(
        compute_fingerprints(make_documents_df(spark, texts), length)
    )
    assert [actual[doc_id].fingerprint % 2**64 for doc_id in range(len(texts))] == [
        fingerprint(text, length) for text in texts
    ]


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    expected = brute_force_components(fingerprints, 4)
    assert len(set(expected.values())) < len(set(fingerprints.values()))
    assert {
        tuple(row) for row in queries.simhash_groups(spark, sample_dir).collect()
    } == {
        (doc_id, f"{value:016x}", expected[doc_id])
        for doc_id, value in fingerprints.items()
    }


@pytest.mark.parametrize(
    "distance, segment_bits, block_size", [(4, 2, 16), (3, 8, 2048)]
)
def test_groups_match_brute_force_for_chains_and_dense_cells(
    spark, distance, segment_bits, block_size
):
    rng = random.Random(distance)

    def flip_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    fingerprints += [
        flip_bits(value, rng.choice([distance, distance + 1])) for value in fingerprints
    ]
    fingerprints += [
        flip_bits(fingerprints[0], rng.randint(1, 9), bit_width=24) for _ in range(500)
    ]
    for _ in range(40):
        fingerprints.append(flip_bits(fingerprints[-1], distance))
    rng.shuffle(fingerprints)
    fingerprints_df = make_df(
        spark,
        doc_id=range(len(fingerprints)),
        fingerprint=to_signed_int64(fingerprints),
    )
    grouped = collect_by_id(
        group_fingerprints(fingerprints_df, distance, segment_bits, block_size)
    )
    actual = {doc_id: row.component_id for doc_id, row in grouped.items()}
    assert actual == brute_force_components(dict(enumerate(fingerprints)), distance)


@pytest.mark.parametrize("points", [10, 10**8, 10**11])
def test_close_vectors_share_a_cell_at_every_corpus_size(points):
    grid_masks = _build_grid_masks(points, 4, 2)
    rng = random.Random(0)
    for _ in range(2000):
        diff_mask = sum(3 << 2 * segment for segment in rng.sample(range(32), 4))
        assert any(grid_mask & diff_mask == 0 for grid_mask in grid_masks)


def test_segment_popcounts_are_unary_encoded(spark):
    values = [0, 2**64 - 1, 0x0123456789ABCDEF, 0xF0E1D2C3B4A59687]
    popcounts_df = make_df(spark, value=to_signed_int64(values)).select(
        segment_popcounts(F.col("value"), 4)
    )
    for value, (counts,) in zip(values, popcounts_df.collect()):
        for shift in range(0, 64, 4):
            assert counts >> shift & 15 == 2 ** (value >> shift & 15).bit_count() - 1


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    texts = [
        long_text + " tail",
        long_text,
        long_text.upper().replace("É", "é"),
        "b",
        "b",
        None,
        "",
        "c",
        "c",
    ]
    docs_df = make_documents_df(spark, texts, [5, 3, 4, 7, 7, 9, 8, None, None])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        3: 1,
        7: 1,
        8: 1,
        None: 2,
    }


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
