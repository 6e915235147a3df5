"""All contamination examples in this file are synthetic, and some are deliberately corrupted."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from rowtide.llm import joins, queries
from rowtide.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.helpers import make_df, read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = [f"word{n}" for n in range(13)]


def make_benchmark_df(spark, texts: list):
    ids = pa.array(range(len(texts)), pa.int64())
    return with_conflicting_columns(
        make_df(spark, item_id=ids, text=pa.array(texts, pa.string()))
    )


def brute_force_alignment(doc: str, item: str) -> tuple | None:
    doc_words, item_words = doc.split(), item.split()
    window_size = min(len(item_words), 13)
    matches = [
        (i, j, mismatches)
        for i in range(len(doc_words) - window_size + 1)
        for j in range(len(item_words) - window_size + 1)
        if (
            mismatches := sum(
                map(
                    str.__ne__,
                    doc_words[i : i + window_size],
                    item_words[j : j + window_size],
                )
            )
        )
        <= (2 if window_size == 13 else 0)
    ]
    if window_size < 8 or not matches:
        return None
    doc_starts, item_starts, mismatches = zip(*matches)
    item_share = (max(item_starts) + window_size - min(item_starts)) / len(item_words)
    return min(doc_starts), max(doc_starts) + window_size, item_share, min(mismatches)


def test_find_overlaps_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randint(5, 30))) for _ in range(100)]
    docs, items = texts[:70], texts[70:]
    expected = {
        (doc_id, item_id, *overlap)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (overlap := brute_force_alignment(doc, item))
    }
    assert 100 < len(expected) < 1500
    overlaps_df = find_overlaps(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert set(map(tuple, overlaps_df.collect())) == expected


def test_tolerates_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if n in positions else PASSAGE[n] for n in range(13))
        for positions in substitutions
    ]
    flagged_df = flag_contaminated(
        make_documents_df(spark, texts), make_benchmark_df(spark, [" ".join(PASSAGE)])
    )
    assert {
        doc_id: row.contaminated for doc_id, row in collect_by_id(flagged_df).items()
    } == {doc_id: len(positions) == 2 for doc_id, positions in enumerate(substitutions)}


@pytest.mark.parametrize("broadcast_values", [0, joins.BROADCAST_VALUES])
def test_finds_all_overlaps_with_duplicate_items_and_shared_passages(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", broadcast_values)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randint(5, 30))) for _ in range(66)]
    shared_passage = " ".join(f"shared{n}" for n in range(40))
    docs = [*texts[:60], *[shared_passage] * 30]
    items = [*texts[60:] * 3, *(f"{text} {shared_passage}" for text in texts[60:63])]
    shares_by_doc = [
        {
            item_id: overlap[2]
            for item_id, item in enumerate(items)
            if (overlap := brute_force_alignment(doc, item))
        }
        for doc in docs
    ]
    assert 10 < sum(not shares for shares in shares_by_doc) < 50
    input_dfs = make_documents_df(spark, docs), make_benchmark_df(spark, items)
    assert collect_by_id(drop_contaminated(*input_dfs)).keys() == {
        doc_id for doc_id, shares in enumerate(shares_by_doc) if not shares
    }
    assert {
        doc_id: row[2:]
        for doc_id, row in collect_by_id(flag_contaminated(*input_dfs)).items()
    } == {
        doc_id: (
            len(shares),
            best_item_id := max(shares, key=shares.get, default=None),
            shares.get(best_item_id),
        )
        for doc_id, shares in enumerate(shares_by_doc)
    }


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapRule(masks=("1111111",))


def test_flags_only_contaminated_documents_in_sample_corpus(spark, sample_dir):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'\w+', text.casefold()))} "

    items = [normalize(item["text"]) for item in read_rows(sample_dir, "benchmark")]
    docs = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in read_rows(sample_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    actual = collect_by_id(queries.benchmark_leaks(spark, sample_dir))
    assert exact_match_ids and actual.keys() == docs.keys()
    assert all(actual[doc_id].item_share == 1 for doc_id in exact_match_ids)
    for row in actual.values():
        if row.contaminated and row.doc_id not in exact_match_ids:
            assert brute_force_alignment(docs[row.doc_id], items[row.item_id])


def test_handles_edge_case_rows_and_obfuscated_contamination(spark):
    item = "Große " + " ".join(PASSAGE[:8])
    cjk_item = "これは試験のために作られた文章です"
    contaminated_texts = [
        f"{generate_text(1, 300_000)} {item}",
        "“" + item.upper().replace(" ", "!!\u00a0—\n") + "”",
        f"前置き、{cjk_item}。",
        item,
        item,
    ]
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, *contaminated_texts, "clean"],
        [*range(12), 12, 12, None],
    )
    benchmark_df = make_benchmark_df(spark, [None, "", "one", item, item, cjk_item])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_by_id(clean_df).keys() == {*range(9), None}
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 15
    assert flag_contaminated(docs_df.limit(0), benchmark_df).isEmpty()
