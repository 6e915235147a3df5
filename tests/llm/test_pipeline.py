from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import read_rows, read_table
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, generate_text
from tests.llm.test_simhash import brute_force_components, fingerprint


def read_stage_outputs(output_dir) -> list[pa.Table]:
    return [
        pq.read_table(output_dir / name / "rows") for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path, encode):
    result = (
        corpus_pipeline.run(spark, sample_dir, str(tmp_path)).orderBy("start").collect()
    )
    *tables, _ = read_stage_outputs(tmp_path)
    source = read_table(sample_dir, "documents")
    assert all(table.column_names == source.column_names for table in tables)
    filtered_ids, deduped_ids, decontaminated_ids, mixed_ids = (
        table["doc_id"].to_pylist() for table in tables
    )
    text_by_id = dict(zip(source["doc_id"].to_pylist(), source["text"].to_pylist()))

    labels = read_rows(sample_dir, "labels")
    assert sum(
        (row["doc_id"] in filtered_ids) == row["quality"] for row in labels
    ) > 0.95 * len(labels)
    components = brute_force_components(
        {doc_id: fingerprint(text_by_id[doc_id]) for doc_id in filtered_ids}, 4
    )
    assert sorted(deduped_ids) == sorted(set(components.values())) and len(
        deduped_ids
    ) < len(filtered_ids)
    items = [item["text"] for item in read_rows(sample_dir, "benchmark")]
    contaminated_ids = {
        doc_id
        for doc_id in deduped_ids
        if any(item in text_by_id[doc_id] for item in items)
    }
    assert contaminated_ids and sorted(decontaminated_ids) == sorted(
        set(deduped_ids) - contaminated_ids
    )
    assert (
        set(mixed_ids) < set(decontaminated_ids)
        and 1 < max(Counter(mixed_ids).values()) <= 3
    )
    assert [(row.doc_id, row.n_tokens) for row in result] == [
        (doc_id, len(encode(text_by_id[doc_id])) + 1) for doc_id in sorted(mixed_ids)
    ]

    files = set(tmp_path.rglob("*"))
    rerun_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert (
        rerun_df.orderBy("start").collect() == result
        and set(tmp_path.rglob("*")) == files
    )


@pytest.mark.parametrize("rows", [0, 13])
def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, sample_dir, tmp_path, rows
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        generate_text(2, 50),
        generate_text(2, 50),
        generate_text(3, 50),
    ]
    columns = {
        "doc_id": [*range(11), 10, None],
        "text": texts,
        "source": [None] * 9 + ["a"] * 4,
    }
    docs = pa.table(columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, ["extra"] * 13))[
        :rows
    ]
    pq.write_table(docs, tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        pq.write_table(read_table(sample_dir, name)[:0], tmp_path / f"{name}.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    *tables, _ = read_stage_outputs(tmp_path / "out")
    assert all(table.column_names == docs.column_names for table in tables)
    assert [len(table) for table in tables[:3]] == ([13, 9, 9] if rows else [0, 0, 0])
    assert result_df.count() == len(tables[3]) >= min(rows, 1)
