"""An inverted index from trigrams to the documents that contain them.

The index is partitioned by document, as in code search engines. Each row is a segment holding a
few megabytes of documents and their posting lists. Building and searching need no shuffle, and
even the most common trigram's posting list is bounded by the segment size. The index is
independent of the search patterns, so it can be persisted and reused when they change.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.tasks import select_id_and_text, map_text_chunks
from rowtide.llm.texts import (
    to_list_array,
    offsets_to_parent_indices,
    run_start_mask,
    texts_to_bytes,
)
from rowtide.llm.trigram_queries import MATCH_ALL, AllOf, Query

_SEGMENT_SCHEMA = "doc_ids array<long>, texts array<string>, trigrams array<int>, postings array<array<short>>"


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build a trigram index over the full text of each document.

    ``postings[i]`` lists the segment-local indices of the documents containing ``trigrams[i]``.
    """
    return map_text_chunks(select_id_and_text(docs), _build_segment, _SEGMENT_SCHEMA)


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each indexed document's ``doc_id``, ``text`` and one ``may_match`` flag per query."""
    selective_queries = [
        query for query in dict.fromkeys(queries) if query != MATCH_ALL
    ]
    matches = F.array(*map(_match_postings, selective_queries)).cast(
        "array<array<short>>"
    )
    documents = index.select("doc_ids", "texts", matches.alias("found")).select(
        "found",
        F.posexplode(F.arrays_zip("doc_ids", "texts")).alias("place", "document"),
    )
    match_flags = (
        (
            F.array_contains(
                F.col("found")[selective_queries.index(query)],
                F.col("place").cast("short"),
            )
            if query in selective_queries
            else F.lit(True)
        )
        for query in queries
    )
    return documents.select(
        F.col("document.doc_ids").alias("doc_id"),
        F.col("document.texts").alias("text"),
        F.array(*match_flags).cast("array<boolean>").alias("may_match"),
    )


def _match_postings(query: Query) -> Column:
    """Return the segment-local indices of the documents that satisfy a query."""
    if isinstance(query, bytes):
        trigram_pos = (
            F.array_position("trigrams", int.from_bytes(query)).cast("int") - 1
        )
        return F.coalesce(F.get("postings", trigram_pos), F.array())
    combine = F.array_intersect if isinstance(query, AllOf) else F.array_union
    return reduce(combine, map(_match_postings, query.parts))


def _build_segment(chunk: pa.RecordBatch) -> dict[str, pa.Array]:
    data, offsets = texts_to_bytes(pc.ascii_lower(chunk["text"]))
    data_i64 = data.astype(np.int64)
    doc_indices = offsets_to_parent_indices(offsets)
    pairs = (
        data_i64[:-2] << 32
        | data_i64[1:-1] << 24
        | data_i64[2:] << 16
        | doc_indices[:-2]
    )
    pairs = np.sort(pairs[doc_indices[:-2] == doc_indices[2:]])
    pairs = pairs[run_start_mask(pairs)]
    trigrams = (pairs >> 16).astype(np.int32)
    posting_starts = np.flatnonzero(run_start_mask(trigrams))
    columns = {
        "doc_ids": chunk["doc_id"],
        "texts": chunk["text"],
        "trigrams": trigrams[posting_starts],
        "postings": to_list_array(
            pairs.astype(np.int16), np.append(posting_starts, len(pairs))
        ),
    }
    return {
        name: to_list_array(values, np.array([0, len(values)]))
        for name, values in columns.items()
    }
