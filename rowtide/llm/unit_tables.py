"""Count the units (words or byte sequences) in a corpus and sum their values per document.

The unit table grows with the corpus and cannot be broadcast, while a join on units would be skewed
by frequent keys. The table is therefore split in two. Units that account for at least
``1 / broadcast_limit`` of the total count (at most ``broadcast_limit`` of them) use a broadcast
lookup, and the rest are joined. The limit affects performance only, never the result.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    map_text_chunks,
    iter_text_chunks,
    sanitized_text,
)
from rowtide.llm.texts import to_list_array, offsets_to_parent_indices

BROADCAST_LIMIT = 1 << 22

# Identifies a scored document even when ids are duplicated or null.
DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")

# A task flushes its partial counts to the shuffle once it exceeds this many distinct units.
_UNITS_PER_TASK = 1 << 19


@dataclass(frozen=True)
class UnitSplitter:
    """A function that splits texts into lists of units, and the SQL type of those units."""

    split: Callable[[pa.Array], pa.ListArray]
    kind: str


def count_units(docs: DataFrame, splitter: UnitSplitter) -> DataFrame:
    """Return each distinct ``unit`` and its ``count``, pre-aggregating within each partition."""

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for chunk in iter_text_chunks(batches):
            chunk_counts = pc.value_counts(splitter.split(chunk["text"]).values)
            buffer.append(pa.table(chunk_counts.flatten(), names=["unit", "count"]))
            if sum(map(len, buffer[1:])) > _UNITS_PER_TASK // 2:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _UNITS_PER_TASK:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    schema = f"unit {splitter.kind}, count long"
    partial_counts = map_batches(docs.select(sanitized_text()), count_partition, schema)
    return partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    combined = pa.concat_tables(tables)
    units = pc.dictionary_encode(combined["unit"].combine_chunks())
    counts = np.bincount(units.indices.to_numpy(), combined["count"].to_numpy())
    return pa.table({"unit": units.dictionary, "count": counts.astype(np.int64)})


def is_frequent(total: int, broadcast_limit: int) -> Column:
    """Return a predicate matching at most ``broadcast_limit`` rows if counts sum to ``total``."""
    return F.col("count") >= math.ceil(total / broadcast_limit)


def lookup_frequent_units(
    docs: DataFrame, splitter: UnitSplitter, frequent_units: DataFrame
) -> DataFrame:
    """Look up each text's units in ``frequent_units``, a bounded table of ``unit`` and ``value``.

    Returns, for each row, ``DOCUMENT_KEY_COLUMNS``, ``units`` (unit count), ``found`` (match
    count), ``value`` (sum of the matched values) and ``others`` (array of unmatched units).
    """
    lookup_table = frequent_units.select("unit", "value").toArrow()
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (
            lookup_table["unit"].combine_chunks(),
            np.append(lookup_table["value"].to_numpy(), 0.0),
        )
    )

    def lookup_chunk(chunk: pa.RecordBatch) -> dict:
        vocabulary, values = broadcast_lookup.value
        unit_lists = splitter.split(chunk["text"])
        offsets = unit_lists.offsets.to_numpy().astype(np.int64)
        indices = (
            pc.index_in(unit_lists.values, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        unmatched = np.flatnonzero(indices == len(vocabulary))
        unmatched_offsets = np.searchsorted(unmatched, offsets)
        return {
            **{name: chunk[name] for name in DOCUMENT_KEY_COLUMNS},
            "units": np.diff(offsets),
            "found": np.diff(offsets - unmatched_offsets),
            "value": np.bincount(
                offsets_to_parent_indices(offsets), values[indices], len(chunk)
            ).astype(float),
            "others": to_list_array(
                unit_lists.values.take(unmatched), unmatched_offsets
            ),
        }

    return map_text_chunks(
        select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text")),
        lookup_chunk,
        "doc_id long, text_hash long, units long, found long, value double, "
        f"others array<{splitter.kind}>",
    )
