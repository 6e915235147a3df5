"""Compact binary storage for token ids, with random access to individual tokens.

A store is a directory of ``.dac`` files plus a Parquet ``manifest`` table. Each file is a sequence
of segments. A segment encodes about 2 MB of document text as little-endian 64-bit words:

    header: magic bytes ``RTDAC001``, document count, count of non-null document ids
    each document's id
    each document's end offset within the segment, in tokens
    all tokens as a directly addressable code (see ``addressable_codes``)

The manifest has one row per segment: its ``file``, its ``offset`` and ``size`` in words, its
``documents`` and ``tokens`` counts, and ``start``, its global token offset in the store.

Each task attempt writes its own file, and Spark commits the manifest rows of only one attempt.
Files from failed attempts are never listed, and a store is not committed until it has a manifest.
Tasks access files through ``pyarrow.fs``, which supports mounted paths, HDFS and object storage.
"""

import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.llm.addressable_codes import WORD_DTYPE, DacReader, WordSource, encode
from rowtide.llm.tasks import Batches, select_id_and_text, map_batches, iter_text_chunks
from rowtide.llm.texts import to_list_array, run_start_mask
from rowtide.llm.tokenizing import EncodedTexts, make_text_encoder
from rowtide.storage import make_folder, materialize, save, get_uri

_MAGIC = np.frombuffer(b"RTDAC001", WORD_DTYPE)[0]
_HEADER_WORDS = 3
_PAGE_WORDS = 512
# Bin size, in tokens, for the range join between positions and segments.
_STRETCH = 1 << 20


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and write a new store in ``doc_id`` order.

    Returns the manifest. A null or empty text is stored as just ``end_id``. Every row is written:
    duplicate ids are ordered by text hash, and null ids sort last. Empty input produces an empty
    store. One file is written per shuffle partition.
    """
    spark = docs.sparkSession
    encode_texts = make_text_encoder(spark, tokenizer)
    store_uri = make_folder(spark, path)
    sort_keys = F.col("doc_id").asc_nulls_last(), F.col("tie")
    sorted_docs = (
        select_id_and_text(docs)
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    segments = map_batches(
        sorted_docs,
        lambda batches: _write_file(batches, store_uri, encode_texts, end_id),
        "part long, file string, offset long, size long, documents long, tokens long",
    )
    return save(_with_start_offsets(materialize(segments)), f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is an array or, if ``packed`` is set,
    a binary value of little-endian unsigned 32-bit integers.
    """
    store_uri = get_uri(spark, path)

    def read_segments(batches: Batches) -> Batches:
        for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_input_file(store_uri, segment["file"]) as file:
                content = file.read_at(8 * segment["size"], 8 * segment["offset"])
            yield _decode_documents(
                np.frombuffer(content, WORD_DTYPE), segment["start"], packed
            )

    # Repartition for parallelism: the manifest is tiny, but each row is a whole segment to decode.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, _get_shuffle_partitions(spark)
    )
    segments = spark.read.parquet(f"{path}/manifest").repartition(
        num_partitions, "start"
    )
    ids_type = "binary" if packed else "array<long>"
    return map_batches(
        segments,
        read_segments,
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Return the ``token_id`` at each distinct ``position``, dropping out-of-range positions.

    Reads only the pages containing the requested tokens' chunks, bits and ranks.
    """
    spark = positions.sparkSession
    store_uri = get_uri(spark, path)
    segments = spark.read.parquet(f"{path}/manifest").selectExpr(
        "*",
        f"explode(sequence(start DIV {_STRETCH}, (start + tokens - 1) DIV {_STRETCH})) stretch",
    )
    matched_positions = (
        positions.selectExpr(
            "bigint(position) AS position", f"position DIV {_STRETCH} AS stretch"
        )
        .distinct()
        .join(segments, "stretch")
        .filter("position >= start AND position < start + tokens")
        .select("position", "start", "file", "offset")
        .sortWithinPartitions("position")
    )

    def read_tokens(batches: Batches) -> Batches:
        for batch in batches:
            run_starts = np.flatnonzero(run_start_mask(batch["start"].to_numpy()))
            position_groups = np.split(batch["position"].to_numpy(), run_starts[1:])
            for segment, token_positions in zip(
                batch.take(run_starts).to_pylist(), position_groups
            ):
                with _open_input_file(store_uri, segment["file"]) as file:
                    reader = open_segment_reader(
                        PagedWordReader(file), segment["offset"]
                    )
                    token_ids = reader.at(token_positions - segment["start"]).astype(
                        np.int64
                    )
                yield pa.record_batch(
                    {"position": token_positions, "token_id": token_ids}
                )

    return map_batches(matched_positions, read_tokens, "position long, token_id long")


def open_segment_reader(words: WordSource, offset: int = 0) -> DacReader:
    """Open the segment at ``offset`` for reading. ``words`` may be a ``numpy.memmap`` of its file."""
    magic, num_docs = words[np.array([offset, offset + 1])]
    if magic != _MAGIC:
        raise ValueError(f"no token segment starts at word {offset}")
    return DacReader(words, offset + _HEADER_WORDS + 2 * int(num_docs))


class PagedWordReader:
    """Reads words from an open file, loading only the pages that contain them."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        page_ids, buffer_rows = np.unique(indices // _PAGE_WORDS, return_inverse=True)
        page_buffer = np.zeros((len(page_ids), _PAGE_WORDS), WORD_DTYPE)
        for row, page_id in zip(page_buffer, page_ids.tolist()):
            content = self._file.read_at(row.nbytes, page_id * row.nbytes)
            row[: len(content) // 8] = np.frombuffer(content, WORD_DTYPE)
        return page_buffer[buffer_rows.reshape(indices.shape), indices % _PAGE_WORDS]


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _open_input_file(store_uri: str, file_name: str) -> pa.NativeFile:
    file_system, root = FileSystem.from_uri(store_uri)
    return file_system.open_input_file(f"{root}/{file_name}")


def _write_file(
    batches: Batches,
    store_uri: str,
    encode_texts: Callable[[pa.Array], EncodedTexts],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a file and yield its segment metadata once the file is closed."""
    chunks = iter_text_chunks(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.dac"
    file_system, root = FileSystem.from_uri(store_uri)
    segments, offset = [], 0
    with file_system.open_output_stream(f"{root}/{file_name}") as file:
        for chunk in chain([first_chunk], chunks):
            ids, doc_offsets = encode_texts(chunk["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id)
            words = _encode_segment(
                chunk["doc_id"], doc_offsets[1:] + np.arange(1, len(doc_offsets)), ids
            )
            file.write(words.tobytes())
            stats = {"size": len(words), "documents": len(chunk), "tokens": len(ids)}
            segments.append(
                {"part": partition_id, "file": file_name, "offset": offset} | stats
            )
            offset += len(words)
    yield pa.RecordBatch.from_pylist(segments)


def _encode_segment(
    doc_ids: pa.Array, doc_ends: np.ndarray, token_ids: np.ndarray
) -> np.ndarray:
    header = np.array(
        [_MAGIC, len(doc_ids), len(doc_ids) - doc_ids.null_count], WORD_DTYPE
    )
    index = doc_ids.fill_null(0).to_numpy().astype(WORD_DTYPE), doc_ends.astype(
        WORD_DTYPE
    )
    return np.concatenate([header, *index, encode(token_ids)])


def _decode_documents(words: np.ndarray, start: int, packed: bool) -> pa.RecordBatch:
    token_ids = open_segment_reader(words).all()
    num_docs, num_non_null_ids = words[1:_HEADER_WORDS].tolist()
    doc_ids, doc_ends = (
        words[_HEADER_WORDS:][: 2 * num_docs].astype(np.int64).reshape(2, num_docs)
    )
    doc_offsets = np.concatenate([[0], doc_ends])
    if packed:
        rows = pa.array(
            [ids.tobytes() for ids in np.split(token_ids.astype("<u4"), doc_ends[:-1])]
        )
    else:
        rows = to_list_array(token_ids.astype(np.int64), doc_offsets)
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=np.arange(num_docs) >= num_non_null_ids),
            "start": start + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids": rows,
        }
    )


def _with_start_offsets(segments: DataFrame) -> DataFrame:
    """Add each segment's global token offset, using prefix sums within and across files."""

    def sum_prior_tokens(window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("tokens").over(preceding_rows), F.lit(0))

    files = segments.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    file_starts = files.select(
        "part", sum_prior_tokens(Window.orderBy("part")).alias("file_start")
    )
    start = F.col("file_start") + sum_prior_tokens(
        Window.partitionBy("part").orderBy("offset")
    )
    return segments.join(file_starts, "part").select(
        "file", "offset", "size", "documents", "tokens", start.alias("start")
    )
