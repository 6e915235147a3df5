"""Persistent streaming state, partitioned so that each batch reads only the segments it needs."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.storage import exists

# Segment numbers wrap around, bounding both the directory count and the segments read per batch.
NUM_SEGMENTS = 4096


def segment_column(segment_key: Column) -> Column:
    return F.pmod(segment_key, F.lit(NUM_SEGMENTS)).cast("int").alias("segment")


def collect_affected_segments(df: DataFrame, segment_key: Column) -> set[int]:
    return {
        row.segment
        for row in df.select(segment_column(segment_key)).distinct().collect()
    }


def shift_segments(segments: Iterable[int], *shifts: int) -> set[int]:
    return {
        (segment + shift) % NUM_SEGMENTS for segment in segments for shift in shifts
    }


@dataclass(frozen=True)
class SegmentedRowStore:
    """Append-only store partitioned as ``path/segment=<n>``, where related rows share a segment.

    Rows never expire, but old segments are not read until a late record needs them. A retried
    batch appends its rows again, so readers must tolerate duplicates.
    """

    path: str

    def append(self, df: DataFrame, segment_key: Column) -> None:
        segmented_df = df.select("*", segment_column(segment_key)).hint(
            "rebalance", "segment"
        )
        segmented_df.write.mode("append").partitionBy("segment").parquet(self.path)

    def read(
        self, spark: SparkSession, segments: Iterable[int], schema: StructType
    ) -> DataFrame | None:
        """Read the given segments, or return None if none of them exist."""
        segment_paths = (
            f"{self.path}/segment={segment}" for segment in sorted(segments)
        )
        existing_paths = [path for path in segment_paths if exists(spark, path)]
        return (
            spark.read.schema(schema).parquet(*existing_paths)
            if existing_paths
            else None
        )
