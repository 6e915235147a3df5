"""An archive of keyed changes, partitioned by day and table, with backfill for any date range.

The layout is ``day=<day>/table=<name>``, and any Parquet reader sees only one version of each day.
A run replaces entire day partitions, so a reprocessed day may have fewer tables or no records, and
other files are untouched. A row's changes are clustered within each day, and each file is sorted
by key.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.expressions import safe_folder_name
from rowtide.functions.times import day_of
from rowtide.operators.capture import filter_captured
from rowtide.operators.envelopes import (
    parse_envelopes,
    payload_size_bytes,
    table_or_unknown,
)
from rowtide.operators.keys import with_business_key
from rowtide.operators.ordering import row_number, with_sliced_windows
from rowtide.operators.sketches import build_key_index, look_up_keys
from rowtide.rules import KeyRules, Profile
from rowtide.sinks.swaps import read_current, swapping
from rowtide.storage import as_pattern, exists, list_names, materialize, path_of

_FILE_SCHEMA = "log_offset BIGINT, captured_at TIMESTAMP, table_name STRING, msg_key STRING, payload STRING"
_ARCHIVE_SCHEMA = f"{_FILE_SCHEMA}, day DATE, table STRING"
# Identify files by relative path (day, table, file name), independent of the mount point.
_FILE_PARTS = 3


@dataclass(frozen=True)
class DailyArchive:
    path: str

    def backfill(
        self,
        log_df: DataFrame,
        profile: Profile,
        rules: KeyRules,
        first_day: date,
        last_day: date,
    ) -> None:
        """Archive the records that match the profile within an inclusive UTC capture date range."""
        if first_day > last_day:
            raise ValueError(
                f"the range of days ends before it starts: {first_day}, {last_day}"
            )
        spark = log_df.sparkSession
        day = day_of("captured_at")
        start = datetime.combine(first_day, time(), UTC)
        end = datetime.combine(last_day, time.max, UTC)
        # Cluster by connector metadata before parsing. The offset is the last range key, so a hot
        # key is still spread across many tasks.
        clustered_df = log_df.filter(
            F.col("captured_at").between(start, end)
        ).repartitionByRange(day, "channel", "record_key", "log_offset")
        messages_df = with_business_key(
            filter_captured(parse_envelopes(clustered_df), profile), rules
        ).select(
            "log_offset",
            "captured_at",
            table_or_unknown().alias("table_name"),
            "msg_key",
            "payload",
            day.alias("day"),
            safe_folder_name(table_or_unknown()).alias("table"),
        )
        with swapping(spark, self.path) as swap:
            sorted_df = messages_df.sortWithinPartitions(
                "day", "table", "msg_key", "log_offset"
            )
            sorted_df.write.partitionBy("day", "table").parquet(swap.new)
            existing, staged = (
                set(list_names(spark, folder)) for folder in (self.path, swap.new)
            )
            for name in sorted(existing | staged):
                if f"day={first_day}" <= name <= f"day={last_day}":
                    swap.replace(
                        [name] if name in existing else [],
                        name if name in staged else None,
                    )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current archive. Filters on ``day`` and ``table`` prune partitions."""
        return self._read_with_files(spark).drop("file")

    def index(self, spark: SparkSession) -> DataFrame:
        """Build a compact key-to-file index that can be saved and passed to ``replay``."""
        file_keys_df = self._read_with_files(spark).selectExpr(
            "file", "msg_key AS entity_key"
        )
        return build_key_index(file_keys_df, "file")

    def files_holding(self, index_df: DataFrame, keys_df: DataFrame) -> list[str]:
        """List files that may contain a requested ``msg_key``: index hits and unindexed files."""

        def collect_files(df: DataFrame) -> set[str]:
            return {row.file for row in df.select("file").distinct().collect()}

        matches_df = look_up_keys(
            index_df, keys_df.selectExpr("msg_key AS entity_key"), "file"
        )
        pruned_files = collect_files(index_df) - collect_files(matches_df)
        return [
            path_of(uri)
            for uri in self.read(keys_df.sparkSession).inputFiles()
            if "/".join(uri.split("/")[-_FILE_PARTS:]) not in pruned_files
        ]

    def replay(self, index_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Return all archived messages for each given ``msg_key``, with ``key_seq`` by arrival."""
        distinct_keys_df = materialize(keys_df.select("msg_key").distinct())
        file_patterns = map(as_pattern, self.files_holding(index_df, distinct_keys_df))
        archive_df = keys_df.sparkSession.read.schema(_FILE_SCHEMA).parquet(
            *file_patterns, recursiveFileLookup=True
        )
        matched_df = materialize(
            archive_df.join(distinct_keys_df, "msg_key", "left_semi")
        )
        return with_sliced_windows(
            matched_df, ["msg_key"], ["log_offset"], key_seq=row_number()
        )

    def _read_with_files(self, spark: SparkSession) -> DataFrame:
        if not exists(spark, self.path):
            return spark.createDataFrame([], f"{_ARCHIVE_SCHEMA}, file STRING")
        relative_path = F.substring_index("_metadata.file_path", "/", -_FILE_PARTS)
        return read_current(
            spark,
            self.path,
            _ARCHIVE_SCHEMA,
            lambda df: df.withColumn("file", relative_path),
        )


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Compute message count, distinct keys, payload bytes and offset range per day and table."""
    return archive_df.groupBy("day", "table_name").agg(
        F.count("*").alias("messages"),
        F.count_distinct("msg_key").alias("distinct_keys"),
        F.sum(payload_size_bytes()).alias("payload_bytes"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )
