"""Versioned Parquet tables with atomic commits, so readers never see a partial load."""

import json
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from rowtide.storage import (
    exists,
    list_names,
    published,
    read_text,
    get_size_bytes,
    write_text,
)

_VERSION_COLUMN = "table_version"
_MERGED_ROWS_PATH = "_merged/rows"
# Approximate maximum number of key ranges that a lookup pushes down to the scan.
_KEY_RANGES = 64


@dataclass(frozen=True)
class SnapshotTable:
    """A table that stores each version as a full snapshot in ``path/table_version=<n>``.

    Versions start at 0. Streams use the batch ID as the version, making batch retries idempotent.
    """

    path: str

    def latest_version(self, spark: SparkSession) -> int:
        """Return the highest committed version, or -1 if there is none."""
        return max(self._versions(spark), default=-1)

    def commit(self, df: DataFrame, version: int) -> None:
        """Commit a version unless it already exists. A failed commit leaves the table unchanged."""
        spark = df.sparkSession
        if not exists(spark, self._folder(version)):
            with published(spark, self._folder(version)) as staging_dir:
                self._write(df, version, staging_dir)

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return spark.read.parquet(self._folder(self._resolve(spark, version)))

    def superseded(self, spark: SparkSession) -> list[str]:
        """List directories that can be expired because the latest two versions do not use them."""
        versions = sorted(self._versions(spark))
        referenced = {
            ref for version in versions[-2:] for ref in self._made_of(spark, version)
        }
        return [
            self._folder(version) for version in versions if version not in referenced
        ]

    def _write(self, df: DataFrame, version: int, output_dir: str) -> None:
        df.write.parquet(output_dir)

    def _made_of(self, spark: SparkSession, version: int) -> list[int]:
        return [version]

    def _versions(self, spark: SparkSession) -> list[int]:
        name_parts = (name.partition("=") for name in list_names(spark, self.path))
        return [
            int(value) for column, _, value in name_parts if column == _VERSION_COLUMN
        ]

    def _resolve(self, spark: SparkSession, version: int | None) -> int:
        version = self.latest_version(spark) if version is None else version
        if version < 0:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return version

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={version}"


@dataclass(frozen=True)
class UpsertTable(SnapshotTable):
    """A merge-on-read table where each version upserts by ``keys``, with at most one row per key.

    For each key, the row with the highest ``precedence`` value wins (by default, the latest commit).
    A version's directory exposes only its own rows; its ``_layers`` manifest lists the layers that
    make up the table. When ``max_layers`` is exceeded, the newest layers are compacted, and an older
    layer is included only if it is no larger than their combined size. The bulk of the table is thus
    rewritten only after as much new data has been loaded, so amortized cost scales with load size.
    """

    keys: Sequence[str]
    precedence: str = _VERSION_COLUMN
    max_layers: int = 12

    def read(
        self,
        spark: SparkSession,
        version: int | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest.

        If ``only`` is given, semi-join with it on the first of ``keys``. Files are sorted by that
        key, so Parquet skips most pages when looking up a few integer keys.
        """
        version = self._resolve(spark, version)
        schema, layers = self._layers(spark, version)
        df = self._stacked(
            spark, schema, [self._layer_folder(layer) for layer in layers]
        )
        if only is not None:
            keys_df = only.select(self.keys[0])
            df = df.filter(_build_pushdown_filter(keys_df)).join(
                keys_df, self.keys[0], "left_semi"
            )
        return self._merged(df) if len(layers) > 1 else df.drop(_VERSION_COLUMN)

    def _write(self, df: DataFrame, version: int, output_dir: str) -> None:
        spark = df.sparkSession
        df.sortWithinPartitions(*self.keys).write.parquet(output_dir)
        layers = self._layers(spark, version - 1)[1] if version else []
        new_layer = {
            "version": version,
            "part": "",
            "bytes": get_size_bytes(spark, output_dir),
        }
        if len(layers) >= self.max_layers:
            merge_paths = [f"{output_dir}/part-*"]
            merge_bytes = new_layer["bytes"]
            while layers and (
                len(merge_paths) == 1 or layers[-1]["bytes"] <= merge_bytes
            ):
                merge_bytes += layers[-1]["bytes"]
                merge_paths.insert(0, self._layer_folder(layers.pop()))
            merged_df = self._merged(self._stacked(spark, df.schema, merge_paths))
            merged_df.orderBy(*self.keys).write.parquet(
                f"{output_dir}/{_MERGED_ROWS_PATH}"
            )
            new_layer |= {
                "part": _MERGED_ROWS_PATH,
                "bytes": get_size_bytes(spark, f"{output_dir}/{_MERGED_ROWS_PATH}"),
            }
        manifest = {"schema": df.schema.jsonValue(), "layers": [*layers, new_layer]}
        write_text(spark, f"{output_dir}/_layers", json.dumps(manifest))

    def _made_of(self, spark: SparkSession, version: int) -> list[int]:
        return [layer["version"] for layer in self._layers(spark, version)[1]]

    def _layers(
        self, spark: SparkSession, version: int
    ) -> tuple[StructType, list[dict]]:
        manifest = json.loads(read_text(spark, f"{self._folder(version)}/_layers"))
        return StructType.fromJson(manifest["schema"]), manifest["layers"]

    def _layer_folder(self, layer: dict) -> str:
        return f"{self._folder(layer['version'])}/{layer['part']}"

    def _stacked(
        self, spark: SparkSession, schema: StructType, paths: list[str]
    ) -> DataFrame:
        layer_dfs = (
            spark.read.schema(schema)
            .parquet(path)
            .withColumn(_VERSION_COLUMN, F.lit(layer_index))
            for layer_index, path in enumerate(paths)
        )
        return reduce(DataFrame.union, layer_dfs)

    def _merged(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != _VERSION_COLUMN]
        latest_row = F.max_by(F.struct(*columns), self.precedence)
        return (
            df.groupBy(*self.keys).agg(latest_row.alias("holding")).select("holding.*")
        )


def _build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a Parquet pushdown predicate covering every key in a single-column DataFrame."""
    (key_name,) = keys_df.columns
    if not isinstance(keys_df.schema[key_name].dataType, IntegralType):
        return F.lit(True)
    key_col = F.col(key_name)
    bounds = (F.min(key_name), F.max(key_name))
    min_key, max_key = keys_df.agg(*bounds).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.expr(f"`{key_name}` DIV {(max_key - min_key) // _KEY_RANGES + 1}")
    ranges = keys_df.dropna().groupBy(bucket).agg(*bounds).collect()
    return reduce(
        operator.or_, (key_col.between(lower, upper) for _, lower, upper in ranges)
    )
