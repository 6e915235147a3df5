"""Readers for the tables in a data directory, and the derived views that most jobs use."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.changes import validate_log, check_typed, prune_image_fields
from rowtide.operators.envelopes import parse_envelopes, parse_envelope_metadata
from rowtide.operators.keys import with_business_key
from rowtide.operators.render import DecimalFields
from rowtide.rules import (
    Catalog,
    KeyRules,
    Profile,
    load_catalog,
    load_key_rules,
    load_profiles,
)
from rowtide.sources import schemas
from rowtide.sources.files import (
    FileSource,
    estimate_parse_tasks,
    repartition_if_needed,
)
from rowtide.storage import scratch_folder
from rowtide.streaming.ordered import OrderedStream

DATABASE = "crm"
MAIN_PROFILE = "main"
LEGACY_PROFILE = "legacy"

# Maps each typed feed to its source table.
TYPED_FEEDS = {
    "student_changes": "crm_student",
    "follow_changes": "crm_follow",
    "order_changes": "crm_order",
}
ORDER_DECIMALS = DecimalFields(as_bytes={"credit_bytes": 18}, as_text=("rebate_text",))

_DECLARED_SCHEMAS = {
    "change_log": schemas.CHANGE_LOG,
    "delivery_receipts": schemas.DELIVERY_RECEIPTS,
    "key_rules": schemas.KEY_RULES,
    "capture_rules": schemas.CAPTURE_RULES,
    "column_catalog": schemas.COLUMN_CATALOG,
}


def resolve_output_folder(spark: SparkSession, out: str | None) -> str:
    return out or scratch_folder(spark, "output")


@dataclass
class Inputs:
    """Reader for a directory with one ``<name>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table as stored. Typed tables use their file schema, so columns can be added."""
        reader = self.spark.read
        if name in _DECLARED_SCHEMAS:
            reader = reader.schema(_DECLARED_SCHEMAS[name])
        return reader.parquet(self.path(name))

    def spread_table(self, name: str) -> DataFrame:
        """Read a table, repartitioning small inputs so that parsing or rendering uses all cores."""
        df = self.table(name)
        return repartition_if_needed(df, estimate_parse_tasks(df))

    def source(self, name: str) -> FileSource:
        """Return a table's file source. Each file of a typed table is read with its own schema."""
        return FileSource(self.path(name), _DECLARED_SCHEMAS.get(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table in place as an unordered stream."""
        return FileSource(self.path(name), self.table(name).schema).stream(self.spark)

    def in_order(self, *names: str, **options) -> OrderedStream:
        """Read tables in place as a single stream ordered by offset."""
        return OrderedStream(
            self.spark, {name: self.source(name) for name in names}, **options
        )

    @cached_property
    def key_rules(self) -> KeyRules:
        return load_key_rules(self.table("key_rules"))

    @cached_property
    def catalog(self) -> Catalog:
        return load_catalog(self.table("column_catalog"))

    @cached_property
    def profiles(self) -> dict[str, Profile]:
        return load_profiles(self.table("capture_rules"))

    def profile(self, name: str) -> Profile:
        if name not in self.profiles:
            raise ValueError(
                f"unknown profile {name!r}; the rules define {sorted(self.profiles)}"
            )
        return self.profiles[name]

    def log(self) -> DataFrame:
        return self.spread_table("change_log")

    def log_stream(self) -> DataFrame:
        return repartition_if_needed(
            self.stream("change_log"), estimate_parse_tasks(self.table("change_log"))
        )

    def opened_log(self) -> DataFrame:
        return parse_envelopes(self.log())

    def sources_of_log(self) -> DataFrame:
        """Parse only the log's envelope metadata, for jobs that do not need row images."""
        return parse_envelope_metadata(self.log())

    def keyed_log(self) -> DataFrame:
        return with_business_key(self.opened_log(), self.key_rules)

    def checked_log(self) -> DataFrame:
        return validate_log(self.opened_log(), DATABASE)

    def checked(self, feed: str, *fields: str) -> DataFrame:
        """Read and validate a feed. If ``fields`` are given, prune images to those and the id."""
        records = (
            prune_image_fields(self.table(feed), *fields)
            if fields
            else self.table(feed)
        )
        return check_typed(records, DATABASE, TYPED_FEEDS[feed])
