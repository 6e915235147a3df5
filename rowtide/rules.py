"""Deployment configuration: key rules, capture profiles and the column catalog.

Each is stored as a small table, read once per job and compiled into column expressions, so
applying it to the change log requires no join.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

MAX_RULES = 100_000


def _collect_rules(df: DataFrame) -> list[Row]:
    rows = df.take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(f"a rule table may hold at most {MAX_RULES} rows")
    return rows


@dataclass(frozen=True)
class KeyRule:
    """Key a table's changes by ``prefix`` and the value of ``field``.

    A child table uses its parent's prefix and its own foreign key, so parent and child rows
    share a key without a parent lookup.
    """

    prefix: str
    field: str


KeyRules = Mapping[str, KeyRule]


def load_key_rules(df: DataFrame) -> KeyRules:
    """Load key rules by table name from rows of ``table_name, key_prefix, key_field``."""
    return {
        row.table_name: KeyRule(row.key_prefix, row.key_field)
        for row in _collect_rules(df)
    }


@dataclass(frozen=True)
class CaptureRule:
    """Capture the tables in ``database`` whose ``db.table`` name fully matches ``pattern``."""

    database: str
    pattern: str


@dataclass(frozen=True)
class Profile:
    """A deployment's capture rules and target topic."""

    name: str
    topic: str
    rules: tuple[CaptureRule, ...]


def load_profiles(df: DataFrame) -> dict[str, Profile]:
    """Load profiles by name from rows of ``rule_no, profile, db_name, table_pattern, topic``.

    Each profile takes its topic from the rule with the lowest ``rule_no``.
    """
    rows_by_profile: dict[str, list[Row]] = {}
    for row in sorted(_collect_rules(df), key=lambda row: row.rule_no):
        rows_by_profile.setdefault(row.profile, []).append(row)
    return {
        name: Profile(
            name,
            rows[0].topic,
            tuple(CaptureRule(row.db_name, row.table_pattern) for row in rows),
        )
        for name, rows in rows_by_profile.items()
    }


@dataclass(frozen=True)
class DeclaredColumn:
    """A source table column. ``parent_table`` is set if it is a foreign key to the parent row."""

    name: str
    data_type: str
    precision: int | None = None
    scale: int = 0
    parent_table: str | None = None


Catalog = Mapping[str, list[DeclaredColumn]]


def load_catalog(df: DataFrame) -> Catalog:
    """Load each table's declared columns, sorted by name. A null or negative scale becomes 0."""
    catalog: dict[str, list[DeclaredColumn]] = {}
    for row in sorted(
        _collect_rules(df), key=lambda row: (row.table_name, row.column_name)
    ):
        column = DeclaredColumn(
            name=row.column_name,
            data_type=row.data_type,
            precision=row.num_precision,
            scale=max(row.num_scale or 0, 0),
            parent_table=row.parent_table,
        )
        catalog.setdefault(row.table_name, []).append(column)
    return catalog
