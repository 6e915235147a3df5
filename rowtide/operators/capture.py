"""Filter and route records according to a deployment's capture profiles."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.rules import Profile


def is_captured(profile: Profile) -> Column:
    """Return a predicate for whether the profile captures a parsed or typed record.

    Records without a database or table name are kept: they cannot be ruled out, and dropping them
    would hide tombstones and corrupt payloads from consumers.
    """
    patterns_by_database: dict[str, list[str]] = {}
    for rule in profile.rules:
        patterns_by_database.setdefault(rule.database, []).append(rule.pattern)
    database = F.col("source.db")
    qualified_name = F.expr("source.db || '.' || source.table")
    conditions = (
        (database == name) & qualified_name.rlike(pattern)
        for name, patterns in patterns_by_database.items()
        for pattern in _build_anchored_patterns(patterns)
    )
    return reduce(operator.or_, conditions, qualified_name.isNull())


def _build_anchored_patterns(patterns: list[str]) -> list[str]:
    """Anchor the patterns, combining those without groups so that a name is scanned once.

    Patterns with groups stay separate, because combining them would renumber the capture groups.
    """
    regexes = [pattern for pattern in patterns if "(" in pattern]
    if simple_patterns := [pattern for pattern in patterns if "(" not in pattern]:
        regexes.append("|".join(simple_patterns))
    return [rf"\A(?:{pattern})\z" for pattern in regexes]


def filter_captured(records: DataFrame, profile: Profile) -> DataFrame:
    """Return the parsed or typed records that the profile captures."""
    return records.filter(is_captured(profile))


def route_records(records: DataFrame, profiles: Iterable[Profile]) -> DataFrame:
    """Emit one row per record and matching profile in one pass, with ``profile`` and ``topic``."""
    candidate_routes = (
        F.struct(F.lit(profile.name), F.lit(profile.topic), is_captured(profile))
        for profile in profiles
    )
    routes = F.array(*candidate_routes).cast(
        "ARRAY<STRUCT<profile: STRING, topic: STRING, _kept: BOOLEAN>>"
    )
    return records.select("*", F.inline(routes)).filter("_kept").drop("_kept")
