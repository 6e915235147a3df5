"""Validate, infer and update the rules that derive message keys for change records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json_text import json_object, quote
from rowtide.operators.changes import (
    ROW_KEY_COLUMNS,
    SOURCE_ORDER_COLUMNS,
    get_row_changes,
)
from rowtide.operators.envelopes import extract_image_json, table_or_unknown
from rowtide.operators.graphs import connected_groups
from rowtide.operators.keys import entity_key, has_rule, extract_key_value
from rowtide.rules import KeyRules
from rowtide.storage import materialize


def compute_key_coverage(keyed_df: DataFrame, rules: KeyRules) -> DataFrame:
    """Compute key coverage statistics per table and ``key_kind``.

    Default keys indicate that a table still needs a rule. ``without_field`` counts row images
    missing their key field; these all map to a single key, regardless of their entity.
    """
    is_key_missing = (
        F.col("key_kind").isin("rule", "default") & extract_key_value(rules).isNull()
    )
    return keyed_df.groupBy(table_or_unknown().alias("table_name"), "key_kind").agg(
        F.count("*").alias("messages"),
        F.count_distinct("msg_key").alias("distinct_keys"),
        F.count_if(is_key_missing).alias("without_field"),
        F.min("log_offset").alias("first_offset"),
    )


def find_key_changes(checked_df: DataFrame, rules: KeyRules) -> DataFrame:
    """Return the updates that change a row's key from ``old_key`` to ``new_key``.

    The feed only carries the new key, so ``old_image`` holds the JSON to retract under the old one.
    ``between_entities`` is false if the key field is missing from the before or after image.
    """
    keyed_df = checked_df.withColumns(
        {"old_key": entity_key(rules, "before"), "new_key": entity_key(rules, "after")}
    )
    is_key_change = F.expr(
        "op = 'u' AND before IS NOT NULL AND after IS NOT NULL AND old_key != new_key"
    )
    has_both_keys = (
        extract_key_value(rules, "before").isNotNull()
        & extract_key_value(rules, "after").isNotNull()
    )
    key_change = F.struct(
        "old_key",
        "new_key",
        extract_image_json(F.lit("before")).alias("old_image"),
        has_both_keys.alias("between_entities"),
    )
    changes_df = get_row_changes(
        keyed_df.withColumn("move", F.when(is_key_change, key_change))
    )
    return changes_df.filter("move IS NOT NULL").select(
        "log_offset", *ROW_KEY_COLUMNS, "move.*"
    )


def build_retractions(key_changes_df: DataFrame) -> DataFrame:
    """Build a delete message under the old key for each row from ``find_key_changes``."""
    envelope = json_object(
        op=F.lit('"d"'),
        before=F.col("old_image"),
        table=quote(F.col("table_name")),
        moved_to=quote(F.col("new_key")),
    )
    return key_changes_df.select(
        "log_offset",
        *ROW_KEY_COLUMNS,
        F.col("old_key").alias("msg_key"),
        "new_key",
        envelope.alias("value"),
    )


def find_linked_key_groups(key_changes_df: DataFrame) -> DataFrame:
    """Find connected components of keys linked by key changes; each must be replayed as a unit."""
    edges_df = key_changes_df.filter("between_entities").selectExpr(
        "old_key AS a", "new_key AS b"
    )
    components_df = connected_groups(edges_df).selectExpr(
        "node AS entity_key", "lowest AS group_key"
    )
    sizes_df = materialize(
        components_df.groupBy("group_key").agg(F.count("*").alias("group_size"))
    )
    return components_df.join(sizes_df, "group_key").select(
        "entity_key", "group_key", "group_size"
    )


def find_key_collisions(
    checked_df: DataFrame, rules: KeyRules, unique_table: str, unique_field: str
) -> DataFrame:
    """Find keys shared by unrelated rows, returning one row per key and ``finding``.

    * ``missing_field``: a row image is missing its key field.
    * ``rule_and_default``: the default key prefix of a table without a rule matches a rule's prefix.
    * ``shared_<unique_field>``: multiple ``unique_table`` rows with that field set share the key.
    """
    has_unique_field = (F.col("table_name") == unique_table) & F.col("image")[
        unique_field
    ].isNotNull()
    flagged_df = checked_df.withColumns(
        {
            "entity_key": entity_key(rules),
            "lacks_field": extract_key_value(rules).isNull(),
            "by_rule": has_rule(rules),
            "claims": has_unique_field,
        }
    )
    row_stats_df = (
        get_row_changes(flagged_df)
        .groupBy("entity_key", *ROW_KEY_COLUMNS, "by_rule")
        .agg(
            F.count("*").alias("changes"),
            F.bool_or("lacks_field").alias("lacks_field"),
            F.bool_or("claims").alias("claims"),
        )
    )
    findings = F.array(
        F.when(F.bool_or("lacks_field"), "missing_field"),
        F.when(F.bool_or("by_rule") & ~F.bool_and("by_rule"), "rule_and_default"),
        F.when(F.count_if("claims") > 1, f"shared_{unique_field}"),
    )
    key_stats_df = row_stats_df.groupBy("entity_key").agg(
        F.array_compact(findings).alias("findings"),
        F.sum("changes").alias("changes"),
        F.count("*").alias("source_rows"),
        F.expr("bigint(size(collect_set(table_name))) AS source_tables"),
    )
    return key_stats_df.selectExpr(
        "entity_key",
        "explode(findings) AS finding",
        "changes",
        "source_rows",
        "source_tables",
    )


def rekey_history(
    checked_df: DataFrame, rules: KeyRules, rule_overrides: KeyRules
) -> DataFrame:
    """Recompute the key of every row change, with ``rule_overrides`` merged into ``rules``.

    Returns each change's position, ``log_offset``, ``old_key``, new ``msg_key`` and ``payload``.
    """
    keyed_df = checked_df.withColumns(
        {
            "old_key": entity_key(rules),
            "msg_key": entity_key({**rules, **rule_overrides}),
        }
    )
    return get_row_changes(keyed_df).select(
        *SOURCE_ORDER_COLUMNS, "old_key", "msg_key", "payload"
    )


def infer_foreign_keys(
    changes_df: DataFrame, min_matched: int, min_containment: float
) -> DataFrame:
    """Infer foreign keys: columns whose distinct values are mostly ids of a ``parent_table``.

    Each value is mapped to the set of columns containing it, and identical sets are counted. Columns
    are then matched to candidate parents once per distinct set rather than once per value.
    """
    values_df = changes_df.selectExpr(
        "table_name", "explode(image) AS (column_name, text)"
    )
    column_sets_df = materialize(
        values_df.filter("text IS NOT NULL")
        .distinct()
        .groupBy("text")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(table_name, column_name))) AS holders"
            )
        )
        .groupBy("holders")
        .agg(F.count("*").alias("texts"))
    )
    candidates_df = column_sets_df.selectExpr(
        "inline(holders)",
        "texts",
        "filter(holders, holder -> holder.column_name = 'id').table_name AS parent_tables",
    ).filter("column_name != 'id'")
    join_keys = ["table_name", "column_name"]
    totals_df = candidates_df.groupBy(*join_keys).agg(
        F.sum("texts").alias("distinct_values")
    )
    matches_df = (
        candidates_df.withColumn("parent_table", F.explode("parent_tables"))
        .groupBy(*join_keys, "parent_table")
        .agg(F.sum("texts").alias("matched"))
        .filter(F.col("matched") >= min_matched)
    )
    return (
        matches_df.join(totals_df, join_keys)
        .select(*join_keys, "parent_table", "distinct_values", "matched")
        .withColumn("containment", F.expr("matched / distinct_values"))
        .filter(F.col("containment") >= min_containment)
    )
