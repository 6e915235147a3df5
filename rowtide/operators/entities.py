"""Group rows into entities by a shared key or by foreign key relationships."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.expressions import typed_literal
from rowtide.functions.json_text import quote
from rowtide.operators.changes import (
    ROW_KEY_COLUMNS,
    SOURCE_ORDER_COLUMNS,
    change_records,
    get_latest_changes,
    get_live_rows,
    get_latest_records,
    get_row_changes,
    source_order,
)
from rowtide.operators.envelopes import extract_image_json
from rowtide.operators.graphs import follow_pointers
from rowtide.operators.keys import entity_key
from rowtide.rules import Catalog, KeyRules
from rowtide.storage import materialize


def get_latest_rows(checked: DataFrame, rules: KeyRules) -> DataFrame:
    """Return the live rows of all tables, each with its ``entity_key`` and JSON ``image``."""
    enriched = checked.withColumns(
        {
            "entity_key": entity_key(rules),
            "image": extract_image_json(F.col("image_side")),
        }
    )
    columns = (*SOURCE_ORDER_COLUMNS, "op", "entity_key", "image")
    return get_latest_records(change_records(enriched), *columns).filter("op != 'd'")


def build_entity_documents(rows: DataFrame, max_rows_per_table: int) -> DataFrame:
    """Build one JSON document per entity from ``get_latest_rows`` output, with an array per table.

    Each array holds the ``max_rows_per_table`` most recently changed rows; counts cover all rows.
    Spark applies that limit in every task before the shuffle, so no task receives a whole entity.
    """
    group_keys = ["entity_key", "table_name"]
    materialized = materialize(
        rows.select(*group_keys, source_order().alias("recency"), "image")
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("recency"))
    )
    top_rows = (
        materialized.withColumn("place", recency_rank)
        .filter(F.col("place") <= max_rows_per_table)
        .groupBy(*group_keys)
        .agg(F.expr("sort_array(collect_list(struct(place, image, recency))) AS shown"))
    )
    json_member = F.concat(
        quote(F.col("table_name")),
        F.expr("':[' || array_join(shown.image, ',') || ']'"),
    )
    table_sections = (
        materialized.groupBy(*group_keys)
        .agg(F.count("*").alias("live_rows"))
        .join(top_rows, group_keys)
    )
    return (
        table_sections.withColumn("member", json_member)
        .groupBy("entity_key")
        .agg(
            F.sum("live_rows").alias("live_rows"),
            F.expr("max(shown[0].recency).log_offset AS newest_offset"),
            F.expr("sum(size(shown)) AS shown_rows"),
            F.expr("""sort_array(collect_list(
                     struct(table_name, table_name || '=' || live_rows AS tally, member)
                   )) AS sections"""),
        )
        .selectExpr(
            "entity_key",
            "live_rows",
            "array_join(sections.tally, ',') AS row_counts",
            "newest_offset",
            "shown_rows",
            "'{' || array_join(sections.member, ',') || '}' AS document",
        )
    )


def _extract_foreign_keys(catalog: Catalog) -> Column:
    """Extract the image's declared foreign keys by column name; ``parent_id`` is null if absent."""
    foreign_keys_by_table = typed_literal(
        {
            table: [
                {"column_name": column.name, "parent_table": column.parent_table}
                for column in columns
                if column.parent_table is not None
            ]
            for table, columns in catalog.items()
        },
        "MAP<STRING, ARRAY<STRUCT<column_name: STRING, parent_table: STRING>>>",
    )
    return F.transform(
        foreign_keys_by_table[F.col("table_name")],
        lambda key: key.withField("parent_id", F.col("image")[key["column_name"]]),
    )


def find_orphaned_rows(checked: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the foreign keys of live rows whose parent is ``deleted`` or was ``never_seen``."""
    enriched = checked.withColumn("foreign_keys", _extract_foreign_keys(catalog))
    latest_rows = materialize(
        get_latest_changes(get_row_changes(enriched)).select(
            *ROW_KEY_COLUMNS, "op", "foreign_keys"
        )
    )
    children = (
        latest_rows.filter("op != 'd'")
        .select(*ROW_KEY_COLUMNS, F.inline("foreign_keys"))
        .filter("parent_id IS NOT NULL")
    )
    parents = latest_rows.selectExpr(
        "table_name AS parent_table", "row_id AS parent_id", "op"
    )
    # Both sides are plain scans, so AQE can split partitions skewed by a parent with many children.
    return (
        children.join(parents, ["parent_table", "parent_id"], "left")
        .filter("op IS NULL OR op = 'd'")
        .selectExpr(
            *ROW_KEY_COLUMNS,
            "column_name",
            "parent_table",
            "parent_id",
            "if(op IS NULL, 'never_seen', 'deleted') AS reason",
        )
    )


def root_entities(checked: DataFrame, catalog: Catalog) -> DataFrame:
    """Resolve each live row to its root ancestor by following foreign keys to any depth.

    The first foreign key by name determines the parent. Rows in a cycle get null roots.
    """
    records_with_parent = checked.withColumn(
        "owner", F.get(_extract_foreign_keys(catalog), 0)
    )
    parent_pointers = get_live_rows(get_row_changes(records_with_parent)).selectExpr(
        "struct(row_id, table_name) AS node",
        """if(owner.parent_id IS NULL, NULL,
              struct(owner.parent_id AS row_id, owner.parent_table AS table_name)) AS target""",
    )
    return follow_pointers(parent_pointers).selectExpr(
        "node.table_name",
        "node.row_id",
        "end.table_name AS root_table",
        "end.row_id AS root_id",
        "end_is_node AS root_live",
        "int(hops) AS hops",
    )
