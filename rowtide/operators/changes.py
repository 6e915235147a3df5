"""Validate and deduplicate CDC records into row changes that can be applied to a table.

A *change record* names a table in the source database and has a valid operation, a position and an
image with an id. Its *row key* is that table and id. Among records with the same row key and
position, the first to arrive is the *row change*; the rest are *replays* caused by restarts.

Every reduction here is an aggregate, so Spark partially aggregates hot keys before the shuffle.
Columns that the caller does not use are also pruned before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.envelopes import IMAGE_FIELDS, with_position

ROW_KEY_COLUMNS = ("table_name", "row_id")
POSITION_COLUMNS = ("file_no", "pos", "row_no")
SOURCE_ORDER_COLUMNS = (*POSITION_COLUMNS, "log_offset")
# Spark sorts by a prefix of the first grouping column, so the highest-cardinality one goes first.
DEDUP_KEY_COLUMNS = ("pos", "file_no", "row_no", *ROW_KEY_COLUMNS)

_SOURCE_ORDER_SQL = f"struct({', '.join(SOURCE_ORDER_COLUMNS)})"
_REJECTION_REASON_SQL = """
    CASE
      WHEN source IS NULL THEN 'no_source'
      WHEN NOT _in_database THEN 'other_database'
      WHEN coalesce(table_name, '') = '' THEN 'no_table'
      WHEN NOT _in_table THEN 'other_table'
      WHEN coalesce(op, '') NOT IN ('c', 'u', 'd', 'r') THEN 'bad_op'
      WHEN pos IS NULL THEN 'no_position'
      WHEN image IS NULL THEN 'no_image'
      WHEN row_id IS NULL THEN 'no_id'
    END
"""


def source_order() -> Column:
    """Return a sort key that orders changes by source position, then by arrival."""
    return F.expr(_SOURCE_ORDER_SQL)


def precedence() -> Column:
    """Return a sort key whose maximum is the latest row change, ranking originals above replays."""
    return F.expr("struct(file_no, pos, row_no, ~log_offset AS earliness)")


def _validate_records(
    records: DataFrame, database: str, in_table: Column, reason_sql: str
) -> DataFrame:
    annotated = with_position(records).withColumns(
        {
            "table_name": F.col("source.table"),
            "row_id": F.expr("image['id']"),
            "_in_database": F.col("source.db").eqNullSafe(database),
            "_in_table": in_table,
        }
    )
    # The generator blocks pushdown of filters on ``reason``, which would recompute the position.
    return annotated.selectExpr("*", f"explode(array({reason_sql})) AS reason").drop(
        "_in_database", "_in_table"
    )


def validate_log(parsed: DataFrame, database: str) -> DataFrame:
    """Add the row key, position, ``commit_ms`` and a rejection ``reason`` (null if valid)."""
    reason_sql = f"""
        CASE
          WHEN is_envelope THEN {_REJECTION_REASON_SQL}
          WHEN coalesce(payload, 'null') = 'null' THEN 'tombstone'
          ELSE 'unreadable'
        END
    """
    return _validate_records(parsed, database, F.lit(True), reason_sql)


def check_typed(records: DataFrame, database: str, table: str) -> DataFrame:
    """Validate one table's typed records as ``validate_log`` does, and add their ``image``."""
    records_with_image = records.withColumn("image", F.coalesce("after", "before"))
    return _validate_records(
        records_with_image,
        database,
        F.col("source.table") == table,
        _REJECTION_REASON_SQL,
    )


def prune_image_fields(records: DataFrame, *fields: str) -> DataFrame:
    """Prune the images of typed records to the id and ``fields``, so the scan skips the rest."""

    def prune_image(image: Column) -> Column:
        selected_fields = (image[name].alias(name) for name in ("id", *fields))
        return F.when(image.isNotNull(), F.struct(*selected_fields))

    return records.withColumns(
        {side: prune_image(F.col(side)) for side in IMAGE_FIELDS}
    )


def change_records(checked: DataFrame) -> DataFrame:
    """Return the records that passed validation, including replays."""
    return checked.filter("reason IS NULL").drop("reason")


def _build_row_aggregates(
    df: DataFrame, keys: tuple[str, ...], agg_func: str, order_by: str
) -> list[Column]:
    """Build aggregates that take every non-key column from the row selected by ``agg_func``."""
    value_columns = (name for name in df.columns if name not in keys)
    return [
        F.expr(f"{agg_func}(`{name}`, {order_by}) AS `{name}`")
        for name in value_columns
    ]


def deduplicate_changes(records: DataFrame) -> DataFrame:
    """Deduplicate change records by row key and position, keeping the first to arrive.

    Adds ``replays``, the number of duplicates, and ``last_offset``, the offset of the last copy.
    """
    return records.groupBy(*DEDUP_KEY_COLUMNS).agg(
        *_build_row_aggregates(records, DEDUP_KEY_COLUMNS, "min_by", "log_offset"),
        F.expr("count(*) - 1 AS replays"),
        F.max("log_offset").alias("last_offset"),
    )


def get_row_changes(checked: DataFrame) -> DataFrame:
    """Return the records that passed validation, with replays removed."""
    return deduplicate_changes(change_records(checked)).drop("replays", "last_offset")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per row key in source order, with its count in ``changes``."""
    return changes.groupBy("row_id", "table_name").agg(
        *_build_row_aggregates(changes, ROW_KEY_COLUMNS, "max_by", _SOURCE_ORDER_SQL),
        F.count("*").alias("changes"),
    )


def get_live_rows(changes: DataFrame) -> DataFrame:
    """Return the latest change per row key, excluding deleted rows."""
    return get_latest_changes(changes).filter("op != 'd'")


def get_latest_records(records: DataFrame, *columns: str) -> DataFrame:
    """Compute ``get_latest_changes`` for the given ``columns`` directly from change records.

    Wide columns are shuffled only once, and only for each task's latest record per key. Each record
    enters that shuffle twice: keyed by row to select the latest, and keyed by row and position,
    without its data, to count distinct changes.
    """
    keys = ["row_id", "table_name", "place"]
    entries = F.array(
        F.struct(
            F.lit("").alias("place"), F.struct(precedence(), *columns).alias("entry")
        ),
        F.struct(
            F.concat_ws(":", *POSITION_COLUMNS).alias("place"),
            F.lit(None).alias("entry"),
        ),
    )
    # Both uses of ``aggregated`` share its shuffle only if no filter is pushed down into either. So
    # the keys must be non-nullable, and ``counts`` computes its empty ``place`` without a literal.
    row_keys = (F.coalesce(name, F.lit("")).alias(name) for name in ROW_KEY_COLUMNS)
    exploded = records.select(*row_keys, F.inline(entries)).fillna({"place": ""})
    aggregated = exploded.groupBy(*keys).agg(F.max("entry").alias("won"))
    counts = (
        aggregated.filter("won IS NULL")
        .groupBy(*keys[:2])
        .agg(
            F.expr("space(-int(count(*) > 0)) AS place"), F.count("*").alias("changes")
        )
    )
    latest = aggregated.filter("won IS NOT NULL").join(counts, keys)
    return latest.select(
        *ROW_KEY_COLUMNS, *(f"won.{name}" for name in columns), "changes"
    )
