"""Split the multi-table change log into one typed change table per source table."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.expressions import typed_literal
from rowtide.operators.schemas import (
    get_conversion_outcomes,
    decode_changes,
    to_typed_changes,
)
from rowtide.rules import Catalog
from rowtide.storage import save, scratch_folder

_UNDECLARED = -1
_MAX_CONCURRENT_TABLES = 4


def write_typed_tables(
    validated_df: DataFrame, catalog: Catalog, path: str
) -> dict[str, DataFrame]:
    """Write row changes to ``path/tables/<name>`` and return the typed tables by name.

    Changes to tables missing from the catalog are written to ``path/undeclared``.

    The log is parsed once and staged partitioned by table, so each conversion reads only its own
    rows. Several conversions run concurrently so that small tables do not leave the cluster idle.
    """
    spark = validated_df.sparkSession
    table_ids = {table: index for index, table in enumerate(catalog)}
    table_id_col = typed_literal(table_ids, "MAP<STRING, INT>")[F.col("table_name")]
    changes = decode_changes(validated_df, catalog).withColumn(
        "table_no", F.coalesce(table_id_col, F.lit(_UNDECLARED))
    )
    staged_df = save(
        changes, f"{scratch_folder(spark, 'by-table')}/changes", "table_no"
    )

    def read_partition(table_id: int) -> DataFrame:
        return staged_df.filter(F.col("table_no") == table_id).drop("table_no")

    @inheritable_thread_target(spark)
    def write_table(table: str) -> DataFrame:
        typed_df = to_typed_changes(read_partition(table_ids[table]), catalog[table])
        return save(
            typed_df, f"{path}/tables/{quote(table, safe='').replace('.', '%2E')}"
        )

    read_partition(_UNDECLARED).drop("plain").write.parquet(f"{path}/undeclared")
    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        return dict(zip(catalog, pool.map(write_table, catalog), strict=True))


def build_conversion_report(
    tables: dict[str, DataFrame], catalog_df: DataFrame
) -> DataFrame:
    """Count the changes, filled values and rejected values for each column in the catalog."""
    group_keys = ["table_name", "column_name"]
    baseline_df = catalog_df.selectExpr(
        *group_keys, "0 AS changes", "false AS filled", "false AS rejected"
    )
    outcomes = (
        get_conversion_outcomes(typed_df).withColumns(
            {"table_name": F.lit(table), "changes": F.lit(1)}
        )
        for table, typed_df in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, outcomes, baseline_df)
        .groupBy(*group_keys)
        .agg(
            F.sum("changes").alias("changes"),
            F.count_if("filled").alias("filled"),
            F.count_if("rejected").alias("rejected"),
        )
    )
