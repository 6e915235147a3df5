"""Jobs that validate key rules, rekey records and analyze key distribution."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import day_of
from rowtide.operators import load, rekeying, sketches
from rowtide.operators.capture import filter_captured
from rowtide.operators.changes import SOURCE_ORDER_COLUMNS, get_row_changes
from rowtide.operators.keys import entity_key
from rowtide.plans.inputs import MAIN_PROFILE, Inputs, resolve_output_folder
from rowtide.rules import KeyRule, KeyRules
from rowtide.sinks.buckets import DEFAULT_BUCKETS, bucket_and_sort, with_stored_sequence
from rowtide.storage import materialize, save

# Key orders and chat contacts by their student.
STUDENT_CENTRED_RULES: KeyRules = {
    "crm_order": KeyRule("student_", "student_id"),
    "crm_qw_friend_info": KeyRule("student_", "student_id"),
}


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the kinds of message key assigned per table, to find missing or failing rules."""
    inputs = Inputs(spark, data_dir)
    return rekeying.compute_key_coverage(inputs.keyed_log(), inputs.key_rules)


def moved_keys(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Find updates that change a row's key, and write a retraction for each old key."""
    inputs = Inputs(spark, data_dir)
    key_changes = rekeying.find_key_changes(inputs.checked_log(), inputs.key_rules)
    retractions = save(
        rekeying.build_retractions(key_changes),
        f"{resolve_output_folder(spark, out)}/retractions",
    )
    return retractions.selectExpr(
        "log_offset", "table_name", "row_id", "msg_key AS old_key", "new_key"
    )


def linked_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of keys that must be replayed together because rows moved between them."""
    inputs = Inputs(spark, data_dir)
    return rekeying.find_linked_key_groups(
        rekeying.find_key_changes(inputs.checked_log(), inputs.key_rules)
    )


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collisions where the rules assign the same key to unrelated rows."""
    inputs = Inputs(spark, data_dir)
    return rekeying.find_key_collisions(
        inputs.checked_log(), inputs.key_rules, "crm_order", "trade_no"
    )


def rekey_history(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    changed_rules: KeyRules = STUDENT_CENTRED_RULES,
) -> DataFrame:
    """Republish the full history with updated key rules, in source order per new key."""
    inputs = Inputs(spark, data_dir)
    rekeyed = rekeying.rekey_history(
        inputs.checked_log(), inputs.key_rules, changed_rules
    )
    ordered = bucket_and_sort(rekeyed, DEFAULT_BUCKETS, order=SOURCE_ORDER_COLUMNS)
    stored = with_stored_sequence(
        save(ordered, f"{resolve_output_folder(spark, out)}/feed", "bucket")
    )
    return stored.selectExpr("log_offset", "old_key", "msg_key AS new_key", "key_seq")


def suggest_key_rules(
    spark: SparkSession,
    data_dir: str,
    min_matched: int = 3,
    min_containment: float = 0.5,
) -> DataFrame:
    """Suggest parent key rules by inferring foreign keys from values matching other tables' ids."""
    changes = get_row_changes(Inputs(spark, data_dir).checked_log())
    return rekeying.infer_foreign_keys(changes, min_matched, min_containment)


def hot_keys(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Rank the highest-volume keys, which cause skew because a key cannot span partitions."""
    inputs = Inputs(spark, data_dir)
    return load.hot_keys(inputs.keyed_log(), inputs.table("change_log").count(), top)


def partition_growth(
    spark: SparkSession,
    data_dir: str,
    old_partitions: int = 12,
    new_partitions: int = 16,
) -> DataFrame:
    """Report each partition's load and the keys that adding topic partitions would reassign."""
    inputs = Inputs(spark, data_dir)
    captured = filter_captured(inputs.keyed_log(), inputs.profile(MAIN_PROFILE))
    return load.simulate_partition_growth(captured, old_partitions, new_partitions)


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate distinct keys per day, per week and overall from stored daily sketches."""
    daily_sketches = sketches.build_daily_key_sketches(
        Inputs(spark, data_dir).keyed_log()
    )
    return sketches.estimate_distinct_keys_by_period(
        save(daily_sketches, f"{resolve_output_folder(spark, out)}/sketches")
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find each day's heavy hitters without computing an exact count for every key."""
    return sketches.find_heavy_hitters(
        Inputs(spark, data_dir).keyed_log(), share, tolerance
    )


def key_day_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write an index of the days on which each key appears, and look up deleted students in it."""
    inputs = Inputs(spark, data_dir)
    keyed = inputs.checked_log().withColumn("entity_key", entity_key(inputs.key_rules))
    changes = get_row_changes(keyed).withColumn("day", day_of("captured_at"))
    key_occurrences = materialize(
        changes.select("day", "entity_key", "table_name", "op")
    )
    index = save(
        sketches.build_key_index(key_occurrences, "day"),
        f"{resolve_output_folder(spark, out)}/index",
    )
    deleted_students = key_occurrences.filter("table_name = 'crm_student' AND op = 'd'")
    return sketches.look_up_keys(index, deleted_students, "day")
