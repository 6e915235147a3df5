"""Read CDC records from unordered text dumps with one payload per line and no offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.changes import POSITION_COLUMNS
from rowtide.operators.envelopes import parse_envelopes, with_position
from rowtide.operators.keys import with_business_key
from rowtide.operators.ordering import row_number, with_sliced_windows
from rowtide.rules import KeyRules
from rowtide.storage import materialize


def ingest_text_dumps(
    spark: SparkSession, input_dir: str, rules: KeyRules, quarantine_dir: str
) -> DataFrame:
    """Deduplicate lines from plain or compressed files, assign keys and restore per-key order.

    Returns ``msg_key``, ``key_seq`` (ordered by position, then text), the position columns, the
    number of ``copies`` and the ``line``. Lines without a position cannot be ordered; they are
    written unchanged to ``quarantine_dir`` along with their counts.

    Deduplication runs first so that each distinct line is parsed once. Its shuffle also spreads
    parsing across all tasks, even though compressed files are not splittable.

    Spark strips a byte-order mark (BOM) only from the first line of a file. Leading BOMs are
    therefore stripped from every line, so the result does not depend on where a line appears.
    """
    payload = F.ltrim("value", F.lit("\ufeff")).alias("payload")
    deduplicated_df = spark.read.text(input_dir).groupBy(payload).count()
    parsed_df = with_position(
        with_business_key(parse_envelopes(deduplicated_df), rules)
    )
    lines = materialize(
        parsed_df.selectExpr(
            "msg_key", *POSITION_COLUMNS, "count AS copies", "payload AS line"
        )
    )
    lines.filter("pos IS NULL").select("line", "copies").write.parquet(quarantine_dir)
    sequenced_df = with_sliced_windows(
        lines.filter("pos IS NOT NULL"),
        ["msg_key"],
        [*POSITION_COLUMNS, "line"],
        key_seq=row_number(),
    )
    return sequenced_df.select(
        "msg_key", "key_seq", *POSITION_COLUMNS, "copies", "line"
    )
