"""Classify and summarize corrupt payloads by likely cause."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json_text import NUMBER_PATTERN, STRING_PATTERN
from rowtide.operators.envelopes import payload_size_bytes
from rowtide.storage import materialize

_WILDCARD = "*"

_CAUSE_SQL = rf"""
    CASE
      WHEN text = '' THEN 'empty'
      WHEN text = 'null' THEN 'tombstone_as_text'
      WHEN text RLIKE r'[\x00-\x08\x0E-\x1F\x{{FFFD}}\x{{FEFF}}]' THEN 'wrong_encoding'
      WHEN json_array_length(text) IS NOT NULL THEN 'json_array'
      WHEN startswith(text, '"{{') THEN 'encoded_twice'
      WHEN skeleton = '' OR text RLIKE r'\A(?:{NUMBER_PATTERN}|true|false)\z' THEN 'json_scalar'
      WHEN startswith(text, '{{') AND (depth > 0 OR contains(skeleton, '"')) THEN 'cut_short'
      WHEN startswith(text, '{{') THEN 'invalid_json'
      WHEN contains(lead, '":') OR depth < 0 THEN 'start_missing'
      WHEN contains(text, '{{"') THEN 'text_before_json'
      ELSE 'foreign_text'
    END
"""


def diagnose_corrupt_payloads(parsed: DataFrame) -> DataFrame:
    """Return payloads that are neither envelopes nor tombstones, each with a likely ``cause``.

    ``words`` holds the tokens of a non-JSON payload or prefix, with numbers masked.
    """
    return (
        parsed.filter("payload IS NOT NULL AND NOT is_envelope")
        .withColumn("text", F.btrim("payload", F.lit(" \t\r\n")))
        .withColumns(
            {
                "skeleton": F.regexp_replace("text", STRING_PATTERN, ""),
                "lead": F.substring_index("text", '{"', 1),
            }
        )
        .withColumn(
            "depth",
            F.expr("length(replace(skeleton, '}')) - length(replace(skeleton, '{'))"),
        )
        .withColumn("cause", F.expr(_CAUSE_SQL))
        .selectExpr(
            "log_offset",
            "captured_at",
            "payload",
            "cause",
            r"""if(cause IN ('text_before_json', 'foreign_text'),
                   regexp_extract_all(regexp_replace(lead, '[0-9]+', '#'), r'\S+', 0),
                   array()) AS words""",
        )
    )


def summarize_corrupt_payloads(
    parsed: DataFrame, min_support: float = 0.1
) -> DataFrame:
    """Count corrupt payloads by ``cause`` and ``pattern``, with the first as an ``example``.

    Patterns such as ``* link reset #`` are mined from non-JSON text: words found in at least
    ``min_support`` of a cause's payloads are kept and the rest become ``*``. Patterns below that
    threshold are grouped under ``*``, so the report stays short and still covers every payload.
    """
    diagnosed = diagnose_corrupt_payloads(parsed).withColumns(
        {
            "wording": F.sha2(F.concat_ws(" ", "cause", "words"), 256),
            "records": F.lit(1),
            "payload_bytes": payload_size_bytes(),
            "first_offset": F.col("log_offset"),
            "last_offset": F.col("log_offset"),
            "example": F.col("payload"),
        }
    )
    signatures = materialize(
        diagnosed.groupBy("wording", "cause", "words").agg(*_summary_aggregates())
    )
    # Safe to broadcast: there is only one row per cause.
    thresholds = F.broadcast(
        signatures.groupBy("cause").agg(
            F.greatest(F.sum("records") * min_support, F.lit(2)).alias("enough")
        )
    )
    vocabulary = materialize(
        signatures.selectExpr(
            "cause", "records", "explode(array_distinct(words)) AS word"
        )
        .groupBy("cause", "word")
        .agg(F.sum("records").alias("uses"))
        .join(thresholds, "cause")
        .filter("uses >= enough")
    )
    masked_word_sql = f"struct(place, nvl2(uses, word, '{_WILDCARD}') AS word)"
    masked_text = F.expr(
        f"array_join(sort_array(collect_list({masked_word_sql})).word, ' ')"
    )
    patterns = (
        signatures.selectExpr("wording", "cause", "posexplode(words) AS (place, word)")
        .join(vocabulary, ["cause", "word"], "left")
        .groupBy("wording")
        .agg(F.regexp_replace(masked_text, r"\*(?: \*)++", _WILDCARD).alias("pattern"))
    )
    pattern_or_wildcard = F.expr(
        f"if(records >= enough AND pattern != '', pattern, '{_WILDCARD}') pattern"
    )
    return (
        signatures.join(patterns, "wording", "left")
        .groupBy("cause", "pattern")
        .agg(*_summary_aggregates())
        .join(thresholds, "cause")
        .groupBy("cause", pattern_or_wildcard)
        .agg(*_summary_aggregates())
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.sum("records").alias("records"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min_by("example", "first_offset").alias("example"),
    ]
