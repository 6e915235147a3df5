"""Rewrite connector JSON into business envelopes with decoded decimals.

Only decimal columns need to be declared. All other fields, including new ones, keep their value
and JSON type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.binary import is_base64
from rowtide.functions.decimals import unscaled_to_plain
from rowtide.functions.expressions import bind, typed_literal, let
from rowtide.functions.json_text import (
    NUMBER_PATTERN,
    drop_null_members,
    json_object,
    parse_fields,
    escape_numbers,
    unescape_numbers,
)
from rowtide.operators.envelopes import (
    IMAGE_FIELDS,
    UNKNOWN_OP,
    parse_image_variants,
    op_or_unknown,
    published_payload,
)
from rowtide.operators.stock_layout import rewrite_stock_payload
from rowtide.rules import Catalog

_ENVELOPE_VARIANT_SCHEMA = (
    "op VARIANT, ts_ms VARIANT, source VARIANT, before VARIANT, after VARIANT"
)


def _decode_decimal_field(text: Column, variant: Column, scale: Column | int) -> Column:
    """Decode a base64-encoded decimal field to a plain string; return null for any other value.

    ``variant`` is the same field with its JSON type preserved. It is evaluated only for the rare
    ambiguous values, such as ``1234``, that could be either a base64 string or a number.
    """
    is_string = ~text.rlike(rf"\A(?:{NUMBER_PATTERN}|true)\z") | (
        F.schema_of_variant(variant) == "STRING"
    )
    return F.when(
        is_base64(text) & is_string, unscaled_to_plain(F.unbase64(text), scale)
    )


def with_decimals(parsed_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``decimals``, an array of the non-null declared decimal fields from both row images.

    Each element is a struct of ``side``, ``column_name``, ``packed`` (the encoded value) and
    ``plain`` (the decoded string, or null if decoding fails).
    """
    declared_decimals = typed_literal(
        {
            table: [
                {"side": side, "name": column.name, "scale": column.scale}
                for column in columns
                if column.data_type == "decimal"
                for side in IMAGE_FIELDS
            ]
            for table, columns in catalog.items()
        },
        "MAP<STRING, ARRAY<STRUCT<side: STRING, name: STRING, scale: INT>>>",
    )[F.col("source.table")]
    non_null_decimals = F.expr("""filter(
             transform(coalesce(_declared, array()), member -> struct(
               member.side AS side, member.name AS name, member.scale AS scale,
               if(member.side = 'after', after, before)[member.name] AS text)),
             member -> member.text IS NOT NULL)""")

    def decode(field: Column) -> Column:
        side = field["side"]
        name = field["name"]
        text = field["text"]
        return F.struct(
            side.alias("side"),
            name.alias("column_name"),
            text.alias("packed"),
            _decode_decimal_field(
                text, parse_image_variants(side)[name], field["scale"]
            ).alias("plain"),
        )

    return (
        parsed_df.withColumn("_declared", declared_decimals)
        .withColumn("decimals", F.transform(non_null_decimals, decode))
        .drop("_declared")
    )


def list_decimals(parsed_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per declared decimal value in the log; ``plain`` is null if decoding fails."""
    # Use inline_outer: with inline, Spark would add a filter that decodes every value a second time.
    decimals_df = with_decimals(parsed_df, catalog).select(
        "log_offset",
        F.col("source.table").alias("table_name"),
        F.inline_outer("decimals"),
    )
    return decimals_df.filter("side IS NOT NULL").select(
        "log_offset", "side", "column_name", "table_name", "plain"
    )


def rewrite_envelopes(parsed_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the business envelope as ``value`` and the number of decoded decimals as ``decoded``.

    The envelope contains ``op``, ``ts_ms``, ``source``, ``before``, ``after``, ``database`` and
    ``table``, with null fields omitted. Non-envelope payloads pass through as text. The ``op`` and
    ``image`` columns are updated to match, so keys derived downstream are consistent with ``value``.

    Payloads in the connector's default layout are edited as strings. All others fall back to a
    slower variant-based path that makes no assumptions about their structure.
    """
    decoded_df = with_decimals(parsed_df, catalog).withColumn(
        "decimals", F.expr("filter(decimals, member -> member.plain IS NOT NULL)")
    )
    is_envelope = F.col("is_envelope")
    envelope = F.coalesce(rewrite_stock_payload(F.col("decimals")), _rebuild_payload())
    rewritten_df = decoded_df.withColumn(
        "value", F.coalesce(F.when(is_envelope, envelope), published_payload())
    )
    decoded_image = F.expr("""aggregate(decimals, image, (texts, member) -> if(
             member.side = image_side,
             transform_values(
               texts, (name, text) -> if(name = member.column_name, member.plain, text)),
             texts))""")
    return rewritten_df.withColumns(
        {
            "decoded": F.size("decimals"),
            "op": F.when(is_envelope, op_or_unknown()),
            "image": _drop_nested_nulls(decoded_image),
        }
    ).drop("decimals")


def _drop_nested_nulls(image: Column) -> Column:
    """Drop null fields from an image's nested JSON objects and arrays, leaving strings unchanged."""

    def drop_nulls(name: Column, text: Column) -> Column:
        variant = parse_image_variants(F.col("image_side"))[name]
        has_nested_nulls = text.contains('":null') & (
            F.schema_of_variant(variant) != "STRING"
        )
        return F.when(has_nested_nulls, drop_null_members(text)).otherwise(text)

    return F.transform_values(image, drop_nulls)


def _render_decoded_image(side: str, image: Column) -> Column:
    """Serialize a before or after image variant to JSON, substituting its decoded decimals."""
    return bind(
        f"""if({side} IS NULL, to_json(arg.image), to_json(transform_values(
              CAST(arg.image AS MAP<STRING, VARIANT>),
              (name, original) -> aggregate(decimals, original, (kept, member) -> if(
                member.side = '{side}' AND member.column_name = name,
                CAST(member.plain AS VARIANT), kept)))))""",
        image=image,
    )


def _rebuild_payload() -> Column:
    """Build the business envelope from a connector envelope with any layout.

    Variants reject objects with duplicate keys. This returns null in that case, so the payload is
    published unchanged instead of losing the affected field.
    """

    def render(fields: Column) -> Column:
        envelope = json_object(
            op=F.when(F.col("op").isNull(), f'"{UNKNOWN_OP}"').otherwise(
                F.to_json(fields["op"])
            ),
            ts_ms=F.to_json(fields["ts_ms"]),
            source=F.to_json(fields["source"]),
            **{
                side: _render_decoded_image(side, fields[side]) for side in IMAGE_FIELDS
            },
            database=F.to_json(F.variant_get(fields["source"], "$.db", "variant")),
            table=F.to_json(F.variant_get(fields["source"], "$.table", "variant")),
        )
        return F.when(fields["_misfit"].isNull(), envelope)

    variants = parse_fields(escape_numbers(F.col("payload")), _ENVELOPE_VARIANT_SCHEMA)
    return drop_null_members(unescape_numbers(let(variants, render)))
