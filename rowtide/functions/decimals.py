"""Lossless conversions between the decimal encodings used by connectors.

* *Unscaled bytes*: the value times ``10 ** scale``, in big-endian two's complement.
* *Packed*: base64-encoded unscaled bytes, as they appear in connector JSON.
* *Plain string*: exactly ``scale`` decimal places and no exponent, such as ``12.50``.

Source databases can exceed Spark's 38-digit precision, so decoding returns strings with no
precision limit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rowtide.functions.binary import to_base64
from rowtide.functions.expressions import bind, let

MAX_PRECISION = 38
_BIGINT_DIGITS = 18

# Wide integers are converted seven hex digits at a time into little-endian limbs of nine decimal
# digits. Each step propagates a carry to the next limb only. The multiplier is smaller than the
# limb base, so limbs stay below 1.4e9, and a final pass propagates the remaining carries.
_HEX_CHUNK_BASE = 16**7
_LIMB_BASE = 10**9
_WIDE_HEX_TO_DIGITS_SQL = f"""
    aggregate(
      aggregate(
        regexp_extract_all(repeat('0', pmod(-length(arg.hex), 7)) || arg.hex, '.{{7}}', 0),
        CAST(array() AS ARRAY<BIGINT>),
        (limbs, digits) -> zip_with(
          limbs,
          array_prepend(
            transform(limbs, limb -> limb * {_HEX_CHUNK_BASE} div {_LIMB_BASE}), bigint(conv(digits, 16, 10))),
          (limb, carry) -> coalesce(limb, 0) * {_HEX_CHUNK_BASE} % {_LIMB_BASE} + carry)),
      named_struct('carry', arg.plus, 'digits', ''),
      (done, limb) -> named_struct(
        'carry', (limb + done.carry) div {_LIMB_BASE},
        'digits', lpad(string((limb + done.carry) % {_LIMB_BASE}), 9, '0') || done.digits),
      done -> done.digits)
"""

_NUMBER_PATTERN = (
    r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]{1,2}))?\z"
)


def _strip_leading_zeros(digits: Column) -> Column:
    return bind("trim(LEADING '0' FROM arg.digits)", digits=digits)


def _hex_to_digits(hex_digits: Column, carry_in: Column) -> Column:
    """Convert unsigned hex of any width to decimal digits, adding ``carry_in`` (0 or 1)."""
    bigint_sql = "string(bigint(conv('0' || arg.hex, 16, 10)) + arg.plus)"
    return bind(
        f"if(length(arg.hex) < 16, {bigint_sql}, {_WIDE_HEX_TO_DIGITS_SQL})",
        hex=_strip_leading_zeros(hex_digits),
        plus=carry_in,
    )


def _insert_decimal_point(is_negative: Column, digits: Column, scale: Column) -> Column:
    return bind(
        """concat(
             if(arg.negative AND arg.digits != '', '-', ''),
             if(length(arg.digits) <= arg.scale, '0',
                left(arg.digits, length(arg.digits) - arg.scale)),
             if(arg.scale = 0, '', '.' || lpad(right(arg.digits, arg.scale), arg.scale, '0')))""",
        negative=is_negative,
        digits=_strip_leading_zeros(digits),
        scale=scale,
    )


def decimal_to_plain(value: Column) -> Column:
    """Format a decimal as a plain string. A regular cast can emit exponents outside ANSI mode."""
    return value.try_cast("string")


def unscaled_to_plain(data: Column, scale: Column | int) -> Column:
    """Decode unscaled bytes of any width to a plain string. Return null for empty input."""

    def decode_hex(hex_digits: Column) -> Column:
        is_negative = hex_digits >= "8"
        # In two's complement, the magnitude of a negative number is its inverted bits plus one.
        inverted = F.translate(hex_digits, "0123456789ABCDEF", "FEDCBA9876543210")
        magnitude = _hex_to_digits(
            F.when(is_negative, inverted).otherwise(hex_digits),
            is_negative.cast("bigint"),
        )
        return F.when(
            hex_digits != "",
            _insert_decimal_point(is_negative, magnitude, F.lit(scale)),
        )

    return let(F.hex(data), decode_hex)


def text_to_plain(text: Column) -> Column:
    """Normalize a numeric string such as ``+1.50E-3`` to a plain string, or null if invalid.

    No rounding occurs: the scale is the number of fractional digits minus the exponent, at least 0.
    """
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    scale = F.length(fraction) - F.when(exponent != "", exponent.cast("int")).otherwise(
        0
    )
    digits = F.concat(integer_part, fraction, F.repeat(F.lit("0"), -scale))
    plain = _insert_decimal_point(
        text.startswith("-"), digits, F.greatest(scale, F.lit(0))
    )
    return F.when(text.rlike(_NUMBER_PATTERN), plain)


def decimal_to_packed(value: Column, data_type: DecimalType) -> Column:
    """Encode a decimal as base64 unscaled bytes, using the fewest bytes that preserve its sign."""
    unscaled = F.replace(decimal_to_plain(value), F.lit("."))
    if data_type.precision <= _BIGINT_DIGITS:
        hex_digits = F.lpad(F.hex(unscaled.cast("bigint")), 16, "0")
    else:
        word_base = f"{2**64}BD"
        hex_digits = bind(
            f"""lpad(hex(arg.number div {word_base} - int(arg.number % {word_base} < 0)), 16, '0')
                || lpad(conv(string(pmod(arg.number, {word_base})), 10, 16), 16, '0')""",
            number=unscaled.cast(DecimalType(MAX_PRECISION, 0)),
        )
    minimal_hex = F.regexp_replace(hex_digits, r"\A(?:00(?=[0-7])|FF(?=[89A-F]))+", "")
    return to_base64(F.unhex(minimal_hex))
