"""Hashes that other systems can reproduce, for keys, buckets and Kafka partitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.expressions import bind

# The seed of Kafka's default partitioner and the multiplier of 32-bit MurmurHash2.
_MURMUR_SEED = 0x9747B28C
_MURMUR_MULTIPLIER = 0x5BD1E995


def fingerprint(text: Column) -> Column:
    """Return the first 16 hex digits of the SHA-256 hash of ``text``."""
    return F.substring(F.sha2(text, 256), 1, 16)


def hash_bucket(text: Column, num_buckets: int) -> Column:
    """Return the first 32 bits of the SHA-256 hash of ``text``, modulo ``num_buckets``."""
    hash_prefix = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("bigint")
    return (hash_prefix % num_buckets).cast("int")


def _murmur_multiply_sql(value: str) -> str:
    return f"((({value}) * {_MURMUR_MULTIPLIER}L) & {2**32 - 1}L)"


def _xor_shift_sql(value: str, bits: int) -> str:
    return f"({value} ^ shiftright({value}, {bits}))"


def _little_endian_sql(offset: str) -> str:
    """Build SQL to read up to four bytes of ``arg.data`` as an unsigned little-endian integer.

    ``offset`` is zero-based.
    """
    reversed_bytes = " || ".join(
        f"substr(arg.data, {offset} + {pos}, 1)" for pos in (4, 3, 2, 1)
    )
    return f"bigint(conv('0' || hex({reversed_bytes}), 16, 10))"


def murmur2(data: Column) -> Column:
    """Compute the 32-bit MurmurHash2 of a binary column with Kafka's seed, clearing the sign bit."""
    words_sql = f"""transform(
        array_repeat(0, shiftright(arg.size, 2)),
        (unused, i) -> {_murmur_multiply_sql(_little_endian_sql("4 * i"))})"""
    tail_sql = _little_endian_sql("arg.size - arg.size % 4")
    hash_state = bind(
        f"""aggregate(
              {words_sql},
              {_MURMUR_SEED}L ^ arg.size,
              (state, word) -> {_murmur_multiply_sql("state")} ^ {_murmur_multiply_sql(_xor_shift_sql("word", 24))},
              state -> if(arg.size % 4 = 0, state, {_murmur_multiply_sql(f"state ^ {tail_sql}")}))""",
        data=data,
        size=F.length(data),
    )
    final_mix_sql = _xor_shift_sql(
        _murmur_multiply_sql(_xor_shift_sql("arg.state", 13)), 15
    )
    return bind(f"{final_mix_sql} & {2**31 - 1}", state=hash_state)


def kafka_partition(key: Column, num_partitions: int) -> Column:
    """Return the partition that Kafka's default partitioner assigns to a string or binary key."""
    return (murmur2(key.cast("binary")) % num_partitions).cast("int")
