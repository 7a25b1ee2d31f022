"""Repeatable random draws from hashes.

``rand(seed)`` depends on how rows are split into partitions, so the same
table read twice can draw differently. These draws hash the seed, a tag
naming the attribute, and the row's own values instead: the same row always
draws the same value, whatever the partitioning, batch or executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_bits(seed: int, tag: str, *keys: Column) -> Column:
    """A 64-bit hash of (seed, tag, keys), as a non-negative BIGINT."""
    return F.abs(F.xxhash64(F.lit(int(seed)), F.lit(tag), *keys) % F.lit(1 << 62))


def draw_int(seed: int, tag: str, low: int, high: int, *keys: Column) -> Column:
    """Uniform integer in ``[low, high]``, both bounds included."""
    span = int(high) - int(low) + 1
    return F.lit(int(low)) + F.pmod(draw_bits(seed, tag, *keys), F.lit(span))


def draw_unit(seed: int, tag: str, *keys: Column) -> Column:
    """Uniform double in ``[0, 1)`` with 2**53 steps."""
    bits = F.shiftright(draw_bits(seed, tag, *keys), 9)
    return bits.cast("double") / F.lit(float(1 << 53))


def uuid4_text(seed: int, tag: str, *keys: Column) -> Column:
    """Version-4 UUID text from 122 hashed bits (MD5 of seed, tag, keys)."""
    hex_digits = F.md5(
        F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[k.cast("string") for k in keys])
    )
    variant_digit = F.substring(
        F.lit("89ab"),
        (F.conv(F.substring(hex_digits, 17, 1), 16, 10).cast("int") % 4) + 1,
        1,
    )
    return F.concat(
        F.substring(hex_digits, 1, 8),
        F.lit("-"),
        F.substring(hex_digits, 9, 4),
        F.lit("-4"),
        F.substring(hex_digits, 14, 3),
        F.lit("-"),
        variant_digit,
        F.substring(hex_digits, 18, 3),
        F.lit("-"),
        F.substring(hex_digits, 21, 12),
    )
