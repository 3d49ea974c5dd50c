"""Scalar column expressions.  All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names for order_dow 0..6.
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

_TWO_POW_32 = 4294967296.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_hash(purpose: str, seed: int, *keys: str | Column) -> Column:
    """Portable number in [0, 1) for reproducible sampling and splitting.

    The text ``purpose:seed:key1:key2...`` (ids in decimal) is hashed with
    MD5; its first eight hex digits, read as an unsigned integer, are divided
    by 2**32.  The value depends only on the keys, never on partitioning or
    task retries, so a recomputed partition selects exactly the same rows.
    The purpose string keeps, say, a split independent of a negative sample.
    """
    text = F.concat_ws(":", F.lit(purpose), F.lit(str(seed)), *[_col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(_TWO_POW_32)


def parse_int_id(c: str | Column) -> Column:
    """The integer written in a text id after trimming white space, else NULL.

    Never raises: words, ``n/a``, decimals and values out of int range all
    become NULL.
    """
    digits = F.regexp_extract(_col(c), r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits != F.lit(""), digits.try_cast("int"))


def day_name(dow: str | Column) -> Column:
    """Weekday name of a 0 (Sunday) .. 6 (Saturday) number; NULL otherwise."""
    return F.get(F.array(*[F.lit(n) for n in DAY_NAMES]), _col(dow))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))
