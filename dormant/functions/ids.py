"""Member id normalisation.

Ids arrive as numeric text, sometimes dirty: a ``.0`` suffix, edge white
space, leading zeros, an exponent, or junk. The canonical id is the whole
number in plain digits; anything that is not a decimal number with a whole
value inside the 64-bit range becomes null, and null never joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormant.functions.text import strip_edges

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def _is_whole(text: Column) -> Column:
    """Whether the decimal number that ``text`` writes is a whole one, judged by its digits.

    Digits alone are. Otherwise the exponent has to move the point past the
    last digit that isn't zero.
    """
    digits = F.regexp_replace(text, r"[eE].*$|[+.-]", "")
    fraction = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1)
    moved = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    last = F.length(F.regexp_replace(digits, "0+$", ""))
    shifted = (last == 0) | (moved - fraction + F.length(digits) - last >= 0)
    return F.when(text.rlike("^[0-9]+$"), True).otherwise(shifted)


def _parsed(text: Column) -> Column:
    """The whole number that ``text`` writes, in plain digits, or null."""
    # 20 integer digits cover the 64-bit range.
    number = F.when(text.rlike(_DECIMAL_NUMBER) & _is_whole(text), text.try_cast("decimal(38,18)"))
    whole = number.between(
        F.lit(_LONG_MIN).cast("decimal(38,18)"), F.lit(_LONG_MAX).cast("decimal(38,18)")
    )
    return F.when(whole, number.cast("decimal(38,0)").cast("long").cast("string"))


def normalize_member_id(column: str | Column) -> Column:
    """Canonical member id text, or null.

    Most ids are canonical already: read as a whole number and written again,
    they stay the same. These skip the patterns and decimals of the full rule,
    which take several times as long.
    """
    raw = F.col(column) if isinstance(column, str) else column
    # As a function of an array's only element, the long rule stays out of the code compiled for each row. Written
    # out there, it makes that code too large for the JVM to optimise, which slows down every row.
    parsed = F.transform(F.array(strip_edges(raw)), _parsed)[0]
    return F.when(raw.try_cast("long").cast("string") == raw, raw).otherwise(parsed)


def with_normalized_id(df: DataFrame, column: str = "member_id", out: str | None = None) -> DataFrame:
    """``df`` with ``out`` (default: ``column`` itself) replaced by the canonical id."""
    return df.withColumn(out or column, normalize_member_id(column))
