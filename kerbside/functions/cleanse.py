"""Type repair for text and float columns that arrive from source systems.

Every function keeps NULL as NULL and turns malformed input into NULL rather
than failing, so staging yields one row out per row in.  Rounding is half
away from zero, which is what Spark's ``round`` does for decimals and doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A wide decimal that holds any amount the sources send before narrowing.

# Served times arrive as text of exactly this shape.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(c)


def to_cents(c: Column, precision: int = 10) -> Column:
    """Round a decimal half away from zero to cents and narrow it."""
    return F.round(c, 2).cast(f"decimal({precision},2)")


def text_to_cents(c: Column, precision: int = 10) -> Column:
    """Read padded text as money, rounded once: ``' 1.005 '`` gives 1.01, words and too large values give NULL."""
    return F.trim(c).try_cast(f"decimal({precision},2)")


def text_to_rounded_int(c: Column) -> Column:
    """Read padded numeric text as an integer rounded half away from zero (``' 2'`` gives 2)."""
    return F.trim(c).try_cast("decimal(38,0)").try_cast("bigint")


def text_to_int(c: Column) -> Column:
    """Read padded text as an integer; separators, fractions and words give NULL."""
    return F.trim(c).try_cast("bigint")


def float_to_id(c: Column) -> Column:
    """An integer id stored as a float: rounded half away from zero, NaN to NULL."""
    return F.when(~F.isnan(c), F.round(c, 0).cast("bigint"))


def text_to_timestamp(c: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a zone-free timestamp; anything else is NULL."""
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))
