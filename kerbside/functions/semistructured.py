"""Reading fields out of JSON documents stored as text or as VARIANT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, VariantType


def as_variant(c: Column, source_type: DataType) -> Column:
    """A VARIANT view of a JSON column; unparseable text becomes NULL."""
    if isinstance(source_type, VariantType):
        return c
    if isinstance(source_type, StringType):
        return F.try_parse_json(c)
    raise TypeError(f"cannot read JSON from a {source_type.simpleString()} column")


def flag_is(v: Column, path: str, value: str = "Y") -> Column:
    """True exactly when the text at ``path`` equals ``value``; a miss is false."""
    return F.coalesce(F.try_variant_get(v, path, "string") == F.lit(value), F.lit(False))


def joined_texts(v: Column, path: str, sep: str = ", ") -> Column:
    """The array at ``path`` joined into one text, NULL entries skipped; NULL when absent."""
    return F.array_join(F.try_variant_get(v, path, "array<string>"), sep)
