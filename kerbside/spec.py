"""Declared table shapes: column types, comments and governance tags.

A :class:`TableSpec` is the contract of one table.  ``conform`` forces a
DataFrame into it (order, types, comments as field metadata) and the storage
layer turns it into catalog DDL, so every written table and column carries a
comment and its tags.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

_SIMPLE_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
    "variant": VariantType(),
}


def spark_type(name: str) -> DataType:
    """The Spark type of a declared type name such as ``bigint`` or ``decimal(10,2)``."""
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]

# Allowed values of the governance tags; cost_center is free-form.
ALLOWED_TAG_VALUES: dict[str, frozenset[str]] = {
    "pii": frozenset({"NAME", "PHONE_NUMBER", "EMAIL", "BIRTHDAY"}),
    "data_domain": frozenset({"Sales", "Customer", "Product"}),
    "data_classification": frozenset({"Public", "Internal", "Restricted"}),
}


class TagError(ValueError):
    """A tag value lies outside the allowed list of its tag."""


def validate_tags(tags: dict[str, str], where: str) -> None:
    for name, value in tags.items():
        allowed = ALLOWED_TAG_VALUES.get(name)
        if allowed is not None and value not in allowed:
            raise TagError(f"{where}: tag {name}={value!r} is not one of {sorted(allowed)}")


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    comment: str
    tags: dict[str, str] = field(default_factory=dict)

    @property
    def data_type(self) -> DataType:
        return spark_type(self.type)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    comment: str
    tags: dict[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(c.name, c.data_type, True, {"comment": c.comment}) for c in self.columns]
        )

    def with_tags(self, **extra: str) -> TableSpec:
        return TableSpec(self.name, self.columns, self.comment, {**self.tags, **extra})

    def validate(self) -> None:
        validate_tags(self.tags, self.name)
        for c in self.columns:
            validate_tags(c.tags, f"{self.name}.{c.name}")

    def matches(self, df: DataFrame) -> bool:
        """True when ``df`` already has exactly this spec's column names and types, in order."""
        fields = df.schema.fields
        return len(fields) == len(self.columns) and all(
            f.name == c.name and f.dataType == c.data_type for f, c in zip(fields, self.columns)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the spec's columns in order, cast to their declared types."""
        return df.select(*[self.cast(c, df[c.name]) for c in self.columns])

    @staticmethod
    def cast(c: Column, value: SparkColumn) -> SparkColumn:
        return value.cast(c.data_type).alias(c.name, metadata={"comment": c.comment})

    def tagged(self, tag: str) -> list[Column]:
        return [c for c in self.columns if tag in c.tags]

    def project(self, name: str, keep: list[str], comment: str | None = None) -> TableSpec:
        """A spec holding a subset of this one's columns, for derived outputs."""
        return TableSpec(name, tuple(self.column(k) for k in keep), comment or self.comment)


def columns(*items: tuple) -> tuple[Column, ...]:
    """Build a column tuple from ``(name, type, comment[, tags])`` items."""
    return tuple(Column(*item) for item in items)

