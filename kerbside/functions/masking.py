"""Tag-driven masking of personal data.

Roles nest: ``admin`` includes ``engineer``, which includes ``analyst``.
Engineers and admins read values as stored; every other role reads a fixed
mask on every row, NULL included.  The role is resolved when the plan is
built, so the mask is a literal and costs nothing at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType

# Role hierarchy, lowest first; each role holds the privileges of those before it.
ROLES = ("analyst", "engineer", "admin")
CLEAR_TEXT_ROLES = frozenset({"engineer", "admin"})

# Values shown in place of personal data.
STRING_MASK = "**MASKED**"
DATE_MASK = dt.date(1900, 1, 1)


class MaskPolicyError(TypeError):
    """A tagged column has a type for which no mask is defined."""


def sees_clear_text(role: str) -> bool:
    if role not in ROLES:
        raise ValueError(f"unknown role {role!r}; expected one of {ROLES}")
    return role in CLEAR_TEXT_ROLES


def mask_value(data_type: DataType):
    """The mask literal for a column type, or raise when the type has no policy."""
    if isinstance(data_type, StringType):
        return STRING_MASK
    if isinstance(data_type, DateType):
        return DATE_MASK
    raise MaskPolicyError(f"no mask is defined for type {data_type.simpleString()}")


def mask(c: Column, data_type: DataType, role: str) -> Column:
    """The column as ``role`` may read it."""
    value = mask_value(data_type)
    if sees_clear_text(role):
        return c
    return F.lit(value).cast(data_type)


def mask_string(c: Column, role: str) -> Column:
    return mask(c, StringType(), role)


def mask_date(c: Column, role: str) -> Column:
    return mask(c, DateType(), role)
