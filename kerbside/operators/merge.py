"""Idempotent upsert of a fact on its natural key, and conditional deletes.

``upsert`` is ``MERGE ... WHEN MATCHED THEN UPDATE WHEN NOT MATCHED THEN
INSERT`` computed as one full outer join: matched rows are overwritten
(optionally only when a value changed), source-only rows are inserted and
target-only rows are kept.  Rows are never deleted by a merge.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_T, _S = "t", "s"
_T_HERE, _S_HERE = "_kb_t", "_kb_s"


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    as_of: dt.datetime,
    keep: Sequence[str] = (),
    overrides: Mapping[str, Column] | None = None,
    only_changed: bool = False,
    load_ts: str = "_dw_load_ts",
    update_ts: str = "_dw_update_ts",
) -> DataFrame:
    """The target's next state after merging ``source`` on ``key``.

    ``keep`` columns (besides the key and the load stamp) keep the target's
    value on a match.  ``overrides`` give, for matched rows, an expression
    over the aliases ``t`` (target) and ``s`` (source) that replaces the
    source value of a column.  With ``only_changed`` a matched row whose new
    values equal the target's in every non-audit column, NULL equal to NULL,
    is left untouched, keeping its update stamp.
    """
    t = target.withColumn(_T_HERE, F.lit(True)).alias(_T)
    s = source.withColumn(_S_HERE, F.lit(True)).alias(_S)
    j = t.join(s, F.col(f"{_T}.{key}") == F.col(f"{_S}.{key}"), "full_outer")
    return _next_state(j, target.columns, key, as_of, keep, overrides, only_changed, load_ts, update_ts)


def upsert_found(
    source: DataFrame,
    found: str,
    cols: Sequence[str],
    key: str,
    as_of: dt.datetime,
    keep: Sequence[str] = (),
    overrides: Mapping[str, Column] | None = None,
    only_changed: bool = False,
    load_ts: str = "_dw_load_ts",
    update_ts: str = "_dw_update_ts",
) -> DataFrame:
    """As :func:`upsert`, for source rows that already carry their target row; rows of the target alone are left out.

    The struct column ``found`` is NULL for rows to insert.  It holds those
    target columns that the merge reads: the ``keep`` columns, the load stamp,
    what ``overrides`` use and, with ``only_changed``, all ``cols``.
    """
    there = source.schema[found].dataType.names
    row = F.struct(*[F.col(f"{found}.{c}") if c in there else F.lit(None).cast(source.schema[c].dataType).alias(c) for c in cols])
    here = F.when(F.col(found).isNotNull(), F.lit(True))
    j = source.select(row.alias(_T), F.struct(*cols).alias(_S), here.alias(_T_HERE), F.lit(True).alias(_S_HERE))
    # The key is the same on both sides, whichever of them a row comes from.
    return _next_state(j, cols, key, as_of, keep, {key: F.col(f"{_S}.{key}"), **(overrides or {})}, only_changed, load_ts, update_ts)


def _next_state(
    j: DataFrame,
    cols: Sequence[str],
    key: str,
    as_of: dt.datetime,
    keep: Sequence[str],
    overrides: Mapping[str, Column] | None,
    only_changed: bool,
    load_ts: str,
    update_ts: str,
) -> DataFrame:
    """The merged rows of ``j``, which has the columns of target and source under ``t`` and ``s``."""
    overrides = dict(overrides or {})
    business = [c for c in cols if c not in (load_ts, update_ts)]
    t_here, s_here = F.col(_T_HERE).isNotNull(), F.col(_S_HERE).isNotNull()
    matched = t_here & s_here
    ts = F.lit(as_of).cast("timestamp_ntz")

    def matched_value(c: str) -> Column:
        return overrides.get(c, F.col(f"{_T if c == key or c in keep else _S}.{c}"))

    if only_changed:
        staged = j.select(
            "*", *[matched_value(c).alias(f"_kb_new_{c}") for c in business]
        )
        same = F.lit(True)
        for c in business:
            same = same & F.col(f"_kb_new_{c}").eqNullSafe(F.col(f"{_T}.{c}"))
        update = matched & ~same
        new_value = {c: F.col(f"_kb_new_{c}") for c in business}
        j = staged
    else:
        update = matched
        new_value = {c: matched_value(c) for c in business}

    out = []
    for c in cols:
        tv, sv = F.col(f"{_T}.{c}"), F.col(f"{_S}.{c}")
        if c == load_ts:
            v = F.when(t_here, tv).otherwise(ts)
        elif c == update_ts:
            v = F.when(update | ~t_here, ts).otherwise(tv)
        else:
            v = F.when(update, new_value[c]).when(t_here, tv).otherwise(sv)
        out.append(v.alias(c))
    return j.select(*out)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is not true; a NULL condition keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))



def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rows where ``condition`` is true take the ``assignments``; others, and NULL conditions, stay."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})
