"""Slowly changing dimension merges as pure functions of (target, source).

Both merges join the target to the source snapshot once, on the natural key
(a full outer join with presence markers), and compute every row of the next
state in a single projection.  NULL keys never match, so a source row with a
NULL key is inserted again on each run, as SQL ``=`` implies.  A source key
held by two differing rows makes the merge ambiguous: the type-2 merge fails
the load, the type-1 merge can hold such keys back instead.  Rows without a key
are spread over the tasks by a hash of the row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.compare import changed
from kerbside.operators.keys import assign_keys, keep_or_assign, max_key

OPEN_END = dt.datetime(9999, 12, 31)

_T, _S = "t", "s"
_T_HERE, _S_HERE = "_kb_t", "_kb_s"
_SPREAD, _ROWS, _HELD = "_kb_spread", "_kb_rows", "_kb_held"


def _spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` with a second join key: 0, or a hash of the row where ``key`` is NULL."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.withColumn(_SPREAD, F.when(F.col(key).isNull(), row_hash).otherwise(F.lit(0)))


def _counted(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the number of rows that share its key; the merge join reuses this shuffle."""
    return _spread(df, key).withColumn(_ROWS, F.count(F.lit(1)).over(Window.partitionBy(key, _SPREAD)))


def require_unique(df: DataFrame, key: str, what: str) -> DataFrame:
    """``df``, but the job fails when a non-NULL ``key`` has two rows."""
    guard = F.when(
        F.col(key).isNotNull() & (F.col(_ROWS) > 1),
        F.raise_error(F.concat(F.lit(f"{what}: duplicate key {key}="), F.col(key).cast("string"))),
    )
    return _counted(df, key).where(guard.isNull())


def hold_conflicts(df: DataFrame, key: str) -> DataFrame:
    """``df`` with one marked row in place of the rows of each non-NULL ``key`` that has several."""
    nth = F.row_number().over(Window.partitionBy(key, _SPREAD).orderBy(key))
    marked = _counted(df, key).withColumns({_HELD: F.col(key).isNotNull() & (F.col(_ROWS) > 1), "_kb_nth": nth})
    return marked.where(~F.col(_HELD) | (F.col("_kb_nth") == 1))


def _full_join(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    t = _spread(target, key).withColumn(_T_HERE, F.lit(True)).alias(_T)
    s = source.withColumn(_S_HERE, F.lit(True)).alias(_S)
    on = (F.col(f"{_T}.{key}") == F.col(f"{_S}.{key}")) & (F.col(f"{_T}.{_SPREAD}") == F.col(f"{_S}.{_SPREAD}"))
    return t.join(s, on, "full_outer")


def _t(c: str) -> Column:
    return F.col(f"{_T}.{c}")


def _s(c: str) -> Column:
    return F.col(f"{_S}.{c}")


def scd2_merge(
    target: DataFrame,
    source: DataFrame,
    key: str,
    tracked: Sequence[str],
    sk: str,
    as_of: dt.datetime,
    null_safe: bool = False,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    current: str = "is_current",
    load_ts: str = "_dw_load_ts",
    update_ts: str = "_dw_update_ts",
) -> DataFrame:
    """Type-2 merge: close changed current versions, open versions for changed and new keys.

    ``source`` holds one row per key with the dimension's attribute columns.
    A key is changed when any ``tracked`` column differs from its current
    version (plain ``!=`` unless ``null_safe``).  Unchanged keys, keys absent
    from the source and closed versions are untouched.  New versions get
    keys above every existing key.
    """
    attrs = [c for c in source.columns if c != key]
    dim_cols = target.columns
    scd_cols = {sk, key, valid_from, valid_to, current, load_ts, update_ts}
    missing = [c for c in dim_cols if c not in scd_cols and c not in attrs]
    if missing:
        raise ValueError(f"source lacks dimension columns {missing}")

    is_cur = F.coalesce(F.col(current), F.lit(False))
    history = target.where(~is_cur)
    live = target.where(is_cur)
    src = require_unique(source, key, "type-2 merge source")
    j = _full_join(live, src, key)
    t_here, s_here = F.col(_T_HERE).isNotNull(), F.col(_S_HERE).isNotNull()
    chg = t_here & s_here & changed(_T, _S, tracked, null_safe)
    ts = F.lit(as_of).cast("timestamp_ntz")

    def version(values: dict[str, Column]) -> Column:
        return F.struct(*[values[c].alias(c) for c in dim_cols])

    old = {c: _t(c) for c in dim_cols}
    old[valid_to] = F.when(chg, ts).otherwise(_t(valid_to))
    old[current] = F.when(chg, F.lit(False)).otherwise(_t(current))
    old[update_ts] = F.when(chg, ts).otherwise(_t(update_ts))
    new = {c: _s(c) for c in attrs}
    new[key] = _s(key)
    new[sk] = F.lit(None).cast("bigint")
    new[valid_from] = ts
    new[valid_to] = F.lit(OPEN_END).cast("timestamp_ntz")
    new[current] = F.lit(True)
    new[load_ts] = ts
    new[update_ts] = ts
    out = j.select(
        F.inline(
            F.filter(
                F.array(
                    F.when(t_here, version(old)),
                    F.when(s_here & (~t_here | chg), version(new)),
                ),
                lambda v: v.isNotNull(),
            )
        )
    )
    start = max_key(target, sk)
    order = [key, *[c for c in attrs]]
    return history.unionByName(keep_or_assign(out, sk, order, start)).select(*dim_cols)


def scd1_merge(
    target: DataFrame,
    source: DataFrame,
    key: str,
    compare: Sequence[str],
    sk: str,
    as_of: dt.datetime,
    null_safe: bool = False,
    sentinels: Mapping[str, object] | None = None,
    revive: bool = False,
    delete: str | None = "null_aware",
    hold: bool = False,
    deleted: str = "is_deleted",
    load_ts: str = "_dw_load_ts",
    update_ts: str = "_dw_update_ts",
) -> DataFrame:
    """Type-1 merge with soft deletes: overwrite changed rows, insert new keys, flag missing keys.

    * Matched rows (deleted ones included) whose ``compare`` columns differ
      take every source attribute, are undeleted and stamped; others are
      untouched, unless ``revive`` undeletes a returning unchanged row.
    * Unmatched source rows, NULL keys included, are inserted with new keys.
    * ``delete='null_aware'`` flags live rows whose key is ``NOT IN`` the
      source keys under SQL rules: one NULL source key disables every
      delete, and an empty source deletes every live row.
      ``delete='plain'`` flags live rows with a non-NULL key that equals no
      non-NULL source key.  ``delete=None`` flags nothing.
    * A source key with differing rows fails the load.  With ``hold`` its
      target row stays as it is, live or deleted, and none is inserted.
    """
    attrs = [c for c in source.columns if c != key]
    dim_cols = target.columns
    if delete not in ("null_aware", "plain", None):
        raise ValueError(f"unknown delete rule {delete!r}")

    src = hold_conflicts(source, key) if hold else require_unique(source, key, "type-1 merge source")
    deletes_non_null, deletes_null = False, False
    if delete == "plain":
        deletes_non_null = True
    elif delete == "null_aware":
        stats = source.agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col(key).isNull()).alias("nulls")
        ).first()
        deletes_non_null = stats["nulls"] == 0
        deletes_null = stats["n"] == 0

    j = _full_join(target, src, key)
    t_here, s_here = F.col(_T_HERE).isNotNull(), F.col(_S_HERE).isNotNull()
    matched = t_here & s_here
    if hold:
        held = F.coalesce(F.col(_HELD), F.lit(False))
        j = j.where(t_here | ~held)
        matched = matched & ~held
    was_deleted = F.coalesce(_t(deleted), F.lit(False))
    chg = matched & changed(_T, _S, compare, null_safe, sentinels)
    overwrite = chg | (matched & was_deleted) if revive else chg
    take_source = overwrite | ~t_here
    t_key_null = _t(key).isNull()
    gone = t_here & ~s_here & ~was_deleted & (
        (F.lit(deletes_non_null) & ~t_key_null) | (F.lit(deletes_null) & t_key_null)
    )
    ts = F.lit(as_of).cast("timestamp_ntz")

    cols: dict[str, Column] = {}
    for c in dim_cols:
        if c == sk:
            cols[c] = _t(sk)
        elif c == key:
            cols[c] = F.when(t_here, _t(key)).otherwise(_s(key))
        elif c in attrs:
            cols[c] = F.when(take_source, _s(c)).otherwise(_t(c))
        elif c == deleted:
            cols[c] = F.when(take_source, F.lit(False)).when(gone, F.lit(True)).otherwise(_t(deleted))
        elif c == load_ts:
            cols[c] = F.when(t_here, _t(load_ts)).otherwise(ts)
        elif c == update_ts:
            cols[c] = F.when(take_source | gone, ts).otherwise(_t(update_ts))
        else:
            raise ValueError(f"source lacks dimension column {c}")
    out = j.select(*[v.alias(c) for c, v in cols.items()])
    start = max_key(target, sk)
    return keep_or_assign(out, sk, [key, *attrs], start).select(*dim_cols)


def first_load(
    source: DataFrame,
    sk: str,
    key: str,
    extra: Mapping[str, Column],
    columns: Sequence[str],
) -> DataFrame:
    """Load an empty dimension: keys 1..n in natural-key order plus fixed columns."""
    order = [key, *[c for c in source.columns if c != key]]
    return assign_keys(source.withColumns(dict(extra)), sk, order, 0).select(*columns)
