"""Version history derived from dated snapshots, whatever order they arrive in.

A merge against the current rows needs snapshots in the order of their dates.
Here every snapshot stays stored with its date, and the history follows from
them all: a snapshot that turns up late splits, moves or joins the intervals
around its date just as if it had come in time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.keys import keep_or_assign, max_key
from kerbside.operators.scd import OPEN_END


def versions_of(snapshots: DataFrame, key: str, tracked: Sequence[str], effective: str) -> DataFrame:
    """One row per run of dates at which a key's ``tracked`` columns stay equal, NULL equal to NULL.

    ``snapshots`` holds one row per key and ``effective`` time.  Each version
    has the other columns of its first snapshot, and ``valid_from``,
    ``valid_to`` and ``is_current``: it lasts until the next snapshot that
    shows other values, and a key that a snapshot does not list stays as it was.
    """
    by_time = Window.partitionBy(key).orderBy(effective)
    values = F.struct(*tracked)
    first = F.row_number().over(by_time) == 1
    marked = snapshots.withColumn("_kb_starts", first | ~values.eqNullSafe(F.lag(values).over(by_time)))
    ends = F.coalesce(F.lead(effective).over(by_time), F.lit(OPEN_END).cast("timestamp_ntz"))
    return (
        marked.where("_kb_starts").withColumn("valid_to", ends)
        .withColumn("is_current", F.col("valid_to") == F.lit(OPEN_END).cast("timestamp_ntz"))
        .withColumnRenamed(effective, "valid_from").drop("_kb_starts")
    )


def restate_history(dimension: DataFrame, versions: DataFrame, key: str, sk: str, as_of: dt.datetime) -> DataFrame:
    """The next state of a type-2 dimension that shall hold exactly ``versions``.

    A version that starts when a stored one does keeps its surrogate key and
    load time; others get keys above every existing one.  Versions that no
    longer start at their time are gone, so whatever points to them has to be
    looked up again.
    """
    audit = ("_dw_load_ts", "_dw_update_ts")
    columns = [c for c in dimension.columns if c not in (sk, *audit)]
    old, new, ts = dimension.alias("t"), versions.alias("s"), F.lit(as_of).cast("timestamp_ntz")
    j = new.join(old, [F.col(f"s.{key}") == F.col(f"t.{key}"), F.col("s.valid_from") == F.col("t.valid_from")], "left")
    same = F.struct(*[f"s.{c}" for c in columns]).eqNullSafe(F.struct(*[f"t.{c}" for c in columns]))
    rows = j.select(
        f"t.{sk}", *[f"s.{c}" for c in columns],
        F.coalesce("t._dw_load_ts", ts).alias("_dw_load_ts"),
        F.when(same, F.col("t._dw_update_ts")).otherwise(ts).alias("_dw_update_ts"),
    )
    return keep_or_assign(rows, sk, [key, "valid_from"], max_key(dimension, sk)).select(*dimension.columns)
