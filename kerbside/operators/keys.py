"""Surrogate keys: dense integers above every existing key.

A global ``row_number()`` would run in one task.  Instead the new rows are
range-partitioned on their natural key, sorted within each partition and
checkpointed so the partitioning is fixed; each row's key is then the
previous maximum, plus the number of rows in lower partitions, plus its
position in its own partition.  The result equals a global ``row_number``
in natural-key order (NULLs first) and does not depend on how the input was
partitioned, yet every step is parallel: the only driver-side value is the
previous maximum key, and the only broadcast is one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the row's position within its
# partition in the lower 33 bits.
_POSITION_BITS = 33


def max_key(df: DataFrame, sk: str) -> int:
    """The largest key in ``df`` (0 when empty); one aggregate, one value to the driver."""
    value = df.agg(F.max(sk).alias("m")).first()["m"]
    return int(value) if value is not None else 0


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def assign_keys(
    df: DataFrame,
    sk: str,
    order_by: Sequence[str],
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``sk`` numbering the rows ``start + 1, start + 2, ...`` in ``order_by`` order.

    ``order_by`` should make the order total (natural key plus the other
    columns); rows equal in all of them are interchangeable.
    """
    order = _order(order_by)
    # Without an explicit count, adaptive execution may merge adjacent ranges
    # of a small input; merged ranges keep their order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    fixed = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    placed = fixed.select(
        "*",
        F.spark_partition_id().alias("_kb_part"),
        F.monotonically_increasing_id().alias("_kb_mid"),
    )
    # One row per partition (at most the shuffle partition count), so the offsets broadcast safely.
    per_part = placed.groupBy("_kb_part").agg(F.count(F.lit(1)).alias("_kb_n"))
    before = Window.orderBy("_kb_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_kb_part", F.coalesce(F.sum("_kb_n").over(before), F.lit(0)).alias("_kb_off"))
    position = F.col("_kb_mid") - F.shiftleft(F.col("_kb_part").cast("bigint"), _POSITION_BITS)
    keyed = placed.join(F.broadcast(offsets), "_kb_part").withColumn(
        sk, (F.lit(start) + F.col("_kb_off") + position + F.lit(1)).cast("bigint")
    )
    return keyed.drop("_kb_part", "_kb_mid", "_kb_off")


def keep_or_assign(
    df: DataFrame, sk: str, order_by: Sequence[str], start: int
) -> DataFrame:
    """Rows that already have ``sk`` keep it; rows with NULL ``sk`` get new keys above ``start``.

    ``df`` is checkpointed first so that splitting it does not recompute
    its plan (the merge join) for each half.
    """
    fixed = df.checkpoint(eager=True)
    kept = fixed.where(F.col(sk).isNotNull())
    new = assign_keys(fixed.where(F.col(sk).isNull()).drop(sk), sk, order_by, start)
    return kept.unionByName(new)
