"""Dimension lookups: equi-joins that resolve surrogate keys, and as-of lookups.

A lookup is a left join, so misses stay as NULL.  Two scale rules apply:

* The dimension is broadcast only when its row count is known and below a
  bound; otherwise the join is shuffled and Spark's adaptive execution may
  still broadcast it at run time from measured sizes.
* In a shuffled join, rows whose lookup key is NULL can never match, yet
  they would all hash to one partition (non-member orders, say, could be a
  third of all rows).  They get a deterministic salt as a second join key,
  which spreads them over many partitions; dimension rows carry salt 0, so
  matching is unchanged.

A dimension key that two rows share would multiply the rows that look it up,
so it fails the job.  Keys are counted by the columns that a shuffled join
distributes the dimension by, which needs no shuffle of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dimensions with at most this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000

# Lower bound standing in for "since the beginning of time" in as-of lookups.
BEGINNING_OF_TIME = dt.datetime(1, 1, 1)


def sized(dim: DataFrame, rows: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``dim`` hinted for broadcast when its known row count is within ``limit``."""
    if rows is not None and rows <= limit:
        return F.broadcast(dim)
    return dim


def _salt(df: DataFrame, key: Column, buckets: int) -> Column:
    """0 for a non-NULL key; 1..buckets, from a hash of the row, for a NULL key."""
    return F.when(key.isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)) + 1).otherwise(
        F.lit(0)
    )


def _salted(dim: DataFrame) -> DataFrame:
    """``dim`` with salt 0 for its keys; NULL keys match nothing and go elsewhere."""
    return dim.withColumn("_kb_dim_salt", F.when(F.col("_kb_key").isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("long"))


def _unique(dim: DataFrame, name: str) -> DataFrame:
    """``dim``, but the job fails when two rows share a non-NULL ``_kb_key``."""
    counted = _salted(dim).withColumn("_kb_n", F.count(F.lit(1)).over(Window.partitionBy("_kb_key", "_kb_dim_salt")))
    twice = F.col("_kb_key").isNotNull() & (F.col("_kb_n") > 1)
    message = F.concat(F.lit(f"lookup: duplicate dimension key {name}="), F.col("_kb_key").cast("string"))
    return counted.where(F.when(twice, F.raise_error(message)).isNull()).drop("_kb_n")


def _left_join(df: DataFrame, left: Column, dim: DataFrame, cond, dim_rows: int | None) -> DataFrame:
    """Left join of ``df`` to ``dim`` (``_kb_key``, ``_kb_dim_salt``); ``cond`` adds any non-equi condition."""
    keyed = df.withColumn("_kb_lookup", left)
    if dim_rows is not None and dim_rows <= BROADCAST_ROW_LIMIT:
        on = F.col("_kb_lookup") == F.col("_kb_key")
        return keyed.join(F.broadcast(dim.drop("_kb_dim_salt")), on if cond is None else on & cond, "left")
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = keyed.withColumn("_kb_salt", _salt(df, F.col("_kb_lookup"), buckets))
    on = (F.col("_kb_lookup") == F.col("_kb_key")) & (F.col("_kb_salt") == F.col("_kb_dim_salt"))
    out = salted.join(dim, on if cond is None else on & cond, "left")
    return out.drop("_kb_salt", "_kb_dim_salt")


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: tuple[Column | str, str],
    take: Mapping[str, str],
    dim_rows: int | None = None,
) -> DataFrame:
    """Left-join ``dim`` on ``on = (left expression, dim key)`` and add ``take`` columns.

    ``take`` maps output names to dimension columns.  Each input row yields
    one row; a dimension key that two of the rows passed in share fails the job.
    """
    left, right_key = on
    left = F.col(left) if isinstance(left, str) else left
    picked = dim.select(
        F.col(right_key).alias("_kb_key"), *[F.col(src).alias(out) for out, src in take.items()]
    )
    return _left_join(df, left, _unique(picked, right_key), None, dim_rows).drop("_kb_key", "_kb_lookup")


def open_to_past(dim: DataFrame, key: str, valid_from: str) -> Column:
    """Each key's earliest version counts as valid from the beginning of time."""
    first = F.min(valid_from).over(Window.partitionBy(key))
    return F.when(F.col(valid_from) == first, F.lit(BEGINNING_OF_TIME).cast("timestamp_ntz")).otherwise(
        F.col(valid_from)
    )


def lookup_as_of(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    ts: str,
    take: Mapping[str, str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    dim_rows: int | None = None,
) -> DataFrame:
    """Left-join each row to the version of its ``key`` in force at ``ts``.

    The version with ``valid_from <= ts < valid_to`` wins, each key's
    earliest version being open to the past.  Planned as an equi-join on the
    key with a range condition, so it partitions (or broadcasts) on the key.
    """
    versions = dim.select(
        F.col(key).alias("_kb_key"),
        open_to_past(dim, key, valid_from).alias("_kb_from"),
        F.col(valid_to).alias("_kb_to"),
        *[F.col(src).alias(out) for out, src in take.items()],
    )
    in_force = (F.col("_kb_from") <= F.col(ts)) & (F.col(ts) < F.col("_kb_to"))
    out = _left_join(df, F.col(key), _salted(versions), in_force, dim_rows)
    return out.drop("_kb_key", "_kb_lookup", "_kb_from", "_kb_to")
