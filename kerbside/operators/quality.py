"""Data-quality checks as aggregates.

Each check is an aggregate expression (its measure) plus a pass rule.  All
checks over one table are computed in a single aggregate, so a table is
scanned once however many checks read it, and the single result row is
turned into one row per check with ``inline``.  Every check yields exactly
one row, also on empty input; a NULL measure fails.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType


@dataclass(frozen=True)
class Check:
    name: str
    measure: Column
    passes: Callable[[Column], Column]
    detail: str


def equals(expected) -> Callable[[Column], Column]:
    return lambda m: m == F.lit(expected)


def below(limit) -> Callable[[Column], Column]:
    return lambda m: m < F.lit(limit)


def evaluate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``check_name, status, measure, detail`` from one aggregate of ``df``."""
    agg = df.agg(*[c.measure.alias(f"_kb_m{i}") for i, c in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("check_name"),
                F.when(c.passes(F.col(f"_kb_m{i}")), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
                F.col(f"_kb_m{i}").cast("decimal(38,2)").alias("measure"),
                F.lit(c.detail).alias("detail"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return agg.select(F.inline(rows))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(tables: Iterable[tuple[str, str, DataFrame]]) -> DataFrame:
    """``layer, table_name, row_count`` for each named table, repeats included."""
    return union_all(
        df.agg(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for layer, name, df in tables
    )


def present(c: Column, data_type) -> Column:
    """A raw value that carries information: not NULL, not NaN, not blank after trimming."""
    if isinstance(data_type, StringType):
        return F.coalesce(F.length(F.trim(c)) > 0, F.lit(False))
    if isinstance(data_type, DoubleType):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def cast_loss(raw: DataFrame, repaired: Sequence[tuple[str, str, Callable[[Column], Column]]]) -> DataFrame:
    """Per repaired column: raw values present but NULL after their repair.

    ``repaired`` lists ``(table_name, column, repair)``; the repair is the
    column expression staging applies.  One aggregate over ``raw``.
    """
    agg = raw.agg(
        *[
            F.count_if(present(F.col(c), raw.schema[c].dataType) & fn(F.col(c)).isNull()).alias(f"_kb_{i}")
            for i, (_, c, fn) in enumerate(repaired)
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"_kb_{i}").alias("lost_values"))
            for i, (t, c, _) in enumerate(repaired)
        ]
    )
    return agg.select(F.inline(rows))


# Shapes that betray numbers and timestamps stored as text.
NUMERIC_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def profile_types(df: DataFrame, table_name: str) -> DataFrame:
    """Profile each string and double column of ``df`` in one aggregate.

    Strings (trimmed): values that look numeric or are valid timestamps.
    Doubles: non-NaN values and whole numbers.
    """
    parts = []
    specs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            s = F.trim(c)
            date_only = F.when(s.rlike(DATE_TEXT), F.try_to_date(s, "yyyy-MM-dd"))
            ts_ok = F.coalesce(date_only.isNotNull(), F.lit(False)) | F.coalesce(
                F.when(s.rlike(DATE_TIME_TEXT), s.try_cast("timestamp_ntz")).isNotNull(), F.lit(False)
            )
            measures = [
                F.count(c),
                F.count_if(s.rlike(NUMERIC_TEXT)),
                F.count_if(ts_ok),
                F.lit(None).cast("bigint"),
            ]
            kind = "string"
        elif isinstance(f.dataType, DoubleType):
            ok = c.isNotNull() & ~F.isnan(c)
            measures = [F.count(c), F.count_if(ok), F.lit(0).cast("bigint"), F.count_if(ok & (c == F.floor(c)))]
            kind = "double"
        else:
            continue
        base = len(parts)
        parts.extend(measures)
        specs.append((f.name, kind, base))
    if not specs:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, data_type string, non_null_values bigint, "
            "numeric_values bigint, timestamp_values bigint, whole_values bigint"
        )
    agg = df.agg(*[m.cast("bigint").alias(f"_kb_{i}") for i, m in enumerate(parts)])
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(kind).alias("data_type"),
                F.col(f"_kb_{b}").alias("non_null_values"),
                F.col(f"_kb_{b + 1}").alias("numeric_values"),
                F.col(f"_kb_{b + 2}").alias("timestamp_values"),
                F.col(f"_kb_{b + 3}").alias("whole_values"),
            )
            for name, kind, b in specs
        ]
    )
    return agg.select(F.inline(rows))


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-NULL key values held by two or more rows, with the number of differing rows.

    Rows are first reduced to distinct rows with their multiplicity (a
    map-side combined aggregate), then grouped by key, so a hot key never
    gathers its raw rows in one task.
    """
    distinct = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_kb_n"))
    per_key = distinct.groupBy(key).agg(
        F.sum("_kb_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col(key).cast("bigint").alias("key_value"),
        F.col("row_count").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
    )


def recent(df: DataFrame, ts: str, as_of, hours: int) -> DataFrame:
    """Rows with ``as_of - hours <= ts < as_of``, newest first."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.expr(f"INTERVAL {int(hours)} HOURS")
    return df.where((F.col(ts) >= start) & (F.col(ts) < end)).orderBy(F.col(ts).desc())
