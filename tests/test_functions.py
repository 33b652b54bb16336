"""Column functions: cleansing casts, exact percentages, masks and change predicates."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.functions import cleanse as C
from kerbside.functions.compare import changed
from kerbside.functions.masking import DATE_MASK, STRING_MASK, MaskPolicyError, mask, mask_value


def one(spark, rows, schema, *exprs):
    return [tuple(r) for r in spark.createDataFrame(rows, schema).select(*exprs).collect()]


def test_text_to_cents(spark):
    rows = [(" 1.005 ",), ("2.5",), (" 0.25",), ("n/a",), ("",), ("5+",), (None,), ("-3.335",), ("1.00499999999999",), ("123456789012.5",)]
    got = one(spark, rows, "s string", C.text_to_cents(F.col("s")).alias("v"))
    want = [Decimal("1.01"), Decimal("2.50"), Decimal("0.25"), None, None, None, None, Decimal("-3.34"), Decimal("1.00"), None]
    assert [g[0] for g in got] == want


def test_children_count_and_population(spark):
    rows = [(" 2",), ("5+",), ("Undisclosed",), ("",), (None,), ("2.5",), ("1,234,567",), (" 7496249 ",)]
    got = one(
        spark, rows, "s string", C.text_to_rounded_int(F.col("s")).alias("a"), C.text_to_int(F.col("s")).alias("b")
    )
    assert [g[0] for g in got] == [2, None, None, None, None, 3, None, 7496249]
    assert [g[1] for g in got] == [2, None, None, None, None, None, None, 7496249]


def test_float_id_and_served_time(spark):
    rows = [(2114.5, "2022-01-02 03:04:05"), (float("nan"), "2022-13-40 25:61:00"), (None, "not served"),
            (1266.0, ""), (7.49, None), (-0.5, "2022-01-02T03:04:05")]
    got = one(spark, rows, "d double, s string", C.float_to_id(F.col("d")), C.text_to_timestamp(F.col("s")))
    assert [g[0] for g in got] == [2115, None, None, 1266, 7, -1]
    assert [g[1] for g in got] == [dt.datetime(2022, 1, 2, 3, 4, 5), None, None, None, None, None]


def test_trim_keeps_tabs_and_case(spark):
    got = one(spark, [("  Foo\t ",), (None,), (" Łódź ",)], "s string", C.trim_spaces(F.col("s")))
    assert [g[0] for g in got] == ["Foo\t", None, "Łódź"]


def exact_reference(m: Decimal, r: Decimal):
    if r == 0:
        return None
    return (m / r * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if m * r >= 0 else -(
        (abs(m) / abs(r) * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    )


cents = st.integers(min_value=-10**9, max_value=10**9).map(lambda v: Decimal(v).scaleb(-2))


def test_masks_by_role(spark):
    from pyspark.sql.types import DateType, LongType, StringType

    rows = [("Ann", dt.date(1990, 1, 1)), (None, None)]
    df = spark.createDataFrame(rows, "n string, b date")
    analyst = df.select(mask(F.col("n"), StringType(), "analyst"), mask(F.col("b"), DateType(), "analyst")).collect()
    assert [tuple(r) for r in analyst] == [(STRING_MASK, DATE_MASK)] * 2
    admin = df.select(mask(F.col("n"), StringType(), "admin")).collect()
    assert [r[0] for r in admin] == ["Ann", None]
    with pytest.raises(MaskPolicyError):
        mask_value(LongType())
    with pytest.raises(ValueError):
        mask(F.col("n"), StringType(), "intern")


def test_change_predicates(spark):
    rows = [("a", "a", 1, 1), ("a", "b", 1, 1), (None, "b", 1, 1), (None, None, None, 2), ("a", "a", None, None)]
    df = spark.createDataFrame(rows, "x string, y string, p int, q int").select(
        F.struct(F.col("x").alias("v"), F.col("p").alias("n")).alias("t"),
        F.struct(F.col("y").alias("v"), F.col("q").alias("n")).alias("s"),
    )
    plain = [r[0] for r in df.select(changed("t", "s", ["v", "n"])).collect()]
    safe = [r[0] for r in df.select(changed("t", "s", ["v", "n"], null_safe=True)).collect()]
    sentinel = [r[0] for r in df.select(changed("t", "s", ["v", "n"], sentinels={"n": -1})).collect()]
    assert plain == [False, True, False, False, False]
    assert safe == [False, True, True, True, False]
    assert sentinel == [False, True, False, True, False]
