"""Data checks report FAIL on broken input and PASS on sound input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kerbside import tables as T
from kerbside.operators import quality as Q
from kerbside.operators.scd import OPEN_END
from kerbside.plans import checks
from kerbside.plans.governance import apply_masks, mask_audit

D1, D2 = dt.datetime(2023, 4, 1), dt.datetime(2023, 4, 2)


def test_evaluate_null_measure_fails_and_one_row_on_empty(spark):
    empty = spark.createDataFrame([], "x bigint")
    out = Q.evaluate(
        empty,
        [
            Q.Check("count", F.count(F.lit(1)), Q.equals(0), "zero rows"),
            Q.Check("sum", F.sum("x"), Q.equals(0), "sum is NULL on empty input"),
        ],
    ).collect()
    assert {r["check_name"]: r["status"] for r in out} == {"count": "PASS", "sum": "FAIL"}


def test_cogs_check_counts_mismatches(spark):
    fact = spark.createDataFrame(
        [(1, 2, Decimal("4.00")), (1, 1, Decimal("2.02")), (2, 3, None), (None, 1, Decimal("9.00"))],
        "dim_menu_sk bigint, quantity bigint, cogs_amount decimal(10,2)",
    )
    menu = spark.createDataFrame([(1, Decimal("2.00")), (2, Decimal("1.00"))], "dim_menu_sk bigint, cost_of_goods_usd decimal(10,2)")
    row = checks.cogs_check(fact, menu).first()
    assert (row["checked_rows"], row["mismatched_rows"], row["status"]) == (3, 2, "FAIL")


def test_scd_integrity_flags_broken_history(spark):
    schema = "dim_menu_sk bigint, menu_item_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    menu = spark.createDataFrame(
        [
            (1, 1, D1, OPEN_END, True),
            (2, 1, D2, OPEN_END, True),  # second current version, overlapping the first
            (3, 2, D1, OPEN_END, False),  # closed but ending at the sentinel
            (3, 3, D1, D2, True),  # current but closed; duplicate key
        ],
        schema,
    )
    cust = spark.createDataFrame([(1, 10, False), (1, 10, True)], "dim_customer_sk bigint, customer_id bigint, is_deleted boolean")
    got = {r["check_name"]: (r["violations"], r["status"]) for r in checks.scd_integrity(menu, cust).collect()}
    assert got["menu items without one current version"] == (2, "FAIL")
    assert got["overlapping menu versions"] == (1, "FAIL")
    assert got["closed versions ending at the sentinel"] == (1, "FAIL")
    assert got["current versions not ending 9999-12-31"] == (1, "FAIL")
    assert got["duplicate dim_menu_sk"] == (1, "FAIL")
    assert got["duplicate dim_customer_sk"] == (1, "FAIL")
    assert got["duplicate non-null customer_id"] == (1, "FAIL")
    assert got["deleted customers"] == (1, "INFO")


def test_mask_audit_fails_for_clear_text(spark):
    rows = [(1, "Ann", "Lee", "a@x.example", "555", dt.date(1990, 1, 1)), (2, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "customer_id bigint, first_name string, last_name string, e_mail string, phone_number string, birthday_date date")
    clear = {r["column_name"]: r["status"] for r in mask_audit(df, T.DIM_CUSTOMER).collect()}
    assert set(clear.values()) == {"FAIL"}
    masked = {r["column_name"]: r["status"] for r in mask_audit(apply_masks(df, T.DIM_CUSTOMER, "analyst"), T.DIM_CUSTOMER).collect()}
    assert set(masked.values()) == {"PASS"}
    engineer = apply_masks(df, T.DIM_CUSTOMER, "engineer").collect()
    assert engineer[0]["first_name"] == "Ann"


def test_duplicate_keys_tell_repeats_from_conflicts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (2, "b"), (None, "z"), (None, "z"), (3, "c")], "k bigint, v string")
    got = {r["key_value"]: (r["row_count"], r["distinct_rows"]) for r in Q.duplicate_keys(df, "t", "k").collect()}
    assert got == {1: (2, 1), 2: (3, 2)}


def test_profile_types(spark):
    df = spark.createDataFrame(
        [(" 12 ", "2022-02-29", 1.0), ("-3.5", "2023-01-01 10:00:00", 1.5), ("1e3", "2023-02-30", float("nan")), (None, "x", None)],
        "a string, b string, c double",
    )
    got = {r["column_name"]: tuple(r)[3:] for r in Q.profile_types(df, "t").collect()}
    assert got["a"] == (3, 2, 0, None)
    assert got["b"] == (4, 0, 1, None)
    assert got["c"] == (3, 2, 0, 1)


def test_recent_window_bounds(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2023, 3, 30, 12)), (2, dt.datetime(2023, 3, 31, 11, 59)), (3, dt.datetime(2023, 3, 31, 12)), (4, dt.datetime(2023, 3, 30, 11, 59))],
        "id int, ts timestamp_ntz",
    )
    got = [r["id"] for r in Q.recent(df, "ts", dt.datetime(2023, 3, 31, 12), 24).collect()]
    assert got == [2, 1]
