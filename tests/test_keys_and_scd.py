"""Surrogate keys and the type-1 and type-2 merges on small hand-built dimensions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kerbside.operators.keys import assign_keys, keep_or_assign
from kerbside.operators.scd import OPEN_END, scd1_merge, scd2_merge
from kerbside.plans.checks import overlapping_pairs

D1, D2, D3 = dt.datetime(2023, 4, 1), dt.datetime(2023, 4, 2), dt.datetime(2023, 4, 3)


def test_keys_dense_in_key_order_for_any_partitioning(spark):
    rows = [(k, f"n{k}") for k in [5, 3, None, 9, 1, 7, 2, 8, 4, 6]]
    df = spark.createDataFrame(rows, "k bigint, name string")
    for parts in (1, 3, 7):
        got = assign_keys(df.repartition(parts), "sk", ["k"], start=10, partitions=4)
        pairs = sorted((r["sk"], r["k"]) for r in got.collect())
        assert [p[0] for p in pairs] == list(range(11, 21))
        assert [p[1] for p in pairs] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 9]


def test_existing_keys_kept(spark):
    df = spark.createDataFrame([(1, 100), (2, None), (3, 101), (4, None)], "k bigint, sk bigint")
    got = {r["k"]: r["sk"] for r in keep_or_assign(df, "sk", ["k"], start=101).collect()}
    assert got == {1: 100, 3: 101, 2: 102, 4: 103}


MENU_DIM = (
    "sk bigint, id bigint, name string, cost decimal(10,2), note string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, "
    "_dw_load_ts timestamp_ntz, _dw_update_ts timestamp_ntz"
)


def menu_target(spark):
    rows = [
        (1, 1, "Tea", Decimal("1.00"), "x", D1, OPEN_END, True, D1, D1),
        (2, 2, "Pie", None, "x", D1, OPEN_END, True, D1, D1),
        (3, 3, "Bun", Decimal("2.00"), "x", D1, OPEN_END, True, D1, D1),
        (4, 4, "Cake", Decimal("3.00"), "x", D1, OPEN_END, True, D1, D1),
    ]
    return spark.createDataFrame(rows, MENU_DIM)


def menu_source(spark):
    rows = [
        (1, "Tea", Decimal("1.50"), "x"),  # tracked change
        (2, "Pie", Decimal("4.00"), "x"),  # NULL cost filled
        (3, "Bun", Decimal("2.00"), "changed"),  # untracked change only
        (5, "Soup", Decimal("5.00"), "x"),  # new item; item 4 is absent
    ]
    return spark.createDataFrame(rows, "id bigint, name string, cost decimal(10,2), note string")


def by_key(df):
    return sorted((r["id"], r["valid_from"], r["sk"], r["is_current"], r["valid_to"]) for r in df.collect())


def test_scd2_as_coded(spark):
    out = scd2_merge(menu_target(spark), menu_source(spark), "id", ["name", "cost"], "sk", D2)
    assert by_key(out) == [
        (1, D1, 1, False, D2),
        (1, D2, 5, True, OPEN_END),
        (2, D1, 2, True, OPEN_END),
        (3, D1, 3, True, OPEN_END),
        (4, D1, 4, True, OPEN_END),
        (5, D2, 6, True, OPEN_END),
    ]
    untouched = {r["id"]: r["note"] for r in out.where("is_current").collect()}
    assert untouched[3] == "x"


def test_scd2_null_safe_and_replay(spark):
    out = scd2_merge(menu_target(spark), menu_source(spark), "id", ["name", "cost"], "sk", D2, null_safe=True)
    assert [r for r in by_key(out) if r[0] == 2] == [(2, D1, 2, False, D2), (2, D2, 6, True, OPEN_END)]
    back = scd2_merge(out, menu_target(spark).select("id", "name", "cost", "note"), "id", ["name", "cost"], "sk", D3)
    history = [r for r in by_key(back) if r[0] == 1]
    assert [(r[1], r[3], r[4]) for r in history] == [(D1, False, D2), (D2, False, D3), (D3, True, OPEN_END)]
    assert overlapping_pairs(back, "id", "valid_from", "valid_to").agg(F.sum("pairs")).first()[0] == 0
    assert back.groupBy("id").agg(F.count_if("is_current").alias("c")).where("c != 1").count() == 0


def test_scd2_duplicate_source_key_fails(spark):
    src = menu_source(spark).unionByName(
        spark.createDataFrame([(5, "Stew", Decimal("1.00"), "x")], "id bigint, name string, cost decimal(10,2), note string")
    )
    with pytest.raises(Exception, match="duplicate key"):
        scd2_merge(menu_target(spark), src, "id", ["name", "cost"], "sk", D2).collect()


CUST_DIM = (
    "sk bigint, id bigint, city string, kids bigint, birthday date, is_deleted boolean, "
    "_dw_load_ts timestamp_ntz, _dw_update_ts timestamp_ntz"
)
B = dt.date(1990, 1, 1)


def cust_target(spark):
    rows = [
        (1, 1, "Oslo", 1, B, False, D1, D1),
        (2, 2, "Rome", None, B, False, D1, D1),
        (3, 3, "Bern", 2, B, False, D1, D1),
        (4, 4, "Kyiv", 0, B, True, D1, D1),
    ]
    return spark.createDataFrame(rows, CUST_DIM)


def cust_source(spark, with_null_key=True):
    rows = [
        (1, "Oslo", 1, dt.date(1991, 1, 1)),  # birthday-only change: ignored
        (2, "Rome", 3, B),  # children NULL -> 3 counts through the sentinel
        (4, "Kyiv", 0, B),  # deleted member back, unchanged
        (5, "Lima", None, B),  # new member
    ]
    if with_null_key:
        rows.append((None, "Nowhere", None, B))  # a snapshot row without an id
    return spark.createDataFrame(rows, "id bigint, city string, kids bigint, birthday date")


def state(df):
    return sorted(
        ((r["id"] if r["id"] is not None else -1), r["sk"], r["kids"], r["is_deleted"], r["_dw_update_ts"])
        for r in df.collect()
    )


def test_scd1_as_coded_null_key_blocks_deletes(spark):
    out = scd1_merge(cust_target(spark), cust_source(spark), "id", ["city", "kids"], "sk", D2, sentinels={"kids": -1})
    assert state(out) == [
        (-1, 5, None, False, D2),
        (1, 1, 1, False, D1),
        (2, 2, 3, False, D2),
        (3, 3, 2, False, D1),
        (4, 4, 0, True, D1),
        (5, 6, None, False, D2),
    ]
    again = scd1_merge(out, cust_source(spark), "id", ["city", "kids"], "sk", D3, sentinels={"kids": -1})
    assert sum(1 for r in again.collect() if r["id"] is None) == 2


def test_scd1_plain_delete_and_revive(spark):
    out = scd1_merge(
        cust_target(spark), cust_source(spark), "id", ["city", "kids"], "sk", D2,
        sentinels={"kids": -1}, delete="plain", revive=True,
    )
    got = {r[0]: r for r in state(out)}
    assert got[3] == (3, 3, 2, True, D2)
    assert got[4] == (4, 4, 0, False, D2)
    assert got[-1][3] is False


def test_scd1_empty_source_deletes_every_live_row(spark):
    empty = cust_source(spark).where("false")
    out = scd1_merge(cust_target(spark), empty, "id", ["city", "kids"], "sk", D2)
    assert all(r["is_deleted"] for r in out.collect())
    untouched = [r for r in out.collect() if r["id"] == 4][0]
    assert untouched["_dw_update_ts"] == D1
