"""Fact build, quarantine and merge options on small hand-built staging rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kerbside import tables as T
from kerbside.operators.merge import delete_where
from kerbside.plans import warehouse as W

D1, D2 = dt.datetime(2023, 4, 1), dt.datetime(2023, 4, 2)
TS = dt.datetime(2022, 5, 3, 12, 0)


def header(oid, customer=None, total="10.00", location=7, ts=TS):
    return (oid, 1, location, customer, None, 1, "08:00:00", "16:00:00", "app", ts, None, "USD",
            Decimal(total), Decimal("0.80"), Decimal("0.00"), Decimal(total), D1, "ORDER_HEADER")


def line(lid, oid, item=11, qty=1, price="5.00"):
    return (lid, oid, item, None, 1, qty, Decimal(price), Decimal(price) * qty, Decimal("0.00"), D1, "ORDER_DETAIL")


def staged(spark, headers, lines):
    return (
        spark.createDataFrame(lines, T.STG_ORDER_DETAIL.schema),
        spark.createDataFrame(headers, T.STG_ORDER_HEADER.schema),
    )


def dims(spark, cost="2.00", deleted_customer=False):
    menu = spark.createDataFrame(
        [(1, 11, "Tea", Decimal(cost), True), (2, 12, "Bun", Decimal("1.00"), True)],
        "dim_menu_sk bigint, menu_item_id bigint, menu_item_name string, cost_of_goods_usd decimal(10,2), is_current boolean",
    )
    customer = spark.createDataFrame([(1, 500, deleted_customer)], "dim_customer_sk bigint, customer_id bigint, is_deleted boolean")
    location = spark.createDataFrame([(3, 7)], "dim_location_sk bigint, location_id bigint")
    date = W.date_dimension(spark, D1)
    return W.Dimensions(menu, customer, location, date, 2, 1, 1, 2557)


def build(spark, headers, lines, d=None):
    detail, head = staged(spark, headers, lines)
    fact, quarantine, _ = W.build_fact_source(detail, head, d or dims(spark), D1)
    return fact, quarantine


def test_quarantine_reasons_and_precedence(spark):
    headers = [header(1), header(2), header(2, total="12.00"), header(3), header(3)]
    lines = [
        line(10, 1), line(10, 1),  # exact repeat: counts once, fine
        line(11, 1, qty=1), line(11, 1, qty=2),  # conflicting line
        line(12, 2),  # order with two differing headers
        line(13, 99),  # no header
        line(14, 2, qty=1), line(14, 2, qty=3),  # conflicting line beats conflicting header
        line(15, 3, item=999),  # unknown item: stays in the fact
    ]
    fact, quarantine = build(spark, headers, lines)
    q = {r["order_detail_id"]: (r["reason"], r["row_count"]) for r in quarantine.collect()}
    assert q == {11: ("conflicting_line", 2), 12: ("conflicting_header", 1), 13: ("no_header", 1), 14: ("conflicting_line", 2)}
    f = {r["order_detail_id"]: r for r in fact.collect()}
    assert sorted(f) == [10, 15]
    assert f[15]["dim_menu_sk"] is None and f[15]["cogs_amount"] is None
    assert f[10]["cogs_amount"] == Decimal("2.00") and f[10]["dim_location_sk"] == 3


def test_member_keys_and_dates(spark):
    headers = [header(1, customer=500), header(2, customer=None), header(3, customer=777), header(4, ts=dt.datetime(2018, 1, 1))]
    lines = [line(1, 1), line(2, 2), line(3, 3), line(4, 4)]
    fact, _ = build(spark, headers, lines)
    f = {r["order_detail_id"]: r for r in fact.collect()}
    assert f[1]["dim_customer_sk"] == 1
    assert f[2]["dim_customer_sk"] is None and f[3]["dim_customer_sk"] is None
    assert f[1]["dim_date_sk"] == (TS.date() - dt.date(2019, 1, 1)).days + 1
    assert f[4]["dim_date_sk"] is None
    gone, _ = build(spark, headers, lines, dims(spark, deleted_customer=True))
    assert {r["order_detail_id"]: r["dim_customer_sk"] for r in gone.collect()}[1] is None


def fact_states(spark):
    day1, _ = build(spark, [header(1), header(2)], [line(1, 1, qty=1), line(2, 1), line(3, 2)])
    d2 = dims(spark, cost="3.00")
    d2 = W.Dimensions(
        d2.menu.union(spark.createDataFrame([(3, 11, "Tea", Decimal("3.00"), True)], d2.menu.schema)).where(
            "not (dim_menu_sk = 1)"
        ).union(spark.createDataFrame([(1, 11, "Tea", Decimal("2.00"), False)], d2.menu.schema)),
        d2.customer, d2.location, d2.date, 3, 1, 1, 2557,
    )
    src, _ = build(spark, [header(1), header(2)], [line(1, 1, qty=2), line(2, 1), line(4, 2)], d2)
    src = src.withColumns({"_dw_load_ts": F.lit(D2), "_dw_update_ts": F.lit(D2)})
    return day1, src, d2


def test_merge_as_coded_repoints_and_keeps_stamps(spark):
    day1, src, d2 = fact_states(spark)
    out = {r["order_detail_id"]: r for r in W.merge_fact(day1, src, D2).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[1]["quantity"] == 2 and out[1]["dim_menu_sk"] == 3 and out[1]["cogs_amount"] == Decimal("6.00")
    assert out[1]["_dw_load_ts"] == D1 and out[1]["_dw_update_ts"] == D2
    assert out[2]["_dw_update_ts"] == D2
    assert out[3]["_dw_update_ts"] == D1
    assert out[4]["_dw_load_ts"] == D2


def test_merge_frozen_cost(spark):
    day1, src, d2 = fact_states(spark)
    out = {r["order_detail_id"]: r for r in W.merge_fact(day1, src, D2, d2.menu, freeze_cogs=True).collect()}
    assert out[1]["dim_menu_sk"] == 1 and out[1]["cogs_amount"] == Decimal("4.00")
    assert out[2]["dim_menu_sk"] == 1 and out[2]["cogs_amount"] == Decimal("2.00")
    assert out[4]["dim_menu_sk"] == 3


def test_merge_only_changed(spark):
    day1, src, d2 = fact_states(spark)
    same = src.where("order_detail_id != 1").unionByName(day1.where("order_detail_id = 2").withColumns({"_dw_load_ts": F.lit(D2)}))
    same = same.dropDuplicates(["order_detail_id"])
    out = {r["order_detail_id"]: r for r in W.merge_fact(day1, same, D2, only_changed=True).collect()}
    assert out[2]["_dw_update_ts"] in (D1, D2)
    unchanged = W.merge_fact(day1, day1.withColumns({"_dw_load_ts": F.lit(D2)}), D2, only_changed=True)
    assert {r["_dw_update_ts"] for r in unchanged.collect()} == {D1}


def test_delete_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, late boolean")
    assert sorted(r["id"] for r in delete_where(df, F.col("late")).collect()) == [2, 3]


def test_unchanged_rerun_rewrites_no_month(spark, tiny):
    from kerbside.plans import queries as Q

    wh = Q.day_one(spark, tiny)
    before = spark.sql(f"SHOW PARTITIONS {wh.name('warehouse', 'fact_order_line')}").collect()
    locations = {
        r[0]: spark.sql(
            f"DESCRIBE FORMATTED {wh.name('warehouse', 'fact_order_line')} PARTITION (_order_month = '{r[0].split('=')[1]}')"
        ).where("col_name = 'Location'").first()[1]
        for r in before
    }
    W.refresh_warehouse(wh, Q.raw(spark, tiny), D2, W.RefreshOptions(only_changed=True))
    fact = wh.read("warehouse", "fact_order_line")
    assert {r[0] for r in fact.select("_dw_update_ts").distinct().collect()} == {D1}
    after = spark.sql(f"SHOW PARTITIONS {wh.name('warehouse', 'fact_order_line')}").collect()
    assert after == before
    for part, loc in locations.items():
        now = spark.sql(
            f"DESCRIBE FORMATTED {wh.name('warehouse', 'fact_order_line')} PARTITION (_order_month = '{part.split('=')[1]}')"
        ).where("col_name = 'Location'").first()[1]
        assert now == loc


def test_stored_rows_are_counted_as_all_rows_are(spark, monkeypatch):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (3, "c"), (4, None), (None, "d"), (None, "e"), (None, "e")]
    df = spark.createDataFrame(rows, "id long, v string")
    read = lambda found: sorted(map(tuple, found.select("id", "v", "_kb_rows", "_kb_versions").collect()), key=str)
    expected = read(W.distinct_with_counts(df, ["id", "v"], "id"))
    assert len(expected) == 7
    for most in (W.REPEATED_KEYS, 0):
        monkeypatch.setattr(W, "REPEATED_KEYS", most)
        assert read(W.distinct_stored(df, ["id", "v"], "id")) == expected


def test_whole_table_loads_pack_their_files(spark, wh):
    rows = spark.range(100_000).select(F.col("id").alias("country_id"), F.lit("Norway").alias("country"))
    plain = wh.root + "/plain"
    T.RAW_COUNTRY.conform(rows.withColumns({c: F.lit(None) for c in T.RAW_COUNTRY.names[2:]})).coalesce(1).write.option("compression", "snappy").parquet(plain)
    before = spark.read.parquet(plain)
    wh.write("raw", T.RAW_COUNTRY, before)
    after = wh.read("raw", "country")
    size = lambda df: sum(r[0] for r in df.select("_metadata.file_path", "_metadata.file_size").distinct().select("file_size").collect())
    assert after.count() == 100_000 and size(after) < 0.8 * size(before)
