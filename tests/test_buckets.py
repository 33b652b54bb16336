"""A fact bucketed by line id: upserts shuffle the day's lines only, and loads give the same rows."""

from __future__ import annotations

import re

from kerbside import tables as T
from kerbside.plans import queries as Q
from kerbside.plans import warehouse as W
from kerbside.sources.catalog import Buckets, Warehouse

BUSINESS = [c for c in T.FACT_ORDER_LINE.names if c not in ("_dw_load_ts", "_dw_update_ts")]


def facts(wh):
    return sorted(map(tuple, wh.read("warehouse", "fact_order_line").select(*BUSINESS).collect()))


def test_upsert_shuffles_only_the_source(spark, tiny):
    wh = Warehouse.create(spark, buckets={"fact_order_line": Buckets("order_detail_id", 8)})
    W.first_warehouse_load(wh, Q.raw(spark, tiny), Q.DAY1)
    later = Warehouse(spark.newSession(), wh.root, prefix=wh.prefix)  # finds the buckets in the catalog
    fact = later.read("warehouse", "fact_order_line")
    later.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    source = later.spark.createDataFrame(fact.limit(50).collect(), fact.schema)
    plan = W.merge_fact(fact, source, Q.DAY2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert len(re.findall(r"Exchange hashpartitioning\(order_detail_id", plan)) == 1

    plain = Q.day_one(spark, tiny)
    assert facts(later) == facts(plain)
    nxt = Q.raw(spark, tiny, menu="menu_next", customer_loyalty="customer_loyalty_next")
    for each, options in ((later, {}), (plain, {})):
        W.refresh_warehouse(each, nxt, Q.DAY2, W.RefreshOptions(**options))
    assert facts(later) == facts(plain)
    W.refresh_warehouse(later, Q.raw(spark, tiny), Q.DAY3, W.RefreshOptions(only_changed=True))
    W.refresh_warehouse(plain, Q.raw(spark, tiny), Q.DAY3, W.RefreshOptions(only_changed=True))
    assert facts(later) == facts(plain)
    assert later._buckets("warehouse", "fact_order_line") == Buckets("order_detail_id", 8)
    folders = later.locations("warehouse", "fact_order_line")
    assert len(folders) > 1
