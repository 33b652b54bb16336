"""The daily refresh as a job of its own, over tables that another job wrote."""

import datetime as dt

from kerbside.plans import queries
from kerbside.plans import warehouse as W
from kerbside.sources.catalog import Warehouse


def test_refresh_from_a_new_warehouse_object(spark, wh, tiny):
    W.first_warehouse_load(wh, queries.raw(spark, tiny), dt.datetime(2023, 4, 1))
    lines = wh.read("warehouse", "fact_order_line").count()

    again = Warehouse(spark, wh.root, prefix=wh.prefix)
    assert again.storage_columns("warehouse", "fact_order_line") == ["_order_month"]
    assert "_order_month" not in again.read("warehouse", "fact_order_line").columns
    assert "_order_month" not in again.comments("warehouse", "fact_order_line")[1]
    day2 = queries.raw(spark, tiny, menu="menu_next", customer_loyalty="customer_loyalty_next")
    W.refresh_warehouse(again, day2, dt.datetime(2023, 4, 2))
    assert again.read("warehouse", "fact_order_line").count() == lines
