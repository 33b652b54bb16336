"""Version history from dated snapshots: any order of arrival gives the same intervals."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

from pyspark.sql import functions as F

from kerbside import tables as T
from kerbside.operators.history import restate_history, versions_of
from kerbside.operators.scd import OPEN_END

JAN, MAR, JUL = (dt.datetime(2022, m, 1) for m in (1, 3, 7))
NOW = dt.datetime(2023, 1, 1)
PRICES = {JAN: {1: "2.00", 2: None, 3: "5.00"}, MAR: {1: "3.00", 2: "1.00", 4: "9.00"}, JUL: {1: "2.00", 2: "1.00", 3: "5.00"}}
HISTORY = [
    (1, JAN, MAR, "2.00"), (1, MAR, JUL, "3.00"), (1, JUL, OPEN_END, "2.00"), (2, JAN, MAR, None), (2, MAR, OPEN_END, "1.00"),
    (3, JAN, OPEN_END, "5.00"), (4, MAR, OPEN_END, "9.00"),
]


def test_late_snapshots_find_their_place(spark):
    names = ["item", "valid_from", "valid_to", "is_current", "price", "sk", "_dw_load_ts", "_dw_update_ts"]
    kinds = "item long, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, price string, sk long, _dw_load_ts timestamp_ntz, _dw_update_ts timestamp_ntz"
    for order in list(permutations(PRICES))[::2]:
        dim, seen, keys = spark.createDataFrame([], kinds), [], {}
        for arrived, effective in enumerate(order):
            seen += [(item, effective, price) for item, price in PRICES[effective].items()]
            snapshots = spark.createDataFrame(seen, "item long, since timestamp_ntz, price string")
            dim = restate_history(dim, versions_of(snapshots, "item", ["price"], "since"), "item", "sk", NOW + dt.timedelta(arrived)).select(*names)
            rows = dim.collect()
            assert len({r["sk"] for r in rows}) == len(rows)
            for r in rows:  # a version that still starts when it did keeps its key
                assert keys.get((r["item"], r["valid_from"]), r["sk"]) == r["sk"]
            keys = {(r["item"], r["valid_from"]): r["sk"] for r in rows}
        assert sorted((r["item"], r["valid_from"], r["valid_to"], r["price"]) for r in rows) == HISTORY
        assert {r["valid_to"] == OPEN_END for r in rows if r["is_current"]} == {True}


def test_unchanged_lines_keep_their_time(spark, tiny):
    from kerbside.plans import menu_history
    from kerbside.plans import queries as Q
    from kerbside.plans.staging import stage_menu

    wh = Q.day_one(spark, tiny)
    menu = stage_menu(Q.raw(spark, tiny)["menu"], Q.DAY1)
    before = wh.read("warehouse", "fact_order_line").agg(F.sum("cogs_amount")).first()[0]
    menu_history.add_snapshot(wh, menu, JAN, Q.DAY2)
    menu_history.add_snapshot(wh, menu, JUL, Q.DAY3)
    fact = wh.read("warehouse", "fact_order_line")
    assert fact.agg(F.sum("cogs_amount")).first()[0] == before
    assert fact.where(F.col("_dw_update_ts") == F.lit(Q.DAY3)).count() == 0
    assert wh.read("warehouse", T.FACT_COST_CHANGES.name).count() == 0
