"""A fact load that matches lines with the fact within their orders gives what a join of both by line id gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kerbside import tables as T
from kerbside.plans import warehouse as W

from test_fact import D1, D2, dims, header, line, staged


def states(df):
    return sorted(map(tuple, df.select(*T.FACT_ORDER_LINE.names).collect()), key=str)


@pytest.mark.parametrize("most", [W.LONE_VALUES, 0])
@pytest.mark.parametrize("options", [{}, {"freeze_cogs": True}, {"only_changed": True}, {"freeze_cogs": True, "only_changed": True}])
def test_lines_find_their_fact_rows(spark, monkeypatch, options, most):
    monkeypatch.setattr(W, "LONE_VALUES", most)
    options = {"freeze_cogs": False, "only_changed": False, **options}
    detail, head = staged(spark, [header(1), header(2)], [line(i, 1) for i in range(1, 5)] + [line(5, 2), line(None, 2)])
    fact = W.build_fact_source(detail, head, dims(spark), D1)[0].localCheckpoint()
    # Line 1 stays, 2 has a new quantity, 3 moves to another order, 4 is gone, 5 is now in conflict, 6 is new.
    lines = [line(1, 1), line(2, 1, qty=3), line(3, 2), line(5, 2), line(5, 2, qty=9), line(6, 1), line(None, 2)]
    detail, head = staged(spark, [header(1), header(2)], lines)
    d = dims(spark, cost="3.00")
    expected = W.merge_fact(fact, W.build_fact_source(detail, head, d, D2)[0], D2, d.menu, menu_rows=2, **options)
    stored = W.stored_lines(fact, d, **options)
    source, quarantine, classified = W.build_fact_source(detail, head, d, D2, stored)
    assert states(W.merge_found(fact, source, classified, d, D2, **options)) == states(expected)
    assert [r["order_detail_id"] for r in quarantine.collect()] == [5]


def test_a_refresh_does_not_shuffle_whole_fact_rows(spark):
    detail, head = staged(spark, [header(1)], [line(1, 1)])
    fact = W.build_fact_source(detail, head, dims(spark), D1)[0].localCheckpoint()
    d = dims(spark)
    source, _, classified = W.build_fact_source(detail, head, d, D2, W.stored_lines(fact, d, False, False))
    plan = W.merge_found(fact, source, classified, d, D2, False, False)._jdf.queryExecution().optimizedPlan().toString()
    assert "FullOuter" not in plan and "discount_amount" not in W.stored_lines(fact, d, False, False).schema["_kb_stored"].dataType.names
