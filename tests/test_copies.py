"""Two warehouses compared line by line, against a plain comparison of all rows."""

from __future__ import annotations
from kerbside.plans import warehouse as W


def test_states_are_compared_with_multiplicity(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")], "id long, v string")
    new = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "x"), (None, "d")], "id long, v string")
    found = W.compare_states({"t": old}, {"t": new})
    assert [tuple(r) for r in found.collect()] == [("t", 5, 6, 2)]
    assert [tuple(r) for r in W.compare_states({"t": old}, {"t": old}).collect()] == [("t", 5, 5, 0)]
