"""Lookups of surrogate keys: misses, NULL keys, and dimension keys that are not unique."""

from __future__ import annotations

import re

import pytest

from kerbside.operators.lookups import lookup


@pytest.mark.parametrize("rows", [3, None])
def test_duplicate_dimension_key_fails_the_job(spark, rows):
    facts = spark.createDataFrame([(1, 7), (2, 8), (3, None), (4, None)], "id long, item long")
    dim = spark.createDataFrame([(70, 7), (71, None), (72, None)], "sk long, item long")
    found = lookup(facts, dim, ("item", "item"), {"item_sk": "sk"}, rows)
    assert sorted(map(tuple, found.select("id", "item_sk").collect())) == [(1, 70), (2, None), (3, None), (4, None)]
    twice = dim.union(spark.createDataFrame([(73, 7)], "sk long, item long"))
    with pytest.raises(Exception, match="duplicate dimension key item=7"):
        lookup(facts, twice, ("item", "item"), {"item_sk": "sk"}, rows).collect()


def test_counting_keys_needs_no_shuffle_of_its_own(spark):
    later = spark.newSession()
    later.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts = later.createDataFrame([(1, 7)], "id long, item long")
    dim = later.createDataFrame([(70, 7)], "sk long, item long")
    plan = lookup(facts, dim, ("item", "item"), {"item_sk": "sk"})._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and len(re.findall("Exchange hashpartitioning", plan)) == 2
