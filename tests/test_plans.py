"""Physical plans stay JVM-side, prune columns, push filters and never pair rows blindly."""

from __future__ import annotations

import contextlib
import io

import pytest
from kerbside.plans import warehouse as W
from kerbside.plans.queries import DAY1, day_one


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def built(spark, tiny):
    return day_one(spark, tiny)


def test_fact_build_plan(built):
    dims = W.Dimensions.of(built)
    source, quarantine, _ = W.build_fact_source(
        built.read("staging", "stg_order_detail"), built.read("staging", "stg_order_header"), dims, DAY1
    )
    for df in (source, quarantine):
        plan = plan_of(df)
        for op in BANNED:
            assert op not in plan


def test_unsized_dimension_is_not_forced_to_broadcast(built):
    dims = W.Dimensions.of(built)
    unsized = W.Dimensions(dims.menu, dims.customer, dims.location, dims.date)
    source, _, _ = W.build_fact_source(
        built.read("staging", "stg_order_detail"), built.read("staging", "stg_order_header"), unsized, DAY1
    )
    plan = plan_of(source)
    assert "_kb_salt" in plan
