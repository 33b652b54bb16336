"""Order feeds, member conflicts and erasure on the stored warehouse."""

from __future__ import annotations

from pyspark.sql import functions as F

from kerbside import tables as T
from kerbside.plans import erasure
from kerbside.plans import queries as Q

AUDIT = ("_dw_load_ts", "_dw_update_ts")


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def replaced(old, new, key):
    return old.join(new.select(key), key, "left_anti").select(*old.columns).unionByName(new)


def test_held_members_keep_their_row(spark):
    cols = "customer_id bigint, city string"
    dim = spark.createDataFrame(
        [(1, 1, "Rome", False), (2, 2, "Oslo", False), (3, 3, "Bern", False)], "sk bigint, customer_id bigint, city string, is_deleted boolean"
    ).withColumns({c: F.lit(Q.DAY1).cast("timestamp_ntz") for c in AUDIT})
    source = spark.createDataFrame(
        [(1, "Pisa"), (1, "Bari"), (2, "Faro"), (4, "Lyon"), (4, None), (None, "Nice"), (None, "Metz")], cols
    )
    from kerbside.operators.scd import scd1_merge

    got = scd1_merge(dim, source, "customer_id", ["city"], "sk", Q.DAY2, delete="plain", hold=True)
    rows = {(r["customer_id"], r["city"], r["is_deleted"]) for r in got.collect()}
    assert rows == {
        (1, "Rome", False), (2, "Faro", False), (3, "Bern", True), (None, "Nice", False), (None, "Metz", False)
    }


def test_erasure(spark, tiny):
    wh = Q._customer_history(spark, tiny, ("customer_loyalty",))
    wh.write("raw", T.RAW_CUSTOMER_LOYALTY, Q.raw(spark, tiny)["customer_loyalty"])
    Q._merge_resent_members(wh, tiny)
    before = {r["dim_customer_sk"]: r for r in wh.read("warehouse", "dim_customer").collect()}
    erasure.erase_departed_members(wh, Q.DAY3)
    after = wh.read("warehouse", "dim_customer").collect()
    assert any(r["is_deleted"] for r in after)
    for r in after:
        if r["is_deleted"]:
            assert r["e_mail"] == r["last_name"] == "**MASKED**" and r["_dw_update_ts"] == Q.DAY3
            assert r["city"] == before[r["dim_customer_sk"]]["city"]
        else:
            assert r == before[r["dim_customer_sk"]]
    first = wh.read("warehouse", "dim_customer").checkpoint()
    erasure.erase_departed_members(wh, Q.DAY3.replace(day=4))
    assert same_rows(wh.read("warehouse", "dim_customer"), first)
