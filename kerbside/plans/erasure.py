"""Erasing the personal data of members who left.

Sales and surrogate keys stay, so reports do not change.  Superseded versions
of the member tables still hold the data: those of the same run are deleted,
those of earlier runs are listed, to be deleted by whoever manages the storage.
Spark's own checkpoint files go when ``spark.cleaner.referenceTracking.cleanCheckpoints``
is set.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import functions as F

from kerbside import tables as T
from kerbside.functions.masking import mask_value
from kerbside.operators.merge import update_where
from kerbside.sources.catalog import BATCH_COLUMN, Warehouse, batch_partition

MEMBER_TABLES = (
    ("raw", T.RAW_CUSTOMER_LOYALTY),
    ("staging", T.STG_CUSTOMER_LOYALTY),
    ("warehouse", T.MEMBER_QUARANTINE),
)


def erase_departed_members(wh: Warehouse, as_of: dt.datetime) -> list[str]:
    """Overwrite the personal data of members flagged deleted in every stored member table.

    Rows that are already erased keep their update time, so a second run
    changes nothing.  Returns the folders that may still hold erased data; the
    erasure is complete when they are gone.
    """
    masks = {c.name: F.lit(mask_value(c.data_type)).cast(c.data_type) for c in T.DIM_CUSTOMER.tagged("pii")}
    erased = reduce(and_, [F.col(name).eqNullSafe(value) for name, value in masks.items()])
    stamp = {"_dw_update_ts": F.lit(as_of).cast("timestamp_ntz")}
    dim = wh.read("warehouse", "dim_customer")
    wh.write("warehouse", T.DIM_CUSTOMER, update_where(dim, F.col("is_deleted") & ~erased, {**masks, **stamp}))
    wh.drop_old_versions("warehouse", "dim_customer")

    departed = wh.read("warehouse", "dim_customer").where("is_deleted").select("customer_id").distinct()
    for layer, spec in MEMBER_TABLES:
        if wh.exists(layer, spec.name):
            by_batch = batch_partition(F.col(BATCH_COLUMN)) if BATCH_COLUMN in wh.storage_columns(layer, spec.name) else None
            stored = wh.read(layer, spec.name, with_partitions=True)
            rows = stored.join(departed.withColumn("_kb_left", F.lit(True)), "customer_id", "left")
            wh.write(layer, spec, update_where(rows, F.col("_kb_left"), masks).select(*stored.columns), partition=by_batch)
            wh.drop_old_versions(layer, spec.name)
    tables = [("warehouse", T.DIM_CUSTOMER), *MEMBER_TABLES]
    return [f for f in wh.superseded() if any(f"/{layer}/{spec.name}/" in f for layer, spec in tables)]
