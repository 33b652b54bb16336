"""Raw tables kept in the warehouse, and increments carried through to the report.

Raw tables are append-only and partitioned by load batch: an increment is a
new batch folder registered as a partition, so appending never rewrites
earlier batches and replaying a batch id changes nothing.  An increment of
orders changes only the fact lines it concerns; one that also brings other
tables restages from the raw tables and refreshes the warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from kerbside import tables as T
from kerbside.plans import order_feed
from kerbside.plans import warehouse as W
from kerbside.sources.catalog import Warehouse


def land_raw(wh: Warehouse, frames: Mapping[str, DataFrame], batch: str) -> dict[str, int | None]:
    """Append each raw table's rows as load batch ``batch``."""
    return {name: wh.append("raw", T.RAW_TABLES[name], df, batch) for name, df in frames.items()}


def raw_tables(wh: Warehouse, names: Iterable[str]) -> dict[str, DataFrame]:
    """The warehouse's raw tables (all batches), without the batch column."""
    return {n: wh.read("raw", n).select(*T.RAW_TABLES[n].names) for n in names}


def apply_increment(
    wh: Warehouse,
    increment: Mapping[str, DataFrame],
    batch: str,
    as_of: dt.datetime,
    options: W.RefreshOptions = W.RefreshOptions(withdraw_held=True),
) -> DataFrame:
    """Append new raw rows and carry them into the warehouse; returns the load summary.

    Lines that the new rows put in conflict leave the fact, so that it equals
    one load of all rows.  ``options`` hold for the merges that an increment
    with other tables than orders needs.
    """
    if set(increment) <= {"order_header", "order_detail"}:
        spark = wh.spark
        header, detail = (
            increment[t] if t in increment else spark.createDataFrame([], T.RAW_TABLES[t].schema) for t in ("order_header", "order_detail")
        )
        order_feed.add_orders(wh, header, detail, batch, as_of)
        return W.load_summary(wh, ("dim_menu", "dim_customer", "fact_order_line"), as_of)
    land_raw(wh, increment, batch)
    raw = raw_tables(wh, ("menu", "order_header", "order_detail", "customer_loyalty", "country", "locations"))
    return W.refresh_warehouse(wh, raw, as_of, options)
