"""The menu's history from dated snapshots, and order lines at the cost in force when sold.

Snapshots may arrive in any order.  A late one restates the history of the
items that it changes and then only these items' order lines: lines whose
version or cost differs are recorded, and only their months are written anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside import tables as T
from kerbside.operators.history import restate_history, versions_of
from kerbside.operators.lookups import lookup_as_of, sized
from kerbside.operators.scd import require_unique
from kerbside.plans import warehouse as W
from kerbside.sources.catalog import Warehouse


def add_snapshot(wh: Warehouse, staged: DataFrame, effective: dt.datetime, as_of: dt.datetime) -> None:
    """Store a staged menu that took effect at ``effective`` and restate history and order lines from it."""
    rows = require_unique(W.menu_source(staged), "menu_item_id", "menu snapshot")
    dated = rows.withColumn("effective_from", F.lit(effective).cast("timestamp_ntz"))
    wh.append("staging", T.MENU_SNAPSHOTS, dated, f"{effective:%Y-%m-%dT%H%M%S}")
    restate_lines(wh, restate_menu(wh, as_of), as_of)


def restate_menu(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Write the menu dimension as all stored snapshots tell it; returns the ids of items whose versions changed."""
    snapshots = wh.read("staging", T.MENU_SNAPSHOTS.name).where(F.col("menu_item_id").isNotNull())
    versions = versions_of(snapshots, "menu_item_id", W.MENU_TRACKED, "effective_from")
    before = wh.read("warehouse", "dim_menu")
    after = restate_history(before, versions, "menu_item_id", "dim_menu_sk", as_of).checkpoint()
    business = [c for c in T.DIM_MENU.names if c not in ("_dw_load_ts", "_dw_update_ts")]
    old, new = before.select(*business), after.select(*business)
    items = old.exceptAll(new).union(new.exceptAll(old)).select("menu_item_id").distinct().checkpoint()
    wh.write("warehouse", T.DIM_MENU, after)
    return items


def restate_lines(wh: Warehouse, items: DataFrame, as_of: dt.datetime) -> None:
    """Point the fact lines of ``items`` to the menu version in force when sold, at its cost.

    The lines that this changes are stored in ``fact_cost_changes``.
    """
    lines = wh.read("staging", "stg_order_detail").join(sized(items, wh.rows("warehouse", "dim_menu")), "menu_item_id", "left_semi")
    times = wh.read("staging", "stg_order_header").select("order_id", "order_ts").distinct()
    # Lines and orders with differing rows are not in the fact, so each fact line finds one row.
    sold = lines.select("order_detail_id", "order_id", "menu_item_id", "quantity").distinct().join(times, "order_id")
    take = {"_kb_sk": "dim_menu_sk", "_kb_cost": "cost_of_goods_usd"}
    sold = lookup_as_of(sold, wh.read("warehouse", "dim_menu"), "menu_item_id", "order_ts", take, dim_rows=wh.rows("warehouse", "dim_menu"))
    part = W.fact_partition()
    fact = wh.read("warehouse", "fact_order_line", with_partitions=True)
    now = sold.select(
        "order_detail_id", "menu_item_id", F.trunc(F.to_date("order_ts"), "MM").alias("month_start_date"), "_kb_sk",
        W.cogs(F.col("_kb_cost"), F.col("quantity")).alias("cogs_after"),
    )
    both = fact.select("order_detail_id", F.col("dim_menu_sk").alias("_kb_old"), F.col("cogs_amount").alias("cogs_before"), F.col(part.name).alias("order_month"))
    differs = ~F.col("_kb_sk").eqNullSafe(F.col("_kb_old")) | ~F.col("cogs_after").eqNullSafe(F.col("cogs_before"))
    wh.write("warehouse", T.FACT_COST_CHANGES, both.join(now, "order_detail_id").where(differs).withColumn("dim_menu_sk", F.col("_kb_sk")))

    changes = wh.read("warehouse", T.FACT_COST_CHANGES.name)
    months = sorted(r[0] for r in changes.select("order_month").distinct().collect())  # one value per month
    if months:
        new = changes.select("order_detail_id", F.col("dim_menu_sk").alias("_kb_sk"), "cogs_after", F.lit(True).alias("_kb_hit"))
        rows, hit = fact.where(F.col(part.name).isin(months)).join(new, "order_detail_id", "left"), F.col("_kb_hit").isNotNull()
        restated = rows.withColumns({
            "dim_menu_sk": F.when(hit, F.col("_kb_sk")).otherwise(F.col("dim_menu_sk")),
            "cogs_amount": F.when(hit, F.col("cogs_after")).otherwise(F.col("cogs_amount")),
            "_dw_update_ts": F.when(hit, F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col("_dw_update_ts")),
        })
        wh.replace_partitions("warehouse", T.FACT_ORDER_LINE, restated.select(*T.FACT_ORDER_LINE.names), part, months)


def restated_costs(wh: Warehouse) -> DataFrame:
    """Lines whose cost the last snapshot restated, by month and item, with their cost before and after."""
    changes = wh.read("warehouse", T.FACT_COST_CHANGES.name)
    return (
        changes.where(~F.col("cogs_before").eqNullSafe(F.col("cogs_after")))
        .groupBy("month_start_date", "menu_item_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            *[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("cogs_before", "cogs_after")],
        )
    )
