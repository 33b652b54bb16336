"""Ready-made jobs over a folder of raw source tables.

Every function takes ``(spark, source_dir)``: ``source_dir`` holds one
Parquet dataset per raw table (``menu.parquet``, ``order_header.parquet``,
...).  Each job builds a fresh warehouse in the shared folder named by
``spark.checkpoint.dir``, runs the daily loads it needs at fixed run times
and returns its result as a DataFrame read back from the written tables.

Run times: day 1 is 2023-04-01 00:00:00, day 2 the next day, day 3 the one after.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import tables as T
from kerbside.plans import checks, erasure, governance, insights, menu_history, staging
from kerbside.plans import warehouse as W
from kerbside.sources.catalog import Warehouse
from kerbside.sources.files import read_raw_tables

DAY1 = dt.datetime(2023, 4, 1)
DAY2 = dt.datetime(2023, 4, 2)
DAY3 = dt.datetime(2023, 4, 3)

BASE_TABLES = ("menu", "order_header", "order_detail", "customer_loyalty", "country", "locations")


def raw(spark: SparkSession, source_dir: str, **swap: str) -> dict[str, DataFrame]:
    """The six raw tables of a daily load; ``swap`` reads another snapshot for a table."""
    names = {n: swap.get(n, n) for n in BASE_TABLES}
    frames = read_raw_tables(spark, source_dir, set(names.values()))
    return {n: frames[src] for n, src in names.items()}


def day_one(spark: SparkSession, source_dir: str) -> Warehouse:
    wh = Warehouse.create(spark)
    W.first_warehouse_load(wh, raw(spark, source_dir), DAY1)
    return wh


def day_two(spark: SparkSession, source_dir: str, options: W.RefreshOptions = W.RefreshOptions()) -> Warehouse:
    wh = day_one(spark, source_dir)
    nxt = raw(spark, source_dir, menu="menu_next", customer_loyalty="customer_loyalty_next")
    W.refresh_warehouse(wh, nxt, DAY2, options)
    return wh


def _staged(spark: SparkSession, source_dir: str, stg: str) -> DataFrame:
    wh = Warehouse.create(spark)
    step = {s: (r, f) for s, r, f in staging.STAGING_STEPS}[stg]
    frames = read_raw_tables(spark, source_dir, {step[0]})
    wh.write("staging", T.STAGING_TABLES[stg], step[1](frames[step[0]], DAY1))
    return wh.read("staging", stg)


# ----------------------------------------------------------------- staging


def stage_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country list cleaned and written as stg_country."""
    return _staged(spark, source_dir, "stg_country")


def stage_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selling locations trimmed and written as stg_location."""
    return _staged(spark, source_dir, "stg_location")


def stage_menu(spark: SparkSession, source_dir: str) -> DataFrame:
    """The menu with prices in cents and dietary flags flattened, written as stg_menu."""
    return _staged(spark, source_dir, "stg_menu")


def stage_order_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers with repaired ids, times and amounts, written as stg_order_header."""
    return _staged(spark, source_dir, "stg_order_header")


def stage_order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with prices and discounts in cents, written as stg_order_detail."""
    return _staged(spark, source_dir, "stg_order_detail")


def stage_customer_loyalty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loyalty members trimmed, children count repaired, written as stg_customer_loyalty."""
    return _staged(spark, source_dir, "stg_customer_loyalty")


def refresh_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows loaded per staging table by one daily staging refresh."""
    wh = Warehouse.create(spark)
    return staging.refresh_staging(wh, raw(spark, source_dir), DAY1)


# -------------------------------------------------------------- first load


def location_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension after day one: locations with currency and population of their city."""
    return day_one(spark, source_dir).read("warehouse", "dim_location")


def menu_dimension_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type-2 menu dimension after its first load: one open version per item."""
    return day_one(spark, source_dir).read("warehouse", "dim_menu")


def customer_dimension_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type-1 customer dimension after its first load: one live row per member."""
    return day_one(spark, source_dir).read("warehouse", "dim_customer")


def fact_order_line_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line fact after its first load, with four surrogate keys and cost of goods."""
    return day_one(spark, source_dir).read("warehouse", "fact_order_line")


def line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines held back from the first fact load: no header, conflicting line or conflicting header."""
    return day_one(spark, source_dir).read("warehouse", "line_quarantine")


def first_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the tables a day-one load writes."""
    wh = Warehouse.create(spark)
    return W.first_warehouse_load(wh, raw(spark, source_dir), DAY1)


# ------------------------------------------------------------------ reports


# ------------------------------------------------------------------- merges


def _menu_history(spark: SparkSession, source_dir: str, snapshots: tuple[str, ...], null_safe: bool = False) -> Warehouse:
    """Run the menu dimension through daily snapshots: a first load, then type-2 merges."""
    wh = Warehouse.create(spark)
    days = [DAY1 + dt.timedelta(days=i) for i in range(len(snapshots))]
    frames = read_raw_tables(spark, source_dir, set(snapshots))
    for i, (snap, day) in enumerate(zip(snapshots, days)):
        wh.write("staging", T.STG_MENU, staging.stage_menu(frames[snap], day))
        stg = wh.read("staging", "stg_menu")
        if i == 0:
            nxt = W.menu_first_load(stg, day)
        else:
            nxt = W.menu_merge(wh.read("warehouse", "dim_menu"), stg, day, null_safe)
        wh.write("warehouse", T.DIM_MENU, nxt)
    return wh


def _customer_history(
    spark: SparkSession,
    source_dir: str,
    snapshots: tuple[str, ...],
    delete: str | None = "null_aware",
    revive: bool = False,
) -> Warehouse:
    """Run the customer dimension through daily snapshots: a first load, then type-1 merges."""
    wh = Warehouse.create(spark)
    frames = read_raw_tables(spark, source_dir, set(snapshots))
    for i, snap in enumerate(snapshots):
        day = DAY1 + dt.timedelta(days=i)
        wh.write("staging", T.STG_CUSTOMER_LOYALTY, staging.stage_customer_loyalty(frames[snap], day))
        stg = wh.read("staging", "stg_customer_loyalty")
        if i == 0:
            wh.write("warehouse", T.DIM_CUSTOMER, W.customer_first_load(stg, day))
        else:
            W.merge_members(wh, day, revive=revive, delete=delete)
    return wh


def menu_scd2_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The menu dimension after the next day's snapshot, merged with plain comparisons."""
    return _menu_history(spark, source_dir, ("menu", "menu_next")).read("warehouse", "dim_menu")


def menu_scd2_merge_null_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """The menu dimension after the next day's snapshot, changes to or from NULL included."""
    return _menu_history(spark, source_dir, ("menu", "menu_next"), null_safe=True).read("warehouse", "dim_menu")


def menu_scd2_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version history after three days: menu, the next snapshot, then menu again."""
    dim = _menu_history(spark, source_dir, ("menu", "menu_next", "menu")).read("warehouse", "dim_menu")
    return dim.select(
        "dim_menu_sk", "menu_item_id", *W.MENU_TRACKED, "valid_from", "valid_to", "is_current", "_dw_update_ts"
    )


def customer_scd1_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after the next member snapshot, merged with NOT IN soft deletes."""
    return _customer_history(spark, source_dir, ("customer_loyalty", "customer_loyalty_next")).read(
        "warehouse", "dim_customer"
    )


def customer_scd1_merge_plain_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """As the type-1 merge, but members missing from the snapshot are deleted despite NULL ids."""
    return _customer_history(spark, source_dir, ("customer_loyalty", "customer_loyalty_next"), delete="plain").read(
        "warehouse", "dim_customer"
    )


def customer_scd1_replay_revive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three member snapshots with plain deletes and revival of returning members."""
    wh = _customer_history(
        spark, source_dir, ("customer_loyalty", "customer_loyalty_next", "customer_loyalty"), delete="plain", revive=True
    )
    return wh.read("warehouse", "dim_customer").select(
        "dim_customer_sk", "customer_id", "city", "country", "marital_status", "children_count",
        "birthday_date", "e_mail", "is_deleted", "_dw_load_ts", "_dw_update_ts",
    )


def customer_merge_rerun_null_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and live rows per member id after the same snapshot is merged twice."""
    wh = _customer_history(spark, source_dir, ("customer_loyalty", "customer_loyalty_next", "customer_loyalty_next"))
    return (
        wh.read("warehouse", "dim_customer")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("is_deleted")).alias("live_rows"))
    )


def surrogate_key_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each menu version's key after a merge, flagging the versions created on day 2."""
    dim = _menu_history(spark, source_dir, ("menu", "menu_next")).read("warehouse", "dim_menu")
    return dim.select(
        "menu_item_id", "valid_from", "dim_menu_sk", (F.col("_dw_load_ts") == F.lit(DAY2)).alias("is_new")
    )


def menu_dimension_as_of_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The version of each item in force at midday of day 1, after the day-2 merge."""
    return W.menu_as_of(_menu_history(spark, source_dir, ("menu", "menu_next")).read("warehouse", "dim_menu"), DAY1 + dt.timedelta(hours=12))


def _sale_versions(spark: SparkSession, source_dir: str) -> tuple[Warehouse, DataFrame]:
    wh = day_one(spark, source_dir)
    nxt = read_raw_tables(spark, source_dir, {"menu_next"})["menu_next"]
    wh.write("staging", T.STG_MENU, staging.stage_menu(nxt, DAY2))
    wh.write("warehouse", T.DIM_MENU, W.menu_merge(wh.read("warehouse", "dim_menu"), wh.read("staging", "stg_menu"), DAY2))
    return wh, W.lines_at_sale_version(wh)


def menu_version_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact line with the menu version in force when it was sold."""
    _, lines = _sale_versions(spark, source_dir)
    return lines.select(
        "order_detail_id", "menu_item_id", "order_ts", "dim_menu_sk", "valid_from", "cost_of_goods_usd", "cogs_amount"
    )


def monthly_sales_at_sale_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly report with item attributes and cost taken from the version in force at sale."""
    wh, lines = _sale_versions(spark, source_dir)
    return W.monthly_sales_at_sale_version(
        lines, wh.read("warehouse", "dim_date"), wh.read("warehouse", "dim_location")
    )


# --------------------------------------------------------------------- fact


def _fact_cols(*cols: str):
    def pick(wh: Warehouse) -> DataFrame:
        return wh.read("warehouse", "fact_order_line").select(*cols)

    return pick


def fact_merge_second_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after the default day-2 upsert: matched lines re-pointed to current versions."""
    return _fact_cols(
        "order_detail_id", "order_id", "dim_menu_sk", "dim_customer_sk", "dim_location_sk", "dim_date_sk",
        "quantity", "line_price", "cogs_amount", "_dw_load_ts", "_dw_update_ts",
    )(day_two(spark, source_dir))


def fact_merge_frozen_cogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after the day-2 upsert keeping each line's recorded menu version and cost."""
    wh = day_two(spark, source_dir, W.RefreshOptions(freeze_cogs=True))
    return _fact_cols("order_detail_id", "dim_menu_sk", "quantity", "cogs_amount", "_dw_update_ts")(wh)


def fact_merge_only_changed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after a day-2 upsert that rewrites only lines whose values changed."""
    wh = day_two(spark, source_dir, W.RefreshOptions(only_changed=True))
    return _fact_cols("order_detail_id", "dim_menu_sk", "cogs_amount", "_dw_load_ts", "_dw_update_ts")(wh)


def fact_merge_after_plain_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines after day 2 with plain soft deletes: lines of deleted members lose their key."""
    wh = day_two(spark, source_dir, W.RefreshOptions(customer_delete="plain"))
    headers = wh.read("staging", "stg_order_header").select("order_id", "customer_id").distinct()
    fact = wh.read("warehouse", "fact_order_line").select("order_detail_id", "order_id", "dim_customer_sk", "_dw_update_ts")
    return fact.join(headers, "order_id", "left").select("order_detail_id", "customer_id", "dim_customer_sk", "_dw_update_ts")


def fact_rerun_unchanged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after a rerun on unchanged inputs, and rows whose business values changed."""
    wh = day_one(spark, source_dir)
    names = ("dim_menu", "dim_customer", "dim_location", "dim_date", "fact_order_line")
    before = {n: wh.snapshot("warehouse", n) for n in names}
    W.refresh_warehouse(wh, raw(spark, source_dir), DAY2)
    return W.compare_states(before, {n: wh.read("warehouse", n) for n in names})


def fact_delete_increment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact without the lines of orders placed on or after 2023-01-01."""
    wh = day_one(spark, source_dir)
    W.delete_orders_since(wh, dt.datetime(2023, 1, 1))
    return wh.read("warehouse", "fact_order_line").select("order_detail_id", "order_id", "line_price", "_dw_update_ts")


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows after, inserted and updated per merged table by the day-2 refresh."""
    wh = day_one(spark, source_dir)
    nxt = raw(spark, source_dir, menu="menu_next", customer_loyalty="customer_loyalty_next")
    return W.refresh_warehouse(wh, nxt, DAY2)


# ------------------------------------------------------------------- checks


def acceptance_check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """PASS or FAIL per acceptance check of the day-one warehouse, sorted by check name."""
    return checks.acceptance_checks(day_one(spark, source_dir))


def null_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose menu, customer, location or date key did not resolve, and the row count."""
    return checks.null_surrogate_keys(day_one(spark, source_dir).read("warehouse", "fact_order_line"))


def staging_count_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staging table against its raw table, and the fact against the lines it should hold."""
    return checks.staging_count_checks(day_one(spark, source_dir), raw(spark, source_dir))


def cogs_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-2 fact lines whose cost of goods is more than a cent off their linked version."""
    wh = day_two(spark, source_dir)
    return checks.cogs_check(wh.read("warehouse", "fact_order_line"), wh.read("warehouse", "dim_menu"))


def scd_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version-history and key checks over the day-2 menu and customer dimensions."""
    wh = day_two(spark, source_dir)
    return checks.scd_integrity(wh.read("warehouse", "dim_menu"), wh.read("warehouse", "dim_customer"))


def row_counts_by_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every raw, staging and warehouse table after day one."""
    wh = day_one(spark, source_dir)
    return checks.row_counts_by_layer(wh, read_raw_tables(spark, source_dir, checks.RAW_LAYER))


def cast_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values present but NULL after staging type repair, for the seven repaired columns."""
    return checks.cast_loss_report(read_raw_tables(spark, source_dir, ("order_header", "order_detail", "customer_loyalty", "country")))


def profile_text_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbers and timestamps stored as text, and whole-number floats, per raw column."""
    return checks.profile_text_types(read_raw_tables(spark, source_dir, checks.PROFILED))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys held by two or more raw rows, with the number of differing rows."""
    return checks.duplicate_key_report(read_raw_tables(spark, source_dir, {t for t, _ in checks.NATURAL_KEYS}))


def menu_change_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per item in both menu snapshots: whether its tracked columns changed."""
    frames = read_raw_tables(spark, source_dir, ("menu", "menu_next"))
    return checks.menu_change_flags(staging.stage_menu(frames["menu"], DAY1), staging.stage_menu(frames["menu_next"], DAY2))


def customer_change_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per member in both snapshots: whether the type-1 comparison sees a change."""
    frames = read_raw_tables(spark, source_dir, ("customer_loyalty", "customer_loyalty_next"))
    return checks.customer_change_flags(
        staging.stage_customer_loyalty(frames["customer_loyalty"], DAY1),
        staging.stage_customer_loyalty(frames["customer_loyalty_next"], DAY2),
    )


def recent_orders_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders of the 24 hours before 2023-03-31 12:00, newest first."""
    header = read_raw_tables(spark, source_dir, ("order_header",))["order_header"]
    return checks.recent_orders(staging.stage_order_header(header, DAY1), dt.datetime(2023, 3, 31, 12), 24)


def revenue_tieback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue at staging, fact and report, side by side."""
    return checks.revenue_tieback(day_one(spark, source_dir))


def lost_lines_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct staged lines and revenue that never reach the report, by first reason."""
    return checks.lost_lines(day_one(spark, source_dir))


# --------------------------------------------------------------- governance

COST_CENTER = "CC-ANALYTICS"


def masked_customer_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension as the analyst role reads it."""
    dim = governance.masked_customers(day_one(spark, source_dir), "analyst")
    return dim.select(
        "dim_customer_sk", "customer_id", "first_name", "last_name", "city", "country",
        "birthday_date", "e_mail", "phone_number", "is_deleted",
    )


def mask_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmasked personal-data values in the analyst's view of customers, per tagged column."""
    masked = governance.masked_customers(day_one(spark, source_dir), "analyst")
    return governance.mask_audit(masked, T.DIM_CUSTOMER)


def monthly_fact_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines and revenue per order month after day one; NULL month for undated lines."""
    return W.monthly_fact_totals(day_one(spark, source_dir))


# ------------------------------------------------------------ daily order feed


# --------------------------------------------------------- late menu snapshots

SNAPSHOTS_IN_ARRIVAL_ORDER = (
    ("menu", dt.datetime(2022, 1, 1)), ("menu", dt.datetime(2023, 1, 1)), ("menu_next", dt.datetime(2022, 7, 1)),
)


def late_menu_cost_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost of order lines before and after a menu snapshot of July 2022 turns up last."""
    wh = day_one(spark, source_dir)
    menus = read_raw_tables(spark, source_dir, ("menu", "menu_next"))
    for name, effective in SNAPSHOTS_IN_ARRIVAL_ORDER:
        menu_history.add_snapshot(wh, staging.stage_menu(menus[name], DAY2), effective, DAY2)
    return menu_history.restated_costs(wh)


# -------------------------------------------------------------------- members


def _merge_resent_members(wh: Warehouse, source_dir: str) -> None:
    resent = read_raw_tables(wh.spark, source_dir, ("customer_loyalty_resent",))["customer_loyalty_resent"]
    wh.write("raw", T.RAW_CUSTOMER_LOYALTY, resent)
    wh.write("staging", T.STG_CUSTOMER_LOYALTY, staging.stage_customer_loyalty(wh.read("raw", "customer_loyalty"), DAY2))
    W.merge_members(wh, DAY2, delete="plain")


def customer_dimension_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members held back from the dimension because the snapshot has differing rows for them."""
    wh = _customer_history(spark, source_dir, ("customer_loyalty",))
    _merge_resent_members(wh, source_dir)
    known = wh.read("warehouse", "dim_customer").select("customer_id", F.lit(True).alias("in_dimension")).distinct()
    held = wh.read("warehouse", "member_quarantine").select(
        "customer_id", "reason", "differing_columns", "row_count", "distinct_rows"
    )
    return held.distinct().join(known, "customer_id", "left").fillna(False, "in_dimension")


def deleted_member_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after the personal data of departed members was erased."""
    wh = day_one(spark, source_dir)
    wh.write("raw", T.RAW_CUSTOMER_LOYALTY, raw(spark, source_dir)["customer_loyalty"])
    _merge_resent_members(wh, source_dir)
    erasure.erase_departed_members(wh, DAY3)
    return wh.read("warehouse", "dim_customer").select(
        "customer_id", "first_name", "last_name", "city", "country", "birthday_date", "e_mail", "phone_number",
        "is_deleted", "_dw_load_ts", "_dw_update_ts",
    )


# ------------------------------------------------------------------- insights


def franchise_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and margin per franchise and month."""
    wh = day_one(spark, source_dir)
    owners = read_raw_tables(spark, source_dir, ("truck", "franchise"))
    return insights.franchise_monthly_sales(
        wh.read("warehouse", "fact_order_line"), wh.read("warehouse", "dim_date"), owners["truck"], owners["franchise"]
    )


def items_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of menu items in one order, with how much more often than chance they meet."""
    wh = day_one(spark, source_dir)
    return insights.items_bought_together(wh.read("warehouse", "fact_order_line"), wh.read("warehouse", "dim_menu"))


def member_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members by month of first purchase, and how many of them buy in each later month."""
    wh = day_one(spark, source_dir)
    return insights.member_retention(wh.read("warehouse", "fact_order_line"), wh.read("warehouse", "dim_date"))
