"""Warehouse loads: calendar, location, menu and customer dimensions and the order-line fact.

Day one builds every dimension into an empty warehouse and then the fact;
each later day merges the next menu and member snapshots (type 2 and type 1)
and upserts the fact.  Dimensions are written (and so committed) before the
fact reads their keys.

Fact rows are built from the staged lines and headers:

1. exact repeated rows count once;
2. lines without a header, line ids with differing rows and orders with
   differing headers are held back in ``line_quarantine``;
3. the remaining lines, one per id, take the surrogate keys of the current
   menu version, the live member, the location and the order date, and the
   cost of goods of that menu version times the quantity.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside import tables as T
from kerbside.functions.cleanse import to_cents
from kerbside.operators.lookups import lookup, lookup_as_of, open_to_past, sized
from kerbside.operators.merge import delete_where, upsert, upsert_found
from kerbside.operators.scd import OPEN_END, first_load, scd1_merge, scd2_merge
from kerbside.plans.copies import differing_rows
from kerbside.plans.reports import DATE_ATTRS, LOCATION_ATTRS, summarize_monthly
from kerbside.plans.staging import refresh_staging, rows_table, stage_tables
from kerbside.sources.catalog import PartitionColumn, Warehouse, checkpointed

CALENDAR_START = dt.date(2019, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

MENU_TRACKED = ("menu_item_name", "item_category", "item_subcategory", "cost_of_goods_usd", "sale_price_usd")

# The type-1 comparison: every attribute except sign-up date and birthday,
# with a NULL children count read as -1.
CUSTOMER_COMPARED = (
    "first_name",
    "last_name",
    "city",
    "country",
    "postal_code",
    "preferred_language",
    "gender",
    "favourite_brand",
    "marital_status",
    "children_count",
    "e_mail",
    "phone_number",
)
CUSTOMER_SENTINELS = {"children_count": -1}

LINEAGE = ("_load_ts", "_source_table")
LINE_COLS = [c for c in T.STG_ORDER_DETAIL.names if c not in LINEAGE]
HEADER_COLS = [c for c in T.STG_ORDER_HEADER.names if c not in LINEAGE]
MENU_COLS = [c for c in T.STG_MENU.names if c not in LINEAGE]
CUSTOMER_COLS = [c for c in T.STG_CUSTOMER_LOYALTY.names if c not in LINEAGE]

FACT_HEADER_COLS = ("truck_id", "order_channel", "order_amount", "order_tax_amount", "order_total")

REPEATED_KEYS = 2_000_000  # so many repeated keys are broadcast at most, about 100 MB

LONE_VALUES = 10_000_000  # so many values of fact rows without a staged line in their order are broadcast at most

QUARANTINE_REASONS = ("no_header", "conflicting_line", "conflicting_header")

UNDATED = "undated"


def order_date() -> Column:
    """The date that a fact row's date key stands for."""
    return F.date_add(F.lit(CALENDAR_START), (F.col("dim_date_sk") - 1).cast("int"))


def fact_partition() -> PartitionColumn:
    """The fact's storage partition: the order month (yyyy-MM) of its date key, or 'undated'.

    Loads that touch a few orders (stream batches) rewrite only their months.
    """
    month = F.date_format(order_date(), "yyyy-MM")
    return PartitionColumn("_order_month", "Order month of the line, yyyy-MM, or undated", F.coalesce(month, F.lit(UNDATED)))


def _ts(as_of: dt.datetime) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


# ------------------------------------------------------------------ dimensions


def date_dimension(
    spark: SparkSession,
    as_of: dt.datetime,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """One row per day from ``start`` to ``end``; the key is days since ``start`` plus one."""
    days = (end - start).days + 1
    d = F.col("date")
    weekday = F.weekday(d)  # Monday 0 .. Sunday 6
    cal = spark.range(days).select(
        (F.col("id") + 1).alias("dim_date_sk"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"),
    )
    return T.DIM_DATE.conform(
        cal.select(
            "dim_date_sk",
            "date",
            F.year(d).alias("year"),
            F.concat(F.lit("Q"), F.quarter(d)).alias("quarter"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.trunc(d, "MM").alias("month_start_date"),
            F.month(d).alias("month_number"),
            F.weekofyear(d).alias("week_of_year"),
            F.dayofmonth(d).alias("day_of_month"),
            weekday.alias("day_of_week"),
            F.date_format(d, "EEEE").alias("day_name"),
            (weekday >= 5).alias("is_weekend"),
            _ts(as_of).alias("_dw_load_ts"),
            _ts(as_of).alias("_dw_update_ts"),
        )
    )


def location_dimension(
    stg_location: DataFrame,
    stg_country: DataFrame,
    as_of: dt.datetime,
    country_rows: int | None = None,
) -> DataFrame:
    """Locations with currency and population from the distinct country rows of their city.

    Matching on (city, country) is exact; unmatched locations keep one row
    with NULL currency and population.
    """
    cities = stg_country.select("city", "country", "iso_currency", "city_population").distinct()
    loc_cols = [c for c in T.STG_LOCATION.names if c not in LINEAGE]
    joined = stg_location.select(*loc_cols).join(sized(cities, country_rows), ["city", "country"], "left")
    extra = {"_dw_load_ts": _ts(as_of), "_dw_update_ts": _ts(as_of)}
    return first_load(
        joined.select(*loc_cols, "iso_currency", "city_population"),
        "dim_location_sk",
        "location_id",
        extra,
        T.DIM_LOCATION.names,
    )


def menu_source(stg_menu: DataFrame) -> DataFrame:
    """The staged menu as a merge source: business columns, exact repeats once."""
    return stg_menu.select(*MENU_COLS).distinct()


def customer_source(stg_customer: DataFrame) -> DataFrame:
    return stg_customer.select(*CUSTOMER_COLS).distinct()


def menu_first_load(stg_menu: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One open version per distinct staged menu row."""
    extra = {
        "valid_from": _ts(as_of),
        "valid_to": F.lit(OPEN_END).cast("timestamp_ntz"),
        "is_current": F.lit(True),
        "_dw_load_ts": _ts(as_of),
        "_dw_update_ts": _ts(as_of),
    }
    return first_load(menu_source(stg_menu), "dim_menu_sk", "menu_item_id", extra, T.DIM_MENU.names)


def customer_first_load(stg_customer: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One live row per distinct staged member row."""
    extra = {"is_deleted": F.lit(False), "_dw_load_ts": _ts(as_of), "_dw_update_ts": _ts(as_of)}
    return first_load(
        customer_source(stg_customer), "dim_customer_sk", "customer_id", extra, T.DIM_CUSTOMER.names
    )


def menu_merge(dim_menu: DataFrame, stg_menu: DataFrame, as_of: dt.datetime, null_safe: bool = False) -> DataFrame:
    return scd2_merge(
        dim_menu, menu_source(stg_menu), "menu_item_id", MENU_TRACKED, "dim_menu_sk", as_of, null_safe
    )


def customer_merge(
    dim_customer: DataFrame,
    stg_customer: DataFrame,
    as_of: dt.datetime,
    null_safe: bool = False,
    revive: bool = False,
    delete: str | None = "null_aware",
) -> DataFrame:
    return scd1_merge(
        dim_customer,
        customer_source(stg_customer),
        "customer_id",
        CUSTOMER_COMPARED,
        "dim_customer_sk",
        as_of,
        null_safe=null_safe,
        sentinels=CUSTOMER_SENTINELS,
        revive=revive,
        delete=delete,
        hold=True,
    )


def held_members(stg_customer: DataFrame) -> DataFrame:
    """The staged rows of members whose rows differ, each distinct row once, with what differs.

    NULL equals NULL; rows without an id are never held back.
    """
    rows = (
        stg_customer.where(F.col("customer_id").isNotNull())
        .groupBy(*CUSTOMER_COLS)
        .agg(F.count(F.lit(1)).alias("_kb_reps"))
    )

    def differs(c: str) -> Column:
        some_null = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
        return F.when(some_null | (F.min(c) != F.max(c)), F.lit(c))

    held = (
        rows.groupBy("customer_id")
        .agg(
            F.concat_ws(",", *[differs(c) for c in CUSTOMER_COLS if c != "customer_id"]).alias("differing_columns"),
            F.sum("_kb_reps").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("distinct_rows") > 1)
    )
    return T.MEMBER_QUARANTINE.conform(
        rows.join(held, "customer_id").withColumn("reason", F.lit("conflicting_member"))
    )


def merge_members(
    wh: Warehouse, as_of: dt.datetime, null_safe: bool = False, revive: bool = False, delete: str | None = "null_aware"
) -> None:
    """Merge the staged members into the customer dimension; members with differing rows go to the quarantine."""
    staged = wh.read("staging", "stg_customer_loyalty")
    wh.write("warehouse", T.MEMBER_QUARANTINE, held_members(staged))
    merged = customer_merge(wh.read("warehouse", "dim_customer"), staged, as_of, null_safe, revive, delete)
    wh.write("warehouse", T.DIM_CUSTOMER, merged)


# ------------------------------------------------------------------------ fact


@dataclass
class Dimensions:
    """The dimension tables a fact load resolves keys against, with known row counts."""

    menu: DataFrame
    customer: DataFrame
    location: DataFrame
    date: DataFrame
    menu_rows: int | None = None
    customer_rows: int | None = None
    location_rows: int | None = None
    date_rows: int | None = None

    @classmethod
    def of(cls, wh: Warehouse) -> Dimensions:
        names = ("dim_menu", "dim_customer", "dim_location", "dim_date")
        frames = [wh.read("warehouse", n) for n in names]
        counts = [wh.rows("warehouse", n) for n in names]
        return cls(*frames, *counts)


def distinct_with_counts(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """Distinct rows of ``df`` with, per ``key``: staged rows and differing rows.

    Exact repeats collapse in a map-side partial aggregate before anything
    is shuffled, so a key repeated across a large share of the input never
    lands in one task; the per-key window then sees only distinct rows.
    """
    per_key = Window.partitionBy(key)
    return (
        df.select(*cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_kb_reps"))
        .withColumns(
            {
                "_kb_rows": F.sum("_kb_reps").over(per_key),
                "_kb_versions": F.count(F.lit(1)).over(per_key),
            }
        )
        .drop("_kb_reps")
    )


def distinct_stored(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """As :func:`distinct_with_counts`, for a stored table in which few keys repeat.

    Only keys are shuffled to find those that repeat.  If these are few, their
    rows alone are grouped; all others are passed on where they are.
    """
    rows = df.select(*cols)
    repeated = checkpointed(rows.groupBy(key).count().where("count > 1").select(F.col(key).alias("_kb_repeated")))
    if repeated.count() > REPEATED_KEYS:
        return distinct_with_counts(rows, cols, key)
    found, same = F.broadcast(repeated), F.col(key).eqNullSafe(F.col("_kb_repeated"))
    one = F.lit(1).cast("bigint")
    once = rows.join(found, same, "left_anti").withColumns({"_kb_rows": one, "_kb_versions": one})
    return once.unionByName(distinct_with_counts(rows.join(found, same, "left_semi"), cols, key))


def resolve_headers(stg_header: DataFrame, dims: Dimensions, distinct=distinct_with_counts) -> DataFrame:
    """Distinct headers with their version count and the customer, location and date keys.

    Keys are resolved on the headers, which are fewer than the lines and
    carry all three lookup keys.  Deleted members do not resolve.
    """
    headers = distinct(stg_header, HEADER_COLS, "order_id")
    live = dims.customer.where(~F.coalesce(F.col("is_deleted"), F.lit(False)))
    headers = lookup(headers, live, ("customer_id", "customer_id"), {"dim_customer_sk": "dim_customer_sk"}, dims.customer_rows)
    headers = lookup(headers, dims.location, ("location_id", "location_id"), {"dim_location_sk": "dim_location_sk"}, dims.location_rows)
    headers = lookup(
        headers, dims.date, (F.to_date(F.col("order_ts")), "date"), {"dim_date_sk": "dim_date_sk"}, dims.date_rows
    )
    return headers


def classify_lines(
    stg_detail: DataFrame, headers: DataFrame, distinct=distinct_with_counts, stored: DataFrame | None = None
) -> DataFrame:
    """Distinct lines joined to their headers, with a quarantine reason or NULL.

    A line of an order with two headers appears once per header; all such
    rows carry the reason ``conflicting_header`` (or a stronger one).

    ``stored`` holds fact rows: ``order_detail_id``, ``order_id`` and a struct
    ``_kb_stored``.  They travel with the lines, so that each line finds its
    fact row within its order without a shuffle of its own.  They come out as
    rows without ``_kb_versions``; ``_kb_merged`` tells which of them a line
    that passes has found.
    """
    lines = distinct(stg_detail, LINE_COLS, "order_detail_id")
    if stored is not None:
        lines = lines.unionByName(stored, allowMissingColumns=True)
    h = headers.select(
        F.col("order_id").alias("_kb_h_order"),
        F.col("_kb_versions").alias("_kb_h_versions"),
        *[F.col(c).alias(f"h_{c}") for c in HEADER_COLS if c != "order_id"],
        "dim_customer_sk",
        "dim_location_sk",
        "dim_date_sk",
    )
    staged = F.col("_kb_versions").isNotNull()
    same_order = F.col("order_id") == F.col("_kb_h_order")
    j = lines.join(h, same_order if stored is None else same_order & staged, "left")
    reason = (
        F.when(F.col("_kb_h_order").isNull(), F.lit("no_header"))
        .when(F.col("_kb_versions") > 1, F.lit("conflicting_line"))
        .when(F.col("_kb_h_versions") > 1, F.lit("conflicting_header"))
    )
    classified = j.withColumn("_kb_reason", reason)
    if stored is None:
        return classified
    per_line, known = Window.partitionBy("order_id", "order_detail_id"), F.col("order_detail_id").isNotNull()
    return classified.withColumns({
        "_kb_stored": F.when(known, F.max("_kb_stored").over(per_line)),
        "_kb_merged": known & F.max(staged & F.col("_kb_reason").isNull()).over(per_line),
    })


def quarantine_of(classified: DataFrame) -> DataFrame:
    """One row per held-back line id: its order, strongest reason and staged row count."""
    rank = F.when(F.col("_kb_reason") == "no_header", 0).when(F.col("_kb_reason") == "conflicting_line", 1).otherwise(2)
    agg = (
        classified.where(F.col("_kb_reason").isNotNull())
        .groupBy("order_detail_id")
        .agg(
            F.min("order_id").alias("order_id"),
            F.min(rank).alias("_kb_rank"),
            F.max("_kb_rows").alias("row_count"),
        )
    )
    names = F.array(*[F.lit(r) for r in QUARANTINE_REASONS])
    return T.LINE_QUARANTINE.conform(agg.withColumn("reason", F.element_at(names, F.col("_kb_rank") + 1)))


def fact_rows(classified: DataFrame, dims: Dimensions, as_of: dt.datetime, also: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows for the lines that pass: menu key, cost of goods and header attributes; ``also`` names columns to carry on."""
    good = classified.where(F.col("_kb_reason").isNull())
    current = dims.menu.where(F.coalesce(F.col("is_current"), F.lit(False)))
    good = lookup(
        good,
        current,
        ("menu_item_id", "menu_item_id"),
        {"dim_menu_sk": "dim_menu_sk", "_kb_cost": "cost_of_goods_usd"},
        dims.menu_rows,
    )
    return _conform_fact(
        good.select(
            "order_detail_id",
            "order_id",
            "dim_menu_sk",
            "dim_customer_sk",
            "dim_location_sk",
            "dim_date_sk",
            F.col("h_truck_id").alias("truck_id"),
            "discount_id",
            F.col("h_order_channel").alias("order_channel"),
            "line_number",
            "quantity",
            "unit_price",
            F.col("price").alias("line_price"),
            cogs(F.col("_kb_cost"), F.col("quantity")).alias("cogs_amount"),
            F.col("order_item_discount_amount").alias("discount_amount"),
            F.col("h_order_amount").alias("order_amount"),
            F.col("h_order_tax_amount").alias("order_tax_amount"),
            F.col("h_order_total").alias("order_total"),
            _ts(as_of).alias("_dw_load_ts"),
            _ts(as_of).alias("_dw_update_ts"),
            *also,
        ),
        also,
    )


def _conform_fact(rows: DataFrame, also: tuple[str, ...]) -> DataFrame:
    return rows.select(*[T.FACT_ORDER_LINE.cast(c, rows[c.name]) for c in T.FACT_ORDER_LINE.columns], *also)


def cogs(cost: Column, quantity: Column) -> Column:
    """Cost of goods of a line: unit cost times quantity, in cents; NULL without a cost."""
    return to_cents(cost * quantity)


def build_fact_source(
    stg_detail: DataFrame, stg_header: DataFrame, dims: Dimensions, as_of: dt.datetime, stored: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(fact rows, quarantine, classified lines) from the staged lines and headers.

    With ``stored`` (see :func:`classify_lines`) fact rows carry ``_kb_stored``.

    The classified lines feed both outputs, so callers persist them (see
    :func:`load_fact`) rather than recompute their shuffles for each write.
    Recomputing a lost partition is safe: classification depends on row
    sets only, never on row order.
    """
    classified = classify_lines(stg_detail, resolve_headers(stg_header, dims, distinct_stored), distinct_stored, stored)
    # Header columns that the fact does not hold need not be shuffled or kept.
    classified = classified.drop(*[f"h_{c}" for c in HEADER_COLS if c not in FACT_HEADER_COLS])
    if stored is None:
        return fact_rows(classified, dims, as_of), quarantine_of(classified), classified
    lines = classified.where(F.col("_kb_versions").isNotNull())
    return fact_rows(lines, dims, as_of, ("_kb_stored",)), quarantine_of(lines), classified


def merge_fact(
    fact: DataFrame,
    source: DataFrame,
    as_of: dt.datetime,
    dim_menu: DataFrame | None = None,
    freeze_cogs: bool = False,
    only_changed: bool = False,
    menu_rows: int | None = None,
) -> DataFrame:
    """Upsert fact rows on the line id; rows are never deleted.

    By default a matched line takes every new value, so it is re-pointed to
    the current menu version and its cost recomputed.  ``freeze_cogs`` keeps
    the recorded menu version and cost, pricing a changed quantity at that
    version's cost.  ``only_changed`` leaves identical lines untouched.
    """
    target = fact
    if freeze_cogs:
        target, source = with_kept_cost(fact, dim_menu, menu_rows), source.withColumn("_kb_kept_cost", F.lit(None).cast("decimal(10,2)"))
    merged = upsert(
        target, source, "order_detail_id", as_of, keep=("order_id",), overrides=_frozen() if freeze_cogs else None, only_changed=only_changed
    )
    return T.FACT_ORDER_LINE.conform(merged)


def with_kept_cost(fact: DataFrame, dim_menu: DataFrame | None, menu_rows: int | None) -> DataFrame:
    """The fact with the unit cost of each line's recorded menu version."""
    if dim_menu is None:
        raise ValueError("freeze_cogs needs the menu dimension")
    return lookup(fact, dim_menu, ("dim_menu_sk", "dim_menu_sk"), {"_kb_kept_cost": "cost_of_goods_usd"}, menu_rows)


def _frozen() -> dict[str, Column]:
    """What a matched line keeps under frozen cost."""
    return {
        "dim_menu_sk": F.col("t.dim_menu_sk"),
        "cogs_amount": F.when(F.col("t.quantity").eqNullSafe(F.col("s.quantity")), F.col("t.cogs_amount")).otherwise(
            cogs(F.col("t._kb_kept_cost"), F.col("s.quantity"))
        ),
        "_kb_kept_cost": F.col("t._kb_kept_cost"),
    }


def stored_lines(fact: DataFrame, dims: Dimensions, freeze_cogs: bool, only_changed: bool) -> DataFrame:
    """The fact's rows with only what a merge reads of them, to travel with the staged lines."""
    read = ["order_id", "_dw_load_ts"]
    if only_changed:
        read = T.FACT_ORDER_LINE.names
    if freeze_cogs:
        fact = with_kept_cost(fact, dims.menu, dims.menu_rows)
        read = list(dict.fromkeys([*read, "dim_menu_sk", "quantity", "cogs_amount", "_kb_kept_cost"]))
    return fact.select("order_detail_id", "order_id", F.struct(*read).alias("_kb_stored"))


def merge_found(
    fact: DataFrame, source: DataFrame, classified: DataFrame, dims: Dimensions, as_of: dt.datetime, freeze_cogs: bool, only_changed: bool
) -> DataFrame:
    """As :func:`merge_fact`, for a ``source`` whose rows carry what the fact holds of them.

    A fact row whose line moved to another order, or has no staged line that
    passes, is still to be looked for by its id.  Such rows are few as a rule;
    if they are not, fact and source are joined whole.
    """
    key, names = "order_detail_id", T.FACT_ORDER_LINE.names
    lone = checkpointed(classified.where(F.col("_kb_versions").isNull() & ~F.col("_kb_merged")).select(F.col(key).alias("_kb_lone"), F.col("_kb_stored").alias("_kb_moved")))
    count, others = lone.count(), None
    if count * len(source.schema["_kb_stored"].dataType.names) > LONE_VALUES:
        return merge_fact(fact, source.drop("_kb_stored"), as_of, dims.menu, freeze_cogs, only_changed, dims.menu_rows)
    if count:
        moved = source.join(F.broadcast(lone), F.col(key) == F.col("_kb_lone"), "left_semi").select(key)
        alone = lone.join(moved, F.col("_kb_lone") == F.col(key), "left_anti").select("_kb_lone")
        others = fact.join(F.broadcast(alone), F.col(key).eqNullSafe(F.col("_kb_lone")), "left_semi")
        source = source.join(F.broadcast(lone), F.col(key) == F.col("_kb_lone"), "left").withColumn("_kb_stored", F.coalesce("_kb_stored", "_kb_moved"))
    if freeze_cogs:
        source, names = source.withColumn("_kb_kept_cost", F.lit(None).cast("decimal(10,2)")), [*names, "_kb_kept_cost"]
    merged = T.FACT_ORDER_LINE.conform(
        upsert_found(source, "_kb_stored", names, key, as_of, ("order_id",), _frozen() if freeze_cogs else None, only_changed)
    )
    return merged if others is None else merged.unionByName(others)


# ---------------------------------------------------------------------- runs


def build_dimensions(wh: Warehouse, as_of: dt.datetime) -> list[tuple[str, int]]:
    """Write the calendar, location, menu and customer dimensions from staging into an empty warehouse."""

    def stg(name: str) -> DataFrame:
        return wh.read("staging", name)

    location = location_dimension(stg("stg_location"), stg("stg_country"), as_of, wh.rows("staging", "stg_country"))
    return [
        ("dim_date", wh.write("warehouse", T.DIM_DATE, date_dimension(wh.spark, as_of))),
        ("dim_location", wh.write("warehouse", T.DIM_LOCATION, location)),
        ("dim_menu", wh.write("warehouse", T.DIM_MENU, menu_first_load(stg("stg_menu"), as_of))),
        ("dim_customer", wh.write("warehouse", T.DIM_CUSTOMER, customer_first_load(stg("stg_customer_loyalty"), as_of))),
    ]


def first_warehouse_load(wh: Warehouse, raw: Mapping[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Day one: stage, build the four dimensions, then the fact and its quarantine.

    Returns one row per written warehouse table with its row count.
    """
    refresh_staging(wh, raw, as_of)
    counts = build_dimensions(wh, as_of)
    counts.extend(load_fact(wh, as_of, first=True))
    return rows_table(wh.spark, counts, "table_name", "row_count")


def load_dimensions(wh: Warehouse, raw: Mapping[str, DataFrame], as_of: dt.datetime) -> list[tuple[str, int]]:
    """Stage the menu, member, country and location tables and build the dimensions, without a fact.

    Used when orders arrive as a stream: the fact is then built batch by batch.
    """
    stage_tables(wh, raw, ("stg_menu", "stg_customer_loyalty", "stg_country", "stg_location"), as_of)
    return build_dimensions(wh, as_of)


def load_fact(
    wh: Warehouse,
    as_of: dt.datetime,
    first: bool = False,
    freeze_cogs: bool = False,
    only_changed: bool = False,
    withdraw_held: bool = False,
) -> list[tuple[str, int]]:
    """Build fact rows from staging and write them (first load) or merge them into the fact."""
    dims, stored = Dimensions.of(wh), None
    first = first or not wh.exists("warehouse", "fact_order_line")
    # A bucketed fact is joined by line id where it is.
    if not first and not wh.bucketed("warehouse", "fact_order_line"):
        stored = stored_lines(wh.read("warehouse", "fact_order_line"), dims, freeze_cogs, only_changed)
    source, quarantine, classified = build_fact_source(
        wh.read("staging", "stg_order_detail"), wh.read("staging", "stg_order_header"), dims, as_of, stored
    )
    classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _write_fact(
            wh, source, quarantine, None if stored is None else classified, dims, as_of, first, freeze_cogs, only_changed, withdraw_held
        )
    finally:
        classified.unpersist()


def _write_fact(
    wh, source, quarantine, found, dims, as_of, first, freeze_cogs, only_changed, withdraw_held
) -> list[tuple[str, int]]:
    if only_changed and withdraw_held:
        raise ValueError("only_changed rewrites changed months alone, so held lines cannot be withdrawn with it")
    q_rows = wh.write("warehouse", T.LINE_QUARANTINE, quarantine)
    if first:
        f_rows = wh.write("warehouse", T.FACT_ORDER_LINE, source, partition=fact_partition())
        return [("fact_order_line", f_rows), ("line_quarantine", q_rows)]
    fact = wh.read("warehouse", "fact_order_line")
    if found is None:
        nxt = merge_fact(fact, source, as_of, dims.menu, freeze_cogs, only_changed, dims.menu_rows)
    else:
        nxt = merge_found(fact, source, found, dims, as_of, freeze_cogs, only_changed)
    if only_changed:
        replace_changed_months(wh, fact, nxt, as_of)
        return [("fact_order_line", wh.read("warehouse", "fact_order_line").count()), ("line_quarantine", q_rows)]
    if withdraw_held:
        held = wh.read("warehouse", "line_quarantine").select("order_detail_id")
        nxt = nxt.join(held, "order_detail_id", "left_anti").select(*T.FACT_ORDER_LINE.names)
    # The merge joins on the line id, by which a bucketed fact is stored.
    f_rows = wh.write("warehouse", T.FACT_ORDER_LINE, nxt, partition=fact_partition(), in_buckets=not withdraw_held)
    return [("fact_order_line", f_rows), ("line_quarantine", q_rows)]


def replace_changed_months(wh: Warehouse, before: DataFrame, after: DataFrame, as_of: dt.datetime) -> None:
    """Rewrite only the fact months holding rows this load changed or inserted.

    Rows stamped at ``as_of`` are the changed ones; a changed row whose order
    month moved also touches its old month.  Every other month keeps its
    files untouched.  The set of months is small (one value per month).
    """
    part = fact_partition()
    nxt = after.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changed = nxt.where(F.col("_dw_update_ts") == _ts(as_of))
        new_months = changed.select(part.value.alias(part.name))
        old_months = before.join(changed.select("order_detail_id"), "order_detail_id", "left_semi").select(
            part.value.alias(part.name)
        )
        touched = sorted(r[0] for r in new_months.unionByName(old_months).distinct().collect())
        if not touched:
            return
        content = nxt.where(part.value.isin(touched))
        wh.replace_partitions("warehouse", T.FACT_ORDER_LINE, content, part, touched)
    finally:
        nxt.unpersist()


@dataclass(frozen=True)
class RefreshOptions:
    """How a daily refresh merges; the defaults are plain comparisons, NOT IN deletes and full rewrites.

    A merge never deletes fact lines, unless ``withdraw_held`` removes those
    that later rows put in conflict, as one load of all rows would have.
    """

    menu_null_safe: bool = False
    customer_null_safe: bool = False
    customer_revive: bool = False
    customer_delete: str | None = "null_aware"
    freeze_cogs: bool = False
    only_changed: bool = False
    withdraw_held: bool = False


def refresh_warehouse(
    wh: Warehouse,
    raw: Mapping[str, DataFrame],
    as_of: dt.datetime,
    options: RefreshOptions = RefreshOptions(),
) -> DataFrame:
    """A later day: restage, merge menu (type 2) and members (type 1), then upsert the fact.

    Calendar and location dimensions are not reloaded.  Returns one row per
    merged table: rows after, rows inserted and rows updated by this run.
    """
    refresh_staging(wh, raw, as_of)
    menu = menu_merge(wh.read("warehouse", "dim_menu"), wh.read("staging", "stg_menu"), as_of, options.menu_null_safe)
    wh.write("warehouse", T.DIM_MENU, menu)
    merge_members(wh, as_of, options.customer_null_safe, options.customer_revive, options.customer_delete)
    load_fact(
        wh,
        as_of,
        freeze_cogs=options.freeze_cogs,
        only_changed=options.only_changed,
        withdraw_held=options.withdraw_held,
    )
    return load_summary(wh, ("dim_menu", "dim_customer", "fact_order_line"), as_of)


def load_summary(wh: Warehouse, names: tuple[str, ...], as_of: dt.datetime) -> DataFrame:
    """Rows after, inserted (loaded at ``as_of``) and updated (stamped at ``as_of`` only) per table."""
    ts = _ts(as_of)
    parts = [
        wh.read("warehouse", n).agg(
            F.lit(n).alias("table_name"),
            F.count(F.lit(1)).alias("rows_after"),
            F.count_if(F.col("_dw_load_ts") == ts).alias("rows_inserted"),
            F.count_if((F.col("_dw_load_ts") < ts) & (F.col("_dw_update_ts") == ts)).alias("rows_updated"),
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------- point-in-time menu


def menu_as_of(dim_menu: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of each item in force at ``at``; each item's first version is open to the past."""
    at_ts = _ts(at)
    dated = dim_menu.withColumn("_kb_from", open_to_past(dim_menu, "menu_item_id", "valid_from"))
    return dated.where((F.col("_kb_from") <= at_ts) & (at_ts < F.col("valid_to"))).select(
        "menu_item_id", "dim_menu_sk", "valid_from", *MENU_TRACKED
    )


def lines_at_sale_version(wh: Warehouse) -> DataFrame:
    """Fact-eligible lines with the menu version in force at their order time.

    Lines are those of the fact load (same exclusions), with date and
    location keys resolved as there; the version comes from an as-of lookup
    on the item id, so a line sold before a menu change keeps the older
    version's attributes and cost.
    """
    dims = Dimensions.of(wh)
    classified = classify_lines(
        wh.read("staging", "stg_order_detail"), resolve_headers(wh.read("staging", "stg_order_header"), dims)
    )
    good = classified.where(F.col("_kb_reason").isNull()).withColumn("order_ts", F.col("h_order_ts"))
    take = {
        "dim_menu_sk": "dim_menu_sk",
        "valid_from": "valid_from",
        "cost_of_goods_usd": "cost_of_goods_usd",
        **{c: c for c in ("menu_item_name", "item_category", "item_subcategory", "truck_brand_name")},
    }
    at_sale = lookup_as_of(good, dims.menu, "menu_item_id", "order_ts", take, dim_rows=dims.menu_rows)
    return at_sale.withColumns(
        {"line_price": F.col("price"), "cogs_amount": cogs(F.col("cost_of_goods_usd"), F.col("quantity"))}
    )


def monthly_sales_at_sale_version(lines: DataFrame, date: DataFrame, location: DataFrame) -> DataFrame:
    """The monthly report over lines that carry their sale-time menu attributes and cost.

    Lines with no version, date or location drop out, as in the report.
    """
    # The calendar holds one row per day of a fixed range, so it always broadcasts.
    dated = lines.where(F.col("dim_menu_sk").isNotNull()).join(
        F.broadcast(date.select("dim_date_sk", *DATE_ATTRS)), "dim_date_sk"
    )
    return summarize_monthly(dated.join(location.select("dim_location_sk", *LOCATION_ATTRS), "dim_location_sk"))


# ------------------------------------------------------------- maintenance


def compare_states(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows before and after, and rows of the second state that are new or changed.

    Audit stamps are ignored; rows are compared on every other column with
    multiplicity (``exceptAll``), NULL equal to NULL.  Only rows in key ranges
    whose checksums differ are shuffled for it.
    """
    parts = []
    for name, old in before.items():
        new = after[name]
        cols = [c for c in new.columns if c not in ("_dw_load_ts", "_dw_update_ts")]
        now, was = differing_rows(new.select(*cols), old.select(*cols), cols[0])
        diff = now.exceptAll(was)
        parts.append(
            old.agg(F.count(F.lit(1)).alias("rows_before"))
            .withColumn("table_name", F.lit(name))
            .join(new.agg(F.count(F.lit(1)).alias("rows_after")).withColumn("table_name", F.lit(name)), "table_name")
            .join(diff.agg(F.count(F.lit(1)).alias("changed_rows")).withColumn("table_name", F.lit(name)), "table_name")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rows_before", "rows_after", "changed_rows")


def delete_orders_since(wh: Warehouse, cutoff: dt.datetime) -> int:
    """Remove fact lines of orders with a staged header placed at or after ``cutoff``.

    A line whose order has no header with a known time has an unknown
    condition and stays.  Repeating the delete changes nothing.
    """
    flags = (
        wh.read("staging", "stg_order_header")
        .groupBy("order_id")
        .agg(F.max(F.col("order_ts") >= _ts(cutoff)).alias("_kb_late"))
    )
    fact = wh.read("warehouse", "fact_order_line")
    kept = delete_where(fact.join(flags, "order_id", "left"), F.col("_kb_late"))
    return wh.write("warehouse", T.FACT_ORDER_LINE, kept, partition=fact_partition())


def monthly_fact_totals(wh: Warehouse) -> DataFrame:
    """Fact lines and revenue per month of the order date; NULL for undated lines."""
    fact = wh.read("warehouse", "fact_order_line").select("dim_date_sk", "line_price")
    months = wh.read("warehouse", "dim_date").select("dim_date_sk", "month_start_date")
    return (
        fact.join(sized(months, wh.rows("warehouse", "dim_date")), "dim_date_sk", "left")
        .groupBy("month_start_date")
        .agg(F.count(F.lit(1)).alias("fact_lines"), F.sum("line_price").cast("decimal(38,2)").alias("revenue"))
    )
