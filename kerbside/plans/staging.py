"""Staging: raw source tables to cleaned, typed snapshots.

Each ``stage_*`` function maps one raw table to its staging shape with one
row out per row in (repeats kept), trimming text, repairing types and adding
the lineage columns ``_load_ts`` and ``_source_table``.  They are plain
projections: a scan and a write, with no shuffle.

``refresh_staging`` rebuilds the six staging tables of a daily run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import tables as T
from kerbside.functions.cleanse import (
    float_to_id,
    text_to_cents,
    text_to_int,
    text_to_rounded_int,
    text_to_timestamp,
    to_cents,
    trim_spaces,
)
from kerbside.functions.semistructured import as_variant, flag_is, joined_texts
from kerbside.sources.catalog import Warehouse
from kerbside.spec import TableSpec

HEALTH_METRICS = "$.menu_item_health_metrics[0]"
DIETARY_FLAGS = ("is_dairy_free_flag", "is_gluten_free_flag", "is_healthy_flag", "is_nut_free_flag")


def with_lineage(cols: dict[str, Column], source: str, as_of: dt.datetime) -> dict[str, Column]:
    return {
        **cols,
        "_load_ts": F.lit(as_of).cast("timestamp_ntz"),
        "_source_table": F.lit(source),
    }


def cleanse(
    raw: DataFrame,
    spec: TableSpec,
    source: str,
    as_of: dt.datetime,
    trim: tuple[str, ...] = (),
    repair: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One select: trimmed text columns, repaired columns, the rest copied, plus lineage."""
    repair = dict(repair or {})
    cols: dict[str, Column] = {}
    for c in spec.names:
        if c in ("_load_ts", "_source_table"):
            continue
        if c in repair:
            cols[c] = repair[c]
        elif c in trim:
            cols[c] = trim_spaces(F.col(c))
        else:
            cols[c] = F.col(c)
    return spec.conform(raw.select(*[v.alias(k) for k, v in with_lineage(cols, source, as_of).items()]))


def stage_menu(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Trim names, narrow prices to cents, flatten the health-metrics JSON.

    Only element 0 of the metrics array counts.  A flag is true exactly when
    its value is the text ``Y``; a missing key, empty array, NULL or
    unparseable document gives false.  Ingredients are joined by ``', '``.
    """
    doc = as_variant(F.col("menu_item_health_metrics_obj"), raw.schema["menu_item_health_metrics_obj"].dataType)
    repair = {
        "cost_of_goods_usd": to_cents(F.col("cost_of_goods_usd")),
        "sale_price_usd": to_cents(F.col("sale_price_usd")),
        **{flag: flag_is(doc, f"{HEALTH_METRICS}.{flag}") for flag in DIETARY_FLAGS},
        "ingredients": joined_texts(doc, f"{HEALTH_METRICS}.ingredients"),
    }
    trim = ("menu_type", "truck_brand_name", "menu_item_name", "item_category", "item_subcategory")
    return cleanse(raw, T.STG_MENU, "MENU", as_of, trim, repair)


def stage_order_header(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Integer location ids, parsed served time, money from text, trimmed codes."""
    repair = {
        "location_id": float_to_id(F.col("location_id")),
        "served_ts": text_to_timestamp(F.col("served_ts")),
        "order_amount": to_cents(F.col("order_amount")),
        "order_tax_amount": text_to_cents(F.col("order_tax_amount")),
        "order_discount_amount": text_to_cents(F.col("order_discount_amount")),
        "order_total": to_cents(F.col("order_total")),
    }
    trim = ("discount_id", "order_channel", "order_currency")
    return cleanse(raw, T.STG_ORDER_HEADER, "ORDER_HEADER", as_of, trim, repair)


def stage_order_detail(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Trimmed discount id, prices narrowed to cents, discount text to money."""
    repair = {
        "unit_price": to_cents(F.col("unit_price")),
        "price": to_cents(F.col("price")),
        "order_item_discount_amount": text_to_cents(F.col("order_item_discount_amount")),
    }
    return cleanse(raw, T.STG_ORDER_DETAIL, "ORDER_DETAIL", as_of, ("discount_id",), repair)


CUSTOMER_TRIMMED = (
    "first_name",
    "last_name",
    "city",
    "country",
    "postal_code",
    "preferred_language",
    "gender",
    "favourite_brand",
    "marital_status",
    "e_mail",
    "phone_number",
)


def stage_customer_loyalty(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Trim eleven text columns and read the children count as an integer."""
    repair = {"children_count": text_to_rounded_int(F.col("children_count"))}
    return cleanse(raw, T.STG_CUSTOMER_LOYALTY, "CUSTOMER_LOYALTY", as_of, CUSTOMER_TRIMMED, repair)


def stage_country(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Trim names and codes; population text to an integer, NULL when not a plain integer."""
    repair = {"city_population": text_to_int(F.col("city_population"))}
    trim = ("country", "iso_currency", "iso_country", "city")
    return cleanse(raw, T.STG_COUNTRY, "COUNTRY", as_of, trim, repair)


def stage_location(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Trim the six text columns of the selling locations."""
    trim = ("placekey", "location", "city", "region", "iso_country_code", "country")
    return cleanse(raw, T.STG_LOCATION, "LOCATION", as_of, trim)


# Staging table -> (raw table, staging function), in load order: headers before lines.
STAGING_STEPS = (
    ("stg_menu", "menu", stage_menu),
    ("stg_order_header", "order_header", stage_order_header),
    ("stg_order_detail", "order_detail", stage_order_detail),
    ("stg_customer_loyalty", "customer_loyalty", stage_customer_loyalty),
    ("stg_country", "country", stage_country),
    ("stg_location", "locations", stage_location),
)


def refresh_staging(wh: Warehouse, raw: Mapping[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Rebuild the six staging tables from ``raw``; one row per table with rows loaded.

    Tables are written one at a time; the first failure stops the run, and
    because each write goes to a new version, tables already written stay
    readable and the failed table keeps its previous contents.
    """
    loaded = []
    for stg, raw_name, stage in STAGING_STEPS:
        rows = wh.write("staging", T.STAGING_TABLES[stg], stage(raw[raw_name], as_of))
        loaded.append((stg, rows))
    return rows_table(wh.spark, loaded, "table_name", "rows_loaded")


def stage_tables(
    wh: Warehouse, raw: Mapping[str, DataFrame], names: tuple[str, ...], as_of: dt.datetime
) -> list[tuple[str, int]]:
    """Rebuild the named staging tables only."""
    steps = {stg: (raw_name, stage) for stg, raw_name, stage in STAGING_STEPS}
    return [(n, wh.write("staging", T.STAGING_TABLES[n], steps[n][1](raw[steps[n][0]], as_of))) for n in names]


STAGE_OF_RAW = {raw_name: (stg, stage) for stg, raw_name, stage in STAGING_STEPS}


def rows_table(spark: SparkSession, rows: list[tuple[str, int]], name_col: str, count_col: str) -> DataFrame:
    """A small result table of per-table counts gathered from the loads."""
    return spark.createDataFrame(rows, f"{name_col} string, {count_col} bigint")
