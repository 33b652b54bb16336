"""The warehouse's data checks, reconciliations and profiles.

Each function reads the warehouse (and, where needed, the raw tables) and
returns a small result table.  Checks over one table share one aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions import cleanse as C
from kerbside.functions.compare import changed
from kerbside.operators import quality as Q
from kerbside.operators.lookups import sized
from kerbside.operators.scd import OPEN_END
from kerbside.plans import reports
from kerbside.plans import staging as S
from kerbside.plans import warehouse as W
from kerbside.sources.catalog import Warehouse

SURROGATE_KEYS = ("dim_menu_sk", "dim_customer_sk", "dim_location_sk", "dim_date_sk")


def _wh(wh: Warehouse, name: str) -> DataFrame:
    return wh.read("warehouse", name)


def _stg(wh: Warehouse, name: str) -> DataFrame:
    return wh.read("staging", name)


def acceptance_checks(wh: Warehouse, expected_menu: int = 100, expected_customers: int | None = None) -> DataFrame:
    """PASS/FAIL per check, sorted by name; every check returns one row."""
    stg_customer = _stg(wh, "stg_customer_loyalty")
    if expected_customers is None:
        expected_customers = stg_customer.agg(F.count_distinct("customer_id").alias("n")).first()["n"]
    count = F.count(F.lit(1))
    # One row each from the fact and the report, side by side, so that either is computed once.
    fact = _wh(wh, "fact_order_line").agg(
        *[F.count_if(F.col(k).isNull()).alias(k) for k in SURROGATE_KEYS],
        F.sum("line_price").cast("decimal(38,2)").alias("fact_revenue"),
    )
    report = reports.monthly_menu_sales_of(wh).agg(
        F.count_distinct(F.when(F.col("year") == 2022, F.col("month_start_date"))).alias("months"),
        F.sum("total_revenue").cast("decimal(38,2)").alias("report_revenue"),
    )
    sums = fact.crossJoin(report)
    parts = [
        Q.evaluate(_stg(wh, "stg_menu"), [Q.Check("stg_menu row count", count, Q.equals(expected_menu), f"expected {expected_menu}")]),
        Q.evaluate(
            stg_customer,
            [Q.Check("stg_customer_loyalty row count", count, Q.equals(expected_customers), f"expected {expected_customers}")],
        ),
        Q.evaluate(
            _wh(wh, "dim_menu"),
            [Q.Check("dim_menu current records", F.count_if(F.col("is_current")), Q.equals(expected_menu), f"expected {expected_menu}")],
        ),
        Q.evaluate(
            _wh(wh, "dim_customer"),
            [
                Q.Check(
                    "dim_customer row count",
                    F.count_if(~F.col("is_deleted")),
                    Q.equals(expected_customers),
                    f"expected {expected_customers} live rows",
                )
            ],
        ),
        Q.evaluate(
            sums,
            [
                *[Q.Check(f"fact null {k}", F.max(k), Q.equals(0), "expected 0") for k in SURROGATE_KEYS],
                Q.Check("report months in 2022", F.max("months"), Q.equals(12), "expected 12 months"),
                Q.Check(
                    "revenue tie-back", F.abs(F.max("report_revenue") - F.max("fact_revenue")), Q.below(0.01),
                    "report and fact revenue within 0.01",
                ),
            ],
        ),
    ]
    return Q.union_all(parts).orderBy("check_name")


def null_surrogate_keys(fact: DataFrame) -> DataFrame:
    """Fact rows with an unresolved menu, customer, location or date key, and the row count."""
    return fact.agg(
        *[F.count_if(F.col(k).isNull()).alias(f"null_{k.removeprefix('dim_')}") for k in SURROGATE_KEYS],
        F.count(F.lit(1)).alias("fact_rows"),
    )


def staging_count_checks(wh: Warehouse, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Each staging table against its raw table, and the fact against the lines it should hold."""
    pairs = [(stg, raw_name) for stg, raw_name, _ in S.STAGING_STEPS]
    rows = [
        raw[raw_name].agg(F.count(F.lit(1)).alias("expected")).withColumn("check_name", F.lit(stg)).join(
            _stg(wh, stg).agg(F.count(F.lit(1)).alias("actual")).withColumn("check_name", F.lit(stg)), "check_name"
        )
        for stg, raw_name in pairs
    ]
    lines = _stg(wh, "stg_order_detail").select("order_detail_id", "order_id")
    headers = _stg(wh, "stg_order_header").select("order_id")
    with_header = lines.join(headers, "order_id", "left_semi").select("order_detail_id").distinct()
    held = _wh(wh, "line_quarantine").select("order_detail_id")
    expected = with_header.join(held, "order_detail_id", "left_anti").agg(F.count(F.lit(1)).alias("expected"))
    actual = _wh(wh, "fact_order_line").agg(F.count(F.lit(1)).alias("actual"))
    rows.append(
        expected.withColumn("check_name", F.lit("fact_order_line")).join(
            actual.withColumn("check_name", F.lit("fact_order_line")), "check_name"
        )
    )
    out = Q.union_all(rows)
    return out.select(
        "check_name",
        F.col("expected").cast("bigint"),
        F.col("actual").cast("bigint"),
        F.when(F.col("expected") == F.col("actual"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def cogs_check(fact: DataFrame, dim_menu: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Recompute cost of goods from each line's linked menu version; count lines off by more than a cent."""
    linked = fact.where(F.col("dim_menu_sk").isNotNull()).join(
        dim_menu.select("dim_menu_sk", "cost_of_goods_usd"), "dim_menu_sk", "left"
    )
    expected = F.col("cost_of_goods_usd") * F.col("quantity")
    actual = F.col("cogs_amount")
    off = F.coalesce(F.abs(actual - expected) > F.lit(tolerance), actual.isNull() != expected.isNull())
    agg = linked.agg(F.count(F.lit(1)).alias("checked_rows"), F.count_if(off).alias("mismatched_rows"))
    return agg.withColumn(
        "status", F.when(F.col("mismatched_rows") == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
    )


def overlapping_pairs(dim: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per key, the number of version pairs whose half-open intervals intersect.

    A sweep over start and end events, ordered by time with ends first:
    each start meets every interval still open, so summing the open count
    at each start counts every overlapping pair exactly once, without
    forming pairs.
    """
    events = dim.select(
        F.col(key).alias("k"),
        F.inline(
            F.array(
                F.struct(F.col(start).alias("t"), F.lit(1).alias("kind"), F.lit(1).alias("delta")),
                F.struct(F.col(end).alias("t"), F.lit(0).alias("kind"), F.lit(-1).alias("delta")),
            )
        ),
    )
    w = Window.partitionBy("k").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, -1)
    swept = events.withColumn("open_before", F.coalesce(F.sum("delta").over(w), F.lit(0)))
    return swept.where(F.col("kind") == 1).groupBy("k").agg(F.sum("open_before").alias("pairs"))


def scd_integrity(dim_menu: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Version-history and key checks over the menu and customer dimensions."""
    sentinel = F.lit(OPEN_END).cast("timestamp_ntz")
    per_item = dim_menu.groupBy("menu_item_id").agg(F.count_if(F.col("is_current")).alias("n"))
    menu_rows = dim_menu.agg(
        F.count_if(F.col("is_current") & (F.col("valid_to") != sentinel)).alias("current versions not ending 9999-12-31"),
        F.count_if(~F.col("is_current") & (F.col("valid_to") == sentinel)).alias("closed versions ending at the sentinel"),
    )

    def dup(df: DataFrame, col: str) -> DataFrame:
        return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1).agg(
            F.count(F.lit(1)).alias("v")
        )

    def one(df: DataFrame, name: str, value_col: str) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.col(value_col).cast("bigint").alias("violations"))

    parts = [
        one(per_item.agg(F.count_if(F.col("n") != 1).alias("v")), "menu items without one current version", "v"),
        one(menu_rows, "current versions not ending 9999-12-31", "current versions not ending 9999-12-31"),
        one(menu_rows, "closed versions ending at the sentinel", "closed versions ending at the sentinel"),
        one(
            overlapping_pairs(dim_menu, "menu_item_id", "valid_from", "valid_to").agg(
                F.coalesce(F.sum("pairs"), F.lit(0)).alias("v")
            ),
            "overlapping menu versions",
            "v",
        ),
        one(dup(dim_menu, "dim_menu_sk"), "duplicate dim_menu_sk", "v"),
        one(dup(dim_customer, "dim_customer_sk"), "duplicate dim_customer_sk", "v"),
        one(dup(dim_customer, "customer_id"), "duplicate non-null customer_id", "v"),
        one(dim_customer.agg(F.count_if(F.col("is_deleted")).alias("v")), "deleted customers", "v"),
    ]
    out = Q.union_all(parts)
    status = (
        F.when(F.col("check_name") == "deleted customers", F.lit("INFO"))
        .when(F.col("violations") == 0, F.lit("PASS"))
        .otherwise(F.lit("FAIL"))
    )
    return out.withColumn("status", status)


RAW_LAYER = ("menu", "order_header", "order_detail", "customer_loyalty", "country", "locations", "truck", "franchise", "truck_reviews")
WAREHOUSE_LAYER = ("dim_date", "dim_location", "dim_menu", "dim_customer", "fact_order_line")


def row_counts_by_layer(wh: Warehouse, raw: Mapping[str, DataFrame]) -> DataFrame:
    tables = [("raw", n, raw[n]) for n in RAW_LAYER]
    tables += [("staging", s, _stg(wh, s)) for s, _, _ in S.STAGING_STEPS]
    tables += [("warehouse", n, _wh(wh, n)) for n in WAREHOUSE_LAYER]
    return Q.row_counts(tables)


def cast_loss_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Raw values present but NULL after staging's type repair, for the seven repaired columns."""
    per_table = {
        "order_header": [
            ("location_id", C.float_to_id),
            ("served_ts", C.text_to_timestamp),
            ("order_tax_amount", C.text_to_cents),
            ("order_discount_amount", C.text_to_cents),
        ],
        "order_detail": [("order_item_discount_amount", C.text_to_cents)],
        "customer_loyalty": [("children_count", C.text_to_rounded_int)],
        "country": [("city_population", C.text_to_int)],
    }
    return Q.union_all(
        Q.cast_loss(raw[t], [(t, c, fn) for c, fn in cols]) for t, cols in per_table.items()
    ).select("table_name", "column_name", F.col("lost_values").cast("bigint"))


PROFILED = ("order_header", "order_detail", "customer_loyalty", "country", "locations", "menu")


def profile_text_types(raw: Mapping[str, DataFrame]) -> DataFrame:
    return Q.union_all(Q.profile_types(raw[t], t) for t in PROFILED)


NATURAL_KEYS = (
    ("franchise", "franchise_id"),
    ("locations", "location_id"),
    ("menu", "menu_item_id"),
    ("menu_next", "menu_item_id"),
    ("truck", "truck_id"),
    ("country", "city_id"),
    ("order_header", "order_id"),
    ("order_detail", "order_detail_id"),
    ("customer_loyalty", "customer_id"),
    ("customer_loyalty_next", "customer_id"),
    ("truck_reviews", "review_id"),
)


def duplicate_key_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    return Q.union_all(Q.duplicate_keys(raw[t], t, k) for t, k in NATURAL_KEYS)


def menu_change_flags(stg_menu: DataFrame, stg_menu_next: DataFrame) -> DataFrame:
    """Per item in both snapshots: tracked change by plain comparison, null-safely, and untracked-only change."""
    a, b = W.menu_source(stg_menu).alias("t"), W.menu_source(stg_menu_next).alias("s")
    others = [c for c in W.MENU_COLS if c not in W.MENU_TRACKED and c != "menu_item_id"]
    j = a.join(b, F.col("t.menu_item_id") == F.col("s.menu_item_id"))
    safe = changed("t", "s", W.MENU_TRACKED, null_safe=True)
    return j.select(
        F.col("t.menu_item_id").alias("menu_item_id"),
        changed("t", "s", W.MENU_TRACKED).alias("changed_as_coded"),
        safe.alias("changed_null_safe"),
        (~safe & changed("t", "s", others, null_safe=True)).alias("changed_untracked"),
    )


def customer_change_flags(stg_a: DataFrame, stg_b: DataFrame) -> DataFrame:
    """Per member in both snapshots: the type-1 change by plain comparison, null-safely, and ignored-only change."""
    a = W.customer_source(stg_a).where(F.col("customer_id").isNotNull()).alias("t")
    b = W.customer_source(stg_b).where(F.col("customer_id").isNotNull()).alias("s")
    j = a.join(b, F.col("t.customer_id") == F.col("s.customer_id"))
    safe = changed("t", "s", W.CUSTOMER_COMPARED, null_safe=True)
    return j.select(
        F.col("t.customer_id").alias("customer_id"),
        changed("t", "s", W.CUSTOMER_COMPARED, sentinels=W.CUSTOMER_SENTINELS).alias("changed_as_coded"),
        safe.alias("changed_null_safe"),
        (~safe & changed("t", "s", ("sign_up_date", "birthday_date"), null_safe=True)).alias("changed_ignored"),
    )


def recent_orders(stg_header: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Distinct staged orders placed in the ``hours`` before ``as_of``, newest first."""
    distinct = stg_header.select(*W.HEADER_COLS).distinct()
    return Q.recent(distinct, "order_ts", as_of, hours).select("order_id", "order_ts", "truck_id", "order_total")


def revenue_tieback(wh: Warehouse) -> DataFrame:
    """Revenue at staging (all staged lines), fact and report, side by side."""
    return Q.union_all(
        [
            _stg(wh, "stg_order_detail").agg(F.lit("STAGING").alias("source"), F.sum("price").alias("total_revenue")),
            _wh(wh, "fact_order_line").agg(F.lit("FACT_TABLE").alias("source"), F.sum("line_price").alias("total_revenue")),
            reports.monthly_menu_sales_of(wh).agg(
                F.lit("REPORTING_VIEW").alias("source"), F.sum("total_revenue").alias("total_revenue")
            ),
        ]
    ).select("source", F.col("total_revenue").cast("decimal(38,2)"))


LOSS_REASONS = (*W.QUARANTINE_REASONS, "no_menu_version", "no_date", "no_location")


def lost_lines(wh: Warehouse) -> DataFrame:
    """Distinct staged line rows that never reach the report, counted under their first reason."""
    lines = W.distinct_with_counts(_stg(wh, "stg_order_detail"), W.LINE_COLS, "order_detail_id")
    headers = (
        _stg(wh, "stg_order_header")
        .select(*W.HEADER_COLS)
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_kb_h_versions"))
    )
    fact = _wh(wh, "fact_order_line").select("order_detail_id", *SURROGATE_KEYS)
    menu_keys = _wh(wh, "dim_menu").select("dim_menu_sk", F.lit(True).alias("_kb_m"))
    date_keys = _wh(wh, "dim_date").select("dim_date_sk", F.lit(True).alias("_kb_d"))
    loc_keys = _wh(wh, "dim_location").select("dim_location_sk", F.lit(True).alias("_kb_l"))
    j = (
        lines.join(headers, "order_id", "left")
        .join(fact, "order_detail_id", "left")
        .join(sized(menu_keys, wh.rows("warehouse", "dim_menu")), "dim_menu_sk", "left")
        .join(sized(date_keys, wh.rows("warehouse", "dim_date")), "dim_date_sk", "left")
        .join(sized(loc_keys, wh.rows("warehouse", "dim_location")), "dim_location_sk", "left")
    )
    reason = (
        F.when(F.col("_kb_h_versions").isNull(), F.lit("no_header"))
        .when(F.col("_kb_versions") > 1, F.lit("conflicting_line"))
        .when(F.col("_kb_h_versions") > 1, F.lit("conflicting_header"))
        .when(F.col("_kb_m").isNull(), F.lit("no_menu_version"))
        .when(F.col("_kb_d").isNull(), F.lit("no_date"))
        .when(F.col("_kb_l").isNull(), F.lit("no_location"))
    )
    tagged = j.withColumn("_kb_reason", reason)
    agg = tagged.agg(
        *[F.count_if(F.col("_kb_reason") == r).alias(f"n{i}") for i, r in enumerate(LOSS_REASONS)],
        *[
            F.coalesce(F.sum(F.when(F.col("_kb_reason") == r, F.col("price"))), F.lit(0)).alias(f"r{i}")
            for i, r in enumerate(LOSS_REASONS)
        ],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("reason"),
                F.col(f"n{i}").cast("bigint").alias("lines"),
                F.col(f"r{i}").cast("decimal(38,2)").alias("revenue"),
            )
            for i, r in enumerate(LOSS_REASONS)
        ]
    )
    return agg.select(F.inline(rows))
