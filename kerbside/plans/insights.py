"""Questions about owners, baskets and members, answered from the order-line fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.metrics import exact_percent


def franchise_monthly_sales(fact: DataFrame, date: DataFrame, truck: DataFrame, franchise: DataFrame) -> DataFrame:
    """Trucks, orders, revenue and margin per franchise and month of the order.

    Lines of unlisted trucks count under a NULL franchise.  An owner whose
    rows give different names has none; sales never multiply.
    """
    name = F.concat(F.trim("first_name"), F.lit(" "), F.trim("last_name"))
    owners = (
        franchise.groupBy("franchise_id")
        .agg(F.min(name).alias("_low"), F.max(name).alias("_high"))
        .select("franchise_id", F.when(F.col("_low") == F.col("_high"), F.col("_low")).alias("owner_name"))
    )
    # Lines of one order meet before the shuffle by franchise, which then counts orders.
    orders = fact.groupBy("order_id", "truck_id", "dim_date_sk").agg(
        F.sum("line_price").alias("revenue"), F.sum("cogs_amount").alias("cogs")
    )
    sales = (
        orders.join(truck.select("truck_id", "franchise_id"), "truck_id", "left")
        .join(date.select("dim_date_sk", "month_start_date"), "dim_date_sk", "left")
        .groupBy("franchise_id", "month_start_date")
        .agg(
            F.count_distinct("truck_id").alias("trucks"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
            F.sum("cogs").cast("decimal(38,2)").alias("_cogs"),
        )
    )
    margin = (F.col("total_revenue") - F.col("_cogs")).cast("decimal(38,2)")
    return (
        sales.withColumn("total_margin", margin)
        .join(owners, "franchise_id", "left")
        .select(
            "franchise_id", "month_start_date", "owner_name", "trucks", "orders", "total_revenue", "total_margin",
            exact_percent(F.col("total_margin"), F.col("total_revenue")).alias("margin_pct"),
        )
    )


def items_bought_together(fact: DataFrame, menu: DataFrame) -> DataFrame:
    """Per pair of menu items: the orders that hold both, and their lift over chance.

    Orders with the same items are counted together first, so pairs are formed
    once per distinct basket; a basket is never larger than the menu.
    """
    baskets = (
        fact.join(menu.select("dim_menu_sk", "menu_item_id"), "dim_menu_sk")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("menu_item_id")).alias("items"))
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("orders"))
        .checkpoint()
    )
    total = baskets.agg(F.coalesce(F.sum("orders"), F.lit(0))).first()[0]
    singles = baskets.select(F.explode("items").alias("item"), "orders").groupBy("item").agg(F.sum("orders").alias("orders"))
    pairs = (
        baskets.select("items", "orders", F.explode("items").alias("item_a"))
        .select("item_a", "orders", F.explode("items").alias("item_b"))
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("orders").alias("orders_together"))
    )
    names = menu.where("is_current").select("menu_item_id", "menu_item_name")
    items = singles.join(names, singles["item"] == names["menu_item_id"], "left")

    def side(x: str) -> DataFrame:
        return items.select(
            F.col("item").alias(f"item_{x}"), F.col("menu_item_name").alias(f"item_{x}_name"), F.col("orders").alias(f"orders_{x}")
        )

    lift = F.col("orders_together") * F.lit(total).cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(side("a"), "item_a")
        .join(side("b"), "item_b")
        .select(
            "item_a", "item_b", "item_a_name", "item_b_name", "orders_a", "orders_b", "orders_together", lift.alias("lift")
        )
    )


def member_retention(fact: DataFrame, date: DataFrame) -> DataFrame:
    """Members by month of first purchase: how many buy in each later month, and for how much.

    Every cohort has a row for each month up to the latest one with a member's
    purchase, also when nobody came back.
    """
    months = date.select("dim_date_sk", "month_start_date")
    active = (
        fact.where(F.col("dim_customer_sk").isNotNull())
        .join(months, "dim_date_sk")
        .groupBy("dim_customer_sk", F.col("month_start_date").alias("month"))
        .agg(F.sum("line_price").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("dim_customer_sk")))
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_members"), F.sum("revenue").alias("revenue"))
        .checkpoint()
    )
    # From here on there is at most one row per pair of calendar months.
    last = active.agg(F.max("month")).first()[0]
    cohorts = active.where(F.col("month") == F.col("cohort_month")).select(
        "cohort_month", F.col("active_members").alias("members")
    )
    every_month = F.sequence("cohort_month", F.lit(last).cast("date"), F.expr("interval 1 month"))
    grid = cohorts.withColumn("month", F.explode(every_month))
    counted = F.coalesce("active_members", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("bigint").alias("months_since"),
        "members",
        counted.alias("active_members"),
        exact_percent(counted.cast("decimal(20,0)"), F.col("members").cast("decimal(20,0)")).cast("decimal(5,2)").alias("retention_pct"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
