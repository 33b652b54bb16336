"""Governance over the warehouse: masked reads, mask audits, tags and comments.

Masking is driven by the table spec's ``pii`` tags, not by field metadata,
which Spark drops through many transformations; a tagged column whose type
has no mask fails the read rather than leaking clear text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside import tables as T
from kerbside.functions.masking import mask, mask_value
from kerbside.sources.catalog import COLUMN_TAG_PREFIX, Warehouse
from kerbside.spec import TableSpec

TABLE_TAGS = ("data_domain", "data_classification", "cost_center")

# Tables that carry governance tags, by layer.
TAGGED_TABLES = (
    ("staging", "stg_menu"),
    ("warehouse", "dim_menu"),
    ("staging", "stg_order_header"),
    ("staging", "stg_order_detail"),
    ("warehouse", "fact_order_line"),
    ("analytics", "rpt_monthly_menu_sales"),
    ("staging", "stg_customer_loyalty"),
    ("warehouse", "dim_customer"),
)

COMMENTED_OBJECTS = (
    *[("staging", s) for s in T.STAGING_TABLES],
    *[("warehouse", n) for n in ("dim_date", "dim_location", "dim_menu", "dim_customer", "fact_order_line")],
    ("analytics", "rpt_monthly_menu_sales"),
)


def apply_masks(df: DataFrame, spec: TableSpec, role: str) -> DataFrame:
    """``df`` as ``role`` may read it: every ``pii``-tagged column of ``spec`` masked below engineer."""
    tagged = {c.name: c for c in spec.tagged("pii") if c.name in df.columns}
    for c in tagged.values():
        mask_value(c.data_type)  # fails early for a type with no mask
    return df.select(
        *[
            mask(F.col(name), tagged[name].data_type, role).alias(name) if name in tagged else F.col(name)
            for name in df.columns
        ]
    )


def mask_audit(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per tagged column, rows whose value is not the mask (NULL counts as unmasked); full scan."""
    cols = [c for c in spec.tagged("pii") if c.name in df.columns]
    agg = df.agg(
        *[
            F.count_if(~F.col(c.name).eqNullSafe(F.lit(mask_value(c.data_type)).cast(c.data_type))).alias(c.name)
            for c in cols
        ]
    )
    rows = F.array(
        *[F.struct(F.lit(c.name).alias("column_name"), F.col(c.name).cast("bigint").alias("unmasked_rows")) for c in cols]
    )
    out = agg.select(F.inline(rows))
    return out.withColumn("status", F.when(F.col("unmasked_rows") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


def read_tags(wh: Warehouse) -> DataFrame:
    """Table and column tags as stored with each tagged table, read back from the catalog."""
    rows = []
    for layer, name in TAGGED_TABLES:
        props = wh.properties(layer, name)
        for tag in TABLE_TAGS:
            if tag in props:
                rows.append((name, None, tag, props[tag]))
        for key, value in props.items():
            if key.startswith(COLUMN_TAG_PREFIX):
                column, tag = key[len(COLUMN_TAG_PREFIX):].rsplit(".", 1)
                rows.append((name, column, tag, value))
    return wh.spark.createDataFrame(rows, "table_name string, column_name string, tag_name string, tag_value string")


def read_comments(wh: Warehouse) -> DataFrame:
    """One row per object and column (plus the object itself) telling whether it has a comment."""
    rows = []
    for layer, name in COMMENTED_OBJECTS:
        table_comment, cols = wh.comments(layer, name)
        rows.append((name, None, bool(table_comment and table_comment.strip())))
        for col, comment in cols.items():
            rows.append((name, col.lower(), bool(comment and comment.strip())))
    return wh.spark.createDataFrame(rows, "object_name string, column_name string, has_comment boolean")


def masked_customers(wh: Warehouse, role: str) -> DataFrame:
    return apply_masks(wh.read("warehouse", "dim_customer"), T.DIM_CUSTOMER, role)

