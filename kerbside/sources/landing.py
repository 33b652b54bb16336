"""Ingest a landing folder of source CSV files into the raw tables.

Files are routed to tables by file-name pattern and read with each table's
declared schema; nothing is inferred.

:func:`ingest_landing` loads a whole delivery at once; a malformed row aborts
the load of its table.  :func:`load_new_files` serves a folder that keeps
filling: a stored record tells which files are loaded, so each run takes only
the others.  All new files of a table are parsed and written in one pass, each
into a partition of its own, and only the partitions of good files become part
of the table.  So a malformed row keeps its whole file out, and no other.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kerbside import tables as T
from kerbside.sources.catalog import Warehouse
from kerbside.sources.files import read_csv
from kerbside.spec import Column, TableSpec


@dataclass(frozen=True)
class Route:
    """Files whose names match ``pattern`` (a glob) load into ``spec``.

    ``multiline`` allows line breaks inside quotes, at the price of reading each file in one task.
    """

    pattern: str
    spec: TableSpec
    json_columns: tuple[str, ...] = ()
    multiline: bool = False


def with_variant(spec: TableSpec, cols: tuple[str, ...]) -> TableSpec:
    """The spec with JSON text columns declared as VARIANT."""
    return TableSpec(
        spec.name,
        tuple(Column(c.name, "variant", c.comment, c.tags) if c.name in cols else c for c in spec.columns),
        spec.comment,
        spec.tags,
    )


# The nine source files of a daily delivery.  ``truck.csv`` is matched
# exactly so that the reviews file, whose name also starts with "truck",
# is not routed to the truck table.
DEFAULT_ROUTES: Mapping[str, Route] = {
    "country": Route("country*.csv", T.RAW_COUNTRY),
    "franchise": Route("franchise*.csv", T.RAW_FRANCHISE),
    "locations": Route("location*.csv", T.RAW_LOCATION),
    "menu": Route("menu*.csv", with_variant(T.RAW_MENU, ("menu_item_health_metrics_obj",)), ("menu_item_health_metrics_obj",)),
    "truck": Route("truck.csv", T.RAW_TRUCK),
    "truck_reviews": Route("truck_reviews*.csv", T.RAW_TRUCK_REVIEWS, multiline=True),
    "customer_loyalty": Route("customer_loyalty*.csv", T.RAW_CUSTOMER_LOYALTY),
    "order_header": Route("order_header*.csv", T.RAW_ORDER_HEADER),
    "order_detail": Route("order_detail*.csv", T.RAW_ORDER_DETAIL),
}


def read_route(wh: Warehouse, folder: str, route: Route) -> DataFrame:
    return read_csv(wh.spark, folder, route.spec, route.json_columns, route.multiline, glob=route.pattern)


def ingest_landing(
    wh: Warehouse, folder: str, batch: str, routes: Mapping[str, Route] = DEFAULT_ROUTES
) -> DataFrame:
    """Load every routed table from ``folder`` as raw load batch ``batch``; rows loaded per table."""
    loaded = []
    for name, route in routes.items():
        rows = wh.append("raw", route.spec, read_route(wh, folder, route), batch)
        loaded.append((name, rows if rows is not None else 0))
    return wh.spark.createDataFrame(loaded, "table_name string, rows_loaded bigint")


def new_files(wh: Warehouse, folder: str, pattern: str) -> dict[str, str]:
    """Name and path of the files in ``folder`` that match and are not recorded as loaded."""
    # Only names are listed: Spark does not open files whose content no query asks for.
    files = wh.spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    named = files.select("_metadata.file_name", "path")
    if wh.exists("raw", T.LANDING_FILES.name):
        loaded = wh.read("raw", T.LANDING_FILES.name).where("status = 'loaded'")
        named = named.join(loaded.select("file_name"), "file_name", "left_anti")
    return dict(map(tuple, named.orderBy("file_name").collect()))


def _load_files(wh: Warehouse, route: Route, paths: list[str]) -> list[Row]:
    """Add the good ones of ``paths`` to their raw table; one row per file that held any row."""
    rows = read_csv(wh.spark, paths, route.spec, route.json_columns, route.multiline, malformed="_malformed")
    name, changed = F.col("_metadata.file_name"), F.col("_metadata.file_modification_time")
    # A batch name holds the file's name without special characters, and a mark of this very file.
    mark = F.hex(F.crc32(F.concat(name, changed.cast("string")).cast("binary")))
    batch = F.concat(F.regexp_replace(name, "[^A-Za-z0-9_.-]", "_"), F.lit("-"), mark)
    tagged = rows.select("*", F.struct(name.alias("file_name"), batch.alias("batch")).alias("_file"))
    parsed = tagged.select(*route.spec.names, "_malformed", F.col("_file.file_name").alias("_file_name"), F.col("_file.batch").alias("_from"))
    path = wh.write_batches("raw", route.spec.name, parsed, "_from")
    written = wh.spark.read.schema("_malformed string, _file_name string, _from string").parquet(path)
    files = written.groupBy(F.col("_file_name").alias("file_name"), F.col("_from").alias("batch")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count("_malformed").alias("malformed_rows")
    )
    found = files.collect()  # one row per new file
    wh.add_batches("raw", route.spec.name, path, [r["batch"] for r in found if not r["malformed_rows"]])
    return found


def load_new_files(
    wh: Warehouse, folder: str, as_of: dt.datetime, routes: Mapping[str, Route] = DEFAULT_ROUTES
) -> DataFrame:
    """Load the files of ``folder`` that no earlier run has loaded; rows loaded per table.

    The table ``landing_files`` records every file tried, rejected ones with
    their number of malformed rows.  A rejected file is tried again by the next
    run, so a corrected one may arrive under the same name.  Rows keep the file
    they came from in the raw table's batch column.  A run that stops midway
    loads nothing twice when it is repeated.
    """
    loaded, record = [], []
    for table, route in routes.items():
        wh.create_batched("raw", route.spec)
        files, total = new_files(wh, folder, route.pattern), 0
        held = {r["file_name"]: r for r in _load_files(wh, route, list(files.values()))} if files else {}
        for name in files:
            rows, bad = (held[name]["row_count"], held[name]["malformed_rows"]) if name in held else (0, 0)
            record.append((name, table, "rejected" if bad else "loaded", 0 if bad else rows, bad, as_of))
            total += 0 if bad else rows
        loaded.append((table, total))
    if record:
        tried = T.LANDING_FILES.conform(wh.spark.createDataFrame(record, T.LANDING_FILES.schema))
        wh.append("raw", T.LANDING_FILES, tried, f"{as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")
    return wh.spark.createDataFrame(loaded, "table_name string, rows_loaded bigint")


def load_strict(wh: Warehouse, path: str, spec: TableSpec) -> int | None:
    """Replace a raw table with a CSV file or a folder of them; None when any is malformed.

    Each file is read by one task, so a large table should come in many.
    Every file is parsed whole (the write consumes every column), so a bad
    value anywhere fails the load and the previous table stays unchanged.
    """
    try:
        return wh.write("raw", spec, read_csv(wh.spark, path, spec))
    except Exception as err:
        # The condition of a FAILFAST parse failure, as Spark prints it before the message.
        if "[MALFORMED_RECORD_IN_PARSING" in str(err):
            return None
        raise
