"""Readers for raw source files: Parquet datasets, strict CSV and JSON array exports.

Every reader applies a declared schema; nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from kerbside.spec import TableSpec


def read_raw_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """One DataFrame per raw table stored as ``<folder>/<name>.parquet``."""
    base = folder.rstrip("/")
    return {n: spark.read.parquet(f"{base}/{n}.parquet") for n in names}


def csv_schema(spec: TableSpec, json_columns: Iterable[str] = ()) -> StructType:
    """The CSV read schema of a raw table; JSON columns are read as text first."""
    json_columns = set(json_columns)
    fields = []
    for f in spec.schema.fields:
        t = StringType() if f.name in json_columns or isinstance(f.dataType, VariantType) else f.dataType
        fields.append(StructField(f.name, t, True))
    return StructType(fields)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    spec: TableSpec,
    json_columns: Iterable[str] = (),
    multiline: bool = True,
    glob: str | None = None,
    malformed: str | None = None,
) -> DataFrame:
    """Strict CSV read: one header line, optional double quotes, empty fields as NULL.

    ``FAILFAST`` aborts the read on a malformed row.  Spark only parses the
    columns a query uses, so callers that must reject a bad file should
    consume every column (writing the table does).  ``json_columns`` are
    parsed into VARIANT; text that is not JSON becomes NULL.
    ``multiline`` allows quoted newlines but makes each file one split, so
    large inputs should arrive as many files.  ``glob`` keeps only files
    whose names match it.  With ``malformed`` a bad row does not end the read:
    its text goes to a column of that name, which is NULL for good rows.
    """
    json_columns = list(json_columns)
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    schema, mode = csv_schema(spec, json_columns), "FAILFAST"
    if malformed:
        schema, mode = StructType([*schema.fields, StructField(malformed, StringType())]), "PERMISSIVE"
        reader = reader.option("columnNameOfCorruptRecord", malformed)
    df = (
        reader.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("mode", mode)
        .option("enforceSchema", True)
        .csv(paths)
    )
    if json_columns:
        df = df.withColumns({c: F.try_parse_json(F.col(c)) for c in json_columns})
    return df


def read_json_array(spark: SparkSession, paths: str | list[str], schema: StructType) -> DataFrame:
    """Read JSON files whose top level is one array: one row per element.

    Compressed files are decompressed by extension.  Decoding is explicit
    UTF-8, so an invalid byte becomes U+FFFD in its value instead of
    spoiling the whole file.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .json(paths)
    )
