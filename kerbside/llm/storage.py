"""Intermediate tables in shared storage, and bounded samples of labelled rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.catalog import shared_root


# Folders that this process has written intermediate tables to, in order.
written: list[str] = []


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder under the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{shared_root(spark)}/kerbside-llm/{name}-{uuid.uuid4().hex[:12]}"


def delete_written(spark: SparkSession, start: int, stop: int) -> None:
    """Delete the tables ``written[start:stop]``; whatever was computed from them must be stored by now."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    for folder in written[start:stop]:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(hadoop).delete(path, True)


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and return it as read back.

    The result no longer depends on the plan or the executors that made it,
    so losing an executor later costs no recomputation.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def learns(doc_id: str = "doc_id"):
    """Whether a row may be learned from; the others are held out for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 != 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int, all_rows: bool = False) -> DataFrame:
    """At most ``limit`` texts with a 0 or 1 ``label``, as columns ``text`` and ``label``.

    The rows with the smallest hash of their id are taken, so the choice does
    not depend on partitioning.  Held-out rows are left out unless ``all_rows``.
    The ids are few by construction and are broadcast to one scan of ``docs``.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if not all_rows:
        usable = usable.where(learns())
    chosen = (
        usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
