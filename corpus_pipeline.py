"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote, so a run that stops can go on
from the last finished stage.  All stages but the last return the columns of
the documents they were given.  A stage's result must be written before the
next stage starts, which deletes the intermediate tables behind it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import line_dedup, near_duplicates, packing, quality_rules, secret_scan
from kerbside.llm.storage import delete_written, new_folder, save, written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
BATCH_TEXTS = 1024  # texts handed to Python at a time
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_left_over = (0, 0)  # the last stage's intermediate tables, as a range of ``written``


def limit_batches(spark: SparkSession) -> None:
    """Let Spark hand at most ``BATCH_TEXTS`` rows at a time to Python; a lower limit of the session stays.

    Every running task holds a batch of whole texts several times, in the JVM and in its Python worker.
    """
    now = int(spark.conf.get(_BATCH_SETTING))
    if not 0 < now <= BATCH_TEXTS:
        spark.conf.set(_BATCH_SETTING, BATCH_TEXTS)


def clearing(stage: Stage) -> Stage:
    """``stage``, but it first deletes the intermediate tables of the stage before it.

    It also limits the session's batches, as its result is computed only after it returns.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        global _left_over
        limit_batches(spark)
        delete_written(spark, *_left_over)
        first = len(written)
        result = stage(spark, docs, sf_dir)
        _left_over = first, len(written)
        return result

    return run_stage


@clearing
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rules = quality_rules.fit_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.judge(docs, rules, into="_rules").where("_rules.kept").select(docs.columns)


@clearing
def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line of the corpus."""
    return line_dedup.remove_repeated_lines(docs)


@clearing
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate rows keep the one with the smallest id.

    Ids may repeat or be null, so rows are grouped by a number of their own.
    """
    rows = save(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), percent=80)
    members = save(
        groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row"), "group-members"
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))["_row"]
    kept = members.groupBy("component_id").agg(first.alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    dropped = members.join(kept, "component_id").where("_row != kept").select("_row")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


@clearing
def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts with a placeholder."""
    return secret_scan.redact(docs)


@clearing
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in a training sequence."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenize_pieces(docs.select("doc_id", "text"), vocabulary), ["doc_id", "piece"])


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored before the next stage reads it."""
    docs, batch = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.conf.get(_BATCH_SETTING)
    try:
        for name, stage in STAGES:
            folder, result = new_folder(spark, name.replace(" ", "-")), stage(spark, docs, sf_dir)
            result.write.parquet(folder)
            docs = spark.read.schema(result.schema).parquet(folder)
    finally:
        spark.conf.set(_BATCH_SETTING, batch)
    return docs
