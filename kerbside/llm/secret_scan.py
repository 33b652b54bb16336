"""Secret scanning with a ledger of content-addressed texts.

Every version of every text is addressed by the SHA-256 of its content.  The
ledger remembers which rules have seen which content, so a scan reads only
content and rule versions that are new, however many paths or versions hold
the same text.  Findings are then joined back to every path.

All work is DataFrame expressions.  Positions come from the text pieces
between matches, so a text with many secrets is still read in linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.storage import save

PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when ``group`` has at least ``shortest`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    shortest: int

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    Rule(
        "assign", 1,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, shortest=6,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", group=0, shortest=20),
    Rule("hex", 1, r"[0-9a-f]{24,}", group=0, shortest=24),
)


def address(text: str) -> Column:
    """The content address of a text; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _matches(rule: Rule, order: int, seen: Column) -> Column:
    """The rule's matches in ``_text``, each with the length of the text since the one before."""
    text, pattern = F.col("_text"), F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    rows = F.transform(
        found,
        lambda m, i: F.struct(
            F.lit(order).alias("rule"), i.alias("at"), F.length(m["before"]).alias("gap"),
            F.length(m["whole"]).alias("size"), (F.length(m["value"]) >= rule.shortest).alias("counts"),
        ),
    )
    return F.when(~F.coalesce(F.array_contains(seen, rule.key), F.lit(False)) & text.rlike(rule.pattern), rows)


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan ``blobs(blob_id, _text, seen)`` with the rules not yet in ``seen``.

    Returns one row per blob: ``blob_id``, ``spans`` (``start``, ``stop`` and
    the rule's place in ``rules``, ordered) and ``rules``, the keys it has now been scanned with.
    """
    hits = F.flatten(F.filter(F.array(*(_matches(r, i, F.col("seen")) for i, r in enumerate(rules))), lambda h: h.isNotNull()))
    rows = blobs.select("blob_id", F.explode_outer(hits).alias("m")).select("blob_id", "m.*")
    before = Window.partitionBy("blob_id", "rule").orderBy("at")
    stop = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(before)
    span = F.struct((F.col("stop") - F.col("size")).cast("long").alias("start"), F.col("stop").cast("long").alias("stop"), "rule")
    return (
        rows.withColumn("stop", stop)
        .groupBy("blob_id").agg(F.array_sort(F.collect_list(F.when(F.col("counts"), span))).alias("spans"))
        .withColumn("rules", F.array(*(F.lit(r.key) for r in rules)))
    )


def scan_texts(texts: DataFrame, text: str, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every distinct text, one row per ``blob_id`` that has any.

    ``ledger`` names a folder kept between runs: content that its rules have
    seen is not scanned again, and what is scanned now is added.  Without it a
    new ledger is made for this run.
    """
    spark = texts.sparkSession
    blobs = (
        texts.select(address(text).alias("blob_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .groupBy("blob_id").agg(F.first("_text").alias("_text"))
    )
    keys = [r.key for r in rules]
    if ledger is None:
        fresh = save(scan_blobs(blobs.withColumn("seen", F.array().cast("array<string>")), rules), "secret-ledger")
        return fresh.where(F.size("spans") > 0).select("blob_id", _named("spans", rules))
    schema = "blob_id binary, spans array<struct<start: bigint, stop: bigint, kind: string, rule: string>>, rules array<string>"
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)
    known = spark.read.schema(schema).parquet(ledger)
    seen = known.groupBy("blob_id").agg(F.flatten(F.collect_list("rules")).alias("seen"))
    unseen = blobs.join(seen, "blob_id", "left").where(
        F.col("seen").isNull() | (F.size(F.array_except(F.array(*map(F.lit, keys)), "seen")) > 0)
    )
    scanned = save(scan_blobs(unseen, rules), "secret-scan")
    stored = F.transform("spans", lambda s: F.struct(
        s["start"], s["stop"], _pick(s["rule"], [r.kind for r in rules]).alias("kind"), _pick(s["rule"], keys).alias("rule")
    ))
    scanned.select("blob_id", stored.alias("spans"), "rules").write.mode("append").parquet(ledger)
    order = F.array(*map(F.lit, keys))
    current = F.filter(F.flatten(F.collect_list("spans")), lambda s: F.array_contains(order, s["rule"]))
    ranked = F.array_sort(F.transform(current, lambda s: F.struct(s["start"], s["stop"], (F.array_position(order, s["rule"]) - 1).cast("int").alias("rule"))))
    return (
        spark.read.schema(schema).parquet(ledger).where(F.size("spans") > 0)
        .groupBy("blob_id").agg(ranked.alias("spans")).where(F.size("spans") > 0)
        .select("blob_id", _named("spans", rules))
    )


def _pick(index: Column, values: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), index + 1)


def _named(spans: str, rules: tuple[Rule, ...]) -> Column:
    """Spans as ``start``, ``stop``, ``kind``, ordered by start and then by the order of the rules."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rule"], s["stop"])))
    kinds = [r.kind for r in rules]
    return F.transform(ordered, lambda s: F.struct(s["start"], s["stop"], _pick(s["rule"], kinds).alias("kind"))).alias(spans)


def find_secrets(docs: DataFrame, text: str = "text", ledger: str | None = None, into: str = "secrets") -> DataFrame:
    """Add the array ``into`` of ``start``, ``stop`` (exclusive) and ``kind`` to every row.

    Every row stays with its columns.  Offsets are code points.  Rows whose
    text is null, empty or free of secrets get an empty array.
    """
    found = scan_texts(docs, text, ledger).select(F.col("blob_id").alias("_blob"), F.col("spans").alias("_spans"))
    none = F.array().cast("array<struct<start: bigint, stop: bigint, kind: string>>")
    return (
        docs.withColumn("_address", address(text))
        .join(found, F.col("_address") == F.col("_blob"), "left")
        .withColumn(into, F.coalesce("_spans", none)).drop("_address", "_blob", "_spans")
    )


def redact(docs: DataFrame, text: str = "text", ledger: str | None = None) -> DataFrame:
    """Replace every secret in ``text`` with a placeholder; all rows and other columns stay.

    Overlapping secrets are replaced once.  Only texts that match some rule's
    pattern take part in the join with the findings.
    """
    found = scan_texts(docs, text, ledger).select("blob_id", F.explode("spans").alias("s")).select("blob_id", "s.*")
    earlier = Window.partitionBy("blob_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    kept = found.withColumn("from", F.coalesce(F.max("stop").over(earlier), F.lit(0)))
    parts = kept.groupBy(F.col("blob_id").alias("_blob")).agg(
        F.array_sort(F.collect_list(F.when(F.col("start") >= F.col("from"), F.struct("from", "start")))).alias("_parts"),
        F.max("stop").alias("_tail"),
    )
    matches = F.lit(False)
    for rule in RULES:
        matches = matches | F.coalesce(F.col(text).rlike(rule.pattern), F.lit(False))
    whole = F.col(text)
    pieces = F.transform("_parts", lambda p: F.substring(whole, (p["from"] + 1).cast("int"), (p["start"] - p["from"]).cast("int")))
    rest = F.substring(whole, (F.col("_tail") + 1).cast("int"), F.length(whole))
    redacted = F.when(F.col("_blob").isNull(), whole).otherwise(F.concat_ws(PLACEHOLDER, pieces, F.array(rest)))
    suspects = docs.where(matches).withColumn("_address", address(text)).join(parts, F.col("_address") == F.col("_blob"), "left")
    return docs.where(~matches).unionByName(suspects.withColumn(text, redacted).select(docs.columns))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans and their digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"),
    )
