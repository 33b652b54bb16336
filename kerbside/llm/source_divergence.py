"""How far the sources of one language differ in their words.

Word counts are kept by term: each term lists the sources that use it.  A
source's row of differences grows by scattering its terms through these lists
into one sum per other source, so pairs of entries are never written out.
Sources that lack a term still have its baseline probability; the sums assume
it everywhere first and are corrected where two lists hold the same term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.storage import save

LEAST_DOCUMENTS = 10  # that hold a kept term
SCALE = 1_000_000_000  # of probabilities
HELD_TERMS = 1_000_000  # counted in a task before they are passed on
HELD_SUMS = 4_000_000

# Letters and all of non-ASCII belong to terms; A-Z count as a-z, and the rest separates.
_LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed within a task."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in counts.items():
            n = len(uses)
            columns = [[lang] * n, [source] * n, list(uses), list(uses.values()), [docs[t] for t in uses]]
            kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "source", "term", "uses", "docs"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            terms = text.encode("utf-8", "surrogatepass").translate(_LETTERS).split()
            uses, docs = counts[lang, source]
            uses.update(terms)
            docs.update(set(terms))
        if sum(len(uses) for uses, _ in counts.values()) > HELD_TERMS:
            yield from passed_on()
    yield from passed_on()


def term_index(docs: DataFrame) -> DataFrame:
    """For each language its terms of at least ten documents, with their uses by source.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls.
    """
    counted = docs.select("lang", "source", "text").mapInArrow(_count, "lang string, source string, term binary, uses bigint, docs bigint")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    # A term has one entry for each source at most.
    return (
        by_source.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "uses")).alias("sources"))
        .where(F.col("docs") >= LEAST_DOCUMENTS)
        .select("lang", F.col("term").cast("string").alias("term"), "sources")
    )


def _probability(uses: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (uses + 2) / total), in three steps of a thousand so that nothing overflows."""
    out, rest = np.zeros(len(uses), np.int64), uses + 2
    whole, rest = np.divmod(rest, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return 1 + whole * SCALE + out


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


@dataclass
class Language:
    """The sources of one language and the totals that their probabilities divide by."""

    sources: list[str]
    totals: np.ndarray

    def __post_init__(self):
        self.number = {s: i for i, s in enumerate(self.sources)}
        self.baseline = _probability(np.zeros(len(self.sources), np.int64), self.totals)


def _accumulate(languages: dict[str, Language], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each source's sums against every other one, over the terms of a task.

    ``alone`` sums a source's terms against the other's baseline, ``shared``
    corrects this for terms that both have.
    """
    rows: dict[tuple[str, int], np.ndarray] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, one), sums in rows.items():
            names, n = languages[lang].sources, sums.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n), pa.array([names[one]] * n), pa.array(names), *map(pa.array, sums)],
                ["lang", "source", "item", "alone", "shared"],
            )
        rows.clear()

    for batch in batches:
        lang_of, lists = np.array(batch.column(0).to_pylist(), object), batch.column(1)
        for lang in dict.fromkeys(lang_of):
            about = languages[lang]
            some = lists.filter(pa.array(lang_of == lang))
            size = some.value_lengths().to_numpy()
            names, uses = some.flatten().flatten()
            source = np.fromiter(map(about.number.__getitem__, names.to_pylist()), np.int64, len(names))
            p, term = _probability(uses.to_numpy(), about.totals[source]), np.repeat(np.arange(len(size)), size)
            start = np.cumsum(size) - size
            # What an entry adds besides its distance to a baseline, for sources that use the term too.
            order = np.argsort(source, kind="stable")
            for one, mine in zip(*_groups(source[order], order), strict=True):
                if (lang, one) not in rows:
                    rows[lang, one] = np.zeros((2, len(about.sources)), np.int64)
                sums, base = rows[lang, one], about.baseline
                values, times = np.unique(p[mine], return_counts=True)
                for value, n in zip(values, times, strict=True):
                    sums[0] += n * _distance(value, base)
                length = size[term[mine]]
                peers = np.arange(length.sum()) + np.repeat(start[term[mine]] - np.cumsum(length) + length, length)
                own, other, to = np.repeat(p[mine], length), p[peers], source[peers]
                np.add.at(
                    sums[1], to,
                    _distance(own, other) - _distance(own, base[to]) - _distance(base[one], other) + _distance(base[one], base[to]),
                )
        if sum(r.size for r in rows.values()) > HELD_SUMS:
            yield from passed_on()
    yield from passed_on()


def _groups(keys: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """The distinct sorted ``keys`` and the values of each."""
    found, first = np.unique(keys, return_index=True)
    return found.tolist(), np.split(values, first[1:])


def _probability_of(uses: str, total: str) -> Column:
    return 1 + F.expr(f"cast({uses} + 2 AS decimal(20, 0)) * {SCALE} div {total}")


def _distance_of(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def divergence(docs: DataFrame, terms: int = 10) -> DataFrame:
    """Each source against all others of its language, and the ``terms`` it overuses most.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls count as empty.  Part
    ``pair`` ranks the other sources by distance, part ``term`` the terms that
    a source uses more than its language does.  All numbers are whole and
    exact.  A source without terms has baseline probabilities; where a language
    keeps no term, distances are 0.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    clean = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    index = save(term_index(clean), "term-index")
    entries = index.select("lang", "term", F.expr("aggregate(sources, 0L, (n, s) -> n + s.uses)").alias("lang_uses"), F.inline("sources"))
    held = entries.groupBy("lang", "source").agg(F.sum("uses").alias("total"), F.count("uses").alias("terms"))
    kept = index.groupBy("lang").agg(F.count("term").alias("kept"))
    groups = save(
        clean.select("lang", "source").distinct().join(held, ["lang", "source"], "left").join(kept, "lang", "left")
        .select("lang", "source", F.expr("ifnull(total, 0) + 2 * kept").alias("total"), F.expr("ifnull(terms, 0)").alias("terms"), "kept"),
        "sources",
    )
    # The result holds all pairs of sources of a language, so their list is short.
    languages = {
        lang: Language(rows["source"].tolist(), rows["total"].to_numpy(np.int64))
        for lang, rows in groups.where("kept > 0").toPandas().groupby("lang")
    }
    shared = spark.sparkContext.broadcast(languages)
    sums = index.select("lang", "sources").mapInArrow(
        lambda b: _accumulate(shared.value, b), "lang string, source string, item string, alone bigint, shared bigint"
    )
    value = (
        sums.select("lang", "source", "item", F.expr("alone + shared AS value"))
        .union(sums.select("lang", "item", "source", "alone"))
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    one = groups.withColumn("p", F.expr(f"1 + 2 * {SCALE} div total"))
    other = one.select("lang", F.col("source").alias("item"), F.col("p").alias("q"), F.col("terms").alias("item_terms"))
    pairs = (
        one.join(F.broadcast(other), "lang").where("source != item").join(value, ["lang", "source", "item"], "left")
        .withColumn("value", F.coalesce(F.col("value") + (F.col("kept") - F.col("terms") - F.col("item_terms")) * _distance_of("p", "q"), F.lit(0)))
    )
    totals = groups.withColumn("lang_total", F.expr("sum(total - 2 * kept) OVER (PARTITION BY lang) + 2 * kept"))
    overused = (
        entries.join(F.broadcast(totals.select("lang", "source", "total", "lang_total")), ["lang", "source"])
        .withColumns({"p": _probability_of("uses", "total"), "q": _probability_of("lang_uses", "lang_total")})
        .where("p > q").select("lang", "source", F.col("term").alias("item"), _distance_of("p", "q").alias("value"))
    )
    return _ranked(pairs, "pair").union(_ranked(overused, "term").where(F.col("rank") <= terms))


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of the documents differ in their words, language by language."""
    return divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
