"""Ranked lexical search that reads the documents once and keeps no index of them.

All terms of all search items form one automaton, which finds every term in a
text in a single pass.  Each term is guarded by a space on either side, so
only whole terms match.  From the counts follow the document frequencies and
the scores; each task keeps the best documents of every item, and the tasks'
short lists are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kerbside.llm.storage import save

# Items are searched in blocks of about this many characters, which bounds the automaton.
BLOCK_CHARACTERS = 1_000_000
CELLS = 1 << 21  # scores held at once: documents times items
_LAST = np.iinfo(np.int64).max
_FOUND = "term_count bigint, terms array<int>, counts array<int>"

# Letters, digits and all of non-ASCII belong to terms; A-Z count as a-z, and the rest separates.
_TERM_BYTES = bytes(
    b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256)
)


def spaced_terms(text: str | None) -> bytes:
    """The terms of a text in UTF-8, each between spaces."""
    return b" %s " % (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES)


class Items:
    """A block of search items: their distinct terms, and which items hold each."""

    def __init__(self, texts: list[str | None]):
        held = [Counter(spaced_terms(t).split()) for t in texts]
        self.count = len(texts)
        self.terms = sorted(set().union(*held))
        number = {t: i for i, t in enumerate(self.terms)}
        uses = sorted((number[t], item, n) for item, terms in enumerate(held) for t, n in terms.items())
        term, self.item, self.times = np.array(uses, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            machine.add_word(f" {term.decode('latin-1')} ", i)
        machine.make_automaton()
        return machine


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, Items]]:
    """The items in blocks of bounded size, with their ids."""
    ids, texts, size = [], [], 0
    for row in items.select(item_id, text).toLocalIterator():
        if size + len(row[1] or "") > BLOCK_CHARACTERS and ids:
            yield ids, Items(texts)
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
    if ids:
        yield ids, Items(texts)


def count_terms(docs: DataFrame, items: Items, text: str) -> DataFrame:
    """Add ``found``: how many terms a text has in all, and how often it holds which term of the items."""
    machine = docs.sparkSession.sparkContext.broadcast(items.automaton())

    @arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        total, sizes, terms, counts = [], [0], [], []
        for value in texts:
            raw = spaced_terms(value.as_py())
            total.append(len(raw.split()))
            held = Counter(map(itemgetter(1), machine.value.iter(raw.decode("latin-1")))) if len(machine.value) else {}
            terms.extend(held)
            counts.extend(held.values())
            sizes.append(len(terms))
        ends = pa.array(sizes, pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (terms, counts)]
        return pa.StructArray.from_arrays([pa.array(total, pa.int64()), *lists], ["term_count", "terms", "counts"])

    return docs.withColumn("found", found(F.col(text)))


class Scorer:
    """Scores documents from their term counts and keeps each item's best."""

    def __init__(self, items: Items, documents: int, terms: int, holding: dict[int, int], limit: int):
        self.items, self.documents, self.terms, self.limit = items, documents, terms, limit
        self.weight = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(items.terms))],
            np.int64,
        )

    def scores(self, total: list[int], size: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The score of each document (row) for each item (column)."""
        long_ = np.array([100 - 25 + 25 * n * self.documents // self.terms for n in total], np.int64)
        doc = np.repeat(np.arange(len(total)), size)
        value = self.weight[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * long_[doc]))
        first, uses = self.items.first[terms], np.diff(self.items.first)[terms]
        at = np.arange(uses.sum()) + np.repeat(first - np.cumsum(uses) + uses, uses)
        cell = np.repeat(doc, uses) * self.items.count + self.items.item[at]
        value = np.repeat(value, uses) * self.items.times[at]
        # Sums of doubles are exact up to 2**53, so both halves of each number are summed apart.
        cells = len(total) * self.items.count
        high, low = (np.bincount(cell, half, cells).astype(np.int64) for half in (value >> 20, value & ((1 << 20) - 1)))
        return ((high << 20) + low).reshape(len(total), self.items.count)

    def best(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of each item over all batches."""
        top = np.zeros((0, self.items.count), np.int64)
        ids = top
        step = max(1, CELLS // self.items.count)
        for batch in batches:
            for at in range(0, len(batch), step):
                doc_id, found = (c for c in batch.slice(at, step).columns)
                total, terms, counts = found.flatten()
                size = np.diff(terms.offsets.to_numpy())
                some = self.scores(total.to_pylist(), size, terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64))
                numbers = doc_id.fill_null(_LAST).to_numpy()
                top = np.concatenate([top, some])
                ids = np.concatenate([ids, np.broadcast_to(numbers[:, None], some.shape)])
                order = np.lexsort((ids, -top), axis=0)[: self.limit]
                top, ids = np.take_along_axis(top, order, 0), np.take_along_axis(ids, order, 0)
        row, item = np.nonzero(top)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids[row, item]), pa.array(top[row, item])], ["item", "doc_id", "score"])


def search(
    docs: DataFrame, items: DataFrame, limit: int = 20, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id"
) -> DataFrame:
    """The ``limit`` best documents of each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Every row of ``docs`` is a document of its own and every row of ``items`` a
    search of its own, repeated or not.  Ids of documents are integers; of
    equal scores the smaller id comes first, null last.  A null or empty text
    holds no term, and documents without a term of the item are left out.
    """
    spark, kind = docs.sparkSession, items.schema[item_id].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    for ids, block in item_blocks(items, item_id, text):
        counted = save(count_terms(texts, block, "text").select("doc_id", "found"), "terms")
        sums = counted.agg(F.count_if(F.col("found.term_count") > 0), F.sum("found.term_count")).first()
        if not sums[0]:
            return found
        # One row for each term of the block, which is bounded.
        holding = dict(counted.select(F.explode("found.terms").alias("term")).groupBy("term").count().collect())
        scorer = spark.sparkContext.broadcast(Scorer(block, sums[0], sums[1], holding, limit))
        best = counted.mapInArrow(lambda b, s=scorer: s.value.best(b), "item bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        names = spark.createDataFrame(list(enumerate(ids)), f"item bigint, item_id {kind}")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
        found = found.union(
            ranked.join(F.broadcast(names), "item")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(int(_LAST))).alias("doc_id"), "score")
        )
    return found


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return search(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
