"""Removal of repeated lines by an exact set-similarity join.

A line is the set of its five-word shingles; a shorter line is one shingle of all
its words.  Shingles are put in one global order, rare ones first.  Two lines that
share enough of their shingles must then share one within a short prefix of each,
so only prefixes are joined.  Lengths and the places of the shared shingle rule
out most pairs that meet; the rest are confirmed on their full sets.  One earlier
match is enough to cut a line, so each line is compared with its nearest candidate
first and with the others only if that fails.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from kerbside.llm.near_duplicates import SHINGLE_WORDS, confirm_pairs, may_hold, membership
from kerbside.llm.storage import save
from kerbside.llm.words import hash_words, mix, windows

COUNTERS = 1 << 18
RUN_LINES = 1 << 20  # lines whose shingles are sorted at a time
_POSTING = np.dtype([("token", "u8"), ("line", "i8"), ("size", "u4"), ("place", "u4")])
_PLACED = np.dtype([*_POSTING.descr, ("bits", "u8", 4), ("doc", "i8"), ("document", "i8"), ("at", "i4"), ("open", "?")])


def _shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All shingles of all lines, the line each belongs to, and the number of lines of each text.

    A line with fewer words than a shingle is one shingle; a blank line has none.
    """
    lines = [(t or "").split("\n") for t in texts]
    words, bounds = hash_words([line for some in lines for line in some], fold_case=True)
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(count)), count)
    shingles, starts, found = np.zeros(len(words), np.uint64), np.zeros(len(words), bool), windows(words, SHINGLE_WORDS)
    shingles[: len(found)], starts[: len(found)] = found, owner[: len(found)] == owner[SHINGLE_WORDS - 1 :]
    for width in range(1, SHINGLE_WORDS):
        first = bounds[:-1][count == width]
        shingles[first] = windows(words[(first[:, None] + np.arange(width)).ravel()], width)[::width]
        starts[first] = True
    return shingles[starts], owner[starts], np.array([len(some) for some in lines])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 512):
            yield batch.slice(at, 512)


def _rarity(docs: DataFrame) -> np.ndarray:
    """For each of a fixed number of hash buckets, how often its shingles occur in all texts, on a log scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in _texts(batches):
            found, _, _ = _shingles(batch.column(0).to_pylist())
            total += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        parts = total.reshape(64, -1)
        yield pa.record_batch([pa.array(np.arange(64)), pa.array([p.tobytes() for p in parts])], ["part", "counts"])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in table["counts"])
        return pa.table({"part": [key[0].as_py()], "counts": [total.tobytes()]})

    schema = "part long, counts binary"
    summed = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).toPandas()
    counts = np.zeros((64, COUNTERS // 64), np.int64)
    for part, c in zip(summed["part"], summed["counts"], strict=True):
        counts[part] = np.frombuffer(c, np.int64)
    return (8 * np.log2(counts.ravel() + 1)).astype(np.uint64)


def _order(shingles: np.ndarray, owner: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The order by line, rank and shingle; ``owner`` must be ascending.

    Line, rank and the upper half of the shingle fit into one number, which sorts
    much faster than three keys; so many lines at a time can be told apart.
    """
    out = [np.zeros(0, np.int64)]
    cuts = np.searchsorted(owner, np.arange(0, (owner[-1] if len(owner) else 0) + RUN_LINES + 1, RUN_LINES))
    for a, b in zip(cuts, cuts[1:], strict=False):
        line = (owner[a:b] % RUN_LINES).astype(np.uint64)
        key = line << np.uint64(44) | rank[a:b] << np.uint64(36) | shingles[a:b] >> np.uint64(28)
        order = np.argsort(key)
        sorted_key, sorted_shingles = key[order], shingles[a:b][order]
        if ((sorted_key[1:] == sorted_key[:-1]) & (sorted_shingles[1:] != sorted_shingles[:-1])).any():
            order = np.lexsort((shingles[a:b], key))
        out.append(a + order)
    return np.concatenate(out)


def _line_sets(shingles: np.ndarray, owner: np.ndarray, rarity: np.ndarray, lines: int) -> tuple[np.ndarray, ...]:
    """Distinct shingles line by line, rare ones first, with their line, the bounds of lines and a print of each set."""
    order = _order(shingles, owner, rarity[(shingles % np.uint64(COUNTERS)).astype(np.int64)])
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[new], owner[new]
    bounds = np.searchsorted(owner, np.arange(lines + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    return shingles, owner, bounds, (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def _index(rarity, percent: int, slots: int):
    """Rows for each text (the prints of its lines) and, for each slot, the prefixes of its new lines."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["document", "prints", "slot", "postings"]
        for batch in _texts(batches):
            found, owner, count = _shingles(batch.column(1).to_pylist())
            shingles, owner, bounds, prints = _line_sets(found, owner, rarity.value, int(count.sum()))
            stops = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
            yield pa.record_batch([
                batch.column(0), pa.ListArray.from_arrays(pa.array(stops), pa.array(prints)),
                pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.binary()),
            ], names)
            size = np.diff(bounds)
            first = np.zeros(len(prints), bool)
            first[np.unique(prints, return_index=True)[1]] = True
            place = np.arange(len(shingles)) - bounds[owner]
            prefix = size - (percent * size + 99) // 100 + 1
            others = 100 * size >= percent * (size + 1)  # shorter lines match only equal ones, which have the same print
            use = (first & others)[owner] & (place < prefix[owner])
            rows = np.zeros(np.count_nonzero(use), _POSTING)
            rows["token"], rows["line"], rows["size"], rows["place"] = shingles[use], prints[owner[use]], size[owner[use]], place[use]
            yield pa.record_batch([
                pa.nulls(slots, pa.int64()), pa.nulls(slots, pa.list_(pa.int64())),
                pa.array(np.arange(slots, dtype=np.int32)), _by_slot(rows, slots),
            ], names)

    return index


def _by_slot(rows: np.ndarray, slots: int) -> pa.Array:
    """The rows of each slot as bytes; all rows of a token are in the same slot."""
    slot = (rows["token"] >> np.uint64(20)) % np.uint64(slots)
    order = np.argsort(slot)
    rows, cuts = rows[order], np.searchsorted(slot[order], np.arange(slots + 1, dtype=np.uint64))
    return pa.array([rows[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())


def _may_match(rows: np.ndarray, at: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether the shingles from the shared one on could still be enough; all before it differ."""
    size, left = rows["size"].astype(np.int64), (rows["size"] - rows["place"]).astype(np.int64)
    return (100 + percent) * np.minimum(left[at], left[other]) >= percent * (size[at] + size[other])


def _meetings(rows: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``rows`` (ordered by token and size) of lines that meet and may match, each pair once."""
    token, size, at, step = rows["token"], rows["size"].astype(np.int64), np.arange(len(rows)), 1
    while len(at):
        at = at[at + step < len(rows)]
        at = at[(token[at] == token[at + step]) & (100 * size[at] >= percent * size[at + step])]  # longer ones follow
        fits = at[_may_match(rows, at, at + step, percent)]
        yield fits, fits + step
        step += 1


def _partnered(percent: int):
    """Lines that share a prefix shingle with a line that they may match."""

    def partnered(key: tuple, table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["postings"].to_pylist()), _POSTING)
        order = np.argsort(rows["token"])
        token, shared = rows["token"][order], np.zeros(len(rows), bool)
        shared[1:] = token[1:] == token[:-1]
        shared[:-1] |= shared[1:]
        rows = rows[order[shared]]  # most shingles occur once
        rows = rows[np.lexsort((rows["line"], rows["size"], rows["token"]))]
        new = np.ones(len(rows), bool)
        new[1:] = (rows["token"][1:] != rows["token"][:-1]) | (rows["line"][1:] != rows["line"][:-1])
        rows = rows[new]
        found = np.zeros(len(rows), bool)
        for at, other in _meetings(rows, percent):
            found[at] = found[other] = True
        return pa.table({"id": np.unique(rows["line"][found])})

    return partnered


def _sets_of(docs: DataFrame, lines: DataFrame, rarity) -> DataFrame:
    """``id`` and ``shingles``, rare ones first, of the lines whose print is in ``lines.id``."""
    bits = docs.sparkSession.sparkContext.broadcast(membership(lines, F.col("id")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _texts(batches):
            found, owner, count = _shingles(batch.column(0).to_pylist())
            shingles, _, bounds, prints = _line_sets(found, owner, rarity.value, int(count.sum()))
            some = np.unique(prints, return_index=True)[1]
            some = some[may_hold(bits.value, prints[some])]
            yield pa.record_batch([pa.array(prints[some]), pa.array([shingles[bounds[i] : bounds[i + 1]].tobytes() for i in some], pa.binary())], ["id", "shingles"])

    return docs.select("text").mapInArrow(sets, "id long, shingles binary").dropDuplicates(["id"]).join(lines, "id", "left_semi")


def _parities(shingles: np.ndarray) -> np.ndarray:
    """256 bits: whether an odd number of shingles falls in each bucket.

    A shingle that only one of two sets holds changes one bit, so two sets
    differ in at least as many shingles as their bits do.
    """
    return np.packbits(np.bincount((shingles & np.uint64(255)).astype(np.int64), minlength=256) & 1).view(np.uint64)


def _earlier_lines(lines: DataFrame, percent: int, slots: int, nearest: bool) -> DataFrame:
    """Pairs of an ``open`` line ``b`` and an earlier line ``a`` that it may match.

    ``lines`` holds ``id``, ``shingles``, ``open`` and the line's first place in
    the corpus, ``first``.  With ``nearest`` each open line gets one pair, with
    the candidate that seems closest; else it gets all.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _texts(batches):
            parts = [np.zeros(0, _PLACED)]
            for i, s, *rest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shingles = np.frombuffer(s, np.uint64)
                part = np.zeros(len(shingles) - (percent * len(shingles) + 99) // 100 + 1, _PLACED)
                part["token"], part["place"], part["size"] = shingles[: len(part)], np.arange(len(part)), len(shingles)
                part["line"], part["bits"] = i, _parities(shingles)
                part["open"], part["doc"], part["document"], part["at"] = rest
                parts.append(part)
            yield pa.record_batch([pa.array(np.arange(slots, dtype=np.int32)), _by_slot(np.concatenate(parts), slots)], ["slot", "postings"])

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["postings"].to_pylist()), _PLACED)
        rows = rows[np.lexsort((rows["line"], rows["size"], rows["token"]))]
        rank = np.empty(len(rows), np.int64)
        rank[np.lexsort((rows["at"], rows["document"], rows["doc"]))] = np.arange(len(rows))
        best, closest, out = np.full(len(rows), -1), np.full(len(rows), 257), [np.zeros((0, 3), np.int64)]
        bits, size = rows["bits"], rows["size"].astype(np.int64)
        for pair in _meetings(rows, percent):
            for later, earlier in (pair, pair[::-1]):
                use = (rank[later] > rank[earlier]) & rows["open"][later]
                b, a = later[use], earlier[use]
                apart = np.bitwise_count(bits[a] ^ bits[b]).sum(1, dtype=np.int64)
                both = size[a] + size[b]
                near = (100 + percent) * (both - apart) >= 2 * percent * both  # else they differ in too many shingles
                a, b, apart = a[near], b[near], apart[near]
                if nearest:
                    closer = apart < closest[b]
                    best[b[closer]], closest[b[closer]] = a[closer], apart[closer]
                elif len(b):
                    out.append(np.column_stack([rows["line"][a], rows["line"][b], apart]))
        if nearest:
            b = np.flatnonzero(best >= 0)
            out.append(np.column_stack([rows["line"][best[b]], rows["line"][b], closest[b]]))
        return pa.table(dict(zip(("a", "b", "apart"), np.unique(np.concatenate(out), axis=0).T, strict=True)))

    placed = lines.select("id", "shingles", "open", "first.*").mapInArrow(index, "slot int, postings binary")
    met = placed.groupBy("slot").applyInArrow(meet, "a long, b long, apart long")
    if nearest:
        return met.groupBy("b").agg(F.min(F.struct("apart", "a"))["a"].alias("a")).select("a", "b")
    return met.select("a", "b").distinct()


def _later_matches(lines: DataFrame, percent: int, slots: int) -> DataFrame:
    """``print`` of every line of ``lines(id, shingles, first)`` that matches an earlier one.

    One match is enough, so each line is first compared with its nearest
    candidate; only lines that this leaves open are compared with all others.
    """
    sets = lines.select("id", "shingles")
    near = _earlier_lines(lines.withColumn("open", F.lit(True)), percent, slots, nearest=True)
    settled = save(confirm_pairs(save(near, "line-pairs"), sets, percent).select(F.col("b").alias("print")), "line-matches")
    done = settled.select(F.col("print").alias("id"), F.lit(False).alias("open"))
    left = lines.join(done, "id", "left").withColumn("open", F.coalesce("open", F.lit(True)))
    rest = save(_earlier_lines(left, percent, slots, nearest=False), "line-pairs")
    return settled.union(confirm_pairs(rest, sets, percent).select("b")).distinct()


def remove_repeated_lines(docs: DataFrame, percent: int = 80, text: str = "text", removed: str | None = None) -> DataFrame:
    """Cut every line from ``text`` that repeats an earlier line of the corpus.

    Lines match when their sets of five-word shingles share at least ``percent``
    of their union; A-Z equal a-z.  A line of one to four words is one shingle of
    all its words; blank lines are never cut.  Documents are ordered by ``doc_id``
    (nulls first); rows with equal id and text count as one document and keep the
    same lines.  All rows and columns stay, null texts stay null.  ``removed``
    names a column to add with the number of lines cut.
    """
    spark = docs.sparkSession
    document = F.xxhash64("doc_id", F.col(text))
    texts = docs.select(document.alias("document"), F.col(text).alias("text"))
    rarity = spark.sparkContext.broadcast(_rarity(texts))
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "document long, prints array<long>, slot int, postings binary"
    indexed = save(texts.mapInArrow(_index(rarity, percent, slots), schema), "line-index")

    order = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), document.alias("document")).distinct()
    lines = indexed.where("slot is null").select("document", F.posexplode("prints").alias("line", "print")).where("print != 0").distinct()
    placed = save(lines.join(order, "document").select("print", F.struct("doc", "document", "line").alias("at")), "lines")
    firsts = placed.groupBy("print").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))

    partnered = indexed.where("slot is not null").groupBy("slot").applyInArrow(_partnered(percent), "id long")
    involved = save(partnered.distinct(), "line-ids")
    sets = _sets_of(texts, involved, rarity).join(firsts.select(F.col("print").alias("id"), "first"), "id")
    later = _later_matches(save(sets, "line-sets"), percent, slots)
    cut = firsts.join(later.withColumn("similar", F.lit(True)), "print", "left").where("n > 1 or similar")
    gone = placed.join(cut, "print").where(F.col("similar").isNotNull() | (F.col("at") != F.col("first")))
    lists = save(gone.groupBy(F.col("at.document").alias("_cut_from")).agg(F.collect_list("at.line").alias("_cut")), "cut-lines")

    @pandas_udf("string")
    def without(whole: pd.Series, cut: pd.Series) -> pd.Series:
        out = []
        for t, c in zip(whole, cut, strict=True):
            gone = set(c)
            out.append("\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone))
        return pd.Series(out, dtype=object)

    joined = docs.withColumn("_document", document).join(lists, F.col("_document") == F.col("_cut_from"), "left")
    hit = F.col("_cut").isNotNull()
    columns = [F.when(hit, without(F.when(hit, F.col(text)).otherwise(""), F.coalesce("_cut", F.array().cast("array<int>")))).otherwise(F.col(text)).alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, *([F.when(hit, F.size("_cut")).otherwise(0).cast("long").alias(removed)] if removed else []))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its repeated lines, and how many were cut."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs, removed="n_removed")
