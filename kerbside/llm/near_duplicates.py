"""Near-duplicate documents: MinHash candidates, Bayesian pruning, exact confirmation.

Documents with equal sets of five-word shingles form one class and are treated
as one.  Classes that agree on a band of their MinHash signature meet in a
bucket.  A bucket's pairs are never all formed: every member is first compared
with the bucket's most typical one, which settles most of a large group; only
members that are still apart from the others are then compared with all of
them, block by block.  A comparison looks at the signatures a few positions at
a time and stops once the similarity is almost surely too low; what survives is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.components import connected_components
from kerbside.llm.storage import save
from kerbside.llm.words import hash_words, mix, windows

SHINGLE_WORDS = 5
BANDS, BAND_SIZE = 25, 5
POSITIONS = BANDS * BAND_SIZE
STEP = 25  # signature positions compared at a time
BLOCK = 2_000  # members of a bucket compared in one task
BLOCK_BYTES = 1 << 24  # of their shingles and signatures, about
FILTER_BITS = 1 << 25
ALIKE = ["print", "n_shingles"]  # equal for equal shingle sets

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle is one shingle; without words the set is empty.
    """
    words, bounds = hash_words(texts, fold_case=True)
    for a, b in zip(bounds, bounds[1:], strict=False):
        yield np.unique(windows(words[a:b], min(SHINGLE_WORDS, b - a))) if b > a else words[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each position the smallest of the shingles' hashes; the set must not be empty."""
    best = np.full(POSITIONS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        np.minimum(best, (_FACTORS[:, None] * shingles[at : at + 1024]).min(1), out=best)
    return (best >> np.uint64(32)).astype(np.uint32)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            yield part.column(0).to_pylist(), part.column(1).to_pylist()


def _print(shingles: np.ndarray) -> bytes | None:
    """The same bytes for equal sets only; nothing for an empty set."""
    return int(shingles.sum()).to_bytes(8, "little") + int(mix(shingles).sum()).to_bytes(8, "little") if len(shingles) else None


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _texts(batches):
        rows = []
        for i, s in zip(ids, shingle_sets(texts), strict=True):
            rows.append((i, len(s), _print(s), signature(s).tobytes() if len(s) else None))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
                              ["doc_id", "n_shingles", "print", "signature"])


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            held = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, BANDS, BAND_SIZE)
            keys = band_keys(held)
            yield pa.record_batch([pa.array(keys.ravel()), pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))], ["key", "id"])


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per signature and band, from an array of signatures by bands by positions."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signatures.shape[:2])
    for k in range(BAND_SIZE):
        keys = mix(keys + signatures[:, :, k].astype(np.uint64) + np.uint64(k + 1))
    return keys.view(np.int64)


def fewest_matches(similarity: float, miss: float) -> list[int]:
    """After each ``STEP`` positions, the fewest matches a pair must have to stay.

    With a uniform prior the similarity, given ``m`` matches in ``n``, has a
    Beta(m + 1, n - m + 1) distribution.  A pair goes when the chance that it
    still reaches ``similarity`` is below ``miss``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, POSITIONS + 1, STEP):
        for m in range(n + 1):
            log = lgamma(n + 2) - lgamma(m + 1) - lgamma(n - m + 1) + m * np.log(grid) + (n - m) * np.log1p(-grid)
            if np.exp(log[grid >= similarity]).sum() / len(grid) >= miss:
                out.append(m)
                break
    return out


def likely(a: np.ndarray, b: np.ndarray, fewest: list[int]) -> np.ndarray:
    """Which rows of signatures ``a`` and ``b`` pass every step of the comparison."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for k, least in enumerate(fewest):
        part = slice(k * STEP, (k + 1) * STEP)
        matches = matches + (a[alive, part] == b[alive, part]).sum(1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    return alive


def membership(ids: DataFrame, value: Column) -> np.ndarray:
    """A bit set of fixed size that holds every 64-bit hash ``value`` of ``ids``.

    A set bit may belong to another value, so what passes is joined exactly
    afterwards; the filter only spares most rows the way there.
    """
    bit = F.pmod(value, F.lit(FILTER_BITS))
    words = ids.select(F.shiftright(bit, 6).alias("w"), F.pmod(value, F.lit(64)).cast("int").alias("k"))
    found = words.groupBy("w").agg(F.bit_or(F.expr("shiftleft(1L, k)")).alias("b")).toPandas()  # FILTER_BITS / 64 rows at most
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["w"].to_numpy(np.int64)] = found["b"].to_numpy(np.int64)
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may belong to a value that ``bits`` was made from."""
    return (bits[(hashes % FILTER_BITS) >> 6] >> (hashes % 64) & 1).astype(bool)


def _shingles_of(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` (64-bit hashes as bytes) of ``classes(id, first, print, n_shingles)``.

    Only documents named in ``first`` are read again; as ids may repeat, the print tells whose set it is.
    """
    bits = docs.sparkSession.sparkContext.broadcast(membership(classes, F.xxhash64("first")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.filter(pa.array(may_hold(bits.value, batch.column(2).to_numpy())))
            for _, texts in _texts(iter([some])):
                found = list(shingle_sets(texts))
                yield pa.record_batch([
                    pa.array([_print(s) for s in found], pa.binary()), pa.array([len(s) for s in found], pa.int64()),
                    pa.array([s.tobytes() for s in found], pa.binary()),
                ], [*ALIKE, "shingles"])

    hashed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("h"))
    found = hashed.mapInArrow(sets, "print binary, n_shingles long, shingles binary").dropDuplicates(ALIKE)
    return found.join(classes.select("id", *ALIKE), ALIKE).select("id", "shingles")


def _check(pairs: DataFrame, sketches: DataFrame, fewest: list[int]) -> DataFrame:
    """The pairs ``a``, ``b`` whose signatures pass the stepwise comparison."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(len(batch), -1) for c in (2, 3))
                yield pa.record_batch(batch.columns[:2], ["a", "b"]).take(pa.array(likely(a, b, fewest)))

    left, right = (sketches.select(F.col("id").alias(c), F.col("signature").alias(f"s{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb").mapInArrow(prune, "a long, b long")


def share_enough(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets of hashes share at least ``percent`` of their union."""
    both = np.sort(np.concatenate([x, y]), kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def _hashes(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s.as_buffer(), np.uint64) for s in column]


def confirm_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets share at least ``percent`` of their union."""

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [share_enough(x, y, percent) for x, y in zip(_hashes(batch.column(2)), _hashes(batch.column(3)), strict=True)]
            yield pa.record_batch(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"s{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb").mapInArrow(exact, "a long, b long")


def _rest(mixed: DataFrame, fewest: list[int], percent: int) -> DataFrame:
    """Links within buckets between a ``probe`` and members of other components.

    ``mixed`` holds ``key``, ``id``, ``component``, ``probe``, ``blocks``, ``signature`` and ``shingles``.
    Members and probes of a bucket are cut into blocks and each two blocks meet
    in a task of their own.  A pair is looked at only in the first band it
    shares, and one confirmed link is enough for a probe and a component.
    """
    blocks = F.col("blocks")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    every = F.sequence(F.lit(0), blocks - 1)
    columns = ["key", "id", "component", "signature", "shingles"]
    members = mixed.select(*columns, F.lit(False).alias("probe"), own.alias("row"), F.explode(every).alias("column"))
    probes = mixed.where("probe").select(*columns, "probe", F.explode(every).alias("row"), own.alias("column"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        probe = table["probe"].to_numpy()
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(len(table), -1)
        ids, component, sets = table["id"].to_numpy(), table["component"].to_numpy(), _hashes(table["shingles"])
        members, bands = np.flatnonzero(~probe), band_keys(signatures.reshape(-1, BANDS, BAND_SIZE))
        band, out = int(np.flatnonzero(bands[0] == key[0].as_py())[0]), []
        for p in np.flatnonzero(probe):
            other = members[component[members] != component[p]]
            other = other[likely(signatures[other], np.broadcast_to(signatures[p], (len(other), POSITIONS)), fewest)]
            other = other[~(bands[other, :band] == bands[p, :band]).any(1)]
            alike, linked = (signatures[other] == signatures[p]).sum(1), set()
            for o in other[np.argsort(-alike, kind="stable")]:
                if component[o] not in linked and share_enough(sets[p], sets[o], percent):
                    linked.add(component[o])
                    out.append((ids[p], ids[o]))
        return pa.table({c: pa.array([pair[k] for pair in out], pa.int64()) for k, c in enumerate("ab")})

    return members.unionByName(probes).groupBy("key", "row", "column").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = 85, miss: float = 1e-5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when the sets of their five-word shingles share at
    least ``percent`` of their union.  ``component_id`` is the smallest
    ``doc_id`` reachable over links.  A document without words is linked with
    nothing.  Rows without ``doc_id`` take part in no link and get a null
    component; repeated ids are linked as any other rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    fewest = fewest_matches(percent / 100, miss)
    rows = save(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, print binary, signature binary"), "sketches")
    known = rows.where("doc_id is not null and n_shingles > 0")
    classes = save(
        known.groupBy(ALIKE).agg(F.min("doc_id").alias("first"), F.first("signature").alias("signature"))
        .withColumn("id", F.monotonically_increasing_id()), "classes"
    )
    sketches = classes.select("id", "signature")

    bands = save(sketches.mapInArrow(_band_keys, "key long, id long"), "bands")
    full = bands.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = save(bands.join(full, "key"), "buckets")
    # A typical member meets many others in many bands.
    typical = met.groupBy("id").agg(F.sum("n").alias("met"))
    centres = met.join(typical, "id").groupBy("key").agg(F.max(F.struct("met", "id"))["id"].alias("centre"))
    stars = met.join(centres, "key").where("id != centre").select(
        F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"), "key", "centre", "id"
    )
    pairs = save(_check(stars.select("a", "b").distinct(), sketches, fewest), "pairs")
    involved = save(classes.select("id", "first", *ALIKE).join(met.select("id").distinct(), "id"), "met-classes")
    sets = save(_shingles_of(docs, involved), "shingles")
    links = save(confirm_pairs(pairs, sets, percent), "links")
    parts = connected_components(links)

    placed = met.join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    middle = centres.join(parts, F.col("centre") == F.col("node"), "left").select("key", F.coalesce("component", "centre").alias("main"))
    apart = save(placed.join(middle, "key").withColumn("probe", F.col("component") != F.col("main")), "apart")
    open_ = apart.where("probe").select("key").distinct()
    size = apart.join(open_, "key", "left_semi").join(classes.select("id", "n_shingles"), "id").groupBy("key").agg(
        F.greatest(F.count("id") / BLOCK, F.sum(8 * F.col("n_shingles") + 4 * POSITIONS) / BLOCK_BYTES).alias("size")
    )
    mixed = apart.join(size.select("key", F.ceil("size").cast("int").alias("blocks")), "key").join(sketches, "id").join(sets, "id")
    more = save(_rest(mixed, fewest, percent), "links")
    groups = connected_components(links.union(more)) if not more.isEmpty() else parts

    names = classes.select(F.col("id").alias("node"), "first")
    smallest = groups.join(names, "node").groupBy("component").agg(F.min("first").alias("smallest"))
    reached = groups.join(smallest, "component").select(F.col("node").alias("id"), "smallest")
    named = classes.join(reached, "id", "left").select(*ALIKE, F.coalesce("smallest", "first").alias("component_id"))
    linked = known.join(named, ALIKE)
    alone = rows.where("doc_id is null or n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.select("doc_id", "n_shingles", "component_id").union(alone)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether the document stands for it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))
