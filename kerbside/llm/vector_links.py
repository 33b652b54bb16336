"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with a cosine of at least ``c`` are at most ``2 - 2c`` apart in
squared distance.  After a fixed rotation the coordinates are split into
blocks; in at least one block the pair is then within the block's proportional
share of that budget.  So each block is range-joined on its own: vectors meet
where their leading coordinate falls in the same or the next cell.  Pairs
within a block's budget are confirmed with the exact cosine, in the first block
that brings them together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.components import connected_components
from kerbside.llm.storage import save

BLOCKS = 8
CELL_ROWS = 2_000  # larger cells are cut into parts that meet two by two


@lru_cache(maxsize=8)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random orthogonal matrix, which spreads the distance evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(5).standard_normal((dimensions, dimensions)))[0]


def _unit(raw: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(raw), np.float64).reshape(len(raw), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # keeps huge and tiny values from overflowing
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _budgets(dimensions: int, cosine: float) -> tuple[list[slice], np.ndarray]:
    """The coordinates of each block and its share of the squared distance."""
    cuts = np.linspace(0, dimensions, min(BLOCKS, dimensions) + 1).astype(int)
    share = (2 - 2 * cosine) * np.diff(cuts) / dimensions
    return [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False)], share + 1e-9


def _cells(cosine: float):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(2).to_pylist()
            sizes = np.fromiter(map(len, raw), np.int64, len(raw))
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                rows = batch.take(pa.array(own))
                turned = _unit([raw[i] for i in own]) @ rotation(size // 8)
                for b, (part, budget) in enumerate(zip(*_budgets(size // 8, cosine), strict=True)):
                    cell = np.floor(turned[:, part.start] / np.sqrt(budget)).astype(np.int64)
                    for probe in (False, True):  # at home, and where the next lower cell can see it
                        yield pa.record_batch(
                            [*rows.columns, pa.array(np.full(len(own), b, np.int32)), pa.array(cell - probe), pa.array(np.full(len(own), probe))],
                            ["label", "id", "vector", "block", "cell", "probe"],
                        )

    return place


def _compare(cosine: float):
    def pairs(key: tuple, table: pa.Table) -> pa.Table:
        block, parts = key[3].as_py(), (key[4].as_py(), key[5].as_py())
        x = _unit(table["vector"].to_pylist())
        turned, ids = x @ rotation(x.shape[1]), table["id"].to_numpy()
        probe, part = table["probe"].to_numpy(), table["part"].to_numpy()
        blocks, budget = _budgets(x.shape[1], cosine)
        left, right = np.flatnonzero(part == parts[0]), np.flatnonzero(part == parts[1])
        here, out = turned[:, blocks[block]], [np.zeros((0, 2), np.int64)]
        norm = (here * here).sum(1)
        for at in range(0, len(left), 256):
            l = left[at : at + 256]
            near = norm[l][:, None] + norm[right] - 2 * here[l] @ here[right].T <= budget[block] + 1e-9
            near &= ~(probe[l][:, None] & probe[right])
            if parts[0] == parts[1]:
                near &= l[:, None] < right
            i, j = np.nonzero(near)
            i, j = l[i], right[j]
            sure = (x[i] * x[j]).sum(1) >= cosine
            i, j = i[sure], j[sure]
            for b in range(block):  # found in an earlier block already
                gap = turned[i, blocks[b]] - turned[j, blocks[b]]
                new = ~(((gap * gap).sum(1) <= budget[b]) )
                i, j = i[new], j[new]
            out.append(np.column_stack([np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j])]))
        found = np.concatenate(out)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return pairs


def similar_pairs(vectors: DataFrame, cosine: float) -> DataFrame:
    """Pairs ``a``, ``b`` of ``vectors(label, id, vector)`` with equal labels and at least this cosine."""
    keys = ["label", "size", "cell", "block"]
    cells = vectors.select("label", "id", "vector").mapInArrow(
        _cells(cosine), "label string, id long, vector binary, block int, cell long, probe boolean"
    ).withColumn("size", F.octet_length("vector"))
    counts = cells.groupBy(keys).agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    meeting = (
        cells.join(counts, keys).withColumn("part", part).withColumn("other", other)
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    )
    return meeting.groupBy(*keys, "low", "high").applyInArrow(_compare(cosine), "a long, b long").distinct()


def vector_groups(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors link when their labels are equal and their cosine is at least
    ``cosine``.  Vectors that are null, empty, zero or hold a null or
    non-finite component, and rows without a label, link with nothing.  Equal
    vectors are compared once and counted as often as they occur.  A null
    ``vec_id`` has no component; repeated ids count as separate vectors.
    """
    raw = F.transform("embedding", lambda v: v.cast("double"))
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    usable = F.col("label").isNotNull() & F.forall(raw, finite) & F.exists(raw, lambda v: v != 0)

    def as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [None if v is None else (np.array(v, np.float64) + 0.0).tobytes() for v in batch.column(2).to_pylist()]
            yield pa.record_batch([*batch.columns[:2], pa.array(packed, pa.binary())], ["vec_id", "label", "vector"])

    rows = save(
        vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.when(usable, raw).alias("embedding"))
        .mapInArrow(as_bytes, "vec_id long, label string, vector binary"), "vectors",
    )
    known = rows.where("vector is not null and vec_id is not null")
    classes = save(known.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                   .withColumn("class", F.monotonically_increasing_id()), "vector-classes")
    pairs = save(similar_pairs(classes.select("label", F.col("class").alias("id"), "vector"), cosine), "vector-links")
    names = classes.select("class", "id", "copies")
    both = pairs.union(pairs.select("b", "a"))
    linked = both.join(names, F.col("b") == F.col("class")).groupBy("a").agg(F.sum("copies").alias("others"))
    groups = connected_components(pairs)
    smallest = groups.join(names, F.col("node") == F.col("class")).groupBy("component").agg(F.min("id").alias("smallest"))
    reached = groups.join(smallest, "component").select("node", "smallest")
    found = (
        classes.join(linked, F.col("class") == F.col("a"), "left").join(reached, F.col("class") == F.col("node"), "left")
        .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("smallest", "id").alias("component_id"))
    )
    alone = rows.where("vector is null or vec_id is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.join(found, ["label", "vector"]).select("vec_id", "n_links", "component_id").union(alone)


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every embedding, and whether it stands for its group."""
    groups = vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
