"""Text quality by votes of the nearest labelled texts.

A text is described by its words, hashed into a fixed number of terms, by how
often three character classes follow one another (capitals, letters, digits,
each kind of mark, spaces) and by how often a word repeats the last one.
Latent semantic analysis of a bounded labelled sample turns these counts into
short vectors.  Every document is compared with all
sample vectors by exact cosine, in blocks, and the nearest ones vote, each with
its similarity.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from kerbside.llm.storage import labelled_texts, learns
from kerbside.llm.words import hash_words

_MARKS = [b".", b",", b"!?", b"|", b"#$%&*", b"\"'`", b"()[]{}<>", b"-_/\\=+~^", b":;@"]


def _byte_classes() -> np.ndarray:
    table = np.full(256, 1, np.int64)  # letters, ASCII or not
    table[ord("A") : ord("Z") + 1] = 2
    table[ord("0") : ord("9") + 1] = 3
    table[[0x20, *range(0x09, 0x0E)]] = 0
    for k, marks in enumerate(_MARKS):
        table[[*marks]] = 4 + k
    return table


_CLASS = _byte_classes()
_CLASSES = 4 + len(_MARKS)
_FORMS = _CLASSES**3 + 2
WORD_TERMS = 1 << 12
WORD_WEIGHT = 0.25  # of words against character classes
TERMS = _FORMS + WORD_TERMS


def term_counts(texts: list[str | None]) -> np.ndarray:
    """A row of term counts for each text; a null or empty text has none."""
    out = np.zeros((len(texts), TERMS), np.float32)
    hashes, bounds = hash_words(texts, fold_case=True)
    terms = (hashes >> np.uint64(40)).astype(np.int64) % WORD_TERMS
    for row, text, a, b in zip(out, texts, bounds, bounds[1:], strict=False):
        raw = (text or "").encode("utf-8", "surrogatepass")
        c = _CLASS[np.frombuffer(raw, np.uint8)]
        row[: _CLASSES**3] = np.bincount((c[:-2] * _CLASSES + c[1:-1]) * _CLASSES + c[2:], minlength=_CLASSES**3)
        words = raw.split()
        again = sum(map(bytes.__eq__, words[1:], words))
        row[_FORMS - 2 : _FORMS] = 3 * again, len(words) - again
        row[_FORMS:] = np.bincount(terms[a:b], minlength=WORD_TERMS)
    return out


def leading_axes(rows: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """The first right singular vectors of ``rows``, as columns, by subspace iteration."""
    basis = np.random.default_rng(5).standard_normal((rows.shape[1], count + 8)).astype(np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    turn = np.linalg.svd(rows @ basis, full_matrices=False)[2]
    return basis @ turn.T[:, :count]


def shares(counts: np.ndarray) -> np.ndarray:
    """Square roots of the terms' shares, for character classes and words apart."""
    forms, words = (c / np.maximum(c.sum(1, keepdims=True), 1) for c in (counts[:, :_FORMS], counts[:, _FORMS:]))
    return np.hstack([np.sqrt(forms), WORD_WEIGHT * np.sqrt(words)])


@dataclass
class Voters:
    """The latent space and the labelled vectors that vote."""

    weights: np.ndarray  # of terms
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = shares(counts) * self.weights @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def vote(self, texts: pd.Series, block: int = 512) -> np.ndarray:
        """For each text the share of good labels among its nearest vectors, weighted by similarity."""
        out = np.zeros(len(texts))
        for at in range(0, len(texts), block):
            latent = self.project(term_counts(list(texts[at : at + block])))
            cosine = latent @ self.vectors.T
            k = min(self.neighbours, cosine.shape[1])
            nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, nearest, 1).astype(np.float64), 1e-6) ** 8
            vote = (weight * self.labels[nearest]).sum(1) / weight.sum(1)
            out[at : at + block] = np.where(latent.any(1), vote, self.labels.mean())
        return out


def fit_voters(docs: DataFrame, labels: DataFrame, limit: int = 3_000, dimensions: int = 32, neighbours: int = 15) -> Voters | None:
    """Voters from at most ``limit`` labelled texts; held-out rows are never read.

    Returns None when there is no labelled text.
    """

    @pandas_udf("binary")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series([zlib.compress(term_counts([t])[0].tobytes(), 1) for t in texts], dtype=object)

    rows = labelled_texts(docs, labels, "quality", limit).select("doc_id", "label", counts("text").alias("c")).toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["doc_id", "c"])
    x = np.frombuffer(b"".join(map(zlib.decompress, rows["c"])), np.float32).reshape(len(rows), -1)
    weights = np.log((1 + len(x)) / (1 + (x > 0).sum(0))).astype(np.float32) + 1
    axes = leading_axes(shares(x) * weights, dimensions)
    voters = Voters(weights, axes, np.zeros((0, 0)), rows["label"].to_numpy(np.float32), neighbours)
    voters.vectors = voters.project(x)
    return voters


def score_quality(docs: DataFrame, voters: Voters | None, text: str = "text", into: str = "quality") -> DataFrame:
    """Add the score ``into`` between 0 and 1; all rows stay.  Without voters every score is 0.5.

    Null and empty texts are as far from all voters and get the share of good
    labels among them all.
    """
    if voters is None:
        return docs.withColumn(into, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.vote(texts))

    return docs.withColumn(into, score(F.col(text)))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document; it counts as good from 0.5."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    voters = fit_voters(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, voters).select(
        "doc_id", (~learns()).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"),
    )
