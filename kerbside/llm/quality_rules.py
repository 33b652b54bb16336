"""Rule statistics of whole texts, judged by an isolation forest.

Each document gets a handful of counts (words, symbols, repeated lines,
repeated eight-word windows).  Fixed rules reject the plain failures; two
isolation forests reject what is unusual: random splits separate an unusual
document from the others after few steps, so its mean path is short.  One forest
sees how words are written, the other repeats, digits and line lengths; in a
single forest the rare repeats would be lost among the other rates.  Each tree
takes a few hundred labelled rows of its own, as the method asks; the scores above
which a document goes are set over all labelled rows, so that nearly all good ones stay.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from kerbside.llm.words import hash_words, windows

WINDOW_WORDS = 8
USUAL = 0.995  # share of good labelled documents whose repeats, digits and lines pass as usual
TREES = 100
STEPS = 1 << 16  # scores between 0 and 1 are counted in so many steps
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHAPES = ("n_upper", "n_digits", "n_marks", "n_lines")
STATISTICS = (*COUNTS, *SHAPES)

_WHITE, _REST, _UPPER, _DIGIT, _SYMBOL, _MARK, _INNER = range(7)


def _byte_classes() -> np.ndarray:
    """The class of each UTF-8 byte; bytes inside a character count for none."""
    table = np.full(256, _REST, np.uint8)
    table[0x80:0xC0] = _INNER
    table[[*b"!\"'(),-./:;?@[]\\^_`{}~+="]] = _MARK
    table[[*b"#*$%&|<>"]] = _SYMBOL
    table[ord("A") : ord("Z") + 1] = _UPPER
    table[ord("0") : ord("9") + 1] = _DIGIT
    table[[0x20, *range(0x09, 0x0E)]] = _WHITE
    return table


_CLASS = _byte_classes()


def repeated_words(words: np.ndarray, width: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    found = windows(words, width)
    ordered = np.sort(found)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(found, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + width, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def text_statistics(texts: pd.Series) -> pd.DataFrame:
    """One row of ``STATISTICS`` per text; a null text counts as empty."""
    rows = np.zeros((len(texts), len(STATISTICS)), np.int64)
    for i, text in enumerate(texts):
        if not text:
            continue
        raw = text.encode("utf-8", "surrogatepass")
        words, _ = hash_words([text])
        kinds = np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=7)
        lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
        characters = int(kinds.sum() - kinds[_INNER] - kinds[_WHITE])
        rows[i] = (
            len(words), characters, kinds[_SYMBOL], len(lines) - len(set(lines)), repeated_words(words),
            kinds[_UPPER], kinds[_DIGIT], kinds[_MARK], len(lines),
        )
    return pd.DataFrame(rows, columns=list(STATISTICS))


_statistics_udf = pandas_udf(text_statistics, StructType([StructField(c, LongType()) for c in STATISTICS]))


def fails_base(stats):
    """Fewer than 20 words, or more than 30 percent of them in repeated windows."""
    return (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


def features(stats: pd.DataFrame) -> np.ndarray:
    """How words are written, as rates that do not depend on a text's length."""
    words = np.maximum(stats["n_words"].to_numpy(float), 1)
    chars = np.maximum(stats["word_chars"].to_numpy(float), 1)
    return np.column_stack([
        np.log(chars / words),
        np.log1p(stats["n_symbols"] / words),
        np.sqrt(stats["n_upper"] / chars),
        np.log1p(stats["n_marks"] / words),
    ])


def layout(stats: pd.DataFrame) -> np.ndarray:
    """The shares of repeated lines, repeated words and digits, and the words of a line."""
    words = np.maximum(stats["n_words"].to_numpy(float), 1)
    lines = np.maximum(stats["n_lines"].to_numpy(float), 1)
    return np.column_stack([
        stats["n_dup_lines"] / lines,
        stats["n_repeat_words"] / words,
        stats["n_digits"] / np.maximum(stats["word_chars"].to_numpy(float), 1),
        np.log(words / lines),
    ])


@dataclass
class Forest:
    """Isolation trees as arrays: node ``i`` of a tree has children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray  # -1 at a leaf
    split: np.ndarray
    depth: np.ndarray  # path length that ends at this leaf
    expected: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly scores between 0 and 1; unusual rows come close to 1."""
        total, row = np.zeros(len(x)), np.arange(len(x))
        for feature, split, depth in zip(self.feature, self.split, self.depth, strict=True):
            node = np.zeros(len(x), np.int64)
            while (inner := feature[node] >= 0).any():
                go = x[row, np.maximum(feature[node], 0)] >= split[node]
                node = np.where(inner, 2 * node + 1 + go, node)
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / self.expected)


def _mean_path(n: int) -> float:
    """The mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    return 0.0 if n <= 1 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_forest(x: np.ndarray, trees: int = TREES, sample: int = 256, seed: int = 7) -> Forest:
    """Isolation trees, each over its own random ``sample`` of the rows of ``x``."""
    rng = np.random.default_rng(seed)
    size = min(sample, len(x))
    height = max(1, int(np.ceil(np.log2(max(size, 2)))))
    shape = (trees, 2 ** (height + 1) - 1)
    feature, split, depth = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
    for t in range(trees):
        todo = [(0, 0, x[rng.choice(len(x), size, replace=False)])]
        while todo:
            node, level, rows = todo.pop()
            low, high = rows.min(0), rows.max(0)
            usable = np.flatnonzero(high > low)
            if level == height or len(rows) <= 1 or not len(usable):
                depth[t, node] = level + _mean_path(len(rows))
                continue
            f = rng.choice(usable)
            cut = rng.uniform(low[f], high[f])
            right = rows[:, f] >= cut
            if right.all() or not right.any():
                cut, right = high[f], rows[:, f] >= high[f]
            feature[t, node], split[t, node] = f, cut
            todo += [(2 * node + 1, level + 1, rows[~right]), (2 * node + 2, level + 1, rows[right])]
    return Forest(feature, split, depth, max(_mean_path(size), 1.0))


@dataclass
class QualityRules:
    """The fitted forests and the anomaly score from which a document is rejected.

    ``power`` brings the scores of ``layout`` to the scale of ``forest``, so one threshold holds for both.
    """

    forest: Forest | None
    threshold: float
    layout: Forest | None = None
    power: float = 1.0

    def anomaly(self, stats: pd.DataFrame) -> np.ndarray:
        """The higher of both forests' scores."""
        return np.maximum(self.forest.score(features(stats)), self.layout.score(layout(stats)) ** self.power)


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``label`` and the statistics of every document with a quality label that passes the fixed rules."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = usable.groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    stats = docs.select("doc_id", _statistics_udf("text").alias("s")).select("doc_id", "s.*")
    return stats.join(chosen, "doc_id").where(~fails_base({name: F.col(name) for name in COUNTS}))


def score_counts(stats: DataFrame, score) -> np.ndarray:
    """How many bad and good rows of ``stats`` have each score, which is rounded up to one of ``STEPS`` steps."""

    @pandas_udf("int")
    def step(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(np.ceil(score(rows) * STEPS).astype(np.int32) if len(rows) else np.zeros(0, np.int32))

    found = stats.select("label", step(F.struct(*STATISTICS)).alias("step")).groupBy("label", "step").count().toPandas()
    counts = np.zeros((2, STEPS + 1), np.int64)
    counts[found["label"], found["step"]] = found["count"]
    return counts


def fit_rules(docs: DataFrame, labels: DataFrame, good_weight: float = 3.0) -> QualityRules:
    """Grow the forests and calibrate their threshold on all labelled documents.

    The threshold is the score that loses the smallest share of good documents,
    counted ``good_weight`` times, plus the share of bad ones it lets through.
    Repeats, digits and lines may be as unusual as in nearly all good documents.
    Without labelled documents of both kinds there is no forest and only the
    fixed rules apply.
    """
    stats = labelled_statistics(docs, labels).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if stats.select("label").distinct().count() < 2:
            return QualityRules(None, 1.0)
        # As many rows as all trees of a forest take together, drawn by a hash from the whole corpus.
        rows = stats.orderBy(F.xxhash64("doc_id"), "doc_id", *STATISTICS).limit(TREES * 1024).toPandas()
        rows = rows.sort_values(["doc_id", *STATISTICS])
        forest, second = grow_forest(features(rows)), grow_forest(layout(rows), sample=1024)
        bad, good = score_counts(stats, lambda s: forest.score(features(s)))
        _, usual = score_counts(stats, lambda s: second.score(layout(s)))
    finally:
        stats.unpersist()
    used = np.flatnonzero(bad + good)
    lost, passed = 1 - np.cumsum(good)[used] / good.sum(), np.cumsum(bad)[used] / bad.sum()
    best = int(np.argmin(good_weight * lost + passed))
    above = used[best + 1] - 1 if best + 1 < len(used) else used[best]
    threshold = float(used[best] + above) / 2 / STEPS
    limit = np.searchsorted(np.cumsum(usual), np.ceil(USUAL * (usual.sum() - 1)) + 1) / STEPS
    power = float(np.log(threshold) / np.log(limit)) * (1 + 1e-9)  # a score equal to the limit must pass
    return QualityRules(forest, threshold, second, power)


def judge(docs: DataFrame, rules: QualityRules, text: str = "text", into: str = "quality_rules") -> DataFrame:
    """Add the struct ``into``: the statistics, ``base_failed``, ``anomaly`` and ``kept``.

    Every input row stays, with all its columns.  A null or empty text has
    zero counts and fails the base rules.  Counts and score come from one
    function: two would keep twice as many Python workers in memory.
    """

    @pandas_udf(StructType([*(StructField(c, LongType()) for c in STATISTICS), StructField("anomaly", DoubleType())]))
    def scored(texts: pd.Series) -> pd.DataFrame:
        stats = text_statistics(texts)
        return stats.assign(anomaly=rules.anomaly(stats) if rules.forest and len(stats) else 0.0)

    stat = lambda name: F.col(f"{into}.{name}")
    failed = fails_base({name: stat(name) for name in COUNTS})
    counts = [stat(name).alias(name) for name in STATISTICS]
    return (
        docs.withColumn(into, scored(F.col(text)))
        .withColumn(into, F.struct(*counts, failed.alias("base_failed"), stat("anomaly").alias("anomaly")))
        .withColumn(into, F.col(into).withField("kept", ~stat("base_failed") & (stat("anomaly") <= rules.threshold)))
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule statistics and the verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    rules = fit_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    names = (*COUNTS, "base_failed", "kept", "anomaly")
    return judge(docs, rules).select("doc_id", *(F.col(f"quality_rules.{n}").alias(n) for n in names))
