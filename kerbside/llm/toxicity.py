"""Toxicity by a weighted grammar over clauses.

Words are read as symbols: insults, threats, targets, negations and reported
speech.  A small weighted transducer is made for each and they run together
over every clause, so "you are an idiot" weighs more than the word alone, "he is
no idiot" less, and quoted abuse less again.  Which words insult is learned from
labelled texts in any language, beside a short list of common English ones: a
word counts by the number of different neighbours it has in toxic texts, so
copied passages teach nothing.  A document's matched clauses give its score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from kerbside.llm.storage import labelled_texts, learns

INSULTS = "idiot moron stupid scum loser trash worthless pathetic disgusting clown imbecile bastard bitch asshole retard".split()
THREATS = "kill murder hurt destroy beat stab shoot burn hang rape strangle".split()
TARGETS = "you your yourself u ur he she they du dich ihr sie tu toi vous te usted ustedes él ella".split()
NEGATIONS = "not no never isn't aren't wasn't don't doesn't nicht kein keine nie pas jamais non nunca".split()
REPORTS = "said says wrote called calling reported quoted claimed alleged sagte schrieb disait écrit dijo escribió".split()
STEM = 5  # letters of a word's beginning that can insult with any ending

_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'t)?")


@dataclass
class Transducer:
    """States with weighted moves: ``moves[state][symbol] = (next state, factor)``; other symbols change nothing."""

    moves: list[dict[str, tuple[int, float]]]
    state: int = 0

    def read(self, symbol: str) -> float:
        self.state, factor = self.moves[self.state].get(symbol, (self.state, 1.0))
        return factor


def clause_weight(symbols: list[tuple[str, float]]) -> float:
    """The weight of one clause, from its symbols and their own weights, in order.

    Each transducer reads every symbol; their factors multiply.  A negation
    holds for the next insult or threat, a target and reported speech for the clause.
    """
    together = [
        Transducer([{"target": (1, 1.0)}, {"insult": (1, 1.5), "threat": (1, 3.0)}]),
        Transducer([{"negation": (1, 1.0)}, {"insult": (0, 0.3), "threat": (0, 0.2), "negation": (0, 1.0)}]),
        Transducer([{"report": (1, 1.0)}, {"insult": (1, 0.5), "threat": (1, 0.3)}]),
    ]
    total = 0.0
    for symbol, weight in symbols:
        factor = 1.0
        for t in together:
            factor *= t.read(symbol)
        total += weight * factor
    return total


@dataclass
class Grammar:
    """Word and stem weights for insults, and the logistic curve from clause weights to a score."""

    insults: dict[str, float]
    stems: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, float, float] = (-4.0, 4.0, 0.0)

    def symbol(self, word: str) -> tuple[str, float] | None:
        weight = max(self.insults.get(word, 0.0), self.stems.get(word[:STEM], 0.0))
        if weight:
            return "insult", weight
        kind = _KINDS.get(word)
        return (kind, 0.3 if kind == "threat" else 0.0) if kind else None

    def weigh(self, text: str | None) -> tuple[float, int]:
        """Total weight of the matched clauses of a text, and its number of words."""
        words = _WORD.findall((text or "").lower())
        seen = {w: s for w in set(words) if (s := self.symbol(w))}
        if not any(kind in ("insult", "threat") for kind, _ in seen.values()):
            return 0.0, len(words)
        total = 0.0
        for clause in _CLAUSE.split(text.lower()):
            symbols = [seen[w] for w in _WORD.findall(clause) if w in seen]
            if any(kind in ("insult", "threat") for kind, _ in symbols):
                total += clause_weight(symbols)
        return total, len(words)

    def score(self, texts: pd.Series) -> np.ndarray:
        weighed = np.array([self.weigh(t) for t in texts], float).reshape(-1, 2)
        return _logistic(_features(weighed) @ np.array(self.curve))


_KINDS = dict.fromkeys(THREATS, "threat") | dict.fromkeys(TARGETS, "target") | dict.fromkeys(NEGATIONS, "negation") | dict.fromkeys(REPORTS, "report")


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _features(weighed: np.ndarray) -> np.ndarray:
    total, words = weighed[:, 0], np.maximum(weighed[:, 1], 1)
    return np.column_stack([np.ones(len(total)), np.log1p(total), np.log1p(100 * total / words)])


def learn_insults(texts: DataFrame, fewest: int = 4, ratio: float = 12.0, most: int = 5_000) -> Grammar:
    """Words and stems whose neighbours vary far more in toxic ``texts(text, label)`` than in others.

    A term needs ``fewest`` different neighbourhoods in toxic texts and
    ``ratio`` times its share in the others.  The ``most`` telling ones are kept.
    """
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+")
    edge = F.array(F.lit(""))
    around = F.arrays_zip(words.alias("word"), F.concat(edge, words).alias("left"), F.concat(F.slice(words, 2, 1 << 30), edge).alias("right"))
    near = F.transform(around, lambda w: F.struct(w["word"].alias("word"), F.xxhash64(w["left"], w["right"]).alias("near")))
    met = texts.select("label", F.explode(F.array_distinct(near)).alias("m")).select("label", "m.*").where("word != ''")
    met = met.select("label", "near", F.explode(F.array(F.struct(F.col("word").alias("term"), F.lit(False).alias("stem")), F.struct(F.substring("word", 1, STEM).alias("term"), F.lit(True).alias("stem")))).alias("t")).select("label", "near", "t.*")
    # Distinct neighbourhoods, counted within the bounded sample of labelled texts.
    counts = met.distinct().groupBy("term", "stem").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    totals = texts.agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c")).first()
    scale = max(totals["c"] or 0, 1) / max(totals["t"] or 0, 1)
    share = F.col("toxic") * scale / (F.col("clean") + 0.5)
    found = counts.where((F.col("toxic") >= fewest) & (share >= ratio)).orderBy(F.desc("toxic"), "term", "stem").limit(most).collect()
    grammar = Grammar(dict.fromkeys(INSULTS, 1.0))
    for r in found:
        (grammar.stems if r["stem"] else grammar.insults)[r["term"]] = 1.0
    return grammar


def fit_grammar(docs: DataFrame, labels: DataFrame, limit: int = 4_000) -> Grammar:
    """Learn insults and the score's curve from at most ``limit`` toxic and as many other texts.

    Held-out rows are never read.  Without labelled texts of both kinds the
    grammar keeps its English insults and a fixed curve.
    """
    sample = [labelled_texts(docs, labels.where(F.col("toxic") == k), "toxic", limit) for k in (0, 1)]
    texts = sample[0].union(sample[1]).select("text", "label")
    grammar = learn_insults(texts)

    @pandas_udf("struct<total: double, words: double>")
    def weigh(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([grammar.weigh(t) for t in text], columns=["total", "words"], dtype=float)

    rows = texts.select("label", weigh("text").alias("w")).select("label", "w.*").toPandas()
    y = rows["label"].to_numpy(float)
    if 0 < y.sum() < len(y):
        x, beta = _features(rows[["total", "words"]].to_numpy()), np.zeros(3)
        for _ in range(40):  # Newton steps with a little shrinkage
            p = _logistic(x @ beta)
            slope = x.T @ (p - y) + 0.1 * beta
            beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
        grammar.curve = tuple(beta)
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the score ``into`` between 0 and 1; all rows stay.  Null and empty texts match no clause."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(grammar.score(texts))

    return docs.withColumn(into, score(F.col(text)))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document; it counts as toxic from 0.7."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    grammar = fit_grammar(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, grammar).select(
        "doc_id", (~learns()).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )
