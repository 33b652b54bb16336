"""Packing tokenised documents into sequences of a fixed length.

Only the number of pieces of each length matters for a good packing, and there
are at most as many lengths as a sequence has tokens.  So the plan is made from
this small histogram, whatever the corpus holds: long pieces are rounded up
within groups of equal size, sequences are composed of these few group sizes,
actual pieces take the places of their group, and short pieces fill the gaps
by best fit.  The plan is a short list of rank ranges per length; every piece
finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from kerbside.llm.byte_pair import PairMerger
from kerbside.llm.storage import save
from kerbside.operators.keys import assign_keys

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_TRAILING = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
CACHED_WORDS = 400_000


class WordEncoder(PairMerger):
    """Lower-cased byte-pair tokens of whole texts; white space separates words and is dropped."""

    def __init__(self, path: str):
        super().__init__(path)
        self.cache: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words and remember them."""
        raw = b"\n".join(words).decode("utf-8", "surrogatepass")
        text = self._lower(raw)
        split = [[w] if w.isalpha() else self._pieces(w) for w in text.split("\n")]
        if "<|" in raw:
            for i, word in enumerate(raw.split("\n")):
                if len(parts := self.split_special.split(word)) > 1:
                    lower = map(self._lower, parts[::2])
                    split[i] = [q for p, s in zip(lower, [*parts[1::2], None], strict=True) for q in (*self._pieces(p), s) if q]
        flat = list(set(chain.from_iterable(split)) - self.special.keys())
        ids = dict(zip(flat, self.merge([p.encode("utf-8", "surrogatepass") for p in flat]), strict=True))
        ids.update((t, np.array([i], "<u4").tobytes()) for t, i in self.special.items())
        self.cache.update((w, ids[p[0]] if len(p) == 1 else b"".join([ids[q] for q in p])) for w, p in zip(words, split, strict=True))

    @staticmethod
    def _lower(text: str) -> str:
        """Lower case character by character, so that a closing capital sigma is lowered as any other."""
        text = unicodedata.normalize("NFC", text)
        return text.lower() if "Σ" not in text else "".join(c.lower() for c in text)

    @staticmethod
    def _pieces(word: str) -> list[str]:
        body = word.rstrip(_TRAILING)
        return [body, word[len(body) :]] if body.isalpha() and len(body) < len(word) else _PIECE.findall(word)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit numbers."""
        words = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
        new = set().union(*words) - self.cache.keys()
        if new:
            if len(self.cache) + len(new) > CACHED_WORDS:  # keep what is in use
                self.cache = {w: self.cache[w] for w in set().union(*words) - new}
            self._learn(list(new))
        return [b"".join(map(self.cache.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def load_word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, built once per Python process."""
    return WordEncoder(path)


def tokenize_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, text: str = "text") -> DataFrame:
    """One row per piece of a document, in place of the column ``text``.

    A document is its token ids followed by an end mark; only longer ones are
    cut, into pieces of ``size`` tokens with a shorter rest.  A null or empty
    text is the end mark alone.  Adds ``piece``, ``start``, ``length`` and
    ``ids`` (little-endian 32-bit numbers); all other columns stay.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    @pandas_udf("array<binary>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load_word_encoder(vocabulary)
        for texts in batches:
            out = []
            for at in range(0, len(texts), 1024):
                for ids in encoder.encode(list(texts[at : at + 1024])):
                    whole = ids + end
                    out.append([whole[i : i + 4 * size] for i in range(0, len(whole), 4 * size)])
            yield pd.Series(out, dtype=object)
        encoder.cache = {}  # the Python process goes on to serve other tasks

    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    pieces = docs.select(*rest, F.posexplode(cut(F.col(text))).alias("piece", "ids"))
    return pieces.withColumns({
        "start": F.col("piece").cast("long") * size, "length": (F.octet_length("ids") / 4).cast("long"),
    })


@dataclass
class _Bins:
    """``count`` sequences filled alike: slot ``k`` of each holds the next piece of a run of equal lengths."""

    count: int
    free: int
    slots: list[tuple[int, int]]  # length and first rank within that length

    def take(self, n: int) -> _Bins:
        """Split off the first ``n`` sequences."""
        taken = _Bins(n, self.free, list(self.slots))
        self.count, self.slots = self.count - n, [(size, rank + n) for size, rank in self.slots]
        return taken


def _compose(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each group size fill one sequence best, the largest size left included."""
    first = next(g for g, n in enumerate(left) if n)
    room, reachable, steps = capacity - sizes[first], 1, []
    mask = (1 << (room + 1)) - 1
    for g in range(first, len(sizes)):
        for _ in range(min(left[g] - (g == first), room // sizes[g])):
            steps.append((g, reachable))
            reachable |= (reachable << sizes[g]) & mask
    used, total = [0] * len(sizes), reachable.bit_length() - 1
    used[first] = 1
    for g, before in reversed(steps):
        if not before >> total & 1:
            used[g] += 1
            total -= sizes[g]
    return used


def plan_packing(histogram: dict[int, int], capacity: int, groups: int = 256) -> list[_Bins]:
    """Compose sequences for ``histogram[length]`` pieces of each length up to ``capacity``."""
    large = sorted((n for n in histogram if n > capacity // 8 and histogram[n]), reverse=True)
    total, runs, filled = sum(histogram[n] for n in large), [[] for _ in range(groups)], 0
    for length in large:  # groups of equal size, the longest pieces first
        rank = 0
        while rank < histogram[length]:
            g = filled * groups // total
            n = min(histogram[length] - rank, -(-(g + 1) * total // groups) - filled)
            runs[g].append([length, rank, n])
            rank, filled = rank + n, filled + n
    runs = [r for r in runs if r]
    sizes, left = [r[0][0] for r in runs], [sum(n for _, _, n in r) for r in runs]

    bins: list[_Bins] = []
    while any(left):
        used = _compose(sizes, left, capacity)
        times = min(left[g] // k for g, k in enumerate(used) if k)
        slots = [g for g, k in enumerate(used) for _ in range(k)]
        own = []  # each slot takes ``times`` pieces of its group
        for g in slots:
            need, taken = times, []
            while need:
                length, rank, n = run = runs[g][0]
                part = min(n, need)
                taken.append((length, rank, part))
                run[1], run[2], need = rank + part, n - part, need - part
                if not run[2]:
                    runs[g].pop(0)
            own.append(taken)
            left[g] -= times
        while own and own[0]:  # sequences whose slots hold the same lengths stay together
            n = min(t[0][2] for t in own)
            bins.append(_Bins(n, capacity - sum(t[0][0] for t in own), [(t[0][0], t[0][1]) for t in own]))
            own = [([(t[0][0], t[0][1] + n, t[0][2] - n)] if t[0][2] > n else []) + t[1:] for t in own]

    by_free: dict[int, list[_Bins]] = defaultdict(list)
    for b in bins:
        by_free[b.free].append(b)
    for length in sorted((n for n in histogram if n <= capacity // 8 and histogram[n]), reverse=True):
        rank, many = 0, histogram[length]
        while rank < many:
            free = next((f for f in range(length, capacity) if by_free.get(f)), None)
            if free is None:
                each = capacity // length
                b = _Bins(max(1, (many - rank) // each), capacity, [])
                each = min(each, many - rank)
            else:
                b, each = by_free[free][-1], 1
                if b.count > many - rank:
                    b = b.take(many - rank)
                else:
                    by_free[free].pop()
                each = min(b.free // length, (many - rank) // b.count)
            for _ in range(each):
                b.slots.append((length, rank))
                b.free, rank = b.free - length, rank + b.count
            by_free[b.free].append(b)
    return [b for same in by_free.values() for b in same]


def _places(bins: list[_Bins]) -> tuple[np.ndarray, ...]:
    """For each run of ranks: its key (length and first rank), first sequence and offset."""
    rows, sequence = [], 0
    for b in bins:
        offset = 0
        for length, rank in b.slots:
            rows.append((length << 44 | rank, sequence, offset))
            offset += length
        sequence += b.count
    table = np.array(sorted(rows) or [(0, 0, 0)], np.int64)
    return table[:, 0], table[:, 1], table[:, 2]


def pack(pieces: DataFrame, order: list[str], size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is between 1 and ``size``.

    Every row stays with its columns; pieces of one sequence lie side by side
    from offset 0.  ``order`` names columns that make the result repeatable;
    rows equal in them are interchangeable.
    """
    fixed = save(pieces, "pieces")
    counted = {r["length"]: r["count"] for r in fixed.groupBy("length").count().collect()}  # ``size`` rows at most
    keys, sequences, offsets = _places(plan_packing(counted, size))
    below, total = np.zeros(size + 2, np.int64), 0
    for length in range(1, size + 1):
        below[length] = total
        total += counted.get(length, 0)

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        wide = length.to_numpy(np.int64)
        key = wide << 44 | (number.to_numpy(np.int64) - 1 - below[wide])
        at = np.searchsorted(keys, key, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + key - keys[at], "offset": offsets[at]})

    numbered = assign_keys(fixed, "_number", ["length", *order])
    return numbered.withColumn("_place", place("length", "_number")).select(*pieces.columns, "_place.*")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a digest of its tokens."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    pieces = tokenize_pieces(docs, vocabulary).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, ["doc_id", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
