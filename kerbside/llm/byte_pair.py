"""Byte-pair encoding of whole texts by proposing tokens and verifying them.

Most words are what a greedy longest match makes of them.  So the longest
token is proposed at each position, and the proposal stands if every two
neighbouring tokens would also be encoded as these two on their own: merges
never reach further than that.  Only words that fail the test are merged pair
by pair.  Everything works on many words at once in NumPy arrays.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType

# White space as Unicode defines it; Python's \s also takes U+001C to U+001F.
_WHITE = "\t-\r \x85\xa0  -     　"
# Stretches that no token crosses, and the words within them.
_CHUNK = re.compile(rf" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)
_TRAILING = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalnum() and c != "'")
CACHED_CHUNKS = 300_000


def _split_words(chunk: str) -> list[str]:
    """The words of a chunk; plain words, alone or before punctuation, need no pattern."""
    if chunk[chunk[0] == " " :].isalpha():
        return [chunk]
    body = chunk.rstrip(_TRAILING)
    if body and body[body[0] == " " :].isalpha():
        return [body, chunk[len(body) :]]
    return _WORD.findall(chunk)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Table:
    """A fixed map from non-negative 64-bit keys to values, looked up for whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(len(keys) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, -1, np.int64)
        self.steps, left, slot = 0, np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.keys[slot] < 0
            first = np.unique(slot[free], return_index=True)[1]
            put = np.flatnonzero(free)[first]
            self.keys[slot[put]], self.values[slot[put]] = keys[left[put]], values[left[put]]
            rest = np.ones(len(left), bool)
            rest[put] = False
            left, slot = left[rest], (slot[rest] + 1) & ((1 << self.bits) - 1)
            self.steps += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        out, slot, todo = np.full(len(keys), -1, np.int64), self._slot(keys), np.arange(len(keys))
        while len(todo):
            at = self.keys[slot]
            hit = at == keys[todo]
            out[todo[hit]] = self.values[slot[hit]]
            more = ~hit & (at >= 0)
            todo, slot = todo[more], (slot[more] + 1) & ((1 << self.bits) - 1)
        return out


def _cut(ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The ids between neighbouring bounds, as little-endian 32-bit numbers."""
    joined, at = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
    return [joined[a:b] for a, b in zip(at, at[1:], strict=False)]


class PairMerger:
    """A byte-level vocabulary with its ranked merges, as the ``tokenizers`` library stores them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        vocab, merges, alphabet = stored["model"]["vocab"], stored["model"]["merges"], _byte_alphabet()
        ending = stored["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.bytes: list[bytes] = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            if token not in self.special:
                self.bytes[i] = bytes(alphabet[c] for c in (token.removesuffix(ending) if ending else token))
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        letters = sorted(alphabet, key=alphabet.get)
        self.single = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + ending] for c in letters])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left, right, whole = (np.array([vocab[f(p)] for p in pairs]) for f in (lambda p: p[0], lambda p: p[1], lambda p: p[0].removesuffix(ending) + p[1] if ending else p[0] + p[1]))
        self.merges = _Table(left << 20 | right, np.arange(len(pairs)))  # to the merge's rank
        self.merged = whole
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Encode by applying the first-ranked merge again and again.

        Returns each word's token ids as little-endian 32-bit numbers.  Words
        of similar length are merged side by side.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order, out, at = np.argsort(sizes, kind="stable"), [b""] * len(words), 0
        ordered = sizes[order]
        while at < len(order):
            width = int(ordered[at])
            stop = int(np.searchsorted(ordered, width + width // 4, "right"))
            group = order[at : min(stop, at + max(1, (1 << 18) // width))].tolist()
            for i, ids in zip(group, self._merge_block([words[i] for i in group]), strict=True):
                out[i] = ids
            at += len(group)
        return out

    def _merge_block(self, words: list[bytes]) -> list[bytes]:
        size = np.array([len(w) for w in words])
        width = int(size.max(initial=0)) + 2  # an empty place at either end of each word
        ids = np.full((len(words), width), -1, np.int64)
        ids[(np.arange(width) > 0) & (np.arange(width) <= size[:, None])] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        ids[np.arange(len(words)), size] = self.last[[w[-1] for w in words]]
        ids, none = ids.ravel(), np.int32(1 << 30)

        def ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            both = np.flatnonzero((left >= 0) & (right >= 0))
            found, out = self.merges.get(left[both] << 20 | right[both]), np.full(len(left), none)
            out[both] = np.where(found >= 0, found, none)
            return out

        before, after = np.arange(len(ids)) - 1, np.arange(len(ids)) + 1
        best = np.append(ranks(ids[:-1], ids[1:]), none).reshape(len(words), width)
        rows = np.arange(len(words))  # the words that ``best`` still holds
        while len(rows):
            column = best.argmin(1)
            rank = best[np.arange(len(rows)), column]
            open_ = rank < none
            if 4 * np.count_nonzero(open_) < 3 * len(rows):
                best, rows, column, rank = best[open_], rows[open_], column[open_], rank[open_]
                here = np.arange(len(rows))
            else:
                here = np.flatnonzero(open_)
                column, rank = column[here], rank[here]
            if not len(here):
                break
            base = rows[here] * width
            at = base + column
            gone = after[at]
            behind, ahead = before[at], after[gone]
            ids[at], ids[gone], after[at] = self.merged[rank], -1, ahead
            before[np.minimum(ahead, len(ids) - 1)] = at
            best[here, gone - base] = none
            best[here, column] = ranks(ids[at], ids[np.minimum(ahead, len(ids) - 1)])
            inner = column > 1
            best[here[inner], (behind - base)[inner]] = ranks(ids[behind[inner]], ids[at[inner]])
        kept = np.flatnonzero(ids >= 0)
        return _cut(ids[kept], np.searchsorted(kept, np.arange(len(words) + 1) * width))


class BytePairEncoder(PairMerger):
    """Encodes whole texts: tokens are proposed, verified, and merged exactly where that fails."""

    def __init__(self, path: str):
        super().__init__(path)
        special = set(self.special.values())
        self._build_trie([(b, i) for i, b in enumerate(self.bytes) if b and i not in special])
        self.pairs = np.zeros(0, np.int64)  # neighbours tried so far, sorted
        self.fits = np.zeros(0, bool)
        self.cache: dict[str, bytes] = {}

    def _build_trie(self, tokens: list[tuple[bytes, int]]) -> None:
        nodes, ends = {b"": 0}, {}
        keys, values = [], []
        for token, i in tokens:
            for k in range(1, len(token) + 1):
                if token[:k] not in nodes:
                    nodes[token[:k]] = len(nodes)
                    keys.append(nodes[token[: k - 1]] << 8 | token[k - 1])
                    values.append(nodes[token[:k]])
            ends[nodes[token]] = i
        self.trie = _Table(np.array(keys), np.array(values))
        self.ends = np.full(len(nodes), -1, np.int64)
        self.ends[list(ends)] = list(ends.values())

    def _propose(self, text: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token at each byte of the words joined in ``text``, and its length."""
        token, length = self.single[text], np.ones(len(text), np.int64)
        at, node, depth = np.arange(len(text)), np.zeros(len(text), np.int64), 0
        while len(at):
            node = self.trie.get(node << 8 | text[at + depth])
            alive = node >= 0
            at, node, depth = at[alive], node[alive], depth + 1
            end = self.ends[node]
            token[at[end >= 0]], length[at[end >= 0]] = end[end >= 0], depth
            inside = at + depth < stop[at]
            at, node = at[inside], node[inside]
        return token, length

    def _neighbours_fit(self, pairs: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens, joined, is encoded as this very pair."""
        if not len(pairs):
            return np.zeros(0, bool)
        at = np.minimum(np.searchsorted(self.pairs, pairs), max(len(self.pairs) - 1, 0))
        new = np.unique(pairs[self.pairs[at] != pairs] if len(self.pairs) else pairs)
        if len(new):
            left, right = new >> 20, new & ((1 << 20) - 1)
            alone = self.merge([self.bytes[a] + self.bytes[b] for a, b in zip(left.tolist(), right.tolist(), strict=True)])
            wanted = _cut(np.column_stack([left, right]).ravel(), np.arange(len(new) + 1) * 2)
            fits = np.array([a == b for a, b in zip(alone, wanted, strict=True)], bool)
            known = np.concatenate([self.pairs, new])
            order = np.argsort(known, kind="stable")
            self.pairs, self.fits = known[order], np.concatenate([self.fits, fits])[order]
            at = np.searchsorted(self.pairs, pairs)
        return self.fits[at]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word as little-endian 32-bit numbers; words hold at least one byte."""
        if not words:
            return []
        size = np.array([len(w) for w in words])
        stop = np.cumsum(size)
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        token, length = self._propose(text, np.repeat(stop, size))
        starts = np.zeros(len(text) + 1, bool)
        at = stop - size
        while len(at):
            starts[at] = True
            at = at + length[at]
            at = at[~starts[at]]
            at = at[at < len(text)]
        chosen = np.flatnonzero(starts[:-1])
        ids, owner = token[chosen], np.searchsorted(stop, chosen, "right")
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        fits = self._neighbours_fit(ids[inner] << 20 | ids[inner + 1])
        out = _cut(ids, np.searchsorted(owner, np.arange(len(words) + 1)))
        failed = np.unique(owner[inner[~fits]]).tolist()
        for i, exact in zip(failed, self.merge([words[i] for i in failed]), strict=True):
            out[i] = exact
        return out

    def _learn(self, chunks: set[str]) -> None:
        """Encode new chunks and remember them."""
        words = {c: _split_words(c) for c in chunks}
        flat = list(set(chain.from_iterable(words.values())))
        ids = dict(zip(flat, self.encode_words([w.encode("utf-8", "surrogatepass") for w in flat]), strict=True))
        self.cache.update((c, b"".join([ids[w] for w in parts])) for c, parts in words.items())

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null or empty text has none."""
        parts: list[list[str]] = []
        for text in texts:
            pieces = self.split_special.split(text) if text and self.split_special else [text or ""]
            parts.append([c for p in pieces for c in ([p] if p in self.special else _CHUNK.findall(p))])
        new = set().union(*parts) - self.cache.keys() - self.special.keys()
        if new:
            if len(self.cache) + len(new) > CACHED_CHUNKS:  # keep what is in use
                self.cache = {c: self.cache[c] for c in set().union(*parts) - new - self.special.keys()}
            self._learn(new)
            self.cache.update((t, np.array([i], "<u4").tobytes()) for t, i in self.special.items())
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, p)), "<u4") for p in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def load_encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, built once per Python process."""
    return BytePairEncoder(path)


def _slices(texts: pa.Array, characters: int = 1 << 21):
    """Lists of texts of about ``characters`` in total, so that working memory stays bounded."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = sizes[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(sizes, done + characters, "right")))
        yield texts.slice(at, stop - at).to_pylist()
        at = stop


def _ids_of(vocabulary: str, texts: pa.Array) -> pa.ListArray:
    """The token ids of each text."""
    encoder, parts = load_encoder(vocabulary), []
    for some in _slices(texts):
        coded = encoder.encode_batch(some)
        bounds = np.cumsum([0, *map(len, coded)], dtype=np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(coded).view(np.int32))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def _texts_of(vocabulary: str, arrays: pa.ListArray) -> pa.StringArray:
    """The text of each array of token ids."""
    encoder, parts = load_encoder(vocabulary), []
    for at in range(0, len(arrays), 256):
        some = arrays.slice(at, 256)
        flat, size = some.flatten().to_numpy(), pc.fill_null(pc.list_value_length(some), 0).to_numpy()
        stop = np.cumsum(size)
        parts.append(pa.array([encoder.decode(flat[b - n : b]) for b, n in zip(stop, size, strict=True)], pa.string()))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def encode(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add ``into``, the token ids of ``text`` as an array; all rows and columns stay.

    ``vocabulary`` is a file that every executor can read.  A null or empty
    text gives an empty array.
    """

    @arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        return _ids_of(vocabulary, texts)

    return docs.withColumn(into, ids(F.col(text)))


def decode(tokens: DataFrame, vocabulary: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add ``into``, the text of the token ids in ``ids``; a null array gives an empty text."""

    @arrow_udf(StringType())
    def texts(arrays: pa.Array) -> pa.Array:
        return _texts_of(vocabulary, arrays)

    return tokens.withColumn(into, texts(F.col(ids)))


def encode_and_decode(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "coded") -> DataFrame:
    """Add ``into`` with the fields ``ids`` and ``decoded``, both made in one pass over ``text``."""

    @arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        ids = _ids_of(vocabulary, texts)
        return pa.StructArray.from_arrays([ids, _texts_of(vocabulary, ids)], ["ids", "decoded"])

    return docs.withColumn(into, both(F.col(text)))


def round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, vocabulary).select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
