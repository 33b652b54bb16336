"""SentencePiece encoding of whole texts by rounds of merges over flat arrays.

The symbols of many words lie side by side in one array.  Each round finds the
best-ranked pair of neighbours within every word, joins all its occurrences
from the left, and drops the words that hold no further pair, until none is
left.  A piece never ranks before the pieces it was made of, so joining equal
pairs together gives what joining them one by one gives.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType

SPACE = "▁"  # stands for a space inside pieces
CACHED_WORDS = 300_000
SLICE_CHARACTERS = 1 << 20
_SPACED = re.compile(" +[^ ]*")
_NONE = np.iinfo(np.int32).max
_SIDE = 22  # bits of one symbol in the key of a pair

codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """The pieces of a SentencePiece BPE model and the pairs that make them.

    Models that rewrite text before encoding it are refused.  A character that
    is no piece is encoded as its UTF-8 bytes.  Spaces that no other piece takes
    are joined last, into the longest pieces of spaces from the left.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize("ﬁ  A ") != f"{SPACE}ﬁ{SPACE * 2}A{SPACE}":
            raise ValueError(f"{path} rewrites text before encoding it")
        every = range(model.get_piece_size())
        pieces = model.id_to_piece(list(every))
        self.byte = np.zeros(256, np.int64)
        self.text: list[bytes] = []
        normal: dict[str, int] = {}
        for i, piece in zip(every, pieces, strict=True):
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte[value] = i
                self.text.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                self.text.append(b"" if model.is_control(i) else model.decode([i]).encode())
            else:
                normal[piece] = i
                self.text.append(piece.replace(SPACE, " ").encode())
        self.control = np.array([model.is_control(i) for i in every])
        self.leads = np.array([p[0] == SPACE for p in pieces])
        # Characters that are no piece get numbers above all pieces, which no pair holds.
        self.symbol = len(pieces) + np.arange(0x110000)
        for piece, i in normal.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self.size = len(pieces)
        longest = max(len(p) for p in normal if not p.strip(SPACE))
        # What each place of a run of spaces holds, by the run's length.
        self.spaces = np.full((longest + 1, longest), -1, np.int64)
        for length in range(1, longest + 1):
            at = 0
            while at < length:
                size = max(n for n in range(1, length - at + 1) if SPACE * n in normal)
                self.spaces[length, at] = normal[SPACE * size]
                at += size
        by_rank = sorted((p for p in normal if len(p) > 1 and p.strip(SPACE)), key=lambda p: -model.get_score(normal[p]))
        made = [
            (normal[p[:k]] << _SIDE | normal[p[k:]], rank)
            for rank, p in enumerate(by_rank) for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal
        ]
        keys, ranks = np.array(sorted(made), np.int64).reshape(-1, 2).T
        self.keys, self.ranks = np.append(keys, np.iinfo(np.int64).max), np.append(ranks, _NONE)
        self.made = np.array([normal[p] for p in by_rank], np.int64)
        self.cache: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the piece that each pair makes, or the largest number if it makes none."""
        key = left << _SIDE | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, after one space, as little-endian 32-bit numbers."""
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        joined = (SPACE + SPACE.join(words)).replace(" ", SPACE)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        done = np.full(len(points), -1, np.int64)
        ids, place, starts = self.symbol[points], np.arange(len(points)), np.cumsum(size) - size
        rank = np.append(self._rank(ids[:-1], ids[1:]), _NONE)
        rank[starts[1:] - 1] = _NONE
        while len(ids):
            best = np.minimum.reduceat(rank, starts)
            open_ = best < _NONE
            if not open_.all():
                length = np.diff(np.append(starts, len(ids)))
                stays = np.repeat(open_, length)
                done[place[~stays]] = ids[~stays]
                ids, place, rank = ids[stays], place[stays], rank[stays]
                best, length = best[open_], length[open_]
                starts = np.cumsum(length) - length
                if not len(ids):
                    break
            length = np.diff(np.append(starts, len(ids)))
            hit = np.flatnonzero(rank == np.repeat(best, length))
            # In a row of overlapping pairs every other one is joined, from the left.
            row = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            hit = hit[(hit - np.repeat(hit[row], np.diff(np.append(row, len(hit))))) % 2 == 0]
            ids[hit] = self.made[rank[hit]]
            keep = np.ones(len(ids), bool)
            keep[hit + 1] = False
            last = np.append(starts[1:], len(ids)) - 1  # each word's last symbol, which may be gone now
            ends = np.zeros(len(ids), bool)
            ends[last] = True
            ends[hit] |= ends[hit + 1]
            before = np.cumsum(keep) - 1
            starts, at = before[starts], before[hit]
            ids, place, rank, ends = ids[keep], place[keep], rank[keep], ends[keep]
            at = np.unique(np.concatenate([at, at[at > 0] - 1]))
            inner = at[~ends[at]]
            rank[at] = _NONE
            rank[inner] = self._rank(ids[inner], ids[inner + 1])
        return self._cut(done, points, np.cumsum(size))

    def _cut(self, done: np.ndarray, points: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """The ids left at their places, word by word, with spaces joined and unknown characters as bytes."""
        kept = np.flatnonzero(done >= 0)
        space = np.flatnonzero(done[kept] == self.symbol[ord(SPACE)])
        new_run = np.diff(space, prepend=-2) != 1
        new_run |= np.isin(kept[space], stops)
        run = np.flatnonzero(new_run)
        length = np.diff(np.append(run, len(space)))
        if (length > 1).any():
            longest = self.spaces.shape[1]
            whole, offset = np.divmod(np.arange(len(space)) - np.repeat(run, length), longest)
            left = np.repeat(length, length) - whole * longest
            done[kept[space]] = self.spaces[np.minimum(left, longest), offset]
            kept = np.flatnonzero(done >= 0)
        ids, bounds = done[kept], np.searchsorted(kept, np.concatenate([[0], stops]))
        unknown = np.flatnonzero(ids >= self.size)
        if len(unknown):
            raw = [chr(c).encode("utf-8", "surrogatepass") for c in points[kept[unknown]].tolist()]
            count = np.ones(len(ids), np.int64)
            count[unknown] = [len(r) for r in raw]
            ids, is_byte = np.repeat(ids, count), np.repeat(ids >= self.size, count)
            ids[is_byte] = self.byte[np.frombuffer(b"".join(raw), np.uint8)]
            bounds = np.concatenate([[0], np.cumsum(count)])[bounds]
        whole, at = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
        return [whole[a:b] for a, b in zip(at, at[1:], strict=False)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null or empty text has none."""
        parts = [self._words(t) if t else [] for t in texts]
        new = set().union(*parts) - self.cache.keys()
        if new:
            if len(self.cache) + len(new) > CACHED_WORDS:  # keep what is in use
                self.cache = {w: self.cache[w] for w in set().union(*parts) - new}
            self._learn(list(new))
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, p)), "<u4") for p in parts]

    @staticmethod
    def _words(text: str) -> list[str]:
        """The words of a text without the one space before each; further spaces lead the word they precede."""
        if SPACE in text:
            text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " ":
            return [w[1:] for w in _SPACED.findall(" " + text)]
        return text.split(" ")

    def _learn(self, words: list[str]) -> None:
        ends = np.cumsum([len(w) + 1 for w in words])
        at = 0
        while at < len(words):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_CHARACTERS, "right")))
            self.cache.update(zip(words[at:stop], self.merge(words[at:stop]), strict=True))
            at = stop

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids`` without the space that encoding puts first; each broken byte becomes U+FFFD."""
        parts, control = [ids], self.control[ids]
        if control.any():  # these have no text, but bytes on either side are no character
            parts, ids = np.split(ids, np.flatnonzero(control)), ids[~control]
        text = "".join(
            b"".join(map(self.text.__getitem__, p.tolist())).decode("utf-8", "replace_each_byte") for p in parts
        )
        return text[1:] if len(ids) and self.leads[ids[0]] else text


@lru_cache(maxsize=1)
def load_model(path: str) -> PieceModel:
    """The pieces of a model file, read once per Python process."""
    return PieceModel(path)


def _slices(texts: pa.Array):
    """Lists of texts of about ``SLICE_CHARACTERS`` in total, so that working memory stays bounded."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_CHARACTERS, "right")))
        yield texts.slice(at, stop - at).to_pylist()
        at = stop


def _ids_of(model: str, texts: pa.Array) -> pa.ListArray:
    """The piece ids of each text."""
    pieces, parts = load_model(model), []
    for some in _slices(texts):
        coded = pieces.encode(some)
        bounds = np.cumsum([0, *map(len, coded)], dtype=np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(coded).view(np.int32))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def _texts_of(model: str, arrays: pa.ListArray) -> pa.StringArray:
    """The text of each array of piece ids."""
    pieces, parts = load_model(model), []
    for at in range(0, len(arrays), 256):
        some = arrays.slice(at, 256)
        flat, size = some.flatten().to_numpy(), pc.fill_null(pc.list_value_length(some), 0).to_numpy()
        stop = np.cumsum(size)
        parts.append(pa.array([pieces.decode(flat[b - n : b]) for b, n in zip(stop, size, strict=True)], pa.string()))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def encode(docs: DataFrame, model: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add ``into``, the piece ids of ``text`` as an array; all rows and other columns stay.

    ``model`` is a file that every executor can read.  A null or empty text
    gives an empty array.
    """

    @arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        return _ids_of(model, texts)

    return docs.withColumn(into, ids(F.col(f"`{text}`")))


def decode(tokens: DataFrame, model: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add ``into``, the text of the piece ids in ``ids``; a null array gives an empty text."""

    @arrow_udf(StringType())
    def texts(arrays: pa.Array) -> pa.Array:
        return _texts_of(model, arrays)

    return tokens.withColumn(into, texts(F.col(f"`{ids}`")))


def encode_and_decode(docs: DataFrame, model: str, text: str = "text", into: str = "coded") -> DataFrame:
    """Add ``into`` with the fields ``ids`` and ``decoded``, both made in one pass over ``text``."""

    @arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        ids = _ids_of(model, texts)
        return pa.StructArray.from_arrays([ids, _texts_of(model, ids)], ["ids", "decoded"])

    return docs.withColumn(into, both(F.col(f"`{text}`")))


def piece_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, model).select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
