"""Word hashing over whole texts, vectorised with NumPy.

Words are runs of characters other than space and the control characters
U+0009 to U+000D.  Each word gets a 64-bit hash of its UTF-8 bytes that is the
same in every process, so hashes can be joined across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SEGMENT_BYTES = 1 << 17
_U64 = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    code = np.arange(256, dtype=_U64)
    if fold_case:
        code[ord("A") : ord("Z") + 1] += _U64(32)
    values = mix(code + _U64(_MULTIPLIER))
    values[_SPACE] = 0
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, _U64)
    out[0] = 1
    return np.cumprod(out, dtype=_U64)


class _Powers:
    """Powers of the multiplier and of its inverse modulo 2**64, grown on demand."""

    up = _powers(SEGMENT_BYTES, _MULTIPLIER)
    down = _powers(SEGMENT_BYTES, pow(_MULTIPLIER, -1, 1 << 64))

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            return _powers(n, _MULTIPLIER), _powers(n, pow(_MULTIPLIER, -1, 1 << 64))
        return cls.up[:n], cls.down[:n]


def _segment(buffer: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words of one segment."""
    space = np.ones(len(buffer) + 2, bool)
    space[1:-1] = _SPACE[buffer]
    edge = np.flatnonzero(space[1:] != space[:-1])
    start, end = edge[::2], edge[1::2]
    up, down = _Powers.get(len(buffer) + 1)
    total = np.zeros(len(buffer) + 1, _U64)
    np.cumsum(values[buffer] * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(_U64)), start


def hash_words(texts: Iterable[str | None], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin.

    Text ``i`` holds the words ``hashes[bounds[i]:bounds[i + 1]]``; a null or
    blank text has none.  ``fold_case`` treats A-Z as a-z.  Long texts are
    hashed in segments cut at white space, so working memory stays small.
    """
    joined = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.fromiter((len(b) + 1 for b in joined), np.int64, len(joined))
    begin = np.concatenate([[0], np.cumsum(sizes)])
    buffer = np.frombuffer(b"\n".join([*joined, b""]), np.uint8)
    hashes, starts, at = [np.zeros(0, _U64)], [np.zeros(0, np.int64)], 0
    while at < len(buffer):
        stop = min(at + SEGMENT_BYTES - 1, len(buffer))
        if stop < len(buffer):
            gaps = np.flatnonzero(_SPACE[buffer[at:stop]])
            if len(gaps):
                stop = at + int(gaps[-1]) + 1
            else:
                rest = np.flatnonzero(_SPACE[buffer[stop:]])
                stop += int(rest[0]) + 1
        found, start = _segment(buffer[at:stop], _VALUES[fold_case])
        hashes.append(found)
        starts.append(start + at)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begin)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each window of ``width`` consecutive words, order included."""
    if len(words) < width:
        return words[:0]
    total = np.zeros(len(words) - width + 1, _U64)
    for k in range(width):
        total = total * _U64(0xD6E8FEB86659FD93) + words[k : len(words) - width + 1 + k]
    return mix(total)
