"""Hashed text features, computed over whole byte or character arrays at once.

Every function takes one text and returns bucket numbers in a table of
``2 ** BITS`` weights. Texts are cut into pieces of ``PIECE`` characters while
they are hashed, so memory stays bounded for texts of any length; no character
is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 20
PIECE = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_REPEAT = np.uint64(0x5851F42D4C957F2D)
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(64, _STEP, dtype=np.uint64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _bucket(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes and keep their top bits."""
    return (((hashes ^ (hashes >> np.uint64(29))) * _MIX) >> np.uint64(64 - BITS)).astype(np.int64)


def _tokens(data: np.ndarray) -> np.ndarray:
    """A hash for each run of letters and digits, and for each run of other visible bytes."""
    space = _SPACE[data]
    kind = np.where(space, 0, np.where(_ALNUM[data], 1, 2))
    starts = np.flatnonzero(np.diff(kind, prepend=-1))
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = np.diff(starts, append=len(data))
    offset = np.arange(len(data)) - np.repeat(starts, lengths)
    sums = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * _POWERS[offset & 63], starts)
    return sums[kind[starts] > 0]


def _pieces(data: bytes) -> Iterator[bytes]:
    """Cut at white space where there is any, so that words stay whole."""
    start = 0
    while start < len(data):
        end = min(len(data), start + PIECE)
        if end < len(data):
            end = max(data.rfind(b" ", start + 1, end), data.rfind(b"\n", start + 1, end), 0) or end
        yield data[start:end]
        start = end


def word_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of a text, with their share of the text's length-one vector.

    A word that only repeats the one before it counts as a repeat mark, so that
    stuttering text looks alike whatever word it repeats. Null and empty texts
    have no features.
    """
    found = []
    with np.errstate(over="ignore"):
        for piece in _pieces((text or "").encode("utf-8", "replace")):
            words = _tokens(np.frombuffer(piece, dtype=np.uint8))
            if len(words) > 1:
                words[1:][words[1:] == words[:-1]] = _REPEAT
            found += [_bucket(words), _bucket(words[:-1] * _STEP + words[1:])]
    if not found:
        return np.empty(0, dtype=np.int64), np.empty(0)
    buckets, counts = np.unique(np.concatenate(found), return_counts=True)
    values = np.log1p(counts)
    return buckets, values / max(np.sqrt(values @ values), 1e-12)


class CharNgrams:
    """Distinct character n-grams of a text, letters in lower case."""

    def __init__(self, sizes: tuple[int, ...] = (4, 5, 6)):
        self.sizes = sizes
        self._seen_at = np.zeros(1 << BITS, dtype=np.int64)

    def _distinct(self, buckets: np.ndarray) -> np.ndarray:
        """Each bucket once: the place that wrote a bucket's cell last speaks for it."""
        places = np.arange(len(buckets))
        self._seen_at[buckets] = places
        return buckets[self._seen_at[buckets] == places]

    def __call__(self, text: str | None) -> np.ndarray:
        text, found, reach = text or "", [], max(self.sizes) - 1
        with np.errstate(over="ignore"):
            for start in range(0, len(text), PIECE):
                piece = f" {text[start:start + PIECE + reach].lower()} "
                chars = np.frombuffer(piece.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
                rolled, size = np.zeros(len(chars), dtype=np.uint64), 0
                for wanted in self.sizes:
                    while size < wanted and len(rolled):
                        rolled = rolled[:len(chars) - size] * _STEP + chars[size:]
                        size += 1
                        rolled = rolled[:len(chars) - size + 1]
                    found.append(self._distinct(_bucket(rolled + np.uint64(wanted))))
        return self._distinct(np.concatenate(found)) if found else np.empty(0, dtype=np.int64)
