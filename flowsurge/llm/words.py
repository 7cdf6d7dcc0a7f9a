"""Words, word windows and shingle sets of whole batches of texts, as numpy arrays.

A word is a run of bytes other than ASCII white space (`[^\\x20\\x09-\\x0D]+`).
Texts are taken from Arrow buffers as UTF-8 and hashed in bulk, so no Python
string is made per word. Codes are 64-bit and depend only on the words, never
on the process, so tasks on different machines agree on them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_VALUE[_SPACE] = 0
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grown as longer texts arrive."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int]]:
    """Row ranges with about SLICE_BYTES of text each; a longer text is a range of its own.

    This bounds the memory of the numpy work whatever the size of an Arrow batch.
    """
    if not len(texts):
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    yield from itertools.pairwise([0, *cuts.tolist(), len(texts)])


@dataclass
class Words:
    """Words of a batch: byte spans and codes in text order, and where each text begins."""

    data: np.ndarray  # UTF-8 bytes of all texts
    text_starts: np.ndarray  # byte offset of each text, and the end
    starts: np.ndarray  # byte offset of each word
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words
    codes: np.ndarray  # 64-bit code of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def grams(self, k: int) -> np.ndarray:
        """Code of the k words that begin at each word, running past the end of a text."""
        out, width = None, 0
        power, size = self.codes, 1
        while k:
            if k & 1:
                out = power if out is None else _join(out, width, power, size)
                width += size
            k >>= 1
            if k:
                power = _join(power, size, power, size)
                size *= 2
        return mix(out + np.uint64(width))

    def recoded(self) -> Words:
        """The same words with other codes, to tell apart what one code of 64 bits might not."""
        return replace(self, codes=mix(self.codes ^ np.uint64(0xA0761D6478BD642F)))

    def complete(self, k: int) -> np.ndarray:
        """Whether the k words that begin at each word all belong to its text."""
        return np.arange(len(self.codes)) + k <= np.repeat(self.first[1:], self.counts)

    def shingle_sets(self, k: int) -> list[np.ndarray]:
        """Sorted distinct codes of each text's k-word shingles.

        A text with fewer words has its whole word sequence as its one shingle;
        a text without words has an empty set.
        """
        counts, grams = self.counts, self.grams(k)
        short = {n: self.grams(n) for n in range(1, k) if (counts == n).any()}
        found = []
        for a, n in zip(self.first[:-1].tolist(), counts.tolist()):
            found.append(np.unique(grams[a : a + n - k + 1]) if n >= k else short[n][a : a + 1] if n else grams[:0])
        return found


def _join(left: np.ndarray, width: int, right: np.ndarray, right_width: int) -> np.ndarray:
    """Codes of the `width` words of left followed by the `right_width` words of right."""
    out = left * np.uint64(pow(int(_STEP), right_width, 1 << 64))
    if width < len(out):
        out[: len(out) - width] += right[width:]
    return out


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Find and code the words of every text; NULL counts as empty. `lower` maps A-Z to a-z first."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, values = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8)[at[0] : at[-1]] if values is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = at[(at > 0) & (at < len(data))]  # texts lie side by side without a separator
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if len(starts):
        sums = np.add.reduceat(_VALUE[data] * _power(_BASE, len(data)), starts)
        codes = mix(sums * _power(_BASE_INVERSE, len(data))[starts])
    else:
        codes = np.zeros(0, np.uint64)
    return Words(data, at, starts, ends, np.searchsorted(starts, at), codes)
