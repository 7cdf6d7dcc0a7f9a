"""Quality rules: repetition counts and compression bands.

Plain counts (words, symbols, repeated lines and windows) come from the word
codes of `words.py`. The bands compare how far zstandard shrinks a text with
what prose of that length gives: text that shrinks much more is repetitive,
text that hardly shrinks is noise, such as encoded binary data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import Words, text_slices, words_of

# From this many UTF-8 bytes on: lowest and highest ratio of plain to compressed size. The lowest lies
# just under what good prose gives. Base64 stays below it from 400 bytes on, hexadecimal digits from 3,200.
BANDS = [(0, 0.0, 3.0), (150, 1.1, 3.0), (400, 1.35, 3.5), (800, 1.5, 3.5), (1600, 1.75, 4.0), (3200, 1.95, 4.0), (12800, 2.15, 5.0)]
CHUNK_BYTES = 2048
# A text is rejected when more than this share of its chunks lies outside the band.
MAX_BAD_CHUNKS = 0.4
REPEAT_WINDOW = 8

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, bad_chunks double, kept boolean"
)
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def in_band(plain: int, packed: int) -> bool:
    """Whether a compressed size is usual for prose of that length."""
    low, high = next((low, high) for least, low, high in reversed(BANDS) if plain >= least)
    return low <= plain / packed <= high


def compression(text: bytes, codec: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of its chunks outside the band, and the verdict."""
    if not text:
        return 1.0, 0.0, True
    packed = len(codec.compress(text))
    whole = in_band(len(text), packed)
    if len(text) <= CHUNK_BYTES:
        return len(text) / packed, float(not whole), whole
    chunks = [text[at : at + CHUNK_BYTES] for at in range(0, len(text), CHUNK_BYTES)]
    bad = sum(not in_band(len(c), len(codec.compress(c))) for c in chunks) / len(chunks)
    return len(text) / packed, bad, whole and bad <= MAX_BAD_CHUNKS


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repeated_words(words: Words, k: int = REPEAT_WINDOW) -> np.ndarray:
    """For each text, its words inside a window of k words that occurs twice or more in it."""
    grams, counts, found = words.grams(k), words.counts, []
    for a, n in zip(words.first[:-1].tolist(), counts.tolist()):
        if n <= k:
            found.append(0)
            continue
        own = grams[a : a + n - k + 1]
        order = np.argsort(own)
        same = own[order[1:]] == own[order[:-1]]
        if not same.any():
            found.append(0)
            continue
        edges = np.zeros(n + 1, np.int64)
        starts = np.union1d(order[1:][same], order[:-1][same])
        edges[starts] += 1
        edges[starts + k] -= 1
        found.append(int((np.cumsum(edges) > 0).sum()))
    return np.array(found, np.int64)


def _within(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Flags set between consecutive edges."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(sums[edges])


def text_rules(text: Column) -> Column:
    """The rules' counts and verdict for each text, as a struct with the fields of RESULT.

    `base_failed` holds for texts of under 20 words, or with over 30% of their
    words in repeated windows. `kept` needs the compression bands too. NULL
    counts as an empty text: no words, so it fails.
    """

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            parts = [_measure(batch.slice(a, b - a), codec) for a, b in text_slices(batch)]
            yield pa.concat_arrays(parts) if parts else _measure(batch, codec)

    return F.arrow_udf(measure, RESULT)(text)


def _measure(texts: pa.Array, codec: zstandard.ZstdCompressor) -> pa.Array:
    words = words_of(texts)
    edges = words.text_starts
    is_char = (words.data & 0xC0) != 0x80
    spaces = np.isin(words.data, np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))
    n_words, repeats = words.counts, repeated_words(words)
    raw = [words.data[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
    ratio, bad, usual = zip(*(compression(x, codec) for x in raw)) if raw else ((), (), ())
    failed = (n_words < 20) | (100 * repeats > 30 * n_words)
    columns = {
        "n_words": n_words,
        "word_chars": _within(is_char & ~spaces, edges),
        "n_symbols": _within(_SYMBOL[words.data], edges),
        "n_dup_lines": np.array([repeated_lines(x) for x in raw], np.int64),
        "n_repeat_words": repeats,
        "base_failed": failed,
        "ratio": np.array(ratio, float),
        "bad_chunks": np.array(bad, float),
        "kept": ~failed & np.array(usual, bool),
    }
    return pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))
