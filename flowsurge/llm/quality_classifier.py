"""Quality classifier: which of two zstandard dictionaries shrinks a text more.

One dictionary is built from texts labelled good, one from texts labelled bad.
The difference of the two compressed sizes, over their sum, tells which kind a
text resembles. A small logistic model turns it, with the text's length and
overall ratio, into a probability of being good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import text_slices

DICTIONARY_BYTES = 112_640
PIECE_BYTES = 2_000
LEVEL = 3


@dataclass(frozen=True)
class Model:
    """Two dictionaries, and the centre, spread and weights of the calibration's features."""

    good: bytes
    bad: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray


def _codecs(*dictionaries: bytes) -> list[zstandard.ZstdCompressor]:
    found = []
    for data in dictionaries:
        d = zstandard.ZstdCompressionDict(data)
        d.precompute_compress(level=LEVEL)
        found.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False, write_dict_id=False))
    return found


def _sizes(texts: list[str | None], codecs: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """For each text: plain bytes and compressed bytes by either dictionary."""
    raw = [(x or "").encode() for x in texts]
    return np.array([(len(x), *(len(c.compress(x)) for c in codecs)) for x in raw], float).reshape(-1, 3)


def _features(sizes: np.ndarray) -> np.ndarray:
    plain, good, bad = sizes.T
    lean = np.clip(40 * (bad - good) / (bad + good), -8, 8)
    density = np.log((good + bad) / 2 / (plain + 1))
    length = np.log(plain + 1) / 10
    one = np.ones_like(lean)
    return np.stack(
        [one, lean, density, length, lean**2, density**2, length**2, lean * density, lean * length, density * length], 1
    )


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton steps that are halved until they help."""

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.logaddexp(0, z).sum() - y @ z + ridge / 2 * w @ w)

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        size = 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return w


def fit_texts(texts: list[str | None], good: list[int]) -> Model:
    """Fit on texts in memory: every other one builds the dictionaries, the rest calibrate.

    Needs texts of both kinds; too few of them raise ValueError.
    """
    marks = np.array(good, bool)
    build = np.zeros(len(texts), bool)
    for kind in (True, False):
        build[np.flatnonzero(marks == kind)[::2]] = True
    dictionaries = []
    for kind in (True, False):
        raw = [(texts[i] or "").encode() for i in np.flatnonzero(build & (marks == kind))]
        pieces = [x[at : at + PIECE_BYTES] for x in raw for at in range(0, len(x), PIECE_BYTES)]
        if sum(map(len, pieces)) < 2_000:
            raise ValueError("too few labelled texts of either quality to build a dictionary")
        size = min(DICTIONARY_BYTES, sum(map(len, pieces)) // 4)
        try:
            dictionaries.append(zstandard.train_dictionary(size, pieces).as_bytes())
        except zstandard.ZstdError:  # too few or too uniform pieces: their plain text serves as well
            dictionaries.append(b"".join(pieces)[-size:])
    x = _features(_sizes([texts[i] for i in np.flatnonzero(~build)], _codecs(*dictionaries)))
    centre, spread = x.mean(0), x.std(0) + 1e-9
    centre[0], spread[0] = 0, 1
    return Model(*dictionaries, centre, spread, _logistic((x - centre) / spread, marks[~build].astype(float)))


def _drawn(labels: DataFrame, counts: dict[int, int], at_most: int) -> DataFrame:
    """About `at_most` labels of either quality, drawn by a hash of doc_id; `counts` says how many there are."""
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / (1 << 32)
    share = F.when(F.col("quality") == 1, at_most / max(1, counts.get(1, 0))).otherwise(at_most / max(1, counts.get(0, 0)))
    return labels.where(drawn < share)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> Model | None:
    """Fit on about `max_rows` labelled documents, half of them (at most) of either quality.

    `labels` has (doc_id, quality), 1 for good and 0 for bad; other rows are ignored. A
    hash of doc_id chooses rows, so reruns choose the same. The bound makes the labelled side of
    the join and the texts brought to the driver small. Without labelled texts of both kinds,
    empty tables among them, there is no model: None.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
    counts = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    chosen = F.broadcast(_drawn(known, counts, max_rows // 2))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "quality").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    quality = rows["quality"].to_pylist()
    return fit_texts(rows["text"].to_pylist(), quality) if len(set(quality)) == 2 else None


def quality_score(text: Column, model: Model | None) -> Column:
    """Probability from 0 to 1 that a text is good; NULL counts as an empty text. Without a model it is one half."""
    if model is None:
        return F.lit(0.5)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codecs = _codecs(model.good, model.bad)
        for batch in batches:
            sizes = [_sizes(batch.slice(a, b - a).to_pylist(), codecs) for a, b in text_slices(batch)]
            x = (_features(np.concatenate([np.zeros((0, 3)), *sizes])) - model.centre) / model.spread
            yield pa.array(1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30))))

    return F.arrow_udf(score, "double")(text)
