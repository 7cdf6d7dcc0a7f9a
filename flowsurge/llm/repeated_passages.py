"""Substring dedup: remove passages of 50 words or more that an earlier document has too.

A window's minimiser is the smallest code among the 16-word runs in it. Neighbouring
windows mostly share their minimiser, and travel together as one packed string to its bucket,
where sorting finds equal windows. Equal windows have the same minimiser, so
strings whose minimiser only one document has are not sent at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved
from .words import SLICE_BYTES, Words, text_slices, words_of

WINDOW = 50
RUN = 16
# Windows of a minimiser that more documents share are dealt out one by one.
MOST_IN_BUCKET = 20_000


def _minimisers(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start of every complete window, and its minimiser."""
    least, width, wanted = words.grams(RUN), 1, WINDOW - RUN + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least, np.concatenate([least[step:], least[:step]]))
        width += step
    starts = np.flatnonzero(words.complete(WINDOW))
    return starts, least[starts].view(np.int64)


def _stretches(starts: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of consecutive starts with equal values."""
    if not len(starts):
        return starts, starts
    cut = np.diff(starts) != 1
    for value in values:
        cut |= value[1:] != value[:-1]
    cuts = np.flatnonzero(cut)
    return np.concatenate([[0], cuts + 1]), np.concatenate([cuts, [len(starts) - 1]])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (key, text): each document's distinct minimisers."""
    for batch in batches:
        for a, b in text_slices(batch.column(1)):
            words = words_of(batch.column(1).slice(a, b - a))
            starts, least = _minimisers(words)
            owner = words.of()[starts]
            first, _ = _stretches(starts, least, owner)
            rows = np.unique(np.stack([owner[first], least[first]], 1), axis=0)
            keys = batch.column(0).slice(a, b - a).take(pa.array(rows[:, 0]))
            yield pa.record_batch([keys, pa.array(rows[:, 1])], ["key", "anchor"])


def _packed(batches: Iterator[pa.RecordBatch], single: bool) -> Iterator[pa.RecordBatch]:
    """From (key, text, anchors): the strings to send, as (bucket, key, start, packed).

    `single`: send each window by itself, to the bucket that its own words name.
    """
    for batch in batches:
        for a, b in text_slices(batch.column(1)):
            words = words_of(batch.column(1).slice(a, b - a))
            starts, least = _minimisers(words)
            owner = words.of()[starts]
            first, last = _stretches(starts, owner) if single else _stretches(starts, least, owner)
            edges = np.searchsorted(owner, np.arange(b - a + 1))
            sent = np.zeros(len(starts), bool)
            for i in range(b - a):
                own = slice(edges[i], edges[i + 1])
                sent[own] = np.isin(least[own], batch.column(2)[a + i].values.to_numpy())
            if single:
                first = last = np.flatnonzero(sent)
                bucket = words.grams(WINDOW)[starts[first]].view(np.int64)
            else:
                first, last = first[sent[first]], last[sent[first]]
                bucket = least[first]
            begin, end = words.starts[starts[first]], words.ends[starts[last] + WINDOW - 1]
            texts = [b" ".join(words.data[x:y].tobytes().split()) for x, y in zip(begin.tolist(), end.tolist())]
            keys = batch.column(0).slice(a, b - a).take(pa.array(owner[first]))
            place = (starts[first] - words.first[owner[first]]).astype(np.int32)
            yield pa.record_batch(
                [pa.array(bucket), keys, pa.array(place), pa.array(texts, pa.binary())], ["bucket", "key", "start", "packed"]
            )


def _repeats(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Word spans covered by windows that a smaller key has too; `rows` holds whole buckets sorted by key."""
    words = words_of(rows.column(3).cast(pa.string()))
    starts = np.flatnonzero(words.complete(WINDOW))
    one, two = (codes[starts] for codes in (words.grams(WINDOW), words.recoded().grams(WINDOW)))
    owner = words.of()[starts]
    key = pc.dictionary_encode(rows.column(1)).indices.to_numpy()[owner]
    order = np.lexsort((two, one))  # keeps the order of equal windows, so the first has the smallest key
    fresh = np.ones(len(order), bool)
    fresh[1:] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
    earliest = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    repeated = np.zeros(len(order), bool)
    repeated[order] = key[order] != key[earliest]
    starts, owner = starts[repeated], owner[repeated]
    first, last = _stretches(starts, owner)
    offset = rows.column(2).to_numpy()[owner[first]] - words.first[owner[first]]
    spans = [(starts[x] + offset + more).astype(np.int32) for x, more in ((first, 0), (last, WINDOW))]
    return pa.record_batch([rows.column(1).take(pa.array(owner[first])), *map(pa.array, spans)], ["key", "start", "end"])


def _search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`_repeats` of a partition sorted by bucket and key, some whole buckets at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.column(3).nbytes for x in held) < SLICE_BYTES:
            continue
        rows = pa.concat_batches(held)
        buckets = rows.column(0).to_numpy()
        cut = int(np.searchsorted(buckets, buckets[-1]))
        if cut:
            yield _repeats(rows.slice(0, cut))
        held = [rows.slice(cut)]
    if held:
        yield _repeats(pa.concat_batches(held))


def _without(text: str | None, spans: list[dict] | None) -> tuple[int, int, str]:
    """Number of words, number removed, and the kept words joined by spaces."""
    words = (text or "").encode().split()
    kept, at = [], 0
    for span in sorted(spans or (), key=lambda s: s["start"]):
        kept += words[at : max(span["start"], at)]
        at = max(at, span["end"])
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in text_slices(batch.column(1)):
            part = batch.slice(a, b - a)
            rows = [_without(text, spans) for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
            n_words, n_removed, kept = zip(*rows)
            yield pa.record_batch(
                [part.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["key", "n_words", "n_removed", "kept_text"],
            )


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", most_in_bucket: int = MOST_IN_BUCKET
) -> DataFrame:
    """(key, n_words, n_removed, kept_text): each text without the words of repeated windows.

    A word is removed if a window of 50 words around it also occurs in a document
    with a smaller key; windows are judged on the input. Kept words are joined by single
    spaces. NULL texts have no words. Rows without a key keep theirs. Rows that share a key
    count as one document, and each loses the words at the places found in any of them.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = texts.where("key IS NOT NULL")
    anchors = known.mapInArrow(_anchors, f"key {kind}, anchor long")
    shared = anchors.groupBy("anchor").agg(F.min("key").alias("a"), F.max("key").alias("b"), F.count("*").alias("n"))
    shared = shared.where("a < b").select("anchor", (F.col("n") > most_in_bucket).alias("common"))
    owned = saved(anchors.join(shared, "anchor").groupBy("key", "common").agg(F.collect_set("anchor").alias("anchors")), "anchors")

    def packed(common: bool) -> DataFrame:
        chosen = owned.where(F.col("common") == common).select("key", "anchors")
        rows = known.join(chosen, "key").select("key", "text", "anchors")
        return rows.mapInArrow(lambda batches: _packed(batches, common), f"bucket long, key {kind}, start int, packed binary")

    spans = (
        packed(False)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "key", "start")
        .mapInArrow(_search_buckets, f"key {kind}, start int, end int")
    )
    if not owned.where("common").isEmpty():
        windows = packed(True).select("key", "start", F.sha2("packed", 256).alias("window"))
        earliest = windows.groupBy("window").agg(F.min("key").alias("first"))
        later = windows.join(earliest, "window").where("key > first")
        spans = spans.unionAll(later.select("key", "start", (F.col("start") + WINDOW).alias("end")))
    found = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cleaned = texts.join(found, "key", "left").select("key", "text", "spans")
    return cleaned.mapInArrow(
        _cleaned, f"key {kind}, n_words long, n_removed long, kept_text string"
    ).withColumnRenamed("key", key)
