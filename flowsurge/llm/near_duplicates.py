"""N-gram Jaccard join: groups of documents linked by very similar shingle sets.

Candidates come from PartEnum signatures. The shingles' domain is halved again and again.
If two sets are similar, then in one half at least their shares are as similar, and
not empty, as a ratio of sums is never above all of its terms' ratios. So the halving follows
each set until its share is in the lowest size band, where similar shares differ by one shingle at most.
Such a share is split into three cells, of which two then agree: a signature for every
pair of cells is sure to be shared.

Documents that share signatures form a cluster, and each is compared with the
cluster's first document only. From these differences follow those from the cluster's most central
document, which most near copies are similar to. The others get a central document of their own, and so on: each has a
family. What is left to decide follows too: two similar documents of different families share one of the
rarest shingles by which they differ from the cluster's centre.
So neither a large group of near copies nor a passage that many documents share leads to all pairs. Links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved
from .components import connected_components
from .words import mix, text_slices, words_of

CELLS = 3
# Cells with fewer shingles than this say too little; the share's shingles are left out one by one instead.
LEAST_COVERED = 2
# Clusters are given further central documents while these bring together more documents than this.
FAMILY = 32


@dataclass(frozen=True)
class Similarity:
    """Shingles of `words` words; sets link when their Jaccard similarity is at least `percent` / 100."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if not 50 <= self.percent < 100:
            raise ValueError("percent must be from 50 to 99")

    def most_differences(self, size: int | np.ndarray) -> int | np.ndarray:
        """Most shingles by which a set of that size can differ from a similar one that is not smaller."""
        return size * (100 - self.percent) // self.percent

    @property
    def band_top(self) -> int:
        """Similar sets that are both smaller than this differ by one shingle at most."""
        return -(-(100 + self.percent) // (100 - self.percent))


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    return words_of(texts, lower=True).shingle_sets(words)


def _fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    """128 bits for each set, as two int64."""
    sums = [(mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)) for s in sets]
    return np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)


def _share_signatures(values: np.ndarray, sizes: np.ndarray, place: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of share, signature) rows of shares that are smaller than `top`; `place` tells where in the domain each lies."""
    share = np.repeat(np.arange(len(sizes)), sizes)
    codes = mix(values ^ np.uint64(0x2545F4914F6CDD1D))
    cell = share * CELLS + (codes % np.uint64(CELLS)).astype(np.int64)
    sums = np.zeros(len(sizes) * CELLS, np.uint64)
    np.add.at(sums, cell, codes)
    without = sizes[:, None] - np.bincount(cell, minlength=len(sums)).reshape(-1, CELLS)
    sums = sums.reshape(-1, CELLS)
    total = sums.sum(1, dtype=np.uint64)
    # Smaller shares are similar only if equal.
    by_cells = (without >= LEAST_COVERED) & (sizes >= top // 2)[:, None]
    whole = np.flatnonzero(~by_cells.all(1))
    some, left_out = np.nonzero(by_cells)
    one = np.flatnonzero(~by_cells.reshape(-1)[cell] & (sizes > top // 2)[share])
    signatures = [
        total[whole] + place[whole],
        total[some] - sums[some, left_out] + mix(place[some] + left_out.astype(np.uint64) + np.uint64(1)),
        total[share[one]] - codes[one] + place[share[one]],
    ]
    return np.concatenate([whole, some, share[one]]), mix(np.concatenate(signatures))


def part_signatures(sets: list[np.ndarray], like: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """(index of set, signature) rows; similar sets share a signature."""
    values = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    owners, signatures = [owner[:0]], [values[:0]]
    for depth in range(64):
        if not len(values):
            break
        # Sets are sorted, so a share of the domain is a run of values with equal leading bits.
        part = values >> np.uint64(64 - depth) if depth else np.zeros_like(values)
        starts = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])]))
        sizes = np.diff(np.append(starts, len(values)))
        small = sizes < like.band_top
        place = mix(part[starts[small]] * np.uint64(64) + np.uint64(depth))
        share, found = _share_signatures(values[np.repeat(small, sizes)], sizes[small], place, like.band_top)
        owners.append(owner[starts[small]][share])
        signatures.append(found)
        # A share that can be similar to one above the band is halved as well.
        halved = np.repeat(100 * sizes >= like.percent * like.band_top, sizes)
        values, owner = values[halved], owner[halved]
    return np.concatenate(owners), np.concatenate(signatures).view(np.int64)


def _chained(owner: np.ndarray, signature: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections in fewer rows: each signature once, and one of their own for every two sets that share any."""
    order = np.argsort(signature, kind="stable")
    owner, signature = owner[order], signature[order]
    new = np.concatenate([[True], signature[1:] != signature[:-1]])[: len(owner)]
    first = owner[np.flatnonzero(new)][np.cumsum(new) - 1]
    pairs = np.unique(np.stack([first, owner], 1)[first != owner], axis=0)
    codes = marks[:, 0].view(np.uint64)
    own = mix(codes[pairs[:, 0]] + mix(codes[pairs[:, 1]])).view(np.int64)
    return np.concatenate([owner[new], pairs.reshape(-1)]), np.concatenate([signature[new], np.repeat(own, 2)])


def _describe(docs: DataFrame, key: str, like: Similarity) -> DataFrame:
    """(key, size, a, b): size and fingerprint of each document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                sets = _sets(batch.column(1).slice(a, b - a), like.words)
                marks = _fingerprints(sets)
                size = pa.array([len(s) for s in sets], pa.int64())
                yield pa.record_batch(
                    [batch.column(0).slice(a, b - a), size, pa.array(marks[:, 0]), pa.array(marks[:, 1])], ["key", "size", "a", "b"]
                )

    return docs.mapInArrow(run, f"key {key}, size long, a long, b long")


def _signed(docs: DataFrame, key: str, like: Similarity) -> DataFrame:
    """(key, signature) rows that connect candidates.

    Of equal sets that a task meets, only the first is signed, and a signature that many
    near copies share leaves a slice of texts once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                sets = _sets(batch.column(1).slice(a, b - a), like.words)
                marks = _fingerprints(sets)
                for i, mark in enumerate(marks):
                    if (name := mark.tobytes()) in seen:
                        sets[i] = sets[i][:0]
                    seen.add(name)
                owner, signature = _chained(*part_signatures(sets, like), marks)
                keys = batch.column(0).slice(a, b - a).take(pa.array(owner))
                yield pa.record_batch([keys, pa.array(signature)], ["key", "signature"])

    return docs.mapInArrow(run, f"key {key}, signature long")


def _differences(pairs: DataFrame, key: str, like: Similarity) -> DataFrame:
    """From (key, text, first, first_text): size, and the shingles that only one of the two texts has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = object(), None
        for batch in batches:
            size, differ = [], []
            for start, end in text_slices(batch.column(1)):
                own_sets = _sets(batch.column(1).slice(start, end - start), like.words)
                for at, own in enumerate(own_sets, start):
                    if (name := batch.column(2)[at].as_py()) != last:
                        last, first = name, _sets(batch.column(3).slice(at, 1), like.words)[0]
                    size.append(len(own))
                    differ.append(np.setxor1d(own, first, True).view(np.int64))
            columns = [batch.column(0), batch.column(2), pa.array(size, pa.int64()), pa.array(differ, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["key", "first", "size", "differ"])

    return pairs.mapInArrow(run, f"key {key}, first {key}, size long, differ array<long>")


def _n_apart(one: str, other: str) -> Column:
    """How many shingles two documents differ by, given how each differs from a third."""
    return F.size(one) + F.size(other) - 2 * F.size(F.array_intersect(one, other))


def _is_similar(total: Column, apart: Column, like: Similarity) -> Column:
    """Whether sets with `total` shingles together, `apart` of them in one set only, are similar."""
    return 100 * (total - apart) >= like.percent * (total + apart)


def _shingle_counts(compared: DataFrame) -> DataFrame:
    shingles = compared.select("first", F.explode("differ").alias("shingle"))
    return shingles.groupBy("first", "shingle").agg(F.count("*").alias("n_docs"))


def _from_centre(compared: DataFrame, like: Similarity) -> DataFrame:
    """`compared`, with differences from each cluster's central document, and whether it is similar to that.

    The central document is the one nearest to the set of shingles that most of the cluster have.
    """
    members = compared.groupBy("first").agg(F.count("*").alias("members"))
    # Dealt out anew after each join by cluster, so that Spark may split the join of a large one.
    usual = _shingle_counts(compared).join(members, "first").where("2 * n_docs > members").repartition("first", "shingle")
    usual = usual.groupBy("first").agg(F.collect_list("shingle").alias("usual"))
    none = F.array().cast("array<long>")
    near = compared.join(usual, "first", "left").withColumn("usual", F.coalesce("usual", none))
    place = F.struct(_n_apart("differ", "usual").alias("n_apart"), "key").alias("place")
    nearest = near.select("first", place).repartition("key").groupBy("first").agg(F.min("place").alias("place"))
    centre = compared.join(nearest.select("place.key"), "key").select("first", F.struct("key", "size", "differ").alias("centre"))
    moved = F.concat(F.array_except("differ", "centre.differ"), F.array_except("centre.differ", "differ"))
    return (
        compared.join(centre, "first")
        .select("key", "first", "size", moved.alias("differ"), F.col("centre.key").alias("centre"), F.col("centre.size").alias("centre_size"))
        .withColumn("similar", _is_similar(F.col("size") + F.col("centre_size"), F.size("differ"), like))
    )


def _families(compared: DataFrame, like: Similarity) -> DataFrame:
    """(key, family): documents similar to a central one, which names their family.

    The documents of a cluster that are not similar to its centre get one of their own, and so on,
    while that still brings together more than FAMILY documents.
    """
    found, rest = [], compared
    while True:
        found.append(rest.where("similar").select("key", F.col("centre").alias("family")))
        rest = rest.where("NOT similar").select("key", "first", "size", "differ")
        sizes = [found[-1].groupBy("family").count(), rest.groupBy("first").count()]
        if min(counts.agg(F.max("count")).first()[0] or 0 for counts in sizes) <= FAMILY:
            return reduce(DataFrame.unionAll, found)
        rest = saved(_from_centre(rest, like), "from-next-centre")


def _open_pairs(compared: DataFrame, like: Similarity) -> DataFrame:
    """(key, key2): documents of different families that can be similar. `compared` has the `family` of each."""
    rank = F.row_number().over(Window.partitionBy("key").orderBy("n_docs", "shingle"))
    left = (
        compared.select("key", "first", "size", "family", F.size("differ").alias("n"), F.explode("differ").alias("shingle"))
        .join(_shingle_counts(compared), ["first", "shingle"])
        .withColumn("rank", rank)
        .where((F.col("rank") - 1) * like.percent <= F.col("size") * (100 - like.percent))
        .where("n_docs > 1")
        .drop("n_docs")
    )
    # Members of the family that has a shingle most often meet only other families there, never each other.
    of_family = left.groupBy("first", "shingle", "family").agg(F.count("*").alias("n_docs"))
    largest = of_family.groupBy("first", "shingle").agg(F.max_by("family", F.struct("n_docs", "family")).alias("largest"), F.count("*").alias("families"))
    left = left.join(largest.where("families > 1"), ["first", "shingle"]).withColumn("is_largest", F.col("family") == F.col("largest"))
    left = left.drop("largest", "families")
    right = left.select(*(F.col(c).alias(f"{c}2") for c in left.columns))
    # Before the rarest shingle that both differ by, each has only shingles that the other lacks: too many rule the pair out.
    longer, most = F.col("n") - F.col("n2"), (F.col("size") + F.col("size2")) * (100 - like.percent)
    before, before2 = 2 * (F.col("rank") - 1), 2 * (F.col("rank2") - 1)
    can_be = ((before - longer) * (100 + like.percent) <= most) & ((before2 + longer) * (100 + like.percent) <= most)
    same = (F.col("first") == F.col("first2")) & (F.col("shingle") == F.col("shingle2")) & (F.col("family") != F.col("family2"))
    once = F.col("is_largest2") | (F.col("key") < F.col("key2"))
    return left.where("NOT is_largest").join(right, same & once & can_be).select("key", "key2").distinct()


def _links(known: DataFrame, sets: DataFrame, kind: str, like: Similarity) -> DataFrame:
    """(a, b) pairs that connect all similar documents, given (key, text) with one text a key, and their described sets."""
    alike = sets.where("size > 0 AND key IS NOT NULL").groupBy("a", "b", "size").agg(F.min("key").alias("same"), F.count("*").alias("n")).where("n > 1")
    copies = saved(sets.join(alike, ["a", "b", "size"]).where("key > same").select("key", "same").distinct(), "copies")

    # Candidates: every document with the first one that shares a signature, copies standing for their first.
    sharing = F.min("key").over(Window.partitionBy("signature"))
    near = _signed(known, kind, like).select("key", sharing.alias("first")).where("key > first").distinct()
    near = near.join(copies, "key", "left").select(F.coalesce("same", "key").alias("key"), "first")
    near = near.join(copies.withColumnRenamed("key", "first"), "first", "left").select("key", F.coalesce("same", "first").alias("first"))
    clusters = connected_components(near).select(F.col("node").alias("key"), F.col("component").alias("first"))

    # Clusters grow with the documents, so their texts are joined by a shuffle at any size.
    members = known.join(clusters.hint("merge"), "key").dropDuplicates(["key"])
    firsts = members.where("key = first").select("first", F.col("text").alias("first_text"))
    pairs = members.join(firsts, "first").select("key", "text", "first", "first_text")
    compared = saved(_differences(pairs, kind, like), "differences")
    compared = saved(_from_centre(compared, like), "from-centre")

    families = saved(_families(compared, like), "families")
    compared = compared.join(families, "key", "left").withColumn("family", F.coalesce("family", "key"))
    one = compared.select("key", "size", "differ")
    other = compared.select(F.col("key").alias("key2"), F.col("size").alias("size2"), F.col("differ").alias("differ2"))
    found = _open_pairs(compared, like).join(one, "key").join(other, "key2")
    found = found.where(_is_similar(F.col("size") + F.col("size2"), _n_apart("differ", "differ2"), like))

    return copies.toDF("a", "b").unionAll(families).unionAll(found.select("key", "key2"))


def similar_groups(docs: DataFrame, like: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) of each document; the component is the smallest key that links reach.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle has its whole word sequence as its one shingle. Texts without words,
    and NULL ones, link with nothing. Rows that share a key count as one document
    when links are followed, and each of their texts can link; rows without a key stay alone, with a NULL component.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = texts.where("key IS NOT NULL")
    sets = saved(_describe(texts, kind, like), "shingle-sets")

    mark = F.struct("a", "b", "size")
    several = sets.where("key IS NOT NULL").groupBy("key").agg(F.min(mark).alias("low"), F.max(mark).alias("high")).where("low <> high")
    if several.isEmpty():
        links = _links(known, sets, kind, like)
    else:  # each text of a key is compared under a name of its own
        named = known.select(F.struct("key", F.xxhash64("text").alias("text")).alias("key"), "text")
        own = named.schema["key"].dataType.simpleString()
        links = _links(named, saved(_describe(named, own, like), "shingle-sets"), own, like).select(F.col("a.key").alias("a"), F.col("b.key").alias("b"))
    components = connected_components(links).withColumnRenamed("node", "key")
    return sets.join(components, "key", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")
    )
