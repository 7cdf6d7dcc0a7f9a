"""Benchmark decontamination: documents that hold a test item, up to a share of edits.

If a text holds an item with at most `e` edits, then of any `e + 1` pieces of the
item one occurs unchanged. All pieces are found in one pass with an Aho-Corasick
automaton, and the text around each hit is compared with the whole item by
Myers' bit-parallel edit distance. Short items must occur unchanged, as whole words.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

ERROR_RATE = 0.08
LEAST_CHARS = 40  # ordinary text may be a few edits from shorter items by chance
# Items are searched in blocks of this much text, one pass over the documents each.
BLOCK_CHARS = 4_000_000


def normalised(text: str | None) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join((text or "").lower().split())


# Thai, Lao, Burmese, Khmer, kana and Chinese characters: words are written without spaces.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def is_inside_word(text: str, at: int) -> bool:
    """Whether the characters before and at a place belong to one word."""
    pair = text[at - 1 : at + 1] if at > 0 else ""
    return len(pair) == 2 and all(unicodedata.category(char)[0] in "LMN" for char in pair) and not UNSPACED.search(pair)


def fewest_edits(item: str, text: str) -> int:
    """Least edit distance between `item` and any part of `text` (Myers' algorithm)."""
    places: dict[str, int] = {}
    for at, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << at
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down = full, 0  # where the column's distances rise and fall
    now = least = len(item)
    for char in text:
        equal = places.get(char, 0)
        flat = equal | down
        across = (((equal & up) + up) ^ up) | equal
        rise, fall = down | ~(across | up) & full, up & across
        if rise & top:
            now += 1
        elif fall & top:
            now -= 1
            least = min(least, now)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(flat | rise) & full, rise & flat
    return least


class ItemFinder:
    """Finds items in texts; `items` are normalised. Those under `least_chars` characters are found as whole words, without edits."""

    def __init__(self, items: list[str], error_rate: float, least_chars: int = LEAST_CHARS) -> None:
        self.least_chars = least_chars
        self.items = [(item, int(len(item) * error_rate) if len(item) >= least_chars else 0) for item in items]
        self.pieces = ahocorasick.Automaton()
        for i, (item, edits) in enumerate(self.items):
            cuts = [len(item) * j // (edits + 1) for j in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                piece = item[start:end]
                self.pieces.add_word(piece, [*self.pieces.get(piece, []), (i, end)])
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Index of each item that the text holds, and its fewest edits."""
        starts: dict[int, set[int]] = {}
        for last, uses in self.pieces.iter(text):
            for i, end in uses:
                starts.setdefault(i, set()).add(last + 1 - end)
        found = {}
        for i, places in starts.items():
            item, edits = self.items[i]
            if len(item) < self.least_chars:
                if any(not is_inside_word(text, at) and not is_inside_word(text, at + len(item)) for at in places):
                    found[i] = 0
                continue
            least, reached = edits + 1, -1
            for start in sorted(places):
                if start <= reached:  # the last comparison covered this place
                    continue
                if text.startswith(item, max(start, 0)):
                    least = 0
                    break
                reached = start + edits
                part = text[max(start - edits, 0) : reached + len(item) + edits]
                least = min(least, fewest_edits(item, part))
            if least <= edits:
                found[i] = least
        return found


def _blocks(items: Iterator[Row]) -> Iterator[list[tuple[object, str]]]:
    block, size = [], 0
    for key, text in items:
        text = normalised(text)
        if not text:
            continue
        block.append((key, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def without_test_items(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    error_rate: float = ERROR_RATE,
    least_chars: int = LEAST_CHARS,
) -> DataFrame:
    """The documents that hold no test item, all columns as they are; see `find_test_items`."""

    def clean(block: list[tuple[object, str]]) -> Column:
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            finder = ItemFinder([item for _, item in block], error_rate, least_chars)
            for batch in batches:
                yield pa.array([not finder.find(normalised(value.as_py())) for value in batch], pa.bool_())

        return F.arrow_udf(run, "boolean")(F.col(text))

    for block in _blocks(items.select(text, text).toLocalIterator()):
        docs = docs.where(clean(block))
    return docs


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    error_rate: float = ERROR_RATE,
    least_chars: int = LEAST_CHARS,
) -> DataFrame:
    """(key, item_key, n_edits) for each document and test item that it holds.

    Both texts are compared without regard to case and white space. Items under
    `least_chars` characters count only where they occur as whole words, without edits.
    Empty and NULL items are left out; NULL documents hold nothing. Repeated rows give repeated results.
    """
    spark, rows = docs.sparkSession, docs.select(key, text)
    fields = [docs.schema[key], items.schema[item_key]]
    schema = f"`{key}` {fields[0].dataType.simpleString()}, `{item_key}` {fields[1].dataType.simpleString()}, n_edits int"

    def search(block: list[tuple[object, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder([item for _, item in block], error_rate, least_chars)
            for batch in batches:
                found = [
                    (row, block[i][0], edits)
                    for row, value in enumerate(batch.column(1))
                    for i, edits in finder.find(normalised(value.as_py())).items()
                ]
                at, names, edits = zip(*found) if found else ((), (), ())
                keys = batch.column(0).take(pa.array(at, pa.int32()))
                yield pa.record_batch([keys, pa.array(names, item_type), pa.array(edits, pa.int32())], [key, item_key, "n_edits"])

        return rows.mapInArrow(run, schema)

    item_type = to_arrow_type(fields[1].dataType)
    found = [search(block) for block in _blocks(items.select(item_key, text).toLocalIterator())]
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)
