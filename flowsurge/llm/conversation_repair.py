"""Repair conversations whose turns are missing, repeated, blank, cut off or given to the wrong speaker.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn. The cheapest edits that lead there are a shortest path through a
lattice: a node is the number of turns read and the speaker of the last turn kept, and an edge is
one edit. It is searched from both ends at once.

Conversations are read as streams of sorted rows. The first pass reduces each turn to one
letter and finds the edits, the second writes the repaired turns. So a task holds no
texts, only about a hundred bytes a turn of the conversation that it is reading, whose list of
edits is one value of the result anyway.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_slices

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 3, 4, 3, 3

_SPACE = " \t\n\v\f\r"

# The last turn kept is none, a system's, a user's or an assistant's.
NONE, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_SPEAKER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_UNREACHED = 1 << 60


def _edits(turn: str, last: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, speaker) of every edit that reads `turn` after a turn of `last`.

    `turn` is the initial of its role, as a capital if the text is cut off, or `-` if it has to go.
    """
    yield DELETE, DELETE_COST, last
    if turn == "-":
        return
    speaker, cut_off = _SPEAKER.get(turn.lower()), CUT_OFF_COST if turn.isupper() else 0
    if speaker == _NEXT[last] or speaker == SYSTEM and last == NONE:
        yield KEEP, cut_off, speaker
    if speaker != _NEXT[last]:
        yield REROLE, REROLE_COST + cut_off, _NEXT[last]


def _onward(turns: str, node: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, node) of all edges out of a node, which is 4 * turns read + last speaker."""
    read, last = divmod(node, 4)
    yield INSERT, INSERT_COST, 4 * read + _NEXT[last]
    if read < len(turns):
        for edit, cost, speaker in _edits(turns[read], last):
            yield edit, cost, 4 * (read + 1) + speaker


def _back(turns: str, node: int) -> Iterator[tuple[int, int]]:
    """(cost, node) of all edges into a node."""
    read, last = divmod(node, 4)
    for before in range(4):
        if _NEXT[before] == last:
            yield INSERT_COST, 4 * read + before
        if read:
            for _, cost, speaker in _edits(turns[read - 1], before):
                if speaker == last:
                    yield cost, 4 * (read - 1) + before


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of several, the one whose letters come first in ASCII order.

    Two searches settle nodes in order of cost, from the start and from both allowed ends.
    Once their frontiers together cost more than the best crossing, all crossings of that
    cost are known, and the least path through any of them is read off.
    """
    size = 4 * (len(turns) + 1)
    ahead, behind = [_UNREACHED] * size, [_UNREACHED] * size  # cost from the start, and to the end
    forward, reverse = [(0, NONE)], [(0, size - 4 + NONE), (0, size - 4 + ASSISTANT)]
    ahead[NONE] = 0
    behind[size - 4 + NONE] = behind[size - 4 + ASSISTANT] = 0
    best = min(ahead[node] + behind[node] for _, node in reverse)
    while forward and reverse and forward[0][0] + reverse[0][0] <= best:
        if forward[0][0] <= reverse[0][0]:
            heap, costs, others = forward, ahead, behind
        else:
            heap, costs, others = reverse, behind, ahead
        cost, node = heappop(heap)
        if cost > costs[node]:
            continue
        for more, to in ((c, n) for _, c, n in _onward(turns, node)) if heap is forward else _back(turns, node):
            if cost + more < costs[to]:
                costs[to] = cost + more
                heappush(heap, (cost + more, to))
                best = min(best, cost + more + others[to])

    # Before a crossing, only nodes from which one is reached at this cost are on a cheapest path.
    leads = bytearray(size)
    todo = [node for node in range(size) if ahead[node] + behind[node] == best]
    while todo:
        node = todo.pop()
        if not leads[node]:
            leads[node] = 1
            todo.extend(before for cost, before in _back(turns, node) if ahead[before] + cost == ahead[node])
    node, spent, edits = NONE, 0, []
    while node < size - 4 or spent < best or node % 4 not in (NONE, ASSISTANT):
        edit, cost, node = min(
            (edit, cost, to)
            for edit, cost, to in _onward(turns, node)
            if leads[to] and spent + cost == ahead[to] or spent + cost + behind[to] == best
        )
        spent += cost
        edits.append(edit)
    return best, "".join(edits)


@lru_cache(1 << 12)
def _usual_edits(turns: str) -> tuple[int, str]:
    return cheapest_edits(turns)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows as tuples, about 1 MB of text at a time; the last column is a text."""
    for batch in batches:
        for start, end in text_slices(batch.column(batch.num_columns - 1)):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, end - start).columns))


def _batches(rows: Iterable[tuple], fields: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches, cut at 1,000 rows or 1 MB of text."""
    schema, held, size = pa.schema(fields), [], 0
    for row in itertools.chain(rows, [None]):
        if row is not None:
            held.append(row)
            size += sum(len(value) for value in row if isinstance(value, str))
        if held and (row is None or len(held) == 1000 or size > 1 << 20):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0


def _turns(turns: DataFrame, part: int = 1) -> DataFrame:
    """The turns' columns as the passes read them, without NULL roles and texts."""
    texts = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("string"), F.lit(part).alias("part"), F.col("turn").cast("long"), *texts)


def _in_order(rows: DataFrame) -> DataFrame:
    """All rows of a conversation side by side in one task, by turn."""
    return rows.repartition("conv_id").sortWithinPartitions(*(F.col(c).asc_nulls_first() for c in rows.columns))


def _diagnosis(conv_id: str | None, rows: Iterator[tuple]) -> tuple:
    blank = duplicate = cut_off = illegal = n_turns = 0
    seen, letters, first, latest, before = set(), [], None, None, None
    for _, _, turn, role, text in rows:
        if turn is not None and turn != latest:  # equal turns are neighbours
            first, latest, n_turns = turn if first is None else first, turn, n_turns + 1
        speaker = role[:1]
        illegal += before is not None and before + speaker not in ("su", "ua", "au")
        before, words = speaker, text.rstrip(_SPACE)
        letter = speaker if speaker in _SPEAKER else "x"
        same = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if not words:
            blank, letter = blank + 1, "-"
        elif same in seen:
            duplicate, letter = duplicate + 1, "-"
        elif words[-1] not in ".!?":
            cut_off, letter = cut_off + 1, letter.upper()
        seen.add(same)
        letters.append(letter)
    cost, edits = (_usual_edits if len(letters) < 64 else cheapest_edits)("".join(letters))
    gaps = 0 if first is None else latest - first + 1 - n_turns
    return conv_id, gaps, blank, duplicate, cut_off, illegal, cost, edits


def find_repairs(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of every conversation.

    `turns` has (conv_id, turn, role, text), read in order of turn, NULL first, then role and
    text. A turn counts for its first fault: blank (no text but white space), duplicate (role
    and text of an earlier one) or truncated (does not end with `.`, `!` or `?`). `gaps` are
    missing turn numbers, `illegal` are neighbours whose speakers do not follow each other.

    `audit` has one letter for each edit: Keep, Delete, Rerole to the speaker whose turn it is,
    or Insert an empty turn. Blank and duplicate turns have to go; a truncated one costs more.

    NULL roles and texts count as one space: such a role is nobody's, such a text is blank. Rows
    without a conv_id are one conversation. An empty table gives no rows; other columns are ignored.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    fields = {"conv_id": pa.string(), **dict.fromkeys(counts, pa.int64()), "audit": pa.string()}

    def diagnose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_diagnosis(key, rows) for key, rows in itertools.groupby(_rows(batches), itemgetter(0))), fields)

    found = _in_order(_turns(turns)).mapInArrow(diagnose, f"conv_id string, {', '.join(f'{c} long' for c in counts)}, audit string")
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def _repaired(conv_id: str | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that a conversation's edits lead to; the edits are the text of its first row."""
    last, place = NONE, 0
    for edit in next(rows)[-1]:
        role, text = (None, "") if edit == INSERT else next(rows)[-2:]
        if edit != DELETE:
            last = SYSTEM if edit == KEEP and role[0] == "s" else _NEXT[last]
            yield conv_id, place, role if edit == KEEP else _ROLE[last], text
            place += 1


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the repaired conversations, each in order within one task.

    `repairs` comes from `find_repairs` over the same turns. Places count from 0. Conversations
    of which nothing is left have no rows.
    """
    audits = repairs.select("conv_id", F.lit(None).alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    fields = {"conv_id": pa.string(), "place": pa.int64(), "role": pa.string(), "text": pa.string()}

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (_repaired(key, rows) for key, rows in itertools.groupby(_rows(batches), itemgetter(0)))
        yield from _batches(itertools.chain.from_iterable(found), fields)

    both = _in_order(_turns(audits, part=0).unionAll(_turns(turns)))
    found = both.mapInArrow(repair, "conv_id string, place long, role string, text string")
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of every conversation from `repaired_turns`: its `role:text` lines, hashed as they pass by."""

    def digest(key: str | None, rows: Iterator[tuple]) -> tuple:
        found = hashlib.sha256()
        for _, place, role, text in rows:
            found.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        return key, found.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (digest(key, rows) for key, rows in itertools.groupby(_rows(batches), itemgetter(0)))
        yield from _batches(found, {"conv_id": pa.string(), "sha256": pa.string()})

    found = repaired.withColumn("conv_id", F.col("conv_id").cast("string")).mapInArrow(digests, "conv_id string, sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(repaired.schema["conv_id"].dataType))
