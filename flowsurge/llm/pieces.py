"""SentencePiece encoding by single-pass Viterbi over an Aho-Corasick automaton, and decoding.

The automaton holds all pieces. Reading a text once, it reports every piece that
ends at each position (a match and what its output links lead to), and each one
relaxes the best score of the position. Characters without a piece are
written as byte pieces, so decoding gives back any text exactly.
"""

from __future__ import annotations

import itertools
import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from .words import text_slices

SPACE = "▁"  # stands for a space in pieces
REMEMBERED_BYTES = 24 << 20  # of segmented chunks that a task keeps for reuse; it starts afresh beyond
ENTRY_BYTES = 150  # of a chunk besides its text and ids
IDS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: id and score of each text piece, and the ids of the 256 byte pieces."""

    scores: dict[str, tuple[int, float]]
    bytes_: tuple[int, ...]


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file that has byte pieces.

    A unigram model's scores are log-probabilities and are used as they are. Other
    models only rank their pieces, so a piece gets the log-probability that Zipf's law
    gives its rank.
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    normal = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
    spelled = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
    if len(spelled) != 256:
        raise ValueError("the model needs a piece for each byte")
    if model.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.UNIGRAM:
        normal.sort(key=lambda p: (-p[2], p[0]))
        total = math.log(sum(1 / (rank + 1) for rank in range(len(normal))))
        normal = [(i, piece, -math.log(rank + 1) - total) for rank, (i, piece, _) in enumerate(normal)]
    return Pieces({piece: (i, score) for i, piece, score in normal}, tuple(spelled[f"<0x{b:02X}>"] for b in range(256)))


class Segmenter:
    """Best segmentation of texts into pieces.

    Texts are cut before each space that follows another character, where no
    piece reaches across, and each distinct chunk is segmented once.
    """

    def __init__(self, pieces: Pieces) -> None:
        self.bytes_ = pieces.bytes_
        self.automaton = ahocorasick.Automaton()
        for piece, (i, score) in pieces.scores.items():
            self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        self.with_piece = {" ", *(piece for piece in pieces.scores if len(piece) == 1 and piece != SPACE)}
        self.rare = min(score for _, score in pieces.scores.values()) - 10  # of a byte piece
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in pieces.scores)
        self.chunks = re.compile(r"(?s).+" if crossing else r" *[^ ]+| +")
        self.known: dict[str, array] = {}
        self.known_bytes = 0

    def encode(self, text: str) -> array:
        """Piece ids of a text. As is usual for these models, a space is put before it."""
        ids = array("i")
        if text:
            for chunk in self.chunks.findall(" " + text):
                ids.extend(self.known.get(chunk) or self._remember(chunk))
        return ids

    def _remember(self, chunk: str) -> array:
        found = self.segment(chunk)
        size = ENTRY_BYTES + len(chunk.encode()) + 4 * len(found)
        if size > REMEMBERED_BYTES // 100:  # a text without spaces
            return found
        if self.known_bytes + size > REMEMBERED_BYTES:
            self.known.clear()
            self.known_bytes = 0
        self.known[chunk] = found
        self.known_bytes += size
        return found

    def segment(self, chunk: str) -> array:
        """Piece ids with the highest sum of scores; of equal ones, the longer last piece."""
        if not self.with_piece.issuperset(chunk):
            return self.segment_with_bytes(chunk)
        best, back = [0.0] + [-math.inf] * len(chunk), [None] * (len(chunk) + 1)
        for last, match in self.automaton.iter(chunk.replace(" ", SPACE)):
            size, score, _ = match
            score += best[last + 1 - size]
            if score > best[last + 1]:
                best[last + 1], back[last + 1] = score, match
        ids, at = [], len(chunk)
        while at:
            size, _, piece = back[at]
            ids.append(piece)
            at -= size
        return array("i", reversed(ids))

    def segment_with_bytes(self, chunk: str) -> array:
        """`segment` for chunks with characters that have no piece of their own and may need byte pieces."""
        literal = SPACE in chunk  # the mark itself in a text: only bytes can spell it
        best, back = [0.0] + [-math.inf] * len(chunk), [(0, -1)] * (len(chunk) + 1)
        spelled = 0

        def spell(upto: int) -> None:
            for at in range(spelled, upto):
                score = best[at] + self.rare * len(chunk[at].encode())
                if score > best[at + 1]:
                    best[at + 1], back[at + 1] = score, (at, -1)

        for last, (size, score, piece) in self.automaton.iter(chunk.replace(" ", SPACE)):
            if last >= spelled:
                spell(last + 1)
                spelled = last + 1
            start = last + 1 - size
            if literal and SPACE in chunk[start : last + 1]:
                continue
            if best[start] + score > best[last + 1]:
                best[last + 1], back[last + 1] = best[start] + score, (start, piece)
        spell(len(chunk))
        ids, at = [], len(chunk)
        while at:
            start, piece = back[at]
            ids.extend([piece] if piece >= 0 else [self.bytes_[b] for b in reversed(chunk[start:at].encode())])
            at = start
        return array("i", reversed(ids))


def encode_pieces(text: Column, pieces: Pieces) -> Column:
    """Piece ids of each text as array<int>; empty for an empty text, NULL for NULL."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(pieces)
        for batch in batches:
            ids, ends = array("i"), [0]
            for start, end in text_slices(batch):
                for text in batch.slice(start, end - start).to_pylist():
                    ids.extend(segmenter.encode(text or ""))
                    ends.append(len(ids))
            yield pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)), mask=batch.is_null()
            )

    return F.arrow_udf(encode, "array<int>")(text)


def decode_pieces(ids: Column, pieces: Pieces) -> Column:
    """Text of each list of piece ids; NULL for NULL. Ids outside the vocabulary raise an error."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in pieces.scores.items()}
        spelled |= {i: bytes([b]) for b, i in enumerate(pieces.bytes_)}
        table = pa.array([spelled.get(i) for i in range(max(spelled) + 1)], pa.binary())
        for batch in batches:
            yield pa.concat_arrays([pa.array([], pa.string()), *_decoded(batch, table)])

    return F.arrow_udf(decode, "string")(ids)


def _decoded(lists: pa.ListArray, table: pa.Array) -> Iterator[pa.Array]:
    """Texts of lists of ids, whose bytes `table` has, about IDS_AT_ONCE ids at a time; the first space goes."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // IDS_AT_ONCE)) + 1
    for start, end in itertools.pairwise([0, *cuts.tolist(), len(lists)]):
        part = lists.slice(start, end - start)
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes[start:end])]), pa.int32())
        spelled = table.take(part.flatten())
        if spelled.null_count:
            raise ValueError("ids outside the vocabulary")
        texts = pc.binary_join(pa.ListArray.from_arrays(ends, spelled), b"")
        yield pc.if_else(part.is_valid(), pc.utf8_slice_codeunits(texts.cast(pa.string()), 1), None)
