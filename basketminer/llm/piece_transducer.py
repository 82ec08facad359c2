"""SentencePiece BPE encoding and decoding as a shortest path through a weighted transducer.

The transducer is a composition of three parts: the normaliser (white-space
marker and prefix), the pieces with byte fallback, and a bigram acceptor over
pieces. Composed with a text it is a lattice whose arcs are the pieces found at
each position. An arc weighs nothing if BPE merging leaves the boundary to the
piece before it in place, and infinitely much otherwise. Merging gives one
result for each prefix of a text, so exactly one path into each position has
finite weight; the shortest path is the BPE encoding itself.

No piece crosses from a word into the white space after it, nor holds two neighbouring
signs that no piece of the model holds. So lattices are built for one part of a word
at a time, and their paths are kept in a bounded cache in each worker, from task to task of one encoding.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from basketminer.llm.documents import free_name

SPACE = "▁"
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORD_CACHE = 1 << 19
PAIR_CACHE = 1 << 18
ENDING_CACHE = 1 << 18
#: Signs of a word's ending, at most.
ENDING = 8


class PieceTransducer:
    """Encoder and decoder compiled from the bytes of a SentencePiece BPE model; a pickled copy starts with empty caches."""

    def __init__(self, model: bytes):
        self.model = model
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece.Type
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        spec = proto.normalizer_spec
        supported = (
            proto.trainer_spec.model_type == proto.trainer_spec.BPE
            and proto.trainer_spec.byte_fallback
            and not spec.precompiled_charsmap
            and not spec.remove_extra_whitespaces
            and not proto.trainer_spec.treat_whitespace_as_suffix
            and not any(SPACE in p.lstrip(SPACE) for p in normal)
            and not any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)
        )
        if not supported:
            raise ValueError("the model must be BPE with byte fallback and an identity normaliser")
        self.prefix = SPACE if spec.add_dummy_prefix else ""
        self.ids = normal
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self._starts = {p[:n] for p in normal for n in range(1, len(p))}
        self._neighbours = {p[n : n + 2] for p in normal for n in range(len(p) - 1)}
        self.byte_ids = [0] * 256
        self.surface = [b""] * len(proto.pieces)
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.surface[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type == kinds.NORMAL:
                self.surface[i] = p.piece.replace(SPACE, " ").encode()
        self._whole: dict[str, bool] = {}
        self._edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._endings: dict[tuple[str, str], bytes | None] = {}
        self._words: dict[str, bytes] = {}

    def __reduce__(self) -> tuple[type[PieceTransducer], tuple[bytes]]:
        return PieceTransducer, (self.model,)

    def _merge(self, parts: list[str], stop: int = 1) -> list[str]:
        """BPE merging of a short run, down to ``stop`` parts: the best-scored neighbours first, the leftmost of equals."""
        scores = self.scores
        while len(parts) > stop:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that merging puts at one edge of a piece, each with the score of the merge that takes it in."""
        if (edge := self._edges.get((piece, side))) is None:
            edge, part = [(piece, -math.inf)], piece
            while len(part) > 1:
                taken = self.scores[part]
                part = self._merge([*part], stop=2)[side]
                edge.append((part, taken))
            self._edges[piece, side] = edge
        return edge

    def _boundary_stays(self, left: str, right: str) -> bool:
        """Whether merging the characters of two neighbouring pieces gives just these pieces.

        It does unless parts that meet at the boundary would merge before both are taken in on their own sides.
        """
        if (known := self._pairs.get((left, right))) is None:
            if len(self._pairs) >= PAIR_CACHE:
                self._pairs.clear()
            if left[0] == SPACE == left[-1] or right[0] == SPACE:  # pieces of blanks all have one score
                known = self._merge([*left, *right]) == [left, right]
            else:
                ends = self._edge(right, 0)
                known = self._stands(right) and not any(
                    (score := self.scores.get(a + b)) is not None and score > taken_a and score >= taken_b
                    for a, taken_a in self._edge(left, -1)
                    for b, taken_b in ends
                )
            self._pairs[left, right] = known
        return known

    def _stands(self, piece: str) -> bool:
        """Whether merging the characters of a piece gives the piece."""
        if (known := self._whole.get(piece)) is None:
            known = self._whole[piece] = self._merge([*piece]) == [piece]
        return known

    def _arcs(self, word: str, start: int) -> list[str]:
        """The pieces found at a position, shortest first; a character without a piece stands alone."""
        found = []
        for end in range(start + 1, len(word) + 1):
            part = word[start:end]
            if part in self.ids:
                found.append(part)
            if part not in self._starts:
                break
        return found or [word[start]]

    def _id_bytes(self, piece: str) -> bytes:
        """The ids of a piece as little-endian 32-bit integers; a sign without a piece has those of its bytes."""
        if (i := self.ids.get(piece)) is not None:
            return i.to_bytes(4, "little")
        return b"".join(self.byte_ids[b].to_bytes(4, "little") for b in piece.encode())

    def _ending(self, left: str, rest: str) -> bytes | None:
        """The path over the last signs of a word after the piece ``left``, or None if there is none.

        Words share their endings, so these are kept as well.
        """
        if not rest:
            return b""
        if (known := self._endings.get((left, rest), False)) is not False:
            return known
        found = None
        for piece in reversed(self._arcs(rest, 0)):
            if self._boundary_stays(left, piece) if left else self._stands(piece):
                if (after := self._ending(piece, rest[len(piece) :])) is not None:
                    found = self._id_bytes(piece) + after
                    break
        if len(self._endings) >= ENDING_CACHE:
            self._endings.clear()
        self._endings[left, rest] = found
        return found

    def _shortest_path(self, word: str) -> bytes:
        """Piece ids of one word as little-endian 32-bit integers.

        Only one finite path leads into a position, so the search goes depth
        first, and a position that leads nowhere is never entered again.
        """
        path, ends, ahead, dead = [""], [0], [], set()
        while True:
            if len(word) - ends[-1] <= ENDING:
                if (ending := self._ending(path[-1], word[ends[-1] :])) is not None:
                    return b"".join(map(self._id_bytes, path[1:])) + ending
                ahead.append([])
            else:
                ahead.append(self._arcs(word, ends[-1]))
            while True:
                while not ahead[-1]:
                    dead.add(ends.pop())
                    path.pop()
                    ahead.pop()
                piece = ahead[-1].pop()
                end = ends[-1] + len(piece)
                if end not in dead and (self._boundary_stays(path[-1], piece) if path[-1] else self._stands(piece)):
                    path.append(piece)
                    ends.append(end)
                    break

    def _parts(self, word: str) -> list[str]:
        """A word cut wherever no piece holds the two signs that meet."""
        cuts = [n for n in range(1, len(word)) if word[n - 1 : n + 1] not in self._neighbours]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)] if cuts else [word]

    def _path(self, part: str) -> bytes:
        """The shortest path of a word or part, kept in the cache unless it is very long."""
        if (ids := self._words.get(part)) is None:
            parts = self._parts(part)
            ids = b"".join(map(self._path, parts)) if len(parts) > 1 else self._shortest_path(part)
            if len(part) <= 64:
                if len(self._words) >= WORD_CACHE:
                    self._words.clear()
                self._words[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text; none for an empty one."""
        if not text:
            return np.empty(0, np.int32)
        words = _UNIT.findall(self.prefix + text.replace(" ", SPACE))
        found = list(map(self._words.get, words))
        if None in found:
            found = [self._path(word) if ids is None else ids for word, ids in zip(words, found, strict=True)]
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of piece ids."""
        data = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return data.decode(errors="replace")[len(self.prefix) :]


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", prefix: str = "") -> DataFrame:
    """Add the piece ids of each whole text, and whether they decode to it again.

    ``model`` is the content of a SentencePiece BPE model file. Adds the
    columns ``piece_ids`` (array of int), ``n_pieces`` and ``round_trip``, each
    with ``prefix`` before its name; existing columns of these names are
    replaced. Null and empty texts have no pieces. The marker character for
    white space (U+2581) inside a text decodes to a blank, as in the library.
    """
    # A worker drops what was broadcast, and with it these caches, when it turns to other work.
    shared = docs.sparkSession.sparkContext.broadcast(PieceTransducer(model))

    @F.arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = shared.value
        for texts in batches:
            parts, same = [], []
            for item in texts:
                text = item.as_py() or ""
                parts.append(ids := transducer.encode(text))
                same.append(transducer.decode(ids) == text.replace(SPACE, " "))
            ends = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
            flat = np.concatenate(parts) if parts else np.empty(0, np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
            yield pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["ids", "round_trip"])

    names = {f"{prefix}{n}" for n in ("piece_ids", "n_pieces", "round_trip")}
    kept = [c for c in docs.columns if c not in names]
    held = free_name(docs.columns, "_pieces")
    found = docs.select(*(F.col(f"`{c}`") for c in kept), encode(F.col(text_col)).alias(held))
    return found.select(
        *(F.col(f"`{c}`") for c in kept),
        F.col(f"{held}.ids").alias(f"{prefix}piece_ids"),
        F.size(f"{held}.ids").cast("long").alias(f"{prefix}n_pieces"),
        F.col(f"{held}.round_trip").alias(f"{prefix}round_trip"),
    )
