"""Encode texts as the pieces of a merge-type (BPE) sentencepiece model, and decode them.

The exact encoding is found without simulating the merges of a whole text.  An Aho-Corasick
automaton gives all pieces that match at each position.  The encoder takes the longest, and
keeps it only if it can stand beside the piece before it, that is if merging the two pieces'
characters anew gives the same two pieces.  Otherwise it tries shorter pieces, and if none
fits it takes the previous piece back; a bit field remembers positions from which no
encoding continues, so each is left only once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.text_arrays import row_slices

SPACE = "▁"
CACHED_PAIRS = 300_000  # about 40 MB
CACHED_CHUNKS = 150_000  # about 70 MB, in two halves
LONGEST_CACHED = 32


class PieceModel:
    """A vocabulary of pieces with merge scores, from a serialized sentencepiece model.

    The library supplies the vocabulary and the model's text normalization only.
    """

    def __init__(self, serialized: bytes):
        self.library = model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes: dict[int, int] = {}
        self.unknown = model.unk_id()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece] = i
                self.scores[piece] = model.get_score(i)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.chunks = re.compile(self._chunk_pattern())
        self.shared = {piece: piece for piece in self.ids}  # one string for all pairs that hold a piece
        self.beside: dict[tuple[str, str], bool] = {}
        self.cache = _Chunks(self)

    def _chunk_pattern(self) -> str:
        """Matches the parts of a text that no piece reaches across: white space that is in
        no longer piece stands alone, and in usual models a space only begins a piece."""
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            return "(?s).+"
        joined = {c for piece in self.ids if len(piece) > 1 for c in piece}
        alone = "".join(c for c in "\n\t\r" if c not in joined)
        return (f"[{alone}]|" if alone else "") + f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+"

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best-scored neighbours, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            known = [s for s in scores if s is not None]
            if not known:
                break
            at = scores.index(max(known))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        """Whether the merges of both pieces' characters end in the same two pieces."""
        if len(self.beside) >= CACHED_PAIRS:
            self.beside.clear()
        known = self.merge(before + piece) == ([before, piece] if before else [piece])
        self.beside[self.shared.get(before, before), self.shared.get(piece, piece)] = known
        return known

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``; characters outside the vocabulary stand alone."""
        size, known, beside = len(text), self.ids, self.beside
        longest = list(range(1, size + 1))  # where the longest piece from each position ends
        for end, length in self.automaton.iter(text):
            longest[end - length + 1] = end + 1
        dead = bytearray(size + 1)  # 1 where no encoding continues from a position
        pieces: list[str] = []
        at, before, end = 0, "", longest[0]
        while True:
            while end > at:
                piece = text[at:end]
                if (fits := beside.get((before, piece))) is None and (piece in known or end == at + 1):
                    fits = self._fits(before, piece)
                if fits and not dead[end]:
                    break
                end -= 1
            if end > at:
                pieces.append(piece)
                if end == size:
                    return pieces
                at, before, end = end, piece, longest[end]
            else:
                dead[at] = 1
                end = at - 1
                at -= len(pieces.pop())
                before = pieces[-1] if pieces else ""

    def chunk_ids(self, chunk: str) -> bytes:
        pieces = self.split(chunk)
        out = list(map(self.ids.get, pieces))
        if None in out:
            out = []
            for piece in pieces:
                if (i := self.ids.get(piece)) is not None:
                    out.append(i)
                elif self.bytes:
                    out.extend(self.bytes[b] for b in piece.encode())
                elif not out or out[-1] != self.unknown:
                    out.append(self.unknown)
        return array("i", out).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's piece ids as packed 32-bit integers."""
        if not text:
            return b""
        chunks = self.chunks.findall(self.library.normalize(text).replace(" ", SPACE))
        return b"".join(map(self.cache.__getitem__, chunks))


class _Chunks(dict):
    """Packed ids of the chunks seen lately, encoded when first asked for."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.earlier.get(chunk)
        if ids is None:
            ids = self.model.chunk_ids(chunk)
        if len(chunk) <= LONGEST_CACHED:
            if len(self) >= CACHED_CHUNKS:  # frequent chunks come back from the earlier half
                self.earlier = dict(self)
                self.clear()
            self[chunk] = ids
        return ids


class Spelling:
    """The bytes that each piece id stands for."""

    def __init__(self, serialized: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        self.spelled = [self._spell(model, i) for i in range(model.get_piece_size())]

    @staticmethod
    def _spell(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if model.is_control(i):
            return b""
        return " ⁇ ".encode() if model.is_unknown(i) else piece.replace(SPACE, " ").encode()

    def decode(self, ids: list[int] | None) -> bytes:
        """UTF-8 bytes of a text, without the space that the model puts before every text."""
        return b"".join(map(self.spelled.__getitem__, ids or ())).removeprefix(b" ")


_MODELS: dict[tuple[type, int], PieceModel | Spelling] = {}


def _once(kind: type, serialized: bytes) -> PieceModel | Spelling:
    """One of its kind per worker process, for all its tasks."""
    if (key := (kind, hash(serialized))) not in _MODELS:
        for other in [k for k in _MODELS if k[0] is kind]:
            del _MODELS[other]
        _MODELS[key] = kind(serialized)
    return _MODELS[key]


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, model: bytes, text_column: str = "text", ids_column: str = "piece_ids") -> DataFrame:
    """Add the texts' piece ids as an array column, as the sentencepiece library encodes
    them without sampling and without begin or end ids.

    ``model`` is the serialized model, which travels to the tasks with the job.  Null and
    empty texts have no ids.  A column already named ``ids_column`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _once(PieceModel, shared.value)
        for texts in row_slices(batches):
            packed = [encoder.encode(text) if (text := value.as_py()) else b"" for value in texts]
            offsets = np.cumsum([0, *map(len, packed)]) // 4
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            yield pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)
        encoder.cache = _Chunks(encoder)  # the worker may go on to other jobs

    return documents.withColumn(ids_column, encode(F.col(text_column)))


def decode_texts(encoded: DataFrame, model: bytes, ids_column: str = "piece_ids", text_column: str = "decoded") -> DataFrame:
    """Add the text that an array column of piece ids stands for; null arrays give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _once(Spelling, shared.value)
        for arrays in row_slices(batches):
            ids = arrays.flatten().to_numpy(zero_copy_only=False).tolist()
            ends = np.cumsum(arrays.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            yield pa.array([decoder.decode(ids[a:b]) for a, b in zip([0, *ends], ends)], pa.binary()).cast(pa.string())

    return encoded.withColumn(text_column, decode(F.col(ids_column)))
