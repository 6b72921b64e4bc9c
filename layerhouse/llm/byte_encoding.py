"""Encode texts with a byte-level BPE vocabulary given as ranks, and decode them.

The ranks become a sentencepiece model without any training: every token is a piece spelled
in one character per byte, its score is the negative rank, and the text is not normalized.
Merging by best score is then merging by lowest rank, so the library's fast encoder gives
the ids that the rank file stands for.  A split pattern first cuts a text into the parts
that merges never cross.  Decoding maps ids back to the tokens' bytes.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.text_arrays import row_slices

#: Splits a text into contractions, words, numbers, symbols and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

FIRST_CHARACTER = 0x100  # stands for the byte 0; one character per byte, none of them white space
CACHED_PARTS = 200_000  # about 40 MB

_SPELLING = {byte: FIRST_CHARACTER + byte for byte in range(256)}


def read_ranks(path: str) -> bytes:
    """The content of a rank file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}


def _spell(data: bytes) -> str:
    return data.decode("latin-1").translate(_SPELLING)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def _nested(number: int, content: bytes) -> bytes:
    """A length-delimited protocol buffer field."""
    return _varint(number << 3 | 2) + _varint(len(content)) + content


def piece_model(tokens: dict[bytes, int]) -> tuple[bytes, list[int]]:
    """A serialized sentencepiece BPE model of a vocabulary, and the rank of each of its pieces."""
    by_rank = sorted(tokens.items(), key=lambda item: item[1])
    pieces = [
        _nested(1, _nested(1, _spell(token).encode()) + b"\x15" + struct.pack("<f", -rank))  # piece, score
        for token, rank in by_rank
    ]
    pieces.append(_nested(1, _nested(1, b"<unk>") + b"\x18\x02"))  # type: unknown
    trainer = _nested(2, b"\x18\x02")  # model type: BPE
    # No normalization, no space added in front, repeated spaces kept, spaces not replaced.
    normalizer = _nested(3, _nested(1, b"identity") + b"\x18\x00\x20\x00\x28\x00")
    return b"".join(pieces) + trainer + normalizer, [rank for _, rank in by_rank]


class ByteEncoder:
    """Encodes texts, and keeps the packed ids of the parts seen lately."""

    def __init__(self, ranks: bytes, pattern: str):
        tokens = parse_ranks(ranks)
        model, self.ranks = piece_model(tokens)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = {_spell(token): rank for token, rank in tokens.items()}
        self.findall = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> None:
        spelled = [_spell(part.encode()) for part in parts]
        for part, spelling, pieces in zip(parts, spelled, self.library.encode(spelled, num_threads=1)):
            if (rank := self.whole.get(spelling)) is None:
                self.known[part] = array("i", [self.ranks[i] for i in pieces]).tobytes()
            else:  # some vocabularies hold tokens that no merges lead to
                self.known[part] = array("i", [rank]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as packed 32-bit integers."""
        parts = [self.findall(text) for text in texts]
        if len(self.known) > CACHED_PARTS:
            self.known.clear()
        self._learn(list(set().union(*parts).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, own)) for own in parts]


_ENCODERS: dict[tuple[int, str], ByteEncoder] = {}


def _encoder(ranks: bytes, pattern: str) -> ByteEncoder:
    """One encoder per worker process, for all its tasks."""
    if (key := (hash(ranks), pattern)) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = ByteEncoder(ranks, pattern)
    return _ENCODERS[key]


def encode_bytes(
    documents: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, text_column: str = "text", ids_column: str = "byte_ids"
) -> DataFrame:
    """Add the texts' token ids as an array column.

    ``ranks`` is the content of the rank file, which travels to the tasks with the job; every
    single byte must be in it.  Strings of special tokens are ordinary text.  Null and empty
    texts have no ids.  A column already named ``ids_column`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value, pattern)
        for texts in row_slices(batches):
            packed = encoder.encode([text or "" for text in texts.to_pylist()])
            offsets = np.cumsum([0, *map(len, packed)]) // 4
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            yield pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)
        encoder.known.clear()  # the worker may go on to other jobs

    return documents.withColumn(ids_column, encode(F.col(text_column)))


def decode_bytes(encoded: DataFrame, ranks: bytes, ids_column: str = "byte_ids", bytes_column: str = "decoded") -> DataFrame:
    """Add the bytes that an array column of ids stands for; null arrays give no bytes.

    The column is binary, since ids in any order need not form valid UTF-8.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled = {rank: token for token, rank in parse_ranks(shared.value).items()}
        for arrays in row_slices(batches):
            yield pa.array([b"".join(map(spelled.__getitem__, ids.as_py() or ())) for ids in arrays], pa.binary())

    return encoded.withColumn(bytes_column, decode(F.col(ids_column)))
