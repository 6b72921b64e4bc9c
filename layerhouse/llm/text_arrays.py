"""Whole texts as byte arrays, so that tasks handle many texts with few numpy calls.

A word is a run of bytes other than the space and U+0009 to U+000D.  Words and word groups
are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
MAX_TEXTS = 1 << 15
ROWS_AT_ONCE = 128

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Block(NamedTuple):
    """Texts ``first`` .. ``first + len(offsets) - 2`` of a column; text i is
    ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``limit`` bytes; texts stay whole.

    A null is an empty text.  A text longer than ``limit`` is a block of its own.
    """
    if column.null_count:
        column = column.fill_null("")
    _, starts, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    count = len(column)
    if not count:
        return
    offsets = np.frombuffer(starts, kind)[column.offset : column.offset + count + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < count:
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), first + MAX_TEXTS, count)
        part = offsets[first : end + 1]
        yield Block(first, data[part[0] : part[-1]], part - part[0])
        first = end


def row_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Short parts of a column's batches, so that a worker holds few rows as Python objects."""
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case the letters A to Z; all other bytes stay."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(count, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


class Words(NamedTuple):
    """Start and end byte of every word, and each text's range of words in ``bounds``."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def find_words(block: Block) -> Words:
    data, offsets = block.data, block.offsets
    size = len(data)
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edge = inside[1:] != inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < size)]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # one text ends and the next begins with a word
    start = np.flatnonzero(edge & inside[1:])
    end = np.flatnonzero(edge & inside[:-1])
    if len(cuts):
        cuts = np.unique(cuts)
        start = np.sort(np.concatenate([start, cuts]))
        end = np.sort(np.concatenate([end, cuts]))
    return Words(start, end, np.searchsorted(start, offsets))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit fingerprint of each word of ``data``, equal for equal words anywhere."""
    if not len(words.start):
        return np.empty(0, np.uint64)
    power, inverse = _powers(1 << max(20, int(len(data) + 1).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=total[1:])
    length = (words.end - words.start).astype(np.uint64)
    return mix((total[words.end] - total[words.start]) * inverse[words.start] + length)
