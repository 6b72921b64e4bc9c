"""Find credentials in texts.

One Aho-Corasick automaton finds the keywords that secrets begin with.  Only at such a hit
does an anchored regular expression read the value, and kinds of tokens that embed a
checksum count only if it is right.  Long hexadecimal strings have no keyword of their own:
their keywords are all groups of four hexadecimal digits.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.text_arrays import lower_ascii, text_blocks

KINDS = ("assign", "access", "hex", "token")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
TOKEN_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
HEX_KEY = 4
_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_ASSIGN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]+")
_TOKEN = re.compile(rb"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])")


class Span(NamedTuple):
    """A secret of ``kind`` (index into KINDS) at bytes ``start`` to ``end``, end exclusive."""

    start: int
    kind: int
    end: int


def has_token_checksum(token: bytes) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the thirty before them."""
    value, digits = zlib.crc32(token[4:34]), bytearray()
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits.append(_BASE62[digit])
    return token[34:] == bytes(reversed(digits))


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digits in product("0123456789abcdef", repeat=HEX_KEY):
        automaton.add_word("".join(digits), (2, HEX_KEY))
    for kind, words in ((0, ASSIGN_WORDS), (1, ("akia",)), (3, TOKEN_PREFIXES)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_spans(data: bytes, lowered: str, bounds: list[int]) -> Iterator[tuple[int, Span]]:
    """Secrets of the texts ``data[bounds[i]:bounds[i + 1]]``, with the number of the text.

    ``lowered`` is ``data`` in lower case, one character per byte.  Matches of one kind
    don't overlap and are the leftmost ones.
    """
    done = [0] * len(KINDS)
    text, first, last = 0, 0, bounds[1]
    for end, (kind, length) in _keywords().iter(lowered):
        start = end - length + 1
        if start < done[kind]:
            continue
        if start >= last:
            text = bisect_right(bounds, start) - 1
            first, last = bounds[text], bounds[text + 1]
        match kind:
            case 2:
                if found := _HEX.match(data, start, last):
                    done[2] = found.end()
                    if found.end() - start >= 24:
                        yield text, Span(start - first, 2, found.end() - first)
            case 0:
                if found := _ASSIGN.match(data, start, last):
                    done[0] = found.end()
                    if found.end(1) - found.start(1) >= 6:
                        yield text, Span(start - first, 0, found.end() - first)
            case 1:
                if found := _ACCESS.match(data, start, last):
                    done[1] = found.end()
                    if found.end() - start >= 20:
                        yield text, Span(start - first, 1, found.end() - first)
            case 3:
                if (found := _TOKEN.match(data, start, last)) and has_token_checksum(found[0]):
                    done[3] = found.end()
                    yield text, Span(start - first, 3, found.end() - first)


def find_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the secrets of every text; all columns and rows stay.

    Adds ``secrets`` (replacing a column of that name), an array of structs ``kind``,
    ``start`` and ``end`` in code points, end exclusive, ordered by start and then kind:
    ``assign`` (a value of 6 or more characters given to a password, secret, token or API
    key), ``access`` (access key ids), ``hex`` (24 or more hexadecimal digits) and ``token``
    (access tokens whose embedded checksum is right).  Null and empty texts have none.
    """

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            kinds, starts, ends = [], [], []
            for block in text_blocks(texts):
                lowered = lower_ascii(block.data).tobytes().decode("latin-1")
                data, bounds = block.data.tobytes(), block.offsets.tolist()
                current, at, chars = -1, 0, 0  # the text, a byte in it, and the code points before that
                for text, span in sorted(find_spans(data, lowered, bounds)):
                    if text != current:
                        current, at, chars = text, bounds[text], 0
                    start = bounds[text] + span.start
                    chars += len(data[at:start].decode())
                    at = start
                    kinds.append(KINDS[span.kind])
                    starts.append(chars)
                    ends.append(chars + span.end - span.start)  # secrets are ASCII
                    counts[block.first + text] += 1
            spans = pa.StructArray.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                ["kind", "start", "end"],
            )
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), spans)

    return documents.withColumn("secrets", scan(F.col(text_column)))


def _masked(text: str, spans: list[dict], mask: str) -> str:
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += text[at : span["start"]], mask
        at = max(at, span["end"])
    return "".join((*parts, text[at:]))


def mask_secrets(scanned: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every found secret in the text by ``mask``; overlapping ones by a single mask.

    Takes the result of ``find_secrets`` and drops its ``secrets`` column.  Only texts with
    secrets are sent to Python.
    """

    @F.arrow_udf("string")
    def masked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, secrets in batches:
            rows = ((text.as_py(), spans) for text, spans in zip(texts, secrets))
            yield pa.array([None if text is None else _masked(text, spans.as_py(), mask) for text, spans in rows], pa.string())

    text = F.col(text_column)
    return scanned.withColumn(text_column, F.coalesce(masked(F.when(F.size("secrets") > 0, text), F.col("secrets")), text)).drop("secrets")
