"""Clean texts line by line, then reject those that lose too much.

Every line is judged by itself: a line without a sentence end, full of symbols or marks, made
of menu entries, or largely of boilerplate phrases is removed.  A document is rejected when its
removed lines hold too large a share of its words, or when it fails the whole-text rules on
length and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.text_arrays import Block, Words, find_words, lower_ascii, mix, text_blocks, word_hashes

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".!?:;\"')"
WIDE_SENTENCE_ENDS = ["…", "”", "»", "。", "！", "？", "।"]
MENU_MARKS = ["|", "»", "›", "•", "·", "/", ">"]
WINDOW = 5


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of words.

    A line needs a word that ends a sentence once it has ``unfinished_words`` words.  The
    whole text fails with fewer than ``least_words`` words, or if more than
    ``most_repeated`` hundredths of its words lie in repeated five-word windows.
    """

    unfinished_words: int = 12
    most_symbols_per_word: float = 0.5
    most_shouts_per_word: float = 0.4
    most_menu_marks: float = 0.2
    boilerplate: tuple[str, ...] = (
        "all rights reserved",
        "enable javascript",
        "accept cookies",
        "cookie policy",
        "privacy policy",
        "terms of service",
        "terms of use",
        "sign up for our newsletter",
        "lorem ipsum",
    )
    most_boilerplate: float = 0.2
    most_lost: float = 0.4
    least_words: int = 10
    most_repeated: int = 20


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _repeats(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs again in its text, and whether it occurred before."""
    keyed = (owner.astype(np.uint64) << np.uint64(48)) | (values >> np.uint64(16))
    order = np.argsort(keyed, kind="stable")
    same = keyed[order][1:] == keyed[order][:-1]
    again, before = np.zeros(len(keyed), bool), np.zeros(len(keyed), bool)
    before[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, before


def _lines(block: Block) -> Words:
    """Start and end of every line; a text has one line more than line feeds."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([breaks, block.offsets[1:]]), kind="stable")
    feeds = np.searchsorted(breaks, block.offsets)
    return Words(start, end, feeds + np.arange(len(block.offsets)))


def judge(block: Block, rules: LineRules) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Figures of each text, and the bytes and offsets of the cleaned texts."""
    data, texts = block.data, len(block.offsets) - 1
    words, lines = find_words(block), _lines(block)
    owner = np.repeat(np.arange(texts), np.diff(words.bounds))
    line_owner = np.repeat(np.arange(texts), np.diff(lines.bounds))
    hashes = word_hashes(data, words)

    code_points = _running((data & 0xC0) != 0x80)
    word_chars = _running(code_points[words.end] - code_points[words.start])
    symbols = _running(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))

    first = np.searchsorted(words.start, lines.start)
    last = np.searchsorted(words.start, lines.end)
    line_words = last - first
    filled = np.flatnonzero(line_words)
    _, seen = _repeats(word_hashes(data, Words(lines.start[filled], lines.end[filled], lines.bounds)), line_owner[filled])

    whole = np.flatnonzero(np.arange(len(hashes)) + WINDOW <= words.bounds[1:][owner])
    windows = hashes[whole]
    for k in range(1, WINDOW):
        windows = mix(windows * np.uint64(3) + hashes[whole + k])
    again, before = _repeats(windows, owner[whole])
    repeated = whole[again | before]
    covered = np.zeros(len(hashes), bool)
    for k in range(WINDOW):
        covered[repeated + k] = True

    n_words = np.diff(words.bounds)
    n_repeat = np.diff(_running(covered)[words.bounds])
    failed = (n_words < rules.least_words) | (100 * n_repeat > rules.most_repeated * n_words)

    size = np.maximum(line_words, 1)
    final = data[words.end - 1] if len(words.end) else np.empty(0, np.uint8)
    ends = np.isin(final, np.frombuffer(SENTENCE_ENDS, np.uint8)) | _ends_with(data, words, WIDE_SENTENCE_ENDS)
    menu = np.isin(hashes, _hashes(MENU_MARKS))
    shouts = _running((data == 33) | (data == 63))
    bad = (line_words >= rules.unfinished_words) & (np.diff(_running(ends)[np.stack([first, last])], axis=0)[0] == 0)
    bad |= (symbols[lines.end] - symbols[lines.start]) > rules.most_symbols_per_word * size
    bad |= (shouts[lines.end] - shouts[lines.start]) > np.maximum(rules.most_shouts_per_word * size, 3)
    bad |= np.diff(_running(menu)[np.stack([first, last])], axis=0)[0] > rules.most_menu_marks * size
    lowered = lower_ascii(data).tobytes()
    stock = np.zeros(len(bad), np.int64)
    for phrase in rules.boilerplate:
        wanted, at = phrase.encode(), -1
        while (at := lowered.find(wanted, at + 1)) >= 0:
            line = np.searchsorted(lines.start, at, "right") - 1
            stock[line] += len(wanted.split()) * (at + len(wanted) <= lines.end[line])
    bad |= stock > rules.most_boilerplate * size
    lost = np.diff(_running(np.where(bad, line_words, 0))[lines.bounds])

    figures = {
        "n_words": n_words,
        "word_chars": np.diff(word_chars[words.bounds]),
        "n_symbols": np.diff(symbols[block.offsets]),
        "n_dup_lines": np.bincount(line_owner[filled][seen], minlength=texts),
        "n_repeat_words": n_repeat,
        "n_lost_words": lost,
        "base_failed": failed,
        "kept": ~failed & (lost <= rules.most_lost * n_words),
    }
    return figures, *_without(block, lines, bad)


def _ends_with(data: np.ndarray, words: Words, marks: list[str]) -> np.ndarray:
    found = np.zeros(len(words.end), bool)
    for mark in map(str.encode, marks):
        match = words.end - words.start >= len(mark)
        for k, byte in enumerate(reversed(mark)):
            match &= data[np.maximum(words.end - 1 - k, 0)] == byte
        found |= match
    return found


def _hashes(marks: list[str]) -> np.ndarray:
    block = next(text_blocks(pa.array([" ".join(marks)])))
    return word_hashes(block.data, find_words(block))


def _without(block: Block, lines: Words, bad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts without the bad lines, the others joined by line feeds as before."""
    keep = np.ones(len(block.data) + 1, np.int8)
    change = np.zeros(len(block.data) + 2, np.int64)
    good = _running(~bad)
    text = np.repeat(np.arange(len(lines.bounds) - 1), np.diff(lines.bounds))
    # A removed line takes its own line feed along, or the one before it if no good line follows.
    follows = good[lines.bounds[1:]][text] > good[1:]
    drop = np.flatnonzero(bad)
    start = lines.start[drop] - (~follows[drop] & (good[drop] > good[lines.bounds[:-1]][text[drop]]))
    feed = (np.arange(len(bad))[drop] + 1 < lines.bounds[1:][text[drop]]) & (
        follows[drop] | (good[drop] == good[lines.bounds[:-1]][text[drop]])
    )
    np.add.at(change, start, 1)
    np.add.at(change, lines.end[drop] + feed, -1)
    keep = np.cumsum(change)[: len(block.data)] == 0
    return block.data[keep], _running(keep)[block.offsets]


def clean_lines(documents: DataFrame, rules: LineRules = LineRules(), text_column: str = "text") -> DataFrame:
    """Judge and clean every text; all columns and rows stay.

    Adds a struct column ``quality`` (replacing one of that name) with the cleaned text
    (``cleaned``) and the figures ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an earlier line),
    ``n_repeat_words`` (words in five-word windows that occur twice or more),
    ``n_lost_words``, ``base_failed`` (too short or too repetitive) and ``kept``, the
    verdict.  Null and empty texts have zeros and are not kept.
    """
    kinds = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words"]
    schema = "struct<cleaned:string," + ",".join(f"{k}:long" for k in kinds) + ",base_failed:boolean,kept:boolean>"

    @F.arrow_udf(schema)
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in text_blocks(texts):
                figures, data, offsets = judge(block, rules)
                cleaned = pa.StringArray.from_buffers(
                    len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.tobytes())
                )
                columns = [cleaned, *(pa.array(v if v.dtype == bool else v.astype(np.int64)) for v in figures.values())]
                yield pa.StructArray.from_arrays(columns, ["cleaned", *figures])

    return documents.withColumn("quality", judged(F.col(text_column)))
