"""Score texts with a context-tree weighting model of their bytes.

Every byte is eight binary decisions.  For each decision and each context (the 0 to ``depth``
bytes before it), the training texts give counts of zeros and ones, and from them a
Krichevsky-Trofimov estimate.  A context's probability is the even mixture of its own
estimate and the product of its longer contexts, so each prediction weighs all depths by how
well they coded the training texts.

The tree is built from counts of byte groups (a full context and the byte after it), so its
size follows the number of different groups, not the length of the texts.  Groups that share
their two nearest context bytes are handled by one task, one decision after the other.  Only
the two shortest contexts reach across tasks; they have at most 2**16 decisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.staging import stored
from layerhouse.llm.text_arrays import Block, find_words, lower_ascii, mix, text_blocks, word_hashes

DEPTH = 5
END = 0xFF  # never part of UTF-8: ends every text and fills the context before it
END_WORD = 0x5E1EC7ED
HELD = 1 << 22
FREQUENT = 1 << 20
TREE_TASK_ROWS = 200_000
WORD, GROUP = 0, 1


class Places(NamedTuple):
    """The code of every byte with its context, and each text's range of codes."""

    codes: np.ndarray
    bounds: np.ndarray


def byte_groups(block: Block, depth: int = DEPTH) -> Places:
    """Each byte behind its context, nearest byte first; the end counts as a byte."""
    texts = len(block.offsets) - 1
    shift = depth * (np.arange(texts) + 1)
    lengths = np.diff(block.offsets)
    padded = np.full(len(block.data) + depth * (texts + 1), END, np.uint64)
    padded[np.arange(len(block.data)) + np.repeat(shift, lengths)] = block.data
    first = block.offsets[:-1] + shift
    at = np.arange(len(block.data) + texts) + np.repeat(shift - np.arange(texts), lengths + 1)
    codes = padded[at]
    for k in range(1, depth + 1):
        codes |= padded[at - k] << np.uint64(8 * (depth - k + 1))
    return Places(codes, np.append(first - shift + np.arange(texts), len(codes)))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive numbers."""
    low = np.minimum(x, 8)
    product = np.ones_like(x)
    for _ in range(8):
        product = np.where(low < 8, product * low, product)
        low = np.where(low < 8, low + 1, low)
    x = np.where(x < 8, low, x)
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + series - np.log(product)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with these counts under the Krichevsky-Trofimov estimate."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Level(NamedTuple):
    """Decisions in contexts of one length: the chance of a zero, the weight of the context's
    own estimate, its weighted log probability, and each one's place in the next shorter level."""

    zero: np.ndarray
    weight: np.ndarray
    log_weighted: np.ndarray
    parent: np.ndarray


def _level(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None, parent: np.ndarray) -> Level:
    own = log_estimate(zeros, ones)
    zero = (zeros + 0.5) / (zeros + ones + 1)
    if longer is None:
        return Level(zero, np.ones_like(own), own, parent)
    mixed = np.logaddexp(own, longer) - np.log(2)
    return Level(zero, np.exp(own - np.log(2) - mixed), mixed, parent)


class Tree(NamedTuple):
    """One of a byte's eight decisions, in contexts from the longest to those of two bytes.

    ``at`` and ``bit`` give each byte group's place in the first level and its outcome;
    ``keys``, ``zeros`` and ``ones`` are the decisions of the last level.
    """

    levels: list[Level]
    at: np.ndarray
    bit: np.ndarray
    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray


def build_tree(codes: np.ndarray, counts: np.ndarray, depth: int, step: int) -> Tree:
    byte, context = codes & np.uint64(255), codes >> np.uint64(8)
    node = np.uint64(1 << step) | (byte >> np.uint64(8 - step))
    bit = (byte >> np.uint64(7 - step)) & np.uint64(1)
    keys, at = np.unique((node << np.uint64(8 * depth)) | context, return_inverse=True)
    ones = np.bincount(at, counts * bit.astype(float), len(keys))
    zeros = np.bincount(at, counts, len(keys)) - ones
    levels, longer = [], None
    for length in range(depth, 1, -1):
        shorter = keys >> np.uint64(8)
        starts = np.flatnonzero(np.append(True, shorter[1:] != shorter[:-1]))
        parent = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
        levels.append(_level(zeros, ones, longer, parent))
        if length > 2:
            longer = np.add.reduceat(levels[-1].log_weighted, starts)
            zeros, ones, keys = np.add.reduceat(zeros, starts), np.add.reduceat(ones, starts), shorter[starts]
    return Tree(levels, at, bit.astype(bool), keys, zeros, ones)


def _trees(part: pd.DataFrame, depth: int) -> Iterator[Tree]:
    codes, counts = part["key"].to_numpy().astype(np.uint64), part["count"].to_numpy()
    return (build_tree(codes, counts, depth, step) for step in range(8))


def _short_sums(part: pd.DataFrame, depth: int) -> pd.DataFrame:
    """What the part adds to the decisions in contexts of one byte."""
    found = [
        pd.DataFrame({
            "key": (tree.keys >> np.uint64(8)).astype(np.int64),
            "zeros": tree.zeros,
            "ones": tree.ones,
            "longer": tree.levels[-1].log_weighted,
        })
        for tree in _trees(part, depth)
    ]
    return pd.concat(found).groupby("key", as_index=False).sum()


def short_levels(sums: pd.DataFrame) -> tuple[Level, Level]:
    """The levels of one and of no context byte, as arrays over all their decisions."""
    columns = np.zeros((3, 1 << 16))
    columns[:, sums["key"].to_numpy()] = sums[["zeros", "ones", "longer"]].to_numpy().T
    nothing = np.empty(0, int)
    one = _level(*columns, nothing)
    none = _level(*(c.reshape(256, 256).sum(axis=1) for c in (*columns[:2], one.log_weighted)), nothing)
    return one, none


def _predict(part: pd.DataFrame, depth: int, one: Level, none: Level) -> pd.DataFrame:
    """Log10 probability of each byte group's byte in its context."""
    total = np.zeros(len(part))
    for tree in _trees(part, depth):

        def own(level: Level, at: np.ndarray) -> np.ndarray:
            return np.where(tree.bit, 1 - level.zero[at], level.zero[at])

        at = tree.at
        chance = own(tree.levels[0], at)
        for longer, level in zip(tree.levels, tree.levels[1:]):
            at = longer.parent[at]
            chance = level.weight[at] * own(level, at) + (1 - level.weight[at]) * chance
        key = (tree.keys >> np.uint64(8)).astype(np.int64)[at]
        for level, at in ((one, key), (none, key >> 8)):
            chance = level.weight[at] * own(level, at) + (1 - level.weight[at]) * chance
        total += np.log10(chance)
    return pd.DataFrame({"key": part["key"], "count": part["count"], "value": total})


class Lookup:
    """Values of 64-bit keys in an open hash table; NaN for keys that it doesn't hold."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.full(1 << bits, np.nan)
        self.full = np.zeros(1 << bits, bool)
        slot = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(~self.full[slot])
            _, first = np.unique(slot[free], return_index=True)
            won = free[first]
            self.keys[slot[won]], self.values[slot[won]], self.full[slot[won]] = keys[won], values[won], True
            left = np.ones(len(keys), bool)
            left[won] = False
            keys, values, slot = keys[left], values[left], (slot[left] + 1) & (len(self.full) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> self.shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        same = self.keys[slot] == keys
        out = np.where(same, self.values[slot], np.nan)
        left = np.flatnonzero(~same & self.full[slot])
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & (len(self.full) - 1)
            same = self.keys[slot] == keys[left]
            out[left[same]] = self.values[slot[same]]
            more = ~same & self.full[slot]
            left, slot = left[more], slot[more]
        return out


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts, starts)


def _count(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Training counts of words and byte groups, merged within the task.

    Groups that only other texts hold have a count of 0.
    """
    held: dict[int, list] = {WORD: [], GROUP: []}

    def flush(kind: int) -> pa.RecordBatch:
        keys, counts = held[kind][0]
        columns = [pa.array(np.full(len(keys), kind)), pa.array(keys.view(np.int64)), pa.array(counts)]
        held[kind] = []
        return pa.RecordBatch.from_arrays(columns, ["kind", "key", "count"])

    for batch in batches:
        training = batch.column(2).to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column(1)):
            own = training[block.first : block.first + len(block.offsets) - 1]
            data = lower_ascii(block.data)
            places = byte_groups(Block(0, data, block.offsets), depth)
            flags = np.repeat(own, np.diff(places.bounds)).astype(np.uint64)
            groups, counts = np.unique(places.codes << np.uint64(1) | flags, return_counts=True)
            held[GROUP].append((groups >> np.uint64(1), counts * (groups & np.uint64(1)).astype(np.int64)))
            words = find_words(Block(0, data, block.offsets))
            hashes = word_hashes(data, words)[np.repeat(own, np.diff(words.bounds))]
            hashes, counts = np.unique(hashes, return_counts=True)
            ends = np.array([END_WORD], np.uint64), np.array([own.sum()])
            held[WORD] += [(hashes, counts), ends] if own.any() else []
            for kind, parts in held.items():
                if sum(len(keys) for keys, _ in parts) > HELD:
                    held[kind] = [_merge(parts)]
                    if len(held[kind][0][0]) > HELD // 2:
                        yield flush(kind)
    for kind, parts in held.items():
        if parts:
            held[kind] = [_merge(parts)]
            yield flush(kind)


def _frequent(values: DataFrame) -> Lookup:
    """The most frequent keys with their values: whole powers of two of the count, as many as
    fit into ``FREQUENT`` keys."""
    power = F.floor(F.log2(F.col("count") + 1)).cast("int")
    sizes = {r.power: r.n for r in values.groupBy(power.alias("power")).agg(F.count("*").alias("n")).collect()}
    total, least = 0, max(sizes, default=0) + 1
    for p in sorted(sizes, reverse=True):
        if (total := total + sizes[p]) > FREQUENT:
            break
        least = p
    table = values.where(power >= least).select("key", "value").toArrow()
    return Lookup(table["key"].to_numpy().view(np.uint64), table["value"].to_numpy())


def _partly_score(texts: pa.Array, depth: int, word_values: Lookup, group_values: Lookup) -> pa.Array:
    """Sums over frequent words and byte groups, and the other ones for a join."""

    def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(np.nan_to_num(values)))[bounds])

    parts = []
    for block in text_blocks(texts):
        count = len(block.offsets) - 1
        lowered = Block(0, lower_ascii(block.data), block.offsets)
        places, words = byte_groups(lowered, depth), find_words(lowered)
        hashes = word_hashes(lowered.data, words)
        seen, logs = word_values(hashes), group_values(places.codes)
        rare_word, rare_group = np.flatnonzero(np.isnan(seen)), np.flatnonzero(np.isnan(logs))
        owner = np.concatenate([
            np.searchsorted(words.bounds, rare_word, "right") - 1,
            np.searchsorted(places.bounds, rare_group, "right") - 1,
        ])
        order = np.argsort(owner, kind="stable")
        kinds = np.repeat([WORD, GROUP], [len(rare_word), len(rare_group)])[order]
        keys = np.concatenate([hashes[rare_word], places.codes[rare_group]])[order].view(np.int64)
        offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=count))).astype(np.int32)
        columns = {
            "bytes": pa.array(np.diff(places.bounds)),
            "tokens": pa.array(np.diff(words.bounds) + 1),
            "known": pa.array(np.diff(np.append(0, np.cumsum(seen > 0))[words.bounds])),
            "words": pa.array(sums(np.log10(np.nan_to_num(seen) + 1), words.bounds)),
            "groups": pa.array(sums(logs, places.bounds)),
            "rare": pa.ListArray.from_arrays(
                pa.array(offsets), pa.StructArray.from_arrays([pa.array(kinds), pa.array(keys)], ["kind", "key"])
            ),
        }
        parts.append(pa.StructArray.from_arrays(list(columns.values()), list(columns)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))


def score_texts(documents: DataFrame, training: Column, text_column: str = "text", depth: int = DEPTH) -> DataFrame:
    """Score every text under a model of the texts for which ``training`` holds.

    A to Z are lower-cased.  Returns a row per text with all columns but the text, and a
    struct column ``scored`` (replacing one of that name):

    * ``score``: log10 probability of the whole text, its end included;
    * ``code_length``: bits per byte of that, the end counted as a byte;
    * ``n_tokens``: words and one end; ``n_known``: those seen in training;
    * ``train_tokens``: all tokens of the training texts;
    * ``unigram_score``: log10 probability under their token counts plus one.

    Null texts are empty; they and repeated rows count like any text.  Without training texts
    each bit is even.  Frequent words and byte groups are looked up in tables of bounded size
    that every task gets; the others are joined.
    """
    text = F.col(text_column)
    counted = documents.select(F.lit(0), text, F.coalesce(training, F.lit(False))).mapInArrow(
        partial(_count, depth=depth), "kind long, key long, count long"
    )
    counts = stored(counted.groupBy("kind", "key").agg(F.sum("count").alias("count")), "score-counts")
    groups = counts.where(F.col("kind") == GROUP)
    nearest = F.shiftright("key", 8 * (depth - 1))
    tasks = groups.count() // TREE_TASK_ROWS + 1
    dealt = groups.withColumn("task", F.pmod(F.xxhash64(nearest), F.lit(tasks)))
    sums = (
        dealt.groupBy("task")
        .applyInPandas(lambda part: _short_sums(part, depth), "key long, zeros double, ones double, longer double")
        .groupBy("key")
        .agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer")))
    )
    one, none = short_levels(sums.toArrow().to_pandas())
    predicted = dealt.groupBy("task").applyInPandas(lambda part: _predict(part, depth, one, none), "key long, count long, value double")
    words = counts.where((F.col("kind") == WORD) & (F.col("count") > 0)).select("key", "count", F.col("count").cast("double").alias("value"))
    values = stored(predicted.withColumn("kind", F.lit(GROUP)).unionByName(words.withColumn("kind", F.lit(WORD))), "score-values")
    total = values.where(F.col("kind") == WORD).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"),
        F.count("*").alias("kinds"),
        F.coalesce(F.sum(F.when(F.col("key") == END_WORD, F.col("count"))), F.lit(0)).alias("ends"),
    ).first()

    context = documents.sparkSession.sparkContext
    frequent = [context.broadcast(_frequent(values.where(F.col("kind") == kind))) for kind in (WORD, GROUP)]

    @F.arrow_udf(
        "struct<bytes:long,tokens:long,known:long,words:double,groups:double,rare:array<struct<kind:long,key:long>>>"
    )
    def partly_scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _partly_score(texts, depth, frequent[WORD].value, frequent[GROUP].value)

    part = F.struct(F.monotonically_increasing_id().alias("row"), partly_scored(text).alias("sums"))
    partly = stored(documents.withColumn("scored", part).drop(text_column), "score-parts")
    rare = (
        partly.select("scored.row", F.explode("scored.sums.rare").alias("r"))
        .select("row", "r.*")
        .join(values, ["kind", "key"])
        .groupBy("row")
        .agg(
            F.count_if(F.col("kind") == WORD).alias("more_known"),
            F.sum(F.when(F.col("kind") == WORD, F.log10(F.col("value") + 1)).otherwise(0)).alias("more_words"),
            F.sum(F.when(F.col("kind") == GROUP, F.col("value")).otherwise(0)).alias("more_groups"),
        )
    )
    size = float(np.log10(total.tokens + total.kinds + 1))
    sums = F.col("scored.sums")
    score = sums["groups"] + F.coalesce("more_groups", F.lit(0.0))
    known = sums["known"] + F.coalesce("more_known", F.lit(0)) + int(total.ends > 0)
    word_logs = sums["words"] + F.coalesce("more_words", F.lit(0.0)) + float(np.log10(total.ends + 1))
    scored = F.struct(
        score.alias("score"),
        (-score * float(np.log2(10)) / sums["bytes"]).alias("code_length"),
        sums["tokens"].alias("n_tokens"),
        known.alias("n_known"),
        F.lit(total.tokens).cast("long").alias("train_tokens"),
        (word_logs - sums["tokens"] * size).alias("unigram_score"),
    )
    more = rare.withColumnRenamed("row", "more_row")
    return partly.join(more, F.col("scored.row") == F.col("more_row"), "left").withColumn("scored", scored).drop(*more.columns)
