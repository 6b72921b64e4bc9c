"""Join documents whose sets of word n-grams overlap by a given Jaccard similarity.

The overlaps are entries of the product of the document by n-gram incidence matrix with its
own transpose.  Computing that whole product would need every pair of documents, so the
matrix is narrowed down first:

* **Equal parts find the candidates.**  Two linked sets differ in a bounded number d of n-grams.
  If the n-grams are dealt by their fingerprints into more than d parts, the sets agree in at
  least one whole part, so only rows with an equal part are multiplied.  This loses no link, and
  as a part holds several n-grams, texts that share some by chance seldom meet.
* **Bin counts rule out most candidates.**  Each set is summed up by the number of its n-grams in
  every one of 128 bins.  These counts differ by at most as much as the sets, so pairs whose counts
  differ by more than d are no links.  What texts have in common by chance thus connects few of
  them, however many texts there are.
* **Row blocks bound the memory.**  Documents connected by the remaining pairs form clusters.  Each
  cluster's rows are multiplied in square tiles of bounded size; overlap counts accumulate
  over panels of columns, and pairs below the bound that their sizes set are discarded.

Documents with equal sets count as one row of the matrix, and a tile returns its connected
groups instead of its pairs, so large groups of copies stay linear in size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.llm.staging import connected_components, small, stored
from layerhouse.llm.text_arrays import Block, find_words, lower_ascii, mix, text_blocks, word_hashes

VALUE_BITS = 48
TILE_ROWS = 1024
TILE_GRAMS = 1 << 20
PANEL = 1024
STRIP = 256
PACK_ROWS = 400
HELD_KEYS = 1 << 19
BINS = 128
NEAR = 32  # sets that are paired with each set of a key; larger groups stay together
CELLS = 1 << 20  # of the table of n-gram counts, 8 bytes each
SECTION = 1 << 14  # cells that are added up together
PARTS = 256  # groups of tasks whose counts are added up first


class GramSets(NamedTuple):
    """Text i's distinct n-grams are ``values[bounds[i]:bounds[i + 1]]``, ascending."""

    values: np.ndarray
    bounds: np.ndarray


def gram_sets(block: Block, n: int) -> GramSets:
    """Each text's set of n-grams of lower-cased words, as 48-bit fingerprints.

    A text of fewer than n words has one n-gram, all its words; without words it has none.
    """
    data = lower_ascii(block.data)
    words = find_words(Block(block.first, data, block.offsets))
    hashes = word_hashes(data, words)
    first, last = words.bounds[:-1], words.bounds[1:]
    texts = len(first)
    grams = hashes[: max(0, len(hashes) - n + 1)]
    for k in range(1, n):
        grams = mix(grams * np.uint64(3) + hashes[k : k + len(grams)])
    owner = np.repeat(np.arange(texts), last - first)
    whole = np.arange(len(grams)) + n <= last[owner[: len(grams)]]
    grams, of = grams[whole], owner[: len(grams)][whole]
    short = np.flatnonzero((last > first) & (last - first < n))
    if len(short):
        only = np.array([_sequence(hashes[first[i] : last[i]]) for i in short], np.uint64)
        grams, of = np.concatenate([grams, only]), np.concatenate([of, short])
    keyed = (of.astype(np.uint64) << np.uint64(VALUE_BITS)) | (grams >> np.uint64(64 - VALUE_BITS))
    keyed.sort()
    if len(keyed):
        keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])]
    bounds = np.searchsorted(keyed, np.arange(texts + 1, dtype=np.uint64) << np.uint64(VALUE_BITS))
    return GramSets(keyed & np.uint64((1 << VALUE_BITS) - 1), bounds)


def _sequence(hashes: np.ndarray) -> int:
    out = np.array([len(hashes)], np.uint64)
    for h in hashes:
        out = mix(out * np.uint64(5) + h)
    return int(out[0])


def set_digests(sets: GramSets) -> np.ndarray:
    """One 64-bit fingerprint per set (0 for an empty one)."""
    total = np.zeros(len(sets.values) + 1, np.uint64)
    np.cumsum(mix(sets.values + np.uint64(1)), out=total[1:])
    sizes = np.diff(sets.bounds).astype(np.uint64)
    return np.where(sizes > 0, mix(total[sets.bounds[1:]] - total[sets.bounds[:-1]] + sizes), np.uint64(0))


def bin_counts(sets: GramSets) -> np.ndarray:
    """How many n-grams of each set fall into each bin, 255 at most."""
    sizes = np.diff(sets.bounds)
    place = np.repeat(np.arange(len(sizes)) * BINS, sizes) + (mix(sets.values + np.uint64(3)) % np.uint64(BINS)).astype(np.int64)
    return np.minimum(np.bincount(place, minlength=len(sizes) * BINS), 255).astype(np.uint8).reshape(-1, BINS)


def may_link(bins: np.ndarray, others: np.ndarray, both: np.ndarray, percent: int) -> np.ndarray:
    """False for pairs of sets, with ``both`` n-grams in all, whose bins differ more than linked sets can."""
    differing = np.abs(bins.astype(np.int16) - others).sum(axis=1, dtype=np.int64)
    return (100 + percent) * differing <= (100 - percent) * both


def _size_limits(largest: int, percent: int) -> list[int]:
    """Where the classes of sizes begin: linked sets lie in the same class or in neighbouring ones."""
    limits = [1, 2]
    while limits[-2] <= largest:
        limits.append(max(limits[-1] + 1, -(-limits[-1] * 100 // percent)))
    return limits


def _window_numbers(sets: GramSets, limits: list[int]) -> np.ndarray:
    return np.searchsorted(limits, np.diff(sets.bounds), "right")[:, None] + np.arange(2)


def size_windows(sets: GramSets, percent: int) -> np.ndarray:
    """The two windows of sizes that each set belongs to; linked sets have one in common.

    A window covers two neighbouring classes of sizes.
    """
    limits = _size_limits(np.diff(sets.bounds).max(initial=1), percent)
    return mix(_window_numbers(sets, limits).astype(np.uint64))


@lru_cache(maxsize=1 << 12)
def _window_parts(smallest: int, differing: int) -> tuple[int, int]:
    """Number of parts for sets of at least ``smallest`` n-grams of which ``differing`` may
    differ, and how many of these parts may be empty.

    Some parts are left over, as sets that agree only in parts without n-grams don't meet.
    """
    spare = 0
    while spare < differing // 2:
        parts = differing + 1 + spare
        empty = parts * (1 - 1 / parts) ** smallest
        if spare + 0.1 >= empty + 2.5 * empty**0.5:
            break
        spare += 1
    return differing + 1 + spare, spare


def _cells(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (mix(grams + np.uint64(11)) & np.uint64(len(counts) - 1)).astype(np.int64)


def meeting_keys(sets: GramSets, percent: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of which any two linked sets share one, with the text and window of each.

    The larger the sets of a window, the more parts they are cut into.  N-grams that are
    common by ``counts`` are in no part.  Sets with too many empty parts also meet each other
    in their rarest n-grams.
    """
    sizes = np.diff(sets.bounds)
    limits = _size_limits(sizes.max(initial=1), percent)
    numbers, windows = _window_numbers(sets, limits), size_windows(sets, percent)
    # Two sets of the window's lower class, or one of each class, rely on it.
    differing = [(limits[w - 1] + limits[w] - 2) * (100 - percent) // (100 + percent) for w in range(1, len(limits))]
    plan = np.array([(1, 0), *(_window_parts(limits[max(w - 2, 0)], d) for w, d in enumerate(differing, 1))])
    usual = np.median(counts)
    special = counts[_cells(sets.values, counts)] <= usual + 6 * usual**0.5 + 20
    owner, values = np.repeat(np.arange(len(sizes)), sizes), sets.values
    all_owners, owner, values = owner, owner[special], values[special]
    total = np.zeros(len(owner) + 1, np.uint64)
    np.cumsum(mix(values + np.uint64(5)), out=total[1:])
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for side in range(2):
        window = windows[:, side]
        parts, spare = plan[np.where(sizes > 0, numbers[:, side], 0)].T
        part = ((values >> np.uint64(VALUE_BITS - 32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
        first = np.ones(len(owner), bool)
        first[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        start = np.flatnonzero(first)
        of = owner[start]
        content = total[np.append(start[1:], len(owner))[: len(start)]] - total[start]
        found.append((mix(mix(content + part[start]) + window[of]), of, window[of]))
        sparse = (sizes > 0) & (parts - np.bincount(of, minlength=len(sizes)) > spare)
        if sparse.any():
            chosen = np.flatnonzero(sparse)
            bounds = np.concatenate([[0], np.cumsum(sizes[chosen])])
            single, row = rare_first(GramSets(sets.values[sparse[all_owners]], bounds), percent, counts)
            found.append((mix(single + window[chosen[row]]), chosen[row], window[chosen[row]]))
    keys, of, within = map(np.concatenate, zip(*found))
    return keys, of, within


def rare_first(sets: GramSets, percent: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest n-grams of every set, as many as two linked sets must share one of, and their texts.

    A set of s n-grams shares at least ``percent`` hundredths of s with any set it links to.
    If both are ordered alike, the first others and one more therefore can't all differ.
    Any order will do; by ``counts`` it begins with what few texts have.
    """
    sizes = np.diff(sets.bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    scrambled = mix(sets.values + np.uint64(11))
    often = counts[(scrambled & np.uint64(len(counts) - 1)).astype(np.int64)]
    order = np.lexsort((scrambled, often, owner))
    place = np.arange(len(owner)) - sets.bounds[owner]
    first = place < (sizes - -(-sizes * percent // 100) + 1)[owner]
    return scrambled[order[first]], owner[first]


def _describe(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            sets = gram_sets(block, n)
            ids = batch.column(0).slice(block.first, len(sets.bounds) - 1)
            sizes, nodes = np.diff(sets.bounds).astype(np.int64), set_digests(sets)
            bins = pa.array([row.tobytes() for row in bin_counts(sets)], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(nodes.view(np.int64)), bins], ["id", "size", "node", "bins"])


def _count_grams(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """How many of a task's texts have n-grams of each cell, in rows of ``SECTION`` cells."""
    counts = np.zeros(CELLS, np.int64)
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            cells = mix(gram_sets(block, n).values + np.uint64(11)) & np.uint64(CELLS - 1)
            counts += np.bincount(cells.astype(np.int64), minlength=CELLS)
    parts = [part.tobytes() for part in np.split(counts, CELLS // SECTION)]
    group = pa.array(np.full(len(parts), np.random.default_rng(int(counts.sum())).integers(PARTS)))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), group, pa.array(parts, pa.binary())], ["section", "part", "counts"])


def _add_up(rows: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(part.as_py(), np.int64) for part in rows["counts"]], axis=0)
    return pa.table({"section": rows["section"][:1], "part": rows["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def gram_counts(texts: DataFrame, n: int) -> np.ndarray:
    """A table of fixed size that tells about how many texts have an n-gram.

    N-grams share cells, so it only serves to order them and to tell common ones.
    """
    schema = "section long, part long, counts binary"
    parts = texts.mapInArrow(partial(_count_grams, n=n), schema).groupBy("section", "part").applyInArrow(_add_up, schema)
    total = parts.groupBy("section").applyInArrow(_add_up, schema).orderBy("section").collect()
    return np.frombuffer(b"".join(row.counts for row in total), np.int64) if total else np.zeros(CELLS, np.int64)


def _first_of_keys(batches: Iterator[pa.RecordBatch], n: int, percent: int, counts: Broadcast) -> Iterator[pa.RecordBatch]:
    """For each key the smallest set of this task that has it, and the task's other sets.

    However many sets share one, few rows of each task take part in the shuffle.
    """
    nodes, keys, held = [], [], 0
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            sets = gram_sets(block, n)
            found, of, _ = meeting_keys(sets, percent, counts.value)
            nodes.append(set_digests(sets)[of].view(np.int64))
            keys.append(found.view(np.int64))
            held += len(found)
            if held >= HELD_KEYS:
                yield _merge_keys(nodes, keys)
                nodes, keys, held = [], [], 0
    if held:
        yield _merge_keys(nodes, keys)


def _merge_keys(nodes: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
    node, key = np.concatenate(nodes), np.concatenate(keys)
    order = np.lexsort((node, key))
    node, key = node[order], key[order]
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    new_node = np.concatenate([[True], node[1:] != node[:-1]])
    first, other = np.flatnonzero(new_key), np.flatnonzero(~new_key & new_node)
    offsets = np.append(np.searchsorted(other, first), len(other)).astype(np.int32)
    others = pa.ListArray.from_arrays(pa.array(offsets), pa.array(node[other]))
    table = pa.RecordBatch.from_arrays([pa.array(key[first]), pa.array(node[first]), others], ["key", "node", "others"])
    return table.take(pa.array(np.argsort(node[first], kind="stable")))  # runs of equal sets compress well


def _possible_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins, others = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BINS) for c in ("bins", "other_bins"))
        kept = batch["crowded"].to_numpy(zero_copy_only=False) | may_link(bins, others, batch["both"].to_numpy(), percent)
        yield batch.select(["a", "b"]).filter(pa.array(kept))


def candidate_pairs(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that have a key in common and may be linked by their bins.

    A key of more than ``NEAR`` + 1 sets connects them all, so that no group costs more than
    in proportion to its size.
    """
    by_key = Window.partitionBy("key").orderBy("node")
    shared = (
        keys.withColumn("before", F.lag("node").over(by_key))
        .withColumn("after", F.lead("node").over(by_key))
        .where("before is not null or after is not null or size(others) > 0")
        .select("key", F.explode(F.concat(F.array("node"), "others")).alias("node"))
        .distinct()
    )
    earlier = F.collect_list("node").over(by_key.rowsBetween(-NEAR, -1)).alias("earlier")
    crowded = (F.count("*").over(Window.partitionBy("key")) > NEAR + 1).alias("crowded")
    pairs = (
        shared.select("node", earlier, crowded)
        .where("size(earlier) > 0")
        .select(F.col("node").alias("a"), F.explode(F.expr("if(crowded, slice(earlier, -1, 1), earlier)")).alias("b"), "crowded")
        .groupBy("a", "b")
        .agg(F.max("crowded").alias("crowded"))
    )
    one = sets.select(F.col("node").alias("a"), "size", "bins")
    other = sets.select(F.col("node").alias("b"), F.col("size").alias("other_size"), F.col("bins").alias("other_bins"))
    return (
        pairs.join(one, "a")
        .join(other, "b")
        .select("a", "b", "crowded", (F.col("size") + F.col("other_size")).alias("both"), "bins", "other_bins")
        .mapInArrow(partial(_possible_links, percent=percent), "a long, b long")
    )


def linked_groups(sets: GramSets, percent: int) -> np.ndarray:
    """For each set the first set of its group, where sets that reach the similarity link.

    Multiplies the sets' incidence matrix with its transpose, one panel of columns at a
    time.  Columns with equal entries are one column with a weight; those with a single
    entry add to no overlap.
    """
    sizes = np.diff(sets.bounds)
    count = len(sizes)
    order = np.argsort(sets.values, kind="stable")
    value = sets.values[order]
    starts = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else np.empty(0, int)
    entries = np.diff(np.append(starts, len(value)))
    shared = entries > 1
    row = np.repeat(np.arange(count, dtype=np.int32), sizes)[order[np.repeat(shared, entries)]]
    del order, value, starts
    entries = entries[shared]
    overlap = np.zeros((count, count), np.float32)
    if len(entries):
        starts = np.cumsum(entries) - entries
        pattern = np.add.reduceat(mix(np.arange(1, count + 1, dtype=np.uint64))[row], starts)
        _, kept, weights = np.unique(pattern, return_index=True, return_counts=True)
        for at in range(0, len(kept), PANEL):
            columns, lengths = kept[at : at + PANEL], entries[kept[at : at + PANEL]]
            panel = np.zeros((count, len(columns)), np.float32)
            entry = np.repeat(starts[columns] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            panel[row[entry], np.repeat(np.arange(len(columns)), lengths)] = 1
            overlap += (panel * weights[at : at + PANEL].astype(np.float32)) @ panel.T
    links = np.eye(count, dtype=bool)
    for at in range(0, count, STRIP):
        both = sizes[at : at + STRIP, None] + sizes
        links[at : at + STRIP] |= (100 + percent) * overlap[at : at + STRIP].astype(np.float64) >= percent * both
    del overlap
    group = np.arange(count)
    while True:
        smaller = np.empty_like(group)
        for at in range(0, count, STRIP):
            smaller[at : at + STRIP] = np.where(links[at : at + STRIP], group, count).min(axis=1)
        smaller = smaller[smaller]
        if (smaller == group).all():
            return group
        group = smaller


def _multiply(pack: pd.DataFrame, n: int, percent: int) -> pd.DataFrame:
    """Links of one pack of tiles, as edges from each set to the first of its group."""
    found = []
    for _, tile in pack.groupby(["cluster", "low", "high"]):
        tile = tile.drop_duplicates(["node", "text"])
        parts = [gram_sets(block, n) for block in text_blocks(pa.array(tile["text"], pa.large_string()))]
        nodes = np.concatenate([set_digests(part) for part in parts]).view(np.int64)
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(part.bounds) for part in parts]))])
        sets = GramSets(np.concatenate([part.values for part in parts]), bounds)
        group = linked_groups(sets, percent)
        linked = np.flatnonzero(group != np.arange(len(group)))
        found.append(pd.DataFrame({"a": nodes[linked], "b": nodes[group[linked]]}))
    return pd.concat(found)


def join_similar(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``n`` consecutive words have a Jaccard similarity of at
    least ``percent`` hundredths, directly or over other documents.

    Returns one row per document: ``doc_id`` (the id), ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id in its group.  Words are runs of characters other than
    the space and U+0009 to U+000D, with A to Z lower-cased.  Null and wordless texts have
    an empty set and link with nothing.  Rows without an id keep a null ``component_id`` and
    link with nothing; repeated rows link like any equal texts.  No other column is read.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = stored(source.mapInArrow(partial(_describe, n=n), "id long, size long, node long, bins binary"), "gram-sets")
    rows = described.select("id", "size", F.when(F.col("id").isNotNull() & (F.col("size") > 0), F.col("node")).alias("node"))
    texts = source.where("id is not null").select("text")
    counts = documents.sparkSession.sparkContext.broadcast(gram_counts(texts, n))
    keys = texts.mapInArrow(partial(_first_of_keys, n=n, percent=percent, counts=counts), "key long, node long, others array<long>")
    sets = described.where("id is not null and size > 0").groupBy("node")
    sets = sets.agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("bins").alias("bins"))
    clusters = connected_components(candidate_pairs(keys, sets, percent), "gram-clusters")

    members = sets.drop("bins").join(clusters, "node").select("component", "node", "id", "size")
    members = stored(members.withColumnRenamed("component", "cluster"), "gram-members")
    packs = members.count() // PACK_ROWS + 1
    tiles = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / TILE_ROWS, F.sum("size") / TILE_GRAMS)).cast("int").alias("tiles")
    )
    dealt = (
        members.join(tiles, "cluster")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("id", "node", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .withColumn("pack", F.pmod(F.xxhash64("cluster", "low", "high"), F.lit(packs)))
    )
    links = (
        source.join(small(stored(dealt, "gram-tiles")), "id")
        .groupBy("pack")
        .applyInPandas(lambda pack: _multiply(pack, n, percent), "a long, b long")
    )
    groups = connected_components(links, "gram-links")

    placed = rows.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    first = placed.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id"))
    return placed.join(first, "group", "left").select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
