"""A manifest of a table as a forest of Merkle trees, with a proof for every row.

The rows of one group (a source of documents) are the leaves of one tree, in order; the
roots of the groups are the leaves of a last tree, whose root stands for the whole table.
While a level has several nodes, every ``ARITY`` neighbours become the SHA-256 digest of
their digests (lowercase hexadecimal text); a shorter last run is treated alike.

Proofs are made as one multiproof for each leaf partition, a run of neighbouring leaves.  A
partition works out which nodes its leaves' proofs need that it can't derive itself, the
smallest set of coordinates (level, place) for all its leaves together.  One join fetches
their digests.  The partition then derives the nodes that its proofs share and writes out
every leaf's own proof.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from layerhouse.llm.staging import small, stored

ARITY = 3
HEIGHT = 5  # levels within a leaf partition, which has ARITY**HEIGHT leaves at most

STEPS = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def row_digest(*columns: Column) -> Column:
    """Digest of the values in a row: ``-`` for a null, else UTF-8 byte count, ``:`` and value."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def level_sizes(leaves: int) -> list[int]:
    """Number of nodes on every level, from the leaves to the single root."""
    sizes = [leaves]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // ARITY))
    return sizes


def _run(place: int, size: int) -> range:
    """The children of node ``place`` of the next level, on a level of ``size`` nodes."""
    return range(place * ARITY, min(size, (place + 1) * ARITY))


def missing_nodes(places: set[int], sizes: list[int]) -> list[tuple[int, int]]:
    """The fewest nodes that, with the leaves at ``places``, suffice to prove all of them."""
    missing = []
    for level, size in enumerate(sizes[:-1]):
        parents = {place // ARITY for place in places}
        missing += [(level, i) for parent in sorted(parents) for i in _run(parent, size) if i not in places]
        places = parents
    return missing


def _derive(nodes: dict[tuple[int, int], str], sizes: list[int], top: int) -> None:
    """Add all nodes up to level ``top`` whose children are known."""
    places = {place for level, place in nodes if level == 0}
    for level, size in enumerate(sizes[:top]):
        places = {place // ARITY for place in places}
        for place in places:
            below = "".join(nodes[level, i] for i in _run(place, size))
            nodes[level + 1, place] = sha256(below.encode()).hexdigest()


def proofs(leaves: dict[int, str], fetched: dict[tuple[int, int], str], sizes: list[int]) -> dict[int, list[dict[str, str]]]:
    """Every leaf's proof from the leaves of a partition and the nodes that it lacked."""
    nodes = fetched | {(0, place): digest for place, digest in leaves.items()}
    _derive(nodes, sizes, len(sizes) - 1)
    above: dict[tuple[int, int], list[dict[str, str]]] = {(len(sizes) - 1, 0): []}

    def steps(level: int, place: int) -> list[dict[str, str]]:
        if (level, place) not in above:
            run = _run(place // ARITY, sizes[level])
            step = {
                "before": "".join(nodes[level, i] for i in run if i < place),
                "after": "".join(nodes[level, i] for i in run if i > place),
            }
            above[level, place] = [step, *steps(level + 1, place // ARITY)]
        return above[level, place]

    return {place: steps(0, place) for place in leaves}


def _node_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(_NODE_TYPES.names, row)) for row in rows], _NODE_TYPES)


def _summit(key: tuple[pa.Scalar, ...], leaves: pa.Table, height: int) -> pa.Table:
    """A partition's topmost node, which others need, and the coordinates of what it lacks."""
    tree, part, count = key[0].as_py(), key[1].as_py(), leaves["leaves"][0].as_py()
    sizes = level_sizes(count)
    top = min(height, len(sizes) - 1)
    nodes = {(0, place): digest for place, digest in zip(leaves["place"].to_pylist(), leaves["leaf"].to_pylist())}
    wanted = missing_nodes({place for _, place in nodes}, sizes)
    _derive(nodes, sizes, top)
    return _node_table([(tree, part, count, top, part, nodes[top, part]), *((tree, part, count, *at, None) for at in wanted)])


def _climb(key: tuple[pa.Scalar, ...], nodes: pa.Table, height: int) -> pa.Table:
    """All nodes on the next ``height`` levels above neighbouring nodes of one level."""
    tree, level, count = key[0].as_py(), nodes["level"][0].as_py(), nodes["leaves"][0].as_py()
    sizes = level_sizes(count)[level:]
    known = {(0, place): digest for place, digest in zip(nodes["place"].to_pylist(), nodes["digest"].to_pylist())}
    _derive(known, sizes, min(height, len(sizes) - 1))
    return _node_table([(tree, None, count, level + up, place, digest) for (up, place), digest in known.items() if up])


_NODES = "tree string, part long, leaves long, level int, place long, digest string"
_NODE_TYPES = pa.schema(
    [("tree", pa.string()), ("part", pa.int64()), ("leaves", pa.int64()), ("level", pa.int32()), ("place", pa.int64()), ("digest", pa.string())]
)


def _placed(leaves: DataFrame, height: int) -> DataFrame:
    """Add each leaf's ``place`` in its tree, its partition and the tree's number of ``leaves``.

    Sorting spreads a tree over many tasks.  Rows are numbered through within a task, and a
    small table of what each task holds of each tree links the tasks.
    """
    numbered = leaves.repartitionByRange("tree", "at").sortWithinPartitions("tree", "at").withColumn("number", F.monotonically_increasing_id())
    rows = stored(numbered.drop("at"), "leaves")
    task = F.shiftright("number", 33).alias("task")
    held = rows.groupBy("tree", task).agg(F.min("number").alias("first"), F.count("*").alias("held"))
    earlier = F.sum("held").over(Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = held.select(
        "tree",
        "task",
        (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("held").over(Window.partitionBy("tree")).alias("leaves"),
    )
    placed = rows.withColumn("task", task).join(small(stored(starts, "leaf-starts")), ["tree", "task"])
    return placed.withColumn("place", F.expr("number + shift")).withColumn("part", F.expr(f"place div {ARITY**height}")).drop("number", "task", "shift")


def _grown(leaves: DataFrame, height: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the trees over leaves with ``tree``, ``at`` (their order), ``leaf`` and any other columns.

    Returns the leaves in their places, the nodes that each leaf partition lacks, and the roots.
    """
    leaves = _placed(leaves, height)
    bare = leaves.select("tree", "part", "leaves", "place", "leaf")
    found = stored(bare.groupBy("tree", "part").applyInArrow(lambda key, part: _summit(key, part, height), _NODES), "leaf-partitions")
    nodes = level = found.where("digest IS NOT NULL")
    most, base = found.agg(F.max("leaves")).first()[0] or 0, height
    while most > ARITY**base:
        lower = level.where((F.col("level") == base) & (F.col("leaves") > ARITY**base))
        runs = lower.groupBy("tree", F.expr(f"place div {ARITY**height}"))
        level = stored(runs.applyInArrow(lambda key, run: _climb(key, run, height), _NODES), "tree-nodes")
        nodes = nodes.union(level)
        base += height
    wanted = found.where("digest IS NULL").drop("digest", "leaves")
    fetched = wanted.join(nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"])
    roots = nodes.where(f"leaves <= power({ARITY}, level)").select("tree", F.col("digest").alias("root"))
    return leaves, fetched, roots


def _expanded(leaves: DataFrame, fetched: DataFrame) -> DataFrame:
    """Add each leaf's ``proof`` within its tree, one partition at a time."""
    kept = leaves.drop("part", "leaves", "place").columns

    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        places = leaves["place"].to_pylist()
        nodes = zip(fetched["level"].to_pylist(), fetched["place"].to_pylist(), fetched["digest"].to_pylist())
        found = proofs(
            dict(zip(places, leaves["leaf"].to_pylist())),
            {(level, place): digest for level, place, digest in nodes},
            level_sizes(leaves["leaves"][0].as_py()),
        )
        steps = pa.array([found[place] for place in places], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        return leaves.select(kept).append_column("proof", steps)

    schema = StructType([*leaves.select(kept).schema, StructField("proof", STEPS)])
    return leaves.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInArrow(expand, schema)


def prove_rows(rows: DataFrame, digest: str, group: str, order: str, height: int = HEIGHT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows whose digests are in column ``digest``.

    Each value of ``group`` has a tree of its own, null among them, with leaves by ascending
    ``order``; trees follow each other by the group's bytes, null first.  Rows with the same
    ``order`` follow by digest, and equal rows have a leaf each.  All columns and rows stay,
    except that columns with the names of the added ones are replaced; a table without rows
    gives none.  ``fold`` and ``siblings_digest`` read a proof, whose last steps lead from the
    group's root to that of the table.  ``height`` sets the size of leaf partitions only.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    added = {"subroot", "root", "proof"}
    row = F.struct(*(F.col(f"`{c}`") for c in rows.columns if c not in added))
    leaves, fetched, roots = _grown(rows.select(name.alias("tree"), F.struct(order, digest).alias("at"), F.col(digest).alias("leaf"), row.alias("row")), height)
    last = _grown(roots.select(F.lit("").alias("tree"), F.struct("tree").alias("at"), F.col("root").alias("leaf"), F.col("tree").alias("name")), height)
    summit = last[2].first()  # one digest for the whole table
    groups = _expanded(*last[:2]).select(F.col("name").alias("tree"), F.col("leaf").alias("subroot"), F.col("proof").alias("beyond"))
    proven = _expanded(leaves, fetched).join(small(stored(groups, "group-proofs")), "tree")
    return proven.select(
        "row.*", "subroot", F.lit(summit.root if summit else None).cast("string").alias("root"), F.concat("proof", "beyond").alias("proof")
    )
