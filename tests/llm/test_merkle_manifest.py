"""Manifest proofs against trees built plainly, level by level."""

import os
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from layerhouse.llm import merkle_manifest as mm
from layerhouse.llm.queries import manifest_proofs


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root, and per leaf the siblings on every level."""
    level, at, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for i, place in enumerate(at):
            first = place // 3 * 3
            siblings[i].append([d for k, d in enumerate(level[first : first + 3], first) if k != place])
            at[i] = place // 3
        level = [_digest(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], siblings


def _expected(rows):
    """Per id: subroot, root and all siblings, for rows of (id, group, digest)."""
    groups = {}
    for i, group, digest in sorted(rows, key=lambda r: (r[0], r[2])):
        groups.setdefault(b"" if group is None else b"=" + group.encode(), []).append((i, digest))
    names = sorted(groups)
    trees = {name: _tree([d for _, d in groups[name]]) for name in names}
    root, beyond = _tree([trees[name][0] for name in names])
    out = []
    for name, above in zip(names, beyond):
        for (i, digest), own in zip(groups[name], trees[name][1]):
            out.append((i, digest, trees[name][0], root, ["".join(level) for level in own + above]))
    return sorted(out)


@pytest.mark.parametrize("height", [1, 2, 5])
def test_proofs_equal_those_of_plain_trees(spark, height):
    groups = [None] * 100 + ["", "é", "z"] + ["a"] * 28 + ["b"] * 9 + ["hot"] * 400
    rows = [(i * 7 % len(groups), group, _digest(str(i))) for i, group in enumerate(groups)]
    rows += [(1000, "b", _digest("twice"))] * 2 + [(1000, "b", _digest("other"))]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "id long, host string, d string, proof string, tree string")
    proven = mm.prove_rows(table, "d", "host", "id", height).withColumn("folded", mm.fold(F.col("d"), F.col("proof")))
    assert proven.where("folded != root OR tree != 'y'").count() == 0
    steps = F.transform("proof", lambda s: F.concat(s["before"], s["after"]))
    assert sorted(map(tuple, proven.select("id", "d", "subroot", "root", steps).collect())) == _expected(rows)


def test_a_partition_asks_for_the_fewest_nodes():
    # Leaves 0 to 8 of 20 lack only their uncle nodes; leaf 0 alone lacks its siblings too.
    assert mm.missing_nodes(set(range(9)), mm.level_sizes(20)) == [(2, 1), (2, 2)]
    assert mm.missing_nodes({0}, mm.level_sizes(20)) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 2)]
    assert mm.missing_nodes({0}, mm.level_sizes(1)) == []


def test_an_empty_table(spark):
    assert mm.prove_rows(spark.createDataFrame([], "id long, g string, d string"), "d", "g", "id").collect() == []


def test_odd_documents_and_changed_texts(spark, data_root):
    folder = os.path.join(data_root, "odd")

    def leaf(values):
        return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    changed = {d.doc_id for d in documents if crc32(str(d.doc_id).encode()) % 2 == 0 and "\n" in (d.text or "")}
    expected = [(i, d, s, r, _digest(*p)) for i, d, s, r, p in _expected([(d.doc_id, d.source, leaf(d)) for d in documents])]
    got = manifest_proofs(spark, folder).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected
    assert changed and all(r.verified == (r.doc_id not in changed) == (r.folded_root == r.root) for r in got)
