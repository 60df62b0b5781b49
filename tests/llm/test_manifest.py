"""The Merkle manifest equals a plain tree built in one place."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stratocast.llm import manifest, queries


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """Root of the leaves and, for each, the digests before and after its path at every level."""
    nodes, at, paths = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 8 * 8 : place // 8 * 8 + 8]
            paths[i].append((run[: place % 8], run[place % 8 + 1 :]))
            at[i] = place // 8
        nodes = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def _expected(rows):
    """Rows (group, id, leaf, changed) as ``with_proofs`` returns them."""
    null_first = lambda value: (value is not None, value)
    groups = sorted({row[0] for row in rows}, key=null_first)
    members = [sorted((r for r in rows if r[0] == g), key=lambda r: (null_first(r[1]), r[2])) for g in groups]
    trees = [_tree([r[2] for r in group]) for group in members]
    root, tops = _tree([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, paths), top in zip(members, trees, tops, strict=True):
        for (_, name, leaf, changed), path in zip(group, paths, strict=True):
            node = changed or leaf
            for before, after in path + top:
                node = _hash(*before, node, *after)
            proof = _hash(*(digest for before, after in path + top for digest in before + after))
            out.append((name, leaf, subroot, root, proof, node, node == root))
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "": 8, "a": 65, "é": 1, **{f"g{i}": 3 for i in range(20)}}, {"a": 4097, "b": 2}])
def test_equals_a_plain_tree(spark, sizes):
    rows = [
        (group, i * 3 - 7, _hash(str(group), str(i)), _hash("new", str(i)) if i % 3 == 0 else None) for group, n in sizes.items() for i in range(n)
    ]
    leaves = spark.createDataFrame(rows[::-1], "group string, id long, leaf string, changed string")
    assert sorted(map(tuple, manifest.with_proofs(leaves).collect())) == sorted(_expected(rows))


def test_trees_of_several_levels_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", 1)
    monkeypatch.setattr(manifest, "BLOCK", 8)
    rows = [("a", i, _hash(str(i)), _hash("new", str(i)) if i % 5 == 0 else None) for i in range(600)]
    leaves = spark.createDataFrame(rows, "group string, id long, leaf string, changed string")
    assert sorted(map(tuple, manifest.with_proofs(leaves).collect())) == sorted(_expected(rows))


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = [("a", None, _hash("x"), None), ("a", 1, _hash("y"), None), ("a", 1, _hash("y"), None), ("a", 1, _hash("z"), _hash("w"))]
    leaves = spark.createDataFrame(rows, "group string, id long, leaf string, changed string")
    got = manifest.with_proofs(leaves).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _expected(rows)))
    assert manifest.with_proofs(leaves.limit(0)).count() == 0


def test_versions_share_untouched_nodes():
    root = manifest.grow([_hash(str(i)) for i in range(64)], 2)
    version = manifest.with_leaf(root, 2, 19, _hash("new"))
    assert version.digest != root.digest and version.children[2].children[3].digest == _hash("new")
    assert all(version.children[i] is root.children[i] for i in range(8) if i != 2)
    assert all(version.children[2].children[i] is root.children[2].children[i] for i in range(8) if i != 3)


def test_row_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(5, "é-", None)], "a long, b string, c string")
    assert row.select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == _hash("1:5", "3:é-", "-")


def test_lost_capitals_are_told_apart(spark, documents, tmp_path):
    documents([(i, text) for i in range(40) for text in [("Plain Text", "plain text", None)[i % 3]]]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.verified for r in queries.change_proofs(spark, str(tmp_path)).collect()}
    assert not all(got.values()) and all(ok for i, ok in got.items() if i % 3)
