"""A Merkle manifest of a dataset that keeps a version for every changed row.

Rows are leaves of one tree per group, and the groups' roots are leaves of a tree above them. A tree is cut into
aligned blocks of ``BLOCK`` leaves, each small enough for one task. Within a block the tree is persistent: a changed leaf
gives a new version that copies the nodes above the leaf and shares all others. Above the blocks, block roots are leaves
again. Every version is carried up there by the siblings on its block's path, in the block's own task.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratocast.llm.frames import materialize, per_group, ranked, with_text_columns

#: Consecutive nodes that share a parent.
FANOUT = 8
#: Levels of a tree inside one block, and the leaves that they span.
BLOCK_LEVELS = 4
BLOCK = FANOUT**BLOCK_LEVELS

_PATH = "array<struct<before:string,after:string>>"


class Node(NamedTuple):
    """A node and those below it. Nodes never change, so versions of a tree can share them."""

    digest: str
    children: tuple[Node, ...] = ()


def digest(*parts: str) -> str:
    """Lower-case hexadecimal SHA-256 of the parts written one after another."""
    return sha256("".join(parts).encode()).hexdigest()


def levels_above(leaves: int) -> int:
    """Levels between ``leaves`` nodes and their single root."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def _parent(children: tuple[Node, ...]) -> Node:
    return Node(digest(*(c.digest for c in children)), children)


def grow(leaves: list[str], levels: int) -> Node:
    """The root ``levels`` above the leaves with these digests."""
    nodes = [Node(leaf) for leaf in leaves]
    for _ in range(levels):
        nodes = [_parent(tuple(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
    return nodes[0]


def with_leaf(root: Node, levels: int, place: int, leaf: str) -> Node:
    """A version of the tree with another leaf at ``place``; only the nodes above it are new."""
    if not levels:
        return Node(leaf)
    at, rest = divmod(place, FANOUT ** (levels - 1))
    children = root.children
    return _parent((*children[:at], with_leaf(children[at], levels - 1, rest, leaf), *children[at + 1 :]))


def siblings(root: Node, levels: int, place: int) -> list[dict]:
    """Digests ``before`` and ``after`` the path to the leaf at ``place``, joined, from the leaf's level upwards."""
    path = []
    for level in range(levels - 1, -1, -1):
        at, place = divmod(place, FANOUT**level)
        digests = [c.digest for c in root.children]
        path.append({"before": "".join(digests[:at]), "after": "".join(digests[at + 1 :])})
        root = root.children[at]
    return path[::-1]


def _folded(node: str, path: list[dict]) -> str:
    for level in path:
        node = digest(level["before"], node, level["after"])
    return node


def _block_tree(block: dict) -> tuple[Node, int]:
    levels = BLOCK_LEVELS if block["size"] > BLOCK else levels_above(block["size"])
    return grow([m["leaf"] for m in block["members"]], levels), levels


def _in_blocks(nodes: DataFrame, name: str) -> DataFrame:
    """``nodes`` (``tree``, ``place``, ``leaf`` and more) packed into a row per aligned block, in order of ``place``."""
    sizes = per_group(nodes.groupBy("tree").agg(F.count("*").alias("size")), f"{name}-sizes")
    members = F.sort_array(F.collect_list(F.struct("place", *(c for c in nodes.columns if c not in ("tree", "place")))))
    packed = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("place")).agg(members.alias("members")).join(sizes, "tree")
    return materialize(packed.select("tree", "place", F.struct("size", "members").alias("block")), name)


def _tops(blocks: DataFrame) -> DataFrame:
    """The root of each block as a leaf of the tree above the blocks."""
    top = lambda: lambda block: (_block_tree(block)[0].digest,)
    return materialize(with_text_columns(blocks, "block", "leaf string", top).drop("block"), "manifest-tops")


def _paths_up(nodes: DataFrame) -> DataFrame:
    """Each of ``nodes`` (``tree``, ``place``, ``leaf``) with its ``path`` of siblings up to the ``root`` of its tree."""
    blocks = _in_blocks(nodes, "manifest-nodes")
    several = not blocks.filter(F.col("block.size") > BLOCK).isEmpty()

    def paths(block: dict):
        root, levels = _block_tree(block)
        found = [{"place": m["place"], "path": siblings(root, levels, i)} for i, m in enumerate(block["members"])]
        return found, root.digest

    added = f"found array<struct<place:long,path:{_PATH}>>, root string"
    inside = with_text_columns(blocks, "block", added, lambda: paths).drop("block")
    if several:
        above = per_group(_paths_up(_tops(blocks)).withColumnRenamed("path", "above"), "manifest-above")
        inside = inside.drop("root").join(above, ["tree", "place"])
    else:
        inside = inside.withColumn("above", F.array().cast(_PATH))
    each = inside.select("tree", "above", "root", F.inline("found"))
    return each.select("tree", "place", F.concat("path", "above").alias("path"), "root")


def _proofs(block: dict):
    """For every leaf of a block: its siblings hashed together, and the whole tree's root recomputed from its newest version."""
    inner, path = block["block"], block["path"]
    root, levels = _block_tree(inner)
    above = "".join(level["before"] + level["after"] for level in path)
    unchanged = _folded(root.digest, path)
    found = []
    for i, member in enumerate(inner["members"]):
        own = "".join(level["before"] + level["after"] for level in siblings(root, levels, i))
        version = unchanged
        if member["changed"] is not None:
            version = _folded(with_leaf(root, levels, i, member["changed"]).digest, path)
        found.append({"id": member["id"], "leaf": member["leaf"], "proof_sha256": digest(own, above), "folded_root": version})
    return (found,)


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Each leaf with its tree's root, the manifest's root, and whether its newest version still gives that root.

    ``leaves`` holds ``group``, ``id``, ``leaf`` (a digest as hexadecimal text) and ``changed``, the digest of the row's newest
    version or null for none. A group's leaves ascend by id, groups by name; null comes first in both. Returns ``id``,
    ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``. Repeated ids are leaves of their own,
    in order of their digests. An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("")).alias("tree")
    placed = ranked(leaves.select(tree, "id", "leaf", "changed"), ["tree", "id", "leaf", "changed"], "rank")
    starts = per_group(placed.groupBy("tree").agg(F.min("rank").alias("start")), "manifest-starts")
    nodes = placed.join(starts, "tree").select("tree", (F.col("rank") - F.col("start")).alias("place"), "leaf", "changed", "id")
    blocks = _in_blocks(nodes, "manifest-leaves")

    groups = materialize(_paths_up(_tops(blocks)), "manifest-blocks")
    subroots = materialize(groups.select("tree", F.col("root").alias("leaf")).distinct(), "manifest-subroots")
    named = ranked(subroots.withColumnRenamed("tree", "name"), ["name"], "place")
    tops = _paths_up(named.select(F.lit("").alias("tree"), "place", "leaf")).drop("tree").withColumnRenamed("path", "above")
    tops = per_group(named.withColumnRenamed("leaf", "subroot").join(tops, "place").drop("place").withColumnRenamed("name", "tree"), "manifest-roots")

    paths = per_group(groups.drop("root"), "manifest-paths")
    whole = blocks.join(paths, ["tree", "place"]).join(tops, "tree")
    whole = whole.select("subroot", "root", F.struct("block", F.concat("path", "above").alias("path")).alias("block"))
    kind = leaves.schema["id"].dataType.simpleString()
    added = f"found array<struct<id:{kind},leaf:string,proof_sha256:string,folded_root:string>>"
    proven = with_text_columns(whole, "block", added, lambda: _proofs).select("subroot", "root", F.inline("found"))
    return proven.select("id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def row_digest(*values: Column) -> Column:
    """A row's digest: SHA-256 of its values as text, each after its length in bytes and a colon; ``-`` stands for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)
