"""A Merkle manifest of a dataset, with a version of the tree for every changed row.

The rows of a source are the leaves of its tree, in order of their ids.  Every 16
consecutive nodes of a level have one parent, the digest of their digests; the
roots of the sources are the leaves of a top tree, whose root stands for the whole
dataset.  The tree is stored in tiers.  A tier's nodes are cut into aligned blocks
of 16 x 16 x 16, each small enough for one task, and the tops of the blocks are the
nodes of the next tier.

A change of one row makes a new version of the tree that copies only the nodes from
that leaf to the root and shares all others.  The task that holds the leaf's block
copies the ancestors inside it, then goes on through the upper tiers by the siblings
that the block inherits from them.

Defined results for unusual input: a null field counts as such and differs from an
empty text; rows without an id come first and rows without a source form the first
source; rows with the same id are ordered by their digests, so equal rows are leaves of
their own and any order of them gives the same tree; an empty table has no rows and no
root.  Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorcast.llm.text import staged
from floorcast.operators.running import running_totals

# Children of a node, and levels of the tree inside one block.
FAN, LEVELS = 16, 3
BLOCK = FAN ** LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A node's siblings on its way up: the digests left and right of it at each level, joined.
PATH = "array<struct<left:string,right:string>>"


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of a row's fields, each written with its length so that no two rows read alike."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[written(v) for v in fields.values()]).cast("binary"), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], whole_tree: bool) -> list[list[str]]:
    """The nodes of a block, level by level: up to its one top, or to the root if the block is a whole tree."""
    levels = [nodes]
    while len(levels[-1]) > 1 if whole_tree else len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_digest("".join(below[i:i + FAN])) for i in range(0, len(below), FAN)])
    return levels


def _siblings(levels: list[list[str]], position: int) -> list[tuple[str, str]]:
    """What stands left and right of a node and of each of its ancestors inside a block."""
    path = []
    for nodes in levels[:-1]:
        start = position - position % FAN
        path.append(("".join(nodes[start:position]), "".join(nodes[position + 1:start + FAN])))
        position //= FAN
    return path


def _block_nodes(rows: pd.DataFrame) -> tuple[pd.DataFrame, list[str]]:
    """A block's rows in order and their digests as nodes of its lowest level."""
    rows = rows.sort_values("position", kind="stable")
    # A tree that ended in the tier below has one node here, its root.
    ended = len(rows) == 1 and rows["position"].iloc[0] == 0
    return rows, rows["root" if ended else "digest"].tolist()


def _blocks(tier: DataFrame):
    return tier.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))


def _block_tops(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The node that stands for a block in the next tier: ``digest`` if its tree goes on, ``root`` if it is all of it."""
    _, nodes = _block_nodes(rows)
    whole = _levels(nodes, True)[-1][0] if key[1] == 0 else None
    return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "digest": [_levels(nodes, False)[-1][0]], "root": [whole]})


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """The stored tiers over ``leaves`` (tree, position, digest, root), up to one node per tree."""
    tiers = [leaves]
    while True:
        tiers.append(staged(_blocks(tiers[-1]).applyInPandas(
            _block_tops, "tree string, position long, digest string, root string"), "manifest_tier"))
        if not tiers[-1].where(F.col("position") > 0).limit(1).count():
            return tiers


# The siblings of a stored node on its way to the root of everything.  ``whole`` marks a node that is its tree's root.
PATHS_SCHEMA = f"tree string, position long, subroot string, path {PATH}, whole boolean"


def _siblings_inside(rows: pd.DataFrame, above: pd.DataFrame) -> tuple[pd.DataFrame, list[str], list[list[tuple[str, str]]]]:
    """A block's rows, its nodes, and each node's siblings up to the root, the last of them as handed down."""
    rows, nodes = _block_nodes(rows)
    top = above.iloc[0]
    levels = _levels(nodes, bool(top["whole"]))
    upper = [(s["left"], s["right"]) for s in top["path"]]
    return rows, nodes, [_siblings(levels, i) + upper for i in range(len(nodes))]


def _node_paths(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    rows, nodes, paths = _siblings_inside(rows, above)
    return pd.DataFrame({"tree": rows["tree"], "position": rows["position"], "subroot": above["subroot"].iloc[0],
                         "path": [[{"left": a, "right": b} for a, b in path] for path in paths],
                         "whole": bool(above["whole"].iloc[0]) and len(nodes) == 1})


def _subroot_paths(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The leaves of the top tree as the roots of the sources' trees."""
    found = _node_paths(rows, above)
    ordered, nodes = _block_nodes(rows)
    return found.assign(tree=ordered["source_tree"], position=0, subroot=nodes, whole=True)


LEAVES_SCHEMA = "doc_id long, leaf string, subroot string, proof_sha256 string, ancestors array<string>, own_root string"


def _leaf_versions(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Each leaf's proof, and the nodes above it in its own version of the tree."""
    rows, nodes, paths = _siblings_inside(rows, above)
    ancestors, own_roots = [], []
    for node, changed, path in zip(nodes, rows["changed_leaf"], paths):
        node = changed or node
        ancestors.append([node := _digest(left + node + right) for left, right in path])
        own_roots.append(node)
    return pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "leaf": nodes, "subroot": above["subroot"].iloc[0],
                         "proof_sha256": [_digest("".join(a + b for a, b in path)) for path in paths],
                         "ancestors": ancestors, "own_root": own_roots})


def _hand_down(tiers: list[DataFrame], roots: DataFrame, leaf_function: Callable, schema: str) -> DataFrame:
    """Hand the siblings of the trees' ``roots`` down tier by tier and apply ``leaf_function`` to the leaves."""
    def with_block_above(tier: DataFrame, above: DataFrame):
        return _blocks(tier).cogroup(above.groupBy("tree", F.col("position").alias("block")))

    above = roots
    for tier in reversed(tiers[1:-1]):
        above = staged(with_block_above(tier, above).applyInPandas(_node_paths, PATHS_SCHEMA), "manifest_paths")
    return with_block_above(tiers[0], above).applyInPandas(leaf_function, schema)


@dataclass
class Manifest:
    """The stored tree of a dataset: the tiers of its sources, and those of the top tree over them."""

    sources: list[DataFrame]
    top: list[DataFrame]
    root: str | None

    def versions(self) -> DataFrame:
        """One row per leaf: its place in the tree and the nodes that its own version copies.

        Returns doc_id, leaf, subroot, proof_sha256 (digest of all siblings up to the
        root), ancestors: the nodes from the leaf's parent to the root, computed from the
        changed leaf if there is one, and own_root, where they end.
        """
        start = self.top[-1].select("tree", "position", F.lit(None).cast("string").alias("subroot"),
                                    F.array().cast(PATH).alias("path"), F.lit(True).alias("whole"))
        roots = staged(_hand_down(self.top, start, _subroot_paths, PATHS_SCHEMA), "manifest_paths")
        return _hand_down(self.sources, roots, _leaf_versions, LEAVES_SCHEMA)


def _numbered(leaves: DataFrame, tree: Column, order: list[Column]) -> DataFrame:
    """Leaves with their position, from 0, in their tree."""
    counted = running_totals(leaves.withColumn("tree", tree), ["tree"], order, {"position": F.lit(1)})
    return staged(counted.withColumn("position", F.col("position") - 1), "manifest_leaves")


def build(docs: DataFrame, changed: dict[str, Column] | None = None, where: Column | None = None) -> Manifest:
    """Store the tree over ``docs``.

    ``changed`` names fields that got another value in the rows that meet ``where``
    (all, if not given); each of these rows gets a version of its own in
    :meth:`Manifest.versions`.
    """
    fields = {name: F.col(name) for name in FIELDS}
    changed_leaf = F.lit(None).cast("string")
    if changed:
        changed_leaf = F.when(F.lit(True) if where is None else where, leaf_digest({**fields, **changed}))
    leaf = leaf_digest(fields)
    leaves = docs.select(F.col("doc_id").cast("long"), "source", leaf.alias("digest"), leaf.alias("root"),
                         changed_leaf.alias("changed_leaf"))
    # Rows without a source sort first, before an empty name.
    source_tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sources = _tiers(_numbered(leaves, source_tree, [F.asc("doc_id"), F.asc("digest")]))
    subroots = sources[-1].select(F.col("tree").alias("source_tree"), F.col("root").alias("digest"), "root")
    top = _tiers(_numbered(subroots, F.lit(""), [F.asc("source_tree")]))
    root = top[-1].first()
    return Manifest(sources, top, root and root["root"])
