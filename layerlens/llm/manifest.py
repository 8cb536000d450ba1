"""A Merkle tree over a dataset: one hash for all rows, and for each row a proof that it belongs to them."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from layerlens.llm.tables import keep, numbered

FAN_OUT = 16
#: Levels of the tree that one task builds at a time: it holds FAN_OUT^LEVELS nodes.
LEVELS = 3
BLOCK = FAN_OUT**LEVELS

NODE = "tree string, at bigint, digest string, n bigint"
SIBLINGS = "tree string, at bigint, path array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row. Each value is written with its length in bytes in front, so no two rows read alike; null is ``-``."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


class Parent:
    """The hash of consecutive nodes, with a copy of the hash's state from before each of them."""

    def __init__(self, children: list[str]):
        self.children = children
        self.before = []
        state = sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def with_child(self, slot: int, digest: str) -> str:
        """The parent's digest if the child at ``slot`` were another: only that child and those to its right are hashed."""
        return resumed(self.before[slot], digest, "".join(self.children[slot + 1:]))

    def siblings(self, slot: int) -> dict[str, str]:
        return {"left": "".join(self.children[:slot]), "right": "".join(self.children[slot + 1:])}


def resumed(state, digest: str, right: str) -> str:
    state = state.copy()
    state.update((digest + right).encode())
    return state.hexdigest()


def _levels(digests: list[str], n: int) -> Iterator[list[Parent]]:
    """The parents above a block of a tree of ``n`` nodes, level by level, up to the block's top."""
    for _ in range(LEVELS):
        if n <= 1:
            return
        parents = [Parent(digests[i:i + FAN_OUT]) for i in range(0, len(digests), FAN_OUT)]
        yield parents
        digests, n = [p.digest for p in parents], -(-n // FAN_OUT)


def _path(levels: list[list[Parent]], i: int) -> Iterator[tuple[Parent, int]]:
    for parents in levels:
        i, slot = divmod(i, FAN_OUT)
        yield parents[i], slot


def _tops(nodes: pd.DataFrame) -> pd.DataFrame:
    """The node on top of a block."""
    nodes = nodes.sort_values("at")
    first, digests = nodes.iloc[0], nodes["digest"].tolist()
    for parents in _levels(digests, first["n"]):
        digests = [p.digest for p in parents]
    return pd.DataFrame({"tree": [first["tree"]], "at": [first["at"] // BLOCK], "digest": digests, "n": [-(-first["n"] // BLOCK)]})


def _with_siblings(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """For each node of a block its siblings on every level up to the dataset's root."""
    nodes = nodes.sort_values("at")
    levels, top = list(_levels(nodes["digest"].tolist(), nodes["n"].iloc[0])), list(above["path"].iloc[0])
    paths = [[parent.siblings(slot) for parent, slot in _path(levels, i)] + top for i in range(len(nodes))]
    return pd.DataFrame({"tree": nodes["tree"], "at": nodes["at"], "path": paths})


def _proven(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """For each leaf of a block its proof, and the root that follows if ``presented`` takes the leaf's place."""
    rows = rows.sort_values("at")
    levels = list(_levels(rows["digest"].tolist(), rows["n"].iloc[0]))
    top = [(sha256(step["left"].encode()), step["right"]) for step in above["path"].iloc[0]]
    shared = [step["left"] + step["right"] for step in above["path"].iloc[0]]
    proofs, roots = [], []
    for i, digest in enumerate(rows["presented"]):
        proof = []
        for parent, slot in _path(levels, i):
            digest = parent.with_child(slot, digest)
            proof += parent.children[:slot] + parent.children[slot + 1:]
        for state, right in top:
            digest = resumed(state, digest, right)
        proofs.append("".join(proof + shared))
        roots.append(digest)
    return rows[["id", "tree", "at", "digest", "subroot"]].assign(proof=proofs, folded_root=roots)


def _up(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and what lies above them, a few levels at a time, up to one node for each tree."""
    found = [nodes]
    while (found[-1].agg(F.max("n")).first()[0] or 0) > 1:
        blocks = found[-1].select("tree", "at", "digest", "n").groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))
        found.append(keep(blocks.applyInPandas(_tops, NODE), "nodes"))
    return found


def _meet(nodes: DataFrame, above: DataFrame) -> PandasCogroupedOps:
    """Each block of nodes with the path above it."""
    return nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).cogroup(above.groupBy("tree", F.col("at").alias("block")))


def prove(rows: DataFrame, id_col: str = "doc_id", tree_col: str = "source") -> DataFrame:
    """Build the Merkle tree of a dataset and prove for each row that it belongs to it.

    ``rows`` has an id, ``tree_col``, ``leaf`` (the row's digest) and ``presented`` (a digest to check in the leaf's place, such as that of a
    copy of the row); other columns are ignored. Each value of ``tree_col`` has a tree of its own, null too. Its leaves ascend by id, nulls
    first; rows that repeat an id follow by leaf. Every FAN_OUT consecutive nodes get a parent, the SHA-256 of their digests, until one node
    remains: the subroot. The subroots, ordered by ``tree_col`` with null first, are joined in the same way to the root.

    Returns id, ``tree_col``, ``place`` (among the tree's leaves, from 0), leaf, subroot, root, ``proof`` (the digests of all siblings from the leaf up to
    the root, left to right), ``folded_root`` (the root that follows from ``presented`` and the proof) and ``verified`` (whether that is the root). An
    empty table gives an empty table.

    A task holds one block of at most FAN_OUT^LEVELS nodes, whatever the size of a tree. Parents keep copies of their hash's state from
    before each child: to fold, a task goes on from such a copy and hashes only the new digest and the siblings to its right.
    """
    id_type, tree_type = rows.schema[id_col].dataType, rows.schema[tree_col].dataType
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{tree_col}`").cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(f"`{id_col}`").alias("id"), F.col("leaf").alias("digest"), "presented")
    placed = numbered(leaves, "tree", [F.col(c) for c in ("id", "digest", "presented")])
    sized = placed.join(placed.groupBy("tree").agg(F.count("*").alias("n")), "tree")
    leaves = keep(sized.withColumn("id", F.col("id").cast("string")), "leaves")

    trees = _up(leaves)
    subroots = trees[-1].select(F.lit("").alias("all"), F.col("tree").alias("name"), "digest")
    tops = numbered(subroots, "all", [F.col("name")]).withColumn("n", F.lit(trees[-1].count()).cast("bigint"))
    joined = _up(tops.select(F.col("all").alias("tree"), "at", "digest", "n"))

    above = rows.sparkSession.createDataFrame([("", 0, [])], SIBLINGS)
    for nodes in reversed(joined[:-1]):
        above = _meet(nodes, above).applyInPandas(_with_siblings, SIBLINGS)
    above = above.select("at", "path").join(tops, "at").select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("at"), "path")
    for nodes in reversed(trees[1:-1]):
        above = _meet(nodes, above).applyInPandas(_with_siblings, SIBLINGS)

    with_subroot = leaves.join(subroots.select(F.col("name").alias("tree"), F.col("digest").alias("subroot")), "tree")
    proven = _meet(with_subroot, above).applyInPandas(
        _proven, "id string, tree string, at bigint, digest string, subroot string, proof string, folded_root string")
    root = joined[-1].select("digest").scalar()
    return proven.withColumn("root", root).select(
        F.col("id").cast(id_type).alias(id_col), F.when(F.col("tree") != "", F.substr("tree", F.lit(2))).cast(tree_type).alias(tree_col),
        F.col("at").alias("place"), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
