"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from layerlens.llm.components import connected_components
from layerlens.llm.tables import keep

SEED = 42
#: Hashes counted, and pairs of trie nodes visited, at a time: they bound a task's memory.
SLICE = 1 << 18
#: Blocks of bits in which fingerprints must agree to meet in a task: they bound how many can meet.
AGREEING_BLOCKS = 3


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set if it is set in over half of their XXH64 hashes.

    Words are separated by ASCII white space, with A-Z in lower case. Fewer words than a shingle has make one shingle;
    a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), SLICE):
        ones += np.unpackbits(hashes[start:start + SLICE].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text, as a signed number."""
    return _fingerprints(shingle_words)(text)


def trie_links(keys: np.ndarray, shared_bits: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted distinct 64-bit keys that agree in the first ``shared_bits`` and differ in at most ``max_bits``.

    Sorted keys are a binary trie: a node is a range of keys with a common prefix. Pairs of nodes go down together;
    a pair whose prefixes differ in too many bits is dropped with all that lies below it.
    """
    prefix = keys >> np.uint64(64 - shared_bits)
    starts = np.flatnonzero(np.r_[True, prefix[1:] != prefix[:-1]])
    ends = np.r_[starts[1:], len(keys)]
    some = ends - starts > 1
    nodes = np.stack([starts[some], ends[some]])
    pending = [(shared_bits, np.vstack([nodes, nodes, np.zeros_like(nodes[:1])]))]
    while pending:
        depth, pairs = pending.pop()
        if pairs.shape[1] > SLICE:
            half = pairs.shape[1] // 2
            pending += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, a_end, b, b_end, errors = pairs
        bit = np.uint64(63 - depth)
        a_mid, b_mid = (np.searchsorted(keys, (keys[start] >> bit | np.uint64(1)) << bit) for start in (a, b))
        other = a != b
        pairs = np.hstack([
            [a, a_mid, b, b_mid, errors], [a_mid, a_end, b_mid, b_end, errors], [a, a_mid, b_mid, b_end, errors + 1],
            np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, other]])
        a, a_end, b, b_end, errors = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        useful = (a_end > a) & (b_end > b) & (errors <= max_bits) & ~(single & (a == b))
        i, j = a[useful & single], b[useful & single]
        near = np.bitwise_count(keys[i] ^ keys[j]) <= max_bits
        yield i[near], j[near]
        rest = pairs[:, useful & ~single]
        if rest.shape[1]:
            pending.append((depth + 1, rest))


def _smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest index that the links i-j lead to."""
    label = np.arange(n)
    while (label[i] != label[j]).any():
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, label[i], low)
        np.minimum.at(label, label[j], low)
        label = label[label]
    while (label != label[label]).any():
        label = label[label]
    return label


def _groups(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n nodes one member of its group. Links are merged as they come, so their number doesn't fill the memory."""
    root, waiting, size = np.arange(n), [], 0

    def merged() -> np.ndarray:
        i, j = (np.concatenate(side) for side in zip(*waiting))
        return _smallest_linked(n, root[i], root[j])[root]

    for link in links:
        waiting.append(link)
        size += len(link[0])
        if size > SLICE:
            root, waiting, size = merged(), [], 0
    return merged() if waiting else root


def _by_agreement(rows: DataFrame, blocks: int) -> DataFrame:
    """Repeat each key for each of ``blocks`` blocks of its bits behind the first ``shared``, and bring that block to their front.

    ``way`` numbers the order of bits that results; ``shared`` grows by the block's length.
    """
    rest = "shiftrightunsigned(shiftleft(key, shared), shared)"
    ways = []
    for block in range(blocks):
        first, after = (f"int((64 - shared) * {b} div {blocks})" for b in (block, block + 1))
        turned = (f"shiftrightunsigned(shiftleft({rest}, shared + {first}), shared) | "
                  f"shiftrightunsigned({rest}, 64 - shared - {first})")
        ways.append(F.struct(F.expr(f"way * {blocks} + {block}").alias("way"), F.expr(f"shared + {after} - {first}").alias("shared"),
                             F.expr(f"(key ^ {rest}) | {turned}").alias("key")))
    return rows.select("node", F.explode(F.array(*ways)).alias("to")).select("node", "to.*")


def whole_groups(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of batches that are sorted by ``columns``, put together so that no group is in two of the frames."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if len(batch):
            keys = batch[columns]
            start = int((keys == keys.iloc[-1]).all(axis=1).to_numpy().argmax())
            if waiting and (start or (waiting[-1][columns].iloc[-1] != keys.iloc[-1]).any()):
                yield pd.concat([*waiting, batch[:start]])
                waiting = []
            elif start:
                yield batch[:start]
            waiting.append(batch[start:])
    if waiting:
        yield pd.concat(waiting)


def _join_groups(max_bits: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (_, shared), alike in (found for rows in whole_groups(batches, ["way", "prefix"]) for found in rows.groupby(["way", "shared"])):
            keys, nodes = alike["key"].to_numpy(np.int64).view(np.uint64), alike["node"].to_numpy(np.int64)
            order = np.argsort(keys)
            keys, nodes = keys[order], nodes[order]
            root = nodes[_groups(len(keys), trie_links(keys, int(shared), max_bits))]
            linked = root != nodes
            yield pd.DataFrame({"high": np.maximum(root, nodes)[linked], "low": np.minimum(root, nodes)[linked]})

    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint every document and find the groups that links of at most ``max_bits`` differing bits connect.

    ``docs`` has doc_id (an integer) and text; other columns are ignored. Returns a row for each row of ``docs``:
    doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id that links reach. A null text
    counts as empty; empty texts share fingerprint 0 and so one group. Rows without an id have a component but
    name none; where no id is reachable, the component is null. An empty table gives an empty table.

    See ``linked_groups`` for the search.
    """
    prints = keep(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")), "fingerprints")
    return linked_groups(prints, max_bits)


def linked_groups(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``near_duplicates`` for stored rows of doc_id and ``print``, a fingerprint as a signed number.

    Documents with equal fingerprints are merged first, so a group of copies is one node, whatever its size. Fingerprints
    that differ in at most ``max_bits`` agree in one of ``max_bits`` + 1 blocks of bits, then in one block of the remaining bits, and
    so on. Spark brings together those that agree in three such blocks, and a join of their binary trie with itself finds the links.
    For two bits, at most 2^20 different fingerprints can agree so far, however many documents are alike. A task holds one such group
    or one batch of rows at a time, and returns only links to its groups' first members, never all pairs.
    """
    nodes = keep(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "nodes")

    rows = nodes.select(F.col("print").alias("node"), F.lit(0).alias("way"), F.lit(0).alias("shared"), F.col("print").alias("key"))
    for _ in range(AGREEING_BLOCKS):
        rows = _by_agreement(rows, max_bits + 1)
    rows = rows.withColumn("prefix", F.expr("shiftrightunsigned(key, 64 - shared)"))
    together = rows.repartition("way", "prefix").sortWithinPartitions("way", "prefix")
    links = together.mapInPandas(_join_groups(max_bits), "high bigint, low bigint")
    components = connected_components(links)
    placed = keep(nodes.join(components.withColumnRenamed("node", "print"), "print", "left")
                  .select("print", "first_id", F.coalesce("component", "print").alias("component")), "components")
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(placed.join(names, "component").select("print", "component_id"), "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
