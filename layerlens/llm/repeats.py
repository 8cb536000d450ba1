"""Removal of long passages that occur more than once, in one document or in several."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerlens.llm.tables import keep

#: Words of the short runs whose smallest hash names a path. It must be at most the span.
ANCHOR = 12
#: Characters of the texts whose words are hashed at a time.
SLICE = 1 << 21
ODD = np.uint64(0x9E3779B97F4A7C15)

PATHS = "v1 bigint, v2 bigint, anchor bigint, path bigint, at int, n int"
EDGES = "v1 bigint, v2 bigint, anchor bigint, edge bigint, at int, alone boolean"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(29))


def _in_order(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _mixed(a * ODD + b)


def over_runs(values: np.ndarray, length: int, join: Callable) -> np.ndarray:
    """``join`` over every run of ``length`` consecutive values, put together from runs of 1, 2, 4... values."""
    size, done, joined = 1, 0, values
    while True:
        if length & size:
            joined = join(joined[:len(values) - done], values[done:]) if done else values
            done += size
        if done == length:
            return joined
        values, size = join(values[:-size], values[size:]), 2 * size


class Edges:
    """All runs of ``span`` words of several texts, in order, as arrays.

    ``text`` is the number of an edge's text and ``at`` its first word there. ``anchor`` is the smallest hash of the short runs inside the
    edge, and ``found`` tells where the first short run with that hash lies.
    """

    def __init__(self, texts: list[str], span: int):
        words = [text.encode().split() for text in texts]
        sizes = np.array([len(w) for w in words])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), dtype=np.uint64)
        of = np.repeat(np.arange(len(texts)), sizes)
        whole = np.flatnonzero(of[:max(0, len(of) - span + 1)] == of[span - 1:])
        self.text = of[whole]
        self.at = whole - (sizes.cumsum() - sizes)[self.text]
        self.counts = np.maximum(sizes - span + 1, 0)
        if not len(whole):
            self.hash, self.anchor, self.found = (np.empty(0, t) for t in (np.uint64, np.uint64, np.int64))
            return
        short = min(ANCHOR, span)
        inner = over_runs(hashes, short, _in_order)
        self.hash = over_runs(hashes, span, _in_order)[whole]
        self.found = over_runs(np.arange(len(inner)), span - short + 1, lambda a, b: np.where(inner[b] < inner[a], b, a))[whole]
        self.anchor = inner[self.found]


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, a bounded number of characters at a time (or a single text)."""
    for batch in batches:
        for _, rows in batch.groupby(batch["text"].str.len().cumsum() // SLICE):
            yield rows


def _ranges(starts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers from each start, ``n`` of them, one range after the other."""
    return np.arange(n.sum()) + np.repeat(starts - (n.cumsum() - n), n)


def _paths(span: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _slices(batches):
            edges = Edges(rows["text"].tolist(), span)
            if not len(edges.at):
                continue
            starts = np.flatnonzero(np.r_[True, edges.found[1:] != edges.found[:-1]])
            n = np.diff(np.r_[starts, len(edges.at)])
            place = _ranges(np.zeros_like(n), n).astype(np.uint64)
            path = np.add.reduceat(_mixed(edges.hash ^ _mixed(place)), starts)
            of = edges.text[starts]
            yield pd.DataFrame({"v1": rows["v1"].to_numpy()[of], "v2": rows["v2"].to_numpy()[of], "anchor": edges.anchor[starts].view(np.int64),
                                "path": path.view(np.int64), "at": edges.at[starts], "n": n})

    return find


def _single_edges(span: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _slices(batches):
            edges = Edges(rows["text"].tolist(), span)
            before = edges.counts.cumsum() - edges.counts
            n = np.concatenate(rows["n"].tolist())
            i = _ranges(np.concatenate([b + at for b, at in zip(before, rows["at"])]), n)
            of = edges.text[i]
            yield pd.DataFrame({"v1": rows["v1"].to_numpy()[of], "v2": rows["v2"].to_numpy()[of], "anchor": edges.anchor[i].view(np.int64),
                                "edge": edges.hash[i].view(np.int64), "at": edges.at[i], "alone": np.repeat(np.concatenate(rows["alone"].tolist()), n)})

    return find


def without_spans(text: str | None, at: np.ndarray | None, n: np.ndarray | None, span: int) -> tuple[str, int, int]:
    """The words of a text outside its repeated runs, joined by a space; the number of all words and of those removed.

    Runs of ``span`` words are repeated that start at each word from ``at[i]`` to ``at[i] + n[i] - 1``.
    """
    words = (text or "").encode().split()
    if at is None:
        return b" ".join(words).decode(), len(words), 0
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, np.asarray(at) + np.asarray(n) + span - 1, -1)
    stays = change.cumsum()[:-1] == 0
    return b" ".join(compress(words, stays)).decode(), len(words), int(len(words) - stays.sum())


def drop_repeated_passages(docs: DataFrame, span: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``span`` words which occurs anywhere else too, in any document or the same one.

    ``docs`` has doc_id and text. Words are separated by ASCII white space. All occurrences go, none is kept as the original, and they
    are judged on the texts as they come in. Returns the columns of ``docs`` with the text's remaining words joined by a space, plus ``n_words``
    (before) and ``n_removed``; columns of these names are replaced. A null text has no words and becomes empty. Repeated rows are occurrences of
    their own, so their long passages go. An empty table gives an empty table.

    Runs of ``span`` words are the edges of a De Bruijn graph. Consecutive edges around the same anchor (the short run
    with the smallest hash) make a path, stored as one row with its source's coordinates; equal passages are cut into equal paths, so Spark counts
    about one row for a dozen words. If an anchor leads to one path only, all its edges occur as often as the path. Where it branches, one source of each
    path is read again and its edges are counted one by one.
    """
    made = ("n_words", "n_removed")
    text = F.coalesce(F.col("text"), F.lit(""))
    version = [F.xxhash64("doc_id", text).alias("v1"), F.xxhash64(F.lit(1), text, "doc_id").alias("v2")]
    texts = docs.select(*version, text.alias("text"))

    source = ("v1", "v2", "at", "n")
    paths = keep(texts.mapInPandas(_paths(span), PATHS), "paths")
    counted = keep(paths.groupBy("anchor", "path").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in source]), "distinct-paths")
    branching = counted.groupBy("anchor").agg(F.count("*").alias("ways"), F.min("copies").alias("least")).where("ways > 1 AND least = 1")
    sources = (counted.join(branching, "anchor", "left_semi").select(*source, (F.col("copies") == 1).alias("alone"))
               .groupBy("v1", "v2").agg(F.collect_list(F.struct("at", "n", "alone")).alias("of"))
               .select("v1", "v2", "of.at", "of.n", "of.alone"))
    edges = keep(texts.join(sources, ["v1", "v2"]).mapInPandas(_single_edges(span), EDGES), "edges")

    again = edges.groupBy("anchor", "edge").agg(F.count("*").alias("times"), F.min("alone").alias("alone")).where("times > 1 OR NOT alone")
    repeated = (paths.join(counted.where("copies > 1"), ["anchor", "path"], "left_semi").select("v1", "v2", "at", "n")
                .union(edges.where("alone").join(again, ["anchor", "edge"], "left_semi").select("v1", "v2", "at", F.lit(1))))
    spans = repeated.groupBy("v1", "v2").agg(F.collect_set(F.struct("at", "n")).alias("spans"))

    @F.pandas_udf("text string, n_words bigint, n_removed bigint")
    def rest(column: pd.Series, at: pd.Series, n: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_spans(*row, span) for row in zip(column, at, n)], columns=["text", *made])

    whole = docs.select(F.struct("*").alias("doc"), *version).join(spans, ["v1", "v2"], "left")
    found = whole.select("doc", rest("doc.text", "spans.at", "spans.n").alias("rest"))
    kept = [F.col("rest.text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in made]
    return found.select(*kept, *[F.col(f"rest.{c}") for c in made])
