"""Removal of lines that several documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerlens.llm.tables import SPACES, ascii_lower

BLOCK_BITS = 10


def _line_keys(lines: DataFrame, min_chars: int) -> DataFrame:
    """``lines`` with the 128-bit hash (h1, h2) of each normalised line; short lines go."""
    key = ascii_lower(F.btrim("line", F.lit(SPACES)))
    keyed = lines.withColumn("key", key).where(F.length("key") >= min_chars)
    return keyed.select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10,
                      min_docs: int = 2) -> DataFrame:
    """Keep each line that several documents share only in the document with the smallest id.

    Texts are split at ``\\n``. A line counts as shared if its key (ASCII white space stripped at
    both ends, A-Z in lower case) has at least ``min_chars`` characters and occurs in at least
    ``min_docs`` documents. All its lines go, except in the smallest id that holds it, where all of
    them stay. The other lines keep their order.

    Returns the columns of ``docs`` with the text rebuilt, plus ``n_lines`` (before dropping) and
    ``n_dropped``; columns of these names in the input are replaced. A null or empty text is one
    empty line and comes back as an empty text. Rows that repeat an id count as one document. Rows
    without an id count for no document and lose every shared line. An empty table gives an empty table.

    Only hashes, ids and positions are shuffled to find the lines. A line found in most
    documents is counted by partial aggregates, and its join with the documents is a skewed join
    that Spark splits. The texts move once, to meet the positions of their dropped lines.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    doc = F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("version"))
    rows = docs.select(doc["id"].alias("id"), doc["version"].alias("version"), text.alias("text"))
    lines = _line_keys(rows.select("id", "version", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line")), min_chars)

    shared = (lines.groupBy("h1", "h2").agg(F.count_distinct("id").alias("n"), F.min("id").alias("owner"))
              .where(F.col("n") >= min_docs).select("h1", "h2", "owner"))
    dropped = (lines.join(shared, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("owner")))
               .groupBy("id", "version").agg(F.collect_set("pos").alias("gone"))
               .select("id", "version", F.size("gone").alias("n_gone"), _in_blocks(F.col("gone")).alias("gone")))

    whole = docs.select(F.struct("*").alias("doc"), doc["id"].alias("id"), doc["version"].alias("version"))
    met = whole.join(dropped.withColumnsRenamed({"id": "at", "version": "of"}),
                     F.col("id").eqNullSafe(F.col("at")) & (F.col("version") == F.col("of")), "left")
    split = F.split(F.coalesce(F.col("doc")[text_col], F.lit("")), "\n", -1)
    return met.select(*_rebuilt(docs, text_col, split))


def _in_blocks(positions: Column) -> Column:
    """Positions by blocks of 2^BLOCK_BITS lines, so that looking up one line reads a single block."""
    block = lambda p: F.shiftright(p, BLOCK_BITS)
    return F.transform(F.sequence(F.lit(0), block(F.array_max(positions))), lambda b: F.filter(positions, lambda p: block(p) == b))


def _rebuilt(docs: DataFrame, text_col: str, lines: Column) -> list[Column]:
    gone = F.col("gone")
    goes = lambda i: F.coalesce(F.array_contains(F.get(gone, F.shiftright(i, BLOCK_BITS)), i), F.lit(False))
    kept = F.when(gone.isNull(), F.coalesce(F.col("doc")[text_col], F.lit(""))).otherwise(
        F.array_join(F.filter(lines, lambda _, i: ~goes(i)), "\n"))
    fields = [(kept if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns
              if c.lower() not in ("n_lines", "n_dropped")]
    return [*fields, F.size(lines).cast("bigint").alias("n_lines"),
            F.coalesce("n_gone", F.lit(0)).cast("bigint").alias("n_dropped")]
