"""Drawing documents whose words are distributed like those of a target text."""

from __future__ import annotations

import math
from operator import methodcaller
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerlens.llm.tables import keep, numbered

#: ASCII characters that separate words: all but digits and letters.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
TO_SPACES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))


def feature_buckets(text: str | None, max_words: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each of its runs of 1 to ``max_words`` words.

    A-Z are read as a-z, and what separates words becomes a single space. One scan for each length finds all runs, also those that
    overlap: matches must begin and end at a word's bounds, and after each the search goes on at the next character.
    """
    line = b" ".join((text or "").encode().lower().translate(TO_SPACES).split())
    found = []
    for n in range(1, max_words + 1):
        run = regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1))
        hashes = map(crc32, map(methodcaller("group"), run.finditer(line, overlapped=True)))
        found.append(np.fromiter(hashes, dtype=np.uint32) % buckets)
    return len(found[0]), np.concatenate(found).astype(np.int32)


def _with_buckets(texts: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """The columns of ``texts`` with ``found``: n_words and the buckets of all features in place of the text."""

    @F.pandas_udf("n_words bigint, buckets array<int>")
    def features(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([feature_buckets(t, max_words, buckets) for t in column], columns=["n_words", "buckets"])

    return texts.withColumn("found", features("text")).drop("text")


def _bucket_sizes(features: DataFrame, buckets: int) -> np.ndarray:
    sizes = np.zeros(buckets, dtype=np.int64)
    for row in features.select(F.explode("found.buckets").alias("bucket")).groupBy("bucket").count().collect():
        sizes[row["bucket"]] = row["count"]
    return sizes


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more frequent each bucket is in the target than in the source: thousandths of the logarithm, rounded down.

    Every bucket counts one more than it has, so that empty ones are defined.
    """
    s_total, t_total = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_total / ((s + 1) * t_total))) for s, t in zip(source.tolist(), target.tolist())])


def draw(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 2, buckets: int = 10_000,
         seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents at random, the likelier the more their words are like those of ``target``.

    ``docs`` has doc_id and text, ``target`` text; other columns are ignored. Features are runs of 1 to ``max_words`` words, hashed to
    ``buckets``. A document's ``weight`` is the mean gain of its features, and its ``score`` the weight plus Gumbel noise that follows from ``seed`` and
    the id: the highest scores are a draw without replacement by importance. Documents under ``min_words`` words are never drawn.

    Returns a row for each row of ``docs``: doc_id, n_features, weight, score and rank (1, 2, 3... from the highest score, ties by the smaller id;
    null if not drawn). Null and empty texts have no feature and weight 0. Rows that repeat an id share its noise and are ranked
    each. Either table may be empty.

    Texts are scanned once; the buckets found are stored. Only ``buckets`` counts of each table reach the driver.
    """
    features = keep(_with_buckets(docs.select("doc_id", "text"), max_words, buckets), "features")
    gain = gains(_bucket_sizes(features, buckets), _bucket_sizes(_with_buckets(target.select("text"), max_words, buckets), buckets))

    @F.pandas_udf("bigint")
    def weight(column: pd.Series) -> pd.Series:
        return pd.Series([int(gain[found].sum()) // len(found) if len(found) else 0 for found in column], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    weighed = features.select("doc_id", F.size("found.buckets").cast("bigint").alias("n_features"), weight("found.buckets").alias("weight"),
                              (F.col("found.n_words") >= min_words).alias("long_enough"))
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    placed = numbered(scored, "long_enough", [F.desc("score"), F.asc_nulls_last("doc_id")])
    drawn = placed.select(F.expr(f"count_if(long_enough) * {percent} div 100")).scalar()
    rank = F.when(F.col("long_enough") & (F.col("at") < drawn), F.col("at") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
