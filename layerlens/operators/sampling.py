"""Repeatable sampling, shuffling, splitting and fold assignment.

Randomness comes from a seeded hash of each row's identity, never from ``rand()``,
so the same seed and input give the same result under any partitioning. Exact
copies of a row are separate rows: they are numbered first, so each copy draws
its own key. Different operators salt the seed differently, so a split drawn after
a sample is independent of the sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerlens.functions.columns import seeded_hash
from layerlens.operators.ranking import HASH_BITS, hash_positions
from layerlens.presets import FOLDS, SEED, TEST_FRACTION

ROW_ID = "row_uid"
COPY_CHUNK = 100_000
# Ranges of keys that a sample counts: 2^RANGE_BITS.
RANGE_BITS = 16


def number_copies(df: DataFrame, columns: Sequence[str] | None = None, chunk: int = COPY_CHUNK) -> DataFrame:
    """Give every row an identity ``row_uid`` that tells exact copies apart.

    Identical rows are counted with a partial aggregate (cheap even if one row is
    copied a billion times), then re-expanded in chunks of at most ``chunk`` copies
    that are spread over tasks before the final explode, so no task rebuilds a hot
    row's copies alone. The identity hashes the values and the copy number.
    """
    cols = list(columns or df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__m"))
    chunks = counted.withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("__m") - 1) / chunk).cast("bigint"))))
    spread = chunks.repartition(F.xxhash64(*cols, F.col("__chunk")))
    start = (F.col("__chunk") * chunk).cast("bigint")
    stop = (F.least(F.col("__m"), start + chunk) - 1).cast("bigint")
    rows = spread.withColumn("__copy", F.explode(F.sequence(start, stop))).drop("__m", "__chunk")
    text = F.concat_ws("\u001f", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols], F.col("__copy"))
    return rows.withColumn(ROW_ID, F.sha2(text, 256)).drop("__copy")


def with_key(df: DataFrame, seed: int, salt: str, name: str = "__key") -> DataFrame:
    return df.withColumn(name, seeded_hash(seed, salt, [ROW_ID]))


def identified(df: DataFrame, unique_by: Sequence[str] | None = None) -> DataFrame:
    """``df`` with a row identity: the given unique key, or numbered copies otherwise."""
    if ROW_ID in df.columns:
        return df
    if unique_by:
        return df.withColumn(ROW_ID, F.concat_ws("\u001f", *[F.col(c).cast("string") for c in unique_by]))
    return number_copies(df)


def sample_exact(df: DataFrame, n: int, seed: int = SEED, salt: str = "sample",
                 unique_by: Sequence[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows drawn uniformly without replacement.

    Every row draws a seeded key, and the ``n`` smallest are kept. ``unique_by`` names columns that
    tell all rows apart, if there are such; otherwise exact copies are numbered first.

    Keys are counted by ranges. All rows of the lower ranges are kept as they are, and only those of the one range in which the sample ends are sorted.
    """
    keyed = with_key(identified(df, unique_by), seed, salt).withColumn("__range", F.shiftright("__key", HASH_BITS - RANGE_BITS))
    counts = keyed.groupBy("__range").agg(F.count("*").alias("rows"))
    up_to = F.sum("rows").over(Window.orderBy("__range"))
    last = counts.select("__range", up_to.alias("up_to"), "rows").where(F.col("up_to") >= n).agg(
        F.min(F.struct("__range", (n - F.col("up_to") + F.col("rows")).alias("wanted"))).alias("last"))
    limited = keyed.withColumn("__last", last.scalar())
    whole = limited.where(F.col("__last").isNull() | (F.col("__range") < F.col("__last.__range")))
    at = F.row_number().over(Window.partitionBy("__range").orderBy("__key", ROW_ID))
    border = limited.where(F.col("__range") == F.col("__last.__range")).withColumn("__at", at).where(F.col("__at") <= F.col("__last.wanted"))
    return whole.unionByName(border.drop("__at")).drop("__key", "__range", "__last")


def shuffle_rows(df: DataFrame, seed: int = SEED, salt: str = "shuffle",
                 unique_by: Sequence[str] | None = None) -> DataFrame:
    """A random permutation: every row gets a distinct 0-based ``position``."""
    keyed = with_key(identified(df, unique_by), seed, salt)
    return hash_positions(keyed, "__key", tiebreak=[ROW_ID]).drop("__key")


def train_test_split(df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED,
                     salt: str = "split", unique_by: Sequence[str] | None = None) -> DataFrame:
    """Label exactly ceil(test_fraction · n) random rows 'test' and the rest 'train'."""
    shuffled = shuffle_rows(df, seed, salt, unique_by)
    n = shuffled.select(F.count(F.lit(1))).scalar()
    n_test = F.ceil(n * F.lit(float(test_fraction)) - F.lit(1e-9))
    return shuffled.withColumn("split", F.when(F.col("position") < n_test, "test").otherwise("train")).drop("position")


def stratified_folds(df: DataFrame, label: str, k: int = FOLDS, seed: int = SEED, salt: str = "folds",
                     unique_by: Sequence[str] | None = None) -> DataFrame:
    """Fold ids 0..k-1 dealt round-robin over a random order within each class."""
    keyed = with_key(identified(df, unique_by), seed, salt)
    ranked = hash_positions(keyed, "__key", partition_cols=[label], tiebreak=[ROW_ID], name="__pos")
    return ranked.withColumn("fold", (F.col("__pos") % k).cast("int")).drop("__key", "__pos")


class NotEnoughRows(ValueError):
    """Raised when a sample asks for more rows than the input holds."""


def undersample_majority(df: DataFrame, label: str, ratio: int = 3, seed: int = SEED,
                         salt: str = "undersample") -> DataFrame:
    """Every positive row plus exactly ``ratio`` negatives per positive, drawn uniformly.

    Fails with NotEnoughRows when there are too few negatives.
    """
    counts = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("q")).collect()[0]
    need = ratio * counts["p"]
    if counts["q"] < need:
        raise NotEnoughRows(f"need {need} negative rows, found {counts['q']}")
    numbered = number_copies(df)
    positives = numbered.where(F.col(label) == 1)
    negatives = sample_exact(numbered.where(F.col(label) == 0), need, seed, salt)
    return positives.unionByName(negatives)


def split_overlap(split: DataFrame, owners: DataFrame, owner: str = "patient_id") -> DataFrame:
    """How many owners (for example patients) have rows on both sides of a train/test split.

    ``split`` has (image_id, split); ``owners`` maps image_id to its owner. Counting is a
    partial aggregate per owner, so an owner with a large share of the rows stays cheap.
    """
    pairs = owners.select("image_id", owner).where(F.col(owner).isNotNull()).distinct()
    per_owner = split.join(pairs, "image_id").groupBy(owner).agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    both = (F.col("train_rows") > 0) & (F.col("test_rows") > 0)
    return per_owner.agg(
        F.count(F.lit(1)).alias("owners"),
        F.count_if((F.col("train_rows") > 0) & (F.col("test_rows") == 0)).alias("train_only"),
        F.count_if((F.col("test_rows") > 0) & (F.col("train_rows") == 0)).alias("test_only"),
        F.count_if(both).alias("in_both"),
        F.coalesce(F.sum(F.when(both, F.col("test_rows"))), F.lit(0)).alias("test_rows_of_shared"),
    )
