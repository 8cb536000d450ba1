"""Image feature vectors: usable rows, alignment with labels, scaling and oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerlens.functions.columns import contains_flag, seeded_hash, uniform_unit
from layerlens.operators.neighbours import nearest_neighbours
from layerlens.operators.ranking import hash_positions
from layerlens.presets import FEATURE_DIM, FEATURE_EXTRACTOR, POSITIVE_LABEL, SEED, SMOTE_NEIGHBOURS

# Stands between an id and a copy's number; ids don't hold it.
COPY_MARK = "\u001f"
# Minority rows in a cell of the search for neighbours. A row travels to every cell that can hold a neighbour, often most of them, so cells are large.
CELL_ROWS = 4096


def usable_condition(dim: int = FEATURE_DIM, extractor: str = FEATURE_EXTRACTOR):
    finite = ~F.exists("features", lambda x: x.isNull() | F.isnan(x) | (x == float("inf")) | (x == float("-inf")))
    usable = (F.col("extractor") == extractor) & F.col("features").isNotNull() & (F.size("features") == dim) & finite
    return F.coalesce(usable, F.lit(False))


def usable_features(features: DataFrame, dim: int = FEATURE_DIM, extractor: str = FEATURE_EXTRACTOR) -> DataFrame:
    """One row per image with a usable vector of the chosen extractor.

    Rows equal in (extractor, image_id) are copies, so one per image is kept.
    """
    return (
        features.where(usable_condition(dim, extractor))
        .select("image_id", "features")
        .dropDuplicates(["image_id"])
    )


def unusable_features(features: DataFrame, dim: int = FEATURE_DIM, extractor: str = FEATURE_EXTRACTOR) -> DataFrame:
    """Feature rows that cannot be used, with the reason."""
    reason = (
        F.when(F.col("extractor") != extractor, "other_extractor")
        .when(F.col("features").isNull(), "features_null")
        .when(F.size("features") != dim, "wrong_length")
        .otherwise("not_finite")
    )
    return features.where(~usable_condition(dim, extractor)).select("image_id", "extractor", reason.alias("reason"))


def image_flag(gold: DataFrame, term: str = POSITIVE_LABEL, name: str = "pneumonia") -> DataFrame:
    """Per image id of gold: 1 when any of its rows' findings contains ``term``."""
    return gold.groupBy("image_id").agg(F.max(contains_flag("findings", term)).alias(name))


def align_features_labels(features: DataFrame, gold: DataFrame, label: str = "pneumonia",
                          term: str = POSITIVE_LABEL) -> tuple[DataFrame, DataFrame]:
    """Pair usable feature vectors with the image's flag; also return unpaired vectors."""
    usable = usable_features(features)
    flags = image_flag(gold, term, label)
    paired = usable.join(flags, "image_id").select("image_id", "features", label)
    unpaired = usable.join(flags, "image_id", "left_anti").select("image_id")
    return paired, unpaired


def fit_standardizer(df: DataFrame, col: str = "features", dim: int = FEATURE_DIM) -> tuple[list[float], list[float]]:
    """Mean and population deviation of each dimension; both are 0 for one without values.

    Dimensions are grouped as rows: an aggregate with two columns for each of them is too long for Spark to compile.
    """
    x = F.col("x").cast("double")
    cells = df.select(F.posexplode(col).alias("i", "x")).where((F.col("i") < dim) & F.col("x").isNotNull())
    found = {r["i"]: r for r in cells.groupBy("i").agg(F.avg(x).alias("m"), F.stddev_pop(x).alias("s")).collect()}
    return tuple([float(found[i][c]) if i in found else 0.0 for i in range(dim)] for c in ("m", "s"))


def apply_standardizer(df: DataFrame, means: list[float], stds: list[float], col: str = "features",
                       out: str = "features") -> DataFrame:
    """z = (x - mean) / std per dimension as doubles; a dimension with std 0 gives 0."""
    stats = F.arrays_zip(F.lit(list(means)).alias("m"), F.lit(list(stds)).alias("s"))
    z = F.zip_with(
        F.col(col), stats,
        lambda x, st: F.when(st["s"] > 0, (x.cast("double") - st["m"]) / st["s"]).otherwise(F.lit(0.0)),
    )
    return df.withColumn(out, z)


def _numbered(rows: DataFrame, id_col: str) -> DataFrame:
    """(id, features) with distinct ids: later rows of a repeated id get a number behind it."""
    from pyspark.sql import Window

    copy = F.row_number().over(Window.partitionBy(id_col).orderBy("features"))
    return rows.select(F.when(copy == 1, F.col(id_col)).otherwise(F.concat_ws(COPY_MARK, id_col, copy)).alias("id"), "features")


def smote_oversample(df: DataFrame, label: str = "pneumonia", k: int = SMOTE_NEIGHBOURS, seed: int = SEED,
                     id_col: str = "image_id") -> DataFrame:
    """Add synthetic minority rows a + u·(b - a) until both classes have equal counts.

    ``a`` is a minority row, ``b`` one of its k nearest other minority rows and u a
    seeded uniform draw in [0, 1). Parents are dealt evenly: with S synthetic rows
    and m minority rows, each minority row parents S // m or S // m + 1 of them. Rows
    that repeat an id are parents of their own.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    base = df.select(id_col, label, F.transform("features", lambda x: x.cast("double")).alias("features"),
                     F.lit(False).alias("synthetic"), F.lit(None).cast("string").alias("parent_a"),
                     F.lit(None).cast("string").alias("parent_b"))
    if len(counts) < 2:
        return base
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    m, s_total = counts[minority], counts[majority] - counts[minority]
    if s_total == 0:
        return base
    if m <= k:
        raise ValueError(f"SMOTE needs more than {k} minority rows, found {m}")
    mins = _numbered(base.where(F.col(label) == minority), id_col)
    nbrs = nearest_neighbours(mins, k, cell_rows=CELL_ROWS)
    keyed = mins.withColumn("__key", seeded_hash(seed, "smote_parent", ["id"]))
    ranked = hash_positions(keyed, "__key", tiebreak=["id"], name="__r")
    per, extra = divmod(s_total, m)
    kids = ranked.withColumn("__c", F.lit(per) + (F.col("__r") < extra).cast("int"))
    kids = kids.where(F.col("__c") > 0).select(
        F.col("id").alias("parent_a"), F.col("features").alias("fa"),
        F.explode(F.sequence(F.lit(0), F.col("__c") - 1)).alias("j"),
    )
    kids = kids.withColumns({
        "nb": F.pmod(seeded_hash(seed, "smote_neighbour", ["parent_a", "j"]), F.lit(k)),
        "u": uniform_unit(seeded_hash(seed, "smote_gap", ["parent_a", "j"])),
    })
    picked = kids.join(nbrs.select(F.col("qid").alias("parent_a"), "nb", F.col("rid").alias("parent_b")),
                       ["parent_a", "nb"])
    with_b = picked.join(mins.select(F.col("id").alias("parent_b"), F.col("features").alias("fb")), "parent_b")
    synth = with_b.select(
        F.lit(None).cast("string").alias(id_col), F.lit(minority).alias(label),
        F.zip_with("fa", "fb", lambda a, b: a + F.col("u") * (b - a)).alias("features"),
        F.lit(True).alias("synthetic"),
        *[F.substring_index(p, COPY_MARK, 1).alias(p) for p in ("parent_a", "parent_b")],
    )
    return base.unionByName(synth)
