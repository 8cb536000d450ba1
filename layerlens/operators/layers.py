"""Layer builds: bronze → silver → {gold, diamond}, and quality reports on the way.

All builds are narrow transformations (filter, project) except gold, which needs the
extremes of four columns over the whole layer. Those come from one scalar subquery,
so every row is scaled in the same stage without a window over one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerlens.functions.columns import finite_double, standardize_category
from layerlens.presets import GENDER_CODES, SILVER_AGE_RANGE

SILVER_COLUMNS = [
    "image_id", "findings", "follow_up", "age", "view_position",
    "width", "height", "spacing_x", "spacing_y", "gender",
]
GOLD_COLUMNS = [
    "image_id", "gender", "view_position", "findings",
    "age", "width", "height", "spacing_x", "spacing_y",
]
DIAMOND_COLUMNS = ["image_id", "findings", "follow_up", "age", "view_position", "gender"]
GOLD_SCALED = ("age", "width", "height", "spacing_x")


def silver_keep_condition(age_range: tuple[int, int] = SILVER_AGE_RANGE) -> Column:
    lo, hi = age_range
    return F.col("age").between(lo, hi) & F.col("gender_raw").isNotNull()


def build_silver(bronze: DataFrame, age_range: tuple[int, int] = SILVER_AGE_RANGE,
                 codes=GENDER_CODES) -> DataFrame:
    """Silver: rows with an age in range and a present sex code, with a standard gender.

    An unrecognized code keeps its row with a NULL gender. The identifier, the raw sex
    code and the empty trailing column are dropped; nothing is deduplicated.
    """
    return (
        bronze.where(silver_keep_condition(age_range))
        .withColumn("gender", standardize_category("gender_raw", codes))
        .drop("patient_id", "gender_raw", "junk")
        .select(*SILVER_COLUMNS)
    )


def minmax_scale(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Scale columns to (x - min) / (max - min) over the whole frame, as doubles.

    NULL and NaN are ignored for the extremes and give NULL; a constant column gives
    NULL. The extremes are one scalar subquery (a global aggregate with partial
    aggregation on every task), broadcast to the scaling projection.
    """
    bounds = df.select(
        F.struct(
            *[F.min(finite_double(c)).alias(f"{c}_lo") for c in columns],
            *[F.max(finite_double(c)).alias(f"{c}_hi") for c in columns],
        )
    ).scalar()
    # The subquery is bound to one column, so it is planned and run once.
    with_bounds = df.withColumn("__bounds", bounds)
    scaled = {}
    for c in columns:
        lo, hi = F.col(f"__bounds.{c}_lo"), F.col(f"__bounds.{c}_hi")
        x = finite_double(c)
        scaled[c] = F.when(hi > lo, (x - lo) / (hi - lo))
    return with_bounds.withColumns(scaled).drop("__bounds")


def build_gold(silver: DataFrame) -> DataFrame:
    """Gold: age, width, height and x spacing min-max scaled; y spacing kept raw."""
    return minmax_scale(silver, GOLD_SCALED).select(*GOLD_COLUMNS)


def build_diamond(silver: DataFrame) -> DataFrame:
    """Diamond: silver without the four image-geometry columns; ages stay in years."""
    return silver.drop("width", "height", "spacing_x", "spacing_y").select(*DIAMOND_COLUMNS)


def build_diamond_from_gold(gold: DataFrame) -> DataFrame:
    """Variant diamond over gold: image id, gender, findings and the scaled age."""
    return gold.select("image_id", "gender", "findings", "age")


def silver_rejects(bronze: DataFrame, age_range: tuple[int, int] = SILVER_AGE_RANGE,
                   codes=GENDER_CODES) -> DataFrame:
    """Every bronze row that silver drops, or keeps with an unrecognized gender.

    The reason is the first rule that applies, in the order: NULL age, age out of
    range, NULL sex code, unrecognized sex code. ``kept`` is true only for the last.
    """
    lo, hi = age_range
    age, raw = F.col("age"), F.col("gender_raw")
    reason = (
        F.when(age.isNull(), "age_null")
        .when((age < lo) | (age > hi), "age_out_of_range")
        .when(raw.isNull(), "gender_null")
        .when(standardize_category(raw, codes).isNull(), "gender_unrecognized")
    )
    return (
        bronze.select("image_id", "age", "gender_raw", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .withColumn("kept", F.col("reason") == F.lit("gender_unrecognized"))
    )


def duplicate_images(bronze: DataFrame) -> DataFrame:
    """Image ids found on more than one row, telling exact copies from conflicting rows.

    Rows are first collapsed to distinct rows with their multiplicity (partial
    aggregation makes a heavily copied row cheap), then counted per image id.
    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    distinct_rows = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy("image_id")
        .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_distinct") > 1)
        .select("image_id", "n_rows", "n_distinct", "conflicting")
    )


# Business column names of the published layers, by our column name: gold and diamond
# were published under these names, with the two spacing names swapped as they were.
BUSINESS_NAMES = {
    "image_id": "index_da_imagem",
    "findings": "patologia",
    "age": "idades",
    "gender": "genero",
    "view_position": "angulo_de_vista",
    "width": "largura_original",
    "height": "altura_original",
    "spacing_x": "espacamento_vertical",
    "spacing_y": "espacamento_horizontal",
}


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names missing from the frame are ignored, each on its own."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns; names missing from the frame are ignored, each on its own."""
    return df.drop(*names)


def drop_columns_matching(df: DataFrame, pattern: str = r"^(Unnamed.*|_c\d+)$") -> DataFrame:
    """Drop every column whose name matches ``pattern`` (by default unnamed CSV fields)."""
    import re

    rx = re.compile(pattern)
    return df.drop(*[c for c in df.columns if rx.search(c)])
