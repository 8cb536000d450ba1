"""Distributions behind the analysis charts: histogram, bands, categories, box and density.

Every result is small (bins, bands, groups or grid points) and is computed with
partial aggregation, so only per-task partial rows cross the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerlens.functions.columns import age_band, age_band_id, finite_double
from layerlens.operators.ranking import quantiles_of_counts, value_counts_by
from layerlens.presets import BAND_COUNT, BAND_WIDTH, COHORT_AGE_LIMIT, GENDERS


def analysis_cohort(silver: DataFrame, age_limit: int = COHORT_AGE_LIMIT, genders=GENDERS) -> DataFrame:
    """Silver rows with age below the limit and a recognized gender."""
    return silver.where((F.col("age") < age_limit) & F.col("gender").isin(list(genders)))


def below_age(silver: DataFrame, age_limit: int = COHORT_AGE_LIMIT) -> DataFrame:
    """Silver rows with age below the limit (any gender)."""
    return silver.where(F.col("age") < age_limit)


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram over the observed range, empty bins included.

    Bin b covers [lo + b·w, lo + (b+1)·w), the last bin also holds the maximum. A
    constant column is widened by 0.5 on each side. The range is a scalar subquery;
    each value's bin is corrected against the computed edges so that edge values land
    in the bin whose interval holds them.
    """
    spark: SparkSession = df.sparkSession
    x = finite_double(column)
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    rng = vals.select(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    # The range subquery is bound to one column, so it runs once per frame that uses it.
    raw_lo, raw_hi = F.col("__r.lo"), F.col("__r.hi")
    lo = F.when(raw_hi > raw_lo, raw_lo).otherwise(raw_lo - 0.5)
    hi = F.when(raw_hi > raw_lo, raw_hi).otherwise(raw_hi + 0.5)
    w = (hi - lo) / F.lit(float(bins))
    vals = vals.withColumn("__r", rng)
    raw = F.floor((F.col("x") - lo) / w)
    b0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    b1 = F.when((F.col("x") < lo + b0 * w) & (b0 > 0), b0 - 1).when(
        (F.col("x") >= lo + (b0 + 1) * w) & (b0 < bins - 1), b0 + 1
    ).otherwise(b0)
    counts = vals.select(b1.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).withColumn("__r", rng)
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * w).cast("double").alias("bin_start"),
            (lo + (F.col("bin") + 1) * w).cast("double").alias("bin_end"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def band_counts(df: DataFrame, column: str = "age", width: int = BAND_WIDTH, count: int = BAND_COUNT) -> DataFrame:
    """Rows per right-closed band in band order, empty bands included."""
    spark = df.sparkSession
    counts = (
        df.select(age_band_id(column, width, count).alias("band_id"))
        .where(F.col("band_id").isNotNull())
        .groupBy("band_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bands = spark.range(1, count + 1).select(F.col("id").cast("int").alias("band_id"))
    return bands.join(counts, "band_id", "left").select(
        "band_id",
        F.format_string("(%d, %d]", (F.col("band_id") - 1) * width, F.col("band_id") * width).alias("band"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct non-NULL value, exactly as stored."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def with_age_band(df: DataFrame, column: str = "age") -> DataFrame:
    return df.withColumn("age_band", age_band(column))


def group_box_stats(df: DataFrame, group: str = "gender", column: str = "age") -> DataFrame:
    """Quartiles (linear interpolation), whiskers at 1.5 IQR, and extremes per group.

    The rows are read once, to count each group's distinct values; ranks, extremes and whiskers come from these counts,
    so no task holds a whole group.
    """
    x = finite_double(column)
    vals = df.select(F.col(group), x.alias("x")).where(F.col("x").isNotNull() & F.col(group).isNotNull())
    counts = value_counts_by(vals, "x", [group])
    quartiles = quantiles_of_counts(counts, "x", [0.25, 0.5, 0.75], [group]).select(
        group, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    at_least, at_most = F.col("x") >= F.col("q1") - reach, F.col("x") <= F.col("q3") + reach
    return counts.join(quartiles, group).groupBy(group, "n", "q1", "median", "q3").agg(
        F.min("x").alias("min"), F.min(F.when(at_least, F.col("x"))).alias("whisker_low"),
        F.max(F.when(at_most, F.col("x"))).alias("whisker_high"), F.max("x").alias("max"),
    ).select(group, "n", "min", "whisker_low", "q1", "median", "q3", "whisker_high", "max")


def group_density(df: DataFrame, group: str = "gender", column: str = "age", points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid (Scott's bandwidth).

    Values are first collapsed to (group, value, multiplicity); each distinct value adds
    its kernel to the fixed grid of ``points`` and the contributions are summed with
    partial aggregation. Groups with fewer than two values or no spread give no rows.
    """
    x = finite_double(column)
    vals = df.select(F.col(group), x.alias("x")).where(F.col("x").isNotNull() & F.col(group).isNotNull())
    distinct = vals.groupBy(group, "x").agg(F.count(F.lit(1)).alias("m"))
    stats = (
        vals.groupBy(group)
        .agg(F.count("x").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi"))
        .where((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("bw", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("start", F.col("lo") - 2 * F.col("bw"))
        .withColumn("step", (F.col("hi") - F.col("lo") + 4 * F.col("bw")) / F.lit(float(points - 1)))
    )
    contrib = distinct.join(stats, group).select(
        group,
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(points - 1)),
                lambda i: F.col("m")
                * F.exp(-0.5 * F.pow((F.col("start") + i * F.col("step") - F.col("x")) / F.col("bw"), 2)),
            )
        ).alias("point", "k"),
    )
    sums = contrib.groupBy(group, "point").agg(F.sum("k").alias("ksum"))
    norm = 1.0 / math.sqrt(2 * math.pi)
    return sums.join(stats, group).select(
        group,
        F.col("point").cast("int").alias("point"),
        (F.col("start") + F.col("point") * F.col("step")).alias(column),
        (F.col("ksum") * norm / (F.col("n") * F.col("bw"))).alias("density"),
    )
