"""Table profiles: schema, missing values and numeric summaries.

Each profile is one global aggregate with one expression per column, so every task
sends one partial row to the final aggregate; the one-row result is then unpivoted
into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerlens.functions.columns import finite_double, is_missing
from layerlens.operators.ranking import exact_quantiles

NUMERIC_SILVER_COLUMNS = ("follow_up", "age", "width", "height", "spacing_x", "spacing_y")


def _is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _stack(one_row: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of ``<column>__<field>`` values into one row per column."""
    items = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{f}").alias(f) for f in fields])
        for c in columns
    ]
    return one_row.select(F.inline(F.array(*items)))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: NULL, or NaN for floating columns."""
    aggs = [
        F.count_if(is_missing(f.name, _is_floating(f.dataType))).alias(f"{f.name}__missing")
        for f in df.schema.fields
    ]
    return _stack(df.agg(*aggs), df.columns, ["missing"])


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, type and count of present values per column, with the row count."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(~is_missing(f.name, _is_floating(f.dataType))).alias(f"{f.name}__non_null")
        for f in df.schema.fields
    ]
    items = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"{f.name}__non_null").alias("non_null"),
            F.col("__rows").alias("rows"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*items)))


def describe_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_SILVER_COLUMNS,
                     exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles per numeric column.

    NULL and NaN are left out. With ``exact`` the quartiles interpolate linearly at
    position p·(n-1), computed from distinct-value counts and distributed ranks, so
    no task holds all of a column's values. Otherwise ``percentile_approx`` returns
    actual values whose rank is within n/accuracy of the target, with memory bounded
    by ``accuracy``.
    """
    probs = [0.25, 0.5, 0.75]
    aggs = []
    for c in columns:
        x = finite_double(c)
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(x, probs, accuracy).alias(f"{c}__qs"))
    one = df.agg(*aggs)
    for c in columns:
        one = one.withColumn(f"{c}__std", F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__std")))
        if not exact:
            one = one.withColumns({f"{c}__q{k}": F.col(f"{c}__qs")[i].cast("double")
                                   for i, k in enumerate(("25", "50", "75"))})
    if not exact:
        return _stack(one, columns, ["n", "mean", "std", "min", "q25", "q50", "q75", "max"])
    stats = _stack(one, columns, ["n", "mean", "std", "min", "max"])
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), finite_double(c).alias("x")) for c in columns])).alias("v")
    ).select("v.column_name", "v.x").where(F.col("x").isNotNull())
    qs = exact_quantiles(long, "x", probs, ["column_name"]).select(
        "column_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"))
    return stats.join(qs, "column_name", "left").select(
        "column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max")
