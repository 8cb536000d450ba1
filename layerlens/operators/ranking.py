"""Exact positions and running sums without a single-partition window.

A window with no PARTITION BY runs in one task. Both helpers below split the order
key into ranges (buckets), total each bucket, turn the few bucket totals into
offsets with a window over the small totals table, and finish with a window inside
each bucket, so the work on the rows is spread over as many tasks as buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerlens.session import cut_lineage

HASH_BITS = 52


def hash_positions(df: DataFrame, key: str, partition_cols: Sequence[str] = (), tiebreak: Sequence[str] = (),
                   bucket_bits: int = 12, name: str = "position") -> DataFrame:
    """0-based position of each row in (key, tiebreak) order within ``partition_cols``.

    ``key`` must be a non-negative 52-bit hash; its top ``bucket_bits`` bits give
    2^bucket_bits balanced buckets. Positions are distinct and gap-free per partition.
    """
    part = list(partition_cols)
    shift = HASH_BITS - bucket_bits
    b = df.withColumn("__bucket", F.shiftright(F.col(key), shift))
    totals = b.groupBy(*part, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    w_off = Window.partitionBy(*part).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, "__bucket", F.coalesce(F.sum("__n").over(w_off), F.lit(0)).alias("__offset"))
    w_in = Window.partitionBy(*part, "__bucket").orderBy(F.col(key), *[F.col(c).asc_nulls_last() for c in tiebreak])
    return (
        b.join(offsets, [*part, "__bucket"])
        .withColumn(name, (F.col("__offset") + F.row_number().over(w_in) - 1).cast("bigint"))
        .drop("__bucket", "__offset")
    )


def value_ranges(df: DataFrame, partition_cols: Sequence[str], order_col: str, buckets: int = 1024) -> DataFrame:
    """Add ``__bucket``: the range of ``order_col``, numbered in ascending order, that each row's value lies in.

    The ranges end at values of the partition itself: one from each of ``buckets`` hash classes, picked by a second
    hash. So they follow the data, also where values crowd or one lies far out, and are the same in every run.
    """
    part, x = list(partition_cols), F.col(order_col)
    classes = df.groupBy(*part, F.pmod(F.xxhash64(x), F.lit(buckets)).alias("__class"))
    picked = classes.agg(F.min_by(x, F.xxhash64(F.lit("edge"), x)).alias("__edge"))
    edges = F.sort_array(F.collect_set("__edge"))
    if part:
        known = df.join(picked.groupBy(*part).agg(edges.alias("__edges")), part)
    else:
        known = df.withColumn("__edges", picked.select(edges).scalar())
    # Binary search: how many edges are not above the value.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(buckets.bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get("__edges", at + step - 1) <= x, step).otherwise(0))
    return known.withColumn("__bucket", below).drop("__edges")


def running_sums(df: DataFrame, partition_cols: Sequence[str], order_col: str, value_cols: Sequence[str],
                 descending: bool = True, buckets: int = 1024, prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``value_cols`` in ``order_col`` order per partition.

    Rows must have distinct ``order_col`` values within a partition (aggregate ties
    first). Buckets are ranges that hold about equally many of them.
    """
    part = list(partition_cols)
    b = value_ranges(df, part, order_col, buckets)
    if descending:
        b = b.withColumn("__bucket", -F.col("__bucket"))
    totals = b.groupBy(*part, "__bucket").agg(*[F.sum(v).alias(f"__t_{v}") for v in value_cols])
    w_off = Window.partitionBy(*part).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, "__bucket", *[F.coalesce(F.sum(f"__t_{v}").over(w_off), F.lit(0)).alias(f"__o_{v}") for v in value_cols]
    )
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w_in = Window.partitionBy(*part, "__bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = b.join(offsets, [*part, "__bucket"])
    out = out.withColumns({f"{prefix}{v}": F.col(f"__o_{v}") + F.sum(v).over(w_in) for v in value_cols})
    return out.drop("__bucket", *[f"__o_{v}" for v in value_cols])


def value_counts_by(df: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """How often each value occurs per group, as ``__c``: stored, so that ranks and totals read this table and not ``df`` again."""
    return cut_lineage(df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("__c")))


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float], group_cols: Sequence[str] = ()) -> DataFrame:
    """The quantiles of ``quantiles_of_counts`` for the rows of ``df``, which are read once."""
    return quantiles_of_counts(value_counts_by(df, value_col, group_cols), value_col, probs, group_cols)


def quantiles_of_counts(counts: DataFrame, value_col: str, probs: Sequence[float], group_cols: Sequence[str] = (),
                        prefix: str = "q") -> DataFrame:
    """Exact linearly interpolated quantiles (position p·(n-1) in sorted values) per group.

    ``counts`` is a table of ``value_counts_by``. Its values are ranked with
    distributed running sums, and each quantile is read from the one or two distinct
    values whose rank range holds the target positions. No task holds all values of
    a group. Output: the group columns, ``n`` and ``{prefix}0``, ``{prefix}1``, ...
    ``value_col`` must be non-NULL, finite doubles.
    """
    part = list(group_cols)
    ranked = running_sums(counts, part, value_col, ["__c"], descending=False, prefix="__cum")
    if part:
        sizes = counts.groupBy(*part).agg(F.sum("__c").alias("__n"))
        ranked = ranked.join(sizes, part)
    else:
        ranked = ranked.withColumn("__n", counts.select(F.sum("__c")).scalar())
    first = F.col("__cum__c") - F.col("__c")
    aggs = [F.first("__n").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("__n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        holds_lo = (first <= lo) & (lo < F.col("__cum__c"))
        holds_hi = (first <= hi) & (hi < F.col("__cum__c"))
        aggs += [
            F.max(F.when(holds_lo, F.col(value_col))).alias(f"__lo{i}"),
            F.max(F.when(holds_hi, F.col(value_col))).alias(f"__hi{i}"),
            F.first(pos - lo).alias(f"__frac{i}"),
        ]
    per_group = ranked.groupBy(*part).agg(*aggs)
    return per_group.select(
        *part, "n",
        *[(F.col(f"__lo{i}") + F.col(f"__frac{i}") * (F.col(f"__hi{i}") - F.col(f"__lo{i}"))).alias(f"{prefix}{i}")
          for i in range(len(probs))],
    )
