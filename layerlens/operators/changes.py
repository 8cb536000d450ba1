"""What differs between two tables: rows between versions of a layer, and the make-up of two collections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerlens.functions.columns import age_band
from layerlens.presets import FINDINGS, NO_FINDING


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row that counts the rows ``after`` kept of ``before``, those removed and those added.

    Rows are equal if all columns are; NULL equals NULL and NaN equals NaN. Copies count each. Both tables are read once, and
    copies are merged before the shuffle.
    """
    rows = before.select("*", F.lit(1).alias("__side")).unionAll(after.select("*", F.lit(0)))
    side = F.col("__side")
    counted = rows.groupBy(*before.columns).agg(F.sum(side).alias("__old"), F.sum(1 - side).alias("__new"))
    total = lambda x, name: F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(name)
    old, new = F.col("__old"), F.col("__new")
    return counted.agg(total(F.least(old, new), "kept"), total(F.greatest(old - new, F.lit(0)), "removed"), total(F.greatest(new - old, F.lit(0)), "added"))


def make_up(df: DataFrame) -> DataFrame:
    """(dimension, value, n): rows of each gender, view position and age band, and rows that name each finding.

    Rows are counted by the combination of these values first, so few rows are taken apart.
    """
    labels = F.lit([*FINDINGS, NO_FINDING])
    found = F.filter(labels, lambda x: F.coalesce(F.col("findings").contains(x), F.lit(False)))
    alike = df.groupBy("gender", "view_position", age_band("age").alias("age_band"), found.alias("found")).agg(F.count("*").alias("m"))
    of = lambda name, value: F.struct(F.lit(name).alias("dimension"), value.alias("value"))
    values = F.concat(F.array(*[of(c, F.col(c)) for c in ("gender", "view_position", "age_band")]), F.transform("found", lambda x: of("finding", x)))
    return alike.select("m", F.inline(values)).groupBy("dimension", "value").agg(F.sum("m").alias("n"))


def share_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows, and their share of all, with each value in ``old`` and in ``new``; values of only one table have 0 rows in the other.

    The values are those of ``make_up``; every finding has a row. Shares are NULL for an empty table.
    """
    none = old.sparkSession.createDataFrame([("finding", x) for x in [*FINDINGS, NO_FINDING]], "dimension string, value string")
    zero = F.lit(0).cast("bigint")
    both = (make_up(old).select("dimension", "value", F.col("n").alias("old_rows"), zero.alias("new_rows"))
            .unionByName(make_up(new).select("dimension", "value", zero.alias("old_rows"), F.col("n").alias("new_rows")))
            .unionByName(none.select("dimension", "value", zero.alias("old_rows"), zero.alias("new_rows"))))
    counts = both.groupBy("dimension", "value").agg(F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"))
    share = lambda part, table: F.try_divide(F.col(part), table.select(F.count("*")).scalar())
    return counts.withColumns({"old_share": share("old_rows", old), "new_share": share("new_rows", new)})
