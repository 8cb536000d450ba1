"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerlens.session import run_dir

#: ASCII white space: what separates words.
SPACES = " \t\n\u000b\u000c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return a frame that reads it.

    Later stages, and retries after a lost executor, read the files instead of running the
    plan again.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def numbered(rows: DataFrame, group: str, order: list[Column], name: str = "at") -> DataFrame:
    """Add each row's place in its ``group``, from 0, in the given order. ``group`` is a column without nulls.

    The rows are sorted over all tasks, so a large group is spread over many, and stored. A row's place is its place in its
    task plus the number of the group's rows in earlier ones.
    """
    sorted_rows = rows.orderBy(group, *order).withColumns({"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()})
    stored = keep(sorted_rows, "sorted")
    parts = stored.groupBy(group, "__part").agg(F.count("*").alias("n"), F.min("__row").alias("first"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = parts.select(group, "__part", (before - F.col("first")).alias("__shift"))
    return stored.join(shifts, [group, "__part"]).withColumn(name, F.col("__row") + F.col("__shift")).drop("__part", "__row", "__shift")
