"""Stored layers that can be rebuilt while others read them.

A layer is a folder with one folder for each write. A write never touches earlier ones: it either replaces all of them
or adds rows to them, and counts once Spark has marked it complete. So rows read before a rebuild can still be read after
it, and a write that fails changes nothing. Old versions stay until the lake's owner deletes them: see ``outdated_folders``.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for an empty text in a partition folder's name, which can't be empty.
EMPTY_VALUE = "(empty text)"
# Behind the number of a write that adds rows to the earlier ones.
ADDED = "-added"
WRITE = re.compile(rf"v(\d+)({ADDED})?")


def _writes(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """(number, folder, complete) of every write below ``path``, oldest first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    layer = hadoop.Path(path)
    files = layer.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(layer):
        return []
    names = [status.getPath().getName() for status in files.listStatus(layer)]
    return sorted((int(m[1]), f"{path}/{m[0]}", files.exists(hadoop.Path(f"{path}/{m[0]}/_SUCCESS")))
                  for m in map(WRITE.fullmatch, names) if m)


def _next_folder(spark: SparkSession, path: str) -> str:
    return f"{path}/v{max((n for n, _, _ in _writes(spark, path)), default=0) + 1:08d}"


def versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the layer's versions, oldest first: one for each complete write."""
    return [n for n, _, complete in _writes(spark, path) if complete]


def version_folders(spark: SparkSession, path: str, version: int | None = None) -> list[str]:
    """The folders that make up a version, by default the newest: the last write that replaced all rows, and what was added since."""
    folders = [folder for n, folder, complete in _writes(spark, path) if complete and (version is None or n <= version)]
    starts = [i for i, folder in enumerate(folders) if not folder.endswith(ADDED)]
    if not starts:
        raise FileNotFoundError(f"no complete version of a layer at {path}")
    return folders[starts[-1]:]


def outdated_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of the layer that the newest version doesn't need, failed writes among them. Delete them once nobody reads them."""
    current = set(version_folders(spark, path))
    return [folder for _, folder, _ in _writes(spark, path) if folder not in current]


def read_layer(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The rows of a version of the layer at ``path``, by default the newest, with the columns of the write that it starts from."""
    first, *added = version_folders(spark, path, version)
    rows = spark.read.parquet(first)
    return spark.read.schema(rows.schema).parquet(first, *added) if added else rows


def write_layer(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the newest version of the layer at ``path`` and return it as read back."""
    folder = _next_folder(df.sparkSession, path)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def add_rows(df: DataFrame, path: str) -> None:
    """Make a new version of the layer at ``path`` that has the rows of ``df`` too. Only these are written."""
    df.write.parquet(_next_folder(df.sparkSession, path) + ADDED)


def register_layer(spark: SparkSession, name: str, path: str) -> bool:
    """Give the layer at ``path`` a name in the catalog, or let its name show the newest version.

    The first registration of a name wins: a name of another layer stays as it is. Returns True when this call created
    the name. It is a view, so it changes from one version to the next in one step.
    """
    known = spark.catalog.tableExists(name)
    if known and spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == "layer").select("value").first() != (path,):
        return False
    folders = version_folders(spark, path)
    columns = ", ".join(f"`{c}`" for c in spark.read.parquet(folders[0]).columns)
    rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{folder}`" for folder in folders)
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('layer' = '{path}') AS {rows}")
    return not known


def lake_database(lake_root: str) -> str:
    """The catalog database that holds the names of the layers below ``lake_root``: each lake has its own."""
    root = lake_root.rstrip("/")
    return re.sub(r"\W+", "_", root.rsplit("/", 1)[-1]) + "_" + hashlib.sha256(root.encode()).hexdigest()[:8]


def store_layer(df: DataFrame, lake_root: str, layer: str) -> DataFrame:
    """Store ``df`` as the newest version of a lake's layer, let the layer's name show it, and return it as read back."""
    stored = write_layer(df, f"{lake_root}/{layer}")
    name_layer(df.sparkSession, lake_root, layer)
    return stored


def name_layer(spark: SparkSession, lake_root: str, layer: str) -> None:
    """Let the layer's name in its lake's database show the newest version."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake_database(lake_root)} LOCATION '{lake_root}/names'")
    register_layer(spark, f"{lake_database(lake_root)}.{layer}", f"{lake_root}/{layer}")


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Store ``df`` as the newest version of the layer at ``path``, with one folder per value of ``column``.

    NULL goes to Spark's default-partition folder and reads back as NULL; an empty text has a
    reserved folder name. Rows are clustered by the column first, so each task writes few folders,
    and adaptive execution spreads a value with many rows over several tasks.
    """
    named = df.withColumn(column, F.when(F.col(column) == "", EMPTY_VALUE).otherwise(F.col(column)))
    named.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(_next_folder(df.sparkSession, path))


def read_tree(spark: SparkSession, path: str, partition_column: str, column_order: list[str]) -> DataFrame:
    """Read the newest version of a partitioned layer, recovering the partition column as a string.

    Partition values are read exactly as written, so 'pa' and 'PA' stay apart and a value such as '01' is not turned into a number.
    """
    folder, = version_folders(spark, path)
    stored = spark.read.parquet(folder).schema
    as_text = T.StructType([T.StructField(f.name, T.StringType()) if f.name == partition_column else f for f in stored])
    value = F.col(partition_column)
    return spark.read.schema(as_text).parquet(folder).withColumn(
        partition_column, F.when(value == EMPTY_VALUE, "").otherwise(value)).select(*column_order)
