"""Reading the input tables of a collection folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerlens.presets import RAW_COLUMNS

_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}

# Explicit schema of the raw metadata export; no inference.
RAW_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in RAW_COLUMNS])

XRAY_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

ENTRY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

FINDING_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("image_id", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("score", T.DoubleType(), True),
    ]
)

SCHEMAS = {
    "xray_entries": RAW_SCHEMA,
    "xray_files": XRAY_FILES_SCHEMA,
    "entry_lines": ENTRY_LINES_SCHEMA,
    "finding_scores": FINDING_SCORES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the collection folder ``base_dir``.

    Tables with a known schema are read with it, so a file with an unexpected
    layout fails at the scan instead of further down a job.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files arriving in ``base_dir``.

    The table may be single files (``name.parquet``, ``name-*.parquet``) or a folder ``name.parquet`` of part files.
    Each file is a unit of arrival: later micro-batches pick up new ones. A missing table is an error.
    """
    path = f"{base_dir}/{name}*.parquet"
    there = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    reader = spark.readStream.schema(there.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_image_folder(spark: SparkSession, folder: str, pattern: str = "*.png") -> DataFrame:
    """List and read every image file below ``folder`` as (path, modification_time, length, content).

    This is the shape of the image listing the image jobs take. ``path`` is made
    relative to ``folder`` (for example ``images_001/00000001_000.png``).
    """
    root = folder.rstrip("/")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(root))
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(root.split(":", 1)[-1].lstrip("/")) + "/", "")
    return files.select(rel.alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content")


def read_export_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read CSV export files with a header against the explicit raw schema.

    Returns (accepted rows, malformed lines with their file and parsed fields). No type inference: a
    line whose fields do not fit the schema is kept aside instead of guessing types.
    """
    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("_malformed", T.StringType(), True)])
    raw = (spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_malformed").option("enforceSchema", "true").csv(path)
           .withColumn("file_name", F.input_file_name()))
    good = raw.where(F.col("_malformed").isNull()).select(*[f.name for f in RAW_SCHEMA.fields])
    # The CSV reader only checks the columns a query uses, so the malformed lines are
    # selected together with every parsed field (as far as it could be read).
    fields = [f.name for f in RAW_SCHEMA.fields]
    bad = raw.where(F.col("_malformed").isNotNull()).select("file_name", F.col("_malformed").alias("line"), *fields)
    return good, bad
