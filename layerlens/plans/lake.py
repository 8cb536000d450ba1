"""Lake jobs: landing, layer builds, quality reports and role-scoped reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerlens.operators import access, layers
from layerlens.operators.distributions import with_age_band
from layerlens.operators.profiling import null_counts as _null_counts
from layerlens.operators.profiling import schema_profile as _schema_profile
from layerlens.session import stored_dir
from layerlens.sources.lake import read_layer, read_tree, store_layer, write_partitioned
from layerlens.sources.tables import read_table

LAYER_NAMES = ("bronze", "silver", "gold", "diamond")


def bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw export as bronze (unchanged rows, explicit schema)."""
    return read_table(spark, base_dir, "xray_entries")


def silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return layers.build_silver(bronze(spark, base_dir))


def gold(spark: SparkSession, base_dir: str) -> DataFrame:
    return layers.build_gold(silver(spark, base_dir))


def diamond(spark: SparkSession, base_dir: str) -> DataFrame:
    return layers.build_diamond(silver(spark, base_dir))


def rebuild_layers(spark: SparkSession, lake_root: str) -> dict[str, int]:
    """Store new versions of silver, gold and diamond below ``lake_root`` from its stored bronze; rows of every layer.

    Gold and diamond are built from the written silver, so each layer reads its parent once from
    Parquet rather than recomputing the chain. Earlier versions stay readable.
    """
    b = read_layer(spark, f"{lake_root}/bronze")
    s = store_layer(layers.build_silver(b), lake_root, "silver")
    g = store_layer(layers.build_gold(s), lake_root, "gold")
    d = store_layer(layers.build_diamond(s), lake_root, "diamond")
    return {name: df.count() for name, df in zip(LAYER_NAMES, (b, s, g, d))}


def build_lake(export: DataFrame, lake_root: str) -> DataFrame:
    """Land raw rows as bronze below ``lake_root``, rebuild every layer from it, and report the rows of each.

    Each layer has a name in the lake's own catalog database, so several lakes can be read by name in one session.
    """
    store_layer(export, lake_root, "bronze")
    spark = export.sparkSession
    return spark.createDataFrame(list(rebuild_layers(spark, lake_root).items()), "layer string, row_count bigint")


# ---- jobs of (spark, base_dir) -------------------------------------------------------


def bronze_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the raw export as bronze, register it, and return bronze as read back."""
    return store_layer(bronze(spark, base_dir), stored_dir(spark, base_dir, "lake"), "bronze")


def silver_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean bronze into silver, write it, and return it as read back."""
    return store_layer(silver(spark, base_dir), stored_dir(spark, base_dir, "lake"), "silver")


def gold_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scale silver into gold, write it, and return it as read back."""
    return store_layer(gold(spark, base_dir), stored_dir(spark, base_dir, "lake"), "gold")


def diamond_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the dashboard-serving diamond from silver, write it, and return it."""
    return store_layer(diamond(spark, base_dir), stored_dir(spark, base_dir, "lake"), "diamond")


def diamond_from_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The variant diamond over gold's columns (scaled age)."""
    return layers.build_diamond_from_gold(gold(spark, base_dir))


def publish_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write gold and diamond under the business column names that models and dashboards read; return that gold."""
    s = silver_layer(spark, base_dir)
    for name, layer in (("diamond", layers.build_diamond(s)), ("gold", layers.build_gold(s))):
        published = store_layer(layers.rename_columns(layer, layers.BUSINESS_NAMES), stored_dir(spark, base_dir, "lake"), f"published_{name}")
    return published


def lake_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild bronze, silver, gold and diamond and report each layer's row count."""
    return build_lake(bronze(spark, base_dir), stored_dir(spark, base_dir, "lake"))


def silver_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze rows that silver rejects or keeps without a gender, written as a table."""
    rejects = layers.silver_rejects(bronze(spark, base_dir))
    return store_layer(rejects, stored_dir(spark, base_dir, "lake"), "silver_quarantine")


def duplicate_image_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image ids on more than one raw row, exact copies told from conflicting rows."""
    return layers.duplicate_images(bronze(spark, base_dir))


def partitioned_layer_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write silver partitioned by view position, then read the whole tree back."""
    path = stored_dir(spark, base_dir, "lake/silver_by_view")
    write_partitioned(silver(spark, base_dir), path, "view_position")
    return read_tree(spark, path, "view_position", layers.SILVER_COLUMNS)


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw column's position, type and present values, with the row count."""
    return _schema_profile(bronze(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in double columns) per raw column."""
    return _null_counts(bronze(spark, base_dir))


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five silver rows with the smallest image_id, in a repeatable order."""
    return access.first_rows(silver(spark, base_dir), 5)


def access_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every user and layer: the valid role, whether allowed, and the scope."""
    return access.access_matrix(read_table(spark, base_dir, "access_grants"))


def role_scoped_read(spark: SparkSession, base_dir: str, user: str | None = None, layer: str = "bronze") -> DataFrame:
    """Five rows of ``layer`` for ``user``, refused before any read if not allowed.

    Without a user, the first user (by name) whose role allows the layer is served.
    """
    grants = read_table(spark, base_dir, "access_grants")
    if user is None:
        allowed = (
            access.access_matrix(grants)
            .where((F.col("layer") == layer) & F.col("allowed"))
            .agg(F.min("user_name"))
            .collect()[0][0]
        )
        user = allowed if allowed is not None else ""
    loaders = {"bronze": lambda: bronze(spark, base_dir), "silver": lambda: silver(spark, base_dir),
               "gold": lambda: gold_with_band(spark, base_dir)}
    out = access.scoped_read(grants, user, layer, loaders[layer])
    if layer == "gold" and len(out.columns) > 2:
        out = out.drop("age_band")
    return out


def gold_with_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold plus the age band of each row's raw (silver) age, for the analyst's view."""
    banded = with_age_band(silver(spark, base_dir))
    return layers.minmax_scale(banded, layers.GOLD_SCALED).select(*layers.GOLD_COLUMNS, "age_band")


def role_column_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analyst's view of gold: findings and age band (from silver's raw age)."""
    return with_age_band(silver(spark, base_dir)).select("findings", "age_band")


# ---- reference SQL (DuckDB, over the input tables as views) ----------------------------
# Each constant states the expected result of the job of the same name; tests compare
# the job's rows with it.

SILVER_ROWS_SQL = """
SELECT image_id, findings, follow_up, age, view_position, width, height, spacing_x, spacing_y,
       CASE WHEN upper(gender_raw) IN ('M', 'MALE') THEN 'Male'
            WHEN upper(gender_raw) IN ('F', 'FEMALE') THEN 'Female' END AS gender
FROM xray_entries
WHERE age BETWEEN 0 AND 100 AND gender_raw IS NOT NULL
"""

BRONZE_ROWS_SQL = "SELECT * FROM xray_entries"

GOLD_ROWS_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
b AS (
  SELECT min(CAST(age AS DOUBLE)) AS age_lo, max(CAST(age AS DOUBLE)) AS age_hi,
         min(CAST(width AS DOUBLE)) AS width_lo, max(CAST(width AS DOUBLE)) AS width_hi,
         min(CAST(height AS DOUBLE)) AS height_lo, max(CAST(height AS DOUBLE)) AS height_hi,
         min(spacing_x) FILTER (WHERE NOT isnan(spacing_x)) AS sx_lo,
         max(spacing_x) FILTER (WHERE NOT isnan(spacing_x)) AS sx_hi
  FROM s)
SELECT image_id, gender, view_position, findings,
       CASE WHEN age_hi > age_lo THEN (CAST(age AS DOUBLE) - age_lo) / (age_hi - age_lo) END AS age,
       CASE WHEN width_hi > width_lo THEN (CAST(width AS DOUBLE) - width_lo) / (width_hi - width_lo) END AS width,
       CASE WHEN height_hi > height_lo THEN (CAST(height AS DOUBLE) - height_lo) / (height_hi - height_lo) END AS height,
       CASE WHEN sx_hi > sx_lo AND NOT isnan(spacing_x) THEN (spacing_x - sx_lo) / (sx_hi - sx_lo) END AS spacing_x,
       spacing_y
FROM s, b
"""

PUBLISHED_GOLD_ROWS_SQL = "SELECT " + ", ".join(f"{c} AS {layers.BUSINESS_NAMES[c]}" for c in layers.GOLD_COLUMNS) + f" FROM ({GOLD_ROWS_SQL})"

DIAMOND_ROWS_SQL = f"""
SELECT image_id, findings, follow_up, age, view_position, gender FROM ({SILVER_ROWS_SQL})
"""

DIAMOND_FROM_GOLD_ROWS_SQL = f"""
SELECT image_id, gender, findings, age FROM ({GOLD_ROWS_SQL})
"""

LAYER_ROW_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM xray_entries
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM ({SILVER_ROWS_SQL})
UNION ALL SELECT 'gold', CAST(count(*) AS BIGINT) FROM ({SILVER_ROWS_SQL})
UNION ALL SELECT 'diamond', CAST(count(*) AS BIGINT) FROM ({SILVER_ROWS_SQL})
"""

SILVER_REJECTS_SQL = """
SELECT image_id, age, gender_raw, reason, reason = 'gender_unrecognized' AS kept
FROM (
  SELECT image_id, age, gender_raw,
         CASE WHEN age IS NULL THEN 'age_null'
              WHEN age < 0 OR age > 100 THEN 'age_out_of_range'
              WHEN gender_raw IS NULL THEN 'gender_null'
              WHEN upper(gender_raw) NOT IN ('M', 'MALE', 'F', 'FEMALE') THEN 'gender_unrecognized' END AS reason
  FROM xray_entries)
WHERE reason IS NOT NULL
"""

DUPLICATE_IMAGES_SQL = """
WITH d AS (
  SELECT image_id, count(*) AS copies
  FROM xray_entries
  GROUP BY image_id, findings, follow_up, patient_id, age, gender_raw, view_position,
           width, height, spacing_x, spacing_y, junk)
SELECT image_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       count(*) > 1 AS conflicting
FROM d GROUP BY image_id HAVING sum(copies) > 1
"""

PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({SILVER_ROWS_SQL})
ORDER BY image_id, findings NULLS LAST, follow_up NULLS LAST, age NULLS LAST, view_position NULLS LAST,
         width NULLS LAST, height NULLS LAST, spacing_x NULLS LAST, spacing_y NULLS LAST, gender NULLS LAST
LIMIT 5
"""

BRONZE_PREVIEW_SQL = """
SELECT * FROM xray_entries
ORDER BY image_id, findings NULLS LAST, follow_up NULLS LAST, patient_id NULLS LAST, age NULLS LAST,
         gender_raw NULLS LAST, view_position NULLS LAST, width NULLS LAST, height NULLS LAST,
         spacing_x NULLS LAST, spacing_y NULLS LAST, junk NULLS LAST
LIMIT 5
"""

ACCESS_MATRIX_SQL = """
WITH g AS (
  SELECT user_name, CASE WHEN role IN ('engineer', 'scientist', 'analyst') THEN role END AS role
  FROM access_grants),
l AS (SELECT * FROM (VALUES ('bronze'), ('silver'), ('gold')) t(layer)),
a AS (
  SELECT user_name, layer, role,
         coalesce((layer = 'bronze' AND role IN ('engineer', 'scientist'))
               OR (layer = 'silver' AND role = 'scientist')
               OR (layer = 'gold' AND role IN ('analyst', 'scientist')), false) AS allowed
  FROM g, l)
SELECT user_name, layer, role, allowed,
       CASE WHEN allowed AND layer = 'gold' AND role = 'analyst' THEN 'restricted'
            WHEN allowed THEN 'all' END AS scope
FROM a
"""

ANALYST_VIEW_SQL = f"""
SELECT findings,
       CASE WHEN age > 0 AND age <= 100
            THEN '(' || CAST((CAST(ceil(age / 10.0) AS BIGINT) - 1) * 10 AS VARCHAR) || ', '
                 || CAST(CAST(ceil(age / 10.0) AS BIGINT) * 10 AS VARCHAR) || ']' END AS age_band
FROM ({SILVER_ROWS_SQL})
"""


def _column_stats_sql(kind: str) -> str:
    from layerlens.presets import RAW_COLUMNS

    parts = []
    for i, (name, typ) in enumerate(RAW_COLUMNS, start=1):
        present = f"{name} IS NOT NULL" + (f" AND NOT isnan({name})" if typ == "double" else "")
        if kind == "profile":
            parts.append(
                f"SELECT CAST({i} AS INTEGER) AS position, '{name}' AS column_name, '{typ}' AS data_type, "
                f"CAST(count(*) FILTER (WHERE {present}) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS rows "
                f"FROM xray_entries")
        else:
            parts.append(
                f"SELECT '{name}' AS column_name, CAST(count(*) FILTER (WHERE NOT ({present})) AS BIGINT) AS missing "
                f"FROM xray_entries")
    return "\nUNION ALL ".join(parts)


SCHEMA_PROFILE_SQL = _column_stats_sql("profile")
NULL_COUNTS_SQL = _column_stats_sql("missing")
