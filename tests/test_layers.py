"""Layer builds and access checks on hand-built rows, including the awkward ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from layerlens.operators import access, layers
from layerlens.operators.distributions import band_counts, with_age_band
from layerlens.operators.labels import label_flags, with_targets
from layerlens.sources.lake import read_tree, register_layer, write_layer, write_partitioned
from layerlens.sources.tables import RAW_SCHEMA

NAN = float("nan")

# (image_id, findings, follow_up, patient_id, age, gender_raw, view_position, width, height, spacing_x, spacing_y, junk)
EDGE_ROWS = [
    ("a.png", "Effusion|Pneumonia", 0, 1, 0, "M", "PA", 2000, 2048, 0.125, 0.125, None),
    ("b.png", "No Finding", 0, 2, 10, "f", "AP", 2500, 2048, 0.25, 0.25, None),
    ("c.png", "Pneumothorax", 0, 3, 11, "male", "PA", 3000, 2048, 0.375, 0.375, None),
    ("d.png", "Effusion", 0, 4, 100, "FEMALE", "PA", 2250, 2048, 0.125, 0.125, None),
    ("e.png", "Mass|Nodule", 0, 5, 50, "U", "AP", 2000, 2048, 0.125, 0.125, None),
    ("f.png", "", 0, 6, 50, " M", "AP", None, 2048, 0.125, NAN, None),
    ("g.png", "Edema", 0, 7, 101, "M", "PA", 9000, 2048, 0.125, 0.125, None),
    ("h.png", "Edema", 0, 8, -1, "F", "PA", 2000, 2048, 0.125, 0.125, None),
    ("i.png", "Edema", 0, 9, None, "F", "PA", 2000, 2048, 0.125, 0.125, None),
    ("j.png", "Edema", 0, 10, 40, None, "PA", 2000, 2048, 0.125, 0.125, None),
]


@pytest.fixture()
def bronze(spark):
    return spark.createDataFrame(EDGE_ROWS, RAW_SCHEMA)


def by_id(df):
    return {r["image_id"]: r for r in df.collect()}


def test_silver_keeps_valid_ages_and_present_codes(bronze):
    s = by_id(layers.build_silver(bronze))
    assert sorted(s) == ["a.png", "b.png", "c.png", "d.png", "e.png", "f.png"]
    assert [s[f"{k}.png"]["gender"] for k in "abcdef"] == ["Male", "Female", "Male", "Female", None, None]
    assert math.isnan(s["f.png"]["spacing_y"])
    assert layers.build_silver(bronze).columns == layers.SILVER_COLUMNS


def test_gold_scales_over_the_layer(bronze):
    g = by_id(layers.build_gold(layers.build_silver(bronze)))
    assert [g[f"{k}.png"]["age"] for k in "abcdef"] == pytest.approx([0, 0.1, 0.11, 1, 0.5, 0.5])
    assert [g[f"{k}.png"]["width"] for k in "abcde"] == pytest.approx([0, 0.5, 1, 0.25, 0])
    assert g["f.png"]["width"] is None
    assert all(g[f"{k}.png"]["height"] is None for k in "abcdef")  # constant column
    assert [g[f"{k}.png"]["spacing_x"] for k in "abcdef"] == pytest.approx([0, 0.5, 1, 0, 0, 0])
    assert math.isnan(g["f.png"]["spacing_y"])  # y spacing stays raw


def test_bands_flags_and_band_counts(bronze):
    s = layers.build_silver(bronze)
    bands = {r["image_id"]: r["age_band"] for r in with_age_band(s).collect()}
    assert [bands[f"{k}.png"] for k in "abcdef"] == [None, "(0, 10]", "(10, 20]", "(90, 100]", "(40, 50]", "(40, 50]"]
    flags = {r["image_id"]: r["Pneumonia"] for r in label_flags(s).collect()}
    assert [flags[f"{k}.png"] for k in "abcdef"] == [1, 0, 0, 0, 0, 0]
    counts = {r["band_id"]: r["n"] for r in band_counts(s).collect()}
    assert len(counts) == 10 and counts[5] == 2 and counts[1] == 1 and counts[3] == 0


def test_quarantine_reasons_balance_the_rows(bronze):
    q = {r["image_id"]: (r["reason"], r["kept"]) for r in layers.silver_rejects(bronze).collect()}
    assert q == {
        "e.png": ("gender_unrecognized", True), "f.png": ("gender_unrecognized", True),
        "g.png": ("age_out_of_range", False), "h.png": ("age_out_of_range", False),
        "i.png": ("age_null", False), "j.png": ("gender_null", False),
    }
    dropped = sum(1 for v in q.values() if not v[1])
    assert dropped + layers.build_silver(bronze).count() == bronze.count()


def test_duplicate_audit_tells_copies_from_conflicts(spark, bronze):
    copies = bronze.where(F.col("image_id").isin("a.png", "f.png"))
    conflict = bronze.where(F.col("image_id") == "b.png").withColumn("age", F.lit(11).cast("bigint"))
    audit = by_id(layers.duplicate_images(bronze.unionByName(copies).unionByName(conflict)))
    assert audit["a.png"]["n_rows"] == 2 and not audit["a.png"]["conflicting"]
    assert audit["f.png"]["n_distinct"] == 1  # NaN and NULL compare equal to themselves
    assert audit["b.png"]["n_distinct"] == 2 and audit["b.png"]["conflicting"]
    assert "c.png" not in audit


def test_layer_rewrite_replaces_and_registration_keeps_first(spark, bronze, scratch):
    path = scratch + "/bronze"
    write_layer(bronze, path)
    assert write_layer(bronze, path).count() == len(EDGE_ROWS)
    assert register_layer(spark, "edge_bronze_t", path) is True
    assert register_layer(spark, "edge_bronze_t", scratch + "/elsewhere") is False
    assert spark.table("edge_bronze_t").count() == len(EDGE_ROWS)


def test_partitioned_tree_keeps_case_and_null(spark, bronze, scratch):
    s = layers.build_silver(bronze).withColumn(
        "view_position", F.when(F.col("image_id") == "a.png", F.lit("pa")).when(
            F.col("image_id") == "b.png", F.lit(None)).otherwise(F.col("view_position")))
    write_partitioned(s, scratch + "/tree", "view_position")
    write_partitioned(s, scratch + "/tree", "view_position")
    back = read_tree(spark, scratch + "/tree", "view_position", layers.SILVER_COLUMNS)
    assert back.columns == layers.SILVER_COLUMNS
    views = sorted((r["image_id"], r["view_position"]) for r in back.collect())
    assert views[0] == ("a.png", "pa") and views[1] == ("b.png", None) and views[2] == ("c.png", "PA")


GRANTS = [("u1", "engineer"), ("u2", "scientist"), ("u3", "analyst"), ("u4", "Engineer"), ("u5", "analyst "),
          ("u6", None), ("u7", "intern")]


@pytest.fixture()
def grants(spark):
    # Made-up users and roles for the test.
    return spark.createDataFrame(GRANTS, "user_name string, role string")


def test_access_matrix_cells(grants):
    m = {(r["user_name"], r["layer"]): (r["role"], r["allowed"], r["scope"])
         for r in access.access_matrix(grants).collect()}
    assert m[("u1", "bronze")] == ("engineer", True, "all")
    assert m[("u1", "silver")] == ("engineer", False, None)
    assert m[("u2", "silver")] == ("scientist", True, "all")
    assert m[("u3", "gold")] == ("analyst", True, "restricted")
    assert m[("u3", "bronze")] == ("analyst", False, None)
    for user in ("u4", "u5", "u6", "u7"):
        assert all(m[(user, layer)] == (None, False, None) for layer in ("bronze", "silver", "gold"))


def test_denied_user_fails_before_any_read(grants):
    def must_not_load():
        raise AssertionError("the layer was read")

    for user, layer in (("u1", "silver"), ("u4", "bronze"), ("nobody", "bronze"), ("u3", "silver")):
        with pytest.raises(access.LayerAccessDenied):
            access.scoped_read(grants, user, layer, must_not_load)


def test_allowed_reads_are_projected_and_limited(grants, bronze):
    rows = access.scoped_read(grants, "u1", "bronze", lambda: bronze).collect()
    assert [r["image_id"] for r in rows] == ["a.png", "b.png", "c.png", "d.png", "e.png"]
    view = access.scoped_read(grants, "u3", "gold", lambda: with_age_band(layers.build_silver(bronze)), n=None)
    assert view.columns == ["findings", "age_band"]


def test_targets_in_a_large_vocabulary(spark):
    size = 100_000
    vocab = spark.range(size).select(F.col("id").cast("int").alias("label_id"), F.format_string("finding %06d", "id").alias("label"))
    lists = {"a": [0, 7, size - 1, 7], "b": [], "c": [size - 2], "d": [7, 0, size - 1]}
    rows = spark.createDataFrame([(k, [f"finding {i:06d}" for i in v]) for k, v in lists.items()], "image_id string, labels array<string>")
    got = {r["image_id"]: r["target"] for r in with_targets(rows, vocab).collect()}
    assert got.keys() == lists.keys()
    for k, target in got.items():
        assert len(target) == size and [i for i, x in enumerate(target) if x] == sorted(set(lists[k])) and set(target) <= {0, 1}
    assert {tuple(r["target"]) for r in with_targets(rows.where("image_id = 'b'"), vocab.limit(0)).collect()} == {()}
