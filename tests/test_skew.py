"""A single row copied into a third of the table: results stay exact and whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from layerlens.operators import layers, metrics
from layerlens.operators import sampling as smp
from layerlens.sources.tables import RAW_SCHEMA

HOT = ("00000007_000.png", "Mass|Edema", 0, 7, 40, "M", "PA", 2000, 2048, 0.1, 0.1, None)


def skewed(spark, n=6000, hot_share=3):
    # Made-up rows for the test: one export row repeated for a third of the table.
    rows = [(f"{i + 100:08d}_000.png", "No Finding" if i % 2 else "Effusion", 0, i + 100, 30 + i % 50, "F", "AP", 2000, 2048,
             0.1, 0.1, None) for i in range(n - n // hot_share)]
    rows += [HOT] * (n // hot_share)
    return spark.createDataFrame(rows, RAW_SCHEMA).repartition(8)


def test_audit_and_truth_sets_with_a_hot_row(spark):
    df = skewed(spark)
    audit = layers.duplicate_images(df).collect()
    assert [(r["image_id"], r["n_rows"], r["n_distinct"], r["conflicting"]) for r in audit] == [
        ("00000007_000.png", 2000, 1, False)]
    tokens = {r["image_id"]: sorted(r["tokens"]) for r in metrics.image_tokens(df).collect()}
    assert tokens["00000007_000.png"] == ["Edema", "Mass"] and len(tokens) == 4001


def test_copy_numbering_and_sampling_with_a_hot_row(spark):
    df = skewed(spark).select("image_id", "findings")
    numbered = smp.number_copies(df, chunk=128)
    assert numbered.select("row_uid").distinct().count() == 6000
    sample = smp.sample_exact(df, 3000, seed=3)
    counts = {r["image_id"]: r["count"] for r in sample.groupBy("image_id").count().collect()}
    assert sum(counts.values()) == 3000
    # Half the rows are drawn, so about half of the hot row's 2000 copies.
    assert abs(counts["00000007_000.png"] - 1000) < 80
    assert max(v for k, v in counts.items() if k != "00000007_000.png") == 1
