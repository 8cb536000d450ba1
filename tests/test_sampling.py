"""Sampling, splitting and fold assignment: exact sizes, repeatability under any partitioning."""

from __future__ import annotations

import math

import pytest

from layerlens.operators import sampling as smp


def table(spark, n=1010, hot=0, parts=4):
    rows = [(f"id{i:05d}", int(i % 10 == 0)) for i in range(n - hot)] + [("hot", 0)] * hot
    return spark.createDataFrame(rows, "image_id string, pneumonia int").repartition(parts)


def multiset(df, cols=("image_id", "pneumonia")):
    out = {}
    for r in df.select(*cols).collect():
        out[tuple(r)] = out.get(tuple(r), 0) + 1
    return out


def test_exact_sample_size_and_repeatability(spark):
    a = smp.sample_exact(table(spark, parts=3), 300, seed=11)
    b = smp.sample_exact(table(spark, parts=7), 300, seed=11)
    assert a.count() == 300
    assert multiset(a) == multiset(b)
    assert max(multiset(a).values()) == 1
    assert smp.sample_exact(table(spark), 5000).count() == 1010
    # Distributed positions give the same rows as one global sort by the seeded key.
    c = smp.with_key(smp.number_copies(table(spark, parts=5)), 11, "sample").orderBy("__key", smp.ROW_ID).limit(300)
    assert multiset(c) == multiset(a)


def test_copies_are_drawn_as_separate_rows(spark):
    df = table(spark, n=1010, hot=1000)
    hot = multiset(smp.sample_exact(df, 505, seed=5)).get(("hot", 0), 0)
    # 1000 of 1010 rows are copies: about half of the sample, as for distinct rows.
    assert abs(hot - 505 * 1000 / 1010) < 6


def test_undersample_keeps_positives_and_three_negatives_each(spark):
    df = table(spark)
    out = smp.undersample_majority(df, "pneumonia", 3, seed=42)
    counts = {r["pneumonia"]: r["count"] for r in out.groupBy("pneumonia").count().collect()}
    assert counts == {1: 101, 0: 303}
    with pytest.raises(smp.NotEnoughRows):
        smp.undersample_majority(df, "pneumonia", 10)


def test_split_is_exact_disjoint_and_partition_free(spark):
    a = smp.train_test_split(table(spark, parts=2), 0.2, seed=42)
    b = smp.train_test_split(table(spark, parts=9), 0.2, seed=42)
    rows_a = {r["image_id"]: r["split"] for r in a.collect()}
    assert len(rows_a) == 1010
    assert sum(v == "test" for v in rows_a.values()) == math.ceil(0.2 * 1010)
    assert rows_a == {r["image_id"]: r["split"] for r in b.collect()}


def test_shuffle_gives_a_permutation(spark):
    pos = sorted(r["position"] for r in smp.shuffle_rows(table(spark, hot=50)).collect())
    assert pos == list(range(1010))


def test_stratified_folds_are_balanced(spark):
    folds = smp.stratified_folds(table(spark, n=1013), "pneumonia", 5, seed=42)
    sizes = folds.groupBy("pneumonia", "fold").count().collect()
    for label in (0, 1):
        per = [r["count"] for r in sizes if r["pneumonia"] == label]
        assert len(per) == 5 and max(per) - min(per) <= 1


def test_number_copies_gives_distinct_identities(spark):
    df = table(spark, n=100, hot=60)
    ids = smp.number_copies(df, chunk=7).select("row_uid").collect()
    assert len({r[0] for r in ids}) == 100


def test_split_overlap_counts_shared_owners(spark):
    split = spark.createDataFrame(
        [("a1", "train"), ("a2", "test"), ("b1", "train"), ("b1", "train"), ("c1", "test"), ("z9", "test")],
        "image_id string, split string")
    owners = spark.createDataFrame([("a1", 1), ("a2", 1), ("b1", 2), ("c1", 3), ("c1", 3)],
                                   "image_id string, patient_id bigint")
    row = smp.split_overlap(split, owners).collect()[0]
    assert (row["owners"], row["train_only"], row["test_only"], row["in_both"], row["test_rows_of_shared"]) == (
        3, 1, 1, 1, 1)


def test_patient_split_keeps_patients_whole(spark, data_root):
    import math

    from layerlens.plans import training

    base = data_root + "/sf0.01"
    split = training.patient_level_split(spark, base).toPandas()
    assert len(split) == training.undersample_majority(spark, base).count()
    sides = split.groupby("patient")["split"].agg(["nunique", "first"])
    assert (sides["nunique"] == 1).all() and (sides["first"] == "test").sum() == math.ceil(0.2 * len(sides))
