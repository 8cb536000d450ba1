"""Feature scaling, SMOTE and model fitting on seeded made-up features."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from layerlens.operators import features as feat
from layerlens.plans import training
from layerlens.plans.training import MODEL_NAMES


def clusters(spark, n=400, d=6, seed=1, shift=1.5):
    rng = np.random.default_rng(seed)
    y = (rng.random(n) < 0.25).astype(int)
    x = rng.normal(size=(n, d)) + shift * y[:, None]
    x[:, -1] = 3.0  # a constant dimension
    rows = [(f"r{i:04d}", [float(v) for v in x[i]], int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "image_id string, features array<double>, pneumonia int"), x, y


def auc(scores, y):
    pos, neg = scores[y == 1], scores[y == 0]
    return ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))


def test_standardizer_matches_numpy(spark):
    df, x, _ = clusters(spark)
    means, stds = feat.fit_standardizer(df, dim=6)
    assert means == pytest.approx(list(x.mean(0)))
    assert stds == pytest.approx(list(x.std(0)), abs=1e-12)
    z = np.array([r["features"] for r in feat.apply_standardizer(df, means, stds).orderBy("image_id").collect()])
    assert np.allclose(z[:, :-1], ((x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1))[:, :-1])
    assert np.all(z[:, -1] == 0.0)


def test_smote_parents_are_true_neighbours(spark):
    df, x, y = clusters(spark, n=300, d=4)
    out = feat.smote_oversample(df, "pneumonia", k=5, seed=42)
    rows = out.collect()
    counts = {}
    for r in rows:
        counts[r["pneumonia"]] = counts.get(r["pneumonia"], 0) + 1
    assert counts[0] == counts[1]
    ids = [f"r{i:04d}" for i in range(300)]
    vec = {ids[i]: x[i] for i in range(300)}
    minority = [ids[i] for i in range(300) if y[i] == 1]
    synth = [r for r in rows if r["synthetic"]]
    assert len(synth) == int((y == 0).sum() - (y == 1).sum())
    for r in synth:
        assert r["image_id"] is None
        a, b = r["parent_a"], r["parent_b"]
        others = sorted((float(np.sqrt(((vec[o] - vec[a]) ** 2).sum())), o) for o in minority if o != a)
        assert b in [o for _, o in others[:5]]
        diff = vec[b] - vec[a]
        u = np.dot(np.asarray(r["features"]) - vec[a], diff) / np.dot(diff, diff)
        assert 0 <= u < 1
        assert np.allclose(r["features"], vec[a] + u * diff)
    originals = [r for r in rows if not r["synthetic"]]
    assert len(originals) == 300 and all(r["parent_a"] is None for r in originals)


def test_smote_neighbours_across_blocks(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(60, 3))
    df = spark.createDataFrame([(f"p{i:02d}", [float(v) for v in x[i]]) for i in range(60)],
                               "id string, features array<double>")
    got = feat.nearest_neighbours(df, 4, block_rows=16).collect()
    for i in range(60):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        d[i] = np.inf
        want = [f"p{j:02d}" for j in sorted(range(60), key=lambda j: (d[j], j))[:4]]
        mine = [r["rid"] for r in sorted((r for r in got if r["qid"] == f"p{i:02d}"), key=lambda r: r["nb"])]
        assert mine == want


def plain_neighbours(x, ids, owners, k):
    for i, name in enumerate(ids):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        others = sorted((d[j], ids[j]) for j in range(len(ids)) if owners[j] != owners[i])
        yield from ((name, nb, rid, pytest.approx(dist, abs=1e-9)) for nb, (dist, rid) in enumerate(others[:k]))


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_reloaded_models_give_the_same_scores(spark, scratch, monkeypatch, name):
    monkeypatch.setattr(training, "FEATURE_DIM", 6)
    df, _, _ = clusters(spark)
    means, stds = feat.fit_standardizer(df, dim=6)
    z = feat.apply_standardizer(df, means, stds)
    model = training.fit_model(name, z)
    training.save_model(spark, name, scratch + "/model", model, means, stds)
    fitted = {r["image_id"]: r["probability"] for r in training.predict_model(name, model, z).collect()}
    loaded = {r["image_id"]: r["probability"] for r in training.score_saved_model(name, scratch + "/model", df).collect()}
    assert fitted == loaded and len(fitted) == 400


def test_scores_meet_the_truth_of_their_image_and_label(spark):
    scores = spark.createDataFrame([("a", "Mass", 0.9), ("a", "Edema", 0.2), ("b", "Edema", 0.7)], "image_id string, label string, score double")
    targets = spark.createDataFrame([("a", [0, 1]), ("b", [1, 0]), ("c", [1, 1])], "image_id string, target array<int>")
    made = training.with_truth(scores, targets, ["Edema", "Mass"])
    assert sorted(map(tuple, made.collect())) == [("a", "Edema", 0.2, 0), ("a", "Mass", 0.9, 1), ("b", "Edema", 0.7, 1)]
    assert training.with_truth(scores.limit(0), targets, []).count() == 0


def test_stored_rows_leave_nearly_empty_partitions(spark):
    from layerlens.session import cut_lineage

    rows = spark.range(1000).repartition(64)
    cores = spark.sparkContext.defaultParallelism
    few, more = cut_lineage(rows, 500), cut_lineage(rows, 50)
    assert few.rdd.getNumPartitions() == cores and more.rdd.getNumPartitions() == max(cores, 20)
    assert sorted(r["id"] for r in more.collect()) == list(range(1000))


def test_prepared_set_reads_stored_features_once(spark, monkeypatch, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    features = [(f"i{i}", "frozen_cnn_a", [float(i)] * (64 if i % 10 else 3)) for i in range(200)]
    stored = spark.createDataFrame(features, "image_id string, extractor string, features array<float>")
    sample = spark.createDataFrame([(f"i{i}", "", i % 4 // 3, str(i)) for i in range(100)], "image_id string, findings string, pneumonia int, row_uid string")
    monkeypatch.setattr(training, "_balanced", lambda *_: sample)
    monkeypatch.setattr(training, "read_table", lambda *_: stored.mapInPandas(counted, stored.schema))
    prepared = training.prepare_binary(spark, "", out_dir=scratch).collect()
    assert read.value == 200
    assert len(prepared) == 90 and sum(r["split"] == "test" for r in prepared) == 18
    assert all(r["features"] == [float(r["image_id"][1:])] * 64 for r in prepared)
    assert sorted(r["image_id"] for r in spark.read.parquet(scratch + "/sampled_without_features").collect()) == sorted(f"i{i}" for i in range(0, 100, 10))
