"""Jobs that run several steps end to end, on a small collection."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from layerlens.plans import analysis, training


@pytest.fixture()
def base(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def section(report, name):
    return {r["key"]: r["value"] for r in report if r["section"] == name}


def test_the_report_agrees_with_its_single_jobs(spark, base):
    report = analysis.exploration_report(spark, base).collect()
    assert section(report, "label_frequency") == {r["label"]: r["n"] for r in analysis.label_frequency(spark, base).collect()}
    assert section(report, "age_box") == pytest.approx({
        f"{r['gender']}/{c}": r[c] for r in analysis.group_box_stats(spark, base).collect()
        for c in ("min", "whisker_low", "q1", "median", "q3", "whisker_high", "max")})
    top = {f"{r['label']}/{c}": r[c] for r in analysis.top_label_share(spark, base).collect() for c in ("n", "share")}
    assert section(report, "top_findings") == pytest.approx(top)
    assert section(report, "numeric_summary_below_100")["age/max"] < 100
    assert len(section(report, "age_density")) == 200


def test_dashboard_charts_count_the_same_rows(spark, base):
    charts = analysis.dashboard_tables(spark, base).groupBy("chart").agg(F.sum("value").alias("n")).collect()
    n = {r["chart"]: r["n"] for r in charts}
    assert n["age_histogram"] > 0 and n["top_finding_shares"] == pytest.approx(1.0)
    assert n["age_bands"] <= n["age_histogram"] and n["view_positions"] <= n["age_histogram"]


def test_models_are_compared_on_the_same_rows(spark, base):
    rows = training.pneumonia_model_comparison(spark, base).collect()
    assert {r["model"] for r in rows} == set(training.MODEL_NAMES)
    assert len({(r["test_rows"], r["positives"]) for r in rows}) == 1
    assert all(0 <= r[c] <= 1 for r in rows for c in ("precision", "recall", "f1", "auc"))


def test_the_prepared_set_keeps_its_parts_apart(spark, base):
    prepared = training.binary_dataset_prep(spark, base)
    parts = {r["split"]: r["count"] for r in prepared.groupBy("split").count().collect()}
    assert parts["test"] == pytest.approx(0.2 * sum(parts.values()), abs=1)
    assert prepared.where("size(features) <> 64 OR pneumonia NOT IN (0, 1)").count() == 0


def test_cross_validation_never_resamples_held_out_rows(spark, base, monkeypatch):
    held, fitted = [], []
    monkeypatch.setattr(training, "fit_model", lambda name, train, seed=42: fitted.append({r[0] for r in train.select("image_id").collect()}))
    monkeypatch.setattr(training, "predict_model", lambda name, model, rows: held.append(rows) or rows.withColumn("probability", F.lit(0.0)))
    train = training.binary_dataset_prep(spark, base).where("split = 'train'").dropDuplicates(["image_id"])
    scores = training.cross_validate(train, models=("svm",), k=3)
    tested = [{r[0] for r in rows.select("image_id").collect()} for rows in held]
    assert len(scores) == 3 and sum(map(len, tested)) == train.count() == len(set.union(*tested))
    assert all(any(not (ids & fit) for fit in fitted) for ids in tested)
