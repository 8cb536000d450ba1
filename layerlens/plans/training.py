"""Training jobs: balanced pneumonia data, model comparison, fitting and scoring.

The binary recipe keeps every pneumonia image and three negatives per positive,
attaches usable image features, splits 80/20, compares three class-weighted models
by cross-validated F1 with oversampling inside the training folds only, then fits
the logistic model and reports on the held-out part. The multi-label recipe trains
one independent logistic output per vocabulary label on frozen image features.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerlens.functions.columns import contains_flag
from layerlens.operators import features as feat
from layerlens.operators import labels as lab
from layerlens.operators import metrics as met
from layerlens.operators import models as mdl
from layerlens.operators import sampling as smp
from layerlens.plans import lake as lake_sql
from layerlens.plans.lake import gold
from layerlens.presets import (
    BINARY_CUT, FEATURE_DIM, FOLDS, MULTILABEL_SAMPLE, NEGATIVES_PER_POSITIVE, POSITIVE_LABEL,
    POSITIVE_WEIGHT, SEED, TEST_FRACTION,
)
from layerlens.session import cut_lineage, run_dir
from layerlens.sources.lake import write_layer
from layerlens.sources.tables import read_table

LABEL = "pneumonia"
MODEL_NAMES = ("logistic_regression", "svm", "random_forest")
# Rows in a partition of stored training data, which is read in many passes.
STORED_ROWS = 20_000


def model_file_name(name: str) -> str:
    """Saved models are named by the model name in lower case with spaces as underscores."""
    return name.strip().lower().replace(" ", "_")


def flagged_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """What sampling needs of each gold row: its image, its findings and whether they name pneumonia."""
    return gold(spark, base_dir).select("image_id", "findings", contains_flag("findings", POSITIVE_LABEL).alias(LABEL))


# ---- sampling jobs --------------------------------------------------------------------


def undersample_majority(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Every pneumonia gold row plus exactly three negative rows per positive."""
    g = flagged_gold(spark, base_dir)
    return smp.undersample_majority(g, LABEL, NEGATIVES_PER_POSITIVE, seed).select("image_id", "findings", LABEL)


def _balanced(spark, base_dir, seed=SEED):
    """The balanced sample, materialized once: shuffles, splits and folds all read it."""
    g = flagged_gold(spark, base_dir)
    return cut_lineage(smp.undersample_majority(g, LABEL, NEGATIVES_PER_POSITIVE, seed), STORED_ROWS)


def sample_exact(spark: SparkSession, base_dir: str, n: int = MULTILABEL_SAMPLE, seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) gold rows drawn uniformly without replacement."""
    g = gold(spark, base_dir)
    return smp.sample_exact(g, n, seed).select(*g.columns)


def shuffle_rows(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """The balanced pneumonia sample in a random order with fresh 0-based positions."""
    return smp.shuffle_rows(_balanced(spark, base_dir, seed), seed).select("position", "image_id", "findings", LABEL)


def train_test_split(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """The balanced pneumonia sample split 80/20 into train and test, not stratified."""
    return smp.train_test_split(_balanced(spark, base_dir, seed), TEST_FRACTION, seed).select(
        "image_id", "findings", LABEL, "split")


def patient_level_split(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """The balanced pneumonia sample split by patient, so that no patient has images on both sides."""
    rows = _balanced(spark, base_dir, seed).withColumn("patient", F.substring_index("image_id", "_", 1))
    drawn = smp.train_test_split(rows.select("patient").distinct(), TEST_FRACTION, seed, "patients", unique_by=["patient"])
    return rows.join(drawn.select("patient", "split"), "patient").select("image_id", "patient", "findings", LABEL, "split")


def stratified_folds(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Five folds over the training rows, spread evenly within each class."""
    split = smp.train_test_split(_balanced(spark, base_dir, seed), TEST_FRACTION, seed)
    return smp.stratified_folds(split.where(F.col("split") == "train"), LABEL, FOLDS, seed).select(
        "image_id", LABEL, "fold")


# ---- features -------------------------------------------------------------------------


def align_features_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable image features paired with the image's pneumonia flag; rejects are written."""
    features = read_table(spark, base_dir, "image_features")
    paired, unpaired = feat.align_features_labels(features, gold(spark, base_dir), LABEL)
    out = run_dir(spark, "align_features_labels")
    unpaired.write.mode("overwrite").parquet(out + "/features_without_label")
    feat.unusable_features(features).write.mode("overwrite").parquet(out + "/unusable_features")
    return paired


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores of every feature dimension over the aligned rows."""
    features = read_table(spark, base_dir, "image_features")
    paired, _ = feat.align_features_labels(features, gold(spark, base_dir), LABEL)
    means, stds = feat.fit_standardizer(paired)
    return feat.apply_standardizer(paired, means, stds).select("image_id", "features", LABEL)


def smote_oversample(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Aligned rows plus synthetic pneumonia rows until the classes are equal."""
    features = read_table(spark, base_dir, "image_features")
    paired, _ = feat.align_features_labels(features, gold(spark, base_dir), LABEL)
    return feat.smote_oversample(paired, LABEL, seed=seed)


def prepare_binary(spark: SparkSession, base_dir: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Balance 1:3, keep sampled rows with usable features, split 80/20; write it.

    The sample is small beside the stored features, which are therefore read once and only for its images.
    """
    balanced = _balanced(spark, base_dir, seed)
    sampled = read_table(spark, base_dir, "image_features").join(balanced.select("image_id"), "image_id", "left_semi")
    attached = cut_lineage(balanced.join(feat.usable_features(sampled), "image_id", "left"), STORED_ROWS)
    dropped = attached.where(F.col("features").isNull()).select("image_id", "findings", LABEL)
    split = smp.train_test_split(attached.where(F.col("features").isNotNull()), TEST_FRACTION, seed, salt="feature_split")
    prepared = split.select("image_id", LABEL, "split", "features")
    out_dir = out_dir or run_dir(spark, "binary_dataset_prep")
    dropped.write.mode("overwrite").parquet(out_dir + "/sampled_without_features")
    return write_layer(prepared, out_dir + "/prepared")


def binary_dataset_prep(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prepared pneumonia set: balanced, with features, split into train and test."""
    return prepare_binary(spark, base_dir)


# ---- binary models --------------------------------------------------------------------


def _weighted(df: DataFrame) -> DataFrame:
    return df.withColumn("w", F.when(F.col(LABEL) == 1, F.lit(POSITIVE_WEIGHT)).otherwise(F.lit(1.0)))


def fit_weighted_logistic(train: DataFrame) -> mdl.LogisticModel:
    """C·Σ w·logloss + ½‖β‖² with C = 1 and positive weight 5 (intercept not penalized)."""
    return mdl.fit_logistic(_weighted(train), "features", LABEL, FEATURE_DIM, weight_col="w", data_weight=1.0, l2=1.0)


def weighted_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the weighted logistic model on standardized aligned features."""
    z = standardize_features(spark, base_dir)
    model = fit_weighted_logistic(z)
    rows = [("intercept", float(model.bias[0]))] + [(f"f{i}", float(v)) for i, v in enumerate(model.weights[0])]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _train_test(prepared: DataFrame):
    return prepared.where(F.col("split") == "train"), prepared.where(F.col("split") == "test")


def _standardized(train: DataFrame, *others: DataFrame):
    means, stds = feat.fit_standardizer(train)
    return (means, stds), [feat.apply_standardizer(d, means, stds) for d in (train,) + others]


def fit_model(name: str, train: DataFrame, seed: int = SEED):
    """Fit one of the three compared models on standardized rows."""
    if name == "logistic_regression":
        return fit_weighted_logistic(train)
    if name == "svm":
        var = train.select(F.explode("features").alias("v")).agg(F.var_pop("v")).collect()[0][0] or 1.0
        return mdl.fit_kernel_svm(_weighted(train), LABEL, "w", FEATURE_DIM, gamma=1.0 / (FEATURE_DIM * var), seed=seed)
    if name == "random_forest":
        return mdl.fit_forest(_weighted(train), LABEL, "w", seed=seed)
    raise ValueError(name)


def predict_model(name: str, model, df: DataFrame) -> DataFrame:
    if name == "logistic_regression":
        return mdl.predict_logistic(df, model)
    if name == "svm":
        return mdl.predict_kernel_svm(df, model)
    return mdl.predict_forest(df, model)


def _holdout(spark, base_dir, name, seed=SEED):
    prepared = prepare_binary(spark, base_dir, seed)
    train, test = _train_test(prepared)
    _, (ztrain, ztest) = _standardized(train, test)
    model = fit_model(name, ztrain, seed)
    return predict_model(name, model, ztest).select("image_id", LABEL, "probability")


def weighted_kernel_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out pneumonia probabilities of the weighted RBF classifier."""
    return _holdout(spark, base_dir, "svm")


def weighted_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out pneumonia probabilities of the weighted random forest."""
    return _holdout(spark, base_dir, "random_forest")


def predict_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out pneumonia probabilities of the weighted logistic model."""
    return _holdout(spark, base_dir, "logistic_regression")


def f1_positive(scored: DataFrame, cut: float = 0.5) -> float:
    row = scored.agg(
        F.count_if((F.col(LABEL) == 1) & (F.col("probability") > cut)).alias("tp"),
        F.count_if((F.col(LABEL) == 0) & (F.col("probability") > cut)).alias("fp"),
        F.count_if((F.col(LABEL) == 1) & (F.col("probability") <= cut)).alias("fn"),
    ).collect()[0]
    denom = 2 * row["tp"] + row["fp"] + row["fn"]
    return 2 * row["tp"] / denom if denom else 0.0


def cross_validate(train: DataFrame, seed: int = SEED, models=MODEL_NAMES, k: int = FOLDS) -> list[tuple[str, int, float]]:
    """F1 per (model, fold); each fold's training rows are oversampled, its held-out rows never."""
    folds = cut_lineage(smp.stratified_folds(train, LABEL, k, seed).select("image_id", LABEL, "features", "fold"), STORED_ROWS)

    def one_fold(f):
        fit_rows = folds.where(F.col("fold") != f).drop("fold")
        held = folds.where(F.col("fold") == f).drop("fold")
        resampled = cut_lineage(feat.smote_oversample(fit_rows, LABEL, seed=seed).select("image_id", LABEL, "features"), STORED_ROWS)
        _, (ztrain, zheld) = _standardized(resampled, held)
        return ztrain, zheld

    def one_fit(task):
        name, f, ztrain, zheld = task
        model = fit_model(name, ztrain, seed)
        return name, f, f1_positive(predict_model(name, model, zheld))

    # Folds and fits are independent Spark jobs; submitting them from a few threads
    # lets the scheduler overlap their small stages.
    with ThreadPoolExecutor(max_workers=4) as pool:
        prepared = list(pool.map(one_fold, range(k)))
        tasks = [(name, f, zt, zh) for f, (zt, zh) in enumerate(prepared) for name in models]
        results = list(pool.map(one_fit, tasks))
    return sorted(results, key=lambda r: (MODEL_NAMES.index(r[0]) if r[0] in MODEL_NAMES else 99, r[1]))


def cross_validate_resampled(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Five-fold cross-validated F1 of the three models on the prepared training part."""
    prepared = prepare_binary(spark, base_dir, seed)
    train, _ = _train_test(prepared)
    rows = cross_validate(train, seed)
    return spark.createDataFrame(rows, "model string, fold int, f1 double")


def fold_summary(cv: DataFrame) -> DataFrame:
    """Mean and population deviation of F1 per model."""
    return cv.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_folds"), F.avg("f1").alias("mean_f1"), F.stddev_pop("f1").alias("std_f1"))


def fold_score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated F1 per model summarized by mean and population deviation."""
    return fold_summary(cross_validate_resampled(spark, base_dir))


# ---- saved models -----------------------------------------------------------------------


def save_logistic(spark: SparkSession, path: str, model: mdl.LogisticModel, means, stds, labels=("pneumonia",)) -> None:
    """Write the coefficients and the scaling state as one small Parquet table."""
    rows = [(lab_, i, [float(v) for v in model.weights[i]], float(model.bias[i]), [float(m) for m in means],
             [float(s) for s in stds]) for i, lab_ in enumerate(labels)]
    spark.createDataFrame(rows, "label string, label_idx int, weights array<double>, bias double, "
                                "means array<double>, stds array<double>").write.mode("overwrite").parquet(path)


def load_logistic(spark: SparkSession, path: str):
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["label_idx"])
    import numpy as np

    model = mdl.LogisticModel(np.asarray([r["weights"] for r in rows]), np.asarray([r["bias"] for r in rows]))
    return model, list(rows[0]["means"]), list(rows[0]["stds"])


def save_model(spark: SparkSession, name: str, path: str, model, means: list[float], stds: list[float]) -> None:
    """Write a fitted model with the scaling state that raw features need."""
    if name == "logistic_regression":
        return save_logistic(spark, path, model, means, stds)
    spark.createDataFrame([(means, stds)], "means array<double>, stds array<double>").write.mode("overwrite").parquet(path + "/scaler")
    if name == "svm":
        mdl.save_kernel_svm(spark, path + "/model", model)
    else:
        model.write().overwrite().save(path + "/model")


def load_model(spark: SparkSession, name: str, path: str):
    """(model, means, stds) of a model that ``save_model`` wrote."""
    if name == "logistic_regression":
        return load_logistic(spark, path)
    scaler = spark.read.parquet(path + "/scaler").first()
    model = mdl.load_kernel_svm(spark, path + "/model") if name == "svm" else RandomForestClassificationModel.load(path + "/model")
    return model, list(scaler["means"]), list(scaler["stds"])


def score_saved_model(name: str, path: str, rows: DataFrame) -> DataFrame:
    """Pneumonia probabilities of raw feature rows by a saved model."""
    model, means, stds = load_model(rows.sparkSession, name, path)
    return predict_model(name, model, feat.apply_standardizer(rows, means, stds)).select("image_id", LABEL, "probability")


def pneumonia_model_comparison(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Fit and save the three pneumonia models, then compare the reloaded ones on the held-out rows at the 0.2 cut."""
    out = run_dir(spark, "pneumonia_model_comparison")
    train, test = _train_test(prepare_binary(spark, base_dir, seed, out_dir=out))
    (means, stds), (ztrain,) = _standardized(train)
    scored = None
    for name in MODEL_NAMES:
        path = f"{out}/models/{name}"
        save_model(spark, name, path, fit_model(name, ztrain, seed), means, stds)
        scores = score_saved_model(name, path, test).select(F.lit(name).alias("model"), "image_id", LABEL, "probability")
        scored = scores if scored is None else scored.unionByName(scores)
    return met.compare_models(write_layer(scored, out + "/holdout_scores"), LABEL, BINARY_CUT)


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the logistic model with its scaler, save, reload and score the test part twice."""
    out = run_dir(spark, "model_roundtrip")
    prepared = prepare_binary(spark, base_dir, out_dir=out)
    train, test = _train_test(prepared)
    (means, stds), (ztrain,) = _standardized(train)
    model = fit_weighted_logistic(ztrain)
    path = f"{out}/models/{model_file_name('Logistic Regression')}"
    save_logistic(spark, path, model, means, stds)
    loaded, lmeans, lstds = load_logistic(spark, path)
    saved = mdl.predict_logistic(feat.apply_standardizer(test, means, stds, out="z_saved"), model, col="z_saved",
                                 out="score_saved")
    reloaded = mdl.predict_logistic(feat.apply_standardizer(saved, lmeans, lstds, out="z_loaded"), loaded,
                                    col="z_loaded", out="score_loaded")
    return reloaded.select("image_id", "score_saved", "score_loaded")


def pneumonia_model_training(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """The whole binary job; returns the hold-out report at the 0.2 cut."""
    out = run_dir(spark, "pneumonia_model_training")
    prepared = prepare_binary(spark, base_dir, seed, out_dir=out)
    train, test = _train_test(prepared)
    cv = spark.createDataFrame(cross_validate(train, seed), "model string, fold int, f1 double")
    cv.write.mode("overwrite").parquet(out + "/cross_validation")
    resampled = cut_lineage(feat.smote_oversample(train, LABEL, seed=seed).select("image_id", LABEL, "features"), STORED_ROWS)
    (means, stds), (ztrain, ztest) = _standardized(resampled, test)
    model = fit_weighted_logistic(ztrain)
    save_logistic(spark, f"{out}/models/{model_file_name('Logistic Regression')}", model, means, stds)
    scored = mdl.predict_logistic(ztest, model).select("image_id", LABEL, "probability")
    scored = write_layer(scored, out + "/holdout_scores")
    cells = scored.select(F.lit("holdout").alias("run_id"), "image_id", F.lit(POSITIVE_LABEL).alias("label"),
                          F.col("probability").alias("score"), F.col(LABEL).alias("truth"))
    return met.classification_report(cells, POSITIVE_LABEL, BINARY_CUT).drop("run_id")


# ---- multi-label head ---------------------------------------------------------------------


def image_targets(g: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per image: a 0/1 target in vocabulary order, 1 when any of its gold rows has the label.

    Distinct label lists are collected per image (identical lists collapse in the
    partial aggregate, so a heavily copied image stays small), then compared once
    with the vocabulary.
    """
    per_image = lab.label_lists(g).groupBy("image_id").agg(
        F.array_distinct(F.flatten(F.collect_set("labels"))).alias("labels"))
    return lab.with_targets(per_image, vocab).select("image_id", "target")


def train_head(spark: SparkSession, g: DataFrame, vocab: DataFrame, usable: DataFrame, n: int = MULTILABEL_SAMPLE,
               seed: int = SEED, l2: float = 1e-4, targets: DataFrame | None = None):
    """Sample images with targets, fit one logistic output per label.

    Returns (model, labels, positives per label, training sample). ``targets`` may be
    passed when the caller has already built them.
    """
    if targets is None:
        targets = image_targets(g, vocab)
    rows = usable.join(targets, "image_id")
    sample = cut_lineage(smp.sample_exact(rows, n, seed, unique_by=["image_id"]).select("image_id", "features", "target"))
    labels = [r["label"] for r in vocab.orderBy("label_id").collect()]
    m = sample.count()
    pos = sample.select(F.posexplode("target").alias("i", "t")).groupBy("i").agg(F.sum("t").alias("p")).collect()
    positives = {r["i"]: int(r["p"]) for r in pos}
    # Start each bias at the label's smoothed log-odds.
    rate = [(positives.get(i, 0) + 0.5) / (m + 1.0) for i in range(len(labels))]
    model = mdl.fit_label_blocks(sample, "features", "target", FEATURE_DIM, len(labels), [math.log(r / (1 - r)) for r in rate],
                                 data_weight=1.0 / max(m, 1), l2=l2, tol=1e-7)
    return model, labels, positives, sample


def head_table(spark: SparkSession, model, labels, positives) -> DataFrame:
    rows = [(i, lab_, [float(v) for v in model.weights[i]], float(model.bias[i]), positives.get(i, 0))
            for i, lab_ in enumerate(labels)]
    return spark.createDataFrame(rows, "label_id int, label string, weights array<double>, bias double, positives bigint")


def train_multilabel_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vocabulary label: weights over the 64 features, bias and training positives."""
    out = run_dir(spark, "train_multilabel_head")
    g = gold(spark, base_dir)
    vocab = write_layer(lab.label_vocabulary(g), out + "/vocabulary")
    usable = feat.usable_features(read_table(spark, base_dir, "image_features"))
    model, labels, positives, _ = train_head(spark, g, vocab, usable)
    return write_layer(head_table(spark, model, labels, positives), out + "/head")


def load_head(head: DataFrame):
    import numpy as np

    rows = sorted(head.collect(), key=lambda r: r["label_id"])
    model = mdl.LogisticModel(np.asarray([r["weights"] for r in rows]), np.asarray([r["bias"] for r in rows]))
    return model, [r["label"] for r in rows]


def score_multilabel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probabilities of every usable image for every label of the trained head."""
    head = train_multilabel_head(spark, base_dir)
    model, labels = load_head(head)
    usable = feat.usable_features(read_table(spark, base_dir, "image_features"))
    return mdl.score_labels(usable, model, labels)


def with_truth(scores: DataFrame, targets: DataFrame, labels: list[str]) -> DataFrame:
    """``scores`` (image_id, label and more) with the ``truth`` from the image's target, whose values follow ``labels``.

    Rows meet by image. A few labels would leave most rows to a few tasks.
    """
    at = F.array_position(F.lit(labels).cast("array<string>"), F.col("label")).cast("int")
    return scores.join(targets, "image_id").select(*scores.columns, F.element_at("target", at).alias("truth"))


def multilabel_training_job(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Vocabulary, 80/20 image split, head training, held-out scoring and per-label AUC."""
    out = run_dir(spark, "multilabel_training_job")
    g = gold(spark, base_dir)
    vocab = write_layer(lab.label_vocabulary(g), out + "/vocabulary")
    usable = feat.usable_features(read_table(spark, base_dir, "image_features"))
    with_gold = usable.join(g.select("image_id").distinct(), "image_id")
    split = smp.train_test_split(with_gold, TEST_FRACTION, seed, salt="head_split", unique_by=["image_id"])
    split = write_layer(split.select("image_id", "features", "split"), out + "/split")
    train = split.where(F.col("split") == "train").drop("split")
    held = split.where(F.col("split") == "test").drop("split")
    targets = cut_lineage(image_targets(g, vocab))
    model, labels, positives, _ = train_head(spark, g, vocab, train, seed=seed, targets=targets)
    write_layer(head_table(spark, model, labels, positives), out + "/head")
    scores = write_layer(mdl.score_labels(held, model, labels), out + "/heldout_scores")
    cells = with_truth(scores, targets, labels).select(F.lit("heldout").alias("run_id"), "image_id", "label", "score", "truth")
    auc = met.roc_auc(cells, None, ("label",), require_negatives=False)
    return auc.select("label", "positives", "negatives", "auc")



# ---- reference SQL (DuckDB, over the input tables as views) ----------------------------
# States the expected results of align_features_labels and standardize_features; tests
# compare the jobs with them.

ALIGNED_FEATURES_SQL = f"""
WITH u AS (
  SELECT image_id, any_value(features) AS features FROM image_features
  WHERE extractor = 'frozen_cnn_a' AND features IS NOT NULL AND len(features) = 64
        AND NOT list_bool_or(list_transform(features, lambda v: isnan(v) OR isinf(v)))
  GROUP BY image_id),
g AS (
  SELECT image_id, max(CAST(coalesce(contains(findings, 'Pneumonia'), false) AS INTEGER)) AS pneumonia
  FROM ({lake_sql.GOLD_ROWS_SQL}) GROUP BY image_id)
SELECT u.image_id, u.features, g.pneumonia FROM u JOIN g ON u.image_id = g.image_id
"""


def split_patient_overlap(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Leakage audit of the balanced pneumonia split: patients with images in both parts.

    The split is by row, and image ids belong to patients, so one patient's images can
    fall on both sides; this counts such patients and their test rows (patient ids from
    the raw export).
    """
    split = smp.train_test_split(_balanced(spark, base_dir, seed), TEST_FRACTION, seed).select("image_id", "split")
    owners = read_table(spark, base_dir, "xray_entries").select("image_id", "patient_id")
    return smp.split_overlap(split, owners, "patient_id").select(
        F.col("owners").alias("patients"), "train_only", "test_only", "in_both", "test_rows_of_shared")

STANDARDIZED_FEATURES_SQL = f"""
WITH a AS ({ALIGNED_FEATURES_SQL}),
e AS (SELECT image_id, pneumonia, CAST(unnest(features) AS DOUBLE) AS x, generate_subscripts(features, 1) AS d FROM a),
s AS (SELECT d, avg(x) AS m, stddev_pop(x) AS sd FROM e GROUP BY d)
SELECT image_id, list(CASE WHEN sd > 0 THEN (x - m) / sd ELSE 0.0 END ORDER BY e.d) AS features, any_value(pneumonia) AS pneumonia
FROM e JOIN s ON e.d = s.d GROUP BY image_id
"""
