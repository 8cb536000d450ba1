"""Evaluation of stored scores against the truth in the raw export.

A cell is one (run, image, label) score. Truth comes from the image's findings
lists: a label is true when it is an exact token of some findings list of the
image. All metrics are aggregations over cells; curves use distributed running
sums over distinct scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerlens.functions.columns import split_labels, strict_threshold
from layerlens.operators.ranking import running_sums
from layerlens.presets import BINARY_CUT, MULTILABEL_CUT, POSITIVE_LABEL
from layerlens.session import cut_lineage


def image_tokens(entries: DataFrame) -> DataFrame:
    """Per image with a non-NULL findings list: the set of its exact tokens.

    Distinct findings texts are collected per image first (copies collapse in the
    partial aggregate), so a heavily copied image stays one small set.
    """
    per_image = entries.where(F.col("findings").isNotNull()).groupBy("image_id").agg(
        F.collect_set("findings").alias("texts")
    )
    return per_image.select(
        "image_id", F.array_distinct(F.flatten(F.transform("texts", lambda t: split_labels(t)))).alias("tokens")
    )


def distinct_cells(scores: DataFrame) -> DataFrame:
    """Distinct (run, image, label) scores with a non-NULL score."""
    return scores.where(F.col("score").isNotNull()).select("run_id", "image_id", "label", "score").distinct()


def scored_cells(scores: DataFrame, entries: DataFrame) -> DataFrame:
    """Cells with their 0/1 truth; images without a findings list are left out."""
    cells = distinct_cells(scores)
    return cells.join(image_tokens(entries), "image_id").select(
        "run_id", "image_id", "label", "score",
        F.array_contains("tokens", F.col("label")).cast("int").alias("truth"),
    )


def threshold_scores(scores: DataFrame, cut: float = MULTILABEL_CUT) -> DataFrame:
    """0/1 prediction per distinct (run, image, label) with a strict cut; NULL stays NULL."""
    return scores.select("run_id", "image_id", "label", "score").distinct().withColumn(
        "pred", strict_threshold("score", cut)
    )


def top_class(scores: DataFrame) -> DataFrame:
    """The highest-scoring label per (run, image); ties go to the smaller label."""
    best = F.min(F.when(F.col("score").isNotNull(), F.struct((-F.col("score")).alias("k"), F.col("label").alias("l"))))
    return scores.groupBy("run_id", "image_id").agg(best.alias("b")).select(
        "run_id", "image_id", F.col("b.l").alias("top_label"), (-F.col("b.k")).alias("top_score")
    )


def decode_predictions(cells: DataFrame, cut: float = MULTILABEL_CUT) -> DataFrame:
    """True and predicted label names of each (run, image), joined by ', ' in code-point order."""
    def names(cond):
        return F.array_join(F.array_sort(F.collect_list(F.when(cond, F.col("label")))), ", ")

    return cells.groupBy("run_id", "image_id").agg(
        names(F.col("truth") == 1).alias("true_labels"),
        names(F.col("score") > F.lit(float(cut))).alias("predicted_labels"),
    )


def _counts(cells: DataFrame, group: list[str], cut: float) -> DataFrame:
    pred = F.col("score") > F.lit(float(cut))
    t = F.col("truth") == 1
    return cells.groupBy(*group).agg(
        F.count_if(t & pred).alias("tp"),
        F.count_if(~t & pred).alias("fp"),
        F.count_if(t & ~pred).alias("fn"),
        F.count_if(~t & ~pred).alias("tn"),
    )


def micro_confusion(cells: DataFrame, cut: float = MULTILABEL_CUT) -> DataFrame:
    """One 2×2 matrix per run over all cells."""
    return _counts(cells, ["run_id"], cut)


def confusion_matrix(cells: DataFrame, label: str = POSITIVE_LABEL, cut: float = BINARY_CUT) -> DataFrame:
    """Count per (run, actual, predicted) for one label's cells, zero cells included."""
    c = _counts(cells.where(F.col("label") == label), ["run_id"], cut)
    grid = F.array(
        *[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(k).alias("n"))
          for a, p, k in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))]
    )
    return c.select("run_id", F.inline(grid))


def _div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(tp, fp, fn):
    return _div(2 * tp, 2 * tp + fp + fn)


def classification_report(cells: DataFrame, label: str = POSITIVE_LABEL, cut: float = BINARY_CUT,
                          group: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted means."""
    c = _counts(cells.where(F.col("label") == label), list(group), cut)
    return report_from_counts(c, list(group))


def report_from_counts(c: DataFrame, group: list[str]) -> DataFrame:
    tp, fp, fn, tn = (F.col(k) for k in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    p1, r1, f1_1, s1 = _div(tp, tp + fp), _div(tp, tp + fn), _f1(tp, fp, fn), tp + fn
    p0, r0, f1_0, s0 = _div(tn, tn + fn), _div(tn, tn + fp), _f1(tn, fn, fp), tn + fp

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("bigint").alias("support"))

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), _div(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", _div(p0 * s0 + p1 * s1, total), _div(r0 * s0 + r1 * s1, total),
            _div(f1_0 * s0 + f1_1 * s1, total), total),
    )
    return c.select(*group, F.inline(rows))


def multilabel_report(cells: DataFrame, cut: float = MULTILABEL_CUT) -> DataFrame:
    """Per-label precision, recall, F1 and support with micro, macro, weighted and sample means."""
    per_label = _counts(cells, ["run_id", "label"], cut)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    labels = per_label.select(
        "run_id", F.col("label").alias("row_name"), _div(tp, tp + fp).alias("precision"),
        _div(tp, tp + fn).alias("recall"), _f1(tp, fp, fn).alias("f1"), (tp + fn).alias("support"),
    )
    sums = per_label.groupBy("run_id").agg(*[F.sum(k).alias(k) for k in ("tp", "fp", "fn")])
    micro = sums.select(
        "run_id", F.lit("micro avg").alias("row_name"), _div(tp, tp + fp).alias("precision"),
        _div(tp, tp + fn).alias("recall"), _f1(tp, fp, fn).alias("f1"), (tp + fn).alias("support"),
    )
    s = F.col("support")
    means = labels.groupBy("run_id").agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        _div(F.sum(F.col("precision") * s), F.sum(s)).alias("wp"),
        _div(F.sum(F.col("recall") * s), F.sum(s)).alias("wr"),
        _div(F.sum(F.col("f1") * s), F.sum(s)).alias("wf"),
        F.sum(s).alias("support"),
    )
    macro = means.select("run_id", F.lit("macro avg").alias("row_name"), F.col("mp").alias("precision"),
                         F.col("mr").alias("recall"), F.col("mf").alias("f1"), "support")
    weighted = means.select("run_id", F.lit("weighted avg").alias("row_name"), F.col("wp").alias("precision"),
                            F.col("wr").alias("recall"), F.col("wf").alias("f1"), "support")
    # Rows without a run have no sample means. They are left out by a count, as a filter on the run would move to the scans,
    # and the cells would be built a second time for it.
    per_image = _counts(cells, ["run_id", "image_id"], cut)
    samples = per_image.groupBy("run_id").agg(
        F.avg(_div(tp, tp + fp)).alias("precision"), F.avg(_div(tp, tp + fn)).alias("recall"), F.avg(_f1(tp, fp, fn)).alias("f1"),
        F.sum(tp + fn).alias("support"), F.count("run_id").alias("with_run"),
    ).where("with_run > 0").select("run_id", F.lit("samples avg").alias("row_name"), "precision", "recall", "f1", "support")
    out = labels
    for part in (micro, macro, weighted, samples):
        out = out.unionByName(part)
    return out.withColumn("support", F.col("support").cast("bigint"))


def _score_groups(cells: DataFrame, group: list[str]) -> DataFrame:
    """Positives and negatives per distinct score, with running totals from the top.

    The counts are stored: ranges, totals and sums read them, and the cells only once.
    """
    per_score = cut_lineage(cells.groupBy(*group, "score").agg(
        F.count_if(F.col("truth") == 1).alias("pos"), F.count_if(F.col("truth") == 0).alias("neg"),
        F.lit(1).alias("one"),
    ))
    return running_sums(per_score, group, "score", ["pos", "neg", "one"], descending=True)


def roc_curve(cells: DataFrame, label: str = POSITIVE_LABEL, group: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """ROC points per group: (0, 0) then one point per distinct score, descending."""
    g = list(group)
    sel = cells.where(F.col("label") == label) if label is not None else cells
    curve = _score_groups(sel, g)
    totals = curve.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).where(
        (F.col("P") > 0) & (F.col("N") > 0))
    pts = curve.join(totals, g).select(
        *g, F.col("cum_one").cast("int").alias("point"), F.col("score").alias("threshold"),
        (F.col("cum_neg") / F.col("N")).alias("fpr"), (F.col("cum_pos") / F.col("P")).alias("tpr"),
    )
    origin = totals.select(*g, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def roc_auc(cells: DataFrame, label: str | None = POSITIVE_LABEL, group: tuple[str, ...] = ("run_id",),
            require_negatives: bool = True) -> DataFrame:
    """Area under the ROC curve per group: P(positive scores higher) + ½ P(tie).

    Each distinct score contributes neg(s) · (positives above s + ½ pos(s)); the
    positives above come from the running sums, so no pairs are formed.
    """
    g = list(group)
    sel = cells.where(F.col("label") == label) if label is not None else cells
    curve = _score_groups(sel, g)
    above = F.col("cum_pos") - F.col("pos")
    agg = curve.groupBy(*g).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (above + F.col("pos") / 2.0)).alias("area"),
    ).where(F.col("positives") > 0)
    if require_negatives:
        agg = agg.where(F.col("negatives") > 0)
    auc = F.when(F.col("negatives") > 0, F.col("area") / (F.col("positives") * F.col("negatives")))
    return agg.select(*g, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), auc.alias("auc"))


def compare_models(scored: DataFrame, label: str, cut: float = BINARY_CUT) -> DataFrame:
    """Precision, recall and F1 of the positive class at a strict cut, and the ROC area, per model.

    ``scored`` has model, probability and the 0/1 column ``label``. The area is NULL if a class is missing.
    """
    cells = scored.select("model", F.col("probability").alias("score"), F.col(label).alias("truth"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    at_cut = _counts(cells, ["model"], cut).select(
        "model", (tp + fp + fn + F.col("tn")).alias("test_rows"), (tp + fn).alias("positives"), _div(tp, tp + fp).alias("precision"),
        _div(tp, tp + fn).alias("recall"), _f1(tp, fp, fn).alias("f1"))
    return at_cut.join(roc_auc(cells, None, ("model",)).select("model", "auc"), "model", "left")


def best_cuts(cells: DataFrame, group: tuple[str, ...] = ("run_id", "label")) -> DataFrame:
    """The cut with the best F1 per group that has a positive cell; of equal ones the largest.

    A cell is predicted positive if its score lies above the cut. Cuts tried are 0 and every distinct score.
    """
    g = list(group)
    curve = _score_groups(cells, g)
    totals = curve.groupBy(*g).agg(
        F.sum("pos").alias("positives"), F.sum(F.when(F.col("score") > 0, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("score") > 0, F.col("neg")).otherwise(0)).alias("fp")).where(F.col("positives") > 0)
    at_scores = curve.select(*g, F.col("score").alias("cut"), (F.col("cum_pos") - F.col("pos")).alias("tp"),
                             (F.col("cum_neg") - F.col("neg")).alias("fp"))
    tried = at_scores.unionByName(totals.select(*g, F.lit(0.0).alias("cut"), "tp", "fp")).join(totals.select(*g, "positives"), g)
    tp, fp, positives = F.col("tp"), F.col("fp"), F.col("positives")
    best = F.max(F.struct(_f1(tp, fp, positives - tp).alias("f1"), "cut", _div(tp, tp + fp).alias("precision"),
                          _div(tp, positives).alias("recall"))).alias("best")
    return tried.groupBy(*g, "positives").agg(best).select(*g, "positives", "best.cut", "best.precision", "best.recall", "best.f1")


def per_label_roc_auc(cells: DataFrame) -> DataFrame:
    """AUC per (run, label) with at least one positive; NULL when there is no negative."""
    return roc_auc(cells, None, ("run_id", "label"), require_negatives=False)


def binary_cross_entropy(cells: DataFrame) -> DataFrame:
    """Mean cross-entropy per run over cells, each log floored at -100."""
    p, y = F.col("score"), F.col("truth")
    log_p = F.when(p > 0, F.greatest(F.log(p), F.lit(-100.0))).otherwise(F.lit(-100.0))
    log_q = F.when(p < 1, F.greatest(F.log(1 - p), F.lit(-100.0))).otherwise(F.lit(-100.0))
    loss = -(y * log_p + (1 - y) * log_q)
    return cells.groupBy("run_id").agg(F.count(F.lit(1)).alias("cells"), F.avg(loss).alias("loss"))


def suspect_labels(cells: DataFrame, cut: float = MULTILABEL_CUT) -> DataFrame:
    """Images and labels whose recorded truth every run with a score for them contradicts.

    ``kind`` is 'missing' if the runs see a finding that the record lacks, else 'doubtful'. ``doubt`` is the mean distance of the scores from the truth.
    """
    contradicts = (F.col("score") > cut) != (F.col("truth") == 1)
    return cells.groupBy("image_id", "label", "truth").agg(
        F.every(contradicts).alias("all"), F.count("*").alias("runs"), F.avg(F.abs(F.col("truth") - F.col("score"))).alias("doubt"),
    ).where("all").select("image_id", "label", F.when(F.col("truth") == 0, "missing").otherwise("doubtful").alias("kind"), "runs", "doubt")


def subgroup_error_rates(cells: DataFrame, groups: DataFrame, cut: float = MULTILABEL_CUT) -> DataFrame:
    """Missed findings and false alarms of each run and label in groups of images, and how far a group's miss rate is from that of all.

    ``groups`` has image_id, dimension and group_value; an image may be in any number of groups, and repeated rows count once.
    Cells are counted by their image's set of groups first, so that counts are repeated for each group of a set instead of cells.
    """
    positive, said = F.col("truth") == 1, F.col("score") > cut
    counts = {"positives": positive, "negatives": ~positive, "missed": positive & ~said, "false_alarms": ~positive & said}
    rate = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    sets = groups.groupBy("image_id").agg(F.collect_set(F.struct("dimension", "group_value")).alias("groups"))
    by_set = cells.where("run_id IS NOT NULL AND label IS NOT NULL").join(sets, "image_id", "left").groupBy("run_id", "label", "groups").agg(
        *[F.count_if(counted).alias(name) for name, counted in counts.items()])
    of_all = Window.partitionBy("run_id", "label")
    overall = F.try_divide(F.sum("missed").over(of_all).cast("double"), F.sum("positives").over(of_all))
    return by_set.withColumn("overall", overall).select("*", F.inline("groups")).groupBy("run_id", "label", "dimension", "group_value", "overall").agg(
        *[F.sum(name).alias(name) for name in counts]).select(
        "run_id", "label", "dimension", "group_value", *counts, rate("missed", "positives").alias("miss_rate"),
        rate("false_alarms", "negatives").alias("false_alarm_rate"), (rate("missed", "positives") - F.col("overall")).alias("miss_gap"))


def compare_runs(cells: DataFrame) -> DataFrame:
    """Difference of the ROC areas of every two runs on the images that both scored, per label, with its standard error (DeLong's test).

    An image's placement in a run is the share of the other class that it is ranked rightly against, ties counting half. Placements follow from
    running sums over distinct scores, so images are never paired with each other. Labels need two images of each class.
    """
    group = ["run_a", "run_b", "label"]
    a, b = (cells.select("image_id", "label", "truth", F.col("run_id").alias(f"run_{x}"), F.col("score").alias(f"score_{x}")) for x in "ab")
    both = cut_lineage(a.join(b, ["image_id", "label", "truth"]).where("run_a < run_b").drop("image_id"))
    sides = F.inline(F.array(*[F.struct(F.lit(x).alias("side"), F.col(f"score_{x}").alias("score")) for x in "ab"]))
    curve = _score_groups(both.select(*group, "truth", sides), [*group, "side"])
    sizes = both.groupBy(*group).agg(F.count_if(F.col("truth") == 1).alias("positives"), F.count_if(F.col("truth") == 0).alias("negatives")).where(
        "positives > 1 AND negatives > 1")
    # From the highest score down: cum_neg counts the negatives that score at least as high.
    right = F.array((F.col("cum_pos") - F.col("pos") / 2) / F.col("positives"), 1 - (F.col("cum_neg") - F.col("neg") / 2) / F.col("negatives"))
    placed = cut_lineage(curve.join(sizes, group).select(*group, "side", "score", right.alias("right")))
    for x in "ab":
        of = placed.where(F.col("side") == x).select(*group, F.col("score").alias(f"score_{x}"), F.col("right").alias(f"right_{x}"))
        both = both.join(of, [*group, f"score_{x}"])
    p = {x: F.get(f"right_{x}", F.col("truth")) for x in "ab"}
    of_truth = lambda truth, value: F.when(F.col("truth") == truth, value)
    found = both.groupBy(*group).agg(
        F.avg(of_truth(1, p["a"])).alias("auc_a"), F.avg(of_truth(1, p["b"])).alias("auc_b"),
        F.var_samp(of_truth(1, p["b"] - p["a"])).alias("vp"), F.var_samp(of_truth(0, p["b"] - p["a"])).alias("vn")).join(sizes, group)
    difference, error = F.col("auc_b") - F.col("auc_a"), F.sqrt(F.col("vp") / F.col("positives") + F.col("vn") / F.col("negatives"))
    return found.select(*group, "positives", "negatives", "auc_a", "auc_b", difference.alias("difference"), error.alias("std_error"),
                        F.when(error >= 1e-9, difference / error).alias("z"))
