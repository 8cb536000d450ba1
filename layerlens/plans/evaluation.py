"""Evaluation jobs over stored scorer runs, with truth from the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerlens.functions.columns import sigmoid
from layerlens.operators import metrics as m
from layerlens.operators.distributions import with_age_band
from layerlens.plans.lake import SILVER_ROWS_SQL, silver
from layerlens.sources.tables import read_table


def scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "finding_scores")


def cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.scored_cells(scores(spark, base_dir), read_table(spark, base_dir, "xray_entries"))


def threshold_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 predictions at the strict 0.5 cut per distinct (run, image, label)."""
    return m.threshold_scores(scores(spark, base_dir))


def top_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest-scoring finding per (run, image)."""
    return m.top_class(scores(spark, base_dir))


def decode_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """True and predicted finding names per (run, image)."""
    return m.decode_predictions(cells(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against predicted pneumonia per run at the 0.2 cut."""
    return m.confusion_matrix(cells(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pneumonia classification report per run at the 0.2 cut."""
    return m.classification_report(cells(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pneumonia ROC points per run."""
    return m.roc_curve(cells(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pneumonia ROC area per run."""
    return m.roc_auc(cells(spark, base_dir))


def multilabel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-finding and averaged precision, recall and F1 per run at the 0.5 cut."""
    return m.multilabel_report(cells(spark, base_dir))


def per_label_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC area per finding and run."""
    return m.per_label_roc_auc(cells(spark, base_dir))


def best_score_cuts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability cut with the best F1 per finding and run."""
    return m.best_cuts(cells(spark, base_dir))


def suspect_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded findings that all scorer runs contradict, as candidates for a second reading."""
    return m.suspect_labels(cells(spark, base_dir))


def subgroup_error_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missed findings and false alarms of every run by gender, view position and age band."""
    dimensions = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("group_value")) for c in ("gender", "view_position", "age_band")])
    groups = with_age_band(silver(spark, base_dir)).select("image_id", F.inline(dimensions)).where("group_value IS NOT NULL")
    return m.subgroup_error_rates(cells(spark, base_dir), groups)


def compare_scorer_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether one scorer run ranks images better than another, per finding, or only by chance."""
    return m.compare_runs(cells(spark, base_dir))


def binary_cross_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean binary cross-entropy per run over all cells."""
    return m.binary_cross_entropy(cells(spark, base_dir))


def micro_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 2×2 confusion matrix per run over all cells at the 0.5 cut."""
    return m.micro_confusion(cells(spark, base_dir))


def sigmoid_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw outputs of each scored image, copies once, and the probabilities that the logistic function gives."""
    return outputs_to_probabilities(read_table(spark, base_dir, "raw_outputs").distinct(), "outputs")


def outputs_to_probabilities(vectors: DataFrame, col: str = "raw_outputs", out: str = "probabilities") -> DataFrame:
    """Apply the logistic function element by element to each row's vector of raw model outputs.

    Infinite outputs map to 0 and 1; NULL elements stay NULL.
    """
    return vectors.withColumn(out, F.transform(col, lambda x: sigmoid(x)))


# ---- reference SQL (DuckDB, over the input tables as views) ----------------------------
# Each constant states the expected result of the job of the same name; tests compare
# the job's rows with it. SCORED_CELLS_SQL is the shared input: distinct non-NULL
# scores of images that have a findings list, with the 0/1 truth.

SCORED_CELLS_SQL = """
WITH c AS (SELECT DISTINCT run_id, image_id, label, score FROM finding_scores WHERE score IS NOT NULL),
k AS (SELECT DISTINCT image_id, unnest(string_split(findings, '|')) AS token
      FROM xray_entries WHERE findings IS NOT NULL),
i AS (SELECT DISTINCT image_id FROM xray_entries WHERE findings IS NOT NULL)
SELECT c.run_id, c.image_id, c.label, c.score,
       CASE WHEN EXISTS (SELECT 1 FROM k WHERE k.image_id = c.image_id AND k.token = c.label) THEN 1 ELSE 0 END AS truth
FROM c JOIN i ON c.image_id = i.image_id
"""

STRICT_PREDICTIONS_SQL = """
SELECT DISTINCT run_id, image_id, label, score, CAST(score > 0.5 AS INTEGER) AS pred FROM finding_scores
"""

TOP_FINDING_SQL = """
WITH g AS (SELECT DISTINCT run_id, image_id FROM finding_scores),
b AS (SELECT run_id, image_id, label, score,
             row_number() OVER (PARTITION BY run_id, image_id ORDER BY score DESC, label) AS r
      FROM finding_scores WHERE score IS NOT NULL)
SELECT g.run_id, g.image_id, b.label AS top_label, b.score AS top_score
FROM g LEFT JOIN b ON b.run_id = g.run_id AND b.image_id = g.image_id AND b.r = 1
"""

DECODED_LABELS_SQL = f"""
SELECT run_id, image_id,
       coalesce(string_agg(label, ', ' ORDER BY label) FILTER (WHERE truth = 1), '') AS true_labels,
       coalesce(string_agg(label, ', ' ORDER BY label) FILTER (WHERE score > 0.5), '') AS predicted_labels
FROM ({SCORED_CELLS_SQL}) GROUP BY run_id, image_id
"""

_PNEUMONIA_COUNTS = f"""
SELECT run_id,
       count(*) FILTER (WHERE truth = 1 AND score > 0.2) AS tp, count(*) FILTER (WHERE truth = 0 AND score > 0.2) AS fp,
       count(*) FILTER (WHERE truth = 1 AND score <= 0.2) AS fn, count(*) FILTER (WHERE truth = 0 AND score <= 0.2) AS tn
FROM ({SCORED_CELLS_SQL}) WHERE label = 'Pneumonia' GROUP BY run_id
"""

PNEUMONIA_CONFUSION_SQL = f"""
SELECT run_id, a AS actual, p AS predicted,
       CAST(CASE WHEN a = 0 AND p = 0 THEN tn WHEN a = 0 THEN fp WHEN p = 0 THEN fn ELSE tp END AS BIGINT) AS n
FROM ({_PNEUMONIA_COUNTS}), (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(a, p)
"""


def _div(a: str, b: str) -> str:
    return f"coalesce(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0), 0.0)"


PNEUMONIA_REPORT_SQL = f"""
WITH c AS ({_PNEUMONIA_COUNTS}),
m AS (SELECT run_id, tp + fp + fn + tn AS total,
             {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0, {_div('2 * tn', '2 * tn + fn + fp')} AS f0,
             tn + fp AS s0,
             {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1, {_div('2 * tp', '2 * tp + fp + fn')} AS f1,
             tp + fn AS s1, tp + tn AS correct
      FROM c)
SELECT run_id, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM m
UNION ALL SELECT run_id, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM m
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, {_div('correct', 'total')}, CAST(total AS BIGINT) FROM m
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(total AS BIGINT) FROM m
UNION ALL SELECT run_id, 'weighted avg', {_div('p0 * s0 + p1 * s1', 'total')}, {_div('r0 * s0 + r1 * s1', 'total')},
                 {_div('f0 * s0 + f1 * s1', 'total')}, CAST(total AS BIGINT) FROM m
"""

_SCORE_STEPS = """
SELECT {g}, score, count(*) FILTER (WHERE truth = 1) AS pos, count(*) FILTER (WHERE truth = 0) AS neg
FROM ({cells}) {where} GROUP BY {g}, score
"""

PNEUMONIA_ROC_SQL = f"""
WITH s AS ({_SCORE_STEPS.format(g='run_id', cells=SCORED_CELLS_SQL, where="WHERE label = 'Pneumonia'")}),
c AS (SELECT run_id, score, row_number() OVER w AS point, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
             sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N
      FROM s WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
SELECT run_id, CAST(point AS INTEGER) AS point, score AS threshold, cn / N AS fpr, cp / P AS tpr
FROM c WHERE P > 0 AND N > 0
UNION ALL
SELECT DISTINCT run_id, 0, CAST(NULL AS DOUBLE), 0.0, 0.0 FROM c WHERE P > 0 AND N > 0
"""

_AUC = """
WITH s AS ({steps}),
c AS (SELECT *, sum(pos) OVER (PARTITION BY {g} ORDER BY score DESC ROWS UNBOUNDED PRECEDING) - pos AS above FROM s)
SELECT {g}, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(neg) > 0 THEN sum(neg * (above + pos / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM c GROUP BY {g} HAVING sum(pos) > 0 {having}
"""

PNEUMONIA_AUC_SQL = _AUC.format(
    steps=_SCORE_STEPS.format(g="run_id", cells=SCORED_CELLS_SQL, where="WHERE label = 'Pneumonia'"),
    g="run_id", having="AND sum(neg) > 0")

PER_LABEL_AUC_SQL = _AUC.format(
    steps=_SCORE_STEPS.format(g="run_id, label", cells=SCORED_CELLS_SQL, where=""), g="run_id, label", having="")

_CELL_COUNTS = """
SELECT {g}, count(*) FILTER (WHERE truth = 1 AND score > 0.5) AS tp, count(*) FILTER (WHERE truth = 0 AND score > 0.5) AS fp,
       count(*) FILTER (WHERE truth = 1 AND score <= 0.5) AS fn, count(*) FILTER (WHERE truth = 0 AND score <= 0.5) AS tn
FROM ({cells}) GROUP BY {g}
"""

MICRO_CONFUSION_SQL = f"""
SELECT run_id, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn
FROM ({_CELL_COUNTS.format(g='run_id', cells=SCORED_CELLS_SQL)})
"""

MULTILABEL_REPORT_SQL = f"""
WITH l AS ({_CELL_COUNTS.format(g='run_id, label', cells=SCORED_CELLS_SQL)}),
lr AS (SELECT run_id, label AS row_name, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall,
              {_div('2 * tp', '2 * tp + fp + fn')} AS f1, tp + fn AS support FROM l),
t AS (SELECT run_id, sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn FROM l GROUP BY run_id),
i AS ({_CELL_COUNTS.format(g='run_id, image_id', cells=SCORED_CELLS_SQL)})
SELECT run_id, row_name, precision, recall, f1, CAST(support AS BIGINT) AS support FROM lr
UNION ALL SELECT run_id, 'micro avg', {_div('tp', 'tp + fp')}, {_div('tp', 'tp + fn')}, {_div('2 * tp', '2 * tp + fp + fn')},
                 CAST(tp + fn AS BIGINT) FROM t
UNION ALL SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT)
          FROM lr GROUP BY run_id
UNION ALL SELECT run_id, 'weighted avg', {_div('sum(precision * support)', 'sum(support)')},
                 {_div('sum(recall * support)', 'sum(support)')}, {_div('sum(f1 * support)', 'sum(support)')},
                 CAST(sum(support) AS BIGINT) FROM lr GROUP BY run_id
UNION ALL SELECT i.run_id, 'samples avg', avg({_div('i.tp', 'i.tp + i.fp')}), avg({_div('i.tp', 'i.tp + i.fn')}),
                 avg({_div('2 * i.tp', '2 * i.tp + i.fp + i.fn')}), CAST(any_value(t.tp + t.fn) AS BIGINT)
          FROM i JOIN t ON t.run_id = i.run_id GROUP BY i.run_id
"""

CROSS_ENTROPY_SQL = f"""
SELECT run_id, CAST(count(*) AS BIGINT) AS cells,
       avg(-(truth * CASE WHEN score > 0 THEN greatest(ln(score), -100.0) ELSE -100.0 END
             + (1 - truth) * CASE WHEN score < 1 THEN greatest(ln(1 - score), -100.0) ELSE -100.0 END)) AS loss
FROM ({SCORED_CELLS_SQL}) GROUP BY run_id
"""

BEST_CUTS_SQL = f"""
WITH c AS MATERIALIZED ({SCORED_CELLS_SQL}),
t AS (SELECT DISTINCT run_id, label, score AS cut FROM c UNION SELECT DISTINCT run_id, label, 0.0 FROM c),
n AS (SELECT t.run_id, t.label, t.cut, sum(truth) AS positives, count(*) FILTER (score > cut AND truth = 1) AS tp,
             count(*) FILTER (score > cut AND truth = 0) AS fp
      FROM t JOIN c ON t.run_id = c.run_id AND t.label = c.label GROUP BY ALL HAVING sum(truth) > 0),
f AS (SELECT *, 2.0 * tp / (tp + fp + positives) AS f1 FROM n)
SELECT run_id, label, CAST(positives AS BIGINT) AS positives, cut, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       tp / positives AS recall, f1
FROM f QUALIFY row_number() OVER (PARTITION BY run_id, label ORDER BY f1 DESC, cut DESC) = 1
"""

SUSPECT_LABELS_SQL = f"""
SELECT image_id, label, CASE truth WHEN 0 THEN 'missing' ELSE 'doubtful' END AS kind, count(*) AS runs, avg(abs(truth - score)) AS doubt
FROM ({SCORED_CELLS_SQL}) GROUP BY image_id, label, truth
HAVING (truth = 0 AND min(score) > 0.5) OR (truth = 1 AND max(score) <= 0.5)
"""

SUBGROUP_ERRORS_SQL = f"""
WITH c AS ({SCORED_CELLS_SQL}), s AS ({SILVER_ROWS_SQL}),
g AS (SELECT image_id, 'gender' AS dimension, gender AS group_value FROM s UNION SELECT image_id, 'view_position', view_position FROM s
      UNION SELECT image_id, 'age_band', printf('(%d, %d]', CAST(ceil(age / 10.0) AS BIGINT) * 10 - 10, CAST(ceil(age / 10.0) AS BIGINT) * 10)
      FROM s WHERE age BETWEEN 1 AND 100),
n AS (SELECT run_id, label, dimension, group_value, sum(truth) AS p, sum(1 - truth) AS q,
             count(*) FILTER (WHERE truth = 1 AND score <= 0.5) AS m, count(*) FILTER (WHERE truth = 0 AND score > 0.5) AS f
      FROM c JOIN g USING (image_id) WHERE group_value IS NOT NULL GROUP BY ALL),
o AS (SELECT run_id, label, avg(CAST(score <= 0.5 AS INTEGER)) FILTER (WHERE truth = 1) AS rate FROM c GROUP BY ALL)
SELECT run_id, label, dimension, group_value, CAST(p AS BIGINT) AS positives, CAST(q AS BIGINT) AS negatives, m AS missed, f AS false_alarms,
       m / nullif(CAST(p AS DOUBLE), 0) AS miss_rate, f / nullif(CAST(q AS DOUBLE), 0) AS false_alarm_rate, m / nullif(CAST(p AS DOUBLE), 0) - rate AS miss_gap
FROM n JOIN o USING (run_id, label)
"""

RUN_COMPARISON_SQL = f"""
WITH c AS ({SCORED_CELLS_SQL}),
b AS (SELECT x.run_id AS run_a, y.run_id AS run_b, label, truth, x.score AS sa, y.score AS sb
      FROM c x JOIN c y USING (image_id, label, truth) WHERE x.run_id < y.run_id),
p AS (SELECT run_a, run_b, label, truth, sum(1 - truth) OVER g AS n0, sum(truth) OVER g AS n1,
             (rank() OVER (g ORDER BY sa) + count(*) OVER (g ORDER BY sa)) / 2.0 - (rank() OVER (t ORDER BY sa) + count(*) OVER (t ORDER BY sa)) / 2.0 AS ua,
             (rank() OVER (g ORDER BY sb) + count(*) OVER (g ORDER BY sb)) / 2.0 - (rank() OVER (t ORDER BY sb) + count(*) OVER (t ORDER BY sb)) / 2.0 AS ub
      FROM b WINDOW g AS (PARTITION BY run_a, run_b, label), t AS (PARTITION BY run_a, run_b, label, truth)),
q AS (SELECT *, CASE truth WHEN 1 THEN ua / n0 ELSE 1 - ua / n1 END AS pa, CASE truth WHEN 1 THEN ub / n0 ELSE 1 - ub / n1 END AS pb
      FROM p WHERE n0 > 1 AND n1 > 1),
r AS (SELECT run_a, run_b, label, sum(truth) AS n1, sum(1 - truth) AS n0, avg(pa) FILTER (WHERE truth = 1) AS auc_a, avg(pb) FILTER (WHERE truth = 1) AS auc_b,
             var_samp(pb - pa) FILTER (WHERE truth = 1) AS vp, var_samp(pb - pa) FILTER (WHERE truth = 0) AS vn FROM q GROUP BY run_a, run_b, label)
SELECT run_a, run_b, label, CAST(n1 AS BIGINT) AS positives, CAST(n0 AS BIGINT) AS negatives, auc_a, auc_b, auc_b - auc_a AS difference,
       sqrt(vp / n1 + vn / n0) AS std_error,
       CASE WHEN sqrt(vp / n1 + vn / n0) >= 1e-9 THEN (auc_b - auc_a) / sqrt(vp / n1 + vn / n0) END AS z
FROM r
"""
