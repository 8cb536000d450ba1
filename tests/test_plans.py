"""Physical plans: tabular jobs stay in the JVM, and filters and pruning reach the scan."""

from __future__ import annotations

import os
import re

import pytest

from layerlens.plans import analysis, evaluation, lake

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonUDF")

TABULAR = [
    lake.silver, lake.gold, lake.duplicate_image_audit, lake.schema_profile, lake.access_matrix,
    analysis.describe_numeric, analysis.age_histogram, analysis.label_counts_by_group, analysis.label_correlation,
    analysis.group_density, analysis.group_box_stats, analysis.multi_hot, evaluation.roc_curve, evaluation.roc_auc,
    evaluation.multilabel_report, evaluation.decode_predictions, evaluation.binary_cross_entropy,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", TABULAR, ids=[j.__name__ for j in TABULAR])
def test_tabular_jobs_run_without_python(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.01")))
    assert not any(node in text for node in PYTHON_NODES), text


def test_silver_filters_and_columns_reach_the_scan(spark, data_root):
    df = analysis.view_position_counts(spark, os.path.join(data_root, "sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,0), LessThanOrEqual(age,100)" in text
    assert "ReadSchema: struct<age:bigint,gender_raw:string,view_position:string>" in text


def test_aggregations_combine_before_the_shuffle(spark, data_root):
    text = plan_text(analysis.label_frequency(spark, os.path.join(data_root, "sf0.01")))
    assert "partial_count" in text


def test_subgroup_audit_reads_cells_once_and_shuffles_groups_by_image(spark, data_root):
    text = plan_text(evaluation.subgroup_error_rates(spark, os.path.join(data_root, "sf0.01")))
    scans = [line for line in text.splitlines() if "FileScan" in line]
    assert sum("finding_scores.parquet" in line for line in scans) == 1
    assert not any("dimension" in line and "image_id" in line for line in text.splitlines() if "Exchange" in line)


def test_report_builds_all_means_from_the_same_cells(spark, data_root):
    text = plan_text(evaluation.multilabel_report(spark, os.path.join(data_root, "sf0.01")))
    # Shuffles are reused only if the scans below them are equal, filters included.
    for table in ("finding_scores", "xray_entries"):
        scans = [line for line in text.splitlines() if f"{table}.parquet" in line]
        assert scans and len({re.search(r"PushedFilters: \[.*?\]", line)[0] for line in scans}) == 1
