"""Reading image folders and CSV export files, and column housekeeping."""

from __future__ import annotations

import os

import numpy as np
from layerlens.operators.layers import BUSINESS_NAMES, drop_columns_matching, rename_columns
from layerlens.presets import EXPORT_HEADER
from layerlens.sources.tables import read_export_csv
from tests.test_images import png


def test_export_csv_keeps_malformed_lines_aside(spark, scratch):
    # Made-up export file for the test.
    lines = [EXPORT_HEADER,
             "00000001_000.png,Atelectasis,0,1,18,M,PA,2500,2048,0.143,0.143,",
             '00000001_001.png,"Effusion|Mass",1,1,27,F,AP,2500,2048,0.139,0.139,',
             "00000001_002.png,No Finding,2,1,058Y,M,PA,2500,2048,0.143,0.143,"]
    with open(os.path.join(scratch, "export_0000001.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    good, bad = read_export_csv(spark, scratch)
    rows = {r["image_id"]: r for r in good.collect()}
    assert sorted(rows) == ["00000001_000.png", "00000001_001.png"]
    assert rows["00000001_001.png"]["findings"] == "Effusion|Mass" and rows["00000001_000.png"]["age"] == 18
    assert [r["line"] for r in bad.collect()] == [lines[3]]


def test_column_housekeeping(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "image_id int, _c11 int, `Unnamed: 11` int, age int")
    assert drop_columns_matching(df).columns == ["image_id", "age"]
    renamed = rename_columns(df, {**BUSINESS_NAMES, "missing": "x"})
    assert renamed.columns == ["index_da_imagem", "_c11", "Unnamed: 11", "idades"]
