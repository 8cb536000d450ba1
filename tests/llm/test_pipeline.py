import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("collection", ["sf0.001", "odd"])
def test_pipeline(spark, data_root, collection):
    base = os.path.join(data_root, collection)
    raw = docs = spark.read.parquet(base + "/documents.parquet")
    sizes = [raw.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).cache()
        assert docs.columns == raw.columns and docs.dtypes == raw.dtypes
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[-1] > 0.5 * sizes[0]
    packed = corpus_pipeline.run(spark, base)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_every_stage_takes_an_empty_table(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    nothing = spark.read.parquet(base + "/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, base).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark, docs):
    copy, own, unnamed = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = docs([(1, copy), (1, copy), (2, copy), (2, own), (None, unnamed), (None, unnamed), (None, copy)])
    left = corpus_pipeline.drop_near_duplicates(spark, rows, "").collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in left) == [("1", copy), ("2", own), ("None", unnamed)]


def test_only_the_rows_that_hold_a_question_are_dropped(spark, docs, data_root):
    base = os.path.join(data_root, "sf0.001")
    question = spark.read.parquet(base + "/benchmark.parquet").first()["text"]
    rows = docs([(1, question), (1, "a clean text about rivers"), (None, question)])
    assert [r["text"] for r in corpus_pipeline.drop_benchmark_leaks(spark, rows, base).collect()] == ["a clean text about rivers"]


def test_line_stage_keeps_clashing_columns_and_needs_no_length(docs):
    line = "a line in both documents"
    rows = docs([(1, line), (2, line + "\nown"), (3, None)]).selectExpr("doc_id", "text", "'mine' AS n_lines", "5 AS n_dropped")
    left = corpus_pipeline.drop_shared_lines(None, rows, "")
    assert left.columns == rows.columns
    assert sorted(map(tuple, left.collect())) == [(1, line, "mine", 5), (2, "own", "mine", 5), (3, "", "mine", 5)]
