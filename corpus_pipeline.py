"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, base_dir) and returns the documents it keeps, with the
columns of ``documents``; the last returns the packed pieces. ``run`` writes each step's result to the shared
folder, so a lost executor or a stopped job costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerlens.llm import contamination, line_dedup, packing, quality_model, simhash
from layerlens.llm.queries import tokenizer_file
from layerlens.llm.tables import keep, read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from the labelled ones among them, finds more likely bad than good."""
    model = quality_model.fit(docs, read_table(spark, base_dir, "labels"))
    name = "__quality"
    return quality_model.score(docs, model, name=name).where(F.col(name) >= 0.5).drop(name)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep lines that several documents share only in the first of them; n_chars, if there is such a column, follows the text."""
    # The operator adds columns of its own; inside ``rest`` no column of the documents can clash with them.
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest")
    left = line_dedup.drop_shared_lines(docs.select("doc_id", "text", rest))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return left.select([(new[f.name].cast(f.dataType) if f.name in new else F.col("rest")[f.name]).alias(f.name) for f in docs.schema])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each SimHash group: the one with the smallest id, or any if none has an id. Texts without a word are one group."""
    rows = keep(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    members = groups.select(F.col("doc_id").alias("__row"), "component_id").join(rows.select("__row", "doc_id"), "__row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")).alias("first"))
    return rows.join(first.select("first.__row"), "__row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the rows whose text holds a benchmark question, also one with other numbers or names. Rows without a text stay."""
    # Ids can repeat or be null; two hashes of id and text tell rows apart.
    keyed = docs.withColumn("__key", F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit(1), "text", "doc_id").alias("b")))
    leaks = contamination.find_leaks(keyed.select(F.col("__key").alias("doc_id"), "text"), read_table(spark, base_dir, "benchmark"))
    found = keep(leaks.select(F.col("doc_id").alias("__key")).distinct(), "leaks")
    return keyed.join(found, "__key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens, with little padding."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("line dedup", drop_shared_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
