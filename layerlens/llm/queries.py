"""The corpus operators applied to the tables of a collection.

Each job is a function of (spark, base_dir), where ``base_dir`` holds the Parquet tables ``documents``,
``labels``, ``benchmark`` and ``conversations``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerlens.llm import (chat, contamination, language, line_dedup, manifest, packing, quality_model, quality_rules, repeats, resampling,
                           sharding, simhash)
from layerlens.llm.tables import ascii_lower, read_table

SHARDS = 24
CONTEXT_TOKENS = 1024


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's part in a split by a checksum of its id; null ids are in part 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash of three-word shingles and two differing bits."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by models of three quarters of them; the rest can measure the accuracy."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", (fold(4) == 2).alias("held_out"))
    model = language.fit(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "accepted")


def documents_by_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass the quality rules: two fixed ones, then those with proven cutoffs for each language."""
    judged = quality_rules.judge(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", (fold(3) == 1).alias("held_out"))
    model = quality_model.fit(docs, read_table(spark, base_dir, "labels").where(fold(3) != 1))
    scored = quality_model.score(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    return packing.pack(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False)


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put every document into one of 24 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard_rows(rows, "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, word for word or with other values."""
    return contamination.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document when lines that several documents share stay only in the first."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def conversation_digests(talks: DataFrame) -> DataFrame:
    """Format conversations as training examples and describe what can be read back from them."""
    back = chat.read_back(chat.reply_examples(talks))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def formatted_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """What can be read back from all conversations, formatted as training examples."""
    return conversation_digests(read_table(spark, base_dir, "conversations"))


def manifest_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Merkle proof for every document; every fifth is checked with a lower-case copy, which must fail if that changed the text."""
    row = lambda text: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    tampered = F.when(fold(5) == 0, row(ascii_lower(F.col("text"))))
    docs = read_table(spark, base_dir, "documents").withColumn("leaf", row(F.col("text"))).withColumn("presented", F.coalesce(tampered, F.col("leaf")))
    return manifest.prove(docs).select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the passages of 35 words and more that occur elsewhere too."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return repeats.drop_repeated_passages(docs, span=35).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_like_benchmarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed like those of the benchmarks."""
    return resampling.draw(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), percent=10, max_words=1)
