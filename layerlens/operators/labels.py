"""Finding labels: flags, tokens, counts, vocabulary, targets and co-occurrence.

Label lists are pipe-delimited text. Tokens keep their spelling (no trimming, case
kept), so dirty spellings stay visible as their own tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerlens.functions.columns import contains_flag, split_labels
from layerlens.presets import FINDINGS, NO_FINDING


def flag_name(label: str) -> str:
    return label.replace(" ", "_")


def label_flags(df: DataFrame, labels: Sequence[str] = FINDINGS + (NO_FINDING,),
                ignore_case: bool = False, keep: Sequence[str] = ("image_id",)) -> DataFrame:
    """One 0/1 column per label: 1 when the findings text contains the label name.

    Substring matching is case-sensitive by default; ``ignore_case`` lower-cases both
    sides. NULL findings gives 0 everywhere.
    """
    flags = [contains_flag("findings", lab, ignore_case).alias(flag_name(lab)) for lab in labels]
    return df.select(*keep, *flags)


def finding_tokens(df: DataFrame, keep: Sequence[str] = ("image_id",)) -> DataFrame:
    """One row per token occurrence with its 0-based position; NULL findings gives none."""
    return df.select(*keep, F.posexplode(split_labels("findings")).alias("position", "label")).withColumn(
        "position", F.col("position").cast("int")
    )


def label_frequency(df: DataFrame) -> DataFrame:
    """Occurrences of each token over the rows' finding lists (repeats count each time)."""
    return (
        df.select(F.explode(split_labels("findings")).alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def label_counts_by_group(df: DataFrame, group: str = "gender", labels: Sequence[str] = FINDINGS) -> DataFrame:
    """Rows per (label, group) for rows whose findings contain the label; NULL groups left out.

    The flags are unpivoted to long rows and summed; partial aggregation keeps the
    shuffle at one row per (label, group) per task.
    """
    flags = label_flags(df.where(F.col(group).isNotNull()), labels, keep=(group,))
    names = [flag_name(x) for x in labels]
    long = flags.unpivot(group, names, "flag", "has").where(F.col("has") > 0)
    rename = F.col("flag")
    for lab in labels:
        if flag_name(lab) != lab:
            rename = F.when(F.col("flag") == flag_name(lab), F.lit(lab)).otherwise(rename)
    return long.groupBy(rename.alias("label"), F.col(group)).agg(F.count(F.lit(1)).alias("n"))


def no_finding_by_group(df: DataFrame, group: str = "gender", sentinel: str = NO_FINDING) -> DataFrame:
    """Rows per group whose findings contain the no-finding sentinel; NULL groups left out."""
    return (
        df.where(F.col(group).isNotNull() & F.col("findings").contains(sentinel))
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_labels(freq: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent labels with rank 1..k; ties go to the smaller label."""
    top = freq.orderBy(F.col("n").desc(), F.col("label").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("label").asc())
    # The window runs over at most k rows that the limit already gathered.
    return top.select(F.row_number().over(w).alias("rank"), "label", "n")


def top_label_share(top: DataFrame) -> DataFrame:
    """Each top label's share of the top-k total (the pie chart's slices)."""
    total = top.select(F.sum("n")).scalar()
    return top.select("rank", "label", "n", (F.col("n") / total).cast("double").alias("share"))


def order_by_frequency(counts: DataFrame, group: str = "gender") -> DataFrame:
    """Rank labels by their total over groups, descending, ties by label."""
    totals = counts.groupBy("label").agg(F.sum("n").alias("total"))
    w = Window.orderBy(F.col("total").desc(), F.col("label").asc())
    # One row per label reaches the window, so its single partition stays small.
    return totals.select("label", "total", F.row_number().over(w).alias("rank"))


def label_lists(df: DataFrame, sentinel: str = NO_FINDING) -> DataFrame:
    """Rows with non-NULL findings and their token list, the sentinel removed."""
    return df.where(F.col("findings").isNotNull()).withColumn(
        "labels", F.array_remove(split_labels("findings"), sentinel)
    )


def label_vocabulary(df: DataFrame, sentinel: str = NO_FINDING) -> DataFrame:
    """Distinct tokens (sentinel removed) in code-point order, with 0-based label_id."""
    distinct = label_lists(df, sentinel).select(F.explode("labels").alias("label")).distinct()
    # Binary collation compares by code point; the window sees one row per token.
    w = Window.orderBy(F.col("label").asc())
    return distinct.select((F.row_number().over(w) - 1).cast("int").alias("label_id"), "label")


def with_targets(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``target`` to rows with a list of ``labels``: 1 or 0 for each label of the vocabulary, in its order.

    The different lists are looked up in the vocabulary by a join, so it may have any size; rows then find their list's
    label ids. Empty lists need no look-up.
    """
    lists = rows.select("labels").distinct()
    found = lists.select("labels", F.explode("labels").alias("label")).join(vocab, "label").groupBy("labels").agg(
        F.sort_array(F.collect_set("label_id")).alias("__ids"))
    size = vocab.select(F.count("*").cast("int")).scalar()
    n, ids = F.col("__n"), F.coalesce("__ids", F.array().cast("array<int>"))
    # A one for each label, and before it for the start, followed by zeros up to the next; then the start's one is cut off.
    runs = F.zip_with(F.concat(F.array(F.lit(-1)), ids), F.concat(ids, F.array(n)),
                      lambda one, after: F.concat(F.array(F.lit(1)), F.array_repeat(F.lit(0), after - one - 1)))
    return rows.join(found, "labels", "left").withColumn("__n", size).select(*rows.columns, F.slice(F.flatten(runs), F.lit(2), n).alias("target"))


def multi_hot(df: DataFrame, vocab: DataFrame, sentinel: str = NO_FINDING,
              keep: Sequence[str] = ("image_id",)) -> DataFrame:
    """0/1 target vector in vocabulary order for each row with non-NULL findings."""
    return with_targets(label_lists(df, sentinel).select(*keep, "labels"), vocab)


def label_correlation(df: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of label indicators.

    Rows are first reduced to their distinct token sets with a multiplicity, so the
    pair counts are built from distinct sets rather than from every row. Pairs that
    never co-occur get a zero co-count from the pair grid, which is built from the
    (small) label table by exploding a label-id range: its size is exactly the
    output's, labels squared.
    """
    rows = df.where(F.col("findings").isNotNull()).select(
        F.array_sort(F.array_distinct(split_labels("findings"))).alias("set")
    )
    sets = rows.groupBy("set").agg(F.count(F.lit(1)).alias("m"))
    n_total = sets.select(F.sum("m")).scalar()
    singles = sets.select(F.explode("set").alias("label"), "m").groupBy("label").agg(F.sum("m").alias("n"))
    w = Window.orderBy("label")
    ids = singles.select((F.row_number().over(w) - 1).alias("id"), "label", "n")
    n_labels = ids.select(F.count(F.lit(1))).scalar()
    pairs = (
        sets.select(F.explode("set").alias("label_a"), "set", "m")
        .select("label_a", F.explode("set").alias("label_b"), "m")
        .groupBy("label_a", "label_b")
        .agg(F.sum("m").alias("n_ab"))
    )
    a = ids.select(F.col("id").alias("id_a"), F.col("label").alias("label_a"), F.col("n").alias("n_a"))
    b = ids.select(F.col("id").alias("id_b"), F.col("label").alias("label_b"), F.col("n").alias("n_b"))
    grid = a.withColumn("id_b", F.explode(F.sequence(F.lit(0), n_labels - 1))).join(b, "id_b")
    full = grid.join(pairs, ["label_a", "label_b"], "left").fillna(0, ["n_ab"]).withColumn("__N", n_total)
    N = F.col("__N").cast("double")
    na, nb, nab = (F.col(c).cast("double") for c in ("n_a", "n_b", "n_ab"))
    denom = F.sqrt(na * (N - na) * nb * (N - nb))
    corr = F.when(denom > 0, (N * nab - na * nb) / denom)
    return full.select("label_a", "label_b", corr.alias("corr"))


def cooccurrence_counts(df: DataFrame, group: str, groups: Sequence[str], labels: Sequence[str] = FINDINGS) -> DataFrame:
    """Rows of each group that have both findings, for every ordered pair of findings, 0 where none has.

    Rows are counted by their set of findings first; pairs are formed from the few distinct sets.
    """
    found = F.filter(F.lit(list(labels)), lambda x: F.coalesce(F.col("findings").contains(x), F.lit(False)))
    sets = df.groupBy(group, found.alias("found")).agg(F.count("*").alias("m"))
    pairs = sets.select(group, "m", "found", F.explode("found").alias("label_a")).select(
        group, "m", "label_a", F.explode("found").alias("label_b"))
    grid = df.sparkSession.createDataFrame([(g, a, b) for g in groups for a in labels for b in labels], f"{group} string, label_a string, label_b string")
    counts = pairs.groupBy(group, "label_a", "label_b").agg(F.sum("m").alias("m"))
    return grid.join(counts, [group, "label_a", "label_b"], "left").select(
        group, "label_a", "label_b", F.coalesce("m", F.lit(0)).cast("bigint").alias("n"))


def progression(df: DataFrame, labels: Sequence[str] = FINDINGS, span: int = 1000) -> DataFrame:
    """How often each finding appeared, resolved, persisted or was absent from one visit of a patient to the next.

    ``df`` has patient_id, follow_up and findings (not NULL). Visits are put in order within ``span`` follow-up numbers;
    the last visit of a span meets the first one of the patient's next span. So a patient with very many visits is
    spread over tasks.
    """
    bits = [F.when(F.col("findings").contains(x), F.lit(1 << i)).otherwise(0) for i, x in enumerate(labels)]
    visits = df.groupBy("patient_id", "follow_up").agg(F.bit_or(sum(bits[1:], bits[0])).alias("now")).withColumn(
        "span", F.floor(F.col("follow_up") / span))
    first = visits.groupBy("patient_id", "span").agg(F.min_by("now", "follow_up").alias("first"))
    after = first.select("patient_id", "span", F.lead("first").over(Window.partitionBy("patient_id").orderBy("span")).alias("after"))
    own = visits.withColumn("later", F.lead("now").over(Window.partitionBy("patient_id", "span").orderBy("follow_up")))
    pairs = own.join(after.withColumnRenamed("patient_id", "patient").withColumnRenamed("span", "part"),
                     F.col("patient_id").eqNullSafe(F.col("patient")) & F.col("span").eqNullSafe(F.col("part")))
    counted = pairs.select("now", F.coalesce("later", "after").alias("later")).where("later IS NOT NULL").groupBy("now", "later").agg(F.count("*").alias("m"))
    each = F.array(*[F.struct(F.lit(x).alias("label"), F.lit(1 << i).alias("bit")) for i, x in enumerate(labels)])
    marked = counted.select("m", "now", "later", F.inline(each))
    had, has = F.col("now").bitwiseAND(F.col("bit")) > 0, F.col("later").bitwiseAND(F.col("bit")) > 0
    total = lambda cond, name: F.sum(F.when(cond, F.col("m")).otherwise(0)).alias(name)
    return marked.groupBy("label").agg(total(~had & has, "appeared"), total(had & ~has, "resolved"), total(had & has, "persisted"), total(~had & ~has, "absent"))
