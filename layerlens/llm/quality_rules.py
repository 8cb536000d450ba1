"""Quality rules whose cutoffs are proven, on labelled documents, to reject few good ones."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerlens.llm.simhash import fingerprints, linked_groups
from layerlens.llm.tables import SPACES, keep

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
#: Shares from 0 to 1, the higher the worse: what a rule compares with its cutoff.
RULES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}
#: Cutoffs tried are the multiples of 1 / STEPS.
STEPS = 50


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a run of ``window`` words which occurs twice or more in the text."""
    if len(words) <= window:
        return 0
    numbers = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    runs, starts = ids, len(words) - window + 1
    for k in range(1, window):
        pair = runs[:len(words) - k] * len(numbers) + ids[k:]
        _, runs, found = np.unique(pair, return_inverse=True, return_counts=True)
    twice = found[runs] > 1
    inside = np.zeros(len(words), dtype=bool)
    for k in range(window):
        inside[k:k + starts] |= twice
    return int(inside.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one whole text."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), exact: the regularised incomplete beta function, by its continued fraction."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1 - p
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_fraction(b, a, 1 - x)
    return _beta_fraction(a, b, x)


def _beta_fraction(a: float, b: float, x: float) -> float:
    tiny, c, d = 1e-300, 1.0, 1 / (1 - (a + b) * x / (a + 1))
    value, m = d, 0
    while True:
        m += 1
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 / ((1 + term * d) or tiny)
            c = (1 + term / c) or tiny
            value *= c * d
        if abs(c * d - 1) < 1e-14:
            scale = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
            return math.exp(scale) * value / a


def strictest_cutoff(rejected: np.ndarray, n: int, risk: float, error: float) -> float:
    """The lowest cutoff proven to reject at most ``risk`` of the good documents, or 1, which rejects none.

    ``rejected[i]`` good documents out of ``n`` lie above cutoff i / STEPS. Cutoffs are tested from lax to strict, and the first
    one that isn't proven ends the search; so the chance of a wrong choice stays below ``error`` for the whole series.
    """
    best = STEPS
    for i in range(STEPS - 1, -1, -1):
        if binomial_tail(int(rejected[i]), n, risk) > error:
            break
        best = i
    return best / STEPS


def add_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the columns of MEASURES for each whole text, replacing columns of these names. A null text counts as empty."""

    @F.pandas_udf(", ".join(f"{m} bigint" for m in MEASURES))
    def of(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in column], columns=MEASURES, dtype="int64")

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in MEASURES]
    found = docs.select(*kept, of(F.col(f"`{text_col}`")).alias("__measures"))
    return found.select("*", *[F.col("__measures")[m].alias(m) for m in MEASURES]).drop("__measures")


def _share(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.when(F.col(whole) > 0, F.least(F.lit(1.0), F.col(part) / F.col(whole))).otherwise(0.0)


def choose_cutoffs(good: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """For each stratum the strictest cutoff of each rule that rejects few good documents: stratum and one column for each rule.

    ``good`` holds labelled good documents with ``stratum`` and the columns of MEASURES. With probability 1 - ``error``, in every
    stratum all rules together reject at most ``risk`` of the good documents. For that, each rule gets an equal part of
    the risk, and the error is divided by the number of strata and rules (Bonferroni).
    """
    shares = good.select("stratum", F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _share(r).alias("share")) for r in RULES])).alias("x"))
    steps = F.ceil(F.round(F.col("x.share") * STEPS, 9)).cast("int")
    counts = shares.groupBy("stratum", F.col("x.rule").alias("rule"), steps.alias("step")).agg(F.count("*").alias("n"))
    tests = max(1, good.select("stratum").distinct().count()) * len(RULES)

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        row = {"stratum": group["stratum"].iloc[0]}
        for rule, of in group.groupby("rule"):
            at = np.bincount(of["step"], weights=of["n"], minlength=STEPS + 1)
            row[rule] = strictest_cutoff(at.sum() - at.cumsum(), int(at.sum()), risk / len(RULES), error / tests)
        return pd.DataFrame([row])

    return counts.groupBy("stratum").applyInPandas(choose, "stratum string, " + ", ".join(f"{r} double" for r in RULES))


def judge(docs: DataFrame, labels: DataFrame, stratum_col: str = "lang", risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """Measure every text and keep those that pass all rules of their stratum.

    ``docs`` has doc_id, text and the stratum's column, ``labels`` doc_id and quality (1: good); further columns are ignored. Returns
    doc_id, the columns of MEASURES and ``passed``. A document passes each rule whose share is at most the cutoff. Strata with
    too few labels to prove a cutoff, or none, reject nothing. Null strata are one stratum. Rows that repeat an id stay rows.
    An empty table gives an empty table.

    A proof counts independent documents, so of labelled documents that are copies or near copies of each other only one counts.
    Texts are measured and fingerprinted where they are read; only these numbers meet the labels.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(f"`{stratum_col}`").cast("string"), F.lit("")).alias("stratum"), "text",
                       fingerprints(F.col("text")).alias("print"))
    measured = keep(add_measures(rows).drop("text"), "measures")
    labelled = measured.select("doc_id", "print").join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    independent = linked_groups(keep(labelled, "fingerprints")).where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    good = measured.join(independent, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    cutoffs = keep(choose_cutoffs(good, risk, error), "cutoffs").withColumnsRenamed({r: f"max_{r}" for r in RULES})
    passed = F.lit(True)
    for rule in RULES:
        passed &= _share(rule) <= F.coalesce(F.col(f"max_{rule}"), F.lit(1.0))
    return measured.join(cutoffs, "stratum", "left").select("doc_id", *MEASURES, passed.alias("passed"))
