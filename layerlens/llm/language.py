"""Language identification with Kneser-Ney character models."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Characters of the longest sequences, and the bits of each in a hash.
ORDER, BITS = 4, np.uint64(16)
#: The code of everything between words.
GAP = 32
#: Log-probability of a character that a model has never seen.
UNSEEN = -16 * np.log(2)
#: Characters counted or scored at a time; longer texts are cut there.
SLICE = 1 << 20
#: Bins of cross-entropy for each nat, in which texts are counted for the limits.
BINS = 1024
#: How sharply a difference in cross-entropy can favour a language.
SHARPNESS = np.geomspace(1, 100, 41)


@cache
def _codes() -> np.ndarray:
    """Letters and marks up to U+FFFF are their own codes; rarer ones share the 8,448 codes of surrogates and private use."""
    table = np.full(0x110000, GAP, dtype=np.uint16)
    letters = np.array([i for i in range(0x110000) if unicodedata.category(chr(i))[0] in "LM"])
    table[letters] = np.where(letters < 0x10000, letters, 0xD800 + letters % 0x2100)
    return table


def _shorter(hashes: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` characters of hashed sequences."""
    return hashes & np.uint64((1 << int(BITS) * length) - 1)


def sequences(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all four-character sequences of the texts in lower case, and the number of each one's text.

    What stands between words is a single gap. Each text begins after two gaps and ends with one.
    """
    padded = [f" {text} ".lower() for text in texts]
    codes = _codes()[np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    starts = np.cumsum([0, *map(len, padded[:-1])])
    kept = codes != GAP
    kept[1:] |= kept[:-1].copy()
    kept[starts] = True
    sizes = np.add.reduceat(kept, starts, dtype=np.int64)
    # The character before a text is always a gap: the end of the text before it, or the one added here.
    c = np.r_[np.uint16(GAP), codes[kept]].astype(np.uint64)
    inside = np.ones(len(c) - 1, dtype=bool)
    firsts = np.cumsum(sizes) - sizes
    inside[firsts] = inside[np.minimum(firsts + 1, len(inside) - 1)] = False
    hashes = c[:-3] << 3 * BITS | c[1:-2] << 2 * BITS | c[2:-1] << BITS | c[3:]
    return hashes[inside[2:]], np.repeat(np.arange(len(texts)), sizes)[2:][inside[2:]]


def _pieces(texts: Sequence[str | None]) -> Iterator[tuple[list[str], list[int]]]:
    """The texts, about ``SLICE`` characters at a time, with their numbers."""
    pieces, numbers, size = [], [], 0
    for number, text in enumerate(texts):
        for start in range(0, len(text or ""), SLICE):
            pieces.append(text[start:start + SLICE])
            numbers.append(number)
            size += len(pieces[-1])
            if size >= SLICE:
                yield pieces, numbers
                pieces, numbers, size = [], [], 0
    if pieces:
        yield pieces, numbers


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each sequence occurs in the texts of a language and part."""
    for batch in batches:
        for (lang, part), texts in batch.groupby(["lang", "part"])["text"]:
            for pieces, _ in _pieces(texts.tolist()):
                found, n = np.unique(sequences(pieces)[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "part": part, "sequence": found.view(np.int64), "n": n})


def _find(array: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values stand in a sorted array, and whether they do."""
    at = np.minimum(np.searchsorted(array, values), len(array) - 1)
    return at, array[at] == values


@dataclass
class CharacterModel:
    """One language's sequences of one to four characters as a sorted array of hashes, with their log-probabilities.

    ``contexts`` are the sequences that others continue; ``weights`` says what is left, as a logarithm, for characters not seen after them.
    """

    hashes: np.ndarray
    seen: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray

    def log_probability(self, hashes: np.ndarray) -> np.ndarray:
        """Of the last character of each four-character sequence, given the three before it."""
        total, left = np.zeros(len(hashes)), np.arange(len(hashes))
        for length in range(ORDER, 0, -1):
            at, known = _find(self.hashes, hashes)
            total[left[known]] += self.seen[at[known]]
            left, hashes = left[~known], hashes[~known]
            at, known = _find(self.contexts, hashes >> BITS)
            total[left[known]] += self.weights[at[known]]
            hashes = _shorter(hashes, length - 1)
        total[left] += UNSEEN
        return total


def kneser_ney(hashes: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Interpolated Kneser-Ney model from sorted, different four-character sequences and their counts.

    Shorter sequences count by how many different characters stand before them.
    """
    levels = [(hashes, counts)]
    for length in range(ORDER - 1, 0, -1):
        levels.insert(0, np.unique(_shorter(levels[0][0], length), return_counts=True))
    parts, below, lower = [], np.zeros(1, dtype=np.uint64), np.full(1, np.exp(UNSEEN))
    for length, (found, n) in enumerate(levels, 1):
        contexts, context, followers = np.unique(found >> BITS, return_inverse=True, return_counts=True)
        total = np.bincount(context, weights=n)
        once, twice = (n == 1).sum(), (n == 2).sum()
        discount = once / (once + 2 * twice) if once else 0.5
        weight = discount * followers / total
        lower = (n - discount) / total[context] + weight[context] * lower[np.searchsorted(below, _shorter(found, length - 1))]
        below = found
        parts.append((found, np.log(lower).astype(np.float32), contexts, np.log(weight).astype(np.float32)))
    # Longer sequences have larger hashes, so the parts follow each other in order.
    return CharacterModel(*map(np.concatenate, zip(*parts)))


@dataclass
class LanguageModel:
    """Character models of several languages, and when a text is too unlikely in all of them."""

    langs: list[str]
    models: list[CharacterModel]
    sharpness: float = 1.0
    limits: np.ndarray | None = None

    def cross_entropy(self, texts: Sequence[str | None]) -> np.ndarray:
        """Nats for each character, a row for each text and a column for each language; NaN if a text has no letter."""
        total, n = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts))
        for pieces, numbers in _pieces(texts):
            hashes, piece = sequences(pieces)
            place, different = pd.factorize(hashes)
            text = np.array(numbers)[piece]
            n += np.bincount(text, minlength=len(n))
            for i, model in enumerate(self.models):
                total[:, i] += np.bincount(text, weights=model.log_probability(different)[place], minlength=len(n))
        n[[not any(map(str.isalpha, text or "")) for text in texts]] = np.nan
        return -total / np.where(n > 0, n, np.nan)[:, None]

    def predict(self, texts: Sequence[str | None]) -> pd.DataFrame:
        """lang_pred, score and accepted for each text."""
        found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "accepted": False}, index=range(len(texts)))
        if self.langs and len(texts):
            entropy = self.cross_entropy(texts)
            known = np.flatnonzero(~np.isnan(entropy[:, 0]))
            entropy = entropy[known]
            best, least = entropy.argmin(axis=1), entropy.min(axis=1)
            above = np.maximum(least - self.limits[best], 0) if self.limits is not None else np.zeros(len(best))
            share = np.exp(-self.sharpness * above) / np.exp(self.sharpness * (least[:, None] - entropy)).sum(axis=1)
            found.loc[known, "lang_pred"] = np.array(self.langs, dtype=object)[best]
            found.loc[known, "score"] = share
            found.loc[known, "accepted"] = above == 0
        return found


def _calibration(halves: list[LanguageModel], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's texts by language and bin of cross-entropy; without a language, the log-likelihood of each sharpness.

    Each text is scored by the models that learnt from the other part of the texts.
    """
    likelihood, counts = np.zeros(len(SHARPNESS)), Counter()
    for batch in batches:
        for part, rows in batch.groupby("part"):
            model = halves[1 - part]
            rows = rows[rows["lang"].isin(model.langs)]
            if len(rows):
                e, own = model.cross_entropy(rows["text"].tolist()), np.array([model.langs.index(lang) for lang in rows["lang"]])
                some = ~np.isnan(e[:, 0])
                e, own = e[some], own[some]
                mine, least = e[np.arange(len(e)), own], e.min(axis=1)
                likelihood += [(s * (least - mine) - np.log(np.exp(s * (least[:, None] - e)).sum(axis=1))).sum() for s in SHARPNESS]
                counts.update(zip((model.langs[i] for i in own), np.ceil(mine * BINS).astype(int).tolist()))
    if counts:
        rows = [(None, i, x) for i, x in enumerate(likelihood)] + [(lang, b, float(n)) for (lang, b), n in counts.items()]
        yield pd.DataFrame(rows, columns=["lang", "bin", "value"])


def _learnt(counts: pd.DataFrame) -> LanguageModel:
    """A model for each language from counts of sequences, which may come in several parts."""
    models = {}
    for lang, of in counts.groupby("lang", observed=True):
        hashes, place = np.unique(of["sequence"].to_numpy().view(np.uint64), return_inverse=True)
        models[lang] = kneser_ney(hashes, np.bincount(place, weights=of["n"]))
    return LanguageModel(list(models), list(models.values()))


def fit(texts: DataFrame, false_rejection: float = 0.001) -> LanguageModel:
    """Learn a model of each language from ``texts`` (text, lang); rows with a null in either are left out.

    All texts are counted, whole. A second pass sets how sharply a difference in cross-entropy favours a language, and each
    language's limit: a text above it is rejected as foreign to every language. For this, the texts are split in two parts (equal texts
    stay together), and each part is scored by models of the other. So the limits hold for texts that a model hasn't seen:
    about ``false_rejection`` of a language's own texts lie above. Without any row, the model knows no language and finds every text unknown.

    The driver and each Python worker hold the different four-character sequences of every language, about 30 bytes each. Their number follows
    the languages' spelling, not the number of texts.
    """
    texts = texts.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", F.expr("int(pmod(xxhash64(text), 2))").alias("part"))
    found = texts.mapInPandas(_count, "lang string, part int, sequence bigint, n bigint")
    counts = found.groupBy("lang", "part", "sequence").agg(F.sum("n").alias("n")).toArrow().to_pandas(strings_to_categorical=True)
    model = _learnt(counts)
    halves = texts.sparkSession.sparkContext.broadcast([_learnt(counts[counts["part"] == part]) for part in (0, 1)])
    scored = texts.mapInPandas(lambda batches: _calibration(halves.value, batches), "lang string, bin int, value double")
    totals = scored.groupBy("lang", "bin").agg(F.sum("value").alias("value")).toPandas().sort_values("bin")
    if len(totals):
        model.sharpness = float(SHARPNESS[totals.loc[totals["lang"].isna(), "value"].to_numpy().argmax()])
        model.limits = np.full(len(model.langs), np.inf)
        for lang, of in totals.groupby("lang"):
            below = of["value"].cumsum().to_numpy()
            model.limits[model.langs.index(lang)] = of["bin"].iloc[np.searchsorted(below, (1 - false_rejection) * below[-1])] / BINS
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability, 0 to 1) and ``accepted`` to ``docs``, replacing columns of these names.

    The language is the one with the lowest cross-entropy for each character of the whole text. A null text, or one without a
    letter, is ``und`` with score 0. ``accepted`` is false for texts that no language explains well; their score falls with
    the distance from the limit.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(column: pd.Series) -> pd.DataFrame:
        return shared.value.predict(column.tolist())

    names = ("lang_pred", "score", "accepted")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    found = docs.select(*kept, predict(F.col(f"`{text_col}`")).alias("__found"))
    return found.select("*", *[F.col("__found")[n].alias(n) for n in names]).drop("__found")
