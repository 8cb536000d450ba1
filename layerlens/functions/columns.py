"""Column → Column helpers.

All of them compile to built-in expressions, so they stay inside whole-stage code
generation and never call Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerlens.presets import BAND_COUNT, BAND_WIDTH, GENDER_CODES, LABEL_SEPARATOR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standardize_category(c: str | Column, codes: Iterable[tuple[str, str]] = GENDER_CODES) -> Column:
    """Map raw codes to standard values after upper-casing; anything else is NULL.

    Nothing is trimmed: ' M' does not match 'M'.
    """
    up = F.upper(_col(c))
    expr = None
    for code, value in codes:
        cond = up == F.lit(code)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def contains_flag(c: str | Column, term: str, ignore_case: bool = False) -> Column:
    """1 when the text contains ``term`` as a substring, else 0; NULL text gives 0."""
    text = _col(c)
    if ignore_case:
        text, term = F.lower(text), term.lower()
    return F.coalesce(text.contains(F.lit(term)).cast("int"), F.lit(0))


def split_labels(c: str | Column, separator: str = LABEL_SEPARATOR) -> Column:
    """Split a label list at a literal separator; tokens are neither trimmed nor re-cased."""
    return F.split(_col(c), re.escape(separator), -1)


def age_band_id(c: str | Column, width: int = BAND_WIDTH, count: int = BAND_COUNT) -> Column:
    """Right-closed band number: (0, w] is 1, ..., ((count-1)w, count·w] is ``count``.

    Values at or below 0, above the last edge, or NULL belong to no band (NULL).
    """
    x = _col(c)
    return F.when((x > 0) & (x <= width * count), F.ceil(x / F.lit(width)).cast("int"))


def age_band(c: str | Column, width: int = BAND_WIDTH, count: int = BAND_COUNT) -> Column:
    """Label of the right-closed band holding the value, e.g. '(40, 50]'."""
    b = age_band_id(c, width, count)
    return F.when(b.isNotNull(), F.format_string("(%d, %d]", (b - 1) * width, b * width))


def is_missing(c: str | Column, is_floating: bool) -> Column:
    """NULL, or NaN for a floating column."""
    x = _col(c)
    return (x.isNull() | F.isnan(x)) if is_floating else x.isNull()


def finite_double(c: str | Column) -> Column:
    """The value as a double, with NaN turned into NULL."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x), x)


def strict_threshold(c: str | Column, cut: float) -> Column:
    """1 when the score is strictly above ``cut``; NULL stays NULL."""
    return (_col(c) > F.lit(float(cut))).cast("int")


def sigmoid(c: str | Column) -> Column:
    """Logistic function 1 / (1 + exp(-x)), computed without overflow for large |x|."""
    x = _col(c).cast("double")
    return F.when(x >= 0, 1.0 / (1.0 + F.exp(-x))).otherwise(F.exp(x) / (1.0 + F.exp(x)))


def argmax_index(arr: str | Column) -> Column:
    """0-based index of the largest element; the first of tied maxima wins."""
    a = _col(arr)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def seeded_hash(seed: int | str, salt: str, cols: Sequence[str | Column]) -> Column:
    """A 52-bit non-negative hash of the seed, an operator salt and some columns.

    The value depends only on the row's values, so it is the same however the data is
    partitioned; different salts give independent streams from one seed.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("\u0000")) for c in cols]
    text = F.concat_ws("\u001f", F.lit(f"{seed}:{salt}"), *parts)
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def uniform_unit(h: str | Column) -> Column:
    """Map a 52-bit hash to a double uniform on [0, 1)."""
    return _col(h).cast("double") / F.lit(float(2**52))
