"""Column expressions shared by the operators (all built-in Spark functions, no UDFs)."""

from layerlens.functions.columns import (
    age_band,
    age_band_id,
    argmax_index,
    contains_flag,
    finite_double,
    is_missing,
    seeded_hash,
    sigmoid,
    split_labels,
    standardize_category,
    strict_threshold,
    uniform_unit,
)
