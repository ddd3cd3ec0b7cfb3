"""Column expressions used across operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that stand for a missing value in delimited text.
NULL_TOKENS: list[str] = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None"]


def col(name: str) -> Column:
    """A column reference that tolerates any characters in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(c: Column) -> Column:
    """NaN becomes SQL NULL; other values pass through."""
    return F.when(~F.isnan(c), c)


def is_missing(c: Column, is_double: bool) -> Column:
    """True when the cell is NULL, or NaN in a floating column."""
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` with a zero denominator counted as one.

    Null or NaN inputs give NULL (never 0 or 1), and the guard keeps ANSI
    mode from raising on division by zero.
    """
    n = nan_to_null(num.cast("double"))
    d = nan_to_null(den.cast("double"))
    return n / F.when(d == 0, F.lit(1.0)).otherwise(d)


def clip(c: Column, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Bound ``c`` to [lo, hi]; NULL stays NULL (unlike greatest/least)."""
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def clean_name(c: Column) -> Column:
    """Header-name cleaning as an expression: drop U+FEFF, collapse every
    whitespace run (tab, CR and LF included) into one space, and trim."""
    no_bom = F.regexp_replace(c, "﻿", "")
    return F.trim(F.regexp_replace(no_bom, r"(?U)\s+", " "))


def stored_name(c: Column) -> Column:
    """Storage form of a name: no U+FEFF or apostrophes, lower case, each run
    of other non-alphanumerics one underscore, none at either end."""
    s = F.lower(F.regexp_replace(c, "[﻿']", ""))
    s = F.regexp_replace(s, "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def argmax_index(probs: Column) -> Column:
    """0-based index of the largest array element; the lowest index wins ties."""
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("bigint")


def seeded_hash(seed: int, *cols: Column) -> Column:
    """A repeatable 64-bit hash of the given columns under ``seed``.

    It depends only on the values, never on partitioning or row order.
    """
    return F.xxhash64(F.lit(f"{seed}:"), *cols)
