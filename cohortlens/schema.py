"""The student-outcome table layout and the name rules shared by every job.

Source files name their columns in a human form (``Mother's occupation``);
tables store them under a lower-case, underscore form (``mothers_occupation``).
Both rules live here, together with the feature recipe of the student preset.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# The 36 raw source column names, in table order. Spelling ("Nacionality") and
# punctuation are part of the contract with the files and the trained model.
RAW_COLUMNS: list[str] = [
    "Marital status",
    "Application mode",
    "Application order",
    "Course",
    "Daytime/evening attendance",
    "Previous qualification",
    "Previous qualification (grade)",
    "Nacionality",
    "Mother's qualification",
    "Father's qualification",
    "Mother's occupation",
    "Father's occupation",
    "Admission grade",
    "Displaced",
    "Educational special needs",
    "Debtor",
    "Tuition fees up to date",
    "Gender",
    "Scholarship holder",
    "Age at enrollment",
    "International",
    "Curricular units 1st sem (credited)",
    "Curricular units 1st sem (enrolled)",
    "Curricular units 1st sem (evaluations)",
    "Curricular units 1st sem (approved)",
    "Curricular units 1st sem (grade)",
    "Curricular units 1st sem (without evaluations)",
    "Curricular units 2nd sem (credited)",
    "Curricular units 2nd sem (enrolled)",
    "Curricular units 2nd sem (evaluations)",
    "Curricular units 2nd sem (approved)",
    "Curricular units 2nd sem (grade)",
    "Curricular units 2nd sem (without evaluations)",
    "Unemployment rate",
    "Inflation rate",
    "GDP",
]

# Raw columns holding fractional values; every other raw column is a 64-bit integer.
RAW_DOUBLE_COLUMNS: list[str] = [
    "Previous qualification (grade)",
    "Admission grade",
    "Curricular units 1st sem (grade)",
    "Curricular units 2nd sem (grade)",
    "Unemployment rate",
    "Inflation rate",
    "GDP",
]

# The six semester counts the engineered features are derived from, in the
# order in which a missing one is reported.
RAW_SEMESTER_COUNTS: list[str] = [
    "Curricular units 1st sem (approved)",
    "Curricular units 1st sem (enrolled)",
    "Curricular units 2nd sem (approved)",
    "Curricular units 2nd sem (enrolled)",
    "Curricular units 1st sem (evaluations)",
    "Curricular units 2nd sem (evaluations)",
]

# Flags that must be present (non-null) for a record to be scored or trained on.
RAW_FLAGS: list[str] = ["Debtor", "Tuition fees up to date", "Scholarship holder"]

RAW_TARGET = "Target"

# Outcome classes in class-index order.
CLASS_NAMES: list[str] = ["Dropout", "Enrolled", "Graduate"]

# Engineered feature names, in the order they are appended to the kept columns.
ENGINEERED: list[str] = [
    "approval_ratio_1st",
    "approval_ratio_2nd",
    "approval_trend",
    "enrollment_trend",
    "evaluation_ratio_1st",
    "evaluation_ratio_2nd",
]

_WS = re.compile(r"\s+")
_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def clean_name(name: str) -> str:
    """Header cleaning: drop U+FEFF, turn every whitespace run into one space, trim.

    Case, apostrophes, slashes and parentheses are kept. Idempotent.
    """
    s = str(name).replace("﻿", "")
    return _WS.sub(" ", s).strip()


def stored_name(name: str) -> str:
    """Storage form of a source or trained name.

    U+FEFF and apostrophes are dropped, the rest is lower-cased and every run
    of characters other than ASCII letters and digits becomes one underscore,
    with none leading or trailing: ``Mother's occupation`` -> ``mothers_occupation``.
    """
    s = str(name).replace("﻿", "").replace("'", "").lower()
    return _NON_ALNUM.sub("_", s).strip("_")


@dataclass(frozen=True)
class FeatureSpec:
    """What the feature recipe derives and drops, by stored column name.

    ``ratios``: (output, numerator, denominator), clipped to [0, 1] with a zero
    denominator counted as one. ``deltas``: (output, later, earlier), unclipped.
    ``flags`` are integer-cast and must be present. ``dropped`` are the inputs
    consumed by the recipe. ``outputs`` fixes the order of the derived columns.
    """

    ratios: tuple[tuple[str, str, str], ...]
    deltas: tuple[tuple[str, str, str], ...]
    flags: tuple[str, ...]
    dropped: tuple[str, ...]
    outputs: tuple[str, ...]
    integer_outputs: frozenset[str] = field(default_factory=frozenset)


STUDENT_SPEC = FeatureSpec(
    ratios=(
        ("approval_ratio_1st", "curricular_units_1st_sem_approved", "curricular_units_1st_sem_enrolled"),
        ("approval_ratio_2nd", "curricular_units_2nd_sem_approved", "curricular_units_2nd_sem_enrolled"),
        ("evaluation_ratio_1st", "curricular_units_1st_sem_evaluations", "curricular_units_1st_sem_enrolled"),
        ("evaluation_ratio_2nd", "curricular_units_2nd_sem_evaluations", "curricular_units_2nd_sem_enrolled"),
    ),
    deltas=(
        ("approval_trend", "curricular_units_2nd_sem_approved", "curricular_units_1st_sem_approved"),
        ("enrollment_trend", "curricular_units_2nd_sem_enrolled", "curricular_units_1st_sem_enrolled"),
    ),
    flags=tuple(stored_name(c) for c in RAW_FLAGS),
    dropped=tuple(stored_name(c) for c in RAW_SEMESTER_COUNTS),
    outputs=tuple(ENGINEERED),
    integer_outputs=frozenset({"approval_trend", "enrollment_trend"}),
)

# Stored names of the raw columns, in table order, and their Spark types.
STORED_COLUMNS: list[str] = [stored_name(c) for c in RAW_COLUMNS]
STORED_DOUBLES: frozenset[str] = frozenset(stored_name(c) for c in RAW_DOUBLE_COLUMNS)
STORED_FLAGS: list[str] = [stored_name(c) for c in RAW_FLAGS]
STORED_SEMESTER_COUNTS: list[str] = [stored_name(c) for c in RAW_SEMESTER_COUNTS]


def stored_type(stored: str) -> str:
    """Spark SQL type of a stored raw column."""
    return "double" if stored in STORED_DOUBLES else "bigint"


# Model features by stored name: the 30 raw columns the recipe keeps, in table
# order, then the six engineered features.
KEPT_COLUMNS: list[str] = [c for c in STORED_COLUMNS if c not in STUDENT_SPEC.dropped]
FEATURE_COLUMNS: list[str] = KEPT_COLUMNS + list(ENGINEERED)


def feature_type(stored: str) -> str:
    """Spark SQL type of a model feature by stored name."""
    if stored in STUDENT_SPEC.integer_outputs:
        return "bigint"
    if stored in ENGINEERED:
        return "double"
    return stored_type(stored)


# Layout of a delivered record version: key and load metadata, the 36 raw
# columns, then the outcome.
RECORD_KEY = "record_id"
RECORD_VERSION = "loaded_at"
RECORD_META: list[str] = ["record_id", "intake_year", "source_file", "loaded_at"]
RECORD_COLUMNS: list[str] = RECORD_META + STORED_COLUMNS + ["target"]
TARGET = "target"
