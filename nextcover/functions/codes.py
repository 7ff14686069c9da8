"""Column expressions for flags, code labels and value bands."""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Yes/no flag values and owner type codes used by the source system.
FLAG_YES = "D"
FLAG_NO = "N"
OWNER_PERSON = 1
OWNER_COMPANY = 2
OWNER_LABELS = {OWNER_PERSON: "person", OWNER_COMPANY: "company"}

# Age bucket edges, and the thresholds and labels of the age, premium and activity bands.
AGE_EDGES = (0, 25, 35, 50, 65, 100)
AGE_BAND_THRESHOLDS = (25, 35, 45, 55, 65)
AGE_BANDS = ("under_25", "25_34", "35_44", "45_54", "55_64", "65_plus")
PREMIUM_THRESHOLDS = (100, 500, 2000)
PREMIUM_BANDS = ("low", "medium", "high", "very_high")
ACTIVITY_THRESHOLDS = (2, 4)
ACTIVITY_BANDS = ("single", "occasional", "frequent")
UNKNOWN = "unknown"


def is_yes(flag_col: str) -> Column:
    """Check for an exact match with ``FLAG_YES``; null, lowercase and padded flags are false."""
    return F.col(flag_col).eqNullSafe(FLAG_YES)


def replacement_flag(flag_col: str, replaced_number_col: str) -> Column:
    """Convert a valid yes/no flag to a boolean, falling back to whether a non-zero replaced policy number is set."""
    has_number = F.coalesce(F.col(replaced_number_col) != 0, F.lit(False))
    return F.when(F.col(flag_col).isin(FLAG_YES, FLAG_NO), is_yes(flag_col)).otherwise(
        has_number
    )


def map_code_to_label(
    code_col: str, labels: Mapping[int, str], default: str = UNKNOWN
) -> Column:
    """Map a code to its label, using ``default`` for null and unmapped codes."""
    return F.coalesce(
        *[F.when(F.col(code_col) == key, label) for key, label in labels.items()],
        F.lit(default)
    )


def bucketize(
    column: str, edges: Sequence[float], closed: Literal["left", "right"] = "right"
) -> Column:
    """Return the zero-based index of the bucket containing the value, or null if it is out of range."""
    value = F.col(column)
    conditions = [
        (
            (value > low) & (value <= high)
            if closed == "right"
            else (value >= low) & (value < high)
        )
        for low, high in pairwise(edges)
    ]
    return F.coalesce(
        *[F.when(condition, index) for index, condition in enumerate(conditions)]
    )


def assign_band(
    column: str, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Label a value by the first threshold it is below. ``labels`` has one extra entry for the top band."""
    value = F.col(column)
    band = F.when(value.isNull(), UNKNOWN)
    for threshold, label in zip(thresholds, labels[:-1], strict=True):
        band = band.when(value < threshold, label)
    return band.otherwise(labels[-1])
