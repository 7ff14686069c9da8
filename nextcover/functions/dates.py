"""Date features: age, seasonality, renewal gaps and time decay."""

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_LIFE_DAYS = 365

# Inclusive day ranges that indicate an annual or semi-annual renewal, and sentinel values for a missing gap.
ANNUAL_GAP = (330, 400)
SEMI_ANNUAL_GAP = (150, 200)
NEVER_RENEWED_GAP = 9999
FIRST_PURCHASE_GAP = 999
RECENCY_RATE = 0.01


def split_label(cutoff: date, holdout_label: str) -> Column:
    """Return ``'train'`` for rows issued before the cutoff and ``holdout_label`` otherwise."""
    return F.when(F.col("issue_date") < cutoff, "train").otherwise(holdout_label)


def contract_days() -> Column:
    """Return the contract duration in days, which is negative if the start and end dates are swapped."""
    return F.datediff("valid_to", "valid_from")


def age_features(date_col: str, as_of: date) -> dict[str, Column]:
    """Return the time elapsed from the date to ``as_of``, in days and in years."""
    days = F.datediff(F.lit(as_of), date_col)
    return {"days_old": days, "years_old": days / 365.25}


def seasonal_features(date_col: str) -> dict[str, Column]:
    """Return the quarter, the month and a cyclical month encoding that keeps December adjacent to January."""
    angle = F.month(date_col) * (2 * math.pi / 12)
    return {
        "issue_quarter": F.quarter(date_col),
        "issue_month": F.month(date_col),
        "month_sin": F.round(F.sin(angle), 6),
        "month_cos": F.round(F.cos(angle), 6),
    }


def renewal_features(gap_days: Column) -> dict[str, Column]:
    """Build features from the days since the same product was last bought; ``gap_days`` is null if it never was."""
    days = F.coalesce(gap_days, F.lit(NEVER_RENEWED_GAP))
    return {
        "days_since_same": days,
        "same_missing": gap_days.isNull(),
        "is_annual": days.between(*ANNUAL_GAP),
        "is_semi_annual": days.between(*SEMI_ANNUAL_GAP),
    }


def recency_weights(gap_days: Column) -> dict[str, Column]:
    """Return inverse and exponential decay weights for the days since the last purchase (null for a first purchase)."""
    days = F.coalesce(gap_days, F.lit(FIRST_PURCHASE_GAP))
    return {
        "recency_weight": 1 / (1 + days),
        "recency_exp": F.exp(-RECENCY_RATE * days),
    }


def time_decay(
    date_col: str, as_of: Column, half_life: float = HALF_LIFE_DAYS
) -> Column:
    """Return an exponential decay weight that is 1 on ``as_of`` and halves for every ``half_life`` days before it."""
    return F.pow(F.lit(2.0), F.datediff(date_col, as_of) / half_life)
