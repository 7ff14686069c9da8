"""Encode clients as arrays of categorical ``name=value`` features (traits) for the classifiers and factor models.

Missing values are encoded as their own category, so clients with missing attributes are never dropped.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from nextcover.functions.codes import (
    ACTIVITY_BANDS,
    ACTIVITY_THRESHOLDS,
    AGE_BAND_THRESHOLDS,
    AGE_BANDS,
    UNKNOWN,
    assign_band,
)

VALID_AGE_RANGE = (16, 100)


def traits(columns: Mapping[str, Column]) -> Column:
    """Return an array with one ``name=value`` trait per column."""
    string_columns = {
        name: F.coalesce(column.cast("string"), F.lit(UNKNOWN))
        for name, column in columns.items()
    }
    return F.array(
        *[
            F.concat(F.lit(f"{name}="), column)
            for name, column in string_columns.items()
        ]
    )


def derived_attributes() -> dict[str, Column]:
    """Return a reconciled client's ``age`` (null if out of range) and ``has_licence``, for models using raw values."""
    age = F.when(F.col("age").between(*VALID_AGE_RANGE), F.col("age"))
    return {"age": age, "has_licence": F.isnotnull("licence_date")}


def demographic_traits() -> Column:
    """Return the gender, owner type, age band and municipality traits of a reconciled client."""
    age_band = F.when(
        F.col("age").between(*VALID_AGE_RANGE),
        assign_band("age", AGE_BAND_THRESHOLDS, AGE_BANDS),
    )
    return traits(
        {"age": age_band}
        | {name: F.col(name) for name in ("gender", "owner_type", "municipality")}
    )


def profile_traits() -> Column:
    """Return the demographic traits plus the canton and the phone, mail and licence flags. Uses no purchase data."""
    contact_columns = {
        name: F.col(name) for name in ("canton", "has_phone", "has_mail")
    }
    return F.concat(
        demographic_traits(),
        traits(contact_columns | {"has_licence": F.isnotnull("licence_date")}),
    )


def ownership_traits(portfolio_col: str = "portfolio") -> Column:
    """Return one ``owns=<product>`` trait per product in a portfolio."""
    return F.expr(f"transform({portfolio_col}, product -> concat('owns=', product))")


def activity_trait(purchase_count_col: str) -> Column:
    """Bucket the purchase count into an ``activity`` trait for one-time, occasional or frequent buyers."""
    return traits(
        {
            "activity": assign_band(
                purchase_count_col, ACTIVITY_THRESHOLDS, ACTIVITY_BANDS
            )
        }
    )
