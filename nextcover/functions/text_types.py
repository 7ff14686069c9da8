"""Strict parsing of string columns. Spark's casts trim spaces and accept ``1e3`` or ``2024-1-5``; these do not."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source system's missing-value markers, and the year range outside which a date is treated as a placeholder.
MISSING_MARKERS = ("", "NULL", "None", "nan", "NaN")
VALID_YEAR_RANGE = (1678, 2261)

DIGITS_PATTERN = r"^[0-9]+\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
WHOLE_NUMBER_PATTERN = r"^(-?[0-9]+)(\.0+)?\z"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_PATTERN = r"^([0-9]{4})-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
STRICT_DATETIME_PATTERN = r"^([0-9-]{10})( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer, accepting ``5.0`` as 5; return null if invalid."""
    return F.regexp_extract(text, WHOLE_NUMBER_PATTERN, 1).try_cast("bigint")


def to_number(text: Column) -> Column:
    """Parse a plain decimal number as a double; return null if invalid."""
    return F.regexp_extract(text, NUMBER_PATTERN, 0).try_cast("double")


def to_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` calendar date; return null if invalid."""
    return F.regexp_extract(text, DATE, 0).try_cast("date")


def is_placeholder_date(text: Column) -> Column:
    """Check whether the text is formatted as a date but has a sentinel year such as 0001 or 9999."""
    year = F.regexp_extract(text, DATETIME_PATTERN, 1).try_cast("int")
    return F.coalesce(~year.between(*VALID_YEAR_RANGE), F.lit(False))


def to_day(text: Column) -> Column:
    """Parse a date with an optional time and keep the date part; return null for invalid or placeholder dates."""
    return F.when(
        ~is_placeholder_date(text),
        to_date(F.regexp_extract(text, STRICT_DATETIME_PATTERN, 1)),
    )


def matches_type(text: Column, declared_type: Column) -> Column:
    """Check whether non-null text is a valid ``integer``, ``float`` or ``datetime``. Other types accept any value."""
    return (
        F.when(declared_type == "integer", text.rlike(WHOLE_NUMBER_PATTERN))
        .when(declared_type == "float", text.rlike(NUMBER_PATTERN))
        .when(
            declared_type == "datetime",
            is_placeholder_date(text) | to_day(text).isNotNull(),
        )
        .otherwise(True)
    )
