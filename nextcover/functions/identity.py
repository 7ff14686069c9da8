"""Decoding and pseudonymization of national ids.

An id has 13 digits: day (2), month (2), the last digits of the birth year (3), birth region (2), serial (3) and a
check digit, which is not reliable in the source system.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-digit years below the pivot are in the 2000s; serials below 500 are assigned to men.
CENTURY_PIVOT = 800
MIN_FEMALE_SERIAL = 500
PSEUDONYM_LENGTH = 12


def decode_national_id(national_id: Column) -> Column:
    """Parse an id into a struct of ``birth_year``, ``birth_region`` and ``gender`` (1 male, 0 female).

    Returns null for a malformed id.
    """
    short_year = F.substring(national_id, 5, 3).try_cast("int")
    serial = F.substring(national_id, 10, 3).try_cast("int")
    return F.when(
        national_id.rlike(r"^[0-9]{13}\z"),
        F.struct(
            (
                short_year + F.when(short_year < CENTURY_PIVOT, 2000).otherwise(1000)
            ).alias("birth_year"),
            F.substring(national_id, 8, 2).alias("birth_region"),
            (serial < MIN_FEMALE_SERIAL).cast("int").alias("gender"),
        ),
    )


def pseudonymize(national_id_col: str) -> Column:
    """Hash an id to a short, deterministic key. The hash is unsalted, so it masks the id but does not anonymize it."""
    return F.substring(F.sha2(national_id_col, 256), 1, PSEUDONYM_LENGTH)
