"""Validate tables against their declared schema.

The schema is specified as a table of ``table_name``, ``column_name``, ``declared_type`` (integer, float, datetime,
string or null), ``is_required`` (false if null) and ``is_used`` (true if null).
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from nextcover.functions.text_types import DIGITS_PATTERN, matches_type, null_if_missing
from nextcover.operators.cleaning import union_all
from nextcover.operators.profiling import (
    column_profile,
    count_outliers,
    get_column_kind,
    count_duplicate_keys,
    value_counts,
)
from nextcover.operators.skew import collect_bounded
from nextcover.runtime import materialize

MAX_DECLARED_COLUMNS = 100_000

_COLUMN_KEY = ["table_name", "column_name"]

# Column rule name -> SQL for (violation condition, observed value, whether it is an error rather than a warning).
_RULES = {
    "missing_column": (
        "column_no IS NULL",
        "0",
        "coalesce(is_required, false) OR coalesce(is_used, true)",
    ),
    "undeclared_column": ("is_declared IS NULL", "0", "false"),
    "untyped_column": (
        "column_no IS NOT NULL AND is_declared AND declared_type IS NULL",
        "0",
        "false",
    ),
    "wrong_type": ("n_wrong > 0", "n_wrong", "true"),
    "low_fill": (
        "is_sound AND is_required AND 2 * n_values < n_rows",
        "n_values",
        "false",
    ),
    "id_like": ("is_sound AND is_id_like", "n_distinct", "false"),
    "constant": ("is_sound AND is_constant", "1", "false"),
    "near_constant": ("is_sound AND is_near_constant", "top_count", "false"),
    "infinite_values": ("is_sound AND n_infinite > 0", "n_infinite", "false"),
    "outliers": ("is_sound AND n_outliers > 0", "n_outliers", "false"),
}


@dataclass(frozen=True)
class ValidationResult:
    """``findings`` has one row per rule violation; ``profile`` describes the columns that passed their type check."""

    findings: DataFrame
    profile: DataFrame


def _violates_declared_type(field: StructField, declared_type: str | None) -> Column:
    column = F.col(f"`{field.name}`")
    kind = get_column_kind(field)
    text = column.cast("string")
    if declared_type == "integer":
        return column % 1 != 0 if kind == "number" else ~text.rlike(DIGITS_PATTERN)
    if declared_type not in ("float", "datetime") or (declared_type, kind) in (
        ("float", "number"),
        ("datetime", "datetime"),
    ):
        return F.lit(False)
    return null_if_missing(text).isNotNull() & ~matches_type(text, F.lit(declared_type))


def _compute_column_stats(
    tables: Mapping[str, DataFrame], specs: DataFrame
) -> DataFrame:
    """Compute the statistics used by the validation rules, with one row per present or declared column."""
    declared_columns = specs.filter(F.col("table_name").isin(*tables)).withColumn(
        "is_declared", F.lit(True)
    )
    spec_rows = collect_bounded(
        declared_columns.select(*_COLUMN_KEY, "declared_type"),
        MAX_DECLARED_COLUMNS,
        "declared columns",
    )
    declared_types = {
        (table, column): declared_type for table, column, declared_type in spec_rows
    }
    counts = materialize(
        value_counts(
            tables,
            lambda table, field: _violates_declared_type(
                field, declared_types.get((table, field.name))
            ),
        )
    )
    profile = column_profile(
        tables,
        counts,
        F.expr("sum(n) FILTER (WHERE is_wrong) AS n_wrong"),
        F.expr("sum(n) FILTER (WHERE abs(value) = DOUBLE('inf')) AS n_infinite"),
    )
    outliers = count_outliers(
        counts.select("column_no", "value", "n").dropna(), ["column_no"]
    )
    return (
        profile.join(outliers.select("column_no", "n_outliers"), "column_no", "left")
        .join(declared_columns, _COLUMN_KEY, "full")
        .withColumn(
            "is_sound",
            F.expr(
                "column_no IS NOT NULL AND declared_type IS NOT NULL AND n_wrong IS NULL"
            ),
        )
    )


def _check_duplicate_rows(
    tables: Mapping[str, DataFrame], column_stats: DataFrame
) -> list[DataFrame]:
    """Report duplicate rows. Tables with a unique column cannot have any and are skipped to avoid a wide shuffle."""
    tables_with_unique_column = (
        column_stats.filter("n_distinct = n_rows")
        .agg(F.collect_set("table_name"))
        .first()[0]
    )
    return [
        count_duplicate_keys(table, table.columns)
        .filter("n_surplus > 0")
        .select(
            F.lit(name).alias("table_name"),
            F.lit("*").alias("column_name"),
            F.lit("duplicate_rows").alias("rule"),
            F.lit("warning").alias("severity"),
            F.col("n_surplus").alias("observed"),
        )
        for name, table in tables.items()
        if name not in tables_with_unique_column
    ]


def validate(tables: Mapping[str, DataFrame], specs: DataFrame) -> ValidationResult:
    """Check each column's presence, type, fill rate, cardinality and outliers, and each table for duplicate rows."""
    column_stats = materialize(_compute_column_stats(tables, specs))
    checks_sql = ", ".join(
        f"'{rule}', {condition}, IF({is_error}, 'error', 'warning'), BIGINT({observed})"
        for rule, (condition, observed, is_error) in _RULES.items()
    )
    findings = (
        column_stats.selectExpr(
            *_COLUMN_KEY,
            f"stack({len(_RULES)}, {checks_sql}) AS (rule, fires, severity, observed)",
        )
        .filter("fires")
        .drop("fires")
    )
    return ValidationResult(
        findings=union_all([findings, *_check_duplicate_rows(tables, column_stats)]),
        profile=column_stats.filter("is_sound").select(
            *_COLUMN_KEY, "fill_rate", "n_distinct"
        ),
    )


def verdict(findings: DataFrame) -> DataFrame:
    """Return one row with the error and warning counts, and ``is_valid``, which is true if there are no errors."""
    return findings.selectExpr(
        "count_if(severity = 'error') = 0 AS is_valid",
        "count_if(severity = 'error') AS n_errors",
        "count_if(severity = 'warning') AS n_warnings",
    )
