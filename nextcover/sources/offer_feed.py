"""Parse the feed of new and corrected offers, which has one raw CSV ``line`` per row. Supports batch and streaming."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.functions import text_types
from nextcover.operators.skew import LookupTable
from nextcover.runtime import local_table, materialize
from nextcover.sources.csv_files import QUOTE_ESCAPE_OPTIONS

# The parser for each field, in CSV column order. String fields need no parser.
FIELD_PARSERS: dict[str, Callable[[Column], Column] | None] = {
    "offer_id": text_types.to_integer,
    "policy_id": text_types.to_integer,
    "product_id": text_types.to_integer,
    "issue_date": text_types.to_day,
    "valid_to": text_types.to_day,
    "total_premium": text_types.to_number,
    "sum_insured": text_types.to_number,
    "instalments": text_types.to_integer,
    "holder_national_id": None,
    "note": None,
}
STRING_ONLY_FIELDS = ("holder_national_id",)

_HEADER_PATTERN = r'^(offer_id|"offer_id")(,|\z)'
_NON_SEPARATOR_PATTERN = r'"[^"]*+"|[^",]++'


def _split_fields(lines: DataFrame) -> DataFrame:
    """Drop header lines, then add ``is_complete`` (the field count is correct) and a ``fields`` struct of strings."""
    raw_fields = F.from_csv(
        "line",
        ", ".join(f"{name} STRING" for name in FIELD_PARSERS),
        QUOTE_ESCAPE_OPTIONS,
    )
    n_separators = F.length(F.regexp_replace("line", _NON_SEPARATOR_PATTERN, ""))
    normalized_fields = [
        text_types.null_if_missing(F.col(f"fields.{name}")).alias(name)
        for name in FIELD_PARSERS
    ]
    return (
        lines.filter(~F.col("line").rlike(_HEADER_PATTERN))
        .withColumns(
            {
                "is_complete": n_separators == len(FIELD_PARSERS) - 1,
                "fields": raw_fields,
            }
        )
        .withColumn("fields", F.struct(*normalized_fields))
    )


def _is_invalid_field(name: str) -> Column:
    raw_value = F.col(f"fields.{name}")
    parsed_is_null = F.isnull(name)
    if name == "offer_id":
        return parsed_is_null
    if FIELD_PARSERS[name] is text_types.to_day:
        return (
            parsed_is_null
            & raw_value.isNotNull()
            & ~text_types.is_placeholder_date(raw_value)
        )
    return parsed_is_null & raw_value.isNotNull()


def parse_offer_lines(lines: DataFrame) -> DataFrame:
    """Add the typed fields and a ``problem`` column to every non-header line.

    For an invalid line, ``problem`` is ``'field_count'`` or the name of the first field that fails to parse, and all
    typed fields are null.
    """
    typed_fields = {
        name: parser(F.col(f"fields.{name}")) if parser else F.col(f"fields.{name}")
        for name, parser in FIELD_PARSERS.items()
    }
    problems = F.array(
        F.when(~F.col("is_complete"), "field_count"),
        *[
            F.when(_is_invalid_field(name), name)
            for name, parser in FIELD_PARSERS.items()
            if parser
        ],
    )
    return (
        _split_fields(lines)
        .withColumns(typed_fields)
        .withColumn("problem", F.get(F.array_compact(problems), 0))
        .selectExpr(
            *lines.columns,
            "problem",
            *[f"IF(problem IS NULL, {name}, NULL) AS {name}" for name in FIELD_PARSERS],
        )
    )


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines, with the columns needed to locate and fix them at the source."""
    return parsed.filter("problem IS NOT NULL").select(
        "line_id", "file_name", "line", "problem"
    )


def check_field_types(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """For each field, count the values that violate its ``declared_type`` and infer its type, using complete lines only."""
    fields = local_table(
        lines.sparkSession, [(name,) for name in FIELD_PARSERS], "column_name STRING"
    )
    declared_types = materialize(
        fields.join(specs.select("column_name", "declared_type"), "column_name", "left")
    )
    values = (
        _split_fields(lines)
        .filter("is_complete")
        .select("fields.*")
        .unpivot([], list(FIELD_PARSERS), "column_name", "text")
    )
    text = F.col("text")
    field_stats = (
        LookupTable(declared_types)
        .attach(values.dropna(), ["column_name"])
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(~text_types.matches_type(text, F.col("declared_type"))).alias(
                "n_bad"
            ),
            F.bool_and(text.rlike(text_types.INTEGER_PATTERN)).alias("all_integers"),
            F.bool_and(text.rlike(text_types.NUMBER_PATTERN)).alias("all_numbers"),
        )
    )
    inferred_type = (
        F.when(F.col("column_name").isin(*STRING_ONLY_FIELDS), "string")
        .when(F.col("all_integers"), "integer")
        .when(F.col("all_numbers"), "float")
        .otherwise("string")
    )
    return (
        declared_types.join(field_stats, "column_name", "left")
        .fillna(0, ["n_values", "n_bad"])
        .select(
            *declared_types.columns,
            "n_values",
            "n_bad",
            F.expr("n_bad = 0 AS passed"),
            inferred_type.alias("inferred_type"),
        )
    )
