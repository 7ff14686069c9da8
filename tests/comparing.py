"""Helpers for collecting DataFrame rows and comparing them with SQL query results."""

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from nextcover.plans.statements import build_sql_statement


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def collect_column(df: DataFrame, column: Column | str) -> list:
    """Collect the values of one column or expression."""
    return [row[0] for row in df.select(column).collect()]


@cache
def sql_rows(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        rows = result.fetchall()
    return pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(column_names)}
    )


def run_sql_statement(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB and return its result."""
    return sql_rows(build_sql_statement(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in actual.schema
        if field.name not in float_cols and not pa.types.is_nested(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def assert_ranked(
    pdf: pd.DataFrame,
    group_cols: list[str],
    score: str = "score",
    tie: str = "product_id",
) -> None:
    """Assert that ``rank`` numbers each group from 1 by descending score, breaking ties by ascending ``tie``."""
    sorted_pdf = pdf.sort_values([score, tie], ascending=[False, True])
    assert list(sorted_pdf["rank"]) == list(
        sorted_pdf.groupby(group_cols).cumcount() + 1
    )
