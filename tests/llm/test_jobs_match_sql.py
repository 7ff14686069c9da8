"""Compare jobs that have a SQL equivalent with the results from DuckDB."""

from importlib.resources import files

import pytest

from nextcover.llm import jobs
from tests.comparing import assert_same_rows, sql_rows


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.nearest_vectors, "nearest_vectors"),
        (jobs.url_verdicts, "site_rules"),
        (jobs.quality_verdicts, "text_measures"),
    ],
)
def test_job_matches_reference_sql(spark, sample_tables, job, statement):
    expected = sql_rows(
        (files("nextcover.llm") / f"{statement}.sql").read_text(), sample_tables
    )
    assert expected.num_rows
    assert_same_rows(job(spark, sample_tables).select(*expected.column_names), expected)
