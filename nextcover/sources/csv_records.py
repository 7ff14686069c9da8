"""Split large CSV files into records in parallel, even when quoted values contain line breaks.

A line break is inside a value if and only if an odd number of quotes precedes it in the file. Only a line with an odd
quote count flips that parity, so such lines alternately open and close multiline records. Tasks read arbitrary file
splits as lines, and a prefix sum over the odd-quote lines assigns each line to its record.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcover.operators.ordered import SumBefore, over_ordered
from nextcover.operators.skew import join_lookup
from nextcover.runtime import materialize

_LINES_PER_RUN = 128
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
"""Matches records whose quotes enclose entire values or are doubled inside them. Splitting is correct only for these."""


def read_records(spark: SparkSession, paths: Sequence[str], line_sep: str) -> DataFrame:
    """Return each non-empty ``record`` without its trailing line separator, with its ``file`` and an ``is_header`` flag."""
    # Materialize to keep the line ids stable. They increase monotonically within the file block that each task reads.
    lines = materialize(
        spark.read.text(list(paths), lineSep=line_sep).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line",
            """regexp_count(value, '"') % 2 = 1 AS is_odd""",
            "value",
        )
    ).withColumn("run", F.expr(f"line DIV {_LINES_PER_RUN}"))
    run_keys = ["file", "block", "run"]
    runs = lines.groupBy(*run_keys).agg(
        F.min("line").alias("first"),
        F.expr("collect_list(IF(is_odd, line, NULL)) AS odd"),
    )
    prefix_sums = {
        "odd_before": SumBefore(F.size("odd")),
        "runs_before": SumBefore(F.lit(1)),
    }
    run_offsets = over_ordered(
        materialize(runs), ["file"], ["block", "run"], **prefix_sums
    )
    # Only runs containing a header or part of a multiline record need the lookup; elsewhere each line is a record.
    # If there are few such runs, they are broadcast, which avoids shuffling the text.
    run_lookup = run_offsets.filter(
        "runs_before = 0 OR odd_before % 2 = 1 OR size(odd) > 0"
    )
    tagged_lines = join_lookup(
        lines, run_lookup, run_keys, may_be_hot=False
    ).selectExpr(
        *lines.columns,
        "coalesce(odd_before + size(filter(odd, other -> other < line)), 0) AS odd_before",
        "coalesce(runs_before = 0 AND line = first, false) AS is_header",
    )
    is_single_line = F.expr("NOT is_odd AND odd_before % 2 = 0")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "line", "value")))["value"],
        line_sep,
    )
    line_groups = tagged_lines.filter(~is_single_line).groupBy(
        "file", F.expr("odd_before DIV 2")
    )
    single_line = tagged_lines.filter(is_single_line).selectExpr(
        "file", "is_header", "value AS record"
    )
    multiline = line_groups.agg(
        F.bool_or("is_header").alias("is_header"), record_text.alias("record")
    ).select(*single_line.columns)
    return single_line.union(multiline).filter("is_header OR record != ''")
