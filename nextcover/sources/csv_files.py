"""Lossless CSV reading and writing.

The dialect is comma-separated UTF-8 with a header. Quotes are escaped by doubling and backslashes are literal. An
unquoted empty field is null, and ``""`` is an empty string. The line separator, LF or CRLF, is detected from the header.

Values may contain line breaks, so Spark's reader parses each file in a single task. Files larger than
``spark.sql.files.maxPartitionBytes`` are therefore split into records first and parsed in parallel.
"""

import uuid
import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from nextcover.operators.cleaning import union_all
from nextcover.operators.skew import collect_bounded
from nextcover.sources.csv_records import VALID_QUOTING_PATTERN, read_records
from nextcover.sources.listing import list_files

ROWS_PER_FILE = 250_000
MAX_FILES = 2_000_000
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"

# charToEscapeQuoteEscaping would otherwise default to NUL, so a NUL next to a quote would be dropped.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_CSV_DIALECT = QUOTE_ESCAPE_OPTIONS | {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header."""
    df.write.options(
        **_CSV_DIALECT,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the line separator from the first header. Files with a different one later fail header validation."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def _build_csv_options(line_sep: str) -> dict[str, str]:
    # Spark reads an unquoted empty field as `nullValue`, then converts every string equal to it to null. Using a random
    # sentinel that cannot occur in the data preserves quoted empty strings.
    strict_options = {
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return {
        name: str(value)
        for name, value in (
            _CSV_DIALECT | strict_options | {"lineSep": line_sep}
        ).items()
    }


def _prepend_dummy_field(record_col: str) -> Column:
    """Prepend a dummy field so that the parser does not strip a byte order mark at the start of the record."""
    return F.concat(F.lit("0,"), record_col)


def _parse_fields(schema: StructType, options: Mapping[str, str]) -> list[Column]:
    """Parse the ``record`` column into one typed column per schema field."""
    fields_ddl = ", ".join(
        f"_{i} {field.dataType.simpleString()}" for i, field in enumerate(schema)
    )
    parsed = F.from_csv(
        _prepend_dummy_field("record"), f"padding STRING, {fields_ddl}", options
    )
    return [parsed[f"_{i}"].alias(name) for i, name in enumerate(schema.names)]


@dataclass(frozen=True)
class _CsvExport:
    """The CSV files under one path: ``records`` holds the split files' records, ``whole`` the unsplit files' paths."""

    spark: SparkSession
    options: dict[str, str]
    header: StructType
    whole: list[str]
    records: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str, cut_all: bool = False) -> Self:
        """Open an export and split its large files into records. With ``cut_all``, split every file if any is large.

        A file with malformed quoting or a mismatched header is left unsplit, so it is read exactly like a small file.
        """
        options = _build_csv_options(_detect_line_separator(spark, path))
        columns = spark.read.options(**options).csv(path).columns
        header = StructType([StructField(name, StringType()) for name in columns])
        max_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                spark.conf.get(_MAX_PARTITION_BYTES_CONF)
            )
        )
        file_sizes = dict(
            collect_bounded(
                list_files(spark, path).select("path", "length"), MAX_FILES, "files"
            )
        )
        if max(file_sizes.values(), default=0) <= max_bytes:
            return cls(spark, options, header, [path])
        split_files = {
            file for file, size in file_sizes.items() if cut_all or size > max_bytes
        }
        records = read_records(spark, sorted(split_files), options["lineSep"])
        header_matches = F.array(
            *_parse_fields(header, options | {"mode": "PERMISSIVE"})
        ) == F.lit(columns)
        is_valid = F.col("record").rlike(VALID_QUOTING_PATTERN) & F.when(
            F.col("is_header"), header_matches
        ).otherwise(True)
        invalid_files = [
            row.file
            for row in records.filter(~is_valid)
            .select("file")
            .distinct()
            .take(len(split_files))
        ]
        for file in invalid_files:
            warnings.warn(
                f"one task must parse all of {file}, which has stray quotes or another header",
                stacklevel=3,
            )
        unsplit_files = [
            *(file_sizes.keys() - split_files),
            *map(unquote, invalid_files),
        ]
        return cls(
            spark,
            options,
            header,
            unsplit_files,
            records.filter(~F.col("is_header") & ~F.col("file").isin(invalid_files)),
        )

    def rows(self, schema: StructType) -> DataFrame:
        """Return the rows of all files, parsed with ``schema``."""
        dfs = (
            [self.spark.read.options(**self.options).schema(schema).csv(self.whole)]
            if self.whole
            else []
        )
        if self.records is not None:
            dfs.append(self.records.select(*_parse_fields(schema, self.options)))
        return union_all(dfs)

    def inferred_schema(self, path: str) -> StructType:
        """Infer the schema from all values. If any file is unsplit, Spark must scan every file to find common types."""
        reader = self.spark.read.options(**self.options, inferSchema=True)
        if self.whole or self.records.isEmpty():
            return reader.csv(path).schema
        # Only the JVM API can infer a schema from a column of records without serializing them through Python.
        java_records = getattr(
            self.records.select(_prepend_dummy_field("record"))._jdf, "as"
        )(self.spark._jvm.Encoders.STRING())
        inferred = DataFrame(
            reader.option("header", False)._jreader.csv(java_records), self.spark
        ).schema[1:]
        return _override_types(
            self.header,
            dict(
                zip(
                    self.header.names,
                    (field.dataType for field in inferred),
                    strict=True,
                )
            ),
        )


def _override_types(
    schema: StructType, overrides: Mapping[str, DataType]
) -> StructType:
    return StructType(
        [
            StructField(field.name, overrides.get(field.name, field.dataType))
            for field in schema
        ]
    )


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, applying the declared types to columns by name.

    Undeclared columns are kept as strings and missing columns are not added, so validation can report both. A value
    that does not match its type, or a file with a mismatched header, fails the read instead of producing nulls.
    """
    export = _CsvExport.open(spark, path)
    return export.rows(
        _override_types(export.header, {field.name: field.dataType for field in schema})
    )


def read_inferred_csv(
    spark: SparkSession, path: str, overrides: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Read CSV files with inferred types, except for ``overrides`` such as ids whose leading zeros matter."""
    export = _CsvExport.open(spark, path, cut_all=True)
    return export.rows(_override_types(export.inferred_schema(path), overrides or {}))
