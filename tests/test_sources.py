"""Test CSV I/O, the offer and client feeds, and the database reader. All malformed values are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StringType, StructType

from nextcover.plans.intake import jobs
from nextcover.sources import client_feed, csv_files, offer_feed
from nextcover.sources.schemas import RAW_TABLES, get_raw_schema
from tests.books import OTHER_SCHEMAS, write_book
from tests.comparing import assert_same_rows, collect_column, collect_tuples

VALID_LINE_FIELDS = dict(
    zip(
        offer_feed.FIELD_PARSERS,
        "1,2,3,2024-01-31,2025-01-31,10.5,2000,4,007,text".split(","),
        strict=True,
    )
)


def make_edge_case_texts(tokens, n=1500):
    rng = random.Random(5)
    return ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(n)]


def test_csv_round_trip_is_lossless(spark, table, tmp_path):
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "0",
        "\\N",
        "null",
        "\U0001f697",
        "\ufeff",
        "\0",
    ]
    texts = [None, "", "007", "x" * 70_000, *make_edge_case_texts(tokens)]
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 123456)
    rows = [
        (text, i, 0.1 * i, date(1900, 1, 1), timestamp, text)
        for i, text in enumerate(texts)
    ]
    original_df = table(
        [*rows, rows[2], (None,) * 6],
        "first STRING, n BIGINT, x DOUBLE, day DATE, at TIMESTAMP_NTZ, last STRING",
    )
    csv_files.write_csv(original_df, str(tmp_path / "rows"))
    assert_same_rows(
        csv_files.read_typed_csv(spark, str(tmp_path / "rows"), original_df.schema),
        original_df,
    )


def test_schema_is_applied_by_column_name_and_extra_columns_are_kept(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(b'"extra","b","a"\r\n01,2024-05-06,7\r\n')
    df = csv_files.read_typed_csv(
        spark,
        str(tmp_path / "rows.csv"),
        StructType.fromDDL("a INT, b DATE, absent INT"),
    )
    assert [row.asDict() for row in df.collect()] == [
        {"extra": "01", "b": date(2024, 5, 6), "a": 7}
    ]


@pytest.mark.parametrize(
    "second_file", ["a,b\n1,x\n", "b,a\n1,2\n"], ids=["broken value", "other header"]
)
def test_read_fails_on_malformed_value_or_header_mismatch(spark, tmp_path, second_file):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n3,4\n")
    (tmp_path / "2.csv").write_text(second_file)
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_files.read_typed_csv(
            spark, str(tmp_path), StructType.fromDDL("a INT, b INT")
        ).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ingestion_handles_lf_and_crlf_line_endings(
    spark, empty_book, store, tmp_path, line_end
):
    for name in RAW_TABLES:
        (tmp_path / f"{name}.csv").write_bytes(
            (",".join(get_raw_schema(name).names) + line_end).encode()
        )
    lines = [
        "role_id,description,ledger_no",
        '1,"one\ntwo\r\nthree\r",5',
        "2,plain,",
        "",
    ]
    (tmp_path / "party_roles.csv").write_bytes(line_end.join(lines).encode())
    jobs.ingest_raw_tables(spark, empty_book, store.root, source_dir=str(tmp_path))
    ingested_df = store.read_table("raw/party_roles")
    assert ingested_df.schema == get_raw_schema("party_roles")
    assert sorted(collect_tuples(ingested_df)) == [
        (1, "one\ntwo\r\nthree\r", 5),
        (2, "plain", None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_read_in_parallel(
    spark, tmp_path, small_splits, recwarn, line_end
):
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "#",
        "a",
        "\U0001f697",
        "\ufeff",
        "\0",
    ]
    texts = ["", f"a line{line_end}" * 2000, *make_edge_case_texts(tokens)]

    def quote_field(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if not text or set(text) & set('",\r\n')
            else text
        )

    records = [
        "\ufefffirst,n,last",
        "",
        ",-1,",
        *(
            f"{quote_field(text)},{n},{quote_field(text)}"
            for n, text in enumerate(texts)
        ),
    ]
    (tmp_path / "a large file.csv").write_bytes(line_end.join(records).encode())
    (tmp_path / "small one.csv").write_bytes(
        f"first,n,last{line_end}x,-2,{line_end}".encode()
    )
    expected = [
        ("x", -2, None),
        (None, -1, None),
        *((text, n, text) for n, text in enumerate(texts)),
    ]
    with small_splits(8000):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        df = csv_files.read_typed_csv(spark, str(tmp_path), StructType.fromDDL("n INT"))
    assert [
        name.rpartition("/")[2] for name in df.inputFiles() if name.endswith(".csv")
    ] == ["small%20one.csv"]
    assert sorted(collect_tuples(df), key=lambda row: row[1]) == expected
    assert not [warning for warning in recwarn if "one task" in str(warning.message)]


def test_split_read_infers_same_schema_and_rejects_malformed_values(
    spark, tmp_path, small_splits
):
    lines = [
        "id,count,price,day,note",
        *['007,1,2,2024-05-06,"a\nb"'] * 300,
        "008,,2.5,,",
    ]
    (tmp_path / "rows.csv").write_text("\n".join(lines))
    with small_splits(4000):
        split_df = csv_files.read_inferred_csv(
            spark, str(tmp_path), {"id": StringType()}
        )
        mistyped_df = csv_files.read_typed_csv(
            spark, str(tmp_path), StructType.fromDDL("price INT")
        )
    unsplit_df = csv_files.read_inferred_csv(spark, str(tmp_path), {"id": StringType()})
    assert (
        split_df.dtypes == unsplit_df.dtypes
        and split_df.inputFiles() != unsplit_df.inputFiles()
    )
    assert_same_rows(split_df, unsplit_df)
    with pytest.raises((PySparkException, Py4JJavaError)):
        mistyped_df.collect()


def test_large_file_with_unescaped_quote_is_read_unsplit_with_warning(
    spark, tmp_path, small_splits
):
    (tmp_path / "stray quotes.csv").write_text(
        'item,n\n5" disk,1\n' + '"two\nlines",2\n' * 400
    )
    with small_splits(4000), pytest.warns(UserWarning, match="stray quotes or"):
        df = csv_files.read_inferred_csv(spark, str(tmp_path))
    assert sorted(collect_tuples(df)) == [('5" disk', 1), *[("two\nlines", 2)] * 400]


def test_payload_with_trailing_keys_after_json_array_is_corrupt(spark, store, tmp_path):
    bodies = [
        '[{"client_id":1,"gender":2}],"total":3',
        '[],"next":null',
        '[{"client_id":1}],"records":[{"client_id":9}]',
    ]
    payloads = [
        {"payload_id": n, "received_at": datetime(2026, 1, 1), "body": body}
        for n, body in enumerate(bodies)
    ]
    book = write_book(
        tmp_path / "book",
        {"client_payloads": payloads, "client_master": [{"client_id": 1, "gender": 1}]},
    )
    assert (
        collect_column(jobs.load_client_payloads(spark, book, store.root), "is_corrupt")
        == [True] * 3
    )
    assert sorted(
        collect_column(store.read_table("quarantine/client_payloads"), "body")
    ) == sorted(bodies)
    assert collect_tuples(
        jobs.upsert_client_master(spark, book).select("client_id", "gender", "status")
    ) == [(1, 1, "unchanged")]


def test_schema_inference_respects_type_overrides(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("id,count,price\n007,007,1.5\n")
    assert collect_tuples(
        csv_files.read_inferred_csv(spark, str(tmp_path), {"id": StringType()})
    ) == [("007", 7, 1.5)]


def test_infer_source_types_reports_declared_and_inferred_types(spark, small_tables):
    types = {
        (row[0], row[1]): row[2:]
        for row in collect_tuples(jobs.infer_source_types(spark, small_tables))
    }
    assert types["client_master", "national_id"] == ("string", "string")
    assert types["offers", "issue_date"] == ("date", "date")
    assert types["offers", "total_premium"] == ("double", "double")
    assert all(declared_type for declared_type, _ in types.values())


def parse_lines(table, lines):
    return offer_feed.parse_offer_lines(
        table(enumerate(lines), "line_id INT, line STRING")
    ).orderBy("line_id")


def make_csv_line(**fields):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        (VALID_LINE_FIELDS | fields).values()
    )
    return buffer.getvalue()


def test_offer_fields_are_parsed_strictly(table):
    valid_cases = [
        ("instalments", "5.0", 5),
        ("instalments", "-9223372036854775808", -(2**63)),
        ("policy_id", "9007199254740993.00", 9007199254740993),
        ("policy_id", "NaN", None),
        ("total_premium", "-007.50", -7.5),
        ("valid_to", "2024-02-29 23:59:59", date(2024, 2, 29)),
        ("valid_to", "0000-00-00", None),
        ("valid_to", "2262-01-01 00:00:00", None),
        ("holder_national_id", " 007", " 007"),
        ("note", "None", None),
    ]
    invalid_cases = {
        "offer_id": ["", "NULL"],
        "instalments": ["2.5", " 1", "+1", "1.", "9223372036854775808"],
        "total_premium": ["12,50", "inf", "1e3", ".5", "null"],
        "issue_date": [
            "2023-02-29",
            "2024-1-5",
            "31.01.2024",
            "2024-01-31T00:00:00",
            "2024-01-31 ",
        ],
    }
    parsed_rows = parse_lines(
        table, [make_csv_line(**{field: text}) for field, text, _ in valid_cases]
    ).collect()
    assert [
        (row.problem, row[field])
        for row, (field, _, _) in zip(parsed_rows, valid_cases, strict=True)
    ] == [(None, value) for _, _, value in valid_cases]
    invalid_df = parse_lines(
        table,
        [
            make_csv_line(**{field: text})
            for field, texts in invalid_cases.items()
            for text in texts
        ],
    )
    assert collect_column(invalid_df, "problem") == [
        field for field, texts in invalid_cases.items() for _ in texts
    ]
    assert collect_tuples(invalid_df.select(*offer_feed.FIELD_PARSERS).distinct()) == [
        (None,) * 10
    ]


def test_headers_are_dropped_and_first_parse_error_is_reported(table):
    lines = [
        '"offer_id","policy_id"',
        "offer_id",
        "",
        "1,2",
        make_csv_line() + ",",
        make_csv_line(policy_id="x", valid_to="x"),
    ]
    assert collect_column(parse_lines(table, lines), "problem") == [
        "field_count",
        "field_count",
        "field_count",
        "policy_id",
    ]


def test_quoted_text_fields_are_preserved(table):
    notes = [
        *make_edge_case_texts(['"', ",", "\\", " ", "#", "a", "\0", "\U0001f697"]),
        'long, "very" long\\' * 5000,
    ]
    parsed_df = parse_lines(
        table, [make_csv_line(holder_national_id=note, note=note) for note in notes]
    )
    assert collect_tuples(parsed_df.select("holder_national_id", "note")) == [
        (note, note) for note in notes
    ]


def make_payloads(table, *bodies, first_id=0, hour=0):
    rows = [
        (payload_id, datetime(2026, 1, 1, hour), body)
        for payload_id, body in enumerate(bodies, start=first_id)
    ]
    return table(rows, OTHER_SCHEMAS["client_payloads"])


def test_payload_body_must_be_a_single_valid_json_array(table):
    record = '{"client_id": 1}'
    bodies = [
        None,
        "",
        "null",
        "<html>",
        record,
        f"[{record}",
        f"[{record},]",
        f"[{record}] x",
        f"[{record}]}}",
    ]
    bodies += [
        f"[{record}][]",
        "[{'client_id': 1}]",
        '[{"client_id": 1, "x": NaN}]',
        '"[]"',
        '""',
        "1",
    ]
    parsed_df = client_feed.parse_payloads(make_payloads(table, *bodies)).orderBy(
        "payload_id"
    )
    assert collect_tuples(
        parsed_df.select("record_no", "is_corrupt", "client_id", "body")
    ) == [(0, True, None, body) for body in bodies]


def test_payload_parsing_preserves_record_order_and_nulls_invalid_dates(table):
    records = [
        {
            "licence_date": "2019-13-40",
            "extra": {"client_id": 9},
            "family_name": 'Ž "q"\n',
        },
        {"client_id": 3000000001, "family_name": "", "licence_date": "2019-12-04"},
        {},
    ]
    parsed_df = client_feed.parse_payloads(
        make_payloads(table, " [ ] ", json.dumps(records, indent=1))
    ).orderBy("record_no")
    assert collect_tuples(
        parsed_df.select(
            "record_no", "is_corrupt", "client_id", "family_name", "licence_date"
        )
    ) == [
        (1, False, None, 'Ž "q"\n', None),
        (2, False, 3000000001, "", date(2019, 12, 4)),
        (3, False, None, None, None),
    ]


def test_json_files_are_read_as_payloads(spark, tmp_path):
    (tmp_path / "a.json").write_text('[\n{"client_id": 1},\n{"client_id": 2}\n]')
    (tmp_path / "b.json").write_text('[{"client_id": 3}]')
    records_df = client_feed.parse_payloads(
        client_feed.read_payload_files(spark, str(tmp_path))
    )
    assert sorted(collect_tuples(records_df.select("client_id", "record_no"))) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert len(set(collect_column(records_df, "payload_id"))) == 2


def test_merge_handles_late_arriving_payloads_and_is_idempotent(table, store):
    schema = """client_id BIGINT, family_name STRING, gender INT, marital_status INT, activity_code INT,
        licence_date DATE"""
    master_df = table(
        [(1, "Stored", 1, 1, 1, None), (2, "Untouched", None, None, None, None)], schema
    )
    newer_df = make_payloads(
        table,
        '[{"client_id": 1, "family_name": "Newer", "gender": null}, {"client_id": 3}]',
        hour=9,
    )
    older_df = make_payloads(
        table,
        '[{"client_id": 1, "family_name": "Older", "marital_status": 4}, {"client_id": 3}]',
        first_id=5,
    )

    def merge(payloads_df):
        merged_df = client_feed.merge_client_changes(
            store, master_df, client_feed.parse_payloads(payloads_df)
        )
        return sorted(collect_tuples(merged_df.drop("activity_code", "licence_date")))

    merge(newer_df)
    expected = [
        (1, "Newer", 1, 4, 2, "updated"),
        (2, "Untouched", None, None, 0, "unchanged"),
        (3, None, None, None, 2, "inserted"),
    ]
    assert merge(older_df) == expected
    assert merge(newer_df.union(older_df)) == expected


def test_feed_jobs_write_valid_rows_and_quarantine_invalid_rows(
    spark, sample_tables, store
):
    lines_df = jobs.load_offer_csv(spark, sample_tables, store.root)
    assert_same_rows(
        store.read_table("offer_changes"),
        lines_df.filter("problem IS NULL").drop("problem"),
    )
    quarantined_df = store.read_table("quarantine/offer_lines")
    assert (
        quarantined_df.dropna().count()
        == lines_df.filter("problem IS NOT NULL").count()
        > 0
    )

    records_df = jobs.load_client_payloads(spark, sample_tables, store.root)
    assert (
        store.read_table("client_records").count()
        == records_df.filter("NOT is_corrupt").count()
    )
    assert (
        store.read_table("quarantine/client_payloads").count()
        == records_df.filter("is_corrupt").count()
        > 0
    )
