"""Parse landed client API responses (a JSON array of changes per ``body``) and merge them into the client master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcover.functions.text_types import to_date
from nextcover.operators.cleaning import pick_non_null
from nextcover.operators.skew import disable_broadcast
from nextcover.runtime import materialize
from nextcover.sources.keyed_table import KeyedTable
from nextcover.sources.store import Store

CLIENT_ATTRIBUTES = (
    "family_name",
    "gender",
    "marital_status",
    "activity_code",
    "licence_date",
)
RECORD_KEY = ("payload_id", "record_no")
RECORD_ORDER = ("received_at", *RECORD_KEY)

_RECORD_SCHEMA = "client_id BIGINT, family_name STRING, gender INT, marital_status INT, activity_code INT, licence_date STRING"
_ENVELOPE_SCHEMA = (
    f"records ARRAY<STRUCT<{_RECORD_SCHEMA}>>, is_whole BOOLEAN, error STRING"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read API responses, one per file, as rows of ``payload_id``, ``received_at`` and ``body``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS payload_id",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS received_at",
        "value AS body",
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse payloads into one typed row per record, with a 1-based ``record_no``.

    A body that is not exactly one complete JSON array yields a single row with ``is_corrupt`` set, ``record_no`` 0
    and the raw ``body``; no partial records are recovered from it.
    """
    # By default, Spark parses a single object as an array and ignores trailing text. Wrapping the body in an envelope
    # with an end marker makes both errors, unless the trailing text parses as additional keys. The json_array_length
    # check catches that case, because keys are not valid inside an array.
    envelope_json = F.concat(
        F.lit('{"records":'), F.col("body"), F.lit(',"is_whole":true}')
    )
    is_valid = """envelope.error IS NULL AND envelope.is_whole IS NOT NULL AND envelope.records IS NOT NULL
        AND json_array_length(concat('[', body, ']')) = 1"""
    return (
        payloads.withColumn(
            "envelope",
            F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .selectExpr(
            "payload_id",
            "received_at",
            "body",
            f"IF({is_valid}, envelope.records, NULL) AS records",
        )
        .selectExpr(
            "payload_id",
            "received_at",
            "records IS NULL AS is_corrupt",
            "IF(records IS NULL, body, NULL) AS body",
            "coalesce(records, array(NULL)) AS records",
        )
        .selectExpr("* EXCEPT (records)", "posexplode(records) AS (position, record)")
        .selectExpr(
            "payload_id",
            "IF(is_corrupt, 0, position + 1) AS record_no",
            "is_corrupt",
            "record.*",
            "received_at",
            "body",
        )
        .withColumn("licence_date", to_date(F.col("licence_date")))
    )


def merge_client_changes(
    store: Store, master: DataFrame, records: DataFrame
) -> DataFrame:
    """Merge parsed records into the stored client master, initialized from ``master``, and return the merged table.

    Each attribute takes its latest non-null value. Records are also persisted to a change log, and each affected
    client is recomputed from its full history, so late payloads are applied in order and the merge is idempotent.
    """
    incoming = materialize(
        records.filter("client_id IS NOT NULL").select(
            "client_id", *RECORD_ORDER, *CLIENT_ATTRIBUTES
        )
    )
    change_log = KeyedTable(store, "client_changes", ["client_id", *RECORD_KEY])
    change_log.create_if_absent(incoming.limit(0))
    change_log.upsert(incoming)

    clients = KeyedTable(store, "current_clients", ["client_id"])
    clients.create_if_absent(
        master.selectExpr(
            "client_id", *CLIENT_ATTRIBUTES, "0L AS n_records", "'unchanged' AS status"
        )
    )
    changes = (
        change_log.read(near=incoming)
        .groupBy("client_id")
        .agg(
            F.expr("count(*) AS n_changes"),
            *[
                pick_non_null(name, RECORD_ORDER, "last").alias(f"new_{name}")
                for name in CLIENT_ATTRIBUTES
            ],
        )
        .join(incoming.select("client_id").distinct(), "client_id", "left_semi")
    )
    clients.upsert(
        changes.join(
            disable_broadcast(clients.read(near=incoming)), "client_id", "left"
        ).selectExpr(
            "client_id",
            *[f"coalesce(new_{name}, {name}) AS {name}" for name in CLIENT_ATTRIBUTES],
            "n_changes AS n_records",
            "IF(status IN ('unchanged', 'updated'), 'updated', 'inserted') AS status",
        )
    )
    return clients.read()
