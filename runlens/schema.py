"""Fixed schemas of the run-log tables.

The log table declares eight searchable fields; everything else a producer
sends stays only inside the raw JSON document (``source_doc``).  Readers
always apply these schemas instead of inferring one, so a stray column or a
changed file never changes the types a query sees.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared log fields: (column name, JSON key in a payload, Spark type).
# ``run_time`` and ``collected_time`` travel under the payload keys
# ``_datetime`` and ``@timestamp``.
DECLARED_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("run_title", "run_title", T.StringType()),
    ("run_file", "run_file", T.StringType()),
    ("run_time", "_datetime", T.TimestampType()),
    ("stored_time", "stored_time", T.TimestampType()),
    ("collected_time", "@timestamp", T.TimestampType()),
    ("run_sec", "run_sec", T.IntegerType()),
    ("large_category", "large_category", T.StringType()),
    ("medium_category", "medium_category", T.StringType()),
]

DECLARED_COLUMNS = [name for name, _, _ in DECLARED_FIELDS]

# Text formats of the declared date fields.
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
MILLIS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Validation order of the declared payload keys; the first malformed one
# names the reason a record is refused.
VALIDATION_ORDER = [
    "run_title",
    "run_file",
    "_datetime",
    "stored_time",
    "@timestamp",
    "run_sec",
    "large_category",
    "medium_category",
]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [T.StructField("log_id", T.LongType())]
    + [T.StructField(name, dtype) for name, _, dtype in DECLARED_FIELDS]
    + [T.StructField("source_doc", T.StringType())]
)
RUN_LOG_COLUMNS = RUN_LOG_SCHEMA.fieldNames()

# Columns of the table written by the ingest jobs.
STORED_LOG_COLUMNS = ["msg_partition", "msg_offset"] + RUN_LOG_COLUMNS

# Rule predicates test the declared fields plus ``client_ip``, which the log
# table never declares; a rule that tests it is refused.
RULE_FIELDS: list[tuple[str, T.DataType]] = [
    (name, dtype) for name, _, dtype in DECLARED_FIELDS
] + [("client_ip", T.StringType())]
UNDECLARED_RULE_FIELDS = ["client_ip"]


def clause_type(dtype: T.DataType) -> T.StructType:
    """One clause of a stored predicate over a field of type ``dtype``."""
    return T.StructType(
        [
            T.StructField("any_of", T.ArrayType(dtype)),
            T.StructField("lo", dtype),
            T.StructField("hi", dtype),
            T.StructField("negate", T.BooleanType()),
        ]
    )


QUERY_TYPE = T.StructType(
    [T.StructField(name, clause_type(dtype)) for name, dtype in RULE_FIELDS]
)

RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("large_category", T.StringType()),
        T.StructField("medium_category", T.StringType()),
        T.StructField("query", QUERY_TYPE),
    ]
)

RULE_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("rule_id", T.LongType()),
        T.StructField("change_time", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("large_category", T.StringType()),
        T.StructField("medium_category", T.StringType()),
        T.StructField("query", QUERY_TYPE),
    ]
)

EXCLUDED_CLIENT_SCHEMA = T.StructType(
    [
        T.StructField("client_ip", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("added_time", T.TimestampType()),
    ]
)
