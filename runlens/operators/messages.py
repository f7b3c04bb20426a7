"""Operators over raw topic records (``msg_partition``, ``msg_offset``, ...).

A record landed twice at one partition and offset is the same record; a
payload sent again under a new offset is a different record.  Every
operator here first collapses landed copies, then works per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens import schema as S
from runlens.functions.columns import with_computed
from runlens.functions.records import fits, is_whole, parse_payload, stamp_stored_time, utc_date, with_decoded
from runlens.operators.aggregate import sum_or_zero

RECORD_KEY = ["msg_partition", "msg_offset"]

# Bits of a log id taken by the offset; the partition fills the bits above.
OFFSET_BITS = 40


def dedupe_redelivered(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset); copies there are identical."""
    return messages.dropDuplicates(RECORD_KEY)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Distinct records with typed declared fields and ``reject_reason``.

    ``reject_reason`` is null for accepted records; ``source_doc`` is the
    payload unchanged.
    """
    decoded = with_decoded(dedupe_redelivered(messages), "value")
    return decoded.withColumnRenamed("value", "source_doc")


DECODED_COLUMNS = ["msg_partition", "msg_offset", "msg_time", *S.DECLARED_COLUMNS, "source_doc"]


def decoded_distinct(messages: DataFrame, columns: list[str], where=None, distinct: bool = True) -> DataFrame:
    """Distinct records, decoded, narrowed to ``columns`` before de-duplication.

    Copies at one partition and offset are identical, so decoding them
    before collapsing gives the same rows; de-duplicating only the record key
    and the few columns a report needs keeps payloads out of the shuffle (and
    out of streaming state).  ``stored_time`` is stamped as the ingest does.
    ``distinct=False`` skips the de-duplication for callers whose result
    identical copies cannot change, such as a maximum.
    """
    decoded = with_decoded(messages, "value")
    decoded = decoded.withColumn("stored_time", stamp_stored_time(F.col("stored_time"), F.col("msg_time")))
    if where is not None:
        decoded = decoded.where(where)
    narrow = decoded.select(*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY])
    return narrow.dropDuplicates(RECORD_KEY) if distinct else narrow


def accepted_records(decoded: DataFrame) -> DataFrame:
    """Records that passed validation, under the decoded columns."""
    return decoded.where(F.col("reject_reason").isNull()).select(*DECODED_COLUMNS)


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: the record key, the reason and the payload unchanged."""
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        *RECORD_KEY, F.col("reject_reason").alias("reason"), F.col("source_doc").alias("value")
    )


def record_log_id() -> F.Column:
    """A log id that is unique per record and identical on every rerun.

    Partition and offset are packed into one bigint: the offset takes the low
    :data:`OFFSET_BITS` bits.  Values outside that range raise an error
    instead of colliding.
    """
    p, o = F.col("msg_partition").cast("bigint"), F.col("msg_offset")
    fits = (p >= 0) & (p < F.lit(1 << (63 - OFFSET_BITS))) & (o >= 0) & (o < F.lit(1 << OFFSET_BITS))
    packed = F.shiftleft(p, OFFSET_BITS) + o
    return F.when(fits, packed).otherwise(F.raise_error(F.lit("partition or offset out of log id range")))


def stamped_records(decoded: DataFrame) -> DataFrame:
    """Accepted records with ``stored_time`` stamped from the broker clock when missing."""
    return accepted_records(decoded).withColumn(
        "stored_time", stamp_stored_time(F.col("stored_time"), F.col("msg_time"))
    )


def producer_retry_duplicates(messages: DataFrame) -> DataFrame:
    """Payloads held by two or more distinct records, with the earliest delivery.

    Records are first counted per 64-bit payload hash, shuffling only the
    hash and the record key; only records whose hash is held by two or more
    distinct records are then de-duplicated and grouped by exact text.  The
    full payloads of unique records never cross the network, and a hash
    collision cannot merge different texts because the final grouping is
    exact.
    """
    present = messages.where(F.col("value").isNotNull()).withColumn("__h", F.xxhash64("value"))
    repeated = (
        present.select("__h", *RECORD_KEY)
        .groupBy("__h")
        .agg(F.count_distinct(*RECORD_KEY).alias("__n"))
        .where(F.col("__n") > 1)
        .select("__h")
    )
    candidates = present.join(repeated, "__h", "left_semi").select(*RECORD_KEY, "value", "msg_time")
    return (
        dedupe_redelivered(candidates)
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("msg_time").alias("first_msg_time"))
        .where(F.col("copies") > 1)
    )


def offset_progress(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct and missing offsets, re-landed rows."""
    stats = messages.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.count_distinct("msg_offset").alias("distinct_offsets"),
        F.count(F.lit(1)).alias("rows"),
    )
    return stats.select(
        "msg_partition",
        "min_offset",
        "max_offset",
        "distinct_offsets",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        (F.col("rows") - F.col("distinct_offsets")).alias("relanded_rows"),
    )


def late_arrivals(messages: DataFrame, late_seconds: int) -> DataFrame:
    """Per UTC run day: valid records, those delivered over ``late_seconds`` after running, worst delay."""
    ok = decoded_distinct(
        messages,
        ["msg_time", "run_time"],
        F.col("reject_reason").isNull() & F.col("run_time").isNotNull(),
    )
    delay_us = F.unix_micros("msg_time") - F.unix_micros("run_time")
    return (
        ok.groupBy(utc_date(F.col("run_time")).alias("run_date"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(delay_us > F.lit(late_seconds * 1_000_000)).alias("late_records"),
            F.max(delay_us).alias("__max_us"),
        )
        .select(
            "run_date",
            "records",
            "late_records",
            F.floor(F.col("__max_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_sec"),
        )
    )


def reject_rate_by_hour(messages: DataFrame) -> DataFrame:
    """Accepted and rejected records per UTC hour of delivery."""
    decoded = decoded_distinct(messages, ["msg_time", "reject_reason"])
    rejected = F.col("reject_reason").isNotNull()
    return decoded.groupBy(F.date_trunc("hour", "msg_time").alias("hour")).agg(
        F.count_if(~rejected).alias("accepted"), F.count_if(rejected).alias("rejected")
    )


def hourly_file_totals(records: DataFrame) -> DataFrame:
    """Records and total run seconds per UTC hour of run time and run file."""
    base = records.where(F.col("run_file").isNotNull() & F.col("run_time").isNotNull())
    return base.groupBy(F.date_trunc("hour", "run_time").alias("hour"), "run_file").agg(
        F.count(F.lit(1)).alias("records"), sum_or_zero("run_sec").alias("run_sec_total")
    )


# What an undeclared field could be declared as, in order of preference, and a payload key of that type.
DECLARABLE = {"integer": "run_sec", "date_seconds": "_datetime", "date_millis": "@timestamp", "keyword": "run_title"}
# Beginnings of the type names that each count takes in.
KINDS = {"strings": ["STRING"], "booleans": ["BOOLEAN"], "nested": ["OBJECT", "ARRAY"], "nulls": ["VOID"]}


def undeclared_fields(messages: DataFrame) -> DataFrame:
    """Every top-level payload key outside the schema: records that have it, by type, and what it could be declared as.

    ``declare_as`` names the first declared type that takes every value that is
    not null.  Payloads that are no JSON object are left out.  Records are reduced
    to their keys and types before copies at one offset are dropped.
    """
    parsed = messages.select(*RECORD_KEY, parse_payload(F.col("value")).alias("__payload"))
    objects = parsed.where(is_whole(F.col("__payload")) & F.schema_of_variant(F.try_variant_get("__payload", "$[0]", "variant")).startswith("OBJECT"))
    items = F.try_variant_get("__payload", "$[0]", "map<string, variant>")
    fields = objects.select(*RECORD_KEY, F.explode(items).alias("field", "__value"))
    fields = fields.where(~F.col("field").isin(S.VALIDATION_ORDER))
    read = fields.select(
        *RECORD_KEY,
        "field",
        F.coalesce(F.schema_of_variant("__value"), F.lit("VOID")).alias("__kind"),
        F.try_variant_get("__value", "$", "string").alias("__text"),
    )
    kind = F.col("__kind")
    seen = {name: F.startswith(kind, F.lit(kinds[0])) | F.startswith(kind, F.lit(kinds[-1])) for name, kinds in KINDS.items()}
    seen |= {name: fits(kind, F.col("__text"), key) for name, key in DECLARABLE.items()}
    found = with_computed(read, seen).drop("__text", "__kind").distinct()
    counted = found.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(name).alias(name) for name in KINDS],
        *[F.bool_and(F.when(~F.col("nulls"), F.col(name))).alias(name) for name in DECLARABLE],
    )
    others = sum((F.col(name) for name in KINDS), F.lit(0))
    return counted.select(
        "field",
        "records",
        "strings",
        (F.col("records") - others).alias("numbers"),
        "booleans",
        "nested",
        "nulls",
        F.coalesce(*[F.when(F.col(name), name) for name in DECLARABLE]).alias("declare_as"),
    )
