"""The log topic as a stream, and the one way every continuous job reads it.

A job is a function of one micro-batch of records that were never seen
before.  :func:`start` tells copies at one topic partition and offset apart
from new records by the offset ranges taken so far.  A topic hands out its
offsets one after another, so what is kept grows with the gaps in them and
not with the number of records, and a copy is recognised however late it
lands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from runlens import schema as S
from runlens.operators.messages import RECORD_KEY, dedupe_redelivered
from runlens.session import ensure_utc

RANGE_SCHEMA = "msg_partition int, block bigint, first bigint, last bigint"

# Ranges are cut at multiples of two to this power, so that the work on a long
# topic partition spreads over many tasks.
BLOCK_BITS = 20


def message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic records (Parquet files under ``source``) as a stream, in file order.

    Files count however late they land; by default Spark would skip those a
    week older than the newest one.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(S.MESSAGE_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """The log topic read straight from Kafka, under the landed-record columns.

    Needs the Spark Kafka connector on the classpath.
    """
    ensure_utc(spark)
    reader = spark.readStream.format("kafka").options(**options)
    reader = reader.option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
    return from_kafka_records(reader.load())


def from_kafka_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows (binary key and value, partition, offset, timestamp) as landed records."""
    return raw.select(
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").cast("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def unseen(records: DataFrame, taken: DataFrame) -> DataFrame:
    """The records outside the ``taken`` offset ranges, one row for each partition and offset."""
    known = taken.select(F.col("msg_partition").alias("__partition"), "block", "first", "last")
    inside = (
        (F.col("msg_partition") == F.col("__partition"))
        & (F.shiftright("msg_offset", BLOCK_BITS) == F.col("block"))
        & F.col("msg_offset").between(F.col("first"), F.col("last"))
    )
    return dedupe_redelivered(records.join(known, inside, "left_anti"))


def with_taken(taken: DataFrame, records: DataFrame) -> DataFrame:
    """The ``taken`` ranges extended by the offsets of ``records``, neighbours merged."""
    offset = F.col("msg_offset")
    single = records.select(*RECORD_KEY).distinct().select(
        "msg_partition", F.shiftright(offset, BLOCK_BITS).alias("block"), offset.alias("first"), offset.alias("last")
    )
    order = Window.partitionBy("msg_partition", "block").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        taken.unionByName(single)
        .withColumn("__starts", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
        .withColumn("__range", F.sum("__starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("msg_partition", "block", "__range")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("__range")
    )


def start(
    records: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Starts ``handle(new_records, batch_id)`` on every micro-batch of a stream of records.

    ``records`` is any streaming DataFrame under the landed-record columns.
    ``trigger`` takes the arguments of Spark's ``trigger``, such as
    ``{"processingTime": "1 minute"}`` to run until stopped; by default the
    stream ends once the input is drained.  Started again with the same
    ``checkpoint``, it goes on where it stopped.  A micro-batch cut off by a
    failure runs again with the same records, so ``handle`` has to replace
    what it wrote for that ``batch_id``.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id:
            taken = spark.read.schema(RANGE_SCHEMA).parquet(f"{checkpoint}/taken/{batch_id - 1}")
        else:
            taken = spark.createDataFrame([], RANGE_SCHEMA)
        handle(unseen(batch, taken), batch_id)
        with_taken(taken, batch).write.mode("overwrite").parquet(f"{checkpoint}/taken/{batch_id}")

    writer = records.writeStream.foreachBatch(run).option("checkpointLocation", f"{checkpoint}/stream")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_with_state_partitions(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Starts a stream that keeps state, with one state partition per core of the cluster.

    A new query fixes that number from ``spark.sql.shuffle.partitions`` when
    it starts, and a restart keeps the number in its checkpoint.  The running
    query has its own copy of the settings, so the session gets its value back.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
