"""The transaction topic as a batch or streaming DataFrame.

A live deployment reads the broker with Spark's Kafka source.  A topic can
also be kept as Parquet files in the broker's record shape (for backfills,
or from a sink that lands topic data in files); both shapes normalise to the
same message columns:

    partition int, offset bigint, message_ts timestamp,
    key_text string, value_text string

Text is decoded as UTF-8 and otherwise passed through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.schema import TOPIC
from shopstream.sources.tables import table_path

# Columns of a topic kept as files: the Kafka source's columns, with the
# timestamp type under a snake_case name.
TOPIC_FILE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

MESSAGE_COLUMNS = ["partition", "offset", "message_ts", "key_text", "value_text"]


def messages_from_records(records: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Keep the records of ``topic`` and decode key and value as UTF-8 text.

    Works on batch and streaming DataFrames alike; the topic filter is pushed
    into a Parquet scan.
    """
    return (records
            .where(F.col("topic") == F.lit(topic))
            .select(
                F.col("partition").cast("int").alias("partition"),
                F.col("offset").cast("bigint").alias("offset"),
                F.col("timestamp").cast("timestamp").alias("message_ts"),
                F.col("key").cast("string").alias("key_text"),
                F.col("value").cast("string").alias("value_text")))


def read_topic_table(spark: SparkSession, tables_dir: str, name: str = "tx_messages",
                     topic: str = TOPIC) -> DataFrame:
    """Every message of ``topic`` kept in ``<tables_dir>/<name>.parquet``,
    from the earliest offset, as message columns.

    Messages are decoded where they are read, one task for each split of the
    files, so land a topic in many files or row groups.
    """
    records = spark.read.schema(TOPIC_FILE_SCHEMA).parquet(table_path(tables_dir, name))
    return messages_from_records(records, topic)


def kafka_topic(spark: SparkSession, brokers: str, topic: str = TOPIC,
                starting_offsets: str = "earliest", ending_offsets: str = "latest",
                **options: str) -> DataFrame:
    """Batch read of a live topic with Spark's Kafka source.

    ``starting_offsets`` may be a JSON map of partition offsets, as a consumer
    group's committed positions give (see ``operators.positions``).
    """
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("endingOffsets", ending_offsets)
              .option("minPartitions", str(spark.sparkContext.defaultParallelism)))
    for key, value in options.items():
        reader = reader.option(key, value)
    return messages_from_records(reader.load(), topic)


def topic_stream(spark: SparkSession, brokers: str, topic: str = TOPIC,
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None,
                 min_partitions: int | None = None,
                 group_id_prefix: str = "shopstream", **options: str) -> DataFrame:
    """Unbounded read of a live topic, from the earliest offset by default.

    ``max_offsets_per_trigger`` bounds each micro-batch, which bounds the
    memory of every per-batch step downstream.  ``min_partitions`` (default:
    the cluster's cores) splits each micro-batch's offset ranges so that
    decoding uses every core rather than one task per topic partition.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("groupIdPrefix", group_id_prefix)
              .option("minPartitions", str(min_partitions or spark.sparkContext.defaultParallelism))
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return messages_from_records(reader.load(), topic)


def topic_file_stream(spark: SparkSession, path: str, topic: str = TOPIC,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of a topic landed as Parquet files in record shape.

    ``path`` is a folder or glob; each new file is picked up once, in file
    order, ``max_files_per_trigger`` files per micro-batch.
    """
    reader = spark.readStream.schema(TOPIC_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return messages_from_records(reader.parquet(path), topic)
