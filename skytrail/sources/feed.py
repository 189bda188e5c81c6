"""The raw message feed: one queue delivery per row (msg_id, publish_time, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrail.schemas import FEED_SCHEMA


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a feed table (Parquet)."""
    return spark.read.parquet(path).select(*FEED_SCHEMA.fieldNames())


def stream_feed(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Unbounded read of feed files arriving in a folder, with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Replay text files of SBS lines: one payload per line, in column ``value`` (STRING).

    Lines carry no queue id, so every line counts; sessionize them with
    ``assign_sessions(..., id_col=None)``.
    """
    return spark.read.text(path)


def kafka_records_to_feed(records: DataFrame) -> DataFrame:
    """Kafka records (partition, offset, timestamp, value) as feed rows.

    ``msg_id`` packs the partition and offset into 64 bits (partition in the
    top 23 bits), which is unique per record and equal for a redelivery of it.
    """
    from pyspark.sql import functions as F

    msg_id = F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")
    return records.select(msg_id.alias("msg_id"), F.col("timestamp").alias("publish_time"), F.col("value"))


def stream_kafka_feed(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Unbounded read of a Kafka topic as feed rows; needs Spark's Kafka connector installed."""
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .load()
    )
    return kafka_records_to_feed(records)
