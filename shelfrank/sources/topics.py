"""Streaming sources for Kafka topics and directories of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_update_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to the columns of :data:`shelfrank.schema.UPDATE_MESSAGE_SCHEMA`."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("sent_at"),
    )


def read_kafka_updates(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest"
) -> DataFrame:
    """Stream update messages from a Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``starting_offsets`` only applies to the first run; later runs resume from the checkpoint.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    return to_update_messages(spark.readStream.load(format="kafka", **options))


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files in the directory ``path``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
