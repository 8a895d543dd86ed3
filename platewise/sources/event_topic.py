"""The app's event topic as a batch replay or a stream.

With broker options the Kafka source is used (the deployment must add the
``spark-sql-kafka-0-10`` package matching its Spark version).  Without
them, a Parquet file or folder of records with the broker's columns stands
in for the topic; appending files to the folder appends records.  For a
topic with few partitions, the option ``minPartitions`` splits the reading
over more tasks; ``kafka.retries`` sets how often a failed send is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.events import RECORD_SCHEMA
from platewise.sources.tables import stream_table


def read_topic(spark: SparkSession, path: str | None = None, kafka: dict[str, str] | None = None) -> DataFrame:
    """Replay every record from the earliest offset to the latest, as a batch."""
    if kafka:
        return (
            spark.read.format("kafka")
            .options(**{"startingOffsets": "earliest", "endingOffsets": "latest", **kafka})
            .load()
            .selectExpr("key", "value", "topic", "partition", "offset", "timestamp", "timestampType AS timestamp_type")
        )
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def stream_topic(
    spark: SparkSession,
    path: str | None = None,
    kafka: dict[str, str] | None = None,
    starting: str = "latest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records as a stream.  A broker subscription starts at ``starting`` offsets."""
    if kafka:
        return (
            spark.readStream.format("kafka")
            .options(**{"startingOffsets": starting, **kafka})
            .load()
            .selectExpr("key", "value", "topic", "partition", "offset", "timestamp", "timestampType AS timestamp_type")
        )
    return stream_table(spark, path, RECORD_SCHEMA, max_files_per_trigger)


def publish(events: DataFrame, path: str | None = None, kafka: dict[str, str] | None = None) -> None:
    """Write (key, value) event records to the topic: Kafka when configured, else append to a Parquet folder."""
    if kafka:
        events.write.format("kafka").options(**{"kafka.retries": "12", **kafka}).save()
    else:
        events.write.mode("append").parquet(path)
