"""Streaming readers over landing folders.

In production the block and price topics are read with the Kafka source; any
``readStream`` format works as long as it yields the declared columns.  Here the
default is a folder of Parquet files, picked up oldest first.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def merge_token(spark: SparkSession, checkpoint: str, epoch_id: int) -> str:
    """A name for one micro-batch of one stream; batch numbers start again with a new checkpoint."""
    stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"{stream}-{epoch_id}"


def start_stateful(spark: SparkSession, writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Start a stream that keeps state, with at most one partition of state for each core.

    Every micro-batch stores files for each partition of state, however little has changed, so the
    many shuffle partitions that suit a large batch job would take most of a stream's time.  A
    restarted stream keeps the number that its checkpoint began with.
    """
    setting = "spark.sql.shuffle.partitions"
    partitions = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(partitions), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start(path)  # the stream takes its own copy of the settings here
    finally:
        spark.conf.set(setting, partitions)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
