"""Paced ingest of block fetches: a backlog drains in bounded micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainmart import schemas
from chainmart.plans.store import path_exists
from chainmart.streaming.sources import read_stream, run_to_end


def run_paced_block_ingest(spark: SparkSession, blocks_path: str, sink: str, checkpoint: str,
                           rows_per_batch: int = 10) -> DataFrame:
    """Take block fetches from the landing folder in batches of at most ``rows_per_batch``.

    One landing file is read at a time, oldest first, and cut into batches in fetch order,
    whatever its size.  The checkpoint resumes after the last file taken; a repeated file
    gets the same batches.  Each row is recorded with the index of the batch that took it.
    """
    blocks = read_stream(spark, blocks_path, schemas.NODE_BLOCKS, 1)
    next_index: dict[int, int] = {}  # the first index of each file; the sink is only read once, after a start

    def record(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id not in next_index:
            last = None
            if path_exists(spark, sink):
                last = spark.read.parquet(sink).filter(F.col("file") < epoch_id).agg(F.max("batch_index")).first()[0]
            next_index[epoch_id] = 0 if last is None else last + 1
        nth = F.row_number().over(Window.orderBy("fetch_id")) - 1  # over the rows of one file
        index = F.floor(nth / rows_per_batch) + next_index[epoch_id]
        (batch.select("fetch_id", "number", index.cast("bigint").alias("batch_index"))
         .write.mode("overwrite").parquet(f"{sink}/file={epoch_id}"))
        next_index[epoch_id + 1] = next_index.pop(epoch_id) - (-batch.count() // rows_per_batch)

    query = (blocks.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(record).trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(sink).select("fetch_id", "number", "batch_index")
