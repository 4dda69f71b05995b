"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the Spark session, the documents that the stage before it kept, and the
folder of the input tables.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.llm import line_dedup, mixing, packing, quality_rules, simhash
from chainmart.session import delete_dir, new_run_dir


def drop_rejected(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the base check and the rules learned from the labelled ones."""
    rules = quality_rules.fit_quality_rules(docs, spark.read.parquet(f"{base}/labels.parquet"))
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return quality_rules.judge_quality(rows, rules).where("_kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without lines that an earlier document or line already has; ``n_chars`` follows the text."""
    return line_dedup.deduplicate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_component(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Each document as many times as its source's target weight asks for."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The place of every document's tokens in sequences of fixed length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", drop_rejected),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over ``documents``; each result is written to the shared folder and read again."""
    docs, folder, last = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus"), None
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        if last is not None:
            delete_dir(spark, last)
        docs, last = spark.read.parquet(path), path
    return docs
