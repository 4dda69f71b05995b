"""The corpus operators applied to whole tables, with their production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.llm import (credentials, language, licenses, line_dedup, mixing, packing, quality_rules, simhash, spotsigs,
                           token_alignment, url_trust)
from chainmart.llm.text import count_words


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """Counts and the quality verdict of every document, by rules learned from the labelled ones."""
    docs = _table(spark, base, "documents")
    rules = quality_rules.fit_quality_rules(docs, _table(spark, base, "labels"))
    stats, words = F.col("_stats"), F.col("_stats")["words"]
    return quality_rules.judge_quality(docs, rules).select(
        "doc_id", words["n_words"].alias("n_words"), stats["word_chars"].alias("word_chars"),
        stats["n_symbols"].alias("n_symbols"), stats["n_dup_lines"].alias("n_dup_lines"),
        words["n_repeat_words"].alias("n_repeat_words"),
        F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicate_components(_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """What the mix takes of every document, with the size and target of its source."""
    docs = _table(spark, base, "documents")
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mixing.count_copies(sized, mixing.plan_mix(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, base, "documents"))


def remove_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already has."""
    return line_dedup.deduplicate_lines(_table(spark, base, "documents").select("doc_id", "text"), count_col="dropped_lines")


def predict_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document; a quarter of the documents, by a checksum of the id, is never learned from."""
    docs, pieces = _table(spark, base, "documents"), language.load_pieces()
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    languages, chances = language.learn_languages(docs, ~held_out, pieces)
    found = language.identify_languages(docs, languages, chances, pieces)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The licence families that every document names, and each notice found in it."""
    docs = _table(spark, base, "documents")
    found = licenses.scan_licenses(docs, licenses.fit_on_documents(docs))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")


def fingerprint_edits(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint, and how alike it stays when the last quarter of the text is replaced.

    The replacement is the start of the next document, so the query also shows how little the
    fingerprints of neighbouring documents have in common.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    blocks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = spotsigs.with_next_document(_table(spark, base, "documents"), {"text": text, "marks": spotsigs.fingerprint(text)}, blocks)
    n_chars = F.length("text")
    replaced = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.left("text", n_chars - replaced), F.left("next.text", replaced))
    return (docs.select("doc_id", "marks", "next.marks", n_chars.cast("long").alias("n_chars"), edited.alias("edited"))
            .toDF("doc_id", "marks", "next_marks", "n_chars", "edited")
            .withColumn("edited_marks", spotsigs.fingerprint(F.col("edited")))
            .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    spotsigs.as_text(F.col("marks")).alias("fingerprint"),
                    spotsigs.as_text(F.col("edited_marks")).alias("edited_fingerprint"),
                    spotsigs.likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
                    spotsigs.likeness(F.col("marks"), F.col("next_marks")).alias("near_next")))


#: Hosts and paths that are blocked or allowed whatever links say.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def filter_urls(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every page's URL, by rule or by the trust of its host."""
    return url_trust.judge_urls(_table(spark, base, "pages"), URL_RULES)


def align_documents(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common their links are."""
    aligned = token_alignment.align_tokens(_table(spark, base, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return token_alignment.weigh_links(aligned.withColumn("groups", digest)).withColumnRenamed("groups", "groups_sha256")


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """The secrets in every document: how many of each strong kind, and the places of all."""
    secrets = credentials.find_credentials(_table(spark, base, "documents").select("doc_id", "text")).drop("text")
    strong = F.filter("secrets", lambda s: s["kind"] < len(credentials.STRONG))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = ((F.size("secrets") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(credentials.STRONG))
    return secrets.select("doc_id", *counts, F.sha2(credentials.spans_text(strong).cast("binary"), 256).alias("base_sha256"),
                          credentials.spans_text(F.col("secrets")).alias("spans"))
