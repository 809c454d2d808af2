"""The corpus operators with standard settings, applied to the tables below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import decontamination, main_text, near_duplicates, packing, quality_rules, repeated_passages, sharding, token_counts, token_files
from bizlens.session import job_dir
from bizlens.sources.tables import table_path

SHARDS = 40
MAX_TOKENS = 2048


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near copies."""
    return near_duplicates.near_duplicates(documents(spark, base_dir), shingle_words=4, max_distance=4)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its coverage and the matching passages."""
    return decontamination.contaminated(documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark")))


def token_file_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and return what the files say: position, size and checksum of each."""
    path = f"{job_dir(spark, 'token_files')}/tokens"
    token_files.write_token_files(documents(spark, base_dir), path)
    return token_files.token_digests(spark, path)


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences of up to 4,096 tokens: each piece with its place and checksum."""
    packed = packing.pack_sequences(documents(spark, base_dir))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    counts = token_counts.token_counts(documents(spark, base_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule measures of every document and whether it is kept."""
    judged = quality_rules.judge_quality(documents(spark, base_dir))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "soft_failed", "host_failure_rate")


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from every document as repeated passages, and a checksum of the words kept."""
    cut = repeated_passages.cut_repeated_passages(documents(spark, base_dir).select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard of 40 and its place there; shard sizes differ by at most one document."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, base_dir).select(
        "doc_id", (F.octet_length(text).cast("long") + 16).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(docs, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every crawled page and its length in characters."""
    found = main_text.extract_main_text(spark.read.parquet(table_path(base_dir, "pages")))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
