"""Clean a document corpus and pack it into training sequences.

Each stage takes (spark, docs, base_dir), where docs has the columns of the
documents table and base_dir holds the tables a stage compares with. All but
the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.decontamination import remove_contaminated
from bizlens.llm.near_duplicates import near_duplicates
from bizlens.llm.packing import pack_sequences
from bizlens.llm.quality_rules import keep_good
from bizlens.llm.repeated_passages import cut_repeated_passages
from bizlens.session import job_dir
from bizlens.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a failing host."""
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest id, or with a null id if the group has no other.

    Ids may repeat or be null, so rows are told apart by a number of their own.
    It must not change between reads, which is why the numbered rows are written.
    """
    path = f"{job_dir(spark, 'near_copies')}/rows"
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    docs.select(row.alias("row"), F.struct(*docs.columns).alias("doc")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows.select("row", "doc.text"), shingle_words=4, max_distance=4, id_col="row")
    copies = groups.where("row.number != component_id.number").select("row.number")
    return rows.withColumn("number", F.col("row.number")).join(copies, "number", "left_anti").select("doc.*")


def passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that repeat; drop documents of which nothing is left."""
    cut = cut_repeated_passages(docs).where("n_removed < n_words OR n_words = 0")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(table_path(base_dir, "benchmark"))).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into sequences of up to 4,096 tokens."""
    return pack_sequences(docs, capacity=4096)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_copies),
    ("repeated passages", passages),
    ("benchmark decontamination", benchmark),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written to the shared folder and read back."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
