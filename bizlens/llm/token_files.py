"""Token ids as Parquet list columns, laid out for selective reads.

Documents lie in ascending id order across and within the files. Ids and
positions ascend, so they are delta-encoded; token ids come from one
vocabulary, so a dictionary packs them to 16 bits or less. Small pages with
page indexes let a reader fetch a few documents' tokens, or the metadata alone,
without decoding the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from bizlens.llm.tokens import read_vocabulary, text_encoder

END_TOKEN = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 64 << 10


def write_token_files(
    docs: DataFrame, path: str, vocabulary_path: str | None = None, end_token: int = END_TOKEN,
    id_col: str = "doc_id", text_col: str = "text", row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES,
) -> None:
    """Encode every row of ``docs`` and write it to the new folder ``path``.

    File columns: doc_id, start (token ids before the document in its file),
    n_tokens and tokens (with ``end_token`` last). A null text counts as empty;
    null ids come first; rows that repeat an id are separate documents. No
    documents give a folder whose files hold no rows.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    end = end_token.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = text_encoder(vocabulary), 0
        for batch in batches:
            ids = [encoder.encode(t.as_py()) + end for t in batch.column(1)]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            tokens = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts), pa.array(sizes), tokens], names=schema.names)

    schema = StructType([
        StructField("doc_id", docs.schema[id_col].dataType), StructField("start", LongType()),
        StructField("n_tokens", LongType()), StructField("tokens", ArrayType(IntegerType())),
    ])
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(run, schema).write.options(**{
        "compression": "zstd",
        "parquet.writer.version": "v2",
        "parquet.block.size": str(row_group_bytes),
        "parquet.page.size": str(page_bytes),
        "parquet.enable.dictionary": "true",
        "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#start": "false",
        "parquet.enable.dictionary#n_tokens": "false",
    }).parquet(path)


def _placed(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` with ``start`` counted over all files in document order instead of within their file."""
    totals = files.groupBy("file").agg(F.max(F.col("start") + F.col("n_tokens")).alias("total"))
    # One row per file: the task's number in its name gives the order.
    order = Window.orderBy(F.regexp_extract("file", r"part-(\d+)", 1).cast("int"), "file")
    firsts = totals.select("file", (F.sum("total").over(order) - F.col("total")).alias("first"))
    return rows.join(firsts, "file").withColumn("start", F.col("first") + F.col("start")).drop("file", "first")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("doc_id", "start", "n_tokens", "tokens", F.col("_metadata.file_name").alias("file"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) of a folder, with ``start`` counted over all files in document order.

    Filters on doc_id reach the files' page indexes, and only selected columns are read.
    """
    rows = _files(spark, path)
    return _placed(rows, rows)


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of a folder of token files.

    The checksum is the unsigned CRC-32 of a document's ids as little-endian
    32-bit integers. It is taken where the files are read, so no tokens are
    shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        for batch in batches:
            lists = batch.column(3)
            values, offsets = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64()), batch.column(4)], names=schema.names)

    rows = _files(spark, path)
    fields = {field.name: field for field in rows.schema.fields}
    schema = StructType([fields["doc_id"], fields["start"], fields["n_tokens"], StructField("ids_crc32", LongType()), fields["file"]])
    return _placed(rows.mapInArrow(run, schema), rows)
