"""Quality rules judged per document and per host.

Every document is measured against a few rules. Failures are then added up by
host; a host's failure rate is drawn towards the rate of all hosts by a beta
prior fitted to the hosts themselves, so that a host with few documents is not
condemned for one bad page. Documents of a host that fails go with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bizlens.session import shared_dir

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Soft rules: more than one symbol in ten words, or most lines repeated.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUP_LINES = 0.5
# A host fails when more than this share of its documents is expected to fail.
MAX_HOST_FAILURES = 0.5


def repeated_words(words: list, window: int = 3) -> int:
    """Words inside windows of ``window`` words that occur at least twice."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    numbers: dict = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    keys = ids[:count]
    for at in range(1, window):
        if int(keys.max()) >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(numbers) + ids[at: at + count]
    _, where, times = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.concatenate((times[where] > 1, np.zeros(window - 1, bool)))
    inside = starts.copy()
    for at in range(1, window):
        inside[at:] |= starts[:-at]
    return int(inside.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; words are separated by ASCII white space."""
    if not text:
        return (0,) * len(MEASURES)
    words = text.encode().split()
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    symbols = sum(map(text.count, SYMBOLS))
    return len(words), len(text) - spaces, symbols, len(lines), len(lines) - len(set(lines)), repeated_words(words)


def measured(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """(id, host, *MEASURES) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([measure(t.as_py()) for t in batch.column(2)], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, values.T)], names=schema.names)

    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("host", docs.schema[host_col].dataType)]
                        + [StructField(name, LongType()) for name in MEASURES])
    chosen = [F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text")]
    return docs.select(*chosen).mapInArrow(run, schema)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def soft_failed() -> Column:
    return (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words")) | (
        F.col("n_dup_lines") > MAX_DUP_LINES * F.col("n_lines"))


def host_rates(judged: DataFrame) -> DataFrame:
    """(host, host_documents, host_failure_rate) from the columns host and failed.

    The beta prior has the mean and the spread of the hosts' own rates (method
    of moments), each host counting once however many documents it has; where
    hosts do not differ more than chance explains, all get nearly the mean rate.
    """
    hosts = judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("host_documents"), F.sum(F.col("failed").cast("double")).alias("failures"))
    rate = F.col("failures") / F.col("host_documents")
    n, mean, variance, chance = hosts.agg(
        F.count("*"), F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_documents"))).first()
    if not n:
        return hosts.select("host", "host_documents", rate.alias("host_failure_rate"))
    common = mean * (1 - mean)
    # Variance between hosts beyond that of drawing a host's documents at random.
    between = max(variance - common * chance, common * 1e-4)
    weight = max(common / between - 1, 0.0) if common else 1.0
    shrunk = (F.col("failures") + weight * mean) / (F.col("host_documents") + weight)
    return hosts.select("host", "host_documents", shrunk.alias("host_failure_rate"))


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    max_host_failures: float = MAX_HOST_FAILURES,
) -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    Columns: id, n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words, base_failed, soft_failed, host_failure_rate and kept. A
    document is kept if it passes all rules and its host does not fail. A null
    text has no words and fails; a document without a host is judged by its own
    rules only. Repeated rows are judged, and counted for their host, each.
    """
    shared_dir(docs.sparkSession)
    judged = measured(docs, id_col, text_col, host_col).withColumns({"base_failed": base_failed(), "soft_failed": soft_failed()})
    judged = judged.withColumn("failed", F.col("base_failed") | F.col("soft_failed")).checkpoint()
    host_passes = F.coalesce(F.col("host_failure_rate") <= max_host_failures, F.lit(True))
    return judged.join(host_rates(judged), "host", "left").select(
        F.col("id").alias(id_col), *MEASURES, "base_failed", "soft_failed", "host_failure_rate",
        (~F.col("failed") & host_passes).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source", **settings) -> DataFrame:
    """``docs`` without the rows that are not kept, each judged by its own text whatever its id."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"), F.col(host_col).alias("source"))
    return judge_quality(whole, "row", **settings).where("kept").select("row.*")
