"""Log messages grouped by template."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.monitoring import unique_logs

VARIABLE = "<*>"
# A word is fixed at its position if at least one in this many messages has it there.
FIXED_SHARE = 100


def message_templates(logs: DataFrame, fixed_share: int = FIXED_SHARE) -> DataFrame:
    """Templates with their messages, failures and first and last time.

    A template keeps the words that many messages have at the same position and
    writes ``VARIABLE`` for the others. At most ``fixed_share`` words can be fixed
    at one position, so the table of fixed words stays small however many
    messages and different words there are.
    """
    rows = unique_logs(logs, "ts", "success", "message")
    words = F.split("message", " ", -1)
    # Equal messages are counted before they are cut up.
    counted = rows.groupBy("message").agg(F.count("*").alias("n"))
    placed = counted.select("n", F.posexplode(words).alias("position", "word")).groupBy("position", "word").agg(F.sum("n").alias("n"))
    total = rows.agg(F.count("*").alias("total"))
    frequent = placed.join(F.broadcast(total)).where(F.col("n") * fixed_share >= F.col("total"))
    by_position = frequent.groupBy("position").agg(F.collect_list("word").alias("words")).agg(
        F.map_from_entries(F.collect_list(F.struct("position", "words"))).alias("fixed"))
    fixed = F.col("fixed")
    template = F.array_join(F.transform(words, lambda word, at: F.when(
        F.coalesce(F.array_contains(F.try_element_at(fixed, at), word), F.lit(False)), word).otherwise(VARIABLE)), " ")
    return rows.join(F.broadcast(by_position)).groupBy(template.alias("template")).agg(
        F.count("*").alias("messages"), F.count_if(~F.col("success")).alias("failures"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
