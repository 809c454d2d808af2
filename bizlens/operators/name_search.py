"""Search for company names that forgives typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions.text import nfkc

MAX_DISTANCE = 2
# Bytes of shortened texts that one task sorts.
TASK_BYTES = 64 << 20


def compared_name(column: Column) -> Column:
    """A name as it is compared: NFKC, lower case, no white space around it."""
    return F.regexp_replace(F.lower(nfkc(column)), r"(?U)^\s+|\s+$", "")


def without_letters(text: Column, most: int) -> Column:
    """The text and every text left after taking out up to ``most`` letters."""
    found = F.array(text)
    for _ in range(most):
        shorter = F.flatten(F.transform(found, lambda t: F.transform(
            F.filter(F.sequence(F.lit(0), F.char_length(t)), lambda i: i > 0),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))))))
        found = F.array_distinct(F.concat(found, shorter))
    return found


def _tasks(tables: dict[str, DataFrame], most: int) -> int:
    """The number of tasks that share the shortened texts of all tables: a text of n letters has about n ** most / most."""
    total = 0
    for column, table in tables.items():
        size = F.pow(F.char_length(column) + 1, F.lit(most)) / most * (F.octet_length(column) + 48)
        total += table.agg(F.sum(size)).first()[0] or 0
    return 1 + int(total / TASK_BYTES)


def _within(searches: DataFrame, names: DataFrame, distance: int) -> DataFrame:
    """(text, name, distance) of all pairs of different texts and names at most ``distance`` (1 or 2) apart.

    Spark sees only the short lists of texts, not the many keys made of them, so it
    would broadcast the keys or give them to a few tasks. The tasks are counted here,
    and pairs that are too far apart are dropped where they meet.
    """
    tasks = _tasks({"text": searches, "name": names}, distance)

    def keyed(table: DataFrame, column: str) -> DataFrame:
        keys = F.explode(without_letters(F.col(column), distance)).alias("key")
        return table.repartition(tasks, column).select(column, keys).select(column, F.xxhash64("key").alias("key")).repartition(tasks, "key")

    pairs = keyed(searches, "text").hint("merge").join(keyed(names, "name"), "key").select("text", "name")
    near = pairs.withColumn("distance", F.levenshtein("text", "name", distance)).where("distance >= 0")
    return near.repartition(tasks, "text").distinct()


def match_names(searches: DataFrame, accounts: DataFrame) -> DataFrame:
    """(search_id, customer_id, distance): the accounts whose name is nearest to each search text, within ``MAX_DISTANCE`` errors.

    An error is a letter inserted, deleted or replaced. Two texts at most d errors
    apart become equal when up to d letters are taken out of each, so candidates
    meet in a plain equality join, and different texts only once, however many
    accounts share a name. Texts are tried with one error first: only those that
    found nothing go on to two, which takes far more keys.
    """
    names = accounts.select("customer_id", compared_name(F.col("company_name")).alias("name")).checkpoint()
    texts = searches.select("text").where("text IS NOT NULL").distinct().checkpoint()
    known = names.select("name").where("name IS NOT NULL").distinct().checkpoint()
    exact = texts.join(known, F.col("text") == F.col("name")).withColumn("distance", F.lit(0))
    found = [exact]
    for distance in range(1, MAX_DISTANCE + 1):
        texts = texts.join(found[-1].select("text"), "text", "left_anti")
        found.append(_within(texts, known, distance).checkpoint())
    matches = found[0].unionByName(found[1]).unionByName(found[2])
    # Names compress so well that Spark takes long tables for small ones and would broadcast them.
    return searches.join(matches.hint("merge"), "text").join(names.hint("merge"), "name").select("search_id", "customer_id", "distance")
