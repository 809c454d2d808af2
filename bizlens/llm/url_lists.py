"""URL filtering against dated lists, as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tasks that share the captures of one host when listed patterns are looked up.
SPREAD = 32


def host_of(url: Column) -> Column:
    """Lower-case host without user, port or a trailing dot; empty if there is none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]*?)\.?(?::[0-9]*)?(?:[/?#]|$)", 1))


def path_steps(url: Column) -> Column:
    """The non-empty parts of a URL's path."""
    return F.filter(F.split(F.regexp_extract(url, r"^[^:]+://[^/?#]*/([^?#]*)", 1), "/"), lambda s: s != "")


def listed_pattern(entry: Column) -> Column:
    """A list entry in the form that ``patterns_of`` gives: without scheme, user, port, wildcard or slashes at its end."""
    address = F.regexp_replace(F.trim(entry), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//|^\*?\.", "")
    url = F.concat(F.lit("http://"), address)
    return F.array_join(F.concat(F.array(host_of(url)), path_steps(url)), "/")


def patterns_of(url: Column) -> Column:
    """List patterns that would cover a URL: its host, each parent domain, and the host with each leading part of the path."""
    labels = F.split(host_of(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = path_steps(url)
    depths = F.filter(F.sequence(F.lit(0), F.size(steps)), lambda i: i > 0)
    prefixes = F.transform(depths, lambda i: F.concat(host_of(url), F.lit("/"), F.array_join(F.slice(steps, 1, i), "/")))
    return F.array_distinct(F.concat(domains, prefixes))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, since, until, listed) of each change of a pattern: it holds until the next one.

    ``entries`` has the columns pattern, changed_at and listed (false takes the
    pattern off the list). Of entries with the same pattern and time, a listing
    counts over a removal. Entries with a null pattern or time are ignored, and
    so are those that repeat what holds already, as daily copies of a list do.
    Case counts in a pattern's path, as in URLs, but not in its host. An entry
    may be written as a URL; one with a query names a single address, not all
    below it, and is ignored.
    """
    dated = entries.where("pattern IS NOT NULL AND changed_at IS NOT NULL AND NOT contains(pattern, '?')").groupBy(
        listed_pattern(F.col("pattern")).alias("pattern"), F.col("changed_at").alias("since")).agg(F.max("listed").alias("listed"))
    history = Window.partitionBy("pattern").orderBy("since")
    states = dated.select("pattern", "since", F.coalesce("listed", F.lit(False)).alias("listed"))
    changes = states.withColumn("before", F.lag("listed").over(history)).where("before IS NULL OR before != listed")
    return changes.select("pattern", "since", F.lead("since").over(history).alias("until"), "listed")


def check_urls(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with the columns blocked and listed_as (the patterns that covered the URL at its fetch time).

    A pattern is a domain, which covers its subdomains, or a host with the
    leading part of a path; see ``patterns_of``. A capture without a URL or a
    time cannot be checked: blocked is null. Input columns named blocked or
    listed_as are replaced, others stay. Repeated captures are checked once and
    all returned.
    """
    columns = [c for c in captures.columns if c not in ("blocked", "listed_as")]
    rows = captures.select(F.struct(*columns).alias("capture"), F.col(url_col).alias("url"), F.col(time_col).cast("timestamp").alias("at"))
    asked = rows.select("url", "at").where("url IS NOT NULL AND at IS NOT NULL").distinct()
    points = asked.select(F.explode(patterns_of(F.col("url"))).alias("pattern"), "at", "url")
    # Each pattern meets its URLs in SPREAD places, so that a host with much of the crawl is not left to one task,
    # even if it was crawled in one go. A pattern changes seldom, so its intervals are few to copy and to compare.
    places = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("place")
    listed = validity_intervals(entries).where("listed").select("pattern", "since", "until", places)
    placed = points.withColumn("place", F.pmod(F.hash("url", "at"), F.lit(SPREAD)))
    active = placed.join(listed, ["pattern", "place"]).where("since <= at AND (until IS NULL OR at < until)")
    matches = active.groupBy("url", "at").agg(F.sort_array(F.collect_set("pattern")).alias("listed_as"))
    checkable = F.col("url").isNotNull() & F.col("at").isNotNull()
    return rows.join(matches, ["url", "at"], "left").select(
        "capture.*", F.when(checkable, F.col("listed_as").isNotNull()).alias("blocked"),
        F.coalesce("listed_as", F.array().cast("array<string>")).alias("listed_as"))
