"""Resolution of "not modified" captures in web archives.

A crawler that asks again for a page it knows may be told that nothing changed
(status 304) and stores a revisit without content. Such a record takes its
content from the latest earlier full response for the same URL, if the
validators show that this is the version meant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.history import latest_before

HEADERS = "array<struct<name:string,value:string>>"
# Headers that describe the stored body or one connection; those of a 304 answer never replace them.
BOUND_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """A URL without what does not change the page: scheme, "www.", default port, fragment, case of the host, final slash."""
    bare = F.regexp_replace(url, r"^\s+|#.*$|\s+$", "")
    bare = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, r"^www[0-9]*\.", ""), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/$", ""))


def header(headers: Column, name: str) -> Column:
    """Value of the first header called ``name``, whatever its case; null if absent."""
    return F.try_element_at(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(1))["value"]


def merge_headers(stored: Column, update: Column) -> Column:
    """Stored headers with those of a 304 answer in place of their namesakes, except for ``BOUND_HEADERS``."""
    def name(h):
        return F.coalesce(F.lower(h["name"]), F.lit(""))

    permitted = F.filter(F.coalesce(update, F.array().cast(HEADERS)), lambda h: ~name(h).isin(*BOUND_HEADERS))
    replaced = F.transform(permitted, name)
    return F.concat(F.filter(F.coalesce(stored, F.array().cast(HEADERS)), lambda h: ~F.array_contains(replaced, name(h))), permitted)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per capture with status 304, repeated ones included.

    ``captures`` has record_id, url, fetched_at, status and headers (name and
    value pairs); other columns are ignored. The result has record_id, url,
    fetched_at, outcome, response_id, response_at and headers.

    Outcome is "resolved" if the latest earlier full response (status 200) has
    the revisit's ETag, weak or strong, or, without an ETag, its Last-Modified
    date, or if the revisit names neither. It is "changed" if they differ, and
    "no response" if no full response is earlier or the URL or time is null.
    Only resolved revisits have a response and merged headers. Of responses
    fetched at the same moment, the one with the greatest record_id counts.
    """
    rows = captures.select(
        "record_id", "url", F.col("fetched_at").cast("timestamp").alias("at"), "status", F.col("headers").cast(HEADERS).alias("headers"),
        canonical_url(F.col("url")).alias("key"))
    points = rows.where("status = 304").select("key", "at", F.struct("record_id", "url", "headers").alias("point"))
    responses = rows.where("status = 200").select("key", "at", F.struct("record_id", "at", "headers").alias("event"))
    found = latest_before(points, responses, inclusive=False)

    sent, stored = F.col("point.headers"), F.col("event.headers")
    tag, date = header(sent, "etag"), header(sent, "last-modified")

    def strong(value):
        return F.regexp_replace(value, "^W/", "")

    same = F.when(tag.isNotNull(), strong(tag).eqNullSafe(strong(header(stored, "etag")))).when(
        date.isNotNull(), date.eqNullSafe(header(stored, "last-modified"))).otherwise(True)
    outcome = F.when(F.col("event").isNull(), "no response").when(same, "resolved").otherwise("changed")
    judged = found.withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    return judged.select(
        "point.record_id", "point.url", F.col("at").alias("fetched_at"), "outcome",
        F.when(resolved, F.col("event.record_id")).alias("response_id"), F.when(resolved, F.col("event.at")).alias("response_at"),
        F.when(resolved, merge_headers(stored, sent)).alias("headers"))
