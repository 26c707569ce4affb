"""Resolution of not-modified revisits in web archives.

A crawler that asks for a page again and hears "not modified" stores a revisit
record without a body.  Each revisit is resolved to the latest earlier full
response of the same canonical URL, if its validators agree, and gets that
response's headers, updated as a cache would update them.

The as-of join runs on ids, times and URLs only.  A URL's records are cut into
periods: within a period a window finds the latest response, and what earlier
periods leave behind is one row each.  So a URL with a large part of all records
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A "not modified" answer can't change headers that describe the stored body or
# the connection.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")

PERIOD_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """A URL's form for comparison: without scheme, ``www.``, default port,
    fragment and a slash at the end of the path; host in lower case; parameters
    sorted.  Null stays null."""
    parts = r"(?is)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*?)(?::(?:80|443))?([/][^?#]*|)(?:\?([^#]*))?(?:#.*)?$"
    host, path, query = (F.regexp_extract(url, parts, i) for i in (1, 2, 3))
    sorted_query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: p != "")), "&")
    joined = F.concat(F.lower(host), F.regexp_replace(path, "/+$", ""), F.when(sorted_query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)))
    return F.when(host == "", F.trim(url)).otherwise(joined)


def validators_agree(revisit: Column, response: Column) -> Column:
    """Do the headers of a revisit confirm those of a response?  An ETag on both
    decides (weak and strong forms are equal); without, Last-Modified on both;
    without either, nothing contradicts."""
    etags = [F.regexp_replace(h["etag"], "^W/", "") for h in (revisit, response)]
    return F.coalesce(etags[0] == etags[1], revisit["last-modified"] == response["last-modified"], F.lit(True))


def merged_headers(response: Column, revisit: Column) -> Column:
    """The response's headers, with those of the revisit put in their place
    where a "not modified" answer may change them."""
    empty = F.create_map().cast("map<string,string>")
    news = F.map_filter(F.coalesce(revisit, empty), lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter(F.coalesce(response, empty), lambda name, _: ~F.map_contains_key(news, name))
    return F.map_concat(kept, news)


def _lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that then coincide, the first counts."""
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    pairs = F.map_entries(headers)
    return F.map_from_arrays(names, F.transform(names, lambda name: F.filter(pairs, lambda p: F.lower(p["key"]) == name)[0]["value"]))


def resolve_revisits(records: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """One row per revisit record: ``record_id``, ``url``, ``captured_at``,
    ``refers_to``, ``outcome`` and ``headers``.

    ``records`` has ``record_id``, ``kind`` (``response`` or ``revisit``; others
    are ignored), ``url``, ``captured_at`` and ``headers`` (a map).  ``outcome`` is
    ``resolved``, ``changed`` if the latest earlier response has other validators,
    or ``missing`` if there is none, which holds for every revisit without a URL
    or a time.  Only resolved revisits get ``refers_to`` and the merged headers;
    the others keep their own.  The body stays with the record named by
    ``refers_to``.  Of responses captured at the same time the largest id counts; a
    response at the very time of the revisit is not earlier.
    """
    known = records.where("kind in ('response', 'revisit')").select(
        "record_id", "kind", "url", "captured_at", _lower_names(F.col("headers")).alias("headers"))
    times = known.select("record_id", "kind", canonical_url(F.col("url")).alias("page"), "captured_at")
    usable = times.where("page is not null and captured_at is not null").withColumn(
        "micros", F.unix_micros(F.col("captured_at").cast("timestamp"))).withColumn(
        "period", F.floor(F.col("micros") / (period_seconds * 1_000_000)))
    response = F.when(F.col("kind") == "response", F.struct("captured_at", "record_id"))

    ended = usable.groupBy("page", "period").agg(F.max(response).alias("last"))
    before = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    left_behind = ended.select("page", "period", F.max("last").over(before).alias("carried"))
    # Records of one time see only what came before that time.
    earlier = Window.partitionBy("page", "period").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    latest = (usable.withColumn("within", F.max(response).over(earlier)).where("kind = 'revisit'")
              .join(left_behind, ["page", "period"])
              .select("record_id", F.coalesce("within", "carried")["record_id"].alias("found")))

    responses = known.where("kind = 'response'").select(F.col("record_id").alias("found"), F.col("headers").alias("stored")).dropDuplicates(["found"])
    joined = (known.where("kind = 'revisit'").join(latest.dropDuplicates(["record_id"]), "record_id", "left").join(responses, "found", "left"))
    outcome = (F.when(F.col("found").isNull(), "missing")
               .when(validators_agree(F.col("headers"), F.col("stored")), "resolved").otherwise("changed"))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", F.when(resolved, F.col("found")).alias("refers_to"), "outcome",
        F.when(resolved, merged_headers(F.col("stored"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"))
