"""Resolution of not-modified captures in web archives.

A crawler that is told "not modified" stores a revisit record without a body.
It stands for the latest earlier full response of the same address.  The join
finds that response, checks that the validators of both records agree, and
updates the stored headers with those that a 304 reply may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.session import checkpoint_root

# Query parameters that say where a reader came from, not what is read.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|msclkid|ref|sessionid)(=|$)"
# Header fields that describe one message or its body, so a 304 reply cannot change them in the stored response.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """One key for all spellings of an address; null for null and blank ones.

    Scheme, ``www.``, default port, fragment, trailing slash and tracking
    parameters are dropped, the host is put in lower case and the remaining
    parameters are sorted.
    """
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1)), r"^www\d?\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~F.lower(p).rlike(TRACKING))
    key = F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))
    return F.when(key != "", key)


def _same(a: Column, b: Column) -> Column:
    """Whether two validators agree; null where one record has none."""
    return F.regexp_replace(a, "^W/", "") == F.regexp_replace(b, "^W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per capture, revisits with the response they stand for.

    Input: ``record_id`` (of any orderable type), ``url``, ``captured_at``,
    ``revisit`` (boolean), ``headers`` (map with names in lower case) and
    ``digest`` of the body.  Output: ``record_id, url_key, captured_at,
    outcome, source_id, digest, headers``.  The outcome is ``response`` for a
    full response, ``resolved``, ``changed`` if entity tag, modification time or
    digest contradict the earlier response, or ``missing`` if there is none;
    only resolved revisits have a ``source_id``.  Responses taken at the same
    instant count as earlier; of several, the greatest id is used.  Records
    without address or time are never matched.

    Captures are sorted by address and time into slices of equal size.  The
    search runs within each slice, and what a slice needs from earlier ones is
    a single response per address, so an address with very many captures is
    spread over many tasks.
    """
    checkpoint_root(captures.sparkSession)
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at",
        F.coalesce(F.col("revisit"), F.lit(False)).alias("revisit"), "headers", "digest")
    order = ["captured_at", "revisit", "record_id"]
    known = F.col("url_key").isNotNull() & F.col("captured_at").isNotNull()
    placed = (rows.where(known).repartitionByRange("url_key", *order)
              .withColumn("slice", F.spark_partition_id()).checkpoint())
    response = F.when(~F.col("revisit"), F.struct("record_id", "headers", "digest"))

    within = Window.partitionBy("url_key", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = placed.where("NOT revisit").groupBy("url_key", "slice").agg(
        F.max_by(F.struct("record_id", "headers", "digest"), F.struct(*order)).alias("last"))
    spread = placed.groupBy("url_key", "slice").agg(F.lit(1).alias("one"))
    before = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (spread.join(ends, ["url_key", "slice"], "left")
               .select("url_key", "slice", F.last("last", ignorenulls=True).over(before).alias("earlier"))
               .where("earlier IS NOT NULL"))
    found = (placed.withColumn("near", F.last(response, ignorenulls=True).over(within))
             .join(carried, ["url_key", "slice"], "left")
             .withColumn("source", F.when(F.col("revisit"), F.coalesce("near", "earlier"))).drop("near", "earlier", "slice"))
    lost = rows.where(~known | known.isNull()).withColumn("source", F.lit(None).cast(found.schema["source"].dataType))
    return _merged(found.unionByName(lost))


def _merged(found: DataFrame) -> DataFrame:
    own, stored = F.coalesce("headers", F.create_map().cast("map<string,string>")), F.col("source.headers")
    agree = F.coalesce(_same(own["etag"], stored["etag"]), own["last-modified"] == stored["last-modified"], F.lit(True)) \
        & F.coalesce(F.col("digest") == F.col("source.digest"), F.lit(True))
    outcome = (F.when(~F.col("revisit"), "response").when(F.col("source").isNull(), "missing")
               .when(agree, "resolved").otherwise("changed"))
    fresh = F.map_filter(own, lambda k, v: ~k.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter(F.coalesce(stored, F.create_map().cast("map<string,string>")),
                                       lambda k, v: ~F.map_contains_key(fresh, k)), fresh)
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", "outcome",
        F.when(resolved, F.col("source.record_id")).alias("source_id"),
        F.when(resolved, F.col("source.digest")).otherwise(F.col("digest")).alias("digest"),
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"))
