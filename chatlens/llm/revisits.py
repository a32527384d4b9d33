"""Resolving not-modified revisits in web archives.

A crawler that gets "304 Not Modified" stores a revisit record without the page.
To read such a capture, one needs the latest full response of the same url
before it, provided that its validators say that it is the same content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A url's captures are put in order within blocks of this many seconds, so that
# one url that is captured all the time does not fall to a single task.
BLOCK_SECONDS = 600

# Fields that describe the stored body or the connection. A 304 response does not
# change them (RFC 9111, sections 3.1 and 3.2).
FIXED_FIELDS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]


def canonical_url(url: Column) -> Column:
    """One spelling for a url's captures: no scheme, lower-case host, no default port, fragment or slash at the end of the path."""
    bare = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"(?s)^[^/?]*([^?]*)", 1), r"/\z", "")
    return F.concat(host, path, F.regexp_extract(bare, r"(?s)^[^?]*(.*)", 1))


def field_names_lowered(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ only in case the first in code order stays."""
    entries = F.coalesce(F.array_sort(F.map_entries(headers)), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    first = F.filter(entries, lambda e, i: F.array_position(names, F.lower(e["key"])) == i + 1)
    return F.map_from_entries(F.transform(first, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))


def merged_headers(stored: Column, update: Column) -> Column:
    """Stored headers brought up to date by those of a 304 response, as a cache does it."""
    new = F.map_filter(update, lambda name, _: ~name.isin(FIXED_FIELDS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(new, name)), new)


def _same_content(stored: Column, revisit: Column) -> Column:
    """Whether validators agree: entity tags if both have one, else dates; null if nothing compares."""

    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")  # weak tags suffice for an unchanged page

    return F.coalesce(tag(stored) == tag(revisit), stored["last-modified"] == revisit["last-modified"])


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The full response behind every revisit record.

    ``records`` has ``record_id``, ``url``, ``captured_at`` (timestamp), ``kind``
    (``response`` or ``revisit``), ``status`` and ``headers`` (map of strings);
    responses other than status 200 are not full. Returns, for each revisit,
    ``record_id, url, captured_at, response_id, outcome, headers``. The response
    is the latest one strictly before the revisit, of equal times the one with
    the highest id. ``outcome`` is

    * ``resolved``: the validators agree, or there are none to compare; the
      headers are merged,
    * ``changed``: they differ, so the stored page is not what the crawler saw,
    * ``missing``: no earlier response, or the revisit has no url or time.

    In the last two cases the revisit's own headers are returned.
    """
    own = records.select(
        "record_id",
        "url",
        "captured_at",
        canonical_url(F.col("url")).alias("page"),
        F.unix_micros("captured_at").alias("at"),
        F.floor(F.unix_seconds("captured_at") / BLOCK_SECONDS).alias("block"),
        (F.col("kind") == "revisit").alias("is_revisit"),
        ((F.col("kind") == "response") & (F.col("status") == 200)).alias("is_full"),
        field_names_lowered(F.col("headers")).alias("headers"),
    ).where("is_revisit or is_full")
    response = F.when(F.col("is_full"), F.struct("record_id", "headers"))
    order = F.when(F.col("is_full"), F.struct("at", "record_id"))
    latest = F.max_by(response, order)

    blocks = own.where("is_full and page is not null and at is not null").groupBy("page", "block")
    closing = blocks.agg(F.max(F.struct("at", "record_id")).alias("last"), latest.alias("response"))
    # What each block with revisits finds on arrival: the last response of the blocks before.
    asked = own.where("is_revisit").select("page", "block").distinct()
    both = closing.join(asked, ["page", "block"], "full")
    earlier = Window.partitionBy("page").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    arriving = both.select("page", "block", F.last("response", ignorenulls=True).over(earlier).alias("carried"))

    before = Window.partitionBy("page", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = own.withColumn("within", latest.over(before)).where("is_revisit").join(arriving, ["page", "block"], "left")
    stored = F.when(F.col("page").isNotNull() & F.col("at").isNotNull(), F.coalesce("within", "carried"))
    matched = found.withColumn("stored", stored).withColumn("same", _same_content(F.col("stored.headers"), F.col("headers")))
    outcome = F.when(F.col("stored").isNull(), "missing").when(~F.coalesce("same", F.lit(True)), "changed").otherwise("resolved")
    return matched.select(
        "record_id",
        "url",
        "captured_at",
        F.col("stored.record_id").alias("response_id"),
        outcome.alias("outcome"),
        F.when(outcome == "resolved", merged_headers(F.col("stored.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
    )
