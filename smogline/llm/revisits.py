"""Web archive records that say "not modified", filled from the capture they refer to.

A crawler that gets a 304 answer stores a revisit record without a body. Its
content is that of the latest earlier full response for the same page, if the
validators agree. The answer's headers then replace the stored ones, except
those that describe the body or the connection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.plans.session import stored

#: Headers of a 304 answer that never replace stored ones: they belong to the connection or to the stored body.
FIXED_HEADERS = ("connection", "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization",
                 "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
                 "content-encoding", "content-length", "content-range", "content-type")
#: Query parameters that track visitors and don't change a page.
TRACKING = r"(utm_[a-z]+|gclid|fbclid|sessionid)"
#: Captures of one page are searched in spans of this many seconds, so that no page is the work of one task.
SPAN_SECONDS = 7 * 86_400


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, ``www``, default port, fragment, tracking or final slash."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\.", "")
    rest = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*(.*)$", 1)
    rest = F.regexp_replace(rest, rf"(?i)([?&]){TRACKING}=[^&]*", "$1")
    rest = F.regexp_replace(F.regexp_replace(F.regexp_replace(rest, r"&{2,}", "&"), r"\?&+", "?"), r"[?&]+$", "")
    return F.concat(host, F.regexp_replace(rest, r"/+(\?|$)", "$1"))


def lower_names(headers: Column) -> Column:
    """Headers by names in lower case; of names that differ only in case the last holds."""
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    value = lambda n: F.element_at(F.map_values(F.map_filter(headers, lambda k, _: F.lower(k) == n)), -1)
    return F.map_from_arrays(names, F.transform(names, value))


def latest_before(captures: DataFrame) -> DataFrame:
    """``row, source``: for each revisit, the row of the latest earlier full response with its ``url``.

    From ``row, url, at, full``. Within a span of time the captures are read in
    order. Spans only hand on their last full response. Of captures at the same
    time, full responses come first, then lower rows.
    """
    spans = captures.withColumn("span", F.floor(F.col("at").cast("double") / SPAN_SECONDS))
    mark = F.when(F.col("full"), F.struct("at", "row"))
    last = spans.groupBy("url", "span").agg(F.max(mark).alias("last"))
    earlier = Window.partitionBy("url").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    last = stored(last.select("url", "span", F.last("last", ignorenulls=True).over(earlier).alias("handed")), "spans")
    order = Window.partitionBy("url", "span").orderBy("at", F.desc("full"), "row")
    found = spans.withColumn("own", F.last(mark, ignorenulls=True).over(order)).where("not full")
    return found.join(last, ["url", "span"]).select("row", F.coalesce("own", "handed")["row"].alias("source"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every record of ``records``, with the content of revisits filled in.

    ``records`` has ``record_id, url, captured_at, status, headers`` (a map) and
    ``body``; records with status 304 are revisits and those with 200 full
    responses. Returns ``record_id, url, captured_at, status, headers, body,
    source_id, outcome``. The outcome is ``response`` for records that aren't
    revisits, which return as they are, with header names in lower case.
    Revisits are ``resolved``; or they keep an empty body as ``no_response``
    (none is earlier), ``changed`` (``etag``, or else ``last-modified``, differs
    from the response's) or ``incomplete`` (no address or time). A validator
    that only one side has says nothing, and a weak one (``W/``) equals its strong form. Repeated records are resolved each.
    """
    columns = ["record_id", "url", "captured_at", "status", "headers", "body"]
    rows = stored(records.select(*columns).withColumns({
        "headers": lower_names(F.coalesce("headers", F.create_map().cast("map<string,string>"))),
        "row": F.monotonically_increasing_id()}), "records")
    captures = rows.where("status in (200, 304) and url is not null and captured_at is not null").select(
        "row", canonical_url(F.col("url")).alias("url"), F.col("captured_at").alias("at"), (F.col("status") == 200).alias("full"))
    found = stored(latest_before(captures), "revisits")
    full = rows.join(found.where("source is not null").select(F.col("source").alias("row")).distinct(), "row", "left_semi").select(
        F.col("row").alias("source"), F.col("record_id").alias("source_id"), F.col("headers").alias("old"), F.col("body").alias("content"))
    revisits = rows.where("status = 304").drop("body").join(found, "row", "left").join(full, "source", "left")
    tag, date = (F.regexp_replace(F.col("headers")[h], "^W/", "") != F.regexp_replace(F.col("old")[h], "^W/", "")
                 for h in ("etag", "last-modified"))
    outcome = (F.when(F.col("url").isNull() | F.col("captured_at").isNull(), "incomplete").when(F.col("old").isNull(), "no_response")
               .when(F.coalesce(tag, date, F.lit(False)), "changed").otherwise("resolved"))
    fresh = F.map_filter("headers", lambda k, _: ~k.isin(*FIXED_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda k, _: ~F.coalesce(F.map_contains_key(fresh, k), F.lit(False))), fresh)
    good = F.col("outcome") == "resolved"
    revisits = revisits.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "status", F.when(good, merged).otherwise(F.col("headers")).alias("headers"),
        F.when(good, F.col("content")).alias("body"), F.when(good, F.col("source_id")).alias("source_id"), "outcome")
    others = rows.where("status is null or status <> 304").select(
        *columns, F.lit(None).cast(records.schema["record_id"].dataType).alias("source_id"), F.lit("response").alias("outcome"))
    return others.unionByName(revisits)
