"""Resolve not-modified revisits in web archives to the response they stand for.

A revisit record says that a page had not changed since an earlier fetch, and holds no page. An
as-of join finds the latest earlier full response of the same canonical URL. The validators of
both records then tell whether the page really was the same, and the headers that a not-modified
answer may update are merged into the stored ones.

The join sorts each URL's records by time. One URL may have a third of all records, so time is cut
into slices with about equally many records, and each slice of a URL is sorted by itself. Every
slice is handed the latest response from the slices before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import store_table

#: Records of one time slice, and the most slices that time is cut into.
SLICE_RECORDS, MAX_SLICES = 200_000, 1_000
#: Headers that describe the message they came with. A not-modified answer never updates them.
KEPT_HEADERS = [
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
TRACKING = r"(?:utm_[^=&]*|gclid|fbclid|ref)(?:=[^&]*)?"


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port, fragment, tracking parameters and last slash."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^(?i:https?)://(?i:www\.)?", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    rest = F.regexp_replace(bare, r"^[^/?]*", "")
    rest = F.regexp_replace(rest, rf"(?<=[?&]){TRACKING}(?:&|$)", "")
    return F.concat(F.regexp_replace(host, r":(?:80|443)$", ""), F.regexp_replace(rest, r"/?[?&]?$", ""))


def _lower_names(headers: Column) -> Column:
    """Headers as a map with lower-case names; the last of repeated names counts."""
    entries = F.transform(
        F.coalesce(F.map_entries(headers), F.array()),
        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")),
    )
    names = F.transform(entries, lambda e: e["key"])
    return F.map_from_entries(
        F.filter(
            entries, lambda e, at: ~F.array_contains(F.slice(names, at + 2, F.greatest(F.size(names), F.lit(1))), e["key"])
        )
    )


def _same(mine: Column, theirs: Column) -> Column:
    """Whether two validators agree; NULL if either is missing."""
    return F.regexp_replace(mine, "^W/", "") == F.regexp_replace(theirs, "^W/", "")


def latest_earlier(records: DataFrame, key: str, time: str, value: Column) -> DataFrame:
    """Add ``__latest``: the greatest ``struct(time, value)`` with the same key and an earlier time.

    Rows whose ``value`` is NULL are only asked for, never found.
    """
    slices = min(MAX_SLICES, -(-records.count() // SLICE_RECORDS))
    micros = F.unix_micros(time)
    cuts = records.agg(F.percentile_approx(micros, [i / slices for i in range(1, slices)] or [0.5], 10_000)).first()[0]
    cuts = F.array(*map(F.lit, sorted(set(cuts or [])))).cast("array<long>")
    dated = records.withColumns(
        {
            "__micros": micros,
            "__slice": F.size(F.filter(cuts, lambda cut: cut < micros)),
            "__value": F.when(value.isNotNull(), F.struct(micros.alias("micros"), value.alias("value"))),
        }
    )
    own = Window.partitionBy(key, "__slice").orderBy("__micros").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = dated.groupBy(key, "__slice").agg(F.max("__value").alias("__last"))
    carried = carried.select(key, "__slice", F.max("__last").over(before).alias("__carried"))
    return (
        dated.withColumn("__own", F.max("__value").over(own))
        .join(carried, [key, "__slice"])
        .withColumn("__latest", F.coalesce("__own", "__carried")["value"])
        .drop("__micros", "__slice", "__value", "__own", "__carried")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for every revisit record, with the response that it stands for.

    ``records`` needs ``record_id``, ``warc_type`` (``response`` or ``revisit``), ``target_uri``,
    ``warc_date``, ``payload_digest`` and ``headers`` (a map). Returns ``record_id``,
    ``target_uri``, ``warc_date``, ``response_id``, ``resolution`` and the merged ``headers``.

    ``resolution`` is ``resolved`` if a validator (payload digest, ETag or Last-Modified) agrees
    and none differs, ``changed`` if one differs, ``unverified`` if the records share none, and
    ``missing`` if no earlier response is stored. Headers are merged for resolved and unverified
    revisits only; the others keep their own. Of several responses at the same moment the
    greatest record id counts. Records without a URL or date are never matched. Repeated rows are
    all returned.
    """
    headers = _lower_names(F.col("headers"))
    rows = store_table(
        records.select(
            "record_id",
            "warc_type",
            "target_uri",
            canonical_url(F.col("target_uri")).alias("__url"),
            F.col("warc_date").cast("timestamp").alias("warc_date"),
            "payload_digest",
            headers.alias("headers"),
        ),
        "fetch-records",
    )
    found = F.when(
        F.col("warc_type") == "response",
        F.struct(
            "record_id",
            "payload_digest",
            F.col("headers")["etag"].alias("etag"),
            F.col("headers")["last-modified"].alias("modified"),
        ),
    )
    matched = latest_earlier(
        rows.where("__url is not null and warc_date is not null"), "__url", "warc_date", found
    ).where("warc_type = 'revisit'")
    unmatched = rows.where("warc_type = 'revisit' and (__url is null or warc_date is null)")
    matched = matched.unionByName(unmatched, allowMissingColumns=True)
    checks = F.array(
        F.col("payload_digest") == F.col("__latest.payload_digest"),
        _same(F.col("headers")["etag"], F.col("__latest.etag")),
        F.col("headers")["last-modified"] == F.col("__latest.modified"),
    )
    resolution = (
        F.when(F.col("__latest").isNull(), "missing")
        .when(F.array_contains(checks, False), "changed")
        .when(F.array_contains(checks, True), "resolved")
        .otherwise("unverified")
    )
    stored = (
        rows.where("warc_type = 'response' and record_id is not null")
        .groupBy(F.col("record_id").alias("response_id"))
        .agg(F.first("headers").alias("__stored"))
    )
    fresh = F.map_filter("headers", lambda name, _: ~name.isin(KEPT_HEADERS))
    old = F.map_filter("__stored", lambda name, _: ~F.map_contains_key(fresh, name))
    merges = F.col("resolution").isin("resolved", "unverified") & F.col("__stored").isNotNull()
    return (
        matched.withColumns({"resolution": resolution, "response_id": F.col("__latest.record_id")})
        .join(stored, "response_id", "left")
        .select(
            "record_id",
            "target_uri",
            "warc_date",
            "response_id",
            "resolution",
            F.when(merges, F.map_concat(old, fresh)).otherwise(F.col("headers")).alias("headers"),
        )
    )
