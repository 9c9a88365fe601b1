"""Replaying logged listing and suggestion requests as table-wide jobs.

Every distinct request (listing, search term, sort, page) is answered in one
plan: rows matching each term are found with ``match_terms``, ranked per
(term, sort order) with a bounded top-k, and the requested page is picked by
an equi-join on the position.  Requests with no search term share one
ranking of the whole listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import parse_leading_int
from stockyard.operators.ordering import sort_order, stored
from stockyard.operators.search import match_terms
from stockyard.sources.requests import query_param

DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100


def form_decode(text: Column) -> Column:
    """Decode a query-string value ('+' is a space); undecodable text stays as is."""
    return F.coalesce(F.try_url_decode(text), text)


def listing_requests(log: DataFrame, listings: list[str]) -> DataFrame:
    """Distinct listing requests: listing, search, sort field, direction, page, size."""
    pattern = r"^/api/admin/(" + "|".join(listings) + r")(?:\?|$)"
    rows = log.filter((F.col("method") == "GET") & F.col("path").rlike(pattern))
    path = F.col("path")
    sort_text = F.trim(F.coalesce(form_decode(query_param(path, "sort")), F.lit("")))
    size_param = query_param(path, "pageSize")
    size = F.when(size_param.isNull(), F.lit(DEFAULT_PAGE_SIZE)).otherwise(
        F.least(F.lit(MAX_PAGE_SIZE), F.greatest(F.lit(1), parse_leading_int(size_param))))
    return rows.select(
        F.regexp_extract("path", pattern, 1).alias("listing"),
        F.coalesce(form_decode(query_param(path, "search")), F.lit("")).alias("search"),
        F.get(F.split(sort_text, " +"), 0).alias("sort_field"),
        (~F.coalesce(F.upper(F.get(F.split(sort_text, " +"), 1)) == "ASC", F.lit(False))).alias("descending"),
        F.greatest(F.lit(1), parse_leading_int(query_param(path, "page"))).cast("long").alias("page"),
        size.cast("long").alias("page_size")).distinct()


def rank_pairs(pairs: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """(term, id, position) for the first ``limit`` rows per term in ``order``.
    The window keeps at most ``limit`` rows per term and task before its shuffle."""
    w = Window.partitionBy("term").orderBy(*order)
    return (pairs.withColumn("position", F.row_number().over(w).cast("long"))
            .filter(F.col("position") <= limit).select("term", "id", "position"))


def replay_pages(requests: DataFrame, rows: DataFrame, columns: list[str], allowed: list[str],
                 default: str, key: str, shown: list[str | Column]) -> DataFrame | None:
    """Answer the requests of one listing: one row per request and shown row.

    ``rows`` has ``id``, the searchable ``columns``, the sort fields and what
    the ``shown`` columns are made of.  Terms are matched once for the listing;
    each sort order present (allowed fields in two directions; any other request
    is sorted by the field ``default``, descending) is one bounded ranking.
    Only the rows on the pages asked for are shown.  The request table is small
    and is read once for a summary of the orders.
    """
    known = F.coalesce(F.col("sort_field").isin(*allowed), F.lit(False))
    reqs = (requests.withColumn("_field", F.when(known, F.col("sort_field")).otherwise(default))
            .withColumn("_down", F.col("descending") | ~known))
    # One row per sort order present: bounded by the allowed fields.
    variants = (reqs.groupBy("_field", "_down")
                .agg(F.max(F.col("page") * F.col("page_size")).alias("limit"),
                     F.max(F.col("search") == "").alias("has_empty")).collect())
    if not variants:
        return None
    sorts = sorted({v["_field"] for v in variants})
    pairs = match_terms(rows, "id", columns, reqs.select(F.col("search").alias("term")), keep=sorts)
    if any(v["has_empty"] for v in variants):
        pairs = pairs.unionByName(rows.select("id", *sorts, F.lit("").alias("term")))
    if len(variants) > 1:
        pairs = stored(pairs, "listing-matches")
    hits = None
    for v in variants:
        part = reqs.filter((F.col("_field") == v["_field"]) & (F.col("_down") == F.lit(v["_down"])))
        ranked = rank_pairs(pairs, sort_order(v["_field"], v["_down"], sorts, []), int(v["limit"]))
        wanted = part.select("*", F.explode(F.sequence(
            (F.col("page") - 1) * F.col("page_size") + 1,
            F.col("page") * F.col("page_size"))).alias("position"))
        hit = (wanted.join(ranked, (F.lower(wanted["search"]) == ranked["term"])
                           & (wanted["position"] == ranked["position"]))
               .drop(ranked["position"]).drop("term"))
        hits = hit if hits is None else hits.unionByName(hit)
    asked = ["listing", "search", "sort_field", "descending", "page", "page_size", "position"]
    hits = stored(hits.select("id", *[F.col(c).alias(f"_asked_{c}") for c in asked]), "listing-hits")
    return rows.join(hits, "id").select(*[F.col(f"_asked_{c}").alias(c) for c in asked],
                                        F.col(key).alias("key"), F.to_json(F.struct(*shown)).alias("row_json"))
