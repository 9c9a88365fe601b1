"""The HTTP request log: typed request rows from POST bodies, and path lookups.

The log holds one line per request (a few repeated whole).  POST bodies of
receipts, shipments and freight quotes are JSON objects whose values arrive
as strings or numbers; every value is kept as the text it was written as, so
that the cleaning jobs see exactly what the client sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# POST paths of the three request kinds.
KIND_PATHS = {
    "/api/admin/inbound": "receipt",
    "/api/admin/outbound": "shipment",
    "/api/calculate-price": "quote",
}

# JSON field of the body -> column of the typed request row.
BODY_FIELDS = [
    ("supplier", "supplier"),
    ("inboundNumber", "inbound_number"),
    ("customer", "customer"),
    ("outboundNumber", "receipt_ref"),
    ("productName", "product_name"),
    ("quantity", "quantity"),
    ("inboundTime", "_inbound_time"),
    ("outboundTime", "_outbound_time"),
    ("destination", "destination"),
    ("origin", "origin"),
    ("weight", "weight"),
    ("serviceType", "service_type"),
    ("notes", "notes"),
    ("pieces", "pieces"),
    ("itemWeight", "item_weight"),
    ("totalWeight", "total_weight"),
    ("itemVolume", "item_volume"),
    ("totalVolume", "total_volume"),
]

REQUEST_COLUMNS = ["request_id", "kind", "ts", "user_id", "supplier", "inbound_number",
                   "customer", "receipt_ref", "product_name", "quantity", "event_date",
                   "destination", "origin", "weight", "service_type", "notes", "pieces",
                   "item_weight", "total_weight", "item_volume", "total_volume"]

_BODY_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f, _ in BODY_FIELDS])

# A bare JSON number, quoted before parsing so that the parser keeps it as
# written ("12.50" stays "12.50", not 12.5).  Each match starts where the last
# ended and skips whole text values, so digits inside a text stay as they are.
_BARE_NUMBER = (r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
                r'(-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)')


def one_per_request(log: DataFrame) -> DataFrame:
    """Drop whole-line repeats: lines sharing a request_id are one request."""
    return log.dropDuplicates(["request_id"])


def is_object(body: Column) -> Column:
    """Whether ``body`` is one JSON object and nothing else.

    A parser of plain objects ignores what follows the first one.  Read as an
    array of texts together with a mark, a proper body leaves exactly two
    elements, of which the second is the mark.
    """
    mark = F.xxhash64(body).cast("string")
    parts = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')), "array<string>",
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                         "allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == mark)
                      & body.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def _single_object(text: Column, schema: T.StructType) -> Column:
    """``text`` as one strict JSON object, or NULL.  Read as the only element of
    an array, since a parser of plain objects ignores what follows the first."""
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema),
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.when(F.size(found) == 1, found[0])


def parse_object(body: Column, schema: T.StructType) -> Column:
    """Parse a JSON object body into ``schema`` (all text fields), keeping numbers
    as written; NULL for a body that is not a JSON object."""
    quoted = F.regexp_replace(body, _BARE_NUMBER, '$1"$2"')
    return F.when(is_object(body), _single_object(quoted, schema))


def parsed_requests(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """All receipt, shipment and quote POST lines with their parsed body in ``_j``.

    ``dedupe=False`` is for inputs already holding one line per request (a
    stream deduplicated within its watermark)."""
    kind = F.lit(None).cast("string")
    for path, name in KIND_PATHS.items():
        kind = F.when(F.col("path") == path, F.lit(name)).otherwise(kind)
    rows = (log.filter((F.col("method") == "POST") & F.col("path").isin(*KIND_PATHS))
            .withColumn("kind", kind))
    if dedupe:
        rows = one_per_request(rows)
    return rows.withColumn("_j", parse_object(F.col("body"), _BODY_SCHEMA))


def ingest_requests(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed request rows: one per receipt, shipment or quote request whose body
    is a JSON object, field values as text (missing or null -> NULL)."""
    rows = parsed_requests(log, dedupe)
    rows = rows.filter("_j IS NOT NULL")
    fields = [F.col(f"_j.{src}").alias(dst) for src, dst in BODY_FIELDS]
    out = rows.select("request_id", "kind", "ts", "user_id", *fields)
    out = out.withColumn("event_date", F.coalesce("_inbound_time", "_outbound_time"))
    return out.select(*REQUEST_COLUMNS)


def quarantined_requests(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Receipt, shipment and quote requests whose body is not a JSON object."""
    rows = parsed_requests(log, dedupe)
    return (rows.filter("_j IS NULL")
            .select("request_id", "kind", "ts", "path", F.col("body").alias("raw_body")))


def requests_of(requests: DataFrame, *kinds: str) -> DataFrame:
    return requests.filter(F.col("kind").isin(*kinds))


def percent_decode(text: Column) -> Column:
    """Percent-decode a path segment ('+' stays a plus; bad escapes stay as is)."""
    protected = F.regexp_replace(text, r"\+", "%2B")
    return F.coalesce(F.try_url_decode(protected), text)


def query_param(path: Column, name: str) -> Column:
    """Raw text of a query parameter (first occurrence), NULL when absent."""
    pattern = rf"[?&]{name}=([^&#]*)"
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1))


def path_lookups(log: DataFrame, prefix: str, kind: str | None = None,
                 method: str = "GET") -> DataFrame:
    """Distinct decoded keys of ``<prefix><key>`` paths (nothing after the key)."""
    pattern = "^" + prefix.replace("/", r"\/") + r"([^/?#]+)$"
    rows = (log.filter((F.col("method") == method) & F.col("path").rlike(pattern))
            .select(percent_decode(F.regexp_extract("path", pattern, 1)).alias("lookup_key")))
    if kind is not None:
        rows = rows.select(F.lit(kind).alias("kind"), "lookup_key")
    return rows.distinct()


BATCH_SCHEMA = T.StructType([T.StructField("ids", T.ArrayType(T.StringType())),
                             T.StructField("status", T.StringType())])


def batch_requests(log: DataFrame, action: str,
                   screens: tuple[str, ...] = ("inbound", "outbound")) -> DataFrame:
    """Logged batch actions ('batch-status' or 'batch-delete') on the documents of
    ``screens``: request_id, ts, source_type, ids (array of numbers) and status.
    Bodies that are not JSON objects are dropped."""
    pattern = rf"^/api/admin/({'|'.join(screens)})/{action}$"
    rows = one_per_request(log.filter((F.col("method") == "POST") & F.col("path").rlike(pattern)))
    parsed = (rows.filter(is_object(F.col("body")))
              .withColumn("_j", _single_object(F.col("body"), BATCH_SCHEMA))
              .filter("_j IS NOT NULL"))
    return parsed.select("request_id", "ts",
                         F.regexp_extract("path", pattern, 1).alias("source_type"),
                         F.col("_j.ids").alias("ids"), F.col("_j.status").alias("status"))


def read_request_files(spark, path: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """Load request payload files (one JSON object per line) of one kind.

    Lines are read as text and parsed like logged bodies, so numbers keep the
    text they were written with.  Returns (typed requests, unparsable lines);
    a request's id is its position in the files' read order.
    """
    lines = (spark.read.text(path).withColumnRenamed("value", "body")
             .withColumn("request_id", F.monotonically_increasing_id())
             .withColumn("ts", F.current_timestamp())
             .withColumn("user_id", F.lit(None).cast("long")))
    parsed = lines.withColumn("kind", F.lit(kind)).withColumn("_j", parse_object(F.col("body"), _BODY_SCHEMA))
    good = parsed.filter("_j IS NOT NULL")
    fields = [F.col(f"_j.{src}").alias(dst) for src, dst in BODY_FIELDS]
    typed = (good.select("request_id", "kind", "ts", "user_id", *fields)
             .withColumn("event_date", F.coalesce("_inbound_time", "_outbound_time"))
             .select(*REQUEST_COLUMNS))
    bad = parsed.filter("_j IS NULL").select(
        "request_id", F.col("body").alias("raw_body"))
    return typed, bad
