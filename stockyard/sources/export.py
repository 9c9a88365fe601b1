"""CSV export of listings, as spreadsheets expect them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# UTF-8 with a header; NULL and '' both empty; a field is quoted only when it
# holds a quote, comma or line break, with inner quotes doubled; no trimming.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}


# Columns of each listing when selected rows are exported.
SELECTED_COLUMNS = {
    "inbound": ["inbound_number", "supplier", "quantity", "created_at", "status", "product_name",
                "sku"],
    "outbound": ["outbound_number", "customer", "quantity", "created_at", "status",
                 "product_name", "sku", "notes"],
    "orders": ["order_number", "customer_name", "total_weight", "total_amount", "service_type",
               "status", "created_at"],
    "inventory": ["sku", "name", "category", "safety_stock", "current_stock", "available_stock",
                  "reserved_stock", "last_updated", "stock_status"],
}
SELECTED_KEYS = {"inbound": "inbound_number", "outbound": "outbound_number",
                 "orders": "order_number", "inventory": "sku"}


def export_csv(df: DataFrame, path: str, order_by: str | None = "position",
               page: int | None = None, page_size: int = 10) -> str:
    """Write ``df`` as one CSV file (one part file in the ``path`` folder), in
    ``order_by`` order; with ``page``, only that page of ``position``.  One file
    means one writing task; the rows are ranked beforehand in parallel, so that
    task only sorts and writes."""
    if page is not None:
        from stockyard.operators.ordering import clamp_page

        page, page_size = clamp_page(page, page_size)
        lo = (page - 1) * page_size
        df = df.filter((F.col("position") > lo) & (F.col("position") <= lo + page_size))
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(order_by)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported file back with its schema (empty fields read as NULL);
    quoted fields may span lines."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def export_selected(listing: DataFrame, kind: str, keys: DataFrame, path: str) -> str:
    """Export the chosen rows of a listing (``keys`` has one column of business
    keys) with that listing's fixed columns, chosen by name."""
    key = SELECTED_KEYS[kind]
    picked = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
    rows = listing.join(picked, key, "left_semi").select(*SELECTED_COLUMNS[kind])
    return export_csv(rows, path, key)
