"""Warehouse table schemas and the Parquet reader (scan with declared types)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, S, D, TS, DT = (T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(),
                      T.TimestampType(), T.DateType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared column types of every warehouse table, in stored column order.
SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("id", L), ("username", S), ("email", S), ("company_name", S), ("contact_name", S),
        ("phone", S), ("role", S), ("created_at", TS), ("updated_at", TS)),
    "products": _schema(
        ("id", L), ("sku", S), ("name", S), ("category", S), ("description", S), ("unit", S),
        ("safety_stock", I), ("created_at", TS), ("updated_at", TS)),
    "inventory": _schema(
        ("id", L), ("product_id", L), ("current_stock", I), ("reserved_stock", I),
        ("available_stock", I), ("last_updated", TS)),
    "order_headers": _schema(
        ("id", L), ("order_number", S), ("user_id", L), ("customer_name", S),
        ("customer_phone", S), ("customer_address", S), ("service_type", S),
        ("total_weight", D), ("total_amount", D), ("status", S), ("notes", S),
        ("created_at", TS), ("updated_at", TS)),
    "order_items": _schema(
        ("id", L), ("order_id", L), ("product_id", L), ("quantity", I), ("unit_price", D),
        ("total_price", D)),
    "inbound_records": _schema(
        ("id", L), ("inbound_number", S), ("supplier", S), ("product_id", L), ("quantity", I),
        ("unit_price", D), ("total_amount", D), ("status", S), ("inbound_time", TS),
        ("notes", S), ("created_by", L), ("created_at", TS)),
    "outbound_records": _schema(
        ("id", L), ("outbound_number", S), ("order_id", L), ("customer", S), ("product_id", L),
        ("quantity", I), ("destination", S), ("status", S), ("outbound_time", TS),
        ("notes", S), ("created_by", L), ("created_at", TS)),
    "tracking": _schema(
        ("id", L), ("tracking_number", S), ("order_id", L), ("current_status", S),
        ("current_location", S), ("estimated_delivery", DT), ("created_at", TS),
        ("updated_at", TS)),
    "tracking_updates": _schema(
        ("id", L), ("tracking_id", L), ("status", S), ("location", S), ("update_time", TS),
        ("notes", S)),
    "inventory_movements": _schema(
        ("id", L), ("product_id", L), ("qty", I), ("source_type", S), ("source_id", L),
        ("created_at", TS), ("note", S), ("change_seq", L)),
    "doc_changes": _schema(
        ("change_id", L), ("source_type", S), ("source_id", L), ("change_seq", L), ("op", S),
        ("old_product_id", L), ("old_quantity", I), ("new_product_id", L), ("new_quantity", I),
        ("changed_at", TS)),
    "api_requests": _schema(
        ("request_id", L), ("ts", TS), ("user_id", L), ("client_ip", S), ("method", S),
        ("path", S), ("body", S)),
}

# Files that other systems hand over.
SCHEMAS["account_updates"] = _schema(
    ("id", L), ("username", S), ("email", S), ("role", S), ("company_name", S), ("contact_name", S),
    ("phone", S))
SCHEMAS["packing_slips"] = _schema(
    ("slip_id", L), ("customer", S), ("product_text", S), ("quantity", I), ("written_at", TS))
SCHEMAS["carrier_scans"] = _schema(
    ("scan_id", L), ("tracking_number", S), ("status", S), ("location", S), ("scanned_at", TS))

# The admin screens keep a log of their own, with the same columns.
SCHEMAS["admin_requests"] = SCHEMAS["api_requests"]

# Parents before children, the order a bulk copy must follow.
TABLE_ORDER = ["accounts", "products", "order_headers", "inventory", "order_items",
               "inbound_records", "outbound_records", "tracking", "tracking_updates",
               "inventory_movements", "doc_changes", "api_requests"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan one table with its declared schema; optionally only some columns.

    The declared schema means no inference pass over the files, and selecting
    columns here lets the Parquet scan read only those.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if columns:
        return df.select(*columns)
    return df


class Warehouse:
    """Lazy handle on the warehouse tables stored under one folder.

    ``t.products`` etc. return DataFrames; nothing is read until an action.
    Tables may also be supplied directly (``Warehouse.of(spark, products=df)``).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames = dict(frames)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Warehouse":
        return cls(spark, None, **frames)

    def has(self, name: str) -> bool:
        return name in self._frames or self.root is not None

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Warehouse":
        """A new handle where the given tables replace the stored ones."""
        out = Warehouse(self.spark, self.root, **self._frames)
        out._frames.update(frames)
        return out

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


def table_glob(root: str, name: str) -> str:
    """A path pattern matching exactly the table's file or folder.

    The file stream source needs a folder or a pattern, not a single file;
    the one-character class keeps the pattern from matching other tables.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict,
                    partitions: int = 8, columns: list[str] | None = None) -> DataFrame:
    """Read a table from a database over JDBC in parallel, split on ``id``.

    The id range is read first (one small query); each of ``partitions`` tasks
    then reads one slice of it.  Columns are cast to the declared types.
    """
    bounds = (spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) b",
                              properties=properties).first())
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if lo is None:
        df = spark.read.jdbc(url, name, properties=properties)
    else:
        df = spark.read.jdbc(url, name, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=partitions, properties=properties)
    schema = SCHEMAS[name]
    lower = {c.lower(): c for c in df.columns}
    df = df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                     for f in schema.fields if f.name.lower() in lower])
    return df.select(*columns) if columns else df


# Column defaults of each table; ``now`` stands for the caller's instant.
DEFAULTS = {
    "accounts": {"role": "client", "created_at": "now", "updated_at": "now"},
    "products": {"unit": "piece", "safety_stock": 0, "created_at": "now", "updated_at": "now"},
    "inventory": {"current_stock": 0, "reserved_stock": 0, "available_stock": 0,
                  "last_updated": "now"},
    "order_headers": {"status": "pending", "created_at": "now", "updated_at": "now"},
    "inbound_records": {"status": "pending", "created_at": "now"},
    "outbound_records": {"status": "pending", "created_at": "now"},
    "tracking": {"created_at": "now", "updated_at": "now"},
    "tracking_updates": {"update_time": "now"},
    "inventory_movements": {"created_at": "now", "change_seq": 0},
}


def apply_defaults(df: DataFrame, table: str, as_of) -> DataFrame:
    """Cast ``df`` to the table's schema, filling columns it lacks with the
    table's defaults (NULL when there is none).  A column present with an
    explicit NULL stays NULL."""
    out = []
    for f in SCHEMAS[table].fields:
        if f.name in df.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
            continue
        default = DEFAULTS.get(table, {}).get(f.name)
        value = as_of if default == "now" else F.lit(default)
        out.append(value.cast(f.dataType).alias(f.name))
    return df.select(*out)


# Fact tables and the time column their month partitions follow.
MONTH_COLUMN = {
    "inbound_records": "created_at",
    "outbound_records": "created_at",
    "order_headers": "created_at",
    "inventory_movements": "created_at",
    "tracking_updates": "update_time",
    "doc_changes": "changed_at",
    "api_requests": "ts",
}


def write_tables(tables: dict[str, DataFrame], root: str, by_month: bool = True) -> None:
    """Store tables under ``root`` as ``<table>.parquet`` folders (which must not
    exist yet).

    With ``by_month``, fact tables are partitioned by the UTC month
    (``month=yyyy-MM``) of their time column, so that date filters read only
    the months they cover; dimension tables are written as they are.
    """
    for name, df in tables.items():
        out = df.select(*SCHEMAS[name].fieldNames())
        writer = out.write.mode("errorifexists")
        if by_month and name in MONTH_COLUMN:
            out = out.withColumn("month", F.date_format(MONTH_COLUMN[name], "yyyy-MM"))
            writer = out.write.mode("errorifexists").partitionBy("month")
        writer.parquet(table_path(root, name))
