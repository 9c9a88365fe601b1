"""Column expressions used across the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stock classes, document statuses and other literal values of the warehouse.
IN_STOCK, LOW_STOCK, OUT_OF_STOCK = "in-stock", "low-stock", "out-of-stock"
FULLY_SHIPPED, PARTLY_SHIPPED, NOT_SHIPPED = "已全部出库", "部分出库", "未出库"
PARCEL_SHIPPED, PARCEL_IN_TRANSIT, PARCEL_DELIVERED = "已出库", "运输中", "已送达"
DEFAULT_PLACE = "仓库"  # the warehouse, used when a shipment names no destination
CUSTOMER_LABEL = "客户:"
SHIPMENT_LABEL = "出库单:"

# Labels of the measures packed into document notes, in their packing order,
# with the unit each value is followed by.
MEASURE_LABELS = [
    ("pieces", "件数:", ""),
    ("item_weight", "单件重量:", "kg"),
    ("total_weight", "总重量:", "kg"),
    ("item_volume", "单件体积:", "m3"),
    ("total_volume", "总体积:", "m3"),
]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL or the empty string; other text (spaces included) as is."""
    c = col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def is_missing(c: str | Column) -> Column:
    """True when a text field is NULL or ''."""
    c = col(c)
    return c.isNull() | (c == "")


def contains_ci(c: str | Column, term: str) -> Column:
    """Literal substring test ignoring case; ``%`` and ``_`` are plain text."""
    return F.lower(col(c)).contains(F.lower(F.lit(term)))


def any_contains_ci(columns: list[str | Column], term: str | None) -> Column:
    """True when any column contains the term; an empty or missing term keeps all."""
    if term is None or term == "":
        return F.lit(True)
    cond = None
    for c in columns:
        test = F.coalesce(contains_ci(c, term), F.lit(False))
        cond = test if cond is None else (cond | test)
    return cond


def classify_stock(stock: str | Column, safety: str | Column) -> Column:
    """in-stock above safety stock, low-stock above 0, else out-of-stock.

    A positive stock equal to the safety stock is low; NULL stock is out; with
    NULL safety stock a positive stock is low.
    """
    stock, safety = col(stock), col(safety)
    return (F.when(F.coalesce(stock > safety, F.lit(False)), F.lit(IN_STOCK))
            .when(F.coalesce(stock > 0, F.lit(False)), F.lit(LOW_STOCK))
            .otherwise(F.lit(OUT_OF_STOCK)))


def _first_after(label: str, value_regex: str, suffix_regex: str = "") -> str:
    # Everything before the first occurrence of the label, the label, then the
    # value; if the first occurrence is not followed by a value there is no match.
    return f"(?s)^(?:(?!{label}).)*{label}({value_regex}){suffix_regex}"


def extract_pieces(notes: str | Column) -> Column:
    """Digits after the first '件数:' as an int, else NULL."""
    text = F.regexp_extract(col(notes), _first_after("件数:", r"\d+"), 1)
    return _try_cast(text, "int")


def extract_total_weight(notes: str | Column) -> Column:
    """The number after the first '总重量:' followed by kg (any case), else NULL."""
    text = F.regexp_extract(col(notes), _first_after("总重量:", r"\d+(?:\.\d+)?", "(?i:kg)"), 1)
    return _try_cast(text, "double")


def extract_total_volume(notes: str | Column) -> Column:
    """The number after the first '总体积:' followed by m3 (any case), else NULL."""
    text = F.regexp_extract(col(notes), _first_after("总体积:", r"\d+(?:\.\d+)?", "(?i:m3)"), 1)
    return _try_cast(text, "double")


def extract_inbound_ref(notes: str | Column) -> Column:
    """Text between the first '[ref:' (any case) and the next ']', NULL if none or empty."""
    text = F.regexp_extract(col(notes), r"(?si)^(?:(?!\[ref:).)*\[ref:([^\]]*)\]", 1)
    return blank_to_null(text)


def reference_tags(notes: str | Column) -> Column:
    """Distinct receipt tags of a note: the text after each case-sensitive '[ref:'
    up to the next ']'.  Empty array for NULL notes."""
    tags = F.regexp_extract_all(col(notes), F.lit(r"\[ref:(?=([^\]]*)\])"), F.lit(1))
    return F.coalesce(F.array_distinct(tags), F.array().cast("array<string>"))


def parse_leading_int(text: str | Column) -> Column:
    """Leading integer of a text: leading spaces, optional sign, digits.

    '12.9' -> 12, ' 7kg' -> 7, '-3' -> -3, '1e3' -> 1; no digits, NULL or a
    value outside the int range -> 0.
    """
    digits = F.regexp_extract(col(text), r"^ *([+-]?\d+)", 1)
    return F.coalesce(_try_cast(digits, "int"), F.lit(0))


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def try_cast(c: str | Column, type_name: str) -> Column:
    return col(c).try_cast(type_name)


def encode_measures(pieces, item_weight, total_weight, item_volume, total_volume) -> Column:
    """'件数:n, 单件重量:xkg, ...' over the measures present (not NULL, not '')."""
    parts = []
    for (_, label, unit), value in zip(MEASURE_LABELS, [pieces, item_weight, total_weight,
                                                        item_volume, total_volume]):
        v = blank_to_null(value)
        parts.append(F.when(v.isNotNull(), F.concat(F.lit(label), v, F.lit(unit))))
    return blank_to_null(F.concat_ws(", ", *parts))


def encode_notes(notes, measures: Column, receipt_ref=None) -> Column:
    """Free notes and measures joined by '; ', then ' [ref:...]' for shipments."""
    free = blank_to_null(notes)
    body = F.coalesce(F.concat_ws("; ", free, measures), F.lit(""))
    if receipt_ref is None:
        return body
    ref = blank_to_null(receipt_ref)
    tag = F.concat(F.lit("[ref:"), ref, F.lit("]"))
    return (F.when(ref.isNull(), body)
            .when(body == "", tag)
            .otherwise(F.concat(body, F.lit(" "), tag)))


def normalize_date(text: str | Column, as_of: Column) -> tuple[Column, Column]:
    """Mixed date text to UTC midnight.  Returns (timestamp, defaulted flag).

    Accepted after trimming: yyyy-MM-dd, yyyy/MM/dd, and month-first M/d/yyyy
    with '/' or '-'.  Impossible dates, day-first dates, junk, '' and NULL give
    ``as_of`` with the flag set.
    """
    t = F.trim(col(text))
    ymd = F.regexp_extract(t, r"^(\d{4})[-/](\d{2})[-/](\d{2})$", 0)
    ymd_ok = t.rlike(r"^\d{4}-\d{2}-\d{2}$") | t.rlike(r"^\d{4}/\d{2}/\d{2}$")
    mdy_ok = t.rlike(r"^\d{1,2}[/-]\d{1,2}[/-]\d{4}$")
    from_ymd = F.try_to_date(F.translate(ymd, "/", "-"), "yyyy-MM-dd")
    from_mdy = F.try_to_date(F.translate(t, "/", "-"), "M-d-yyyy")
    day = F.when(ymd_ok, from_ymd).when(mdy_ok, from_mdy)
    ts = F.when(day.isNotNull(), day.cast("timestamp"))
    return F.coalesce(ts, as_of), day.isNull()


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp (sessions run in UTC)."""
    return F.to_date(col(ts))
