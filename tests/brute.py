"""Plain-Python versions of the request jobs, row by row, for comparison."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

KINDS = {"/api/admin/inbound": "receipt", "/api/admin/outbound": "shipment",
         "/api/calculate-price": "quote"}
FIELDS = {"supplier": "supplier", "inboundNumber": "inbound_number", "customer": "customer",
          "outboundNumber": "receipt_ref", "productName": "product_name", "quantity": "quantity",
          "destination": "destination", "origin": "origin", "weight": "weight",
          "serviceType": "service_type", "notes": "notes", "pieces": "pieces",
          "itemWeight": "item_weight", "totalWeight": "total_weight",
          "itemVolume": "item_volume", "totalVolume": "total_volume"}
AS_OF = pd.Timestamp("2024-12-31 12:00:00")


def _text(v):
    if v is None:
        return None
    if v is True:
        return "true"
    if v is False:
        return "false"
    return v if isinstance(v, str) else json.dumps(v)


def ingest(log: pd.DataFrame) -> pd.DataFrame:
    rows = []
    log = log.drop_duplicates("request_id")
    for r in log.itertuples(index=False):
        if r.method != "POST" or r.path not in KINDS or r.body is None:
            continue
        try:
            obj = json.loads(r.body, parse_float=str, parse_int=str)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        row = {"request_id": r.request_id, "kind": KINDS[r.path], "ts": r.ts,
               "user_id": None if pd.isna(r.user_id) else int(r.user_id)}
        for src, dst in FIELDS.items():
            row[dst] = _text(obj.get(src))
        t_in, t_out = _text(obj.get("inboundTime")), _text(obj.get("outboundTime"))
        row["event_date"] = t_in if t_in is not None else t_out
        rows.append(row)
    return pd.DataFrame(rows)


def missing(v) -> bool:
    return v is None or v == ""


def leading_int(v) -> int:
    if v is None:
        return 0
    m = re.match(r"^ *([+-]?\d+)", v)
    if not m:
        return 0
    n = int(m.group(1))
    return n if -2**31 <= n < 2**31 else 0


def quantity(r) -> int:
    q = leading_int(r["quantity"])
    if r["kind"] == "shipment" and q <= 0:
        return leading_int(r["pieces"])
    return q


REQUIRED = {"receipt": ["supplier", "product_name", "quantity"],
            "shipment": ["customer", "product_name", "quantity"],
            "quote": ["origin", "destination", "weight", "service_type"]}


def reject_reason(r):
    for f in REQUIRED[r["kind"]]:
        if missing(r[f]):
            return f"missing:{f}"
    if r["kind"] == "shipment" and quantity(r) <= 0:
        return "not_positive:quantity"
    return None


def clean_date(v):
    if v is None:
        return AS_OF, True
    t = v.strip(" ")
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", t) or re.fullmatch(r"(\d{4})/(\d{2})/(\d{2})", t)
    if m:
        y, mo, d = (int(x) for x in m.groups())
    else:
        m = re.fullmatch(r"(\d{1,2})[/-](\d{1,2})[/-](\d{4})", t)
        if not m:
            return AS_OF, True
        mo, d, y = (int(x) for x in m.groups())
    if not (1 <= mo <= 12) or y < 1 or not (1 <= d <= calendar.monthrange(y, mo)[1]):
        return AS_OF, True
    return pd.Timestamp(dt.datetime(y, mo, d)), False


def notes(r) -> str:
    labels = [("pieces", "件数:", ""), ("item_weight", "单件重量:", "kg"),
              ("total_weight", "总重量:", "kg"), ("item_volume", "单件体积:", "m3"),
              ("total_volume", "总体积:", "m3")]
    parts = [f"{lab}{r[f]}{unit}" for f, lab, unit in labels if not missing(r[f])]
    measures = ", ".join(parts)
    free = None if missing(r["notes"]) else r["notes"]
    body = "; ".join(x for x in [free, measures or None] if x)
    if r["kind"] == "shipment" and not missing(r["receipt_ref"]):
        tag = f"[ref:{r['receipt_ref']}]"
        body = f"{body} {tag}" if body else tag
    return body


def quote(r):
    if any(missing(r[f]) for f in REQUIRED["quote"]):
        return False, "missing_field", None, None
    w = r["weight"].strip(" ")
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", w):
        return False, "bad_weight", None, None
    mult = {"express": Decimal("1.5"), "premium": Decimal("2")}.get(r["service_type"], Decimal(1))
    eta = {"express": "1-2天", "premium": "24小时内"}.get(r["service_type"], "3-5天")
    price = (Decimal(w) * 2 * mult).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return True, None, price, eta


def resolve(products: pd.DataFrame):
    keys: dict[str, int] = {}
    for p in products.itertuples(index=False):
        for k in (p.name, p.sku):
            if k is None:
                continue
            key = k.strip(" ").upper()
            keys[key] = min(keys.get(key, p.id), p.id)
    return keys


def admit(requests: list[tuple], opening: dict[int, int]) -> dict[int, tuple]:
    """requests: (ts, request_id, product_id, quantity) -> {request_id: (accepted, before, after)}"""
    stock = dict(opening)
    out = {}
    for ts, rid, pid, q in sorted(requests, key=lambda x: (x[0], x[1])):
        s = stock.get(pid, 0)
        ok = s >= q
        stock[pid] = s - q if ok else s
        out[rid] = (ok, s, stock[pid])
    return out
