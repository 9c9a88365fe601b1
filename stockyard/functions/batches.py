"""Functions that run in Python workers over Arrow batches.

This module is pickled by value, so executors need only pandas, not this
package, on their path.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def admit_run(stock: int, qty: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Decide one product's requests (quantities above 0) in order from ``stock``.

    Runs of accepted requests are found at once: with C the running sum of the
    quantities, the requests from i on are accepted up to the first j whose
    C[j] - C[i-1] exceeds the stock (a binary search).  Request j is then
    rejected and the search resumes after it, so only rejections cost a step.
    Returns (accepted, stock_before, stock_after, final stock).
    """
    n = len(qty)
    accepted = np.zeros(n, dtype=bool)
    before = np.empty(n, dtype=np.int64)
    csum = np.cumsum(qty, dtype=np.int64)
    i = 0
    while i < n:
        prior = csum[i - 1] if i else 0
        j = int(np.searchsorted(csum, stock + prior, side="right"))
        if j > i:
            accepted[i:j] = True
            before[i:j] = stock - (csum[i:j] - qty[i:j] - prior)
            stock -= int(csum[j - 1] - prior)
            i = j
        if i < n:
            before[i] = stock
            i += 1
    after = before - np.where(accepted, qty, 0)
    return accepted, before, after, stock


def admit_batches(batches):
    """Walk requests sorted by (product, arrival) and decide each in turn.

    Stock for the current product is carried across Arrow batches, so memory
    stays at one batch however many requests a product has.
    """
    product, stock = None, 0
    for pdf in batches:
        n = len(pdf)
        accepted = np.zeros(n, dtype=bool)
        before = np.zeros(n, dtype=np.int64)
        after = np.zeros(n, dtype=np.int64)
        pids = pdf["product_id"].to_numpy()
        qtys = pdf["quantity"].to_numpy(dtype=np.int64)
        opens = pdf["opening"].to_numpy(dtype=np.int64)
        bounds = np.flatnonzero(np.r_[True, pids[1:] != pids[:-1], True])
        for a, b in zip(bounds[:-1], bounds[1:]):
            if pids[a] != product:
                product, stock = pids[a], int(opens[a])
            acc, bef, aft, stock = admit_run(stock, qtys[a:b])
            accepted[a:b], before[a:b], after[a:b] = acc, bef, aft
        yield pd.DataFrame({
            "request_id": pdf["request_id"], "product_id": pdf["product_id"],
            "quantity": pdf["quantity"].astype("int32"), "accepted": accepted,
            "stock_before": before, "stock_after": after})


def walk_stock(batches):
    """Follow each product's stock through a log sorted by (product, arrival).

    A row with an ``ask`` is a shipment: it is accepted, and only then lowers
    the stock, if the stock covers it.  Other rows change the stock by
    ``change``.  Stock never falls below zero.  It is carried across batches,
    so memory stays at one batch however many rows a product has.
    """
    product, stock = None, 0
    for pdf in batches:
        accepted, before, after = [], [], []
        asks = pdf["ask"].fillna(-1).astype("int64").tolist()
        for p, ask, change, opening in zip(pdf["product_id"].tolist(), asks, pdf["change"].tolist(),
                                           pdf["opening"].tolist()):
            if p != product:
                product, stock = p, opening
            before.append(stock)
            accepted.append(ask <= stock)
            if ask < 0:
                stock = max(0, stock + change)
            elif ask <= stock:
                stock -= ask
            after.append(stock)
        yield pd.DataFrame({"request_id": pdf["request_id"], "product_id": pdf["product_id"],
                            "covered": accepted, "stock_before": before, "stock_after": after})


def skip_taken(rows):
    """Number one day's documents in arrival order, skipping numbers that clients gave before.

    ``rows`` has ts, request_id, doc_number, generated and stem (the number up to its count).
    """
    rows = rows.sort_values(["ts", "request_id"], kind="stable")
    counts = [int(n[len(s):]) for n, s, g in zip(rows["doc_number"], rows["stem"], rows["generated"]) if g]
    count, taken, out = min(counts, default=1) - 1, set(), []
    for number, stem, generated in zip(rows["doc_number"], rows["stem"], rows["generated"]):
        if generated:
            count += 1
            while f"{stem}{count:04d}" in taken:
                count += 1
            number = f"{stem}{count:04d}"
        taken.add(number)
        out.append(number)
    return rows.assign(doc_number=out)


def admit_with_state(key, frames, state):
    """Stateful admission for the products of one group within a micro-batch.

    Rows (receipts and shipment requests) are taken in request_id order.
    Receipts add stock; a shipment request that is not refused beforehand is
    accepted when the stock covers it.  Each product's stock is kept in
    ``state`` across micro-batches and starts from the row's ``opening`` the
    first time.  No column holds nulls; a row that is not ``known`` has no product.
    """
    rows = pd.concat(list(frames), ignore_index=True).sort_values("request_id", kind="stable")
    stocks = dict(zip(*state.get)) if state.exists else {}
    out = []
    names = ["request_id", "product_id", "known", "receipt", "refused", "quantity", "opening"]
    for request, product, known, receipt, refused, quantity, opening in zip(
            *[rows[c].tolist() for c in names]):
        if not known:
            out.append((request, None, False, None, None))
            continue
        before = stocks.setdefault(product, opening)
        if receipt:
            stocks[product] = before + quantity
        elif refused:
            out.append((request, product, False, None, None))
        else:
            accepted = before >= quantity
            stocks[product] = before - quantity if accepted else before
            out.append((request, product, accepted, before, stocks[product]))
    state.update((list(stocks), list(stocks.values())))
    types = {"request_id": "int64", "product_id": "Int64", "accepted": "bool", "stock_before": "Int64",
             "stock_after": "Int64"}
    columns = zip(*out) if out else [()] * len(types)
    yield pd.DataFrame({c: pd.array(v, dtype=t) for (c, t), v in zip(types.items(), columns)})
