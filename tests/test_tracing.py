"""Misspelt names against plain Python, and carrier scans that are posted once."""

import os

import pandas as pd
import pytest

from conftest import data_root
from stockyard.plans import tracing_jobs
from stockyard.sources import versions


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_slips_find_the_nearest_product(spark, folder):
    root = f"{data_root()}/{folder}"
    products = pd.read_parquet(f"{root}/products.parquet")
    keys = [(i, str(n).strip(" ").upper(), str(s).strip(" ").upper())
            for i, n, s in zip(products.id, products.name, products.sku)]
    known = {}

    def answer(text):
        text = (text or "").strip(" ").upper()
        if text not in known:
            found = [(0 if text == s else edits(text, n), i) for i, n, s in keys
                     if text == s or abs(len(n) - len(text)) < 3]
            best = min(found, default=(9, 0))
            known[text] = (best[1], best[0], sum(d == best[0] for d, _ in found)) if (
                text and best[0] <= 2) else (None, None, 0)
        return known[text]

    slips = pd.read_parquet(f"{root}/packing_slips.parquet")
    expected = sorted((int(i), *answer(t)) for i, t in zip(slips.slip_id, slips.product_text))
    assert any(e[2] == 2 for e in expected) and any(e[1] is None for e in expected)
    assert sorted(map(tuple, tracing_jobs.match_packing_slips(spark, root).collect())) == expected


def test_scans_are_posted_once(spark, scratch):
    root, out = f"{data_root()}/sf0.01", os.path.join(scratch, "scans")
    first = tracing_jobs.post_carrier_scans(spark, root, out)
    accepted = first.filter("kind = 'scan' AND fault IS NULL").count()
    added = versions.read_version(spark, out, "run-000001", "tracking_updates")
    assert added.count() == accepted > 0
    second = tracing_jobs.post_carrier_scans(spark, root, out)
    assert second.filter("kind = 'scan' AND fault IS NULL").count() == 0
    assert versions.read_version(spark, out, "run-000002", "tracking_updates").count() == 0
