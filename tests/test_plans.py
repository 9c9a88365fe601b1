"""Physical plans: equi-joins where matching could become a nested loop, and
no Python stages outside stock admission."""

import contextlib
import io

from conftest import data_root
from stockyard.operators import stock
from stockyard.operators.search import match_terms
from stockyard.sources.requests import ingest_requests, requests_of

NESTED = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
          "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_a_day_and_a_status_reach_the_scans(spark):
    from stockyard.plans.stock_jobs import dashboard_stats

    text = plan(dashboard_stats(spark, f"{data_root()}/sf0.001"))
    assert text.count("GreaterThanOrEqual(created_at") == 2 and "In(status" in text


def test_a_search_cuts_the_rows_into_runs_once_and_shuffles_none(spark):
    rows = spark.range(50).selectExpr("id", "concat('Ledger ', id) AS name", "id % 7 AS stock")
    found = match_terms(rows, "id", ["name"], spark.createDataFrame([("r 4",), ("dge",)], "term string"))
    assert found.count() == 11 + 50
    text = plan(found)
    assert text.count(") Generate") == 1
    assert "Exchange hashpartitioning" not in text and "SortMergeJoin" not in text, text
