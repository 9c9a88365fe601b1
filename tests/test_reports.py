"""Estimates within their bounds, and session and window edges."""

import datetime as dt

import pandas as pd

from conftest import data_root
from stockyard.operators import reports
from stockyard.plans import report_jobs


def test_top_products_within_bounds(spark):
    root = f"{data_root()}/sf0.01"
    exact = pd.read_parquet(f"{root}/outbound_records.parquet").groupby("product_id").size()
    exact = exact.sort_values(ascending=False)
    got = {r.product_id: r.est_count for r in report_jobs.approx_customer_usage_topk(spark, root).collect()}
    assert len(got) == min(50, len(exact))
    kth = exact.iloc[min(50, len(exact)) - 1]
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.01 * exact[pid]
        assert exact[pid] >= 0.98 * kth
    for pid, n in exact.items():
        if n > 1.02 * kth:
            assert pid in got


def test_daily_active_users_within_five_percent(spark):
    root = f"{data_root()}/sf0.01"
    log = pd.read_parquet(f"{root}/api_requests.parquet").dropna(subset=["user_id"])
    log["day"] = log.ts.dt.tz_convert("UTC").dt.date
    exact = log.groupby("day").user_id.nunique()
    got = {r.day: r.est_users for r in report_jobs.approx_daily_active_users(spark, root).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def _at(h, m, s):
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=dt.timezone.utc)


def test_session_gap_of_exactly_thirty_minutes_stays_in(spark):
    # Made-up events for one user: 00:00:00, 00:30:00 and 01:00:01.
    events = spark.createDataFrame(
        [(1, 7, _at(0, 0, 0)), (2, 7, _at(0, 30, 0)), (3, 7, _at(1, 0, 1)), (3, 7, _at(1, 0, 1))],
        "request_id long, user_id long, ts timestamp")
    rows = sorted((r.session_start, r.events) for r in reports.sessions(
        reports.activity_events(events.withColumn("client_ip", events.user_id.cast("string"))))
        .collect())
    assert [n for _, n in rows] == [2, 1]


def test_rate_windows_are_epoch_aligned_and_half_open(spark):
    # Made-up requests from two clients around a window boundary.
    log = spark.createDataFrame(
        [(1, _at(0, 14, 59), "a"), (2, _at(0, 15, 0), "a"), (3, _at(0, 15, 0), "b"),
         (3, _at(0, 15, 0), "b")],
        "request_id long, ts timestamp, client_ip string")
    got = sorted((r.client_ip, r.window_start.minute, r.requests, r.over_limit)
                 for r in reports.rate_windows(log, limit=1).collect())
    assert got == [("a", 0, 1, 0), ("a", 15, 1, 0), ("b", 15, 1, 0)]
