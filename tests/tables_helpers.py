"""Builders of small page and robots tables for tests."""

from __future__ import annotations

import datetime as dt

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)


def pages_df(spark, rows, urls=None, status=200):
    urls = urls or {}
    data = [
        (pid, urls.get(pid, f"https://shop.test/en/currencies/x{pid}/"), T0, status, html)
        for pid, html in rows
    ]
    return spark.createDataFrame(
        data, "page_id bigint, url string, fetched_at timestamp_ntz, status int, html string"
    )


def robots_df(spark, rows):
    return spark.createDataFrame(
        [(h, s, b, T0) for h, s, b in rows],
        "host string, status int, body string, fetched_at timestamp_ntz",
    )
