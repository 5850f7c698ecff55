"""Cohorts, month-end summaries, the value backtest and drift of model inputs."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from patronage.operators import history


def test_month_ends_of_one_customer(spark):
    day = dt.date.fromisoformat
    days = spark.createDataFrame([("a", day("2022-01-10"), 10.0), ("a", day("2022-02-05"), 20.0), ("b", day("2022-05-01"), 5.0), ("b", day("2022-01-31"), 1.0)],
                                 "customer_id string, day date, value double")
    rows = history.month_end_summaries(days, day("2022-05-01")).orderBy("customer_id", "snapshot").collect()
    a, b = [tuple(r)[2:] for r in rows if r.customer_id == "a"], [tuple(r)[2:] for r in rows if r.customer_id == "b"]
    assert a == [(0, 0, 21, 0.0, 20.0), (1, 26, 49, 20.0, None), (1, 26, 80, 20.0, None), (1, 26, 110, 20.0, None)]
    assert b[0] == (0, 0, 0, 0.0, 5.0)  # the first of May is the 90th day after the end of January
    assert len(b) == 4 and all(r[4] is None for r in b[1:])


def test_cohort_with_returns_only(spark):
    at = dt.datetime.fromisoformat
    tx = spark.createDataFrame([("a", at("2022-01-10"), -5.0), ("a", at("2022-03-01"), 9.0), ("b", at("2022-01-31"), 1.0)], "customer_id string, transaction_dt timestamp_ntz, amount_usd double")
    rows = [tuple(r) for r in history.cohort_retention(tx).orderBy("months_since").collect()]
    assert rows == [("2022-01", 0, 2, 1, 0.5, -4.0, -2.0), ("2022-01", 1, 2, 0, 0.0, 0.0, -2.0), ("2022-01", 2, 2, 1, 0.5, 9.0, 2.5)]
