"""Member jobs over time against the same results in SQL, and their behaviour over several runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from patronage.operators import members as ops
from patronage.plans import members
from patronage.sources import serving
from patronage.streaming import totals
from tests.oracle import assert_matches

CASES = [
    (members.rolling_engagement_features, members.ROLLING_ENGAGEMENT_SQL),
    (members.materialize_features, members.MATERIALIZED_FEATURES_SQL),
    (members.social_churn_exposure, members.SOCIAL_CHURN_EXPOSURE_SQL),
    (members.member_event_history, members.MEMBER_EVENT_HISTORY_SQL),
    (members.live_viewing_totals, members.LIVE_VIEWING_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_velocity_of_a_fading_member(spark):
    day = dt.date.fromisoformat
    log = spark.createDataFrame([("a", day("2024-01-01"), "watch_minutes", 40.0), ("a", day("2024-02-05"), "watch_minutes", 10.0), ("a", day("2024-02-05"), "logins", 3.0)],
                                "customer_id string, date date, metric string, value double")
    row = ops.rolling_engagement(log).orderBy("date").collect()[1]
    assert (row.minutes_7, row.minutes_30, row.minutes_90, row.active_90, row.velocity) == (10.0, 10.0, 50.0, 2, -0.75)


def test_serving_table_over_three_runs(spark):
    store, day = tempfile.mkdtemp(prefix="serving-") + "/s", dt.date.fromisoformat
    rows = lambda *r: spark.createDataFrame(r, "k string, d date, v int")
    serving.merge_newest(rows(("a", day("2024-01-01"), 1), ("a", day("2024-01-03"), 2), ("b", day("2024-01-02"), 3)), store, "k", "d", day("2024-01-31"))
    serving.merge_newest(rows(("b", day("2024-02-02"), 4), ("c", day("2024-02-01"), 5)), store, "k", "d", day("2024-02-28"))
    serving.merge_newest(rows(("a", day("2024-02-03"), 9)), store, "k", "d", day("2024-02-28"))  # loaded already
    assert sorted((r.k, r.v, r.run) for r in serving.read_store(spark, store).collect()) == [("a", 2, 1), ("b", 4, 2), ("c", 5, 2)]
    last = serving.last_run(spark, store)
    assert (last.run, last.n_read, last.n_added, last.n_replaced) == (2, 2, 1, 1)


def test_totals_over_late_and_repeated_deliveries(spark):
    root, at = tempfile.mkdtemp(prefix="totals-"), dt.datetime.fromisoformat
    schema = "event_id bigint, customer_id string, event_timestamp timestamp_ntz, received_at timestamp_ntz, interaction_type string, content_id string, genre string, session_duration_min double, device_type string"
    event = lambda i, happened, received, minutes: (i, "a", at(happened), at(received), "binge", "t", None, minutes, "tv")
    batches = [[event(1, "2024-03-01", "2024-03-01", 30.0), event(2, "2024-03-02", "2024-03-02", None)],
               [event(1, "2024-03-01", "2024-06-08", 30.0), event(3, "2024-03-01", "2024-06-09", 5.0)]]
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{root}/in/{i}")
        found = totals.run_totals(spark, f"{root}/in/*", f"{root}/out")
    rows = [tuple(r) for r in found.select("day", "n_events", "minutes", "n_binge", "last_received").orderBy("day").collect()]
    assert rows == [(dt.date(2024, 3, 1), 2, 35.0, 2, at("2024-06-09")), (dt.date(2024, 3, 2), 1, 0.0, 1, at("2024-03-02"))]
