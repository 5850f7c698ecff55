"""The viewing-event stream: redeliveries dropped, first arrivals kept, restarts safe."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from patronage.streaming import viewing

SCHEMA = ("event_id bigint, customer_id string, event_timestamp timestamp_ntz, received_at timestamp_ntz, "
          "interaction_type string, content_id string, genre string, session_duration_min double, "
          "device_type string")


def _rows(ids_and_arrivals):
    base = dt.datetime(2024, 3, 1)
    return [(i, f"C{i:011d}", base + dt.timedelta(hours=i), base + dt.timedelta(hours=i, minutes=m),
             "play", f"T{i}", "drama", 10.0, "tv") for i, m in ids_and_arrivals]


def test_dedupe_across_batches_and_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, sink, ckpt = (os.path.join(root, d) for d in ("src", "sink", "ckpt"))
    first = _rows([(1, 0), (2, 0), (1, 5), (3, 0)])           # event 1 twice in one batch
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(os.path.join(src, "part1"))
    viewing.dedupe_viewing_stream(spark, os.path.join(src, "*"), sink, ckpt)
    second = _rows([(2, 60 * 24 * 3), (4, 0), (3, 60 * 24 * 9)])  # late redeliveries of 2 and 3
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.parquet(os.path.join(src, "part2"))
    viewing.dedupe_viewing_stream(spark, os.path.join(src, "*"), sink, ckpt)
    viewing.dedupe_viewing_stream(spark, os.path.join(src, "*"), sink, ckpt)  # a restart with nothing new
    got = {r["event_id"]: r["received_at"] for r in viewing.read_events(spark, sink).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    base = dt.datetime(2024, 3, 1)
    assert got[1] == base + dt.timedelta(hours=1)
    assert got[3] == base + dt.timedelta(hours=3)
    assert viewing.read_events(spark, sink).count() == 4
