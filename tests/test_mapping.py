"""Raw tables in other layouts, and rows that are dropped or completed."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest

from patronage.operators import models, quality, retail, reviews
from patronage.plans import feedback, media
from patronage.plans import models as model_plans
from patronage.plans import retail as retail_plans
from patronage.session import OUTPUT_CONF
from patronage.sources.mapping import Target, map_columns
from patronage.sources.tables import ContractError

TARGETS = [Target("id", "bigint", mandatory=True), Target("lang", "string", default="en"), Target("score", "double")]


def test_columns_are_renamed_and_completed(spark):
    raw = spark.createDataFrame([("7", "x", None), ("junk", "y", "de")], "`Key.No` string, note string, LANG string")
    out = map_columns(raw, TARGETS, {"id": "key.no"}, keep_others=True)
    assert out.dtypes == [("id", "bigint"), ("lang", "string"), ("score", "double"), ("note", "string")]
    assert [tuple(r) for r in out.collect()] == [(7, None, None, "x"), (None, "de", None, "y")]
    assert map_columns(raw.drop("LANG"), TARGETS, {"id": "Key.No"}).first() == (7, "en", None)
    with pytest.raises(ContractError, match="id"):
        map_columns(raw, TARGETS)


def test_playback_of_another_layout(spark, tmp_path):
    spark.createDataFrame([("c", dt.datetime(2024, 1, 1), 3)], "member string, event_timestamp timestamp_ntz, error_count int").write.parquet(f"{tmp_path}/playback_quality.parquet")
    row = media.raw(spark, str(tmp_path), "playback_quality", {"customer_id": "member"}).first()
    assert (row.customer_id, row.error_count, row.rebuffer_ratio) == ("c", 3, None)


def test_rows_are_dropped_or_completed(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 1.0), (None, 2.0), ("b", -3.0), ("c", None), ("d", 0.0)], "customer_id string, amount_usd double")
    assert sorted(map(tuple, quality.drop_incomplete(rows).collect())) == [("a", 1.0), ("b", -3.0), ("d", 0.0)]
    assert [tuple(r) for r in retail.clean_transactions(rows).collect()] == [("a", 1.0)] * 2
    scored = models.attach_scores(rows.select("customer_id").distinct(), spark.createDataFrame([("a", 0.9)], "customer_id string, s double"), "customer_id", "s", 0.5)
    assert {tuple(r) for r in scored.collect()} == {("a", 0.9), ("b", 0.5), ("c", 0.5), ("d", 0.5), (None, 0.5)}


def test_every_review_keeps_its_record(spark):
    made = lambda rows, kind: spark.createDataFrame(rows, "review_id string, " + kind)
    out = reviews.unified_interactions(made([("a", 1), ("b", 2)], "rating int"), made([("a", "positive", 0.9)], "sentiment string, sentiment_conf double"),
                                       made([("a", ["price"], 1)], "aspects array<string>, n_aspects int"), made([], "topic string"), made([], "emotion string, anger double"))
    got = {r.review_id: r for r in out.collect()}
    assert tuple(got["a"].record) == ("a", "positive", 0.9, ["price"], 1, "Uncategorized", "neutral", 0.0)
    assert tuple(got["b"])[1:9] == (2, "neutral", 0.0, [], 0, "Uncategorized", "neutral", 0.0)


def test_aspect_scores_follow_stars_and_relevance(spark):
    rows = [("a", 5, x) for x in ("price",)] + [("b", 1, x) for x in ("price", "size")] + [("c", 5, x) for x in ("price", "size", "value", "quality")]
    frame = spark.createDataFrame(rows, "review_id string, rating int, aspect string")
    assert {(r.review_id, r.aspect_score) for r in reviews.aspect_star_scores(frame).collect()} == {("a", 5.0), ("b", 1.6), ("c", 3.0)}


def test_drivers_use_rows_with_both_values(spark):
    rows = [(0.0, 1.0, 5.0, 2.0), (1.0, 1.0, 3.0, 2.0), (0.0, 0.0, 5.0, 2.0), (1.0, 0.0, 3.0, 2.0), (0.0, 0.0, None, 9.0)]
    got = feedback.rank_drivers(spark.createDataFrame(rows, "a double, b double, nps double, c double"), ["a", "b", "c"], ["nps"]).collect()
    assert [(r.side, r.rank, r.driver, round(r.correlation, 9)) for r in got] == [("top", 1, "b", 0.0), ("top", 2, "a", -1.0), ("bottom", 1, "a", -1.0), ("bottom", 2, "b", 0.0)]


def test_tenure_ends_with_the_membership(spark):
    dur = spark.createDataFrame([("left", 60, dt.date(2023, 11, 1)), ("gone", 30, dt.date(2022, 1, 1)), ("stays", 900, dt.date(2023, 1, 1))], "customer_id string, T bigint, first_start date")
    got = {r.customer_id: r.tenure_months for r in model_plans.active_months(dur, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).collect()}
    assert got["left"] == 0 and got["gone"] == 0 and got["stays"] == pytest.approx(12, abs=0.05)
    assert {r.customer_id: r.tenure_months for r in model_plans.active_months(dur, dt.date(2023, 12, 1), dt.date(2024, 11, 30)).collect()}["left"] == pytest.approx(1, abs=0.05)


def test_reports_count_what_was_read_and_written(spark, tmp_path):
    line = ("1", "s", "d", 2, 1.5, "2024-01-01 10:00:00", " c ", "FR", 0, None, None)
    kind = ("invoice string, stock_code string, description string, quantity bigint, price double, invoice_date string, customer_id string, country string, "
            "return_flag int, acquisition_channel string, customer_feedback string")
    spark.createDataFrame([line, line, (*line[:5], "N/A", *line[6:])], kind).write.parquet(f"{tmp_path}/retail_lines.parquet")
    before = spark.conf.get(OUTPUT_CONF)
    spark.conf.set(OUTPUT_CONF, f"{tmp_path}/out")
    try:
        assert retail_plans.retail_transactions_ingest(spark, str(tmp_path)).count() == 1
    finally:
        spark.conf.set(OUTPUT_CONF, before)
    run, = glob.glob(f"{tmp_path}/out/retail_transactions_ingest/*")
    counts = {r["measure"]: r["n"] for f in glob.glob(f"{run}/counts/*.json") for r in map(json.loads, open(f))}
    assert counts == {"read": 3, "kept": 1, "quarantined": 1, "quarantined_bad_date": 1}
    lost = spark.read.parquet(os.path.join(run, "quarantine")).first()
    assert (lost.invoice_date, lost.customer_id, lost.reason) == ("N/A", " c ", "bad_date")
    table = spark.createDataFrame([("a",), ("b",)], "customer_id string")
    assert media.publish_features(table, f"{tmp_path}/features") == 2 and media.publish_features(table.limit(0), f"{tmp_path}/none") == 0
    assert not os.path.exists(f"{tmp_path}/none")
