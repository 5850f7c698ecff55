import pytest
from pyspark.sql import functions as F

from patronage.operators import accounts as acc
from patronage.plans import accounts as plans
from tests.oracle import assert_matches

RAW = ("interaction_id string, account_id string, account_name string, tier string, respondent_role string, "
       "survey_date string, nps_score double, csat_score double, contract_value double, channel string, "
       "language_code string, improvement_comments string")


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_nps_hand_case(spark):
    fb = acc.clean_surveys(_raw(spark, [
        ("i1", "a", "A", "smb", None, "2024-01-01", 9.0, 4.0, 1.0, "Web", "en", "good"),
        ("i2", "a", "A", "SMB ", None, "2024-01-02", 2.0, 2.0, 1.0, "Web", "es", "malo"),
        ("i3", "b", "B", None, None, "TBD", 5.0, None, None, "Web", "fr", None),
        ("i4", "b", "B", "Gold", None, "2024-02-30", None, 11.0, None, "Web", "fr", None),
    ]))
    row = acc.nps_summary(fb).collect()[0]
    assert row["responses"] == 3 and row["unknown"] == 1
    assert abs(row["nps"] - (-100.0 / 3)) < 1e-9


def test_resubmitted_form_keeps_earliest(spark):
    fb = acc.clean_surveys(_raw(spark, [
        ("i1", "a", "A", "SMB", None, "2024-03-01", 2.0, 2.0, 1.0, "Web", "en", "late"),
        ("i1", "a", "A", "SMB", None, "2024-01-01T10:00:00", 9.0, 4.0, 1.0, "Web", "en", "early"),
        ("i1", "a", "A", "SMB", None, None, 5.0, 4.0, 1.0, "Web", "en", "undated"),
    ]))
    rows = fb.collect()
    assert len(rows) == 1 and rows[0]["comments"] == "early"
    assert str(rows[0]["survey_date"]) == "2024-01-01"


def test_account_health_hand_case(spark):
    fb = acc.clean_surveys(_raw(spark, [
        ("i1", "a", "A", "SMB", None, "2024-01-01", 8.0, 4.0, 1.0, "Web", "en", ""),
        ("i2", "b", "B", "SMB", None, None, 3.0, 1.0, 1.0, "Web", "en", ""),
    ]))
    rows = {r["account_id"]: r for r in acc.account_health(fb).collect()}
    assert rows["a"]["health"] == 77 and rows["a"]["status"] == "Healthy" and rows["a"]["trend"] == "down"
    assert rows["b"]["trend"] == "flat" and rows["b"]["health"] == 15 and rows["b"]["priority"] == "High"


def test_empty_input_is_rejected(spark):
    with pytest.raises(acc.require_input.__globals__["ContractError"]):
        acc.require_input(_raw(spark, []), ["interaction_id"])


@pytest.mark.parametrize("name,sql", [
    ("nps_summary", plans.NPS_SUMMARY_SQL),
    ("account_health", plans.ACCOUNT_HEALTH_SQL),
    ("segment_scores", plans.SEGMENT_SCORES_SQL),
    ("period_metrics", plans.PERIOD_METRICS_SQL),
    ("moving_average", plans.MOVING_AVERAGE_SQL),
    ("top_per_group", plans.TOP_PER_GROUP_SQL),
    ("search_feedback", plans.SEARCH_FEEDBACK_SQL),
])
def test_matches_sql(spark, small_dir, name, sql):
    assert_matches(getattr(plans, name)(spark, small_dir), sql, small_dir)


def test_survey_ingest_matches_sql(spark, small_dir):
    assert_matches(plans.survey_ingest(spark, small_dir), plans.CLEAN_SURVEYS_SQL, small_dir)


def test_odd_rows(spark, data_root):
    import os
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_matches(plans.account_health(spark, odd), plans.ACCOUNT_HEALTH_SQL, odd)
    assert plans.portfolio_health(spark, odd).count() == 1


def test_positions_match_a_sort(spark):
    import random
    from pyspark.sql import functions as F
    from patronage.functions.ranking import positions
    rng = random.Random(4)
    rows = [(f"k{i:05d}", float(rng.choice([1, 2, 2, 3, 5, 8]))) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r["k"]: r["position"] for r in positions(df, [F.col("v").asc(), F.col("k").asc()]).collect()}
    want = {k: i + 1 for i, (v, k) in enumerate(sorted((v, k) for k, v in rows))}
    assert got == want


def test_action_queue_positions(spark, small_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from patronage.plans import accounts as plans
    q = plans.account_action_queue(spark, small_dir)
    w = Window.orderBy(F.col("health").asc(), F.col("account_id").asc())
    check = q.withColumn("expected", F.row_number().over(w)).where(F.col("expected") != F.col("position"))
    assert q.count() > 0 and check.count() == 0
