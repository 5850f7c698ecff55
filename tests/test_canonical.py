"""Canonical feedback, translation audit, saved sentiment model, scored surveys and merged topics."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from patronage.plans import canonical
from patronage.plans import reviews as review_plans
from tests.oracle import assert_matches

CASES = [(canonical.canonical_feedback, canonical.CANONICAL_FEEDBACK_SQL), (canonical.audit_translations, canonical.AUDIT_TRANSLATIONS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_saved_model_scores_reviews(spark, small_dir):
    scored = canonical.score_saved_sentiment(spark, small_dir).persist()
    rated = scored.join(review_plans.cleaned(spark, small_dir), "review_id")
    truth = F.when(F.col("rating") <= 2, "negative").when(F.col("rating") == 3, "neutral").otherwise("positive")
    right, total, off = rated.agg(F.avg((F.col("label") == truth).cast("double")), F.count("*"),
                                  F.max(F.abs(F.col("p_negative") + F.col("p_neutral") + F.col("p_positive") - 1))).first()
    assert right >= 0.8 and total == scored.count() and off < 1e-9


def test_scored_surveys(spark, small_dir):
    rows = canonical.account_feedback_job(spark, small_dir).collect()
    assert len({r.interaction_id for r in rows}) == len(rows) > 0
    for r in rows:
        assert (r.emotion is None) == (r.p_anger is None) == (r.text.strip() == "")
        if r.nps_score is None:
            assert r.churn_score is None and r.churn_label is None and r.nps_band == "Unknown"
        else:
            assert r.churn_score == pytest.approx(0.7 * (1 - r.nps_score / 10) + 0.3 * (r.p_anger or 0)) and r.churn_label == int(r.churn_score > 0.5)
        assert r.aspects == sorted(set(r.aspects)) and all(a in r.text.lower() for a in r.aspects)


def merged_by_hand(texts: list[tuple[str, list[str]]], keep: int) -> dict[str, str]:
    into = {t: t for t, _ in texts}
    while len(set(into.values())) > keep:
        counts, sizes = {t: {} for t in set(into.values())}, dict.fromkeys(into.values(), 0)
        for topic, terms in texts:
            sizes[into[topic]] += 1
            for term in terms:
                counts[into[topic]][term] = counts[into[topic]].get(term, 0) + 1
        mean = sum(sum(c.values()) for c in counts.values()) / len(counts)
        score = {t: {w: n * math.log(1 + mean / sum(c.get(w, 0) for c in counts.values())) for w, n in own.items()} for t, own in counts.items()}
        length = {t: math.sqrt(sum(v * v for v in s.values())) for t, s in score.items()}
        least = min(counts, key=lambda t: (sizes[t], t))
        cosine = lambda t: round(sum(v * score[t].get(w, 0) for w, v in score[least].items()) / (length[least] * length[t]), 9) if length[least] and length[t] else 0
        target = min((t for t in counts if t != least), key=lambda t: (-cosine(t), t))
        into = {a: target if b == least else b for a, b in into.items()}
    return into
