"""Topic keywords, names and review vectors."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from patronage.plans import feedback
from patronage.plans import reviews as review_plans
from patronage.plans import topics as plans
from tests.oracle import assert_matches


def test_jobs_on_tables(spark, small_dir):
    assert_matches(plans.topic_keywords(spark, small_dir), plans.TOPIC_KEYWORDS_SQL, small_dir)
    names = {r.topic: r for r in plans.name_topics(spark, small_dir).collect()}
    assert names["-1"].name == "Uncategorized" and sum(r.n_reviews for r in names.values()) == review_plans.cleaned(spark, small_dir).count()


def test_fitted_topics(spark, small_dir):
    rows = feedback.fit_topics(spark, small_dir).collect()
    assert len(rows) == review_plans.cleaned(spark, small_dir).count()
    assert all((r.topic_name == "Uncategorized") == (r.topic == -1) for r in rows) and any(r.topic == -1 for r in rows)
    assert all(r.reassigned_topic == r.topic for r in rows if r.topic != -1) and all(-1e-9 <= r.similarity <= 1 + 1e-9 for r in rows)


def test_vectors_bring_reviews_of_one_aspect_together(spark, small_dir):
    rows = (plans.embed_reviews(spark, small_dir).join(review_plans.extract_aspects(spark, small_dir), "review_id").where("n_aspects = 1")
            .select("vector", "aspects").orderBy("review_id").collect())
    vectors, aspects = np.array([r.vector for r in rows]), [r.aspects[0] for r in rows]
    norms = (vectors ** 2).sum(axis=1)
    assert vectors.shape[1] == 64 and np.all((abs(norms - 1) < 1e-6) | (norms == 0))
    similar = vectors @ vectors.T
    same, other = [], []
    for i, j in combinations(range(len(rows)), 2):
        (same if aspects[i] == aspects[j] else other).append(similar[i, j])
    assert np.mean(same) - np.mean(other) >= 0.1, (np.mean(same), np.mean(other))


def test_a_stored_model_scores_as_before(spark, small_dir, monkeypatch):
    fitted = feedback._train(spark, small_dir, "sentiment")
    feedback.sentiment_model(spark, small_dir)
    monkeypatch.setattr(feedback, "_train", None)  # from now on nothing can be fitted
    score = lambda model: sorted(map(tuple, feedback.tm.score_text(model, feedback._held_out(spark, small_dir), "text", ["example_id"], feedback.SENTIMENTS).collect()))
    for a, b in zip(score(fitted), score(feedback.sentiment_model(spark, small_dir)), strict=True):
        assert a[0] == b[0] and a[4] == b[4] and max(abs(x - y) for x, y in zip(a[1:4], b[1:4])) < 1e-6
