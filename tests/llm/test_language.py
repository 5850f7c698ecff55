"""Accuracy on held-out texts of four made-up languages, and odd rows."""

from __future__ import annotations

import numpy as np

from patronage.llm.language import fit_languages, identify_language

SYLLABLES = {"en": "the ing tion ough and er ly wh", "de": "sch ung keit ein der ver ß ich", "fr": "eau que oi ment les é è aux", "es": "ción los ado mente ñ que el rr"}


def made_up_texts(seed, n):
    rng = np.random.default_rng(seed)
    return [(i + 1000 * seed, " ".join("".join(rng.choice(SYLLABLES[lang].split(), 3)) for _ in range(int(rng.integers(3, 60)))), lang)
            for i in range(n) for lang in [list(SYLLABLES)[i % 4]]]


def test_held_out_accuracy(spark):
    schema = "doc_id bigint, text string, lang string"
    model = fit_languages(spark.createDataFrame(made_up_texts(1, 300) + [(1, None, "en"), (2, "x", None)], schema))
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    docs = made_up_texts(2, 400)
    rows = identify_language(spark.createDataFrame([(*d, 1) for d in docs], schema + ", score int"), model).collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, lang string"
    odd = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !?", "en"), (4, "the " * 60_000, "en"), (4, "the", "en"), (None, "a", "en")], schema)
    one = fit_languages(odd)
    assert sorted((r.doc_id or 0, r.lang_pred) for r in identify_language(odd, one).collect()) == [(0, "en"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    nothing = fit_languages(odd.limit(0))
    assert {(r.lang_pred, r.score) for r in identify_language(odd, nothing).collect()} == {("und", 0.0)}
    assert identify_language(odd.limit(0), one).collect() == []
