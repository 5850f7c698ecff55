"""Product reviews: cleaning, aspects, lexicon sentiment, profiles, boards and samples.

Text work is done with Spark's native string and regex functions (whole-stage
code generation, no Python in the tasks). The lexicon is a fixed table of a
few hundred terms, so its terms are read once and compiled into literal
patterns; nothing that grows with the reviews reaches the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.text import EMAIL_PATTERN, URL_PATTERN, clean_text, count_char, upper_share, word_bounded

# Review aspects in the order in which they are listed for each review.
REVIEW_ASPECTS = ["price", "quality", "shipping", "delivery", "packaging", "customer service", "value", "size",
                  "durability"]

LABELS = ["negative", "neutral", "positive"]


# ------------------------------------------------------------------ lexicon

def lexicon_terms(lexicon: DataFrame, kind: str, scope: str | None = None) -> list[str]:
    """Terms of one kind (and scope) from the fixed lexicon table, lower-cased, de-duplicated."""
    rows = lexicon.where(F.col("kind") == kind)
    if scope is not None:
        rows = rows.where(F.col("scope").isin(scope, "any"))
    return sorted({r["term"].lower() for r in rows.select("term").collect()})


def ordered_aspects(lexicon: DataFrame, scope: str = "reviews", order: list[str] = REVIEW_ASPECTS) -> list[str]:
    terms = lexicon_terms(lexicon.where(F.col("scope") == scope), "aspect")
    known = [t for t in order if t in terms]
    return known + sorted(t for t in terms if t not in order)


# ------------------------------------------------------------------ cleaning

def clean_reviews(raw: DataFrame, min_chars: int = 10, max_chars: int = 500) -> DataFrame:
    """Valid reviews with cleaned text and surface features of the raw text."""
    text = F.col("review_text")
    kept = raw.where(text.isNotNull() & (F.length(text) >= min_chars) & (F.length(text) <= max_chars)
                     & F.col("rating").between(1, 5))
    out = kept.select(
        "review_id", "product_id", "customer_id", "rating", "review_date",
        clean_text(text).alias("clean_text"),
        F.length(text).alias("n_chars"),
        F.size(F.split(text, " ")).alias("n_words"),
        count_char(text, "!").alias("n_exclaim"),
        count_char(text, "?").alias("n_question"),
        upper_share(text).alias("upper_share"),
        F.year("review_date").alias("year"), F.month("review_date").alias("month"),
        ((F.dayofweek("review_date") + 5) % 7 + 1).alias("weekday"))
    return out.where(F.length("clean_text") > 0)


# ------------------------------------------------------------------ aspects

def aspect_positions(text: Column, aspects: list[str]) -> Column:
    """Array of (aspect, position) for each aspect found as a whole word, in list order."""
    found = [F.when(F.regexp_instr(text, F.lit(word_bounded(a))) > 0,
                    F.struct(F.lit(a).alias("aspect"), F.regexp_instr(text, F.lit(word_bounded(a))).alias("pos")))
             for a in aspects]
    return F.filter(F.array(*found), lambda s: s.isNotNull())


def extract_aspects(reviews: DataFrame, aspects: list[str]) -> DataFrame:
    found = aspect_positions(F.col("clean_text"), aspects)
    names = F.transform(found, lambda s: s["aspect"])
    return reviews.select("review_id", names.alias("aspects"), F.size(names).alias("n_aspects"))


def count_terms(text: Column, terms: list[str]) -> Column:
    """Number of distinct terms occurring in ``text`` as substrings."""
    if not terms:
        return F.lit(0)
    return sum((F.instr(text, t) > 0).cast("int") for t in terms)


def lexicon_label(pos: Column, neg: Column) -> Column:
    return F.when(pos > neg, "positive").when(neg > pos, "negative").otherwise("neutral")


def aspect_contexts(reviews: DataFrame, aspects: list[str], window: int = 50) -> DataFrame:
    """One row per review and mentioned aspect with the text ``window`` characters around its first mention."""
    found = reviews.select("review_id", "customer_id", "rating", "clean_text",
                           F.explode(aspect_positions(F.col("clean_text"), aspects)).alias("a"))
    start = F.greatest(F.lit(1), F.col("a.pos") - window)
    stop = F.least(F.length("clean_text") + 1, F.col("a.pos") + F.length(F.col("a.aspect")) + window)
    ctx = F.substring(F.col("clean_text"), start, stop - start)
    return found.select("review_id", "customer_id", "rating", F.col("a.aspect").alias("aspect"), ctx.alias("ctx"))


def aspect_sentiment(reviews: DataFrame, aspects: list[str], positive: list[str], negative: list[str],
                     window: int = 50) -> DataFrame:
    """One row per review and mentioned aspect, scored by lexicon words within ``window`` characters."""
    scored = aspect_contexts(reviews, aspects, window)
    scored = scored.select("review_id", "customer_id", "rating", "aspect",
                           count_terms(F.col("ctx"), positive).alias("pos"),
                           count_terms(F.col("ctx"), negative).alias("neg"))
    label = lexicon_label(F.col("pos"), F.col("neg"))
    win = F.greatest(F.col("pos"), F.col("neg"))
    conf = F.when(label == "neutral", F.lit(0.5)).otherwise(F.least(F.lit(0.7) + F.lit(0.1) * win, F.lit(0.95)))
    return scored.select("review_id", "customer_id", "rating", "aspect", F.col("pos").cast("int"),
                         F.col("neg").cast("int"), label.alias("label"), conf.alias("confidence"))


def aspect_summary(aspect_rows: DataFrame, min_mentions: int = 10) -> DataFrame:
    """Per aspect and in total (one rollup): counts, shares, confidence, net score and flag."""
    agg = aspect_rows.rollup("aspect").agg(
        F.count("*").alias("mentions"),
        F.count_if(F.col("label") == "positive").alias("positive"),
        F.count_if(F.col("label") == "negative").alias("negative"),
        F.count_if(F.col("label") == "neutral").alias("neutral"),
        F.avg("confidence").alias("mean_confidence"),
        F.grouping("aspect").alias("__total"))
    pos_pct = F.col("positive") * 100.0 / F.col("mentions")
    neg_pct = F.col("negative") * 100.0 / F.col("mentions")
    flag = (F.when((F.col("mentions") >= min_mentions) & (neg_pct > 30), "problem")
            .when((F.col("mentions") >= min_mentions) & (pos_pct > 70), "strength").otherwise("none"))
    return agg.select(F.when(F.col("__total") == 1, F.lit("TOTAL")).otherwise(F.col("aspect")).alias("aspect"),
                      "mentions", "positive", "negative", "neutral", pos_pct.alias("positive_pct"),
                      neg_pct.alias("negative_pct"), "mean_confidence",
                      ((F.col("positive") - F.col("negative")) / F.col("mentions")).alias("net_score"),
                      flag.alias("flag"))


def polarity(label: Column) -> Column:
    return F.when(label == "positive", 1.0).when(label == "negative", -1.0).otherwise(0.0)


def customer_aspect_profiles(aspect_rows: DataFrame) -> DataFrame:
    return aspect_rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "aspect").agg(
        F.count("*").alias("mentions"), F.avg(polarity(F.col("label"))).alias("mean_polarity"),
        F.avg("confidence").alias("mean_confidence"))


def aspect_star_scores(aspect_rows: DataFrame) -> DataFrame:
    """A 1-5 score per review and named aspect, from the stars and how relevant the aspect is.

    The aspects that a review names share its relevance equally. Above 0.3 the score
    is 0.8 stars + 0.2 (2 relevance + 3), to two decimals; else the aspect says
    nothing of its own and scores 3.
    """
    named = aspect_rows.groupBy("review_id").agg((1.0 / F.count("*")).alias("relevance"))
    score = 0.8 * F.col("rating") + 0.2 * (2 * F.col("relevance") + 3)
    return aspect_rows.join(named, "review_id").select(
        "review_id", "aspect", "rating", "relevance", F.when(F.col("relevance") > 0.3, F.round(F.least(F.greatest(score, F.lit(1.0)), F.lit(5.0)), 2)).otherwise(3.0).alias("aspect_score"))


def unified_interactions(reviews: DataFrame, sentiment: DataFrame, aspects: DataFrame, topics: DataFrame, emotions: DataFrame) -> DataFrame:
    """Every review with what is known about it, also as one nested ``record``.

    All sides are keyed by ``review_id``. A review that one of them lacks keeps its
    row: neutral sentiment and emotion with confidence 0, no aspects, and the topic
    Uncategorized.
    """
    out = reviews
    for side in (sentiment, aspects, topics, emotions):
        out = out.join(side, "review_id", "left")
    defaults = {"sentiment": F.lit("neutral"), "sentiment_conf": F.lit(0.0), "aspects": F.array().cast("array<string>"), "n_aspects": F.lit(0),
                "topic": F.lit("Uncategorized"), "emotion": F.lit("neutral"), "anger": F.lit(0.0)}
    known = {c: F.coalesce(c, d) for c, d in defaults.items() if c in out.columns}
    return out.withColumns(known).withColumn("record", F.struct("review_id", *known))


# ------------------------------------------------------------------ rating stand-in sentiment

def rating_sentiment(reviews: DataFrame) -> DataFrame:
    """Stand-in scores from the stars: label by rating band, confidence from distance to 3."""
    r = F.col("rating")
    label = F.when(r <= 2, "negative").when(r == 3, "neutral").otherwise("positive")
    return reviews.withColumn("label", label).withColumn(
        "confidence", F.lit(0.5) + F.abs(r - F.lit(3)) / F.lit(4.0))


def lexicon_sentiment(reviews: DataFrame, positive: list[str], negative: list[str]) -> DataFrame:
    pos = count_terms(F.col("clean_text"), positive)
    neg = count_terms(F.col("clean_text"), negative)
    return reviews.withColumn("label", lexicon_label(pos, neg))


def grouped_percentiles(df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Exact linear-interpolation percentiles of ``value`` per ``group``.

    Rows are first counted per (group, value); each group's window then runs
    over its distinct values only, never over its rows, so a group holding a
    third of the table is still a short window when values repeat.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("__c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("__hi", F.sum("__c").over(w)).withColumn("__lo", F.col("__hi") - F.col("__c")) \
        .withColumn("__n", F.sum("__c").over(Window.partitionBy(group)))
    aggs = []
    for i, p in enumerate(probs):
        h = (F.col("__n") - 1) * F.lit(p)
        k = F.floor(h)
        # value at 0-based rank k and k + 1: the row whose [lo, hi) range holds the rank
        at_k = F.max(F.when((F.col("__lo") <= k) & (k < F.col("__hi")), F.col(value)))
        at_k1 = F.max(F.when((F.col("__lo") <= F.least(k + 1, F.col("__n") - 1))
                             & (F.least(k + 1, F.col("__n") - 1) < F.col("__hi")), F.col(value)))
        frac = F.max(h - k)
        aggs.append((at_k + frac * (at_k1 - at_k)).alias(f"p{i}"))
    return cum.groupBy(group).agg(*aggs)


def sentiment_summary(scored: DataFrame) -> DataFrame:
    total = scored.count()
    stats = scored.groupBy("label").agg(
        F.count("*").alias("n"), F.avg("confidence").alias("conf_mean"),
        F.stddev_samp("confidence").alias("conf_std"), F.min("confidence").alias("conf_min"),
        F.max("confidence").alias("conf_max"))
    q = grouped_percentiles(scored, "label", "confidence", [0.25, 0.5, 0.75])
    return stats.join(q, "label").select(
        "label", "n", (F.col("n") * 100.0 / F.lit(total)).alias("pct"), "conf_mean", "conf_std", "conf_min",
        F.col("p0").alias("conf_q25"), F.col("p1").alias("conf_q50"), F.col("p2").alias("conf_q75"), "conf_max")


def sentiment_by_rating(labelled: DataFrame) -> DataFrame:
    per = labelled.groupBy("rating", "label").agg(F.count("*").alias("n"))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("rating")))


def customer_sentiment_profiles(scored: DataFrame, min_reviews: int = 3) -> DataFrame:
    per = scored.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("*").alias("n_reviews"),
        F.count_if(F.col("label") == "positive").alias("n_positive"),
        F.count_if(F.col("label") == "neutral").alias("n_neutral"),
        F.count_if(F.col("label") == "negative").alias("n_negative"),
        F.avg("confidence").alias("mean_confidence"), F.avg("rating").alias("mean_rating"))
    per = per.where(F.col("n_reviews") >= min_reviews)
    dominant = (F.when((F.col("n_positive") >= F.col("n_neutral")) & (F.col("n_positive") >= F.col("n_negative")),
                       "positive")
                .when(F.col("n_neutral") >= F.col("n_negative"), "neutral").otherwise("negative"))
    n = F.col("n_reviews")
    return per.select("customer_id", "n_reviews", "n_positive", "n_neutral", "n_negative",
                      (F.col("n_positive") * 100.0 / n).alias("pct_positive"),
                      "mean_confidence", "mean_rating",
                      ((F.col("n_positive") - F.col("n_negative")) / n).alias("score"), dominant.alias("dominant"))


def customer_sentiment_summary(profiles: DataFrame) -> DataFrame:
    total = profiles.count()
    agg = profiles.rollup("dominant").agg(
        F.count("*").alias("customers"), F.avg("n_reviews").alias("mean_reviews"), F.avg("score").alias("mean_score"),
        F.grouping("dominant").alias("__total"))
    return agg.select(F.when(F.col("__total") == 1, F.lit("TOTAL")).otherwise(F.col("dominant")).alias("dominant"),
                      "customers", "mean_reviews", "mean_score",
                      (F.col("customers") / F.lit(total) if total else F.lit(None).cast("double")).alias("share"))


def product_sentiment(scored: DataFrame) -> DataFrame:
    return scored.groupBy("product_id").agg(
        F.count("*").alias("n_reviews"), F.avg("rating").alias("mean_rating"),
        F.count_if(F.col("label") == "positive").alias("n_positive"),
        F.count_if(F.col("label") == "negative").alias("n_negative")).withColumn(
        "net_score", (F.col("n_positive") - F.col("n_negative")) / F.col("n_reviews"))


def leaderboard(df: DataFrame, board: str, key: str, value: Column, n: int, ascending: bool = False) -> DataFrame:
    """Top ``n`` rows by ``value`` (ties by key), ranked from 1: a bounded top-k, not a global sort."""
    top = df.select(key, value.cast("double").alias("value")).orderBy(
        F.col("value").asc() if ascending else F.col("value").desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("value").asc() if ascending else F.col("value").desc(), F.col(key).asc())
    return top.select(F.lit(board).alias("board"), F.row_number().over(w).cast("int").alias("rank"), key, "value")


def product_leaderboards(products: DataFrame, n: int = 5) -> DataFrame:
    a = leaderboard(products, "most_reviewed", "product_id", F.col("n_reviews"), n)
    b = leaderboard(products.where(F.col("n_reviews") > n), "best_score", "product_id", F.col("net_score"), n)
    return a.unionByName(b)


def customer_leaderboards(profiles: DataFrame, n: int = 20) -> DataFrame:
    return (leaderboard(profiles, "most_active", "customer_id", F.col("n_reviews"), n)
            .unionByName(leaderboard(profiles, "most_positive", "customer_id", F.col("score"), n))
            .unionByName(leaderboard(profiles, "most_negative", "customer_id", F.col("score"), n, ascending=True)))


def customer_sentiment_timeline(scored: DataFrame, customers: int = 10) -> DataFrame:
    named = scored.where(F.col("customer_id").isNotNull())
    top = (named.groupBy("customer_id").agg(F.count("*").alias("n"))
           .orderBy(F.col("n").desc(), F.col("customer_id").asc()).limit(customers).select("customer_id"))
    return (named.join(top, "customer_id", "left_semi")
            .groupBy("customer_id", F.date_trunc("week", "review_date").cast("date").alias("week"))
            .agg(F.avg(polarity(F.col("label"))).alias("mean_polarity"), F.count("*").alias("n")))


def customer_hierarchy(profiles: DataFrame) -> DataFrame:
    """All, dominant-label and customer levels of review totals, as one rollup."""
    agg = profiles.rollup("dominant", "customer_id").agg(
        F.sum("n_reviews").alias("reviews"), F.grouping_id().alias("__g"))
    level = F.when(F.col("__g") == 3, "all").when(F.col("__g") == 1, "sentiment").otherwise("customer")
    return agg.select(level.alias("level"), "dominant", "customer_id", F.col("reviews").cast("bigint"))


# ------------------------------------------------------------------ words

def words(text: Column) -> Column:
    """Lower-case words: URLs and e-mail addresses removed, split on runs of non-letters."""
    t = F.regexp_replace(F.regexp_replace(text, URL_PATTERN, " "), EMAIL_PATTERN, " ")
    return F.filter(F.split(F.lower(t), r"[^\p{L}]+"), lambda w: F.length(w) > 0)


def term_frequencies(reviews: DataFrame, stop_terms: list[str], top: int = 100, min_len: int = 3,
                     min_words: int = 10) -> DataFrame:
    """Top words per quarter; the window per quarter runs over its distinct words only."""
    quarter = F.concat(F.year("review_date").cast("string"), F.lit("-Q"), F.quarter("review_date").cast("string"))
    w = reviews.select(quarter.alias("quarter"), F.explode(words(F.col("clean_text"))).alias("term"))
    w = w.where((F.length("term") >= min_len) & ~F.col("term").isin(stop_terms))
    counts = w.groupBy("quarter", "term").agg(F.count("*").alias("n"))
    totals = counts.groupBy("quarter").agg(F.sum("n").alias("__words")).where(F.col("__words") >= min_words)
    ranked = counts.join(totals.select("quarter"), "quarter", "left_semi").withColumn(
        "rank", F.row_number().over(Window.partitionBy("quarter").orderBy(F.col("n").desc(), F.col("term").asc())))
    return ranked.where(F.col("rank") <= top).select("quarter", "term", "n", F.col("rank").cast("int"))


# ------------------------------------------------------------------ samples

def seeded_hash(seed: int, *cols: str) -> Column:
    """A uniform number in [0, 1) from the seed and the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 52) - 1)).cast("double") / F.lit(float(1 << 52))


def sample_rows(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``n`` rows (all when fewer): the ``n`` smallest seeded hashes of the key."""
    if df.count() <= n:
        return df
    return df.withColumn("__u", seeded_hash(seed, key)).orderBy("__u", key).limit(n).drop("__u")


def stratified_sample(df: DataFrame, strata: list[str], n: int, seed: int, key: str,
                      min_size: int = 2) -> DataFrame:
    """Proportional sample with exact per-stratum quotas.

    Quota = round(n * size / kept), at least 1, at most the stratum size; rows
    with a null are a stratum like any other. Each row gets a seeded uniform
    number, and only rows below a threshold that yields about the quota plus a
    safety margin are ranked. The threshold is widened until every stratum has
    enough of them, at the latest when it takes in all rows.
    """
    sizes = df.groupBy(*strata).agg(F.count("*").alias("__size")).where(F.col("__size") >= min_size)
    kept = sizes.agg(F.sum("__size")).collect()[0][0] or 0
    if kept == 0:
        return df.limit(0)
    quota = F.least(F.greatest(F.round(F.lit(float(min(n, kept))) * F.col("__size") / F.lit(float(kept))), F.lit(1.0)),
                    F.col("__size")).cast("long")
    quotas = sizes.select(*[F.col(c).alias(f"__of_{c}") for c in strata], "__size", quota.alias("__q"))
    same_stratum = [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in strata]
    rows = df.withColumn("__u", seeded_hash(seed, key)).join(quotas, same_stratum)
    widen = 1.0
    while True:
        reach = (F.col("__q") + F.sqrt(F.col("__q")) * 6 + 10) * widen / F.col("__size")
        candidates = rows.where(F.col("__u") < reach)
        got = candidates.groupBy(*strata).agg(F.count("*").alias("__got"))
        short = quotas.join(got, same_stratum, "left").where(F.coalesce(F.col("__got"), F.lit(0)) < F.col("__q"))
        if short.isEmpty():
            break
        widen *= 4.0
    rank = F.row_number().over(Window.partitionBy(*strata).orderBy("__u", key))
    return candidates.withColumn("__r", rank).where(F.col("__r") <= F.col("__q")).select(*df.columns)


# ------------------------------------------------------------------ privacy

IPV4_PATTERN = r"(?<!\d)(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
#: What must not be left over: looser than the pattern that finds addresses.
LEFT_IPV4_PATTERN = r"(?:^|[^\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?:$|\D(?!\d))"
PHONE_PATTERN = r"\+?(?=(?:[- ]*\d){7})\d[\d -]*\d"


def names_pattern(names: list[str]) -> str:
    body = "|".join(re.escape(n) for n in sorted(set(names), key=lambda s: (-len(s), s)))
    return rf"(?iu)(?<!\p{{L}})(?:{body})(?!\p{{L}})"


def redact(text: Column, names: list[str]) -> tuple[Column, Column]:
    """Text with e-mails, IPv4 addresses, phones and listed names replaced by tags, and the tag count."""
    steps = [(EMAIL_PATTERN, "<EMAIL>"), (IPV4_PATTERN, "<PII>"), (PHONE_PATTERN, "<PII>")]
    if names:
        steps.append((names_pattern(names), "<NAME>"))
    out = text
    n = F.lit(0)
    for pattern, tag in steps:
        n = n + F.regexp_count(out, F.lit(pattern))
        out = F.regexp_replace(out, pattern, tag)
    leak = F.regexp_count(out, F.lit(EMAIL_PATTERN)) + F.regexp_count(out, F.lit(LEFT_IPV4_PATTERN))
    checked = F.when(leak > 0, F.raise_error(F.lit("redaction left an e-mail or IP address"))).otherwise(out)
    return checked, n.cast("int")


# ------------------------------------------------------------------ translations

def apply_translations(df: DataFrame, translations: DataFrame, key: str, text: str, lang: str,
                       translated: str = "text_en", source_lang: str = "en") -> DataFrame:
    """Swap non-English text for a supplied translation, keeping the original.

    ``translations`` holds (key, ``translated``). Text already in
    ``source_lang``, or without a translation, keeps its original; the
    ``original_text`` and a ``translated`` flag record what happened. The
    join is on the key, so translations are never collected.
    """
    t = translations.select(F.col(key), F.col(translated).alias("__t"))
    j = df.join(t, key, "left")
    use = (F.coalesce(F.col(lang), F.lit(source_lang)) != source_lang) & F.col("__t").isNotNull()
    return (j.withColumn("original_text", F.col(text))
            .withColumn(text, F.when(use, F.col("__t")).otherwise(F.col(text)))
            .withColumn("translated", use).drop("__t"))


def audit_translations(df: DataFrame, text: str, error_marker: str = "[translation failed]",
                       min_len: int = 3) -> tuple[DataFrame, DataFrame]:
    """Flag translations that equal the error marker or are shorter than ``min_len``; count both kinds."""
    t = F.trim(F.col(text))
    invalid = t.isNull() | (t == error_marker) | (F.length(t) < min_len)
    flagged = df.withColumn("translation_valid", ~invalid)
    counts = flagged.agg(F.count_if(F.col("translation_valid")).alias("valid"),
                         F.count_if(~F.col("translation_valid")).alias("invalid"))
    return flagged, counts
