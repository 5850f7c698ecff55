"""Find passwords, tokens and keys in texts, by form and by randomness.

Three patterns find secrets by their form. Secrets of unknown form are found
because they look random: every long token is read in the encoding that its
characters suggest and put through four tests, of uniform use of the alphabet
(chi-squared), of the number of runs above and below its middle, of serial
correlation, and of the share of digits (without any, of small letters or, where
all are of one case, of vowels). Together they give the
probability that a random string looks no more regular than this.

Ordinary identifiers fail the tests the more surely the longer they are, so the
cut-off is set per length, apart for tokens without digits: the lowest at which, by the number of tokens that
pass the tests easily, no more than a set share of those kept is ordinary.

All of it is DataFrame functions; only a small histogram reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "random"]
SHORTEST_VALUE, SHORTEST_TOKEN = 6, 20
#: A whole run of encoding characters.
TOKEN = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{SHORTEST_TOKEN},}}+"
FALSE_SHARE = 0.05
#: The histogram has this many steps of probability, for token lengths in classes of eight up to the last.
STEPS, LENGTH_CLASSES = 100, 12
SYMBOLS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-"
#: The order of letters where all are of one case, vowels first.
LETTERS = "aeioubcdfghjklmnpqrstvwxyz"


def _matches(text: Column, pattern: str, kind: str, keep) -> Column:
    """Array of (start, order, end, value) of the pattern's matches that ``keep`` accepts; positions in code points."""
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, value: F.struct(F.length(gap).alias("skip"), value.alias("value")))
    span = "struct<start:int,rank:int,end:int,value:string>"
    none = F.array().cast(f"array<{span}>")

    def add(state: Column, piece: Column) -> Column:
        start = state.at + piece.skip
        end = start + F.coalesce(F.length(piece.value), F.lit(0))
        found = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), piece.value.alias("value")).cast(span)
        return F.struct(end.alias("at"), F.when(piece.value.isNotNull() & keep(piece.value), F.concat(state.spans, F.array(found))).otherwise(state.spans).alias("spans"))

    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state.spans)
    return F.when(text.rlike(pattern), spans).otherwise(none)


def random_probability(token: Column) -> Column:
    """Probability that a random string of the token's length and encoding looks at least as regular."""
    size = (F.when(token.rlike("^([a-z]+|[A-Z]+)$"), 26).when(token.rlike("^[A-Za-z]+$"), 52).when(~token.rlike("[0-9]"), 54)
            .when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(token.rlike("^[A-Z2-7]+$"), 32)
            .when(token.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36).when(token.rlike("^[0-9A-Za-z]+$"), 62).otherwise(64)).cast("double")
    digits = F.when(size == 32, 6.0).when(size == 26, 5.0).when(size.isin(52, 54), 26.0).otherwise(10.0)
    # a symbol's place in its alphabet; for single-case encodings letters of either case follow the digits
    in_symbols = lambda c, k: (F.instr(F.lit(SYMBOLS), F.when(k.isin(16, 32, 36), F.lower(c)).otherwise(c)) - 1
                               - F.when(k == 32, F.when(c.between("2", "7"), 2).otherwise(4)).when(k.isin(52, 54), 10).otherwise(0))
    place = lambda c, k: F.when(k == 26, F.instr(F.lit(LETTERS), F.lower(c)) - 1).otherwise(in_symbols(c, k)).cast("double")

    def tests(places: Column, n: Column, k: Column, share: Column, limit: Column) -> Column:
        counts = F.transform(F.array_distinct(places), lambda s: F.size(F.filter(places, lambda x: x == s)).cast("double"))
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
        chi = (k / n * total(F.transform(counts, lambda c: c * c)) - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        pairs = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(pairs, lambda p: (p.a < k / 2) != (p.b < k / 2)))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle = (k - 1) / 2
        serial = total(F.transform(pairs, lambda p: (p.a - middle) * (p.b - middle))) / (F.sqrt(n - 1) * (k * k - 1) / 12)
        mix = (F.size(F.filter(places, lambda x: x < limit)) - n * share) / F.sqrt(n * share * (1 - share))
        half = (F.greatest(chi, F.lit(0.0)) ** 2 + runs ** 2 + serial ** 2 + mix ** 2) / 2
        return F.exp(-half) * (1 + half)  # upper tail of chi-squared with four degrees of freedom

    # arrays of one element, so that the encoding and the places are worked out once and not at every use
    once = F.array(F.struct(F.split(token, "").alias("letters"), F.length(token).cast("double").alias("n"), size.alias("k"), digits.alias("d")))
    placed = F.transform(once, lambda r: F.struct(F.transform(r.letters, lambda c: place(c, r.k)).alias("p"), r.n.alias("n"), r.k.alias("k"), r.d.alias("d")))
    return F.transform(placed, lambda r: tests(r.p, r.n, r.k, r.d / r.k, r.d))[0]


def _length_class(token: Column) -> Column:
    """Class of the token's length; tokens with digits, of letters of one case, and all others have classes of their own."""
    kind = F.when(token.rlike("[0-9]"), 0).when(token.rlike("^([a-z]+|[A-Z]+)$"), 1).otherwise(2)
    return (F.least(F.floor((F.length(token) - SHORTEST_TOKEN) / 8), F.lit(LENGTH_CLASSES - 1)) + kind * LENGTH_CLASSES).cast("int")


def random_cutoffs(docs: DataFrame, false_share: float = FALSE_SHARE) -> list[float]:
    """Per length class, the lowest probability at which a token counts as a secret.

    Tokens above one half are random almost without exception, and as many
    random ones lie below; whatever a cut-off keeps beyond that is ordinary.
    """
    tokens = docs.select(F.explode(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))).alias("token"))
    step = F.least(F.floor(random_probability(F.col("token")) * STEPS), F.lit(STEPS - 1)).cast("int")
    counts = [[0] * STEPS for _ in range(3 * LENGTH_CLASSES)]
    for r in tokens.groupBy(_length_class(F.col("token")).alias("size"), step.alias("step")).count().collect():
        counts[r["size"]][r["step"]] = r["count"]
    cutoffs = []
    for steps in counts:
        sure = 2 * sum(steps[STEPS // 2:]) / STEPS
        ordinary = lambda t: max(0.0, sum(steps[t:]) - sure * (STEPS - t))
        cutoffs.append(next((t for t in range(1, STEPS // 2) if ordinary(t) <= false_share * sum(steps[t:])), STEPS // 2) / STEPS)
    return cutoffs


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Add ``secrets``: array of (``start``, ``rank``, ``end``, ``value``) in the order of the text.

    ``rank`` numbers the kinds: 0 an assigned password or token, 1 an access
    key, 2 a long hexadecimal string, 3 a token that looks random and lies in none
    of the others. Positions count code points, the end is exclusive. Null and
    empty texts hold none; repeated rows are treated alike; a column named
    ``secrets`` is replaced; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    cutoffs = F.array(*map(F.lit, random_cutoffs(docs, false_share)))
    anything = lambda value: F.lit(True)
    base = F.concat(_matches(text, ASSIGN, "assign", lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= SHORTEST_VALUE),
                    _matches(text, ACCESS, "access", anything), _matches(text, HEX, "hex", anything))
    tokens = _matches(text, TOKEN, "random", anything)
    both = F.array(F.struct(base.alias("base"), tokens.alias("tokens")))

    def joined(found: Column) -> Column:
        new = F.filter(found.tokens, lambda t: ~F.exists(found.base, lambda b: (b.start <= t.start) & (t.end <= b.end)))
        return F.array_sort(F.concat(found.base, F.filter(new, lambda t: random_probability(t.value) >= cutoffs[_length_class(t.value)])))

    return docs.withColumn("secrets", F.transform(both, joined)[0])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every row of ``documents``."""
    docs = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    secrets = F.col("secrets")
    number = lambda k: F.size(F.filter(secrets, lambda s: s["rank"] == k)).cast("bigint")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.array(*map(F.lit, KINDS))[s["rank"]], s.start.cast("string"), s.end.cast("string"))), ",")
    return docs.select("doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
                       F.sha2(written(F.filter(secrets, lambda s: s["rank"] < 3)), 256).alias("base_sha256"), written(secrets).alias("spans"),
                       number(3).alias("n_random"))
