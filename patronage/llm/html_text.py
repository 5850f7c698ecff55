"""Main text of web pages, as the highest-scoring run of words and tags.

A page is read as a row of words and tags. Words score positive and tags
negative, and one linear scan finds the stretch with the highest sum: the text
between menus and footers. What a word or a tag is worth is counted on pages
that mark their main text themselves, with ``article`` or ``main``: a tag costs
more the more often it stands outside of it. Elements that declare themselves to
be menus, adverts, forms or the like hold no scoring words, and are left out
where they interrupt the text. Within a marked main text only a clear declaration
counts, as its headings and sections are named after what they are about.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from patronage.session import ship_package

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title)\b.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-z][a-z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>|[^<]+|<", re.S | re.I)
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output q rb rp rt rtc ruby s samp
small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN = frozenset(["article", "main"])
APART = frozenset("nav footer aside form head button select dialog iframe menu".split())
APART_ROLES = frozenset("alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Elements whose id tells their purpose; that of headings, sections, anchors and the like is often made from a title.
PLAIN_BLOCKS = frozenset(["div", "ul", "ol"])
#: Words in a class or id that set an element apart from the text.
APART_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo
cookie cookies consent disqus footer menu modal nav navbar navigation newsletter notice popup promo promoted related search share sharing
sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Whole classes and ids that do so within a marked main text.
CLEAR_NAMES = frozenset("""ad ads advert advertisement adverts breadcrumb breadcrumbs cookie cookie-banner cookie-bar cookie-consent cookie-notice
cookies nav navbar navigation newsletter newsletter-signup notice notices popup promo related-articles related-posts share share-buttons sharing
sidebar site-notice social-links social-share sponsored subscribe toolbar""".split())
#: A class or id of what readers wrote below a text; whole ones too.
COMMENTS = re.compile(r"(?:(?:user|reader|post|article|fb|wp)-)?(?:comments?|discussion)(?:-?(?:area|block|body|box|content|form|item|list|section|template|thread|wrap|wrapper))?"
                      r"|disqus(?:_thread)?|respond|repl(?:y|ies)")
TAG_COST, LEAST_COST = 0.2, 0.001
#: Worth of a word and, by name, of a tag, when no page marks its main text.
PLAIN_WEIGHTS = {"word": 1.0}


def _apart(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in APART or tag == "header" and not in_main:
        return True
    if tag in ("html", "body"):
        return False
    named: dict[str, list[str]] = {}
    for kind, *value in NAMED.findall(attributes):
        named.setdefault(kind.lower(), "".join(value).lower().split())
    if not named:
        return False
    classes, ids = named.get("class", []), named.get("id", [])
    titled = "section" in classes or any(c.startswith("level") for c in classes)  # a section whose id is made from its title
    if any(map(COMMENTS.fullmatch, classes + ids if tag in PLAIN_BLOCKS | MAIN | {"section"} and not titled else classes)):
        return True
    if tag in MAIN:
        return False
    if not APART_ROLES.isdisjoint(named.get("role", [])):
        return True
    names = classes + ids if tag in PLAIN_BLOCKS and not titled else classes
    if in_main:
        return not CLEAR_NAMES.isdisjoint(names)
    return not APART_NAMES.isdisjoint(re.split(r"[^a-z]+", " ".join(names)))


def page_tokens(page: str) -> Iterator[tuple[str | None, str, bool, bool]]:
    """The page's tags as (name, "", inside main, set apart) and texts as (None, text, inside main, set apart)."""
    open_tags: list[tuple[str, bool, bool]] = []  # name, inside main, set apart
    lower: str | None = None
    last_end: dict[str, int] = {}  # of the tags that hold an article

    def closes(tag: str, at: int) -> bool:
        nonlocal lower
        if tag not in last_end:
            lower = lower or page.lower()
            last_end[tag] = lower.rfind(f"</{tag}")
        return last_end[tag] > at

    for m in TOKEN.finditer(page):
        main, apart = open_tags[-1][1:] if open_tags else (False, False)
        tag = m[3]
        if tag:
            tag = tag.lower()
            if m[2]:
                at = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
                if at is not None:
                    del open_tags[at:]
            elif tag not in VOID:
                if tag in ("p", "li") and open_tags and open_tags[-1][0] == tag:  # these end where the next begins
                    open_tags.pop()
                    main, apart = open_tags[-1][1:] if open_tags else (False, False)
                if apart and tag in MAIN:  # a menu that is never closed ends where an article begins
                    apart = any(a and closes(t, m.end()) for t, _, a in open_tags)
                apart = apart or _apart(tag, m[4], main)
                main = main or tag in MAIN and not apart
                if apart or tag not in INLINE:
                    open_tags.append((tag, main, apart))
            yield tag, "", main, apart
        elif not m[0].startswith("<") or m[0] == "<":
            yield None, html.unescape(m[0]), main, apart


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the stretch of the page with the highest score; empty if no stretch scores above zero."""
    pieces: list[str] = []  # texts, and a space for every tag that parts words
    best, best_range, score, start = 0.0, (0, 0), 0.0, 0
    word = weights["word"]
    for tag, text, main, apart in page_tokens(page or ""):
        if tag:
            if not (main and apart):  # what interrupts a marked main text doesn't end it
                score -= weights.get(tag, TAG_COST)
            if tag not in INLINE:
                pieces.append(" ")
        elif not apart:
            score += word * len(text.split())
            pieces.append(text)
            if score > best:
                best, best_range = score, (start, len(pieces))
        if score < 0:
            score, start = 0.0, len(pieces)
    return " ".join("".join(pieces[slice(*best_range)]).split())


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        inside, outside = Counter(), Counter()
        for page in batch.column(0).to_pylist():
            for tag, text, main, apart in page_tokens(page):
                if tag or not apart:
                    (inside if main else outside)[tag or "word"] += 1 if tag else len(text.split())
        names = sorted(inside | outside)
        yield pa.RecordBatch.from_pydict({"name": names, "inside": [inside[n] for n in names], "outside": [outside[n] for n in names]})


def fit_weights(pages: DataFrame) -> dict[str, float]:
    """Worth of a word and costs of tags, from all pages whose ``html`` marks its main text.

    A word is worth the share of words that lie inside the main text, a tag costs
    by the share of its uses outside. Only tags that make up at least a
    hundred-thousandth of all tokens are listed.
    """
    ship_package(pages.sparkSession)
    marked = pages.select("html").filter(F.col("html").rlike("(?i)<(article|main)[ >]"))
    counts = marked.mapInArrow(_counts, "name string, inside bigint, outside bigint").groupBy("name").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).persist()
    total = counts.agg(F.sum(F.col("inside") + F.col("outside"))).first()[0] or 0
    rows = {r.name: r.outside / (r.inside + r.outside) for r in counts.filter(F.col("inside") + F.col("outside") > total / 100_000).collect()}
    counts.unpersist()
    word = max(0.5, 1 - rows.pop("word", 0.0))
    return {"word": word} | {tag: max(LEAST_COST, TAG_COST * share) for tag, share in rows.items()}


def _extract(batches: Iterator[pa.RecordBatch], weights: dict[str, float], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(p.as_py(), weights) for p in batch.column("html")], type=pa.string())
        yield pa.RecordBatch.from_arrays([texts if f.name == "text" else batch.column(f.name) for f in schema], schema=schema)


def extract_text(pages: DataFrame, weights: dict[str, float] = PLAIN_WEIGHTS) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text.

    Character references are decoded, white space becomes single spaces, and
    blocks are joined by a space in page order. A page that is null, empty or has
    no words outside of menus and the like has an empty text. Other columns stay,
    except one named ``text``; repeated rows are treated alike; an empty table
    gives no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(pages.sparkSession)
    source = pages.drop("text")
    kind = source.drop("html").withColumn("text", F.lit("")).schema
    schema = to_arrow_schema(kind)
    return source.mapInArrow(lambda b: _extract(b, weights, schema), kind)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages, fit_weights(pages)).withColumn("n_chars", F.length("text").cast("bigint"))
