"""Main text of made-up pages."""

from __future__ import annotations

import pytest

from patronage.llm.html_text import PLAIN_WEIGHTS, extract_text, fit_weights, main_text

MENU = "<nav><ul>" + "".join(f'<li><a href="/{w}">{w} page</a></li>' for w in ("home", "news", "shop", "about")) + "</ul></nav>"


@pytest.mark.parametrize("page, text", [
    (f"<html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>{MENU}<div class=\"ad\">Buy this very good thing now and here</div>"
     "<article><h1>A  title</h1><p><b>Bold<br><p>One &amp; two&lt;b&gt;<p>th<i>r</i>ee\n four</p></article><footer>&copy; us</footer>", "A title Bold One & two<b> three four"),
    (f"{MENU}<main><p>Start.</p><aside>Aside words</aside><div id='cookie-notice'>We use cookies</div><form>Your name<input></form><p>End.</p>"
     "<section class='comments'><p>First! Great.</p></section></main>", "Start. End."),
    (f"<header>Site name</header>Skip{MENU}<div><p>Text without an article, in blocks.</p></div><div><p>More.</p></div><div class='sidebar'>x</div>", "Text without an article, in blocks. More."),
    ("<article><header><h1>Head</h1></header>a < b</article>", "Head a < b"),
    ("<nav>unclosed menu<article>Still the text</article>", "Still the text"),
    ('<article><h2 id="search-algorithms">Search</h2><p>One.</p><section id="related-work"><p>Two.</p></section><section id="social-history" class="level2 ad-hoc">'
     'Three.</section><div class="section" id="comments">Four.</div><div class="share">Share this</div><div role="search">Find</div></article>', "Search One. Two. Three. Four."),
    ('<div><h2><span id="Related_work">Work</span></h2><section id="menu-design">Five.</section><div id="site-menu">Home</div></div>', "Work Five."),
    ('<article><p>Text.</p><section id="comments"><p>First!</p></section></article>', "Text."),
    ('<article><p>Text.</p><ol class="comment-list"><li>First!</ol></article>', "Text."),
    ('<article><p>Text of it.</p></article><div class="comments"><article><p>First of all!</p></article><article>No.</article></div>', "Text of it."),
    ('<article><p>Text of it.</p></article><article class="comment"><p>First of all!</p></article>', "Text of it."),
    ('<main><article><p>Text.</p><div id="comments"><article>First!</article></div></article></main>', "Text."),
    ('<article>Text.<div class="cookie-bar">We use cookies</div><div class="notice">Closed on Monday</div> End.</article>', "Text. End."),
    ('<article><section id="comments" class="level2">On comments.</section></article>', "On comments."),
    ("<article>un<del>do</del>ne, <ins>re</ins>made <ruby>a<rt>b</rt></ruby></article>", "undone, remade ab"),
    (None, ""), ("", ""), ("<p></p>", ""), ("<!-- only", ""), ("just words", "just words"),
    ("<article>" + "<p>long page</p>" * 20_000 + "</article>", " ".join(["long page"] * 20_000)),
])
def test_main_text(page, text):
    assert main_text(page, PLAIN_WEIGHTS) == text


def test_weights_come_from_marked_pages(spark):
    pages = spark.createDataFrame([(i, f"{MENU}<article><p>Some text here {i}</p></article>", "x") for i in range(20)] + [(3, None, "x"), (3, "", "x")], "page_id bigint, html string, text string")
    weights = fit_weights(pages)
    assert weights["p"] < weights["li"] and weights["word"] > 0.5
    rows = extract_text(pages, weights).collect()
    assert len(rows) == 22 and {r.text for r in rows if r.page_id == 3} == {"", "Some text here 3"}
    assert fit_weights(pages.limit(0)) == {"word": 1.0} and extract_text(pages.limit(0)).collect() == []
