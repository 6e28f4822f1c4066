"""Main text of made-up pages."""

import time

from shelfprice.llm.html_text import main_text

PROSE = "The first sentence of a story, told at some length, with commas, and an end."
FURNITURE = """<header>Site name</header><nav><a href="/">Home</a></nav>
<div class="cookie-notice"><p>We use cookies, as all do, for reasons, of course, and more of them.</p></div>
<div id=sidebar><p>Popular, today, this week, this month, and ever since the site began.</p></div>"""
COMMENTS = '<section class="comments"><p>Nice, really nice, I liked it, a lot, thank you, bye.</p></section>'


def page(body: str) -> str:
    return f"<html><head><title>T</title><style>p{{}}</style></head><body>{FURNITURE}{body}{COMMENTS}<footer>&copy;</footer></body></html>"


def test_article_without_furniture():
    body = f'<div class=post><h2>Title</h2><p>{PROSE}<p>A  second\n <b>one</b> &amp; &eacute;.<script>var a="</p>";</script><form><p>Mail</p></form></div>'
    assert main_text(page(body)) == f"Title\n\n{PROSE}\n\nA second one & é."


def test_short_article_and_lists():
    assert main_text(page("<article><h1>Hi</h1><p>Yes.</p><ul><li>one<li>two</ul></article>")) == "Hi\n\nYes.\n\none\n\ntwo"


def test_long_nested_article_is_whole():
    story = [" ".join([PROSE] * 7)] * 10
    inner = "".join(f"<p>{p}</p>" for p in story)
    article = f"<article><h1>Headline</h1><p>A short lead.</p><div>{inner}</div><section><p>The end.</p></section></article>"
    assert main_text(page(article)) == "\n\n".join(["Headline", "A short lead.", *story, "The end."])


def test_odd_pages():
    assert main_text("no markup") == "no markup"
    assert main_text("") == main_text("<!-- only") == main_text("<script>x") == ""
    assert main_text("<div>" * 3000 + "deep, text" + "</div>" * 5000) == "deep, text"
    assert main_text("<a" * 20000) == "<a" * 20000


def test_depth_costs_nothing():
    deep = "<div>" * 50_000 + "<p>First words, then more of them, and more.</p>" + "</div>" * 50_000
    start = time.process_time()
    assert main_text(page(deep)) == "First words, then more of them, and more."
    assert time.process_time() - start < 20


def test_short_paragraphs_beside_the_text_stay():
    text = "A long paragraph, with many words, that tells the story of a day. " * 9
    body = f"<section><p>It began early.</p><div><p>{text}</p><p>{text}</p></div><p><a href='/'>More</a></p></section>"
    assert main_text(page(body)).split("\n\n") == ["It began early.", text.strip(), text.strip()]
