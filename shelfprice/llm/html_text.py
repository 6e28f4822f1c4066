"""Main text of web pages by scoring their element tree.

Every paragraph gives points for its length and commas to the elements around it, halved
at each step up; an element's points are discounted by the share of its text that is
links.  The best element, or the article or main element around it, and siblings that also read
like the article are kept, without what the page marks as navigation, adverts, notices, forms or
comments.  Pages are independent,
so a corpus is one scan without a shuffle.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfprice.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small "
    "span strike strong sub sup time tt u var wbr br".split()
)
DROPPED = set(
    "script style noscript template iframe svg math canvas object embed head title nav footer aside form button select "
    "textarea input option dialog menu audio video noembed noframes datalist".split()
)
DROPPED_ROLES = set("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar form".split())
#: Words in a class or id that mark page furniture.
FURNITURE = re.compile(
    r"(?<![a-z])(ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|footer|foot|sidebar|"
    r"side-bar|widget|comments?|commentlist|disqus|respond|replies|cookies?|consent|gdpr|notices?|notification|alert|"
    r"popup|modal|overlay|shar(?:e|ing)|social|related|recommend\w*|newsletter|subscri\w+|signup|login|paywall|"
    r"pagination|pager|masthead|toolbar|hidden|skip|site-header|page-header|disclaimer)(?![a-z])"
)
ARTICLE_WORDS = re.compile(r"(?<![a-z])(article|post|entry|content|story|main|body|text)(?![a-z])")
#: An opening tag ends these open elements, up to the nearest other container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = set("ul ol dl table body html article section div main td th blockquote".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*+)>""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


@dataclass(eq=False)
class Element:
    """An element of the page, and what its place in the tree says about its text."""

    tag: str
    parent: Element | None
    dropped: bool = False
    marks: str = ""
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    scored: bool = False
    kept: bool = False
    in_list: bool = False

    def __post_init__(self):
        above = self.parent
        self.in_link = self.tag == "a" or above is not None and above.in_link
        self.in_article = self.tag in ("article", "main") or above is not None and above.in_article
        #: The nearest element that starts a block of its own.
        self.block = above.block if above is not None and self.tag in INLINE else self

    def up(self):
        element = self
        while element is not None:
            yield element
            element = element.parent


@dataclass(eq=False)
class Block:
    """Text between two block-level tags."""

    owner: Element
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def _is_furniture(tag: str, attributes: str, parent: Element) -> tuple[bool, str]:
    if tag in DROPPED:
        return True, ""
    if tag == "header" and not parent.in_article:
        return True, ""
    if not attributes or attributes.isspace():
        return False, ""
    values = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(attributes)}
    marks = f"{values.get('class', '')} {values.get('id', '')}".lower().replace("_", "-")
    hidden = (
        "hidden" in values
        or values.get("aria-hidden", "").lower() == "true"
        or re.search(r"display\s*:\s*none", values.get("style", "").lower()) is not None
    )
    role = values.get("role", "").lower()
    named = tag not in ("html", "body", "article", "main") and FURNITURE.search(marks) is not None
    return hidden or role in DROPPED_ROLES or named, marks


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """The page's elements, and its blocks of text with their owners, both in order.

    What depends on the elements around a place is kept on each element, so that the depth of a page
    costs nothing.
    """
    here = Element("html", None)
    elements, still_open = [here], Counter({"html": 1})
    blocks = [Block(here)]
    at = 0

    def add(text: str) -> None:
        if here.dropped or not text:
            return
        block = blocks[-1]
        text = html.unescape(text) if "&" in text else text
        block.parts.append(text)
        if here.in_link:
            block.link_chars += len(text.strip())

    def leave(element: Element) -> Element:
        """The element around ``element``, which ends with all that is open inside it."""
        closed = here
        while closed is not element:
            still_open[closed.tag] -= 1
            closed = closed.parent
        if element.parent is None:
            return element
        still_open[element.tag] -= 1
        return element.parent

    end_of_markup = page.rfind(">") + 1
    if (open_comment := page.find("<!--", end_of_markup)) >= 0:
        page = page[:open_comment]
    while found := _MARKUP.search(page, at, max(at, end_of_markup)):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if tag not in VOID and still_open[tag] and here.parent:
                here = leave(next(e for e in here.up() if e.tag == tag))
            if tag not in INLINE:
                blocks.append(Block(here.block))
            continue
        if tag == "br":
            add(" ")
        if tag not in INLINE:
            ended = ENDS.get(tag, set())
            for element in here.up():
                if element.parent and (element.tag in ended or element.tag == "p"):
                    here = leave(element)
                elif element.tag in SCOPES:
                    break
        if tag in VOID:
            if tag not in INLINE:
                blocks.append(Block(here.block))
            continue
        dropped, marks = _is_furniture(tag, found[3], here)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif not found[3].endswith("/") or tag not in ("svg", "path"):
            here = Element(tag, here, here.dropped or dropped, marks)
            elements.append(here)
            still_open[tag] += 1
            if tag not in INLINE:
                blocks.append(Block(here.block))
    add(page[at:])
    for block in blocks:
        block.text = " ".join("".join(block.parts).split())
    return elements, [b for b in blocks if b.text]


def main_text(page: str) -> str:
    """Text blocks of the page's article, joined by an empty line; "" if it has none."""
    elements, blocks = parse(page)
    if not blocks:
        return ""
    for block in blocks:
        size = len(block.text)
        block.owner.chars += size
        block.owner.link_chars += min(block.link_chars, size)
        container = block.owner
        if container.tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "dt", "dd", "figcaption"):
            container = container.parent or container
        container.points += (1 + block.text.count(",") + size / 100) * (1 - min(1, block.link_chars / size))
        container.scored = True
    for element in reversed(elements[1:]):  # children come after their parents
        above = element.parent
        above.chars += element.chars
        above.link_chars += element.link_chars
        above.points += element.points / 2
        above.scored |= element.scored
    scored = [e for e in elements if e.scored]

    def score(element: Element) -> float:
        bonus = 25 if element.tag in ("article", "main") else 5 if ARTICLE_WORDS.search(element.marks) else 0
        return (element.points + bonus) * (1 - element.link_chars / max(1, element.chars))

    best = max(scored, key=score)
    best = next((e for e in best.up() if e.tag in ("article", "main")), best)
    best.kept, enough = True, max(2.0, score(best) / 5)
    for element in scored:
        if element.parent is best.parent and element.link_chars < element.chars / 4 and score(element) >= enough:
            element.kept = True
    for element in elements[1:]:
        links = element.tag in ("ul", "ol", "dl", "table") and element.link_chars > element.chars / 2
        element.in_list = element is not best and (links or element.parent.in_list)
        element.kept |= element.parent.kept
    return "\n\n".join(
        b.text for b in blocks if b.owner.kept and not b.owner.in_list or b.owner.parent is best.parent and _is_prose(b)
    )


def _is_prose(block: Block) -> bool:
    """Whether a paragraph beside the article reads like a part of it."""
    if block.owner.tag != "p" or block.owner.parent is None:
        return False
    if len(block.text) < 80:
        return not block.link_chars and block.text.endswith((".", "!", "?", "…", ":"))
    return block.link_chars < len(block.text) / 4


def extract(page: Column | str) -> Column:
    """Main text of a column of HTML; a NULL or empty page gives an empty text."""

    @F.arrow_udf(StringType())
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) if p else "" for p in pages.to_pylist()], pa.string())

    return texts(page)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = read_table(spark, source_dir, "pages")
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
