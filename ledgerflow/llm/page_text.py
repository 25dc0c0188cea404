"""The main text of web pages, with what a site repeats on its pages removed.

Elements whose kind or class names say that they are no part of the article are
deleted. The subtrees of the others are hashed, and Spark counts in how many
different articles of its host each hash occurs. Subtrees that recur in many
are the site's template and are deleted too; copies of one article count once.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import saved

#: A subtree is a template if so many different articles of the host have it, however many the host has.
TEMPLATE_ARTICLES = 4
#: Single lines, and blocks of prose, code, lists or tables only, can be shared by articles that are about the
#: same: they must also be in this part of the host's articles.
LINE_SHARE = 0.1
#: An opening tag that an article has so often marks its lines.
LINE_TAGS = 3
#: An element with more of an article's text than this is its body, which copies with other surroundings share.
BODY_SHARE = 0.9

TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is not markup: it ends at the first end tag of their own.
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in RAW}
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp
    small span strike strong sub sup time tt u var wbr""".split())
#: Text that can only be an article's own when it stands directly in it.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
ARTICLE = frozenset(("article", "main"))
#: Parts of lists and tables, which are lines of text too.
ITEMS = frozenset("li dt dd tr td th caption figcaption summary legend".split())
#: An end tag of text does not reach past these.
HOLDERS = ARTICLE | frozenset("div section td th li table ul ol body".split())
REMOVED = frozenset("""head nav footer aside form script style title textarea iframe noembed noframes xmp noscript
    template button select svg canvas object dialog menu""".split())
#: Class names, ids and roles, as a whole, of elements that are no part of an article.
REMOVED_NAMES = frozenset("""ad ads advert adverts advertisement sponsor sponsored promo promotion banner menu nav navbar
    navigation breadcrumb breadcrumbs sidebar complementary contentinfo footer cookie cookies consent notice alert popup
    modal newsletter subscribe signup login search share sharing social related recommended comment comments disqus
    replies reactions masthead ad-container ad-slot ad-wrapper adsbygoogle comment-list comments-area cookie-banner
    cookie-notice disqus_thread main-navigation nav-menu newsletter-signup related-articles related-posts share-buttons
    sharedaddy site-footer site-header social-links social-share""".split())
#: Never removed for their names: they are the article, its prose or parts of a sentence.
ANY_NAME = ARTICLE | PROSE | INLINE | frozenset(("html", "body"))


@dataclass(slots=True)
class Element:
    """An element of a page: where it stands in the source and which runs of text it holds."""

    tag: str
    start: int
    first_run: int
    unwanted: bool
    named_unwanted: bool
    in_article: bool
    end: int = 0
    end_run: int = 0


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Elements of a page, and its runs of text with the number of the block that each is in.

    A block ends where an element begins or ends that is not inline; ``br`` is
    white space. An element left open ends with the one around it, and a
    paragraph also where the next block begins.
    """
    done: list[Element] = []
    stack: list[Element] = []
    runs: list[tuple[int, str]] = []
    block, at, ahead = 0, 0, 0

    def close_from(depth: int, end: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            element.end, element.end_run = end, len(runs)
            done.append(element)

    def opened(tag: str, limits: frozenset) -> int:
        """Depth of the innermost open element of this tag, unless one of ``limits`` is inside it; else -1."""
        for depth in reversed(range(len(stack))):
            if stack[depth].tag == tag:
                return depth
            if stack[depth].tag in limits:
                break
        return -1

    while found := TAG.search(page, ahead):
        if at < found.start():
            runs.append((block, page[at:found.start()]))
        at = ahead = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag == "br":
            runs.append((block, " "))
        elif tag not in INLINE:
            block += 1
        if found[1]:
            depth = opened(tag, HOLDERS if tag in INLINE or tag in PROSE else frozenset())
            if depth >= 0:
                close_from(depth, at)
            continue
        if tag not in INLINE and (depth := opened("p", HOLDERS)) >= 0:
            close_from(depth, found.start())
        if tag in VOID:
            continue
        in_article = bool(stack) and stack[-1].in_article
        unwanted = tag in REMOVED or tag == "header" and not in_article
        named = tag not in ANY_NAME and any(not REMOVED_NAMES.isdisjoint((m[1] or m[2] or m[3] or "").lower().split())
                                            for m in NAMES.finditer(found[3]))
        stack.append(Element(tag, found.start(), len(runs), unwanted, named, in_article or tag in ARTICLE))
        if tag in RAW:
            end = RAW_END[tag].search(page, at)
            ahead = end.start() if end else len(page)
    if at < len(page):
        runs.append((block, page[at:]))
    close_from(0, len(page))
    return done, runs


def article_runs(elements: list[Element], runs: list[tuple[int, str]]) -> list[bool]:
    """Which runs are the article's, or the whole page's if it marks no article, without what is unwanted.

    What holds every article of the page is the page itself, whatever its name,
    and so is a form around it, or around nearly all text of a page without one.
    """
    articles = [e for e in elements if e.tag in ARTICLE]
    sizes = [0, *itertools.accumulate(len(text.strip()) for _, text in runs)]
    first, last = min((a.start for a in articles), default=-1), max((a.end for a in articles), default=-1)
    kept = [not articles] * len(runs)
    for e in articles:
        kept[e.first_run:e.end_run] = [True] * (e.end_run - e.first_run)
    for e in elements:
        holds_page = e.start <= first and last <= e.end if articles else (
            e.tag == "form" and sizes[e.end_run] - sizes[e.first_run] > BODY_SHARE * sizes[-1])
        if e.unwanted and not (holds_page and e.tag == "form") or e.named_unwanted and not holds_page:
            kept[e.first_run:e.end_run] = [False] * (e.end_run - e.first_run)
    return kept


def joined(runs: list[tuple[int, str]], kept: list[bool]) -> str:
    """The text of the runs that are kept, with an empty line between blocks."""
    blocks: dict[int, list[str]] = {}
    for keep, (block, text) in zip(kept, runs):
        if keep:
            blocks.setdefault(block, []).append(text)
    texts = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(t for t in texts if t)


def text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def subtrees(page: str, elements: list[Element], runs: list[tuple[int, str]],
             kept: list[bool]) -> Iterator[tuple[Element, int, bool, bool]]:
    """Elements with text that is kept, a hash of their source, and whether they are the article's body or a line of it.

    A paragraph or heading in the article is its own text however often it
    recurs, and so is what holds the whole article: these are left out.
    """
    articles = [e for e in elements if e.tag in ARTICLE]
    before = [0, *itertools.accumulate(len(text.strip()) if keep else 0 for keep, (_, text) in zip(kept, runs))]
    inside = [False] * len(runs)
    for e in elements:
        if e.tag in PROSE or e.tag in ITEMS:
            inside[e.first_run:e.end_run] = [True] * (e.end_run - e.first_run)
    bare = [0, *itertools.accumulate(keep and not i and bool(text.strip()) for keep, i, (_, text) in zip(kept, inside, runs))]
    openings = [page[e.start:page.find(">", e.start)] for e in elements]
    often = Counter(openings)

    def line(e: Element, opening: str) -> bool:
        """Prose and items only, or a block without others inside that is marked like a paragraph."""
        return bare[e.end_run] == bare[e.first_run] or runs[e.first_run][0] == runs[e.end_run - 1][0] and (
            opening[1:].lower() == e.tag or often[opening] >= LINE_TAGS)
    for e, opening in zip(elements, openings):
        size = before[e.end_run] - before[e.first_run]
        if not (size == 0 or e.tag in INLINE or e.in_article and e.tag in PROSE or e.tag in ("html", "body")
                or any(e.start <= a.start and a.end <= e.end for a in articles)):
            yield e, text_hash(" ".join(page[e.start:e.end].split())), size > BODY_SHARE * before[-1], line(e, opening)


def main_text(page: str, templates: set[int]) -> str:
    """The article's blocks without those of the site's templates."""
    elements, runs = parse(page)
    kept = article_runs(elements, runs)
    for e, known, *_ in list(subtrees(page, elements, runs, kept)) if templates else ():
        if known in templates:
            kept[e.first_run:e.end_run] = [False] * (e.end_run - e.first_run)
    return joined(runs, kept)


SUBTREES = pa.schema([("page", pa.int64()), ("host", pa.string()), ("article", pa.int64()), ("subtree", pa.int64()),
                      ("body", pa.bool_()), ("line", pa.bool_())])


def _find_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, host, page in zip(*(c.to_pylist() for c in batch.columns)):
            elements, runs = parse(page)
            kept = article_runs(elements, runs)
            article = text_hash(joined(runs, kept))
            rows.append((key, host, article, None, None, None))
            rows += {(key, host, article, *found) for _, *found in subtrees(page, elements, runs, kept)}
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(SUBTREES), SUBTREES)],
                                         schema=SUBTREES)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        page_id, url, pages, templates = batch.columns
        texts = [main_text(p, set(t or ())) for p, t in zip(pages.to_pylist(), templates.to_pylist())]
        yield pa.RecordBatch.from_arrays([page_id, url, pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_templates(pages: DataFrame) -> DataFrame:
    """``page`` and ``templates``: hashes of the subtrees of a page that recur on its host (``page``, ``host``, ``html``).

    Pages that have none are left out.
    """
    found = saved(pages.select("page", "host", "html").mapInArrow(
        _find_subtrees, "page long, host string, article long, subtree long, body boolean, line boolean"), "subtrees")
    totals = found.filter("subtree is null").select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    counts = (found.filter("not body").groupBy("host", "subtree", "article").agg(F.max("line").alias("line"))
              .groupBy("host", "subtree").agg(F.count("*").alias("having"), F.max("line").alias("line"))
              .filter(F.col("having") >= TEMPLATE_ARTICLES))
    templates = counts.join(totals, "host").filter(~F.col("line") | (F.col("having") >= LINE_SHARE * F.col("articles")))
    return (found.join(templates.select("host", "subtree"), ["host", "subtree"], "left_semi")
            .groupBy("page").agg(F.collect_set("subtree").alias("templates")))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each page, from the whole ``html``; other columns are ignored.

    Blocks are joined by an empty line, with each run of white space in them as
    one space. A page that is null or empty, or has no article text, gives an
    empty text. Pages without a host in their ``url`` belong to no site, and
    nothing is taken for a template on them.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("page", F.xxhash64("host", "html"))
    templates = saved(page_templates(pages.filter("host != ''")), "templates")
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(templates, "page", "left").select("page_id", "url", "html", "templates").mapInArrow(
        _extract, f"page_id {kind}, url string, text string")
