"""Main text of web pages by consensus of each host's pages.

Pages of one host share a layout. Every block of text has a generalised path: the
tags and classes around it, without numbers and positions. Each page scores the
paths and the article elements that hold its text, and Spark adds the scores up
per host. Paths whose text is the same on most pages, or mostly links, are parts
around the article; the elements that hold most of the other text win. Every page
is then read again with its host's result.

Within a winning article all text stays, whatever its classes say, but for
adverts, comments, and notices that repeat from page to page. Where a host marks
no article, all text stays that changes from page to page.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.tables import write_once

# Elements whose content is never article text. A header may hold an article's title.
DROPPED = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe",
           "svg", "button", "select", "textarea", "head", "dialog", "menu", "object", "canvas", "audio", "video"}
RAW_TEXT = {"script", "style", "textarea", "title", "noscript", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLES = ("article", "main")
BLOCKS = {"body", "section", "div", "td", "blockquote", "header", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol",
          "li", "dl", "dt", "dd", "pre", "table", "tr", "th", "caption", "figure", "figcaption", "address", "hr", "html",
          "tbody", "thead", "tfoot", "fieldset", "details", "summary", "center", *ARTICLES, *DROPPED}
# Elements that belong to what surrounds them, unless a class sets them apart.
PARTS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "tbody", "thead", "tfoot", "pre",
         "blockquote", "caption", "figcaption", "summary"}
# First words of a class or id that mark adverts and comments, even inside an article.
FOREIGN_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "comment", "comments", "disqus", "sponsor", "sponsored"}
# Words in a class, id or role that mark parts around an article.
SIDE_WORDS = {"banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies", "footer", "header", "masthead",
              "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "overlay", "pagination", "popup",
              "promo", "related", "replies", "share", "sharing", "sidebar", "social", "subscribe", "toolbar", "widget",
              "alert", "respond", "discussion", "gdpr", "signup", "login", *FOREIGN_WORDS}
# Text is the same on a host's pages only if this many pages have it.
FEWEST_PAGES = 3

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


@dataclass(frozen=True)
class Element:
    """An open element and what holds for the text inside it."""
    tag: str
    path: str = ""
    article: str = ""
    side: bool = False
    dropped: bool = False


@dataclass(frozen=True)
class Block:
    """A block of text: its path, the article around it, and whether a side part holds it."""
    text: str
    path: str
    article: str
    side: bool
    linked: int


def attributes(source: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(source)} if "=" in source else {}


def words_in(names: str) -> list[str]:
    return WORDS.findall(CAMEL.sub(" ", names).lower())


def is_foreign(named: dict[str, str]) -> bool:
    """Whether a class or id begins as those of adverts and comments do."""
    names = f"{named.get('class', '')} {named.get('id', '')}".split()
    return any(words_in(name)[:1] and words_in(name)[0] in FOREIGN_WORDS for name in names)


def open_element(tag: str, source: str, around: Element) -> Element:
    """The state inside a new block element."""
    named = attributes(source)
    classes = sorted({re.sub(r"\d+", "", name) for name in named.get("class", "").lower().split()} - {""})
    step = "" if tag in PARTS and not classes else ".".join([tag, *classes])
    path = "/".join(filter(None, [around.path, step]))
    outside = tag == "header" and not around.article
    side = tag not in ("html", "body", *ARTICLES) and not SIDE_WORDS.isdisjoint(
        word for value in named.values() for word in words_in(value))
    return Element(tag, path, around.article or (path if tag in ARTICLES else ""), around.side or side,
                   around.dropped or tag in DROPPED or outside or is_foreign(named))


def parse_page(source: str) -> list[Block]:
    """The text blocks of a page in order, without what is never article text.

    Unclosed elements end with their parent, and end tags without a start are
    ignored, as in browsers.
    """
    blocks: list[Block] = []
    stack = [Element("")]
    words: list[str] = []
    linked = at = 0
    in_link = False

    def end_block() -> None:
        nonlocal linked
        if words:
            # Entities are decoded first: a decoded space is white space too.
            text = " ".join(html.unescape("".join(words)).split())
            if text:
                blocks.append(Block(text, stack[-1].path, stack[-1].article, stack[-1].side, linked))
        words.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].dropped:
            words.append(text)
            linked += len(text) if in_link else 0

    while found := TAG.search(source, at):
        add(source[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, ends = found[2].lower(), bool(found[1])
        if tag == "br":
            add(" ")
        if tag == "a":
            in_link = not ends
        if tag not in BLOCKS and tag not in RAW_TEXT:
            # Inline elements matter only where one is left out, with those in it.
            if ends:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag or stack[i].tag in BLOCKS), 0)
                if depth and stack[depth].tag == tag:
                    del stack[depth:]
            elif tag not in VOID and (stack[-1].dropped or is_foreign(attributes(found[3]))):
                stack.append(Element(tag, stack[-1].path, stack[-1].article, stack[-1].side, True))
            continue
        end_block()
        if ends:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if depth:
                del stack[depth:]
        elif tag in RAW_TEXT:
            ending = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = ending.end() if ending else len(source)
        elif tag not in VOID:
            if stack[-1].tag == "p" or stack[-1].tag == tag and tag in ("li", "dt", "dd", "tr", "h1", "h2", "h3", "h4", "h5", "h6"):
                stack.pop()
            stack.append(open_element(tag, found[3], stack[-1]))
    add(source[at:])
    end_block()
    return blocks


def score_paths(blocks: list[Block]) -> list[tuple[str, str, int, int, int]]:
    """For each path of a page: article, checksum of its text, characters, and how many are linked.

    Text in side parts has no weight, but still shows whether it repeats.
    """
    texts: dict[tuple[str, str], list[Block]] = defaultdict(list)
    for block in blocks:
        texts[block.path, block.article].append(block)
    return [(path, article, zlib.crc32("\n".join(b.text for b in same).encode("utf-8", "replace")),
             sum(len(b.text) for b in same if not b.side), sum(b.linked for b in same))
            for (path, article), same in texts.items()]


def winning_articles(characters: dict[str, int]) -> set[str]:
    """The articles that hold most text; all text, if most lies outside any ("")."""
    marked = {article: count for article, count in characters.items() if article}
    if 2 * sum(marked.values()) <= sum(characters.values()):
        return set(characters) | {""}
    return {article for article, count in marked.items() if 5 * count >= max(marked.values())}


def main_text(blocks: list[Block], votes: dict[str, int], around: set[str]) -> str:
    """The text of a page by its host's votes, or by its own if it has none of the winners.

    ``votes`` are characters by article and ``around`` the paths of parts around
    the article.
    """
    own: dict[str, int] = defaultdict(int)
    menus = {path for path, _, _, characters, linked in score_paths(blocks) if 2 * linked > characters}
    for block in blocks:
        if not block.side and block.path not in around | menus:
            own[block.article] += len(block.text)
    for articles in (winning_articles(votes), winning_articles(own)):
        kept = [block.text for block in blocks if block.article in articles and (
            not (block.side and block.path in around) if block.article
            else not block.side and block.path not in (around if votes else menus))]
        if kept:
            return "\n".join(kept)
    return ""


def host_of(column: str):
    """The host in a URL in lower case; null where there is none."""
    return F.nullif(F.lower(F.regexp_extract(column, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def vote_on_paths(pages: DataFrame) -> DataFrame:
    """``host, votes, around``: characters by article, and the paths of parts around articles.

    Pages with the same text at a path are counted together before any host's
    rows meet, so a host with very many pages is no burden for one task. A host
    most of whose text repeats has copies of few pages, and no votes.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["host", "path", "article", "checksum", "characters", "linked"]
        for batch in batches:
            rows = [(host, *row) for host, source in zip(batch["host"].to_pylist(), batch["html"].to_pylist())
                    for row in score_paths(parse_page(source))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    texts = (pages.where("host IS NOT NULL AND html IS NOT NULL").select("host", "html")
             .mapInArrow(score, "host string, path string, article string, checksum long, characters long, linked long")
             .groupBy("host", "path", "article", "checksum")
             .agg(F.count("*").alias("pages"), F.sum("characters").alias("characters"), F.sum("linked").alias("linked")))
    same = (F.sum("pages") >= FEWEST_PAGES) & (2 * F.max("pages") > F.sum("pages"))
    paths = (texts.groupBy("host", "path", "article")
             .agg((same | (2 * F.sum("linked") > F.sum("characters"))).alias("is_around"), F.sum("characters").alias("characters")))
    return (paths.groupBy("host", "article")
            .agg(F.sum(F.when(~F.col("is_around"), F.col("characters")).otherwise(0)).alias("votes"),
                 F.sum("characters").alias("characters"), F.collect_list(F.when(F.col("is_around"), F.col("path"))).alias("around"))
            .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("article", "votes"))).alias("votes"),
                                 F.flatten(F.collect_list("around")).alias("around"),
                                 (2 * F.sum("votes") >= F.sum("characters")).alias("pages_differ"))
            .where("pages_differ").drop("pages_differ"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``.

    Blocks keep their page order, one per line, with single spaces inside. A
    null or empty page gives an empty text. A page without votes of its host, or any
    text where its host has articles, is judged by itself. Repeated rows and null
    ids give one row each; other columns are not read.
    """
    source = pages.select("page_id", "url", F.col("html").cast("string").alias("html")).withColumn("host", host_of("url"))
    winners = write_once(vote_on_paths(source), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(parse_page(source or ""), dict(votes or []), set(around or [])) for source, votes, around in
                     zip(*(batch[name].to_pylist() for name in ("html", "votes", "around")))]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kinds = {name: source.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    return (source.join(winners, "host", "left").select("page_id", "url", "html", "votes", "around")
            .mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint"))
