"""Main text of web pages by paths that the pages of a host agree on.

Every page scores its containers by the running text they hold and votes for the
path of the best one: its tags and classes from the root, without numbers.  Each
host's votes are added up, and the text of all its pages is taken from the
containers on the winning path.  A page whose longest text is a sidebar or a
comment thus still gives its article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.sizes import sent_if_small

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s>/]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements whose content is raw text, and those that never belong to an article.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "xmp"}
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "head", "object", "audio", "video"}
# Words in a class, id or role that mark menus, notices, adverts and reader comments.
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav",
               "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "search",
               "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
REPLY_WORDS = {"comment", "comments", "disqus", "replies"}  # these may be longer than the article
CLOSES_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2",
            "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
PROSE = {"p", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "dd"}


@dataclass
class Element:
    tag: str
    path: str
    aside: bool
    parent: Element | None
    first: int = 0  # its text parts are parts[first:last]
    last: int = 0
    own: int = 0  # characters of prose outside links
    names: list[str] = field(default_factory=list)
    doubtful: bool = False  # marked as boilerplate by a form or a word, which may also wrap the whole page
    replies: bool = False
    held: int = 0  # characters of prose in it, boilerplate included


def words_of(attributes: str) -> tuple[list[str], list[str]]:
    """Classes without numbers, and all words of classes, id and role."""
    classes: list[str] = []
    words: list[str] = []
    for name, *values in ATTRIBUTE.findall(attributes):
        value = "".join(values).lower()
        words += re.split(r"[^a-z]+", value)
        if name.lower() == "class":
            classes += sorted({re.sub(r"\d+", "", c) for c in value.split()})
    return classes, words


def settle_asides(elements: list[Element], written: list[tuple[Element, Element, int]]) -> None:
    """Decide which elements are boilerplate, from their marks and their share of the page's prose.

    ``written`` is (element, block, characters) of all text outside links.  Without
    prose all of it counts.
    """
    prose = [w for w in written if w[1].tag in PROSE and w[2]] or written
    for element, _, size in prose:
        element.held += size
    for element in reversed(elements[1:]):  # parents come before their children
        element.parent.held += element.held
    total = elements[0].held
    for element in elements[1:]:
        most = 2 * element.held > total
        if element.tag == "main" or element.tag == "article" and most:
            element.aside = False
        else:
            whole = element.held == total > 0 if element.replies else most
            element.aside = element.parent.aside or element.aside or element.doubtful and not whole
    for element, block, size in written:
        if block.tag in PROSE and not element.aside:
            block.own += size


def parse(page: str) -> tuple[list[str], list[Element]]:
    """Text parts of a page in order, and its elements with the parts they hold.

    Parts of boilerplate are empty.  A block or line break adds a blank part.
    """
    parts: list[str] = []
    owners: list[Element] = []
    written: list[tuple[Element, Element, int]] = []
    root = Element("", "", False, None)
    elements, here, links, at = [root], root, 0, 0
    end = len(page)

    def add(text: str) -> None:
        if not text:
            return
        parts.append(text)
        owners.append(here)
        if not links:
            block = here
            while block.tag in INLINE and block.parent:
                block = block.parent
            written.append((here, block, len(text.strip())))

    while at < end:
        token = TOKEN.search(page, at)
        if token is None:
            add(page[at:])
            break
        add(page[at:token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            parts.append(" ")
            owners.append(here)
        if token[1]:
            match = here
            while match.parent and match.tag != tag:
                if tag in INLINE and match.tag not in INLINE:
                    match = root
                    break
                match = match.parent
            while match.parent and here is not match.parent:
                links -= here.tag == "a"
                here.last = len(parts)
                here = here.parent
            continue
        if tag in VOID:
            continue
        if tag in CLOSES_P or tag in ("li", "td", "tr", "dd", "dt", "option"):
            closes = "p" if tag in CLOSES_P else tag
            match = here
            while match.parent and match.tag != closes and (match.tag in INLINE or match.tag == "p"):
                match = match.parent
            if match.tag == closes:
                while here is not match.parent:
                    links -= here.tag == "a"
                    here.last = len(parts)
                    here = here.parent
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = close.end() if close else end
            continue
        classes, words = words_of(token[3]) if "=" in token[3] else ([], [])
        inside = any(name in ("article", "main") for name in here.names)
        aside = tag in ASIDE and tag != "form" or tag == "header" and not inside
        marks = ASIDE_WORDS.intersection(words) if tag not in ("html", "body", "article", "main") else set()
        path = here.path if tag in INLINE else "/".join(filter(None, (here.path, ".".join([tag, *classes]))))
        here = Element(tag, path, aside, here, len(parts), 0, 0, here.names if tag in INLINE else [*here.names, tag],
                       tag == "form" or bool(marks), not REPLY_WORDS.isdisjoint(marks))
        links += tag == "a"
        elements.append(here)
    while here:
        here.last = len(parts)
        here = here.parent
    settle_asides(elements, written)
    return ["" if owner.aside else html.unescape(part) for part, owner in zip(parts, owners)], elements


def best_container(elements: list[Element]) -> tuple[str, float]:
    """Path and score of the container with most prose: its children's in full and its grandchildren's by half.

    A container inside an ``article`` or ``main`` votes for that.  Equal scores go
    to the one that begins first; a page without prose votes for its root.
    """
    scores: dict[int, float] = {}
    by_id = {id(e): e for e in elements}
    for element in elements:
        share, above = 1.0, element.parent
        while element.own and above and share > 0.25:
            if above.tag not in INLINE and above.tag not in PROSE | {"ul", "ol", "dl", "tr", "tbody", "table"}:
                scores[id(above)] = scores.get(id(above), 0) + share * element.own
                share /= 2
            above = above.parent
    if not scores:
        return "", 0.0
    best = by_id[max(scores, key=scores.get)]
    score, outer = scores[id(best)], best
    while outer.parent:
        if outer.tag in ("article", "main"):
            best = outer
            break
        outer = outer.parent
    return best.path, score


def extract(page: str, path: str | None) -> str:
    """Text of the containers on ``path``, or of the page's own best container where it has none of these."""
    parts, elements = parse(page)
    chosen = [e for e in elements if e.path == path and e.tag not in INLINE and not e.aside] if path else []
    if not chosen:
        own = best_container(elements)[0]
        chosen = [e for e in elements if e.path == own and e.tag not in INLINE and not e.aside]
    out, done = [], 0
    for element in chosen:  # in page order; nested ones are part of the outer one
        out += parts[max(done, element.first):element.last] + [" "]
        done = max(done, element.last)
    return " ".join("".join(out).split())


def host_of(url: str) -> F.Column:
    """Lower-case host of a URL; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(F.col(url).cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(host, path)``: the container path with the most votes of each host, weighted by score.

    Equal sums go to the path first in order.  Pages are counted on the executors
    before the shuffle, so a host with most of the pages costs no more than others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = {}
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                path, score = best_container(parse(page or "")[1])
                if score:
                    votes[host, path] = votes.get((host, path), 0.0) + score
            yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.string()),
                                              pa.array(list(votes.values()), pa.float64())], ["host", "path", "score"])

    rows = pages.select(host_of(url_col).alias("host"), F.col(html_col).cast("string").alias("html"))
    votes = rows.mapInArrow(run, "host string, path string, score double").groupBy("host", "path").agg(F.sum("score").alias("score"))
    return votes.groupBy("host").agg(F.min_by("path", F.struct(-F.col("score"), F.col("path"))).alias("path"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      broadcast_hosts: int = 100_000) -> DataFrame:
    """``(id_col, url_col, text)``: the main text of every page.

    White space is one blank throughout.  Null or empty pages, and pages without
    text, give an empty text; pages without a host vote among themselves; repeated
    rows each keep their own result row; other columns are ignored.  The winning
    paths are sent to all tasks when there are at most ``broadcast_hosts`` of them
    and joined by host beyond that.
    """
    from ledgerlake.session import checkpoint_root

    checkpoint_root(pages.sparkSession)
    paths = host_paths(pages, url_col, html_col).checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page or "", path) for page, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], [id_col, url_col, "text"])

    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).cast("string").alias("_html"), host_of(url_col).alias("host"))
    joined = rows.join(sent_if_small(paths, broadcast_hosts), "host", "left").select(id_col, url_col, "_html", "path")
    kinds = [f.dataType.simpleString() for f in joined.schema[:2]]
    return joined.mapInArrow(run, f"`{id_col}` {kinds[0]}, `{url_col}` {kinds[1]}, text string")
