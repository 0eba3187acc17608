"""The main text of a web page: the best-scoring stretch of its words and tags.

Words score by the part of the page they stand in, tags cost a little.  Scores are log
odds learned from pages that mark their own article.  The contiguous stretch with
the greatest sum is the content; one linear scan finds it.

What a part is follows from its element, its names and its words: a name such as ``promo``, unless labelled pages use it too,
only marks a part that holds less than half of the page's running text, and a part made of links is a menu whatever its name.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Container
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.samples import bounded_sample

SAMPLE_PAGES = 1000
TAG_COST = 0.2

# Elements whose content is never text of a page.
HIDDEN = frozenset("script style noscript template textarea select svg iframe object title button".split())
# Elements that hold a page's furniture.
FURNITURE = frozenset("nav header footer aside form dialog menu".split())
# Words in class, id or role that mark furniture.
FURNITURE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies
consent discussion disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo promoted related replies respond
responses share sharing sidebar sidenav social sponsor sponsored subscribe toolbar topnav widget""".split())
# These hold what readers wrote, however much it is.
READER_WORDS = frozenset("comment comments discussion disqus replies respond responses".split())
# Two words that mark a side column when they stand in one name.
COLUMN_WORDS = frozenset("col column".split()), frozenset("left right side".split())
MENU_LINKS, MENU_SHARE = 3, 0.8
BLOCKS = frozenset("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3
h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
SECTIONS = FURNITURE | frozenset("div section main article ul ol table".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+>|[^>]*(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass(slots=True)
class Section:
    """An element that can be a part of the page of its own, with what stands in it."""
    name: str
    above: int
    marks: list[str]
    in_article: bool
    words: int = 0
    linked: int = 0
    links: int = 0
    part: str = "body"
    noise: bool = False


@dataclass(slots=True)
class Page:
    """Text and tags in order, as (tag name or None, text, section, in a link, in an article), and the sections."""
    tokens: list[tuple[str | None, str, int, bool, bool]] = field(default_factory=list)
    sections: list[Section] = field(default_factory=lambda: [Section("body", -1, [], False)])


def _marks(attributes: str) -> list[str]:
    names = [set(re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())) for m in _NAMES.finditer(attributes)]
    found = {w for name in names for w in name & FURNITURE_WORDS}
    return sorted(found | {"column" for name in names if all(name & words for words in COLUMN_WORDS)})


def parse(page: str, known: Container[str] = ()) -> Page:
    """``known``: parts of labelled pages, whose names need no second look."""
    out, open_parts = Page(), [0]
    link = article = at = 0
    unclosed: set[str] = set()
    while at < len(page):
        tag = _TAG.search(page, at)
        stop = tag.start() if tag else len(page)
        if stop > at:
            out.tokens.append((None, page[at:stop], open_parts[-1], link > 0, article > 0))
            section, n = out.sections[open_parts[-1]], len(page[at:stop].split())
            section.words += n
            section.linked += n if link else 0
        if not tag:
            break
        at, name, closing = tag.end(), (tag[2] or "").lower(), bool(tag[1])
        if not name:
            continue
        if name in HIDDEN and not closing:
            over = None if name in unclosed else re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            if not over:
                unclosed.add(name)
            at = over.end() if over else (len(page) if name in ("script", "style", "textarea") else at)
            continue
        if name == "a":
            link = int(not closing)
            out.sections[open_parts[-1]].links += link
        if name == "article":
            article = max(0, article + (-1 if closing else 1))
        if name in SECTIONS:
            if closing:
                depth = next((i for i in range(len(open_parts) - 1, 0, -1) if out.sections[open_parts[i]].name == name), None)
                if depth is not None:
                    del open_parts[depth:]
            else:
                out.sections.append(Section(name, open_parts[-1], _marks(tag[3]), article > 0))
                open_parts.append(len(out.sections) - 1)
        out.tokens.append((name, "", open_parts[-1], False, article > 0))
    _name_parts(out.sections, known)
    return out


def _name_parts(sections: list[Section], known: Container[str]) -> None:
    """Tell furniture from content: inner sections first to add up their words, then from the outside in."""
    # The page's running text leaves out what its element or its readers make furniture for certain.
    aside, running = [False], sections[0].words - sections[0].linked
    for s in sections[1:]:
        aside.append(aside[s.above] or s.name in FURNITURE or bool(READER_WORDS & set(s.marks)))
        running += 0 if aside[-1] else s.words - s.linked
    for s in reversed(sections[1:]):
        above = sections[s.above]
        above.words, above.linked, above.links = above.words + s.words, above.linked + s.linked, above.links + s.links
    # A page that marks its article, or a name that labelled pages use, leaves nothing to guess.
    marked = any(s.name in ("article", "main") and not s.marks for s in sections)
    for s in sections[1:]:
        above = sections[s.above]
        main = (not marked and 2 * (s.words - s.linked) > running and not READER_WORDS & set(s.marks)
                and ".".join([s.name, *s.marks]) not in known)
        marks = [] if main else s.marks
        menu = s.links >= MENU_LINKS and s.linked >= MENU_SHARE * s.words and not main and not s.in_article
        if s.name in ("article", "main") and not marks:
            continue
        s.part, s.noise = above.part, above.noise
        if not s.noise and (marks or menu or s.name in FURNITURE and not (s.name == "header" and s.in_article)):
            s.part, s.noise = ".".join([s.name, *(marks or ["links"] * menu)]), True


def _part(section: Section, link: bool) -> str:
    return section.part + "/a" * link


def learn_scores(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Score of a word in each part of a page, from at most ``sample_pages`` pages with an article element."""
    marked = pages.where(F.lower("html").contains("<article") & F.lower("html").contains("</article"))
    chosen = bounded_sample(marked.select("page_id").distinct(), "page_id", sample_pages)
    sample = pages.select("page_id", "html").where("html is not null").join(F.broadcast(chosen), "page_id")

    def count(batches):
        for frame in batches:
            rows = [(_part(page.sections[at], link), inside, len(text.split())) for page in map(parse, frame["html"])
                    for name, text, at, link, inside in page.tokens if name is None]
            yield pd.DataFrame(rows, columns=["part", "inside", "words"])

    totals = sample.mapInPandas(count, "part string, inside boolean, words long").groupBy("part", "inside").sum("words").collect()
    seen: dict[str, list[int]] = {}
    for part, inside, n in totals:
        seen.setdefault(part, [0, 0])[bool(inside)] += n
    return {part: max(-3.0, min(3.0, math.log((inside + 1) / (outside + 1)))) for part, (outside, inside) in seen.items()}


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the greatest sum: the first of several, empty if no sum is positive."""
    best, total, start, chosen = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, chosen = total, (start, i + 1)
    return chosen


def main_text(html_text: str, scores: dict[str, float]) -> str:
    """Blocks of the best stretch, each with single spaces, joined by an empty line.

    A part that no labelled page has scores by what it looks like.  Furniture inside the stretch is left out.
    """
    page = parse(html_text, scores)
    tokens, values = [], []
    for name, text, at, link, _ in page.tokens:
        section = page.sections[at]
        score = scores.get(_part(section, link), -1.0 if section.noise else 1.0)
        # An advert in an article is still one, and a link in running text belongs to it.
        score = min(score, -1.0) if section.noise else max(score, 0.5) if link else score
        values.append(-TAG_COST if name else len(text.split()) * score)
        tokens.append((name, text, section.noise))
    chosen = best_stretch(values)
    blocks, block = [], []
    for name, text, noise in tokens[slice(*chosen)]:
        if name is None:
            if not noise:
                block.append(html.unescape(text))
        elif name == "br":
            block.append(" ")
        elif name in BLOCKS:
            blocks.append(block)
            block = []
    joined = (" ".join("".join(b).split()) for b in [*blocks, block])
    return "\n\n".join(b for b in joined if b)


def extract_main_text(pages: DataFrame, scores: dict[str, float]) -> DataFrame:
    """page_id, url, text and n_chars of every page.  A null or empty page, or one without
    content, gives an empty text."""
    def extract(batches):
        for frame in batches:
            text = [main_text(page or "", scores) for page in frame["html"]]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": text})

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    found = rows.mapInPandas(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
