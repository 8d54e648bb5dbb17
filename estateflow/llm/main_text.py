"""Main text of web pages by tag-path ratios.

Blocks of text that a page repeats under the same path of tags, such as menu entries, are
short and have little punctuation; an article's paragraphs are long and have much. For
each path, text length and punctuation per block are taken, smoothed in page order and
fused to one score. What an element's name says, such as ``nav`` or ``class="ad"``, is one
more signal: it takes the score away. Paths with a high score mark the article; the blocks
of the element that holds them are the main text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from estateflow.llm.texts import slices, with_columns

TOKEN = re.compile(
    r"(?P<text>[^<]++)"
    r"|<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|title|textarea|select|object)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+>"
    r"|(?P<sign><)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD_BREAK = re.compile(r"[^a-z0-9]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an element of the same group closes when it begins.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
LISTS = frozenset("ul ol dl table".split())
# Elements that hold one block, and so never a whole article.
SINGLE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption".split())
# Elements, and names in class, id or role, whose text doesn't belong to an article, unless they are around it.
ASIDE_TAGS = frozenset("nav footer aside form button dialog menu head".split())
ASIDE_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer "
    "menu menus nav navbar navigation newsletter notice notices popup promo promoted related share sharing sidebar social sponsored subscribe".split()
)
# Of these, elements that hold no article, however much of the page's text they have.
NEVER_TEXT = frozenset("nav footer button menu head".split())
# Comments often are longer than the article that they are about.
COMMENT_NAMES = frozenset("comment comments disqus".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
SMOOTHING = (0.25, 0.5, 0.25)
# A path belongs to the article if its score is at least this share of the text's mean score.
SHARE_OF_MEAN = 0.5
# The least share of those paths' weight in the element that is taken as the article.
HELD_BY_ARTICLE = 0.5
HELD_BY_OTHERS = 0.95


def blocks(html: str) -> list[tuple[tuple[int, ...], str, bool, str]]:
    """The page's text blocks in order: enclosing elements, tag path, if set aside, and text.

    The numbers of elements that are a whole article or main part are negative.
    """
    out: list = []
    stack: list = [(0, "", ())]  # element number, tag, and numbers of the marked elements around
    marked: dict[int, tuple[str, str]] = {}  # tag and attributes of elements that may be set aside
    articles: dict[int, str] = {}
    count, parts = 0, []

    def close_block():
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            out.append((tuple(x[0] for x in stack if x[1] not in SINGLE), "/".join(x[1] for x in stack), stack[-1][2], text))
        parts.clear()

    for m in TOKEN.finditer(html):
        text, _, end, tag, attributes, sign = m.groups()
        if text or sign:
            parts.append(text or sign)
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        elif tag in INLINE and not (attributes and not end and _set_aside(attributes)):
            continue
        elif end:
            close_block()
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][1] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in INLINE:
            close_block()
            if tag in VOID:
                continue
            closed = ("p",) if tag not in CLOSES else CLOSES[tag]
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][1] in closed:
                    del stack[i:]
                elif stack[i][1] != "p" and (tag not in CLOSES or stack[i][1] in LISTS):
                    break
            aside = tag in ASIDE_TAGS
            if tag == "header":
                aside |= all(x[1] not in ("article", "main") for x in stack)
            if tag not in ("html", "body", "main", "article"):
                aside |= _set_aside(attributes)
            count += 1
            if aside:
                marked[count] = tag, attributes
            # An article inside another one is a comment on it.
            if tag == "main" or tag == "article" and all(x[1] != "article" for x in stack):
                articles[count] = tag
            stack.append((count, tag, (*stack[-1][2], count) if aside else stack[-1][2]))
    close_block()
    around = _around_article(out, marked, articles) if marked else ()
    return [(tuple(-x if x in articles else x for x in inside), path, any(x not in around for x in marks), text) for inside, path, marks, text in out]


def _around_article(found: list, marked: dict[int, tuple[str, str]], articles: dict[int, str]) -> set[int]:
    """Marked elements that aren't set aside, as they hold the article or most of the page's text.

    Names such as ``has-sidebar`` stand at elements around the whole page. Short articles in
    a marked element, such as teasers and comments, don't count beside a longer one.
    """
    length: dict[int, int] = defaultdict(int)
    holds: dict[int, set[int]] = defaultdict(set)
    for inside, _, marks, text in found:
        own = [x for x in inside if x in articles]
        for x in {*own, *marks}:
            length[x] += len(text)
        for x in marks:
            holds[x].update(a for a in own if a > x)
    longest = max((length[x] for x, tag in articles.items() if tag == "article"), default=0)
    total = sum(len(b[3]) for b in found)
    out = set()
    for x, inner in holds.items():
        tag, attributes = marked[x]
        if any(articles[a] == "main" or 2 * length[a] >= longest for a in inner):
            out.add(x)
        elif tag not in NEVER_TEXT and 2 * length[x] > total:
            elsewhere = any(x not in b[2] and any(a in articles for a in b[0]) for b in found)
            if not (elsewhere and _names(attributes) & COMMENT_NAMES):
                out.add(x)
    return out


def _names(attributes: str) -> set[str]:
    """The words in class, id and role."""
    found = NAMES.findall(attributes) if attributes else ()
    return {w for x in found for w in WORD_BREAK.split("".join(x).lower())}


def _set_aside(attributes: str) -> bool:
    return not ASIDE_NAMES.isdisjoint(_names(attributes))


def path_scores(found: list) -> np.ndarray:
    """The score of each block's tag path: text length and punctuation per block, smoothed and fused.

    Blocks that are set aside count as a path of their own, with a score of 0.
    """
    by_path: dict[tuple[str, bool], list[int]] = defaultdict(list)
    for i, (_, path, aside, _) in enumerate(found):
        by_path[path, aside].append(i)
    length = np.array([len(b[3]) for b in found], float)
    marks = np.array([len(PUNCTUATION.findall(b[3])) for b in found], float)
    ratios = np.zeros((2, len(found)))
    for rows in by_path.values():
        ratios[:, rows] = [[length[rows].mean()], [1 + marks[rows].mean()]]
    padded = np.pad(ratios, ((0, 0), (1, 1)), mode="edge")
    smooth = sum(w * padded[:, i : i + len(found)] for i, w in enumerate(SMOOTHING))
    fused = np.sqrt(smooth[0] * smooth[1])
    score = np.zeros(len(found))
    for (_, aside), rows in by_path.items():
        score[rows] = 0 if aside else fused[rows].mean()
    return score


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by one space.

    The paths with a high score show which element holds the article. It is taken whole,
    short blocks such as the title included, but for blocks with a score of 0.
    """
    found = blocks(html)
    if all(b[2] for b in found):
        return ""
    score = path_scores(found)
    weight = score * [len(b[3]) for b in found]
    mean = weight.sum() / sum(len(b[3]) for b, s in zip(found, score) if s)
    weight[score < SHARE_OF_MEAN * mean] = 0
    held: dict[int, float] = defaultdict(float)
    for (inside, *_), w in zip(found, weight):
        for x in inside:
            held[x] += w
    # An article or main element needs less of the weight than another one. The innermost has the largest number.
    articles = [x for x, w in held.items() if x < 0 and w >= HELD_BY_ARTICLE * weight.sum()]
    holder = min(articles) if articles else max(x for x, w in held.items() if x >= 0 and w >= HELD_BY_OTHERS * weight.sum())
    return " ".join(b[3] for b, s in zip(found, score) if s and holder in b[0])


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page; empty for null html and pages without text.

    All columns of ``pages`` are kept; one named like the added one is replaced.
    """
    out = pages.drop(text) if text != html else pages
    schema = T.StructType([*out.schema.fields, T.StructField(text, T.StringType())])

    def run(batches):
        for batch in slices(batches, html):
            yield with_columns(batch, {text: pa.array([main_text(x or "") for x in batch.column(html).to_pylist()], pa.string())})

    return out.mapInArrow(run, schema)
