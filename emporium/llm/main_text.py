"""The main text of web pages, without menus, adverts, comments and markup.

A page is read as a row of words and tags.  Words score by the elements they stand
in, tags cost something, and one linear scan finds the run with the largest
sum: the content.  The run is rounded out to the element that holds it, and
boilerplate inside it, such as an advert between two paragraphs, is left out.

The weights come from pages that mark their content themselves with one
``article`` or ``main`` element: what such pages hold inside and outside of it
tells content from boilerplate on pages that mark nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from emporium.llm.arrow_columns import add_columns, bound_batches, slices

# Labelled pages to learn from, chosen evenly by a hash.
SAMPLE = 20_000

TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(script|style|title|textarea|iframe|xmp)\b.*?(?:</\1\s*>|\Z)   # what stands in these is not markup
  | <(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
  | <[!?/][^>]*(?:>|\Z)""", re.I | re.S | re.X)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]*)))?""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text; all others begin a block of their own.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# An element that begins ends an open one of these, up to the nearest of the limits.
ENDS = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
ENDS = {tag: tuple(frozenset(names.split()) for names in both) for tag, both in ENDS.items()}
PARAGRAPH = (frozenset(["p"]), frozenset("article aside body div form li main section table td th blockquote".split()))

MARKED = frozenset(["article", "main"])
# Elements that never hold content.
FURNITURE = frozenset("aside button datalist dialog footer form head input menu nav noscript object select svg template".split())
# Names of classes, ids and roles that mark boilerplate, and names that mark content whatever stands beside them.
BOILERPLATE = frozenset("""
    ad ads advert advertisement adverts advertising alert author-bio banner breadcrumb breadcrumbs byline-share captcha comment
    comments complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus footer gdpr header login masthead
    menu modal nav navbar navigation newsletter notice notices notification outbrain pager pagination paywall popup promo promoted
    promotion recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe
    subscription taboola toolbar widget widgets""".split())
CONTENT = frozenset("article article-body articlebody content entry entry-content main main-content post post-content story text".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Elements that say nothing about what they hold.
NEUTRAL = frozenset("html body div span section table tbody tr td center font".split()) | MARKED


class Element(NamedTuple):
    parent: int
    tag: str
    names: frozenset    # of this element and all around it that say something about its words
    dropped: bool
    marked: bool        # stands in an article or main element
    titles_only: bool


class Weights(NamedTuple):
    words: dict[str, float]
    tags: dict[str, float]


def describe(tag: str, attributes: str, around: Element) -> tuple[frozenset, bool]:
    """What an element's name, class, id and role say about its words, and whether they mark boilerplate."""
    dropped = tag in FURNITURE
    names = {tag}
    if attributes and tag not in ("html", "body"):
        whole = set()
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values).lower()
            if name == "hidden" or name == "aria-hidden" and value == "true":
                dropped = True
            elif name == "style":
                dropped = dropped or "display:none" in value.replace(" ", "")
            elif name != "aria-hidden":
                whole |= set(value.split())
        parts = {part for name in whole for part in re.split(r"[-_:]+", name)}
        dropped = dropped or bool(parts & BOILERPLATE or whole & BOILERPLATE) and not whole & CONTENT and tag not in MARKED
        names |= {f".{part}" for part in parts}
    return around.names | frozenset(names - NEUTRAL), dropped


def read_page(html: str) -> tuple[list[Element], list[tuple[int, str | None, str]]]:
    """The elements of a page, and its tokens in order: the element, the tag (None for text) and the text."""
    elements = [Element(-1, "", frozenset(), False, False, False)]
    tokens, stack, opened = [], [0], Counter()

    def close(names: frozenset, limits: frozenset) -> None:
        """End the innermost open element of these names, unless one of the limits stands between."""
        if not any(opened[n] for n in names):
            return
        for depth in range(len(stack) - 1, 0, -1):
            tag = elements[stack[depth]].tag
            if tag in names:
                for left in stack[depth:]:
                    opened[elements[left].tag] -= 1
                del stack[depth:]
                return
            if tag in limits or limits is INLINE and tag not in INLINE:
                return

    at = 0
    for match in TOKEN.finditer(html):
        if match.start() > at:
            tokens.append((stack[-1], None, html[at:match.start()]))
        at = match.end()
        _, ending, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if ending:
            tokens.append((stack[-1], tag, ""))
            close(frozenset([tag]), INLINE if tag in INLINE else frozenset())
            continue
        if tag not in INLINE and tag not in VOID:
            close(*PARAGRAPH)
        if tag in ENDS:
            close(*ENDS[tag])
        around = elements[stack[-1]]
        if tag not in VOID:
            names, dropped = describe(tag, attributes, around)
            titles = around.titles_only or tag == "header"
            if tag == "header" and not around.marked:
                dropped = True
            marked = around.marked or tag in MARKED
            elements.append(Element(stack[-1], tag, names, around.dropped or dropped, marked, titles))
            stack.append(len(elements) - 1)
            opened[tag] += 1
        tokens.append((stack[-1], tag, ""))
    if at < len(html):
        tokens.append((stack[-1], None, html[at:]))
    return elements, tokens


def holds_text(elements: list[Element], element: int) -> bool:
    """Whether the words of an element may belong to the content."""
    own = elements[element]
    if own.dropped:
        return False
    while own.titles_only and own.tag != "header":
        if own.tag in HEADINGS:
            return True
        own = elements[own.parent]
    return not own.titles_only


def count_page(html: str, counts: Counter) -> None:
    """Count words by the elements around them, and tags, inside and outside of a page's only marked element."""
    elements, tokens = read_page(html)
    if sum(e.marked and not elements[e.parent].marked for e in elements[1:]) != 1:
        return
    for element, tag, text in tokens:
        own = elements[element]
        side = "in" if own.marked and not own.dropped else "out"
        if tag:
            counts["tag", tag, side] += 1
            counts["tag", "", side] += 1
        elif words := len(text.split()):
            for name in (*own.names, ""):
                counts["word", name, side] += words


def learn_weights(pages: DataFrame, html: str = "html", sample: int = SAMPLE) -> Weights:
    """Learn from about ``sample`` pages that hold one ``article`` or ``main`` element; no such page gives plain weights.

    One row for each element or class name of the sample passes through the driver.
    """
    bound_batches(pages.sparkSession)
    marked = pages.select(F.col(html).cast("string").alias("html")).where(F.expr("lower(html) RLIKE '<(article|main)[ >]'"))
    share = sample / max(1, sample, marked.count())

    def count(batches):
        counts = Counter()
        for part in slices(batches, "html"):
            for page in part.column("html").to_pylist():
                count_page(page, counts)
        if counts:
            kind, name, side = zip(*counts)
            yield pa.RecordBatch.from_pydict({"kind": kind, "name": name, "side": side, "n": list(counts.values())})

    chosen = marked.where(F.xxhash64("html") <= int((share - 0.5) * 2 ** 64) if share < 1 else F.lit(True))
    found = chosen.mapInArrow(count, "kind string, name string, side string, n long").groupBy("kind", "name", "side").agg(F.sum("n"))
    counts = Counter({(kind, name, side): n for kind, name, side, n in found.collect()})

    def odds(kind: str) -> dict[str, float]:
        """Logarithm of how much more often a name occurs inside than outside, between -1 and 1."""
        inside, outside = (counts[kind, "", side] + 2 for side in ("in", "out"))
        return {name: max(-1.0, min(1.0, log((counts[kind, name, "in"] + 1) / inside) - log((counts[kind, name, "out"] + 1) / outside)))
                for of, name, _ in counts if of == kind and name}

    return Weights(odds("word"), {tag: min(0.0, value) for tag, value in odds("tag").items()})


def best_run(scores: list[float]) -> tuple[int, int]:
    """Begin and end of the run with the largest sum, empty if no score is above 0."""
    best, run, begin, found = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        if run <= 0:
            run, begin = 0.0, i
        run += score
        if run > best:
            best, found = run, (begin, i + 1)
    return found


def main_text(html: str, weights: Weights) -> str:
    """The content of one page, with one space for white space and between blocks."""
    elements, tokens = read_page(html)
    any_marked = any(e.marked and not e.dropped for e in elements)

    def score(element: int, tag: str | None, text: str) -> float:
        if tag:
            return weights.tags.get(tag, -0.5)
        own = elements[element]
        words = len(text.split())
        if own.dropped or any_marked and not own.marked:
            return -2.0 * words
        return words * max(-1.0, min(2.0, 1.0 + sum(weights.words.get(name, 0.0) for name in own.names)))

    begin, end = best_run([score(*token) for token in tokens])
    words = [element for element, tag, text in tokens[begin:end] if not tag and text.strip()]
    if not words:
        return ""

    def chain(element: int) -> list[int]:
        up = []
        while element >= 0:
            up.append(element)
            element = elements[element].parent
        return up[::-1]

    # The innermost element around the whole run. All of its content counts, unless it is the page itself.
    holder = [a for a, b in zip(chain(words[0]), chain(words[-1])) if a == b][-1]
    if any_marked:
        marks = [e for e in chain(holder) if elements[e].tag in MARKED]
        holder = marks[0] if marks else holder
    within = [i == holder for i in range(len(elements))]
    for i, own in enumerate(elements[holder + 1:], holder + 1):
        within[i] = within[own.parent]
    whole = elements[holder].tag not in ("", "html", "body")

    pieces = []
    for i, (element, tag, text) in enumerate(tokens):
        if tag:
            pieces.append("" if tag in INLINE else " ")
        elif (within[element] if whole else begin <= i < end) and holds_text(elements, element):
            pieces.append(text)
    return " ".join(unescape("".join(pieces)).split())


def extract_main_text(pages: DataFrame, weights: Weights, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points; columns of these names are replaced.

    A null or empty page, or one without content, has an empty text.  Rows are never removed.
    """
    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = [main_text(page or "", weights) for page in part.column(html).to_pylist()]
        return {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}

    return add_columns(pages, {"text": T.StringType(), "n_chars": T.LongType()}, html, compute)


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every page, with weights learned from the pages themselves."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, learn_weights(pages)).select("page_id", "url", "text", "n_chars")
