"""HTML extraction: deduce each host's page template and keep the text of its main slot.

Elements and texts that occur equally often on each of a host's pages (they share
an occurrence vector) form a class. Of the classes that cover most pages, those tokens are accepted that keep
the class's order and stay in the same gap of the largest class, so that classes nest. They are the template;
what varies between them are the slots. The main slot is the template's article, or else the deepest container
that holds most of the slots' text. The template's texts are left out of it, such as an advert that all articles of a
host carry. Vectors are compared by a sum over pages, so a host's pages are never brought together.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small, saved
from .url_rules import url_host
from .words import text_slices

# Share of a host's pages that a class must cover to be part of its template.
TEMPLATE_SHARE = 0.5
# Texts inside articles may repeat because articles do. They need this share, and this many pages that differ.
ARTICLE_SHARE, ARTICLE_PAGES = 0.8, 5
# Parts that a host's pages are dealt to where the templates are too many to be sent everywhere.
PARTS = 64
# Share of the varying text that the main slot must hold where no element is marked as the article.
MAIN_SHARE = 0.7

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup td th time tt u var wbr".split()
)
MAIN = frozenset({"article", "main"})
# Elements that are never part of an article, and those that are not unless the article itself holds them.
ASIDE = frozenset("aside button dialog footer form head iframe menu nav noscript object select svg template textarea".split())
OUTSIDE = frozenset({"header"})
# A class or id names an aside when it has one of these words, and otherwise only words that say nothing of its content.
ASIDE_WORD = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|newsletter|notice|promo\w*|related|replies|share|"
    r"social|sponsor\w*|subscribe"
)
# Parts of a layout: asides as well, but some pages lie in one as a whole.
LAYOUT_WORD = re.compile(r"menu|modal|nav|navbar|navigation|popup|sidebar|widget")
PLAIN_WORD = re.compile(
    r"\d+|area|articles|bar|block|bottom|box|buttons?|container|form|global|header|icons?|inner|items?|left|links?|list|main|outer|page|"
    r"policy|posts|primary|right|secondary|section|signup|site|slot|thread|top|unit|wrap|wrapper"
)
# What an element is: no aside, one that never holds the page's article, that may hold it, or that may hold any page's text.
NO_ASIDE, ASIDE_ONLY, AROUND_ARTICLE, AROUND_PAGE = range(4)
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p "
    "pre section table ul".split()
)
SAME_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.I | re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"\shidden(?:[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


@lru_cache(10_000)
def _named_aside(name: str) -> int:
    words = re.split("[-_]+", name.lower().strip("-_"))
    layout = any(LAYOUT_WORD.fullmatch(word) for word in words)
    own = [word for word in words if not PLAIN_WORD.fullmatch(word) and not LAYOUT_WORD.fullmatch(word)]
    if not (own or layout) or not all(ASIDE_WORD.fullmatch(word) for word in own):
        return NO_ASIDE
    return AROUND_ARTICLE if own else AROUND_PAGE


def _aside(tag: str, attributes: str, in_main: bool) -> int:
    if tag in MAIN or tag in ("html", "body"):
        return NO_ASIDE
    if tag in ASIDE or tag in OUTSIDE and not in_main:
        return AROUND_PAGE if tag == "form" else ASIDE_ONLY
    if not attributes:
        return NO_ASIDE
    names = " ".join("".join(found) for found in NAMES.findall(attributes)).split()
    kinds = [kind for name in names if (kind := _named_aside(name))]
    return min(kinds, default=AROUND_ARTICLE if HIDDEN.search(attributes) else NO_ASIDE)


def _true_asides(asides: list[tuple[int, int]], sizes: list[int], articles: list[list[int]]) -> list[bool]:
    """Whether each aside, given as (the one around it, kind), is one: those around the page's article or most of its text are not.

    `sizes` has the length of the text directly in each, and `articles` the aside around each article and its text's length.
    """
    around = set()
    at, size = max(articles, key=lambda article: article[1], default=(0, 0))
    if size > sizes[0]:
        while at and asides[at][1] != ASIDE_ONLY:
            around.add(at)
            at = asides[at][0]
    whole = list(sizes)
    for i in range(len(asides) - 1, 0, -1):
        whole[asides[i][0]] += whole[i]
    found = [False]
    for i, (outer, kind) in enumerate(asides[1:], 1):
        is_around = i in around or kind == AROUND_PAGE and whole[i] >= MAIN_SHARE * whole[0] > 0
        found.append(found[outer] or not is_around)
    return found


def read_page(page: str) -> list[tuple[str, str, bool, bool]]:
    """The page's texts and element starts in order: (path, text, starts a block, lies in an aside).

    A path names the open elements, such as `/html/body/article/p`. An element's start or end has
    the text "". Missing end tags are supplied as browsers do for paragraphs, lists and tables.
    """
    open_: list[tuple[str, str, int]] = [("", "", 0)]  # tag, path, innermost aside
    parts: list[tuple[str, str, bool, int]] = []
    asides, sizes, articles = [(0, NO_ASIDE)], [0], []
    in_main, at = 0, 0

    def close(to: int) -> None:
        nonlocal in_main
        in_main -= sum(tag in MAIN for tag, _, _ in open_[to:])
        del open_[to:]

    def put(text: str, starts: bool = False) -> None:
        _, path, aside = open_[-1]
        parts.append((path, text, starts, aside))
        size = len(text.strip())
        sizes[aside] += size
        if in_main and articles[-1][0] == aside:
            articles[-1][1] += size

    for found in MARKUP.finditer(page):
        if found.start() > at:
            put(page[at : found.start()])
        at, tag = found.end(), (found["tag"] or "").lower()
        if not tag:
            continue
        if found["close"]:
            place = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag), 0)
            if place:
                close(place)
        else:
            ends = {"p"} if tag in CLOSES_PARAGRAPH else SAME_ENDS.get(tag, ())
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] in ends:
                    close(i)
                    break
                if open_[i][0] not in INLINE and open_[i][0] != "p":
                    break
            if tag not in VOID:
                aside = open_[-1][2]
                if kind := _aside(tag, found["attributes"], in_main > 0):
                    asides.append((aside, kind))
                    sizes.append(0)
                    aside = len(asides) - 1
                if tag in MAIN:
                    if not in_main:
                        articles.append([aside, 0])
                    in_main += 1
                open_.append((tag, f"{open_[-1][1]}/{tag}" if tag not in INLINE else open_[-1][1], aside))
        if tag == "br" or tag in ("td", "th"):
            put(" ")
        elif tag not in INLINE:
            put("", True)
    if at < len(page):
        put(page[at:])
    is_aside = _true_asides(asides, sizes, articles)
    return [(path, text, starts, is_aside[aside]) for path, text, starts, aside in parts]


def text_token(path: str, text: str) -> str:
    """A text and where it stands, for comparison with other pages."""
    return f"{path}#{blake2b(text.encode('utf-8', 'replace'), digest_size=8).hexdigest()}"


def page_tokens(parts: list[tuple[str, str, bool, bool]]) -> dict[str, tuple[int, int]]:
    """What may belong to a template, in order: how often each element path and each text occurs, and its text's length."""
    found: dict[str, list[int]] = {}
    last = ""
    for path, text, starts, aside in parts:
        if starts and not aside and len(path) > len(last):
            found.setdefault(path, [0, 0])[0] += 1
        last = path
        if not aside and (text := " ".join(text.split())):
            names = path.split("/")
            for depth in range(2, len(names) + 1):
                found.setdefault("/".join(names[:depth]), [0, 0])[1] += len(text)
            token = found.setdefault(text_token(path, text), [0, 0])
            token[0] += 1
            token[1] += len(text)
    return {token: (n, size) for token, (n, size) in found.items()}


def main_path(elements: dict[str, int]) -> str | None:
    """The template's main slot, given its element paths that occur once a page and the length of their texts."""
    marked = [path for path in elements if path.rsplit("/", 1)[-1] in MAIN]
    if marked:
        return max(marked, key=lambda path: (elements[path], path.endswith("article"), path))
    total = max(elements.values(), default=0)
    large = [p for p, size in elements.items() if size >= MAIN_SHARE * total > 0 and p.rsplit("/", 1)[-1] in ("body", "div", "section")]
    return max(large, key=lambda path: (path.count("/"), elements[path], path), default=None)


def _starts(parts: list[tuple[str, str, bool, bool]], element: str) -> int:
    """How many elements outside asides have that path."""
    before = ["", *(path for path, _, _, _ in parts)]
    return sum(path == element and starts and not aside and len(path) > len(last) for last, (path, _, starts, aside) in zip(before, parts))


def main_text(page: str | None, elements: dict[str, int], texts: frozenset[str] = frozenset()) -> str:
    """Blocks of the main slot, joined by empty lines; `texts` are the template's own.

    A page that does not have its template's main slot exactly once is read by its own elements.
    """
    if not page:
        return ""
    parts = read_page(page)
    main = main_path(elements)
    if main is None or _starts(parts, main) != 1:
        main = main_path({path: size for path, (n, size) in page_tokens(parts).items() if n == 1 and "#" not in path}) or ""
    blocks, block = [], []
    for path, text, starts, aside in [*parts, ("", "", True, False)]:
        if starts:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            block = []
        elif not aside and (path == main or path.startswith(main + "/")):
            if not texts or text_token(path, " ".join(text.split())) not in texts:
                block.append(text)
    return "\n\n".join(filter(None, blocks))


def _content(parts: list[tuple[str, str, bool, bool]]) -> int:
    """A hash that pages share when they differ in nothing but white space, attributes and asides."""
    lines = (f"{path} {starts} {' '.join(text.split())}" for path, text, starts, aside in parts if not aside)
    return int.from_bytes(blake2b("\n".join(lines).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token = pa.struct({"token": pa.string(), "n": pa.int64(), "size": pa.int64()})
    for batch in batches:
        for a, b in text_slices(batch.column(1)):
            pages = [read_page(page or "") for page in batch.column(1).slice(a, b - a).to_pylist()]
            tokens = [[{"token": t, "n": n, "size": size} for t, (n, size) in page_tokens(parts).items()] for parts in pages]
            content = pa.array([_content(parts) for parts in pages], pa.int64())
            yield pa.record_batch([batch.column(0).slice(a, b - a), content, pa.array(tokens, pa.list_(token))], ["host", "content", "tokens"])


def longest_rising(places: list[int]) -> list[int]:
    """Indices of a longest rising part of distinct numbers."""
    if all(a < b for a, b in pairwise(places)):
        return list(range(len(places)))
    ends: list[int] = []  # the lowest last number of a rising part of each length
    last: list[int] = []
    before = []
    for i, place in enumerate(places):
        length = bisect_left(ends, place)
        before.append(last[length - 1] if length else -1)
        ends[length : length + 1], last[length : length + 1] = [place], [i]
    found, i = [], last[-1]
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def class_gaps(tokens: list[str], classes: list[list[str]]) -> Iterator[tuple[str, int]]:
    """(token, gap) of a page's tokens that keep their class's order; the gap is one of the first class, whose own tokens have -1."""
    places = {token: i for i, token in enumerate(tokens)}
    edges: list[int] = []
    names: list[int] = []
    for rank, members in enumerate(classes):
        here = [(places[token], i) for i, token in enumerate(members) if token in places]
        here = [here[i] for i in longest_rising([place for place, _ in here])] if here else []
        if not rank:
            edges, names = [place for place, _ in here], [i for _, i in here]
        for place, i in here:
            before = bisect_left(edges, place)
            yield members[i], -1 if not rank else names[before - 1] + 1 if before else 0


def _gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: Counter[tuple[str, str, int]] = Counter()
        for host, tokens, classes in zip(*(column.to_pylist() for column in batch.columns)):
            found.update((host, token, gap) for token, gap in class_gaps(tokens, classes))
        hosts, tokens, gaps = zip(*found) if found else ((), (), ())
        columns = [pa.array(hosts, pa.string()), pa.array(tokens, pa.string()), pa.array(gaps, pa.int64()), pa.array(found.values(), pa.int64())]
        yield pa.record_batch(columns, ["host", "token", "gap", "n"])


def _with_host(pages: DataFrame, of_host: DataFrame, how: str) -> DataFrame:
    """Pages with a row of their host. A large host's pages are dealt to several tasks if the rows are too many to be sent to all."""
    small = broadcast_if_small(of_host)
    if small is not of_host:
        return pages.join(small, "host", how)
    parts = of_host.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return pages.withColumn("part", F.pmod(F.xxhash64(*pages.columns), F.lit(PARTS)).cast("int")).join(parts, ["host", "part"], how).drop("part")


def host_templates(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """(host, elements, texts): each host's template.

    `elements` maps the element paths that occur once on most of their pages to the length of the slots' texts
    in them, `texts` lists the template's texts. Both are bounded by the size of a page, since each covers half the pages.
    Pages with the same content count once, so that copies of an article do not make it a template.
    """
    read = pages.select(url_host(F.col(url)).alias("host"), F.col(page).alias("html"))
    found = read.mapInArrow(_tokens, "host string, content long, tokens array<struct<token: string, n: long, size: long>>")
    found = saved(found.where("size(tokens) > 0").dropDuplicates(["host", "content"]), "page-tokens")
    total = found.groupBy("host").agg(F.count("*").alias("total"))

    tokens = found.select("host", "content", F.posexplode("tokens").alias("place", "t")).select("host", "content", "place", "t.*")
    vectors = tokens.groupBy("host", "token").agg(
        F.sum(F.xxhash64("content", "n").cast("decimal(38,0)")).alias("vector"),
        F.count("*").alias("pages"),
        F.count_if(F.col("n") == 1).alias("once"),
        F.sum("size").alias("size"),
        F.sum("place").alias("place"),  # on the same pages, tokens that keep their order have rising sums
    )
    is_text = F.contains("token", F.lit("#"))
    in_article = F.col("token").rlike(f"/({'|'.join(sorted(MAIN))})[/#]")
    share = F.col("pages") / F.col("total")
    # Of one or two pages, nothing tells which texts are the template's.
    is_frequent = (
        F.when(~is_text, share >= TEMPLATE_SHARE)
        .when(in_article, (share >= ARTICLE_SHARE) & (F.col("total") >= ARTICLE_PAGES))
        .otherwise((share >= TEMPLATE_SHARE) & (F.col("total") > 2))
    )
    frequent = vectors.join(broadcast_if_small(saved(total, "page-counts")), "host").where(is_frequent)
    frequent = saved(frequent.drop("total"), "template-tokens")
    members = F.sort_array(F.collect_list(F.struct("place", "token")))["token"].alias("members")
    classes = frequent.groupBy("host", "vector", "pages").agg(members)
    largest_first = F.sort_array(F.collect_list(F.struct("pages", F.size("members").alias("n"), "members")), False)["members"]
    classes = classes.groupBy("host").agg(largest_first.alias("classes"))

    gaps = _with_host(found, saved(classes, "template-classes"), "inner").select("host", F.col("tokens.token").alias("tokens"), "classes")
    gaps = gaps.mapInArrow(_gaps, "host string, token string, gap long, n long").groupBy("host", "token", "gap").agg(F.sum("n").alias("n"))
    steady = gaps.groupBy("host", "token").agg(F.max("n").alias("steady"))
    template = frequent.join(steady, ["host", "token"]).where("2 * steady > pages").groupBy("host").agg(
        F.collect_list(F.when(~is_text & (2 * F.col("once") > F.col("pages")), F.struct("token", "size"))).alias("elements"),
        F.collect_list(F.when(is_text, F.struct("token", "size"))).alias("texts"),
    )
    # What the template's own texts add to an element is no part of its slots.
    def slots(element: Column) -> Column:
        own = F.filter("texts", lambda t: F.translate(t["token"], "#", "/").startswith(F.concat(element["token"], F.lit("/"))))
        return F.struct(element["token"], element["size"] - F.aggregate(own, F.lit(0).cast("long"), lambda sum_, t: sum_ + t["size"]))

    return template.select("host", F.map_from_entries(F.transform("elements", slots)).alias("elements"), F.col("texts.token").alias("texts"))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(key, url, text) of every page: its article without menus, notices, adverts, forms and comments.

    White space within a block becomes one space, and blocks are joined by an empty
    line. NULL and empty pages, and those without an article's text, give "". Pages
    without a host share one template. Repeated rows stay repeated.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), url_host(F.col(url)).alias("host"), F.col(page).alias("html"))
    joined = _with_host(rows, saved(host_templates(pages, url, page), "templates"), "left").select("key", "url", "html", "elements", "texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(2)):
                part = batch.slice(a, b - a)
                texts = [
                    main_text(page, dict(elements or ()), frozenset(own or ()))
                    for page, elements, own in zip(*(part.column(i).to_pylist() for i in (2, 3, 4)))
                ]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())], ["key", "url", "text"])

    kind = pages.schema[key].dataType.simpleString()
    return joined.mapInArrow(run, f"key {kind}, url string, text string").withColumnRenamed("key", key)
