"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that each block element becomes a line. Over windows of
neighbouring lines the text lengths are summed: where the sum surges the article
begins, where it dives to nothing it ends, and the lines between are kept.
Text in links does not count, and elements that never hold article text (menus,
forms, adverts, comments and the like) leave a gap of empty lines, so they end
a run of text. Where the page itself marks an article, the run found decides
which one is meant, and its borders are taken, so that short first and last
paragraphs stay.
"""

from __future__ import annotations

import re
from bisect import bisect, bisect_left
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW = 3  # lines in a block
SURGE = 86  # characters in a block that mark running text

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^<>]*\Z",
    re.S,
)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
LINK = re.compile(r"""\bhref\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
RAW = set("script style template noscript iframe textarea title svg math object".split())
ASIDE = set("head nav footer aside form menu button select dialog".split())
WHOLE = {"html", "body", "main"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
PLAIN = set("script style noscript iframe textarea title".split())  # hold no elements
IN_HEAD = set("html head base link meta title noscript style script template".split())
SCOPE = set("table td th caption object template button".split())
TABLE, CELLS, PARTS = {"table", "template"}, {"td", "th"}, set("thead tbody tfoot caption colgroup".split())
TABULAR = TABLE | CELLS | PARTS | {"tr"}
HEADINGS, ENTRY = set("h1 h2 h3 h4 h5 h6".split()), {"dd", "dt"}
BLOCKS = HEADINGS | ENTRY | set(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form header hgroup hr li main "
    "menu nav ol p pre search section summary table ul".split()
)
NESTING = INLINE | BLOCKS  # a slash at the end of their tags means nothing
DEPTH = 512  # elements inside one another; deeper ones stand side by side
#: Words in a class, id or role that name something other than the article.
OTHER = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary search".split()
)
#: Words that may stand beside them in one name.
PLACE = set(
    "top bottom left right main side site global primary secondary mobile wrapper wrap container area section list box bar block panel "
    "inner outer link links button buttons icon icons form item items media posts articles stories".split()
)
OWNER, TOP = set("post article entry page blog story".split()), {"header", "masthead", "banner"}


@dataclass
class Lines:
    """The lines of a page: their text, the length that counts, and the number
    of the article element they lie in (0: none)."""

    text: list[str]
    weight: list[int]
    article: list[int]


def _rules() -> dict[str, tuple[set[str], set[str]]]:
    """For each start tag that ends open elements: which ones, and the elements
    beyond which none is ended."""
    rules = {name: ({"p"}, SCOPE) for name in BLOCKS}
    around_items = (BLOCKS | SCOPE) - {"address", "div", "p", "li", "dd", "dt"}
    rules |= {"li": ({"li", "p"}, around_items), "dd": (ENTRY | {"p"}, around_items), "dt": (ENTRY | {"p"}, around_items)}
    rules |= {name: (HEADINGS | {"p"}, (BLOCKS | SCOPE) - HEADINGS - {"p"}) for name in HEADINGS}
    rules |= {"td": (CELLS, TABLE), "th": (CELLS, TABLE), "tr": (CELLS | {"tr", "caption", "colgroup"}, TABLE)}
    rules |= {name: (CELLS | PARTS | {"tr"}, TABLE) for name in PARTS}
    rules |= {"option": ({"option"}, {"select", "datalist", "optgroup"}), "optgroup": ({"option", "optgroup"}, {"select"})}
    return rules | {"a": ({"a"}, SCOPE), "button": ({"button"}, SCOPE - {"button"})}


ENDS = _rules()


def _ends(html: str, tags: list[re.Match]) -> dict[int, tuple[int, int]]:
    """For each start tag, the first tag after its element and where the text goes
    on. Elements end where HTML ends them: void ones at once, others at their end
    tag, at a start tag that cannot stand inside, or with their parent. One that
    only its parent ends does not reach into an article."""
    out: dict[int, tuple[int, int]] = {}
    open_: list[list] = []  # name, start tag, first article inside
    endless: set[str] = set()

    def close(k: int, at: tuple[int, int], own: bool = False) -> None:
        """Ends the open elements from ``k`` on; ``own``: ``k`` by its end tag."""
        inner = (at[0] - 1, tags[at[0] - 1].start()) if own else at
        for n, (_, i, article) in enumerate(open_[k:]):
            out[i] = at if own and not n else (article, tags[article].start()) if article else inner
        del open_[k:]

    j = 0
    while j < len(tags):
        tag = tags[j]
        name = (tag["name"] or "").lower()
        here = (j, tag.start())
        if open_ and open_[-1][0] == "head":
            before = tags[j - 1].end()
            if html[before : tag.start()].strip():
                close(len(open_) - 1, (j, before))
        j += 1
        if not name:
            continue
        if tag["end"]:
            stop = set() if name in ("article", "main", "body", "html") else TABLE if name in TABULAR else SCOPE
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == name:
                    if name in INLINE:  # blocks begun inside go on
                        out[open_.pop(k)[1]] = (j, tag.end())
                    else:
                        close(k, (j, tag.end()), own=True)
                    break
                if open_[k][0] in stop:
                    break
            continue
        if name not in IN_HEAD:
            for k in range(min(2, len(open_))):
                if open_[k][0] == "head":
                    close(k, here)
                    break
        if name in ENDS:
            ended, stop = ENDS[name]
            first = None
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] in ended:
                    first = k
                elif open_[k][0] in stop:
                    break
            if first is not None:
                close(first, here)
        alone = name in VOID or (tag["rest"].endswith("/") and name not in NESTING)
        if alone or (name == "head" and any(x[0] != "html" for x in open_)):
            out[j - 1] = (j, tag.end())
            continue
        if name in PLAIN:
            k = None if name in endless else next((k for k in range(j, len(tags)) if tags[k]["end"] and tags[k]["name"].lower() == name), None)
            if k is None:
                endless.add(name)
                k = next((k for k in range(j, len(tags)) if (tags[k]["name"] or "").lower() in ("head", "body", "article", "main")), len(tags))
                out[j - 1] = (k, tags[k].start() if k < len(tags) else len(html))
            else:
                out[j - 1] = (k + 1, tags[k].end())
            j = out[j - 1][0]
            continue
        if name in ("article", "main"):
            for x in open_:
                x[2] = x[2] or j - 1
        if len(open_) == DEPTH:
            close(DEPTH - 1, here)
        open_.append([name, j - 1, 0])
    if open_ and open_[-1][0] == "head" and html[tags[-1].end() :].strip():
        close(len(open_) - 1, (len(tags), tags[-1].end()))
    close(0, (len(tags), len(html)))
    return out


def _named_aside(tag: re.Match, in_article: bool) -> bool:
    name = tag["name"].lower()
    return name in RAW or name in ASIDE or (name == "header" and not in_article)


@lru_cache(maxsize=1 << 14)
def _names_other(label: str) -> bool:
    """Whether a class, id or role as a whole names something other than the
    article: ``site-footer`` does, ``has-comments`` and ``entry-header`` do not."""
    words = {w for w in re.split(r"[^a-z]+", label) if len(w) > 1}
    other = words & OTHER
    return bool(other) and words <= OTHER | PLACE | OWNER and not (other <= TOP and words & OWNER)


def _labelled_asides(html: str, tags: list[re.Match], ends: dict[int, tuple[int, int]]) -> set[int]:
    """The start tags of elements whose label says that they hold no article, unless
    the page would be left without one.

    They go, however long they are, if an article element remains without them. Where
    none does, they go if other running text remains or if they are less than half of
    the page's text outside links, but for those that hold an article longer than all
    text outside such elements."""
    before, labelled, articles = [0] * (len(tags) + 1), [], []
    total, link, at, i = 0, False, 0, 0
    while i < len(tags):
        tag = tags[i]
        total += 0 if link else len(html[at : tag.start()].strip())
        before[i] = total
        at, name = tag.end(), (tag["name"] or "").lower()
        i += 1
        if name == "a":
            link = not tag["end"]
        if not name or tag["end"] or tag["rest"].endswith("/"):
            continue
        if _named_aside(tag, True):
            i, at = ends[i - 1]
        elif name in WHOLE or name == "article":
            articles.append(i - 1)
        elif "=" in tag["rest"] and any(_names_other(x) for v in LABEL.findall(tag["rest"]) for x in v.strip("\"'").lower().split()):
            labelled.append(i - 1)
    before[-1] = total + len(html[at:].strip())

    def text(i: int) -> int:
        after, at = ends[i]
        return before[after - (tags[after - 1].end() == at)] - before[i]

    apart, gone = [], [0]  # outermost labelled elements and their text up to each
    for i in labelled:
        if not apart or i >= ends[apart[-1]][0]:
            apart.append(i)
            gone.append(gone[-1] + text(i))

    def remains(i: int) -> int:
        """The text of an article element outside labelled ones."""
        first, after = bisect(apart, i), bisect_left(apart, ends[i][0])
        return 0 if first and ends[apart[first - 1]][0] > i else text(i) - gone[after] + gone[first]

    articles = [i for i in articles if i in ends]
    if any(tags[i]["name"].lower() == "article" and remains(i) >= SURGE for i in articles):
        return set(labelled)
    plain = before[-1] - gone[-1]
    long = [i for i in articles if text(i) > plain]
    return {
        i for i in labelled
        if (plain >= WINDOW * SURGE or 2 * text(i) <= before[-1]) and bisect(long, i) == bisect_left(long, ends[i][0])
    }


def page_lines(html: str, everything: bool = False) -> Lines:
    """Strips markup. ``everything`` keeps menus, forms and the like as lines."""
    out = Lines([], [], [])
    tags = list(TAG.finditer(html))
    ends = _ends(html, tags)
    labelled = set() if everything else _labelled_asides(html, tags, ends)
    parts, link, links, articles, inside = [], False, 0, 0, [0]
    at = i = 0

    def flush() -> None:
        nonlocal links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.text.append(text)
            out.weight.append(max(0, len(text) - links))
            out.article.append(inside[-1])
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        parts.append(text)
        links += len(text) if link else 0

    while i < len(tags):
        tag = tags[i]
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name and not tag["end"] and not tag["rest"].endswith("/") and (
            name in RAW if everything else i in labelled or _named_aside(tag, len(inside) > 1)
        ):
            flush()
            i, at = ends[i]
            out.text += [""] * WINDOW
            out.weight += [0] * WINDOW
            out.article += [inside[-1]] * WINDOW
            continue
        elif name == "a":
            link = not tag["end"]
        elif name == "br":
            parts.append(" ")
        elif name and name not in INLINE:
            flush()
            if name in ("article", "main"):
                if not tag["end"]:
                    # What stands in an article belongs to it, other articles included.
                    articles += len(inside) == 1
                    inside.append(articles)
                elif len(inside) > 1:
                    inside.pop()
        i += 1
    add(html[at:])
    flush()
    return out


def surges(weight: np.ndarray) -> np.ndarray:
    """Which lines lie between a surge of the block sums and the next dive."""
    sums = np.convolve(weight, np.ones(WINDOW, int))[WINDOW - 1 :]  # each line with those after it
    keep = np.zeros(len(weight), bool)
    for run in np.split(np.arange(len(weight)), np.flatnonzero(np.diff(sums > 0)) + 1):
        high = np.flatnonzero(sums[run] >= min(SURGE, sums.max()))
        if len(high) and sums[run[0]]:
            keep[run] = True
    return keep


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    lines = page_lines(html or "")
    weight, article = np.array(lines.weight, int), np.array(lines.article, int)
    if not weight.sum():
        return ""
    keep = surges(weight)
    mass = np.bincount(article, weight * keep)
    if len(mass) > 1 and mass[1:].any():
        keep = article == 1 + mass[1:].argmax()
    return "\n".join(t for t, k in zip(lines.text, keep, strict=True) if k and t)


@F.arrow_udf(StringType())
def extract_main_text(html: pa.Array) -> pa.Array:
    """Column function for ``main_text``. A null page gives an empty text."""
    return pa.array([main_text(x.as_py()) for x in html], pa.string())


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return pages.select("page_id", "url", extract_main_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
