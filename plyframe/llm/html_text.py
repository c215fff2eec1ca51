"""Main text of web pages: the best-scoring contiguous region of words and tags.

Words score positive and tags negative. How much a tag costs is learned from pages that
mark their main text themselves, with an ``article`` or ``main`` element: a tag that
mostly stands outside of it costs many words. One linear scan finds the region with the
highest sum; elements that are never main text don't score and are left out of it.
"""

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MAIN = {"article", "main"}
#: Elements that start a new block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table
    tbody td tfoot th thead tr ul""".split())
INLINE = set("""a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark picture q s
    samp small source span strike strong sub sup time tt u var wbr""".split())
#: Elements whose content is never main text.
DROPPED = set("""aside audio button canvas datalist dialog footer form head iframe math menu nav noscript object select
    script style svg template textarea title video""".split())
#: Whole class names, ids or roles that say the same of any other element.
NOISE = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disclaimer disqus footer masthead menu modal nav navbar navigation
    newsletter notice notices popup promo promotion related share sharing sidebar social sponsor sponsored subscribe
    toolbar widget
    ad-banner ad-container ad-slot ad-unit ad-wrapper comment-list comments-area cookie-banner cookie-consent
    cookie-notice disqus_thread main-menu main-navigation nav-menu newsletter-signup page-footer related-articles
    related-posts share-buttons site-footer site-navigation social-links social-share widget-area""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Classes of an ``article`` that is a reader's comment.
COMMENT = {"comment", "comment-body"}

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>
    |<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>""", re.S | re.I | re.X)
#: Elements whose content is plain text up to their closing tag.
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title")}
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TAG_FLOOR = 0.01


def parts(page: str) -> list[tuple[str, str, str]]:
    """The page in order as ``(tag, attributes, text)``: a tag name, ``/name`` when it closes, with the text after it."""
    out, name, attributes, at = [], "", "", 0
    last = page.rfind(">") + 1  # no tag ends beyond, and looking for its end from every < would take forever
    open_raw = dict(RAW)
    while found := TAG.search(page, at, last):
        out.append((name, attributes, page[at:found.start()]))
        slash, tag, rest = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        name, attributes, at = (slash + tag.lower(), rest, found.end()) if tag else ("", "", found.end())
        if name in open_raw:
            if end := open_raw[name].search(page, at):
                name, attributes, at = "", "", end.end()
            else:
                del open_raw[name]  # none of its kind is closed from here on
        elif found.end() == last and found[0].startswith("<!--") and (len(found[0]) < 7 or not found[0].endswith("-->")):
            return [*out, ("", "", "")]
    return [*out, (name, attributes, page[at:].split("<!--")[0])]


def closings(items: list[tuple[str, str, str]]) -> dict[int, int]:
    """Where each element that is closed ends, by the position of its opening tag."""
    waiting: dict[str, list[int]] = {}
    ends = {}
    for k, (name, _, _) in enumerate(items):
        if name.startswith("/"):
            if opened := waiting.get(name[1:]):
                ends[opened.pop()] = k
        elif name:
            waiting.setdefault(name, []).append(k)
    return ends


def names(name: str, attributes: str) -> set[str]:
    """Class names, id and role of an element; a heading's id only says what its section is about."""
    return {word for kind, *values in NAMED.findall(attributes) if kind.lower() != "id" or name not in HEADINGS
            for word in "".join(values).lower().split()}


def is_noise(name: str, attributes: str, in_main: bool) -> bool:
    if name in DROPPED or name == "header" and not in_main:
        return True
    if not attributes or name in MAIN or name in ("html", "body"):
        return False
    return not NOISE.isdisjoint(names(name, attributes))


def marked(items: list[tuple[str, str, str]]) -> tuple[list[bool], list[bool], list[bool]]:
    """For each item, whether its text can be main text, whether its tag counts, and whether it lies in an element
    that claims to be main text.

    Tags of elements that are never main text don't count, the closing one included. An
    element around an ``article`` or ``main`` is never left out, unless that is a comment.
    """
    ends, usable, counted, main = closings(items), [], [], []
    claims = [k for k, (name, attributes, _) in enumerate(items)
              if name in MAIN and COMMENT.isdisjoint(names(name, attributes))]
    dropped_to = main_to = -1
    for k, (name, attributes, _) in enumerate(items):
        if name in MAIN:
            main_to = max(main_to, ends.get(k, len(items)))
        if (k >= dropped_to and name and name[0] != "/" and k in ends and is_noise(name, attributes, k < main_to)
                and bisect(claims, k) == bisect(claims, ends[k])):
            dropped_to = ends[k]
        usable.append(k >= dropped_to)
        counted.append(k > dropped_to)
        main.append(k < main_to)
    return usable, counted, main


def known(name: str) -> str:
    """A tag name as the weights know it; all unusual elements share one."""
    bare = name.lstrip("/")
    return name if bare in BLOCKS or bare in INLINE or bare in DROPPED else name[: len(name) - len(bare)] + "other"


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The text of the best region, one line per block; empty if no word scores."""
    items = parts(page or "")
    usable, counted, _ = marked(items)
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for k, (name, _, text) in enumerate(items):
        if name and counted[k]:
            total -= costs.get(known(name), TAG_FLOOR)
        if total <= 0:
            total, start = 0.0, k
        if usable[k]:
            total += len(text.split())
        if total > best:
            best, span = total, (start, k + 1)
    blocks = [[]]
    for k in range(*span):
        name, _, text = items[k]
        if name.lstrip("/") in BLOCKS:
            blocks.append([])
        elif name.lstrip("/") == "br":
            blocks[-1].append(" ")
        if usable[k]:
            blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def tag_costs(pages: DataFrame, words: float = 50.0, html_col: str = "html") -> dict[str, float]:
    """Cost of each tag, in words, from all pages with an ``article`` or ``main`` element.

    A tag that never stands in the main text costs ``words``, one that always does next to
    nothing. Tags of menus, adverts and other elements that are left out anyway don't count. Counts are summed by tag first; there are at most twice as many as element
    names known here. Without such pages every tag costs next to nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, seen = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0):
                items = parts(page.as_py() or "")
                _, counted, main = marked(items)
                if any(main):
                    for (name, _, _), counts, is_main in zip(items, counted, main):
                        if name and counts:
                            seen[known(name)] += 1
                            inside[known(name)] += is_main
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array([inside[t] for t in seen], pa.int64()),
                                          pa.array(list(seen.values()), pa.int64())], names=["tag", "inside", "seen"])

    counts = (pages.select(html_col).mapInArrow(run, "tag string, inside long, seen long")
              .groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("seen").alias("seen")))
    return {r.tag: TAG_FLOOR + words * (1 - r.inside / r.seen) for r in counts.collect()}


def extracted(page: Column, costs: dict[str, float]) -> Column:
    """Main text of a column of whole pages; null and empty pages give an empty text."""
    @F.arrow_udf("string")
    def run(values: pa.Array) -> pa.Array:
        return pa.array([main_text(v.as_py(), costs) for v in values], pa.string())
    return run(page)
