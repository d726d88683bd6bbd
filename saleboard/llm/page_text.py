"""Main text of web pages, by wrappers inferred for each host.

Pages of one host come from a few templates. A wrapper is a union-free regular
expression over their tags, such as

    body( nav( ul( li( a )+ ) ) div.ad? article( h1 p+ ) footer )

It is found by aligning token streams one after another: neighbours that repeat
become a group marked +, what only some pages have is marked ?, and texts are
slots. The streams of a host are first reduced to distinct ones and then aligned
some at a time, so a host may hold any share of the pages.

Every text of a page belongs to one slot of its host's wrapper. What fills a slot
over all pages tells what it is for: mostly links are a menu, and a text that
most pages repeat is part of the template. Together with the names of tags and
their classes this decides which slots hold the article, and the pages' texts are
read from those. Where a page has an article element, only parts that are named
as something else are left out of it.

Blocks (paragraphs, headings, list items, cells) come in page order, one a line,
with single spaces inside. A null, empty or tagless page, or one without an
article, is no error: its text is what there is, or empty. A page whose address
has no host belongs to the nameless one. Repeated rows give repeated results.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleboard.llm.tables import read, small, stored
from saleboard.llm.words import pieces

#: Distinct streams of a host that one task aligns.
TOGETHER = 200
#: Wrappers that may be broadcast; each has a few kB.
FEW_HOSTS = 5_000
#: Elements nested deeper than this share the slots of the one that holds them.
DEEPEST = 60
#: Open elements that are remembered, so that end tags find theirs.
MOST_OPEN = 500
#: A text is the template's if this many pages and this share of a slot's pages have it.
REPEATED, REPEATED_SHARE = 5, 0.5
#: The longest run of neighbours that is seen to repeat.
WIDEST = 3

# Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead "
    "tr ul".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that have no end tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Which open elements a new one closes, and where the search for them stops.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
CLOSES |= {"td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
# Elements that never hold the article's text.
ASIDE = set("aside button dialog footer form header label menu nav search select".split())
# Words in the names of classes that tell the same.
ASIDE_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Those of them whose parts may hold articles, but not the page's.
READERS_WORDS = {"comment", "comments", "disqus", "related", "replies", "reply"}
# Words in the names of classes that announce the article.
ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|object|canvas)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*>|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
HIDDEN, NO_DISPLAY = re.compile(r"\shidden(?=[\s=/]|$)", re.I), re.compile(r"display\s*:\s*none", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Part:
    """A piece of a wrapper: an element, or a repeated run of elements (no tag)."""

    __slots__ = ("tag", "kids", "maybe", "many", "members", "sign")

    def __init__(self, tag: str, kids: list[Part], maybe: bool = False, many: bool = False, members: list[int] | None = None):
        self.tag, self.kids, self.maybe, self.many, self.members = tag, kids, maybe, many, members or []
        self.sign = tag or f"({' '.join(x.sign for x in kids)})"

    def __str__(self) -> str:
        inner = " ".join(map(str, self.kids))
        return f"{self.tag}{f'( {inner} )' if inner else ''}{'+' if self.many else ''}{'?' if self.maybe else ''}"


def joined(x: Part, y: Part) -> Part:
    """Two parts of the same sign as one."""
    return Part(x.tag, aligned(x.kids, y.kids), x.maybe or y.maybe, x.many or y.many, x.members + y.members)


def aligned(xs: list[Part], ys: list[Part]) -> list[Part]:
    """Two sequences as one: what only one of them has becomes optional."""
    found = []
    signs = [x.sign for x in xs], [y.sign for y in ys]
    if signs[0] == signs[1]:
        return folded([joined(x, y) for x, y in zip(xs, ys)])
    for kind, a, b, c, d in SequenceMatcher(None, *signs, autojunk=False).get_opcodes():
        if kind == "equal":
            found += [joined(x, y) for x, y in zip(xs[a:b], ys[c:d])]
        else:
            found += [Part(z.tag, z.kids, True, z.many, z.members) for z in xs[a:b] + ys[c:d]]
    return folded(found)


def folded(parts: Iterable[Part]) -> list[Part]:
    """The sequence with repeated neighbours as groups."""
    out: list[Part] = []
    for part in parts:
        out.append(part)
        if len(out) > 1 and not out[-2].tag and out[-2].kids[-1].sign == part.sign:
            group = out[-2]  # its last element once more
            last = joined(group.kids[-1], out.pop())
            last.many = True
            out[-1] = Part("", [*group.kids[:-1], last], group.maybe, True)
            continue
        width = 1
        while width <= WIDEST:
            last = [x.sign for x in out[-width:]]
            group = out[-width - 1] if len(out) > width else None
            if width > 1 and group is not None and not group.tag and [x.sign for x in group.kids] == last:
                out[-width - 1 :] = [Part("", [joined(x, y) for x, y in zip(group.kids, out[-width:])], group.maybe, True)]
                width = 1
            elif len(out) >= 2 * width and [x.sign for x in out[-2 * width : -width]] == last:
                both = [joined(x, y) for x, y in zip(out[-2 * width : -width], out[-width:])]
                if width == 1:
                    both[0].many = True
                out[-2 * width :] = both if width == 1 else [Part("", both, many=True)]
                width = 1
            else:
                width += 1
    return out


def _walk(parts: list[Part]) -> Iterator[Part]:
    for part in parts:
        yield part
        yield from _walk(part.kids)


def dumped(parts: list[Part]) -> str:
    def plain(part: Part) -> list:
        return [part.tag, part.maybe * 1 + part.many * 2, [plain(x) for x in part.kids]]

    return json.dumps([plain(x) for x in parts], separators=(",", ":"))


def loaded(text: str) -> list[Part]:
    """The parts, each numbered in the order of `_walk`."""
    def part(tag: str, marks: int, kids: list) -> Part:
        return Part(tag, [part(*x) for x in kids], bool(marks & 1), bool(marks & 2))

    parts = [part(*x) for x in json.loads(text)]
    for number, x in enumerate(_walk(parts)):
        x.members = [number]
    return parts


def _tag(tag: str, attributes: str) -> str:
    """The tag with the words of its classes, without numbers."""
    if not attributes:
        return tag
    words = {w.lower() for found in NAMES.findall(attributes) for w in WORD.findall("".join(found))}
    if HIDDEN.search(QUOTED.sub("", attributes)) or NO_DISPLAY.search(attributes):
        words.add("hidden")
    return ".".join([tag, *sorted(words)])


def read_page(source: str) -> tuple[list[Part], list[tuple[int, str, int]]]:
    """The page's own wrapper, whose parts list their elements, and its blocks:
    (element, text, characters in links). A block outside all elements has the
    element -1."""
    root = Part("", [], members=[-1])
    tags: list[str] = [""]  # of the open elements
    parts: list[Part | None] = [root]  # theirs; elements within a line of text have none
    holders = [root]  # those parts without the gaps
    blocks: list[tuple[int, str, int]] = []
    texts: list[str] = []
    elements = linked = at = 0
    in_link = False

    def end_block() -> None:
        nonlocal linked
        if texts and (text := " ".join("".join(texts).split())):
            blocks.append((holders[-1].members[0], text, min(linked, len(text))))
        texts.clear()
        linked = 0

    def close(k: int) -> None:
        if any(parts[k:]):
            end_block()
        for part in reversed(parts[k:]):
            if part:
                part.kids = folded(part.kids)
                holders.pop()
        del tags[k:], parts[k:]

    def last(tag: str) -> int:
        return len(tags) - 1 - tags[::-1].index(tag)

    for token in TOKEN.finditer(source):
        if token.start() > at:
            texts.append(html.unescape(source[at : token.start()]))
            linked += len(texts[-1]) if in_link else 0
        at = token.end()
        ends, tag = token[2], (token[3] or "").lower()
        if tag == "a":
            in_link = not ends
        if tag == "br":
            texts.append(" ")
        elif tag == "hr":
            end_block()
        if not tag or tag in EMPTY:
            continue
        if ends:
            if tag in tags:
                close(last(tag))
            continue
        if tag in BLOCKS:
            if "p" in tags:
                close(last("p"))
            same, stop = CLOSES.get(tag, ((), ()))
            for k in range(len(tags) - 1, 0, -1):
                if tags[k] in stop:
                    break
                if tags[k] in same:
                    close(k)
                    break
            end_block()
        name = _tag(tag, token[4])
        if len(holders) <= DEEPEST and (tag in BLOCKS or tag in ASIDE or _aside_names(name)):
            end_block()
            part = Part(name, [], members=[elements])
            elements += 1
            holders[-1].kids.append(part)
            holders.append(part)
        elif len(tags) > MOST_OPEN:
            continue
        else:
            part = None
        tags.append(tag)
        parts.append(part)
    texts.append(html.unescape(source[at:]))
    end_block()
    close(1)
    return folded(root.kids), blocks


def _aside_names(name: str) -> bool:
    return any(x in ASIDE_WORDS or x == "hidden" for x in name.split(".")[1:])


ARTICLE, MAIN, NAMED, OTHER, NONE = range(5)


def _holds(part: Part, *tags: str) -> bool:
    return any(x.tag.split(".")[0] in tags for x in _walk(part.kids))


def _is_aside(part: Part) -> bool:
    """Whether tag or classes say that a part is no article text. Names of a part
    that holds the whole article, or a form around the page, do not count."""
    tag, *names = part.tag.split(".")
    if tag == "form":
        return not _holds(part, "article", "main", "h1")
    if tag in ASIDE:
        return True
    if READERS_WORDS & set(names):
        return tag not in ("html", "body", "main")
    return _aside_names(part.tag) and tag not in ("html", "body", "main", "article") and not _holds(part, "article", "main")


def purposes(wrapper: list[Part], menus: set[int]) -> dict[int, int]:
    """What each part is for: `NONE` if it holds no article text, else how surely
    it does, surest first. `menus` are parts whose texts are mostly links."""
    found = {}

    def go(parts: list[Part], purpose: int, headings: int) -> None:
        """`headings` is what headings are for where other text is left out: an
        article's own header keeps them."""
        for part in parts:
            tag, *names = part.tag.split(".")
            own, inner = purpose, headings
            if purpose == NONE:
                own = headings if tag in HEADINGS else NONE
            elif _is_aside(part):
                own = NONE
                inner = purpose if purpose < OTHER and "header" in (tag, *names) else NONE
            elif tag == "article":
                own = ARTICLE
            elif tag == "main" or "main" in names:
                own = min(own, MAIN)
            elif ARTICLE_WORDS & set(names) and tag not in ("html", "body"):
                own = min(own, NAMED)
            found.update(dict.fromkeys(part.members, NONE if own == OTHER and menus & set(part.members) else own))
            go(part.kids, own, inner)

    go(wrapper, OTHER, NONE)
    return found


@lru_cache(maxsize=2000)
def _wrapper(text: str) -> list[Part]:
    return loaded(text)


def _both(wrapper: str, own: str) -> tuple[list[Part], int]:
    """A page's own wrapper aligned with its host's. The members of a part are
    the parts that it has in the host's, and those in the page's own from the
    returned number on."""
    theirs, mine = _wrapper(wrapper), loaded(own)
    count = sum(1 for _ in _walk(theirs))
    for x in _walk(mine):
        x.members = [x.members[0] + count]
    return aligned(theirs, mine), count


@lru_cache(maxsize=20_000)
def _places(wrapper: str, own: str) -> dict[int, int]:
    """For each part of a page's own wrapper, the part of its host's wrapper."""
    both, count = _both(wrapper, own)
    return {m - count: x.members[0] for x in _walk(both) for m in x.members if m >= count > x.members[0]}


@lru_cache(maxsize=20_000)
def _purposes(wrapper: str, own: str, menus: tuple[int, ...]) -> dict[int, int]:
    """What each part of a page's own wrapper is for."""
    both, count = _both(wrapper, own)
    return {m - count: purpose for m, purpose in purposes(both, set(menus)).items() if m >= count}


def _slots(page: str | None) -> tuple[str, list[tuple[int, str, int]]]:
    """The page's own wrapper, and its blocks as (part of it, text, characters in
    links). A text outside all elements has the part -1."""
    parts, blocks = read_page(page or "")
    part_of = {m: k for k, x in enumerate(_walk(parts)) for m in x.members}
    return dumped(parts), [(part_of.get(element, -1), text, linked) for element, text, linked in blocks]


# ------------------------------------------------------------------ on Spark


def host_of(url: str = "url"):
    """The host of an address, in lower case; "" if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _streams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        found = [dumped(read_page(x or "")[0]) for x in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.string())], ["host", "wrapper"])


def _one_wrapper(streams: pd.DataFrame) -> pd.DataFrame:
    first, *rest = (loaded(x) for x in sorted(streams["wrapper"]))
    for other in rest:
        first = aligned(first, other)
    return pd.DataFrame({"host": [streams["host"].iloc[0]], "wrapper": [dumped(first)]})


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) for the pages (host, html)."""
    streams = pages.select("host", "html").mapInArrow(_streams, "host string, wrapper string")
    streams = stored(streams.distinct(), "streams")
    while True:
        groups = streams.groupBy("host").agg(F.ceil(F.count("*") / TOGETHER).alias("groups"), F.count("*").alias("n"))
        groups = stored(groups, "hosts")
        if groups.where("n > 1").isEmpty():
            return streams
        dealt = streams.join(groups, "host").withColumn("group", F.pmod(F.xxhash64("wrapper"), "groups"))
        streams = stored(dealt.groupBy("host", "group").applyInPandas(_one_wrapper, "host string, wrapper string").distinct(), "streams")


FILLED = "host string, part int, text long, page long, chars long, linked long"


def _filled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        rows = []
        for host, page, source, wrapper in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html", "wrapper"))):
            own, slots = _slots(source)
            places = _places(wrapper, own)
            rows += [(host, places.get(part, -1), _key(text), page, len(text), linked) for part, text, linked in slots]
        types = [pa.string(), pa.int32(), *[pa.int64()] * 4]
        columns = zip(*rows) if rows else [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], [x.split()[0] for x in FILLED.split(", ")])


def _key(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _with(pages: DataFrame, table: DataFrame) -> DataFrame:
    return pages.join(small(table, FEW_HOSTS), "host")


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, wrapper, menus, repeated) for the pages (host, html): each host's
    wrapper, the parts that mostly hold links, and the keys of texts that are
    the template's own. Equal pages count once."""
    found = wrappers(pages)
    keyed = pages.select("host", "html", F.xxhash64("html").alias("page"))
    slots = _with(keyed, found).mapInArrow(_filled, FILLED)
    texts = slots.groupBy("host", "part", "text").agg(
        F.count_distinct("page").alias("pages"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked")
    )
    texts = stored(texts, "slot-texts")
    parts = texts.groupBy("host", "part").agg(F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    menus = parts.where(F.col("linked") * 2 > F.col("chars")).groupBy("host").agg(F.sort_array(F.collect_list("part")).alias("menus"))
    hosts = keyed.groupBy("host").agg(F.count_distinct("page").alias("all"))
    common = texts.where(F.col("pages") >= REPEATED).join(hosts, "host").where(F.col("pages") > F.col("all") * REPEATED_SHARE)
    common = common.groupBy("host").agg(F.sort_array(F.collect_set("text")).alias("repeated"))
    return stored(found.join(menus, "host", "left").join(common, "host", "left"), "templates")


def main_text(page: str | None, wrapper: str, menus: Iterable[int], repeated: Iterable[int]) -> str:
    """The article's blocks, one a line."""
    own, slots = _slots(page)
    known = _purposes(wrapper, own, tuple(menus))
    template, found = set(repeated), {}
    for part, text, _ in slots:
        purpose = known.get(part, OTHER)
        if purpose != NONE and not (purpose == OTHER and template and _key(text) in template):
            found.setdefault(purpose, []).append(text)
    return "\n".join(found[min(found)]) if found else ""


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        columns = (batch.column(c).to_pylist() for c in ("html", "wrapper", "menus", "repeated"))
        texts = [main_text(page, wrapper, menus or (), repeated or ()) for page, wrapper, menus, repeated in zip(*columns)]
        lengths = pa.array([len(x) for x in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page (page_id, url, html)."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host_of().alias("host"))
    return _with(rows, host_templates(rows)).mapInArrow(_texts, "page_id long, url string, text string, n_chars long")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return page_texts(read(spark, folder, "pages"))
