"""Main text of web pages, by wrappers inferred for each host.

A page is a stream of block tags and texts.  Pages of one host come from the
same templates, so their streams are aligned one after the other into a
wrapper, a regular expression without alternatives: where streams differ, an
element becomes optional; where it stands several times in a row, repeated; and
every text becomes a slot.  What the slots hold over all pages of the host tells
its template from its articles: text that stands in a slot on nearly every page
is template, and the part with most of the text that changes isn't a sidebar,
whatever its class says.  Each page is read along the wrapper.
"""

from __future__ import annotations

import functools
import hashlib
import html
import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Set

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekit.llm.common import stored

TEXT = "#"
#: Shapes that are merged in one group, about.
GROUP = 64
#: Elements nested deeper aren't part of wrappers; pages are read at any depth.
WRAPPER_DEPTH = 120

#: Elements that never stand between blocks of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr "
                   "math semantics mrow mi mn mo ms mtext mspace mstyle mpadded merror mfrac msqrt mroot msub msup msubsup munder mover "
                   "munderover".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup or isn't shown as text.
HIDDEN = frozenset("script style template noscript textarea iframe object svg annotation annotation-xml title select canvas audio "
                   "video".split())
#: Hidden elements that ``/>`` closes.
SELF_CLOSING = frozenset(["svg", "annotation", "annotation-xml"])
#: Elements that aren't part of an article, and words of class, id or role that hint at it.
ASIDE = frozenset("nav footer aside menu dialog button head header".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                        "disclaimer discussion disqus footer header masthead menu nav navbar navigation newsletter notice notices popup "
                        "promo related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Hints that also name parts of articles.
AMBIGUOUS_WORDS = frozenset("disclaimer discussion header respond".split())
#: Words that say nothing about what a part holds; a name of hints and these alone is unmistakable.
NEUTRAL_WORDS = frozenset("area articles bar block box button buttons container form inner item items link links list outer posts "
                          "section signup site slot top bottom unit wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold running text.
PROSE = frozenset("article main h1 p".split())
#: Elements that a start tag of the same kind, or of one named after them, closes.
CLOSED_BY = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
                            "pre section table ul".split()),
             "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr", "tbody"]),
             "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@functools.lru_cache(10_000)
def _label(name: str, attributes: str) -> tuple[str, bool]:
    """The element's name with the words that name its part of the page, and whether these can't name part of an article."""
    names = " ".join(found.strip("\"'") for found in _NAMED.findall(attributes)).lower().split() if "=" in attributes else []
    words = [re.findall(r"[a-z]+", part) for part in names]
    sure = any((ASIDE_WORDS - AMBIGUOUS_WORDS).intersection(part) and (ASIDE_WORDS | NEUTRAL_WORDS).issuperset(part) for part in words)
    return " ".join([name, *sorted({word for part in words for word in part})]), sure


def parse(page: str) -> list:
    """The page as nested ``[label, children, is_aside]``; children are elements or texts, one for each block."""
    root: list = ["html", [], False]
    open_, names, texts, at = [root], ["html"], [], 0
    held = Counter(names)

    def flush() -> None:
        text = " ".join("".join(texts).split())
        texts.clear()
        if text:
            open_[-1][1].append(text)

    def close() -> str:
        open_.pop()
        held[names[-1]] -= 1
        return names.pop()

    while match := _TAG.search(page, at):
        texts.append(html.unescape(page[at:match.start()]))
        at = match.end()
        if not match[2]:
            continue
        closing, name = bool(match[1]), match[2].lower()
        if name in HIDDEN and not closing:
            if name in SELF_CLOSING and match[3].endswith("/"):
                continue
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in INLINE or name == "html" or name == "body":
            pass
        elif name == "br":
            texts.append(" ")
        elif closing:
            flush()
            while held[name] and close() != name:
                pass
        else:
            flush()
            while name in CLOSED_BY.get(names[-1], ()):
                close()
            if name not in VOID:
                label, is_aside = _label(name, match[3])
                node: list = [label, [], is_aside]
                open_[-1][1].append(node)
                open_.append(node)
                names.append(name)
                held[name] += 1
    texts.append(html.unescape(page[at:]))
    flush()
    return root


# A wrapper is [label, parts, optional, repeated]; parts are wrappers, and a text slot has the label TEXT.


def _fold(parts: list) -> list:
    """Joins neighbours of one kind into a repeated part."""
    out: list = []
    for part in parts:
        if out and out[-1][0] == part[0]:
            last = out.pop()
            part = [part[0], align(last[1], part[1]), last[2] and part[2], True]
        out.append(part)
    return out


def wrapper_of(node: list | str, depth: int = 1) -> list:
    """The wrapper of one page: its elements with repetitions folded."""
    if isinstance(node, str):
        return [TEXT, [], False, False]
    return [node[0], _fold([wrapper_of(child, depth + 1) for child in node[1]] if depth < WRAPPER_DEPTH else []), False, False]


def _matches(one: list[str], other: list[str]) -> Iterator[tuple[int, int]]:
    """Places of a longest common subsequence.

    How much the rest of ``one`` has in common with each rest of ``other`` is kept
    as the bits of a number: a zero wherever one more label of ``other`` adds one.  A
    number takes a few operations however long ``other`` is.  Only some are
    kept and those between them worked out again, so long sequences take little memory.
    """
    places: dict[str, int] = {}
    for j, label in enumerate(reversed(other)):
        places[label] = places.get(label, 0) | 1 << j
    everything = (1 << len(other)) - 1

    def before(rest: int, label: str) -> int:
        common = rest & places.get(label, 0)
        return (rest + common | rest - common) & everything

    step = math.isqrt(len(one)) + 1
    kept, rest = {len(one): everything}, everything
    for i in reversed(range(len(one))):
        rest = before(rest, one[i])
        if i % step == 0:
            kept[i] = rest
    i = j = 0
    rests: dict[int, int] = {}
    while i < len(one) and j < len(other):
        if i not in rests or i + 1 not in rests:
            end = min(i - i % step + step, len(one))
            rests = {end: kept[end]}
            for k in reversed(range(i, end)):
                rests[k] = before(rests[k + 1], one[k])
        if one[i] == other[j]:
            yield i, j
            i, j = i + 1, j + 1
            continue
        # Without this label of ``one`` as much is in common as without that of ``other``, or more.
        left = len(other) - j
        ahead, behind = (rests[k] & (1 << size) - 1 for k, size in ((i + 1, left), (i, left - 1)))
        if left - ahead.bit_count() >= left - 1 - behind.bit_count():
            i += 1
        else:
            j += 1


def align(one: list, other: list) -> list:
    """Parts that match both sequences: common ones are aligned in turn, the others become optional."""
    if one == other:
        return one
    out, i, j = [], 0, 0
    for a, b in [*_matches([part[0] for part in one], [part[0] for part in other]), (len(one), len(other))]:
        out += [[part[0], part[1], True, part[3]] for part in (*one[i:a], *other[j:b])]
        if a < len(one):
            out.append([one[a][0], align(one[a][1], other[b][1]), one[a][2] or other[b][2], one[a][3] or other[b][3]])
        i, j = a + 1, b + 1
    return _fold(out)


def merge(wrappers: Iterable[str]) -> str:
    """One wrapper, as JSON, that matches what any of the given ones matches."""
    merged = None
    for text in wrappers:
        wrapper = json.loads(text)
        merged = wrapper if merged is None else [merged[0], align(merged[1], wrapper[1]), False, False]
    return json.dumps(merged, ensure_ascii=False)


def numbered(wrapper: list, weights: Mapping[int, int]) -> list:
    """The wrapper with two more fields per part: its number, and whether it holds most of the text that changes."""
    parts: list[tuple[list, int, bool]] = []

    def visit(part: list) -> tuple[int, bool]:
        part.append(len(parts))
        parts.append((part, 0, False))
        inner = [visit(p) for p in part[1]]
        weight = weights.get(part[4], 0) + sum(w for w, _ in inner)
        has_prose = part[0].split(" ", 1)[0] in PROSE or any(p for _, p in inner)
        parts[part[4]] = part, weight, has_prose
        return weight, has_prose

    total, _ = visit(wrapper)
    for part, weight, has_prose in parts:
        part.append(has_prose and 2 * weight > total)
    return wrapper


def _is_hinted(name: str, words: list[str], is_aside: bool, in_article: bool) -> bool:
    """Whether an element's name or words say that it isn't part of an article; inside one only unmistakable names count."""
    hints = ASIDE_WORDS.intersection(words)
    if name in HEADINGS:
        hints -= {"header"}
    return name == "form" or (is_aside if in_article else bool(hints)) and name != "article"


def placed_texts(page: list, wrapper: list) -> Iterator[tuple[int | None, int, str]]:
    """(slot, rank, text) in page order, from a numbered wrapper.

    Rank 0 is text of articles, 1 other text, 2 text of articles in elements
    hinted to be something else, 3 other text in such elements, and 4 text in
    such elements inside an article.  An element
    that the wrapper doesn't know is read by itself, and its text belongs to the
    slot around it.  An article's title has no slot: pages may share it.
    """
    walk = [[iter(page[1]), wrapper[1], 0, wrapper[4], 1]]
    while walk:
        children, parts, place, slot, rank = walk[-1]
        child = next(children, None)
        if child is None:
            walk.pop()
            continue
        label = TEXT if isinstance(child, str) else child[0]
        known = next((i for i in range(place, len(parts)) if parts[i][0] == label), None)
        if known is None:
            inner, is_main = [], False
        else:
            walk[-1][2] = known
            _, inner, _, _, slot, is_main = parts[known]
        if label == TEXT:
            yield slot, rank, child
            continue
        name, *words = label.split(" ")
        in_article = rank in (0, 2)
        if name in ASIDE and not (in_article and name == "header"):
            continue
        if not is_main and _is_hinted(name, words, child[2], in_article):
            # What is hinted at inside an article can't be an article of its own.
            rank = 4 if in_article else max(rank, 3)
        if rank in (1, 3) and (name in ("article", "main") or "main" in words):
            rank -= 1
        if name == "h1" and in_article:
            inner, slot = [], None
        walk.append([iter(child[1]), inner, 0, slot, rank])


def _text_key(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def main_blocks(page: list, wrapper: list, template: Set[tuple[int, int]] = frozenset()) -> list[str]:
    """Texts of the page that belong to its main part, in page order.

    If the page has articles, all their text counts and no other, unless the host
    repeats it while the text around it changes.  Without articles, all text counts
    that isn't hinted to be something else, and failing that articles in elements
    that are.  ``template`` has the slots and keys of texts that the host repeats.
    Outside articles they are left out, unless they make up three quarters of the
    text: then the host has copies of one text.
    """
    texts = [(rank, text, bool(template) and (slot, _text_key(text)) in template) for slot, rank, text in placed_texts(page, wrapper)]
    changes = {rank for rank, _, same in texts if not same}
    articles = [text for rank, text, _ in texts if rank == 0]
    if articles and (0 in changes or 1 not in changes):
        return articles
    ranks = {0, 1} if any(rank in (0, 1) for rank, _, _ in texts) else {2}
    main = [(text, same) for rank, text, same in texts if rank in ranks]
    repeated = sum(len(text) for text, same in main if same)
    keeps_all = 4 * repeated >= 3 * sum(len(text) for text, _ in main)
    return [text for text, same in main if keeps_all or not same]


def lone_wrapper(page: list) -> list:
    """The numbered wrapper of a page that has no others beside it."""
    weights: Counter[int] = Counter()
    for slot, _, text in set(placed_texts(page, numbered(wrapper_of(page), {}))):
        if slot is not None:
            weights[slot] += len(text)
    return numbered(wrapper_of(page), weights)


def host_of(url: Column) -> Column:
    """The host of an address, lower-cased; empty where there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#]+)", 1), F.lit(""))


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, shape): one wrapper for each named host, aligned over all shapes that its pages have.

    Equal shapes count once.  They are merged in small groups, and what these
    give is merged in a tree, so no group grows with the host.
    """
    def join(group: pd.DataFrame) -> pd.DataFrame:
        return group.iloc[:1][["host", "place"]].assign(shape=merge(sorted(group["shape"])))

    def shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = [json.dumps(wrapper_of(parse(page.as_py() or "")), ensure_ascii=False) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shapes, pa.string())], ["host", "shape"])

    hosted = pages.select(host_of(F.col(url_col)).alias("host"), html_col).where("host != ''")
    shapes = stored(hosted.mapInArrow(shape, "host string, shape string").distinct(), "page-shapes")
    groups = -(-(shapes.groupBy("host").count().agg(F.max("count")).first()[0] or 1) // GROUP)
    placed = shapes.withColumn("place", F.pmod(F.xxhash64("shape"), F.lit(groups)))
    while True:
        placed = placed.groupBy("host", "place").applyInPandas(join, "host string, place long, shape string")
        if groups == 1:
            return placed.select("host", "shape")
        groups = -(-groups // GROUP)
        placed = placed.withColumn("place", F.floor(F.col("place") / GROUP))


def slot_contents(pages: DataFrame, wrappers: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, slots): per slot its number, the characters of its changing texts, and keys of the template's texts.

    Template is what stands in the slot on at least three pages and on nine of
    ten that fill the slot.  Other texts count once, however many pages have them.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        for batch in batches:
            rows: list[tuple] = []
            for host, page, shape in zip(*(column.to_pylist() for column in batch.columns)):
                if host not in known:
                    known[host] = numbered(json.loads(shape), {})
                texts = {(slot, _text_key(text), len(text)) for slot, _, text in placed_texts(parse(page or ""), known[host])
                         if slot is not None}
                rows += [(host, *text) for text in texts]
                rows += [(host, slot, None, 0) for slot in {slot for slot, _, _ in texts}]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                                             ["host", "slot", "text", "chars"])

    placed = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html")).join(wrappers, "host")
    found = placed.select("host", "html", "shape").mapInArrow(read, "host string, slot int, text long, chars long")
    counted = stored(found.groupBy("host", "slot", "text").agg(F.count("*").alias("pages"), F.max("chars").alias("chars")), "page-slots")
    totals = counted.groupBy("host", "slot").agg(F.max(F.when(F.col("text").isNull(), F.col("pages"))).alias("slot_pages"),
                                                 F.sum("chars").alias("all_chars"))
    repeated = counted.where("text IS NOT NULL AND pages >= 3").join(totals, ["host", "slot"]).where("10 * pages >= 9 * slot_pages")
    template = repeated.groupBy("host", "slot").agg(F.sum("chars").alias("same_chars"), F.collect_list("text").alias("template"))
    slots = totals.join(template, ["host", "slot"], "left").select(
        "host", "slot", (F.col("all_chars") - F.coalesce("same_chars", F.lit(0))).alias("weight"),
        F.coalesce("template", F.array().cast("array<bigint>")).alias("template"))
    return slots.groupBy("host").agg(F.to_json(F.collect_list(F.struct("slot", "weight", "template"))).alias("slots"))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) per page: the article's blocks, joined by an empty line.

    Character references are decoded and white space in a block becomes one
    blank.  Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments are left out.  Each page is read by what it has itself, so
    one without an article element gives its other text, and one without html an
    empty text.  Pages without a host are read alone.  Repeated rows and null ids
    each get a row, other columns are ignored, and an empty table gives no rows.
    """
    wrappers = stored(infer_wrappers(pages, url_col, html_col), "page-wrappers")
    hosts = stored(wrappers.join(slot_contents(pages, wrappers, url_col, html_col), "host", "left"), "page-hosts")
    placed = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                          host_of(F.col(url_col)).alias("host")).join(hosts, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[list, Set[tuple[int, int]]]] = {}
        for batch in batches:
            texts = []
            for page, host, shape, slots in zip(*batch.columns[2:]):
                tree, host = parse(page.as_py() or ""), host.as_py()
                if host and host not in known:
                    held = json.loads(slots.as_py() or "[]")
                    known[host] = (numbered(json.loads(shape.as_py()), {s["slot"]: s["weight"] for s in held}),
                                   {(s["slot"], key) for s in held for key in s["template"]})
                texts.append("\n\n".join(main_blocks(tree, *(known[host] if host else (lone_wrapper(tree),)))))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], [id_col, "url", "text"])

    schema = T.StructType([T.StructField(id_col, pages.schema[id_col].dataType), T.StructField("url", T.StringType()),
                           T.StructField("text", T.StringType())])
    return placed.select("id", "url", "html", "host", "shape", "slots").mapInArrow(extract, schema)
