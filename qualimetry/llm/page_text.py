"""Main text of web pages, by wrappers inferred from the pages of each host."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.llm.url_rules import host_and_path
from qualimetry.plans.storage import new_run_dir

#: It takes so many different pages of a host to tell a text that varies from one that does not.
SAME_ON_PAGES = 2
#: The part of an element's varying text that one of its elements must hold to stand for it.
MOST = 0.9
#: About so many wrappers are merged by one task.
MERGED_AT_ONCE = 64
#: Wrappers of this many bytes in all are sent to every task; more are joined by host.
BROADCAST_BYTES = 8 << 20

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(svg|select|button)\b[^>]*(?<!/)>.*?(?:</\2\s*>|(?=</(?:div|section|article|main|body)\b)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*>",
    re.S | re.I,
)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
_LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt hr td th tr option legend caption summary figcaption pre".split())
_FURNITURE = frozenset("nav aside form footer dialog menu fieldset".split())
#: Names of notices, adverts and site parts. An article inside an element of such a name is still the article: page layouts are named after their parts.
_PARTS_NAMED = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscri\w+|signup|sidebar|side|"
    r"menu|nav\w*|breadcrumbs?|pag(?:er|ination)|footer|masthead|shar(?:e|ing)|social|toolbar|login|search|skip)(?:$|[_-])", re.I,
)
#: Names of what readers or other pages add; an article there is a comment or another page's.
_ADDED_NAMED = re.compile(r"(?:^|[_-])(?:comments?|disqus|repl(?:y|ies)|respond|related|recommend\w*|widget)(?:$|[_-])", re.I)
#: Names such as has-sidebar tell what stands beside or below the element, not what it is.
_BESIDE = re.compile(r"(?:has|with|no|without|hide|show)[_-]", re.I)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _named(attributes: str, pattern: re.Pattern) -> bool:
    """Whether a class, id or role says what the pattern looks for."""
    names = " ".join(a or b or c for a, b, c in _ATTRIBUTE.findall(attributes)).split() if attributes else []
    return any(pattern.search(n) and not _BESIDE.match(n) for n in names)


def page_tokens(page: str) -> list[tuple[str, str | None]]:
    """Opening and closing block tags (label, None) and blocks of text (label, text) of a page, in order.

    A text label says whether it stands in a marked article (``main``), in
    menus, notices, comments and the like (``off``) or elsewhere (``free``),
    and in what tag. ``side`` elements are off, but for an article in them.
    """
    out: list[tuple[str, str | None]] = []
    stack: list[tuple[str, str]] = []
    words: list[str] = []
    tag, last, dropped = "div", 0, False

    def flush() -> None:
        if words and (text := " ".join(html.unescape("".join(words)).split())):
            place = stack[-1][1] if stack else "free"
            out.append((f"#{'off' if dropped or place == 'side' else place}.{tag}", text))
        words.clear()

    for m in _TOKEN.finditer(page):
        if m.start() > last:
            words.append(page[last : m.start()])
        last = m.end()
        name, rest = (m["name"] or "").lower(), m["rest"]
        if name == "br":
            words.append(" ")
        if name not in _BLOCKS:
            continue
        flush()
        unwanted = not m["end"] and name not in ("html", "body", "main", "article") and (_named(rest, _PARTS_NAMED) or _named(rest, _ADDED_NAMED))
        if name in _LEAVES:
            tag, dropped = "div" if m["end"] else name, unwanted
        elif m["end"]:
            tag, dropped = "div", False
            if any(s[0] == name for s in stack):
                while stack.pop()[0] != name:
                    pass
                out.append((f"</{name}", None))
        else:
            place = stack[-1][1] if stack else "free"
            if place != "off":
                if name in _FURNITURE or name == "header" and place in ("free", "side") or name not in ("html", "body", "main") and _named(rest, _ADDED_NAMED):
                    place = "off"
                elif name in ("article", "main"):
                    place = "main"
                elif unwanted:
                    place = "off" if place == "main" else "side"
            stack.append((name, place))
            tag, dropped = "div", False
            out.append((f"<{name}", None))
    words.append(page[last:])
    flush()
    return out


def squeezed(labels: list[str]) -> tuple[list[str], list[int]]:
    """The labels with groups that repeat in a row written once, marked +, and the place of each label in the result."""
    out, place, i = [], [0] * len(labels), 0
    while i < len(labels):
        for size in range(1, 9):
            n = 1
            while labels[i + n * size : i + (n + 1) * size] == labels[i : i + size]:
                n += 1
            if n > 1 and len(labels) >= i + n * size:
                for k in range(n * size):
                    place[i + k] = len(out) + k % size
                out += [f"{x}+" for x in labels[i : i + size]]
                i += n * size
                break
        else:
            place[i] = len(out)
            out.append(labels[i])
            i += 1
    return out, place


#: A wrapper is a list of parts (label, optional?, contents of pages with it, smallest and largest hash of its text).
Wrapper = list[tuple[str, bool, list[int], int, int]]
#: What a wrapper knows of a text that differs between pages; of one that never does it knows the hash.
DIFFERS = 0


def contents(*hashes: list[int]) -> list[int]:
    """The smallest different ones, as many as it takes to tell furniture; so copies of a page count once."""
    return sorted(set().union(*hashes))[:SAME_ON_PAGES]


def aligned(a: Wrapper, b: Wrapper) -> Wrapper:
    """One wrapper that both fit: what only one of them has becomes optional, a group repeated in one is repeated, texts that differ become slots."""
    bare = lambda w: [p[0].rstrip("+") for p in w]
    out: Wrapper = []
    for kind, a0, a1, b0, b1 in SequenceMatcher(None, bare(a), bare(b), autojunk=False).get_opcodes():
        if kind == "equal":
            out += [(max(x[0], y[0]), x[1] or y[1], contents(x[2], y[2]), min(x[3], y[3]), max(x[4], y[4])) for x, y in zip(a[a0:a1], b[b0:b1])]
        else:
            out += [(x[0], True, *x[2:]) for x in [*a[a0:a1], *b[b0:b1]]]
    return out


def known_slots(wrapper: list[tuple[str, int | None]], labels: list[str]) -> dict[int, int]:
    """What the wrapper knows of the texts at places in a page's squeezed labels."""
    bare = [x.rstrip("+") for x in labels]
    blocks = SequenceMatcher(None, [label.rstrip("+") for label, _ in wrapper], bare, autojunk=False).get_matching_blocks()
    return {b + k: slot for a, b, n in blocks for k in range(n) if (slot := wrapper[a + k][1]) is not None}


@dataclass
class Element:
    """Tokens ``start`` to ``end`` of a page."""

    name: str
    start: int
    end: int
    inside: list[Element]


def elements(tokens: list[tuple[str, str | None]]) -> Element:
    """The page as a tree of elements; one that is never closed ends with the element around it."""
    stack = [Element("", 0, len(tokens), [])]
    for i, (label, text) in enumerate(tokens):
        if text is None and label[1] != "/":
            stack[-1].inside.append(Element(label[1:], i, len(tokens), []))
            stack.append(stack[-1].inside[-1])
        elif text is None:
            while stack[-1].name != label[2:]:
                stack.pop().end = i
            stack.pop().end = i + 1
    return stack[0]


def article_ranges(tokens: list[tuple[str, str | None]], varying: list[bool]) -> list[tuple[int, int]]:
    """Where the article stands: the element that holds the varying text, as a whole.

    Marked articles with varying text come first; of ``main``, an article in
    it that stands for it. On other pages the smallest element that stands for
    the page is the article, without elements at its edges in which nothing
    varies. One element stands for another around it if it holds most of its
    varying text and all main headings.
    """
    size = [0, *accumulate(len(text or "") * v for (_, text), v in zip(tokens, varying))]
    heads = [0, *accumulate(v and label.endswith(".h1") for (label, _), v in zip(tokens, varying))]
    held = lambda e: size[e.end] - size[e.start]
    stands_for = lambda x, e: held(x) >= MOST * held(e) > 0 and heads[x.end] - heads[x.start] == heads[e.end] - heads[e.start]

    def marked(e: Element) -> list[Element]:
        if not held(e):
            return []
        found = [] if e.name == "article" else [m for x in e.inside for m in marked(x)]
        if e.name == "main":
            found = [m for m in found if stands_for(m, e)]
        return found or ([e] if e.name in ("article", "main") else [])

    page = elements(tokens)
    if any(v and label.startswith("#main") for (label, _), v in zip(tokens, varying)):
        return [(e.start, e.end) for e in marked(page)]
    while smaller := [x for x in page.inside if stands_for(x, page)]:
        page = smaller[0]
    edges = [x for x in page.inside if size[x.end] == size[page.start] or size[x.start] == size[page.end]]
    return list(zip([page.start, *(x.end for x in edges)], [*(x.start for x in edges), page.end]))


def main_text(tokens: list[tuple[str, str | None]], slots: dict[int, int], place: list[int]) -> str:
    """The article's blocks without menus, notices and the like.

    A text varies unless the wrapper knows it to be the same on all pages.
    """
    wanted = [bool(text) and not label.startswith("#off") for label, text in tokens]
    varying = [w and slots.get(at) != _hash(text) for w, (_, text), at in zip(wanted, tokens, place)]
    ranges = article_ranges(tokens, varying if any(varying) else wanted)
    return "\n\n".join(tokens[i][1] for a, b in ranges for i in range(a, b) if wanted[i])


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) >> 1


def _wrappers(rows: pd.DataFrame) -> Wrapper:
    merged: Wrapper = []
    for parts in rows.sort_values(["n", "skeleton"], ascending=[False, True])["parts"]:
        one = [(p["label"], bool(p["optional"]), [int(c) for c in p["contents"]], int(p["low"]), int(p["high"])) for p in parts]
        merged = aligned(merged, one) if merged else one
    return merged


def first_shares(shapes: int) -> int:
    """Into how many shares a host's shapes are dealt, so that each merge, of shapes or of shares, is of a bounded number."""
    shares = MERGED_AT_ONCE
    while shares * MERGED_AT_ONCE < shapes:
        shares *= MERGED_AT_ONCE
    return shares


_PARTS = "array<struct<label:string,optional:boolean,contents:array<bigint>,low:bigint,high:bigint>>"
_NAMES = ("label", "optional", "contents", "low", "high")


def infer_wrappers(pages: DataFrame, markup: str = "html") -> DataFrame:
    """(``host``, ``parts``): for every host the expression that all its pages fit, without alternatives.

    ``pages`` has ``host`` and the markup. Pages of one shape are first merged
    where they are read, then per shape; the shapes of a host are aligned in
    shares, and these in fewer and fewer shares, as many times as the number of
    shapes asks for. So no task sees all pages or all shapes of a large host.
    """

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list] = {}
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = page_tokens(page.as_py() or "")
                labels, place = squeezed([t[0] for t in tokens])
                texts = [0] * len(labels)
                for (_, text), at in zip(tokens, place):
                    texts[at] = _hash(text) if text else 0
                # Pages that differ only in menus, notices and the like have the same content.
                content = [_hash("\n\n".join(text for label, text in tokens if text and not label.startswith("#off")))]
                old = seen.get(key := (host, " ".join(labels)))
                seen[key] = [old[0] + 1, contents(old[1], content), list(map(min, old[2], texts)), list(map(max, old[3], texts))] if old else [1, content, texts, texts]
            rows = [{"host": h, "skeleton": s, "n": n, "contents": c, "slots": [{"low": a, "high": b} for a, b in zip(low, high)]} for (h, s), (n, c, low, high) in seen.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("host", pa.string()), ("skeleton", pa.string()), ("n", pa.int64()), ("contents", pa.list_(pa.int64())), ("slots", pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())])))]))

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = [dict(zip(_NAMES, p)) for p in _wrappers(rows)]
        return pd.DataFrame({"host": [key[0]], "skeleton": [str(key[-1])], "n": [int(rows["n"].sum())], "parts": [wrapper]})

    rows = pages.select("host", markup).mapInArrow(shapes, "host string, skeleton string, n bigint, contents array<bigint>, slots array<struct<low:bigint,high:bigint>>")
    slots = rows.select("host", "skeleton", "n", "contents", F.posexplode("slots").alias("at", "slot"))
    some = lambda c: F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))), 1, SAME_ON_PAGES)
    merged = slots.groupBy("host", "skeleton", "at").agg(
        F.sum("n").alias("n"), some(F.when(F.col("at") == 0, F.col("contents"))).alias("contents"), F.min("slot.low").alias("low"), F.max("slot.high").alias("high")
    )
    label = F.get(F.split("skeleton", " "), F.col("at"))
    part = F.struct("at", label.alias("label"), "low", "high")
    shaped = merged.groupBy("host", "skeleton").agg(F.max("n").alias("n"), some("contents").alias("contents"), F.sort_array(F.collect_list(part)).alias("parts"))
    whole = lambda p: F.struct(p["label"].alias("label"), F.lit(False).alias("optional"), F.col("contents").alias("contents"), p["low"].alias("low"), p["high"].alias("high"))
    shaped = shaped.select("host", "skeleton", "n", F.transform("parts", whole).alias("parts"))
    schema = f"host string, skeleton string, n bigint, parts {_PARTS}"
    folder = new_run_dir(pages.sparkSession, "shapes")
    shaped.write.parquet(folder)
    merged = pages.sparkSession.read.schema(schema).parquet(folder)
    shares = first_shares(merged.groupBy("host").count().agg(F.max("count")).first()[0] or 0)
    share = F.pmod(F.xxhash64("skeleton"), F.lit(shares))
    while shares > 1:
        merged = merged.withColumn("share", share).groupBy("host", "share").applyInPandas(merge, schema)
        shares //= MERGED_AT_ONCE
        share = F.pmod(F.col("skeleton").cast("long"), F.lit(shares))
    return merged.groupBy("host").applyInPandas(merge, schema).select("host", "parts")


def extract_main_text(pages: DataFrame, url: str = "url", markup: str = "html") -> DataFrame:
    """``pages`` with ``main_text``, the blocks of the page's article joined by empty lines; empty if there is none.

    The article is the element that holds the text in which the pages of a
    host differ; it is kept whole but for menus, notices, comments and the
    like. Very long pages are aligned like others, which takes time in
    proportion to the square of their blocks if these are all of other kinds.
    Null or empty markup gives an empty text. Pages without a host count as
    pages of one host. White space within a block is one space and character
    references are decoded. A column of this name in the input is replaced.
    """
    pages = pages.drop("main_text").withColumn("__host", host_and_path(url)[0])
    names = [c for c in pages.columns if c != "__host"]
    spark = pages.sparkSession
    folder = new_run_dir(spark, "wrappers")
    infer_wrappers(pages.select(F.col("__host").alias("host"), F.col(markup).alias("html"))).write.parquet(folder)
    told = lambda p: p["label"].startswith("#") & ~p["label"].endswith("+") & (F.size(p["contents"]) >= SAME_ON_PAGES)
    slot = lambda p: F.when(told(p), F.when(p["low"] == p["high"], p["low"]).otherwise(DIFFERS))
    parts = F.transform("parts", lambda p: F.struct(p["label"].alias("label"), slot(p).alias("slot")))
    wrappers = spark.read.parquet(folder).select(F.col("host").alias("__of"), F.to_json(parts).alias("__parts"))
    size = wrappers.agg(F.sum(F.octet_length("__parts"))).first()[0] or 0
    joined = pages.join(F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers, F.col("__host") == F.col("__of"), "left").drop("__of", "__host")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import json

        read: dict[str, list[tuple[str, int | None]]] = {}
        known: dict[tuple[str, str], dict[int, int]] = {}
        for batch in batches:
            texts = []
            for page, parts in zip(batch[markup], batch["__parts"]):
                tokens, parts = page_tokens(page.as_py() or ""), parts.as_py() or "[]"
                labels, place = squeezed([t[0] for t in tokens])
                if (key := (parts, " ".join(labels))) not in known:
                    if len(known) > 10_000:
                        known.clear()
                        read.clear()
                    if parts not in read:
                        read[parts] = [(p["label"], p.get("slot")) for p in json.loads(parts)]
                    known[key] = known_slots(read[parts], labels)
                texts.append(main_text(tokens, known[key], place))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(texts, pa.string())], [*names, "main_text"])

    schema = pages.select(names).withColumn("main_text", F.lit("").cast("string")).schema
    return joined.mapInArrow(extract, schema)


def page_main_text(spark: SparkSession, source: str) -> DataFrame:
    """The article text of every crawled page and its length in characters."""
    pages = spark.read.parquet(f"{source}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
