"""Main text of web pages: their articles, or what is left once a host's repeated passages are gone."""

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from gantry.llm.repeats import repeated_passages
from gantry.session import new_run_dir

#: Fewest words of a passage that counts as boilerplate if other pages of the host have it.
BOILERPLATE_WORDS = 8
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea|template|noscript|svg|iframe)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"""
    r"""|<(/?)([a-z][a-z0-9]*)((?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^>"'])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S | re.I)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split())
ASIDE = frozenset("nav footer aside form button select dialog menu".split())
TRACKED = BLOCKS | ASIDE | {"optgroup"}
CELLS, TABLE_PARTS = frozenset(("td", "th")), frozenset(("tbody", "thead", "tfoot"))
#: Elements whose end tag may be omitted, with the start tags that then end them. A p ends at the next block.
ENDED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option", "optgroup"}, "optgroup": {"optgroup"}, "tr": {"tr", *TABLE_PARTS},
            **dict.fromkeys(CELLS, {*CELLS, "tr", *TABLE_PARTS}), **dict.fromkeys(TABLE_PARTS, TABLE_PARTS)}
INSIDE_P = frozenset(("button", "select", "option", "optgroup"))
ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>"']+)))?""")
#: Parts of a name that mark an element as no part of the text, and names that do so only as a whole.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertisements sponsor sponsored sponsors cookie cookies consent sidebar menu nav navbar navigation breadcrumb"
    " breadcrumbs footer masthead comment comments disqus newsletter popup modal contentinfo".split())
WHOLE_MARKS = frozenset("banner notice promo related share social subscribe".split())
#: Elements whose ids are made from the words of titles.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd article main".split())
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
EXTRACTED = StructType().add("text", "string").add("doubtful", ArrayType(BooleanType()))


def _marked(name: str, attributes: str) -> float:
    """1 if class, role or id say that an element is no part of the text, 0.5 if they may say so, else 0."""
    found = 0.0
    for key, *values in ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key not in ("class", "role") and (key != "id" or name in TITLED):
            continue
        for value in "".join(values).lower().split():
            parts = set(re.split(r"[-_]+", value))
            if value in MARKS or (parts & MARKS and (key != "id" or name == "div")) or (value in WHOLE_MARKS and key != "id"):
                return 1
            if parts & (MARKS | WHOLE_MARKS):
                found = 0.5
    return found


def _end_elements(opened: list[str], name: str, ends: bool) -> None:
    """Take off the open elements that a tag ends: at an end tag its own and all inside, at a start tag those with an omitted end tag."""
    in_table = name in CELLS or name in ("table", "tr") or name in TABLE_PARTS
    if not ends:
        if opened and opened[-1] == "p" and name not in INSIDE_P:
            opened.pop()
        if not in_table and name not in ENDED_BY:
            return
    for i in range(len(opened) - 1, -1, -1):
        inner = opened[i]
        if inner == name if ends else name in ENDED_BY.get(inner, ()):
            del opened[i:]
            if ends or not in_table:
                return
        elif inner == "table" or (name == "li" and inner in ("ul", "ol", "menu")):
            return
        elif not in_table and (inner in CELLS or inner in ("caption", "button") if ends else inner not in ("div", "address", "option")):
            return


def split_blocks(page: str) -> tuple[list[str], list[bool]]:
    """Text blocks of a page in order, and for each whether it may be boilerplate.

    Scripts, styles, comments in the markup, menus, forms, side notes, footers
    and elements named as adverts, notices or reader comments are left out, as
    is a header outside the article. Such an element ends where HTML ends it, also
    if its end tag is omitted. A cut-off tag at the end is no text.

    With an article or main element, only its blocks count. In doubt are those in
    an element with a name like ``share-of-votes``, and all blocks of a page
    without an article.
    """
    inside: list[tuple[str, bool]] = []
    around: list[tuple[str, bool]] = []
    parts: list[str] = []
    opened: list[str] = []
    # While an element is left out or in doubt, skipped or doubted is the number of elements around it.
    depth, found, skipped, doubted, at = 0, False, -1, -1, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            (inside if depth else around).append((text, doubted >= 0 or not depth))

    for mark in MARKUP.finditer(page):
        if skipped < 0 and mark.start() > at:
            parts.append(page[at : mark.start()])
        at = mark.end()
        name = (mark[3] or "").lower()
        if not name:
            continue
        ends = mark[2] == "/"
        if name in TRACKED and name != "hr":
            own = ends and skipped >= 0 and opened[skipped] == name
            _end_elements(opened, name, ends)
            over = len(opened) <= skipped
            own = own and len(opened) == skipped
            if len(opened) <= doubted:
                close()
                doubted = -1
            if not ends:
                opened.append(name)
            if over:
                skipped = -1
            if own:
                continue
        if skipped >= 0:
            continue
        if name in BLOCKS:
            close()
        elif name == "br":
            parts.append(" ")
        marked = _marked(name, mark[4]) if mark[4] and not ends and name in BLOCKS and name not in ("html", "body", "hr") else 0
        if name in ("article", "main") and not marked:
            depth, found = max(0, depth + (-1 if ends else 1)), True
        elif not ends and name != "hr" and (name in ASIDE or (name == "header" and not depth) or marked == 1 or (marked and name in ("article", "main"))):
            close()
            skipped = len(opened) - 1
        elif marked and doubted < 0:
            doubted = len(opened) - 1
    if skipped < 0:
        parts.append(page[at:])
    close()
    blocks = inside if found else around
    return [text for text, _ in blocks], [doubtful for _, doubtful in blocks]


@F.pandas_udf(EXTRACTED)
def _extract(pages: pd.Series) -> pd.DataFrame:
    found = [split_blocks(page or "") for page in pages]
    return pd.DataFrame({"text": ["\n".join(blocks) for blocks, _ in found], "doubtful": [d if any(d) else None for _, d in found]})


def cut_words(text: str, doubtful: list[bool], spans: list[tuple[int, int]]) -> str:
    """The text without the given spans, which count the words of its doubtful lines.

    Lines left without words go. A text that would go whole stays.
    """
    spans, kept, at = sorted(spans), [], 0
    for line, in_doubt in zip(text.split("\n"), doubtful, strict=True):
        if in_doubt:
            words = list(WORD.finditer(line))
            inner = [(max(a - at, 0), min(b - at, len(words))) for a, b in spans if a < at + len(words) and b > at]
            at += len(words)
            for a, b in reversed(inner):
                line = line[: words[a].start()] + (line[words[b].start() :] if b < len(words) else "")
            if inner and not WORD.search(line):
                continue
        kept.append(line.strip())
    return "\n".join(kept) or text


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, doubtful: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series([
        text if a is None else cut_words(text, d.tolist(), list(zip(a.tolist(), b.tolist(), strict=True)))
        for text, d, a, b in zip(texts, doubtful, starts, ends, strict=True)
    ], dtype=object)


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Elements settle most of a page: the article is text, menus, adverts and the
    like are not. What they leave in doubt is decided by the pages of the same
    host: passages that distinct pages repeat are found in the sorted suffixes of
    the doubtful blocks and removed, and unique runs stay. This covers all blocks of
    pages without an article, and parts of an article whose names only resemble those of
    boilerplate. Pages with equal text count as one, so copies of a page
    do not remove each other's text.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks. Null pages and pages without
    text give an empty text; every input row gives a row.
    """
    spark, run_dir = pages.sparkSession, new_run_dir(pages.sparkSession, "page-texts")
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z]+://([^/:?#]+)", 1), F.lit(""))
    pages.select("page_id", "url", _extract("html").alias("e")).select(
        "page_id", "url", "e.*", F.col("e.doubtful").isNull().alias("settled")).write.partitionBy("settled").parquet(run_dir)
    rows = spark.read.schema("page_id long, url string, text string, doubtful array<boolean>, settled boolean").parquet(run_dir)
    whole, open_ = rows.filter("settled"), rows.filter("not settled").withColumn("host", host).withColumn("doc_id", F.xxhash64("host", "text"))
    if not open_.isEmpty():
        lines = F.zip_with(F.split("text", "\n"), "doubtful", lambda line, in_doubt: F.when(in_doubt, line))
        streams = open_.dropDuplicates(["doc_id"]).select("doc_id", "host", F.array_join(lines, "\n").alias("text"))
        spans = repeated_passages(streams, BOILERPLATE_WORDS, F.col("host")).groupBy("doc_id").agg(
            F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
        open_ = open_.join(spans, "doc_id", "left").withColumn("text", _cut("text", "doubtful", "starts", "ends"))
    columns = ("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
    return whole.select(*columns).unionByName(open_.select(*columns))
