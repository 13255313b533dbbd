"""Main text of web pages, by deducing the template that the pages of a host share.

A page is read as a sequence of tokens: its tags, each told apart by the path of
tags around it, and its blocks of text, each with its path. Tokens that occur
equally often on every page of a host (that share their occurrence vector) form an
equivalence class. Classes of several tokens that most pages of the host have make
up its template. Text that the template fixes is left out, and so are parts that
are marked as something other than the article. All else that fills the template's
slots is the article, in the order of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from statweave.llm.storage import read_table, saved

#: Share of a host's pages that have a template token.
SUPPORT = 0.6
#: Text that fewer pages share can be the same by chance.
LEAST_PAGES = 5

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold article text, and whose text isn't markup: without an end tag they go on to the page's end.
RAW = "script|style|textarea|title|iframe"
#: Elements that never hold article text. Without an end tag, only the tag itself is skipped.
SKIPPED = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in ("noscript", "template", "svg", "select", "datalist", "object")}
#: Shorter blocks, like those of menus, aren't running text.
RUNNING = 40
OUTSIDE = frozenset("nav footer aside form header menu dialog button head".split())
#: Words in a class, id or role that mark a part as something other than the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments comentarios consent cookie cookies footer "
    "form header menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies reply "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget contentinfo complementary search".split())
#: A paragraph, list item or cell that begins ends an open one of the same kind.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*(?:>|\Z).*?(?:</\1\s*>|\Z)|"
    r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?until)|display\s*:\s*none""", re.IGNORECASE)


def page_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, tuple[int, ...]]]:
    """The text blocks of a page in order: the path of block elements around each, its text, and the marked parts that it is in.

    A path's steps are tag names with the words of their class, id and role.
    Parts are marked if these say that they are something other than the article
    (a menu, an advert, a comment). They are told apart by where they begin.
    """
    stack: list[tuple[str, str, int]] = []  # tag, step of the path, where it begins if it is marked, else 0
    text: list[str] = []

    def block() -> list:
        whole = " ".join(html.unescape("".join(text)).split())
        text.clear()
        return [(tuple(step for tag, step, _ in stack if tag in BLOCKS), whole, tuple(s[2] for s in stack if s[2]))] if whole else []

    at, unclosed = 0, set()
    while found := _MARKUP.search(page, at):
        text.append(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in SKIPPED:
            if not found[2] and tag not in unclosed and not found[4].endswith("/"):
                if end := SKIPPED[tag].search(page, at):
                    at = end.end()
                else:
                    unclosed.add(tag)
            continue
        if tag == "br":
            text.append(" ")
        if tag in BLOCKS:
            yield from block()
        if found[2]:
            if any(s[0] == tag for s in stack):
                while stack.pop()[0] != tag:
                    pass
        else:
            if tag in BLOCKS and stack:
                ends = _CLOSES.get(tag, set()) | {"p"}
                # An open paragraph ends where a block begins, with the inline elements in it.
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth][0] in ends:
                        del stack[depth:]
                        break
                    if stack[depth][0] in BLOCKS:
                        break
            if tag not in VOID:
                words = re.findall(r"[a-z]+", " ".join(_MARKS.findall(found[4])).lower())
                signs = ASIDE_WORDS.intersection(words) | OUTSIDE.intersection([tag])
                if "header" in signs and any(s[0] in ("article", "main") for s in stack):
                    signs -= {"header"}  # the article's own, with its headline
                marked = (signs or _HIDDEN.search(found[4])) and tag not in ("html", "body", "main", "article")
                stack.append((tag, ".".join([tag, *words]), at if marked else 0))
    text.append(page[at:])
    yield from block()


def _host(url: str | None) -> str:
    found = re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", url or "")
    return found[1].lower() if found else ""


def _text_token(path: tuple[str, ...], text: str) -> int:
    return xxh64_intdigest("/".join(path) + "\n" + text) >> 1


def _longest(texts: list[str]) -> list[str]:
    """The longest texts, as many as make up half of all."""
    texts = sorted(texts, key=lambda t: (-len(t), t))
    sums = np.cumsum([0, *map(len, texts)])
    return texts[: int(np.searchsorted(sums, sums[-1] / 2))]


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By host and token: the pages that have it, their part of its occurrence vector, and the range of those pages' articles.

    A page's longest blocks stand for its article, so that text of copied pages isn't taken for a template. Token 0 is on every page.
    """
    for batch in batches:
        found: dict[tuple[str, int, bool], list[int]] = {}
        for url, page in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist(), strict=True):
            host, page = _host(url), page or ""
            times, last, texts = Counter([(0, False)]), (), []
            for path, text, _ in page_blocks(page):
                same = len(commonprefix([path, last]))
                for depth in range(same + 1, len(path) + 1):
                    times[xxh64_intdigest("/".join(path[:depth])) >> 1, False] += 1
                times[_text_token(path, text), True] += 1
                texts.append(text)
                last = path
            number = xxh64_intdigest(page)
            article = xxh64_intdigest("\n".join(_longest(texts))) >> 1
            for (token, is_text), n in times.items():
                cell = found.setdefault((host, token, is_text), [0, 0, article, article])
                cell[0] += 1
                cell[1] ^= xxh64_intdigest(f"{number} {n}")
                cell[2:] = min(cell[2], article), max(cell[3], article)
        if found:
            hosts, tokens, is_text = zip(*found, strict=True)
            pages, vector, low, high = zip(*found.values(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts), pa.array(tokens, pa.int64()), pa.array(is_text), pa.array(pages, pa.int64()),
                 pa.array(np.array(vector, dtype=np.uint64).view(np.int64)), pa.array(low, pa.int64()), pa.array(high, pa.int64())],
                ["host", "token", "is_text", "pages", "vector", "low", "high"])


def template_texts(pages: DataFrame) -> DataFrame:
    """The text tokens that each host's template fixes: (host, fixed)."""
    schema = "host string, token long, is_text boolean, pages long, vector long, low long, high long"
    tokens = saved(pages.select("url", "html").mapInArrow(_tokens, schema).groupBy("host", "token", "is_text").agg(
        F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector"), F.min("low").alias("low"), F.max("high").alias("high")), "page-tokens")
    hosts = tokens.where("token = 0 and not is_text").select("host", F.col("pages").alias("all_pages"))
    common = tokens.where(F.col("pages") >= LEAST_PAGES).join(hosts, "host").where(F.col("pages") >= SUPPORT * F.col("all_pages"))
    classes = common.groupBy("host", "pages", "vector").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    fixed = common.where("is_text and low < high").join(classes, ["host", "pages", "vector"])
    return fixed.groupBy("host").agg(F.collect_list("token").alias("fixed"))


def main_text(page: str | None, fixed: list[int] | None) -> str:
    """The article's blocks, joined by empty lines. A page that has only template text is read as a whole.

    Marked parts are left out, however long they are. A mark is ignored if the part
    holds the page's headline and running text: its name tells of something else in it.
    If all running text is in marked parts, the one with most of it is taken for the article.
    """
    blocks = list(page_blocks(page or ""))
    known = frozenset(fixed or ())
    blocks = [b for b in blocks if _text_token(b[0], b[1]) not in known] or blocks
    tag = lambda path: path[-1].partition(".")[0] if path else ""
    running = [(len(text), marks) for path, text, marks in blocks if len(text) >= RUNNING and not re.fullmatch("h[1-6]", tag(path))]
    ignored = {m for path, _, marks in blocks if tag(path) == "h1" for m in marks} & {m for _, marks in running for m in marks}
    while running and not any(ignored.issuperset(marks) for _, marks in running):
        inside = Counter()
        for length, marks in running:
            inside[next(m for m in marks if m not in ignored)] += length
        ignored.add(max(inside, key=inside.get))
    return "\n\n".join(text for _, text, marks in blocks if ignored.issuperset(marks))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any other columns) with the article of each in ``text`` and its length in ``n_chars``.

    Both replace columns of that name. Pages without an address count as pages of
    one host. An empty or null page has an empty text.
    """
    spark_schema = pages.drop("text", "n_chars").schema
    rows = pages.drop("text", "n_chars").withColumn("_host", F.coalesce(F.lower(
        F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit("")))
    templates = saved(template_texts(pages), "template-texts").withColumnsRenamed({"host": "_host", "fixed": "_fixed"})
    keep = [f.name for f in spark_schema if f.name != "html"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(*x) for x in zip(batch.column("html").to_pylist(), batch.column("_fixed").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*keep, "text", "n_chars"])

    schema = StructType([f for f in spark_schema if f.name != "html"]).add("text", "string").add("n_chars", "long")
    return rows.join(templates, "_host", "left").mapInArrow(extract, schema)


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of each row of the ``pages`` table: page_id, url, text, n_chars."""
    return extract_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
