"""HTML pages as Spark rows: the first table of a page and its titled links.

Spark has no HTML reader and its ``xpath`` functions reject real-world markup, so
pages are tokenized in a Python function of one page with one
compiled regular expression (C speed over the bulk of the bytes). The
tokenizer behaves like a browser where it matters here: entities are decoded,
script, style, title and textarea bodies and comments are not markup, and
omitted ``</td>`` / ``</tr>`` tags are implied. Each page is parsed
by exactly one task, and everything after the tokenizer is ordinary Spark.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from statweave.operators.nested import explode_rows, per_document
from statweave.tables import spread

# Executors run this module's parsers; shipping it by value means they need
# only PySpark installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Leading and trailing white space removed from cell and link text: the ASCII
# white space of the HTML standard only, so U+00A0 and U+202F are kept.
ASCII_SPACE = " \t\n\r\f"


# One HTML token, matched the way an HTML tokenizer splits a page: comments,
# declarations and processing instructions (ignored), script, style, title and
# textarea elements whose bodies are not markup, start and end tags (attribute
# values may hold '>'), runs of text, and a '<' that does not open a tag (text).
# What is still open at the end of the page ends there, so no text is read twice.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea)\b(?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+(?:>|\Z).*?(?:</\1\s*>|\Z)
      | <![^>]*>?
      | <\?[^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*)(?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+(?:>|\Z)
      | [^<]+
      | <""",
    re.S | re.X | re.I,
)
_CELL_TAGS = ("td", "th")


def first_table(html: str | None) -> list[list[str]]:
    """Rows of the first ``<table>`` of a page, each a list of cell texts (a colspan cell counts once).

    Cell text is the decoded text of everything inside the cell, nested markup
    included, with ASCII white space trimmed. ``<tr>``, ``<td>`` and ``<th>``
    close an open cell or row as a browser does when end tags are omitted;
    tables nested inside a cell contribute text only.
    """
    if not html:
        return []
    rows: list[list[str]] = []
    row: list[str] | None = None
    cell: list[str] | None = None
    depth = 0
    for m in _TOKEN.finditer(html):
        name = m.group(3)
        if name is None:
            tok = m.group(0)
            if cell is not None and (tok[0] != "<" or tok == "<"):
                cell.append(unescape(tok))
            continue
        name = name.lower()
        closing = m.group(2) == "/"
        if name == "table":
            if not closing:
                depth += 1
            elif depth > 0:
                depth -= 1
                if depth == 0:
                    break
            continue
        if depth != 1:
            continue
        if name in _CELL_TAGS or name == "tr":
            if cell is not None:
                row.append("".join(cell).strip(ASCII_SPACE))
                cell = None
            if name == "tr":
                if row is not None:
                    rows.append(row)
                row = None if closing else []
            elif not closing:
                if row is None:
                    row = []
                cell = []
    if cell is not None:
        row.append("".join(cell).strip(ASCII_SPACE))
    if row is not None:
        rows.append(row)
    return rows


def titled_anchors(html: str | None, attr: str = "data-zoom-title") -> list[tuple[str | None, str | None]]:
    """(title, href) of every ``<a>`` element carrying ``attr``, in document order.

    Attribute values are entity-decoded; href is None when absent. Anchors
    written inside scripts, comments, titles or text areas are not elements.
    """
    if not html:
        return []
    out = []
    for m in _TOKEN.finditer(html):
        name = m.group(3)
        if name is None or m.group(2) == "/" or name.lower() != "a":
            continue
        a = _attrs(m.group(0))
        if attr in a:
            out.append((a[attr], a.get("href")))
    return out


def first_table_rows(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                     keep: tuple[str, ...] = (), dealt: bool = False) -> DataFrame:
    """One row per page: ``(page_id, *keep, rows)`` with the first table as an array of row arrays.

    Keeping a page's table in one row lets later steps (header lookup, skipping
    preamble rows, validity intervals) run as narrow array expressions with no
    shuffle; ``posexplode`` turns it into cells when needed. ``keep`` names
    columns passed through unchanged next to the parsed table. Pages
    are dealt over tasks first, unless the caller has ``dealt`` them already.
    """
    src = pages.select(pages[id_col].cast("bigint").alias("page_id"), *keep, pages[html_col].alias("html"))
    src = src if dealt else spread(src, "page_id")
    return src.select("page_id", *keep, per_document(first_table, ArrayType(ArrayType(StringType())))("html").alias("rows"))


def anchor_rows(pages: DataFrame, attr: str = "data-zoom-title", id_col: str = "page_id",
                html_col: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per anchor carrying ``attr``: ``(page_id, *keep, pos, title, href)``, pos 1-based."""
    src = spread(pages.select(pages[id_col].cast("bigint").alias("page_id"), *keep, pages[html_col].alias("html")),
                 "page_id")
    anchors = per_document(lambda html: titled_anchors(html, attr), "array<struct<title: string, href: string>>")
    found = explode_rows(src.select("page_id", *keep, anchors("html").alias("_anchors")), "_anchors", "_a", "page_id", *keep, pos="pos")
    return found.select("page_id", *keep, (F.col("pos") + 1).cast("int").alias("pos"), "_a.title", "_a.href")


def _span(value: str | None, limit: int) -> int:
    """A rowspan/colspan attribute as a count: 1 when absent or invalid, 0 kept for rowspan."""
    try:
        n = int((value or "1").strip())
    except ValueError:
        return 1
    return min(max(n, 0), limit)


_ATTR = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


def _attrs(tag: str) -> dict[str, str]:
    body = tag[1:-1]
    parts = body.split(None, 1)
    out: dict[str, str] = {}
    if len(parts) > 1:
        for m in _ATTR.finditer(parts[1]):
            name = m.group(1).lower()
            if name not in out:
                out[name] = unescape(next((g for g in m.group(2, 3, 4) if g is not None), ""))
    return out


def all_tables(html: str | None) -> list[dict]:
    """Every table of a page as a rectangular grid, nested tables listed separately.

    Each table is ``{"table": i, "parent": j or None, "grid": [[cell, ...], ...]}``
    where a cell is ``(text, is_header, origin_row, origin_col)``: a cell spanning
    several rows or columns fills every slot it covers (the origin says where it
    starts), short rows are padded with ``None``, and the text of a nested table
    belongs to that table only. ``rowspan="0"`` spans to the last row.
    """
    if not html:
        return []
    tables: list[dict] = []
    stack: list[dict] = []
    for m in _TOKEN.finditer(html):
        name = m.group(3)
        tok = m.group(0)
        top = stack[-1] if stack else None
        if name is None:
            if top is not None and top["cell"] is not None and (tok[0] != "<" or tok == "<"):
                top["cell"]["text"].append(unescape(tok))
            continue
        name = name.lower()
        closing = m.group(2) == "/"
        if name == "table":
            if not closing:
                t = {"table": len(tables), "parent": top["table"] if top else None, "rows": [],
                     "row": None, "cell": None, "head": False}
                tables.append(t)
                stack.append(t)
            elif top is not None:
                _close_row(top)
                stack.pop()
            continue
        if top is None:
            continue
        if name == "thead":
            top["head"] = not closing
        elif name == "tr":
            _close_row(top)
            if not closing:
                top["row"] = []
        elif name in _CELL_TAGS:
            _close_cell(top)
            if not closing:
                a = _attrs(tok)
                if top["row"] is None:
                    top["row"] = []
                top["cell"] = {"text": [], "header": name == "th" or top["head"],
                               # The HTML standard's own limits for spans.
                               "colspan": max(_span(a.get("colspan"), 1000), 1),
                               "rowspan": _span(a.get("rowspan"), 65534)}
    for t in stack:
        _close_row(t)
    return [{"table": t["table"], "parent": t["parent"], "grid": _grid(t["rows"])} for t in tables]


def _close_cell(t: dict) -> None:
    if t["cell"] is not None:
        c = t["cell"]
        c["text"] = "".join(c["text"]).strip(ASCII_SPACE)
        t["row"].append(c)
        t["cell"] = None


def _close_row(t: dict) -> None:
    _close_cell(t)
    if t["row"] is not None:
        t["rows"].append(t["row"])
        t["row"] = None


def _grid(rows: list[list[dict]]) -> list[list[tuple | None]]:
    """Place cells on the table grid following the HTML table model (row and column spans)."""
    n_rows = len(rows)
    slots: dict[tuple[int, int], tuple] = {}
    for r, cells in enumerate(rows):
        col = 0
        for c in cells:
            while (r, col) in slots:
                col += 1
            down = (n_rows - r) if c["rowspan"] == 0 else c["rowspan"]
            for dr in range(max(down, 1)):
                for dc in range(c["colspan"]):
                    if r + dr < n_rows:
                        slots.setdefault((r + dr, col + dc), (c["text"], c["header"], r, col))
            col += c["colspan"]
    width = 1 + max((c for _, c in slots), default=-1)
    return [[slots.get((r, c)) for c in range(width)] for r in range(n_rows)]


_GRID = pa.list_(pa.list_(pa.struct({"text": pa.string(), "is_header": pa.bool_(), "origin_row": pa.int32(), "origin_col": pa.int32()})))


def grid_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each table of pages (their html and any other columns) as a batch of its own.

    It is handed on before the next page is parsed, so a task never holds the grids of several pages.
    """
    for batch in batches:
        keep = [c for c in batch.schema.names if c != "html"]
        for i in range(batch.num_rows):
            page = [batch[c].slice(i, 1) for c in keep]
            for t in all_tables(batch["html"][i].as_py()):
                found = [pa.array([t["table"]], pa.int32()), pa.array([t["parent"]], pa.int32()), pa.array([t["grid"]], _GRID)]
                yield pa.RecordBatch.from_arrays([*page, *found], names=[*keep, "table_idx", "parent_table", "grid"])


def table_grids(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                keep: tuple[str, ...] = (), dealt: bool = False) -> DataFrame:
    """One row per table of every page: ``(page_id, *keep, table_idx, parent_table, grid)``.

    ``grid`` is the rectangular table (spans expanded, see ``all_tables``);
    ``table_idx`` counts tables in document order and ``parent_table`` names
    the table a nested one sits in. ``dealt`` is as in ``first_table_rows``.
    """

    src = pages.select(pages[id_col].cast("bigint").alias("page_id"), *keep, pages[html_col].alias("html"))
    src = src if dealt else spread(src, "page_id")
    kept = StructType([src.schema[c] for c in ("page_id", *keep)])
    found = StructType.fromDDL("table_idx int, parent_table int, grid array<array<struct<text: string, is_header: boolean, origin_row: int, origin_col: int>>>")
    return src.select("page_id", *keep, "html").mapInArrow(grid_batches, StructType(kept.fields + found.fields))
