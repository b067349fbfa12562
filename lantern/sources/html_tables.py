"""Extract HTML tables from stored pages into rows of header-to-cell maps.

Parsing runs once per page inside Arrow batches (``mapInPandas``) with the
standard library's HTML parser; everything after the parse is Spark
expressions. Cells are laid out on a grid: ``colspan`` fills several columns
and ``rowspan`` repeats a cell into the following rows, so every body row
lines up with the header row.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RAW_SCHEMA = (
    "page_id bigint, table_idx int, row_idx int, headers array<string>, keys array<string>, vals array<string>"
)


# Spans are cut where browsers cut them, so that one cell can't fill a worker's memory.
MAX_COLSPAN = 1000


class _TableParser(HTMLParser):
    """Collects every <table> as a list of rows of (text, colspan, rowspan) cells."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[tuple[str, int, int]]]] = []
        self._stack: list[dict] = []  # open tables, innermost last

    @staticmethod
    def _span(attrs, name: str) -> int:
        for k, v in attrs:
            if k == name:
                try:
                    return max(1, int(str(v).strip()))
                except (TypeError, ValueError):
                    return 1
        return 1

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            rows: list = []
            self.tables.append(rows)
            self._stack.append({"rows": rows, "row": None, "cell": None})
        elif not self._stack:
            return
        elif tag == "tr":
            t = self._stack[-1]
            self._close_cell(t)
            t["row"] = []
            t["rows"].append(t["row"])
        elif tag in ("td", "th"):
            t = self._stack[-1]
            self._close_cell(t)
            if t["row"] is None:
                t["row"] = []
                t["rows"].append(t["row"])
            t["cell"] = {"text": [], "colspan": self._span(attrs, "colspan"), "rowspan": self._span(attrs, "rowspan")}

    def handle_endtag(self, tag):
        if not self._stack:
            return
        t = self._stack[-1]
        if tag == "table":
            self._close_cell(t)
            self._stack.pop()
        elif tag == "tr":
            self._close_cell(t)
            t["row"] = None
        elif tag in ("td", "th"):
            self._close_cell(t)

    def handle_data(self, data):
        if self._stack and self._stack[-1]["cell"] is not None:
            self._stack[-1]["cell"]["text"].append(data)

    def close(self):
        """Take in what is still open where the page ends."""
        super().close()
        for t in self._stack:
            self._close_cell(t)

    @staticmethod
    def _close_cell(t):
        cell = t["cell"]
        if cell is not None:
            text = "".join(cell["text"]).strip()
            t["row"].append((text if text else None, cell["colspan"], cell["rowspan"]))
            t["cell"] = None


def layout_grid(rows: list[list[tuple[str | None, int, int]]]) -> list[list[str | None]]:
    """Place cells on a grid honouring colspan and rowspan; a span ends with the table."""
    grid: list[list[str | None]] = []
    above: dict[int, tuple[str | None, int]] = {}  # column: text that reaches down, and the row where it ends
    for r, row in enumerate(rows):
        out = {c: text for c, (text, end) in above.items() if r < end}
        above = {c: cell for c, cell in above.items() if r + 1 < cell[1]}
        col = 0
        for text, colspan, rowspan in row:
            while col in out:
                col += 1
            for c in range(col, col + min(colspan, MAX_COLSPAN)):
                out[c] = text
                if rowspan > 1:
                    above[c] = (text, r + rowspan)
            col += min(colspan, MAX_COLSPAN)
        width = max(out) + 1 if out else 0
        grid.append([out.get(c) for c in range(width)])
    return grid


def unique_headers(names: list[str | None]) -> list[str]:
    """Names of all columns: 'Unnamed: i' for an empty header in column i, and '.1', '.2', ... behind repeated ones.

    Suffixes go from left to right and skip names that the table has itself.
    """
    names = [f"Unnamed: {i}" if n is None else n for i, n in enumerate(names)]
    seen: dict[str, int] = {}
    used = set(names)
    out: list[str] = []
    for n in names:
        if n in seen:
            k = seen[n]
            cand = f"{n}.{k}"
            while cand in used:
                k += 1
                cand = f"{n}.{k}"
            seen[n] = k + 1
            out.append(cand)
            used.add(cand)
        else:
            seen[n] = 1
            out.append(n)
    return out


def page_table_rows(page_id: int, html: str | None):
    """Yield (page_id, table_idx, row_idx, headers, keys, vals) for one page."""
    if not html:
        return
    parser = _TableParser()
    parser.feed(html)
    parser.close()
    for t_idx, rows in enumerate(parser.tables):
        grid = layout_grid(rows)
        headers = unique_headers(grid[0]) if grid else []
        for r_idx, cells in enumerate(grid[1:]):
            yield page_id, t_idx, r_idx, headers, headers[: len(cells)], cells[: len(headers)]


def _extract_batches(batches):
    for pdf in batches:
        out = [row for pid, html in zip(pdf["page_id"], pdf["html"]) for row in page_table_rows(int(pid), html)]
        yield pd.DataFrame(out, columns=["page_id", "table_idx", "row_idx", "headers", "keys", "vals"])


def extract_tables(pages: DataFrame, with_headers: bool = False) -> DataFrame:
    """``(page_id, table_idx, row_idx, cells map<string,string>)`` for every body row of every table.

    With ``with_headers`` a ``headers`` column lists the table's header names,
    so tables can be chosen by header even for rows shorter than the header.
    """
    # Ship this module's parsing code with the task, so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    raw = pages.select("page_id", "html").mapInPandas(_extract_batches, _RAW_SCHEMA)
    extra = ["headers"] if with_headers else []
    return raw.select("page_id", "table_idx", "row_idx", F.map_from_arrays("keys", "vals").alias("cells"), *extra)
