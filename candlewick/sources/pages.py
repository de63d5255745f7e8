"""Extraction of listing rows from stored HTML pages.

Spark has no HTML parser, so each page is parsed with the standard
library's ``html.parser`` inside ``mapInPandas``: pages are processed in
Arrow batches on the executors, each page independently, and only the
first ten listing rows of a page are read. Everything after the
extraction (typing, stamping, candles) is ordinary Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The listing shows the first ten rows of each page.
ROWS_PER_PAGE = 10
#: Zero-based cells of a listing row and the quote field each one holds.
CELL_FIELDS = {0: "place", 2: "name", 3: "price", 5: "volume", 6: "top_tier_volume",
               7: "market_cap", 9: "percentage_change"}
#: A listing row needs at least this many cells.
MIN_CELLS = 10
#: Class that marks a listing row.
ROW_CLASS = "ng-scope"

EXTRACTED_SCHEMA = ("page_id long, fetched_micros long, row_index int, cells int, "
                    + ", ".join(f"{f} string" for f in CELL_FIELDS.values()))


class _Done(Exception):
    pass


class _ListingParser(HTMLParser):
    """Collects the cells of the first ``limit`` listing rows of one page."""

    def __init__(self, limit: int):
        super().__init__(convert_charrefs=True)
        self.limit = limit
        self.rows: list[list[dict]] = []
        self.row: list[dict] | None = None
        self.cell: dict | None = None
        self.h3_depth = 0

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append(self.cell)
        self.cell = None
        self.h3_depth = 0

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
            if len(self.rows) >= self.limit:
                raise _Done
        self.row = None

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self._close_row()
            classes = (dict(attrs).get("class") or "").split()
            self.row = [] if ROW_CLASS in classes else None
        elif self.row is None:
            return
        elif tag in ("td", "th"):
            self._close_cell()
            self.cell = {"text": [], "h3": None}
        elif tag == "h3" and self.cell is not None:
            self.h3_depth += 1
            if self.cell["h3"] is None:
                self.cell["h3"] = []

    def handle_endtag(self, tag):
        if tag == "tr":
            self._close_row()
        elif tag in ("tbody", "thead", "table"):
            self._close_row()
        elif self.row is None:
            return
        elif tag in ("td", "th"):
            self._close_cell()
        elif tag == "h3" and self.h3_depth:
            self.h3_depth -= 1

    def handle_data(self, data):
        if self.cell is None:
            return
        self.cell["text"].append(data)
        if self.h3_depth:
            self.cell["h3"].append(data)

    def finish(self) -> list[list[dict]]:
        try:
            self.close()
            self._close_row()
        except _Done:
            pass
        return self.rows


def listing_rows(html: str, limit: int = ROWS_PER_PAGE) -> list[list[dict]]:
    """The cells of the first ``limit`` listing rows, in document order."""
    parser = _ListingParser(limit)
    try:
        parser.feed(html)
    except _Done:
        return parser.rows
    return parser.finish()


def cell_text(cell: dict, field: str) -> str | None:
    """A cell's text content without outer white space; for the name cell,
    the non-blank text pieces of its ``h3``, each trimmed, joined by newlines."""
    if field == "name":
        if cell["h3"] is None:
            return None
        return "\n".join(p.strip() for p in cell["h3"] if p.strip())
    return "".join(cell["text"]).strip()


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["page_id", "fetched_micros", "row_index", "cells", *CELL_FIELDS.values()]
    for pages in batches:
        out = []
        for page_id, micros, html in zip(pages["page_id"], pages["fetched_micros"], pages["html"]):
            if html is None:
                continue
            for index, cells in enumerate(listing_rows(html)):
                values = [cell_text(cells[i], f) if len(cells) >= MIN_CELLS else None
                          for i, f in CELL_FIELDS.items()]
                out.append([page_id, None if pd.isna(micros) else int(micros), index,
                            len(cells), *values])
        yield pd.DataFrame(out, columns=columns).astype(
            {"page_id": "int64", "fetched_micros": "Int64", "row_index": "int32",
             "cells": "int32"})


def extract_listing(pages: DataFrame) -> DataFrame:
    """One row per listing row among the first ten of each page.

    ``cells`` is the row's cell count; rows with fewer than ten cells carry
    no field text and are rejected downstream. ``fetched_at`` is kept.
    """
    slim = pages.select("page_id", F.unix_micros("fetched_at").alias("fetched_micros"), "html")
    return (slim.mapInPandas(_extract, EXTRACTED_SCHEMA)
                .withColumn("fetched_at", F.timestamp_micros("fetched_micros"))
                .drop("fetched_micros"))
