"""Listing-page extraction, checked against an independent regex reading."""

import datetime as dt
import os
import re

from candlewick.plans.pages import DEFAULT_AS_OF, page_candles, page_ticks
from candlewick.sources.pages import listing_rows
from tests.conftest import data_dir

ROW = re.compile(r'<tr class="([^"]*)">(.*?)</tr>', re.S)
CELL = re.compile(r"<td[^>]*>(.*?)</td>", re.S)
TAG = re.compile(r"<[^>]+>")


def _regex_rows(html):
    """First ten ng-scope rows as lists of cell markup (the fixed page shape)."""
    rows = [body for cls, body in ROW.findall(html) if "ng-scope" in cls.split()]
    return [CELL.findall(body) for body in rows[:10]]


def _text(cell):
    return TAG.sub("", cell).strip()


def _name(cell):
    h3 = re.search(r"<h3>(.*?)</h3>", cell, re.S)
    pieces = [p.strip() for p in TAG.split(h3.group(1))] if h3 else []
    return "\n".join(p for p in pieces if p)


def test_extraction_matches_regex_reading(spark):
    pages = spark.read.parquet(os.path.join(data_dir("sf0.1"), "listing_pages.parquet"))
    for page in pages.collect():
        expected = _regex_rows(page.html)
        got = listing_rows(page.html)
        assert len(got) == len(expected)
        for cells, markup in zip(got, expected):
            assert len(cells) == len(markup)
            if len(cells) >= 10:
                assert "".join(cells[3]["text"]).strip() == _text(markup[3])
                assert "\n".join(p.strip() for p in cells[2]["h3"] if p.strip()) == _name(markup[2])


# Made-up page markup for the test: a header, a short sponsored row, an
# unclosed <br>, a class list, a row without a closing tag and a twelfth row.
def _row(rank, name, symbol, price):
    cells = [f"<div>{rank}</div>", "", f"<h3>{name}<br><span>{symbol}</span></h3>",
             f"<div>{price}</div>", "", "<div>$ 1.5 M</div>", "<div>$ 2 M</div>",
             "<div>$ 3.25 B</div>", "", "<div>-1.5%</div>"]
    return "".join(f"<td>{c}</td>" for c in cells)


PAGE = ("<table><thead><tr class='table-head'><th>#</th></tr></thead><tbody>"
        + f'<tr class="ng-scope">{_row(1, "Alpha", "ALP", "$ 10.5")}</tr>'
        + '<tr class="ng-scope"><td colspan="10">Sponsored listing</td></tr>'
        + f'<tr class="odd ng-scope">{_row(2, "Beta Coin", "BET", "2.5E-01")}</tr>'
        + f'<tr class="ng-scope">{_row("x", "Gamma", "GAM", "N/A")}'
        + "".join(f'<tr class="ng-scope">{_row(i, f"N{i}", f"S{i}", i)}</tr>' for i in range(4, 13))
        + "</tbody></table>")


def test_page_rows(spark):
    pages = spark.createDataFrame(
        [(1, None, PAGE), (2, dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc), "<html>error</html>")],
        "page_id long, fetched_at timestamp, html string")
    ticks, rejects = page_ticks(pages)
    rows = {r.row_index: r for r in ticks.collect()}
    assert sorted(rows) == [0, 2, 3, 4, 5, 6, 7, 8, 9]
    assert (rows[0].name, rows[0].symbol, rows[0].price, rows[0].place) == ("Alpha", "ALP", 10.5, 1)
    assert rows[2].name == "Beta Coin" and rows[2].price == 0.25
    assert rows[3].place is None and rows[3].price is None
    assert rows[0].market_cap == 3.25e9 and rows[0].percentage_change == -1.5
    assert all(r.timestamp == DEFAULT_AS_OF.replace(tzinfo=None) for r in rows.values())
    assert [(r.page_id, r.row_index) for r in rejects.collect()] == [(1, 1)]


def test_page_candles_cover_every_name(spark):
    folder = data_dir("sf0.01")
    ticks, _ = page_ticks(spark.read.parquet(os.path.join(folder, "listing_pages.parquet")))
    names = {r.name for r in ticks.select("name").distinct().collect()}
    candles = page_candles(spark, folder).collect()
    assert {c.name for c in candles} == names
    assert all(c.low <= c.open <= c.high and c.low <= c.close <= c.high
               for c in candles if c.open is not None)
