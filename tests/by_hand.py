"""Naive reference implementations of the page-parsing jobs, using the standard library's HTML parser."""

import datetime as dt
import itertools
import re
from collections import Counter
from html.parser import HTMLParser

from tests.awkward import SITE

LISTING_ROW_CLASSES = ("linked-row opened", "linked-row closed")


class Element:
    def __init__(self, tag, attributes):
        self.tag = tag
        self.attributes = attributes
        self.children = []

    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def all(self, *tags, token=None, classes=None):
        return [
            element
            for element in self.descendants()
            if (not tags or element.tag in tags)
            and (token is None or token in element.attributes.get("class", "").split())
            and (classes is None or element.attributes.get("class") in classes)
        ]

    def first(self, *tags, **filters):
        return next(iter(self.all(*tags, **filters)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "li") and self.open[-1].tag == tag:
            self.open.pop()
        element = Element(tag, {name: value or "" for name, value in attrs})
        self.open[-1].children.append(element)
        if tag not in ("br", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def tree(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def _is_usable_fetch(fetch):
    return (
        fetch["http_status"] is not None
        and fetch["http_status"] < 400
        and fetch["html"] is not None
    )


def _deduplicate_fetches(fetches):
    return {fetch["fetch_id"]: fetch for fetch in fetches}.values()


def listing(html, classes=LISTING_ROW_CLASSES):
    """Parse a listing page into {ticker: (position, label, date, slot)}, or return None if it is malformed."""

    def get_cell_text(row, name):
        return row.first("div", classes=[f"td {name}"]).text().replace("\n", "")

    page, first_row_by_ticker = tree(html), {}
    try:
        year = page.first("div", token="season").first("strong").text().split(" ")[1]
        for position, row in enumerate(
            page.first("div", token="linked-table").all("a", classes=classes), 1
        ):
            first_row_by_ticker.setdefault(
                get_cell_text(row, "symbol"), (position, row)
            )
        return {
            tic: (
                position,
                get_cell_text(row, "quarter"),
                dt.datetime.strptime(
                    f"{year} {get_cell_text(row, 'reports')[:-3]}", "%Y %b %d"
                ).date(),
                get_cell_text(row, "reports")[-3:],
            )
            for tic, (position, row) in first_row_by_ticker.items()
        }
    except (AttributeError, IndexError, ValueError):
        return None


def expected_listing_rows(fetches, classes=LISTING_ROW_CLASSES):
    for fetch in filter(_is_usable_fetch, _deduplicate_fetches(fetches)):
        tickers = listing(fetch["html"], classes)
        if tickers is None:
            yield (fetch["fetch_id"], None, None, None, None, None, True)
        for tic, (position, *details) in (tickers or {}).items():
            yield (fetch["fetch_id"], position, tic, *details, False)


def expected_listing_health(fetches):
    counts = {}
    for fetch in _deduplicate_fetches(fetches):
        html = fetch["html"] if _is_usable_fetch(fetch) else None
        table = tree(html).first("div", token="linked-table")
        row_count = len(table.all("a", classes=LISTING_ROW_CLASSES)) if table else 0
        url_prefix = fetch["url"].rstrip("0123456789")
        key = (
            fetch["fetched_at"].date(),
            url_prefix if url_prefix.endswith("&page=") else "",
        )
        is_full = row_count >= int(re.search("per=([0-9]+)", fetch["url"])[1])
        is_malformed = html is not None and listing(html) is None
        counts.setdefault(key, []).append(
            (1, html is None, is_malformed, is_full, row_count)
        )
    return [(*key, *map(sum, zip(*rows))) for key, rows in counts.items()]


def _collect_listing_tickers(fetches, date, url_prefix, classes):
    """Return a listing's tickers for a date, and whether all of its pages were available and well-formed."""
    fetches_by_url = {}
    for fetch in fetches:
        if fetch["fetched_at"].date() == date and re.fullmatch(
            re.escape(url_prefix) + "[0-9]+", fetch["url"]
        ):
            fetches_by_url.setdefault(fetch["url"], []).extend(
                filter(_is_usable_fetch, [fetch])
            )
    pages = [
        max(group, key=lambda row: (row["fetched_at"], row["fetch_id"]))
        for group in fetches_by_url.values()
        if group
    ]
    pages.sort(
        key=lambda page: (int(page["url"][len(url_prefix) :]), page["fetch_id"]),
        reverse=True,
    )
    parsed_pages = [listing(page["html"], classes) for page in pages]
    tickers = {
        tic: details
        for parsed in parsed_pages
        for tic, (_, *details) in (parsed or {}).items()
    }
    return tickers, 0 < len(pages) == len(fetches_by_url) and None not in parsed_pages


def expected_ticker_stage(fetches, slugs):
    for date in {fetch["fetched_at"].date() for fetch in fetches}:
        sectors = {
            slug: _collect_listing_tickers(
                fetches,
                date,
                f"{SITE}/sectors/{slug}?per=999&page=",
                LISTING_ROW_CLASSES,
            )
            for slug in slugs
        }
        if all(is_valid for _, is_valid in sectors.values()):
            for slug, (tickers, _) in sectors.items():
                yield from (
                    (date, slug, tic, "OK", *details)
                    for tic, details in tickers.items()
                )
        else:
            yield (date, None, None, "ERROR", None, None, None)


def _get_failure_reason(html):
    page = tree(html)
    season = page.first("div", token="season")
    table = page.first("div", token="linked-table")
    if not (season and season.first("strong") and " " in season.first("strong").text()):
        return "no_year"
    if table is None:
        return "no_table"
    seen = set()
    for row in table.all("a", classes=LISTING_ROW_CLASSES):
        symbol, *detail_cells = (
            row.first("div", classes=[f"td {name}"])
            for name in ("symbol", "quarter", "reports")
        )
        if symbol is None or (
            symbol.text().replace("\n", "") not in seen and None in detail_cells
        ):
            return "missing_cell"
        seen.add(symbol.text().replace("\n", ""))
    return "bad_date" if listing(html) is None else None


def expected_ticker_failures(fetches, slugs):
    for date, slug in itertools.product(
        {fetch["fetched_at"].date() for fetch in fetches}, slugs
    ):
        url_pattern = re.escape(f"{SITE}/sectors/{slug}?per=999&page=") + "[0-9]+"
        sector_fetches = [
            row
            for row in fetches
            if row["fetched_at"].date() == date
            and re.fullmatch(url_pattern, row["url"])
        ]
        if not sector_fetches:
            yield (date, slug, None, "not_fetched", None, None)
        sector_fetches.sort(
            key=lambda fetch: (
                _is_usable_fetch(fetch),
                fetch["fetched_at"],
                fetch["fetch_id"],
            )
        )
        for url, fetch in {fetch["url"]: fetch for fetch in sector_fetches}.items():
            if reason := (
                _get_failure_reason(fetch["html"])
                if _is_usable_fetch(fetch)
                else "unavailable"
            ):
                yield (date, slug, url, reason, fetch["fetch_id"], fetch["http_status"])


def expected_subsector_stage(fetches, slug_pairs):
    rows = []
    for date in {fetch["fetched_at"].date() for fetch in fetches}:
        for sector, sub_sector in slug_pairs:
            url_prefix = (
                f"{SITE}/sectors/{sector}/industries/{sub_sector}?per=300&page="
            )
            tickers, _ = _collect_listing_tickers(
                fetches, date, url_prefix, LISTING_ROW_CLASSES[:1]
            )
            rows += [
                (date, f"{sector}.{sub_sector}", tic, *details)
                for tic, details in tickers.items()
            ]
    listing_counts = Counter((row[0], row[2]) for row in rows)
    return [(*row, listing_counts[row[0], row[2]] > 1) for row in rows]


def expected_release_texts(fetches):
    def get_normalized_text(element):
        return " ".join(element.text().split())

    for fetch in _deduplicate_fetches(fetches):
        page = tree(fetch["html"])
        table = page.first(token="rel-chart-tbl")
        breadcrumb = page.first(token="release-header-information-breadcrumb")
        if not _is_usable_fetch(fetch):
            yield (fetch["fetch_id"], fetch["tic"], "http_error", None, None)
        elif table is None or breadcrumb is None:
            yield (fetch["fetch_id"], fetch["tic"], "incomplete", None, None)
        else:
            text = "\n".join(
                " ".join(map(get_normalized_text, row.all("th", "td")))
                for row in table.all("tr")
            )
            yield (
                fetch["fetch_id"],
                fetch["tic"],
                "ok",
                text,
                get_normalized_text(breadcrumb),
            )


def expected_web_fields(pages):
    for row in pages:
        page = tree(row["html"])
        elements = (
            page.first("title"),
            page.first("div", token="ad"),
            page.first("div", token="itemsList"),
        )
        anchors = (page.first("nav") or Element("nav", {})).all("a")
        links = [
            {"href": anchor.attributes.get("href"), "text": anchor.text()}
            for anchor in anchors
        ]
        yield (
            row["page_id"],
            *(element and element.text() for element in elements),
            links,
        )
