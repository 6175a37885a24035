"""Reference page extraction built on the standard library's HTML parser, used as a test oracle."""

import json
import re
from decimal import Decimal
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

from tests.support.compare import group_rows
from tests.support.tables import sql_rows, read_table_rows


class ReferenceRule(NamedTuple):
    keyword: str = "Vino"
    sign: str = "₡"
    currency: str = "CRC"
    lines_ahead: int = 4

    def amount(self) -> re.Pattern:
        markers = [self.sign, self.currency, *[r"\u20a1"] * (self.sign == "₡")]
        marker = "|".join(map(re.escape, markers))
        return re.compile(
            rf"(?:{marker})\s*(?P<amount>[0-9][0-9.,\s]{{2,}})", re.IGNORECASE
        )

    def name_and_amount(self) -> re.Pattern:
        name_pattern = (
            rf"(?P<name>{re.escape(self.keyword)}[^{re.escape(self.sign)}]{{3,140}})\s+"
        )
        return re.compile(name_pattern + self.amount().pattern, re.IGNORECASE)


class Page(HTMLParser):
    """Parse HTML into its visible ``text`` and JSON-LD ``blocks``."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks = []
        self._nodes = [""]
        self._hidden = []
        self._is_jsonld = False
        # Append a tag to flush trailing text, which is only emitted once markup follows it.
        # Unterminated markup consumes the extra tag.
        self.feed(html + "<br>")
        self.text = " ".join(filter(None, map(str.strip, self._nodes)))

    def handle_starttag(self, tag, attrs):
        self._nodes.append("")
        if tag in ("script", "style", "template"):
            self._hidden.append(tag)
            self._is_jsonld = (
                tag == "script" and ("type", "application/ld+json") in attrs
            )
            self._body = ""

    def handle_endtag(self, tag):
        self._nodes.append("")
        if self._hidden[-1:] == [tag]:
            self._hidden.pop()
            if self._is_jsonld:
                self.blocks.append(self._body)
            self._is_jsonld = False

    def handle_comment(self, data):
        self._nodes.append("")

    def handle_data(self, data):
        if self._hidden:
            self._body += data
        else:
            self._nodes[-1] += data


def clean_name(name: str) -> str:
    return " ".join(name.split()).strip(" -|,.;:")


def parse_amount(text: str) -> float | None:
    separators = [character for character in text if character in ".,"]
    groups = ["".join(re.findall("[0-9]", group)) for group in re.split("[.,]", text)]
    is_grouping = len(set(separators)) < 2 and (
        len(groups[-1]) == 3 or separators.count(".") > 1
    )
    decimals = len(groups[-1]) if separators and not is_grouping else 0
    is_ambiguous = (
        separators and not is_grouping and separators.count(separators[-1]) > 1
    )
    return (
        None if is_ambiguous or not any(groups) else int("".join(groups)) / 10**decimals
    )


def parse_json(body: str) -> list:
    try:
        return [json.loads(body, parse_constant=int)]
    except ValueError:
        return []


def _walk_objects(value: object, path: tuple = ()) -> list[tuple[tuple, dict]]:
    """Return (path, object) for every nested JSON object.

    Sorting by path puts an object's @graph children before it and its other children after it.
    """
    if not isinstance(value, (dict, list)):
        return []
    keys = value if isinstance(value, dict) else range(len(value))
    objects = [((*path, 0), value)] if isinstance(value, dict) else []
    for position, key in enumerate(keys, 1):
        objects += _walk_objects(
            value[key], (*path, -1 if key == "@graph" else position)
        )
    return objects


def _offer_amount(offers: object) -> float | None:
    flat = [offers]
    while any(isinstance(item, list) for item in flat):
        flat = [
            inner
            for item in flat
            for inner in (item if isinstance(item, list) else [item])
        ]
    fields = ("price", "lowPrice", "highPrice")
    values = [
        offer.get(field)
        for offer in flat
        if isinstance(offer, dict)
        for field in fields
    ]
    texts = [
        value if type(value) is str else f"{Decimal(repr(value)):f}"
        for value in values
        if value and type(value) in (str, int, float)
    ]
    return parse_amount(texts[0]) if texts else None


def extract_products(body: str) -> list[tuple]:
    return [
        (
            (
                node["name"]
                if isinstance(node.get("name"), str) and node["name"]
                else None
            ),
            _offer_amount(node.get("offers")),
        )
        for _, node in sorted(
            _walk_objects(parse_json(body)), key=lambda entry: entry[0]
        )
        if {"name", "offers"} <= set(node)
        or node.get("@type") == "Product"
        or (type(node.get("@type")) is list and "Product" in node["@type"])
    ]


def keyword_pairs(text: str, rule: ReferenceRule = ReferenceRule()) -> list[tuple]:
    matches = rule.name_and_amount().finditer(text)
    return [
        (clean_name(match["name"]), parse_amount(match["amount"])) for match in matches
    ]


def _fallback_chunks(text: str, rule: ReferenceRule = ReferenceRule()) -> list[str]:
    chunks = (
        []
        if keyword_pairs(text, rule)
        else re.split(rf"\s{{2,}}|(?={rule.keyword}\b)", text)
    )
    candidates = (
        c for c in chunks if rule.keyword.lower() in re.findall(r"\w+", c.lower())
    )
    return list(filter(rule.amount().search, candidates))


def fallback_pairs(text: str, rule: ReferenceRule = ReferenceRule()) -> list[tuple]:
    return [
        (
            clean_name(rule.amount().sub(" ", chunk)[:140]),
            parse_amount(rule.amount().findall(chunk)[0]),
        )
        for chunk in _fallback_chunks(text, rule)
    ]


def line_pairs(text: str, rule: ReferenceRule = ReferenceRule()) -> list[tuple]:
    lines = dict(enumerate(text.splitlines(), 1))
    price_pattern = re.compile(rf"({re.escape(rule.sign)}|{rule.currency})\s*[0-9]")
    price_lines = [line_no for line_no in lines if price_pattern.search(lines[line_no])]
    return [
        (line_no, candidates[0], clean_name(line), parse_amount(lines[candidates[0]]))
        for line_no, line in lines.items()
        if rule.keyword in line
        and (
            candidates := [
                n for n in price_lines if line_no < n <= line_no + rule.lines_ahead
            ]
        )
    ]


def extract_discounts(page: dict) -> list[tuple]:
    """Return the discounted listings in one capture from ``answered_captures``."""
    pattern = ReferenceRule().amount()
    lines = (page["rendered_text"] or "").splitlines()
    matches = list(ReferenceRule().name_and_amount().finditer(page["text"]))
    method = "text" if matches else "fallback"
    matches = matches or list(map(pattern.search, _fallback_chunks(page["text"])))
    candidates = [
        (method, n + 1, page["textual"][n][0], match) for n, match in enumerate(matches)
    ]
    for line_no, price_line, name, _ in page["lines"]:
        candidates.append(
            ("rendered", line_no, name, pattern.search(lines[price_line - 1]))
        )
    rows = []
    for *listing, match in candidates:
        next_match = match and pattern.search(match.string, match.end())
        if next_match and match.string[
            match.end() : next_match.start()
        ].strip().lower() in ("", "antes"):
            price = parse_amount(match["amount"]) or 0
            list_price = parse_amount(next_match["amount"]) or 0
            if 0 < price < list_price:
                discount_pct = 100 * (list_price - price) / list_price
                rows.append(
                    (page["capture_id"], *listing, list_price, price, discount_pct)
                )
    return rows


@cache
def answered_captures(data_dir: str) -> dict[int, dict]:
    """Return deduplicated successful captures with their extraction results, by capture ID."""
    captures = {}
    for row in read_table_rows(data_dir, "page_captures"):
        if row["status"] is not None and row["status"] < 400:
            page = Page(row["html"] or "")
            products = [pair for body in page.blocks for pair in extract_products(body)]
            captures[row["capture_id"]] = row | {
                "text": page.text,
                "blocks": page.blocks,
                "structured": [
                    (clean_name(name), price) for name, price in products if name
                ],
                "textual": keyword_pairs(page.text) + fallback_pairs(page.text),
                "lines": line_pairs(row["rendered_text"] or ""),
            }
    return captures


@cache
def scanned_pages(data_dir: str) -> list[dict]:
    """Return one row per source and capture, with deduplicated (name, price) pairs in ``items``."""
    sources = group_rows(
        sql_rows(data_dir, "source_catalog"), "catalog_pos", "category_pos"
    )
    pages = []
    for scan in sql_rows(data_dir, "page_scan"):
        unique_items = {}
        if scan["outcome"] == "ok":
            page = answered_captures(data_dir)[scan["capture_id"]]
            static_pairs = page["structured"] + page["textual"]
            for *_, name, price in (
                page["lines"] if scan["route"] == "rendered" else static_pairs
            ):
                if None not in (name, price):
                    unique_items.setdefault((name.lower(), price), (name, price))
        source = sources[scan["catalog_pos"], scan["category_pos"]][0]
        pages.append(source | scan | {"items": list(unique_items.values())})
    return pages


def extract_listings_by_rule(
    data_dir: str, get_rule, transform_body=lambda source, body: body
) -> list[dict]:
    """Extract listings using each source's rule, after applying ``transform_body`` to its pages."""
    rows = []
    for scan in (scan for scan in scanned_pages(data_dir) if scan["outcome"] == "ok"):
        rule = get_rule(scan)
        capture = answered_captures(data_dir)[scan["capture_id"]]
        if scan["route"] == "rendered":
            pairs = line_pairs(transform_body(scan, capture["rendered_text"]), rule)
        else:
            page = Page(transform_body(scan, capture["html"]))
            pairs = [
                (clean_name(n), price)
                for body in page.blocks
                for n, price in extract_products(body)
                if n
            ]
            pairs += keyword_pairs(page.text, rule) + fallback_pairs(page.text, rule)
        unique_listings = {}
        for *_, name, price in (pair for pair in pairs if pair[-1] is not None):
            listing = {
                "item_pos": len(unique_listings) + 1,
                "producto": name,
                "price": price,
            }
            unique_listings.setdefault(
                (name.lower(), price), scan | rule._asdict() | listing
            )
        rows += unique_listings.values()
    return rows
