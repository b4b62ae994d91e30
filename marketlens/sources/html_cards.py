"""HTML search pages: one row per product card with the rendered text of its fields.

Marketplace HTML is not XML (unclosed <br>, loose quoting), so cards are read with the
standard library's tolerant HTML tokenizer inside mapInPandas: Spark partitions the
pages, Arrow ships them in batches, and each task parses its own pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType, TimestampNTZType

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text a browser does not display.
UNRENDERED = frozenset(("script", "style", "template", "noscript"))

_SPACES = re.compile(r"\s+")


@dataclass(frozen=True)
class CardSelectors:
    """Where the fields of a product card are found."""

    card_attr: str = "data-qa-locator"
    card_value: str = "product-item"
    link_tag: str = "a"
    link_attr: str = "title"
    price_class: str = "ooOxS"
    list_price_class: str = "del"
    sold_class: str = "sales"
    location_class: str = "item-location"
    field_tag: str = "span"


DEFAULT_SELECTORS = CardSelectors()

FIELDS = ("name_raw", "price_raw", "sold_raw", "product_url", "original_price_raw", "shop_location_raw")


def rendered_text(parts: list[str]) -> str:
    """Decoded text with every whitespace run (no-break space included) made one space."""
    return _SPACES.sub(" ", "".join(parts)).strip()


@dataclass
class _Capture:
    field_name: str
    depth: int
    parts: list[str] = field(default_factory=list)


@dataclass
class _Card:
    depth: int
    values: dict = field(default_factory=dict)
    captures: list = field(default_factory=list)


class _CardParser(HTMLParser):
    def __init__(self, selectors: CardSelectors):
        super().__init__(convert_charrefs=True)
        self.sel = selectors
        self.stack: list[str] = []
        self.open_cards: list[_Card] = []
        self.cards: list[dict] = []
        self.hidden_depth: int | None = None

    # -- helpers ---------------------------------------------------------
    def _fields_for(self, tag: str, attrs: dict) -> list[str]:
        sel = self.sel
        if tag == sel.link_tag and sel.link_attr in attrs:
            return ["name_raw"]
        if tag == sel.field_tag:
            classes = (attrs.get("class") or "").split()
            marks = {
                sel.price_class: "price_raw", sel.list_price_class: "original_price_raw",
                sel.sold_class: "sold_raw", sel.location_class: "shop_location_raw",
            }
            return [name for mark, name in marks.items() if mark in classes]
        return []

    def _open(self, tag: str, attrs_list, void: bool) -> None:
        attrs = {k: (v if v is not None else "") for k, v in attrs_list}
        depth = len(self.stack)
        if attrs.get(self.sel.card_attr) == self.sel.card_value:
            card = _Card(depth=depth)
            self.open_cards.append(card)
            self.cards.append(card.values)
        for card, name in product(self.open_cards, self._fields_for(tag, attrs)):
            if name in card.values or any(c.field_name == name for c in card.captures):
                continue
            if name == "name_raw":
                card.values["product_url"] = attrs.get("href", "")
            if void:
                card.values[name] = ""
            else:
                card.captures.append(_Capture(name, depth))
        if not void:
            self.stack.append(tag)
            if tag in UNRENDERED and self.hidden_depth is None:
                self.hidden_depth = depth

    def _close_to(self, depth: int) -> None:
        """Close every element at stack depth >= depth."""
        for card in self.open_cards:
            still = []
            for cap in card.captures:
                if cap.depth >= depth:
                    card.values[cap.field_name] = rendered_text(cap.parts)
                else:
                    still.append(cap)
            card.captures = still
        self.open_cards = [c for c in self.open_cards if c.depth < depth]
        if self.hidden_depth is not None and self.hidden_depth >= depth:
            self.hidden_depth = None
        del self.stack[depth:]

    # -- HTMLParser callbacks -------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, void=tag in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, void=True)

    def handle_endtag(self, tag):
        if tag in VOID_ELEMENTS:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i] == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        if self.hidden_depth is not None:
            return
        for card in self.open_cards:
            for cap in card.captures:
                cap.parts.append(data)

    def finish(self) -> list[dict]:
        self.close()
        self._close_to(0)
        return self.cards


def scan_cards(html: str | None, selectors: CardSelectors = DEFAULT_SELECTORS) -> list[dict]:
    """The fields of every card of one page, in document order; a missing field is ''."""
    if not html:
        return []
    parser = _CardParser(selectors)
    parser.feed(html)
    return [{f: card.get(f, "") for f in FIELDS} for card in parser.finish()]


PAGE_COLUMNS = ("crawl_date", "query", "query_rank", "page", "fetched_at", "html")
CARD_SCHEMA = StructType(
    [
        StructField("crawl_date", DateType(), True),
        StructField("query", StringType(), True),
        StructField("query_rank", IntegerType(), True),
        StructField("page", IntegerType(), True),
        StructField("fetched_at", TimestampNTZType(), True),
        StructField("pos", IntegerType(), True),
    ]
    + [StructField(f, StringType(), True) for f in FIELDS]
)


PAGES_AT_ONCE = 20  # a page gives tens of cards, so a whole batch's cards would take many times its memory
BATCH_BYTES = "4m"  # as text in Python, a batch of pages takes several times its size


def _scan_batches(selectors: CardSelectors):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_AT_ONCE):
                pages, rows = batch.iloc[start : start + PAGES_AT_ONCE], []
                for *page, html in zip(*(pages[c] for c in PAGE_COLUMNS)):
                    for pos, card in enumerate(scan_cards(html, selectors)):
                        rows.append({**dict(zip(PAGE_COLUMNS, page)), "pos": pos, **card})
                yield pd.DataFrame(rows, columns=CARD_SCHEMA.fieldNames())

    return run


def html_card_scan(pages: DataFrame, selectors: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """Expand landed HTML pages to one row per card, with the page's key and the card's place pos.

    Sets the session's limit for Arrow batches, so that a task's memory doesn't depend on the number of pages.
    """
    pages.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return pages.select(*PAGE_COLUMNS).mapInPandas(_scan_batches(selectors), CARD_SCHEMA)


def has_card(html: Column, selectors: CardSelectors = DEFAULT_SELECTORS) -> Column:
    """Whether the html holds at least one card element (a JVM-side regex test)."""
    attr = re.escape(selectors.card_attr)
    value = re.escape(selectors.card_value)
    pattern = rf"<[A-Za-z][^>]*\s(?i:{attr})\s*=\s*([\"']){value}\1"
    return F.coalesce(html.rlike(pattern), F.lit(False))


def complete_cards(cards: DataFrame) -> DataFrame:
    """Cards that have a name, a price text and a product URL (all non-empty)."""
    return cards.filter((F.col("name_raw") != "") & (F.col("price_raw") != "") & (F.col("product_url") != ""))


def cap_per_query(cards: DataFrame, crawl_plan: DataFrame, html_source: str) -> DataFrame:
    """The first N complete cards per (crawl_date, query) in (page, pos) order; N is the
    plan's max_products, and NULL or 0 means no cap. Adds the 1-based rank."""
    caps = (
        crawl_plan.filter(F.col("source") == html_source)
        .groupBy("crawl_date", "query")
        .agg(F.max("max_products").alias("_cap"))
    )
    order = Window.partitionBy("crawl_date", "query").orderBy("page", "pos")
    ranked = cards.withColumn("rank", F.row_number().over(order).cast("int"))
    return (
        ranked.join(caps, ["crawl_date", "query"], "left")
        .filter(F.col("_cap").isNull() | (F.col("_cap") == 0) | (F.col("rank") <= F.col("_cap")))
        .select(
            "crawl_date", "query", "query_rank", "page", "pos", "rank",
            "name_raw", "price_raw", "sold_raw", "product_url", "original_price_raw", "shop_location_raw",
        )
    )
