"""Product cards as a reader saw them: text that a page hides doesn't count.

Shops hide text from readers to confuse crawlers, such as a digit inside a price. What shows is
settled by the ``hidden`` attribute, by ``style`` attributes and by rules of the page's style elements for single classes.
Of these, the nearest to the element counts, then the latest. ``display: none`` hides everything inside an element for good;
``visibility`` passes on to inner elements, which can show themselves again. Scripts are not run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from marketlens.sources.html_cards import DEFAULT_SELECTORS, FIELDS, UNRENDERED, VOID_ELEMENTS, CardSelectors, rendered_text

PAGE_COLUMNS = ("snap_id", "crawl_date", "query", "page", "captured_at")
CARD_SCHEMA = "snap_id long, crawl_date date, query string, page int, captured_at timestamp_ntz, pos int, " + ", ".join(f"{f} string" for f in FIELDS)

_COMMENT = re.compile(r"/\*.*?(?:\*/|$)", re.S)
_MEDIA = re.compile(r"@media([^{]*)\{((?:[^{}]*\{[^{}]*\})*[^{}]*)\}", re.I)
_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
_CLASS = re.compile(r"\.([\w-]+)")
ATTRIBUTE, PAGE_RULE, INLINE = range(3)


def declarations(text: str) -> Iterator[tuple[str, str, bool]]:
    """(property, value, important) of the declarations that can hide or show an element."""
    for part in text.split(";"):
        name, _, value = part.partition(":")
        value, important, _ = value.lower().partition("!important")
        if name.strip().lower() in ("display", "visibility") and value.strip():
            yield name.strip().lower(), value.strip(), bool(important)


def class_rules(css: str) -> dict[str, list]:
    """For each class its declarations with their place in the page's styles; comments and rules for print don't count."""
    css = _MEDIA.sub(lambda m: "" if "print" in m[1].lower() else m[2], _COMMENT.sub(" ", css))
    rules = {}
    for place, (selectors, body) in enumerate(_RULE.findall(css)):
        for selector in selectors.split(","):
            if name := _CLASS.fullmatch(selector.strip()):
                rules.setdefault(name[1], []).extend((place, *d) for d in declarations(body))
    return rules


class _Styles(HTMLParser):
    """The text of a page's style elements."""

    def __init__(self):
        super().__init__()
        self.css, self.inert, self.reading = [], 0, False

    def handle_starttag(self, tag, attrs):
        self.inert += tag in ("template", "noscript")
        self.reading = tag == "style" and not self.inert

    def handle_endtag(self, tag):
        self.inert = max(0, self.inert - (tag in ("template", "noscript")))
        self.reading = False

    def handle_data(self, data):
        if self.reading:
            self.css.append(data)


@dataclass
class _Element:
    tag: str
    displayed: bool = True
    visible: bool = True
    card: dict | None = None
    fields: list[str] = field(default_factory=list)
    href: str = ""
    text: list[str] = field(default_factory=list)


class _ShownCards(HTMLParser):
    def __init__(self, rules: dict[str, list], selectors: CardSelectors):
        super().__init__(convert_charrefs=True)
        self.rules, self.selectors = rules, selectors
        self.open = [_Element("")]
        self.cards: list[dict] = []

    def _styled(self, attrs: dict) -> dict[str, str]:
        found = [(False, ATTRIBUTE, 0, "display", "none")] if "hidden" in attrs else []
        for name in (attrs.get("class") or "").split():
            found += [(important, PAGE_RULE, place, what, value) for place, what, value, important in self.rules.get(name, ())]
        inline = declarations(attrs.get("style") or "")
        found += [(important, INLINE, place, what, value) for place, (what, value, important) in enumerate(inline)]
        return {what: value for _, _, _, what, value in sorted(found, key=lambda rule: rule[:3])}

    def _fields(self, tag: str, attrs: dict) -> list[str]:
        s = self.selectors
        marks = {s.price_class: "price_raw", s.list_price_class: "original_price_raw", s.sold_class: "sold_raw", s.location_class: "shop_location_raw"}
        if tag == s.link_tag and s.link_attr in attrs:
            return ["name_raw"]
        return [marks[c] for c in (attrs.get("class") or "").split() if c in marks] if tag == s.field_tag else []

    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        attrs, outer = dict(attrs), self.open[-1]
        style = self._styled(attrs)
        displayed = outer.displayed and tag not in UNRENDERED and style.get("display") != "none"
        visible = style["visibility"] == "visible" if style.get("visibility", "inherit") != "inherit" else outer.visible
        element = _Element(tag, displayed, visible, outer.card)
        if displayed and attrs.get(self.selectors.card_attr) == self.selectors.card_value:
            element.card = {}
            self.cards.append(element.card)
        elif displayed and element.card is not None:
            element.fields, element.href = self._fields(tag, attrs), attrs.get("href") or ""
        self.open.append(element)

    def handle_endtag(self, tag):
        if any(e.tag == tag for e in self.open[1:]):
            while self._close().tag != tag:
                pass

    def _close(self) -> _Element:
        """Ends the innermost element. The first of a card's fields that shows any text counts."""
        element = self.open.pop()
        text = rendered_text(element.text)
        for name in element.fields if text else ():
            if name not in element.card:
                element.card[name] = text
                if name == "name_raw":
                    element.card["product_url"] = element.href
        return element

    def handle_data(self, data):
        if self.open[-1].displayed and self.open[-1].visible:
            for element in self.open:
                if element.fields:
                    element.text.append(data)

    def shown(self) -> list[dict]:
        self.close()
        while len(self.open) > 1:
            self._close()
        return [card for card in self.cards if card]


def shown_cards(html: str | None, selectors: CardSelectors = DEFAULT_SELECTORS) -> list[dict]:
    """The fields of each card that shows any, in document order; a field that doesn't show is ''."""
    if not html:
        return []
    styles = _Styles()
    styles.feed(html)
    page = _ShownCards(class_rules("\n".join(styles.css)), selectors)
    page.feed(html)
    return [{f: card.get(f, "") for f in FIELDS} for card in page.shown()]


def rendered_card_text(pages: DataFrame, selectors: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """One row per card that a saved page shows, with the page's key, the card's place among them and its visible text."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (*page, pos, *card.values())
                for *page, html in zip(*(batch[c] for c in (*PAGE_COLUMNS, "html")))
                for pos, card in enumerate(shown_cards(html, selectors))
            ]
            yield pd.DataFrame(rows, columns=[*PAGE_COLUMNS, "pos", *FIELDS])

    return pages.select(*PAGE_COLUMNS, "html").mapInPandas(scan, CARD_SCHEMA)
