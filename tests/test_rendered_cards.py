"""What shows of cards, on pages made up for the test with one kind of hidden text each."""

import datetime as dt

import pytest

from marketlens.sources.rendered_cards import CARD_SCHEMA, rendered_card_text, shown_cards

STYLE = """<style>/* .ooOxS{display:none} */ .gone{display:none} .faint, .pale { color:red; Visibility: Hidden; }
.back{display:none} .back{display:inline} .clear{visibility:visible} .must{display:none !important}
@media print{.ooOxS{display:none}} @media screen{.off{display:none}} div .gone2{display:none}</style>"""


def card(inner, attrs=""):
    return f'<div {attrs} data-qa-locator="product-item"><a title="Pho" href="/p1">Phone A&amp;B</a>{inner}</div>'


def price(html):
    return [c["price_raw"] for c in shown_cards(STYLE + card(f'<span class="ooOxS">{html}</span>'))]


@pytest.mark.parametrize("html, shown", [
    ("1.<span hidden>9</span>000 ₫", "1.000 ₫"),
    ('1.<b style="display:none">9</b>000', "1.000"),
    ('1.<b style="color:red; visibility: HIDDEN">9</b>000', "1.000"),
    ('1.<b class="gone">9</b>000', "1.000"),
    ('1.<b class="Gone">2</b>000', "1.2000"),
    ('1.<b class="off">9</b>000', "1.000"),
    ('1.<b class="back">2</b>000', "1.2000"),
    ('1.<b class="gone" style="display:inline">2</b>000', "1.2000"),
    ('1.<b class="must" style="display:inline">9</b>000', "1.000"),
    ('1.<b hidden style="display:inline">2</b>000', "1.2000"),
    ('1.<b hidden class="back">2</b>000', "1.2000"),
    ('1.<b class="gone"><i style="display:inline">9</i></b>000', "1.000"),
    ('<b class="faint">9<i class="clear">2</i></b>.000', "2.000"),
    ("1<!-- 9 -->.000<script>9</script><noscript>9</noscript><template>9</template>&nbsp;₫", "1.000 ₫"),
    ("1.<br>000", "1.000"),
])
def test_hidden_text_leaves_no_trace_in_a_price(html, shown):
    assert price(html) == [shown]


def test_a_field_that_is_hidden_and_repeated_counts_where_it_shows():
    got = shown_cards(STYLE + card('<span class="ooOxS gone">9</span><span class="ooOxS pale">8</span><span class="ooOxS">1</span><span class="ooOxS">2</span>'))
    assert [(c["name_raw"], c["price_raw"], c["product_url"], c["sold_raw"]) for c in got] == [("Phone A&B", "1", "/p1", "")]


def test_hidden_and_inert_cards_are_no_cards():
    page = STYLE + card("", "hidden") + f'<div class="gone">{card("")}</div><template>{card("")}</template><noscript>{card("")}</noscript>'
    page += f"<script>'{card('')}'</script><!-- {card('')} -->" + card("", 'style="visibility:hidden"') + card("<br>", 'class="back"')
    assert len(shown_cards(page)) == 1
    assert shown_cards(None) == shown_cards("") == shown_cards("<p>no cards") == []


def test_pages_of_a_table(spark):
    at = dt.datetime(2025, 1, 1, 8)
    rows = [(1, at.date(), "q", 1, card("") + card('<span class="sales">3'), at), (2, at.date(), "q", 2, None, at)]
    pages = spark.createDataFrame(rows, "snap_id long, crawl_date date, query string, page int, html string, captured_at timestamp_ntz")
    got = rendered_card_text(pages)
    assert [(r["snap_id"], r["pos"], r["sold_raw"], r["captured_at"]) for r in got.orderBy("pos").collect()] == [(1, 0, "", at), (1, 1, "3", at)]
    assert rendered_card_text(pages.limit(0)).count() == 0 and got.columns == [c.split()[0] for c in CARD_SCHEMA.split(", ")]
