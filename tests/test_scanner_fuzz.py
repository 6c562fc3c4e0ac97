"""The fast page scanner against the html.parser reference on random, made-up markup."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.functions import html as fast
from lotwatch.functions.layout import DEFAULT_LAYOUT as L
from tests import html_reference as ref

TEXT = st.sampled_from(["650.000.000 đ", " Tamura ", "a &amp; b", "x&nbsp;y", "\n  2019\n", "Huế", "", "&#273;", "<", "1 < 2"])
OPEN = st.sampled_from([
    '<span class="pc3vb">', '<span class="pc3vb other">', '<a class="cl9xa" href="/xe/1.htm">', '<a class="cl9xa">',
    '<a class="cl9xa" href="">', '<b class="pv7dd">', '<span itemprop="brand">', '<span itemprop="seats">',
    '<span class="adr5q flex-1">', '<span class="flex-1 adr5q">', '<span class="bcLastItem_x2">', "<div>", "<p>",
    "<li>", "<span>", '<a href="/x">', "<b>", "<SPAN CLASS=pc3vb>", "<a class='cl9xa' href=/xe/2.htm>",
    '<b class="pv7dd" data-x="a>b">', '<span itemprop=brand>', '<span class="pc&#51;vb">', "<a class=cl9xa href='/xe/3.htm?a=1&amp;b=2'>",
])
CLOSE = st.sampled_from(["</span>", "</a>", "</b>", "</div>", "</p>", "</li>", "</main>", "</SPAN>", "</span >"])
OTHER = st.sampled_from(["<br>", "<br/>", '<img src="x.webp">', "<!-- <b class=\"pv7dd\">1 đ</b> -->",
                         "<script>var s = '<span class=\"pc3vb\">no</span>';</script>", "<style>.pc3vb{}</style>",
                         "<!DOCTYPE html>", "<hr>", "<span/>"])
PIECE = st.one_of(TEXT, OPEN, CLOSE, OTHER)


@settings(max_examples=1500, deadline=None)
@given(st.lists(PIECE, max_size=40))
def test_fast_scanner_reads_like_the_reference(pieces):
    page = "".join(pieces)
    assert fast.page_cards(page, L.card, L.card_price) == ref.page_cards(page, L.card, L.card_price)
    assert fast.first_texts(page, L.detail_fields) == ref.first_texts(page, L.detail_fields)
