"""Crawl jobs against a literal page-by-page loop, and the HTML scanner on odd markup."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from lotwatch.functions import html as fast_html
from lotwatch.functions.html import Selector
from tests.html_reference import first_texts, page_cards
from lotwatch.functions.layout import DEFAULT_LAYOUT as L
from lotwatch.operators.pages import PageScan
from lotwatch.plans import crawl
from lotwatch.sources.tables import read_table
from tests.conftest import data_dir


def _table(scale, name):
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def _crawl_loop(scale, run=40, max_pages=999):
    """The crawler's own loop over the stored pages, one scan at a time."""
    pages = {}
    for r in _table(scale, "index_pages"):
        key = (r["scan_id"], r["page_no"])
        if key not in pages or r["fetched_at"] > pages[key]["fetched_at"]:
            pages[key] = r
    state = {r["link"]: r["price_text"] for r in _table(scale, "price_state")}
    out = {"links": {}, "full": {}, "cards": {}, "usable": {}, "cut": {}}
    for scan_id in sorted({k[0] for k in pages}):
        found, found_full, streak, stopped, kept, cut = [], [], 0, False, 0, None
        for page_no in range(1, max_pages + 1):
            row = pages.get((scan_id, page_no))
            if row is None or row["html"] is None or not (200 <= (row["status_code"] or 0) <= 299):
                break
            cards = page_cards(row["html"], L.card, L.card_price)
            if not cards:
                break
            out["usable"][(scan_id, page_no)] = len(cards)
            for pos, (href, price) in enumerate(cards, 1):
                if not href:
                    continue
                link = L.origin + href
                if link not in state:
                    change = "new"
                elif price is not None and state[link] is not None and price == state[link]:
                    change = "unchanged"
                else:
                    change = "changed"
                out["cards"][(scan_id, page_no, pos)] = (link, change)
                if change != "unchanged" and link not in [x[0] for x in found_full]:
                    found_full.append((link, change))
                if stopped:
                    continue
                kept += 1
                streak = streak + 1 if change == "unchanged" else 0
                if change != "unchanged" and link not in [x[0] for x in found]:
                    found.append((link, change))
                if streak >= run:
                    stopped, cut = True, (page_no, pos)
        if (scan_id, 1) in out["usable"]:
            out["cut"][scan_id] = (cut[0] if cut else None, cut[1] if cut else None, kept)
        for seq, (link, change) in enumerate(found, 1):
            out["links"][(scan_id, link)] = (change, seq)
        for seq, (link, change) in enumerate(found_full, 1):
            out["full"][(scan_id, link)] = (change, seq)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def crawled(request, spark):
    scale = request.param
    d = data_dir(scale)
    return PageScan(read_table(spark, d, "index_pages")), read_table(spark, d, "price_state"), _crawl_loop(scale)


def test_usable_pages(crawled):
    scan, _, expected = crawled
    got = {(r.scan_id, r.page_no): r.cards for r in crawl.usable_pages(scan).collect()}
    assert got == expected["usable"]


def test_classify_changes(crawled):
    scan, state, expected = crawled
    got = {(r.scan_id, r.page_no, r.pos): (r.link, r.change) for r in crawl.classify_changes(scan, state).collect()}
    assert got == expected["cards"]


def test_detect_changes_and_full_scan(crawled):
    scan, state, expected = crawled
    got = {(r.scan_id, r.link): (r.change, r.seq) for r in crawl.detect_changes(scan, state).collect()}
    assert got == expected["links"]
    full = {(r.scan_id, r.link): (r.change, r.seq) for r in crawl.detect_changes(scan, state, run=None).collect()}
    assert full == expected["full"]


def test_cut_at_unchanged_run(crawled):
    scan, state, expected = crawled
    got = {r.scan_id: (r.cut_page, r.cut_pos, r.cards_before_cut) for r in crawl.cut_at_unchanged_run(scan, state).collect()}
    assert got == expected["cut"]


def test_scan_summary_counts_agree(crawled):
    scan, state, expected = crawled
    per_scan = defaultdict(lambda: [0, 0, 0, 0])
    for (scan_id, _, _), (_, change) in expected["cards"].items():
        counts = per_scan[scan_id]
        counts[0] += 1
        counts[("new", "changed", "unchanged").index(change) + 1] += 1
    for r in crawl.scan_summary(scan, state).collect():
        assert [r.cards, r.new_cards, r.changed_cards, r.unchanged_cards] == per_scan.get(r.scan_id, [0, 0, 0, 0])
        assert r.usable_pages == sum(1 for (s, _) in expected["usable"] if s == r.scan_id)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fast_scanner_equals_reference_parser(scale):
    for r in _table(scale, "index_pages"):
        if r["html"] is not None:
            assert fast_html.page_cards(r["html"], L.card, L.card_price) == page_cards(r["html"], L.card, L.card_price)
    for r in _table(scale, "detail_pages"):
        if r["html"] is not None:
            assert fast_html.first_texts(r["html"], L.detail_fields) == first_texts(r["html"], L.detail_fields)


@pytest.mark.parametrize("read", ["fast", "reference"])
def test_first_texts_reads_html_like_a_browser(read):
    first_texts_ = fast_html.first_texts if read == "fast" else first_texts
    sel = {
        "price": Selector("b", "class", "pv7dd"),
        "brand": Selector("span", "itemprop", "brand", exact=True),
        "address": Selector("span", "class", "adr5q flex-1", exact=True),
        "title": Selector("span", "class", "bcLastItem_x2"),
        "seats": Selector("span", "itemprop", "seats", exact=True),
    }
    # A made-up ad page with the awkward markup the scanner must read correctly.
    page = (
        "<script>var s = \"<b class='pv7dd'>in script</b>\";</script>"
        '<!-- <b class="pv7dd">1 đ</b> --><span class="flex-1 adr5q">other order</span>'
        '<b class="big pv7dd">  650.000.000&nbsp;đ\n</b><span itemprop="brand">\n <a href="/x">Tamura</a> &amp; co\n</span>'
        '<span class="adr5q flex-1">Q1, <i>Huế</i></span><span class=bcLastItem_x2>A<br>B</span><p>unclosed'
    )
    assert first_texts_(page, sel) == {"price": "650.000.000\xa0đ", "brand": "Tamura & co", "address": "Q1, Huế", "title": "AB"}


@pytest.mark.parametrize("read", ["fast", "reference"])
def test_page_cards_positions_hrefs_and_prices(read):
    page_cards_ = fast_html.page_cards if read == "fast" else page_cards
    # A made-up listing page: cards with and without href or price.
    page = (
        '<a class="cl9xa z" href="/xe/1.htm"><span class="pc3vb"> 1 &amp; <b>2</b></span><span class="pc3vb">x</span></a>'
        '<a class="cl9xa">no href</a><a class="cl9xa" href=""><div><span class="pc3vb">3</span></div></a>'
        '<a class="other" href="/xe/9.htm"><span class="pc3vb">9</span></a><a class="cl9xa" href="/xe/4.htm">no price</a>'
    )
    assert page_cards_(page, L.card, L.card_price) == [("/xe/1.htm", "1 & 2"), (None, None), ("", "3"), ("/xe/4.htm", None)]


def _links_of_scan(pages, scan_id, state, run=40, max_pages=999):
    found, streak = [], 0
    for page_no in range(1, max_pages + 1):
        row = pages.get((scan_id, page_no))
        if row is None or row["html"] is None or not (200 <= (row["status_code"] or 0) <= 299):
            return found
        cards = page_cards(row["html"], L.card, L.card_price)
        if not cards:
            return found
        for href, price in cards:
            if not href:
                continue
            link = L.origin + href
            unchanged = link in state and price is not None and state[link] is not None and price == state[link]
            streak = streak + 1 if unchanged else 0
            if not unchanged and link not in found:
                found.append(link)
            if streak >= run:
                return found
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_scans_equals_sequential_loop(spark, scale):
    from collections import Counter

    from lotwatch.plans import scan_replay

    pages = {}
    for r in _table(scale, "index_pages"):
        key = (r["scan_id"], r["page_no"])
        if key not in pages or r["fetched_at"] > pages[key]["fetched_at"]:
            pages[key] = r
    fetched = {}
    for r in _table(scale, "detail_pages"):
        if r["html"] is None:
            continue
        price = first_texts(r["html"], {"p": L.detail_price}).get("p")
        rank = (r["fetched_at"], price is not None, price or "")
        key = (r["scan_id"], r["link"])
        if key not in fetched or rank > fetched[key][0]:
            fetched[key] = (rank, price)
    state = {r["link"]: r["price_text"] for r in _table(scale, "price_state")}
    refreshed = Counter()
    for scan_id in sorted({k[0] for k in pages}):
        for link in _links_of_scan(pages, scan_id, dict(state)):
            if (scan_id, link) in fetched:
                state[link] = fetched[(scan_id, link)][1]
                refreshed[link] += 1
    d = data_dir(scale)
    got = scan_replay.replay_scans(spark, read_table(spark, d, "index_pages"), read_table(spark, d, "detail_pages"),
                                   read_table(spark, d, "price_state"))
    assert {r.link: (r.price_text, r.refreshed) for r in got.collect()} == {k: (v, refreshed[k]) for k, v in state.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stale_state_links_equal_a_loop(spark, scale):
    last_seen = {}
    scans = set()
    for r in _table(scale, "index_pages"):
        scans.add(r["scan_id"])
        if r["html"] is None:
            continue
        for href, _ in page_cards(r["html"], L.card, L.card_price):
            if href:
                link = L.origin + href
                last_seen[link] = max(last_seen.get(link, r["scan_id"]), r["scan_id"])
    since = sorted(scans, reverse=True)[:7][-1]
    state = _table(scale, "price_state")
    want = {r["link"]: (r["price_text"], last_seen.get(r["link"])) for r in state
            if last_seen.get(r["link"]) is None or last_seen[r["link"]] < since}
    d = data_dir(scale)
    got = crawl.stale_state_links(PageScan(read_table(spark, d, "index_pages")), read_table(spark, d, "price_state"))
    assert {r.link: (r.price_text, r.last_seen_scan) for r in got.collect()} == want


def test_time_on_market_equals_a_loop(spark):
    import math
    from collections import defaultdict

    scale = "sf0.01"
    seen = {}
    for r in _table(scale, "index_pages"):
        if r["html"] is None:
            continue
        for href, _ in page_cards(r["html"], L.card, L.card_price):
            if href:
                link = L.origin + href
                lo, hi = seen.get(link, (r["fetched_at"], r["fetched_at"]))
                seen[link] = (min(lo, r["fetched_at"]), max(hi, r["fetched_at"]))
    owner = {r["link"]: (r["brand"], r["model"]) for r in _table(scale, "listings")}
    per_model = defaultdict(list)
    for link, (lo, hi) in seen.items():
        if link in owner:
            micros = (hi - lo).days * 86_400_000_000 + (hi - lo).seconds * 1_000_000 + (hi - lo).microseconds
            per_model[owner[link]].append(round(micros / 86_400_000_000, 2))
    want = {k: (len(v), sorted(v)[math.ceil(len(v) / 2) - 1], max(v)) for k, v in per_model.items()}
    d = data_dir(scale)
    got = crawl.time_on_market_by_model(PageScan(read_table(spark, d, "index_pages")), read_table(spark, d, "listings"))
    rows = {(r.brand, r.model): (r.links, r.median_days, r.max_days) for r in got.collect()}
    assert rows.keys() == want.keys()
    for k, (n, med, top) in want.items():
        assert rows[k][0] == n and abs(rows[k][1] - med) < 1e-9 and abs(rows[k][2] - top) < 1e-9
