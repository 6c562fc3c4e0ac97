"""Usable pages and the early stop on small made-up listing pages."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from lotwatch.functions import html
from lotwatch.operators.pages import PageScan
from lotwatch.plans import crawl

PAGE_DDL = "scan_id long, page_no int, fetched_at timestamp, status_code int, html string"
STATE_DDL = "link string, price_text string"
T = datetime.datetime(2026, 6, 1, 2, 0)


def card(n, price="100 đ", href=True):
    link = f' href="/xe/{n}.htm"' if href else ""
    return f'<div><a class="cl9xa"{link}><span class="pc3vb">{price}</span></a></div>'


def page(*cards):
    return "<html><body><main>" + "".join(cards) + "</main></body></html>"


def state_for(*numbers, price="100 đ"):
    return [(f"https://oto.raovat.example/xe/{n}.htm", price) for n in numbers]


def run(spark, pages, state, run_len=40):
    scan = PageScan(spark.createDataFrame(pages, PAGE_DDL))
    st = spark.createDataFrame(state, STATE_DDL)
    links = [(r.link.rsplit("/", 1)[1], r.change) for r in crawl.detect_changes(scan, st, run_len).orderBy("seq").collect()]
    usable = sorted(r.page_no for r in crawl.usable_pages(scan).collect())
    return links, usable


def test_bad_page_ends_the_run(spark):
    pages = [(1, 1, T, 200, page(card(1))), (1, 2, T, 200, page()), (1, 3, T, 200, page(card(3)))]
    assert run(spark, pages, []) == ([("1.htm", "new")], [1])
    pages = [(2, 1, T, 200, page(card(1))), (2, 2, T, 503, None), (2, 3, T, 200, page(card(3)))]
    assert run(spark, pages, [])[1] == [1]
    pages = [(3, 2, T, 200, page(card(2)))]  # page 1 missing
    assert run(spark, pages, []) == ([], [])


def test_streak_of_unchanged_cards_stops_the_run(spark):
    # 39 unchanged cards, then a new one: the new link is found
    pages = [(1, 1, T, 200, page(*[card(i) for i in range(20)])), (1, 2, T, 200, page(*[card(i) for i in range(20, 39)], card(99)))]
    assert run(spark, pages, state_for(*range(39)))[0] == [("99.htm", "new")]
    # 40 unchanged across two pages, then a new one: nothing is found
    pages = [(1, 1, T, 200, page(*[card(i) for i in range(20)])), (1, 2, T, 200, page(*[card(i) for i in range(20, 40)], card(99)))]
    assert run(spark, pages, state_for(*range(40)))[0] == []


def test_cards_without_href_neither_count_nor_reset(spark):
    cards = [card(i) for i in range(3)] + [card(50, href=False)] + [card(3), card(99)]
    pages = [(1, 1, T, 200, page(*cards))]
    assert run(spark, pages, state_for(*range(4)), run_len=4)[0] == []
    assert run(spark, pages, state_for(*range(4)), run_len=5)[0] == [("99.htm", "new")]


def test_repeated_new_link_is_returned_once_and_resets_the_streak(spark):
    cards = [card(7), card(0), card(1), card(7), card(2), card(3), card(98)]
    pages = [(1, 1, T, 200, page(*cards))]
    assert run(spark, pages, state_for(0, 1, 2, 3), run_len=3)[0] == [("7.htm", "new"), ("98.htm", "new")]


def test_missing_prices_never_count_as_unchanged(spark):
    pages = [(1, 1, T, 200, page(card(1, price=""), '<a class="cl9xa" href="/xe/2.htm">no price</a>', card(3)))]
    state = [("https://oto.raovat.example/xe/1.htm", ""), ("https://oto.raovat.example/xe/2.htm", None),
             ("https://oto.raovat.example/xe/3.htm", "100 đ")]
    assert run(spark, pages, state)[0] == [("2.htm", "changed")]


@pytest.mark.parametrize("reader", ["page_cards", "first_texts", "text_per_selector"])
def test_tasks_hold_what_few_pages_give_at_once(spark, monkeypatch, reader):
    # Made-up pages that give 50 KB of text each, 200 MB in all; beside it each tells how many MB the task has in use by then.
    used = lambda: str(int(open("/proc/self/statm").read().split()[1]) * 4096 // 10**6)
    text = lambda: "x" * 50_000
    read = {
        "page_cards": lambda *_: [(used(), text())], "first_texts": lambda *_: {"mb": used(), "text": text()},
        "text_per_selector": lambda _: {("tag", used(), text()): "text"},
    }
    monkeypatch.setattr(html, reader, read[reader])
    pages = spark.range(0, 4_000, 1, 1).select("id", F.lit("page").alias("html"))
    anything = html.Selector("a", "class", "a")
    found = {
        "page_cards": lambda: html.scan_cards(pages, anything, anything, ["id"]).select(F.col("href").alias("mb"), "price_text"),
        "first_texts": lambda: pages.select(html.extract_fields("html", {"mb": anything, "text": anything}).alias("f")).select("f.*"),
        "text_per_selector": lambda: html.scan_selectors(pages, ["id"]).select(F.col("attribute").alias("mb"), "value"),
    }[reader]()
    mb = F.col("mb").cast("int")
    assert found.agg(F.max(mb) - F.min(mb)).first()[0] < 80
