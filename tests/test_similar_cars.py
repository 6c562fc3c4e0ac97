"""Nearest listings, early stops and relearned selectors against plain loops."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotwatch.functions.html import Selector
from lotwatch.functions.layout import DEFAULT_LAYOUT as L
from lotwatch.operators.nearest import nearest_rows
from lotwatch.plans import crawl, offers, relearn, scan_replay
from lotwatch.plans.sql import reference_sql
from lotwatch.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.html_reference import first_texts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_cars_match_reference_sql(spark, scale):
    assert assert_same_rows(offers.run_similar_cars(spark, data_dir(scale)), data_dir(scale), reference_sql("similar_cars")) > 0


@pytest.mark.parametrize("block_rows", [1, 7, 60, 10_000])
def test_nearest_rows_across_blocks(spark, block_rows):
    rng = random.Random(block_rows)
    rows = [("ab"[k % 9 == 0], f"k{k}", rng.choice([5, 5, rng.randrange(300)]), rng.choice([1, 2, 3, 30]), k) for k in range(250)]
    rows += [("alone", "x", 1, 1, 1), ("pair", "y", 1, 1, 1), ("pair", "z", 900, 9, 1)]
    want = set()
    for g, key, number, step, price in rows:
        others = sorted((abs(number - r[2]) + 20 * abs(step - r[3]), r[1], r[4]) for r in rows if r[0] == g and r[1] != key)
        want |= {(key, price, rank, near, near_price, d) for rank, (d, near, near_price) in enumerate(others[:5], 1)}
    df = spark.createDataFrame(rows, "g string, key string, km int, year int, price int")
    got = nearest_rows(df, ["g"], "key", "km", "year", 20, 5, "price", block_rows).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_early_stops_equal_a_crawl_run_by_run(spark, scale):
    index_pages, detail_pages, state = (read_table(spark, data_dir(scale), t) for t in ("index_pages", "detail_pages", "price_state"))
    fetched = defaultdict(dict)
    for r in sorted(crawl.detail_prices(detail_pages).collect(), key=lambda r: (r.fetched_at, r.price_text is not None, r.price_text or "")):
        fetched[r.scan_id][r.link] = r.price_text
    scan = crawl.PageScan(index_pages)
    pages, cards = defaultdict(set), defaultdict(list)
    for r in scan.usable_pages().collect():
        pages[r.scan_id].add(r.page_no)
    for r in sorted(scan.usable_cards().collect(), key=lambda r: (r.page_no, r.pos)):
        cards[r.scan_id].append(r)
    found, want = {}, {}
    for length in (0, 3, 10, 40):
        known, read, stopped, found[length] = {r.link: r.price_text for r in state.collect()}, 0, 0, set()
        for run in sorted(pages):
            streak, last, refresh = 0, None, set()
            for card in cards[run]:
                same = card.link in known and card.price_text is not None and known[card.link] == card.price_text
                streak = streak + 1 if same else 0
                if not same:
                    refresh.add(card.link)
                if length and streak == length:
                    last = card.page_no
                    break
            stopped += last is not None
            read += len([p for p in pages[run] if last is None or p <= last])
            found[length] |= {(run, link) for link in refresh}
            known.update({link: fetched[run][link] for link in refresh if link in fetched[run]})
        want[length] = (read, stopped, len(found[length]), len(found[0] - found[length]))
    got = scan_replay.tune_early_stop(spark, index_pages, detail_pages, state, lengths=(3, 10, 40)).collect()
    assert len(got) == 4 and {r.stop_after: tuple(r)[1:] for r in got} == want


def test_relearned_elements_of_renamed_pages(spark):
    d = data_dir("sf0.01")
    pages, raw = read_table(spark, d, "detail_pages"), read_table(spark, d, "raw_ads")
    before = {r.field: tuple(r) for r in relearn.relearn_selectors(pages, raw).collect()}
    renamed = pages.withColumn("html", F.replace(F.replace("html", F.lit("pv7dd"), F.lit("zz9")), F.lit("adr5q"), F.lit("q-new")))
    learned = relearn.relearn_selectors(renamed, raw)
    after = {r.field: tuple(r) for r in learned.collect()}
    assert set(before) == set(relearn.PAGE_FIELDS)
    assert before["price_text"][1:4] == ("b", "class", "pv7dd") and after["price_text"] == ("price_text", "b", "class", "zz9", *before["price_text"][4:])
    layout = relearn.relearned_layout(learned)
    prices = lambda p, l: sorted(map(str, crawl.detail_prices(p, l).collect()))
    assert prices(renamed, layout) == prices(pages, L) != prices(renamed, L)

    # Hits of the winning elements, counted page by page.
    latest = {r["link"]: r for r in sorted(pq.read_table(f"{d}/raw_ads.parquet").to_pylist(), key=lambda r: r["fetched_at"])}
    hits, known = Counter(), Counter()
    for page in {tuple(r.values()) for r in pq.read_table(f"{d}/detail_pages.parquet").to_pylist()}:
        html, values = page[-1], latest.get(page[0])
        for field in ("price_text", "brand", "mfg_year_text") if html is not None and values else ():
            if (values[field] or "").strip():
                _, tag, attribute, value, *_ = before[field]
                known[field] += 1
                hits[field] += first_texts(html, {"it": Selector(tag, attribute, value, attribute == "itemprop")}).get("it") == values[field].strip()
    assert {f: before[f][4:] for f in known} == {f: (hits[f], known[f]) for f in known}
