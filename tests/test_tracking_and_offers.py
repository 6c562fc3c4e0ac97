"""Ad histories, availability, lost ads, one spelling and best offers against SQL and plain loops."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotwatch.functions.layout import DEFAULT_LAYOUT as L
from lotwatch.operators.cleaning import LISTING_COLUMNS, LISTING_DDL
from lotwatch.operators.skyline import unbeaten
from lotwatch.plans import offers, tracking
from lotwatch.plans.sql import reference_sql
from lotwatch.sources import versions
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.html_reference import page_cards

REPORTS = [
    ("listing_history", tracking.run_listing_history),
    ("recover_lost_ads", tracking.run_recover_lost_ads),
    ("best_offers", offers.run_best_offers),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_reference_sql(spark, scale, name, build):
    d = data_dir(scale)
    assert assert_same_rows(build(spark, d), d, reference_sql(name)) > 0


def test_history_gives_past_listings(spark):
    history = tracking.run_listing_history(spark, data_dir("sf0.01")).cache()
    moment = history.agg(F.percentile_approx(F.col("valid_from").cast("long"), 0.5)).first()[0]
    at = spark.range(1).select(F.timestamp_seconds(F.lit(moment)).cast("string")).first()[0]
    past = tracking.listings_at(history, at)
    assert past.columns == list(LISTING_COLUMNS)
    known = history.where(F.col("valid_from") <= at).select("link").distinct().count()
    assert past.count() == past.select("link").distinct().count() == known > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_availability_equals_a_plain_loop(spark, scale):
    read = lambda name, *cols: pq.read_table(f"{data_dir(scale)}/{name}.parquet", columns=list(cols)).to_pylist()
    seen, statuses = {}, defaultdict(lambda: defaultdict(set))
    for page in read("index_pages", "scan_id", "html"):
        for href, _ in page_cards(page["html"], L.card, L.card_price) if page["html"] else []:
            if href:
                seen[L.origin + href] = max(seen.get(L.origin + href, 0), page["scan_id"])
    for page in read("detail_pages", "link", "scan_id", "status_code"):
        statuses[page["link"]][page["scan_id"]].add(page["status_code"])
    want = set()
    for link in {r["link"] for r in read("listings", "link")} | set(seen) | set(statuses):
        gone = [s for s, codes in statuses[link].items() if 404 in codes and not any(c and 200 <= c <= 299 for c in codes)]
        removed = min((s for s in gone if link not in seen or s >= seen[link]), default=None)
        want.add((link, seen.get(link), removed, "removed" if removed else "listed" if link in seen else "unseen"))
    got = [tuple(r) for r in tracking.run_track_availability(spark, data_dir(scale)).collect()]
    assert len(got) == len(want) and set(got) == want
    assert {status for *_, status in want} == {"removed", "listed", "unseen"}


def province(text: str) -> str:
    plain = "".join(c for c in unicodedata.normalize("NFD", text.lower().replace("đ", "d")) if not unicodedata.combining(c))
    name = " ".join("".join(c if c.isalnum() else " " for c in plain).split())
    name = re.sub(r"^(tp|thanh pho|tinh) (?=.)", "", name)
    return "ho chi minh" if name == "hcm" else name


@pytest.mark.parametrize("scale", ["sf0.01", "odd", None])
def test_one_spelling_per_name(spark, scale):
    if scale is None:  # made-up listings, no two spellings alike
        names = [("Kia", "K3", "TP.HCM"), ("KIA ", "k3", "Hồ Chí Minh"), ("kia", "K3 ", "Tp Hồ Chí Minh"), ("Kia", "K 3", "Hồ  Chí Minh"), ("Mazda", "K3", "Tỉnh Đắk-Lắk"), ("Mazda", "K3", "Dak Lak"), ("Mazda", "3", "Tinh")]
        rows = [(str(k), None, 1, 1, brand, model, 2020, place, "t", "f") for k, (brand, model, place) in enumerate(names)]
    else:
        rows = [tuple(r[c] for c in LISTING_COLUMNS) for r in pq.read_table(f"{data_dir(scale)}/listings.parquet").to_pylist()]
    tidy = lambda text: " ".join(text.split())
    keys = {
        4: lambda r: tidy(r[4]).lower(),
        5: lambda r: (tidy(r[4]).lower(), tidy(r[5]).lower()),
        7: lambda r: province(r[7]),
    }
    votes = {at: defaultdict(Counter) for at in keys}
    for r in rows:
        for at, key in keys.items():
            votes[at][key(r)][tidy(r[at])] += 1
    chosen = {at: {key: min(names, key=lambda n: (-names[n], n)) for key, names in groups.items()} for at, groups in votes.items()}
    want = Counter(tuple(chosen[at][keys[at](r)] if at in keys else value for at, value in enumerate(r)) for r in rows)
    once = offers.standardize_listings(spark.createDataFrame(rows, LISTING_DDL))
    assert Counter(map(tuple, once.collect())) == want
    assert Counter(map(tuple, offers.standardize_listings(once).collect())) == want


def test_unbeaten_rows_of_a_large_group(spark):
    rng = random.Random(4)
    rows = [("g" if k % 3 else "h", rng.randrange(40), rng.randrange(40), rng.randrange(6), k) for k in range(600)]
    rows += [(f"{k}", 1, 1, 1, k) for k in range(5)]
    beats = lambda a, b: a[0] == b[0] and a[1] <= b[1] and a[2] <= b[2] and a[3] >= b[3] and a[1:4] != b[1:4]
    want = {b[4:] + b[:1] for b in rows if not any(beats(a, b) for a in rows)}
    got = unbeaten(spark.createDataFrame(rows, "g string, price int, km int, year int, k int"), ["g"], ("price", "km"), "year")
    assert {(r.k, r.g) for r in got.collect()} == want
