"""Finding the elements of an ad page again after the site has renamed them.

Stored ads tell what most pages say: the element whose text equals the known title on most pages carries the
title. No page is shuffled; each gives the hashes of its elements' texts, which are joined to those of the known values.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.html import Selector, scan_selectors
from lotwatch.functions.layout import DEFAULT_LAYOUT, SiteLayout
from lotwatch.operators.cleaning import RAW_FIELDS, latest_per_key, row_order_key
from lotwatch.operators.joins import hold
from lotwatch.operators.partitions import spread_for_cpu
from lotwatch.sources.tables import read_table

PAGE_FIELDS = [f for f in RAW_FIELDS if f != "link"]
# White space at either end of a text, Unicode's included.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def known_values(raw: DataFrame) -> DataFrame:
    """The page fields of each link's latest row that are not blank: link, field and text_hash."""
    rows = raw.select("link", "fetched_at", *PAGE_FIELDS)
    latest = latest_per_key(rows, ["link"], row_order_key(rows), PAGE_FIELDS)
    texts = F.array(*[F.struct(F.lit(f).alias("field"), F.regexp_replace(f, _OUTER_SPACE, "").alias("text")) for f in PAGE_FIELDS])
    return latest.select("link", F.inline(texts)).where("text <> ''").select("link", "field", F.sha2("text", 256).alias("text_hash"))


def relearn_selectors(detail_pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Per ad field, the selector whose text equals the known value on most pages.

    A selector is a tag with one class or one itemprop. hits counts the pages where its first element has the known
    value, pages all those with a known value. Ties go to the smallest tag, attribute and value. Identical page rows count once.
    """
    known = hold(known_values(raw))
    stored = detail_pages.where("html is not null")
    page = F.sha2(F.to_json(F.struct(*[F.col(c) for c in stored.columns]), {"ignoreNullFields": "false"}), 256)
    pages = spread_for_cpu(stored).select("link", page.alias("page"), "html")
    counts = pages.select("link", "page").distinct().join(known, "link").groupBy("field").agg(F.count("*").alias("pages"))
    matches = scan_selectors(pages, ["link", "page"]).join(known, ["link", "text_hash"])
    hits = matches.groupBy("field", "tag", "attribute", "value").agg(F.count_distinct("page").alias("hits"))
    best = hits.groupBy("field").agg(F.min(F.struct((-F.col("hits")).alias("less"), "tag", "attribute", "value")).alias("best"))
    return best.join(counts, "field").select("field", "best.tag", "best.attribute", "best.value", (-F.col("best.less")).alias("hits"), "pages")


def relearned_layout(selectors: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT, min_share: float = 0.5) -> SiteLayout:
    """``layout`` with the relearned element of each field that has one on at least ``min_share`` of its pages."""
    sure = selectors.where(F.col("hits") >= F.col("pages") * min_share).collect()
    found = {r.field: Selector(r.tag, r.attribute, r.value, exact=r.attribute == "itemprop") for r in sure}
    return replace(layout, detail_fields={**layout.detail_fields, **found})


def run_relearn_selectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relearn_selectors(read_table(spark, tables_dir, "detail_pages"), read_table(spark, tables_dir, "raw_ads"))
