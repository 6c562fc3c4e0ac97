"""The language of web pages, from their text, markup, address and host together.

Four kinds of evidence are fused by Bayes' rule: the likelihood of the page's words under each
language's word counts; the language that the markup declares; the last part of the host name; and
how often the other pages of the same host are in each language. How far a declaration or a suffix can be
trusted is measured, by counting how often each goes with each language of the text. Host priors are
smoothed step by step: a host's counts are topped up with those of its domain, and these with
those of all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.hashing import slices
from lotwatch.llm.main_text import extract
from lotwatch.sources.tables import read_table

BINS = 1 << 16
# Pages that the next wider group counts for in a host's prior.
SMOOTHING = 5.0
# Weight of one word in the text's likelihood; words of a text do not vary independently.
WORD_WEIGHT = 0.5


def learn_words(docs: DataFrame, bins: int = BINS) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` (text, lang) and the log probability of each word bin in each of them.

    Words are counted over all documents with a language and a text. The result has one row per
    language, of which there can be some hundreds at most.
    """
    counts = (
        docs.where("lang is not null and text is not null")
        .select("lang", "text")
        .mapInArrow(lambda batches: _count_words(batches, bins), "lang string, bin int, words long")
        .groupBy("lang", "bin")
        .agg(F.sum("words").alias("words"))
        .toArrow()
    )
    names = sorted(set(counts.column("lang").to_pylist()))
    table = np.zeros((len(names), bins))
    rows = pc.index_in(counts.column("lang"), pa.array(names, pa.string())).to_numpy()
    table[rows, counts.column("bin").to_numpy()] = counts.column("words").to_numpy()
    everywhere = table.sum(axis=0) + 1
    table += everywhere / everywhere.sum() * bins / 16
    return names, np.log(table / table.sum(axis=1, keepdims=True))


def identify_language(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, lang, probability, text_lang and declared.

    lang is the most probable of the languages found in ``docs``, text_lang the one the words alone
    suggest, declared the primary part of the markup's lang attribute. A page without text, markup or address is judged by
    what is left, in the end by the language of most pages; ties go to the first language in
    alphabetical order. Without any known language, lang and probability are null.
    """
    names, weights = learn_words(docs)
    if not names:
        none = F.lit(None)
        return pages.select(
            "page_id",
            "url",
            none.cast("string").alias("lang"),
            none.cast("double").alias("probability"),
            none.cast("string").alias("text_lang"),
            none.cast("string").alias("declared"),
        )
    langs = F.array(*[F.lit(name) for name in names])
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    read = (
        pages.select("page_id", "url", "html")
        .mapInArrow(
            lambda batches: _read_pages(batches, weights),
            "page_id long, url string, declared string, likelihood array<double>",
        )
        .withColumn("host", host)
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
        .withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1))
        .withColumn("text_at", _best("likelihood"))
        .checkpoint()
    )
    told = F.aggregate("likelihood", F.lit(0.0), lambda s, x: s + F.abs(x)) > 0
    spoken = read.withColumn("at", F.when(told, F.col("text_at")))

    def counted(*keys: str, name: str) -> DataFrame:
        """How many pages with equal keys have a text in each language."""
        sums = [F.count(F.when(F.col("at") == k, 1)).cast("double") for k in range(len(names))]
        return spoken.groupBy(*[F.col(key).alias(f"{name}_{key}") for key in keys]).agg(F.array(*sums).alias(name))

    def given(joined: DataFrame, key: str) -> DataFrame:
        counts = counted(key, name=f"by_{key}")
        return joined.join(counts, F.col(key).eqNullSafe(F.col(f"by_{key}_{key}")), "left").drop(f"by_{key}_{key}")

    every = counted(name="all").select(F.col("all").alias("everywhere"))
    total = [float(x) for x in every.first().everywhere]
    joined = spoken
    for key in ("declared", "suffix", "domain", "host"):
        joined = given(joined, key)
    all_pages = F.array(*[F.lit(x) for x in total])

    def others(counts: str, k: Column) -> Column:
        """Pages counted, without the page itself."""
        return F.get(F.col(counts), k) - F.when(F.col("at") == k, 1.0).otherwise(0.0)

    def size(counts: str) -> Column:
        return F.aggregate(counts, F.lit(0.0), lambda s, x: s + x) - F.when(F.col("at").isNotNull(), 1.0).otherwise(0.0)

    pages_in_all = float(sum(total))

    def fused(k: Column) -> Column:
        overall = (F.get(all_pages, k) + 1) / (pages_in_all + len(names))
        domain = (others("by_domain", k) + SMOOTHING * overall) / (size("by_domain") + SMOOTHING)
        prior = (others("by_host", k) + SMOOTHING * domain) / (size("by_host") + SMOOTHING)
        evidence = F.log(prior) + F.get(F.col("likelihood"), k)
        for key in ("declared", "suffix"):
            seen = (others(f"by_{key}", k) + SMOOTHING * overall) / (F.get(all_pages, k) + SMOOTHING)
            evidence += F.when(F.coalesce(F.col(key), F.lit("")) != "", F.log(seen)).otherwise(0.0)
        return evidence

    scored = joined.withColumn("score", F.transform(F.sequence(F.lit(0), F.lit(len(names) - 1)), fused))
    top = F.array_max("score")
    return scored.select(
        "page_id",
        "url",
        F.get(langs, _best("score")).alias("lang"),
        (1 / F.aggregate("score", F.lit(0.0), lambda s, x: s + F.exp(x - top))).alias("probability"),
        F.get(langs, F.col("at")).alias("text_lang"),
        "declared",
    )


def run_identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every stored page, with word counts from the documents table."""
    return identify_language(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))


def _best(scores: str) -> Column:
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def _count_words(batches: Iterator[pa.RecordBatch], bins: int) -> Iterator[pa.RecordBatch]:
    """Words of each language and bin in one task."""
    table: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for at, part in slices(batch.column("text")):
            places = part.words(fold_case=True) % np.uint64(bins)
            owners = np.repeat(langs[at : at + len(part.n_words)], part.n_words)
            for lang in set(langs[at : at + len(part.n_words)]):
                counts = np.bincount(places[owners == lang].astype(np.int64), minlength=bins)
                table[lang] = table.get(lang, 0) + counts
    for lang, counts in table.items():
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(some), pa.string()), pa.array(some, pa.int32()), pa.array(counts[some], pa.int64())],
            ["lang", "bin", "words"],
        )


def _read_pages(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The declared language of each page, and the log likelihood of its main text in every language."""
    for batch in batches:
        html = batch.column("html")
        declared = pc.extract_regex(html, r"(?i)<html[^>]*?\slang\s*=\s*[\"']?(?P<lang>[a-z]+)")
        texts = pa.array([extract(page) for page in html.to_pylist()], pa.string())
        scores = np.zeros((len(batch), len(weights)))
        for at, part in slices(texts):
            places = (part.words(fold_case=True) % np.uint64(weights.shape[1])).astype(np.int64)
            for k, row in enumerate(weights):
                sums = np.concatenate([[0.0], np.cumsum(row[places])])
                scores[at : at + len(part.n_words), k] = WORD_WEIGHT * np.diff(sums[part.first_word])
        offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(weights))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("page_id").cast(pa.int64()),
                batch.column("url"),
                pc.utf8_lower(pc.struct_field(declared, "lang")),
                pa.ListArray.from_arrays(offsets, pa.array(scores.ravel())),
            ],
            ["page_id", "url", "declared", "likelihood"],
        )
