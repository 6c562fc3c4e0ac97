"""Fingerprints of made-up texts against the terms that the texts have in common."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwatch.llm.fingerprints import BIN_BITS, fingerprint, lexicon, likeness

SCHEMA = "doc_id long, text string, fingerprint string, part int"


def made_up_texts() -> list[str]:
    rng = random.Random(11)
    words = [f"w{k}" for k in range(3000)]
    return [" ".join(["the", "of", *rng.choices(words, k=rng.choice([30, 100, 400]))]) for _ in range(200)]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(k, text, "own", 1) for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (900, None, "", 0), (901, " \n", "", 0)], SCHEMA).repartition(4)


def test_lexicon_keeps_a_band_of_frequencies(texts):
    made_up = [set(text.split()) for text in made_up_texts()]
    counts = {w: sum(w in t for t in made_up) for t in made_up for w in t}
    kept = np.unpackbits(lexicon(texts, rarest=3 / 202, commonest=0.5))
    wanted = sum(3 <= n <= 101 for n in counts.values())
    assert len(kept) == 1 << BIN_BITS and wanted - 5 <= kept.sum() <= wanted  # a few words can share a bin


def test_likeness_follows_common_terms(spark, texts):
    terms = lexicon(texts, rarest=0, commonest=0.5)
    rng, rows = random.Random(12), []
    for text in made_up_texts():
        words = text.split()
        for share in (0, 0.1, 0.5, 1):
            other = [w if rng.random() >= share else f"w{rng.randrange(3000)}" for w in words]
            a, b = set(words) - {"the", "of"}, set(other) - {"the", "of"}
            rows.append((text, " ".join(rng.sample(other, len(other))), len(a & b) / len(a | b)))
    pairs = spark.createDataFrame(rows, "one string, other string, wanted double")
    prints = [fingerprint(F.col(name), terms) for name in ("one", "other")]
    found = pairs.select("wanted", likeness(*prints).alias("found")).collect()
    errors = [abs(r.found - r.wanted) for r in found]
    assert sum(errors) / len(errors) < 0.06 and max(errors) < 0.45
    assert all(r.found == 1 for r in found if r.wanted == 1)


def test_odd_texts_have_fingerprints(spark, texts):
    terms = lexicon(texts, rarest=0, commonest=0.5)
    rows = [(1, None), (2, ""), (3, " \t"), (4, "the of"), (5, "THE  of"), (6, "x" * 700_000), (7, "the")]
    got = {r.k: r for r in spark.createDataFrame(rows, "k int, text string").select("k", fingerprint(F.col("text"), terms).alias("f")).collect()}
    assert got[1].f == got[2].f == got[3].f and got[4].f == got[5].f
    assert len({r.f for r in got.values()}) == 4
    pairs = spark.createDataFrame([(got[1].f, got[2].f), (got[4].f, got[6].f), (None, got[4].f)], "a string, b string")
    assert [r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect()] == [1, 0, 0]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    terms = lexicon(empty)
    assert not terms.any() and empty.select(fingerprint(F.col("text"), terms)).count() == 0
