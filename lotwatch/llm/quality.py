"""Quality rules for documents, and a verdict from n-gram counts of trusted and of all documents.

Words and pairs of neighbouring words are hashed into a fixed number of bins. The bins are counted
over every document and over trusted ones, which gives two multinomials. A document's score is the
logarithm of the ratio of its likelihoods under both, divided by its number of n-grams: 0 for an
average document, higher for text like the trusted one. Weights are whole numbers, so that sums do
not depend on the order of rows and every run decides alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.words import SPACES, letting, words_of
from lotwatch.sources.tables import read_table

BINS = 1 << 16
# Lowest mean log-likelihood ratio per n-gram of a kept document.
LEAST_SCORE = -0.045

# Labelled documents that the trusted multinomial is fitted on, at most. Their ids go to every task.
TRUSTED_DOCS = 200_000

# Weight, in n-grams per bin, of the belief that trusted text is like all text; it keeps rare n-grams from deciding.
PRIOR = 20

SYMBOLS = "#*$%&|<>"
WINDOW = 8
_UNIT = 1_000_000


FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_quality(
    docs: DataFrame, labels: DataFrame, bins: int = BINS, least_score: float = LEAST_SCORE, trusted_docs: int = TRUSTED_DOCS
) -> DataFrame:
    """``docs`` with the column ``quality``: a struct of figures, score, base_failed and kept.

    Figures: n_words, word_chars (code points in words), n_symbols (characters of #*$%&|<>),
    n_dup_lines (lines with a word that equal an earlier line) and n_repeat_words (words in runs of
    eight that the text has twice or more). base_failed: under 20 words, or over 30 % of the words
    in such runs. kept: base_failed is false and the score is at least ``least_score``.

    Trusted are documents labelled with quality 1 and toxic 0, or ``trusted_docs`` of them chosen by a hash
    of their doc_id where there are more; all documents count for the corpus. With no trusted document, or for a
    document without words, the score is 0. A null text has no words. Repeated rows are judged one by one. An
    existing column named quality is replaced.
    """
    weights = F.split(F.lit(",".join(map(str, _weights(docs, labels, bins, trusted_docs)))), ",").cast("array<long>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    measured = letting(
        _word_hashes(text),
        lambda h: F.struct(
            F.size(h).cast("long").alias("n_words"),
            F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            letting(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(h).cast("long").alias("n_repeat_words"),
            F.coalesce(
                letting(
                    _bins(h, bins),
                    lambda b: F.try_divide(F.aggregate(b, F.lit(0).cast("long"), lambda s, x: s + weights[x]), F.size(b) * F.lit(float(_UNIT))),
                ),
                F.lit(0.0),
            ).alias("score"),
        ),
    )
    m = F.col("quality")
    failed = (m.n_words < 20) | (100 * m.n_repeat_words > 30 * m.n_words)
    # Exploding an array of one keeps later filters and selections from working the figures out again.
    return docs.drop("quality").select("*", F.explode(F.array(measured)).alias("quality")).withColumn(
        "quality", m.withField("base_failed", failed).withField("kept", ~failed & (m.score >= least_score))
    )


def run_judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict of every document."""
    judged = judge_quality(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "labels")
    )
    return judged.select("doc_id", *[f"quality.{name}" for name in [*FIGURES, "base_failed", "kept", "score"]])


def count_bins(docs: DataFrame, labels: DataFrame, bins: int, trusted_docs: int) -> DataFrame:
    """Per bin: its n-grams in all documents (every) and in the trusted ones (good)."""
    known = labels.where("quality = 1 and toxic = 0 and doc_id is not null").select(F.col("doc_id").alias("trusted_id")).distinct()
    trusted = F.broadcast(known.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(trusted_docs))
    return (
        docs.select("doc_id", "text")
        .join(trusted, F.col("doc_id") == F.col("trusted_id"), "left")
        .select("trusted_id", F.explode(letting(_word_hashes(F.col("text")), lambda h: _bins(h, bins))).alias("bin"))
        .groupBy("bin")
        .agg(F.count("*").alias("every"), F.count("trusted_id").alias("good"))
    )


def _weights(docs: DataFrame, labels: DataFrame, bins: int, trusted_docs: int) -> list[int]:
    """Per bin, the log ratio of its smoothed frequency in trusted and in all documents, in millionths."""
    counts = count_bins(docs, labels, bins, trusted_docs).collect()
    every, good = sum(row.every for row in counts), sum(row.good for row in counts)
    weights = [0] * bins
    for row in counts if good else []:
        weights[row.bin] = round(_UNIT * math.log((row.good + PRIOR) / (row.every * good / every + PRIOR)))
    return weights


def _word_hashes(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def _bins(hashes: Column, bins: int) -> Column:
    """The bin of every word, and of every word with the one after it."""
    following = F.slice(hashes, F.lit(2), F.greatest(F.size(hashes), F.lit(1)))
    return F.concat(
        F.transform(hashes, lambda h: F.pmod(h, F.lit(bins)).cast("int")),
        F.zip_with(hashes, following, lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(bins)).cast("int")),
    )


def _repeated_words(hashes: Column) -> Column:
    """Words inside runs of WINDOW words that occur twice or more."""
    count = F.size(hashes) - (WINDOW - 1)
    runs = F.when(
        count > 1, F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda k: F.xxhash64(F.slice(hashes, k, F.lit(WINDOW))))
    )
    return F.coalesce(letting(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), _covered(r))), F.lit(0))


def _covered(runs: Column) -> Column:
    placed = F.array_sort(F.transform(runs, lambda r, k: F.struct(r.alias("run"), k.alias("at"))))
    again = letting(
        placed,
        lambda p: F.filter(
            p, lambda x, k: (F.get(p, k - 1).run == x.run) | F.coalesce(F.get(p, k + 1).run == x.run, F.lit(False))
        ),
    )
    return F.aggregate(
        F.array_sort(F.transform(again, lambda x: x.at)),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda s, at: F.struct(
            (at + WINDOW).alias("end"), (s.words + at + WINDOW - F.greatest(s.end, at)).alias("words")
        ),
        lambda s: s.words,
    )
