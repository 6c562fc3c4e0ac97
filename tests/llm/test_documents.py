"""Document operators against brute force on small texts that the tests make up, odd rows included."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from lotwatch.llm import mixing, ngram_join, quality, repeats
from lotwatch.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n long, node long, version long, quality string, copies int"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Near and exact copies, a passage that many share, repeated rows and ids, blank and long texts."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(rng.choices(words, k=30))
    texts: list[tuple[int | None, str | None]] = []
    for k in range(60):
        base = rng.choices(words, k=rng.choice([3, 5, 12, 40, 90]))
        texts.append((len(texts), " ".join(base)))
        for _ in range(rng.choice([0, 0, 1, 5])):
            changed = list(base)
            for _ in range(rng.choice([0, 1, 2])):
                changed[rng.randrange(len(changed))] = rng.choice(words).upper()
            texts.append((len(texts), "\n".join(changed) if k % 2 else " ".join(changed)))
        if k % 4 == 0:
            texts.append((len(texts), f"{' '.join(rng.choices(words, k=10))} {passage} {' '.join(rng.choices(words, k=10))}"))
    texts += [(900, None), (901, ""), (902, " \n\t"), (903, "é ü x"), (904, "x" * 700_000 + " end"), texts[3], texts[3], (5, "another text of id five")]
    return [*texts, (None, "no id here but words"), (None, passage)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{(i or 0) % 4}" if i != 7 else None, 1, 2, 3, "q", 4) for i, t in made_up_texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ngram_components_equal_all_pairs(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = []
    for _, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets.append({tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    groups = collections.defaultdict(list)
    for k, (doc_id, _) in enumerate(rows):
        groups[find(k)].append(doc_id)
    smallest = {k: min((i for i in ids if i is not None), default=None) for k, ids in groups.items()}
    want = collections.Counter((rows[k][0], len(sets[k]), smallest[find(k)]) for k in range(len(rows)))
    got = collections.Counter(tuple(r)[:3] for r in ngram_join.ngram_components(docs).collect())
    assert got == want
    assert sum(len(ids) > 1 for ids in groups.values()) > 5


def test_one_document_of_each_group_stays(docs):
    groups = ngram_join.ngram_components(docs)
    kept = ngram_join.one_per_group(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {r.component_id for r in groups.where("doc_id = component_id").collect()} <= ids | {None}
    assert {900, 901, 902} <= ids


def test_texts_without_repeats_stay_whole(spark):
    # Two made-up documents that share nothing, so no slice of texts has a place to report.
    texts = [(k, " ".join(f"{k}word{n}" for n in range(20 + 300 * k))) for k in range(2)]
    rows = repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_words, r.n_removed) for r in rows) == [(k, text, 20 + 300 * k, 0) for k, text in texts]


def test_repeats_equal_brute_force(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    first: dict = {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - 12):
            if doc_id is not None:
                key = tuple(words[k : k + 13])
                first[key] = min(first.get(key, doc_id), doc_id)
    want = collections.Counter()
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 12):
            source = first.get(tuple(words[k : k + 13]))
            if source is not None and (doc_id is None or source < doc_id):
                gone.update(range(k, k + 13))
        want[(doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))] += 1
    cut = repeats.remove_repeats(docs)
    assert [c for c in docs.columns if c not in cut.columns] == []
    got = collections.Counter((r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in cut.collect())
    assert got == want
    assert sum(n for (_, _, removed, _), n in want.items() if removed) > 10


def test_quality_figures_equal_brute_force(spark, docs):
    extra = spark.createDataFrame([(950, "a b c d e f g h i j\n" * 4 + "# $5 | <b>\nx\nx\n \n \n")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(extra)
    labels = spark.createDataFrame([(k, 1, 0) for k in range(0, 60, 2)] + [(None, 1, 0)], "doc_id long, quality int, toxic int")
    for r in quality.judge_quality(rows, labels).collect():
        text, q = r.text or "", r.quality
        words = WORD.findall(text)
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts, covered, seen, repeated = collections.Counter(runs), set(), set(), 0
        for k, run in enumerate(runs):
            if counts[run] > 1:
                covered.update(range(k, k + 8))
        for line in text.split("\n"):
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        symbols = sum(c in "#*$%&|<>" for c in text)
        assert (q.n_words, q.word_chars, q.n_symbols) == (len(words), sum(map(len, words)), symbols)
        assert (q.n_dup_lines, q.n_repeat_words) == (repeated, len(covered))
        assert q.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert q.kept == (not q.base_failed and q.score >= quality.LEAST_SCORE)


def test_quality_without_trusted_documents_rejects_by_rules_alone(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    judged = quality.judge_quality(docs, labels)
    assert judged.where("quality.score <> 0 or quality.kept = quality.base_failed").count() == 0


def test_quality_keeps_texts_out_of_shuffles(spark, docs):
    # Every document counts for the corpus, but its text must not travel to meet its label.
    labels = spark.createDataFrame([(3, 1, 0)], "doc_id long, quality int, toxic int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = quality.count_bins(docs, labels, quality.BINS, 10)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_quality_counts_every_trusted_document(spark):
    rows = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id") % 1000).alias("text"))
    labels = rows.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    # Trusted text is all text here, so no word speaks for or against a document.
    assert quality.judge_quality(rows, labels).where("quality.score <> 0").count() == 0


def test_quality_tells_held_out_labels_apart(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    judged = quality.judge_quality(spark.read.parquet(f"{sf01}/documents.parquet"), labels.where("doc_id % 2 = 1"))
    held_out = judged.select("doc_id", F.col("quality").alias("q")).join(labels.where("doc_id % 2 = 0"), "doc_id").where("not q.base_failed")
    share = {r.quality: r.kept for r in held_out.groupBy("quality").agg(F.avg(F.col("q.kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97 and share[0] < 0.15


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again)) and len(rows) == docs.count()
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        assert r.size == len(WORD.findall(r.row.text or "")) and 0 <= r.copies <= 2 and r.taken == r.size * r.copies
        sizes[r.row.source] += r.size
        taken[r.row.source] += r.taken
        target[r.row.source] = r.target
    left, open_sources, want = 1.5 * sum(sizes.values()), dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1, 5, 2, 1])), {}
    while True:
        share = {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
        full = [s for s in share if share[s] > 2 * sizes[s]]
        if not full:
            want |= share
            break
        for s in full:
            want[s] = 2 * sizes[s]
            left -= want[s]
            del open_sources[s]
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 0.05 * want[s] + 3 for s in want)


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert ngram_join.ngram_components(empty).count() == 0
    assert ngram_join.one_per_group(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    assert quality.judge_quality(empty, labels).count() == 0
    assert mixing.mix_sources(empty).count() == 0


def test_connected_components_of_paths_and_stars(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (None, 3), (300, 299)]
    links += [(k, 500) for k in range(400, 460)]  # the hub is the largest node
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)} | {300: 299, 299: 299} | {k: 400 for k in [*range(400, 460), 500]}
    assert dict(map(tuple, found.collect())) == want and found.count() == len(want)
