"""Near-duplicate documents by the Jaccard similarity of their word n-grams, exactly.

All n-grams stand in one global order, by the range of their 64-bit hash. The order is cut into
fragments, and every document's n-gram set is cut with it. One task takes a fragment of all
documents and counts, for that fragment alone, which of its n-grams other documents have too.
The partial counts are summed per document: a document that shares less than the wanted part of
its set with all others together can have no partner, and most of a corpus ends there.

For the rest, the sets are put rarest n-gram first. Two similar sets must share an n-gram among
their first few, so only documents that meet there are compared: the overlap of a pair is counted
fragment by fragment and summed. Documents that meet are first compared with one hub, the one with
the fewest n-grams of its own; after linked documents are joined into components, only
pairs across components remain, less those whose place in the order rules them out. Every link
between different components is therefore found, while a group of thousands of near copies costs
one comparison per copy and not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.components import connected_components
from lotwatch.llm.hashing import TextSlice, mix, runs, slices, window_hashes
from lotwatch.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from lotwatch.sources.tables import read_table

WIDTH = 5
PERCENT = 75

# Postings of one fragment, which one task holds in memory at a time.
FRAGMENT_POSTINGS = 2_000_000
# An n-gram with more than this part of all postings is common; there are at most 1 / part of them.
COMMON_PART = 1e-5
# Parts in which the overlap of a pair is counted, so that no row holds all of a giant document.
OVERLAP_PARTS = 8


def ngram_components(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and version (xxhash64 of its text).

    Texts are lower-cased (A-Z) and cut into words at white space. A document's set holds its
    distinct runs of ``width`` words; a shorter text is one run. Two documents link when
    100 * |intersection| >= ``percent`` * |union|; component_id is the smallest doc_id reachable
    over links, the document included.

    A null or blank text has an empty set and links with nothing. Repeated rows, and rows that
    share a doc_id with different texts, are documents of their own with a row each. A null
    doc_id is passed over when the smallest is chosen. No rows give no rows; other columns of
    ``docs`` are not read.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    sets = texts.mapInArrow(
        lambda batches: _describe(batches, width), "doc_id long, version long, n int, node long, frequent array<struct<gram:long,docs:int>>"
    ).checkpoint()
    total = sets.agg(F.sum("n")).first()[0] or 0
    links = _links(texts, sets, int(total), width, percent) if total else None

    firsts = sets.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    if links is None:
        classes = firsts.withColumnRenamed("first_id", "component_id")
    else:
        members = connected_components(links).join(firsts, "node")
        linked = members.join(members.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
        classes = (
            firsts.join(linked.select("node", "component_id"), "node", "left")
            .select("node", F.coalesce("component_id", "first_id").alias("component_id"))
        )
    return (
        sets.select("doc_id", "version", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("node")).alias("node"))
        .join(classes, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "version")
    )


def one_per_group(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies: of each component, the one with the smallest doc_id.

    Every column of ``docs`` is kept. Of rows alike in doc_id and text one stays, whatever their other
    columns. Texts without words stay. Of documents without a doc_id, those stay whose component has no doc_id at all.
    """
    found = ngram_components(docs, width, percent)
    leaving = found.where("not component_id <=> doc_id").select(F.col("doc_id").alias("i"), F.col("version").alias("v")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("version"))
    staying = rows.join(leaving, F.col("doc_id").eqNullSafe(F.col("i")) & (F.col("version") == F.col("v")), "left_anti")
    return staying.dropDuplicates(["doc_id", "version"]).select("row.*")


def run_ngram_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return ngram_components(read_table(spark, tables_dir, "documents"))


def _links(texts: DataFrame, sets: DataFrame, total: int, width: int, percent: int) -> DataFrame:
    """Linked pairs of sets (a, b), enough of them to connect every component."""
    common = np.array(
        [
            row[0]
            for row in sets.where("frequent is not null")
            .select(F.explode("frequent").alias("f"))
            .groupBy("f.gram")
            .agg(F.sum("f.docs").alias("docs"))
            .where(F.col("docs") > total * COMMON_PART)
            .select("gram")
            .collect()
        ],
        np.int64,
    ).view(np.uint64)
    common.sort()
    fragments = max(8, -(-total // FRAGMENT_POSTINGS))
    shared = (
        texts.mapInArrow(
            lambda batches: _cut(batches, width, fragments, common),
            "fragment int, grams binary, owners binary, nodes binary, n_grams int, n_nodes int",
        )
        .groupBy("fragment")
        .applyInArrow(lambda group: _shared(group, fragments), "node long, n int, docs int, gram long")
    )
    needed = F.ceil(F.col("n") * percent / 100)
    kept = (
        shared.groupBy("node", "n")
        .agg(F.array_sort(F.collect_set(F.struct("docs", "gram"))).alias("grams"))
        .where(F.size("grams") >= needed)
        .select("node", "n", F.size("grams").alias("c"), F.col("grams.gram").alias("grams"))
        .checkpoint()
    )
    first = kept.select(
        "node", "n", "c", F.posexplode(F.slice("grams", F.lit(1), (F.col("c") - needed + 1).cast("int"))).alias("at", "gram")
    )

    hubs = (
        first.groupBy("gram")
        .agg(F.min(F.struct(F.expr("n - c"), "node", "n", "c")).alias("hub"), F.count("*").alias("docs"))
        .where("docs > 1")
        .select("gram", F.col("hub.node").alias("a"), F.col("hub.n").alias("na"), F.col("hub.c").alias("ca"))
    )
    meeting = (
        first.join(hubs, "gram")
        .where(F.col("a") != F.col("node"))
        .where(F.least("c", "ca") >= _overlap_needed(F.col("n") + F.col("na"), percent))
        .select("a", F.col("node").alias("b"))
        .distinct()
    )
    links = _verified(meeting, kept, percent).checkpoint()

    placed = first.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    placed = placed.join(mixed.select("gram"), "gram")
    x, y = placed.alias("x"), placed.alias("y")
    across = (
        x.join(
            y,
            (F.col("x.gram") == F.col("y.gram"))
            & (F.col("x.node") < F.col("y.node"))
            & (F.col("x.component") != F.col("y.component"))
            & (
                F.least(F.col("x.c") - F.col("x.at"), F.col("y.c") - F.col("y.at"))
                >= _overlap_needed(F.col("x.n") + F.col("y.n"), percent)
            ),
        )
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    return links.unionByName(_verified(across, kept, percent)).checkpoint()


def _overlap_needed(sizes, percent: int):
    """The smallest intersection of a linked pair whose set sizes add up to ``sizes``."""
    return F.ceil(sizes * percent / (100 + percent))


def _verified(pairs: DataFrame, kept: DataFrame, percent: int) -> DataFrame:
    """The pairs that link. Partial overlaps are counted for each part of the order and summed."""
    parts = kept.select(
        "node", "n", F.explode(F.sequence(F.lit(0), F.lit(OVERLAP_PARTS - 1))).alias("part"), "grams"
    ).select("node", "n", "part", F.expr(f"filter(grams, g -> pmod(g, {OVERLAP_PARTS}) = part)").alias("grams"))
    left = parts.select(F.col("node").alias("a"), F.col("n").alias("na"), "part", F.col("grams").alias("left"))
    right = parts.select(F.col("node").alias("b"), F.col("n").alias("nb"), "part", F.col("grams").alias("right"))
    return (
        pairs.join(left, "a")
        .join(right, ["b", "part"])
        .select("a", "b", "na", "nb", F.size(F.array_intersect("left", "right")).alias("both"))
        .groupBy("a", "b", "na", "nb")
        .agg(F.sum("both").alias("both"))
        .where((100 + percent) * F.col("both") >= percent * (F.col("na") + F.col("nb")))
        .select("a", "b")
    )


def _gram_sets(part: TextSlice, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the distinct sets of some texts: n-gram hashes ascending with their owner's index, set sizes, set hashes."""
    words = part.words(fold_case=True)
    grams, at = part.windows(words, width)
    owners = np.searchsorted(part.first_word, at, side="right") - 1
    short = np.flatnonzero((part.n_words > 0) & (part.n_words < width))
    if len(short):
        whole = [window_hashes(words[part.first_word[k] : part.first_word[k + 1]], int(part.n_words[k]))[0] for k in short]
        grams = np.concatenate([grams, np.array(whole, np.uint64) ^ part.n_words[short].astype(np.uint64)])
        owners = np.concatenate([owners, short])
    order = np.argsort(grams, kind="stable")
    grams, owners = grams[order], owners[order]
    if len(short):  # appended grams break the order of owners among equal grams
        order = np.lexsort((owners, grams))
        grams, owners = grams[order], owners[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    grams, owners = grams[new], owners[new]
    sizes = np.bincount(owners, minlength=len(part.n_words)).astype(np.int32)
    nodes = np.zeros(len(sizes), np.uint64)
    np.add.at(nodes, owners, mix(grams ^ np.uint64(0x5851F42D4C957F2D)))
    return grams, owners, sizes, mix(nodes + sizes.astype(np.uint64))


def _one_owner_per_set(grams, owners, sizes, nodes):
    """Leave out the n-grams of texts whose set an earlier text of the slice has as well."""
    _, first = np.unique(nodes, return_index=True)
    if len(first) == len(nodes):
        return grams, owners
    chosen = np.zeros(len(nodes), bool)
    chosen[first] = True
    mine = chosen[owners]
    return grams[mine], owners[mine]


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Size and hash of every document's set; the first row of a slice lists n-grams that are frequent in it."""
    kind = pa.list_(pa.struct([("gram", pa.int64()), ("docs", pa.int32())]))
    for batch in batches:
        for at, part in slices(batch.column("text")):
            grams, owners, sizes, nodes = _gram_sets(part, width)
            grams, owners = _one_owner_per_set(grams, owners, sizes, nodes)
            starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.empty(0, int)
            counts = np.diff(np.append(starts, len(grams)))
            often = counts > max(1, len(grams) * COMMON_PART)
            frequent = [
                {"gram": g, "docs": c} for g, c in zip(grams[starts[often]].view(np.int64).tolist(), counts[often].tolist())
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[at : at + len(sizes)].cast(pa.int64()),
                    batch.column("version")[at : at + len(sizes)],
                    pa.array(sizes),
                    pa.array(nodes.view(np.int64)),
                    pa.array([frequent or None] + [None] * (len(sizes) - 1), kind),
                ],
                ["doc_id", "version", "n", "node", "frequent"],
            )


def _cut(batches: Iterator[pa.RecordBatch], width: int, fragments: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every slice's n-grams cut by fragment; common n-grams go to fragments of their own, dealt by document."""
    for batch in batches:
        for _, part in slices(batch.column("text")):
            grams, owners, sizes, nodes = _gram_sets(part, width)
            grams, owners = _one_owner_per_set(grams, owners, sizes, nodes)
            place = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
            if len(common):
                often = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams
                place[often] = np.uint64(fragments) + nodes[owners[often]] % np.uint64(fragments)
                order = np.argsort(place, kind="stable")
                grams, owners, place = grams[order], owners[order], place[order]
            rows = []
            for k, low, high in runs(place):
                present, mine = np.unique(owners[low:high], return_inverse=True)
                about = np.concatenate([nodes[present], sizes[present].astype(np.uint64)])
                rows.append(
                    (k, pack_sorted(grams[low:high]), pack(mine.astype(np.uint32)), pack(about), high - low, len(present))
                )
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(column, kind)
                        for column, kind in zip(
                            zip(*rows), [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int32(), pa.int32()]
                        )
                    ],
                    ["fragment", "grams", "owners", "nodes", "n_grams", "n_nodes"],
                )


def _shared(group: pa.Table, fragments: int) -> pa.Table:
    """The n-grams of one fragment that two or more different sets have, with the number of those sets."""
    grams, nodes, sizes = [], [], []
    for row in group.to_batches():
        for k in range(len(row)):
            n, m = row.column("n_grams")[k].as_py(), row.column("n_nodes")[k].as_py()
            about = unpack(row.column("nodes")[k].as_buffer(), 2 * m)
            mine = unpack(row.column("owners")[k].as_buffer(), n, np.uint32)
            grams.append(unpack_sorted(row.column("grams")[k].as_buffer(), n))
            nodes.append(about[:m][mine])
            sizes.append(about[m:].astype(np.int32)[mine])
    grams, nodes, sizes = np.concatenate(grams), np.concatenate(nodes), np.concatenate(sizes)
    if group.column("fragment")[0].as_py() >= fragments:  # common n-grams, last in the global order
        counts = np.full(len(grams), np.iinfo(np.int32).max, np.int32)
    else:
        order = np.argsort(grams)
        ordered = grams[order]
        equal = ordered[1:] == ordered[:-1]
        again = np.zeros(len(grams), bool)
        again[1:] |= equal
        again[:-1] |= equal
        order = order[again]
        order = order[np.lexsort((nodes[order], grams[order]))]
        new = np.ones(len(order), bool)
        new[1:] = (grams[order[1:]] != grams[order[:-1]]) | (nodes[order[1:]] != nodes[order[:-1]])
        order = order[new]
        _, at, times = np.unique(grams[order], return_inverse=True, return_counts=True)
        counts = times[at].astype(np.int32)
        order, counts = order[counts > 1], counts[counts > 1]
        grams, nodes, sizes = grams[order], nodes[order], sizes[order]
    return pa.table({"node": nodes.view(np.int64), "n": sizes, "docs": counts, "gram": grams.view(np.int64)})
