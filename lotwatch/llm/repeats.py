"""Removal of passages that an earlier document already has, by relative Lempel-Ziv parsing.

Every document is a reference block for the documents after it. The blocks are indexed by
their windows of ``width`` consecutive words. The index is too large for one machine, so it is cut
by hash into fragments, and each document is looked up in all of them. The places found are then
parsed greedily: a factor starts at the first word found in an earlier document and runs on for
as long as the following windows are found in that same document. Every factor has ``width``
words or more, and factors that meet or overlap are looked up at their boundaries as well, since
every window that crosses one is in the index too. The words covered by factors are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.hashing import TextSlice, mix, runs, slices
from lotwatch.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from lotwatch.sources.tables import read_table

WIDTH = 13

# Text whose windows one fragment of the index holds; a task holds one fragment in memory at a time.
FRAGMENT_BYTES = 12_000_000

_NO_ID = np.iinfo(np.int64).max
_SPANS = "array<struct<start:int,words:int,source_id:long>>"


def find_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Passages of ``width`` words or more that also stand in a document with a smaller doc_id.

    Returns one row per document with such a passage: doc_id, version (xxhash64 of its text) and
    spans, an array of factors (start, words, source_id) in words from 0; source_id is an earlier
    document with the passage. Identical rows count once. A null doc_id counts as larger than all
    others. Texts are compared word by word as they are, words being cut at white space.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(8, -(-size // FRAGMENT_BYTES))
    return (
        texts.mapInArrow(
            lambda batches: _cut(batches, width, fragments),
            "fragment int, slice long, n int, hashes binary, places binary, m int, docs binary",
        )
        .groupBy("fragment")
        .applyInArrow(lambda group: _look_up(group, fragments), "slice long, n int, places binary, sources binary, m int, docs binary")
        .groupBy("slice")
        .applyInArrow(lambda group: _parse(group, width), f"doc_id long, version long, spans {_SPANS}")
        .dropDuplicates(["doc_id", "version"])
    )


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with those passages cut out of text, and the columns n_words and n_removed.

    All rows and columns are kept; the white space around the words that stay is left as it was.
    A null text stays null with no words; a text can become empty. Windows are judged on the
    texts as given, not on what is left of them. An existing n_words or n_removed is replaced.
    """
    spans = find_repeats(docs, width)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("version"))
    found = rows.join(
        spans.withColumnRenamed("doc_id", "id"), F.col("row.doc_id").eqNullSafe(F.col("id")) & (rows["version"] == spans["version"]), "left"
    )
    cut = F.arrow_udf(_cut_out, "struct<text:string,n_words:long,n_removed:long>")
    return (
        found.select("row", cut(F.col("row.text"), F.col("spans")).alias("cut"))
        .select("row.*", "cut")
        .withColumns({"text": F.col("cut.text"), "n_words": F.col("cut.n_words"), "n_removed": F.col("cut.n_removed")})
        .drop("cut")
    )


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, removed words and the SHA-256 of the words left, joined by one space, per document."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def _cut(batches: Iterator[pa.RecordBatch], width: int, fragments: int) -> Iterator[pa.RecordBatch]:
    """The windows of every slice of texts, cut by fragment.

    A window that an earlier document of the slice has too is a place found already. It goes to a
    fragment above the others, so that the index gets each window once per slice at most, but for
    windows that one document repeats.
    """
    for batch in batches:
        for at, part in slices(batch.column("text")):
            ids = batch.column("doc_id")[at : at + len(part.n_words)].cast(pa.int64()).fill_null(_NO_ID)
            ids = ids.to_numpy(zero_copy_only=False)
            versions = batch.column("version")[at : at + len(part.n_words)].to_numpy(zero_copy_only=False)
            hashes, places = part.windows(part.words(), width)
            if not len(hashes):
                continue
            name = int(mix((versions.view(np.uint64) ^ mix(ids.view(np.uint64))).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0])
            order = np.argsort(hashes)
            hashes, places = hashes[order], places[order]
            known, sources = _earlier(hashes, _owners(places, part.first_word, ids))
            docs = pack(np.concatenate([ids, part.first_word[:-1]]).astype(np.int64))
            about = pack(np.concatenate([ids, part.first_word[:-1], versions]).astype(np.int64))
            own = fragments + name % fragments
            rows = [(own, name, int(known.sum()), pack(sources.view(np.uint64)), pack(places[known].astype(np.uint32)), len(ids), about)]
            hashes, places = hashes[~known], places[~known]
            fragment = ((hashes >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
            for k, low, high in runs(fragment):
                rows.append(
                    (k, name, high - low, pack_sorted(hashes[low:high]), pack(places[low:high].astype(np.uint32)), len(ids), docs)
                )
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                ["fragment", "slice", "n", "hashes", "places", "m", "docs"],
            )


def _owners(places: np.ndarray, first_word: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The doc_id at each word place of a slice."""
    return ids[np.searchsorted(first_word[: len(ids)], places, side="right") - 1]


def _earlier(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the windows, ascending by hash, a smaller doc_id has too, and the smallest such id for each of those."""
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    first = np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.append(starts, len(ids))))
    found = first < ids
    return found, first[found]


def _look_up(group: pa.Table, fragments: int) -> pa.Table:
    """For each slice, the places of its windows that the fragment has from an earlier document."""
    names = ["slice", "n", "places", "sources", "m", "docs"]
    if group.column("fragment")[0].as_py() >= fragments:
        return group.select(["slice", "n", "places", "hashes", "m", "docs"]).rename_columns(names)
    rows = group.to_pylist()
    hashes = np.concatenate([unpack_sorted(r["hashes"], r["n"]) for r in rows])
    places = [unpack(r["places"], r["n"], np.uint32) for r in rows]
    ids = []
    for row, mine in zip(rows, places):
        docs = unpack(row["docs"], 2 * row["m"], np.int64)
        ids.append(_owners(mine, docs[row["m"] :], docs[: row["m"]]))
    ids = np.concatenate(ids)
    order = np.argsort(hashes)
    found, sources = _earlier(hashes[order], ids[order])
    first = np.full(len(ids), _NO_ID)
    first[order[found]] = sources
    out, at = [], 0
    for row, mine in zip(rows, places):
        earlier = first[at : at + row["n"]]
        at += row["n"]
        hit = np.flatnonzero(earlier != _NO_ID)
        if len(hit):
            out.append((row["slice"], len(hit), pack(mine[hit]), pack(earlier[hit].view(np.uint64)), 0, None))
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.binary()]
    return pa.table([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names)


def _parse(group: pa.Table, width: int) -> pa.Table:
    """The factors of every document of one slice."""
    rows = group.to_pylist()
    places = np.concatenate([unpack(r["places"], r["n"], np.uint32) for r in rows]).astype(np.int64)
    sources = np.concatenate([unpack(r["sources"], r["n"], np.int64) for r in rows])
    about = next(r for r in rows if r["docs"])
    ids, first_word, versions = unpack(about["docs"], 3 * about["m"], np.int64).reshape(3, -1)
    order = np.argsort(places)
    places, sources = places[order], sources[order]
    owner = np.searchsorted(first_word, places, side="right") - 1
    new = np.ones(len(places), bool)
    new[1:] = (np.diff(places) != 1) | (np.diff(sources) != 0) | (np.diff(owner) != 0)
    at = np.flatnonzero(new)
    lengths = np.diff(np.append(at, len(places))) + width - 1
    begins = places[at] - first_word[owner[at]]
    docs, low = np.unique(owner[at], return_index=True)
    factors = pa.StructArray.from_arrays(
        [pa.array(begins, pa.int32()), pa.array(lengths, pa.int32()), pa.array(sources[at])], ["start", "words", "source_id"]
    )
    return pa.table(
        {
            "doc_id": pa.array(ids[docs], mask=ids[docs] == _NO_ID),
            "version": versions[docs],
            "spans": pa.ListArray.from_arrays(pa.array(np.append(low, len(at)), pa.int32()), factors),
        }
    )


def _cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the words its spans cover, its number of words, and how many went."""
    kept, counts, removed = [], [], []
    for at, part in slices(texts):
        counts.append(part.n_words)
        for k in range(len(part.n_words)):
            factors = spans[at + k]
            if not factors.is_valid:
                kept.append(texts[at + k].as_py())
                removed.append(0)
                continue
            low, high = part.bounds[k], part.bounds[k + 1]
            begins = np.append(part.starts[part.first_word[k] : part.first_word[k + 1]], high)
            change = np.zeros(len(begins), np.int64)
            starts, words = (factors.values.field(name).to_numpy() for name in ("start", "words"))
            np.add.at(change, starts, 1)
            np.add.at(change, starts + words, -1)
            gone = np.cumsum(change)[:-1] > 0
            removed.append(int(gone.sum()))
            out, at_byte = [], low
            for value, first, last in runs(gone):
                if value:
                    out.append(part.data[at_byte : begins[first]])
                    at_byte = begins[last]
            out.append(part.data[at_byte:high])
            kept.append(np.concatenate(out).tobytes().decode())
    return pa.StructArray.from_arrays(
        [
            pa.array(kept, pa.string()),
            pa.array(np.concatenate(counts) if counts else [], pa.int64()),
            pa.array(removed, pa.int64()),
        ],
        ["text", "n_words", "n_removed"],
    )
