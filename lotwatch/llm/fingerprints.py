"""Document fingerprints from terms of middling rarity, after I-Match.

Words that many documents have say little about a text, and words that hardly any other has are often slips. The
lexicon keeps the terms between, a band of inverse document frequency. A document's distinct terms in the
lexicon are sorted and hashed, not once but for many random subsets of the lexicon: a small edit changes some
of these hashes and leaves the others, so the share that stays tells how alike two texts are. A subset
tells most when it has about one term of a text. So the subsets come in sizes that halve, nested in each
other, and a fingerprint holds the hashes for the three sizes that suit its number of terms.

Document frequencies are counted in bins of a hash, so the lexicon has the same size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.hashing import TextSlice, mix, slices
from lotwatch.llm.packing import pack, unpack

# Share of documents that a term of the lexicon must have at least, and at most.
RAREST, COMMONEST = 0.0001, 0.1

BIN_BITS = 22
SUBSETS = 64
SIZES = 3

_PART_BITS = 16
_TERM_BITS = 44
_FACTORS = mix(np.arange(1, SUBSETS + 1, dtype=np.uint64)) | np.uint64(1)
# Two digits for the size of the largest subsets, then two per subset of each size.
_LENGTH = 2 + 2 * SIZES * SUBSETS


def lexicon(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """Which bins of terms are in the band: those that ``rarest`` to ``commonest`` of all documents have.

    A term is a word with A-Z taken as a-z; words are cut at white space. Terms that share one of the four million bins
    share their count. Null texts count as documents without terms, repeated rows as documents of their own.
    """
    counted = docs.select("text").mapInArrow(_count, "part int, counts binary").groupBy("part")
    total = docs.count()
    chosen = counted.applyInArrow(lambda group: _choose(group, rarest * total, commonest * total), "part int, chosen binary").collect()
    kept = np.zeros((1 << BIN_BITS - _PART_BITS, 1 << _PART_BITS), bool)
    for row in chosen:
        kept[row.part] = np.unpackbits(np.frombuffer(row.chosen, np.uint8)).astype(bool)
    return np.packbits(kept)


def fingerprint(text: Column, terms: np.ndarray) -> Column:
    """The fingerprint of each text under a lexicon, 386 hexadecimal digits.

    Equal texts have equal fingerprints. A text without a term of the lexicon uses all its terms. Texts
    that are null, empty or blank share one fingerprint.
    """
    return F.arrow_udf(lambda texts: fingerprints(texts, terms), "string")(text)


def likeness(one: Column, other: Column) -> Column:
    """An estimate of the share of terms that two texts have in common, from their fingerprints, 0 to 1.

    1 for equal fingerprints. 0 where one text has over eight times the terms of the other, or one is null.
    """
    return F.arrow_udf(_likeness, "double")(one, other)


def _terms(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text of a slice, sorted, and the text that each belongs to."""
    owner = np.repeat(np.arange(len(part.n_words), dtype=np.uint64), part.n_words)
    keys = owner << np.uint64(_TERM_BITS) | part.words(fold_case=True) >> np.uint64(64 - _TERM_BITS)
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys & np.uint64((1 << _TERM_BITS) - 1), (keys >> np.uint64(_TERM_BITS)).astype(np.int64)


def _bins(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(_TERM_BITS - BIN_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per bin in one task, in parts."""
    counts = np.zeros(1 << BIN_BITS, np.uint32)
    for batch in batches:
        for _, part in slices(batch.column("text")):
            counts += np.bincount(_bins(_terms(part)[0]), minlength=len(counts)).astype(np.uint32)
    for k, some in enumerate(counts.reshape(-1, 1 << _PART_BITS)):
        if some.any():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([pack(some)])], ["part", "counts"])


def _choose(group: pa.Table, least: float, most: float) -> pa.Table:
    counts = np.zeros(1 << _PART_BITS, np.int64)
    for packed in group.column("counts").to_pylist():
        counts += unpack(packed, len(counts), np.uint32)
    chosen = np.packbits((counts > 0) & (counts >= least) & (counts <= most))
    return pa.table({"part": group.column("part")[:1], "chosen": pa.array([chosen.tobytes()])})


def fingerprints(texts: pa.Array, lexicon: np.ndarray) -> pa.Array:
    """What ``fingerprint`` gives, for the texts that a task has at hand."""
    out = []
    for _, part in slices(texts):
        terms, owner = _terms(part)
        bins = _bins(terms)
        known = (lexicon[bins >> 3] >> (7 - (bins & 7)) & 1).astype(bool)
        known |= (np.bincount(owner[known], minlength=len(part.n_words)) == 0)[owner]
        terms, owner = mix(terms[known]), owner[known]
        count = np.bincount(owner, minlength=len(part.n_words))
        level = np.frexp(np.maximum(count, 1))[1] - 1
        # A subset of level n has each term with a chance of one in 2**n.
        limit = (np.uint64(2**64 - 1) >> level.astype(np.uint64))[owner]
        values = np.zeros((len(part.n_words), SIZES, SUBSETS), np.uint8)
        for k, factor in enumerate(_FACTORS):
            place = terms * factor
            at = np.flatnonzero(place <= limit)
            for size in range(SIZES):
                inner = at[place[at] <= limit[at] >> np.uint64(size)]
                sums = np.zeros(len(part.n_words), np.uint64)
                np.add.at(sums, owner[inner], mix(place[inner]))
                some = np.bincount(owner[inner], minlength=len(sums)) > 0
                values[some, size, k] = mix(sums[some]) % np.uint64(255) + np.uint64(1)
        digits = np.concatenate([level.astype(np.uint8)[:, None], values.reshape(len(values), -1)], axis=1)
        whole = digits.tobytes().hex()
        out += [whole[at : at + _LENGTH] for at in range(0, len(whole), _LENGTH)]
    return pa.array(out, pa.string())


def _likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    blank = "0" * _LENGTH
    a, b = (
        np.frombuffer(bytes.fromhex("".join(column.fill_null(blank).to_pylist())), np.uint8).reshape(len(column), _LENGTH // 2) for column in (one, other)
    )
    levels = [x[:, 0].astype(int) for x in (a, b)]
    # Subsets of a size that both have, small enough to miss some terms of the longer text.
    size = np.minimum(np.maximum(*levels) + 1, np.minimum(*levels) + SIZES - 1)
    apart = np.maximum(*levels) > size
    sides = [
        np.take_along_axis(x[:, 1:].reshape(len(x), SIZES, SUBSETS), np.where(apart, 0, size - level)[:, None, None], axis=1)[:, 0]
        for x, level in zip((a, b), levels)
    ]
    empty = ((sides[0] == 0) & (sides[1] == 0)).sum(axis=1)
    equal = (sides[0] == sides[1]).sum(axis=1)
    # Both are powers of the chance that a subset misses a term: of all terms together, and of those that only one text has.
    with np.errstate(divide="ignore", invalid="ignore"):
        alike = 1 - np.log(np.maximum(equal, 0.5) / SUBSETS) / np.log(np.clip(empty, 0.5, SUBSETS - 0.5) / SUBSETS)
    alike = np.where(apart, 0.0, np.clip(alike, 0, 1))
    alike = np.where((a == b).all(axis=1), 1.0, np.minimum(alike, 0.99))
    known = one.is_valid().to_numpy(zero_copy_only=False) & other.is_valid().to_numpy(zero_copy_only=False)
    return pa.array(np.where(known, alike, 0.0))
