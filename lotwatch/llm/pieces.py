"""SentencePiece encoding and decoding of texts of any length.

A text is cut into the pieces of a vocabulary so that the sum of their scores is largest. Working on
bytes, the text falls apart wherever two neighbouring bytes never stand together inside a piece,
mostly before spaces, and each distinct part is solved once.

A giant text is split into chunks at fixed places, whatever stands there. What one chunk must
know of another is only how far the piece across their border reaches into it. So each chunk
yields a matrix of best scores from every such state at its start to every one at its end. In
max-plus algebra (adding scores along a path, taking the largest over paths) the product of these
matrices is associative, and scanning it gives the best state at every border. Each chunk
is then encoded on its own between known borders, by any task.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.hashing import hash_spans, slices
from lotwatch.sources.tables import read_table

CHUNK = 1 << 16
MODEL = "piece_bpe_32k.model"

# Parts up to this many bytes are solved many at a time.
_TOGETHER = 24

_CODES = np.random.RandomState(7).randint(1, 2**62, 256).astype(np.uint64)
_POWERS = np.cumprod(np.full(_TOGETHER + 1, 0x9E3779B97F4A7C15, np.uint64))


def _key(piece: bytes) -> int:
    """The hash by which a piece is found at any place of a part."""
    codes = _CODES[np.frombuffer(piece, np.uint8)]
    return int((codes * _POWERS[: len(piece)] * _POWERS[_TOGETHER]).sum(dtype=np.uint64))


@dataclass
class Vocabulary:
    """Pieces as bytes, with a space for SentencePiece's space mark, and their ids and scores.

    A byte that no piece covers is written as that byte's own id, at a score below all pieces.
    """

    pieces: dict[bytes, tuple[int, float]]
    byte_ids: list[int]
    byte_score: float
    longest: int = 0
    joined: np.ndarray = field(default_factory=lambda: np.zeros((256, 256), bool))
    seen: np.ndarray = field(default_factory=lambda: np.zeros(1 << 20, bool))

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.pieces))
        self.joined[:, 0x80:0xC0] = True
        for piece in self.pieces:
            for a, b in zip(piece, piece[1:]):
                self.joined[a, b] = True
        short = [piece for piece in self.pieces if len(piece) <= _TOGETHER]
        keys = np.array([_key(piece) for piece in short], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.key_ids = np.array([self.pieces[piece][0] for piece in short], np.int32)[order]
        self.key_scores = np.array([self.pieces[piece][1] for piece in short])[order]
        self.seen[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def best(self, part: bytes) -> list[int]:
        """The ids of the best pieces that make up ``part``; of equally good ways, the one whose last pieces are longest."""
        score, came = [0.0] + [-math.inf] * len(part), [(0, 0)] * (len(part) + 1)
        for end in range(1, len(part) + 1):
            best, at = score[end - 1] + self.byte_score, (end - 1, self.byte_ids[part[end - 1]])
            for start in range(max(0, end - self.longest), end):
                found = self.pieces.get(part[start:end])
                if found and score[start] + found[1] > best:
                    best, at = score[start] + found[1], (start, found[0])
            score[end], came[end] = best, at
        ids, end = [], len(part)
        while end:
            end, piece = came[end]
            ids.append(piece)
        return ids[::-1]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of several texts that lie one after the other in ``data``, and where each text's ids begin and end."""
        cuts = np.ones(len(data) + 1, bool)
        if len(data):
            cuts[1:-1] = ~self.joined[data[:-1], data[1:]]
        cuts[bounds] = True
        edges = np.flatnonzero(cuts) if len(data) else np.zeros(1, int)
        starts, ends = edges[:-1], edges[1:]
        _, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        flat, begins, sizes = self._solve(data, starts[first], ends[first])
        ids = _gather(flat, begins[which], sizes[which])
        upto = np.concatenate([[0], np.cumsum(sizes[which])])
        return ids, upto[np.searchsorted(edges, bounds)]

    def _solve(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best pieces of distinct parts: all ids, and where those of each part begin and how many they are."""
        lengths = ends - starts
        begins, sizes, found, done = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), [], 0
        for length in np.unique(lengths):
            mine = np.flatnonzero(lengths == length)
            if length <= _TOGETHER:
                ids, counts = self._best_together(data[starts[mine][:, None] + np.arange(length)])
            else:
                each = [self.best(data[low : low + length].tobytes()) for low in starts[mine].tolist()]
                ids, counts = np.array([k for row in each for k in row], np.int32), np.array([len(row) for row in each])
            sizes[mine] = counts
            begins[mine] = done + np.cumsum(counts) - counts
            done += len(ids)
            found.append(ids)
        return np.concatenate(found) if found else np.empty(0, np.int32), begins, sizes

    def _best_together(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What ``best`` gives for many parts of one length (the rows), found for all of them at once."""
        count, length = parts.shape
        sums = np.zeros((length + 1, count), np.uint64)
        np.cumsum(_CODES[parts.T] * _POWERS[:length, None], axis=0, out=sums[1:])
        score = np.full((length + 1, count), -np.inf)
        score[0] = 0.0
        came, piece = np.zeros((length + 1, count), np.int32), np.zeros((length + 1, count), np.int32)
        bytes_as_ids = np.array(self.byte_ids, np.int32)
        for end in range(1, length + 1):
            score[end], came[end], piece[end] = score[end - 1] + self.byte_score, end - 1, bytes_as_ids[parts[:, end - 1]]
            for start in range(max(0, end - self.longest), end):
                key = (sums[end] - sums[start]) * _POWERS[_TOGETHER - start]
                maybe = np.flatnonzero(self.seen[(key >> np.uint64(44)).astype(np.int64)])
                at = np.minimum(np.searchsorted(self.keys, key[maybe]), len(self.keys) - 1)
                hit = self.keys[at] == key[maybe]
                maybe, at = maybe[hit], at[hit]
                total = score[start, maybe] + self.key_scores[at]
                better = total > score[end, maybe]
                maybe, at = maybe[better], at[better]
                score[end, maybe], came[end, maybe], piece[end, maybe] = total[better], start, self.key_ids[at]
        ids, used = np.zeros((count, length), np.int32), np.zeros((count, length), bool)
        row, end = np.arange(count), np.full(count, length)
        while len(row):
            ids[row, end - 1], used[row, end - 1] = piece[end, row], True
            end = came[end, row]
            row, end = row[end > 0], end[end > 0]
        return ids[used], used.sum(axis=1)

    def transfer(self, chunk: bytes, ahead: bytes) -> np.ndarray:
        """Best scores over a chunk, from each reach into it of the piece before to each reach into what follows.

        Where the text falls apart inside the chunk, start and end do not depend on each other, and
        the score of what lies between is the same for all; it is left out.
        """
        data = np.frombuffer(chunk, np.uint8)
        free = np.flatnonzero(~self.joined[data[:-1], data[1:]]) + 1
        first, last = (int(free[0]), int(free[-1])) if len(free) else (len(chunk), 0)
        states = self.longest
        begin = self._spread(chunk[:first] + (b"" if len(free) else ahead), first, range(min(states, first + 1)))
        if not len(free):
            return begin
        end = self._spread(chunk[last:] + ahead, len(chunk) - last, range(1))
        return begin[:, :1] + end[:1]

    def _spread(self, data: bytes, size: int, starts: range) -> np.ndarray:
        score = np.full((size + self.longest + 1, self.longest), -np.inf)
        score[list(starts), list(starts)] = 0.0
        for at in range(size):
            np.maximum(score[at + 1], score[at] + self.byte_score, out=score[at + 1])
            for end in range(at + 1, min(at + self.longest, len(data)) + 1):
                found = self.pieces.get(data[at:end])
                if found:
                    np.maximum(score[end], score[at] + found[1], out=score[end])
        return score[size : size + self.longest].T


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file that has byte pieces.

    A unigram model's scores are log probabilities and are taken as they are. A BPE model only has
    ranks, in whole numbers; a piece's log probability then follows from its rank by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    usable = [k for k in every if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
    scores = {k: model.get_score(k) for k in usable}
    if all(score == int(score) for score in scores.values()):
        scores = {k: -math.log(2 - score) for k, score in scores.items()}
    pieces = {model.id_to_piece(k).replace("\u2581", " ").encode(): (k, scores[k]) for k in usable}
    return Vocabulary(pieces, byte_ids, min(scores.values()) - 10.0)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, chunk: int = CHUNK) -> DataFrame:
    """``docs`` as a struct ``row`` with ``pieces``, the ids of its text's pieces.

    As SentencePiece does, a space is put before the text first. A null text has null pieces, an empty
    one none. Texts of over ``chunk`` bytes are encoded in chunks, with the same score.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    giant = F.coalesce(F.octet_length("row.text") > chunk, F.lit(False))
    encode = F.arrow_udf(lambda texts: _encode_column(texts, vocabulary), "array<int>")
    short = rows.where(~giant).select("row", encode("row.text").alias("pieces"))

    split = F.arrow_udf(lambda texts: _split_column(texts, chunk, vocabulary.longest), "array<struct<chunk:binary,ahead:binary>>")
    long = rows.where(giant).select(F.monotonically_increasing_id().alias("at"), "row").checkpoint()
    chunks = long.select("at", F.posexplode(split("row.text")).alias("k", "part")).select("at", "k", "part.*").checkpoint()
    borders = (
        chunks.mapInArrow(lambda batches: _transfers(batches, vocabulary), "at long, k int, scores binary")
        .groupBy("at")
        .applyInArrow(lambda group: _scan(group, vocabulary.longest), "at long, k int, begin int, reach int")
    )
    span = F.expr("substring(concat(chunk, ahead), begin + 1, octet_length(chunk) + reach - begin)")
    encode_span = F.arrow_udf(lambda spans: _encode_column(spans, vocabulary, b""), "array<int>")
    joined = (
        chunks.join(borders, ["at", "k"])
        .select("at", "k", encode_span(span).alias("pieces"))
        .groupBy("at")
        .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("k", "pieces"))), lambda x: x.pieces)).alias("pieces"))
    )
    return short.unionByName(long.join(joined, "at").select("row", "pieces"))


def decode_pieces(pieces: Column, vocabulary: Vocabulary) -> Column:
    """The text that was encoded; ids that the vocabulary does not have are passed over."""
    return F.arrow_udf(lambda column: _decode_column(column, vocabulary), "string")(pieces)


def run_encode_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Pieces of every document, and whether decoding them gives its text back.

    ``model`` is a SentencePiece model file, by default the one in the folder that TOKENIZER_DIR names.
    """
    return encode_and_decode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)


def encode_and_decode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, n_pieces, pieces and restored (the decoded pieces equal the text) of each document."""
    vocabulary = load_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary)
    return encoded.select(
        "row.doc_id",
        F.coalesce(F.size("pieces"), F.lit(0)).cast("long").alias("n_pieces"),
        "pieces",
        F.col("row.text").eqNullSafe(decode_pieces(F.col("pieces"), vocabulary)).alias("restored"),
    )


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` with the given starts and sizes, one after the other."""
    ends = np.cumsum(sizes)
    return flat[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def _encode_column(texts: pa.Array, vocabulary: Vocabulary, before: bytes = b" ") -> pa.Array:
    """Ids of each text, with ``before`` put in front of texts that are not empty."""
    valid = np.array([text.is_valid for text in texts], bool) if texts.null_count else np.ones(len(texts), bool)
    parts, sizes = [], [0]
    for _, part in slices(texts.cast(pa.binary()), 1 << 23):
        filled = np.diff(part.bounds) > 0
        data = np.insert(part.data, part.bounds[:-1][filled], before[0]) if before else part.data
        bounds = part.bounds + np.concatenate([[0], np.cumsum(filled)]) * len(before)
        ids, upto = vocabulary.encode(data, bounds)
        parts.append(ids)
        sizes.extend((upto[1:] + sizes[-1]).tolist())
    values = pa.array(np.concatenate(parts) if parts else np.empty(0, np.int32))
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), values, mask=pa.array(~valid))


def _split_column(texts: pa.Array, chunk: int, ahead: int) -> pa.Array:
    """The chunks of each text, every one with the first bytes of what follows. No chunk is shorter than a piece can be."""
    out = []
    for text in texts:
        data = b" " + text.as_buffer().to_pybytes()
        cuts = list(range(0, max(len(data) - ahead, 1), chunk)) + [len(data)]
        out.append([{"chunk": data[a:b], "ahead": data[b : b + ahead - 1]} for a, b in zip(cuts, cuts[1:])])
    return pa.array(out, pa.list_(pa.struct([("chunk", pa.binary()), ("ahead", pa.binary())])))


def _transfers(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [
            vocabulary.transfer(a, b).tobytes() for a, b in zip(batch.column("chunk").to_pylist(), batch.column("ahead").to_pylist())
        ]
        yield pa.RecordBatch.from_arrays([batch.column("at"), batch.column("k"), pa.array(scores, pa.binary())], ["at", "k", "scores"])


def _scan(group: pa.Table, states: int) -> pa.Table:
    """For the chunks of one text, how far pieces reach into each (begin) and beyond it (reach) on the best way."""
    group = group.sort_by("k")
    best, came = np.full(states, -np.inf), []
    best[0] = 0.0
    for scores in group.column("scores").to_pylist():
        ways = best[:, None] + np.frombuffer(scores).reshape(states, states)
        came.append(ways.argmax(axis=0))
        best = ways.max(axis=0)
        best -= best.max()
    reach = [0]
    for back in reversed(came):
        reach.append(int(back[reach[-1]]))
    reach.reverse()
    return pa.table(
        {"at": group.column("at"), "k": group.column("k"), "begin": pa.array(reach[:-1], pa.int32()), "reach": pa.array(reach[1:], pa.int32())}
    )


def _decode_column(column: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    count = max(max(vocabulary.byte_ids), *(k for k, _ in vocabulary.pieces.values())) + 1
    table = [b""] * count
    for piece, (k, _) in vocabulary.pieces.items():
        table[k] = piece
    for byte, k in enumerate(vocabulary.byte_ids):
        table[k] = bytes([byte])
    sizes = np.array([len(piece) for piece in table], np.int64)
    flat, starts = np.frombuffer(b"".join(table), np.uint8), np.cumsum(sizes) - sizes
    offsets = column.offsets.to_numpy()
    out = []
    for k in range(len(column)):
        ids = column.values[int(offsets[k]) : int(offsets[k + 1])].to_numpy()
        ids = ids[(ids >= 0) & (ids < count)]
        out.append(_gather(flat, starts[ids], sizes[ids]).tobytes()[1:].decode(errors="replace") if column[k].is_valid else None)
    return pa.array(out, pa.string())
