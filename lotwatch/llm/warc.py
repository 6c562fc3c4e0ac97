"""Write web pages as WARC archives and read archives in byte ranges.

Each record is a gzip member of its own, as WARC files have them. Spark's text writer and reader do
the file work, so archives can lie in any store that Spark reaches, failed tasks leave nothing behind,
and large files are read by many tasks.

Writing: the text writer needs a line separator, and gets an empty gzip member, which every gzip
reader passes over. Reading: the separator is the three bytes that begin a member. A task scans its
byte range for them and owns what begins inside. The bytes can also turn up within compressed data,
so every candidate must prove itself: a member is complete only when it decodes to its end, header and
checksum included, and until then the following pieces are joined to it. Pieces of a member that
such chance bytes cut at the very end of a range are brought together afterwards.

Hadoop unpacks files named .gz as one stream, which hides the members and cannot be split. It finds the
codec of a file by the closest entry in a sorted list of reversed name endings, so an entry just
behind .gz that no file name has leaves such files without a codec: they are read as they are stored.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.sources.tables import read_table
from lotwatch.sources.versions import scratch_folder

# Payloads below this size are always stored.
LEAST_REVISIT_BYTES = 100

_MAGIC = b"\x1f\x8b\x08"
_EMPTY_MEMBER = _MAGIC + bytes(5) + b"\x00\xff\x03\x00" + bytes(8)
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
# Hadoop's client library with relocated packages has the second option under a longer name.
_AS_STORED = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".\x01.gz",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".\x01.gz",
}
_RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def write_pages(pages: DataFrame, path: str, least_bytes: int = LEAST_REVISIT_BYTES, date: datetime | None = None) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to the new folder ``path``.

    The payload is html in UTF-8, empty for null. Among equal payloads of at least ``least_bytes``, the
    row with the smallest page_id is a response record and the others are revisit records, which name
    it and leave the payload out. Rows that repeat the smallest page_id are responses too. A null page_id
    or url is left out of the record. Other columns are not read.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    firsts = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy(F.col("digest").alias("d"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    members = rows.join(firsts, F.col("digest") == F.col("d"), "left").select(
        F.arrow_udf(lambda *columns: _members(stamp, *columns), "binary")(
            "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
        )
        .cast("string")
        .alias("value")
    )
    members.write.option("encoding", "ISO-8859-1").option("lineSep", _EMPTY_MEMBER.decode("latin-1")).text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The page records of the archives in ``path``, with their payload.

    Columns: page_id, url, record_type, payload_bytes, payload_digest (SHA-256 in hex, of the full payload also
    for a revisit), refers_to and payload (null for a revisit). Other records are passed over. Files are read in byte
    ranges whether or not their names end in .gz. A file that begins with a record outside a gzip member is an error.
    """
    pieces = (
        spark.read.options(encoding="ISO-8859-1", **_AS_STORED)
        .option("lineSep", _MAGIC.decode("latin-1"))
        .text(path)
        .select(F.col("value").cast("binary").alias("piece"), "_metadata.file_path", "_metadata.file_block_start")
    )
    loose = "file_path string, file_block_start long, n long, piece binary"
    found = pieces.mapInArrow(_scan, f"{_RECORD}, {loose}").checkpoint()
    whole = found.where("piece is null").select([c.split()[0] for c in _RECORD.split(", ")])
    cut = found.where("piece is not null").select("file_path", "file_block_start", "n", "piece")
    return whole.unionByName(cut.groupBy("file_path").applyInArrow(_join_cut, _RECORD))


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the pages table, read the archives back, and list their records."""
    path = scratch_folder(spark, "warc")
    write_pages(read_table(spark, tables_dir, "pages"), path)
    return read_records(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _members(stamp: str, ids: pa.Array, urls: pa.Array, payloads: pa.Array, digests: pa.Array, refers: pa.Array) -> pa.Array:
    return pa.array(
        [
            _member(stamp, *row)
            for row in zip(ids.to_pylist(), urls.to_pylist(), payloads.to_pylist(), digests.to_pylist(), refers.to_pylist())
        ],
        pa.binary(),
    )


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'page:{page_id}')}>"


def _member(stamp: str, page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": stamp,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if page_id is not None:
        fields["X-Page-Id"] = str(page_id)
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _record_id(refers_to)
        fields["X-Refers-To-Page-Id"] = str(refers_to)
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _Members:
    """Finds gzip members in a run of pieces that each followed the three bytes with which a member begins."""

    def __init__(self) -> None:
        self.held: list[bytes] = []
        self.open: dict[int, tuple] = {}

    def add(self, piece: bytes) -> tuple[list[bytes], bytes | None]:
        """The content of the member that ends with ``piece``, if one does, and the pieces before it that belong to none."""
        self.open[len(self.held)] = (zlib.decompressobj(31), [])
        self.held.append(piece)
        for start, (unpacker, content) in list(self.open.items()):
            try:
                content.append(unpacker.decompress(_MAGIC + piece))
            except zlib.error:
                del self.open[start]
                continue
            if unpacker.eof:
                before = self.held[:start]
                self.held, self.open = [], {}
                return before, b"".join(content)
        return [], None


def _parse(data: bytes) -> list[dict]:
    """The page record that a member holds; none for an empty member and for other kinds of records."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if not head.startswith(b"WARC/") or fields.get("WARC-Type") not in ("response", "revisit"):
        return []
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = re.search(rb"(?im)^content-length: *(\d+)", http)
    stored = fields["WARC-Type"] == "response"
    return [
        {
            "page_id": _number(fields.get("X-Page-Id")),
            "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "payload_bytes": len(payload) if stored or not size else int(size[1]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "refers_to": _number(fields.get("X-Refers-To-Page-Id")),
            "payload": payload if stored else None,
        }
    ]


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)


_RECORD_TYPE = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)
_SCAN_TYPE = pa.schema(
    [*_RECORD_TYPE, ("file_path", pa.string()), ("file_block_start", pa.int64()), ("n", pa.int64()), ("piece", pa.binary())]
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of the byte ranges of one task, and the pieces at the edges of a range that are no whole member."""
    at, members, n = None, _Members(), 0
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if at != (row["file_path"], row["file_block_start"]):
                out += _loose(at, members.held, n)
                at, members, n = (row["file_path"], row["file_block_start"]), _Members(), 0
                if at[1] == 0 and row["piece"].startswith(b"WARC/"):
                    raise ValueError(f"{at[0]} does not consist of gzip members")
            if not row["piece"] and not members.held:
                continue
            before, data = members.add(row["piece"])
            if data is not None:
                out += _loose(at, before, n)
                n += len(before) + 1
                out += _parse(data)
        yield pa.RecordBatch.from_pylist(out, _SCAN_TYPE)
    yield pa.RecordBatch.from_pylist(_loose(at, members.held, n), _SCAN_TYPE)


def _loose(at: tuple | None, pieces: list[bytes], n: int) -> list[dict]:
    return [{"file_path": at[0], "file_block_start": at[1], "n": n + k, "piece": piece} for k, piece in enumerate(pieces)]


def _join_cut(group: pa.Table) -> pa.Table:
    """The records of one file that lie across the edge of a range; bytes that make no member are passed over."""
    members, out = _Members(), []
    for row in group.sort_by([("file_block_start", "ascending"), ("n", "ascending")]).to_pylist():
        _, data = members.add(row["piece"])
        out += [] if data is None else _parse(data)
    return pa.Table.from_pylist(out, _RECORD_TYPE)
