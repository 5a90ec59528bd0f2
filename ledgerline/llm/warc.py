"""Web archives: write pages as WARC records, read archives back in parallel.

Each record is a gzip member of its own, so an archive can be entered at any
member.  Reading splits archives into byte ranges at the gzip magic number.
Those bytes also occur inside compressed data, so a candidate counts as a
record only if it decodes to a WARC header; other pieces belong to the record
before them.  A task owns the records that start inside its range.  Both
directions go through Spark's own file access, so archives may lie in any
store it reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import re
import sys
import zlib
from collections import deque
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.session import work_dir

MAGIC = b"\x1f\x8b\x08"
# The writer ends every row with this byte, which is also how members end.
LAST_BYTE = "\x00"
RECORD_ID = "<urn:page:{}>"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _record(page_id: int, url: str | None, payload: bytes, digest: bytes, refers_to: int | None, date: str, level: int) -> bytes:
    """One gzip member, without its last byte, which is always zero.

    A member ends with its content's length; where that does not end in a
    zero byte (16 MB and more), an empty member follows, which does.
    """
    kind = "response" if refers_to is None else "revisit"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = RECORD_ID.format(refers_to)
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer + (payload if refers_to is None else b"")
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    member = gzip.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n", level, mtime=0)
    if member[-1]:
        member += gzip.compress(b"", mtime=0)
    return member[:-1]


def write_archives(
    pages: DataFrame, path: str, least_bytes: int = 0, date: str | None = None, level: int = 6
) -> None:
    """Write one record per page under ``path``, part files of gzip members.

    ``pages`` has ``page_id``, ``url`` and ``payload`` (binary, NULL as
    empty).  Of equal payloads of at least ``least_bytes``, the record with
    the smallest id carries the payload; the others refer to it.  ``level`` is
    gzip's, 0 to store payloads that are compressed already.
    """
    written = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("payload", F.lit(b""))
    named = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    first = named.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = first.where("n > 1").select(F.struct("digest").alias("key"), "first")
    # The wrapped key has both sides shuffled, so one very common payload can
    # be split over tasks.
    joined = named.withColumn("key", F.struct("digest")).join(repeated, "key", "left")
    refers = F.when((F.col("first") != F.col("page_id")) & (F.octet_length("payload") >= least_bytes), F.col("first"))

    def members(batches):
        for batch in batches:
            rows = zip(*(batch.column(i) for i in range(5)))
            made = [_record(*(v.as_py() for v in row), written, level) for row in rows]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["member"])

    records = joined.select("page_id", "url", "payload", "digest", refers.alias("refers_to")).mapInArrow(members, "member binary")
    # Text rows may hold any bytes; the line end supplies each last byte.
    records.select(F.col("member").cast("string").alias("value")).write.option("lineSep", LAST_BYTE).text(path)


RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
PIECE = ", path string, start long, place long, given long, piece binary"
LENGTH = re.compile(rb"(?i)\r\ncontent-length:[ \t]*(\d+)")
# Plain records are found by the blank line between them and their first word.
PLAIN = b"\r\n\r\nWARC/"


def _parsed(content: bytes) -> tuple:
    """The columns of ``RECORD`` from one decoded record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    payload, answer = rest[: int(fields["content-length"])], b""
    if fields.get("content-type", "").lower().startswith("application/http"):
        answer, _, payload = payload.partition(b"\r\n\r\n")
    page, refers = (re.search(r"urn:page:(-?\d+)", fields.get(k, "")) for k in ("warc-record-id", "warc-refers-to"))
    number = lambda found: found and int(found[1])
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "revisit":
        # Only its header tells of the full payload.
        length = re.search(rb"(?i)content-length: *(\d+)", answer)
        return number(page), fields.get("warc-target-uri"), kind, length and int(length[1]), digest, number(refers), None
    found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    # Other digests, and those of a payload in several records, are not compared.
    if digest and re.fullmatch("[A-Z2-7]{32}", digest) and "warc-segment-number" not in fields and found != digest:
        raise ValueError(f"payload of {fields.get('warc-record-id')} does not match its digest")
    return number(page), fields.get("warc-target-uri"), kind, len(payload), digest or found, number(refers), payload


class _Member:
    """A gzip member, or a plain record, that grows until it is complete.

    Records leave it as soon as they are whole, so an archive packed as one
    member needs memory for one record and not for all.
    """

    def __init__(self, packed: bool):
        self.decoder = zlib.decompressobj(31) if packed else None
        self.content, self.pieces, self.given = bytearray(), [], 0

    def add(self, piece: bytes, place: tuple) -> bool:
        """Take the next piece; False if it cannot belong here."""
        self.pieces.append((*place, piece))
        try:
            self.content += self.decoder.decompress(piece) if self.decoder else piece
        except zlib.error:
            return False
        return True

    def _skip_blank(self) -> None:
        """Drop line ends before a record; data never stands at this place."""
        if self.content[:1] in (b"\r", b"\n"):
            self.content = self.content.lstrip(b"\r\n")

    def ended(self) -> bool:
        return self.decoder.eof if self.decoder else not self.content

    def starts_record(self) -> bool | None:
        """Whether a record begins here; None while too little is decoded."""
        self._skip_blank()
        head, found, _ = self.content.partition(b"\r\n\r\n")
        if found:
            return head.startswith(b"WARC/") and LENGTH.search(head) is not None
        if self.decoder and self.decoder.eof:
            return not self.content
        return None if head[:5] == b"WARC/"[: len(head)] else False

    def records(self):
        """Take the whole records off the front of what is decoded."""
        while True:
            self._skip_blank()
            end = self.content.find(b"\r\n\r\n")
            length = LENGTH.search(self.content, 0, max(end, 0))
            if end >= 0 and not length:
                raise ValueError(f"record without a length in {self.pieces[0][0]}")
            if end < 0 or len(self.content) < end + 4 + int(length[1]):
                return
            self.given += 1
            record = bytes(self.content[: end + 4 + int(length[1])])
            del self.content[: len(record)]
            yield _parsed(record)


def _assemble(pieces, packed: bool, joined: bool = False):
    """Records from pieces in file order; yields (record or None, loose pieces).

    Pieces before the first record, and those of a member that does not end,
    are loose: they meet their other parts from the neighbouring ranges.  The
    place of a loose piece tells how many records its member gave already.
    ``joined`` pieces have no further parts, so they are not held.
    """
    waiting, pieces, member, skip = deque(), iter(pieces), None, 0
    while following := waiting.popleft() if waiting else next(pieces, None):
        place, piece = following
        if member is None:
            member, known, skip = _Member(packed), False, place[3]
        fits = member.add(piece, place)
        if not known:
            known = fits and member.starts_record()
            if known is None:
                continue
            if not known:
                # No record begins with the first piece; one may with the next.
                first, *others = member.pieces
                yield None, [first]
                waiting.extendleft((p[:4], p[4]) for p in reversed(others))
                member = None
                continue
        elif not fits:
            raise ValueError(f"damaged record in {place[0]}")
        for record in member.records():
            if member.given > skip:
                yield record, []
        if joined:
            del member.pieces[1:]
        if member.ended():
            if member.content:
                raise ValueError(f"incomplete record in {place[0]}")
            member = None
    if member:
        yield None, [(*p[:3], member.given, p[4]) for p in member.pieces]


def _without_payloads(found):
    for record, loose in found:
        yield record and (*record[:-1], None), loose


def _as_batches(found, schema: pa.Schema):
    """Rows of a record and a loose piece, a few megabytes at a time."""
    rows, size = [], 0
    for record, loose in found:
        rows += [(*record, *[None] * 5)] if record else [(*[None] * 7, *piece) for piece in loose]
        size += sum(len(r[6] or r[11] or b"") for r in rows[-max(1, len(loose)) :])
        if size > 1 << 23 or len(rows) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in (RECORD + PIECE).split(", "))])


def _read_ranges(batches, packed: bool, payloads: bool):
    """The records that start in each byte range, and its loose pieces."""
    sign = MAGIC if packed else PLAIN

    def pieces():
        last, place = None, 0
        for batch in batches:
            for path, start, value in zip(*(batch.column(i) for i in range(3))):
                at, value = (path.as_py(), start.as_py()), value.as_py()
                place = place + 1 if at == last else 0
                last = at
                if place or at[1]:
                    yield (*at, place, 0), sign + value
                elif packed and value:
                    raise ValueError(f"{at[0]} is not compressed: read it with compressed=False")
                elif not packed:
                    if not value.startswith(b"WARC/"):
                        raise ValueError(f"{at[0]} is no plain archive")
                    yield (*at, place, 0), value

    ranges = itertools.groupby(pieces(), key=lambda found: found[0][:2])
    found = itertools.chain.from_iterable(_assemble(held, packed) for _, held in ranges)
    yield from _as_batches(found if payloads else _without_payloads(found), _schema())


def _join_pieces(batches, packed: bool, payloads: bool):
    """Records whose pieces lie in several byte ranges, from pieces in file order."""

    def pieces():
        for batch in batches:
            for *place, piece in zip(*(batch.column(i) for i in range(5))):
                yield tuple(v.as_py() for v in place), piece.as_py()

    def found():
        for _, held in itertools.groupby(pieces(), key=lambda piece: piece[0][0]):
            for record, left in _assemble(held, packed, joined=True):
                if left:
                    raise ValueError(f"incomplete record in {left[0][0]}")
                yield record, left

    columns = [c.split()[0] for c in RECORD.split(", ")]
    for batch in _as_batches(found() if payloads else _without_payloads(found()), _schema()):
        yield batch.select(columns)


def read_archives(spark: SparkSession, path: str, compressed: bool = True, payloads: bool = True) -> DataFrame:
    """All records of the archives under ``path``, in the columns ``RECORD``.

    Compressed archives hold one gzip member per record, or all records in one
    member, which a single task has to unpack.  Plain archives need
    ``compressed=False``; the wrong choice raises an error.  Records of all
    types are read; ``page_id`` and ``refers_to`` are NULL where ids are not
    page numbers.  A damaged or cut-off record raises an error that names its
    file.  Revisit records have no payload, but the size and digest of the
    full one.  ``payloads=False`` checks payloads but leaves their column NULL.

    What the ranges hold is written once, so archives are unpacked only once.
    """
    # Spark would unpack names in .gz as one stream.  Codecs are found by the
    # nearest ending in order, and this one stands between .gz and any name.
    # Hadoop's shaded client knows the second option by its longer name.
    passed = {"io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"} | {
        f"{prefix}io.compress.passthrough.extension": ".!.gz" for prefix in ("", "org.apache.hadoop.shaded.")
    }
    sign = (MAGIC if compressed else PLAIN).decode("latin-1")
    scan = spark.read.options(**passed, encoding="ISO-8859-1", lineSep=sign).text(path)
    ranges = scan.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    found = stage(ranges.mapInArrow(lambda batches: _read_ranges(batches, compressed, payloads), RECORD + PIECE), "archive_records")
    names, places = ([c.split()[0] for c in part.strip(", ").split(", ")] for part in (RECORD, PIECE))
    # Nearly always empty: a record with the sign in its data and a range's end
    # after it, or an archive packed as one member.
    loose = found.where("path IS NOT NULL").select(*places).repartition("path").sortWithinPartitions(*places[:3])
    split = loose.mapInArrow(lambda batches: _join_pieces(batches, compressed, payloads), RECORD)
    return found.where("path IS NULL").select(*names).unionByName(split)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages' HTML to new archives and report what these hold."""
    path = work_dir(pages.sparkSession, "archives")
    write_archives(pages.select("page_id", "url", F.encode("html", "UTF-8").alias("payload")), path)
    return read_archives(pages.sparkSession, path, payloads=False).drop("url", "payload").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
