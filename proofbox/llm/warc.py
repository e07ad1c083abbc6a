"""WARC archives of web pages, with every record as a gzip member of its own.

Crawlers may hand over archives that are one gzip stream from end to end: no record can be read
without inflating all before it. The normaliser inflates such a stream once, writes each record as
its own member, and lists the members' offsets in a file beside the archive. Any record can then
be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.llm.files import new_file, open_file, store
from proofbox.session import new_work_dir

#: Bytes of payload after which a task begins its next archive.
ARCHIVE_BYTES = 1 << 28
READ_BYTES = 1 << 20
PAGE = "urn:page:"

INDEX_SCHEMA = "archive string, offset long, length long, page_id long, record_type string"
RECORD_SCHEMA = ("page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, "
                 "payload binary")


def link_copies(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add digest (SHA-1 of the payload) and refers_to to ``pages`` (page_id, url, payload).

    Of equal payloads of at least ``min_bytes`` that with the largest page_id is stored; the others
    refer to it. Only ids and digests are grouped and joined; the payloads meet the outcome by
    their page's id, which is unique, so a payload with very many copies burdens no single task.
    """
    brief = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    brief = brief.where((F.col("size") >= min_bytes) & F.col("page_id").isNotNull())
    chosen = brief.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    copies = (brief.join(chosen, "digest").where("page_id <> refers_to")
              .select("page_id", "digest", "refers_to").distinct())
    return (pages.withColumn("digest", F.sha1("payload"))
            .join(copies.hint("shuffle_hash"), ["page_id", "digest"], "left"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record: a response with the whole payload, or a revisit with its HTTP head only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    own = f"{PAGE}{'' if page_id is None else page_id}"
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{own}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else own}",
        "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{PAGE}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, payload, digest, refers_to) as archives that are one gzip
    stream each. Returns their paths (archive) when all are written."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, batch.num_rows, 100) for row in batch.slice(at, 100).to_pylist())
        task, number, row = TaskContext.get().partitionId(), 0, next(rows, None)
        while row is not None:
            path = f"{folder}/{task:06}-{number:04}.warc.gz"
            with new_file(path) as out:
                deflate, written = zlib.compressobj(1, wbits=31), 0
                while row is not None and written < ARCHIVE_BYTES:
                    payload = row["payload"] or b""
                    out.write(deflate.compress(record(row["page_id"], row["url"], payload, row["digest"], row["refers_to"])))
                    written += len(payload) + 500
                    row = next(rows, None)
                out.write(deflate.flush())
            yield pa.RecordBatch.from_pydict({"archive": [path]})
            number += 1

    spark = pages.sparkSession
    columns = ["page_id", "url", "payload", "digest", "refers_to"]
    paths = pages.select(*columns).mapInArrow(run, "archive string").collect()  # a row for each archive
    return spark.createDataFrame([(r.archive,) for r in paths], "archive string")


def inflated(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The content of gzip data in one or many members, piece by piece."""
    stream = zlib.decompressobj(wbits=31)
    for chunk in chunks:
        while chunk:
            yield stream.decompress(chunk)
            chunk = stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(wbits=31)


def records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Split WARC data into records: the named fields (lower-case names) and the whole record."""
    held, pieces = bytearray(), iter(pieces)

    def have(n: int) -> bool:
        while len(held) < n:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while have(1):
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not have(len(held) + 1):
                raise ValueError("the archive ends within a record's head")
        lines = held[:end].decode().split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        length = end + 4 + int(fields["content-length"]) + 4
        if not have(length):
            raise ValueError("the archive ends within a record")
        yield fields, bytes(held[:length])
        del held[:length]


def _page(uri: str) -> int | None:
    number = uri.strip("<>").removeprefix(PAGE)
    return int(number) if number else None


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with every record as its own gzip member, and write its offset index
    beside it as ``<archive>.idx`` (tab-separated: offset, length, page, type). Returns the index.

    Reads and writes piece by piece; memory holds one record at a time.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("archive").to_pylist()):
            name, rows, offset = f"{folder}/{path.rpartition('/')[2]}", [], 0
            with open_file(path) as source, new_file(name) as out:
                for fields, data in records(inflated(iter(lambda: source.read(READ_BYTES), b""))):
                    deflate = zlib.compressobj(6, wbits=31)
                    member = deflate.compress(data) + deflate.flush()
                    out.write(member)
                    rows.append((name, offset, len(member), _page(fields["warc-record-id"]), fields["warc-type"]))
                    offset += len(member)
            with new_file(f"{name}.idx") as out:
                out.write("".join(f"{o}\t{n}\t{'' if page is None else page}\t{kind}\n" for _, o, n, page, kind in rows).encode())
            for at in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows[at:at + 10_000]), (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                    names=["archive", "offset", "length", "page_id", "record_type"])

    system, name = store(folder)
    system.create_dir(name, recursive=True)
    return archives.repartition(max(1, archives.count())).mapInArrow(run, INDEX_SCHEMA)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset indexes that lie beside the archives in ``folder``."""
    lines = spark.read.schema("offset long, length long, page_id long, record_type string").options(sep="\t", pathGlobFilter="*.idx").csv(folder)
    archive = F.concat(F.lit(folder + "/"), F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.idx$", 1))
    return lines.select(archive.alias("archive"), "offset", "length", "page_id", "record_type")


def read_records(index: DataFrame) -> DataFrame:
    """Read the members that ``index`` lists. A revisit has no payload, but its size and digest.

    Raises an error if a stored payload does not have its recorded digest.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, opened, out, size = None, None, [], 0
        for batch in batches:
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if archive != opened:
                    source, opened = open_file(archive), archive
                source.seek(offset)
                (fields, data), = records([zlib.decompress(source.read(length), wbits=31)])
                http, _, payload = data[data.index(b"\r\n\r\n") + 4:-4].partition(b"\r\n\r\n")
                digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                revisit = fields["warc-type"] == "revisit"
                if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record at {offset} of {archive}")
                full = int(http.rpartition(b"Content-Length: ")[2])
                out.append((_page(fields["warc-record-id"]), fields["warc-type"],
                            _page(fields["warc-refers-to"]) if revisit else None, full, digest, None if revisit else payload))
                size += len(payload) + 200
                if size > 1 << 22:
                    yield _record_batch(out)
                    out, size = [], 0
        if out:
            yield _record_batch(out)

    source = index.select("archive", "offset", "length").repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return source.mapInArrow(run, RECORD_SCHEMA)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def archive_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for every row of ``pages``, normalise the archives, and read all back.

    A null page is an empty payload. Pages without an id are stored and referred to by none. Rows
    that repeat an id share a record id; those with the payload that others refer to are all
    stored. A null address is replaced by the record's id.
    """
    folder = new_work_dir(pages.sparkSession, "warc")
    rows = pages.select(F.col(f"`{page_id}`").cast("long").alias("page_id"), F.col(f"`{url}`").alias("url"),
                        F.encode(F.coalesce(F.col(f"`{html}`"), F.lit("")), "UTF-8").alias("payload"))
    archives = write_archives(link_copies(rows), f"{folder}/received")
    normalise(archives, f"{folder}/archives").count()
    return read_records(read_index(pages.sparkSession, f"{folder}/archives"))
