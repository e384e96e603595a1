"""WARC archives: writing, normalising to one gzip member a record, and reading by offset.

``write_monolithic`` writes records as text files that Spark compresses as one gzip
stream each, which is what many tools produce and what no reader can seek in.
``normalise`` inflates each stream once, rewrites every record as its own member
and writes an index of their offsets beside the archives.  ``read_records`` opens
records by the index.

An archive is written under a name of its own for each attempt of a task; the index
lists those of the attempts that counted, so lost executors leave no wrong records.
Records are streamed: a task holds one record at a time.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mirrorline.session import new_run_folder

END = b"\r\n\r\n"
READ = 1 << 20
INDEX = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()),
                   ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])
RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
                    ("payload_bytes", pa.int64()), ("intact", pa.bool_()), ("payload", pa.binary())])


def base32_sha1(payload: Column) -> Column:
    """The bare upper-case base32 SHA-1 that WARC headers carry: 5 hexadecimal digits are 4 of base 32."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_text(record_id: Column, uri: Column, payload: Column, digest: Column, size: Column, refers_to: Column, date: str) -> Column:
    """A record up to the last line end, which the text writer adds.  A revisit carries no payload.

    Line ends in the address would end its header, so they are dropped.  A null id is written
    empty and read back as null.
    """
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    revisit = refers_to.isNotNull()
    return F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.coalesce(record_id.cast("string"), F.lit(""))), header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.regexp_replace(F.coalesce(uri, F.lit("")), "[\r\n]", "")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)), header("X-Payload-Length", size),
        F.when(revisit, F.concat(header("WARC-Refers-To", refers_to), header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        header("Content-Length", F.when(revisit, 0).otherwise(size)), F.lit("\r\n"), F.when(revisit, "").otherwise(payload), F.lit("\r\n"))


def write_monolithic(records: DataFrame, folder: str) -> None:
    """Write the one text column ``records`` has; every file becomes a single gzip stream."""
    records.write.option("lineSep", "\r\n").option("compression", "gzip").text(folder)


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it; Hadoop writes local paths with a single slash."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"{scheme}:///{rest.lstrip('/')}" if scheme == "file" else uri)


class _Stream:
    """Bytes of an inflated stream, over any number of gzip members."""

    def __init__(self, source):
        self.source, self.inflate, self.buffer = source, zlib.decompressobj(31), bytearray()

    def more(self) -> bool:
        data = self.inflate.unused_data or self.source.read(READ)
        if not data:
            return False
        if self.inflate.eof:
            self.inflate = zlib.decompressobj(31)
        self.buffer += self.inflate.decompress(data)
        return True

    def take(self, n: int) -> bytes:
        while len(self.buffer) < n:
            if not self.more():
                raise ValueError("the archive ends within a record")
        out = bytes(self.buffer[:n])
        del self.buffer[:n]
        return out

    def header(self) -> bytes:
        """Up to the empty line; empty at the end of the stream."""
        seen = 0
        while (at := self.buffer.find(END, max(0, seen - 3))) < 0:
            seen = len(self.buffer)
            if not self.more():
                if self.buffer:
                    raise ValueError("the archive ends within a header")
                return b""
        return self.take(at + len(END))


def fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:] if ": " in line)


def split_stream(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and whole bytes of each record."""
    stream = _Stream(source)
    while header := stream.header():
        own = fields(header)
        yield own, header + stream.take(int(own["Content-Length"]) + len(END))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def normalise(files: DataFrame, folder: str) -> None:
    """Rewrite the archives that the column ``path`` names under ``folder``, with ``folder/index`` as their index."""

    def rewritten(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = _store(path)
                target, place = _store(f"{folder}/archives")
                target.create_dir(place, recursive=True)
                archive, rows, offset = f"{uuid.uuid4().hex}.warc.gz", [], 0
                with store.open_input_stream(name, compression=None) as source, target.open_output_stream(f"{place}/{archive}", compression=None) as out:
                    for own, record in split_stream(source):
                        deflate = zlib.compressobj(6, wbits=31)
                        member = deflate.compress(record) + deflate.flush()
                        out.write(member)
                        rows.append((archive, offset, len(member), own["WARC-Record-ID"] or None, own["WARC-Type"], own["WARC-Target-URI"], own.get("WARC-Refers-To"),
                                     own["WARC-Payload-Digest"], int(own["X-Payload-Length"])))
                        offset += len(member)
                yield _batch(rows, INDEX)

    files.select("path").mapInArrow(rewritten, from_arrow_schema(INDEX)).write.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that ``index`` lists; ``intact`` says that a response's payload has the digest and length of its header."""

    def opened(batches):
        archive, name, rows, size = None, None, [], 0
        for batch in batches:
            for own_name, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if own_name != name:
                    store, place = _store(f"{folder}/archives/{own_name}")
                    archive, name = store.open_input_file(place), own_name
                archive.seek(offset)
                header, _, rest = zlib.decompress(archive.read(length), 31).partition(END)
                own, payload = fields(header), rest[:-len(END)]
                digest, stated = own["WARC-Payload-Digest"].removeprefix("sha1:"), int(own["X-Payload-Length"])
                intact = own["WARC-Type"] == "revisit" or (len(payload) == stated and b32encode(hashlib.sha1(payload).digest()).decode() == digest)
                rows.append((own["WARC-Record-ID"] or None, own["WARC-Type"], own.get("WARC-Refers-To"), digest, stated, intact, payload if payloads else None))
                size += len(payload) * payloads + 200
                if size > READ:
                    yield _batch(rows, RECORD)
                    rows, size = [], 0
        yield _batch(rows, RECORD)

    return index.select("archive", "offset", "length").mapInArrow(opened, from_arrow_schema(RECORD))


def with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``pages`` with ``refers_to``, the largest id of a page with the same payload of at least ``min_bytes`` bytes.

    It is null for that page itself, for pages that share with none, and for those without an
    id.  Pages that repeat an id are judged each by its own payload.
    """
    payload = F.coalesce("html", F.lit(""))
    digest = F.when(F.octet_length(payload) >= min_bytes, F.sha2(payload, 256))
    shared = pages.select(F.col("page_id").alias("id"), digest.alias("digest")).where("digest is not null").groupBy("digest").agg(F.max("id").alias("largest"), F.min("id").alias("least"))
    # Written first: a join with the grouping itself would keep its partitions, of which Spark can't split the large ones.
    folder = new_run_folder(pages.sparkSession, "shared-payloads")
    shared.where("least < largest").select("digest", "largest").write.parquet(folder)
    known = pages.sparkSession.read.parquet(folder)
    joined = pages.select(F.struct("*").alias("page"), digest.alias("own")).join(known, F.col("own") == F.col("digest"), "left")
    return joined.select("page.*", F.when(F.col("page.page_id") < F.col("largest"), F.col("largest")).alias("refers_to"))
