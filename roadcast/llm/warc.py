"""WARC archives: write pages as records, read them back record by record.

Every record is a gzip member of its own, as the format asks.  A page whose
payload equals another's is written as a revisit that refers to the other one.
Tasks write and read archives through pyarrow's file systems, so a folder may be on
any store that it knows; bytes pass through memory a piece at a time.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.texts import utf8

PIECE = 1 << 18
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def store_of(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if uri.startswith("file:") or "://" not in uri:
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int, url: str, payload: bytes, refers_to: int | None, written: datetime = EPOCH) -> bytes:
    """One compressed response record, or a revisit without its payload if refers_to is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": written.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": "".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(head.encode() + block + b"\r\n\r\n") + squeeze.flush()


def write_archives(pages: DataFrame, folder: str, archives: int | None = None) -> DataFrame:
    """Write pages (page_id, url, html) as WARC files into `folder`, an absolute path or URI; returns the files: path, records.

    Nothing is written before an action, and each action writes anew.

    Of pages with equal payloads the one with the largest page_id is a response
    and the others revisit it.  NULL html is an empty payload, a NULL url an
    empty one; pages without page_id are left out, repeated rows give repeated
    records.  A task that runs again replaces its file.
    """
    kept = pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    kept = kept.withColumn("digest", F.unhex(F.sha1(F.col("html").cast("binary"))))
    digests = kept.select("page_id", "digest")
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to").drop("least")
    revisits = digests.join(originals, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    marked = kept.join(revisits, ["page_id", "digest"], "left").drop("digest")
    marked = marked.repartition(archives) if archives else marked

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_of(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        name, records = f"part-{task.partitionId():05d}.warc.gz", 0
        own = f"{root}/{name}.{task.taskAttemptId()}"
        with store.open_output_stream(own, compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(batch["page_id"].to_pylist(), batch["url"].to_pylist(), utf8(batch["html"]), batch["refers_to"].to_pylist()):
                    out.write(record(page_id, url, html, refers_to))
                    records += 1
        store.move(own, f"{root}/{name}")
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([records], pa.int64())], ["path", "records"])

    return marked.mapInArrow(write, "path string, records long")


class RecordError(ValueError):
    """A record that is cut off, malformed or differs from its digest."""


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive, in order.

    Each gzip member is inflated piece by piece until the length that its record
    states is there; a block that does not match its digest fails.
    """
    waiting = b""
    while waiting or (waiting := stream.read(PIECE)):
        member, held = zlib.decompressobj(31), bytearray()
        while not member.eof:
            if not waiting and not (waiting := stream.read(PIECE)):
                raise RecordError("the archive ends within a record")
            held += member.decompress(waiting)
            waiting = member.unused_data if member.eof else b""
        end = held.find(b"\r\n\r\n")
        lines = held[: max(end, 0)].decode("utf-8", "replace").split("\r\n")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        size = int(fields.get("content-length", -1))
        if not lines[0].startswith("WARC/") or size < 0 or len(held) != end + 4 + size + 4:
            raise RecordError(f"malformed record: {lines[0][:80]!r}")
        block = bytes(held[end + 4 : end + 4 + size])
        stated = fields.get("warc-block-digest", "")
        if stated.startswith("sha1:") and stated[5:] != sha1_base32(block):
            raise RecordError(f"record {fields.get('warc-record-id')} differs from its digest")
        yield fields, block


def _number(urn: str | None) -> int | None:
    return int(urn.strip("<>").rpartition(":")[2]) if urn else None


def read_archives(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every record of the archives at `path`: page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload (NULL for revisits).

    One task reads an archive in sequence.  The payload of each response is checked against its digest.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def told(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path in batch["path"].to_pylist():
                store, inner = store_of(path)
                rows, held = [], 0
                with store.open_input_stream(inner, compression=None) as stream:
                    for fields, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        revisit = fields["warc-type"] == "revisit"
                        if not revisit and digest != sha1_base32(payload):
                            raise RecordError(f"payload of {fields['warc-record-id']} differs from its digest")
                        size = next(int(line.partition(b":")[2]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
                        rows.append((_number(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"], _number(fields.get("warc-refers-to")), size, digest, None if revisit else payload))
                        held += len(payload)
                        if held > 4 * PIECE:
                            yield told(rows)
                            rows, held = [], 0
                if rows:
                    yield told(rows)

    # A file a task: an archive can only be read from its start.
    each = files.select("path").repartition(max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))), "path")
    return each.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
