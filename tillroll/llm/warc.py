"""WARC archives of web pages: a writer, and a sequential reader that checks digests.

Each record is a gzip member of its own. A page whose payload repeats that of an
earlier page becomes a revisit record, which refers to the record that has it.
Tasks write and read the archives through ``pyarrow.fs``, so the folder may be on
any file system it knows; every attempt of a task writes a file of its own, and only
the files of attempts that succeeded are listed.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_columns, shared_path, stored

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "<urn:page:{}>"
_CHUNK = 1 << 20
#: Tasks that read archives side by side, at most.
MOST_READERS = 10_000


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "/", path))


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record in a gzip member of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    name = "" if page_id is None else page_id
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_RECORD_ID.format(name)}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else f'urn:page:{name}'}",
            f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_RECORD_ID.format(refers_to)}"]
    pack = zlib.compressobj(wbits=31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_revisit: int = 0, archive_bytes: int = 1 << 28) -> DataFrame:
    """Write a record for every page below ``folder``; returns the (path, records) of the archives.

    The payload is the text in UTF-8, empty for null. Of equal payloads of at least
    ``least_revisit`` bytes the page with the smallest id is written in full, the
    others as revisits of it; if several rows have that id, each is written in full.
    A page without an id revisits one that has an id, if there is one. An archive is
    closed once it holds ``archive_bytes``.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(payload_column, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = (rows.where(F.octet_length("payload") >= least_revisit).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").select(
        "id", "url", "payload", F.when(F.coalesce(F.col("id") != F.col("first"), F.col("first").isNotNull()),
                                       F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _open_folder(folder)
        store.create_dir(base, recursive=True)
        out, done = None, []
        for batch in batches:
            for page, url, payload, refers_to in zip(*(batch[c].astype(object) for c in batch), strict=True):
                if out is None:
                    done.append([f"{base}/{uuid.uuid4().hex}.warc.gz", 0])
                    out = store.open_output_stream(done[-1][0], compression=None)
                out.write(record_bytes(None if pd.isna(page) else int(page), url, payload.encode(),
                                       None if pd.isna(refers_to) else int(refers_to), date))
                done[-1][1] += 1
                if out.tell() >= archive_bytes:
                    out = out.close()
        if out is not None:
            out.close()
        yield pd.DataFrame([(f"{folder}/{path.rpartition('/')[2]}", n) for path, n in done], columns=["path", "records"])

    return stored(rows.mapInPandas(write, "path string, records long"), "archives")


def members(stream) -> Iterator[bytes]:
    """The contents of the gzip members of a stream, one after another."""
    unpack, parts, data = zlib.decompressobj(wbits=31), [], stream.read(_CHUNK)
    while data:
        parts.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(wbits=31), []
        data = data or stream.read(_CHUNK)
    if parts:
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload; raises ValueError if a length or digest does not hold."""
    head, found, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields.get("content-length", -1))
    block = rest[:length]
    if not found or not head.startswith(b"WARC/") or rest[length:] != b"\r\n\r\n" or length < 0:
        raise ValueError("a record is not framed by its content length")
    http, _, payload = block.partition(b"\r\n\r\n")
    sums = {"warc-block-digest": block} | ({"warc-payload-digest": payload} if fields["warc-type"] == "response" else {})
    for name, data in sums.items():
        if name in fields and fields[name] != f"sha1:{sha1_base32(data)}":
            raise ValueError(f"{name} of {fields.get('warc-record-id')} does not match")
    return fields, _fields(http), payload


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the archives in the ``path`` column, read in order.

    Columns: page_id, url, record_type, refers_to, payload_bytes and payload_digest
    (both of the full payload, also for revisits) and payload (null for revisits).
    A record whose length or digest does not hold fails the job.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page = lambda text: int(found[1]) if (found := re.search(r"urn:page:(-?\d+)>", text or "")) else None
        columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        for batch in batches:
            for path in batch.path:
                store, name = _open_folder(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for record in members(stream):
                        fields, http, payload = parse_record(record)
                        full = fields["warc-type"] == "response"
                        rows.append((page(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                                     page(fields.get("warc-refers-to")), int(http["content-length"]),
                                     fields["warc-payload-digest"].removeprefix("sha1:"), payload if full else None))
                        held += len(payload)
                        if held > 16 * _CHUNK:
                            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")
    # A fixed count, as adaptive execution would merge the few short rows into one task.
    return archives.repartition(min(max(archives.count(), 1), MOST_READERS)).mapInPandas(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, then read every record back."""
    archives = write_archives(read_columns(spark, data_dir, "pages", "page_id", "url", "html"), shared_path(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
