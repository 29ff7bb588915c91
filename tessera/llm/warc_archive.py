"""Write pages to WARC archives and read them back record by record.

Every record is a gzip member of its own.  The reader walks through an archive once: it
decompresses step by step, frames a record by its Content-Length, and computes the digest
of the payload as it passes, so its memory does not depend on the size of a record.

Archives lie in a folder that the driver and all executors share.  A task that is tried
again writes a new file, and only files in the list of written ones are read.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import shared_path, stored

#: Bytes read or decompressed at a time, and size at which a new archive begins.
STEP, ARCHIVE = 1 << 20, 1 << 28


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record.  A revisit has the HTTP header of the page and no payload."""
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{refers_to}>"]
    lines += [
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def open_store(folder: str) -> tuple[FileSystem, str]:
    """File system and path of a folder given as a path or URI (``file:/a`` is a local one)."""
    return FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if re.match("file:/[^/]", folder) else folder)


def write_archives(records: DataFrame) -> tuple[str, DataFrame]:
    """Write ``record_id``, ``url``, ``payload`` and ``refers_to`` (null for a response) to archives.

    Returns the folder and a stored table of the archives in it.
    """
    folder = shared_path(records, "warc")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        out, name, number = None, "", 0
        for batch in batches:
            for record in zip(batch["record_id"], batch["url"], batch["payload"], batch["refers_to"]):
                if out is None:
                    name, number = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(member.compress(record_bytes(*record)) + member.flush())
                number += 1
                if out.tell() >= ARCHIVE:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [name], "records": [number]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [name], "records": [number]})

    columns = records.select("record_id", "url", "payload", "refers_to")
    return folder, stored(columns.mapInPandas(write, "archive string, records long"), "archives")


class Member:
    """The decompressed bytes of the gzip member at which a stream stands."""

    def __init__(self, stream: BinaryIO, ahead: bytes):
        self.stream, self.input, self.held = stream, ahead, b""
        self.inflate = zlib.decompressobj(31)

    def more(self) -> bytes:
        """The next bytes, or none at the member's end; EOFError if it is cut off."""
        while not self.inflate.eof:
            if not self.input:
                self.input = self.stream.read(STEP)
                if not self.input:
                    raise EOFError("the archive ends within a record")
            data = self.inflate.decompress(self.input, STEP)
            self.input = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            if data:
                return data
        return b""

    def header(self) -> tuple[dict[str, str], int]:
        """The fields by lower-case name, up to the empty line, and the header's size."""
        while b"\r\n\r\n" not in self.held:
            data = self.more()
            if not data:
                raise ValueError("a record has no end of header")
            self.held += data
        head, self.held = self.held.split(b"\r\n\r\n", 1)
        lines = head.decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        return fields, len(head) + 4

    def body(self, size: int) -> Iterator[bytes]:
        """Exactly ``size`` bytes in steps."""
        while size:
            data = self.held or self.more()
            if not data:
                raise ValueError("a record is shorter than its Content-Length")
            part, self.held = data[:size], data[size:]
            size -= len(part)
            yield part


def read_records(stream: BinaryIO, keep_payload: bool = False) -> Iterator[dict]:
    """The records of one archive in order.

    ``valid`` tells whether the payload has the recorded digest; a revisit has no payload to
    check, so its size and digest are the recorded ones.  A damaged or cut-off archive
    raises an error.
    """
    ahead = stream.read(STEP)
    while ahead:
        member = Member(stream, ahead)
        fields, _ = member.header()
        length = int(fields["content-length"])
        kind, recorded = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
        record = {
            "record_id": fields["warc-record-id"].strip("<>"), "record_type": kind,
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        }
        # The block starts with an HTTP header, whose size counts towards the length.
        http, head_size = member.header()
        digest, size, kept = hashlib.sha1(), 0, []
        for part in member.body(length - head_size):
            digest.update(part)
            size += len(part)
            if keep_payload:
                kept.append(part)
        if b"".join(member.body(4)) != b"\r\n\r\n" or member.held or member.more():
            raise ValueError("a record does not end where its Content-Length says")
        found = b32encode(digest.digest()).decode()
        revisit = kind == "revisit"
        record |= {
            "payload_bytes": int(http["content-length"]) if revisit else size, "payload_digest": recorded if revisit else found,
            "valid": revisit or (found == recorded and size == int(http["content-length"])),
        }
        yield record | ({"payload": None if revisit else b"".join(kept)} if keep_payload else {})
        ahead = member.input or stream.read(STEP)


def read_archives(folder: str, archives: DataFrame, keep_payload: bool = False) -> DataFrame:
    """All records of the listed archives, an archive to a task."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        for batch in batches:
            for name in batch["archive"]:
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rows, size = [], 0
                    for record in read_records(stream, keep_payload):
                        rows.append(record)
                        size += len(record.get("payload") or b"") + 200
                        if size > 16 * STEP:
                            yield pd.DataFrame(rows)
                            rows, size = [], 0
                    if rows:
                        yield pd.DataFrame(rows)

    schema = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, valid boolean"
    return archives.select("archive").repartition(max(1, archives.count()), "archive").mapInPandas(read, schema + ", payload binary" * keep_payload)


def archive_pages(pages: DataFrame, least_revisit: int = 0) -> DataFrame:
    """Archive every page and report what the archives hold.

    Of equal payloads of at least ``least_revisit`` bytes, the page with the smallest id is a
    response and the others revisit it; rows that repeat that id are responses too.  A
    null html is an empty payload.  Pages without an id are responses of their own.
    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    keyed = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    digest = F.when(F.length("payload") >= least_revisit, F.sha1("payload"))
    first = keyed.where("page_id is not null").groupBy(digest.alias("_digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    first = stored(first.where("_digest is not null and n > 1").select("_digest", "first"), "repeated")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    records = keyed.join(first, digest == F.col("_digest"), "left").select(
        name("page_id").alias("record_id"), "url", "payload", F.when(F.col("first") < F.col("page_id"), name("first")).alias("refers_to")
    )
    read = read_archives(*write_archives(records))
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1)
    page = lambda c: F.when(number(c) != "", number(c).cast("long"))
    checked = F.when(F.col("valid"), F.col("payload_digest")).otherwise(F.raise_error("a payload differs from its digest"))
    return read.select(page("record_id").alias("page_id"), "payload_bytes", checked.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
