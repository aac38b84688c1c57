"""Web pages as WARC archives: writing them, and reading archives record by record.

An archive is a sequence of gzip members with one record each.  Of pages with
equal payloads, the one with the smallest page_id is stored in full (a
``response``); the others are ``revisit`` records that refer to it.  Rows that
repeat that smallest id are responses too, as are all copies without an id.

Tasks write archives themselves, each under a name of its own, and report it;
readers open only reported archives, so what a lost or repeated task left
behind is never read.  The folder must be reachable from every executor and
is opened through Arrow's file systems (local or shared folders, HDFS, S3).
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickmetrics.operators.universe import bounded_broadcast
from tickmetrics.session import stage

CHUNK = 1 << 16
BROADCAST_DIGESTS = 200_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers hold it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _lines(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]).encode() + END


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One gzip member: a response, or a revisit of ``first_id`` where that is another page."""
    revisit = page_id != first_id
    http = _lines(
        "HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=UTF-8", "Content-Length": len(payload)}
    )
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Refers-To": f"<urn:page:{first_id}>" if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(_lines("WARC/1.1", fields) + block + END) + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes every row of ``pages`` (page_id, url, html) as a record; returns ``path, records``.

    A null html is an empty payload.
    """
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    repeated = stage(firsts.where("n > 1").drop("n"), "warc-digests")
    joined = rows.join(bounded_broadcast(repeated, BROADCAST_DIGESTS), "digest", "left")
    ready = joined.select("page_id", "url", "payload", F.coalesce("first_id", "page_id").alias("first_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for i in range(len(batch)):
                    page_id, url, payload, first_id = (column[i].as_py() for column in batch.columns)
                    out.write(record(page_id, url, payload, first_id, date))
                records += len(batch)
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return stage(ready.mapInArrow(written, "path string, records long"), "warc-archives")


def members(stream) -> Iterator[bytes]:
    """The content of each gzip member of ``stream``, decompressed as it is read.

    Raises ``EOFError`` where the last member is cut short.
    """
    data = stream.read(CHUNK)
    while data:
        unpacker, content = zlib.decompressobj(31), bytearray()
        while not unpacker.eof:
            if not data:
                raise EOFError("archive ends within a record")
            content += unpacker.decompress(data)
            data = unpacker.unused_data if unpacker.eof else stream.read(CHUNK)
        yield bytes(content)
        data = data or stream.read(CHUNK)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode().split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def parse(content: bytes) -> dict:
    """One record, its block framed by Content-Length and its digests verified."""
    head, _, rest = content.partition(END)
    fields = _fields(head)
    size = int(fields["content-length"])
    block, after = rest[:size], rest[size:]
    http, _, payload = block.partition(END)
    revisit = fields["warc-type"] == "revisit"
    claimed = fields["warc-payload-digest"].removeprefix("sha1:")
    whole = len(block) == size and after == END and fields["warc-block-digest"] == f"sha1:{digest(block)}"
    return {
        "page_id": _page(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": claimed if revisit else digest(payload),
        "record_type": fields["warc-type"],
        "refers_to": _page(fields.get("warc-refers-to")),
        "verified": whole and (revisit or digest(payload) == claimed),
        "payload": None if revisit else payload,
    }


RECORD = (
    "page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, url string, verified boolean"
)


def read_archives(archives: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """The records of all ``archives`` (their ``path`` in the file system of ``folder``).

    Archives are read side by side, each from start to end by one task, with
    one record in memory at a time; ``with_payload`` adds the stored payloads.
    """

    schema = to_arrow_schema(StructType.fromDDL(RECORD + ", payload binary" * with_payload))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                found, size = [], 0
                with files.open_input_stream(path, compression=None) as stream:
                    for content in members(stream):
                        one = parse(content)
                        size += len(one["payload"] or b"") if with_payload else 0
                        found.append(one)
                        if len(found) == 1_000 or size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(found, schema)
                            found, size = [], 0
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema)

    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, RECORD + ", payload binary" * with_payload)
