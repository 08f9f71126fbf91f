"""Write pages to WARC archives and read archives back, damaged ones included.

Each record is a gzip member of its own.  A record whose bytes do not check is quarantined: the reader
looks for the next member or version line that starts a valid record, goes on from there, and reports
the bytes between as a gap.  Archives are streamed; memory holds one record and a small window.
Paths may be anything that ``pyarrow.fs`` opens from the executors.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
WINDOW = 1 << 18
#: No head of a record is longer.
HEAD_BYTES = 1 << 16
SCHEMA = ("file string, at bigint, size bigint, kind string, record_id string, refers_to string, payload_digest string, "
          "payload_bytes bigint, payload binary, problem string")


def record_bytes(record_id: str, url: str | None, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which leaves its payload to that record."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HEAD + (b"" if refers_to else payload)
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": url and re.sub(r"\s", "%20", url), "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
              "WARC-Refers-To": refers_to and f"<{refers_to}>",
              "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
              "X-Payload-Length": str(len(payload)), "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _Bytes:
    """Random access to a file through one buffered window."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.start, self.data = file, file.size(), 0, b""

    def read(self, at: int, n: int) -> bytes:
        """Up to ``n`` bytes from ``at``, fewer at the end of the file."""
        if not self.start <= at <= at + n <= self.start + len(self.data):
            self.file.seek(at)
            self.start, self.data = at, self.file.read(max(n, WINDOW))
        return self.data[at - self.start : at - self.start + n]

    def find_start(self, at: int) -> int:
        """Where the next gzip member or version line may begin, or the end of the file."""
        while at < self.size:
            part = self.read(at, WINDOW)
            found = [x for x in (part.find(MEMBER), part.find(VERSION)) if x >= 0]
            if found:
                return at + min(found)
            at += max(1, len(part) - len(VERSION) + 1) if at + len(part) < self.size else len(part)
        return self.size


def _inflated(source: _Bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, and where it ends."""
    unpacker, parts = zlib.decompressobj(wbits=31), []
    while not unpacker.eof:
        part = source.read(at, 1 << 14)
        if not part:
            raise ValueError("member is cut off")
        parts.append(unpacker.decompress(part))
        at += len(part) - len(unpacker.unused_data)
    return b"".join(parts), at


def _parsed(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(r"WARC/1\.\d", lines[0]):
        raise ValueError("no version line")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    return fields


def _record(source: _Bytes, at: int) -> tuple[dict, int]:
    """The record that begins at ``at`` and where it ends; ValueError or zlib.error when it does not check."""
    if source.read(at, len(MEMBER)) == MEMBER:
        content, end = _inflated(source, at)
        head, found, block = content.partition(b"\r\n\r\n")
        fields = _parsed(head)
        n = int(fields["content-length"])
        if not found or block[n:] != b"\r\n\r\n":
            raise ValueError("wrong content length")
        block = block[:n]
    else:
        head, found, _ = source.read(at, HEAD_BYTES).partition(b"\r\n\r\n")
        fields = _parsed(head)
        start, n = at + len(head) + 4, int(fields["content-length"])
        end = start + n + 4
        if not found or end > source.size or source.read(start + n, 4) != b"\r\n\r\n":
            raise ValueError("wrong content length")
        block = source.read(start, n)
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != base64.b32encode(hashlib.sha1(block).digest()).decode():
        raise ValueError("wrong block digest")
    payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
    revisit = fields.get("warc-type") == "revisit"
    sha1 = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return {"kind": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>") or None,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": base64.b32decode(sha1).hex() if revisit and sha1 else hashlib.sha1(payload).hexdigest(),
            "payload_bytes": int(fields.get("x-payload-length", 0)) if revisit else len(payload), "payload": None if revisit else payload}, end


def salvage(file: pa.NativeFile) -> Iterator[dict]:
    """Every record that checks, and a row of kind ``gap`` for each stretch of bytes between that does not."""
    source, at, lost, problem = _Bytes(file), 0, None, None
    while at < source.size:
        try:
            found, end = _record(source, at)
        except (ValueError, zlib.error) as error:
            if lost is None:
                lost, problem = at, str(error)
            at = source.find_start(at + 1)
            continue
        if lost is not None:
            yield {"at": lost, "size": at - lost, "kind": "gap", "problem": problem}
            lost = None
        yield {"at": at, "size": end - at, **found}
        at = end
    if lost is not None:
        yield {"at": lost, "size": source.size - lost, "kind": "gap", "problem": problem}


def with_revisits(pages: DataFrame, id_column: str = "page_id", payload_column: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: for equal payloads of at least ``least_bytes`` bytes the largest id, null in its own row."""
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = pages.drop("refers_to").withColumn("_digest", F.when(F.octet_length(payload) >= least_bytes, F.sha1(payload)))
    kept = (rows.where("_digest is not null").groupBy("_digest").agg(F.count("*").alias("_n"), F.max(id_column).alias("_kept"))
            .where("_n > 1").drop("_n"))
    refers = F.when(~F.col(id_column).eqNullSafe(F.col("_kept")), F.col("_kept")).alias("refers_to")
    return rows.join(kept, "_digest", "left").select(*(pages[c] for c in pages.columns if c != "refers_to"), refers)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
                   date: str = "1970-01-01T00:00:00Z", prefix: str = "urn:page:") -> DataFrame:
    """Write one archive per partition and return (file, records) for each; run it once and keep the result.

    ``pages`` may have ``refers_to`` for revisits.  A null payload is empty, a null url left out, a null id
    written as ``<prefix>none``.  A task that is run again replaces its archive whole.
    """
    refers = F.col("refers_to") if "refers_to" in pages.columns else F.lit(None)
    rows = pages.select(F.col(id_column).cast("string").alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(payload_column), F.lit("")).cast("binary").alias("payload"), refers.cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{path}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        part, n = f"{name}.{uuid.uuid4().hex}", 0
        with store.open_output_stream(part, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch[c] for c in ("id", "url", "payload", "refers_to")), strict=True):
                    key, url, payload, other = (x.as_py() for x in row)
                    out.write(record_bytes(f"{prefix}{key or 'none'}", url, date, payload, other and f"{prefix}{other}"))
                    n += 1
        store.move(part, name)
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name.rpartition('/')[2]}"], "records": [n]})

    return rows.mapInArrow(write, "file string, records bigint")


def read_archives(files: DataFrame) -> DataFrame:
    """Records and gaps of the archives named in the column ``file``, gzipped by record or plain."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("file", pa.string()), ("at", pa.int64()), ("size", pa.int64()), ("kind", pa.string()), ("record_id", pa.string()),
                           ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
                           ("problem", pa.string())])
        for batch in batches:
            for name in batch["file"].to_pylist():
                store, path = FileSystem.from_uri(name)
                with store.open_input_file(path) as file:
                    rows, held = [], 0
                    for row in salvage(file):
                        rows.append({"file": name, **row})
                        held += len(row.get("payload") or b"") + 200
                        if held > 1 << 22:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return files.select("file").mapInArrow(read, SCHEMA)
