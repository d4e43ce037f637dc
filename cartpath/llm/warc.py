"""WARC archives: write pages as records, make archives seekable, read single records.

An archive that was compressed as one gzip stream can only be read from its
start. ``normalise`` inflates such a stream once and writes every record as a
gzip member of its own, with an index of where each begins, as the WARC standard recommends.
"""

from __future__ import annotations

import base64
import gzip
import json
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.llm.files import create, open_file
from cartpath.operators.relational import join_back
from cartpath.sources.tables import run_folder, save_at

CHUNK = 1 << 16
LEAST_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"


def page_payloads(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``(page_id, url, payload, digest, refers_to)`` for every row of ``pages`` (page_id, url, html).

    Of pages with equal payloads of at least ``least_bytes``, the largest page_id keeps the
    payload and the others refer to it. NULL html is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Short payloads stand alone, each under a key of its own.
    key = F.when(F.length("payload") >= least_bytes, F.col("digest")).otherwise(F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    rows = rows.withColumn("key", key)
    kept = rows.groupBy("key").agg(F.max("page_id").alias("kept"))
    refers = F.when(F.col("kept") != F.col("page_id"), F.col("kept"))
    return join_back(rows, kept, ["key"], "kept").select(
        "page_id", "url", F.when(refers.isNull(), F.col("payload")).alias("payload"), F.length("payload").cast("long").alias("payload_bytes"), "digest", refers.alias("refers_to")
    )


def record(page: dict, date: str) -> bytes:
    """One response or revisit record. A revisit keeps the HTTP headers, and with them the payload's length."""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    body = http if revisit else http + page["payload"]
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{ID_PREFIX}{'' if page['page_id'] is None else page['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(page['url'] or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{ID_PREFIX}{page['refers_to']}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _head(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The header block of the next record and its fields in lower case; empty at the end."""
    lines = []
    while line := stream.readline():
        if not lines and not line.strip():
            continue
        lines.append(line)
        if not line.strip():
            break
    if not lines:
        return b"", {}
    if not lines[0].startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
    fields = (x.decode("utf-8", "replace").partition(":") for x in lines[1:-1])
    return b"".join(lines), {k.strip().lower(): v.strip() for k, _, v in fields}


def normalise_archive(source: BinaryIO, target: pa.NativeFile) -> Iterator[dict]:
    """Rewrite an archive with a gzip member for each record; yields each one's place. Holds a chunk at a time."""
    stream, offset = gzip.GzipFile(fileobj=source), 0
    while True:
        head, fields = _head(stream)
        if not head:
            return
        pack, left = zlib.compressobj(wbits=31), int(fields["content-length"])
        target.write(pack.compress(head))
        start = offset
        while left:
            chunk = stream.read(min(CHUNK, left))
            if not chunk:
                raise EOFError("the archive ends within a record")
            left -= len(chunk)
            target.write(pack.compress(chunk))
        target.write(pack.compress(b"\r\n\r\n") + pack.flush())
        offset = target.tell()
        yield {"offset": start, "length": offset - start, "id": fields["warc-record-id"], "type": fields["warc-type"]}


def normalise(archives: DataFrame, folder: str | None = None) -> DataFrame:
    """Normalise every archive in ``archives`` (path); returns ``(path, index_path, records)``.

    An archive is one task's work, as a single gzip stream can't be entered midway. The list is stored and names only
    files of attempts that succeeded. The index has a JSON line for each record.
    """
    work = run_folder(archives.sparkSession, "warc")
    folder = folder or f"{work}/files"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (x for b in batches for x in b.column("path").to_pylist()):
            path, target = create(folder, ".warc.gz")
            index_path, index = create(folder, ".index.jsonl")
            n = 0
            with open_file(source) as file, target, index:
                for n, place in enumerate(normalise_archive(file, target), 1):
                    index.write(json.dumps(place).encode() + b"\n")
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (path, index_path, n)], ["path", "index_path", "records"])

    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return save_at(archives.select("path").repartition(parts, "path").mapInArrow(run, "path string, index_path string, records long"), f"{work}/list")


def read_record(file: pa.NativeFile, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Header fields and content of one record of a normalised archive."""
    data = gzip.decompress(file.read_at(length, offset))
    head, _, body = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return fields, body[: int(fields["Content-Length"])]


def _page(name: str | None) -> int | None:
    digits = (name or "").strip("<>").removeprefix(ID_PREFIX)
    return int(digits) if digits else None


def read_pages(archives: DataFrame) -> DataFrame:
    """``(page_id, payload, payload_bytes, payload_digest, record_type, refers_to)`` of every record, through the index.

    A revisit has a NULL payload; its length and digest are those of the page it refers to.
    """
    kinds = {"page_id": pa.int64(), "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            with open_file(row["path"]) as file, open_file(row["index_path"]) as index:
                out, size = [], 0
                for line in index.read().splitlines():
                    place = json.loads(line)
                    fields, body = read_record(file, place["offset"], place["length"])
                    http, _, payload = body.partition(b"\r\n\r\n")
                    length = next(int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    kind = fields["WARC-Type"]
                    out.append((_page(fields["WARC-Record-ID"]), payload if kind == "response" else None, length, digest, kind, _page(fields.get("WARC-Refers-To"))))
                    size += len(body)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds.values(), strict=True)], list(kinds))
                        out, size = [], 0
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds.values(), strict=True)], list(kinds))

    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path", "index_path").repartition(parts, "path").mapInArrow(
        run, "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
