"""Web pages as WARC archives with an index of byte ranges.

``write_archives`` puts every page into a gzip member of its own and returns an index of
where each record lies. ``read_records`` takes any rows of that index, sorts them by file and
offset and fetches neighbouring ranges in one read. Pages with equal payloads are stored once:
the others are ``revisit`` records that name it.

A task names its archives itself, and readers only see the ones in the index, so the files of
a lost or repeated task are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import saved

ARCHIVE_BYTES = 1 << 28
READ_BYTES, READ_GAP = 1 << 23, 1 << 16
TASK_BYTES = 1 << 24
INDEX = "page_id long, url string, record_type string, payload_digest string, file string, offset long, length long"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", folder))


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[str, bytes]:
    """The payload's digest and the record with its header, HTTP header and closing line ends."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return digest, b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _parsed(record: bytes) -> tuple:
    """A row of RECORDS from the bytes of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its digest")
    page, refers = (re.search(r"\d+|-\d+", fields.get(f, "")) for f in ("WARC-Record-ID", "WARC-Refers-To"))
    return (page and int(page[0]), fields.get("WARC-Target-URI"), kind, size, digest, refers and int(refers[0]),
            payload if kind == "response" else None)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    columns = [c.split(" ") for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(columns)], [c for c, _ in columns])


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload another page with a smaller id has, with that page."""
    facts = pages.select("page_id", "digest", "size").where(F.col("size") >= least_bytes)
    shared = facts.groupBy("digest", "size").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return (facts.join(shared, ["digest", "size"]).where("page_id is null or page_id > refers_to")
            .where("refers_to is not null").select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0,
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` below ``folder`` and return their index.

    The payload is ``html`` in UTF-8, empty for null. Of equal payloads of at least
    ``least_revisit_bytes`` bytes, the page with the smallest id is the response and the others
    revisit it. Rows that repeat a page id with the same payload count as one page: all are
    responses, or all revisits. A null id counts as larger than any other.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
                         F.octet_length(payload).alias("size"))
    revisits = saved(_revisits(keyed, least_revisit_bytes), "revisits")
    same = keyed["page_id"].eqNullSafe(revisits["page_id"]) & (keyed["digest"] == revisits["digest"])
    rows = keyed.join(revisits, same, "left").select(keyed["page_id"], "url", "payload", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        archive, name, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, content, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if archive is None or offset >= ARCHIVE_BYTES:
                    if archive is not None:
                        archive.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    archive = store.open_output_stream(f"{root}/{name}", compression=None)
                digest, record = _record(page_id, url, content, refers_to, date)
                member = gzip.compress(record, 4, mtime=0)
                archive.write(member)
                index.append((page_id, url, "response" if refers_to is None else "revisit", digest, name, offset, len(member)))
                offset += len(member)
            if index:
                yield _batch(index, INDEX)
        if archive is not None:
            archive.close()

    return saved(rows.mapInArrow(write, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that the rows of ``index`` point to, from the archives in ``folder``.

    ``payload`` is null for revisits, and for all if not asked for; ``payload_bytes`` and
    ``payload_digest`` describe the full payload of either type. A damaged payload fails.
    """
    total = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES)
    ranges = (index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
              .sortWithinPartitions("file", "offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        source, opened = None, None
        for batch in batches:
            for group in _neighbours(zip(*(c.to_pylist() for c in batch.columns))):
                file, start = group[0][:2]
                if file != opened:
                    source, opened = store.open_input_file(f"{root}/{file}"), file
                data = source.read_at(group[-1][1] + group[-1][2] - start, start)
                rows = [_parsed(gzip.decompress(data[at - start : at - start + size])) for _, at, size in group]
                yield _batch(rows if with_payload else [(*r[:-1], None) for r in rows], RECORDS)

    return ranges.mapInArrow(read, RECORDS)


def _neighbours(ranges: Iterator[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Sorted ranges in groups that one read of a file covers with little waste."""
    group: list[tuple[str, int, int]] = []
    for file, offset, length in ranges:
        if group and (file != group[0][0] or offset - group[-1][1] - group[-1][2] > READ_GAP
                      or offset + length - group[0][1] > READ_BYTES):
            yield group
            group = []
        group.append((file, offset, length))
    if group:
        yield group
