"""WARC archives: writing pages with revisit records, and a splittable reader.

Every record is a gzip member of its own, so an archive can be read from any
byte.  Reading tasks take byte ranges: each looks for the gzip magic number,
decodes the start of what follows to see whether a WARC record begins there,
and owns the records that start inside its range, even if they end beyond it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from stumpline.llm.tables import read
from stumpline.session import scratch_folder

#: Payloads below this many bytes are always stored in full.
LEAST_REVISIT_BYTES = 1000
SPLIT_BYTES = 32 << 20
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")

_MAGIC = b"\x1f\x8b\x08"
_WINDOW = 1 << 20
_STEP = 16 << 10


def _clean(value: str) -> bytes:
    """A header value on one line."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value).encode("utf-8", "replace")


def record_bytes(record_id: str, uri: str | None, payload: bytes, sha1_hex: str, date: str, refers_to: str | None = None) -> bytes:
    """One gzip member: a response, or a revisit of ``refers_to`` that leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    lines = [b"WARC/1.1", b"WARC-Type: " + (b"revisit" if refers_to else b"response"),
             b"WARC-Record-ID: <" + _clean(record_id) + b">", b"WARC-Date: " + date.encode(),
             b"WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(sha1_hex))]
    if uri is not None:
        lines.append(b"WARC-Target-URI: " + _clean(uri))
    if refers_to:
        lines += [b"WARC-Refers-To: <" + _clean(refers_to) + b">",
                  b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http if refers_to else http + payload
    lines += [b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(raw: bytes) -> dict | None:
    """The fields of a decompressed record; None for kinds other than response and revisit."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    kind = fields.get(b"warc-type", b"").decode()
    if kind not in ("response", "revisit"):
        return None
    block = rest[: int(fields[b"content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    digest = fields.get(b"warc-payload-digest", b"").partition(b":")[2]
    text = lambda name: fields[name].decode("utf-8", "replace").strip("<>") if name in fields else None
    return {
        "record_id": text(b"warc-record-id"), "record_type": kind, "target_uri": text(b"warc-target-uri"),
        "refers_to": text(b"warc-refers-to"),
        "payload_digest": base64.b32decode(digest).hex() if kind == "revisit" and digest else hashlib.sha1(payload).hexdigest(),
        "payload_bytes": int(length[1]) if kind == "revisit" and length else len(payload),
        "payload": payload if kind == "response" else None,
    }


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Writes ``record_id, url, payload, digest, refers_to`` rows as archives, one for each partition.

    A task writes under a name of its own attempt and renames the finished
    file, so a task that runs again leaves one whole archive.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, folder = pafs.FileSystem.from_uri(path)
        name = f"{folder}/part-{task.partitionId():06d}.warc.gz"
        draft, n = f"{folder}/_attempt-{task.taskAttemptId()}", 0
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for r in zip(*(batch.column(c) for c in ("record_id", "url", "payload", "digest", "refers_to"))):
                    key, url, payload, digest, refers_to = (x.as_py() for x in r)
                    out.write(record_bytes(key, url, payload, digest, date, refers_to))
                    n += 1
        store.move(draft, name)
        yield pa.RecordBatch.from_arrays([pa.array([n])], ["records"])

    pages.mapInArrow(write, "records long").agg(F.sum("records")).collect()


def members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decompressed WARC records whose gzip member starts in ``[start, end)``."""
    base, window = start, b""

    def at(pos: int, n: int) -> bytes:
        nonlocal base, window
        if not (base <= pos and pos + n <= base + len(window)):
            file.seek(pos)
            base, window = pos, file.read(max(n, _WINDOW))
        return window[pos - base : pos - base + n]

    pos = start
    while pos < end:
        found = at(pos, _WINDOW // 4).find(_MAGIC)
        if found < 0:
            pos += max(1, _WINDOW // 4 - 2)
            continue
        pos += found
        if pos >= end:
            return
        unpack, parts, to, valid = zlib.decompressobj(31), [], pos, None
        try:
            while not unpack.eof:
                step = at(to, _STEP)
                if not step:
                    break
                parts.append(unpack.decompress(step))
                to += len(step)
                if valid is None and sum(map(len, parts)) >= 7:
                    valid = b"".join(parts).startswith(b"WARC/1.")
                    if not valid:
                        break
        except zlib.error:
            valid = False
        if valid and unpack.eof:
            yield b"".join(parts)
            pos = to - len(unpack.unused_data)
        else:  # these bytes only looked like the start of a record
            pos += 1


def read_archives(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All response and revisit records of the ``*.warc.gz`` files in a folder, read in byte ranges."""
    store, folder = pafs.FileSystem.from_uri(path)
    files = [(f.path, f.size) for f in store.get_file_info(pafs.FileSelector(folder)) if f.path.endswith(".warc.gz")]
    listed = spark.createDataFrame(files, "path string, size long").where("size > 0")
    ranges = listed.select("path", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))).alias("start"))
    tasks = max(1, sum(-(-size // split_bytes) for _, size in files))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(path)
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                            ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload", pa.binary())])
        for batch in batches:
            for split in batch.to_pylist():
                with store.open_input_file(split["path"]) as file:
                    held, size = [], 0
                    for raw in members(file, split["start"], min(split["start"] + split_bytes, split["size"])):
                        if (record := parse_record(raw)) is not None:
                            held.append(record)
                            size += len(raw)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    return ranges.repartition(tasks).mapInArrow(records, RECORDS)


def archive_rows(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Pages as rows for :func:`write_archives`: a payload that repeats is stored once.

    Of equal payloads of ``least_bytes`` or more, the one with the largest page
    id is a response and the others are revisits of it.  Rows that repeat this
    very id, and rows without an id when no equal payload has one, are
    responses too.  A null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("string").alias("_id"), "page_id", "url", payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    repeated = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("_last"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("none")))
    return rows.join(repeated, "digest", "left").select(
        name(F.col("page_id")).alias("record_id"), "url", "payload", "digest",
        F.when(F.col("_last").isNotNull() & ~F.col("_last").eqNullSafe(F.col("page_id")), name(F.col("_last"))).alias("refers_to"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as WARC archives, reads them back and returns what each record holds."""
    path = scratch_folder(spark, "warc")
    write_archives(archive_rows(read(spark, folder, "pages")), path)
    number = lambda c: F.expr(f"try_cast(substring({c}, 10) as long)")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), F.col("target_uri").alias("url"))
