"""Web pages in WARC records, packed in ZIP archives and read back without extraction.

An archive stores (uncompressed) `archive/data.warc.gz`, a WARC file of separately compressed
records, and `indexes/index.cdxj`, a line with offset and length for each. A reader needs the
end of the archive, its directory and the index; then it can fetch any record by its range.

Archives are opened through Arrow's file systems, so the folder has to be on a shared mount or
in a store that these know (S3, Google Cloud Storage, HDFS with its native library).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Payloads from this size on are written once; their copies refer to it.
SHARED_PAYLOAD_BYTES = 1000
# What one task reads back from archives.
READ_BYTES = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

READ = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)
READ_ARROW = pa.schema({
    "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(),
})


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def with_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, refers_to): pages with their html as UTF-8 bytes (null: none).

    Of pages with equal payloads of at least 1000 bytes, those with the largest page_id hold
    it and the others refer to that id. Rows without an id refer to one that has it, if any.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.encode("html", "utf-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("_same", F.when(F.length("payload") >= SHARED_PAYLOAD_BYTES, F.sha2("payload", 256)))
    holders = rows.where("_same is not null").groupBy("_same").agg(F.max("page_id").alias("_holder"), F.count("*").alias("_n"))
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("_holder")), F.col("_holder"))
    return rows.join(holders.where("_n > 1"), "_same", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record with the response's headers and no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if url is not None:  # a header can't hold white space or control characters
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    block = http if refers_to is not None else http + payload
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str) -> None:
    """One archive for each partition of pages (page_id, url, payload, refers_to).

    An archive appears under its name when it is complete; a task that is run again writes
    the same file. date is the time of capture, as in 2026-01-31T12:00:00Z.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        system.create_dir(root)
        task = TaskContext.get()
        path, offset, index = f"{root}/part-{task.partitionId():06d}.zip", 0, []
        unfinished = f"{path}.{task.taskAttemptId()}.tmp"
        with system.open_output_stream(unfinished) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(RECORDS, "w", force_zip64=True) as records:
                for batch in batches:
                    for page in zip(*(column.to_pylist() for column in batch.columns)):
                        packed = gzip.compress(warc_record(*page, date), 6, mtime=0)
                        records.write(packed)
                        index.append(json.dumps({"page": page[0], "offset": offset, "length": len(packed)}))
                        offset += len(packed)
            archive.writestr(INDEX, "\n".join(index))
        system.move(unfinished, path)
        yield pa.RecordBatch.from_pydict({"records": pa.array([len(index)], pa.int64())})

    rows = pages.select("page_id", "url", "payload", "refers_to")
    rows.mapInArrow(write, "records long").write.format("noop").mode("overwrite").save()


def stored_members(archive: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and size of every stored member's data, from the archive's central directory."""
    size = archive.size()
    tail_at = max(0, size - 65_557)  # the last record is 22 bytes and a comment of up to 65,535
    tail = archive.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP archive")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if tail[end - 20 : end - 16] == b"PK\6\7":  # ZIP64: sizes are in a record of their own
        (record,) = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack("<QQ", archive.read_at(16, record + 40))
    directory, at, members = archive.read_at(length, start), 0, {}
    while directory[at : at + 4] == b"PK\1\2":
        method, packed, full, name_size, extra_size, comment_size, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra, rest = directory[at + 46 + name_size :][:extra_size], 0
        while rest + 4 <= len(extra):
            kind, extent = struct.unpack_from("<HH", extra, rest)
            if kind == 1:  # 64-bit values, only of the fields that are too small for theirs
                wide = iter(struct.unpack_from(f"<{extent // 8}Q", extra, rest + 4))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            rest += 4 + extent
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", archive.read_at(4, header + 26))
            members[name] = header + 30 + own_name + own_extra, packed
        at += 46 + name_size + extra_size + comment_size
    return members


def parse_record(record: bytes) -> tuple:
    """A WARC record as (page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    full = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = headers["WARC-Type"]
    if kind == "response" and (len(payload) != full or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    page, refers_to = (
        int(number) if (number := headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
        for name in ("WARC-Record-ID", "WARC-Refers-To")
    )
    return page, headers.get("WARC-Target-URI"), kind, refers_to, full, digest, payload if kind == "response" else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every archive in a folder: page_id, url, record_type (response or
    revisit), refers_to, payload_bytes and payload_digest (SHA-1, hexadecimal) of the full
    payload, and the payload, null for revisits. A damaged record fails the job."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = _file_system(path)
                with system.open_input_file(name) as archive:
                    members = stored_members(archive)
                    base, (at, size) = members[RECORDS][0], members[INDEX]
                    entries = [json.loads(line) for line in archive.read_at(size, at).splitlines()]
                columns = {
                    "path": pa.array([path] * len(entries), pa.string()),
                    "offset": pa.array([base + e["offset"] for e in entries], pa.int64()),
                    "length": pa.array([e["length"] for e in entries], pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, archive = None, None
        for batch in batches:
            rows = []
            for path, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if path != opened:
                    system, name = _file_system(path)
                    opened, archive = path, system.open_input_file(name)
                rows.append(parse_record(gzip.decompress(archive.read_at(length, offset))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), READ_ARROW)], schema=READ_ARROW)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    tasks = 1 + (archives.agg(F.sum("length")).first()[0] or 0) // READ_BYTES
    ranges = archives.select("path").mapInArrow(locate, "path string, offset long, length long")
    # Ranges are small; dealt out by position, the records of a large archive are read by many tasks.
    return ranges.repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset").mapInArrow(fetch, READ)
