"""Web archives (WARC) packed in ZIP files, written and read by the record."""

from __future__ import annotations

import base64
import gzip
import struct
import uuid
import zipfile
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm.scratch import new_folder, stored

RECORDS, INDEX = "archive/records.warc.gz", "indexes/records.idx"
READ_BYTES = 4 << 20


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri else uri.replace("file:/", "/"))


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``payload_digest`` (hex SHA-1) and ``refers_to``: for equal payloads, the page with the largest id. A null html is empty.

    A page without an id refers to none, and copies of the page with the largest id keep their payloads as well.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("payload_digest", F.sha1("html"))
    largest = pages.groupBy("payload_digest").agg(F.max("page_id").alias("original"))
    other = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    # Both sides grow with the pages, so they meet by shuffle at every size.
    return pages.join(largest.hint("merge"), "payload_digest").withColumn("refers_to", other).drop("original")


def _record(page_id: int, url: str | None, html: str, digest: str, refers_to: int | None) -> bytes:
    body = html.encode() if refers_to is None else b""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Payload-Length": str(len(html.encode())),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(body)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", 1, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (see ``with_originals``) as one ZIP file per task under ``folder``; returns their paths.

    Each file stores a member of compressed records and an index of their lengths. A task that runs
    again writes a new file, and only files of tasks that ended are listed. ``folder`` must be shared by all executors.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, lengths = f"{folder}/{uuid.uuid4().hex}.zip", []
        system, name = _open(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        with system.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(RECORDS, "w", force_zip64=True) as member:
                for batch in batches:
                    columns = [batch.column(c) for c in ("page_id", "url", "html", "payload_digest", "refers_to")]
                    for row in zip(*columns):
                        record = _record(*(x.as_py() for x in row))
                        member.write(record)
                        lengths.append(len(record))
            archive.writestr(INDEX, struct.pack(f"<{len(lengths)}Q", *lengths))
        if lengths:
            yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    return stored(pages.select("page_id", "url", "html", "payload_digest", "refers_to").mapInArrow(written, "path string"))


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each stored member of a ZIP file lies, from its central directory: name -> (offset, length)."""
    size = file.size()
    tail_at = max(0, size - 22 - 65535 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (wide,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, at = struct.unpack_from("<QQQ", file.read_at(56, wide), 32)
    directory, place, found = file.read_at(length, at), 0, {}
    for _ in range(count):
        method, packed, plain, n_name, n_extra, n_note, local = struct.unpack_from("<10xH8xIIHHH8xI", directory, place)
        name = directory[place + 46 : place + 46 + n_name].decode()
        extra = directory[place + 46 + n_name : place + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values of the fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + n :]
        if method == 0:
            skip = struct.unpack("<HH", file.read_at(4, local + 26))
            found[name] = local + 30 + sum(skip), packed
        place += 46 + n_name + n_extra + n_note
    return found


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each archive's records into ranges of a few MB."""
    for path in (p for batch in batches for p in batch.column("path").to_pylist()):
        system, name = _open(path)
        with system.open_input_file(name) as file:
            where = members(file)
            at, length = where[INDEX]
            lengths = struct.unpack(f"<{length // 8}Q", file.read_at(length, at))
        at, _ = where[RECORDS]
        group: list[int] = []
        held = 0
        for n in [*lengths, None]:
            if group and (n is None or held + n > READ_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([at]), pa.array([group], pa.list_(pa.int64()))], names=["path", "at", "lengths"])
                at, group, held = at + held, [], 0
            if n is not None:
                group.append(n)
                held += n


def _page(field: str | None) -> int | None:
    number = (field or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in batches for r in batch.to_pylist()):
        system, name = _open(row["path"])
        with system.open_input_file(name) as file:
            data = file.read_at(sum(row["lengths"]), row["at"])
        rows, at = [], 0
        for n in row["lengths"]:
            head, _, rest = gzip.decompress(data[at : at + n]).partition(b"\r\n\r\n")
            field = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            payload, digest = rest[: int(field["Content-Length"])], field["WARC-Payload-Digest"].removeprefix("sha1:")
            if field["WARC-Type"] == "response" and digest != base64.b32encode(sha1(payload).digest()).decode():
                raise ValueError(f"the payload of {field['WARC-Record-ID']} in {row['path']} is damaged")
            rows.append(
                {
                    "page_id": _page(field["WARC-Record-ID"]),
                    "url": field.get("WARC-Target-URI"),
                    "record_type": field["WARC-Type"],
                    "payload_bytes": int(field["Payload-Length"]),
                    "payload_digest": digest,
                    "refers_to": _page(field.get("WARC-Refers-To")),
                    "payload": payload,
                }
            )
            at += n
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def read_archives(paths: DataFrame) -> DataFrame:
    """Read every record of the archives in ``paths`` (path), without extracting them.

    Returns page_id, url, record_type, payload_bytes and payload_digest of the full payload, refers_to, and ``payload``, which is empty for a revisit.
    """
    # Rows that name ranges are tiny, so adaptive execution would put them all in one task; a stated number of tasks stays.
    tasks = max(paths.count(), paths.sparkSession.sparkContext.defaultParallelism)
    ranges = paths.select("path").repartition(tasks, "path").mapInArrow(_ranges, "path string, at long, lengths array<long>")
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    return ranges.repartition(tasks, "path", "at").mapInArrow(_read, schema)


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archive every page, repeated payloads as revisits, and list the records read back."""
    pages = with_originals(spark.read.parquet(f"{location}/pages.parquet"))
    return read_archives(write_archives(pages, new_folder(spark))).drop("payload", "url")
