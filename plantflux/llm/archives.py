"""Web archives: WARC files compressed record by record with a Zstandard dictionary of their own."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflux.llm.words import drawn
from plantflux.session import checkpoint_dir, cut_lineage

DICTIONARY_FRAME = 0x184D2A5D  # skippable frame that holds the dictionary, first in the file
DICTIONARY_BYTES = 110_000
SAMPLE_PAGES, SAMPLE_CHARS = 500, 16_000  # about as much trains a dictionary
ARCHIVE_BYTES = 1 << 30  # a new file begins after so many compressed bytes
DATE = "1970-01-01T00:00:00Z"  # of records whose fetch time is not known
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"

RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "url string, archive string")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named as Spark names it."""
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "urn:none")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{PAGE}{page_id if page_id is not None else uuid.uuid4()}>",
            f"WARC-Target-URI: {uri}", f"WARC-Date: {DATE}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head[-1:-1] = [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <{PAGE}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from the archived records of a bounded sample of pages; empty if there is too little text.

    Pages are chosen by hash, and of very long ones only the beginning is looked at.
    """
    chosen = pages.where(drawn("dictionary", SAMPLE_PAGES, pages.count(), ("page_id", "url")))
    rows = chosen.select("page_id", "url", F.substring("html", 1, SAMPLE_CHARS).alias("html")).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [
            record(r["page_id"], r["url"], r["html"].encode(), None) for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):  # fewer samples than training needs
        return b""


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write one record per row of ``pages(page_id, url, html)`` and return the ``archive`` files written.

    Of pages with equal payloads of at least ``revisit_from`` bytes the one with the largest
    ``page_id`` is a response; the others revisit it. Null payloads are empty. Pages without
    ``page_id`` are responses. Every task attempt writes files of its own, and only those of
    successful attempts are returned.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    trained = train_dictionary(pages)
    same = pages.withColumn("same", F.sha2("html", 256))
    latest = same.groupBy("same").agg(F.max("page_id").alias("latest"))
    revisit = (F.col("page_id") != F.col("latest")) & (F.octet_length("html") >= revisit_from)
    rows = same.join(latest, "same").select("page_id", "url", "html", F.when(revisit, F.col("latest")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        known = zstandard.ZstdCompressionDict(trained) if trained else None
        pack = zstandard.ZstdCompressor(level=6, dict_data=known)
        out, names = None, []
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    names.append(f"pages-{uuid.uuid4().hex}.warc.zst")
                    out = system.open_output_stream(f"{path}/{names[-1]}", compression=None)
                    if trained:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(trained)) + trained)
                out.write(pack.compress(record(page["page_id"], page["url"], page["html"].encode(), page["refers_to"])))
                if out.tell() > ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string())], ["archive"])

    return cut_lineage(rows.mapInArrow(write, "archive string"))


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-cased names) and block of each record in an archive."""
    head = stream.read(8)
    known = None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        known = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", head)[1]))
    else:
        stream.seek(0)
    with zstandard.ZstdDecompressor(dict_data=known).stream_reader(stream, read_across_frames=True) as plain:
        data, at = b"", 0

        def take(n: int) -> bytes:
            nonlocal data, at
            parts, have = [data[at:]], len(data) - at
            while have < n and (more := plain.read(1 << 18)):
                parts.append(more)
                have += len(more)
            data, at = b"".join(parts), 0
            at = min(n, len(data))
            return data[:at]

        while True:
            size = 2048
            while (end := (seen := take(size)).find(b"\r\n\r\n")) < 0 and len(seen) == size:
                at, size = 0, size * 2
            if not seen:
                return
            at = end + 4
            fields = dict(line.split(": ", 1) for line in seen[:end].decode().split("\r\n")[1:])
            fields = {k.lower(): v for k, v in fields.items()}
            yield fields, take(int(fields["content-length"]))
            take(4)


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the files in ``archives(archive)``: payload size and digest, type, reference."""
    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix(f"<{PAGE}").rstrip(">")
        return int(number) if re.fullmatch(r"-?\d+", number) else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                            ("archive", pa.string())])
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                system, path = open_folder(archive)
                rows = []
                with system.open_input_file(path) as stream:
                    for fields, block in records_of(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        first = fields["warc-type"] == "response"
                        size = len(payload) if first else int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = payload_digest(payload) if first else fields["warc-payload-digest"].split(":")[1]
                        rows.append(dict(zip(schema.names, (
                            page(fields["warc-record-id"]), size, digest, fields["warc-type"],
                            page(fields.get("warc-refers-to")), fields["warc-target-uri"], archive))))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    # The table of names is tiny, so a number is given: otherwise Spark would read all files in one task.
    return archives.repartition(max(1, archives.count()), "archive").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table below the shared folder and read the records back."""
    target = f"{checkpoint_dir(spark)}/archives/{uuid.uuid4().hex}"
    return read_archives(write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target))
