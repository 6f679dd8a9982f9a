"""Web archives (WARC 1.1) in which every distinct payload is stored once.

Only headers (record id, payload digest) are shuffled by digest.  Within equal
payloads the record with the smallest id stays a ``response``; the others are
joined to it and written as ``revisit`` records, which carry no body and name
the response they refer to.  Every record gets fresh headers.

Defined results for odd input:

* a null payload is an empty one, and empty payloads are equal to each other;
* payloads under ``min_bytes`` are never revisits;
* rows repeated with the same id and payload are written alike, each once per row;
* a record with a null id is a ``response``;
* an empty table gives an empty archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.part_files import (new_part, one_file_per_task, open_folder, read_manifest,
                                      write_manifest)

RECORD_URN = "urn:record:"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
READ_SCHEMA = ("record_id long, target_uri string, record_type string, refers_to long, "
               "payload_bytes long, payload_digest string, payload binary")


def find_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Ids of records whose payload another record already holds, with that record's id.

    ``records`` has ``record_id`` and ``payload``.  The digest join may meet one
    digest on a large share of the rows; both sides are headers only, and
    adaptive execution splits such a key.
    """
    headers = (records.where(F.length("payload") >= min_bytes)
               .select("record_id", F.unhex(F.sha1("payload")).alias("digest")))
    originals = (headers.groupBy("digest")
                 .agg(F.min("record_id").alias("refers_to"), F.count("*").alias("copies"))
                 .where("copies > 1").drop("copies"))
    return (headers.join(originals, "digest").where("record_id != refers_to")
            .groupBy("record_id", "digest").agg(F.min("refers_to").alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url",
                   payload_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as gzipped archives under ``folder``; returns the manifest."""
    records = pages.select(
        F.col(id_col).cast("long").alias("record_id"), F.col(uri_col).alias("target_uri"),
        F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8").alias("payload"))
    revisits = find_revisits(records, min_bytes)
    resolved = (records.withColumn("digest", F.unhex(F.sha1("payload")))
                .join(revisits, ["record_id", "digest"], "left")
                .select("record_id", "target_uri", "refers_to", "payload"))
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(folder)
        name, n = None, 0
        out = None
        try:
            for batch in batches:
                for row in _rows(batch):
                    if out is None:
                        name = new_part(fs, path, TaskContext.get().partitionId(), ".warc.gz")
                        out = fs.open_output_stream(f"{path}/{name}", compression=None)
                    # One gzip member a record, so that readers can seek to any of them.
                    out.write(gzip.compress(format_record(*row, written_at), 1))
                    n += 1
        finally:
            if out is not None:
                out.close()
        if n:
            yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([n], pa.int64())})

    return write_manifest(resolved.mapInArrow(write_part, "file string, records long"), folder)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Rows one at a time, so that a batch of large payloads isn't copied whole."""
    columns = [batch.column(i) for i in range(batch.num_columns)]
    for i in range(batch.num_rows):
        yield tuple(c[i].as_py() for c in columns)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: int | None, target_uri: str | None, refers_to: int | None,
                  payload: bytes, written_at: str) -> bytes:
    """One archive record: a response with its body, or a revisit without one."""
    http = HTTP_HEAD.format(len(payload)).encode()
    body = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{RECORD_URN}{'' if record_id is None else record_id}>"),
              ("WARC-Date", written_at)]
    if target_uri is not None:
        fields.append(("WARC-Target-URI", quote(target_uri, safe="%/:?#[]@!$&'()*+,;=~")))
    fields.append(("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{RECORD_URN}{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(body))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of an archive record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _parse_urn(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(RECORD_URN)
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives under ``folder``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for
    revisits.  A response whose body doesn't match its digest raises an error.
    ``payload`` is null for revisits, and for all records unless ``with_payload``.
    """
    schema = pa.schema([("record_id", pa.int64()), ("target_uri", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with fs.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for fields, content in parse_records(stream):
                        rows.append(_describe(fields, content, with_payload))
                        held += len(rows[-1]["payload"] or b"") + 200
                        if held > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = one_file_per_task(read_manifest(spark, folder).select("file"))
    return files.mapInArrow(read_part, READ_SCHEMA)


def _describe(fields: dict[str, str], content: bytes, with_payload: bool) -> dict:
    http, _, payload = content.partition(b"\r\n\r\n")
    length = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    response = fields["warc-type"] == "response"
    if response and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['warc-record-id']}")
    return {"record_id": _parse_urn(fields["warc-record-id"]), "target_uri": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"], "refers_to": _parse_urn(fields.get("warc-refers-to")),
            "payload_bytes": length, "payload_digest": digest,
            "payload": payload if response and with_payload else None}
