"""Write pages to WARC archives and read them back.

Records are dealt into ranges of their hashed id and sorted within them, so a rerun writes the
same files. A file is rolled when it reaches `roll_bytes` compressed. Each task writes under
a temporary name and renames the finished file; a manifest, written last, names the files that count.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Digests of repeated payloads up to this number are sent to every executor (about 60 bytes each).
BROADCAST_DIGESTS = 1_000_000
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_MANIFEST = "file string, records bigint, bytes bigint, sha1 string"
_RECORD = "id string, uri string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"


def _record(row: dict, date: str) -> bytes:
    http = _HTTP.format(row["size"]).encode()
    body = http if row["original"] is not None else http + row["payload"]
    head = {"WARC-Type": "response" if row["original"] is None else "revisit", "WARC-Record-ID": f"<urn:page:{row['id']}>",
            "WARC-Date": date, "WARC-Target-URI": row["uri"] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["uri"]),
            "WARC-Payload-Digest": f"sha1:{row['digest']}",
            "WARC-Refers-To": row["original"] and f"<urn:page:{row['original']}>",
            "WARC-Profile": row["original"] and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "Content-Type": "application/http;msgtype=response", "Content-Length": len(body)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", 6, mtime=0)


def _writer(folder: str, roll_bytes: int, date: str):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        shard, part, records, size, out, digest, temporary = None, 0, 0, 0, None, None, ""

        def close() -> pa.RecordBatch:
            out.close()
            name = f"{shard:08d}-{part:05d}.warc.gz"
            if store.get_file_info(f"{base}/{name}").type == fs.FileType.NotFound:
                store.move(temporary, f"{base}/{name}")
            else:  # an earlier attempt of this task wrote the same bytes
                store.delete_file(temporary)
            return pa.RecordBatch.from_pylist([{"file": name, "records": records, "bytes": size, "sha1": digest.hexdigest()}])

        for batch in batches:
            for row in batch.to_pylist():
                if out and (row["shard"] != shard or size >= roll_bytes):
                    yield close()
                    part, out = part + 1 if row["shard"] == shard else 0, None
                if not out:
                    shard, records, size, digest = row["shard"], 0, 0, hashlib.sha1()
                    temporary = f"{base}/.{uuid.uuid4().hex}.tmp"
                    out = store.open_output_stream(temporary)
                record = _record(row, date)
                out.write(record)
                digest.update(record)
                records, size = records + 1, size + len(record)
        if out:
            yield close()

    return write


def write_archives(pages: DataFrame, folder: str, *, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   date: str = "2025-01-01T00:00:00Z", revisit_bytes: int = 1_000, shard_bytes: int = 64_000_000,
                   roll_bytes: int = 16_000_000) -> DataFrame:
    """Write one record per row under `folder` (a new folder on shared storage); returns the manifest.

    Of records with equal payloads of at least `revisit_bytes`, the one with the largest id holds
    the payload and the others are revisits of it. A null payload is empty, a null URL left out.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).cast("string").alias("uri"), body.alias("payload"))
    rows = rows.withColumn("size", F.octet_length("payload")).withColumn("digest", F.sha1("payload"))
    same = (rows.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.max("id").alias("last"), F.count("*").alias("n"))
            .where("n > 1").select("digest", "last"))
    if same.count() <= BROADCAST_DIGESTS:
        same = F.broadcast(same)
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // shard_bytes))
    place = F.xxhash64("id")
    rows = rows.join(same, "digest", "left").select(
        F.floor((place / 2.0**64 + 0.5) * shards).cast("int").alias("shard"), place.alias("place"), F.col("id").cast("string").alias("id"),
        "uri", "payload", "size", "digest", F.when(F.col("id") != F.col("last"), F.col("last")).cast("string").alias("original"))
    manifest = (rows.repartition(shards, "shard").sortWithinPartitions("shard", "place", "id", "digest")
                .mapInArrow(_writer(f"{folder}/records", roll_bytes, date), _MANIFEST))
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def _members(data: bytes) -> Iterator[bytes]:
    """The gzip members of a file, which are its records."""
    at = 0
    while at < len(data):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not (chunk := data[at:at + 32_768]):
                raise ValueError("archive is cut short")
            parts.append(member.decompress(chunk))
            at += len(chunk) - len(member.unused_data)
        yield b"".join(parts)


def _parsed(data: bytes) -> Iterator[dict]:
    for record in _members(data):
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
        digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
        if not revisit and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
        own, other = (x and x.removeprefix("<urn:page:").removesuffix(">") for x in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To")))
        yield {"id": None if own == "None" else own, "uri": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
               "refers_to": other, "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
               "payload": None if revisit else payload}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files in the manifest; revisits have no payload of their own."""
    schema = pa.schema([("id", pa.string()), ("uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for row in _parsed(content.as_py()):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    if manifest.isEmpty():
        return spark.createDataFrame([], _RECORD)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(f"{folder}/records")
    files = files.withColumn("file", F.element_at(F.split("path", "/"), -1)).join(manifest, "file", "left_semi")
    return files.select("content").mapInArrow(parse, _RECORD)
