"""Web archives (WARC 1.1) that store equal payloads once.

Record headers are grouped by payload digest to find the original of each
payload, the record with the smallest id, and records are joined to it.  Every other record with the payload
becomes a ``revisit`` that names the original and holds no payload.

Archives are text files of UTF-8, compressed with gzip and written by Spark, so failed tasks leave
nothing behind and any storage works.  ``WARC-Date`` is the time of the run.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from emporium.llm.arrow_columns import add_columns, bound_batches
from emporium.session import new_run_dir

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 1000
NO_ID = (1 << 63) - 1


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int, url: str, digest: str, payload: str | None, size: int, original: int, original_url: str,
           date: str) -> str:
    """One record without the blank lines that end it; ``payload`` is None for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}{END}"
    kind = "response" if payload is not None else "revisit"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}"]
    lines += [f"WARC-Target-URI: {url}"] * bool(url) + [f"WARC-Payload-Digest: sha1:{digest}"]
    if payload is None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Refers-To-Date: {date}"]
        lines += [f"WARC-Refers-To-Target-URI: {original_url}"] * bool(original_url)
    length = len(http) + (size if payload is not None else 0)
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {length}"]
    return "\r\n".join(lines) + END + http + (payload or "")


def write_archives(pages: DataFrame, path: str, page: str = "page_id", url: str = "url", payload: str = "html",
                   min_bytes: int = 0) -> None:
    """Write a record for every page; equal payloads of ``min_bytes`` or more are stored once.

    A null payload is empty.  Characters that a header cannot hold are
    percent-encoded in addresses, and a null address is left out.  Pages that
    share the smallest id of a payload are all responses; a null id ranks last.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def headers(part: pa.RecordBatch) -> dict[str, pa.Array]:
        raw = [(t or "").encode() for t in part.column("payload").to_pylist()]
        safe = [quote(u, safe="".join(map(chr, range(33, 127)))) if u else "" for u in part.column("url").to_pylist()]
        return {"digest": pa.array(map(payload_digest, raw), pa.string()), "size": pa.array(map(len, raw), pa.int64()),
                "url": pa.array(safe, pa.string())}

    rows = pages.select(F.coalesce(F.col(page).cast("long"), F.lit(NO_ID)).alias("page"), F.col(url).alias("url"),
                        F.col(payload).alias("payload"))
    own = add_columns(rows, {"digest": T.StringType(), "size": T.LongType(), "url": T.StringType()}, "payload", headers)
    originals = own.groupBy("digest").agg(F.min(F.struct("page", "url")).alias("original"))
    joined = own.join(originals, "digest")
    revisit = (F.col("size") >= min_bytes) & (F.col("page") != F.col("original.page"))
    joined = joined.select("page", "url", "digest", "size", "original",
                           F.when(~revisit, F.coalesce("payload", F.lit(""))).alias("payload"))

    def write(batches):
        for part in batches:
            yield pa.RecordBatch.from_arrays([pa.array([
                record(r["page"], r["url"], r["digest"], r["payload"], r["size"], r["original"]["page"],
                       r["original"]["url"], date) for r in part.to_pylist()], pa.string())], names=["value"])

    (joined.mapInArrow(write, "value string").write.option("lineSep", END).option("compression", "gzip")
           .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


FIELD = re.compile(rb"^([!-9;-~]+):[ \t]*(.*?)[ \t]*\r?$", re.M)


def parse_archive(content: bytes):
    """The records of an archive: header fields in lower case, and the block."""
    at = 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        fields = {name.decode().lower(): value.decode() for name, value in FIELD.findall(content[at:end])}
        begin, length = end + 4, int(fields["content-length"])
        yield fields, content[begin:begin + length]
        at = begin + length + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``: page, url, type, digest, size, the page referred to, and payload.

    A response's digest and size come from its payload, a revisit's from its
    headers; a revisit has no payload.
    """
    bound_batches(spark)

    def read(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in parse_archive(gzip.decompress(content.as_py())):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    response = fields["warc-type"] == "response"
                    size = dict((k.lower(), v) for k, v in FIELD.findall(http))[b"content-length"]
                    refers = fields.get("warc-refers-to", "")
                    rows.append({
                        "page": int(fields["warc-record-id"][10:-1]), "url": fields.get("warc-target-uri"),
                        "type": fields["warc-type"],
                        "digest": payload_digest(payload) if response else fields["warc-payload-digest"][5:],
                        "size": len(payload) if response else int(size),
                        "refers_to": int(refers[10:-1]) if refers else None,
                        "payload": payload if response else None})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("page", pa.int64()), ("url", pa.string()), ("type", pa.string()), ("digest", pa.string()),
                    ("size", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())]))

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    found = files.select("content").mapInArrow(
        read, "page long, url string, type string, digest string, size long, refers_to long, payload binary")
    return found.withColumn("page", F.when(F.col("page") != NO_ID, F.col("page")))


def web_archives_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, storing equal payloads once, and list the records as the archives hold them."""
    path = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    return read_archives(spark, path).select(
        F.col("page").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), "refers_to")
