"""WARC archives in which a repeated payload is stored once.

Only headers are shuffled to find repeated payloads: page id, payload digest and
size. The record that holds a payload becomes its response; the others become
revisit records that refer to it and carry no payload. Archives are written by
Spark's text writer and read back whole, one file at a time, by content length.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.sources.store import materialize, output_path

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 32_000_000  # intended size of one archive, which a task reads as a whole
PAGE_COLUMNS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = (p.as_py().encode("utf-8", "surrogatepass") for p in batch.column("html"))
        yield batch.append_column("payload_digest", pa.array(map(base32_sha1, payloads), pa.string()))


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``headers`` (row, page_id, payload_bytes, payload_digest) with record_type and refers_to.

    Of records with equal payloads of at least ``least_bytes`` bytes the one with
    the largest page_id is the response; of rows that repeat that page_id, one.
    """
    same = ["payload_digest", "payload_bytes"]
    originals = (headers.filter(F.col("payload_bytes") >= least_bytes).groupBy(*same)
                 .agg(F.max(F.struct("page_id", "row")).alias("original")))
    revisit = F.col("row") != F.col("original.row")
    return headers.join(originals, same, "left").select(
        *headers.columns,
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("original.page_id")).alias("refers_to"))


def write_archives(pages: DataFrame, least_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z") -> str:
    """Write ``pages`` (page_id, url, html) as WARC archives to a new shared folder and return its path.

    A null html is an empty payload; a null url is written as an empty target.
    Every record gets a header of its own, with its row's number in the record id.
    """
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", url.alias("url"), html.alias("html"),
                        F.octet_length(html).cast("bigint").alias("payload_bytes"))
    rows = materialize(rows.mapInArrow(
        _with_digests, "row bigint, page_id bigint, url string, html string, payload_bytes bigint, payload_digest string"), "payloads")
    headers = rows.select("row", "page_id", "payload_bytes", "payload_digest")
    resolved = resolve_revisits(headers, least_bytes).select("row", "record_type", "refers_to")

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    revisit = F.col("record_type") == "revisit"
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:record:"), F.col("row").cast("string"), F.lit(">"))),
        line("WARC-Date", F.lit(captured)),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        line("WARC-Page-ID", F.coalesce(F.col("page_id").cast("string"), F.lit(""))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit(REVISIT_PROFILE)),
            line("WARC-Refers-To-Page", F.coalesce(F.col("refers_to").cast("string"), F.lit(""))),
        )).otherwise(F.lit("")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string"))),
        F.lit("\r\n"),
        F.when(revisit, F.lit("")).otherwise(F.col("html")))
    total = headers.agg(F.sum("payload_bytes")).first()[0] or 0
    archives = total // ARCHIVE_BYTES + 1
    folder = output_path(pages.sparkSession, "archives")
    # Dealing both sides by row joins them and fills the archives with one move of the payloads.
    (rows.repartition(archives, "row").join(resolved.repartition(archives, "row"), "row").select(record.alias("value"))
     .write.option("lineSep", RECORD_END).text(folder, compression="gzip"))
    return folder


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a gzip-compressed archive."""
    content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        headers = dict(x.split(": ", 1) for x in lines)
        start = end + 4
        at = start + int(headers["Content-Length"])
        yield headers, content[start:at]
        at += len(RECORD_END)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda text: int(text) if text else None
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for headers, block in parse_archive(content.as_py()):
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                kind = headers["WARC-Type"]
                if kind == "response" and base32_sha1(block) != digest:
                    raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
                rows.append((number(headers["WARC-Page-ID"]), int(headers["WARC-Payload-Length"]), digest, kind,
                             number(headers.get("WARC-Refers-To-Page"))))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``; every stored payload is checked against its digest."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(_records, PAGE_COLUMNS)
