"""WARC archives that store each payload once.

Headers (page, payload digest and length) are shuffled by digest; of pages
with equal payloads, the one with the smallest id becomes a response record
and the others revisit records that refer to it.  All records get fresh
headers.  Payloads only pass from the pages to the archive files.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.frames import small_if_counted
from platewise.llm.stores import open_folder
from platewise.session import checkpointed

#: Shorter payloads are always stored: a reference to them would be as long.
LEAST_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE = "\r\n"
RECORD_ID = "urn:page:"
BATCH_BYTES = 16_000_000


def revisits(headers: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of the pages whose payload another page's response holds."""
    headers = headers.where(F.col("bytes") >= least_bytes)
    originals = headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    return headers.join(originals, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def record(date: str) -> Column:
    """The text of a page's record, without the two line ends that close it."""
    refers = F.col("refers_to")
    http = F.concat_ws(LINE, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), F.octet_length("html")), F.lit(LINE))
    block = F.concat(http, F.when(refers.isNull(), F.col("html")).otherwise(F.lit("")))
    return F.concat_ws(
        LINE,
        F.lit("WARC/1.1"),
        F.when(refers.isNull(), "WARC-Type: response").otherwise("WARC-Type: revisit"),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"), F.col("page_id"), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(refers.isNotNull(), f"WARC-Profile: {PROFILE}"),
        F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), refers, F.lit(">")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
        F.concat(F.lit(LINE), block),
    )


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write a record for every row of ``page_id``, ``url`` and ``html``, dated ``date`` (such as 2026-03-01T00:00:00Z).

    A null ``html`` counts as empty, a null ``url`` gives no target header, and
    other columns are ignored.  Rows that repeat a page and its payload are
    alike: all responses or all revisits.  Rows without ``page_id`` are always
    responses.  An empty table writes no record.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    headers = checkpointed(pages.select("page_id", "digest", F.octet_length("html").alias("bytes")))
    again = small_if_counted(checkpointed(revisits(headers, least_bytes)))
    pages = pages.withColumn("page_name", F.coalesce(F.col("page_id").cast("string"), F.lit("none")))
    rows = pages.join(again, ["page_id", "digest"], "left").withColumn("page_id", F.col("page_name"))
    # Two line ends close a record, so they are the separator of a text file whose lines are records.
    rows.select(record(date)).write.option("lineSep", LINE * 2).text(folder)


def parsed(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an uncompressed archive."""
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"not the start of a WARC record: {version[:80]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")) != b"":
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(length := int(headers["content-length"]))
        if len(block) < length or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in ``folder``, one task per file and one record at a time.

    ``page_id``, ``record_type``, ``refers_to``, ``url``, ``payload_digest`` (hex),
    ``payload_bytes`` (of the full payload, also for revisits) and ``payload``
    (null for revisits).
    """

    def row(headers: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in http.decode().split(LINE)[1:])
        revisit = headers["warc-type"] == "revisit"
        return {
            "page_id": headers["warc-record-id"].strip("<>").removeprefix(RECORD_ID),
            "record_type": headers["warc-type"],
            "refers_to": headers["warc-refers-to"].strip("<>").removeprefix(RECORD_ID) if revisit else None,
            "url": headers.get("warc-target-uri"),
            "payload_digest": headers["warc-payload-digest"].removeprefix("sha256:"),
            "payload_bytes": int(fields["Content-Length"]),
            "payload": None if revisit else payload,
        }

    schema = pa.schema([(name, pa.string()) for name in ("page_id", "record_type", "refers_to", "url", "payload_digest")] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            store, name = open_folder(path)
            with io.BufferedReader(store.open_input_file(name), 1 << 20) as stream:
                rows, size = [], 0
                for headers, block in parsed(stream):
                    rows.append(row(headers, block))
                    size += len(block)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.format("binaryFile").load(folder).select("path")
    records = files.repartition(max(1, files.count())).mapInArrow(
        read, "page_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes long, payload binary"
    )
    number = {name: F.expr(f"try_cast({name} AS long)") for name in ("page_id", "refers_to")}
    return records.withColumns(number)
