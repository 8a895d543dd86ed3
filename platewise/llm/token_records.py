"""Token ids as length-delimited binary records, with an index for reading them in any order.

A data file is a run of records; each is

    length of the payload         8 bytes
    masked checksum of those      4 bytes
    payload                       document id (8 bytes), number of ids (4), ids (2 or 4 bytes each)
    masked checksum of the payload  4 bytes

all little-endian: the framing of TFRecord files, with zlib's CRC-32.  Beside
each data file, ``.index`` holds the offset of every record as 8 bytes, so a
training job can read records shuffled.  A manifest table names the files
that count; what a lost task left behind is not in it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.frames import text_slices
from platewise.llm.stores import open_folder, shared_uri
from platewise.llm.tokens import encode_texts

#: Stands for a document without an id.
NO_ID = -(2**63)
MASK = 0xA282EAD8
READ_BYTES = 16_000_000


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that a checksum of data that holds checksums stays useful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))))


def unframed(data: memoryview, at: int) -> tuple[memoryview, int]:
    """The payload of the record at ``at``, and where the next one begins; raises ValueError if it is damaged."""
    length, check = struct.unpack_from("<QI", data, at)
    end = at + 12 + length
    if check != masked_checksum(data[at : at + 8]) or end + 4 > len(data):
        raise ValueError(f"damaged length of the record at {at}")
    payload = data[at + 12 : end]
    if struct.unpack_from("<I", data, end)[0] != masked_checksum(payload):
        raise ValueError(f"damaged record at {at}")
    return payload, end + 4


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of every document, each followed by ``end_id``, in ascending order of ``doc_id``.

    Returns the manifest: ``part`` (order of the files), ``file``, ``records``,
    ``tokens`` and ``start`` (ids in all files before it).  A null text counts
    as empty; documents without an id come first; rows that repeat an id stay
    side by side; an empty table gives an empty manifest.
    """

    folder = shared_uri(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}"
        store, root = open_folder(folder)
        offsets, at, tokens = [], 0, 0
        first = next(pieces := text_slices(batches), None)
        if first is None:
            return
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}") as out:
            while first is not None:
                batch = encode_texts(tokenizer, first.column("text"), end_id)
                ids = batch.ids.astype("<u2" if batch.ids.max() < 2**16 else "<u4")
                for doc_id, start, end in zip(first.column("doc_id").to_pylist(), batch.starts(), batch.ends):
                    record = frame(struct.pack("<qI", NO_ID if doc_id is None else doc_id, end - start) + ids[start:end].tobytes())
                    offsets.append(at)
                    at += out.write(record)
                tokens += len(ids)
                first = next(pieces, None)
        with store.open_output_stream(f"{root}/{name}.index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "records": len(offsets), "tokens": tokens}], schema=MANIFEST)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "part int, file string, records long, tokens long").write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


MANIFEST = pa.schema([("part", pa.int32()), ("file", pa.string()), ("records", pa.int64()), ("tokens", pa.int64())])


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest with each file's ``start``; its window sees one row per file."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a written folder: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids``.

    ``ids`` holds unsigned 32-bit little-endian integers.  Checksums are verified.
    """

    folder = shared_uri(spark, folder)

    def rows(store, path: str, start: int) -> Iterator[tuple]:
        with store.open_input_file(f"{path}.index") as index:
            offsets = np.frombuffer(index.read(), "<u8").tolist()
        with store.open_input_file(path) as data:
            ends = [*offsets[1:], data.size()]
            first = 0
            while first < len(offsets):
                last = first
                while last + 1 < len(offsets) and ends[last + 1] - offsets[first] <= READ_BYTES:
                    last += 1
                data.seek(offsets[first])
                block = memoryview(data.read(ends[last] - offsets[first]))
                found = []
                for record in range(first, last + 1):
                    payload, _ = unframed(block, offsets[record] - offsets[first])
                    doc_id, count = struct.unpack_from("<qI", payload)
                    ids = np.frombuffer(payload[12:], "<u2" if len(payload) - 12 == 2 * count else "<u4").astype("<u4")
                    found.append((None if doc_id == NO_ID else doc_id, start, count, ids.tobytes()))
                    start += count
                yield found
                first = last + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for file in batch.to_pylist():
                for found in rows(store, f"{root}/{file['file']}", file["start"]):
                    doc_id, start, count, ids = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(count, pa.int64()), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    manifest = read_manifest(spark, folder)
    # One task per file: a table this small would otherwise be read by a single one.
    spread = manifest.repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
