"""The corpus operators as jobs over a data folder.

Each function reads its whole table from ``<data_dir>/<table>.parquet`` and
returns a result in which texts, files and spans are replaced by digests and
counts, so that two runs, or a run and another program, can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import byte_bpe, exact_dedup, language_id, mixing, packing, simhash, source_audit, token_records, vector_links, warc, whitening
from platewise.llm.tokens import tokenizer_file
from platewise.session import checkpointed, scratch_folder

#: Ids that end a document in token files and in packed sequences.
RECORD_END, SEQUENCE_END = 1, 2
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CRAWL_DATE = "2026-03-01T00:00:00Z"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    found = exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, each payload once, and lists the records found in the archives."""
    with scratch_folder(spark, "archives") as folder:
        warc.write_archives(read(spark, data_dir, "pages"), folder, CRAWL_DATE)
        records = warc.read_archives(spark, folder)
        stored = F.col("payload").isNotNull()
        digest = F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
        size = F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long")
        return checkpointed(records.select("page_id", size.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to", "url"))


def run_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with target weights per source takes."""
    return mixing.mixture_counts(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def run_predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that saw two thirds of them; the others judge it."""
    docs = read(spark, data_dir, "documents")
    model = language_id.train(docs.where(~language_id.held_out()))
    return language_id.predict_languages(docs, model).select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score", "accepted")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into training sequences and lists the pieces, their ids as a checksum."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file(), SEQUENCE_END)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step"
    )


def run_linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links and group of every vector; the first of a group is kept."""
    found = vector_links.linked_vectors(read(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def run_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token records and lists what the files hold, ids as a checksum."""
    with scratch_folder(spark, "token-records") as folder:
        token_records.write_token_records(read(spark, data_dir, "documents"), folder, tokenizer_file(), RECORD_END)
        records = token_records.read_token_records(spark, folder)
        return checkpointed(records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def run_whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main components of all embeddings and every vector's place along them, in standard deviations."""
    return whitening.whiten(read(spark, data_dir, "embeddings"))


def run_audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their use of words, and the words that set each apart."""
    return source_audit.audit_sources(read(spark, data_dir, "documents"))


def run_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of every document and the text they decode to, both as digests."""
    ranks = tokenizer_file(BYTE_RANKS)
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(read(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")
