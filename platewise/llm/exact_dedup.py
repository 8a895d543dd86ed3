"""Exact deduplication against a disk-backed, keyed state that never expires.

Documents arrive in batches.  A stream folds each batch into a state with one
entry per text digest: how many documents had it, and which of them stays,
with the file and row that hold its text.  The state lives in RocksDB on the
executors' disks and in the stream's checkpoint, so it may outgrow memory and
outlives the job.  Documents whose digest was met more than once are hits:
their full texts are fetched and compared before any of them is dropped.

Everything runs as DataFrame expressions; text moves only for hits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.frames import WHITE_SPACE, small_if_counted, whole
from platewise.session import checkpointed, fresh_path, scratch_folder

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PLACE = ["file", "row"]


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started in the block keep their state in RocksDB, within a bounded memory per executor."""
    wanted = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        # Else every state partition reserves megabytes of disk for its log, however few entries it has.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def keeper() -> Column:
    """Orders the documents with one text: the smallest is the one that stays."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *PLACE)


def kept_columns(first: Column) -> list[Column]:
    return [first["doc_id"].alias("keep_id"), first["file"].alias("keep_file"), first["row"].alias("keep_row")]


def located(docs: DataFrame) -> DataFrame:
    """Id, normalised text and place (file and row) of documents read straight from Parquet files."""
    source = docs.metadataColumn("_metadata")
    return docs.select(
        F.col("doc_id"), normalised(F.col("text")).alias("text"), source["file_path"].alias("file"), source["row_index"].alias("row")
    )


def absorb(docs: DataFrame, state_dir: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Fold a batch of documents into the state; returns their ids, places and digests.

    Give each batch once.  The first call fixes the number of state
    partitions at ``spark.sql.shuffle.partitions``.
    """
    spark = docs.sparkSession
    batch = fresh_path(f"{state_dir}/arrivals", "batch")
    located(docs).select("doc_id", *PLACE, digest(F.col("text")).alias("digest")).write.parquet(batch)
    arrived = spark.read.parquet(batch)
    with rocksdb_state(spark):
        query = (
            spark.readStream.schema(arrived.schema)
            .parquet(f"{state_dir}/arrivals/*")
            .groupBy("digest")
            .agg(F.min(keeper()).alias("first"), F.count("*").alias("copies"))
            .writeStream.outputMode("update")
            .format("noop")
            .option("checkpointLocation", f"{state_dir}/state")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return arrived


def known_texts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state: per digest the document that stays, its place, and the number of documents."""
    state = spark.read.format("statestore").load(f"{state_dir}/state")
    fields = state.schema["value"].dataType.names
    first, copies = (F.col("value")[name] for name in fields)
    return state.select(F.col("key.digest").alias("digest"), *kept_columns(first), copies.alias("group_size"))


def hit_texts(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """The normalised texts of hits, found by their places."""
    wanted = small_if_counted(hits.select("digest", *PLACE))
    return located(docs).join(wanted, PLACE)


def clashing_digests(texts: DataFrame) -> DataFrame:
    """Digests that cover more than one text.

    Grouping by digest and text compares full texts.  Each task first merges
    its own equal texts, so one with many copies leaves a task once.
    """
    return texts.groupBy("digest", "text").count().groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document, telling which document with the same text stays.

    Columns: ``doc_id``, ``file``, ``row``, ``digest``, ``keep_id`` (smallest id
    among equal texts), ``keep_file``, ``keep_row``, ``group_size``, ``kept``.

    Texts are equal if they agree after white-space runs are replaced by one
    space; a null text counts as empty.  Documents without an id stay only if
    no equal text has one.  Of rows with the same id and text one stays, by
    file and row.  An empty table gives an empty result; other columns are
    ignored.  ``docs`` must be read straight from Parquet files.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "exact-dedup") as state_dir:
        arrived = absorb(docs, state_dir, digest)
        labelled = checkpointed(arrived.join(known_texts(spark, state_dir), "digest"))
    hits = labelled.where("group_size > 1")
    clashing = checkpointed(clashing_digests(hit_texts(docs, hits)))
    if not clashing.isEmpty():
        same = Window.partitionBy("digest", "text")
        apart = hit_texts(docs, hits.join(clashing, "digest")).withColumn("first", F.min(keeper()).over(same)).withColumn("group_size", F.count("*").over(same))
        apart = apart.select("digest", "doc_id", *PLACE, *kept_columns(F.col("first")), "group_size")
        labelled = labelled.join(clashing, "digest", "left_anti").unionByName(apart)
    return labelled.withColumn("kept", (F.col("file") == F.col("keep_file")) & (F.col("row") == F.col("keep_row")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``exact_duplicates`` doesn't keep, all columns as they were."""
    dropped = small_if_counted(exact_duplicates(docs).where("NOT kept").select(*PLACE))
    source = docs.metadataColumn("_metadata")
    rows = docs.select(whole(docs).alias("doc"), source["file_path"].alias("file"), source["row_index"].alias("row"))
    return rows.join(dropped, PLACE, "left_anti").select("doc.*")
