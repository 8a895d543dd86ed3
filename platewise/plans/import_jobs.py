"""Importing listing CSV files from a folder that keeps growing.

The folder is read as a stream of whole files, whose checkpoint is the record
of what was imported: each run takes only files that are new.  Every batch of
files adds to three tables under the output folder:

* ``listings``: complete lines, typed.
* ``rejected``: all other lines as they stand, with their file, line and problem.
* ``files``: one row per imported file with its numbers of lines.

A batch that a failed run left half-written is written again from the same
files, and what it had finished stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.session import file_system, stage_table
from platewise.sources.csv_exports import EXPORT_COLUMNS, checked_lines
from platewise.streaming.runner import for_each_batch, read_batches, write_batch

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
FILES = "file string, data_rows long, loaded_rows long, rejected_rows long"
#: Files count as new however old they are.
ANY_AGE = "36500d"


def import_listing_folder(spark: SparkSession, folder: str, out_dir: str, files_per_batch: int = 10_000) -> DataFrame:
    """Import the CSV files that are new in ``folder``; returns ``files``, with those of earlier runs.

    A file is known by its name: one that changes after its import is not read
    again.  A file of no bytes is passed over and has no row.  Files are parsed whole, as quoted cells may hold line breaks, so
    each must fit into a task's memory.
    """
    path, files = file_system(spark, folder)
    root = files.makeQualified(path).toString()
    arrived = (
        spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
        .option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
        .select(F.substring("path", len(root) + 2, 2**31 - 1).alias("name"), "content")
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = stage_table(checked_lines(batch, "content", "name"), "imported lines")
        complete = F.col("line").isNotNull() & F.col("problem").isNull()
        write_batch(lines.where(complete).select("file", *EXPORT_COLUMNS[1:], "other_columns"), f"{out_dir}/listings", batch_id)
        write_batch(lines.where("line IS NOT NULL AND problem IS NOT NULL").select("file", "line", "problem", "record"), f"{out_dir}/rejected", batch_id)
        counts = lines.groupBy("file").agg(F.count("line").alias("data_rows"), F.count_if(complete).alias("loaded_rows"))
        write_batch(counts.withColumn("rejected_rows", F.col("data_rows") - F.col("loaded_rows")), f"{out_dir}/files", batch_id)

    for_each_batch(arrived, load, f"{out_dir}/checkpoint")
    return read_batches(spark, f"{out_dir}/files", spark.createDataFrame([], FILES)).drop("batch_id")
