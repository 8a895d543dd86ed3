"""Session helpers: where durable intermediate output goes."""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Version of the folder layout under the checkpoint root.  Checkpoints and
# outputs of an older layout live under another name and are left alone.
LAYOUT = "platewise-v2"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, models and job output: what ``spark.checkpoint.dir`` names.

    Where the setting is absent, a session on one machine (master ``local``)
    gets a temporary folder of its own; any other session is refused, since
    executors could not see a folder of the driver's machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="platewise-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the checkpoint folder, with its lineage cut.

    The copy survives the loss of executors.  Spark's context cleaner removes
    it once nothing refers to it any more, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    root = checkpoint_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder under the checkpoint root, removed again at the end of the block."""
    folder = fresh_path(work_path(spark, name), "scratch")
    try:
        yield folder
    finally:
        path, files = file_system(spark, folder)
        files.delete(path, True)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root, e.g. ``work_path(spark, "models", "gbt")``."""
    return "/".join([checkpoint_root(spark), LAYOUT, *[p.strip("/") for p in parts]])


def file_system(spark: SparkSession, path: str):
    """Hadoop's path object and file system for a path."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, files = file_system(spark, path)
    return files.exists(place)


def rename_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder to a name that must be free; False if it is taken.

    The file system itself refuses a taken name, so of two writers only one
    succeeds, and none moves its folder inside the other's.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    path, files = file_system(spark, target)
    files.mkdirs(path.getParent())
    context = hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(hadoop.Path(source), path, no_options)
    except Py4JJavaError:
        if files.exists(path):
            return False
        raise
    return True


def move_into_place(spark: SparkSession, made: str, place: str) -> bool:
    """Rename a folder that this run wrote to its final name, whole; False if that name is taken.

    A folder that lost the race is removed.  Readers of the final name never
    see a half-written folder.
    """
    if not exists(spark, place) and rename_new(spark, made, place):
        return True
    source, files = file_system(spark, made)
    files.delete(source, True)
    return False


def replace_folder(spark: SparkSession, made: str, place: str) -> str:
    """Put a finished folder that this run wrote at ``place``, instead of what was there.

    Earlier content is not deleted: it moves to ``<place>.earlier/run=...``.
    Readers that open ``place`` find one run's output, whole; a table
    opened before the exchange has to be opened again.
    """
    while not rename_new(spark, made, place):
        try:
            rename_new(spark, place, fresh_path(f"{place}.earlier"))
        except Py4JJavaError:
            # Another writer has moved it already.
            if exists(spark, place):
                raise
    return place


def write_replacing(place: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table to ``<place>/<name>``, all of them replacing earlier output at once; returns them read back."""
    spark = next(iter(tables.values())).sparkSession
    aside = fresh_path(f"{place}.attempts")
    for name, table in tables.items():
        table.write.parquet(f"{aside}/{name}")
    replace_folder(spark, aside, place)
    return {name: spark.read.schema(table.schema).parquet(f"{place}/{name}") for name, table in tables.items()}


def input_tag(spark: SparkSession, *paths: str) -> str:
    """Short tag for the present state of a set of inputs.

    A file counts with its length and time of change, so work done for an
    earlier version of it isn't taken for work on this one.  A folder counts
    by name: streams follow what is added to it.
    """
    states = []
    for path in paths:
        place, files = file_system(spark, path)
        state = files.getFileStatus(place)
        states.append(str(state.getPath()) + (f"@{state.getLen()}@{state.getModificationTime()}" if state.isFile() else ""))
    return hashlib.sha1("|".join(states).encode()).hexdigest()[:12]


def input_name(path: str) -> str:
    """Short name for an input, the same whatever its state: where output that later runs replace is kept."""
    return f"{path.rstrip('/').rsplit('/', 1)[-1].removesuffix('.parquet')}-{hashlib.sha1(path.rstrip('/').encode()).hexdigest()[:12]}"


def fresh_path(base: str, prefix: str = "run") -> str:
    """A new, unused folder under ``base``: ``<base>/<prefix>=<UTC time>-<random id>``.

    Names sort by time.
    """
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f".{int(now % 1 * 1_000_000):06d}"
    return f"{base.rstrip('/')}/{prefix}={stamp}-{uuid.uuid4().hex[:8]}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """A checkpointed copy of ``df``, shown as ``name`` in Spark's job list.

    Used where one intermediate feeds several branches of a plan: they read
    the copy instead of recomputing it.
    """
    context = df.sparkSession.sparkContext
    context.setJobDescription(f"stage {name}")
    try:
        return checkpointed(df)
    finally:
        context.setJobDescription(None)
