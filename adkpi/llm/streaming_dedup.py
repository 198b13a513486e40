"""Exact deduplication of documents as their files land.

A streaming aggregation keeps one entry for each different text: its digest, the
id of the row that stays and the place of that row's text (file and row number).
The entries lie in RocksDB on the executors' disks, are saved in the shared
folder after every micro-batch and never expire, so a file that lands a year
later still meets them.  Texts are not stored again: where a digest occurs more
than once, the texts are read from their files and compared byte by byte.

Everything is a DataFrame expression.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adkpi.llm.storage import checkpoint, shared_folder

#: Copies that are compared with one copy of the text that stays.
COPIES = 4096

ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
    # Many partitions would reserve far more disk than their entries take.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def single_spaced(text: Column) -> Column:
    """The text with one space for each run of white space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def _content(files: DataFrame, doc_id: str, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    content = files.select(files[doc_id].alias("doc_id"), place.alias("place"),
                           single_spaced(F.coalesce(files[text].cast("string"), F.lit(""))).alias("content"))
    return content.withColumn("digest", digest(F.col("content")))


def _first() -> Column:
    """The row that stays: the one with the smallest id, and of equal ids the first in its file."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place"))


def remember(spark: SparkSession, files: str, state: str, doc_id: str = "doc_id", text: str = "text",
             digest: Callable[[Column], Column] = sha256, batch: int = 1 << 40) -> None:
    """Take the files that have landed since the last call into the state folder ``state``.

    ``files`` is a Parquet file or a folder of them.  They are read in
    micro-batches of about ``batch`` bytes; a stopped call goes on from the last
    one that was finished.  The first call fixes the number of the state's
    partitions to that of the session's shuffles.
    """
    session = spark.newSession()
    for name, value in (ROCKSDB | {"spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}).items():
        session.conf.set(name, value)
    # As a pattern the path may also name a single file.
    landed = (session.readStream.schema(spark.read.parquet(files).schema).option("maxBytesPerTrigger", str(batch))
              .parquet(f"{files.rstrip('/')[:-1]}[{files.rstrip('/')[-1]}]"))
    entries = _content(landed, doc_id, text, digest).groupBy("digest").agg(_first().alias("first"), F.count("*").alias("n"))
    query = (entries.writeStream.outputMode("update").format("noop").option("checkpointLocation", state)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def decide(spark: SparkSession, files: str, state: str, doc_id: str = "doc_id", text: str = "text",
           digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """What becomes of every row of ``files``, all of which ``state`` must have taken in; see :func:`deduplicate`."""
    known = spark.read.format("statestore").load(state).select(
        "key.digest", F.col("value.min.doc_id").alias("keep_id"), F.col("value.min.place").alias("keep_place"), F.col("value.count").alias("n"))
    columns = ["doc_id", "keep_id", "group_size", "kept", "digest"]
    single = known.where("n = 1").select(F.col("keep_id").alias("doc_id"), "keep_id", F.col("n").alias("group_size"), F.lit(True).alias("kept"), "digest")

    # A text with very many copies is compared in several parts, each with its own copy of the text that stays.
    parts = F.ceil(F.col("n") / COPIES)
    hits = checkpoint(_content(spark.read.parquet(files), doc_id, text, digest).join(known.where("n > 1"), "digest")
                      .withColumn("part", F.pmod(F.xxhash64("place"), parts)))
    stays = hits.where("place = keep_place").select(
        "digest", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), F.col("content").alias("stored"))
    checked = checkpoint(hits.join(stays, ["digest", "part"]).select(
        "doc_id", "place", "digest", "keep_id", "keep_place", "n", F.when(F.col("content") != F.col("stored"), F.col("content")).alias("other")))

    alike = checked.where("other is null").select(
        "doc_id", "keep_id", F.col("n").alias("group_size"), (F.col("place") == F.col("keep_place")).alias("kept"), "digest")
    others = checked.where("other is not null")
    if others.isEmpty():
        return single.select(columns).union(alike)

    # Different texts with one digest make groups of their own.
    strangers = others.groupBy("digest").agg(F.count("*").alias("strangers"))
    alike = alike.join(strangers, "digest", "left").withColumn("group_size", F.col("group_size") - F.coalesce("strangers", F.lit(0)))
    groups = others.groupBy("digest", "other").agg(_first().alias("first"), F.count("*").alias("group_size"))
    apart = others.select("doc_id", "place", "digest", "other").join(groups, ["digest", "other"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("place") == F.col("first.place")).alias("kept"), "digest")
    return single.select(columns).union(alike.select(columns)).union(apart)


def deduplicate(spark: SparkSession, files: str, state: str | None = None, doc_id: str = "doc_id", text: str = "text",
                digest: Callable[[Column], Column] = sha256, batch: int = 1 << 40) -> DataFrame:
    """Find the rows of Parquet files whose texts are equal but for the length of white space.

    Returns one row per row: ``doc_id``, ``keep_id`` (the smallest doc_id with this
    text), ``group_size``, ``kept`` and ``digest``.  One row of each text is kept, also
    of rows that are repeated whole.  A null text counts as empty, and rows without a
    doc_id stay only if no other has their text.  No rows give an empty result, and
    other columns are ignored.

    ``state`` is a folder that all executors share.  Given again after more files
    have landed, only those are read into it; by default it is new.  No file may
    land during the call.
    """
    state = state or f"{shared_folder(spark)}/dedup-{uuid.uuid4().hex}"
    remember(spark, files, state, doc_id, text, digest, batch)
    return decide(spark, files, state, doc_id, text, digest)
