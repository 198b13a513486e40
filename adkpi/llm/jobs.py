"""Jobs on the training-data tables: ``(spark, data_dir) -> DataFrame``, one per operator."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adkpi.llm.best_fit_packing import pack_documents
from adkpi.llm.bpe_stream import encode_and_decode
from adkpi.llm.chat_tree import build_forest, read_back
from adkpi.llm.collocations import collocations
from adkpi.llm.feistel_shards import assign_shards
from adkpi.llm.inverted_multi_index import nearest_neighbours
from adkpi.llm.language_mixture import identify, learn
from adkpi.llm.lexical_scan import rank_documents
from adkpi.llm.license_scan import scan_licenses
from adkpi.llm.ngram_jaccard import near_duplicates
from adkpi.llm.streaming_dedup import deduplicate
from adkpi.llm.substring_dedup import remove_repeats
from adkpi.llm.va_file import exact_neighbours


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@F.pandas_udf(StringType())
def _words_sha256(text: pd.Series) -> pd.Series:
    """SHA-256 of the words joined by one space."""
    return text.map(lambda t: hashlib.sha256(b" ".join(t.encode().split())).hexdigest())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that occur more than once."""
    kept = remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), window=35)
    return kept.select("row.doc_id", "n_words", "n_removed", _words_sha256("kept_text").alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates: 5-word shingles, Jaccard similarity of 0.75 or more."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=5, percent=75)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in the word vocabulary and the text they decode to, as counts and digests."""
    coded = encode_and_decode(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return coded.select(
        "row.doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's main language, learned from four fifths of the labelled documents."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify(docs.select("doc_id", "text"), learn(docs.where(~held_out)))
    return found.select("row.doc_id", "lang", "score").select(
        "doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 16,384 bytes."""
    return pack_documents(_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest vectors for every twentieth one, by an inverted multi-index."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly the 10 nearest integer vectors for every hundredth one."""
    return exact_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 firmest phrases of two or three words."""
    return collocations(_table(spark, data_dir, "documents"), least=10, share=50, top=2000)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of others but for white space, and which of them stays."""
    found = deduplicate(spark, f"{data_dir}/documents.parquet")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share the weightiest terms with each benchmark item."""
    return rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in a reproducible random order over eight shards of equal length."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = assign_shards(docs, ["doc_id", "size", "text_crc32"], shards=8, seed=17)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of conversations as their merged prefix trees hold them: all turns, and the text to learn."""
    read = read_back(build_forest(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join(F.transform("turns", lambda t: F.coalesce(t.learned, F.lit(""))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
