"""Exact duplicates of documents, found with two passes of a Bloom filter.

The first pass marks the filter slots that two rows hit. In the second, only rows
in such slots are shuffled and compared by SHA-256; every other row is certainly
unique and passes straight through. Texts are equal when they are identical after
each run of ASCII white space becomes one space.

A null text counts as empty, and empty texts are copies of each other. The row
with the smallest id stays, rows without an id last; of repeated rows with the
same id and text, one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.llm import bloom
from listwright.operators.common import keep_first, write_out

# White-space runs that differ from a single space; single spaces need no rewrite.
_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column | str) -> Column:
    """Lowercase hex SHA-256 of the text with white space collapsed."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.sha2(F.regexp_replace(text, _RUNS, " ").cast("binary"), 256)


def _mark_possible_copies(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """Add `_maybe` to rows with a `_digest`: whether the digest may occur twice."""
    blocks = bloom.blocks_for(digests.count())
    key = F.xxhash64("_digest")
    again = bloom.repeated_slots(bloom.with_slot(digests.select("_digest"), key, blocks))
    return bloom.probe(bloom.with_slot(rows, key, blocks), bloom.filter_of(again), "_maybe")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, keep_id (id of the row that stays), group_size,
    kept and text_sha256."""
    rows = write_out(docs.select(
        F.col(id_col).alias("_id"), text_digest(text_col).alias("_digest"),
        F.monotonically_increasing_id().alias("_row"),
    ), "exact-digests")
    marked = _mark_possible_copies(rows, rows)
    maybe = marked.where("_maybe")
    groups = write_out(maybe.groupBy("_digest").agg(
        F.min(F.struct(F.col("_id").isNull().alias("none"), "_id", "_row")).alias("_keep"),
        F.count(F.lit(1)).alias("_n"),
    ), "exact-groups")
    unique = marked.where(~F.col("_maybe")).select(
        F.col("_id").alias(id_col), F.col("_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )
    compared = maybe.join(groups, "_digest").select(
        F.col("_id").alias(id_col), F.col("_keep._id").alias("keep_id"),
        F.col("_n").alias("group_size"), (F.col("_keep._row") == F.col("_row")).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )
    return unique.unionByName(compared)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, columns unchanged."""
    packed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("_id"),
                         text_digest(text_col).alias("_digest"))
    digests = write_out(packed.select("_digest"), "exact-digests")
    marked = _mark_possible_copies(packed, digests)
    unique = marked.where(~F.col("_maybe"))
    first = keep_first(marked.where("_maybe"), ["_digest"], [F.col("_id").asc_nulls_last()])
    return unique.select("doc.*").unionByName(first.select("doc.*"))


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return copy_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
