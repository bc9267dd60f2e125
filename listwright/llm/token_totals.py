"""Token counts kept up to date by signed changes.

A batch inserts, revises or deletes documents. Every change becomes signed rows: the
new count with +1 document, the count it replaces with -1. Their sums by source, language
and tokenizer version are stored under the batch's name. Totals are the sum over all
batches, so no batch reads or rewrites the history of the totals.

A batch is committed by a marker that is written last. Applying a committed batch again
does nothing; one that failed before its marker is computed anew in a fresh folder. Batches may
come in any order of their numbers, one at a time: what was applied last holds.
Deleting an unknown document changes nothing. Several changes to one document in a batch
count in the order of `seq`: the last one holds. Rows without an id can't be told apart
later: each one inserted counts as a document of its own, for good. A null text has no tokens; a null source
or language is a group of its own.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listwright.operators.common import keep_first, write_out
from listwright.session import new_run_dir

GROUP = ["source", "lang", "tokenizer"]
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
# How texts are split before ranks apply: contractions, then letters, digits and other signs
# with the space before them, then white space.
SPLITS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
LEDGER = "doc_id long, source string, lang string, tokenizer string, tokens long, place long"
COMMITS = "batch long, attempt string, place long"


def _counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts by a rank file (.tiktoken) or a whole tokenizer (JSON)."""
    if path.endswith(".tiktoken"):
        from tiktoken import Encoding
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = Encoding(os.path.basename(path), pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [len(encoding.encode_ordinary(text)) for text in texts]
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents with `tokens` in place of their text, and the id as doc_id, by the
    tokenizer in a file that every executor can read."""
    others = [c for c in docs.columns if c not in (id_col, "doc_id", "text", "tokens")]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), *others, "text")
    schema = T.StructType([*rows.drop("text").schema, T.StructField("tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_path)
        for batch in batches:
            counts = []
            for at in range(0, batch.num_rows, 64):
                texts = [x or "" for x in batch.column("text").slice(at, 64).to_pylist()]
                counts += count(texts)
            kept = ["doc_id", *others]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(counts, pa.int64())],
                                             names=[*kept, "tokens"])

    return rows.mapInArrow(run, schema)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _committed(spark: SparkSession, state_dir: str, part: str, schema: str) -> DataFrame:
    """Rows of `part` from the first committed attempt of every batch."""
    attempts = (_read(spark, f"{state_dir}/commits", COMMITS).groupBy("batch")
                .agg(F.min("attempt").alias("attempt")).collect())
    paths = [f"{state_dir}/{part}/{r.attempt}" for r in attempts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def apply_batch(state_dir: str, batch: int, changes: DataFrame, tokenizer: str) -> None:
    """Add a batch: changes (doc_id, action, seq, source, lang, tokens), where the
    action is "upsert" or "delete"."""
    spark = changes.sparkSession
    commits = _read(spark, f"{state_dir}/commits", COMMITS)
    if not commits.where(F.col("batch") == batch).isEmpty():
        return
    place = commits.agg(F.coalesce(F.max("place"), F.lit(0))).first()[0] + 1
    last = keep_first(changes.where("doc_id is not null"), ["doc_id"], [F.desc("seq"), "action", "tokens"])
    last = last.unionByName(changes.where("doc_id is null and action = 'upsert'"))
    new = write_out(last.withColumn("tokenizer", F.lit(tokenizer)), "token-changes")
    known = _committed(spark, state_dir, "ledger", LEDGER).where(F.col("tokenizer") == tokenizer)
    old = keep_first(known.join(new.select("doc_id"), "doc_id", "left_semi"), ["doc_id"],
                     [F.desc("place")]).where("tokens is not null")
    added = new.where("action = 'upsert'").select(*GROUP, F.coalesce("tokens", F.lit(0)).alias("tokens"),
                                                  F.lit(1).alias("sign"))
    removed = old.select(*GROUP, "tokens", F.lit(-1).alias("sign"))
    delta = added.unionByName(removed).groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("documents"),
        F.sum(F.col("tokens") * F.col("sign")).cast("long").alias("tokens"))
    attempt = f"{batch:012d}-{uuid.uuid4().hex}"
    delta.write.parquet(f"{state_dir}/totals/{attempt}")
    # A deleted document stays in the ledger without a count.
    tokens = F.when(F.col("action") == "upsert", F.coalesce("tokens", F.lit(0)))
    new.select("doc_id", *GROUP, tokens.cast("long").alias("tokens"),
               F.lit(place).cast("long").alias("place")).write.parquet(f"{state_dir}/ledger/{attempt}")
    spark.createDataFrame([(batch, attempt, place)], COMMITS).write.mode("append").parquet(
        f"{state_dir}/commits")


def token_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version."""
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    return _committed(spark, state_dir, "totals", schema).groupBy(*GROUP).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")


def total_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of the documents table, loaded as one batch."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    changes = write_out(count_tokens(docs.select("doc_id", "source", "lang", "text"), path).withColumns(
        {"action": F.lit("upsert"), "seq": F.lit(0)}), "token-counts")
    state_dir = new_run_dir(spark, "token-totals")
    apply_batch(state_dir, 0, changes, TOKENIZER_FILE)
    return token_totals(spark, state_dir)
