"""Incremental jobs over a landing folder of Parquet files.

Each job is a Structured Streaming query with a checkpoint, so a stopped job
resumes from the first unprocessed file. Results are kept as per-batch
partial tables under `batch_id=N`, each attempt in its own folder and
recorded in an append-only commit log; a replayed batch that is already
logged is skipped and readers see only logged attempts, so nothing is lost,
counted twice or deleted. The current table is the merge of all partials, a
grouped aggregate.

Deduplication against everything seen before is a join against earlier
batches' keys; list memberships are kept in the stream's own state store. No
watermark is set, so late rows are processed, never dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listwright.functions.text import email_domain, normalize_address
from listwright.operators import clean as C
from listwright.operators import master as MS
from listwright.operators import verify as V
from listwright.operators.common import keep_first, read_if_written
from listwright.sources.tables import CONTACT_COLUMNS, SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landing_stream(spark: SparkSession, folder: str, table: str = "contact_rows",
                   files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files that land in `folder` (subfolders
    included, e.g. one per upload), read with `table`'s schema. A batch takes
    `files_per_batch` files, each in a task of its own."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _commit_batch(spark: SparkSession, df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's partial result exactly once, deleting nothing.

    Each attempt writes its own folder; an append-only log under `_commits`
    then records it. A replayed batch that is already logged is skipped, and
    readers take only the first logged attempt of each batch, so a folder
    left by an interrupted attempt is never read.
    """
    log = f"{path}/_commits"
    logged = read_if_written(spark, log)
    if logged is not None and not logged.where(F.col("batch_id") == batch_id).isEmpty():
        return
    attempt = "a" + uuid.uuid4().hex[:12]
    df.write.parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")
    spark.createDataFrame([(batch_id, attempt)], "batch_id INT, attempt STRING").write.mode(
        "append").parquet(log)


def _read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed partial results under `path`, with their batch_id."""
    parts = _committed_or_none(spark, path)
    if parts is None:
        return spark.createDataFrame([], schema + ", batch_id INT")
    return parts


def _committed_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Committed partial results under `path`, or None before the first commit."""
    commits = read_if_written(spark, f"{path}/_commits")
    if commits is None:
        return None
    parts = spark.read.parquet(path)
    first = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return parts.join(F.broadcast(first), ["batch_id", "attempt"], "left_semi").drop("attempt")


def stream_clean_list(spark: SparkSession, landing: str, state_dir: str,
                      block_rules: DataFrame | None = None, files_per_batch: int = 1) -> DataFrame:
    """Append each surviving address once, from its first-arriving row.

    Within a batch the row that was received first is kept, and only if no earlier
    batch had its address. Files are taken in the order in which they landed.
    """
    lists = C.block_lists(spark, block_rules)
    out = f"{state_dir}/survivors"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        first = keep_first(C.passing_rows(batch, lists), ["a"], ["received_at", "row_id"])
        seen = _committed_or_none(spark, out)
        if seen is not None:
            seen = seen.where(F.col("batch_id") < batch_id).select(F.col("email").alias("a"))
            first = first.join(seen, "a", "left_anti")
        _commit_batch(spark, first.select(
            *[F.col("a").alias(c) if c == "email" else F.col(c) for c in CONTACT_COLUMNS]
        ), out, batch_id)

    _run(landing_stream(spark, landing, files_per_batch=files_per_batch).writeStream.foreachBatch(on_batch),
         f"{state_dir}/checkpoint")
    found = _committed_or_none(spark, out)
    if found is None:
        return spark.createDataFrame([], SCHEMAS["contact_rows"])
    return found.select(*CONTACT_COLUMNS)


_SUMMARY = ["original_count", "empty_removed", "duplicates_removed", "invalid_format",
            "disposable_emails", "role_based_emails", "final_count"]


def stream_cleaning_summary(spark: SparkSession, landing: str, state_dir: str,
                            block_rules: DataFrame | None = None, files_per_batch: int = 1) -> DataFrame:
    """Keep the cleaning counters current: each batch adds its delta, and an
    address counts as a duplicate when an earlier batch or row had it."""
    lists = C.block_lists(spark, block_rules)
    keys_path, delta_path = f"{state_dir}/keys", f"{state_dir}/deltas"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        per_key = C.address_keys(batch.select("email")).groupBy("k").agg(
            F.count(F.lit(1)).alias("n")
        )
        seen = _read_parts(spark, keys_path, "k STRING, stage STRING")
        seen = seen.where(F.col("batch_id") < batch_id).select("k")
        new = per_key.where(F.col("k").isNotNull()).join(seen, "k", "left_anti")
        new = C.address_stage(new.select("k"), lists, None, col="k")
        _commit_batch(spark, new.select("k", "stage"), keys_path, batch_id)
        new = _read_parts(spark, keys_path, "k STRING, stage STRING").where(
            F.col("batch_id") == batch_id).drop("batch_id")
        tagged = per_key.join(new, "k", "left")
        nonempty = F.col("k").isNotNull()
        delta = tagged.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("original_count"),
            F.coalesce(F.sum(F.when(~nonempty, F.col("n"))), F.lit(0)).alias("empty_removed"),
            (F.coalesce(F.sum(F.when(nonempty, F.col("n"))), F.lit(0))
             - F.count("stage")).alias("duplicates_removed"),
            F.count(F.when(F.col("stage") == "format", 1)).alias("invalid_format"),
            F.count(F.when(F.col("stage") == "disposable", 1)).alias("disposable_emails"),
            F.count(F.when(F.col("stage") == "role", 1)).alias("role_based_emails"),
            F.count(F.when(F.col("stage") == "kept", 1)).alias("final_count"),
        )
        _commit_batch(spark, delta.select(*[F.col(c).cast("long") for c in _SUMMARY]),
                      delta_path, batch_id)

    _run(landing_stream(spark, landing, files_per_batch=files_per_batch).select("email").writeStream.foreachBatch(on_batch),
         f"{state_dir}/checkpoint")
    deltas = _read_parts(spark, delta_path, ", ".join(f"{c} BIGINT" for c in _SUMMARY))
    return deltas.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in _SUMMARY])


def stream_domain_counts(spark: SparkSession, landing: str, state_dir: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Daily rows per normalized domain, kept current batch by batch; late
    rows update the day they belong to."""
    parts_path = f"{state_dir}/parts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        dom = email_domain(normalize_address("email"))
        counts = batch.select(F.to_date("received_at").alias("day"), dom.alias("domain")).where(
            F.col("domain").isNotNull()
        ).groupBy("day", "domain").agg(F.count(F.lit(1)).alias("rows"))
        _commit_batch(spark, counts, parts_path, batch_id)

    _run(landing_stream(spark, landing, files_per_batch=files_per_batch).select("email", "received_at").writeStream
         .foreachBatch(on_batch), f"{state_dir}/checkpoint")
    parts = _read_parts(spark, parts_path, "day DATE, domain STRING, rows BIGINT")
    return parts.groupBy("day", "domain").agg(F.sum("rows").cast("long").alias("rows"))


_MASTER_COLS = ["email", "row_id", "first_name", "last_name", "phone", "company", "industry",
                "opened", "amount", "rows", "first_received_at", "last_received_at"]


def stream_contact_master(spark: SparkSession, landing: str, state_dir: str,
                          block_rules: DataFrame | None = None, files_per_batch: int = 1) -> DataFrame:
    """Master table per normalized address where the most recently received
    row wins; each batch adds per-address partials that merge associatively."""
    lists = C.block_lists(spark, block_rules)
    parts_path = f"{state_dir}/parts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        passing = C.passing_rows(batch, lists)
        _commit_batch(spark, MS.partials(passing, ["received_at", "row_id"]), parts_path,
                      batch_id)

    _run(landing_stream(spark, landing, files_per_batch=files_per_batch).writeStream.foreachBatch(on_batch),
         f"{state_dir}/checkpoint")
    parts = _committed_or_none(spark, parts_path)
    if parts is None:
        return spark.createDataFrame([], _master_schema())
    parts = parts.drop("batch_id")
    state = MS.combine_partials(parts, spark.createDataFrame([], parts.schema))
    return MS.master_view(state).select(*_MASTER_COLS)


def _master_schema() -> T.StructType:
    s = SCHEMAS["contact_rows"]
    f = {x.name: x.dataType for x in s.fields}
    return T.StructType([
        T.StructField("email", T.StringType()), T.StructField("row_id", T.LongType()),
        *[T.StructField(c, f[c]) for c in MS.PAYLOAD],
        T.StructField("rows", T.LongType()),
        T.StructField("first_received_at", T.TimestampNTZType()),
        T.StructField("last_received_at", T.TimestampNTZType()),
    ])


def stream_list_memberships(spark: SparkSession, landing: str, state_dir: str,
                            files_per_batch: int = 1) -> DataFrame:
    """The target lists of every address, kept current as list members arrive.

    The state store holds one row per address, so a batch reads and writes only the
    addresses it brings. Each batch leaves their new rows; the newest row of an address counts.
    """
    _use_rocksdb(spark)
    parts_path = f"{state_dir}/parts"
    members = landing_stream(spark, landing, "list_members", files_per_batch).withColumn("email", normalize_address("email"))
    table = members.where("email <> ''").groupBy("email").agg(
        F.array_sort(F.collect_set("list_name")).alias("lists"), F.count(F.lit(1)).alias("members"),
        F.min("added_at").alias("first_added_at"), F.max("added_at").alias("last_added_at"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _commit_batch(spark, batch, parts_path, batch_id)

    _run(table.writeStream.outputMode("update").foreachBatch(on_batch), f"{state_dir}/checkpoint")
    parts = _read_parts(spark, parts_path, "email STRING, lists ARRAY<STRING>, members BIGINT, "
                                           "first_added_at TIMESTAMP_NTZ, last_added_at TIMESTAMP_NTZ")
    return keep_first(parts, ["email"], [F.desc("batch_id")]).drop("batch_id")


def stream_verify_status(spark: SparkSession, landing: str, state_dir: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Latest verification status per normalized address; an older result
    never replaces a newer one, whatever order the results arrive in."""
    parts_path = f"{state_dir}/parts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        key = normalize_address("email")
        latest = V.latest_results(batch, F.when(key != "", key))
        _commit_batch(spark, latest, parts_path, batch_id)

    _run(landing_stream(spark, landing, "auth_results", files_per_batch).writeStream.foreachBatch(on_batch),
         f"{state_dir}/checkpoint")
    parts = _committed_or_none(spark, parts_path)
    if parts is None:
        return spark.createDataFrame([], "email STRING, status STRING, spf_valid BOOLEAN, "
                                     "dkim_valid BOOLEAN, dmarc_valid BOOLEAN, mx_valid BOOLEAN, "
                                     "mx_smtp_check STRING, auth_score DOUBLE, error STRING, "
                                     "checked_at TIMESTAMP_NTZ")
    latest = keep_first(parts, ["_key"], [F.desc("checked_at"), F.desc("check_id")])
    return latest.select(F.col("_key").alias("email"), *V.result_fields(latest), "checked_at")
