"""Building blocks shared by the operators: ordered dedupe, checked broadcast,
distributed ranking and lineage cuts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listwright.session import new_run_dir, shared_dir

# Largest number of rows a lookup table may have to be shipped whole to every
# executor. Above it the join falls back to a shuffle join, where adaptive
# execution still splits skewed partitions.
BROADCAST_MAX_ROWS = 2_000_000
# A key with more rows than this is looked up where its rows are.
HOT_ROWS = 50_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` marked for broadcast when a count proves it has at most `max_rows` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def keep_first(df: DataFrame, keys: list[str | Column], order: list[Column | str]) -> DataFrame:
    """One row per key: the first in `order`.

    A `row_number() == 1` filter lets Spark keep only the local first row per
    key before the shuffle (a partial group limit), so a key holding a third of
    the rows sends one row per map task, not all of them.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def drop_copies(df: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per `key`, for tables whose rows are copies when they share it.

    Only keys are shuffled, and the rows of those that repeat.
    """
    repeated = broadcast_if_small(write_out(
        df.groupBy(F.col(key).alias("_repeated")).count().where("count > 1").select("_repeated"), "repeated-keys"))
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    return df.join(repeated, same, "left_anti").unionByName(
        df.join(repeated, same, "left_semi").dropDuplicates([key]))


def look_up(rows: DataFrame, column: str, table: DataFrame, key: str) -> DataFrame:
    """`rows` with the columns of `table` where `column` equals its unique `key`, else nulls.

    A key that many rows share would send them all to one task. These rows stay
    where they are, and so do those without a key: the few rows of `table` that they need are
    sent to every task.
    """
    hot = write_out(rows.groupBy(F.col(column).alias("_hot")).count().where(
        F.col("_hot").isNotNull() & (F.col("count") > HOT_ROWS)).select("_hot"), "hot-keys")
    tagged = rows.join(F.broadcast(hot), F.col(column) == F.col("_hot"), "left")
    moves = F.col("_hot").isNull() & F.col(column).isNotNull()
    few = table.join(F.broadcast(hot), F.col(key) == F.col("_hot"), "left_semi")
    same = F.col(column) == F.col(key)
    return tagged.where(~moves).drop("_hot").join(F.broadcast(few), same, "left").unionByName(
        tagged.where(moves).drop("_hot").join(table, same, "left"))


def distributed_rank(df: DataFrame, order: list[str], rank_col: str = "rank",
                     ranges: int | None = None) -> DataFrame:
    """Add a 1-based global rank in `order` without funnelling rows into one task.

    Rows are range-partitioned on the order columns, sorted and numbered within
    each partition; that result is checkpointed once, because range bounds come
    from a sample and a second evaluation could draw other bounds. The small
    table of per-partition counts then turns local numbers into global ones.
    `order` must identify rows uniquely for the rank to be reproducible.
    `ranges` is the number of partitions; it bounds the rows that one task sorts.
    """
    placed = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    # The generated id holds the partition in its upper bits and the row's
    # place in that partition in the lower 33.
    numbered = cut_lineage(placed.sortWithinPartitions(*order)
                           .withColumn("_id", F.monotonically_increasing_id()))
    local = numbered.select(
        *df.columns, F.shiftright("_id", 33).alias("_pid"),
        (F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("_local"))
    counts = local.groupBy("_pid").agg(F.max("_local").alias("_n"))
    # One row per partition: an unpartitioned window over a handful of rows.
    w_off = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).select(
        "_pid", "_off"
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_pid", "_off", "_local")
    )


def running_total(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add the sum of `value` over all rows up to each one in `order`, range by range.

    `order` must identify rows uniquely. As in `distributed_rank`, the ranges are
    checkpointed, and only one sum per range meets in a single task.
    """
    ranges = cut_lineage(df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_pid").agg(F.sum(value).alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_pid").orderBy(*order)
    return ranges.join(F.broadcast(offsets), "_pid").withColumn(
        out, F.col("_off") + F.sum(value).over(within)).drop("_pid", "_off")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder and continue from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_out(df: DataFrame, job: str) -> DataFrame:
    """`df` written once as Parquet in the shared folder and read back.

    The files outlive lost executors, and the result carries no partitioning.
    A join therefore shuffles both of its sides anew, and adaptive execution
    can split a hot key. When one side is a grouped table that keeps its
    partitioning, Spark must leave the hot partition whole.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None when nothing was written there yet.

    Any other failure, such as a damaged file, is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
