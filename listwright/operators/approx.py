"""Sketch-based statistics for lists too large to count exactly.

Each uses a fixed-size, mergeable sketch built with partial aggregation, so
memory per task is bounded whatever the data size or skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwright.functions.text import email_domain, normalize_address


def approx_email_stats(df: DataFrame, email_col: str = "email", lg_k: int = 16) -> DataFrame:
    """Exact row count and a HyperLogLog sketch estimate of distinct raw addresses.

    lg_k 16 (65,536 buckets) gives a relative standard error near 0.4%, so the
    estimate is within 2% with far better than 99% probability.
    """
    return df.agg(
        F.count(F.lit(1)).alias("total_emails"),
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(email_col, lg_k)))
        .cast("long").alias("unique_emails"),
    ).select(
        "total_emails", "unique_emails",
        (F.col("total_emails") - F.col("unique_emails")).alias("duplicates"),
    )


def approx_top_domains(df: DataFrame, email_col: str = "email", k: int = 10,
                       max_items: int = 10000) -> DataFrame:
    """The `k` most frequent lower-cased domains from a frequent-items sketch.

    The sketch tracks at most `max_items` items, which bounds the count error
    to a few parts in `max_items` of the rows, in a single pass.
    """
    dom = F.lower(email_domain(email_col))
    top = df.select(dom.alias("domain")).where(F.col("domain").isNotNull()).agg(
        F.expr(f"approx_top_k(domain, {int(k)}, {int(max_items)})").alias("top")
    )
    items = top.select(F.posexplode("top").alias("pos", "item"))
    w = Window.orderBy(F.desc("item.count"), F.asc("item.item"))
    return items.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("item.item").alias("domain"),
        F.col("item.count").cast("long").alias("count"),
    )


def approx_quantiles(df: DataFrame, column: str, probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """(p, value) rows: approximate quantiles, rank error about 1/accuracy."""
    q = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(F.col(column).cast("double"), probs, accuracy).alias("q")
    )
    return q.select(
        F.posexplode("q").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("value"),
    )


def approx_distinct_by_domain(df: DataFrame, email_col: str = "email", lg_k: int = 14) -> DataFrame:
    """(domain, addresses, rows): distinct normalized addresses per domain.

    One theta sketch per domain, built in a single pass: exact up to 2^lg_k
    addresses, with a relative standard error near 0.8% beyond that at lg_k 14.
    """
    a = normalize_address(email_col)
    keyed = df.select(a.alias("address")).withColumn("domain", email_domain("address"))
    return keyed.where(F.col("domain").isNotNull()).groupBy("domain").agg(
        F.round(F.theta_sketch_estimate(F.theta_sketch_agg("address", lg_k)))
        .cast("long").alias("addresses"),
        F.count(F.lit(1)).alias("rows"),
    )
