"""A master contact table keyed by normalized address, kept by upserts.

The master holds, per address, the latest merged row (by an order key),
the first row id, the number of merged rows and the first and last
received times. Merging is associative, so a batch is folded in by
aggregating the union of the master and the batch's own per-address partials,
and the result does not depend on how rows were split into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD = ["first_name", "last_name", "phone", "company", "industry", "opened", "amount"]


def partials(rows: DataFrame, order: list[str], payload: list[str] = PAYLOAD,
             key: str = "a", group: list[str] | None = None) -> DataFrame:
    """Per-address partial state of a set of merged rows (per `group` too,
    when given, e.g. one state per batch)."""
    lead = [f"_o{i}" for i in range(len(order))]
    latest = F.struct(*[F.col(c).alias(n) for c, n in zip(order, lead)], F.col("row_id"),
                      *[F.col(c) for c in payload])
    return rows.groupBy(*(group or []), key).agg(
        F.max(latest).alias("latest"),
        F.min("row_id").alias("first_row_id"),
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def combine_partials(a: DataFrame, b: DataFrame, key: str = "a") -> DataFrame:
    """Fold two partial states into one."""
    return a.unionByName(b).groupBy(key).agg(
        F.max("latest").alias("latest"),
        F.min("first_row_id").alias("first_row_id"),
        F.sum("rows").alias("rows"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )


def master_view(state: DataFrame, payload: list[str] = PAYLOAD, key: str = "a",
                extra: list[Column] | None = None) -> DataFrame:
    """The master table from a partial state."""
    return state.select(
        F.col(key).alias("email"), F.col("latest.row_id").alias("row_id"),
        *[F.col(f"latest.{c}").alias(c) for c in payload],
        *(extra or []),
        F.col("rows").cast("long").alias("rows"),
        "first_received_at", "last_received_at",
    )
