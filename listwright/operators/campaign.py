"""Mailing lists that are ready to send, and why members are left out of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwright.functions.text import after_at, normalize_address
from listwright.operators.clean import row_checks
from listwright.operators.common import broadcast_if_small, write_out

NAMES = ["first_name", "company", "industry"]


def judge_members(members: DataFrame, lists: DataFrame, suppressed: DataFrame,
                  valid_domains: DataFrame) -> DataFrame:
    """Every list member with its normalized address `a` and the first `stage` that drops it:
    empty, duplicate (within its list), format, disposable, role, suppressed, not_valid;
    or kept.

    `suppressed` has addresses (address), `valid_domains` domains (domain).
    """
    checked = row_checks(members, lists)
    firsts = checked.where("check is null or check <> 'empty'").groupBy("list_name", "a").agg(
        F.min("member_id").alias("_first"))
    # Joined by the id of the first member, so that an address held by many is no hot key.
    checked = write_out(checked.join(firsts.select("_first"), F.col("member_id") == F.col("_first"), "left"),
                        "campaign-checked")
    domains = broadcast_if_small(valid_domains.select(F.col("domain").alias("_domain")).distinct())
    stage = (
        F.when(F.col("check") == "empty", "empty").when(F.col("_first").isNull(), "duplicate")
        .when(F.col("check").isNotNull(), F.col("check")).when(F.col("address").isNotNull(), "suppressed")
        .when(F.col("_domain").isNull(), "not_valid").otherwise("kept")
    )
    return (
        checked.join(suppressed.select("address").distinct(), F.col("a") == F.col("address"), "left")
        .join(domains, after_at("a") == F.col("_domain"), "left")
        .withColumn("stage", stage).drop("check", "_first", "address", "_domain")
    )


def with_names(members: DataFrame, contacts: DataFrame) -> DataFrame:
    """Members (with `a`) and the names that the latest contact row of the address has."""
    latest = contacts.groupBy(normalize_address("email").alias("_a")).agg(
        F.max_by(F.struct(*NAMES), "row_id").alias("_latest"))
    return members.join(latest, F.col("a") == F.col("_a"), "left").select(
        *members.columns, *(F.col(f"_latest.{name}").alias(name) for name in NAMES))
