"""Joins on a hot address are split over several tasks."""

import pytest
from pyspark.sql import functions as F

from listwright.operators import link, match

LOW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
}


@pytest.fixture
def low_limits(spark):
    before = {k: spark.conf.get(k, None) for k in LOW_LIMITS}
    for k, v in LOW_LIMITS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _split(df) -> bool:
    df.count()
    rows = df.select(F.xxhash64(*df.columns).alias("h"))
    rows.collect()
    return "skew=true" in rows._jdf.queryExecution().executedPlan().toString()


def test_hot_addresses_are_split(spark, low_limits):
    # Half of the made-up rows share one address.
    rows = spark.range(0, 60_000, 1, 8).select(
        F.col("id").alias("row_id"), F.sha2(F.col("id").cast("string"), 256).alias("notes"),
        F.when(F.col("id") % 2 == 0, "hot@x.io").otherwise(F.concat("id", F.lit("@x.io"))).alias("email"))
    lists = rows.select("email", F.lit("a").alias("list"))
    assert _split(match.flag_memberships(rows, lists, ["a"]))
    assert _split(match.tag_suppressed(rows, match.suppressed_addresses(rows, ["email"])))
    assert _split(match.merge_by_email(rows.select("row_id", "email"), rows.select("email", "notes")))
    keys = rows.select(F.col("row_id").alias("id"), F.col("email").alias("key"))
    assert _split(keys.join(link.key_centers(keys), "key"))
