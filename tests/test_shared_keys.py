"""Rows that share one address stay spread over the tasks when something is looked up for them."""

from pyspark.sql import functions as F

from listwright.operators import common, match, verify


def test_a_common_address_does_not_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(common, "HOT_ROWS", 100)
    email = F.when(F.col("id") % 4 == 0, "all@x.io").when(F.col("id") % 4 > 1, F.concat(F.col("id"), F.lit("@x.io")))
    rows = spark.range(4000).repartition(4).select(F.col("id").alias("row_id"), email.alias("email"))
    statuses = spark.createDataFrame([("all@x.io", "valid"), ("2@x.io", "not valid")], "email string, status string")
    pairs = statuses.select("email", F.lit("news").alias("list"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for found, column, value in ((verify.attach_status(rows, statuses), "status", "valid"),
                                     (match.flag_memberships(rows, pairs, ["news"]), "news", "yes")):
            got = found.withColumn("task", F.spark_partition_id()).collect()
            assert len(got) == 4000
            assert {r[column] for r in got if r.email == "all@x.io"} == {value}
            assert {r[column] for r in got if r.email is None} <= {None, "no"}
            assert len({r.task for r in got if r.email == "all@x.io"}) == 4
            assert len({r.task for r in got if r.email is None}) == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
