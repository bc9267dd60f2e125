"""Matching jobs: enrich, flag, suppress and compare target lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listwright.operators import match as M
from listwright.plans.sql_common import CONTACT_COLS, norm
from listwright.session import new_run_dir
from listwright.sources.tables import CONTACT_COLUMNS, SCHEMAS, Tables

# Target lists flagged on every contact row.
FLAGGED_LISTS = ["newsletter", "purchasers", "churned"]

# Columns of the suppression sheet that are each a list of addresses.
SUPPRESSION_LISTS = ["bounced", "unsubscribed", "complained"]


def merge_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich list members with the latest contact row of the same address.

    Writes the merged list and the merge counts; returns the merged list.
    """
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "merge_by_email")
    M.merge_by_email(t.contact_rows, t.list_members).write.parquet(f"{out}/merged")
    M.merge_summary(t.contact_rows, t.list_members).write.parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/merged")


def merge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows, target rows and matched target rows of the merge."""
    t = Tables(spark, tables_dir)
    return M.merge_summary(t.contact_rows, t.list_members)


def match_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag every contact row yes/no for the newsletter, purchasers and
    churned lists by exact address, and write the flagged list."""
    t = Tables(spark, tables_dir)
    pairs = t.list_members.select("email", F.col("list_name").alias("list"))
    out = new_run_dir(spark, "match_lists")
    M.flag_memberships(t.contact_rows, pairs, FLAGGED_LISTS).write.parquet(f"{out}/flagged")
    return spark.read.parquet(f"{out}/flagged")


def match_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag contact rows against each address column of the suppression sheet."""
    t = Tables(spark, tables_dir)
    pairs = M.unpivot_lists(t.suppressions, SUPPRESSION_LISTS)
    return M.flag_memberships(t.contact_rows, pairs, SUPPRESSION_LISTS)


def apply_suppressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop rows whose normalized address is suppressed and write the removed
    rows with the lists that suppressed them.

    One pass tags every row and writes both outputs as the two values of a
    partition flag; the kept rows are returned.
    """
    t = Tables(spark, tables_dir)
    suppressed = M.suppressed_addresses(t.suppressions, SUPPRESSION_LISTS)
    tagged = M.tag_suppressed(t.contact_rows, suppressed)
    out = new_run_dir(spark, "apply_suppressions")
    tagged.withColumn("suppressed", F.col("lists").isNotNull()).write.partitionBy(
        "suppressed").parquet(f"{out}/rows")
    schema = T.StructType(SCHEMAS["contact_rows"].fields + [
        T.StructField("lists", T.ArrayType(T.StringType())),
        T.StructField("suppressed", T.BooleanType()),
    ])
    written = spark.read.schema(schema).option("basePath", f"{out}/rows").parquet(f"{out}/rows")
    return written.where(~F.col("suppressed")).select(*CONTACT_COLUMNS)


def suppression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per suppression list: addresses, matched contact rows and addresses,
    and the rows no other list suppresses."""
    t = Tables(spark, tables_dir)
    return M.suppression_report(t.contact_rows, t.suppressions, SUPPRESSION_LISTS)


def list_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared distinct addresses for every pair of target lists."""
    return M.list_overlap(Tables(spark, tables_dir).list_members)


def list_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target lists holding each distinct contact address."""
    t = Tables(spark, tables_dir)
    return M.list_memberships(t.contact_rows, t.list_members)


# Reference SQL (DuckDB) for the jobs above, used by the tests.

_SRC_COLS = ", ".join(
    f"t.{c}" if c in ("email", "last_name", "phone", "amount") else f"s.{c}"
    for c in CONTACT_COLS.split(", ")
)

MERGE_BY_EMAIL_SQL = f"""
WITH s AS (
  SELECT * FROM (
    SELECT *, {norm('email')} AS k,
           row_number() OVER (PARTITION BY {norm('email')} ORDER BY row_id DESC) AS rn
    FROM contact_rows) WHERE rn = 1 AND k IS NOT NULL AND k <> ''
),
t AS (SELECT *, {norm('email')} AS k FROM list_members)
SELECT {_SRC_COLS}, t.member_id, t.list_name, t.added_at FROM t JOIN s ON s.k = t.k
"""

MERGE_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM contact_rows)::BIGINT AS source_rows,
       (SELECT count(*) FROM list_members)::BIGINT AS target_rows,
       (SELECT count(*) FROM list_members m WHERE {norm('m.email')} <> '' AND
          {norm('m.email')} IN (SELECT {norm('email')} FROM contact_rows WHERE email IS NOT NULL))::BIGINT
         AS matched_rows
"""


def _flag(list_expr: str, name: str) -> str:
    return (f"CASE WHEN c.email IN (SELECT email FROM ({list_expr}) WHERE email IS NOT NULL) "
            f"THEN 'yes' ELSE 'no' END AS \"{name}\"")


MATCH_LISTS_SQL = "SELECT c.*, " + ", ".join(
    _flag(f"SELECT email FROM list_members WHERE list_name = '{n}'", n) for n in FLAGGED_LISTS
) + " FROM contact_rows c"

MATCH_COLUMNS_SQL = "SELECT c.*, " + ", ".join(
    _flag(f"SELECT {n} AS email FROM suppressions", n) for n in SUPPRESSION_LISTS
) + " FROM contact_rows c"

APPLY_SUPPRESSIONS_SQL = f"""
WITH s AS (
  SELECT {norm('bounced')} AS a FROM suppressions WHERE bounced IS NOT NULL
  UNION SELECT {norm('unsubscribed')} FROM suppressions WHERE unsubscribed IS NOT NULL
  UNION SELECT {norm('complained')} FROM suppressions WHERE complained IS NOT NULL
)
SELECT * FROM contact_rows c
WHERE c.email IS NULL OR {norm('c.email')} NOT IN (SELECT a FROM s)
"""

LIST_OVERLAP_SQL = f"""
WITH p AS (
  SELECT DISTINCT {norm('email')} AS a, list_name AS l FROM list_members
  WHERE {norm('email')} IS NOT NULL AND {norm('email')} <> ''
),
sz AS (SELECT l, count(*) AS n FROM p GROUP BY l)
SELECT x.l AS list_a, y.l AS list_b, count(*)::BIGINT AS shared,
       any_value(sa.n)::BIGINT AS size_a, any_value(sb.n)::BIGINT AS size_b
FROM p x JOIN p y ON x.a = y.a AND x.l < y.l
JOIN sz sa ON sa.l = x.l JOIN sz sb ON sb.l = y.l
GROUP BY x.l, y.l
"""

LIST_MEMBERSHIPS_SQL = f"""
WITH c AS (
  SELECT {norm('email')} AS email, count(*)::BIGINT AS contact_rows FROM contact_rows
  WHERE {norm('email')} IS NOT NULL AND {norm('email')} <> '' GROUP BY 1
),
m AS (
  SELECT {norm('email')} AS email, list_sort(list(DISTINCT list_name)) AS lists
  FROM list_members WHERE {norm('email')} IS NOT NULL AND {norm('email')} <> '' GROUP BY 1
)
SELECT c.email, coalesce(m.lists, []::VARCHAR[]) AS lists, c.contact_rows
FROM c LEFT JOIN m USING (email)
"""

SUPPRESSION_REPORT_SQL = f"""
WITH p AS (
  SELECT DISTINCT {norm('v')} AS address, l AS list FROM (
    SELECT bounced AS v, 'bounced' AS l FROM suppressions
    UNION ALL SELECT unsubscribed, 'unsubscribed' FROM suppressions
    UNION ALL SELECT complained, 'complained' FROM suppressions
  ) WHERE v IS NOT NULL
),
k AS (SELECT address, count(*) AS nl FROM p GROUP BY address),
c AS (SELECT {norm('email')} AS address, count(*) AS n FROM contact_rows
      WHERE email IS NOT NULL GROUP BY 1),
names AS (SELECT * FROM (VALUES ('bounced'), ('unsubscribed'), ('complained')) t(list))
SELECT names.list,
  (SELECT count(*) FROM p WHERE p.list = names.list)::BIGINT AS addresses,
  coalesce((SELECT sum(c.n) FROM p JOIN c USING (address) WHERE p.list = names.list), 0)::BIGINT
    AS contact_rows,
  (SELECT count(*) FROM p JOIN c USING (address) WHERE p.list = names.list)::BIGINT
    AS contact_addresses,
  coalesce((SELECT sum(c.n) FROM p JOIN c USING (address) JOIN k USING (address)
            WHERE p.list = names.list AND k.nl = 1), 0)::BIGINT AS exclusive_rows
FROM names
"""
