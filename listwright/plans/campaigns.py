"""Campaign jobs: target lists turned into mailing lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.operators import campaign
from listwright.operators.clean import block_lists
from listwright.operators.common import write_out
from listwright.operators.match import suppressed_addresses
from listwright.operators.verify import domain_auth_score
from listwright.plans.matching import SUPPRESSION_LISTS
from listwright.plans.sql_common import BLOCK_LISTS_CTE, PATTERN, norm
from listwright.plans.verification import DOMAIN_AUTH_SCORE_SQL
from listwright.session import new_run_dir
from listwright.sources.tables import Tables

COLUMNS = ["list_name", "member_id", "email", "first_name", "last_name", "phone", "company", "industry"]


def build_campaign_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every target list, drop suppressed and undeliverable members and fill in names.

    Writes `lists/` with a folder per list, `dropped/` with a folder per stage that dropped
    members, and `report/`: how many members of each list every stage dropped or kept.
    """
    t = Tables(spark, tables_dir)
    judged = write_out(campaign.judge_members(
        t.list_members, block_lists(spark, t.block_rules),
        suppressed_addresses(t.suppressions, SUPPRESSION_LISTS),
        domain_auth_score(t.dns_records).where("status = 'valid'")), "campaign-members")
    kept = campaign.with_names(judged.where("stage = 'kept'").drop("email"), t.contact_rows)
    ready = write_out(kept.withColumnRenamed("a", "email").select(*COLUMNS), "campaign-ready")

    out = new_run_dir(spark, "build_campaign_lists")
    ready.withColumn("list", F.col("list_name")).repartition("list", F.pmod("member_id", F.lit(16))).write.partitionBy(
        "list").parquet(f"{out}/lists")
    judged.where("stage <> 'kept'").drop("a").write.partitionBy("stage").parquet(f"{out}/dropped")
    judged.groupBy("list_name", "stage").agg(F.count(F.lit(1)).alias("members")).write.parquet(f"{out}/report")
    return ready


# Reference SQL (DuckDB) for the job above, used by the tests.

BUILD_CAMPAIGN_LISTS_SQL = f"""
WITH {BLOCK_LISTS_CTE}, scores AS ({DOMAIN_AUTH_SCORE_SQL}),
gone AS (
  SELECT {norm('bounced')} AS x FROM suppressions UNION SELECT {norm('unsubscribed')} FROM suppressions
  UNION SELECT {norm('complained')} FROM suppressions
),
m AS (
  SELECT *, {norm('email')} AS a,
         row_number() OVER (PARTITION BY list_name, {norm('email')} ORDER BY member_id) AS rn
  FROM list_members
),
c AS (
  SELECT * FROM (
    SELECT *, {norm('email')} AS k, row_number() OVER (PARTITION BY {norm('email')} ORDER BY row_id DESC) AS rn
    FROM contact_rows) WHERE rn = 1
)
SELECT m.list_name, m.member_id, m.a AS email, c.first_name, m.last_name, m.phone, c.company, c.industry
FROM m LEFT JOIN c ON c.k = m.a
WHERE m.rn = 1 AND m.a NOT IN ('', 'nan') AND regexp_full_match(m.a, {PATTERN})
  AND split_part(m.a, '@', 2) NOT IN (SELECT value FROM lists WHERE kind = 'disposable')
  AND split_part(m.a, '@', 1) NOT IN (SELECT value FROM lists WHERE kind = 'role')
  AND m.a NOT IN (SELECT x FROM gone WHERE x IS NOT NULL)
  AND split_part(m.a, '@', 2) IN (SELECT domain FROM scores WHERE status = 'valid')
"""
