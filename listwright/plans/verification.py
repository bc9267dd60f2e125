"""Verification jobs: per-address verifier results, DNS domain scores and
statuses attached to the contact list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions.text import after_at, email_domain, normalize_address
from listwright.operators import clean as C
from listwright.operators import verify as V
from listwright.operators.common import broadcast_if_small, write_out
from listwright.plans.sql_common import (
    BLOCK_LISTS_CTE, CONTACT_COLS, STAGED_CTE, WS, contact_cols_with, norm,
)
from listwright.session import new_run_dir
from listwright.sources.tables import CONTACT_COLUMNS, Tables


def verify_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest verifier result, flags, score and status per distinct raw address."""
    t = Tables(spark, tables_dir)
    return V.verify_addresses(t.contact_rows, t.auth_results)


def addresses_to_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The work list for the verifier: cleaned addresses that no result has scored; written."""
    t = Tables(spark, tables_dir)
    passing = C.passing_rows(t.contact_rows.select("email"), C.block_lists(spark, t.block_rules))
    addresses = passing.select(F.col("a").alias("email")).distinct()
    return write_out(V.unscored_addresses(addresses, t.auth_results), "addresses_to_verify")


def verify_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verify the distinct addresses, write the per-address table, and give
    every contact row the status of its address."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "verify_list")
    V.verify_addresses(t.contact_rows, t.auth_results).write.parquet(f"{out}/addresses")
    statuses = spark.read.parquet(f"{out}/addresses")
    V.attach_status(t.contact_rows, statuses).write.parquet(f"{out}/list")
    return spark.read.parquet(f"{out}/list")


def domain_auth_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MX, SPF, DKIM and DMARC flags, score and status per snapshot domain."""
    return V.domain_auth_score(Tables(spark, tables_dir).dns_records)


def _survivors(spark: SparkSession, t: Tables, cols: list[str] | None = None) -> DataFrame:
    rows = t.contact_rows if cols is None else t.contact_rows.select(*cols)
    return C.clean(rows, C.block_lists(spark, t.block_rules))


def domain_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain of the cleaned list: contacts, DNS score and status.

    Survivors per domain are the domain's distinct passing addresses.
    """
    t = Tables(spark, tables_dir)
    passing = C.passing_rows(t.contact_rows.select("email"), C.block_lists(spark, t.block_rules))
    counts = passing.select("a").distinct().groupBy(after_at("a").alias("domain")).agg(
        F.count(F.lit(1)).alias("contacts")
    )
    scores = broadcast_if_small(V.domain_auth_score(t.dns_records).select("domain", "score"))
    joined = counts.join(scores, "domain", "left")
    score = F.coalesce("score", F.lit(0)).cast("int")
    return joined.select("domain", F.col("contacts").cast("long"), score.alias("score"),
                         V.status_of(score).alias("status"))


def clean_and_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned contacts whose domain passes the DNS score threshold; written."""
    t = Tables(spark, tables_dir)
    survivors = _survivors(spark, t)
    valid = broadcast_if_small(
        V.domain_auth_score(t.dns_records).where(F.col("status") == "valid")
        .select(F.col("domain").alias("_d"), "score")
    )
    kept = survivors.join(valid, after_at("email") == F.col("_d"), "inner").select(
        *CONTACT_COLUMNS, "score"
    )
    out = new_run_dir(spark, "clean_and_verify")
    kept.write.parquet(f"{out}/verified")
    return spark.read.parquet(f"{out}/verified")


def verify_list_by_dns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact row with its domain's DNS flags, score and status.

    Writes the per-domain result table and the list with status.
    """
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "verify_list_by_dns")
    V.domain_auth_score(t.dns_records).write.parquet(f"{out}/domains")
    scores = broadcast_if_small(spark.read.parquet(f"{out}/domains"))
    rows = t.contact_rows.withColumn("_d", email_domain(normalize_address("email")))
    joined = rows.join(scores, rows["_d"] == scores["domain"], "left")
    has = F.col("email").isNotNull()

    def flag(c: str):
        return F.when(has, F.coalesce(F.col(c), F.lit(False))).alias(c)

    score = F.coalesce(F.col("score"), F.lit(0))
    result = joined.select(
        *[rows[c] for c in CONTACT_COLUMNS],
        F.when(has, V.status_of(score)).alias("status"),
        F.when(has, score).cast("int").alias("auth_score"),
        flag("mx_valid"), flag("spf_valid"), flag("dkim_valid"), flag("dmarc_valid"),
    )
    result.write.parquet(f"{out}/list")
    return spark.read.parquet(f"{out}/list")


# Reference SQL (DuckDB) for the jobs above, used by the tests.

_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY checked_at DESC, check_id DESC) AS rn
    FROM auth_results WHERE email IS NOT NULL) WHERE rn = 1
)"""

VERIFY_ADDRESSES_SQL = f"""
WITH {_LATEST},
addrs AS (SELECT DISTINCT email FROM contact_rows WHERE email IS NOT NULL)
SELECT a.email,
  CASE WHEN coalesce(l.overall_score, 0) >= 75 THEN 'valid' ELSE 'not valid' END AS status,
  coalesce(l.spf.valid, false) AS spf_valid, coalesce(l.dkim.valid, false) AS dkim_valid,
  coalesce(l.dmarc.valid, false) AS dmarc_valid, coalesce(l.mx.valid, false) AS mx_valid,
  coalesce(l.mx.smtp_check, 'unknown') AS mx_smtp_check,
  coalesce(l.overall_score, 0)::DOUBLE AS auth_score, l.error
FROM addrs a LEFT JOIN latest l ON l.email = a.email
"""

VERIFY_LIST_SQL = f"""
WITH v AS ({VERIFY_ADDRESSES_SQL})
SELECT c.*, v.status FROM contact_rows c LEFT JOIN v ON v.email = c.email
"""

_DNAME = "regexp_replace(lower(trim({x}, " + WS + ")), '\\.$', '')"

DOMAIN_AUTH_SCORE_SQL = f"""
WITH r AS (
  SELECT {_DNAME.format(x='domain')} AS d, {_DNAME.format(x='host')} AS h,
         upper(trim(rtype, {WS})) AS t, coalesce(rdata, '') AS r FROM dns_records
),
doms AS (SELECT DISTINCT d FROM r),
f AS (
  SELECT doms.d AS domain,
    EXISTS (SELECT 1 FROM r WHERE r.h = doms.d AND r.t = 'MX') AS mx_valid,
    EXISTS (SELECT 1 FROM r WHERE r.h = doms.d AND r.t = 'TXT' AND starts_with(r.r, 'v=spf1')) AS spf_valid,
    EXISTS (SELECT 1 FROM r WHERE r.t = 'TXT' AND ends_with(r.h, '._domainkey.' || doms.d)
            AND regexp_matches(r.r, '(^|;)\\s*p\\s*=\\s*[^;\\s]')) AS dkim_valid,
    EXISTS (SELECT 1 FROM r WHERE r.h = '_dmarc.' || doms.d AND r.t = 'TXT' AND starts_with(r.r, 'v=DMARC1')) AS dmarc_valid
  FROM doms
)
SELECT domain, mx_valid, spf_valid, dkim_valid, dmarc_valid,
  (25 * (mx_valid::INT + spf_valid::INT + dkim_valid::INT + dmarc_valid::INT))::INT AS score,
  CASE WHEN 25 * (mx_valid::INT + spf_valid::INT + dkim_valid::INT + dmarc_valid::INT) >= 75
       THEN 'valid' ELSE 'not valid' END AS status
FROM f
"""

_SURVIVORS = f"""
{BLOCK_LISTS_CTE}, mx AS (SELECT NULL::VARCHAR AS mx_domain WHERE false), {STAGED_CTE},
survivors AS (SELECT * FROM staged WHERE rn = 1 AND addr_stage IN ('kept', 'no_mx')),
scores AS ({DOMAIN_AUTH_SCORE_SQL})"""

DOMAIN_HEALTH_SQL = f"""
WITH {_SURVIVORS},
c AS (SELECT split_part(a, '@', 2) AS domain, count(*)::BIGINT AS contacts FROM survivors GROUP BY 1)
SELECT c.domain, c.contacts, coalesce(s.score, 0)::INT AS score,
       CASE WHEN coalesce(s.score, 0) >= 75 THEN 'valid' ELSE 'not valid' END AS status
FROM c LEFT JOIN scores s USING (domain)
"""

CLEAN_AND_VERIFY_SQL = f"""
WITH {_SURVIVORS}
SELECT {contact_cols_with('a')}, s.score
FROM survivors JOIN scores s ON s.domain = split_part(a, '@', 2) AND s.status = 'valid'
"""

VERIFY_LIST_BY_DNS_SQL = f"""
WITH scores AS ({DOMAIN_AUTH_SCORE_SQL}),
c AS (SELECT *, string_split({norm('email')}, '@')[2] AS d FROM contact_rows)
SELECT {", ".join("c." + x for x in CONTACT_COLS.split(", "))},
  CASE WHEN c.email IS NOT NULL THEN
    CASE WHEN coalesce(s.score, 0) >= 75 THEN 'valid' ELSE 'not valid' END END AS status,
  CASE WHEN c.email IS NOT NULL THEN coalesce(s.score, 0) END::INT AS auth_score,
  CASE WHEN c.email IS NOT NULL THEN coalesce(s.mx_valid, false) END AS mx_valid,
  CASE WHEN c.email IS NOT NULL THEN coalesce(s.spf_valid, false) END AS spf_valid,
  CASE WHEN c.email IS NOT NULL THEN coalesce(s.dkim_valid, false) END AS dkim_valid,
  CASE WHEN c.email IS NOT NULL THEN coalesce(s.dmarc_valid, false) END AS dmarc_valid
FROM c LEFT JOIN scores s ON s.domain = c.d
"""

ADDRESSES_TO_VERIFY_SQL = f"""
WITH {_SURVIVORS},
r AS (SELECT *, {norm('email')} AS k FROM auth_results)
SELECT s.a AS email, count(r.check_id)::BIGINT AS attempts, max(r.checked_at) AS last_checked_at,
  arg_max(CASE WHEN r.error IS NULL THEN [] ELSE [r.error] END, (r.checked_at, r.check_id))[1] AS last_error
FROM survivors s LEFT JOIN r ON r.k = s.a
GROUP BY s.a HAVING count(r.overall_score) = 0
"""
