"""Cleaning jobs: clean a list, count what each stage removed, tag outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions import rules
from listwright.functions.text import after_at, email_domain, normalize_address
from listwright.operators import clean as C
from listwright.operators.analyze import top_n
from listwright.operators.common import broadcast_if_small, drop_copies, keep_first, write_out
from listwright.operators.typos import suggest_domains
from listwright.plans.sql_common import (
    BLOCK_LISTS_CTE, MX_CTE, PATTERN, STAGED_CTE, contact_cols_with, norm,
)
from listwright.session import new_run_dir
from listwright.sources.files import read_csv_lists, write_csv
from listwright.sources.tables import CONTACT_COLUMNS, SCHEMAS, Tables

SUMMARY_COLUMNS = [
    "original_count", "empty_removed", "duplicates_removed", "invalid_format",
    "disposable_emails", "role_based_emails", "invalid_domains", "final_count",
    "retention_rate",
]


def _lists(spark: SparkSession, t: Tables) -> DataFrame:
    return C.block_lists(spark, t.block_rules)


def clean_list(spark: SparkSession, tables_dir: str, output_format: str = "parquet") -> DataFrame:
    """Clean the whole contact list and write the survivors and the summary.

    Survivors (one per normalized address, the first row in list order) go to
    `survivors/` as a Parquet table, or as CSV with a header when
    `output_format` is 'csv'; the stage counters go to `summary/` beside them.
    """
    if output_format not in ("parquet", "csv"):
        raise ValueError(f"output_format must be 'parquet' or 'csv', not {output_format!r}")
    t = Tables(spark, tables_dir)
    rows, lists = t.contact_rows, _lists(spark, t)
    out = new_run_dir(spark, "clean_list")
    survivors = C.clean(rows, lists)
    if output_format == "csv":
        write_csv(survivors, f"{out}/survivors")
    else:
        survivors.write.parquet(f"{out}/survivors")
    summary = C.cleaning_summary(rows, lists)
    summary.withColumn("invalid_domains", F.lit(None).cast("long")).select(
        *SUMMARY_COLUMNS
    ).write.parquet(f"{out}/summary")
    if output_format == "csv":
        return read_csv_lists(spark, f"{out}/survivors", SCHEMAS["contact_rows"], null_tokens=())
    return spark.read.parquet(f"{out}/survivors")


def clean_list_with_mx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the list, then keep addresses whose domain has an MX record."""
    t = Tables(spark, tables_dir)
    rows, lists = t.contact_rows, _lists(spark, t)
    mx = C.mx_domains(t.dns_records)
    out = new_run_dir(spark, "clean_list_with_mx")
    C.clean(rows, lists, mx).write.parquet(f"{out}/survivors")
    C.cleaning_summary(rows, lists, mx).select(*SUMMARY_COLUMNS).write.parquet(
        f"{out}/summary"
    )
    return spark.read.parquet(f"{out}/survivors")


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage counters of the full cleaning, MX stage included, and retention."""
    t = Tables(spark, tables_dir)
    lists = _lists(spark, t)
    return C.cleaning_summary(t.contact_rows, lists, C.mx_domains(t.dns_records)).select(
        *SUMMARY_COLUMNS
    )


def cleaning_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each row id with the stage that drops it; quarantine dropped rows."""
    t = Tables(spark, tables_dir)
    lists = _lists(spark, t)
    out = new_run_dir(spark, "cleaning_outcomes")
    tagged = C.cleaning_outcomes(t.contact_rows, lists, C.mx_domains(t.dns_records))
    tagged.write.parquet(f"{out}/outcomes")
    result = spark.read.parquet(f"{out}/outcomes")
    dropped = result.where(F.col("outcome") != "kept").select(
        "row_id", F.col("outcome").alias("reason")
    )
    quarantine = t.contact_rows.join(dropped, "row_id")
    quarantine.write.parquet(f"{out}/quarantine")
    return result


def cleaning_summary_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning counters per uploaded file, each file cleaned on its own."""
    t = Tables(spark, tables_dir)
    lists = _lists(spark, t)
    sheets = t.sheets.select("sheet_id", "file_id")
    rows = t.contact_rows.select("sheet_id", "email").join(broadcast_if_small(sheets), "sheet_id")
    counts = C.cleaning_summary_by(rows, lists, ["file_id"])
    names = t.sheets.groupBy("file_id").agg(F.min("file_name").alias("file_name"))
    return counts.join(names, "file_id", "left").select(
        "file_id", "file_name", "original_count", "empty_removed", "duplicates_removed",
        "invalid_format", "disposable_emails", "role_based_emails", "final_count",
        "retention_rate",
    )


def block_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by each blocked domain and role name, zeros included."""
    t = Tables(spark, tables_dir)
    return C.rule_hits(t.contact_rows, _lists(spark, t))


def quick_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After cleaning, the ten domains that hold the most surviving contacts.

    Every passing address survives exactly once, so the survivors of a domain
    are its distinct passing addresses: a hash aggregation, with no need to
    find each address's first row.
    """
    t = Tables(spark, tables_dir)
    passing = C.passing_rows(t.contact_rows.select("email"), _lists(spark, t))
    counts = passing.select("a").distinct().groupBy(after_at("a").alias("domain")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return top_n(counts, "domain", 10)


def filter_mx_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact rows whose address domain has an MX record; no other cleaning."""
    t = Tables(spark, tables_dir)
    mx = broadcast_if_small(C.mx_domains(t.dns_records))
    rows = t.contact_rows
    dom = email_domain(normalize_address("email"))
    return rows.join(mx, dom == F.col("mx_domain"), "left_semi").select(*CONTACT_COLUMNS)


def correct_domain_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains that can't receive mail, each with the working one that was most likely meant.

    The contact rows concerned are written to `corrected/`, with `corrected_email` beside the
    address as it was given.
    """
    t = Tables(spark, tables_dir)
    rows = t.contact_rows.withColumn("_a", normalize_address("email"))
    rows = rows.withColumn("_domain", email_domain("_a"))
    counts = write_out(rows.where("_domain <> ''").groupBy(F.col("_domain").alias("domain")).agg(
        F.count(F.lit(1)).alias("contacts")), "typo-counts")
    found = write_out(suggest_domains(counts, C.mx_domains(t.dns_records)), "typo-suggestions")
    parts = F.split("_a", "@")
    corrected = F.array_join(F.concat(F.array(parts[0], F.col("suggestion")),
                                      F.slice(parts, F.lit(3), F.size(parts))), "@")
    out = new_run_dir(spark, "correct_domain_typos")
    rows.join(broadcast_if_small(found), F.col("_domain") == F.col("domain")).select(
        *CONTACT_COLUMNS, corrected.alias("corrected_email")).write.parquet(f"{out}/corrected")
    return found


__all__ = [
    "correct_domain_typos",
    "clean_list", "clean_list_with_mx", "cleaning_summary", "cleaning_outcomes",
    "cleaning_summary_by_file", "block_rule_hits", "quick_clean", "filter_mx_domains",
]


# Reference SQL (DuckDB) for the jobs above, used by the tests.

CLEAN_LIST_SQL = f"""
WITH {BLOCK_LISTS_CTE}, {MX_CTE}, {STAGED_CTE}
SELECT {contact_cols_with('a')} FROM staged
WHERE rn = 1 AND addr_stage IN ('kept', 'no_mx')
"""

CLEAN_LIST_WITH_MX_SQL = f"""
WITH {BLOCK_LISTS_CTE}, {MX_CTE}, {STAGED_CTE}
SELECT {contact_cols_with('a')} FROM staged WHERE rn = 1 AND addr_stage = 'kept'
"""

CLEANING_SUMMARY_SQL = f"""
WITH {BLOCK_LISTS_CTE}, {MX_CTE}, {STAGED_CTE},
charged AS (
  SELECT CASE WHEN addr_stage = 'empty' THEN 'empty' WHEN rn > 1 THEN 'duplicate'
              ELSE addr_stage END AS stage FROM staged
)
SELECT count(*)::BIGINT AS original_count,
  count_if(stage = 'empty')::BIGINT AS empty_removed,
  count_if(stage = 'duplicate')::BIGINT AS duplicates_removed,
  count_if(stage = 'format')::BIGINT AS invalid_format,
  count_if(stage = 'disposable')::BIGINT AS disposable_emails,
  count_if(stage = 'role')::BIGINT AS role_based_emails,
  count_if(stage = 'no_mx')::BIGINT AS invalid_domains,
  count_if(stage = 'kept')::BIGINT AS final_count,
  round_even(count_if(stage = 'kept') * 100.0 / nullif(count(*), 0), 1) AS retention_rate
FROM charged
"""

CLEANING_SUMMARY_BY_FILE_SQL = f"""
WITH {BLOCK_LISTS_CTE}, mx AS (SELECT NULL::VARCHAR AS mx_domain WHERE false),
keyed AS (
  SELECT c.*, s.file_id, {norm('c.email')} AS a
  FROM contact_rows c JOIN sheets s USING (sheet_id)
),
staged AS (
  SELECT *,
    CASE WHEN a IS NULL OR a IN ('', 'nan') THEN 'empty'
         WHEN NOT regexp_full_match(a, {PATTERN}) THEN 'format'
         WHEN split_part(a, '@', 2) IN (SELECT value FROM lists WHERE kind = 'disposable') THEN 'disposable'
         WHEN split_part(a, '@', 1) IN (SELECT value FROM lists WHERE kind = 'role') THEN 'role'
         ELSE 'kept' END AS addr_stage,
    row_number() OVER (PARTITION BY file_id, a ORDER BY row_id) AS rn
  FROM keyed
),
charged AS (
  SELECT file_id, CASE WHEN addr_stage = 'empty' THEN 'empty' WHEN rn > 1 THEN 'duplicate'
              ELSE addr_stage END AS stage FROM staged
),
names AS (SELECT file_id, min(file_name) AS file_name FROM sheets GROUP BY file_id)
SELECT file_id, file_name, count(*)::BIGINT AS original_count,
  count_if(stage = 'empty')::BIGINT AS empty_removed,
  count_if(stage = 'duplicate')::BIGINT AS duplicates_removed,
  count_if(stage = 'format')::BIGINT AS invalid_format,
  count_if(stage = 'disposable')::BIGINT AS disposable_emails,
  count_if(stage = 'role')::BIGINT AS role_based_emails,
  count_if(stage = 'kept')::BIGINT AS final_count,
  round_even(count_if(stage = 'kept') * 100.0 / count(*), 1) AS retention_rate
FROM charged JOIN names USING (file_id) GROUP BY file_id, file_name
"""

BLOCK_RULE_HITS_SQL = f"""
WITH {BLOCK_LISTS_CTE}, mx AS (SELECT NULL::VARCHAR AS mx_domain WHERE false), {STAGED_CTE},
firsts AS (SELECT a, addr_stage FROM staged WHERE rn = 1 AND addr_stage IN ('disposable', 'role'))
SELECT l.kind, l.value, count(f.a)::BIGINT AS rows
FROM lists l LEFT JOIN firsts f
  ON f.addr_stage = l.kind
 AND l.value = CASE WHEN l.kind = 'disposable' THEN split_part(f.a, '@', 2)
                    ELSE split_part(f.a, '@', 1) END
GROUP BY l.kind, l.value
"""

QUICK_CLEAN_SQL = f"""
WITH {BLOCK_LISTS_CTE}, mx AS (SELECT NULL::VARCHAR AS mx_domain WHERE false), {STAGED_CTE},
counts AS (
  SELECT split_part(a, '@', 2) AS domain, count(*)::BIGINT AS count
  FROM staged WHERE rn = 1 AND addr_stage IN ('kept', 'no_mx') GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY count DESC, domain))::INT AS rank, domain, count
FROM counts ORDER BY count DESC, domain LIMIT 10
"""

FILTER_MX_DOMAINS_SQL = f"""
WITH {MX_CTE}
SELECT * FROM contact_rows
WHERE string_split({norm('email')}, '@')[2]
      IN (SELECT mx_domain FROM mx)
"""

CLEANING_OUTCOMES_SQL = f"""
WITH {BLOCK_LISTS_CTE}, {MX_CTE},
ids AS (SELECT row_id, any_value(email) AS raw, count(*)::BIGINT AS copies
        FROM contact_rows GROUP BY row_id),
k AS (SELECT *, {norm('raw')} AS a,
             CASE WHEN {norm('raw')} IS NULL OR {norm('raw')} IN ('', 'nan') THEN NULL
                  ELSE {norm('raw')} END AS k FROM ids),
firsts AS (SELECT k, min(row_id) AS row_id FROM k WHERE k IS NOT NULL GROUP BY k),
staged AS (
  SELECT k, row_id,
    CASE WHEN NOT regexp_full_match(k, {PATTERN}) THEN 'format'
         WHEN split_part(k, '@', 2) IN (SELECT value FROM lists WHERE kind = 'disposable') THEN 'disposable'
         WHEN split_part(k, '@', 1) IN (SELECT value FROM lists WHERE kind = 'role') THEN 'role'
         WHEN split_part(k, '@', 2) NOT IN (SELECT mx_domain FROM mx) THEN 'no_mx'
         ELSE 'kept' END AS stage
  FROM firsts
)
SELECT k.row_id, k.a AS email,
       CASE WHEN k.k IS NULL THEN 'empty' WHEN s.stage IS NULL THEN 'duplicate' ELSE s.stage END
         AS outcome,
       k.copies
FROM k LEFT JOIN staged s ON s.k = k.k AND s.row_id = k.row_id
"""


def recover_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An address for each contact row whose own can't be used: its second address, or the
    one in the latest row of the same person (names and phone digits agree).

    Writes the whole list, exact copies once, with the recovered addresses filled in.
    """
    t = Tables(spark, tables_dir)
    lists = C.block_lists(spark, t.block_rules)
    rows = drop_copies(t.contact_rows)
    for column, out in (("email", "_email"), ("alt_email", "_alt")):
        usable = F.col("check").isNull() & ~F.col("a").isin(*rules.PLACEHOLDER_ADDRESSES)
        rows = C.row_checks(rows, lists, column).withColumn(out, F.when(usable, F.col("a"))).drop("a", "check")
    first, last = normalize_address("first_name"), normalize_address("last_name")
    digits = F.regexp_replace("phone", "[^0-9]", "")
    known = (first != "") & (last != "") & (F.length(digits) >= 7) & digits.rlike("[1-9]")
    rows = write_out(rows.withColumn("_person", F.when(known, F.struct(
        first.alias("first"), last.alias("last"), digits.alias("phone")))), "recover_addresses")
    latest = write_out(keep_first(rows.where("_person IS NOT NULL AND _email IS NOT NULL"), ["_person"],
                                  [F.desc("row_id")]).select("_person", F.col("_email").alias("_other"),
                                                             F.col("row_id").alias("_from")), "recover_addresses")
    # Only rows that need another row's address are joined; all others stay where they are.
    needed = rows.where("_email IS NULL")
    asks = F.col("_alt").isNull() & F.col("_person").isNotNull()
    found = write_out(needed.where(asks).join(latest, "_person", "left").unionByName(
        needed.where(~asks), allowMissingColumns=True), "recover_addresses")
    recovered = F.coalesce("_alt", "_other")
    columns = t.contact_rows.columns
    rows.where("_email IS NOT NULL").select(*columns).unionByName(found.select(*[
        F.coalesce(recovered, "email").alias(c) if c == "email" else F.col(c) for c in columns])).write.parquet(
        new_run_dir(spark, "recovered_list"))
    return found.select(
        "row_id", "email", recovered.alias("recovered"),
        F.when(F.col("_alt").isNotNull(), "alt_email").when(F.col("_other").isNotNull(), "person").alias("source"),
        F.when(F.col("_alt").isNull(), F.col("_from")).alias("source_row_id"))


def _usable_sql(x: str) -> str:
    a = norm(x)
    return f"""CASE WHEN regexp_full_match({a}, {PATTERN}) AND {a} <> 'unknown@placeholder.example'
      AND split_part({a}, '@', 2) NOT IN (SELECT value FROM lists WHERE kind = 'disposable')
      AND split_part({a}, '@', 1) NOT IN (SELECT value FROM lists WHERE kind = 'role') THEN {a} END"""


RECOVER_ADDRESSES_SQL = f"""
WITH {BLOCK_LISTS_CTE},
r AS (
  SELECT DISTINCT row_id, email, {_usable_sql('email')} AS own, {_usable_sql('alt_email')} AS alt,
    {norm('first_name')} AS f, {norm('last_name')} AS l, regexp_replace(phone, '[^0-9]', '', 'g') AS p
  FROM contact_rows
),
latest AS (
  SELECT f, l, p, arg_max(own, row_id) AS other, max(row_id) AS from_row FROM r
  WHERE own IS NOT NULL AND f <> '' AND l <> '' AND length(p) >= 7 AND regexp_matches(p, '[1-9]') GROUP BY ALL
)
SELECT row_id, email, coalesce(alt, other) AS recovered,
  CASE WHEN alt IS NOT NULL THEN 'alt_email' WHEN other IS NOT NULL THEN 'person' END AS source,
  CASE WHEN alt IS NULL THEN from_row END AS source_row_id
FROM r LEFT JOIN latest USING (f, l, p) WHERE own IS NULL
"""

