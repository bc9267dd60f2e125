"""Analysis jobs: counts, distributions, shares, histograms and profiles of
the contact list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions.headers import resolve_column
from listwright.functions.text import is_empty_address, matches_email_format, normalize_address
from listwright.operators import analyze as A
from listwright.operators import approx as X
from listwright.operators.common import broadcast_if_small
from listwright.plans.sql_common import PATTERN, norm
from listwright.sources.tables import Tables

# Relabelling applied to the opened flag in reports.
OPENED_MAPPING_SPEC = "yes=opened, no=not opened"

# Quantiles reported for amounts.
AMOUNT_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).contact_rows


def email_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, distinct and duplicate raw addresses of the contact list."""
    return A.email_stats(_rows(spark, tables_dir))


def domain_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts per address domain, domains compared ignoring case."""
    return A.domain_counts(_rows(spark, tables_dir), fold_case=True)


def domain_counts_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts per address domain as written, case kept."""
    return A.domain_counts(_rows(spark, tables_dir), fold_case=False)


def top_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent domains, ignoring case, ties by domain."""
    return A.top_n(A.domain_counts(_rows(spark, tables_dir), fold_case=True), "domain", 10)


def distinct_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalized domains with the first row id and the row count."""
    return A.distinct_domains(_rows(spark, tables_dir))


def top_values_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten relabelled values of the opened flag with their share."""
    mapping = A.parse_label_mapping(OPENED_MAPPING_SPEC)
    return A.top_values_share(_rows(spark, tables_dir), "opened", mapping)


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty equal-width bins over amount, empty bins kept."""
    return A.histogram(_rows(spark, tables_dir), "amount", 20)


def open_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per industry: rows, flagged rows, 'yes' rows and the open rate."""
    return A.open_rate(_rows(spark, tables_dir), "industry", "opened")


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per industry value, compared exactly."""
    return A.category_counts(_rows(spark, tables_dir), "industry")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows, rows with an industry and distinct industries."""
    return A.split_summary(_rows(spark, tables_dir), "industry")


def profile_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: distinct values, split suitability, first five samples."""
    return A.profile_columns(_rows(spark, tables_dir), "row_id", 5)


def analyze_list(spark: SparkSession, tables_dir: str, email: str = "email",
                 columns: tuple[str, ...] = ("opened", "amount")) -> DataFrame:
    """One report: address stats, domains, and per chosen column either the
    top relabelled values (text) or a histogram (numbers).

    Absent columns are skipped.
    """
    rows = _rows(spark, tables_dir)
    col = resolve_column(rows.columns, email)
    null_d = F.lit(None).cast("double")
    stats = A.email_stats(rows, col)
    parts = [
        stats.select(F.explode(F.array(*[
            F.struct(F.lit(k).alias("item"), F.col(k).alias("count"))
            for k in ("total_emails", "unique_emails", "duplicates")
        ])).alias("s")).select(
            F.lit("stats").alias("section"), "s.item", F.col("s.count").cast("long").alias("count"),
            null_d.alias("pct"), null_d.alias("lo"), null_d.alias("hi"),
        ),
        A.domain_counts(rows, col, fold_case=True).select(
            F.lit("domains").alias("section"), F.col("domain").alias("item"), "count",
            null_d.alias("pct"), null_d.alias("lo"), null_d.alias("hi"),
        ),
    ]
    types = dict(rows.dtypes)
    for c in columns:
        if c not in types:
            continue
        if types[c] == "string":
            mapping = A.parse_label_mapping(OPENED_MAPPING_SPEC if c == "opened" else None)
            parts.append(A.top_values_share(rows, c, mapping).select(
                F.lit(c).alias("section"), F.col("value").alias("item"), "count", "pct",
                null_d.alias("lo"), null_d.alias("hi"),
            ))
        else:
            parts.append(A.histogram(rows, c, 20).select(
                F.lit(c).alias("section"), F.col("bin").cast("string").alias("item"), "count",
                null_d.alias("pct"), "lo", "hi",
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_email_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count and estimated distinct raw addresses."""
    return X.approx_email_stats(_rows(spark, tables_dir))


def approx_top_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated ten most frequent domains, from one bounded-memory sketch."""
    return X.approx_top_domains(_rows(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of amount."""
    return X.approx_quantiles(_rows(spark, tables_dir), "amount", AMOUNT_QUANTILES)


def approx_distinct_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalized addresses per domain, sketched for large domains."""
    return X.approx_distinct_by_domain(_rows(spark, tables_dir))


# Reference SQL (DuckDB) for the exact jobs above, used by the tests.

EMAIL_STATS_SQL = """
SELECT count(*)::BIGINT AS total_emails, count(DISTINCT email)::BIGINT AS unique_emails,
       (count(*) - count(DISTINCT email))::BIGINT AS duplicates
FROM contact_rows
"""

DOMAIN_DISTRIBUTION_SQL = """
SELECT lower(string_split(email, '@')[2]) AS domain, count(*)::BIGINT AS count
FROM contact_rows WHERE string_split(email, '@')[2] IS NOT NULL GROUP BY 1
"""

DOMAIN_COUNTS_RAW_SQL = """
SELECT string_split(email, '@')[2] AS domain, count(*)::BIGINT AS count
FROM contact_rows WHERE string_split(email, '@')[2] IS NOT NULL GROUP BY 1
"""

TOP_DOMAINS_SQL = f"""
WITH c AS ({DOMAIN_DISTRIBUTION_SQL})
SELECT (row_number() OVER (ORDER BY count DESC, domain))::INT AS rank, domain, count
FROM c ORDER BY count DESC, domain LIMIT 10
"""

DISTINCT_DOMAINS_SQL = f"""
SELECT string_split({norm('email')}, '@')[2] AS domain, min(row_id) AS first_row_id,
       count(*)::BIGINT AS rows
FROM contact_rows WHERE string_split({norm('email')}, '@')[2] IS NOT NULL GROUP BY 1
"""

TOP_VALUES_SHARE_SQL = """
WITH v AS (
  SELECT CASE opened WHEN 'yes' THEN 'opened' WHEN 'no' THEN 'not opened' ELSE opened END AS value
  FROM contact_rows WHERE opened IS NOT NULL
),
c AS (SELECT value, count(*)::BIGINT AS count FROM v GROUP BY 1 ORDER BY count DESC, value LIMIT 10)
SELECT value, count, count * 100.0 / sum(count) OVER () AS pct FROM c
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT amount::DOUBLE AS x FROM contact_rows WHERE amount IS NOT NULL),
m0 AS (SELECT min(x) AS a, max(x) AS b FROM v),
m AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo,
             CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi FROM m0 WHERE a IS NOT NULL),
w AS (SELECT lo, (hi - lo) / 20 AS w FROM m),
e AS (SELECT i, lo + i * w AS edge FROM w, range(20) t(i)),
b AS (SELECT (SELECT count(*) FROM e WHERE e.edge <= v.x) - 1 AS bin FROM v),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT e.i::INT AS bin, w.lo + e.i * w.w AS lo, w.lo + (e.i + 1) * w.w AS hi,
       coalesce(c.n, 0)::BIGINT AS count
FROM e CROSS JOIN w LEFT JOIN c ON c.bin = e.i
"""

OPEN_RATE_BY_CATEGORY_SQL = f"""
SELECT industry, count(*)::BIGINT AS rows, count(opened)::BIGINT AS flagged,
       count_if({norm('opened')} = 'yes')::BIGINT AS opened_yes,
       count_if({norm('opened')} = 'yes') / nullif(count(opened), 0)::DOUBLE AS open_rate
FROM contact_rows WHERE industry IS NOT NULL GROUP BY industry
"""

CATEGORY_COUNTS_SQL = """
SELECT industry, count(*)::BIGINT AS count FROM contact_rows
WHERE industry IS NOT NULL GROUP BY industry
"""

SPLIT_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS original_rows, count(industry)::BIGINT AS rows_with_category,
       count(DISTINCT industry)::BIGINT AS categories
FROM contact_rows
"""

_PROFILE_COLUMNS = [
    "row_id", "sheet_id", "row_idx", "email", "alt_email", "first_name", "last_name", "phone",
    "company", "industry", "opened", "amount", "signup_at", "received_at", "notes",
]
_TEXT_COLUMNS = {"email", "alt_email", "first_name", "last_name", "phone", "company", "industry",
                 "opened", "notes"}

PROFILE_FILE_SQL = f"""
WITH u AS (
  UNPIVOT (SELECT row_id AS _ord, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _PROFILE_COLUMNS)}
           FROM contact_rows)
  ON {", ".join(_PROFILE_COLUMNS)} INTO NAME col VALUE val
),
firsts AS (SELECT col, val, min(_ord) AS f FROM u GROUP BY col, val),
d AS (SELECT col, count(*) AS n FROM firsts GROUP BY col),
s AS (
  SELECT col, list(val ORDER BY f, val) AS samples FROM (
    SELECT *, row_number() OVER (PARTITION BY col ORDER BY f, val) AS rn FROM firsts
  ) WHERE rn <= 5 GROUP BY col
),
pos AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(_PROFILE_COLUMNS))}) t(col, position)),
n AS (SELECT count(*) AS n FROM contact_rows)
SELECT pos.col AS "column", pos.position::INT AS position, n.n::BIGINT AS rows,
       {len(_PROFILE_COLUMNS)}::INT AS columns, coalesce(d.n, 0)::BIGINT AS "distinct",
       (coalesce(d.n, 0) > 2 AND coalesce(d.n, 0) < 0.5 * n.n) AS suggested,
       CASE WHEN pos.col IN ({", ".join(f"'{c}'" for c in sorted(_TEXT_COLUMNS))})
            THEN coalesce(s.samples, []::VARCHAR[]) END AS samples
FROM pos CROSS JOIN n LEFT JOIN d ON d.col = pos.col LEFT JOIN s ON s.col = pos.col
"""

ANALYZE_LIST_SQL = f"""
WITH st AS ({EMAIL_STATS_SQL}),
dom AS ({DOMAIN_DISTRIBUTION_SQL}),
op AS ({TOP_VALUES_SHARE_SQL}),
am AS ({HISTOGRAM_SQL})
SELECT 'stats' AS section, 'total_emails' AS item, total_emails AS count, NULL::DOUBLE AS pct,
       NULL::DOUBLE AS lo, NULL::DOUBLE AS hi FROM st
UNION ALL SELECT 'stats', 'unique_emails', unique_emails, NULL, NULL, NULL FROM st
UNION ALL SELECT 'stats', 'duplicates', duplicates, NULL, NULL, NULL FROM st
UNION ALL SELECT 'domains', domain, count, NULL, NULL, NULL FROM dom
UNION ALL SELECT 'opened', value, count, pct, NULL, NULL FROM op
UNION ALL SELECT 'amount', CAST(bin AS VARCHAR), count, NULL, lo, hi FROM am
"""


def upload_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad addresses per uploader and upload month, with subtotals and the total.

    Rows are first counted per group and address, so an address that fills much of the list
    is one row per group from then on, and a subtotal counts each address once.
    """
    t = Tables(spark, tables_dir)
    sheets = t.sheets.select("sheet_id", "uploader", F.trunc("uploaded_at", "month").alias("month"))
    rows = t.contact_rows.select("sheet_id", normalize_address("email").alias("a")).join(
        broadcast_if_small(sheets), "sheet_id")
    kind = F.when(is_empty_address("a"), "missing").when(~matches_email_format("a"), "malformed").otherwise("address")
    counted = rows.select("uploader", "month", kind.alias("kind"), "a").select(
        "uploader", "month", "kind", F.when(F.col("kind") == "address", F.col("a")).alias("a")).groupBy(
        "uploader", "month", "kind", "a").agg(F.count(F.lit(1)).alias("n"))
    levels = F.expr("""inline(array(
        named_struct('level', 'uploader_month', 'by_uploader', uploader, 'by_month', month),
        named_struct('level', 'uploader', 'by_uploader', uploader, 'by_month', CAST(NULL AS DATE)),
        named_struct('level', 'month', 'by_uploader', CAST(NULL AS STRING), 'by_month', month),
        named_struct('level', 'total', 'by_uploader', CAST(NULL AS STRING), 'by_month', CAST(NULL AS DATE))))""")
    group = ["level", "by_uploader", "by_month"]
    found = counted.select(levels, "kind", "a", "n").groupBy(*group, "kind", "a").agg(F.sum("n").alias("n"))

    reasons = ["bounced", "unsubscribed", "complained"]
    reported = t.suppressions.select(F.explode(F.array(*[
        F.struct(normalize_address(c).alias("a"), F.lit(c).alias("reason")) for c in reasons])).alias("r")).where(
        "r.a IS NOT NULL").groupBy(F.col("r.a").alias("a")).agg(
        *[F.bool_or(F.col("r.reason") == c).alias(c) for c in reasons])
    addresses = F.count("a")
    return found.join(reported, "a", "left").groupBy(*group).agg(
        F.sum("n").alias("rows"),
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(k)
          for k in ("missing", "malformed")],
        addresses.alias("addresses"),
        (F.coalesce(F.sum(F.when(F.col("kind") == "address", F.col("n"))), F.lit(0)) - addresses).alias("repeats"),
        *[F.count_if(c).alias(c) for c in reasons],
    ).withColumnsRenamed({"by_uploader": "uploader", "by_month": "month"})


UPLOAD_QUALITY_SQL = f"""
WITH r AS (
  SELECT uploader, date_trunc('month', uploaded_at)::DATE AS month, {norm('email')} AS a
  FROM contact_rows JOIN sheets USING (sheet_id)
),
k AS (
  SELECT uploader, month, a IS NULL OR a IN ('', 'nan') AS missing,
         NOT missing AND NOT regexp_full_match(a, {PATTERN}) AS malformed,
         CASE WHEN NOT missing AND NOT malformed THEN a END AS a
  FROM r
)
SELECT CASE grouping(uploader, month) WHEN 0 THEN 'uploader_month' WHEN 1 THEN 'uploader'
            WHEN 2 THEN 'month' ELSE 'total' END AS level,
  uploader, month, count(*)::BIGINT AS rows, count_if(missing)::BIGINT AS missing,
  count_if(malformed)::BIGINT AS malformed, count(DISTINCT a)::BIGINT AS addresses,
  (count(a) - count(DISTINCT a))::BIGINT AS repeats,
  count(DISTINCT a) FILTER (a IN (SELECT {norm('bounced')} FROM suppressions))::BIGINT AS bounced,
  count(DISTINCT a) FILTER (a IN (SELECT {norm('unsubscribed')} FROM suppressions))::BIGINT AS unsubscribed,
  count(DISTINCT a) FILTER (a IN (SELECT {norm('complained')} FROM suppressions))::BIGINT AS complained
FROM k GROUP BY CUBE (uploader, month) HAVING count(*) > 0
"""
