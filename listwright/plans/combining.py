"""Combining and catalogue jobs: combine lists, refine workbooks, read sheet
headers, validate uploads, find cross-file duplicates, keep a master table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions import headers as H
from listwright.functions import rules
from listwright.functions.text import normalize_address, strip_ws
from listwright.operators import clean as C
from listwright.operators import combine as K
from listwright.operators import master as MS
from listwright.operators.common import broadcast_if_small, distributed_rank, read_if_written, running_total
from listwright.plans.sql_common import (
    BLOCK_LISTS_CTE, PATTERN, STAGED_CTE, WS, contact_cols_with, norm,
)
from listwright.session import new_run_dir
from listwright.sources.tables import Tables


def combine_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine all CSV and workbook lists and drop duplicate addresses ignoring
    case and surrounding space, keeping the first row; write the result."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "combine_files")
    K.combine(t.contact_rows, t.sheets, rules.COMBINE_FORMATS).write.parquet(f"{out}/combined")
    return spark.read.parquet(f"{out}/combined")


def refine_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine, coalesce address columns, dedupe ignoring case, keep valid."""
    t = Tables(spark, tables_dir)
    return K.refine_strict(t.contact_rows, t.sheets, rules.COMBINE_FORMATS)


def refine_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine each workbook file: stack sheets, exact dedupe on the address.

    Writes one output folder per file (`file_id=...`) and a table of the
    files that failed for lack of an address column.
    """
    t = Tables(spark, tables_dir)
    refined, failed = K.refine_workbooks(t.contact_rows, t.sheets, rules.WORKBOOK_FORMATS)
    out = new_run_dir(spark, "refine_workbook")
    failed.write.parquet(f"{out}/failed")
    # One file per workbook folder: a workbook's rows are bounded by its sheets.
    refined.withColumn("_file", F.col("file_id")).repartition("_file").write.partitionBy(
        "_file").parquet(f"{out}/refined")
    return spark.read.parquet(f"{out}/refined").drop("_file")


def coalesce_email_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct row id, the first non-empty of email and alt_email."""
    rows = Tables(spark, tables_dir).contact_rows.select("row_id", "email", "alt_email")
    address, source = K.first_nonempty("email", "alt_email")
    # Rows sharing a row id are exact copies: distinct keeps one of each.
    return rows.distinct().select("row_id", address.alias("address"), source.alias("source"))


def detect_email_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet, the header label holding the addresses and its position."""
    s = Tables(spark, tables_dir).sheets
    idx = H.email_label_index("header")
    return s.select("sheet_id", F.when(idx.isNotNull(), F.get("header", idx)).alias("email_column"),
                    idx.cast("int").alias("position"))


def resolve_email_column(spark: SparkSession, tables_dir: str,
                         requested: str = "email") -> DataFrame:
    """Per sheet, resolve a requested address column: exact, case, or alias."""
    s = Tables(spark, tables_dir).sheets
    r = H.resolve_label("header", requested)
    return s.select("sheet_id", "header", r.alias("r")).select(
        "sheet_id", "header", F.col("r.label").alias("email_column"),
        F.col("r.match").alias("match"),
    ).select(
        "sheet_id", "email_column", "match",
        F.when(F.col("email_column").isNull(),
               F.concat(F.lit("no email column; columns: "), F.array_join("header", ", ")))
        .alias("error"),
    )


def detect_category_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet, the first label naming an industry-like category."""
    s = Tables(spark, tables_dir).sheets
    return s.select("sheet_id", H.category_label("header").alias("category_column"))


def validate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept each sheet or give the first reason to reject it; write the
    rejections and the accepted sheet ids for later jobs."""
    t = Tables(spark, tables_dir)
    counts = t.contact_rows.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("rows"))
    s = t.sheets.select("sheet_id", "file_id", "file_format",
                        H.email_label("header").alias("email_column"))
    joined = s.join(counts, "sheet_id", "left").withColumn(
        "rows", F.coalesce("rows", F.lit(0)).cast("long")
    )
    status = (
        F.when(~F.coalesce(F.col("file_format").isin(*rules.READABLE_FORMATS), F.lit(False)),
               F.lit("unsupported_format"))
        .when(F.col("email_column").isNull(), F.lit("no_email_column"))
        .when(F.col("rows") == 0, F.lit("empty"))
        .otherwise(F.lit("accepted"))
    )
    result = joined.select("sheet_id", "file_id", "file_format", "email_column", "rows",
                           status.alias("status"))
    out = new_run_dir(spark, "validate_uploads")
    result.write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.where(F.col("status") != "accepted").write.parquet(f"{out}/rejected")
    checked.where(F.col("status") == "accepted").select("sheet_id").write.parquet(f"{out}/accepted")
    return checked


def cross_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses found in two or more uploaded files, with files, rows and
    the first row id."""
    t = Tables(spark, tables_dir)
    a = normalize_address("email")
    files = broadcast_if_small(t.sheets.select("sheet_id", "file_id"))
    rows = t.contact_rows.select("row_id", "sheet_id", a.alias("address")).where(
        F.col("address").isNotNull() & (F.col("address") != "")
    ).join(files, "sheet_id")
    return rows.groupBy("address").agg(
        F.count_distinct("file_id").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.min("row_id").alias("first_row_id"),
    ).where(F.col("files") >= 2)


def new_addresses_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file, in order of upload: its rows and distinct addresses, those that
    no earlier file had, and how many the whole list then holds."""
    t = Tables(spark, tables_dir)
    files = t.sheets.groupBy("file_id").agg(F.min("uploaded_at").alias("uploaded_at"))
    sheets = t.sheets.select("sheet_id", "file_id").distinct().join(files, "file_id")
    held = t.contact_rows.select("sheet_id", normalize_address("email").alias("address")).join(
        broadcast_if_small(sheets), "sheet_id"
    ).groupBy("uploaded_at", "file_id", "address").agg(F.count(F.lit(1)).alias("rows"))
    known = F.coalesce(F.col("address") != "", F.lit(False))
    sizes = held.groupBy("file_id").agg(F.sum("rows").alias("rows"), F.count_if(known).alias("addresses"))
    first = held.where(known).groupBy("address").agg(
        F.min(F.struct("uploaded_at", "file_id")).alias("first"))
    new = first.groupBy("first.file_id").agg(F.count(F.lit(1)).alias("new_addresses"))
    counted = files.join(sizes, "file_id", "left").join(new, "file_id", "left").fillna(0).select(
        "file_id", "uploaded_at", "rows", "addresses", "new_addresses")
    return running_total(counted, ["uploaded_at", "file_id"], "new_addresses", "total_addresses")


def upsert_contact_master(spark: SparkSession, tables_dir: str, batches: int = 4,
                          state_dir: str | None = None) -> DataFrame:
    """Keep a master table keyed by normalized address, merging uploaded
    sheets in sheet order, `batches` groups of consecutive sheets at a time.

    One pass over the rows checks every pending row, writes the failures to a
    quarantine folder per batch and reduces the passing rows to per-batch,
    per-address partials. Batches are then folded in order: each fold merges
    the previous master version with one batch's partials, writes a new
    version and logs the batch. A restart (same `state_dir`) skips logged
    batches, so re-running a batch leaves the table unchanged.
    """
    t = Tables(spark, tables_dir)
    lists = C.block_lists(spark, t.block_rules)
    state_dir = state_dir or new_run_dir(spark, "upsert_contact_master")
    log_path = f"{state_dir}/log"

    # Sheets uploaded since the last run form new batches after the known ones.
    plan_path = f"{state_dir}/batches"
    planned = read_if_written(spark, plan_path)
    new, last = t.sheets.select("sheet_id").distinct(), -1
    if planned is not None:
        new = new.join(planned, "sheet_id", "left_anti")
        last = planned.agg(F.max("batch")).first()[0]
    count = new.count()
    if count:
        per_batch = -(-count // batches)
        distributed_rank(new, ["sheet_id"], "_rank").select(
            "sheet_id", (F.floor((F.col("_rank") - 1) / per_batch) + last + 1).cast("int")
            .alias("batch")
        ).write.mode("append").parquet(plan_path)
        planned = spark.read.parquet(plan_path)
    if planned is None:
        return spark.createDataFrame([], _MASTER_SCHEMA)
    sheet_batches = planned
    batch_ids = sorted(r.batch for r in sheet_batches.select("batch").distinct().collect())

    log = read_if_written(spark, log_path)
    applied = {r.batch: r.path for r in log.collect()} if log is not None else {}
    pending = [b for b in batch_ids if b not in applied]
    current = max(applied) if applied else None
    if pending:
        work = new_run_dir(spark, "upsert_contact_master-pass")
        targets = broadcast_if_small(sheet_batches.where(F.col("batch").isin(*pending)))
        checked = C.row_checks(t.contact_rows.join(targets, "sheet_id"), lists)
        quarantine = f"{state_dir}/quarantine/{work.rsplit('/', 1)[-1]}"
        checked.where(F.col("check").isNotNull()).drop("a").withColumnRenamed(
            "check", "reason").write.partitionBy("batch").parquet(quarantine)
        MS.partials(checked.where(F.col("check").isNull()), ["row_id"], key="a",
                    group=["batch"]).write.partitionBy("batch").parquet(f"{work}/partials")
        for b in pending:
            part = spark.read.parquet(f"{work}/partials/batch={b}")
            if current is not None:
                part = MS.combine_partials(spark.read.parquet(applied[current]), part)
            # A unique folder per attempt: a version written by a run that
            # stopped before logging it is simply never read.
            path = f"{state_dir}/master/v={b}-{uuid.uuid4().hex[:10]}"
            part.write.parquet(path)
            spark.createDataFrame([(b, path)], "batch INT, path STRING").write.mode(
                "append").parquet(log_path)
            applied[b] = path
            current = b
    if current is None:
        return spark.createDataFrame([], _MASTER_SCHEMA)
    state = spark.read.parquet(applied[current])
    return MS.master_view(state, extra=[F.col("first_row_id")]).select(*_MASTER_COLUMNS)


_MASTER_COLUMNS = [
    "email", "row_id", "first_name", "last_name", "phone", "company", "industry", "opened",
    "amount", "first_row_id", "rows", "first_received_at", "last_received_at",
]
_MASTER_SCHEMA = (
    "email STRING, row_id BIGINT, first_name STRING, last_name STRING, phone STRING, "
    "company STRING, industry STRING, opened STRING, amount DOUBLE, first_row_id BIGINT, "
    "rows BIGINT, first_received_at TIMESTAMP_NTZ, last_received_at TIMESTAMP_NTZ"
)



# Reference SQL (DuckDB) for the jobs above, used by the tests.

_ALIAS_HIT = "list_position(list_transform(header, lambda x: lower(x) IN ('email', 'email address', 'e-mail')), true)"

COMBINE_FILES_SQL = f"""
WITH s AS (
  SELECT sheet_id, {_ALIAS_HIT} IS NOT NULL AS has_addr FROM sheets
  WHERE file_format IN ('csv', 'xlsx', 'xls')
),
k AS (
  SELECT c.*, CASE WHEN s.has_addr THEN trim(c.email, {WS}) END AS addr
  FROM contact_rows c JOIN s USING (sheet_id)
),
d AS (SELECT *, row_number() OVER (PARTITION BY lower(addr) ORDER BY row_id) AS rn FROM k)
SELECT {contact_cols_with('addr')} FROM d WHERE rn = 1
"""

REFINE_STRICT_SQL = f"""
WITH k AS (
  SELECT c.*, coalesce(nullif(trim(c.email, {WS}), ''), nullif(trim(c.alt_email, {WS}), '')) AS addr
  FROM contact_rows c WHERE sheet_id IN (
    SELECT sheet_id FROM sheets WHERE file_format IN ('csv', 'xlsx', 'xls'))
),
d AS (SELECT *, row_number() OVER (PARTITION BY lower(addr) ORDER BY row_id) AS rn FROM k)
SELECT {contact_cols_with('addr')} FROM d
WHERE rn = 1 AND addr IS NOT NULL AND regexp_full_match(addr, {PATTERN})
"""

REFINE_WORKBOOK_SQL = f"""
WITH s AS (
  SELECT *, header[{_ALIAS_HIT}] AS label FROM sheets WHERE file_format IN ('xlsx', 'xls')
),
f AS (SELECT file_id, arg_min(label, sheet_idx) AS key_label FROM s WHERE label IS NOT NULL GROUP BY file_id),
ok AS (SELECT s.sheet_id, s.file_id, list_contains(s.header, f.key_label) AS has FROM s JOIN f USING (file_id)),
k AS (SELECT c.*, ok.file_id, CASE WHEN ok.has THEN c.email END AS addr FROM contact_rows c JOIN ok USING (sheet_id)),
d AS (SELECT *, row_number() OVER (PARTITION BY file_id, addr ORDER BY row_id) AS rn FROM k)
SELECT {contact_cols_with('addr')}, file_id FROM d WHERE rn = 1
"""

COALESCE_EMAIL_COLUMNS_SQL = f"""
WITH r AS (SELECT DISTINCT row_id, email, alt_email FROM contact_rows),
x AS (SELECT row_id, nullif(trim(email, {WS}), '') AS e, nullif(trim(alt_email, {WS}), '') AS f FROM r)
SELECT row_id, coalesce(e, f) AS address,
       CASE WHEN e IS NOT NULL THEN 'email' WHEN f IS NOT NULL THEN 'alt_email' END AS source
FROM x
"""

DETECT_EMAIL_COLUMN_SQL = f"""
SELECT sheet_id, header[{_ALIAS_HIT}] AS email_column, ({_ALIAS_HIT} - 1)::INT AS position
FROM sheets
"""

RESOLVE_EMAIL_COLUMN_SQL = f"""
WITH p AS (
  SELECT sheet_id, header,
    list_position(header, 'email') AS pe,
    list_position(list_transform(header, lambda x: lower(x) = 'email'), true) AS pc,
    {_ALIAS_HIT} AS pa
  FROM sheets
)
SELECT sheet_id, header[coalesce(pe, pc, pa)] AS email_column,
  CASE WHEN pe IS NOT NULL THEN 'exact' WHEN pc IS NOT NULL THEN 'case'
       WHEN pa IS NOT NULL THEN 'alias' END AS match,
  CASE WHEN coalesce(pe, pc, pa) IS NULL
       THEN 'no email column; columns: ' || array_to_string(header, ', ') END AS error
FROM p
"""

DETECT_CATEGORY_COLUMN_SQL = """
SELECT sheet_id, header[list_position(list_transform(header, lambda x:
  contains(lower(x), 'industry') OR contains(lower(x), 'sector') OR contains(lower(x), 'business')
  OR contains(lower(x), 'category') OR contains(lower(x), 'type')), true)] AS category_column
FROM sheets
"""

VALIDATE_UPLOADS_SQL = f"""
WITH c AS (SELECT sheet_id, count(*) AS n FROM contact_rows GROUP BY sheet_id)
SELECT s.sheet_id, s.file_id, s.file_format, s.header[{_ALIAS_HIT}] AS email_column,
  coalesce(c.n, 0)::BIGINT AS rows,
  CASE WHEN s.file_format NOT IN ('csv', 'xlsx', 'xls', 'json', 'parquet') THEN 'unsupported_format'
       WHEN s.header[{_ALIAS_HIT}] IS NULL THEN 'no_email_column'
       WHEN coalesce(c.n, 0) = 0 THEN 'empty' ELSE 'accepted' END AS status
FROM sheets s LEFT JOIN c USING (sheet_id)
"""

CROSS_FILE_DUPLICATES_SQL = f"""
SELECT {norm('c.email')} AS address, count(DISTINCT s.file_id)::BIGINT AS files,
       count(*)::BIGINT AS rows, min(c.row_id) AS first_row_id
FROM contact_rows c JOIN sheets s USING (sheet_id)
WHERE {norm('c.email')} IS NOT NULL AND {norm('c.email')} <> ''
GROUP BY 1 HAVING count(DISTINCT s.file_id) >= 2
"""

NEW_ADDRESSES_BY_FILE_SQL = f"""
WITH files AS (SELECT file_id, min(uploaded_at) AS uploaded_at FROM sheets GROUP BY 1),
held AS (
  SELECT s.file_id, {norm('c.email')} AS a FROM contact_rows c
  JOIN (SELECT DISTINCT sheet_id, file_id FROM sheets) s USING (sheet_id)
),
sizes AS (
  SELECT file_id, count(*) AS n, count(DISTINCT a) FILTER (a <> '') AS addresses FROM held GROUP BY 1
),
placed AS (
  SELECT file_id, row_number() OVER (PARTITION BY a ORDER BY uploaded_at, file_id) AS place
  FROM (SELECT DISTINCT file_id, a FROM held WHERE a <> '') JOIN files USING (file_id)
),
new AS (SELECT file_id, count(*) AS n FROM placed WHERE place = 1 GROUP BY 1)
SELECT f.file_id, f.uploaded_at, coalesce(s.n, 0) AS rows, coalesce(s.addresses, 0) AS addresses,
       coalesce(new.n, 0) AS new_addresses,
       sum(coalesce(new.n, 0)) OVER (ORDER BY f.uploaded_at, f.file_id)::BIGINT AS total_addresses
FROM files f LEFT JOIN sizes s USING (file_id) LEFT JOIN new USING (file_id)
"""

UPSERT_CONTACT_MASTER_SQL = f"""
WITH {BLOCK_LISTS_CTE},
mx AS (SELECT NULL::VARCHAR AS mx_domain WHERE false),
{STAGED_CTE},
m AS (SELECT * FROM staged WHERE addr_stage IN ('kept', 'no_mx')),
agg AS (
  SELECT a, min(row_id) AS first_row_id, count(*)::BIGINT AS rows,
         min(received_at) AS first_received_at, max(received_at) AS last_received_at
  FROM m GROUP BY a
),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY a ORDER BY row_id DESC) AS rl FROM m)
  WHERE rl = 1
)
SELECT l.a AS email, l.row_id, l.first_name, l.last_name, l.phone, l.company, l.industry,
       l.opened, l.amount, g.first_row_id, g.rows, g.first_received_at, g.last_received_at
FROM last l JOIN agg g USING (a)
"""


def dedupe_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contact list with exact duplicate addresses removed: the first row
    (list order) per raw address survives, all null addresses as one group."""
    rows = Tables(spark, tables_dir).contact_rows
    return K.dedupe_first(rows, F.col("email"))


def dedupe_case_insensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contact list deduplicated on the stripped, lower-cased address; the
    first row survives with its address stripped but its case kept."""
    rows = Tables(spark, tables_dir).contact_rows
    out = K.dedupe_first(rows, F.lower(strip_ws("email")))
    return out.withColumn("email", strip_ws("email")).select(*rows.columns)


DEDUPE_EXACT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY row_id) AS rn FROM contact_rows
) WHERE rn = 1
"""

DEDUPE_CASE_INSENSITIVE_SQL = f"""
SELECT {contact_cols_with(f"trim(email, {WS})")} FROM (
  SELECT *, row_number() OVER (PARTITION BY {norm('email')} ORDER BY row_id) AS rn FROM contact_rows
) WHERE rn = 1
"""
