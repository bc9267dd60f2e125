"""Shared fragments of the reference SQL that tests run on DuckDB.

The fragments spell out, in plain SQL, the same definitions the Spark jobs
use: Unicode white space stripping, address normalization and the block lists.
"""

from listwright.functions import rules

# String literal holding every Unicode white space code point.
WS = "'" + rules.WHITESPACE + "'"

# Normalized address of a text expression x: lower-cased and stripped.
def norm(x: str) -> str:
    return f"lower(trim({x}, {WS}))"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


PATTERN = "'" + rules.EMAIL_PATTERN + "'"

_DISP = ", ".join(f"'{d}'" for d in rules.DISPOSABLE_DOMAINS)
_ROLE = ", ".join(f"'{r}'" for r in rules.ROLE_NAMES)

# Effective block lists: built-in values plus active user rules.
BLOCK_LISTS_CTE = f"""
lists AS (
  SELECT DISTINCT kind, value FROM (
    SELECT 'disposable' AS kind, unnest([{_DISP}]) AS value
    UNION ALL SELECT 'role', unnest([{_ROLE}])
    UNION ALL SELECT kind, {norm('value')} FROM block_rules
      WHERE active AND kind IN ('disposable', 'role')
  ) WHERE value IS NOT NULL
)"""

# Normalized MX domains of the DNS snapshot.
MX_CTE = f"""
mx AS (
  SELECT DISTINCT regexp_replace({norm('domain')}, '\\.$', '') AS mx_domain
  FROM dns_records WHERE upper({strip('rtype')}) = 'MX'
)"""

# Per contact row: a (normalized address) and its address-level stage.
STAGED_CTE = f"""
keyed AS (
  SELECT *, {norm('email')} AS a FROM contact_rows
),
staged AS (
  SELECT *,
    CASE WHEN a IS NULL OR a IN ('', 'nan') THEN 'empty'
         WHEN NOT regexp_full_match(a, {PATTERN}) THEN 'format'
         WHEN split_part(a, '@', 2) IN (SELECT value FROM lists WHERE kind = 'disposable') THEN 'disposable'
         WHEN split_part(a, '@', 1) IN (SELECT value FROM lists WHERE kind = 'role') THEN 'role'
         WHEN split_part(a, '@', 2) NOT IN (SELECT mx_domain FROM mx) THEN 'no_mx'
         ELSE 'kept' END AS addr_stage,
    row_number() OVER (PARTITION BY a ORDER BY row_id) AS rn
  FROM keyed
)"""

CONTACT_COLS = (
    "row_id, sheet_id, row_idx, email, alt_email, first_name, last_name, phone, company, "
    "industry, opened, amount, signup_at, received_at, notes"
)


def contact_cols_with(email_expr: str) -> str:
    return CONTACT_COLS.replace("email, alt_email", f"{email_expr} AS email, alt_email", 1)
