"""The cleaning stages of a contact list and their counters.

A row leaves at the first stage that drops it:

1. empty       normalized address is null, '' or 'nan'
2. duplicate   an earlier row (in list order) has the same normalized address
3. format      the address does not have the accepted shape
4. disposable  the text after '@' equals a blocked domain (subdomains pass)
5. role        the text before '@' equals a role mailbox name
6. no_mx       (optional) the domain has no MX record in a DNS snapshot

Stages 3 to 6 depend only on the address, so they are decided once per
distinct address and the survivors are the first row of every passing
address. That lets the filters run before the single shuffle on the address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions import rules
from listwright.functions.text import (
    after_at,
    dns_name,
    is_empty_address,
    local_part,
    matches_email_format,
    normalize_address,
    retention_rate,
    strip_ws,
)
from listwright.operators.common import BROADCAST_MAX_ROWS, broadcast_if_small, keep_first

def block_lists(spark: SparkSession, block_rules: DataFrame | None = None,
                disposable: tuple[str, ...] = rules.DISPOSABLE_DOMAINS,
                roles: tuple[str, ...] = rules.ROLE_NAMES) -> DataFrame:
    """Effective block lists as distinct (kind, value) rows.

    The built-in lists plus the lower-cased, stripped values of active user
    rules of kind 'disposable' (a domain) or 'role' (a local part).
    """
    builtin = spark.createDataFrame(
        [("disposable", d) for d in disposable] + [("role", r) for r in roles],
        "kind STRING, value STRING",
    )
    if block_rules is None:
        return builtin
    user = block_rules.where(
        F.coalesce(F.col("active"), F.lit(False)) & F.col("kind").isin("disposable", "role")
    ).select("kind", normalize_address("value").alias("value"))
    return builtin.unionByName(user).where(F.col("value").isNotNull()).distinct()


def mx_domains(dns_records: DataFrame) -> DataFrame:
    """Distinct domains (column `mx_domain`) that have an MX row in a DNS snapshot."""
    return (
        dns_records.where(F.upper(strip_ws("rtype")) == "MX")
        .select(dns_name("domain").alias("mx_domain"))
        .distinct()
    )


# Most values a block list may hold to be applied as an in-memory set on
# every executor; longer lists are joined instead.
LITERAL_LIST_MAX = 10_000


def split_lists(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(disposable domains as `_disp`, role names as `_role`), both broadcast
    when one count proves the lists small."""
    disp = lists.where(F.col("kind") == "disposable").select(F.col("value").alias("_disp")).distinct()
    role = lists.where(F.col("kind") == "role").select(F.col("value").alias("_role")).distinct()
    n = lists.limit(BROADCAST_MAX_ROWS + 1).count()
    if n <= BROADCAST_MAX_ROWS:
        return F.broadcast(disp), F.broadcast(role)
    return disp, role


def literal_lists(lists: DataFrame) -> tuple[list[str], list[str]] | None:
    """The disposable domains and role names as Python lists when one collect
    proves them at most `LITERAL_LIST_MAX` values; otherwise None. The answer
    is remembered on the `lists` DataFrame, so a job collects it once."""
    known = getattr(lists, "_literal_lists", False)
    if known is not False and known[0] == LITERAL_LIST_MAX:
        return known[1]
    got = lists.select("kind", "value").limit(LITERAL_LIST_MAX + 1).collect()
    result = None
    if len(got) <= LITERAL_LIST_MAX:
        disp = sorted({r.value for r in got if r.kind == "disposable" and r.value is not None})
        role = sorted({r.value for r in got if r.kind == "role" and r.value is not None})
        result = (disp, role)
    lists._literal_lists = (LITERAL_LIST_MAX, result)
    return result


def _in(c: Column, values: list[str]) -> Column:
    return c.isin(*values) if values else F.lit(False)


def address_stage(keys: DataFrame, lists: DataFrame, mx: DataFrame | None = None,
                  col: str = "a") -> DataFrame:
    """Add `stage` to rows of distinct non-empty addresses: the address-level
    verdict format, disposable, role, no_mx or kept."""
    fmt_ok = matches_email_format(col)
    small = literal_lists(lists)
    if small is not None:
        out = keys.withColumn("_fmt", fmt_ok).withColumn(
            "_disp", F.when(_in(after_at(col), small[0]), F.lit(1))
        ).withColumn("_role", F.when(_in(local_part(col), small[1]), F.lit(1)))
    else:
        disp, role = split_lists(lists)
        out = (
            keys.withColumn("_fmt", fmt_ok)
            .join(disp, after_at(col) == F.col("_disp"), "left")
            .join(role, local_part(col) == F.col("_role"), "left")
        )
    stage = (
        F.when(~F.col("_fmt"), F.lit("format"))
        .when(F.col("_disp").isNotNull(), F.lit("disposable"))
        .when(F.col("_role").isNotNull(), F.lit("role"))
    )
    drop = ["_fmt", "_disp", "_role"]
    if mx is not None:
        out = out.join(broadcast_if_small(mx), after_at(col) == F.col("mx_domain"), "left")
        stage = stage.when(F.col("mx_domain").isNull(), F.lit("no_mx"))
        drop.append("mx_domain")
    return out.withColumn("stage", stage.otherwise(F.lit("kept"))).drop(*drop)


def passing_rows(rows: DataFrame, lists: DataFrame, mx: DataFrame | None = None,
                 email_col: str = "email") -> DataFrame:
    """Rows whose normalized address `a` passes every address-level check.

    Row-level filters only; duplicates are still present.
    """
    keyed = rows.withColumn("a", normalize_address(email_col))
    keyed = keyed.where(~is_empty_address("a") & matches_email_format("a"))
    small = literal_lists(lists)
    if small is not None:
        keyed = keyed.where(~_in(after_at("a"), small[0]) & ~_in(local_part("a"), small[1]))
    else:
        disp, role = split_lists(lists)
        keyed = keyed.join(disp, after_at("a") == F.col("_disp"), "left_anti")
        keyed = keyed.join(role, local_part("a") == F.col("_role"), "left_anti")
    if mx is not None:
        keyed = keyed.join(broadcast_if_small(mx), after_at("a") == F.col("mx_domain"),
                           "left_semi")
    return keyed


def row_checks(rows: DataFrame, lists: DataFrame, email_col: str = "email") -> DataFrame:
    """Rows with `a` (normalized address) and `check`: the first address-level
    check the row fails (empty, format, disposable, role), null when it passes.

    One pass with broadcast lookups; passing and failing rows are two filters
    of the same result.
    """
    keyed = rows.withColumn("a", normalize_address(email_col))
    small = literal_lists(lists)
    if small is not None:
        keyed = keyed.withColumn("_disp", F.when(_in(after_at("a"), small[0]), F.lit(1))).withColumn(
            "_role", F.when(_in(local_part("a"), small[1]), F.lit(1)))
    else:
        disp, role = split_lists(lists)
        keyed = keyed.join(disp, after_at("a") == F.col("_disp"), "left").join(
            role, local_part("a") == F.col("_role"), "left")
    check = (
        F.when(is_empty_address("a"), F.lit("empty"))
        .when(~matches_email_format("a"), F.lit("format"))
        .when(F.col("_disp").isNotNull(), F.lit("disposable"))
        .when(F.col("_role").isNotNull(), F.lit("role"))
    )
    return keyed.withColumn("check", check).drop("_disp", "_role")


def clean(rows: DataFrame, lists: DataFrame, mx: DataFrame | None = None,
          email_col: str = "email", order: list[str] | None = None) -> DataFrame:
    """Survivors of the cleaning stages, one per normalized address.

    Each survivor is the first row of its address in `order` (default
    `row_id`), with the address column replaced by the normalized address.
    """
    if email_col not in rows.columns:
        raise ValueError(f"address column {email_col!r} not in {rows.columns}")
    order = order or ["row_id"]
    cols = rows.columns
    firsts = keep_first(passing_rows(rows, lists, mx, email_col), ["a"], order)
    return firsts.select(*[F.col("a").alias(c) if c == email_col else F.col(c) for c in cols])


def _stage_counts(per_key: DataFrame, lists: DataFrame, mx: DataFrame | None,
                  group: list[str]) -> DataFrame:
    """Counters from per-(group, key) row counts `n`; key `k` null means empty."""
    staged = address_stage(per_key, lists, mx, col="k")
    tagged = staged.withColumn(
        "stage", F.when(F.col("k").isNull(), F.lit("empty")).otherwise(F.col("stage"))
    )
    s = F.col("stage")
    n = F.col("n")

    def rows_if(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    def keys_if(name: str) -> Column:
        return F.count(F.when(s == name, F.lit(1))).cast("long")

    aggs = [
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("original_count"),
        rows_if(s == "empty").alias("empty_removed"),
        F.coalesce(F.sum(F.when(s != "empty", n - 1)), F.lit(0)).cast("long")
        .alias("duplicates_removed"),
        keys_if("format").alias("invalid_format"),
        keys_if("disposable").alias("disposable_emails"),
        keys_if("role").alias("role_based_emails"),
    ]
    if mx is not None:
        aggs.append(keys_if("no_mx").alias("invalid_domains"))
    aggs.append(keys_if("kept").alias("final_count"))
    out = tagged.groupBy(*group).agg(*aggs) if group else tagged.agg(*aggs)
    return out.withColumn("retention_rate", retention_rate("final_count", "original_count"))


def address_keys(rows: DataFrame, email_col: str = "email") -> DataFrame:
    """Rows with `k`: the normalized address, null when it counts as empty."""
    a = normalize_address(email_col)
    return rows.withColumn("k", F.when(is_empty_address(a), F.lit(None)).otherwise(a))


def cleaning_summary(rows: DataFrame, lists: DataFrame, mx: DataFrame | None = None,
                     email_col: str = "email") -> DataFrame:
    """One row of stage counters; every input row is charged to one stage.

    A single aggregation by address (with map-side partial counts, so hot
    addresses cost nothing extra) feeds a tiny global aggregate.
    """
    per_key = address_keys(rows.select(email_col), email_col).groupBy("k").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _stage_counts(per_key, lists, mx, [])


def cleaning_summary_by(rows: DataFrame, lists: DataFrame, group: list[str],
                        mx: DataFrame | None = None, email_col: str = "email") -> DataFrame:
    """Stage counters per group, each group cleaned on its own."""
    per_key = address_keys(rows.select(*group, email_col), email_col).groupBy(*group, "k").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _stage_counts(per_key, lists, mx, group)


def cleaning_outcomes(rows: DataFrame, lists: DataFrame, mx: DataFrame | None = None,
                      email_col: str = "email", id_col: str = "row_id") -> DataFrame:
    """Per distinct row id: normalized address, first stage that drops it, copies.

    The first row of each address is found with a partial-aggregated min and
    joined back on (address, row id), a key with no hot values.
    """
    # Rows sharing an id are exact copies, so (id, address) is one group per
    # id; grouping on both keeps this a hash aggregation.
    ids = rows.groupBy(id_col, F.col(email_col).alias("_raw")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    ids = address_keys(ids.withColumn("a", normalize_address("_raw")), "_raw")
    firsts = ids.where(F.col("k").isNotNull()).groupBy("k").agg(F.min(id_col).alias(id_col))
    firsts = address_stage(firsts, lists, mx, col="k")
    tagged = ids.join(firsts, ["k", id_col], "left")
    outcome = (
        F.when(F.col("k").isNull(), F.lit("empty"))
        .when(F.col("stage").isNull(), F.lit("duplicate"))
        .otherwise(F.col("stage"))
    )
    return tagged.select(
        F.col(id_col), F.col("a").alias("email"), outcome.alias("outcome"),
        F.col("copies").cast("long").alias("copies"),
    )


def rule_hits(rows: DataFrame, lists: DataFrame, email_col: str = "email") -> DataFrame:
    """Rows each blocked domain and role name removed, zero counts included.

    Only the first row of an address reaches the block stages, so each blocked
    address contributes one row.
    """
    keys = address_keys(rows.select(email_col), email_col).where(F.col("k").isNotNull())
    keys = keys.select("k").distinct()
    staged = address_stage(keys, lists, None, col="k").where(
        F.col("stage").isin("disposable", "role")
    )
    hits = staged.select(
        F.col("stage").alias("kind"),
        F.when(F.col("stage") == "disposable", after_at("k")).otherwise(local_part("k"))
        .alias("value"),
    ).groupBy("kind", "value").agg(F.count(F.lit(1)).alias("rows"))
    return (
        lists.join(hits, ["kind", "value"], "left")
        .select("kind", "value", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    )
