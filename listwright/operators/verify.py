"""Address and domain authentication: per-address verifier results, DNS-based
domain scores, and statuses attached to list rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.functions import rules
from listwright.functions.text import dns_name, normalize_address, strip_ws
from listwright.operators.common import keep_first, look_up

def status_of(score: Column) -> Column:
    """'valid' at or above the threshold score, else 'not valid'."""
    return F.when(score >= rules.VALID_SCORE, F.lit("valid")).otherwise(F.lit("not valid"))


def latest_results(results: DataFrame, key: Column) -> DataFrame:
    """The latest verifier result per key (greatest checked_at, then check_id)."""
    keyed = results.withColumn("_key", key).where(F.col("_key").isNotNull())
    return keep_first(keyed, ["_key"], [F.desc("checked_at"), F.desc("check_id")])


def result_fields(df: DataFrame) -> list[Column]:
    """Flat result fields with defaults for missing results, structs or fields."""
    score = F.coalesce(F.col("overall_score"), F.lit(0.0)).cast("double")
    return [
        status_of(score).alias("status"),
        F.coalesce(F.col("spf.valid"), F.lit(False)).alias("spf_valid"),
        F.coalesce(F.col("dkim.valid"), F.lit(False)).alias("dkim_valid"),
        F.coalesce(F.col("dmarc.valid"), F.lit(False)).alias("dmarc_valid"),
        F.coalesce(F.col("mx.valid"), F.lit(False)).alias("mx_valid"),
        F.coalesce(F.col("mx.smtp_check"), F.lit("unknown")).alias("mx_smtp_check"),
        score.alias("auth_score"),
        F.col("error"),
    ]


def verify_addresses(rows: DataFrame, results: DataFrame, email_col: str = "email") -> DataFrame:
    """One row per distinct non-null raw address with its latest result, exact match."""
    addrs = rows.select(F.col(email_col).alias("email")).where(F.col("email").isNotNull()).distinct()
    latest = latest_results(results, F.col("email")).drop("email")
    joined = addrs.join(latest, addrs["email"] == latest["_key"], "left")
    return joined.select("email", *result_fields(joined))


def unscored_addresses(addresses: DataFrame, results: DataFrame) -> DataFrame:
    """The addresses (email) that no result has scored yet, with their failed attempts.

    Results count for the address that they spell in any case, with any space around it.
    """
    latest = F.max_by(F.struct("checked_at", "error"), F.struct("checked_at", "check_id"))
    tried = results.groupBy(normalize_address("email").alias("_a")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count("overall_score").alias("scored"), latest.alias("last"))
    return (
        addresses.join(tried, F.col("email") == F.col("_a"), "left")
        .where(F.coalesce("scored", F.lit(0)) == 0)
        .select("email", F.coalesce("attempts", F.lit(0)).alias("attempts"),
                F.col("last.checked_at").alias("last_checked_at"), F.col("last.error").alias("last_error"))
    )


def attach_status(rows: DataFrame, statuses: DataFrame, email_col: str = "email",
                  overwrite: bool = False) -> DataFrame:
    """Every row with the status of its exact address; null address, null status."""
    if "status" in rows.columns and not overwrite:
        raise ValueError("rows already have a status column")
    st = statuses.select(F.col("email").alias("_addr"), "status")
    base = rows.drop("status") if overwrite else rows
    return look_up(base, email_col, st, "_addr").drop("_addr")


def domain_auth_score(dns_records: DataFrame) -> DataFrame:
    """Per snapshot domain: MX, SPF, DKIM and DMARC flags, a score of 25 per
    flag, and the status. Names compare case-insensitively without a trailing
    dot; repeated or re-fetched records change nothing."""
    h = dns_name("host")
    t = F.upper(strip_ws("rtype"))
    rdata = F.coalesce(F.col("rdata"), F.lit(""))
    dkim_owner = F.regexp_extract(h, r"\._domainkey\.(.+)$", 1)
    has_key = rdata.rlike(r"(^|;)\s*p\s*=\s*[^;\s]")
    records = dns_records.select(
        dns_name("domain").alias("d"),
        h.alias("h"),
        t.alias("t"),
        rdata.alias("r"),
        dkim_owner.alias("dk"),
        has_key.alias("key"),
    )
    facts = records.select(F.explode(F.array(
        F.struct(F.col("d").alias("domain"), F.lit(True).alias("present"),
                 F.lit(False).alias("mx"), F.lit(False).alias("spf"),
                 F.lit(False).alias("dkim"), F.lit(False).alias("dmarc")),
        F.struct(F.col("h").alias("domain"), F.lit(False).alias("present"),
                 (F.col("t") == "MX").alias("mx"),
                 ((F.col("t") == "TXT") & F.col("r").startswith("v=spf1")).alias("spf"),
                 F.lit(False).alias("dkim"), F.lit(False).alias("dmarc")),
        F.struct(F.when(F.col("h").startswith("_dmarc."), F.substring(F.col("h"), 8, 1 << 20))
                 .alias("domain"), F.lit(False).alias("present"), F.lit(False).alias("mx"),
                 F.lit(False).alias("spf"), F.lit(False).alias("dkim"),
                 ((F.col("t") == "TXT") & F.col("r").startswith("v=DMARC1")).alias("dmarc")),
        F.struct(F.when(F.col("dk") != "", F.col("dk")).alias("domain"),
                 F.lit(False).alias("present"), F.lit(False).alias("mx"),
                 F.lit(False).alias("spf"),
                 ((F.col("t") == "TXT") & F.col("key")).alias("dkim"),
                 F.lit(False).alias("dmarc")),
    )).alias("f")).select("f.*").where(F.col("domain").isNotNull())
    flags = facts.groupBy("domain").agg(
        F.bool_or("present").alias("present"),
        F.bool_or("mx").alias("mx_valid"), F.bool_or("spf").alias("spf_valid"),
        F.bool_or("dkim").alias("dkim_valid"), F.bool_or("dmarc").alias("dmarc_valid"),
    ).where(F.col("present"))
    score = sum(F.col(c).cast("int") * 25 for c in
                ("mx_valid", "spf_valid", "dkim_valid", "dmarc_valid"))
    return flags.select(
        "domain", "mx_valid", "spf_valid", "dkim_valid", "dmarc_valid",
        score.cast("int").alias("score"), status_of(score).alias("status"),
    )
