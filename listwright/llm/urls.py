"""Judging urls by host rules and by a list of unwanted pages.

Rules decide first: the longest that fits wins. Every other url is compared with the
listed pages in canonical form. A blocked Bloom filter of the list passes possible
hits to an exact join, which removes the false positives; no other row is shuffled.

A null url, or one without "://", has an empty host and path, fits no rule and is
allowed. Repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.llm import bloom
from listwright.operators.common import write_out

# (host and path, verdict): a host covers its subdomains, a path what starts with it.
RULES = (
    ("net/", "block"), ("example.net/en/", "allow"),
    ("example.com/de/", "block"), ("org/fr/", "allow"),
)
# Query parameters that don't change the page.
TRACKING = r"(?i)^(utm_.*|ref|fbclid|gclid)(=.*)?$"


def url_host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Host without www. or a port, path without a final slash or index page, and
    the sorted query parameters that matter. Scheme and fragment don't count."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"),
                                 lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(
        F.regexp_replace(url_host(url), r"^www\.|:[0-9]*$", ""),
        F.regexp_replace(url_path(url), r"/(index\.html?)?$", ""),
        F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&")))
        .otherwise(F.lit("")),
    )


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"),
                                           F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               url_col: str = "url", out: str = "judged") -> DataFrame:
    """Add the struct `out` (host, path, rule, verdict) to every page.

    `listed` holds unwanted pages in a column `url`; its size is not bounded.
    """
    url = F.col(url_col)
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != out]).alias("page"),
        url_host(url).alias("_host"), url_path(url).alias("_path"),
        canonical_url(url).alias("_canonical"))
    rows = rows.withColumn("_rule", fitting_rule(F.col("_host"), F.col("_path"), rules))
    wanted = write_out(listed.select(canonical_url(F.col("url")).alias("_canonical"))
                       .where("_canonical <> ''").distinct(), "listed-urls")
    blocks = bloom.blocks_for(wanted.count())
    key = F.xxhash64("_canonical")
    words = bloom.filter_of(bloom.with_slot(wanted, key, blocks))
    rows = bloom.probe(bloom.with_slot(rows, key, blocks), words, "_maybe")

    open_hit = F.col("_maybe") & F.col("_rule").isNull()
    settled = rows.where(~open_hit).withColumn("_found", F.lit(False))
    compared = (rows.where(open_hit)
                .join(wanted.withColumn("_found", F.lit(True)), "_canonical", "left")
                .select(*settled.columns))
    method = F.when(F.coalesce("_found", F.lit(False)), "block").otherwise("allow")
    return settled.unionByName(compared).select("page.*", F.struct(
        F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", method).alias("verdict")).alias(out))
