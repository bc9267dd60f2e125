"""Joining lists: enrich by address, flag membership, suppress, overlap.

Every membership test is an equi-join against a table with one row per
address, so the row counts of the contact list never multiply. That table is
written out first: the join then shuffles both sides anew, and adaptive
execution can split a hot address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwright.functions.text import normalize_address, yes_no
from listwright.operators.common import keep_first, look_up, write_out


def merge_key(email_col: str = "email"):
    """Merge key: normalized address, null when empty."""
    a = normalize_address(email_col)
    return F.when(a != "", a)


def merge_by_email(source: DataFrame, target: DataFrame, email_col: str = "email",
                   source_order: str = "row_id") -> DataFrame:
    """Inner-join target rows to the last source row of the same address.

    Columns are the source's, then the target-only ones; on shared columns
    the target's value wins, even when null. Duplicate target rows all stay.
    """
    src = write_out(
        keep_first(source.withColumn("_key", merge_key(email_col)).where(F.col("_key").isNotNull()),
                   ["_key"], [F.desc(source_order)]), "merge-latest")
    tgt = target.withColumn("_key", merge_key(email_col)).where(F.col("_key").isNotNull())
    shared = [c for c in source.columns if c in target.columns]
    tgt_only = [c for c in target.columns if c not in source.columns]
    s, t = src.alias("s"), tgt.alias("t")
    cols = [F.col(f"t.{c}" if c in shared else f"s.{c}").alias(c) for c in source.columns]
    cols += [F.col(f"t.{c}").alias(c) for c in tgt_only]
    return s.join(t, F.col("s._key") == F.col("t._key"), "inner").select(*cols)


def merge_summary(source: DataFrame, target: DataFrame, email_col: str = "email") -> DataFrame:
    """source_rows, target_rows and matched target rows of a merge."""
    keys = write_out(source.select(merge_key(email_col).alias("_key"))
                     .where(F.col("_key").isNotNull()).distinct(), "merge-keys")
    tgt = target.select(merge_key(email_col).alias("_key")).join(
        keys.withColumn("_hit", F.lit(1)), "_key", "left"
    )
    parts = source.select(F.lit(1).alias("s"), F.lit(0).alias("t"), F.lit(0).alias("m")).unionByName(
        tgt.select(F.lit(0).alias("s"), F.lit(1).alias("t"),
                   F.coalesce("_hit", F.lit(0)).alias("m"))
    )
    return parts.agg(
        F.sum("s").cast("long").alias("source_rows"),
        F.sum("t").cast("long").alias("target_rows"),
        F.sum("m").cast("long").alias("matched_rows"),
    ).fillna(0)


def membership_sets(pairs: DataFrame, key: str, list_col: str) -> DataFrame:
    """(key, _lists): the distinct lists holding each non-null key."""
    return pairs.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.collect_set(list_col).alias("_lists")
    )


def flag_memberships(rows: DataFrame, pairs: DataFrame, list_names: list[str],
                     email_col: str = "email", overwrite: bool = False) -> DataFrame:
    """Add a 'yes'/'no' column per list name: does the row's exact address
    appear in that list? A null address gives 'no'; row count is unchanged.

    `pairs` holds (email, list) rows. A flag that would replace an existing
    column raises unless `overwrite` is set.
    """
    clash = [n for n in list_names if n in rows.columns]
    if clash and not overwrite:
        raise ValueError(f"flag columns would overwrite {clash}")
    sets = write_out(membership_sets(
        pairs.where(F.col("list").isin(*list_names)).select(
            F.col("email").alias("_addr"), F.col("list")
        ), "_addr", "list",
    ), "match-sets")
    joined = look_up(rows, email_col, sets, "_addr")
    kept = [c for c in rows.columns if c not in list_names]
    flags = [yes_no(F.array_contains(F.col("_lists"), F.lit(n))).alias(n) for n in list_names]
    return joined.select(*kept, *flags)


def unpivot_lists(wide: DataFrame, columns: list[str]) -> DataFrame:
    """(email, list) rows from a sheet whose columns are each a list of addresses."""
    return wide.select(F.explode(F.array(*[
        F.struct(F.col(c).cast("string").alias("email"), F.lit(c).alias("list")) for c in columns
    ])).alias("p")).select("p.email", "p.list").where(F.col("email").isNotNull())


def suppressed_addresses(wide: DataFrame, columns: list[str]) -> DataFrame:
    """(address, lists): normalized suppressed addresses and the lists naming them."""
    pairs = unpivot_lists(wide, columns).select(
        normalize_address("email").alias("address"), "list"
    )
    return write_out(pairs.groupBy("address").agg(F.array_sort(F.collect_set("list")).alias("lists")),
                     "suppressed-addresses")


def tag_suppressed(rows: DataFrame, suppressed: DataFrame, email_col: str = "email") -> DataFrame:
    """Rows with `lists`: the suppression lists naming the row's normalized
    address, null when none does. Null addresses are never suppressed."""
    keyed = rows.withColumn("_a", normalize_address(email_col))
    return look_up(keyed, "_a", suppressed, "address").drop("_a", "address")


def suppression_report(rows: DataFrame, wide: DataFrame, columns: list[str],
                       email_col: str = "email") -> DataFrame:
    """Per suppression list: its distinct addresses, the contact rows and
    distinct contact addresses it matches, and the rows only it suppresses.

    Contact rows are first counted per normalized address (a partial
    aggregation), so the join and the per-list sums see one row per address.
    """
    a = normalize_address(email_col)
    pairs = unpivot_lists(wide, columns).select(normalize_address("email").alias("address"),
                                                "list").distinct()
    sizes = pairs.groupBy("list").agg(F.count(F.lit(1)).alias("addresses"))
    counts = rows.select(a.alias("address")).where(F.col("address").isNotNull()).groupBy(
        "address").agg(F.count(F.lit(1)).alias("n"))
    lists = pairs.groupBy("address").agg(F.collect_set("list").alias("lists"))
    hits = counts.join(lists, "address").select(
        "n", (F.size("lists") == 1).alias("only"), F.explode("lists").alias("list")
    ).groupBy("list").agg(
        F.sum("n").alias("contact_rows"),
        F.count(F.lit(1)).alias("contact_addresses"),
        F.sum(F.when(F.col("only"), F.col("n")).otherwise(F.lit(0))).alias("exclusive_rows"),
    )
    all_lists = wide.sparkSession.createDataFrame([(c,) for c in columns], "list STRING")
    return all_lists.join(sizes, "list", "left").join(hits, "list", "left").select(
        "list", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                  ("addresses", "contact_rows", "contact_addresses", "exclusive_rows")]
    )


def apply_suppressions(rows: DataFrame, suppressed: DataFrame, email_col: str = "email"):
    """(kept, removed): rows whose normalized address is not suppressed, and the
    removed rows with the lists that suppressed them. Null addresses stay."""
    tagged = tag_suppressed(rows, suppressed, email_col)
    kept = tagged.where(F.col("lists").isNull()).drop("lists")
    removed = tagged.where(F.col("lists").isNotNull())
    return kept, removed


def list_overlap(members: DataFrame, list_col: str = "list_name",
                 email_col: str = "email") -> DataFrame:
    """Per pair of lists (list_a < list_b) sharing addresses: shared, size_a, size_b.

    Addresses are first grouped by the exact set of lists holding them, so
    list pairs are expanded once per distinct set, not once per address.
    """
    a = normalize_address(email_col)
    pairs = members.select(a.alias("address"), F.col(list_col).alias("list")).where(
        F.col("address").isNotNull() & (F.col("address") != "")
    ).distinct()
    sizes = pairs.groupBy("list").agg(F.count(F.lit(1)).alias("size"))
    signatures = (
        pairs.groupBy("address").agg(F.array_sort(F.collect_set("list")).alias("lists"))
        .groupBy("lists").agg(F.count(F.lit(1)).alias("n"))
    )
    expanded = signatures.select(
        "n", F.posexplode("lists").alias("i", "list_a"), "lists"
    ).select(
        "n", "list_a", F.explode(F.slice("lists", F.col("i") + 2, F.size("lists"))).alias("list_b")
    )
    shared = expanded.groupBy("list_a", "list_b").agg(F.sum("n").cast("long").alias("shared"))
    sa = sizes.select(F.col("list").alias("list_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("list").alias("list_b"), F.col("size").alias("size_b"))
    return shared.join(sa, "list_a").join(sb, "list_b").select(
        "list_a", "list_b", "shared", F.col("size_a").cast("long"), F.col("size_b").cast("long")
    )


def list_memberships(contacts: DataFrame, members: DataFrame, email_col: str = "email",
                     list_col: str = "list_name") -> DataFrame:
    """Per distinct normalized contact address: sorted lists holding it and
    the number of contact rows carrying it."""
    a = normalize_address(email_col)
    c = contacts.select(a.alias("email")).where(F.col("email").isNotNull() & (F.col("email") != ""))
    counts = c.groupBy("email").agg(F.count(F.lit(1)).alias("contact_rows"))
    m = members.select(a.alias("email"), F.col(list_col).alias("list")).where(
        F.col("email").isNotNull() & (F.col("email") != "")
    )
    sets = m.groupBy("email").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    return counts.join(sets, "email", "left").select(
        "email",
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
        F.col("contact_rows").cast("long"),
    )
