"""One record per person, merged from all rows that share an address or a phone number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.functions import rules
from listwright.functions.text import local_part, strip_ws
from listwright.operators.clean import split_lists
from listwright.operators.common import write_out
from listwright.operators.link import contact_keys, group_by_keys, key_centers

LATEST = ["first_name", "last_name", "company", "industry"]


def personal_keys(rows: DataFrame, lists: DataFrame) -> DataFrame:
    """(id, key) of addresses and phone numbers that belong to one person: no placeholders,
    and no role names such as info@."""
    role = split_lists(lists)[1]
    keys = contact_keys(rows).where(~F.col("key").isin(
        *(f"e:{x}" for x in rules.PLACEHOLDER_ADDRESSES), *(f"p:{x}" for x in rules.PLACEHOLDER_PHONES)))
    name = F.when(F.col("key").startswith("e:"), F.substring(local_part("key"), 3, 1 << 20))
    return keys.join(role, name == F.col("_role"), "left_anti")


def merge_people(rows: DataFrame, lists: DataFrame) -> DataFrame:
    """One row per person: the smallest row id, how many rows, all addresses and phones, and
    each of the latest known names, company and industry. Copies of a row count once."""
    keys = personal_keys(rows, lists)
    centers = key_centers(keys)
    people = write_out(group_by_keys(rows.select(F.col("row_id").alias("id")).distinct(), keys, centers)
                       .withColumnRenamed("component", "person"), "people")

    def latest(name: str) -> Column:
        known = F.when(strip_ws(name) != "", F.col("row_id"))
        return F.max_by(name, known).alias(name)

    # Copies of a row agree in these details, so they need not be dropped first.
    details = rows.select("row_id", *LATEST).join(people, F.col("row_id") == F.col("id")).groupBy("person").agg(
        *map(latest, LATEST))
    facts = people.groupBy("person").agg(F.count(F.lit(1)).alias("rows")).join(details, "person", "left")
    found = centers.join(people, F.col("center") == F.col("id")).groupBy("person").agg(
        F.array_sort(F.collect_list("key")).alias("keys"))

    def of_kind(kind: str) -> Column:
        kept = F.filter("keys", lambda key: key.startswith(kind))
        return F.coalesce(F.transform(kept, lambda key: F.substring(key, 3, 1 << 20)), F.array().cast("array<string>"))

    return facts.join(found, "person", "left").select(
        "person", "rows", of_kind("e:").alias("emails"), of_kind("p:").alias("phones"), *LATEST)
