"""Linking jobs: contact rows that belong to the same person, grouped or merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwright.operators import people
from listwright.operators.clean import block_lists
from listwright.operators.link import link_rows
from listwright.sources.tables import Tables


def link_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct row id, the smallest row id of the rows it is linked to
    through shared addresses or phone numbers, directly or by a chain."""
    rows = Tables(spark, tables_dir).contact_rows.select("row_id", "email", "alt_email", "phone")
    return link_rows(rows)


def merge_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per person, with every address and phone and the latest known details."""
    t = Tables(spark, tables_dir)
    return people.merge_people(t.contact_rows, block_lists(spark, t.block_rules))
