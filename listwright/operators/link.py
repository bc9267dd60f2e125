"""Grouping contact rows into people by shared addresses or phone numbers.

Rows that share a key belong together. The smallest row of each key stands for it, so
only the keys that meet in a row have to be linked, by their smallest rows. Connected components
are then found by contraction: each round replaces every node by a neighbour, and the links that
remain are all that the next round reads. Tables that are joined are written out first, so
that a hot address or a large component can be split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.functions.text import digits_only, matches_email_format, normalize_address
from listwright.operators.common import write_out


def contact_keys(rows: DataFrame, id_col: str = "row_id", min_phone_digits: int = 7) -> DataFrame:
    """(id, key) pairs: well-formed normalized addresses (email and alt_email)
    and phone digits of at least `min_phone_digits`, tagged by kind."""
    def addr_key(c: str) -> Column:
        a = normalize_address(c)
        return F.when(matches_email_format(a), F.concat(F.lit("e:"), a))

    digits = digits_only("phone")
    phone_key = F.when(F.length(digits) >= min_phone_digits, F.concat(F.lit("p:"), digits))
    return rows.select(
        F.col(id_col).alias("id"),
        F.explode(F.array(addr_key("email"), addr_key("alt_email"), phone_key)).alias("key"),
    ).where(F.col("key").isNotNull())


def key_centers(keys: DataFrame) -> DataFrame:
    """(key, center): the smallest row of each key. A partial aggregate, so hot keys are cheap."""
    return write_out(keys.groupBy("key").agg(F.min("id").alias("center")), "link-centers")


def group_by_keys(nodes: DataFrame, keys: DataFrame, centers: DataFrame) -> DataFrame:
    """(id, component) of every node (id): the smallest node that shared keys lead to.

    A component's smallest node is the center of its own keys, so that the components
    of the centers are those of all nodes. Nodes without keys are alone.
    """
    held = write_out(keys.join(centers, "key").groupBy("id").agg(
        F.array_sort(F.collect_set("center")).alias("centers")), "link-held")
    first = F.get("centers", F.lit(0))
    pairs = held.where(F.size("centers") > 1).select(
        first.alias("a"), F.explode(F.slice("centers", 2, F.size("centers"))).alias("b")).distinct()
    both = F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                             F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))
    edges = write_out(pairs.select(both.alias("e")).select("e.src", "e.dst"), "link-edges")
    linked = connected_components(edges.select(F.col("src").alias("id")).distinct(), edges).toDF("_center", "_linked")
    placed = held.select("id", first.alias("_center")).join(linked, "_center", "left").select(
        "id", F.coalesce("_linked", "_center").alias("component"))
    return nodes.join(placed, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(id, component): the smallest node id of each node's component.

    `edges` (src, dst) hold both directions. In each round every node gives way to the first
    of itself and its neighbours: by id at first, which settles stars around a small id, then in an
    order that is drawn anew each round. That leaves a share of the nodes on
    average, whatever the graph looks like, so that all rounds together cost little more than the first.
    """
    links, steps = write_out(edges.select("src", "dst").where("src <> dst"), "component-edges"), []
    while not links.isEmpty():
        if len(steps) == max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        drawn = F.lit(0) if not steps else F.xxhash64(F.lit(len(steps)), "id")
        ends = links.select(F.col("src").alias("node"), F.col("dst").alias("id"))
        first = ends.withColumn("order", F.struct(drawn.alias("drawn"), "id")).groupBy("node").agg(
            F.min("order").alias("order")).withColumn("id", F.col("node"))
        heads = write_out(first.select("node", F.least("order", F.struct(drawn.alias("drawn"), "id"))["id"]
                                       .alias("head")), "component-heads")
        steps.append(heads)
        links = write_out(
            links.join(heads.toDF("src", "a"), "src").join(heads.toDF("dst", "b"), "dst").where("a <> b")
            .select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct(), "component-edges")
    if not steps:
        return nodes.select("id", F.col("id").alias("component"))
    root = steps.pop()
    while steps:
        later = root.toDF("head", "_root")
        root = write_out(steps.pop().join(later, "head", "left").select(
            "node", F.coalesce("_root", "head").alias("head")), "component-roots")
    smallest = write_out(root.groupBy("head").agg(F.min("node").alias("component")), "component-smallest")
    found = root.join(smallest, "head").select(F.col("node").alias("id"), "component")
    return nodes.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def link_rows(rows: DataFrame, id_col: str = "row_id") -> DataFrame:
    """(row_id, component) for every distinct row id."""
    nodes = rows.select(F.col(id_col).alias("id")).distinct()
    keys = contact_keys(rows, id_col)
    return group_by_keys(nodes, keys, key_centers(keys)).withColumnRenamed("id", id_col)
