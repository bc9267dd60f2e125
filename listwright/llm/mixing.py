"""Mixing document sources to target weights.

Words are handed out in equal blocks by the Sainte-Lague method: each block goes to
the source with the highest quotient target / (2k + 1), k being the blocks it has.
A source's blocks are then handed to its shards in the same way, by size. Within a
shard the documents are laid end to end in a seeded order, and the shard's quota is
taken from the start of that line, once more from the start when it is longer than
the line. So a document is taken in part only where a quota ends.

A null text has no words and is never taken. Documents without a source form a
source of their own. Repeated rows are separate documents. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listwright.operators.common import distributed_rank, write_out

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
# Words in a block. Blocks are only counted, never written, so small ones cost
# nothing and keep small sources near their targets.
BLOCK_WORDS = 16
SHARD_DOCUMENTS = 2048


def word_count(text: Column | str) -> Column:
    """Number of runs outside the ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def highest_quotients(claims: DataFrame, group: list[str], key: str, claim: str,
                      seats: str) -> DataFrame:
    """Add `quota`: the group's `seats` handed out by the highest claim / (2k + 1).

    Handing out nearly all seats needs no ranking: quotients above a level that
    fewer than `seats` can reach always win. Only the seats around the last one are
    listed and ranked, at most about two per claimant. Equal quotients go by `key`.
    """
    w = Window.partitionBy(*group)
    half = F.count(F.lit(1)).over(w) / 2
    total = F.sum(claim).over(w)

    def seats_at(n: Column) -> Column:
        share = F.when(total > 0, F.col(claim) * F.greatest(n, F.lit(0.0)) / total)
        return F.floor(F.coalesce(share, F.lit(0.0)) + 0.5).cast("long")

    sure = claims.withColumns({"_sure": seats_at(F.col(seats) - half),
                               "_most": seats_at(F.col(seats) + half)})
    sure = sure.withColumn("_left", F.col(seats) - F.sum("_sure").over(w))
    order = Window.partitionBy(*group).orderBy(F.desc("_quotient"), key, "_k")
    won = (
        sure.where(F.col("_most") > F.col("_sure"))
        .select(*group, key, claim, "_left",
                F.explode(F.sequence(F.col("_sure") + 1, F.col("_most"))).alias("_k"))
        .withColumn("_quotient", F.col(claim) / (2 * F.col("_k") - 1))
        .withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= F.col("_left"))
        .groupBy(*group, key).agg(F.count(F.lit(1)).alias("_won"))
    )
    on = list(dict.fromkeys([*group, key]))
    return (
        sure.join(won, on, "left")
        .withColumn("quota", F.col("_sure") + F.coalesce("_won", F.lit(0)))
        .drop("_sure", "_most", "_left", "_won")
    )


def _with_weights(sources: DataFrame, weights: Mapping[str, float] | Sequence[float]) -> DataFrame:
    """Weights by name (others 0), or dealt in turn to the sources by code point."""
    if isinstance(weights, Mapping):
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("_source") == f"={name}", float(value)).otherwise(weight)
        return sources.withColumn("_weight", weight)
    ranked = distributed_rank(sources, ["_source"], "_place")
    dealt = F.array(*[F.lit(float(x)) for x in weights])
    turn = F.pmod(F.col("_place") - 1, F.lit(len(weights))).cast("int") + 1
    return ranked.withColumn("_weight", F.element_at(dealt, turn)).drop("_place")


def _with_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Share the words by weight. What exceeds a source's most goes to the others.

    All sources below their most get the same words per weight; each pass over the
    table of sources raises that level until no further source reaches its most.
    """
    most = F.col("_words") * F.lit(float(most_repeats))
    total = (sources.agg(F.sum("_words")).first()[0] or 0) * share
    level = 0.0
    while True:
        full = most <= F.col("_weight") * F.lit(level)
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("_weight"))), F.lit(0.0)),
        ).first()
        if not weight or (total - taken) / weight <= level * (1 + 1e-12):
            break
        level = (total - taken) / weight
    return sources.withColumn("_target", F.least(most, F.col("_weight") * F.lit(level)))


def mix_documents(docs: DataFrame, size: Column, weights: Mapping[str, float] | Sequence[float]
                  = WEIGHTS, share: float = SHARE, most_repeats: int = MOST_REPEATS,
                  seed: int = 0, id_col: str = "doc_id", source_col: str = "source",
                  out: str = "mix") -> DataFrame:
    """Add the struct `out` (size, source_size, target, taken) to every document.

    `share` is the size of the mix relative to all documents. `taken` counts the
    words the mix takes of a document, repeats included: at most `most_repeats`
    times its size.
    """
    # A name for every source: "=" and the name, which sorts before "~" for none.
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("~"))
    order = F.xxhash64(F.lit(seed), F.col(id_col), size)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != out]).alias("doc"),
                       source.alias("_source"), size.alias("_size"), order.alias("_order"),
                       F.col(id_col).alias("_id"))
    sources = write_out(rows.groupBy("_source").agg(
        F.sum("_size").alias("_words"), F.count(F.lit(1)).alias("_docs")), "mix-sources")
    sources = write_out(_with_targets(write_out(_with_weights(sources, weights), "mix-weights"),
                                      share, most_repeats), "mix-targets")
    blocks = sources.agg(F.sum("_target")).first()[0] or 0.0
    quotas = highest_quotients(
        sources.withColumns({"_all": F.lit(0), "_blocks": F.lit(round(blocks / BLOCK_WORDS))}),
        ["_all"], "_source", "_target", "_blocks",
    ).select("_source", F.col("_words").alias("_source_words"), "_target",
             F.col("quota").alias("_source_quota"),
             F.ceil(F.col("_docs") / SHARD_DOCUMENTS).alias("_shards"))
    quotas = write_out(quotas, "mix-quotas")

    # Shards are drawn from the high bits of the order, documents by all of it.
    shard = F.pmod(F.shiftright("_order", 32), F.col("_shards"))
    placed = rows.join(quotas, "_source").withColumn("_shard", shard)
    cells = placed.groupBy("_source", "_shard").agg(
        F.sum("_size").alias("_cell_words"), F.first("_source_quota").alias("_source_quota"))
    cells = write_out(highest_quotients(cells, ["_source"], "_shard", "_cell_words",
                                        "_source_quota"), "mix-shards")

    line = Window.partitionBy("_source", "_shard").orderBy("_order", "_id", "_size")
    quota = F.least(F.col("quota") * BLOCK_WORDS, F.col("_cell_words") * most_repeats)
    cells = cells.select("_source", "_shard", "_cell_words", quota.alias("_take"))
    whole = F.when(F.col("_cell_words") > 0, F.floor(F.col("_take") / F.col("_cell_words")))
    rest = F.col("_take") - F.col("_passes") * F.col("_cell_words")
    part = F.least(F.greatest(F.col("_rest") - (F.col("_end") - F.col("_size")), F.lit(0)),
                   F.col("_size"))
    taken = F.col("_passes") * F.col("_size") + part
    return (
        placed.withColumn("_end", F.sum("_size").over(line.rowsBetween(
            Window.unboundedPreceding, Window.currentRow)))
        .join(cells, ["_source", "_shard"])
        .withColumn("_passes", F.coalesce(whole, F.lit(0)))
        .withColumn("_rest", rest)
        .select("doc.*", F.struct(
            F.col("_size").alias("size"), F.col("_source_words").alias("source_size"),
            F.col("_target").alias("target"), taken.cast("long").alias("taken")).alias(out))
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words the mix takes of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = write_out(docs.select("doc_id", "source", word_count("text").alias("size")),
                      "mix-sizes")
    return mix_documents(sized, F.col("size")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")
