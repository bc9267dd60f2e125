"""Sets of word shingles, and the exact search for what links them in groups.

Both searches for similar documents find sets that share a signature and compare each with
one of its group. What that leaves apart is settled here, without comparing all pairs of a
group: see `link_rest`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwright.llm import bloom
from listwright.llm.words import Words, chunks, cut_words, distinct, mix, shingles, text_bytes
from listwright.operators.common import write_out

# Counters that tell how common shingles are. They only decide an order, so it does no harm
# when shingles share one.
COUNTERS = 1 << 18


def keys_of(sets: Words) -> np.ndarray:
    """One number for each set of shingles; 0 for the empty set."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets.hashes), dtype=np.uint64)))
    n = np.diff(sets.first)
    key = mix(total[sets.first[1:]] - total[sets.first[:-1]] + n.astype(np.uint64))
    return np.where(n > 0, key, 0).view(np.int64)


def sets_in(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, Words]]:
    """The ids and sets of shingles of some documents (id, text) at a time."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for i, j in chunks(offsets):
            sets = distinct(shingles(cut_words(data, offsets[i:j + 1]), words))
            yield batch.column("id").slice(i, j - i), sets


def over_sets(rows: DataFrame, schema: str, make: Callable[[pa.Array, Words], list],
              words: int) -> DataFrame:
    """Apply `make` to the ids and sets of shingles of some documents (id, text) at a time."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in sets_in(batches, words):
            yield pa.RecordBatch.from_arrays(make(ids, sets), names=names)

    return rows.mapInArrow(run, schema)


def maybe_in(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose value may be among the first column of `wanted`; spares a join the rest."""
    wanted = wanted.toDF("_wanted")
    blocks = bloom.blocks_for(wanted.count())
    words = bloom.filter_of(bloom.with_slot(wanted, F.xxhash64("_wanted"), blocks))
    return bloom.probe(bloom.with_slot(rows, F.xxhash64(column), blocks), words,
                       "_maybe").where("_maybe").drop("_maybe")


def _rarest(batches: Iterator[pa.RecordBatch], counts: np.ndarray,
            percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, each with its place: one more than a similar set may lack."""
    for batch in batches:
        items = batch.column("items")
        first, values = np.asarray(items.offsets), np.asarray(items.values)
        key, found = np.asarray(batch.column("key")), []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            some = values[a:b]
            found.append(some[np.lexsort((some, counts[some % COUNTERS]))][:(b - a) * (100 - percent) // 100 + 1])
        lengths = np.array([len(x) for x in found], np.int64)
        if lengths.sum():
            starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), pa.array(np.repeat(key, lengths)),
                 pa.array(np.arange(lengths.sum()) - starts),
                 pa.array(np.repeat(np.diff(first).astype(np.int64), lengths))],
                names=["shingle", "key", "place", "n"])


def link_rest(shared: DataFrame, labels: DataFrame, sets: DataFrame, percent: int,
              compare: Callable[[DataFrame], DataFrame],
              join_groups: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The labels after all remaining links between sets that share a signature.

    `shared` has the sets (signature, key) of every shared signature, `labels` (key, label)
    the groups found so far, `sets` (key, items) their shingles. `compare` returns the
    similar ones of some pairs (key, other), `join_groups` the labels that links lead to.

    Where a signature joins several groups, its sets are signed again by single shingles,
    the rarest first. Similar sets share one of them. All that stand before the first
    shared one are in one set only. With a before it in one set, b in the other and x and y
    from there on, at least a + b + |x - y| shingles differ. The greatest and least values
    in a group thus tell of each set whether any of the group can be similar to it. Most
    sets that only have a passage or a source text in common drop out here. The others are
    compared with the set that has the fewest before the shared shingle, then with those
    that lie in another group and are still possible.
    """
    mixed = (shared.join(labels, "key").groupBy("signature")
             .agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a <> b"))
    left = write_out(shared.join(mixed, "signature").select("key").distinct(), "sets-left")
    if left.isEmpty():
        return labels
    items = write_out(sets.select("key", "items").join(left, "key").dropDuplicates(["key"]), "sets-items")
    held = (items.select(F.explode("items").alias("shingle"))
            .groupBy(F.pmod("shingle", F.lit(COUNTERS)).alias("slot")).count().toArrow())
    counts = np.zeros(COUNTERS, np.int64)
    counts[held["slot"].to_numpy()] = held["count"].to_numpy()

    # How many may differ, less those that surely do; what remains must outweigh |x - y|.
    spare = F.expr(f"n * {100 - percent}D / {100 + percent} - place + 1e-6")
    signed = write_out(
        items.mapInArrow(lambda batches: _rarest(batches, counts, percent),
                         "shingle long, key long, place long, n long")
        .select("shingle", "key", spare.alias("spare"), (F.col("n") - F.col("place")).alias("rest")),
        "sets-signed")
    best = signed.groupBy("shingle").agg(
        F.max(F.expr("spare + rest")).alias("above"), F.max(F.expr("spare - rest")).alias("below"),
        F.max_by("key", F.struct("spare", "key")).alias("head"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    possible = write_out(
        signed.join(write_out(best, "sets-best"), "shingle")
        .where("spare + above >= rest and spare + below + rest >= 0")
        .select("shingle", "key", "spare", "rest", "head"), "sets-possible")

    def placed(labels: DataFrame) -> DataFrame:
        return possible.join(labels, "key")

    heads = labels.select(F.col("key").alias("head"), F.col("label").alias("head_label"))
    to_head = placed(labels).join(heads, "head").where("label <> head_label")
    labels = join_groups(labels, compare(to_head.select("key", F.col("head").alias("other")).distinct()))
    mixed = placed(labels).groupBy("shingle").agg(
        F.min("label").alias("a"), F.max("label").alias("b")).where("a <> b").select("shingle")
    rows = write_out(placed(labels).join(mixed, "shingle"), "sets-apart")
    pairs = rows.alias("a").join(rows.alias("b"), F.expr(
        "a.shingle = b.shingle and a.key < b.key and a.label <> b.label"
        " and a.spare + b.spare >= abs(a.rest - b.rest)"))
    return join_groups(labels, compare(pairs.select("a.key", F.col("b.key").alias("other")).distinct()))
