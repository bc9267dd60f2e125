"""Near duplicates by MinHash: documents whose three-word shingles are 85 % alike.

Every set of shingles is described by its least value under each of many universal hash
functions. Two sets agree in a function as often as they are similar. The functions form
bands; sets that agree in a whole band are candidates. Sets at the threshold miss every band
once in 250,000 pairs. Candidates are first judged by how many functions agree, then by
their full sets. Each set is compared with one of its band, and what stays apart is settled
by `sets.link_rest`, so that no list of all pairs is made.

Links lead to groups by alternating stars: every larger neighbour of a document is tied to
the least neighbour, then every smaller one.

Words are compared without case (A-Z). Documents without words, or without a text, are linked
with nothing. Those with fewer than three words have their whole sequence as one shingle.
Rows that repeat an id are one document. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.llm.sets import keys_of, link_rest, maybe_in, over_sets
from listwright.llm.words import Words, mix
from listwright.operators.common import write_out

WORDS = 3
PERCENT = 85
BANDS, ROWS = 32, 7
# Sets at the threshold agree in 190 functions on average, and in fewer than this once in
# several million pairs.
LEAST_AGREEING = 164

_drawn = np.random.default_rng(1).integers(0, 1 << 63, (2, BANDS * ROWS), np.uint64)
FACTORS, SHIFTS = _drawn[0] * np.uint64(2) + np.uint64(1), _drawn[1]


def _minima(sets: Words) -> np.ndarray:
    """The least hash of every set (column) under every function (row)."""
    full = np.flatnonzero(np.diff(sets.first))
    found = np.zeros((BANDS * ROWS, len(sets.first) - 1), np.uint64)
    hashed = np.empty_like(sets.hashes)
    for row, factor, shift in zip(found, FACTORS, SHIFTS) if len(full) else ():
        np.multiply(sets.hashes, factor, out=hashed)
        np.add(hashed, shift, out=hashed)
        row[full] = np.minimum.reduceat(hashed, sets.first[full])
    return found


def _sign(ids: pa.Array, sets: Words) -> list:
    least = _minima(sets)
    bands = np.arange(BANDS, dtype=np.uint64)[:, None]
    for k in range(ROWS):
        bands = mix(bands + least[k::ROWS])
    flat = np.ascontiguousarray(bands.T).ravel().view(np.int64)
    # A byte of each least hash, from the middle: the upper bits of a least value are small.
    sketches = np.ascontiguousarray((least >> np.uint64(24)).astype(np.uint8).T)
    return [ids, pa.array(np.diff(sets.first).astype(np.int64)), pa.array(keys_of(sets)),
            pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)), flat),
            pa.array([x.tobytes() for x in sketches], pa.binary())]


def _list_items(_: pa.Array, sets: Words) -> list:
    return [pa.array(keys_of(sets)), pa.ListArray.from_arrays(
        pa.array(sets.first.astype(np.int32)), pa.array(sets.hashes.view(np.int64)))]


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose least hashes agree often enough."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
                for name in ("sketch", "other_sketch"))
        agree = np.count_nonzero(a == b, axis=1) >= LEAST_AGREEING
        yield batch.select(["key", "other"]).filter(pa.array(agree))


def components(links: DataFrame) -> DataFrame:
    """(key, label) of every linked key: the least key that links (key, other) lead to."""
    edges = write_out(links.select(F.greatest("key", "other").alias("key"), F.least("key", "other").alias("other"))
                      .where("key <> other").distinct(), "star-edges")
    last = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("key", "other"))).first()
        if state == last:
            return edges.select("key", F.col("other").alias("label")).union(
                edges.select("other", "other").distinct())
        last = state
        both = edges.union(edges.select("other", "key"))
        least = write_out(both.groupBy("key").agg(F.least(F.min("other"), "key").alias("least")), "star-least")
        large = write_out(both.join(least, "key").where("other > key").select(
            F.col("other").alias("key"), F.col("least").alias("other")).distinct(), "star-large")
        least = write_out(large.groupBy("key").agg(F.min("other").alias("least")), "star-least")
        small = large.join(least, "key").where("other <> least").select("other", "least")
        edges = write_out(small.union(least).toDF("key", "other").distinct(), "star-edges")


def _label(sets: DataFrame, rows: DataFrame) -> DataFrame:
    """(key, label) of every set that shares a band with another."""
    banded = sets.select("key", F.explode("bands").alias("signature"))
    heads = write_out(banded.groupBy("signature").agg(
        F.min("key").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "minhash-heads")
    shared = write_out(banded.join(heads, "signature"), "minhash-shared")
    alone = write_out(shared.select("key").distinct().withColumn("label", F.col("key")), "minhash-keys")

    ids = write_out(sets.join(alone, "key").select("id"), "minhash-ids")
    items = write_out(over_sets(maybe_in(rows, "id", ids), "key long, items array<long>", _list_items, WORDS),
                      "minhash-items")
    sketches = sets.select("key", "sketch")
    found: list[DataFrame] = []

    def compare(pairs: DataFrame) -> DataFrame:
        likely = write_out(
            pairs.join(sketches, "key").join(sketches.toDF("other", "other_sketch"), "other")
            .mapInArrow(_agreeing, "key long, other long"), "minhash-likely")
        common = F.size(F.array_intersect("items", "other_items"))
        return (
            likely.join(items, "key").join(items.toDF("other", "other_items"), "other")
            .withColumn("common", common).withColumn("all", F.size("items") + F.size("other_items") - common)
            .where(F.col("common") * 100 >= F.col("all") * PERCENT).select("key", "other"))

    def join_groups(labels: DataFrame, links: DataFrame) -> DataFrame:
        found.append(write_out(links, "minhash-links"))
        every = found[0]
        for more in found[1:]:
            every = every.union(more)
        linked = components(every).withColumnRenamed("label", "joined")
        return write_out(alone.join(linked, "key", "left").select(
            "key", F.coalesce("joined", "label").alias("label")), "minhash-labels")

    pairs = shared.where("key <> head").select("key", F.col("head").alias("other")).distinct()
    labels = join_groups(alone, compare(pairs))
    return link_rest(shared.select("signature", "key"), labels, items, PERCENT, compare, join_groups)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id (the smallest id that links lead to)
    and kept, which is true for that document alone."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    signed = write_out(over_sets(
        rows, f"id {kind}, n long, key long, bands array<long>, sketch binary", _sign, WORDS), "minhash-signed")
    sets = write_out(signed.where("n > 0").groupBy("key").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "minhash-sets")
    labels = _label(sets, rows)
    placed = signed.select("id", "n", "key").join(labels, "key", "left").withColumn(
        "label", F.coalesce("label", "key"))
    first = write_out(placed.where("n > 0").groupBy("label").agg(F.min("id").alias("first")), "minhash-first")
    found = placed.where("n > 0").join(first, "label").unionByName(
        placed.where("n = 0").withColumn("first", F.col("id")))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                        F.col("first").alias("component_id"), F.col("id").eqNullSafe(F.col("first")).alias("kept"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
