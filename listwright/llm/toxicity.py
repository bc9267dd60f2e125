"""Toxicity of documents by the words and word pairs that set the classes apart.

Every pair has a log ratio: its share of all pairs in toxic texts against that in
ordinary ones, less a discount. Where a pair is rare or doesn't differ by more than
chance, the ratio of its second word counts, made from the number of different words
it follows. That number ignores how often copied text repeats a word. Words that are
rare or don't differ either speak for neither class. All labelled texts are counted. Where
ordinary ones are more, each weighs less, which makes the counts comparable.

The models grow with the corpus. They are split by word into parts that fit into memory;
a word and the pairs that end in it share a part, so that the evidence of a document is
the sum of what each part finds.

A document's score is the sum of these log ratios, divided by the square root of its
length: the noise of the sum grows at that rate, so one insult
weighs the same way in short and long texts. A logistic curve fitted to the training
documents turns this into a probability. A null or empty text has no evidence and
gets the score of that curve at zero. Repeated rows get the same score. Without labels of
both classes every score is 0. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listwright.llm import bloom
from listwright.llm.words import LETTERS, chunks, cut_words, mix, text_bytes
from listwright.operators.common import broadcast_if_small, write_out

DISCOUNT = 0.75
# Counts of the classes differ if their difference exceeds so many standard errors.
CHANCE = 3.0
MIN_COUNT = 8
# So many words and pairs, about, are in memory at once.
PART_ENTRIES = 2_000_000


# A pair's number starts with that of its second word, so that one column holds both.
WORD_BITS = 32


class Models(NamedTuple):
    """Log ratios (word, pair, ratio) of words, whose pair is null, and of
    pairs; the number of parts they are read in; and the curve."""

    ratios: DataFrame
    parts: int
    slope: float = 1.0
    offset: float = 0.0


class Part(NamedTuple):
    """The ratios of some words and of the pairs that end in them, by sorted hashes."""

    words: np.ndarray
    word_ratios: np.ndarray
    pairs: np.ndarray
    pair_ratios: np.ndarray


def _pairs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of each word with the one before it; a text's first word has none."""
    before = np.concatenate((np.zeros(1, np.uint64), words[:-1]))
    before[first[:-1][first[:-1] < len(words)]] = 0
    low = np.uint64(64 - WORD_BITS)
    return (words >> low << low) | (mix(before * np.uint64(0x9FB21C651E98DF25) + words) >> np.uint64(WORD_BITS))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = np.asarray(batch.column("toxic")).astype(bool)
        data, offsets = text_bytes(batch.column("text"))
        for i, j in chunks(offsets):
            words, first = cut_words(data, offsets[i:j + 1], LETTERS)
            if not len(words):
                continue
            pairs, group = np.unique(_pairs(words, first), return_inverse=True)
            of_toxic = np.repeat(toxic[i:j], np.diff(first))
            n = np.bincount(group, minlength=len(pairs))
            t = np.bincount(group[of_toxic], minlength=len(pairs))
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs.view(np.int64)), pa.array(t.astype(np.int64)), pa.array((n - t).astype(np.int64))],
                names=["pair", "t", "o"])


def _ratio(all_t: float, all_o: float) -> Column:
    """log P(toxic) / P(ordinary) of discounted counts with a shared backoff."""
    t, o = F.col("t"), F.col("o")
    shared = (t + o) / F.lit(float(all_t + all_o))
    spared = DISCOUNT * 0.01  # share of the probability that discounts set free
    p = F.greatest(t - DISCOUNT, F.lit(0.0)) / F.lit(float(max(all_t, 1))) + spared * shared
    q = F.greatest(o - DISCOUNT, F.lit(0.0)) / F.lit(float(max(all_o, 1))) + spared * shared
    return F.log(p / q)


def _with_class(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, toxic) of all labelled documents, without a shuffle of texts.

    One filter for each class tells which documents have it. Only ids are joined, to list the
    few documents that the filters misjudge.
    """
    classes = {f"_is{c}": labels.where(F.col("toxic") == c).select("doc_id") for c in (0, 1)}
    blocks = {name: bloom.blocks_for(ids.count()) for name, ids in classes.items()}

    def judged(rows: DataFrame) -> DataFrame:
        for name, ids in classes.items():
            key = F.xxhash64("doc_id")
            words = bloom.filter_of(bloom.with_slot(ids, key, blocks[name]))
            rows = bloom.probe(bloom.with_slot(rows, key, blocks[name]), words, name)
        return rows.where("_is0 or _is1")

    docs = docs.where("doc_id is not null")
    truth = labels.groupBy("doc_id").agg(*[F.max(F.col("toxic") == c).alias(f"_has{c}") for c in (0, 1)])
    wrong = write_out(
        judged(docs.select("doc_id").distinct()).join(truth, "doc_id", "left")
        .select("doc_id", "_is0", "_is1", *[F.coalesce(f"_has{c}", F.lit(False)).alias(f"_has{c}") for c in (0, 1)])
        .where("_is0 <> _has0 or _is1 <> _has1").select("doc_id", "_has0", "_has1"), "toxicity-misjudged")
    found = judged(docs).join(broadcast_if_small(wrong), "doc_id", "left")
    toxic = F.array(*[F.when(F.coalesce(f"_has{c}", f"_is{c}"), F.lit(c)) for c in (0, 1)])
    return found.select("doc_id", "text", F.explode(F.array_compact(toxic)).alias("toxic"))


def _training_texts(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float] | None:
    """(doc_id, text, toxic) of all labelled documents, and what an ordinary one counts
    for, so that both classes weigh the same."""
    count = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if not count.get(0) or not count.get(1):
        return None
    return _with_class(docs, labels), min(1.0, count[1] / count[0])


def _count(texts: DataFrame, weight: float) -> DataFrame:
    """(word, pair, t, o, weighed, after_t, after_o): counts of the pairs that are frequent and
    differ, and for each word, with a null pair, those of all its other pairs together.

    `after_t` and `after_o` tell how many different words the word follows. Most pairs are
    rare. They are added up as soon as they are counted, and never written.
    """
    counts = texts.select("text", "toxic").mapInArrow(_count_pairs, "pair long, t long, o long")
    pairs = counts.groupBy("pair").agg(F.sum("t").alias("t"), F.sum("o").alias("o"))
    # Different words grow slower than texts do. A pair thus counts by its chance to occur
    # in ordinary texts as many as the toxic ones.
    occurs = 1 - F.pow(F.lit(1 - weight), F.col("o"))
    speaks = _differ("t", f"o * {weight!r}D")
    return pairs.select(
        F.shiftright("pair", 64 - WORD_BITS).alias("word"), F.when(F.expr(speaks), F.col("pair")).alias("pair"),
        "t", "o", (F.col("o") * weight).cast("decimal(20,6)").alias("weighed"),
        (F.col("t") > 0).cast("long").alias("after_t"), occurs.cast("decimal(20,6)").alias("after_o"),
    ).groupBy("word", "pair").agg(*[F.sum(c).alias(c) for c in ("t", "o", "weighed", "after_t", "after_o")])


def _differ(t: str, o: str) -> str:
    return f"{t} + {o} >= {MIN_COUNT} and abs({t} - {o}) > {CHANCE} * sqrt({t} + {o})"


def train_models(docs: DataFrame, labels: DataFrame) -> Models | None:
    """Models from docs (doc_id, text) and labels (doc_id, toxic: 0 or 1)."""
    labels = write_out(labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct(), "toxicity-labels")
    found = _training_texts(docs.select("doc_id", "text"), labels)
    if found is None:
        return None
    texts, weight = found
    counted = write_out(_count(texts, weight), "toxicity-counts")
    pairs = counted.where("pair is not null").select("word", "pair", "t", (F.col("o") * weight).alias("o"))
    words = counted.groupBy("word").agg(F.sum("after_t").alias("t"), F.sum("after_o").cast("double").alias("o")
                                        ).select("word", F.lit(None).cast("long").alias("pair"), "t", "o")

    def ratios(rows: DataFrame, t: str, o: str) -> DataFrame:
        all_t, all_o = (float(x or 0) for x in counted.agg(F.sum(t), F.sum(o)).first())
        return rows.where(_differ("t", "o")).select("word", "pair", _ratio(all_t, all_o).alias("ratio"))

    found = write_out(ratios(words, "after_t", "after_o").union(ratios(pairs, "t", "weighed")), "toxicity-ratios")
    return _fit_curve(Models(found, max(1, -(-found.count() // PART_ENTRIES))), texts)


def _read_part(models: Models, part: int) -> Part:
    rows = models.ratios.where(F.pmod("word", F.lit(models.parts)) == part)

    def table(found: DataFrame, key: str) -> tuple[np.ndarray, np.ndarray]:
        read = found.select(key, "ratio").toPandas()
        hashes = read[key].to_numpy(np.int64)
        order = np.argsort(hashes)
        return hashes[order], read["ratio"].to_numpy(float)[order]

    return Part(*table(rows.where("pair is null"), "word"), *table(rows.where("pair is not null"), "pair"))


def _evidence(part: Part, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Length-normalised sum of the log ratios, per text."""
    words, first = cut_words(data, offsets, LETTERS)
    total = np.zeros(len(words) + 1)
    if len(words):
        pairs = _pairs(words, first).view(np.int64)
        known, ratio = _look_up(part.words, part.word_ratios, pairs >> (64 - WORD_BITS))
        of_pair, pair_ratio = _look_up(part.pairs, part.pair_ratios, pairs)
        np.cumsum(np.where(of_pair, pair_ratio, np.where(known, ratio, 0.0)), out=total[1:])
    return (total[first[1:]] - total[first[:-1]]) / np.sqrt(np.maximum(np.diff(first), 1))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, values[at]


def _find_evidence(rows: DataFrame, part: Part) -> DataFrame:
    others = [c for c in rows.columns if c != "text"]
    schema = T.StructType([*[rows.schema[c] for c in others], T.StructField("evidence", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            found = [_evidence(part, data, offsets[i:j + 1]) for i, j in chunks(offsets)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], pa.array(np.concatenate(found) if found else np.zeros(0))],
                names=[*others, "evidence"])

    return rows.mapInArrow(run, schema)


def _with_evidence(rows: DataFrame, models: Models) -> DataFrame:
    """The rows with the evidence of all parts in place of their text."""
    if models.parts == 1:
        return _find_evidence(rows, _read_part(models, 0))
    others = [c for c in rows.columns if c != "text"]
    hashed = rows.withColumn("_text", F.xxhash64("text"))
    found = [write_out(_find_evidence(hashed, _read_part(models, k)), "toxicity-evidence")
             for k in range(models.parts)]
    # Equal rows have equal evidence: they are added up together and counted.
    total = reduce(DataFrame.union, found).groupBy(*others, "_text").agg(
        (F.avg("evidence") * models.parts).alias("evidence"),
        (F.count(F.lit(1)) / models.parts).cast("int").alias("_copies"))
    return total.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*others, "evidence")


def _fit_curve(models: Models, texts: DataFrame) -> Models:
    """Fit the logistic curve to the training documents, counted in narrow bins."""
    bins = F.greatest(F.least(F.rint(F.col("evidence") * 50), F.lit(1000.0)), F.lit(-1000.0))
    rows = _with_evidence(texts, models).groupBy(bins.cast("long").alias("bin"), "toxic").count().toPandas()
    x, y = rows["bin"].to_numpy() / 50, rows["toxic"].to_numpy(float)
    weight = rows["count"].to_numpy(float)
    features, fit = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):  # Newton's method; the small penalty keeps it finite
        p = 1 / (1 + np.exp(-np.clip(features @ fit, -30, 30)))
        slope = features.T @ (weight * (y - p)) - 0.01 * fit
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        fit = fit + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return models._replace(slope=float(fit[0]), offset=float(fit[1]))


def score_toxicity(docs: DataFrame, models: Models | None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, score) of every document: the probability that its text is toxic."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if models is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"))

    x = F.greatest(F.least(models.slope * F.col("evidence") + models.offset, F.lit(30.0)), F.lit(-30.0))
    return _with_evidence(rows, models).select(F.col("id").alias(id_col), (1 / (1 + F.exp(-x))).alias("score"))


def held_out(id_col: str = "doc_id") -> Column:
    """Documents that training leaves out: a fifth, by the id's checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return score_toxicity(docs, train_models(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
