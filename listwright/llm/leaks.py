"""Finding benchmark items in training documents.

The items form a BM25 inverted index. Every passage of every document is a query
against it: passages overlap, so that an item lies whole in one of them. An item is
retrieved when a passage reaches 60 % of the score that the item gives itself. The
highest weights of each block of items are summed first; only the items of blocks that
may reach the score are scored themselves.
What is retrieved is verified by word shingles: an item is leaked when the passage
holds at least three quarters of them, question and answer together.

Words are compared without case (A-Z) and ASCII punctuation. Null or empty texts and
items without words match nothing. An item of under five words counts as one shingle.
Repeated items or documents are reported each. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listwright.llm.words import LETTERS, SHINGLE_WORDS, Words, chunks, cut_words, shingles, text_bytes

# Items in one index. A larger benchmark is split by hash into several, and the
# documents are read once for each; this bounds what every task holds.
INDEX_ITEMS = 20_000
RETRIEVED_SCORE = 0.6
LEAKED_OVERLAP = 0.75
# Blocks of items in an index, at most.
BLOCKS = 256
K1, B = 1.2, 0.75
LEAST_PASSAGE = 32
# Words in more than this share of the items are frequent.
COMMON = 0.05


class Postings(NamedTuple):
    """Weights by word: those of word w lie in first[w]:first[w + 1]."""

    first: np.ndarray
    item: np.ndarray
    weight: np.ndarray


class Index(NamedTuple):
    ids: pa.Array
    words: np.ndarray        # sorted hashes
    common: np.ndarray       # a frequent word's row in common_blocks, else -1
    common_blocks: np.ndarray
    block: int               # items in a block
    items: Postings
    blocks: Postings
    shingles: Words          # of every item
    sizes: np.ndarray        # words of every item
    answer_from: np.ndarray  # where an item's answer begins, in shingles
    passage: int             # words in half a passage: those of the longest item


def _postings(word: np.ndarray, item: np.ndarray, weight: np.ndarray, n_words: int) -> Postings:
    """Postings sorted by word and item, keeping the highest weight of each pair."""
    order = np.lexsort((-weight, item, word))
    word, item, weight = word[order], item[order], weight[order]
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (item[1:] != item[:-1])
    return Postings(np.searchsorted(word[new], np.arange(n_words + 1)), item[new], weight[new])


def build_index(ids: pa.Array, texts: pa.Array) -> Index:
    """An index whose weights are scaled so that an item is retrieved at a score of 1."""
    data, offsets = text_bytes(texts)
    found = cut_words(data, offsets, LETTERS)
    lengths = np.diff(found.first)
    words, at = np.unique(found.hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    pair, often = np.unique(owner * max(len(words), 1) + at, return_counts=True)
    item, word = np.divmod(pair, max(len(words), 1))
    spread = np.bincount(word, minlength=len(words))
    idf = np.log(1 + (len(lengths) - spread + 0.5) / (spread + 0.5))
    norm = K1 * (1 - B + B * lengths / max(lengths.mean() if len(lengths) else 1, 1))
    weight = idf[word] * often * (K1 + 1) / (often + norm[item])
    own = np.bincount(item, weight, minlength=len(lengths))
    weight = weight / np.maximum(own[item] * RETRIEVED_SCORE, 1e-9)

    longest = max(int(lengths.max()) if len(lengths) else 0, LEAST_PASSAGE)
    block = -(-len(lengths) // BLOCKS) or 1
    blocks = _postings(word, item // block, weight, len(words))
    # Most of a text is a few frequent words: their block weights form a matrix.
    often = np.flatnonzero(spread > len(lengths) * COMMON)
    common = np.full(len(words), -1)
    common[often] = np.arange(len(often))
    matrix = np.zeros((len(often), len(lengths) // block + 1), np.float32)
    for row, w in enumerate(often):
        at = slice(blocks.first[w], blocks.first[w + 1])
        matrix[row, blocks.item[at]] = blocks.weight[at]
    parts = shingles(found)
    # The answer is the item's last sentence or line.
    ends = [max(t.rstrip(" .?!\n").rfind(x) for x in (". ", "? ", "! ", "\n"))
            for t in (x.as_py() or "" for x in texts)]
    fronts = pa.array([(t.as_py() or "")[:e + 1] if e > 0 else "" for t, e in zip(texts, ends)],
                      pa.string())
    answer = np.diff(cut_words(*text_bytes(fronts), LETTERS).first)
    return Index(ids, words, common, matrix, block, _postings(word, item, weight, len(words)),
                 blocks, parts, lengths, answer, longest)


def _read(postings: Postings, word: np.ndarray, passage: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(passage, item, weight) for every posting of every word."""
    n = postings.first[word + 1] - postings.first[word]
    start = np.repeat(postings.first[word] - np.concatenate(([0], np.cumsum(n)[:-1])), n)
    at = start + np.arange(n.sum())
    return np.repeat(passage, n), postings.item[at], postings.weight[at]


def _retrieve(index: Index, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, item, score): ranges of words that reach an item's score."""
    counts = np.diff(found.first)
    base = np.concatenate(([0], np.cumsum(-(-counts // index.passage))))
    place = np.arange(len(found.hashes)) - np.repeat(found.first[:-1], counts)
    half = np.repeat(base[:-1], counts) + place // index.passage
    word = np.minimum(np.searchsorted(index.words, found.hashes), len(index.words) - 1)
    known = index.words[word] == found.hashes
    # The words of each half, once each.
    keys = np.sort(half[known] * len(index.words) + word[known])
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    half, word = np.divmod(keys[new], len(index.words))
    last = np.zeros(base[-1] + 1, bool)
    last[base[1:] - 1] = True
    last = last[:-1]

    # A passage is a half and the next one, unless the text ends with the first.
    width = index.common_blocks.shape[1]
    rare = index.common[word] < 0
    owner, block, weight = _read(index.blocks, word[rare], half[rare])
    bound = np.bincount(owner * width + block, weight, minlength=base[-1] * width)
    bound = bound.reshape(-1, width).astype(np.float32)
    held = np.zeros((base[-1], len(index.common_blocks)), np.float32)
    held[half[~rare], index.common[word[~rare]]] = 1
    bound += held @ index.common_blocks
    bound[:-1] += np.where(last[:-1, None], 0, bound[1:])
    open_blocks = bound >= 1

    # The items of the blocks that may pass, with both halves of their passages.
    open_half = open_blocks.any(axis=1)
    mine = open_half[half]
    after = (half > 0) & ~last[half - 1] & open_half[half - 1]
    owner, item, weight = _read(index.items, np.concatenate((word[mine], word[after])),
                                np.concatenate((half[mine], half[after] - 1)))
    may = open_blocks[owner, item // index.block]
    keys, at = np.unique(owner[may] * len(index.ids) + item[may], return_inverse=True)
    score = np.bincount(at, weight[may], minlength=len(keys))
    half, item = np.divmod(keys[score >= 1], len(index.ids))
    text = np.searchsorted(base, half, side="right") - 1
    start = found.first[text] + (half - base[text]) * index.passage
    end = np.minimum(start + 2 * index.passage, found.first[text + 1])
    return start, end, item, score[score >= 1]


def find_in_texts(index: Index, texts: pa.Array) -> dict[tuple[int, int], tuple]:
    """(text, item) -> (score, overlap, question_overlap, answer_overlap) of leaks."""
    leaks: dict[tuple[int, int], tuple] = {}
    if not len(index.words):
        return leaks
    data, offsets = text_bytes(texts)
    for i, j in chunks(offsets):
        found = cut_words(data, offsets[i:j + 1], LETTERS)
        for start, end, item, score in zip(*(x.tolist() for x in _retrieve(index, found))):
            wanted = index.shingles.hashes[index.shingles.first[item]:index.shingles.first[item + 1]]
            words = found.hashes[start:end]
            size = min(SHINGLE_WORDS, int(index.sizes[item]))
            passage = shingles(Words(words, np.array([0, len(words)])), size)
            there = np.sort(passage.hashes)
            held = there[np.minimum(np.searchsorted(there, wanted), len(there) - 1)] == wanted
            if held.mean() >= LEAKED_OVERLAP:
                cut = min(int(index.answer_from[item]), len(held))
                parts = [float(x.mean()) if len(x) else 1.0 for x in (held[:cut], held[cut:])]
                text = i + int(np.searchsorted(found.first, start, side="right")) - 1
                leaks[text, item] = max(leaks.get((text, item), (0.0,)),
                                        (score * RETRIEVED_SCORE, float(held.mean()), *parts))
    return leaks


def _indexes(items: DataFrame, id_col: str, text_col: str) -> Iterator[Index]:
    """Indexes of at most about INDEX_ITEMS items each, together holding all items."""
    items = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        F.length("text") > 0)
    parts = items.count() // INDEX_ITEMS + 1
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow()
        if mine.num_rows:
            yield build_index(mine.column("id").combine_chunks(),
                              mine.column("text").combine_chunks())


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and item that it holds: both ids, the BM25 score relative
    to the item's own, and the shares of shingles found: all, question, answer."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    numbers = ["score", "overlap", "question_overlap", "answer_overlap"]
    schema = T.StructType([
        T.StructField(id_col, rows.schema["id"].dataType),
        T.StructField(item_id_col, items.schema[item_id_col].dataType),
        *[T.StructField(n, T.DoubleType()) for n in numbers]])

    def search(index: Index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = find_in_texts(index, batch.column("text"))
                at = np.array(list(leaks), np.int64).reshape(-1, 2)
                values = np.array(list(leaks.values()), float).reshape(-1, len(numbers))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(at[:, 0])), index.ids.take(pa.array(at[:, 1])),
                     *[pa.array(values[:, k]) for k in range(len(numbers))]], names=schema.names)
        return rows.mapInArrow(run, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(items, item_id_col, item_text_col):
        found = found.unionByName(search(index))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    def clean(index: Index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                stays = np.ones(batch.num_rows, bool)
                stays[[text for text, _ in find_in_texts(index, batch.column(text_col))]] = False
                yield batch.filter(pa.array(stays))
        return run

    for index in _indexes(items, item_id_col, item_text_col):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
