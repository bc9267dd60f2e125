"""Removing passages that documents repeat: every 100-byte string that occurred earlier.

Any two equal 100-byte strings hold the same anchor: the 32-byte piece whose hash is the
lowest in them. So only anchors that may occur twice matter, which a Bloom filter tells.
Their surroundings are dealt by anchor into shards. Each shard gets a suffix array by
induced sorting; suffixes that share 100 bytes with their neighbour are repeats, all but
the earliest.

Earlier means a smaller id, or an earlier start in the same document; strings are judged
on the texts as given, and overlaps count. A null text has no bytes. Ids are expected to
be unique: rows that repeat one share what is removed. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.llm import bloom
from listwright.llm.suffixes import common_prefixes, suffix_array
from listwright.llm.words import chunks, mix, powers, text_bytes
from listwright.operators.common import write_out

REPEATED_BYTES = 100
ANCHOR_BYTES = 32
# Surroundings that are sorted together, unless one anchor has more different ones.
SHARD_BYTES = 4 << 20
_REACH = REPEATED_BYTES - ANCHOR_BYTES
_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def _piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` bytes at every position where so many follow."""
    n = len(data)
    up, down = powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=total[1:])
    return mix((total[size:] - total[:-size]) * down[:n - size + 1])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of `width` values."""
    padded = np.concatenate((x, np.full(-len(x) % width, _TOP))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:len(x) - width + 1], ahead[width - 1:len(x)])


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of the lowest pieces of all 100-byte strings within texts."""
    if len(data) < REPEATED_BYTES:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = _piece_hashes(data, ANCHOR_BYTES)
    lowest = _sliding_min(hashes, _REACH + 1)
    # Strings that run over the end of a text don't count.
    crossing = np.zeros(len(lowest) + 1, np.int64)
    np.add.at(crossing, np.clip(offsets[1:-1] - REPEATED_BYTES + 1, 0, len(lowest)), 1)
    np.add.at(crossing, np.clip(offsets[1:-1], 0, len(lowest)), -1)
    lowest[np.cumsum(crossing[:-1]) > 0] = 0
    edge = np.zeros(_REACH, np.uint64)
    highest = ~_sliding_min(~np.concatenate((edge, lowest, edge)), _REACH + 1)
    at = np.flatnonzero(highest == hashes)
    return at, hashes[at]


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for i, j in chunks(offsets):
            base, part = offsets[i:j + 1] - offsets[i], data[offsets[i]:offsets[j]]
            at, hashes = _anchors(part, base)
            text = np.searchsorted(base, at, side="right") - 1
            low = np.maximum(base[text], at - _REACH)
            high = np.minimum(base[text + 1], at + REPEATED_BYTES)
            raw = part.tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes.view(np.int64)), batch.column("id").take(pa.array(i + text)),
                pa.array(at - base[text]), pa.array(at - low),
                pa.array([raw[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary()),
            ], names=["anchor", "id", "start", "before", "bytes"])


def _joined(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(one text of all pieces, where each starts): a 1 ends every piece, a 0 the text."""
    offsets = np.frombuffer(pieces.buffers()[1], np.int32)[
        pieces.offset:pieces.offset + len(pieces) + 1].astype(np.int64)
    data = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    size = np.diff(offsets)
    joined = np.ones(len(data) + len(size) + 1, np.uint16)
    joined[np.arange(len(data)) + np.repeat(np.arange(len(size)), size)] = data + np.uint16(2)
    joined[-1] = 0
    return joined, offsets - offsets[0] + np.arange(len(size) + 1)


def _sort_shard(rows: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
    """(runs of repeated strings, the rows to compare later ones of the last anchor with)."""
    ids, start = np.asarray(rows["id"]), np.asarray(rows["start"]) - np.asarray(rows["before"])
    order = np.lexsort((start, ids))
    ids, start, rows = ids[order], start[order], rows.take(pa.array(order))
    # Equal surroundings are sorted once, for the earliest of them.
    coded = rows["bytes"].combine_chunks().dictionary_encode()
    code = np.asarray(coded.indices)
    _, first = np.unique(code, return_index=True)
    size = np.asarray(pc.binary_length(coded.dictionary)).astype(np.int64)
    copy = np.flatnonzero(((ids != ids[first[code]]) | (start != start[first[code]]))
                          & (size[code] >= REPEATED_BYTES))

    # An anchor with only one kind of surroundings has no other repeats.
    anchor = np.asarray(rows["anchor"])
    _, group = np.unique(anchor, return_inverse=True)
    some = np.empty(len(anchor), np.int64)
    some[group] = code
    varied = np.zeros(len(anchor), bool)
    varied[group[code != some[group]]] = True
    sorted_ = np.unique(code[varied[group]])

    text, begin = _joined(coded.dictionary.take(pa.array(sorted_)))
    suffixes = suffix_array(text, REPEATED_BYTES)
    owner = np.repeat(np.arange(len(sorted_)), size[sorted_] + 1)
    end = np.append(np.repeat(begin[1:] - 1, size[sorted_] + 1), 0)
    same = ((common_prefixes(text, suffixes)[suffixes] >= REPEATED_BYTES)
            & (end[suffixes] - suffixes >= REPEATED_BYTES))
    member = np.flatnonzero(same | np.append(same[1:], False))
    at, heads = suffixes[member], np.flatnonzero(~same[member])
    earliest = np.repeat(np.minimum.reduceat(at, heads), np.diff(heads, append=len(at))) if len(at) else at

    def place(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = first[sorted_[owner[x]]]
        return ids[row], start[row] + x - begin[owner[x]]

    (a, a_start), (b, b_start) = place(at), place(earliest)
    gone = np.sort(at[(a != b) | (a_start != b_start)])
    new = np.diff(gone, prepend=-2) > 1
    head, tail = gone[new], gone[np.append(new[1:], True)] if len(gone) else gone
    (run_ids, low), (_, high) = place(head), place(tail)
    runs = pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate((ids[copy], run_ids))), pa.array(np.concatenate((start[copy], low))),
         pa.array(np.concatenate((start[copy] + size[code[copy]], high + REPEATED_BYTES)))],
        names=["id", "start", "end"])

    last = anchor[np.argmax(order)]
    held = np.unique(code[anchor == last])
    fresh = size - REPEATED_BYTES + 1 > np.bincount(sorted_[owner[gone]], minlength=len(size))
    kept = rows.take(pa.array(first[held[fresh[held]]]))
    return runs, kept.set_column(0, "anchor", pa.array(np.full(len(kept), last)))


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings, from surroundings sorted by anchor, id and start."""
    waiting, size, enough = [], 0, SHARD_BYTES
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(pa.Table.from_batches([batch]))
        size += batch.nbytes
        if size >= enough:
            runs, kept = _sort_shard(pa.concat_tables(waiting))
            yield runs
            waiting, size = [kept], kept.nbytes
            # What an anchor keeps is sorted again only with as much that is new.
            enough = max(SHARD_BYTES, 2 * size)
    if waiting:
        yield _sort_shard(pa.concat_tables(waiting))[0]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            data, kept, at, spans = (text.as_py() or "").encode(), [], 0, 0
            for start, end in sorted((r["start"], r["end"]) for r in runs.as_py() or []):
                start, end = min(start, len(data)), min(end, len(data))
                if start > at or not spans:
                    kept.append(data[at:start])
                    spans += 1
                at = max(at, end)
            rest = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(rest), spans, rest))
        size, removed, spans, rest = zip(*rows) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64()),
             pa.array([hashlib.sha256(x).hexdigest() for x in rest], pa.string()),
             pa.array(rest, pa.binary())],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans (runs removed), kept_sha256
    and kept, the bytes that remain. Ids are whole numbers."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = rows.where("id is not null").mapInArrow(
        _surroundings, "anchor long, id long, start long, before long, bytes binary")
    anchors = bloom.repeated_slots(bloom.with_slot(found.select("anchor"), F.col("anchor"),
                                                   bloom.MAX_BLOCKS))
    words = write_out(bloom.filter_of(anchors), "repeat-anchors")
    maybe = bloom.probe(bloom.with_slot(found, F.col("anchor"), bloom.MAX_BLOCKS), words, "_maybe")
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    runs = (
        maybe.where("_maybe").drop("_maybe").repartition(parts, "anchor")
        .sortWithinPartitions("anchor", "id", "start")
        .mapInArrow(_repeated, "id long, start long, end long")
    )
    runs = write_out(runs.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("runs")),
                     "repeat-runs")
    ids = runs.select(F.col("id").alias("_gone"))
    blocks = bloom.blocks_for(ids.count())
    words = bloom.filter_of(bloom.with_slot(ids, F.xxhash64("_gone"), blocks))
    marked = bloom.probe(bloom.with_slot(rows, F.xxhash64("id"), blocks), words, "_maybe")
    data = F.coalesce("text", F.lit("")).cast("binary")
    whole = marked.where("not _maybe").select(
        "id", F.octet_length(data).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2(data, 256).alias("kept_sha256"),
        data.alias("kept"))
    cut = marked.where("_maybe").join(runs, "id", "left").select("id", "text", "runs").mapInArrow(
        _cut, whole.schema)
    return whole.unionByName(cut).withColumnRenamed("id", id_col)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the passages that occurred earlier."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
