"""Language identification by compression.

Every language has a zstandard dictionary of raw text. A document is compressed with
each of them and gets the language whose dictionary makes it smallest. Long texts
are measured in pieces, so that the dictionary decides and not the text's own
repetitions, and every piece counts.

A text in none of the languages fits all dictionaries about equally badly. So a document
is turned down if its lead over the second language is far below the usual lead of its
language, measured on labelled documents that are in no dictionary.

A text that is null or holds no letter is `und` with score 0. On equal sizes the more
frequent language wins. With no labelled text at all, every document is `und`.
Repeated rows get the same answer; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
# So many different texts of a language are drawn by hash. They fill its dictionary of
# so many bytes with a piece each; those left when it is full set the least margin.
SAMPLE_DOCUMENTS = 400
DICTIONARY_BYTES = 32 << 10
PIECE_BYTES = 1000
LEVEL = 7
# Below this share of the usual lead over the second language, a document of at least so
# many bytes has no clear language. Shorter ones compress too coarsely to be turned down.
LEAST_SHARE = 0.15
MIN_BYTES = 100
# The least lead in languages whose labelled documents all went into the dictionary.
MIN_MARGIN = 0.02

# ASCII characters other than letters say nothing about the language.
_SPACES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _letters(text: str | None) -> bytes:
    if not text or not any(map(str.isalpha, text)):
        return b""
    return b" ".join(text.lower().encode().translate(_SPACES).split())


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
                    ) -> tuple[dict[str, bytes], dict[str, float]]:
    """Dictionary bytes per language, most frequent language first, and the least margin
    of a document in each language."""
    order = Window.partitionBy("lang").orderBy("drawn")
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text is not null")
    share = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    # Copies of a text are drawn once. Each text gives a piece from a place set by its hash.
    piece = DICTIONARY_BYTES // SAMPLE_DOCUMENTS * 4
    known = known.withColumn("drawn", F.xxhash64("text"))
    drawn = known.select("lang", "drawn").distinct().withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= SAMPLE_DOCUMENTS)
    places = F.greatest(F.length("text") - piece * 2 + 1, F.lit(1))
    start = (F.pmod("drawn", places) + 1).cast("int")
    sample = (
        known.join(F.broadcast(drawn), ["lang", "drawn"])
        .select("lang", "place", F.substring("text", start, F.lit(piece * 2)).alias("text"))
        .groupBy("lang", "place").agg(F.min("text").alias("text")).collect()
    )
    made = {x: b"" for x in sorted(share, key=lambda x: (-share[x], x))}
    left_out: dict[str, list[bytes]] = {x: [] for x in made}
    for row in sorted(sample, key=lambda r: r["place"]):
        lang, letters = row["lang"], _letters(row["text"])
        if len(made[lang]) < DICTIONARY_BYTES:
            made[lang] = (made[lang] + b" " * bool(made[lang]) + letters[:piece])[:DICTIONARY_BYTES]
        elif len(letters) >= MIN_BYTES:
            left_out[lang].append(letters)
    dictionaries = {lang: found for lang, found in made.items() if len(found) >= 8}
    return dictionaries, _least_margins(dictionaries, left_out)


def _least_margins(dictionaries: dict[str, bytes], left_out: dict[str, list[bytes]]) -> dict[str, float]:
    compressors, names = _compressors(dictionaries), [*dictionaries]
    least = {}
    for lang in names:
        found = [_closest(letters, compressors) for letters in left_out[lang]]
        margins = [margin for best, margin in found if names[best] == lang]
        least[lang] = LEAST_SHARE * float(np.median(margins)) if margins else MIN_MARGIN
    return least


def _compressors(dictionaries: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in dictionaries.values():
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_dict_id=False,
                                             write_content_size=False, write_checksum=False))
    return made


def _closest(letters: bytes, compressors: list[zstandard.ZstdCompressor]) -> tuple[int, float]:
    """The dictionary that makes a text smallest, and its lead in size over the second."""
    sizes = [0] * len(compressors)
    for at in range(0, len(letters), PIECE_BYTES):
        piece = letters[at:at + PIECE_BYTES]
        for k, c in enumerate(compressors):
            sizes[k] += len(c.compress(piece))
    best, *others = np.argsort(sizes, kind="stable").tolist()
    return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text",
                       out: str = "language", least: dict[str, float] | None = None) -> DataFrame:
    """Add the struct `out` (lang, score, margin, accepted) to every document.

    `margin` is the lead in size over the second language, and `accepted` is false
    for documents without letters and for those with a margin below the `least` of their
    language, unless they are very short.
    """
    columns = [c for c in docs.columns if c != out]
    found = T.StructType([
        T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("margin", T.DoubleType()), T.StructField("accepted", T.BooleanType())])
    schema = T.StructType([*[docs.schema[c] for c in columns], T.StructField(out, found)])
    names = [*dictionaries]
    least = least or {}

    def judge(text: str | None, compressors: list) -> tuple[str, float, float, bool]:
        data = _letters(text)
        if not data or not names:
            return UNKNOWN, 0.0, 0.0, False
        best, margin = _closest(data, compressors)
        accepted = margin >= least.get(names[best], MIN_MARGIN) or len(data) < MIN_BYTES
        return names[best], 1 - 0.5 * float(np.exp(-margin / 0.02)), margin, accepted

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(dictionaries)
        for batch in batches:
            rows = [judge(x.as_py(), compressors) for x in batch.column(text_col)]
            lang, score, margin, accepted = zip(*rows) if rows else ([], [], [], [])
            answer = pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(margin, pa.float64()), pa.array(accepted, pa.bool_())],
                names=found.names)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], answer],
                                             names=[*columns, out])

    return docs.select(columns).mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Documents that training leaves out: a third, by the id's checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    known, _ = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), known).select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score")
