"""Spelling variants: words one letter apart, each led to its most frequent form.

Of two words that differ by one inserted, deleted or replaced letter, either the first half
or the second is the same. So words are dealt out by each of their halves, and only
words that share one meet. Each task holds an FM-index of its words: the suffixes of the
delimited vocabulary in order, with the letter before each. A word is looked up from the
delimiter on. Its shared half must match exactly; then one error is allowed, and every
letter narrows the interval of suffixes. First halves are searched forwards,
second halves backwards, in an index of the reversed words.

A half that very many words share is dealt out in blocks, each with an index of its own in
which all of these words are looked up.

Words are counted without case (A-Z). Null and empty texts hold none. An empty table gives an
empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.operators.common import broadcast_if_small, write_out

LETTERS = "([A-Za-zÀ-ÿ]+)"
LEAST_LETTERS = 5
LEAST_COUNT = 3
# A form must be so many times as frequent as its variant.
FORM_RATIO = 2
# Words in one index, about.
INDEX_WORDS = 20_000


def words_of(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with `word`: one row for every run of letters, A-Z in lower case."""
    lower = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.withColumn("word", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS))))


class Index(NamedTuple):
    """Suffixes of the words, each ended by a delimiter, in order."""

    size: int
    moves: np.ndarray   # letter * (size + 1) + place, for the letter before each suffix; sorted
    letters: np.ndarray
    owner: np.ndarray   # the word that starts at a suffix whose letter before is a delimiter

    def step(self, letter: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where suffixes that begin with `letter`, then those before `place`, end."""
        return np.searchsorted(self.moves, letter * (self.size + 1) + place)


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All words as code points, each followed by a 0, and where they start."""
    codes = np.frombuffer("".join(w + "\0" for w in words).encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(codes == 0)
    return codes.astype(np.int64), np.concatenate(([0], ends + 1))


def _index(words: list[str]) -> Index:
    """An index that reads words from their first letter on, for which it holds them reversed."""
    codes, first = _codes([w[::-1] for w in words])
    n = len(codes)
    # Every delimiter has a rank of its own, so that no suffix is compared beyond it.
    rank = codes + len(words)
    rank[first[1:] - 1] = np.arange(len(words))
    width = 1
    while True:
        _, rank = np.unique(rank, return_inverse=True)
        if rank.max() == n - 1:
            break
        behind = np.zeros(n, np.int64)
        behind[:-width] = rank[width:] + 1
        rank, width = rank * (n + 1) + behind, 2 * width
    order = np.argsort(rank)
    before = codes[order - 1]
    moves = np.sort(before * (n + 1) + np.arange(n))
    return Index(n, moves, np.unique(codes)[1:], np.searchsorted(first, order, side="right") - 1)


def _one_apart(index: Index, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, indexed word) where the latter has one letter replaced or one more, after the
    first `exact` letters."""
    codes, first = _codes(words)
    length = np.diff(first) - 1
    found = []

    def finish(word: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Read the rest of the words without further errors."""
        while len(word):
            letter = codes[first[word] + at]  # 0 at the end: the delimiter
            low, high = index.step(letter, low), index.step(letter, high)
            done = (letter == 0) & (low < high)
            found.append((word[done], index.owner[index.moves[low[done]]]))
            on = (letter > 0) & (low < high)
            word, at, low, high = word[on], at[on] + 1, low[on], high[on]

    word = np.arange(len(words))
    # All suffixes that begin with a delimiter.
    low = np.zeros(len(words), np.int64)
    high = low + np.searchsorted(index.moves, index.size + 1)
    at = 0
    while len(word):
        letter = codes[first[word] + at]
        open_to_errors = np.flatnonzero(at >= exact[word])
        for other in index.letters:
            some = open_to_errors[letter[open_to_errors] != other]
            a, b = index.step(other, low[some]), index.step(other, high[some])
            some, a, b = some[a < b], a[a < b], b[a < b]
            place = np.full(len(some), at)
            finish(word[some], place, a, b)
            inside = letter[some] > 0
            finish(word[some[inside]], place[inside] + 1, a[inside], b[inside])
        on = letter > 0
        low, high = index.step(letter, low), index.step(letter, high)
        on &= low < high
        word, low, high = word[on], low[on], high[on]
        at += 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (word, word)


def _search(rows: pa.Table) -> pa.Table:
    """Pairs of words one letter apart, both ways, among those of one task."""
    turn = -1 if rows["backwards"][0].as_py() else 1
    held, asked = (dict(zip(some["word"].to_pylist(), some["n"].to_pylist()))
                   for some in (rows.filter(rows["held"]), rows.filter(rows["asked"])))
    a = b = np.zeros(0, np.int64)
    if held and asked:
        half = np.array([len(w) // 2 if turn > 0 else len(w) - len(w) // 2 for w in asked])
        a, b = _one_apart(_index([w[::turn] for w in held]), [w[::turn] for w in asked], half)
    words, n = pa.array([*asked, *held], pa.string()), pa.array([*asked.values(), *held.values()], pa.int64())
    b = b + len(asked)
    there, back = np.concatenate([a, b]), np.concatenate([b, a])
    return pa.table({"word": words.take(there), "near": words.take(back), "near_n": n.take(back)})


def _dealt(words: DataFrame) -> DataFrame:
    """Every word in the tasks of its halves: to be held there, to be looked up, or both.

    A pair meets under the halves of the length of its shorter word, which is looked up.
    """
    def part(shorter: Column, backwards: bool) -> Column:
        half = F.floor(shorter / 2).cast("int")
        text = F.right("word", shorter - half) if backwards else F.left("word", half)
        return F.struct(shorter.alias("shorter"), F.lit(backwards).alias("backwards"), text.alias("half"))

    length = F.length("word")
    halves = words.select("word", "n", F.explode(F.array(
        *(part(length - less, backwards) for less in (0, 1) for backwards in (False, True)))).alias("part"))
    halves = halves.withColumn("asked", F.col("part.shorter") == length)
    shared = write_out(halves.groupBy("part").count().where(F.col("count") > INDEX_WORDS),
                       "spelling-shared").withColumnRenamed("part", "_part")
    blocks = F.coalesce(F.ceil(F.col("count") / INDEX_WORDS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    tasks = 1 + words.count() * 4 // INDEX_WORDS
    return (
        halves.join(broadcast_if_small(shared), F.col("part") == F.col("_part"), "left")
        .withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("block", F.explode(F.when(F.col("asked"), F.sequence(F.lit(0), F.col("blocks") - 1))
                                       .otherwise(F.array("own"))))
        .select("word", "n", "asked", (F.col("block") == F.col("own")).alias("held"),
                F.col("part.backwards").alias("backwards"),
                F.pmod(F.xxhash64("part", "block"), F.lit(tasks)).alias("task"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of each word lead. Every round doubles the steps taken."""
    roots = write_out(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = write_out(roots.join(further, "root", "left"), "spelling-steps")
        if steps.where("next is not null").isEmpty():
            return roots
        roots = steps.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Each distinct word of a table with one word a row, rare and short ones left out.

    n is how often it occurs, n_near how many words are one letter apart. `form` is the most
    frequent of these (of equal ones the first), if it is twice as frequent, and form_n its count;
    `root` is where forms lead in the end.
    """
    counts = write_out(
        words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("n"))
        .where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)), "spelling-words")
    pairs = _dealt(counts).groupBy("task", "backwards").applyInArrow(
        _search, "word string, near string, near_n long").distinct()
    best = F.min(F.struct(-F.col("near_n"), F.col("near").alias("form")))
    near = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.col1")).alias("form_n"))
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = write_out(counts.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")),
        "spelling-forms")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
