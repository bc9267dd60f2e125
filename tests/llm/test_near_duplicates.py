"""Groups of similar documents against a comparison of all pairs. All texts are made up."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from listwright.llm import minhash


def _word(rng):
    return "".join(rng.choices("abcdefghijklmnop", k=4))


@pytest.fixture(scope="module")
def texts():
    """Copies of a few sources with ever more changes, texts around one passage, odd ones."""
    rng = random.Random(8)
    found = [None, "", " \t\n", "one", "ONE", "one two", "one\ntwo", "é" * 90, "x " * 3000, "X " * 2999]
    for length in (12, 60, 61, 200):
        source = [_word(rng) for _ in range(length)]
        found.append(" ".join(source))
        for k in range(60):
            copy = list(source)
            for _ in range(k * length // 600 + 1):
                # Few different changes, so that copies share some of them.
                copy[rng.randrange(length)] = rng.choice(["zz", "yy"])
            found.append(" ".join(copy[rng.randrange(3):]))
    passage = [_word(rng) for _ in range(60)]
    for k in range(120):
        found.append(" ".join(passage + [_word(rng) for _ in range(k // 3)]))
    found += found[20:40]
    rng.shuffle(found)
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n long").repartition(5)


def _expected(texts, words, percent):
    sets = []
    for t in texts:
        w = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + words]) for k in range(max(len(w) - words + 1, 1))} if w else set())
    group = list(range(len(texts)))

    def first(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            x, y = sorted((first(a), first(b)))
            group[y] = x
    return {i: (len(s), first(i)) for i, s in enumerate(sets)}


def test_minhash_groups(docs, texts):
    got = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _expected(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert minhash.near_duplicates(docs.limit(0)).isEmpty()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 150), (150, 149)]
    got = minhash.components(spark.createDataFrame(links, "key long, other long"))
    assert {tuple(r) for r in got.collect()} == {
        *((i, 0) for i in range(41)), *((i, 100) for i in range(100, 151)), (200, 100)}
