"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

import random
from collections import Counter

import numpy as np

from listwright.llm import spelling


def _apart(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _some_words(rng, n):
    bases = ["".join(rng.choices("abñé", k=rng.randrange(4, 9))) for _ in range(n // 5)]
    found = set(bases)
    while len(found) < n:
        w = rng.choice(bases)
        i = rng.randrange(len(w) + 1)
        found.add(w[:i] + rng.choice(["", "a", "b", "é"]) + w[i + rng.randrange(2):])
    return sorted(found)


def test_index_finds_all_words_one_letter_apart():
    words = [w for w in _some_words(random.Random(1), 300) if w] + ["b" * 500, "b" * 501]
    half = np.array([len(w) // 2 for w in words])
    got = {(words[a], words[b]) for a, b in zip(*spelling._one_apart(spelling._index(words), words, half))}
    assert got == {(a, b) for a in words for b in words
                   if _apart(a, b) and len(b) >= len(a) and a[:len(a) // 2] == b[:len(a) // 2]}


def test_variants(spark, monkeypatch):
    rng = random.Random(2)
    words = [w for w in _some_words(rng, 500) for _ in range(rng.choice([1, 2, 3, 4, 8, 20]))]
    rng.shuffle(words)
    texts = [None, "", " 12 !", "-".join(words[:400]), *("Übeñ " + w.upper() for w in words[400:]), "b" * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w for t in texts for w in "".join(
        c if c.isalpha() else " " for c in (t or "").translate(lower)).split())
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if _apart(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    expected = {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}
    assert len(form) > 50 and any(v in form for v in form.values())
    for size in (20_000, 7):  # with few words in an index, shared halves are dealt out in blocks
        monkeypatch.setattr(spelling, "INDEX_WORDS", size)
        got = spelling.group_variants(spelling.words_of(docs))
        assert {tuple(r) for r in got.collect()} == expected
    assert spelling.group_variants(spelling.words_of(docs.limit(0))).count() == 0
