"""Every operator for training text against a plain statement of its result.

All texts are made up for these tests. The odd ones are null, empty, repeated, very
short, long or without letters; `size`, `text_sha256` and `score` clash with results.
"""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from listwright.llm import (
    exact, language, leaks, mixing, personal, repeats, token_totals, toxicity, urls,
)
from listwright.operators import common

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score int"


def _words(rng, n, letters="abcdefgh"):
    return [rng.choice(letters) + rng.choice("aeiou") + rng.choice(letters) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [_words(rng, rng.choice([6, 40, 150, 400])) for _ in range(40)]
    found = [" ".join(w) for w in base]
    for w in base[:25]:  # near copies at several distances
        for changes in (1, len(w) // 60, len(w) // 25):
            copy = list(w)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "zzz"
            found.append(" ".join(copy))
    passage = " ".join(_words(rng, 60))
    found += [" ".join(_words(rng, 30)) + " " + passage for _ in range(12)]
    found += [None, "", " \t\n", "one", "ONE", "one two", found[0], found[0].replace(" ", "\n"),
              "é" * 120, "1234 5678", "x" * 3000]
    return list(enumerate(found, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "ab"[i % 2], [None, "s1", "s2", "é"][i % 4], 0, "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_exact_copies(docs, none, texts):
    digest = {i: hashlib.sha256(re.sub("[ \t-\r]+", " ", t or "").encode()).hexdigest()
              for i, t in texts}
    size, first = Counter(digest.values()), {}
    for i, d in digest.items():
        first.setdefault(d, i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
           for r in exact.copy_groups(docs).collect()}
    assert got == {i: (first[d], size[d], first[d] == i, d) for i, d in digest.items()}
    kept = exact.drop_copies(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())
    assert kept.columns == docs.columns and exact.drop_copies(none).isEmpty()


def test_repeated_passages(docs, none, texts):
    seen, want = set(), {}
    for i, t in texts:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        want[i] = bytes(x for x, g in zip(data, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == want
    assert repeats.remove_repeats(none).isEmpty()


def test_mix_meets_targets_and_seats_go_to_the_highest_quotients(spark, docs, none):
    size = mixing.word_count("text")
    rows = [r.mix for r in mixing.mix_documents(docs, size).collect()]
    taken = Counter()
    for r in rows:
        taken[r.target] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(t - n) <= 2 * mixing.BLOCK_WORDS for t, n in taken.items())
    assert mixing.mix_documents(none, size).isEmpty()
    claims = [("a", 70.0), ("b", 20.0), ("c", 9.0), ("d", 1.0), ("e", 0.0)]
    for seats in (0, 1, 7, 100):
        won = Counter()
        for _ in range(seats):
            won[max(claims, key=lambda c: c[1] / (2 * won[c[0]] + 1))[0]] += 1
        df = spark.createDataFrame([(0, k, c, seats) for k, c in claims], "g int, k string, c double, n int")
        got = mixing.highest_quotients(df, ["g"], "k", "c", "n").collect()
        assert {r.k: r.quota for r in got} == {k: won[k] for k, _ in claims}


def test_urls(spark):
    cases = {
        "http://A.example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de": ("example.net", "/de", "net/", "block"),
        "http://net": ("net", "", None, "allow"), "http://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://www.bad.org/a/?utm_source=q#t": ("www.bad.org", "/a/", None, "block"),
        "http://bad.org/b": ("bad.org", "/b", None, "allow"), "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1) for u in cases], "url string, host int")
    listed = spark.createDataFrame([("https://bad.org/a",), (None,)], "url string")
    got = {r.url: tuple(r.judged) for r in urls.judge_urls(pages, listed).collect()}
    assert got == cases


def test_personal_data(spark, docs):
    text = "é a@b.com_x@c.org 1.2.3.4 256.1.1.1, 4111 1111 1111 1111, +1 (234) 555-6695"
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r.s for r in personal.find_personal_data(rows).select(
        "doc_id", personal.span_list(F.col("spans")).alias("s")).collect()}
    assert got == {1: "email:2:9,email:9:17,ip:18:25,card:37:56,phone:58:75", 2: ""}
    # A label that stands before phone numbers reveals one that no pattern covers.
    known = [(i, f"Tel: +1 234 555 {1000 + i}") for i in range(60)]
    rows = spark.createDataFrame([*known, (99, "tel: 555-0199")], "doc_id long, text string")
    found = personal.find_personal_data(rows).where("doc_id = 99").first()
    assert not found.base and len(found.spans) == 1
    # Numbers written in groups are found whole, and nothing after them.
    numbers = ["030 1234567", "03012 345678", "(030) 123-4567", "030 - 12 34 567", "030/123 45.67"]
    ends = ["", ".", ", room 5", " 2nd floor", " at 12:30", "\n77 people", "  88", ")"]
    cases = [(100 + k, number, end) for k, (number, end) in enumerate((n, e) for n in numbers for e in ends)]
    rows = spark.createDataFrame([*known, *[(i, f"é Tel: {n}{e}") for i, n, e in cases]],
                                 "doc_id long, text string")
    found = {r.doc_id: r.s for r in personal.find_personal_data(rows).where("doc_id >= 100").select(
        "doc_id", personal.span_list(F.col("spans")).alias("s")).collect()}
    assert found == {i: f"phone:7:{7 + len(n)}" for i, n, _ in cases}


def test_leaks_need_most_of_the_item(spark, none):
    rng = random.Random(3)
    item, other = _words(rng, 40, "klmnpqrst"), _words(rng, 200)
    rows = [(1, " ".join([*other, *item, *other]).upper()), (2, " ".join([*item[:15], *other])),
            (3, None), (4, ""), (5, ", ".join(item[:-2]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, items).collect()} == {(1, 7), (5, 7)}
    assert sorted(r.doc_id for r in leaks.drop_leaks(docs, items).collect()) == [2, 3, 4]
    assert leaks.find_leaks(none, items).isEmpty()


def test_languages_and_toxicity_on_held_out_documents(spark, sf001, docs):
    tables = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.predict_languages(spark, sf001).join(tables, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    none = language.identify_languages(docs, {"en": b"some words in a row"}).where(
        "language.lang = 'und'")
    assert {r.text for r in none.collect()} == {None, "", " \t\n", "1234 5678"}
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = toxicity.score_documents(spark, sf001).join(labels, "doc_id").where("held_out")
    mean = {r.toxic: r.m for r in scored.groupBy("toxic").agg(F.avg("score").alias("m")).collect()}
    assert mean[1] > mean[0] + 0.2
    assert toxicity.score_toxicity(docs, None).count() == docs.count()


def test_toxicity_models_in_parts_lose_no_evidence(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    odd = spark.createDataFrame([(None, "you"), (-1, None), (-1, None), (-2, "")], docs.schema)
    rows = docs.limit(300).union(odd)
    whole = toxicity.train_models(docs, labels)
    monkeypatch.setattr(toxicity, "PART_ENTRIES", whole.ratios.count() // 3)
    split = toxicity.train_models(docs, labels)
    assert whole.parts == 1 and split.parts > 2 and split.ratios.count() == whole.ratios.count()
    one, many = (sorted((r.doc_id or 0, r.score) for r in toxicity.score_toxicity(rows, m).collect())
                 for m in (whole, split))
    assert len(one) == 304 and len({score for _, score in one}) > 50
    assert [i for i, _ in one] == [i for i, _ in many]
    assert [score for _, score in many] == pytest.approx([score for _, score in one], abs=1e-6)


def test_copies_do_not_fill_a_language_dictionary(spark):
    names = _words(random.Random(4), 30, "klmnpqrst")
    rows = [("begin " + f"{name} " * 500, "xx") for name in names]
    docs = spark.createDataFrame(rows + [row for row in rows[:4] for _ in range(150)], "text string, lang string")
    made = language.learn_languages(docs)[0]["xx"].decode()
    assert set(names) <= set(made.split()) and made.count("begin") < 10


def test_texts_in_unlearned_languages_are_turned_down(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").where("length(text) > 120")
    dictionaries, least = language.learn_languages(docs.where("lang <> 'fr'"))
    rng = random.Random(8)
    noise = [("".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=900)), "noise") for _ in range(50)]
    found = language.identify_languages(docs.union(spark.createDataFrame(noise, docs.schema)), dictionaries,
                                        least=least)
    kept = {r.lang: r.kept for r in found.groupBy("lang").agg(
        F.avg(F.col("language.accepted").cast("int")).alias("kept")).collect()}
    assert kept["fr"] < 0.15 and kept["noise"] < 0.15
    assert min(kept[lang] for lang in dictionaries) > 0.98


def test_token_totals_follow_changes_once(spark, tmp_path):
    state = str(tmp_path / "state")
    schema = "doc_id long, action string, seq int, source string, lang string, tokens long"
    first = spark.createDataFrame([(1, "upsert", 0, "a", "en", 5), (2, "upsert", 0, "a", None, 7),
                                   (2, "upsert", 1, "a", None, 8)], schema)
    second = spark.createDataFrame([(1, "delete", 0, None, None, None), (2, "upsert", 0, "b", "en", 3),
                                    (9, "delete", 0, None, None, None)], schema)
    for batch, changes in ((0, first), (1, second), (1, second), (0, first)):
        token_totals.apply_batch(state, batch, changes, "t1")
    got = [tuple(r) for r in token_totals.token_totals(spark, state).collect()]
    assert got == [("b", "en", "t1", 1, 3)]


def test_token_totals_follow_batches_in_the_order_they_are_applied(spark, tmp_path):
    schema = "doc_id long, action string, seq int, source string, lang string, tokens long"
    state = str(tmp_path / "state")
    for batch, tokens in ((5, 10), (3, 7), (6, 1), (3, 7)):
        changes = spark.createDataFrame([(1, "upsert", 0, "a", "en", tokens)], schema)
        token_totals.apply_batch(state, batch, changes, "t1")
        token_totals.apply_batch(state, batch + 10, changes.limit(0), "t1")
    assert [tuple(r) for r in token_totals.token_totals(spark, state).collect()] == [("a", "en", "t1", 1, 1)]


def test_rank_files_count_as_whole_tokenizers_do():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no tokenizer files")
    whole, ranks = (token_totals._counter(f"{folder}/byte_bpe_50k.{kind}") for kind in ("json", "tiktoken"))
    texts = ["", "  two  spaces\n\n end ", "It's 1234 o'clock, we'll go!", "Größe 日本 😀²", "x" * 3000, " " * 3000,
             "<|endoftext|>", "\t\r\n a"]
    assert whole(texts) == ranks(texts)


def test_texts_without_letters_have_no_language(spark):
    texts = ["— 123", "😀 42", "²³ ½", "_ - _", "١٢٣", "é", "x", "日本"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = language.identify_languages(docs, {"en": b"some words in a row"}).collect()
    assert [r.text for r in found if r.language.lang == "und"] == texts[:5]


def test_documents_without_an_id_count_in_token_totals(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer, models, pre_tokenizers
    monkeypatch.setattr(token_totals, "TOKENIZER_FILE", "words.json")
    tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / token_totals.TOKENIZER_FILE))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    rows = [(None, "one two", "en", "a"), (None, "one two", "en", "a"), (1, "one", "en", "a"), (2, None, "en", "a")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in token_totals.total_tokens(spark, str(tmp_path)).collect()]
    assert got == [("a", "en", token_totals.TOKENIZER_FILE, 4, 5)]


def test_toxicity_counts_every_labelled_text(spark):
    # Made-up texts: only one class is rare, and each ordinary text has a word of its own.
    texts = [(i, f"word{chr(97 + i % 26)}{chr(97 + i // 26)} plain text", 0) for i in range(200)]
    texts += [(i, "rude text", 1) for i in range(200, 210)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    found, weight = toxicity._training_texts(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    assert found.count() == 210 and weight == 10 / 200


def test_toxicity_training_writes_neither_texts_nor_rare_pairs(spark, monkeypatch):
    # Made-up texts: two frequent words, and many that occur once.
    texts = [(i, " ".join([("calm", "rude")[i % 2]] * 3 + [f"w{i}x{k}" for k in range(40)]), i % 2)
             for i in range(60)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    written = []

    def record(df, job):
        written.append(common.write_out(df, job))
        return written[-1]

    monkeypatch.setattr(toxicity, "write_out", record)
    models = toxicity.train_models(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    pairs = [table.where("pair is not null").count() for table in written if "pair" in table.columns]
    assert models.ratios.count() > 0 and max(pairs) < 10
    assert not any("text" in table.columns for table in written)
